"""The next document of each, across blocks of any size."""

from logwright.llm import neighbours


def test_uneven_ids_give_even_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    ids = [*range(1000), 10**15]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    assert max(r["count"] for r in neighbours.in_blocks(docs).groupBy("block").count().collect()) <= 60
    found = {r.doc_id: r.next_text for r in neighbours.with_next(docs, "text").collect()}
    assert found == {i: str(ids[k - 1]) for k, i in enumerate(ids)}
    assert neighbours.with_next(docs.where("doc_id < 0"), "text").count() == 0
    monkeypatch.setattr(neighbours, "MOST_BLOCKS", 3)
    assert {r.doc_id: r.next_text for r in neighbours.with_next(docs, "text").collect()} == found
