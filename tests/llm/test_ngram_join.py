"""Classes of similar documents against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from logwright.llm.ngram_join import similar_documents


def brute_force(rows, width, percent):
    sets = []
    for _, text in rows:
        table = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)} | {c: " " for c in "\t\n\v\f\r"})
        words = [w for w in (text or "").translate(table).split(" ") if w]
        grams = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((rows[i][0], len(sets[i]), least[find(i)]) for i in range(len(rows)))


def made_up_rows():
    """Random texts: groups with a few words changed, shared passages, short and odd texts."""
    rng = random.Random(5)
    word = lambda: f"w{int(rng.paretovariate(0.4)) % 3000}"
    texts = [None, "", " \n\t", "one", "One ", "one two", "a b c", "Ünï Ünï", "é b", "x " * 40]
    passage = [word() for _ in range(25)]
    for size in (9, 10, 11, 12, 19, 20, 21, 22, 40, 60, 100, 250):
        for _ in range(3):
            base = [word() for _ in range(size)]
            for copies in range(rng.choice([1, 2, 4, 30])):
                own = list(base)
                for _ in range(rng.choice([0, 0, 1, 1, 2, size // 40])):
                    own[rng.randrange(len(own))] = word()
                if copies % 7 == 3:
                    own.append(word())
                texts.append(" ".join(own))
            texts.append(" ".join(passage + base[:8]))
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def result(df):
    return sorted(tuple(r) for r in df.select("doc_id", "n_shingles", "component_id").collect())


def test_equals_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for width, percent in ((3, 90), (2, 75)):
        assert result(similar_documents(docs, width, percent)) == brute_force(rows, width, percent)


def test_repeated_rows_extra_columns_and_empty_table(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit(None).cast("string"))
    docs = docs.withColumn("set_key", F.lit("x")).withColumn("component_id", F.lit(9))
    assert result(similar_documents(docs)) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3)]
    assert result(similar_documents(docs.where("doc_id > 5"))) == []
