"""Fixed schemas: the record envelope and the typed records carried in payloads."""

from pyspark.sql import types as T

# The columns of a topic record, as Spark's Kafka source delivers them.  Archives of a
# topic use the same columns, so live topics and archives go through the same code.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# A record is identified by where it sits in the log.
RECORD_ID = ["topic", "partition", "offset"]
# Arrival order within one topic: offset, then partition.
ARRIVAL_ORDER = ["offset", "partition"]

PURCHASE_TEXT_FIELDS = ["id", "name", "goods", "address", "cashier", "type", "createtime"]
PURCHASE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("goods", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("address", T.StringType()),
        T.StructField("cashier", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("createtime", T.StringType()),
    ]
)

USER = T.StructType(
    [
        T.StructField("name", T.StringType(), nullable=False),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("score", T.IntegerType()),
    ]
)

STUDENT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("room", T.IntegerType()),
    ]
)

REGISTRY = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema", T.StringType()),
    ]
)

USER_ROWS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("score", T.IntegerType()),
    ]
)
