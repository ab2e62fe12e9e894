"""Declared schemas of every input and derived table.

Schemas are declared rather than inferred: inference reads the data an extra time and
guesses wrong on wall-clock text (a bare ``HH:mm:ss`` would become today's timestamp).
"""

from pyspark.sql import types as T

CARDHOLDERS = T.StructType(
    [
        T.StructField("cc_num", T.LongType()),
        T.StructField("first", T.StringType()),
        T.StructField("last", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("city_pop", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("dob", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

UNLABELLED_TXNS = T.StructType(
    [
        T.StructField("trans_num", T.StringType()),
        T.StructField("cc_num", T.LongType()),
        T.StructField("first", T.StringType()),
        T.StructField("last", T.StringType()),
        T.StructField("trans_date", T.StringType()),
        T.StructField("trans_time", T.StringType()),
        T.StructField("unix_time", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("amt", T.DoubleType()),
        T.StructField("merch_lat", T.DoubleType()),
        T.StructField("merch_long", T.DoubleType()),
    ]
)

CARD_TXNS = T.StructType(UNLABELLED_TXNS.fields + [T.StructField("is_fraud", T.IntegerType())])

VERDICT_LOG = T.StructType(
    [
        T.StructField("verdict_seq", T.LongType()),
        T.StructField("trans_num", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("fraud_or_non_fraud", T.StringType()),
    ]
)

TXN_FEED = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# The twelve positional fields of one raw feed line, in order.
FEED_LINE_FIELDS = [
    "cc_num",
    "first",
    "last",
    "trans_num",
    "trans_date",
    "trans_time",
    "unix_time",
    "category",
    "merchant",
    "amt",
    "merch_lat",
    "merch_long",
]

PARSED_FEED_LINES = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("cc_num", T.LongType()),
        T.StructField("first", T.StringType()),
        T.StructField("last", T.StringType()),
        T.StructField("trans_num", T.StringType()),
        T.StructField("trans_date", T.StringType()),
        T.StructField("trans_time", T.StringType()),
        T.StructField("unix_time", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("amt", T.DoubleType()),
        T.StructField("merch_lat", T.DoubleType()),
        T.StructField("merch_long", T.DoubleType()),
    ]
)

TRAINING_FEATURE_COLUMNS = [
    "trans_num",
    "cardNum",
    "age",
    "category",
    "merchant",
    "distance",
    "amt",
    "is_fraud",
]

SCORING_FEATURE_COLUMNS = [
    "cardNum",
    "trans_num",
    "transaction_time",
    "first",
    "last",
    "age",
    "category",
    "merchant",
    "distance",
    "amt",
]

VERDICT_COLUMN = "fraud_or_non_fraud"

VERDICT_REPORT_COLUMNS = [c for c in SCORING_FEATURE_COLUMNS if c != "distance"] + [VERDICT_COLUMN]


def ddl(schema: T.StructType) -> str:
    """Render a schema as a DDL string, for readers that take one."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
