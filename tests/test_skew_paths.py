"""The skew-handling paths, forced on at test scale and compared with plain plans."""
from pyspark.sql import functions as F

from cardrisk.functions.timestamps import transaction_timestamp
from cardrisk.operators import joins
from cardrisk.plans import inputs
from tests.compare import row_multiset


def _rows(df):
    return row_multiset(df.toPandas(), df.columns, digits=6)


def test_salted_join_equals_plain_join(spark, odd):
    txns = inputs.history(spark, odd).select("trans_num", "cc_num", "amt")
    holders = inputs.cardholders(spark, odd).select("cc_num", "lat", "dob")
    # a tiny salt size splits every card holding at least 1% of rows
    salted = joins.salted_join(txns, holders, "cc_num", F.col("trans_num"), rows_per_salt=50)
    plain = txns.join(holders, "cc_num")
    assert _rows(salted.select(*plain.columns)) == _rows(plain)
    hot = joins.heavy_hitters(txns, "cc_num").collect()
    assert hot and all(r.share >= 0.01 for r in hot)


def _timed(spark, folder):
    return (
        inputs.unique_history(spark, folder)
        .withColumn("transaction_time", transaction_timestamp())
        .where("transaction_time IS NOT NULL AND amt IS NOT NULL")
    )
