import os
import tempfile

from pyspark.sql import functions as F

from cardrisk.plans import inputs, upkeep
from tests.compare import assert_same_rows, row_multiset


def _rows(df):
    return row_multiset(df.toPandas(), df.columns)


def test_ingest_matches_sql_statement(spark, medium, odd):
    for folder in (medium, odd):
        assert_same_rows(upkeep.ingest_card_history(spark, folder), upkeep.INGEST_CARD_HISTORY_SQL, folder)


def test_ingest_places_every_id_once_and_reruns_unchanged(spark, odd):
    out = tempfile.mkdtemp(prefix="ingest-")
    txns = inputs.history(spark, odd)
    upkeep.ingest_history(txns, out)
    first = (_rows(spark.read.parquet(out + "/history")), _rows(spark.read.parquet(out + "/quarantine")))
    upkeep.ingest_history(txns, out)
    hist, quar = spark.read.parquet(out + "/history"), spark.read.parquet(out + "/quarantine")
    assert (_rows(hist), _rows(quar)) == first
    ids = hist.select("trans_num").unionByName(quar.select("trans_num"))
    assert ids.count() == ids.distinct().count() == txns.select("trans_num").distinct().count()
    assert {r.reason for r in quar.select("reason").distinct().collect()} <= {"time", "amount", "label"}


def test_upsert_cardholders_is_order_and_batch_independent(spark, odd):
    holders = inputs.cardholders(spark, odd)
    want = upkeep.upsert_cardholders(spark, odd)
    assert_same_rows(want, upkeep.UPSERT_CARDHOLDERS_SQL, odd)
    table = upkeep.cardholder_table(spark, tempfile.mkdtemp(prefix="holders-"))
    parts = [holders.where(F.pmod(F.xxhash64("cc_num", "updated_at"), F.lit(3)) == i) for i in range(3)]
    for i in (2, 0, 1, 0):  # any order, one batch twice
        upkeep.merge_cardholders(table, parts[i])
    assert _rows(table.read()) == _rows(want)




def test_upsert_verdicts_one_per_transaction_and_replay_safe(spark, medium, odd):
    for folder in (medium, odd):
        assert_same_rows(upkeep.upsert_verdicts(spark, folder), upkeep.UPSERT_VERDICTS_SQL, folder)
    lines = inputs.parsed_lines(spark, odd).where("trans_num IS NOT NULL")
    holders = inputs.cardholders(spark, odd)
    table = upkeep.verdict_table(spark, tempfile.mkdtemp(prefix="verdicts-"))
    bounds = [(0, 1000), (1000, 2000), (2000, 10**9)]
    batches = [lines.where((F.col("feed_seq") >= a) & (F.col("feed_seq") < b)) for a, b in bounds]
    for i in (0, 1, 1, 2, 0):  # replayed and overlapping applications
        upkeep.merge_verdicts(table, upkeep.stand_in_verdicts(batches[i], holders))
    got = table.read().select(*upkeep.schemas.VERDICT_REPORT_COLUMNS)
    assert _rows(got) == _rows(upkeep.upsert_verdicts(spark, odd))


def test_backfill_matches_sql_statement(spark, odd):
    assert_same_rows(upkeep.backfill_feature_table_by_month(spark, odd), upkeep.BACKFILL_FEATURE_TABLE_BY_MONTH_SQL, odd)


def test_backfill_rerun_replaces_only_its_month(spark, medium):
    path = os.path.join(tempfile.mkdtemp(prefix="backfill-"), "table")
    rows = inputs.training_rows(spark, medium)
    upkeep.backfill_features(rows, path)
    before = upkeep.read_feature_table(spark, path)
    before_rows = _rows(before)
    months = [r[0] for r in before.select("month").distinct().collect()]
    stamp = {m: os.path.getmtime(os.path.join(path, f"month={m}")) for m in months if m is not None}
    upkeep.backfill_features(rows, path, [months[0]])
    after = upkeep.read_feature_table(spark, path)
    assert _rows(after) == before_rows
    for m, t in stamp.items():
        if m != months[0]:
            assert os.path.getmtime(os.path.join(path, f"month={m}")) == t
    assert after.count() == rows.count()
