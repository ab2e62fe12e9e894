import pytest
from pyspark.sql import functions as F

from cardrisk.plans import modeling, monitoring
from cardrisk.sources import tables
from tests.compare import assert_same_rows

CASES = [
    (monitoring.verdict_latency_by_hour, monitoring.VERDICT_LATENCY_BY_HOUR_SQL),
    (monitoring.feature_drift_index, monitoring.FEATURE_DRIFT_INDEX_SQL),
    (monitoring.common_points_of_purchase, monitoring.COMMON_POINTS_OF_PURCHASE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, medium, odd, job, sql):
    for folder in (medium, odd):
        assert_same_rows(job(spark, folder), sql, folder)


def test_preview_shows_training_rows_with_their_vocabulary(spark, small):
    words = {(r.feature, r.value): r.idx for r in modeling.categorical_vocabulary(spark, small).collect()}
    rows = monitoring.preview_encoded_transactions(spark, small).collect()
    assert len(rows) == 5
    for r in rows:
        assert r.card_slot == words["cardNum", r.cardNum]
        assert r.category_slot == words.get(("category", r.category))
        assert r.merchant_slot == words.get(("merchant", r.merchant))


def test_review_queue_ranks_each_day(spark, small):
    rows = monitoring.daily_review_queue(spark, small).orderBy("day", "rank").collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.day, []).append(r)
    for day in by_day.values():
        assert [r.rank for r in day] == list(range(1, min(100, day[0].candidates) + 1))
        assert day == sorted(day, key=lambda r: (-r.fraud_score, r.trans_num))


def test_backfill_scores_each_missed_transaction_once(spark, small):
    found = monitoring.backfill_missing_verdicts(spark, small).collect()
    log, rows = tables.read_verdict_log(spark, small), monitoring.scoreable_transactions(spark, small)
    seen = {r.trans_num for r in log.where(F.col("fraud_or_non_fraud").isNotNull()).collect()}
    assert sorted(r.trans_num for r in found) == sorted({r.trans_num for r in rows.collect()} - seen)
    table = monitoring.verdict_table(spark, small)
    version = table.current_version()
    assert set(monitoring.backfill_missing_verdicts(spark, small).collect()) == set(found)
    assert table.current_version() == version and table.read().count() == log.count() + len(found)
    kept = table.read().where("verdict_seq is not null").select(*log.columns)
    assert set(kept.collect()) == set(log.collect())
