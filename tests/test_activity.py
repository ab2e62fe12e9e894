import pytest

from cardrisk.plans import activity
from tests.compare import assert_close_by_key, assert_same_rows

CASES = [
    (activity.card_velocity_1h, activity.CARD_VELOCITY_1H_SQL),
    (activity.time_since_previous_transaction, activity.TIME_SINCE_PREVIOUS_TRANSACTION_SQL),
    (activity.card_rolling_7d_spend, activity.CARD_ROLLING_7D_SPEND_SQL),
    (activity.impossible_travel_pairs, activity.IMPOSSIBLE_TRAVEL_PAIRS_SQL),
    (activity.first_time_merchant_for_card, activity.FIRST_TIME_MERCHANT_FOR_CARD_SQL),
    (activity.repeated_charge_detection, activity.REPEATED_CHARGE_DETECTION_SQL),
    (activity.card_sessions, activity.CARD_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, medium, odd, job, sql):
    for folder in (medium, odd):
        assert_same_rows(job(spark, folder), sql, folder, digits=4)


def test_amount_vs_card_history(spark, medium, odd):
    for folder in (medium, odd):
        df = activity.amount_vs_card_history(spark, folder)
        assert_close_by_key(df, activity.AMOUNT_VS_CARD_HISTORY_SQL, folder, "trans_num", rel=1e-6)


def test_behaviour_features_agree_with_their_sources(spark, odd):
    feats = activity.card_behaviour_features(spark, odd)
    timed = activity.timed_transactions(spark, odd)
    assert feats.count() == timed.count() == feats.select("trans_num").distinct().count()
    rows = {r.trans_num: r for r in feats.collect()}
    for r in activity.card_velocity_1h(spark, odd).collect():
        assert (rows[r.trans_num].txns_1h, rows[r.trans_num].amount_1h) == (r.txns_1h, r.amount_1h)
    for r in activity.first_time_merchant_for_card(spark, odd).collect():
        assert rows[r.trans_num].is_new_merchant == r.is_new_merchant
    for r in activity.time_since_previous_transaction(spark, odd).collect():
        assert rows[r.trans_num].seconds_since_prev == r.seconds_since_prev


def test_behaviour_features_read_the_history_once(spark, small):
    """The signals start from transactions whose repeats are already dropped."""
    plan = activity.card_behaviour_features(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Scan ExistingRDD" in plan and "FileScan" not in plan


def test_repeated_charges_band_join(spark):
    import datetime as dt

    def t(s):
        return dt.datetime.fromisoformat(s)

    # made-up charges: same card, merchant and amount at various distances in time
    rows = spark.createDataFrame(
        [
            (1, "Shop", 10.0, "a", t("2024-01-01 23:00:00")),
            (1, "Shop", 10.0, "b", t("2024-01-02 22:59:59")),  # 86,399 s after a, next day
            (1, "Shop", 10.0, "c", t("2024-01-02 23:00:00")),  # exactly 24 h after a
            (1, "Shop", 10.0, "d", t("2024-01-03 23:00:01")),  # just over 24 h after c
            (1, "Shop", 10.0, "e", t("2024-01-03 23:00:01")),  # same time as d
            (1, "Shop", 10.5, "f", t("2024-01-01 23:30:00")),  # other amount
            (2, "Shop", 10.0, "g", t("2024-01-01 23:10:00")),  # other card
        ],
        "cc_num int, merchant string, amt double, trans_num string, transaction_time timestamp_ntz",
    )
    got = {(r.first_trans_num, r.second_trans_num, r.seconds_apart) for r in activity.repeated_charges(rows).collect()}
    # b-d and c-d are 86,402 s and 86,401 s apart; d and e share a time, ordered by id
    assert got == {("a", "b", 86399), ("a", "c", 86400), ("b", "c", 1), ("d", "e", 0)}


def test_repeated_charges_match_brute_force_on_many_pairs(spark, medium):
    from pyspark.sql import functions as F

    # coarse merchant and amount make many candidate pairs out of the real history
    rows = (
        activity.timed_transactions(spark, medium)
        .where("category IS NOT NULL AND amt IS NOT NULL")
        .select("cc_num", F.col("category").alias("merchant"), F.round(F.col("amt") / 50).alias("amt"), "trans_num", "transaction_time")
    )
    got = activity.repeated_charges(rows)
    a, b = rows.alias("a"), rows.alias("b")
    ts = lambda x: F.unix_timestamp(F.col(f"{x}.transaction_time"))
    brute = (
        a.join(b, ["cc_num", "merchant", "amt"])
        .where(
            ((F.col("b.transaction_time") > F.col("a.transaction_time"))
             | ((F.col("b.transaction_time") == F.col("a.transaction_time")) & (F.col("b.trans_num") > F.col("a.trans_num"))))
            & (ts("b") - ts("a") <= 86400)
        )
        .select(F.col("a.trans_num").alias("f"), F.col("b.trans_num").alias("s"), (ts("b") - ts("a")).alias("d"))
    )
    want = {tuple(r) for r in brute.collect()}
    assert len(want) > 100
    assert {(r.first_trans_num, r.second_trans_num, r.seconds_apart) for r in got.collect()} == want
