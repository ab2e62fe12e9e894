import math

import pytest

from cardrisk.plans import quality, reports
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (reports.fraud_rate_by_category, reports.FRAUD_RATE_BY_CATEGORY_SQL),
    (reports.fraud_rate_by_hour, reports.FRAUD_RATE_BY_HOUR_SQL),
    (reports.fraud_rate_by_age_band, reports.FRAUD_RATE_BY_AGE_BAND_SQL),
    (reports.fraud_rate_by_distance_band, reports.FRAUD_RATE_BY_DISTANCE_BAND_SQL),
    (reports.card_spend_profile, reports.CARD_SPEND_PROFILE_SQL),
    (reports.merchant_risk_summary, reports.MERCHANT_RISK_SUMMARY_SQL),
    (reports.top_merchants_by_fraud_amount, reports.TOP_MERCHANTS_BY_FRAUD_AMOUNT_SQL),
    (reports.daily_transaction_volume, reports.DAILY_TRANSACTION_VOLUME_SQL),
    (reports.fraud_heatmap_grid, reports.FRAUD_HEATMAP_GRID_SQL),
    (reports.night_spend_share, reports.NIGHT_SPEND_SHARE_SQL),
    (reports.heavy_hitter_cards, reports.HEAVY_HITTER_CARDS_SQL),
    (reports.cardholder_fraud_history, reports.CARDHOLDER_FRAUD_HISTORY_SQL),
    (reports.fraud_rate_by_category_month, reports.FRAUD_RATE_BY_CATEGORY_MONTH_SQL),
    (quality.duplicate_transaction_report, quality.DUPLICATE_TRANSACTION_REPORT_SQL),
    (quality.category_variants, quality.CATEGORY_VARIANTS_SQL),
    (quality.cardholder_key_conflicts, quality.CARDHOLDER_KEY_CONFLICTS_SQL),
    (quality.cardholders_without_transactions, quality.CARDHOLDERS_WITHOUT_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, medium, odd, job, sql):
    for folder in (medium, odd):
        assert_same_rows(job(spark, folder), sql, folder)


def _rank_ok(values, reported, q):
    """A reported quantile is right when some rank of an equal value is near ceil(q*n)."""
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_amount_quantiles_within_rank_error(spark, medium):
    got = reports.amount_quantiles_by_category(spark, medium).collect()
    exact = duckdb_rows(
        "SELECT category, list(amt ORDER BY amt) AS v FROM (SELECT DISTINCT ON (trans_num) * FROM card_txns) "
        "WHERE amt IS NOT NULL AND category IS NOT NULL GROUP BY category",
        medium,
    )
    values = {r.category: list(r.v) for r in exact.itertuples()}
    assert len(got) == len(values)
    for row in got:
        v = values[row.category]
        assert row.n == len(v)
        assert row.p50 <= row.p90 <= row.p99
        for q, x in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(v, x, q), (row.category, q, x)


def test_distance_quantiles_within_rank_error(spark, medium):
    got = reports.distance_quantiles_by_label(spark, medium).collect()
    assert sorted(r.is_fraud for r in got) == [0, 1]
    from cardrisk.plans import features

    rows = features.training_features(spark, medium).where("distance IS NOT NULL AND is_fraud IN (0, 1)")
    by_label = {}
    for r in rows.select("is_fraud", "distance").collect():
        by_label.setdefault(r.is_fraud, []).append(r.distance)
    for row in got:
        v = sorted(by_label[row.is_fraud])
        assert row.n == len(v)
        assert row.p50 <= row.p95 <= row.p99
        for q, x in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert _rank_ok(v, x, q)


def _check_estimates(got, exact):
    assert set(got) == set(exact)
    for key, (txns, cards, est) in ((k, (*exact[k], got[k][1])) for k in exact):
        assert got[key][0] == txns
        if cards <= 20:
            assert est == cards, key
        else:
            assert abs(est - cards) <= 0.05 * cards, key


def test_distinct_cards_per_merchant_within_five_percent(spark, medium, odd):
    for folder in (medium, odd):
        got = {r.merchant: (r.txns, r.approx_cards) for r in reports.distinct_cards_per_merchant_approx(spark, folder).collect()}
        exact = duckdb_rows(
            "SELECT merchant, count(*) AS txns, count(DISTINCT cc_num) AS cards FROM card_txns "
            "WHERE merchant IS NOT NULL GROUP BY merchant",
            folder,
        )
        _check_estimates(got, {r.merchant: (r.txns, r.cards) for r in exact.itertuples()})


def test_distinct_cards_per_day_within_five_percent(spark, medium):
    from cardrisk.plans.sql import HISTORY_TIME

    got = {r.day: (r.txns, r.approx_cards) for r in reports.approx_distinct_cards_per_day(spark, medium).collect()}
    exact = duckdb_rows(
        f"SELECT CAST({HISTORY_TIME} AS DATE) AS day, count(*) AS txns, count(DISTINCT cc_num) AS cards "
        "FROM card_txns GROUP BY 1 HAVING day IS NOT NULL",
        medium,
    )
    _check_estimates(got, {r.day: (r.txns, r.cards) for r in exact.itertuples()})
