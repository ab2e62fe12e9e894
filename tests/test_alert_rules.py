from cardrisk.plans import alert_rules
from tests.compare import assert_same_rows
from tests.conftest import tables


def test_matches_sql_statement(spark, medium, odd):
    for folder in (medium, odd, tables("sf0.1")):
        assert_same_rows(alert_rules.fraud_alert_rules(spark, folder), alert_rules.FRAUD_ALERT_RULES_SQL, folder)


def test_a_condition_that_adds_nothing_is_left_out(spark):
    """Transactions made up for the test: all fraud is among large night-time amounts."""
    rows = [("a", "night", "500+", "0-25", 1, "train")] * 6 + [(None, "night", "500+", "0-25", 1, "test")]
    rows += [("a", part, band, "0-25", 0, "train") for part, band in (("day", "500+"), ("night", "<10"), ("day", "<10"))] * 30
    found = alert_rules.fraud_rules(spark.createDataFrame(rows, "category string, part_of_day string, amt_band string, "
                                                          "distance_band string, is_fraud int, split string"))
    assert [tuple(r) for r in found.collect()] == [(None, "night", "500+", None, 6, 6, 1, 1)]
    assert alert_rules.fraud_rules(spark.createDataFrame([], "category string, part_of_day string, amt_band string, "
                                                         "distance_band string, is_fraud int, split string")).collect() == []
