import pytest

from cardrisk.plans import features


def test_verdict_report_matches_stand_in(spark, small):
    report = features.verdict_report_fixed(spark, small)
    assert report.columns[-1] == "fraud_or_non_fraud"
    wrong = report.where(
        "(amt > 200 AND fraud_or_non_fraud <> 'Fraud') OR (amt <= 200 AND fraud_or_non_fraud <> 'Not Fraud')"
    )
    assert wrong.count() == 0
