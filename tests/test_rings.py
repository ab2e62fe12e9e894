import numpy as np
import pytest

from cardrisk.plans import inputs, rings


def solved(rows):
    """The risks as the solution of one dense system of linear equations."""
    cards, merchants = (sorted({r[i] for r in rows}) for i in (0, 1))
    w = np.zeros((len(cards), len(merchants)))
    frauds = np.zeros_like(w)
    for card, merchant, fraud in rows:
        at = cards.index(card), merchants.index(merchant)
        w[at] += 1
        frauds[at] += fraud == 1
    said = w / (w > 0).sum(axis=0)
    to_merchant, to_card = w / w.sum(axis=0), said / said.sum(axis=1, keepdims=True)
    share = frauds.sum(axis=1) / w.sum(axis=1)
    risk = np.linalg.solve(np.eye(len(cards)) - to_card @ to_merchant.T / 2, share / 2)
    found = {("card", str(c)): v for c, v in zip(cards, zip(w.sum(axis=1), share, risk, strict=True), strict=True)}
    columns = zip(w.sum(axis=0), frauds.sum(axis=0) / w.sum(axis=0), to_merchant.T @ risk, strict=True)
    return found | {("merchant", m): v for m, v in zip(merchants, columns, strict=True)}


def test_risks_solve_the_two_rules(spark, small, odd):
    for folder in (small, odd):
        history = inputs.unique_history(spark, folder).where("merchant is not null")
        rows = [tuple(r) for r in history.select("cc_num", "merchant", "is_fraud").collect()]
        found = {(r.kind, r.name): r[2:] for r in rings.fraud_risk_by_association(spark, folder).collect()}
        expected = solved(rows)
        assert found.keys() == expected.keys()
        for key, values in expected.items():
            assert found[key] == pytest.approx(values, rel=1e-6, abs=1e-15)


def test_without_fraud_there_is_no_risk(spark):
    rows = spark.createDataFrame([(1, "a", 0), (1, "b", None), (2, "b", 0)], "cc_num long, merchant string, is_fraud int")
    assert {r.risk for r in rings.spread_risk(rows).collect()} == {0.0}
    assert rings.spread_risk(rows.limit(0)).collect() == []
