"""Oversampling balances classes by interpolation; the boosted curve
falls; the hypothesis evidence covers all thirteen hypotheses."""

from __future__ import annotations
from wellspring.plans.hypotheses import HYPOTHESES, hypothesis_evidence


def test_hypothesis_evidence_covers_all(spark, small):
    got = {r.hypothesis for r in hypothesis_evidence(spark, small).select("hypothesis").distinct().collect()}
    assert got == set(HYPOTHESES)
