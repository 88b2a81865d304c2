"""Cox regression per regulator, compared with a bisection on the textbook score function."""

import math
import os
from collections import defaultdict

import pytest

from regflow.operators.hazards import regulator_hazards
from regflow.sources.tables import read_input


def score(b, rows):
    """First and second derivative of the log likelihood at ``b``; rows are (time, event, x)."""
    rise = bend = 0.0
    for time, event, x in rows:
        if event:
            risk = [(v, math.exp(b * (v - x))) for t, _, v in rows if t >= time]
            total = sum(w for _, w in risk)
            mean = sum(v * w for v, w in risk) / total
            rise += x - mean
            bend += sum((v - mean) ** 2 * w for v, w in risk) / total
    return rise, bend


def cox(rows):
    at_risk = [(x, [v for t, _, v in rows if t >= time]) for time, event, x in rows if event]
    if not any(x < max(r) for x, r in at_risk) or not any(x > min(r) for x, r in at_risk):
        return None, None, None
    width = max(abs(x) for _, _, x in rows)
    low, high = -60 / width, 60 / width
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if score(middle, rows)[0] > 0 else (low, middle)
    error = 1 / math.sqrt(score(low, rows)[1])
    return math.exp(low), error, math.erfc(abs(low) / error / math.sqrt(2))


def expected(activity, patients):
    known = {p: (t, s) for p, t, s in patients if t is not None and math.isfinite(t) and s in (0, 1)}
    values = defaultdict(lambda: defaultdict(set))
    for patient, regulator, x in activity:
        if patient in known and x is not None and math.isfinite(x):
            values[regulator][patient].add(x)
    out = {}
    for regulator, own in values.items():
        rows = [(*known[p], sum(xs) / len(xs)) for p, xs in own.items()]
        out[regulator] = (len(rows), sum(s for _, s, _ in rows), *cox(rows))
    return out


def check(result, want):
    got = {r["regulator"]: tuple(r)[1:6] for r in result.collect()}
    assert got.keys() == want.keys()
    for regulator, row in want.items():
        assert [v is None for v in got[regulator]] == [v is None for v in row], regulator
        assert [v for v in got[regulator] if v is not None] == pytest.approx([v for v in row if v is not None], rel=1e-6), regulator


def test_hazards_with_ties_separated_events_and_odd_values(spark):
    times = [5.0, 5.0, 7.0, 7.0, 9.0, 12.5, 14.0, None, math.nan, 3.0, 20.0]
    states = [1, 1, 0, 1, 1, 0, 1, 1, 1, 5, 0]
    patients = [(f"p{i}", t, s) for i, (t, s) in enumerate(zip(times, states))]
    columns = {
        "mixed": [0.3, -1.0, 0.5, 0.1, -0.4, 0.9, -2.0, 9.0, 9.0, 9.0, 0.2],
        "large": [3e5, -1e6, 5e5, 1e5, -4e5, 9e5, -2e6, 0.0, 0.0, 0.0, 2e5],
        "rising": [9.0, 9.0, 8.0, 8.0, 7.0, 6.0, 5.0, 0.0, 0.0, 0.0, 1.0],  # the first to have an event is always the highest
        "equal": [1.5] * 11,
        "outlier": [0.0, 1.0, 0.0, 1.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 400.0],
        "missing": [None, math.nan, math.inf, 1.0, 2.0, None, 1.5, 1.0, 1.0, 1.0, 1.7],
        "unknown": [None] * 7 + [1.0, 1.0, 1.0, None],
        "censored": [None, None, 1.0, None, None, 2.0, None, None, None, None, 3.0],
    }
    activity = [(f"p{i}", name, x) for name, xs in columns.items() for i, x in enumerate(xs)]
    activity += [("p0", "mixed", 0.3), ("p0", "mixed", 0.7), ("p99", "mixed", 4.0)]
    regulators = spark.createDataFrame([("mixed", 1.25)], "regulator string, hazard_ratio double")
    result = regulator_hazards(
        spark.createDataFrame(activity, "patient string, regulator string, activity double"),
        spark.createDataFrame(patients, "patient string, pfs_survival double, pfs_status int"), regulators)
    want = expected(activity, patients)
    assert want["rising"][2] is None and want["equal"][2] is None and want["censored"][2] is None and "unknown" not in want
    check(result, want)
    assert {r["regulator"] for r in result.where("loaded_hazard_ratio = 1.25").collect()} == {"mixed"}


def test_hazards_without_rows(spark):
    empty = spark.createDataFrame([], "patient string, regulator string, activity double")
    patients = spark.createDataFrame([], "patient string, pfs_survival double, pfs_status int")
    assert regulator_hazards(empty, patients, spark.createDataFrame([], "regulator string, hazard_ratio double")).count() == 0
