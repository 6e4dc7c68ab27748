"""Card history, cases and drift on rows made up for the tests, and the forest's backtest."""

import random

import pytest
from shillscope.operators import drift

NAN = float("nan")


def test_equal_days_have_not_drifted_and_one_value_may_end_many_tenths(spark):
    values = [1.0] * 45 + [2.0] * 30 + [3.0] * 25 + [None] * 10
    rows = spark.createDataFrame([(day, x, None) for day in (0, 7) for x in values] + [(8, 9.0, 1.0)] * 5, "day long, x double, empty double")
    first = rows.filter("day < 7")
    edges = drift.bin_edges(first, ["x", "empty"])
    assert [tuple(r) for r in edges.collect()] == [("x", *[1.0] * 4, *[2.0] * 3, *[3.0] * 2)]
    counts = drift.binned_counts(rows, ["x", "empty"], edges)
    got = {(r["feature"], r["day"]): r for r in drift.stability_index(counts.filter("day >= 7"), counts.filter("day < 7")).collect()}
    assert got["x", 7]["psi"] == got["empty", 7]["psi"] == 0 and (got["x", 7]["transactions"], got["x", 7]["missing"]) == (110, 10)
    assert got["x", 8]["psi"] > 5 and got["empty", 8]["missing"] == 0
    assert drift.stability_index(counts.filter("day >= 7"), counts.filter("day < 0")).count() == 0
