"""Worked cases for the column functions and small operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shillscope.functions.normalize import normalize_date, normalize_label, normalize_rating
from shillscope.functions.numeric import key_hash, round_half_even
from shillscope.functions.text import clean_text, heuristic_points
from shillscope.operators.fusion import hype_risk_level, hype_score
from shillscope.operators.transactions import risk_tier


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_text_cases(spark):
    got = one_col(spark, ["This is the BEST phone!!! http://x.co/a", "Not good, don't buy", "Café café 5 stars", "It is OK", None], clean_text)
    assert got == ["best phone", "good don buy", "caf caf stars", "ok", ""]


def test_label_cases(spark):
    got = one_col(spark, ["cg", "OR", "1.0", "false", "yes", None, " Fake\t"], normalize_label)
    assert got == [1, 0, 1, 0, -1, -1, 1]


def test_rating_cases(spark):
    got = one_col(spark, ["7", "0", "4.5", "five", "NaN", None, " 4 ", "5 stars", "", "-1"], normalize_rating)
    assert got == [5.0, 1.0, 4.5, 3.0, 3.0, 3.0, 4.0, 3.0, 3.0, 1.0]


def test_epoch_dates(spark):
    got = one_col(
        spark, [1704067200, 1735516800000, None, -5], lambda c: normalize_date(c, T.LongType()), "long"
    )
    assert got == [dt.datetime(2024, 1, 1), dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1)]


def test_text_dates(spark):
    got = one_col(spark, ["2024-01-05", "1704067200", "soon"], lambda c: normalize_date(c, T.StringType()))
    assert got == [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 1), dt.datetime(2020, 1, 1)]


def test_heuristic_points(spark):
    # Made-up review texts for the test.
    got = one_col(spark, ["BEST PHONE EVER!!", "best phone ever", "123456"], heuristic_points)
    assert got == [5, 1, 3]


def test_round_half_even_and_hash(spark):
    df = spark.createDataFrame([(0.00005,), (0.00015,), (2.5,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 4)).collect()]
    # Ties go to even on the binary value, as NumPy's round does.
    assert got == [0.0, 0.0001, 2.5]
    assert spark.range(1).select(key_hash(F.lit("42:7"))).first()[0] == 1409445407


def test_hype_score_and_levels(spark):
    df = spark.createDataFrame(
        [(0.6, 1.0, 10 / 15, 0.2)], "text_score double, temporal_score double, five_star_pct double, burst_ratio double"
    )
    score = df.select(hype_score().alias("s")).first().s
    assert score == 70.67
    levels = one_col(spark, [0.0, 32.0, 32.01, 65.0, 65.01, None], hype_risk_level, "double")
    assert levels == ["Low", "Low", "Medium", "Medium", "High", None]


def test_fraud_tiers(spark):
    assert one_col(spark, [0.1499, 0.15, 0.2], risk_tier, "double") == ["LOW", "MEDIUM", "HIGH"]
