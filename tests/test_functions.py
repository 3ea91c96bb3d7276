"""Column expressions on small, hand-made rows (including odd ones)."""

import math

from pyspark.sql import functions as F

from atlasflow.functions import (
    expand_two_digit_year, extract_tags, format_label, log_scale, parse_number, round_half_even,
    shorten, strip_ws, title_case,
)
from atlasflow import catalogs as C
from atlasflow.plans.clean import classify_keywords


def _col(spark, values, expr, schema="v STRING"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_two_digit_years(spark):
    got = _col(spark, [15, 24, 25, 98, 0, 99, 999, 2018, None], expand_two_digit_year, "v INT")
    assert got == [2015, 2024, 1925, 1998, None, None, None, None, None]


def test_parse_number_strips_separators(spark):
    got = _col(spark, ["1 234", "1,234", "..", "-", "", None, "12.5", "nan", "1d", "-7"],
               lambda c: parse_number(c, strip=" ,"))
    assert got == [1234.0, 1234.0, None, None, None, None, 12.5, None, None, -7.0]


def test_title_case_and_strip(spark):
    got = _col(spark, ["guinea-bissau", "x (federal republic of)", "\t  saint o'neil \n", None],
               lambda c: title_case(strip_ws(c)))
    assert got == ["Guinea-Bissau", "X (Federal Republic Of)", "Saint O'Neil", None]


def test_round_half_even_matches_numpy(spark):
    got = _col(spark, [0.5, 1.5, 2.5, -2.5, 1.015], lambda c: round_half_even(c, 0), "v DOUBLE")
    assert got == [0.0, 2.0, 2.0, -2.0, 1.0]
    got = _col(spark, [1.015, 0.125], lambda c: round_half_even(c, 2), "v DOUBLE")
    assert got == [1.01, 0.12]


def test_log_scale_keeps_null_and_floors(spark):
    got = _col(spark, [None, -5.0, 0.0, math.e - 1], log_scale, "v DOUBLE")
    assert got[0] is None and got[1] == 0.0 and got[2] == 0.0 and abs(got[3] - 1.0) < 1e-12


def test_shorten(spark):
    got = _col(spark, ["a" * 55, "b" * 56], lambda c: shorten(c, 55))
    assert got == ["a" * 55, "b" * 55 + "..."]


def test_format_label(spark):
    df = spark.createDataFrame([(12345, 12.3), (7, 50.0)], "n BIGINT, p DOUBLE")
    got = [r[0] for r in df.select(format_label(F.col("n"), F.col("p"))).collect()]
    assert got == ["12,345 (12.3%)", "7 (50.0%)"]


def test_tags_never_split_on_commas(spark):
    harsh = "Harsh environmental conditions / lack of adequate shelter, food, water"
    got = _col(spark, ["Drowning", "Drowning,Violence", harsh, "drowning", None],
               lambda c: extract_tags(c, C.RISK_TAGS))
    assert got == [["Drowning"], ["Drowning", "Violence"], [harsh], [], []]


def test_keyword_rules_first_match_wins(spark):
    got = _col(spark, ["Deported after accident", "Detained", "Forced labour", "Sickness"],
               lambda c: classify_keywords(c, C.RISK_KEYWORD_RULES, C.DEFAULT_RISK_TYPE))
    assert got == ["Physical", "Legal", "Economic", "Physical"]
