"""Tests that compare column expressions with plain Python results."""

import csv
import math
import random

import pytest
from pyspark.sql.functions import col, lit

from basketlens.functions.coupons import is_coupon_line
from basketlens.functions.csv_text import parse_header, parse_as, split_fields
from basketlens.functions.days import DayRange, day_sequence, period_start, day_of_week
from basketlens.functions.money import to_cents
from basketlens.schemas import DOUBLE, INT
from tests.awkward import make_csv_text
from tests.support import make_df, collect_rows


def evaluate(spark, schema_ddl: str, values: list, expression) -> list:
    df = make_df(spark, schema_ddl, [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(expression))]


def test_to_cents_is_exact_and_maps_null_and_non_finite_to_zero(spark):
    amounts = [
        0.29,
        1.15,
        -1.15,
        0.125,
        -0.125,
        0.004,
        1e9 + 0.07,
        None,
        math.nan,
        math.inf,
    ]
    expected = [29, 115, -115, 13, -13, 0, 100_000_000_007, 0, 0, 0]
    assert evaluate(spark, "x double", amounts, to_cents("x")) == expected


def test_to_cents_rounds_decimal_value_half_up(spark):
    amounts = [1.005, -1.005, 2.675, 1.0049999]
    assert evaluate(spark, "x double", amounts, to_cents("x")) == [101, -101, 268, 100]


def test_is_coupon_line_accepts_nonzero_discount_of_either_sign(spark):
    discounts = [-0.5, 0.5, 0.001, 0.0, -0.0, None, math.nan]
    expected = [True] * 3 + [False] * 4
    assert (
        evaluate(spark, "coupon_disc double", discounts, is_coupon_line()) == expected
    )


def test_period_start_and_day_of_week_handle_non_positive_days(spark):
    days = [-28, -27, 0, 1, 28, 29]
    starts = evaluate(spark, "day int", days, period_start(col("day"), 28))
    assert starts == [-55, -27, -27, 1, 1, 29]
    assert evaluate(spark, "day int", days, day_of_week(col("day"))) == [
        7,
        1,
        7,
        1,
        7,
        1,
    ]


def test_day_sequence_is_never_descending(spark):
    sequences = evaluate(
        spark, "day int", [2, 3, 4, None], day_sequence(col("day"), lit(3))
    )
    assert sequences == [[2, 3], [3], None, None]


def test_day_range_bounds_are_inclusive():
    assert DayRange(1, 5).overlaps(DayRange(5, 9))
    assert not DayRange(1, 5).overlaps(DayRange(6, 9))
    with pytest.raises(ValueError):
        DayRange(5, 4)


def test_split_fields_matches_csv_module(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices('ab,"\\ é', k=rng.randrange(5))) for _ in range(2_000)]
    rows = [rng.sample(texts, rng.randrange(2, 6)) for _ in range(500)]
    rows.append(['"",' * 20_000, "x" * 100_000])
    records = make_csv_text(rows[0], rows[1:]).splitlines()
    fields = evaluate(spark, "record string", records, split_fields(col("record")))
    assert fields == list(csv.reader(records))


def test_parse_header_lowercases_and_strips_quotes_and_bom(spark):
    headers = ['\N{BYTE ORDER MARK}DAY,"Store_Id"']
    assert evaluate(spark, "x string", headers, parse_header(col("x"))) == [
        ["day", "store_id"]
    ]


def test_parse_as_accepts_only_plain_decimal_notation(spark):
    texts = ["7", "-007", "2147483648", "1.50", "+7", " 7", "1e3", "7.", "7\n"]
    integers = evaluate(spark, "x string", texts, parse_as(col("x"), INT))
    doubles = evaluate(spark, "x string", texts, parse_as(col("x"), DOUBLE))
    assert integers == [7, -7] + [None] * 7
    assert doubles == [7, -7, 2147483648, 1.5] + [None] * 5
