"""Unusual but valid numbers, and text that only looks like a number."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starlane.functions import columns
from starlane.operators.spatial import system_pairs_within_jump


def test_trailing_newline_is_not_a_number(spark):
    row = spark.createDataFrame([("12\n",)], "t string").select(
        columns.is_number_text("t"), columns.is_integer_text("t"), columns.is_plain_decimal_text("t")).first()
    assert tuple(row) == (False, False, False)


def test_signed_nan_text_is_nan(spark):
    rows = spark.createDataFrame([("-nan",), ("+NaN",), ("nan",)], "t string").select(
        columns.number_text_to_double("t"), columns.is_number_text("t")).collect()
    assert all(math.isnan(value) and valid for value, valid in rows)


def test_huge_coordinate_pairs_only_with_itself(spark):
    systems = spark.createDataFrame([("far", 1e30, 0.0, 0.0), ("near", 0.0, 0.0, 0.0)],
                                    "system_name string, x double, y double, z double")
    pairs = system_pairs_within_jump(systems, 30.0).select("system_a", "system_b", F.col("distance")).collect()
    assert sorted(map(tuple, pairs)) == [("far", "far", 0.0), ("near", "near", 0.0)]
