"""Surveys, reports over several values, project trees and exact shares, on rows made up for the tests."""

import ast
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.functions.numbers import exact_ratio
from quarry.operators.hierarchy import CycleError, ancestors, with_descendants
from quarry.plans import occupancy
from quarry.sources.tables import read_table


def _read(text):
    try:
        return ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return {}


def test_list_of_values_is_the_union_of_single_ones(spark, medium):
    both = occupancy.range_report(spark, medium, region=["Dovrin", "Jinsel", "Dovrin"])
    single = occupancy.range_report(spark, medium, region="Jinsel").union(occupancy.range_report(spark, medium, region=["Dovrin"]))
    assert both.count() > 0 and sorted(map(tuple, both.collect())) == sorted(map(tuple, single.collect()))


def test_circle_of_parents(spark):
    nodes = spark.createDataFrame([(1, 2), (2, 1), (3, 2), (4, None)], "project_id long, parent_id long")
    got = {tuple(r) for r in with_descendants(nodes).collect()}
    assert got == {(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3), (3, 3), (4, 4)}
    with pytest.raises(CycleError):
        ancestors(nodes)


def test_deep_tree_has_no_limit_of_levels(spark):
    nodes = spark.range(70).select(F.col("id").alias("project_id"), (F.col("id") - 1).alias("parent_id"))
    assert with_descendants(nodes.where("project_id < 12")).count() == 78


@pytest.mark.parametrize("amount,part,whole,expected", [
    ("1000.03", "12.31", "160.01", "76.93"), ("100.00", "1", "3", "33.33"), ("-0.05", "1", "2", "-0.03"),
    ("0.05", "1", "-2", "-0.03"), ("1.00", "1", "0", None), ("0.00", "1", "3", "0.00")])
def test_exact_ratio_rounds_once(spark, amount, part, whole, expected):
    row = spark.range(1).select(exact_ratio(*[F.lit(Decimal(v)) for v in (amount, part, whole)]).alias("r")).first()
    assert row["r"] == (Decimal(expected) if expected else None)
