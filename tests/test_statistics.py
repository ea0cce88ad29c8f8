"""Student's distribution against its printed tables, and correlations with a constant side."""

import os

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from epiframe.functions.statistics import pearson, student_p_value
from epiframe.operators.relations import GDP_INFECTION_POINTS_CTE
from epiframe.plans import jobs

# Critical values of t for two-sided probabilities, as printed in textbooks.
TABLE = [
    (12.706, 1, 0.05), (4.303, 2, 0.05), (2.571, 5, 0.05), (2.228, 10, 0.05), (2.042, 30, 0.05), (1.984, 100, 0.05),
    (63.657, 1, 0.01), (3.169, 10, 0.01), (2.626, 100, 0.01), (1.812, 10, 0.1), (0.0, 7, 1.0), (-2.228, 10, 0.05),
]


def test_p_values_match_the_printed_table(spark):
    rows = spark.createDataFrame(TABLE, "t double, df int, p double")
    for r in rows.withColumn("found", student_p_value(F.col("t"), F.col("df"))).collect():
        assert r.found == pytest.approx(r.p, rel=2e-3), r


def test_p_value_needs_a_degree_of_freedom(spark):
    rows = spark.createDataFrame([(1.0, 0), (None, 5)], "t double, df int")
    assert [r.p for r in rows.select(student_p_value(F.col("t"), F.col("df")).alias("p")).collect()] == [None, None]


def test_correlation_is_null_for_one_pair_or_a_constant_side(spark):
    rows = [("one", 1.0, 2.0), ("flat", 1.0, 5.0), ("flat", 2.0, 5.0), ("line", 1.0, 2.0), ("line", 2.0, 4.0), ("line", None, 9.0)]
    found = spark.createDataFrame(rows, "k string, x double, y double").groupBy("k").agg(pearson("x", "y").alias("r"))
    assert {r.k: r.r for r in found.collect()} == {"one": None, "flat": None, "line": pytest.approx(1.0)}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_gdp_and_infections(spark, data_root, size):
    folder = os.path.join(data_root, size)
    sql = f"""WITH {GDP_INFECTION_POINTS_CTE}
        SELECT 'country', count(*), corr(gdp, infections / population) FROM points UNION ALL
        SELECT 'region', count(*), corr(gdp, y) FROM (
            SELECT sum(gdp) AS gdp, sum(infections) / sum(population) AS y FROM points GROUP BY region)"""
    expected = {level: (n, r) for level, n, r in duckdb_rows(folder, sql)[1]}
    found = {r.level: r for r in jobs.gdp_infection_relationship(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for level, (n, r) in expected.items():
        row = found[level]
        assert (row.points, row.r) == (n, pytest.approx(r))
        assert row.t == pytest.approx(r * ((n - 2) / (1 - r * r)) ** 0.5)
        assert 0 <= row.p_value <= 1 and row.significant == (row.p_value < 0.05)
