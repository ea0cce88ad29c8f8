import datetime as dt
import os

from epiframe.sources.legacy import DAILY_FILE_COLUMNS, read_daily_tsv
from epiframe.sources.readers import dimension_table
from epiframe.sources.schemas import FLAT_DAILY_METRICS


def header():
    return "\t".join(c.upper() if not c.startswith("repeated") else "NEW_DEATHS_PER_MILLION" for c in DAILY_FILE_COLUMNS)


def test_daily_tsv_by_position_with_country_from_file_name(spark, scratch):
    # Made-up daily rows in the earlier file layout: quoted dates, NULL and empty fields, a dateless last row.
    first = ['"2020-11-11"', "1.0", "1.0", "NULL", "", "0.0"] + ["NULL"] * 23 + ["tests performed", "22.5"]
    last = [""] + ["NULL"] * 30
    path = os.path.join(scratch, "Saint_Elan_Islands_daily_stats.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(header() + "\n" + "\t".join(first) + "\n" + "\t".join(last) + "\n")
    rows = read_daily_tsv(spark, scratch).collect()
    assert len(rows) == 2
    r = [x for x in rows if x["date"] is not None][0]
    assert r["country"] == "Saint Elan Islands" and r["date"] == dt.date(2020, 11, 11)
    assert r["total_cases"] == 1.0 and r["new_cases_smoothed"] is None and r["total_deaths"] is None
    assert r["new_deaths"] == 0.0 and r["stringency_index"] == 22.5 and r["tests_units"] == "tests performed"
    assert r["new_tests_per_thousand"] is None
    assert read_daily_tsv(spark, scratch).columns == ["country", "date", "tests_units", *FLAT_DAILY_METRICS]


def test_dimension_tables(spark):
    assert sorted(tuple(r) for r in dimension_table(spark, {"R": ["a", "b"], "S": []}, "region", "country").collect()) == [
        ("R", "a"), ("R", "b")
    ]
    assert sorted(tuple(r) for r in dimension_table(spark, {"a": "AA", "b": None}).collect()) == [("a", "AA"), ("b", None)]
    assert [r[0] for r in dimension_table(spark, ["x", "y"], "term").collect()] == ["x", "y"]
