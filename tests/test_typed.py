"""Typed records and the text readers, on small rows made up for the tests."""

import datetime
import os

from epiframe.operators import panel
from epiframe.plans import jobs
from epiframe.sources import escaped, readers, typed


def test_bad_values_become_null_and_decimal_counts_are_read(spark):
    rows = spark.createDataFrame([("7", "13.0"), ("x", "many"), (None, None)], "name string, population string")
    schema = typed.T.StructType([f for f in typed.COUNTRY_RECORD if f.name in ("name", "population")])
    assert [tuple(r) for r in typed.to_typed(rows, schema).collect()] == [("7", 13), ("x", None), (None, None)]


def test_case_records_from_text(spark, scratch):
    header = "cdc_report_dt pos_spec_dt onset_dt current_status sex age_group race_ethnicity_combined hosp_yn icu_yn death_yn medcond_yn"
    rows = [
        ["2020-05-01", "soon", "NULL", "Probable Case", "Other", "20 - 29 Years", "null", "Yes", "No", "Missing", "yes"],
        ["2020-05-02", "2020-05-01", "2020-04-30", " Laboratory ", "NULL", "80+ Years", "A, B", "", "Unknown", "Yes", "No"],
        ["NULL", "NULL", "NULL", "NULL", "NULL", "Unknown", "NULL", "NULL", "NULL", "NULL", "NULL"],
    ]
    with open(os.path.join(scratch, "cases.tsv"), "w", encoding="utf-8") as f:
        f.writelines("\t".join(row) + "\n" for row in [header.split(), *rows])
    found = [tuple(r) for r in typed.read_case_file(spark, os.path.join(scratch, "cases.tsv")).collect()]
    assert found == [
        (datetime.date(2020, 5, 1), None, None, "Probable Case", "Other", 20, 29, None, True, False, None, None),
        (datetime.date(2020, 5, 2), datetime.date(2020, 5, 1), datetime.date(2020, 4, 30), " Laboratory ", None, 80, None, "A, B",
         None, None, True, False),
        (None,) * 12,
    ]


# Texts made up for the test: everything that tab-separated files tend to lose.
HARD_TEXTS = [
    "a\tb", "two\nlines", "\r\n", "\\t is no tab", "\\", "\\\\N", "\\N", " edges ", "", '"quoted"', 'one " only', "NULL", "null", "é 語 \u2028", "#x",
]


def test_tweet_files_lose_nothing(spark, scratch):
    at = datetime.datetime(2020, 5, 1, 12, 30, 0, 123456)
    rows = [(at, 9_007_199_254_740_993 + i, t) for i, t in enumerate(HARD_TEXTS)]
    path = os.path.join(scratch, "tweets")
    escaped.write_escaped(spark.createDataFrame(rows * 2, "created_at timestamp, id bigint, text string"), path)
    assert sorted(tuple(r) for r in typed.read_tweet_file(spark, path).collect()) == sorted(rows * 2)


def test_unreadable_times_and_ids_are_null(spark, scratch):
    path = os.path.join(scratch, "tweets")
    escaped.write_escaped(spark.createDataFrame([("noon", "x1", "kept"), (None, None, None)], "created_at string, id string, text string"), path)
    assert {tuple(r) for r in typed.read_tweet_file(spark, path).collect()} == {(None, None, "kept"), (None, None, None)}


def test_records_are_stacked_by_kind(spark):
    a, b = spark.createDataFrame([(1,)], "x int"), spark.createDataFrame([("t",)], "y string")
    assert sorted(map(tuple, typed.stack_records(a=a, b=b).collect())) == [("a", 1, None), ("b", None, "t")]


def test_covered_cases_give_the_panel_results(spark, data_root):
    folder = os.path.join(data_root, "odd")
    for rank in (panel.region_population, panel.rank_sum_of_max, panel.rank_max_per_million):
        once, repeated = (
            {r["region"]: r[-1] if "value" not in r else r["value"] for r in rank(rows).collect()}
            for rows in (jobs.covered_cases(spark, folder), jobs.country_panel(spark, folder))
        )
        assert once.keys() == repeated.keys()
        assert all(once[k] == repeated[k] or abs(once[k] - repeated[k]) <= 1e-9 * abs(once[k]) for k in once)


def test_readers_of_text_files(spark, scratch):
    with open(os.path.join(scratch, "rows.tsv"), "w", encoding="utf-8") as f:
        f.write("name\tn\na\t1\nb\t\n")
    with open(os.path.join(scratch, "rows.json"), "w", encoding="utf-8") as f:
        f.write('{"name": "a", "n": 1}\n{"name": "b"}\n')
    schema = "name string, n int"
    for read, name in ((readers.read_tsv, "rows.tsv"), (readers.read_json, "rows.json")):
        rows = read(spark, os.path.join(scratch, name), schema).collect()
        assert sorted(tuple(r) for r in rows) == [("a", 1), ("b", None)]
