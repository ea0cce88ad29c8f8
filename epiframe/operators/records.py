"""Case records: how severe cases were, and how many of the latest ones are still to be reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAITS = ["age_group", "sex", "race_ethnicity_combined"]
UNKNOWN_SPELLINGS = ["", "NULL", "null", "Missing", "Unknown", "NA"]
OUTCOMES = {"hosp_pct": "hosp_yn", "icu_pct": "icu_yn", "death_pct": "death_yn"}

CASE_SEVERITY_SQL = """
WITH known AS (
  SELECT CASE WHEN age_group IS NULL OR age_group IN ('', 'NULL', 'null', 'Missing', 'NA') THEN 'Unknown' ELSE age_group END AS a,
         CASE WHEN sex IS NULL OR sex IN ('', 'NULL', 'null', 'Missing', 'NA') THEN 'Unknown' ELSE sex END AS s,
         CASE WHEN race_ethnicity_combined IS NULL OR race_ethnicity_combined IN ('', 'NULL', 'null', 'Missing', 'NA')
              THEN 'Unknown' ELSE race_ethnicity_combined END AS e,
         hosp_yn, icu_yn, death_yn
  FROM case_records)
SELECT a AS age_group, s AS sex, e AS race_ethnicity_combined, count(*) AS cases,
       100.0 * count(*) FILTER (hosp_yn = 'Yes') / nullif(count(*) FILTER (hosp_yn IN ('Yes', 'No')), 0) AS hosp_pct,
       100.0 * count(*) FILTER (icu_yn = 'Yes') / nullif(count(*) FILTER (icu_yn IN ('Yes', 'No')), 0) AS icu_pct,
       100.0 * count(*) FILTER (death_yn = 'Yes') / nullif(count(*) FILTER (death_yn IN ('Yes', 'No')), 0) AS death_pct
FROM known GROUP BY CUBE (a, s, e)
"""

NOWCAST_CASES_SQL = """
WITH kept AS (
  SELECT onset_dt, cdc_report_dt - onset_dt AS delay FROM case_records WHERE onset_dt <= cdc_report_dt),
ends AS (SELECT max(onset_dt + delay::INTEGER) AS t, max(delay) AS d FROM kept),
growth AS (
  SELECT j, coalesce(count(*) FILTER (delay <= j) / nullif(count(*) FILTER (delay <= j - 1), 0), 1.0) AS g
  FROM ends, UNNEST(range(1, d + 1)) AS u(j) LEFT JOIN kept ON onset_dt <= t - j::INTEGER GROUP BY j),
days AS (SELECT onset_dt, count(*) AS reported FROM kept GROUP BY onset_dt),
completed AS (
  SELECT onset_dt, reported, 1 / coalesce((SELECT product(g) FROM growth WHERE j > t - onset_dt), 1) AS completeness
  FROM days, ends)
SELECT onset_dt, reported, completeness, CASE WHEN completeness >= 0.1 THEN reported / completeness END AS expected FROM completed
"""


def known_or_unknown(column: str) -> Column:
    """The value, every spelling of a missing or unknown one as ``Unknown``."""
    value = F.col(column)
    return F.when(value.isNull() | value.isin(UNKNOWN_SPELLINGS), F.lit("Unknown")).otherwise(value)


def case_severity(case_records: DataFrame) -> DataFrame:
    """Share of cases that led to hospital, intensive care or death, for every combination of traits and all subtotals.

    A trait that a subtotal sums over is null; unknown traits read ``Unknown``, so the two
    can't be mixed up. Shares are over the cases whose outcome is known. The records are
    counted per combination once, and the subtotals add these counts up.
    """
    sums = [F.count("*").alias("cases")]
    for share, column in OUTCOMES.items():
        sums += [F.count_if(F.col(column) == "Yes").alias(f"{share}_yes"), F.count_if(F.col(column).isin("Yes", "No")).alias(f"{share}_all")]
    counted = case_records.groupBy(*[known_or_unknown(t).alias(t) for t in TRAITS]).agg(*sums)
    totals = counted.cube(*TRAITS).agg(*[F.sum(c).alias(c) for c in counted.columns if c not in TRAITS])
    # Without records the cube still has its total row.
    return totals.where("cases is not null").select(
        *TRAITS, "cases", *[(F.lit(100) * F.try_divide(f"{s}_yes", f"{s}_all")).alias(s) for s in OUTCOMES]
    )


def nowcast_cases(case_records: DataFrame, min_complete: float = 0.1) -> DataFrame:
    """Cases that began on each day: those reported, and those to expect once all reports are in.

    How the number of reported cases grew from one day of delay to the next is measured on
    all earlier days for which that delay has passed. The growth still ahead of a day gives
    its ``completeness``. ``expected`` is null where that is under ``min_complete``.

    The records are counted per day and delay; each count adds to the growth factors of a
    span of delays, which running sums turn into one factor per delay.
    """
    delay = F.datediff("cdc_report_dt", "onset_dt")
    counts = case_records.where("onset_dt <= cdc_report_dt").groupBy("onset_dt", delay.alias("delay")).agg(F.count("*").alias("n"))
    last = counts.agg(F.struct(F.max(F.date_add("onset_dt", F.col("delay"))).alias("latest"), F.max("delay").alias("longest"))).scalar()
    aged = counts.withColumn("age", F.datediff(last["latest"], F.col("onset_dt")))

    def steps(begin: Column, side: str) -> DataFrame:
        # A count takes part in the factors from ``begin`` up to its day's age.
        ends = F.array(F.struct(begin.alias("j"), F.col("n").alias("n")), F.struct((F.col("age") + 1).alias("j"), (-F.col("n")).alias("n")))
        spans = aged.where(begin <= F.col("age")).select(F.explode(ends).alias("e"))
        return spans.groupBy("e.j").agg(F.sum("e.n").alias(side))

    reached = steps(F.greatest(F.col("delay"), F.lit(1)), "reached")
    before = steps(F.col("delay") + 1, "before")
    delays = case_records.sparkSession.range(1).select(last["longest"].alias("longest")).where("longest > 0")
    delays = delays.select(F.explode(F.sequence(F.lit(1), F.col("longest"))).alias("j"))
    upward, downward = Window.orderBy("j"), Window.orderBy(F.col("j").desc())
    sums = delays.join(reached, "j", "left").join(before, "j", "left").select(
        "j", *[F.sum(F.coalesce(c, F.lit(0))).over(upward).alias(c) for c in ("reached", "before")]
    )
    ahead = F.sum(F.ln(F.coalesce(F.try_divide("reached", "before"), F.lit(1.0)))).over(downward)
    growth = sums.select((F.col("j") - 1).alias("age"), F.exp(-ahead).alias("completeness"))
    days = aged.groupBy("onset_dt", "age").agg(F.sum("n").alias("reported"))
    rows = days.join(growth, "age", "left").fillna(1.0, ["completeness"])
    expected = F.when(F.col("completeness") >= min_complete, F.col("reported") / F.col("completeness"))
    return rows.select("onset_dt", "reported", "completeness", expected.alias("expected"))
