"""Which traits of a case raise the risk of dying, the other traits held equal."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.operators.records import known_or_unknown
from epiframe.session import stored

FACTORS = ["age_group", "sex", "race_ethnicity_combined", "medcond_yn"]


def _baseline_last(levels: list) -> list[str]:
    """Names of a factor's levels; the one that the others are compared with comes last.

    That is the most frequent level, the first by name of several; unknown traits only
    where nothing else occurs.
    """
    return [r["level"] for r in sorted(levels, key=lambda r: (r["level"] != "Unknown", r["cases"], [-ord(c) for c in r["level"]] + [1]))]


def _log_odds(patterns: DataFrame, order: dict[str, list[str]], cases: int) -> dict[tuple[str, str], float]:
    """Coefficient of every level of the factors in ``order``, fitted to counted patterns of traits."""
    found = {(f, names[-1]): 0.0 for f, names in order.items()}
    varied = [f for f, names in order.items() if len(names) > 1]
    if not varied:
        return found
    outcomes = F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("deaths").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("cases") - F.col("deaths")).cast("double").alias("weight")),
    )
    rows = patterns.select(*varied, F.explode(outcomes).alias("o")).select(*varied, "o.*").where("weight > 0")
    numbers, flags = [f"{f}_number" for f in varied], [f"{f}_flags" for f in varied]
    for f, number in zip(varied, numbers):
        rows = StringIndexerModel.from_labels(order[f], f, number).transform(rows)
    rows = OneHotEncoder(inputCols=numbers, outputCols=flags).fit(rows).transform(rows)
    # The penalty is stated per case, so half the sum of squares stands beside the summed loss.
    model = LogisticRegression(
        featuresCol="features", weightCol="weight", regParam=1 / cases, standardization=False, tol=1e-14, maxIter=1000
    ).fit(VectorAssembler(inputCols=flags, outputCol="features").transform(rows))
    names = [(f, name) for f in varied for name in order[f][:-1]]
    return found | dict(zip(names, model.coefficients.toArray().tolist()))


def death_risk_factors(case_records: DataFrame) -> DataFrame:
    """Cases, deaths and adjusted odds ratio of every level of each trait.

    A logistic model explains death by all traits together, so a level's odds ratio compares
    it with the most frequent level of its trait among cases that are otherwise alike. A
    ridge penalty keeps levels with few cases from running to extremes. Only cases whose
    outcome is known count. Where all of them ended alike, there are no odds ratios.

    The cases are counted per combination of traits first; the model reads these counts.
    Its coefficients, one for each level, are what comes to the driver.
    """
    known = case_records.where(F.col("death_yn").isin("Yes", "No"))
    counts = [F.count("*").alias("cases"), F.count_if(F.col("death_yn") == "Yes").alias("deaths")]
    patterns = stored(known.groupBy(*[known_or_unknown(f).alias(f) for f in FACTORS]).agg(*counts), "trait_patterns")
    pairs = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in FACTORS])
    levels = patterns.select(F.explode(pairs).alias("p"), "cases", "deaths").groupBy("p.factor", "p.level").agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths")
    ).collect()
    order = {f: _baseline_last(own) for f in FACTORS if (own := [r for r in levels if r["factor"] == f])}
    cases, deaths = (sum(r[c] for r in levels if r["factor"] == FACTORS[0]) for c in ("cases", "deaths"))
    log_odds = _log_odds(patterns, order, cases) if 0 < deaths < cases else {}
    rows = [(*r, log_odds.get((r["factor"], r["level"]))) for r in levels]
    found = case_records.sparkSession.createDataFrame(rows, "factor string, level string, cases bigint, deaths bigint, log_odds double")
    return found.select("factor", "level", "cases", "deaths", F.exp("log_odds").alias("odds_ratio"))
