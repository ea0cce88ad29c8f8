"""Infection rates across land borders, and country lookups.

The border lists, code table and named country lists are small dimension
tables. They are exploded into relations and joined with plain equi-joins;
Spark broadcasts them while its size estimate says they are small and
shuffles otherwise. Top-k lists use ``row_number`` windows, which Spark
turns into a per-partition limit ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIER_LISTS = ["development_first", "development_second", "development_third"]


def border_edges(borders: DataFrame, codes: DataFrame, symmetric: bool = False) -> DataFrame:
    """Distinct directed land-border edges whose both ends have a two-letter code.

    A missing reverse edge is not added unless ``symmetric`` is set, in which
    case every edge also stands for its reverse.
    """
    edges = borders.select("country", F.explode("borders").alias("border_country")).where(
        F.col("border_country").isNotNull()
    )
    if symmetric:
        edges = edges.unionByName(
            edges.select(F.col("border_country").alias("country"), F.col("country").alias("border_country"))
        )
    edges = edges.distinct()
    own = codes.select("country", F.col("alpha2").alias("country_code"))
    other = codes.select(
        F.col("country").alias("border_country"), F.col("alpha2").alias("border_code")
    )
    return edges.join(own, "country").join(other, "border_country").select(
        "country", "border_country", "country_code", "border_code"
    )


def infection_rate(daily: DataFrame, stats: DataFrame) -> DataFrame:
    """Per country, ``max(total_cases) * 100 / population``, half up to 3 decimals.

    The rate is a ``decimal(5,3)`` percentage; it is null without cases, with
    a zero population, or when it does not fit (100 or more).
    """
    peak = daily.groupBy("country").agg(F.max("total_cases").alias("max_cases"))
    pop = stats.where(F.col("population").isNotNull()).select("country", "population")
    raw = F.try_divide(F.col("max_cases") * F.lit(100.0), F.col("population"))
    return peak.join(pop, "country").select(
        "country", F.round(raw, 3).try_cast("decimal(5,3)").alias("rate")
    )


def rates_with_borders(rates: DataFrame, edges: DataFrame) -> DataFrame:
    """Each rated country once per edge leaving it, or once with a null neighbour."""
    return rates.join(edges.select("country", "border_country"), "country", "left").select(
        "country", "rate", "border_country"
    )


def border_rate_deltas(pairs: DataFrame, rates: DataFrame) -> DataFrame:
    """Per edge whose neighbour has a rate: ``delta = rate - border_rate``, exact in decimal."""
    neighbour = rates.select(
        F.col("country").alias("border_country"), F.col("rate").alias("border_rate")
    )
    return pairs.where(F.col("border_country").isNotNull()).join(neighbour, "border_country").select(
        "country",
        "border_country",
        "rate",
        "border_rate",
        (F.col("rate") - F.col("border_rate")).cast("decimal(6,3)").alias("delta"),
    )


def waterlocked_countries(rates: DataFrame, edges: DataFrame) -> DataFrame:
    """Rated countries with no outgoing land-border edge."""
    return rates.join(edges.select("country"), "country", "left_anti").select("country", "rate")


def _top(df: DataFrame, value: str, k: int, *ties: str, by: str | None = None) -> DataFrame:
    order = [F.col(value).desc(), *[F.col(t).asc() for t in ties]]
    window = Window.partitionBy(by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


def top_border_discrepancies(deltas: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` neighbouring pairs with the largest positive rate difference."""
    top = _top(deltas.where(F.col("delta") > 0), "delta", k, "country", "border_country")
    return top.select("rank", "country", "border_country", "delta")


def _listed(lists: DataFrame, name: str) -> DataFrame:
    return (
        lists.where(F.col("list_name") == name)
        .select(F.explode("countries").alias("country"))
        .where(F.col("country").isNotNull())
        .distinct()
    )


def top_landlocked(rates: DataFrame, lists: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` landlocked countries with the highest rates."""
    rated = rates.where(F.col("rate").isNotNull()).join(_listed(lists, "landlocked"), "country", "left_semi")
    return _top(rated, "rate", k, "country").select("rank", "country", "rate")


def top_waterlocked(waterlocked: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` water-locked countries with the highest rates."""
    return _top(waterlocked.where(F.col("rate").isNotNull()), "rate", k, "country").select(
        "rank", "country", "rate"
    )


def top_by_development_tier(rates: DataFrame, lists: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest rates within each human-development tier."""
    tiers = (
        lists.where(F.col("list_name").isin(*TIER_LISTS))
        .select(F.col("list_name").alias("tier"), F.explode("countries").alias("country"))
        .where(F.col("country").isNotNull())
        .distinct()
    )
    rated = tiers.join(rates.where(F.col("rate").isNotNull()), "country")
    return _top(rated, "rate", k, "country", by="tier").select("tier", "rank", "country", "rate")


def with_country_codes(stats: DataFrame, codes: DataFrame) -> DataFrame:
    """Each reported location with its two-letter, three-letter and numeric codes."""
    return stats.select("country").join(codes, "country", "left").select(
        "country", "alpha2", "alpha3", "numeric"
    )


def with_country_name(snapshots: DataFrame, codes: DataFrame, digits_first: bool = False) -> DataFrame:
    """Resolve the distinct codes carried by snapshots to country names.

    Two characters are matched to ``alpha2``, three letters to ``alpha3`` and
    digits only to ``numeric`` (leading zeros ignored), exactly and
    case-sensitively; any other form, or no match, gives a null name. With
    ``digits_first`` a code of digits only is always read as a numeric code,
    so two-digit numeric codes resolve too.
    """
    info = F.col("countryInfo")
    code_texts = (
        snapshots.select(
            F.explode(F.array(info["iso2"], info["iso3"], info["_id"].cast("string"))).alias("code")
        )
        .where(F.col("code").isNotNull())
        .distinct()
    )
    digits = F.col("code").rlike("^[0-9]+$")
    kind = (
        F.when(F.length("code") == 2, F.lit("alpha2"))
        .when(F.col("code").rlike("^[A-Za-z]{3}$"), F.lit("alpha3"))
        .when(digits, F.lit("numeric"))
    )
    if digits_first:
        kind = F.when(digits, F.lit("numeric")).otherwise(kind)
    typed = code_texts.withColumn("kind", kind).withColumn(
        "lookup",
        F.when(F.col("kind") == "numeric", F.col("code").try_cast("decimal(38,0)").cast("string"))
        .otherwise(F.col("code")),
    )
    keyed = codes.select(
        "country",
        F.explode(
            F.array(
                F.struct(F.lit("alpha2").alias("kind"), F.col("alpha2").alias("lookup")),
                F.struct(F.lit("alpha3").alias("kind"), F.col("alpha3").alias("lookup")),
                F.struct(F.lit("numeric").alias("kind"), F.col("numeric").cast("string").alias("lookup")),
            )
        ).alias("k"),
    ).select("country", "k.kind", "k.lookup").where(F.col("lookup").isNotNull())
    names = keyed.groupBy("kind", "lookup").agg(F.min("country").alias("name"))
    return typed.join(names, ["kind", "lookup"], "left").select("code", "name")


def with_neighbours(stats: DataFrame, borders: DataFrame) -> DataFrame:
    """Each reported location with the sorted distinct names of its neighbours.

    An empty border list gives an empty array, a location with no border row a null.
    """
    lists = borders.select(
        "country",
        F.array_sort(F.array_distinct(F.filter("borders", lambda b: b.isNotNull()))).alias("neighbours"),
    )
    return stats.select("country").join(lists, "country", "left").select("country", "neighbours")


def with_landlocked_flags(stats: DataFrame, lists: DataFrame) -> DataFrame:
    """Each reported location with landlocked and doubly-landlocked flags, never null."""
    flags = (
        lists.where(F.col("list_name").isin("landlocked", "doubly_landlocked"))
        .select("list_name", F.explode("countries").alias("country"))
        .where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.max(F.col("list_name") == "landlocked").alias("landlocked"),
            F.max(F.col("list_name") == "doubly_landlocked").alias("doubly_landlocked"),
        )
    )
    return stats.select("country").join(flags, "country", "left").select(
        "country",
        F.coalesce("landlocked", F.lit(False)).alias("landlocked"),
        F.coalesce("doubly_landlocked", F.lit(False)).alias("doubly_landlocked"),
    )
