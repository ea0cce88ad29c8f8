"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

A job reads the tables it needs with their fixed schemas, composes the
operators and returns the result as a lazy DataFrame; nothing is collected.
Jobs that write files put them in a fresh folder below the session's shared
checkpoint folder unless given ``out_dir``.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators import (
    accounts, geo, hashtags, history, panel, peaks, records, regions, relations, risk, series, snapshots, trends, volume,
)
from epiframe.plans import reports
from epiframe.session import new_output_dir
from epiframe.sources import feed, typed, writers
from epiframe.sources.tables import read_table, read_table_stream
from epiframe.streaming import broker, landing, live, upsert


# ---------------------------------------------------------------- inputs


def country_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Static attributes, one row per reported location."""
    return feed.flatten_country_stats(read_table(spark, folder, "country_feed"))


def daily_stats(spark: SparkSession, folder: str, metrics: list[str] | None = None) -> DataFrame:
    """Every daily element of the feed as a flat row, with all its fields or the named ones."""
    return feed.flatten_daily_stats(read_table(spark, folder, "country_feed"), metrics)


def cases(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned daily case rows."""
    return panel.clean_cases(daily_stats(spark, folder, panel.CASE_METRICS))


def cases_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned daily case rows with their region."""
    return panel.join_cases_regions(cases(spark, folder), read_table(spark, folder, "region_dict"))


def econ_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly economic rows with their region."""
    return panel.join_econ_regions(
        read_table(spark, folder, "economics"), read_table(spark, folder, "region_dict")
    )


def country_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel of regional daily rows paired with their country's economic rows."""
    return panel.join_cases_econ(cases_regions(spark, folder), econ_regions(spark, folder))


def covered_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Regional daily rows of the countries in the panel, not repeated per economic row."""
    return panel.covered_cases(cases_regions(spark, folder), econ_regions(spark, folder))


def rates(spark: SparkSession, folder: str) -> DataFrame:
    """Infection rate per country."""
    return geo.infection_rate(daily_stats(spark, folder, ["total_cases"]), country_stats(spark, folder))


def edges(spark: SparkSession, folder: str) -> DataFrame:
    """Directed land-border edges with two-letter codes."""
    return geo.border_edges(read_table(spark, folder, "borders"), read_table(spark, folder, "country_codes"))


def per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Logged tweets per date, unordered."""
    return volume.daily_counts(read_table(spark, folder, "tweet_log"))


def rate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day rate changes per country from the snapshots."""
    return snapshots.snapshot_rate_change(read_table(spark, folder, "snapshots"))


# ---------------------------------------------------------------- feed


def flatten_country_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row of static attributes per location of the feed."""
    return country_stats(spark, folder)


def flatten_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row per daily element of the feed, as reported."""
    return daily_stats(spark, folder)


def normalize_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Case records with one spelling for missing text and no row lacking an age group."""
    return volume.normalize_nulls(read_table(spark, folder, "case_records"))


# ---------------------------------------------------------------- regions and lookups


def region_members(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (region, member country) pairs of the region dictionary."""
    return regions.region_members(read_table(spark, folder, "region_dict"))


def assign_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each geotagged tweet with its place's region, or 'Country Not Found'."""
    return regions.assign_region(read_table(spark, folder, "tweets"), read_table(spark, folder, "region_dict"))


def filter_region(spark: SparkSession, folder: str) -> DataFrame:
    """The locations listed by the default region."""
    return regions.filter_region(country_stats(spark, folder), read_table(spark, folder, "region_dict"))


def with_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each location with its two-letter, three-letter and numeric codes."""
    return geo.with_country_codes(country_stats(spark, folder), read_table(spark, folder, "country_codes"))


def with_country_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct code carried by the snapshots with the country it names."""
    return geo.with_country_name(read_table(spark, folder, "snapshots"), read_table(spark, folder, "country_codes"))


def with_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Each location with the sorted list of its land neighbours."""
    return geo.with_neighbours(country_stats(spark, folder), read_table(spark, folder, "borders"))


def with_landlocked_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each location with landlocked and doubly-landlocked flags."""
    return geo.with_landlocked_flags(country_stats(spark, folder), read_table(spark, folder, "country_lists"))


# ---------------------------------------------------------------- panel


def clean_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Daily case metrics with missing values as zero and dateless rows removed."""
    return cases(spark, folder)


def join_cases_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned daily rows labelled with their region."""
    return cases_regions(spark, folder)


def join_econ_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly economic rows labelled with their region."""
    return econ_regions(spark, folder)


def join_cases_econ(spark: SparkSession, folder: str) -> DataFrame:
    """The country panel: daily rows paired with every economic row of the country."""
    return country_panel(spark, folder)


def region_population(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's population in millions, inferred from case ratios."""
    return panel.region_population(covered_cases(spark, folder))


def rank_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Regions ranked by mean daily new cases over the panel, highest first."""
    return panel.rank_by_metric(country_panel(spark, folder))


def rank_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Total cases of every regional daily row on the latest date."""
    return panel.rank_latest(cases_regions(spark, folder))


def rank_sum_of_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Regions ranked by the sum of country means of rounded daily new cases."""
    return panel.rank_sum_of_avg(covered_cases(spark, folder))


def rank_sum_of_max(spark: SparkSession, folder: str) -> DataFrame:
    """Regions ranked by the sum of country maxima of total cases."""
    return panel.rank_sum_of_max(covered_cases(spark, folder))


def rank_avg_per_million(spark: SparkSession, folder: str) -> DataFrame:
    """Regions ranked by summed country means of new cases per inferred million inhabitants."""
    return panel.rank_avg_per_million(covered_cases(spark, folder))


def rank_max_per_million(spark: SparkSession, folder: str) -> DataFrame:
    """Regions ranked by summed country maxima of total cases per inferred million inhabitants."""
    return panel.rank_max_per_million(covered_cases(spark, folder))


def gdp_change(spark: SparkSession, folder: str) -> DataFrame:
    """Regions ranked by the 2019-2020 change of GDP summed over the panel."""
    return panel.gdp_change(country_panel(spark, folder))


def normalized_daily_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and date, new cases per million inhabitants summed over countries."""
    return panel.normalized_daily_metric(cases_regions(spark, folder), country_stats(spark, folder))


def region_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart data: daily regional new cases before the cut-off, with a day index."""
    return panel.region_series(cases_regions(spark, folder))


def region_series_per_million(spark: SparkSession, folder: str) -> DataFrame:
    """Chart data: daily regional new cases per million inferred inhabitants."""
    return panel.region_series(cases_regions(spark, folder), country_panel(spark, folder), per_population=True)


def gdp_change_unweighted(spark: SparkSession, folder: str) -> DataFrame:
    """GDP change per region over the yearly economic rows, each country counted once per row."""
    return panel.gdp_change(econ_regions(spark, folder))


def metric_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Chart data: counts of daily new cases per million in ten equal-width bins."""
    return panel.metric_histogram(cases(spark, folder))


def region_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Chart data: each region's daily new cases per million in ten equal-width bins of its own range."""
    return panel.region_histogram(cases_regions(spark, folder))


def with_day_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned daily row with its day index from 1 January 2020."""
    return panel.with_day_index(cases(spark, folder))


# ---------------------------------------------------------------- peaks


def first_major_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's first major peak in daily new cases per million."""
    return peaks.first_major_peak(cases(spark, folder))


def country_peak_gdp(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's first-peak height beside its mean 2020 GDP per capita."""
    return peaks.country_peak_gdp(country_panel(spark, folder))


def region_gdp_peak_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, the correlation of GDP per capita with first-peak height."""
    return peaks.region_gdp_peak_correlation(country_peak_gdp(spark, folder))


def region_days_to_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, the mean days from 1 January 2020 to the first major peak."""
    return peaks.region_days_to_peak(covered_cases(spark, folder))


def grouped_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, the correlation of GDP per capita with the development index."""
    labelled = regions.with_region(country_stats(spark, folder), read_table(spark, folder, "region_dict"))
    return peaks.grouped_correlation(labelled)


# ---------------------------------------------------------------- borders


def border_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Directed land-border edges whose ends both have codes."""
    return edges(spark, folder)


def infection_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Largest cumulative cases as a percentage of population, per country."""
    return rates(spark, folder)


def rates_with_borders(spark: SparkSession, folder: str) -> DataFrame:
    """Each rated country paired with each of its land neighbours."""
    return geo.rates_with_borders(rates(spark, folder), edges(spark, folder))


def border_rate_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """The rate difference across every land border with rates at both ends."""
    r = rates(spark, folder)
    return geo.border_rate_deltas(geo.rates_with_borders(r, edges(spark, folder)), r)


def waterlocked_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Rated countries with no land-border edge."""
    return geo.waterlocked_countries(rates(spark, folder), edges(spark, folder))


def top_border_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest positive rate differences across land borders."""
    return geo.top_border_discrepancies(border_rate_deltas(spark, folder))


def top_landlocked(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest rates among landlocked countries."""
    return geo.top_landlocked(rates(spark, folder), read_table(spark, folder, "country_lists"))


def top_waterlocked(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest rates among water-locked countries."""
    return geo.top_waterlocked(waterlocked_countries(spark, folder))


def top_by_development_tier(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest rates in each development tier."""
    return geo.top_by_development_tier(rates(spark, folder), read_table(spark, folder, "country_lists"))


# ---------------------------------------------------------------- snapshots


def union_region_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The newest snapshot of each country of each regional feed."""
    return snapshots.union_region_feeds(read_table(spark, folder, "snapshots"))


def region_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, total and today's counts with today's share of the total."""
    return snapshots.region_totals(union_region_feeds(spark, folder))


def append_total_row(spark: SparkSession, folder: str) -> DataFrame:
    """The regional totals with a Total row appended."""
    return snapshots.append_total_row(region_totals(spark, folder))


def live_totals_report(spark: SparkSession, folder: str) -> DataFrame:
    """One refresh of the live regional table, stamped with the time of the data."""
    return snapshots.live_totals_report(read_table(spark, folder, "snapshots"))


def snapshot_rate_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, the change in daily rates between yesterday and today."""
    return rate_changes(spark, folder)


def region_rate_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, the mean infection-rate change of its countries."""
    return snapshots.region_rate_change(rate_changes(spark, folder), read_table(spark, folder, "region_dict"))


def rising_share(spark: SparkSession, folder: str) -> DataFrame:
    """The share of countries whose infection rate is rising."""
    return snapshots.rising_share(rate_changes(spark, folder))


def rate_change_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """The countries with the largest and smallest change of each rate."""
    return snapshots.rate_change_extremes(rate_changes(spark, folder), read_table(spark, folder, "region_dict"))


# ---------------------------------------------------------------- tweet volume and cases


def tweets_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Logged tweets per date, in date order."""
    return volume.tweets_per_day(read_table(spark, folder, "tweet_log"))


def busiest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Dates ranked by logged tweets."""
    return volume.busiest_days(per_day(spark, folder))


def peak_day(spark: SparkSession, folder: str) -> DataFrame:
    """The date with the most logged tweets."""
    return volume.peak_day(per_day(spark, folder))


def peak_day_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Logged tweets per hour on the busiest date."""
    log = read_table(spark, folder, "tweet_log")
    return volume.peak_day_by_hour(log, volume.peak_day(volume.daily_counts(log)))


def tweets_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Logged tweets per two-digit month."""
    return volume.tweets_per_month(read_table(spark, folder, "tweet_log"))


def current_day_count(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets on the latest complete day."""
    return volume.current_day_count(per_day(spark, folder))


def previous_day_count(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets on the day before the latest complete day."""
    return volume.previous_day_count(per_day(spark, folder))


def week_average_count(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily tweets over the week before the current day."""
    return volume.week_average_count(per_day(spark, folder))


def month_average_count(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily tweets over the thirty days before the current day."""
    return volume.month_average_count(per_day(spark, folder))


def discussion_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Discussion up or down against the peak, month, week and previous day."""
    return volume.discussion_trend(per_day(spark, folder))


def cases_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Daily case counts of each single age band, ranked within the band."""
    return volume.cases_by_band(read_table(spark, folder, "case_records"))


def filter_age_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Case records of the ages 0 to 29."""
    return volume.filter_age_groups(read_table(spark, folder, "case_records"))


def cases_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Case records of ages 0 to 29 per report date, newest first."""
    return volume.cases_per_day(filter_age_groups(spark, folder))


# ---------------------------------------------------------------- hashtags


def extract_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The hashtags typed in each tweet's text."""
    return hashtags.extract_hashtags(read_table(spark, folder, "tweets"))


def tweet_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Each geotagged tweet's lower-cased hashtags and place country."""
    return hashtags.tweet_hashtags(read_table(spark, folder, "tweets"))


def topic_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The tweets' hashtags on the topic, found once and stored, as the jobs below need them twice."""
    found = hashtags.topic_tags(hashtags.used_tags(read_table(spark, folder, "tweets")), read_table(spark, folder, "topic_terms"))
    stored = new_output_dir(spark, "topic_tags")
    found.write.parquet(stored)
    return spark.read.schema("hashtag string").parquet(stored)


def filter_topic_tweets(spark: SparkSession, folder: str, topic: DataFrame | None = None) -> DataFrame:
    """Tweets with two or more hashtags, one of them on the topic."""
    return hashtags.filter_topic_tweets(read_table(spark, folder, "tweets"), read_table(spark, folder, "topic_terms"), topic)


def exclude_topic_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The non-topic hashtags of topic tweets, one row per occurrence."""
    topic = topic_tags(spark, folder)
    return hashtags.exclude_topic_tags(filter_topic_tweets(spark, folder, topic), read_table(spark, folder, "topic_terms"), topic)


def cooccurring_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Non-topic hashtags of topic tweets counted, largest first."""
    return hashtags.largest_first(cooccurring_counts(spark, folder))


def cooccurring_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-topic hashtags of topic tweets counted, unordered."""
    topic = topic_tags(spark, folder)
    return hashtags.counts_beside_topic(filter_topic_tweets(spark, folder, topic), topic)


def region_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag occurrences per region, unordered."""
    return hashtags.region_hashtag_counts(read_table(spark, folder, "tweets"), read_table(spark, folder, "region_dict"))


def hashtags_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag occurrences per region, largest first."""
    return hashtags.hashtags_by_region(read_table(spark, folder, "tweets"), read_table(spark, folder, "region_dict"))


def top_hashtags_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """The nine ranked hashtag lists, computed but not written."""
    return hashtags.top_hashtags_per_region(
        region_hashtag_counts(spark, folder), read_table(spark, folder, "region_dict")
    )


def approx_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate heavy-hitter hashtag counts per region from bounded sketches."""
    return hashtags.approx_top_hashtags(read_table(spark, folder, "tweets"), read_table(spark, folder, "region_dict"))


# ---------------------------------------------------------------- profiles and typed records


def region_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per region from the feed, 2020 economics and the current snapshots."""
    current = snapshots.union_region_feeds(read_table(spark, folder, "snapshots"))
    return panel.region_profile(
        country_stats(spark, folder),
        daily_stats(spark, folder, ["total_cases", "total_deaths"]),
        read_table(spark, folder, "economics"),
        current,
        read_table(spark, folder, "region_dict"),
    )


def country_records(spark: SparkSession, folder: str) -> DataFrame:
    """Country records converted field by field to their declared types."""
    return typed.country_records(country_stats(spark, folder), daily_stats(spark, folder, ["total_cases", "total_deaths"]))


# ---------------------------------------------------------------- questions across tables


def region_totals_history(spark: SparkSession, folder: str) -> DataFrame:
    """Daily closing totals and growth per region from the live snapshots."""
    return history.region_totals_history(read_table(spark, folder, "snapshots"))


def reconcile_live_with_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Cases and deaths of the live snapshots beside those of the daily feed, per country."""
    return history.reconcile_live_with_feed(
        read_table(spark, folder, "snapshots"), read_table(spark, folder, "country_codes"),
        daily_stats(spark, folder, ["total_cases", "total_deaths"]), country_stats(spark, folder),
        read_table(spark, folder, "region_dict"),
    )


def discussion_after_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of daily young cases with the tweets of the following two weeks."""
    return relations.discussion_after_cases(read_table(spark, folder, "case_records"), read_table(spark, folder, "tweet_log"))


def gdp_infection_relationship(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of GDP and infections per head across countries and regions, with its significance."""
    return relations.gdp_infection_relationship(
        country_stats(spark, folder), daily_stats(spark, folder, ["total_cases"]),
        read_table(spark, folder, "economics"), read_table(spark, folder, "region_dict"),
    )


def best_handled_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Infections per million and GDP change of each region, and how many regions did better in both."""
    return relations.best_handled_regions(
        country_stats(spark, folder), daily_stats(spark, folder, ["total_cases"]),
        read_table(spark, folder, "economics"), read_table(spark, folder, "region_dict"),
    )


def case_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of severe cases by age group, sex and ethnicity, with all subtotals."""
    return records.case_severity(read_table(spark, folder, "case_records"))


def nowcast_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Cases that began on each day, corrected for those not reported yet."""
    return records.nowcast_cases(read_table(spark, folder, "case_records"))


def death_risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Odds ratios of dying by age, sex, ethnicity and prior condition, each adjusted for the others."""
    return risk.death_risk_factors(read_table(spark, folder, "case_records"))


def influential_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts scored by how much they are mentioned by accounts that are much mentioned themselves."""
    return accounts.influential_accounts(read_table(spark, folder, "tweets"))


def forecast_new_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Expected new cases of each location for the two weeks after its last report."""
    return series.forecast_new_cases(daily_stats(spark, folder, ["new_cases"]))


def repair_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """An unbroken daily series of cases and deaths per location."""
    return series.repair_daily_series(daily_stats(spark, folder, ["total_cases", "total_deaths"]))


def emerging_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The hashtags whose share of use rose most clearly, per region and week."""
    return trends.emerging_hashtags(read_table(spark, folder, "tweets"), read_table(spark, folder, "region_dict"))


def hashtag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """How much more often every two hashtags meet than by chance."""
    return trends.hashtag_pairs(read_table(spark, folder, "tweets"))


def locate_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Country and region of every tweet, from its place or its author's other tweets."""
    return trends.locate_tweets(read_table(spark, folder, "tweets"), read_table(spark, folder, "region_dict"))


# ---------------------------------------------------------------- sinks


def write_by_country(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-country TSV and JSON folders of the daily rows, summarised from what was written."""
    return writers.write_by_country(daily_stats(spark, folder), out_dir or new_output_dir(spark, "by_country"))


def write_top_csv(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 100) -> DataFrame:
    """The 100 largest co-occurring hashtag counts written as timestamped headerless CSV."""
    out = out_dir or new_output_dir(spark, "top_csv")
    return writers.write_top_csv(cooccurring_counts(spark, folder), out, k, prefix="cooccurring_hashtags")


def write_bucketed(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The 2020 panel stored as a bucketed catalog table, read back, then dropped."""
    rows = reports.first_peak_table(country_panel(spark, folder))
    return writers.write_bucketed(rows, table or f"panel_2020_{uuid.uuid4().hex[:12]}")


def write_by_date(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The tweet log stored as date-partitioned Parquet and read back."""
    out = out_dir or new_output_dir(spark, "tweet_log_by_date")
    return writers.write_by_date(read_table(spark, folder, "tweet_log"), out)


def write_single_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Monthly tweet counts written as one CSV file and read back."""
    out = out_dir or new_output_dir(spark, "tweets_per_month")
    return writers.write_single_csv(
        tweets_per_month(spark, folder), out, order=[F.col("tweets").desc(), F.col("months").asc()]
    )


def top_hashtags_per_region(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 100) -> DataFrame:
    """Write each region's top-k list partitioned by region and the overall list as timestamped CSV."""
    out = out_dir or new_output_dir(spark, "top_hashtags")
    by_region = region_hashtag_counts(spark, folder)
    # At most nine lists of k rows: checkpointed once, so the tweets are scanned once for both outputs.
    ranked = hashtags.top_hashtags_per_region(by_region, read_table(spark, folder, "region_dict"), k).checkpoint()
    regional_dir = posixpath.join(out, "regions")
    ranked.where(F.col("scope") != "all").write.partitionBy("scope").parquet(regional_dir)
    overall = writers.write_top_csv(ranked.where(F.col("scope") == "all"), out, k, prefix="top_hashtags_all")
    regional = spark.read.schema(ranked.schema).parquet(regional_dir).select("scope", "rank", "hashtag", "n")
    return overall.select(F.lit("all").alias("scope"), "rank", "hashtag", "n").unionByName(regional)


# ---------------------------------------------------------------- reports


def region_ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """The eight regional rankings of infections and GDP change, stacked."""
    return reports.region_ranking_report(country_panel(spark, folder))


def border_report(spark: SparkSession, folder: str) -> DataFrame:
    """The six top-five lists about rates across borders, stacked."""
    return reports.border_report(rates(spark, folder), edges(spark, folder), read_table(spark, folder, "country_lists"))


def discussion_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily tweets, trend lines and daily young-age cases, stacked."""
    return reports.discussion_trend_report(per_day(spark, folder), read_table(spark, folder, "case_records"))


def peak_discussion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest months, days and hours, ranked and stacked."""
    return reports.peak_discussion_report(read_table(spark, folder, "tweet_log"))


def rising_rates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rate change per region, share rising and extremes, stacked."""
    return reports.rising_rates_report(rate_changes(spark, folder), read_table(spark, folder, "region_dict"))


def hashtag_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hashtags per region and beside topic tags; every list is also written as files."""
    out = out_dir or new_output_dir(spark, "hashtag_report")
    by_region = top_hashtags_per_region(spark, folder, posixpath.join(out, "by_region"))
    with_topic = writers.write_top_csv(cooccurring_counts(spark, folder), out, 100, prefix="with_topic")
    return by_region.select(F.lit("by_region").alias("section"), "scope", "rank", "hashtag", "n").unionByName(
        with_topic.select(F.lit("with_topic").alias("section"), F.lit("all").alias("scope"), "rank", "hashtag", "n")
    )


def first_peak_report(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Correlation and days to peak per region, reading the 2020 panel from a bucketed table.

    The table is dropped afterwards; the small result is checkpointed first.
    """
    the_panel = country_panel(spark, folder)
    name = table or f"panel_2020_{uuid.uuid4().hex[:12]}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    try:
        writers.save_bucketed(reports.first_peak_table(the_panel), name)
        return reports.first_peak_report(spark.table(name), the_panel).checkpoint(eager=True)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


# ---------------------------------------------------------------- streaming


def _stream_dirs(spark: SparkSession, label: str, out_dir: str | None) -> tuple[str, str]:
    """Output and checkpoint folders of one streaming run."""
    out = out_dir or new_output_dir(spark, label)
    return posixpath.join(out, "output"), posixpath.join(out, "checkpoint")


def live_region_totals(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Process every snapshot file present, then return the live table (runs with ``availableNow``)."""
    output, checkpoint = _stream_dirs(spark, "live_totals", out_dir)
    q = live.live_region_totals(
        read_table_stream(spark, folder, "snapshots"), output, checkpoint, {"availableNow": True}
    )
    q.awaitTermination()
    return live.read_live_totals(spark, output)


def live_rate_change(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Day-over-day rate changes kept by a streaming query over all snapshot files present."""
    output, checkpoint = _stream_dirs(spark, "live_rate_change", out_dir)
    q = live.live_rate_change(read_table_stream(spark, folder, "snapshots"), output, checkpoint, {"availableNow": True})
    q.awaitTermination()
    return live.read_live_rate_change(spark, output)


def live_hashtag_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-region hashtag counts kept by a streaming query over all tweet files present."""
    output, checkpoint = _stream_dirs(spark, "live_hashtags", out_dir)
    q = live.live_hashtag_counts(
        read_table_stream(spark, folder, "tweets"),
        read_table(spark, folder, "region_dict"),
        output,
        checkpoint,
        {"availableNow": True},
    )
    q.awaitTermination()
    return live.read_live_hashtag_counts(spark, output)


def relay_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every covid-snapshots record relayed with text key and value, read back from the sink."""
    output, checkpoint = _stream_dirs(spark, "relay", out_dir)
    q = broker.relay_stream(
        broker.broker_stream(spark, "parquet", folder=folder),
        checkpoint,
        sink_format="parquet",
        sink_options={"path": output},
        trigger={"availableNow": True},
    )
    q.awaitTermination()
    return spark.read.parquet(output).select("partition", "offset", "topic", "key", "value")


def tail_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every broker record with text key and value, read back from the sink."""
    output, checkpoint = _stream_dirs(spark, "tail", out_dir)
    q = broker.tail_stream(
        broker.broker_stream(spark, "parquet", folder=folder),
        checkpoint,
        sink_format="parquet",
        sink_options={"path": output},
        trigger={"availableNow": True},
    )
    q.awaitTermination()
    return spark.read.parquet(output).select("topic", "partition", "offset", "key", "value")


def publish_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each non-empty line of raw tweet text published as a keyless record, read back."""
    target = out_dir or new_output_dir(spark, "lines")
    broker.publish_lines(read_table(spark, folder, "broker_records"), sink_format="parquet", path=target)
    return spark.read.parquet(target).select("topic", "key", "value")


def live_publish_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Lines of raw tweet text published by a streaming query over all record files present, read back."""
    output, checkpoint = _stream_dirs(spark, "live_lines", out_dir)
    q = broker.live_publish_lines(
        broker.broker_stream(spark, "parquet", folder=folder),
        checkpoint,
        sink_format="parquet",
        sink_options={"path": output},
        trigger={"availableNow": True},
    )
    q.awaitTermination()
    return spark.read.schema("topic string, key string, value string").parquet(output)


def land_live_snapshots(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every live snapshot message landed by a streaming query over all record files present, with its status."""
    output, checkpoint = _stream_dirs(spark, "landed", out_dir)
    q = landing.land_live_snapshots(
        broker.broker_stream(spark, "parquet", folder=folder), output, checkpoint, trigger={"availableNow": True}
    )
    q.awaitTermination()
    accepted = landing.read_accepted(spark, output).withColumn("status", F.lit("accepted"))
    rejected = landing.read_quarantine(spark, output).select("partition", "offset", F.lit("rejected").alias("status"))
    rows = accepted.unionByName(rejected, allowMissingColumns=True)
    return rows.select("partition", "offset", "status", "country", "updated", "cases")


def upsert_latest_snapshots(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """The snapshots merged into a current-state table, newest per country."""
    target = table_dir or new_output_dir(spark, "current_snapshots")
    upsert.upsert_latest_snapshots(spark, target, read_table(spark, folder, "snapshots"))
    return upsert.read_current(spark, target)
