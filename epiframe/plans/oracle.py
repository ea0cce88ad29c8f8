"""Oracle SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Keys are query names, values SQL over the input tables registered as views
under their own names. Queries that are approximate or repair invalid UTF-8 have
no entry; they are checked against exact counts and a plain Python decoding.
"""

from __future__ import annotations

from epiframe.operators import (
    geo_sql, hashtags_sql, history, panel_sql, peaks_sql, records, relations, series, snapshots_sql, trends, volume_sql,
)
from epiframe.plans import reports_sql

ORACLE_SQL = {
    "flatten_country_stats": panel_sql.FLATTEN_COUNTRY_STATS_SQL,
    "flatten_daily_stats": panel_sql.FLATTEN_DAILY_STATS_SQL,
    "clean_cases": panel_sql.CLEAN_CASES_SQL,
    "with_day_index": panel_sql.WITH_DAY_INDEX_SQL,
    "join_cases_regions": panel_sql.JOIN_CASES_REGIONS_SQL,
    "join_econ_regions": panel_sql.JOIN_ECON_REGIONS_SQL,
    "join_cases_econ": panel_sql.JOIN_CASES_ECON_SQL,
    "region_population": panel_sql.REGION_POPULATION_SQL,
    "rank_by_metric": panel_sql.RANK_BY_METRIC_SQL,
    "rank_latest": panel_sql.RANK_LATEST_SQL,
    "rank_sum_of_avg": panel_sql.RANK_SUM_OF_AVG_SQL,
    "rank_sum_of_max": panel_sql.RANK_SUM_OF_MAX_SQL,
    "rank_avg_per_million": panel_sql.RANK_AVG_PER_MILLION_SQL,
    "rank_max_per_million": panel_sql.RANK_MAX_PER_MILLION_SQL,
    "gdp_change": panel_sql.GDP_CHANGE_SQL,
    "normalized_daily_metric": panel_sql.NORMALIZED_DAILY_METRIC_SQL,
    "region_series": panel_sql.REGION_SERIES_SQL,
    "region_series_per_million": panel_sql.REGION_SERIES_PER_MILLION_SQL,
    "gdp_change_unweighted": panel_sql.GDP_CHANGE_UNWEIGHTED_SQL,
    "metric_histogram": panel_sql.METRIC_HISTOGRAM_SQL,
    "region_histogram": panel_sql.REGION_HISTOGRAM_SQL,
    "region_members": panel_sql.REGION_MEMBERS_SQL,
    "assign_region": panel_sql.ASSIGN_REGION_SQL,
    "filter_region": panel_sql.FILTER_REGION_SQL,
    "write_by_country": panel_sql.WRITE_BY_COUNTRY_SQL,
    "region_profile": panel_sql.REGION_PROFILE_SQL,
    "country_records": panel_sql.COUNTRY_RECORDS_SQL,
    "region_ranking_report": reports_sql.REGION_RANKING_REPORT_SQL,
    "border_edges": geo_sql.BORDER_EDGES_SQL,
    "infection_rate": geo_sql.INFECTION_RATE_SQL,
    "rates_with_borders": geo_sql.RATES_WITH_BORDERS_SQL,
    "border_rate_deltas": geo_sql.BORDER_RATE_DELTAS_SQL,
    "waterlocked_countries": geo_sql.WATERLOCKED_COUNTRIES_SQL,
    "top_border_discrepancies": geo_sql.TOP_BORDER_DISCREPANCIES_SQL,
    "top_landlocked": geo_sql.TOP_LANDLOCKED_SQL,
    "top_waterlocked": geo_sql.TOP_WATERLOCKED_SQL,
    "top_by_development_tier": geo_sql.TOP_BY_DEVELOPMENT_TIER_SQL,
    "border_report": geo_sql.BORDER_REPORT_SQL,
    "with_country_codes": geo_sql.WITH_COUNTRY_CODES_SQL,
    "with_country_name": geo_sql.WITH_COUNTRY_NAME_SQL,
    "with_neighbours": geo_sql.WITH_NEIGHBOURS_SQL,
    "with_landlocked_flags": geo_sql.WITH_LANDLOCKED_FLAGS_SQL,
    "first_major_peak": peaks_sql.FIRST_MAJOR_PEAK_SQL,
    "country_peak_gdp": peaks_sql.COUNTRY_PEAK_GDP_SQL,
    "region_gdp_peak_correlation": peaks_sql.REGION_GDP_PEAK_CORRELATION_SQL,
    "region_days_to_peak": peaks_sql.REGION_DAYS_TO_PEAK_SQL,
    "first_peak_report": peaks_sql.FIRST_PEAK_REPORT_SQL,
    "write_bucketed": peaks_sql.WRITE_BUCKETED_SQL,
    "grouped_correlation": peaks_sql.GROUPED_CORRELATION_SQL,
    "union_region_feeds": snapshots_sql.UNION_REGION_FEEDS_SQL,
    "region_totals": snapshots_sql.REGION_TOTALS_SQL,
    "append_total_row": snapshots_sql.APPEND_TOTAL_ROW_SQL,
    "live_totals_report": snapshots_sql.LIVE_TOTALS_REPORT_SQL,
    "live_region_totals": snapshots_sql.LIVE_TOTALS_REPORT_SQL,
    "snapshot_rate_change": snapshots_sql.SNAPSHOT_RATE_CHANGE_SQL,
    "live_rate_change": snapshots_sql.SNAPSHOT_RATE_CHANGE_SQL,
    "region_rate_change": snapshots_sql.REGION_RATE_CHANGE_SQL,
    "rising_share": snapshots_sql.RISING_SHARE_SQL,
    "rate_change_extremes": snapshots_sql.RATE_CHANGE_EXTREMES_SQL,
    "rising_rates_report": snapshots_sql.RISING_RATES_REPORT_SQL,
    "upsert_latest_snapshots": snapshots_sql.UPSERT_LATEST_SNAPSHOTS_SQL,
    "tweets_per_day": volume_sql.TWEETS_PER_DAY_SQL,
    "busiest_days": volume_sql.BUSIEST_DAYS_SQL,
    "peak_day": volume_sql.PEAK_DAY_SQL,
    "peak_day_by_hour": volume_sql.PEAK_DAY_BY_HOUR_SQL,
    "tweets_per_month": volume_sql.TWEETS_PER_MONTH_SQL,
    "write_single_csv": volume_sql.WRITE_SINGLE_CSV_SQL,
    "current_day_count": volume_sql.CURRENT_DAY_COUNT_SQL,
    "previous_day_count": volume_sql.PREVIOUS_DAY_COUNT_SQL,
    "week_average_count": volume_sql.WEEK_AVERAGE_COUNT_SQL,
    "month_average_count": volume_sql.MONTH_AVERAGE_COUNT_SQL,
    "discussion_trend": volume_sql.DISCUSSION_TREND_SQL,
    "discussion_trend_report": volume_sql.DISCUSSION_TREND_REPORT_SQL,
    "peak_discussion_report": volume_sql.PEAK_DISCUSSION_REPORT_SQL,
    "filter_age_groups": volume_sql.FILTER_AGE_GROUPS_SQL,
    "cases_per_day": volume_sql.CASES_PER_DAY_SQL,
    "cases_by_band": volume_sql.CASES_BY_BAND_SQL,
    "normalize_nulls": volume_sql.NORMALIZE_NULLS_SQL,
    "write_by_date": volume_sql.WRITE_BY_DATE_SQL,
    "extract_hashtags": hashtags_sql.EXTRACT_HASHTAGS_SQL,
    "tweet_hashtags": hashtags_sql.TWEET_HASHTAGS_SQL,
    "filter_topic_tweets": hashtags_sql.FILTER_TOPIC_TWEETS_SQL,
    "exclude_topic_tags": hashtags_sql.EXCLUDE_TOPIC_TAGS_SQL,
    "cooccurring_hashtags": hashtags_sql.COOCCURRING_HASHTAGS_SQL,
    "write_top_csv": hashtags_sql.WRITE_TOP_CSV_SQL,
    "hashtags_by_region": hashtags_sql.HASHTAGS_BY_REGION_SQL,
    "live_hashtag_counts": hashtags_sql.LIVE_HASHTAG_COUNTS_SQL,
    "top_hashtags_per_region": hashtags_sql.TOP_HASHTAGS_PER_REGION_SQL,
    "hashtag_report": hashtags_sql.HASHTAG_REPORT_SQL,
    "region_totals_history": history.REGION_TOTALS_HISTORY_SQL,
    "reconcile_live_with_feed": history.RECONCILE_LIVE_WITH_FEED_SQL,
    "discussion_after_cases": relations.DISCUSSION_AFTER_CASES_SQL,
    "best_handled_regions": relations.BEST_HANDLED_REGIONS_SQL,
    "case_severity": records.CASE_SEVERITY_SQL,
    "nowcast_cases": records.NOWCAST_CASES_SQL,
    "repair_daily_series": series.REPAIR_DAILY_SERIES_SQL,
    "emerging_hashtags": trends.EMERGING_HASHTAGS_SQL,
    "hashtag_pairs": trends.HASHTAG_PAIRS_SQL,
    "locate_tweets": trends.LOCATE_TWEETS_SQL,
}
