"""Oracle SQL for the stacked reports, built from the per-ranking SQL."""

from __future__ import annotations

from epiframe.operators import panel_sql

_RANKINGS = {
    "avg_new_cases": panel_sql.rank_sum_of_avg_sql("new_cases"),
    "avg_new_cases_per_million": panel_sql.rank_sum_of_avg_sql("new_cases_per_million"),
    "new_cases_per_million": panel_sql.rank_avg_per_million_sql("new_cases"),
    "total_cases": panel_sql.rank_sum_of_max_sql("total_cases"),
    "total_cases_per_million": panel_sql.rank_sum_of_max_sql("total_cases_per_million"),
    "total_cases_per_million_by_population": panel_sql.rank_max_per_million_sql("total_cases"),
}

REGION_RANKING_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS output, region, value::DOUBLE AS value, rank FROM ({sql})" for name, sql in _RANKINGS.items()]
    + [
        f"SELECT '{name}' AS output, region, delta_gdp AS value, rank FROM ({panel_sql.gdp_change_sql(metric)})"
        for name, metric in (("gdp_change", "current_prices_gdp"), ("gdp_per_capita_change", "gdp_per_capita"))
    ]
)
