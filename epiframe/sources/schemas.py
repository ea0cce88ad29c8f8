"""Fixed schemas of every input table.

Readers always pass one of these schemas, so that no job pays for schema
inference and every column has the same type in every run, whatever the
files happen to contain.
"""

from __future__ import annotations

from pyspark.sql import types as T

STATIC_ATTRIBUTES = [
    "population",
    "population_density",
    "median_age",
    "aged_65_older",
    "aged_70_older",
    "extreme_poverty",
    "gdp_per_capita",
    "cardiovasc_death_rate",
    "diabetes_prevalence",
    "female_smokers",
    "male_smokers",
    "handwashing_facilities",
    "hospital_beds_per_thousand",
    "life_expectancy",
    "human_development_index",
]

DAILY_METRICS = [
    "total_cases",
    "new_cases",
    "new_cases_smoothed",
    "total_deaths",
    "new_deaths",
    "new_deaths_smoothed",
    "total_cases_per_million",
    "new_cases_per_million",
    "new_cases_smoothed_per_million",
    "total_deaths_per_million",
    "new_deaths_per_million",
    "new_deaths_smoothed_per_million",
    "reproduction_rate",
    "icu_patients",
    "icu_patients_per_million",
    "hosp_patients",
    "hosp_patients_per_million",
    "weekly_icu_admissions",
    "weekly_icu_admissions_per_million",
    "weekly_hosp_admissions",
    "weekly_hosp_admissions_per_million",
    "total_tests",
    "new_tests",
    "new_tests_smoothed",
    "total_tests_per_thousand",
    "new_tests_per_thousand",
    "new_tests_smoothed_per_thousand",
    "tests_per_case",
    "positive_rate",
    "stringency_index",
]

# The daily metrics most jobs use, first in flattened output; the others follow in feed order.
LEADING_DAILY_METRICS = [
    "total_cases",
    "new_cases",
    "total_cases_per_million",
    "new_cases_per_million",
    "total_deaths",
    "new_deaths",
    "new_deaths_smoothed",
    "new_tests",
    "positive_rate",
    "stringency_index",
]
FLAT_DAILY_METRICS = LEADING_DAILY_METRICS + [m for m in DAILY_METRICS if m not in LEADING_DAILY_METRICS]


def _doubles(names):
    return [T.StructField(n, T.DoubleType()) for n in names]


DAILY_ELEMENT = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("tests_units", T.StringType())]
    + _doubles(DAILY_METRICS)
)

COUNTRY_FEED = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("iso_code", T.StringType()),
        T.StructField("continent", T.StringType()),
    ]
    + _doubles(STATIC_ATTRIBUTES)
    + [T.StructField("data", T.ArrayType(DAILY_ELEMENT))]
)

ECONOMICS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("gdp_current_prices", T.DoubleType()),
        T.StructField("gdp_current_prices_usd", T.DoubleType()),
        T.StructField("gdp_per_cap_current_prices", T.DoubleType()),
        T.StructField("gdp_per_cap_current_prices_usd", T.DoubleType()),
        T.StructField("gdp_constant_prices_pct_change", T.DoubleType()),
        T.StructField("inflation_avg_cpi", T.DoubleType()),
        T.StructField("unemployment_rate", T.DoubleType()),
        T.StructField("population_millions", T.DoubleType()),
        T.StructField("estimates_start_after", T.IntegerType()),
    ]
)

STRING_LIST = T.ArrayType(T.StringType())

REGION_DICT = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("countries", STRING_LIST)]
)

BORDERS = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("borders", STRING_LIST)]
)

COUNTRY_CODES = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("numeric", T.IntegerType()),
        T.StructField("alpha2", T.StringType()),
        T.StructField("alpha3", T.StringType()),
    ]
)

COUNTRY_LISTS = T.StructType(
    [T.StructField("list_name", T.StringType()), T.StructField("countries", STRING_LIST)]
)

TOPIC_TERMS = T.StructType([T.StructField("term", T.StringType())])

COUNTRY_INFO = T.StructType(
    [
        T.StructField("_id", T.IntegerType()),
        T.StructField("iso2", T.StringType()),
        T.StructField("iso3", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
    ]
)

SNAPSHOTS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("countryInfo", COUNTRY_INFO),
        T.StructField("updated", T.LongType()),
        T.StructField("cases", T.LongType()),
        T.StructField("todayCases", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("todayDeaths", T.LongType()),
        T.StructField("recovered", T.LongType()),
        T.StructField("todayRecovered", T.LongType()),
        T.StructField("active", T.LongType()),
        T.StructField("critical", T.LongType()),
        T.StructField("casesPerOneMillion", T.DoubleType()),
        T.StructField("deathsPerOneMillion", T.DoubleType()),
        T.StructField("tests", T.LongType()),
        T.StructField("testsPerOneMillion", T.DoubleType()),
        T.StructField("population", T.LongType()),
        T.StructField("continent", T.StringType()),
        T.StructField("recoveredPerOneMillion", T.DoubleType()),
    ]
)

CASE_RECORDS = T.StructType(
    [
        T.StructField("cdc_report_dt", T.DateType()),
        T.StructField("pos_spec_dt", T.DateType()),
        T.StructField("onset_dt", T.DateType()),
    ]
    + [
        T.StructField(n, T.StringType())
        for n in [
            "current_status",
            "sex",
            "age_group",
            "race_ethnicity_combined",
            "hosp_yn",
            "icu_yn",
            "death_yn",
            "medcond_yn",
        ]
    ]
)

TWEET_LOG = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
    ]
)

HASHTAG_ENTITY = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("indices", T.ArrayType(T.IntegerType())),
    ]
)

TWEETS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("screen_name", T.StringType()),
                    T.StructField("location", T.StringType()),
                    T.StructField("followers_count", T.IntegerType()),
                ]
            ),
        ),
        T.StructField(
            "entities",
            T.StructType([T.StructField("hashtags", T.ArrayType(HASHTAG_ENTITY))]),
        ),
        T.StructField(
            "place",
            T.StructType(
                [
                    T.StructField("country", T.StringType()),
                    T.StructField("country_code", T.StringType()),
                    T.StructField("full_name", T.StringType()),
                    T.StructField("place_type", T.StringType()),
                ]
            ),
        ),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("retweeted_status_id", T.LongType()),
    ]
)

BROKER_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

TABLES = {
    "country_feed": COUNTRY_FEED,
    "economics": ECONOMICS,
    "region_dict": REGION_DICT,
    "borders": BORDERS,
    "country_codes": COUNTRY_CODES,
    "country_lists": COUNTRY_LISTS,
    "topic_terms": TOPIC_TERMS,
    "snapshots": SNAPSHOTS,
    "case_records": CASE_RECORDS,
    "tweet_log": TWEET_LOG,
    "tweets": TWEETS,
    "broker_records": BROKER_RECORDS,
}
