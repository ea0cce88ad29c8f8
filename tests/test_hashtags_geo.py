from decimal import Decimal

from pyspark.sql import functions as F

from epiframe.operators import geo, hashtags
from epiframe.sources.schemas import TWEETS


def tweets_with_tags(spark, tag_lists):
    """Made-up tweets carrying the given hashtag lists."""
    rows = []
    for i, tags in enumerate(tag_lists):
        entities = None if tags is None else {"hashtags": [{"text": t, "indices": [0, 1]} for t in tags]}
        rows.append({"id": i, "text": "", "lang": "en", "entities": entities, "place": {"country": "X"}})
    return spark.createDataFrame(rows, TWEETS)


def terms(spark, values):
    return spark.createDataFrame([(v,) for v in values], "term string")


def test_cooccurring_example(spark):
    tw = tweets_with_tags(spark, [["COVID19", "Art"], ["covid"], ["shopper", "art", "art"], ["art", "food"]])
    t = terms(spark, ["covid", "PPE", None])
    kept = hashtags.filter_topic_tweets(tw, t)
    got = [tuple(r) for r in hashtags.cooccurring_hashtags(hashtags.exclude_topic_tags(kept, t)).collect()]
    assert got == [("art", 3)]


def test_no_terms_match_nothing(spark):
    tw = tweets_with_tags(spark, [["a", "b"], None])
    assert hashtags.filter_topic_tweets(tw, terms(spark, [None])).count() == 0


def test_terms_with_regex_characters_match_literally(spark):
    tw = tweets_with_tags(spark, [["c++", "x"], ["cxx", "y"], ["a.b", "z"]])
    got = {r["id"] for r in hashtags.filter_topic_tweets(tw, terms(spark, ["C++", "a.b "])).collect()}
    assert got == {0}


def test_extract_hashtags_as_typed(spark):
    df = spark.createDataFrame([(1, "a #Covid, #x#y # z"), (2, None), (3, "none here #")], "id bigint, text string")
    got = {r["id"]: r["hashtags"] for r in hashtags.extract_hashtags(df).collect()}
    assert got == {1: ["#Covid,", "#x#y"], 2: None, 3: []}


def test_border_pairs_and_waterlocked(spark):
    rates = spark.createDataFrame(
        [("A", Decimal("3.000")), ("B", Decimal("1.000")), ("C", Decimal("2.000"))], "country string, rate decimal(5,3)"
    )
    borders = spark.createDataFrame([("A", ["B", "B", "Bee"]), ("B", ["A"]), ("C", [])], "country string, borders array<string>")
    codes = spark.createDataFrame(
        [("A", 1, "AA", "AAA"), ("B", 2, "BB", None), ("C", 3, "CC", "CCC")],
        "country string, numeric int, alpha2 string, alpha3 string",
    )
    edges = geo.border_edges(borders, codes)
    assert edges.count() == 2
    deltas = geo.border_rate_deltas(geo.rates_with_borders(rates, edges), rates)
    top = [(r["country"], r["border_country"], float(r["delta"])) for r in geo.top_border_discrepancies(deltas).collect()]
    assert top == [("A", "B", 2.0)]
    assert [r["country"] for r in geo.waterlocked_countries(rates, edges).collect()] == ["C"]


def test_infection_rate_fits_five_digits(spark):
    daily = spark.createDataFrame(
        [("X", 30_000_000.0), ("Y", 500.0), ("Z", None), ("W", 7.0)], "country string, total_cases double"
    )
    stats = spark.createDataFrame(
        [("X", 300_000_000.0), ("Y", 400.0), ("Z", 10.0), ("W", 0.0)], "country string, population double"
    )
    got = {r["country"]: r["rate"] for r in geo.infection_rate(daily, stats).collect()}
    assert got == {"X": Decimal("10.000"), "Y": None, "Z": None, "W": None}


def test_code_resolution(spark):
    snaps = spark.createDataFrame(
        [({"_id": 7, "iso2": "AA", "iso3": "AAA"},), ({"_id": None, "iso2": "aa", "iso3": "A1B"},)],
        "countryInfo struct<_id:int, iso2:string, iso3:string, lat:double, long:double>",
    )
    codes = spark.createDataFrame([("Aland", 7, "AA", "AAA")], "country string, numeric int, alpha2 string, alpha3 string")
    got = {r["code"]: r["name"] for r in geo.with_country_name(snaps, codes).collect()}
    assert got == {"7": "Aland", "AA": "Aland", "AAA": "Aland", "aa": None, "A1B": None}


def test_neighbours_and_flags(spark):
    stats = spark.createDataFrame([("A",), ("B",), ("C",)], "country string")
    borders = spark.createDataFrame([("A", ["Zed", None, "Bee", "Bee"]), ("B", [])], "country string, borders array<string>")
    got = {r["country"]: r["neighbours"] for r in geo.with_neighbours(stats, borders).collect()}
    assert got == {"A": ["Bee", "Zed"], "B": [], "C": None}
    lists = spark.createDataFrame([("landlocked", ["A"]), ("doubly_landlocked", ["A", "B"])], "list_name string, countries array<string>")
    flags = {r["country"]: (r["landlocked"], r["doubly_landlocked"]) for r in geo.with_landlocked_flags(stats, lists).collect()}
    assert flags == {"A": (True, True), "B": (False, True), "C": (False, False)}


def test_lower_hashtags_handles_missing_entities(spark):
    tw = tweets_with_tags(spark, [None, ["ÀB", "Ωmega"]])
    got = {r["id"]: r["hashtags"] for r in hashtags.tweet_hashtags(tw).select("id", "hashtags").collect()}
    assert got == {0: [], 1: ["àb", "ωmega"]}
    assert tw.select(F.col("id")).count() == 2


def test_long_term_lists_match_like_short_ones(spark):
    tw = tweets_with_tags(spark, [["COVID19", "Art"], ["covid"], ["shopper", "art", "art"], ["art", "food"]])
    tw = tw.unionAll(tw)  # repeated tweets stay repeated
    for more in ([], [f"unused term {i}" for i in range(10_000)]):
        t = terms(spark, ["covid", "PPE", *more])
        kept = hashtags.filter_topic_tweets(tw, t)
        assert sorted(r["id"] for r in kept.collect()) == [0, 0, 2, 2]
        excluded = hashtags.exclude_topic_tags(kept, t)
        assert sorted(r["hashtag"] for r in excluded.collect()) == ["art"] * 6


def test_symmetric_edges_add_missing_reverses(spark):
    borders = spark.createDataFrame([("A", ["B"]), ("C", ["A"])], "country string, borders array<string>")
    codes = spark.createDataFrame(
        [("A", 1, "AA", None), ("B", 2, "BB", None), ("C", 3, "CC", None)],
        "country string, numeric int, alpha2 string, alpha3 string",
    )
    assert geo.border_edges(borders, codes).count() == 2
    pairs = sorted((r["country"], r["border_country"]) for r in geo.border_edges(borders, codes, symmetric=True).collect())
    assert pairs == [("A", "B"), ("A", "C"), ("B", "A"), ("C", "A")]


def test_top_lists_take_k_and_skip_the_not_found_scope(spark):
    counts = spark.createDataFrame(
        [("North", "a", 5), ("North", "b", 5), ("North", "c", 1), ("Country Not Found", "z", 9)],
        "region string, hashtag string, n bigint",
    )
    region_dict = spark.createDataFrame([("North", ["X"]), ("South", ["Y"])], "name string, countries array<string>")
    got = sorted(tuple(r) for r in hashtags.top_hashtags_per_region(counts, region_dict, k=2).collect())
    assert got == [("North", 1, "a", 5), ("North", 2, "b", 5), ("all", 1, "z", 9), ("all", 2, "a", 5)]


def test_two_digit_numeric_codes_resolve_when_digits_come_first(spark):
    snaps = spark.createDataFrame(
        [({"_id": 12, "iso2": "AA", "iso3": None},)],
        "countryInfo struct<_id:int, iso2:string, iso3:string, lat:double, long:double>",
    )
    codes = spark.createDataFrame([("Aland", 12, "AA", "AAA")], "country string, numeric int, alpha2 string, alpha3 string")
    literal = {r["code"]: r["name"] for r in geo.with_country_name(snaps, codes).collect()}
    assert literal == {"12": None, "AA": "Aland"}
    first = {r["code"]: r["name"] for r in geo.with_country_name(snaps, codes, digits_first=True).collect()}
    assert first == {"12": "Aland", "AA": "Aland"}
