"""URL allow and block rules, applied by a sorted sweep over reversed-host keys.

A rule names a host and the beginning of a path. Written with the host's labels in
reverse, every address that a rule covers begins with the rule's own key, so a rule is an
interval of the sorted keys and the intervals are either nested or apart. An address
stands in the sorted order once for its host and once for each parent domain, because a
rule also covers subdomains.

Keys and rules are sorted together, dealt to tasks by ranges of about equal size. The last
rule before a key, with the rules around it, is the stack of rules that are open there; the
innermost one that the key still begins with applies. A host with a large share of the
addresses spans several ranges, and a range starts with the stack that the one before it
ended with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.common import cut

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), addresses AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT a.page_id, a.host, a.path,
       (SELECT r.host || r.path FROM rules r
        WHERE (a.host = r.host OR ends_with(a.host, '.' || r.host)) AND starts_with(a.path, r.path)
        ORDER BY length(r.host || r.path) DESC LIMIT 1) AS rule,
       coalesce((SELECT r.verdict FROM rules r
        WHERE (a.host = r.host OR ends_with(a.host, '.' || r.host)) AND starts_with(a.path, r.path)
        ORDER BY length(r.host || r.path) DESC LIMIT 1), 'allow') AS verdict
FROM addresses a
"""


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: str) -> Column:
    return F.reverse(F.split(F.col(host), r"\."))


def _key(labels: Column, path: str) -> Column:
    # No host holds a slash, so the first one always ends the host.
    return F.concat(F.array_join(labels, "."), F.lit("/"), F.col(path))


def open_rules(rules: DataFrame) -> DataFrame:
    """Every rule's ``key`` with its ``stack``: the rules around it from the outermost on, and itself."""
    own = rules.where("host is not null and path is not null and verdict is not null").select(
        _key(_labels("host"), "path").alias("key"), F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"), F.length("path").alias("path_length"), "verdict",
    )
    # Equal rules that disagree: the greater verdict, so that 'block' wins over 'allow'.
    own = own.groupBy("key", "rule", "host_length", "path_length").agg(F.max("verdict").alias("verdict"))
    begins = own.select(
        F.col("key").alias("inner"), F.explode(F.sequence(F.length("key") - F.col("path_length"), F.length("key"))).alias("n")
    ).select("inner", F.col("inner").substr(F.lit(1), F.col("n")).alias("key"))
    around = begins.join(own, "key").groupBy("inner").agg(
        F.sort_array(F.collect_list(F.struct("key", "rule", "host_length", "verdict"))).alias("stack")
    )
    return around.withColumnRenamed("inner", "key")


def judge(urls: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` of every address.

    ``rules`` has the text columns ``host``, ``path`` and ``verdict``. A rule covers its
    host and all subdomains where the address's path begins with the rule's; an empty path
    covers all. The longest rule (host and path together, then host) decides; ``rule`` is
    its host and path in one, null where none fits, and ``default`` is then the verdict.
    Equal rules with different verdicts count as the greater one. Rules with a null are
    left out, and without rules every address gets the default.

    Null addresses and those without ``://`` have an empty host and path. Every row is
    judged, repeated rows and null keys too; other columns of ``urls`` are not used.
    """
    stacks = cut(open_rules(rules))
    most = F.coalesce(stacks.agg(F.max(F.size(F.split(F.substring_index("key", "/", 1), r"\.")))).scalar(), F.lit(1))
    pages = urls.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), host_of(F.col(url)).alias("host"),
        path_of(F.col(url)).alias("path"),
    )
    # No rule has more labels than ``most``, so longer names of an address can't equal a rule's host.
    labels = _labels("host")
    points = pages.select("*", F.explode(F.sequence(F.lit(1), F.least(F.size(labels), most))).alias("n")).select(
        _key(F.slice(labels, F.lit(1), F.col("n")), "path").alias("key"), "row",
        F.when(F.col("n") == 1, F.struct("id", "host", "path")).alias("page"),
    )
    events = points.unionByName(stacks.withColumn("row", F.lit(-1).cast("bigint")), allowMissingColumns=True)
    # Rules have the smallest row number, so they open before equal keys.
    dealt = cut(events.repartitionByRange("key", "row").withColumn("range", F.spark_partition_id()))
    # One row for each range, however many rules and addresses there are.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("range").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("stack"))
    starts = starts.select("range", F.last("stack", ignorenulls=True).over(earlier).alias("before"))
    swept = Window.partitionBy("range").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept_keys = dealt.withColumn("open", F.last("stack", ignorenulls=True).over(swept)).where("stack is null")
    found = swept_keys.join(starts, "range").withColumn("open", F.coalesce("open", "before")).select(
        "row", "page",
        F.try_element_at(F.filter("open", lambda r: F.col("key").startswith(r["key"])), F.lit(-1)).alias("r"),
    )
    order = F.struct(F.length("r.rule").alias("length"), F.col("r.host_length"), F.col("r.rule"), F.col("r.verdict"))
    best = found.groupBy("row").agg(
        F.first("page", ignorenulls=True).alias("page"), F.max(F.when(F.col("r").isNotNull(), order)).alias("best")
    )
    return best.select(
        F.col("page.id").alias(key), "page.host", "page.path", "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
