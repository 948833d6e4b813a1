"""URL filters: allow and block rules for hosts with their subdomains and path prefixes.

With the labels of a host reversed, a rule covers all keys that start with its own
key, which is an interval of the sorted keys. URLs and rules are sorted together and
swept once. Each rule carries the stack of rules it lies in, so a URL looks at the
stack of the last rule before it, drops those that ended earlier and takes the
innermost of the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.ranges import range_edges, range_of

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The part between ``://`` and the path, in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path up to the query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def _key(host: Column, path: Column) -> Column:
    """The labels of the host from the last to the first, then the path."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), path)


def _nested_rules(rules: DataFrame) -> DataFrame:
    """Each rule's ``key`` with its ``stack``: the rules around it, then itself.

    Rules for the same host and path count once; a block goes before an allow.
    """
    keyed = (rules.groupBy("host", "path").agg(F.max("action").alias("action"))
             .select(_key(F.col("host"), F.col("path")).alias("key"), F.length("path").alias("size"),
                     F.struct(F.concat("host", "path").alias("rule"), "action").alias("what")))
    around = keyed.select(F.col("key").alias("inner"), F.explode(
        F.transform(F.sequence(F.lit(0), "size"), lambda cut: F.substring("key", F.lit(1), F.length("key") - cut))).alias("key"))
    entry = F.struct(F.length("key").alias("length"), "key", "what")
    return (around.join(keyed, "key").groupBy(F.col("inner").alias("key"))
            .agg(F.sort_array(F.collect_list(entry)).alias("stack")))


def _open_at_start(rules: DataFrame, ranges: int) -> DataFrame:
    """For each range, the last rule of the ranges before it, placed before all keys."""
    latest = rules.groupBy("range").agg(F.max(F.struct("key", "stack")).alias("latest"))
    spine = rules.sparkSession.range(ranges).select(F.col("id").cast("int").alias("range"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    carried = spine.join(latest, "range", "left").withColumn("open", F.last("latest", ignorenulls=True).over(before))
    return carried.where("open IS NOT NULL").select("range", F.lit("").alias("key"), F.col("open.stack").alias("stack"))


def _sweep(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """The innermost rule (``what``) around each ``key`` of a frame of distinct keys, where there is one."""
    edges = range_edges(keys)
    nested = _nested_rules(rules).withColumn("range", range_of(F.col("key"), edges))
    marks = nested.select("range", "key", "stack").unionByName(_open_at_start(nested, len(edges) + 1))
    looked_up = keys.select("key", range_of(F.col("key"), edges).alias("range"), F.lit(True).alias("asked"))
    rows = looked_up.unionByName(marks, allowMissingColumns=True)
    order = Window.partitionBy("range").orderBy("key", F.col("asked").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = rows.withColumn("open", F.last("stack", ignorenulls=True).over(order)).where("asked AND open IS NOT NULL")
    fitting = F.filter("open", lambda r: F.startswith(F.col("key"), r["key"]))
    return swept.select("key", F.get(fitting, F.size(fitting) - 1)["what"].alias("what")).where("what IS NOT NULL")


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``host`` and ``path``.

    Returns ``host``, ``path``, ``rule`` and ``action``; addresses that no rule fits are
    left out. Many addresses may share a key, such as the start pages of all hosts under
    one top-level domain, so each key is swept once and its rule joined back.
    """
    depths = [row[0] for row in rules.select(F.size(F.split("host", r"\."))).distinct().collect()]
    # Rules hold for subdomains: look a host up under its last one, two, ... labels.
    ends = F.filter(F.array(*map(F.lit, sorted(depths))), lambda n: n <= F.size(F.split("host", r"\.")))
    labels = F.split("host", r"\.")
    keys = F.transform(ends, lambda n: F.concat(
        F.array_join(F.reverse(F.slice(labels, F.size(labels) - n + 1, n)), "."), F.col("path")))
    looked_up = addresses.select("host", "path").distinct().select("host", "path", F.explode(keys).alias("key"))
    return (looked_up.join(_sweep(looked_up.select("key").distinct(), rules), "key")
            .groupBy("host", "path").agg(F.max(F.struct(F.length("what.rule"), "what")).alias("best"))
            .select("host", "path", "best.what.rule", "best.what.action"))


def judge_urls(pages: DataFrame, rules: DataFrame, keep: Sequence[str], otherwise: str = "allow") -> DataFrame:
    """Columns ``keep`` of each page with its ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``action`` (allow or block). A rule fits its host
    and all subdomains where the path starts with the rule's; the longest rule wins,
    and without one the verdict is ``otherwise``. A null URL, or one without ``://``, has
    an empty host and path. Repeated rows are judged alike; an empty table gives no rows.
    """
    split = pages.select(*keep, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    found = match_rules(split, rules)
    return split.join(found, ["host", "path"], "left").select(
        *keep, "host", "path", "rule", F.coalesce("action", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict of the stored rules on every stored page."""
    listed = F.array(*(F.struct(*map(F.lit, rule)) for rule in RULES))
    rules = spark.range(1).select(F.inline(listed)).toDF("host", "path", "action")
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"), rules, ["page_id"])
