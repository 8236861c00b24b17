"""Allow or block URLs with a sort-merge range join, using only DataFrame operations.

With labels reversed, a host and its subdomains share a prefix: `www.example.com` becomes `com.example.www.`.
The keys with a given prefix form an interval, and any two such intervals are nested or disjoint. URLs and
interval endpoints can therefore be sorted together and swept once, tracking the stack of open intervals.

Each rule has a host prefix and a path prefix, so there are two sweeps. Neither compares a URL with a
non-matching rule, and rules are never broadcast, so the join scales to many millions of rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.tasks import row_id, text_or_empty
from fundlake.operators.skew import SALT_COLUMN, SaltPlan
from fundlake.scratch import ScratchDir, materialize
from fundlake.session import get_shuffle_partitions

RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_OPEN, _POINT, _CLOSE = 1, 0, -1


def extract_host(url: Column) -> Column:
    """Extract the host between the first `://` and the next `/`, `?` or `#`, lowercasing A-Z. Empty without `://`."""
    return _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path that follows the host, up to `?` or `#`."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each page's `url` against `RULE_SCHEMA` rules and return (page_id, host, path, rule, verdict).

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule
    takes precedence, with ties going to the longer host; `block` overrides `allow` for the same host and path.
    If no rule matches, `rule` is null and the verdict is `default`.

    A null URL has an empty host and path. A null rule path is treated as empty and matches every path; rules
    without a host or verdict are ignored. Duplicate pages are evaluated separately, other columns are ignored,
    and either input may be empty.
    """
    rules_df = _deduplicate_rules(rules_df)
    url = text_or_empty("url")
    urls_df = pages_df.select(
        row_id(),
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    with ScratchDir(pages_df.sparkSession) as scratch:
        host_matches_df = materialize(
            _match_rule_hosts(scratch.save(urls_df), rules_df)
        )
    entry = F.expr(
        "struct(length(host || path) AS size, length(host) AS host_size, host || path AS rule, verdict)"
    )
    path_prefixes_df = rules_df.select(
        F.col("host").alias("section"), F.col("path").alias("key"), entry.alias("entry")
    )
    path_matches_df = match_prefixes(
        host_matches_df.withColumn("key", F.col("path")), path_prefixes_df
    )
    best_match_df = path_matches_df.groupBy("row", "page_id", "host", "path").agg(
        F.max(F.array_max("stack")).alias("best")
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return best_match_df.select("page_id", "host", "path", "best.rule", verdict)


def match_prefixes(points_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Add to each (row, section, key) point a `stack` of entries whose key is a prefix of its own, shortest first.

    `prefixes_df` has one (section, key, entry) row per section and key; rows only match within a section. The
    stack is built from one forward-filled window column per nesting level, which is set when an interval opens
    and cleared when it closes. Skewed sections are salted across multiple window partitions.
    """
    sort_keys = ("position", F.desc("event"))
    # The byte 0xFF never occurs in UTF-8, so appending it gives the upper bound of a prefix's interval.
    endpoints_df = prefixes_df.selectExpr(
        "section",
        "entry",
        f"stack(2, binary(key), {_OPEN}, binary(key) || X'FF', {_CLOSE}) AS (position, event)",
    )
    open_count = F.sum("event").over(Window.partitionBy("section").orderBy(*sort_keys))
    endpoints_df = materialize(
        endpoints_df.withColumn(
            "level", open_count + (F.col("event") == _CLOSE).cast("int")
        )
    )
    max_depth = endpoints_df.agg(F.max("level")).first()[0] or 1

    salt_plan = SaltPlan(points_df, ["section"])
    point_events_df = points_df.withColumns(
        {"position": F.col("key").cast("binary"), "event": F.lit(_POINT)}
    )
    events_df = salt_plan.deal(point_events_df, by="row").unionByName(
        salt_plan.copy(endpoints_df), allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy("section", SALT_COLUMN)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    entry_update = F.struct(
        F.when(F.col("event") == _OPEN, F.col("entry")).alias("entry")
    )
    level_entries = [
        F.last(F.when(F.col("level") == level, entry_update), True).over(running_window)
        for level in range(1, max_depth + 1)
    ]
    with_stack_df = events_df.withColumn(
        "stack", F.array_compact(F.array(*level_entries)["entry"])
    )
    return with_stack_df.filter(F.col("event") == _POINT).select(
        *points_df.columns, "stack"
    )


def _deduplicate_rules(rules_df: DataFrame) -> DataFrame:
    normalized_df = rules_df.select(
        _lower_ascii(text_or_empty("host")).alias("host"),
        text_or_empty("path"),
        text_or_empty("verdict"),
    )
    return (
        normalized_df.filter("host <> '' AND verdict <> ''")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )


def _match_rule_hosts(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return one row per URL and matching rule host, with that host as `section` (null if none matches).

    The sweep hash-buckets hosts by domain. Top-level domain rules are replicated to every bucket.
    """
    num_buckets = 4 * get_shuffle_partitions(urls_df.sparkSession)
    reversed_host = F.concat(
        F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(".")
    )
    domain_bucket = F.pmod(
        F.hash(F.substring_index("host", ".", -2)), F.lit(num_buckets)
    )
    rule_buckets = F.when(
        F.col("host").contains("."), F.array(domain_bucket)
    ).otherwise(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    hosts_df = rules_df.select("host").distinct()
    host_prefixes_df = hosts_df.select(
        F.explode(rule_buckets).alias("section"),
        reversed_host.alias("key"),
        F.col("host").alias("entry"),
    )
    matches_df = match_prefixes(
        urls_df.withColumns({"section": domain_bucket, "key": reversed_host}),
        host_prefixes_df,
    )
    return matches_df.select(
        *urls_df.columns, F.explode_outer("stack").alias("section")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
