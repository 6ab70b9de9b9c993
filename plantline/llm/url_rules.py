"""Allow and block rules for URLs, matched by a sorted sweep over reversed host names.

Reversed label by label, ``blog.example.net`` becomes ``net.example.blog.``.
All subdomains of a host then follow it in sort order, so a rule for a host is
an interval and rules nest.  One pass over the sorted hosts keeps the stack of
rules whose interval is open.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host names sampled to cut the sorted hosts into parts.
SAMPLE_HOSTS = 5_000
#: Distinct hosts swept in one part, about.
HOSTS_PER_PART = 20_000
#: Sorts after every key that starts with the same host.
LAST = "\U0010ffff"

RULE = "struct<path: string, rule: string, verdict: string>"
SWEPT = f"host string, rules array<{RULE}>"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def reversed_host(host: Column) -> Column:
    """``blog.example.net`` as ``net.example.blog.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order of part and key, a rule before the host of the same key."""
    part, stack = None, []
    out_type = pa.schema(
        [
            ("host", pa.string()),
            ("rules", pa.list_(pa.struct([("path", pa.string()), ("rule", pa.string()), ("verdict", pa.string())]))),
        ]
    )
    for batch in batches:
        hosts, active = [], []
        for row in batch.select(["part", "key", "host", "rules"]).to_pylist():
            if row["part"] != part:
                part, stack = row["part"], []
            while stack and not row["key"].startswith(stack[-1][0]):
                stack.pop()
            if row["rules"] is not None:
                stack.append((row["key"], row["rules"]))
            elif stack:
                hosts.append(row["host"])
                active.append([rule for _, rules in stack for rule in rules])
        yield pa.RecordBatch.from_arrays([pa.array(hosts, out_type[0].type), pa.array(active, out_type[1].type)], schema=out_type)


def active_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and the ``rules`` of it and its parent domains, for hosts that have any.

    ``hosts`` holds distinct values of ``host``; ``rules`` holds ``rule`` (such
    as ``example.net/en/``) and ``verdict``.  The rules of one host travel
    together.
    """
    keyed = hosts.where("host <> ''").select("host", reversed_host(F.col("host")).alias("key"))
    total = keyed.count()
    share = min(1.0, SAMPLE_HOSTS / max(1, total))
    drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1
    sample = sorted(r.key for r in keyed.where(drawn).select("key").collect())
    parts = max(1, min(len(sample), -(-total // HOSTS_PER_PART)))
    cuts = F.array(*[F.lit(sample[len(sample) * i // parts]) for i in range(1, parts)]).cast("array<string>")

    def part_of(key: Column) -> Column:
        return F.size(F.filter(cuts, lambda c: c <= key))

    by_host = (
        rules.select(
            F.substring_index("rule", "/", 1).alias("host"),
            F.struct(F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("path"), "rule", "verdict").alias("r"),
        )
        .groupBy("host")
        .agg(F.collect_set("r").cast(f"array<{RULE}>").alias("rules"))
        .withColumn("key", reversed_host(F.col("host")))
    )
    # A rule goes to every part that its interval reaches into.
    spans = F.sequence(part_of(F.col("key")), part_of(F.concat("key", F.lit(LAST))))
    events = by_host.select(F.explode(spans).alias("part"), "key", "host", "rules").unionByName(
        keyed.select(part_of(F.col("key")).alias("part"), "key", "host", F.lit(None).cast(f"array<{RULE}>").alias("rules"))
    )
    ordered = events.withColumn("is_host", F.col("rules").isNull()).repartition("part").sortWithinPartitions("part", "key", "is_host")
    return ordered.mapInArrow(_sweep, SWEPT)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  A rule
    fits its host and all subdomains if the path starts with the rule's path;
    the longest rule wins.  Without a rule ``rule`` is null and the verdict is
    ``default``; this holds for null urls and urls without ``://`` too, whose
    host and path are empty.  Of two equal rules with different verdicts the
    alphabetically last verdict counts.
    """
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    active = active_rules(split.select("host").distinct(), rules)
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(F.length(r["rule"]).alias("n"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    return (
        split.join(active, "host", "left")
        .withColumn("best", best)
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
