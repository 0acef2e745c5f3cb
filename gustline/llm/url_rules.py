"""URL allowlists and blocklists, applied as sort-merge range joins using built-in Spark functions.

With its labels reversed, a host is a prefix of all its subdomains, and all keys sharing a prefix form an interval.
These intervals are either nested or disjoint, so a sweep over sorted URLs and interval boundaries only needs a
stack. The first sweep finds the rule hosts matching each URL, and the second finds the longest path prefix for each.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gustline.llm.columns import (
    ascii_lower,
    nested_literal,
    to_valid_utf8,
    unwrap_row,
    url_host,
    url_path,
    wrap_row,
)
from gustline.operators.skew import lookup, task_rows
from gustline.workspace import materialize

ALLOW, BLOCK = "allow", "block"
_PUSH, _LOOK, _POP = 1, 0, -1


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Build a DataFrame from a short list of (verdict, host, path) tuples. Prefer reading long lists from files."""
    entries = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    rules_array = nested_literal(
        entries, "array<struct<verdict:string,host:string,path:string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rules_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the best matching ``rule`` and its ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns and may be any size. A rule matches its host and all
    subdomains when its path is a prefix of the URL's. Precedence is longest rule, then longest host, then ``block``.
    A rule with a null path matches every path, and one without a host or verdict is ignored.

    If no rule matches, ``rule`` is null and the verdict is ``default``. A URL that is null or lacks ``://`` has an
    empty host and path. Every row is returned once, and existing columns with these four names are replaced.
    """
    parsed = wrap_row(pages, host=url_host("url"), path=url_path("url"))
    rules = _canonicalize_rules(rules)
    host_matches = _match_rule_hosts(
        materialize(parsed.select("host", "path").distinct()), rules
    )
    path_matches = _match_longest_path_prefixes(host_matches, rules)
    best_matches = path_matches.groupBy("host", "path").agg(
        F.max("entry").alias("best")
    )
    url_verdicts = materialize(
        best_matches.select("host", "path", "best.rule", "best.verdict")
    )
    joined = lookup(parsed, url_verdicts, ["host", "path"], "left")
    verdict = F.coalesce("verdict", F.lit(default))
    return unwrap_row(
        joined,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule"),
        verdict=verdict,
    )


def _reverse_host(host: Column) -> Column:
    """``org.example.www.`` for ``www.example.org``. The last dot keeps ``example`` from covering ``examples``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by reversed host and path, giving each an ``entry`` struct that sorts by precedence."""
    host = F.col("host")
    path = F.col("path")
    verdict = F.col("verdict")
    normalized = rules.select(
        ascii_lower(to_valid_utf8(host)).alias("host"),
        to_valid_utf8(path).alias("path"),
        verdict,
    )
    entry = F.struct(
        F.length(F.concat(host, path)).alias("length"),
        F.length(host).alias("host_length"),
        (verdict == BLOCK).alias("blocks"),
        F.concat(host, path).alias("rule"),
        verdict,
    )
    valid_rules = normalized.filter((host != "") & verdict.isNotNull())
    return materialize(
        valid_rules.groupBy(_reverse_host(host).alias("host_key"), path).agg(
            F.max(entry).alias("entry")
        )
    )


def _match_rule_hosts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each URL with the ``host_key`` of every matching rule host: those on the stack when the sweep reaches it."""

    def with_sweep_keys(df: DataFrame, key: Column) -> DataFrame:
        return df.withColumns({"group": F.substring_index(key, ".", 1), "key": key})

    rule_hosts = rules.select(F.col("host_key").alias("entry")).distinct()
    max_depth = (
        rule_hosts.agg(F.max(F.regexp_count("entry", F.lit(r"\.")))).first()[0] or 1
    )
    events = _sweep_prefixes(
        with_sweep_keys(urls, _reverse_host(F.col("host"))),
        with_sweep_keys(rule_hosts, F.col("entry")),
    )
    slots = [
        _last_push(F.col("height") == height).over(_sweep_window())
        for height in range(1, max_depth + 1)
    ]
    stacks = events.withColumn(
        "stack", F.slice(F.array(*slots), 1, F.col("height").cast("int"))
    )
    url_events = stacks.filter(F.col("step") == _LOOK)
    return materialize(
        url_events.select("host", "path", F.explode("stack").alias("host_key"))
    )


def _match_longest_path_prefixes(
    host_matches: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the longest-prefix ``entry`` per URL and rule host: the last one pushed at the current stack height."""
    events = _sweep_prefixes(
        host_matches.select(
            "host", "path", F.col("host_key").alias("group"), F.col("path").alias("key")
        ),
        rules.select(
            "entry", F.col("host_key").alias("group"), F.col("path").alias("key")
        ),
    )
    stack_tops = events.filter("height > 0").withColumn(
        "entry", _last_push(F.lit(True)).over(_sweep_window("height"))
    )
    return stack_tops.filter(F.col("step") == _LOOK).select("host", "path", "entry")


def _sweep_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Merge ``points`` with the boundaries of the ``prefixes`` in their ``group``, tracking the stack ``height``.

    A group with many points is salted into buckets (``lane``), with its prefixes replicated to each. A bucket gets
    at least as many points as prefixes, so the replicated rows never exceed the input size.
    """
    point_counts = points.groupBy("group").count()
    prefix_counts = prefixes.groupBy("group").agg(F.count("*").alias("prefixes"))
    num_buckets = F.ceil(
        F.col("count") / F.greatest("prefixes", F.lit(task_rows(points.sparkSession)))
    )
    bucket_counts = materialize(
        point_counts.join(prefix_counts, "group").select(
            "group", "count", num_buckets.alias("lanes")
        )
    )

    key = F.col("key").cast("binary")
    point_events = lookup(points, bucket_counts, ["group"]).withColumns(
        {
            "lane": F.pmod(F.xxhash64("host", "path"), F.col("lanes")),
            "at": key,
            "step": F.lit(_LOOK),
        }
    )
    # The byte 0xFF never occurs in UTF-8, so the upper bound sorts after every key that starts with the prefix.
    boundaries = [(key, _PUSH), (F.concat(key, F.lit(b"\xff")), _POP)]
    boundary_events = (
        lookup(prefixes, bucket_counts, ["group"])
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
        .select(
            "*",
            F.inline(
                F.array(
                    *(
                        F.struct(position.alias("at"), F.lit(step).alias("step"))
                        for position, step in boundaries
                    )
                )
            ),
        )
    )
    return point_events.unionByName(
        boundary_events, allowMissingColumns=True
    ).withColumn("height", F.sum("step").over(_sweep_window()))


def _sweep_window(*partition_cols: str) -> WindowSpec:
    """Return a running window over a salt bucket's events. When a point equals a prefix, the push sorts first."""
    window = Window.partitionBy("group", "lane", *partition_cols).orderBy(
        "at", F.desc("step")
    )
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _last_push(condition: Column) -> Column:
    return F.last(
        F.when((F.col("step") == _PUSH) & condition, F.col("entry")), ignorenulls=True
    )
