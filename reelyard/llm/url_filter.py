"""Classifies captured pages against the blocklists and allowlists in effect at fetch time.

Domain ownership changes, so the current lists are unreliable for captures that are years old. The
lists are provided as timestamped entries with these columns:

- `rule`: a host, which also matches its subdomains, and an optional path prefix.
- `category`: the name of the list.
- `action`: "block", "allow", or "remove" to delete the rule from that list.
- `dated_at`: when the entry took effect.

URLs and rules are normalised as in a browser, so that an alternative spelling cannot bypass a
rule: backslashes become slashes, tabs and line breaks are dropped, percent escapes are decoded, and
"." and ".." segments are resolved. A host's Unicode and Punycode forms each need their own rule.

Only built-in expressions and equi-joins are used. Neither side is assumed to be small, and the
joins are structured so that Spark can split a skewed host across many tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.operators.joins import lookup_join
from reelyard.storage.scratch import Scratch, materialize, store

# Ordered from least to most strict.
ACTIONS = ["remove", "allow", "block"]
VERDICT_COLUMNS = ("blocked", "rule", "category", "listed_at")

_SCHEME_AND_USERINFO_PATTERN = r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#]*@)?"
_HOST_AND_PATH_PATTERN = (
    _SCHEME_AND_USERINFO_PATTERN + r"(\[[^\]/?#]*+\]|[^:/?#\s]*+)[^/?#]*+([^?#\s]*+)"
)
_LABEL_SEPARATOR_PATTERN = "[.。．｡]"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each block or allow entry with its validity interval [`valid_from`, `valid_to`).

    An interval ends at the next entry for the same rule and category; the latest has a null
    `valid_to`. Timestamp ties go to the strictest action. Rules are normalised like URLs, and
    `labels` and `segments` hold the host and path depths. Entries without a host, a timestamp or a
    known action are ignored. A null category is treated as a list of its own.
    """
    strictness = F.array_position(F.lit(ACTIONS), F.col("action")).cast("int")
    listing_key = F.struct(
        _build_rule_key(F.col("host"), F.col("path")).alias("rule"),
        F.size("host").alias("labels"),
        F.size("path").alias("segments"),
        "category",
    )
    changes = (
        entries.select(
            *_parse_url("rule"), "category", "dated_at", strictness.alias("strictness")
        )
        .filter(
            (F.size("host") > 0)
            & F.col("dated_at").isNotNull()
            & (F.col("strictness") > 0)
        )
        .groupBy(listing_key.alias("listing"), F.col("dated_at").alias("valid_from"))
        .agg(F.element_at(F.lit(ACTIONS), F.max("strictness")).alias("action"))
        .withColumn("day", F.to_date("valid_from"))
    )
    # Partition each rule's entries by day so that a frequently updated rule does not skew one task.
    next_day_change = F.lead(F.min("valid_from")).over(
        Window.partitionBy("listing").orderBy("day")
    )
    days = changes.groupBy("listing", "day").agg(next_day_change.alias("next_day"))
    same_day_change = F.lead("valid_from").over(
        Window.partitionBy("listing", "day").orderBy("valid_from")
    )
    valid_to = F.coalesce("same_day", "next_day").alias("valid_to")
    return (
        changes.withColumn("same_day", same_day_change)
        .join(days, ["listing", "day"])
        .filter(F.col("action") != "remove")
        .select("listing.*", "action", "valid_from", valid_to)
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a point-in-time verdict to each row of `captures`, based on `url` and `fetched_at`.

    Matching entries valid at fetch time are ranked by deepest host, deepest path, block over allow,
    latest timestamp and finally greatest category. `rule`, `category` and `listed_at` describe the
    top entry and `blocked` is true if it is a block; existing columns with these names are
    replaced. If no entry matches, or the host or timestamp is missing, `blocked` is false and the
    rest are null. Hosts match case-insensitively, paths case-sensitively by whole segment.
    """
    depth_metrics = {name: F.collect_set(name) for name in ("labels", "segments")}
    intervals = store(build_validity_intervals(entries), **depth_metrics)
    # Truncate URLs to the maximum rule depth, since URLs that match up to it share a verdict.
    max_labels, max_segments = (
        max(intervals.figures[name], default=0) for name in depth_metrics
    )
    host, path = _parse_url("url")
    url_key = _build_rule_key(
        F.reverse(F.slice(F.reverse(host), 1, max_labels)),
        F.slice(path, 1, max_segments),
    )
    visit_key = F.struct(url_key.alias("place"), "fetched_at").alias("visit")
    keyed_captures = captures.drop(*VERDICT_COLUMNS).select(
        F.struct("*").alias("capture"), visit_key
    )
    active_entries = _join_active_entries(
        materialize(keyed_captures.select("visit").distinct()), intervals
    )
    is_block = (F.col("action") == "block").alias("blocks")
    top_entry = F.max(
        F.struct("labels", "segments", is_block, "valid_from", "category", "rule")
    )
    verdicts = active_entries.groupBy("visit").agg(top_entry.alias("entry"))
    return lookup_join(keyed_captures, verdicts, "visit", "left").select(
        "capture.*",
        F.coalesce("entry.blocks", F.lit(False)).alias("blocked"),
        "entry.rule",
        "entry.category",
        F.col("entry.valid_from").alias("listed_at"),
    )


def _join_active_entries(visits: DataFrame, intervals: Scratch) -> DataFrame:
    """As-of join each `visit` to the intervals that match its URL at its fetch time.

    Including the month in the join key compares a visit only with the entries valid in that month,
    regardless of how long the rule's history is.
    """
    fetched_at = F.col("visit.fetched_at")
    month = F.col("month")
    valid_to = F.col("valid_to")
    candidates = visits.select(
        "visit",
        F.trunc(fetched_at, "month").alias("month"),
        F.explode(
            _candidate_rule_keys(F.col("visit.place"), **intervals.figures)
        ).alias("rule"),
    )
    monthly_intervals = (
        lookup_join(
            intervals.rows, candidates.select("rule", "month").distinct(), "rule"
        )
        .filter(F.trunc("valid_from", "month") <= month)
        .filter(valid_to.isNull() | (month <= F.to_date(valid_to)))
    )
    return (
        lookup_join(candidates, monthly_intervals, ["rule", "month"])
        .filter(F.col("valid_from") <= fetched_at)
        .filter(valid_to.isNull() | (fetched_at < valid_to))
    )


def _parse_url(url_column: str) -> tuple[Column, Column]:
    """Parse a URL into normalised arrays of `host` labels and `path` segments."""
    cleaned_url = F.replace(
        F.regexp_replace(url_column, r"[\t\r\n]", ""), F.lit("\\"), F.lit("/")
    )
    host, path = (
        F.regexp_extract(cleaned_url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    labels = F.array_remove(
        F.split(
            F.lower(_evaluate_once(_normalise_percent_encoding, host)),
            _LABEL_SEPARATOR_PATTERN,
        ),
        "",
    )
    segments = F.transform(
        F.array_remove(F.split(path, "/"), ""), _normalise_percent_encoding
    )
    return labels.alias("host"), _evaluate_once(
        _resolve_dot_segments, F.array_remove(segments, ".")
    ).alias("path")


def _evaluate_once(function: Callable[[Column], Column], value: Column) -> Column:
    """Return `function(value)`, evaluating `value` once however often it is referenced."""
    return F.transform(F.array(value), function)[0]


def _normalise_percent_encoding(part: Column) -> Column:
    """Decode a host or segment, leaving only "%" and "/" escaped. Malformed input is unchanged."""

    def escape_reserved(decoded: Column) -> Column:
        escaped = F.replace(
            F.replace(decoded, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F")
        )
        return F.when(~decoded.contains("\N{REPLACEMENT CHARACTER}"), escaped)

    decoded = F.try_url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))
    return F.coalesce(
        F.when(part.contains("%"), _evaluate_once(escape_reserved, decoded)), part
    )


def _resolve_dot_segments(segments: Column) -> Column:
    """Resolve each ".." by removing it together with the preceding segment."""

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(
            F.concat(path, F.array(segment))
        )

    resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
    return F.when(F.array_contains(segments, ".."), resolved).otherwise(segments)


def _build_rule_key(host: Column, path: Column) -> Column:
    return F.concat_ws("/", F.array_join(host, "."), path)


def _candidate_rule_keys(
    url_key: Column, labels: list[int], segments: list[int]
) -> Column:
    """Return every combination of host suffix and path prefix at the depths used by rules."""
    host = F.substring_index(url_key, "/", 1)
    path = F.regexp_extract(url_key, "(?s)/.*", 0)

    def extract_substrings(text: Column, separator: str, counts: list[int]) -> Column:
        def substring_index(count: Column) -> Column:
            return F.call_function("substring_index", text, F.lit(separator), count)

        num_parts = F.size(F.split(text, f"[{separator}]"))
        counts_array = F.lit(counts).cast("array<int>")
        return F.transform(
            F.filter(counts_array, lambda count: F.abs(count) <= num_parts),
            substring_index,
        )

    host_suffixes = extract_substrings(host, ".", [-depth for depth in labels])
    path_prefixes = extract_substrings(path, "/", [depth + 1 for depth in segments])
    return F.flatten(
        F.transform(
            host_suffixes,
            lambda domain: F.transform(
                path_prefixes, lambda prefix: F.concat(domain, prefix)
            ),
        )
    )
