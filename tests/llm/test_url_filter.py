"""Tests for URL filtering. All hosts and blocklists are fictional."""

from datetime import datetime, timedelta
from random import Random

from reelyard.llm.url_filter import ACTIONS, classify_captures, build_validity_intervals
from tests.support import assert_same_rows, get_physical_plan, rows, settings, table

ENTRY_SCHEMA = "rule string, category string, action string, dated_at timestamp_ntz"
CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


def compute_expected_verdict(url, fetched_at, entries):
    host, *path = url.removeprefix("https://").split("/")
    latest = {}
    sorted_entries = sorted(
        entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
    )
    for rule, category, action, dated_at in sorted_entries:
        domain, *path_prefix = rule.split("/")
        matches_url = (
            f".{host}".endswith(f".{domain}")
            and path[: len(path_prefix)] == path_prefix
        )
        if matches_url and dated_at <= fetched_at:
            latest[rule, category] = (
                len(domain),
                len(path_prefix),
                action,
                dated_at,
                category,
                rule,
            )
    active = [entry for entry in latest.values() if entry[2] != "remove"]
    _, _, action, dated_at, category, rule = max(active, default=[None] * 6)
    return url, fetched_at, action == "block", rule, category, dated_at


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("A.example", "spam", "block", day(1)),
        ("a.example.", "spam", "allow", day(1)),
        ("http://a.example/", "spam", "remove", day(1.5)),
        ("a.example", "spam", "allow", day(40)),
        ("a.example", "spam", "block", day(90)),
        ("a.example", None, "block", day(2)),
        ("a.example", None, "remove", day(3)),
        ("a.example", "spam", "ponder", day(50)),
        ("a.example", "spam", None, day(50)),
        ("a.example", "spam", "block", None),
        (None, "spam", "block", day(1)),
        ("", "spam", "block", day(1)),
    ]
    intervals_df = build_validity_intervals(
        table(spark, ENTRY_SCHEMA, entries * 2)
    ).drop("labels", "segments")
    expected = [
        ("a.example", "spam", "block", day(1), day(1.5)),
        ("a.example", "spam", "allow", day(40), day(90)),
        ("a.example", "spam", "block", day(90), None),
        ("a.example", None, "block", day(2), day(3)),
    ]
    assert_same_rows(intervals_df, expected)


def test_verdicts_match_point_in_time_blocklist_replay(spark):
    rng = Random(3)

    def random_url():
        host = rng.choice(["a.example", "w.a.example", "x.w.a.example", "ba.example"])
        return host + rng.choice(["", "", "/p", "/p/q", "/pq", "/p/q/r"])

    def random_timestamp():
        return day(rng.randrange(0, 240, 3) / 2)

    entries = [
        (random_url(), rng.choice("xy"), rng.choice(ACTIONS), random_timestamp())
        for _ in range(80)
    ]
    captures = [
        (f"https://{rng.choice(['', 'm.'])}{random_url()}", random_timestamp())
        for _ in range(600)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        classified_df = classify_captures(
            table(spark, CAPTURE_SCHEMA, captures), table(spark, ENTRY_SCHEMA, entries)
        )
        assert_same_rows(
            classified_df,
            [compute_expected_verdict(*capture, entries) for capture in captures],
        )
    assert not any(
        node in get_physical_plan(classified_df)
        for node in ("Python", "Broadcast", "Cartesian")
    )


def test_handles_edge_case_urls_and_column_name_collisions(spark):
    cases = [
        (" HTTPS://me:pw@WWW.Bad.Example.:8080//ads/x?y#z", day(1), True),
        ("bad.example/ads?next=/other", day(1), True),
        (f"//{'a.' * 20_000}bad.example/ads{'/b' * 20_000}", day(1), True),
        ("http://[2001:db8::1]:80/", day(1), True),
        ("https://bad.example/Ads", day(1), False),
        ("https://bad.example@good.example/ads", day(1), False),
        ("https://good.example/bad.example/ads", day(1), False),
        ("https://bad.example/ads", day(0.5), False),
        ("https://bad.example/ads", None, False),
        ("", day(1), False),
        (None, day(1), False),
    ]
    entries = [
        (rule, "ads", "block", day(1)) for rule in ("bad.example/ads/", "[2001:DB8::1]")
    ]
    schema = f"{CAPTURE_SCHEMA}, visit boolean, rule int, host int"
    captures_df = table(spark, schema, [(*case, 1, 2) for case in cases * 2])
    classified_df = classify_captures(captures_df, table(spark, ENTRY_SCHEMA, entries))
    assert_same_rows(classified_df.select("url", "fetched_at", "blocked"), cases * 2)
    assert classified_df.columns[:5] == [
        "url",
        "fetched_at",
        "visit",
        "host",
        "blocked",
    ]


def test_urls_are_normalized_before_rule_matching(spark):
    cases = {
        "https://bad.example/%61ds": "bad.example/ads",
        "https://%42ad%2Eexample/ads": "bad.example/ads",
        "https://bad。example/ads": "bad.example/ads",
        "https://bad.exa\tmple/a\nds": "bad.example/ads",
        "https://bad.example/news/.././ads/x": "bad.example/ads",
        "https://bad.example/../news/%2e%2E/ads": "bad.example/ads",
        r"https:\\bad.example\ads\@good.example": "bad.example/ads",
        "https://bad.example/caf%c3%a9+%2f": "bad.example/café+%2F",
        "https://bad.example/%FF/100%": "bad.example/%FF",
        "https://bad.example/%FE": None,
        "https://bad.example/ads/../news": None,
        "https://bad.example/ads%2Fx": None,
        "https://bad.example/ads%3Fx": None,
        "https://bad.example/%2561ds": None,
    }
    rules = ["bad.example/ads", "bad.example/café%2B%2F", "bad.example/%FF"]
    entries_df = table(
        spark, ENTRY_SCHEMA, [(rule, "ads", "block", day(0)) for rule in rules]
    )
    classified_df = classify_captures(
        table(spark, CAPTURE_SCHEMA, [(url, day(1)) for url in cases]), entries_df
    )
    assert dict(rows(classified_df.select("url", "rule"))) == cases


def test_deeply_nested_rule_adds_only_its_own_depth_to_lookup(spark):
    deep_rule = f"{'a.' * 3000}example{'/b' * 3000}"
    entries = [
        ("example", "spam", "allow", day(0)),
        (deep_rule, "spam", "block", day(0)),
    ]
    captures = [(f"w.{deep_rule}/c", day(1)), (deep_rule.removesuffix("/b"), day(2))]
    classified_df = classify_captures(
        table(spark, CAPTURE_SCHEMA, captures), table(spark, ENTRY_SCHEMA, entries)
    )
    assert dict(rows(classified_df.select("fetched_at", "rule"))) == {
        day(1): deep_rule,
        day(2): "example",
    }


def test_handles_empty_tables(spark):
    captures_df = table(spark, CAPTURE_SCHEMA, [("a.example", day(1))])
    entries_df = table(spark, ENTRY_SCHEMA, [("a.example", "spam", "block", day(0))])
    expected_unmatched = [("a.example", day(1), False, None, None, None)]
    assert (
        rows(classify_captures(captures_df, entries_df.limit(0))) == expected_unmatched
    )
    assert rows(classify_captures(captures_df.limit(0), entries_df)) == []
