"""Point-in-time URL filtering, checked against explicit cases and a change log replay. All test data is synthetic."""

import random
import re
from collections import Counter
from datetime import date, timedelta

from covermart.llm.url_filter import flag_blocked_captures, validity_intervals
from tests.llm.support import table
from tests.support import row_multiset, physical_plan

CHANGE_SCHEMA = (
    "list_name string, verdict string, entry string, action string, effective_on string"
)
CAPTURE_SCHEMA = "url string, fetched_at string"
CHANGE_LOG = [
    ("spam", "block", "Bad.example", "add", "2024-01-10"),
    ("spam", "block", "bad.example", "add", "2024-01-20"),
    ("spam", "block", "bad.example", "remove", "2024-06-01"),
    ("spam", "block", "bad.example", "remove", "2024-09-01"),
    ("spam", "block", "bad.example", "add", "2024-09-01"),
    ("reviewed", "allow", "bad.example/docs/", "add", "2024-03-01"),
    ("reviewed", "allow", "tie.example", "add", "2024-01-01"),
    ("spam", "block", "tie.example", "add", "2024-01-01"),
    ("spam", "block", "never.example", "remove", "2024-01-01"),
    ("spam", "block", "never.example", "add", None),
    ("spam", "block", None, "add", "2024-01-01"),
    (None, None, "never.example", None, "2024-01-01"),
]


def test_builds_validity_intervals_from_change_log(spark):
    intervals = validity_intervals(table(spark, CHANGE_LOG, CHANGE_SCHEMA)).where(
        "entry NOT LIKE 'tie%'"
    )
    assert set(row_multiset(intervals.select("entry", "valid_from", "valid_to"))) == {
        ("bad.example", date(2024, 1, 10), date(2024, 6, 1)),
        ("bad.example", date(2024, 9, 1), None),
        ("bad.example/docs", date(2024, 3, 1), None),
    }


def test_flags_captures_using_lists_as_of_fetch_date(spark):
    expected = [
        ("https://bad.example/", "2024-01-09 23:59:59", False, None),
        ("https://bad.example/", "2024-01-10 00:00:00", True, "spam"),
        ("https://bad.example/", "2024-01-10 00:00:00", True, "spam"),
        ("HTTP://me@WWW.Bad.Example.:8080?q=1", "2024-05-31", True, "spam"),
        ("https://bad.example/", "2024-06-01", False, None),
        ("https://bad.example/", "2031-01-01", True, "spam"),
        ("https://notbad.example/bad.example", "2024-02-01", False, None),
        ("https://bad.example@good.example/", "2024-02-01", False, None),
        ("https://bad.example\\@good.example/", "2024-02-01", True, "spam"),
        ("https://bad.example/docs/a", "2024-02-29", True, "spam"),
        ("https://bad.example//docs/a#top", "2024-03-01", False, "reviewed"),
        ("https://bad.example/docsearch", "2024-03-01", True, "spam"),
        ("https://bad.example/docs/../shop", "2024-03-01", True, "spam"),
        ("https://bad.example/docs/%2E%2e/shop", "2024-03-01", True, "spam"),
        ("https://bad.example/../.././docs", "2024-03-01", False, "reviewed"),
        ("https://bad.example/%44ocs/c++/100%/%ff", "2024-03-01", False, "reviewed"),
        ("tie.example", "2024-03-01", True, "spam"),
        (
            "https://" + "a." * 20_000 + "bad.example" + "/b" * 20_000,
            "2024-03-01",
            True,
            "spam",
        ),
        ("https://never.example/", "2024-03-01", False, None),
        ("https://bad.example/", None, False, None),
        ("https://bad.example/", "no date", False, None),
        (None, "2024-03-01", False, None),
        ("", "2024-03-01", False, None),
    ]
    flagged_df = flag_blocked_captures(
        table(spark, [row[:2] for row in expected], CAPTURE_SCHEMA),
        table(spark, CHANGE_LOG, CHANGE_SCHEMA),
    )
    assert row_multiset(
        flagged_df.select("url", "fetched_at", "blocked", "list_name")
    ) == Counter(expected)
    assert (
        flagged_df.where("key != 'junk'").isEmpty()
        and flagged_df.columns.count("entry") == 1
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(flagged_df)
    )


def test_verdicts_match_change_log_replay(spark):
    rng = random.Random(1)
    hosts = ["a.example", "x.a.example", "b.example"]
    urls = [host + path for host in hosts for path in ("", "/p", "/p/q")]

    def random_date():
        return str(date(2023, 1, 1) + timedelta(rng.randrange(700)))

    lists = [("one", "block"), ("two", "block"), ("good", "allow")]
    actions = ["add", "remove"]
    changes = [
        (*rng.choice(lists), rng.choice(urls), rng.choice(actions), random_date())
        for _ in range(90)
    ]
    captures = [(rng.choice(urls), random_date()) for _ in range(400)]

    def replay_changes(url, fetched_at):
        sorted_changes = sorted(
            changes, key=lambda change: (change[4], change[3] == "add")
        )
        state = {
            change[:3]: change[3]
            for change in sorted_changes
            if change[4] <= fetched_at
        }
        matches = [
            (-len(entry.split("/")[0]), -len(entry), verdict == "allow", name)
            for (name, verdict, entry), action in state.items()
            if action == "add" and f".{entry}/" in f".{url}/"
        ]
        return (
            (url, fetched_at, not min(matches)[2], min(matches)[3])
            if matches
            else (url, fetched_at, False, None)
        )

    flagged_df = flag_blocked_captures(
        table(spark, captures, CAPTURE_SCHEMA), table(spark, changes, CHANGE_SCHEMA)
    )
    expected = Counter(replay_changes(*capture) for capture in captures)
    assert (
        row_multiset(flagged_df.select("url", "fetched_at", "blocked", "list_name"))
        == expected
    )


def test_handles_empty_captures_or_change_log(spark):
    assert flag_blocked_captures(
        table(spark, [], CAPTURE_SCHEMA), table(spark, CHANGE_LOG, CHANGE_SCHEMA)
    ).isEmpty()
    capture_df = table(spark, [("bad.example", "2024-03-01")], CAPTURE_SCHEMA)
    assert (
        flag_blocked_captures(capture_df, table(spark, [], CHANGE_SCHEMA))
        .first()
        .blocked
        is False
    )
