"""Tests for effective-dated URL lists against a change log replay. All URLs are fictional."""

import random
import re
from datetime import date, datetime, timedelta

from tests.llm.samples import sort_rows, table
from tillhouse.llm.url_lists import screen_captures, build_validity_intervals

ENTRIES_SCHEMA = (
    "list_name string, effect string, pattern string, action string, effective_on date"
)
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def test_builds_validity_intervals_from_change_log(spark):
    changes = [
        ("remove", 1),
        ("add", 2),
        ("add", 2),
        ("add", 4),
        ("remove", 6),
        ("remove", 7),
    ]
    changes += [("remove", 9), ("add", 9), ("rename", 11), (None, 12)]
    rows = [
        ("spam", "block", "*.Bad.example/", action, day(n)) for action, n in changes
    ]
    rows += [
        ("spam", "block", pattern, "add", day(1)) for pattern in (None, "", "/path")
    ]
    rows += [("spam", None, "a.example", "add", day(1))]
    rows += [("spam", "block", "b.example", "add", None)]
    assert sorted(
        build_validity_intervals(table(spark, rows, ENTRIES_SCHEMA)).collect()
    ) == [
        ("spam", "block", "bad.example", day(2), day(6)),
        ("spam", "block", "bad.example", day(9), None),
    ]


def test_screening_matches_change_log_replay_for_each_capture(spark):
    rng = random.Random(0)

    def generate_url_parts() -> tuple[tuple, tuple]:
        host = (*rng.choices("ab", k=rng.randrange(4)), "example")
        return host, tuple(rng.choices(["x", "xy"], k=rng.randrange(3)))

    def format_url(host: tuple, path: tuple) -> str:
        return "/".join([".".join(host), *path])

    def get_expected_decision(
        host: tuple, path: tuple, fetched_at: datetime
    ) -> tuple[bool, str | None]:
        entry_states = {}
        for effective_on, added, *entry in sorted(change_log):
            if effective_on <= fetched_at.date():
                entry_states[tuple(entry)] = added
        matches = [
            (len(domain), len(prefix), effect == "block", format_url(domain, prefix))
            for (_, effect, domain, prefix), added in entry_states.items()
            if added
            and host[-len(domain) :] == domain
            and path[: len(prefix)] == prefix
        ]
        return max(matches)[2:] if matches else (False, None)

    lists = [("one", "block"), ("two", "block"), ("two", "allow")]
    change_log = [
        (
            day(rng.randint(3, 25)),
            rng.random() < 0.5,
            *rng.choice(lists),
            *generate_url_parts(),
        )
        for _ in range(200)
    ]
    start = datetime(2024, 1, 1)
    fetches = [
        (*generate_url_parts(), start + timedelta(hours=6 * rng.randrange(120)))
        for _ in range(500)
    ]
    entries = [
        (name, effect, format_url(*target), "add" if added else "remove", effective_on)
        for effective_on, added, name, effect, *target in change_log
    ]
    captures = [
        (n, f"http://{format_url(*url)}", fetched_at)
        for n, (*url, fetched_at) in enumerate(fetches)
    ]
    screened = screen_captures(
        table(spark, captures, CAPTURES_SCHEMA), table(spark, entries, ENTRIES_SCHEMA)
    )
    actual = [(row["blocked"], row["target"]) for row in sort_rows(screened, "page_id")]
    assert actual == [get_expected_decision(*fetch) for fetch in fetches]
    plan = screened._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_handles_url_variants_boundaries_and_edge_case_rows(spark):
    start = datetime(2024, 1, 2)
    end = datetime(2024, 1, 5, 23, 59, 59)
    cases = [
        (" HTTPS://user:word@WWW.Bad.Example.:8080//ads//1?q=/x#y", start, True),
        ("bad.example/ads", end, True),
        ("//bad.example/ads?", end, True),
        ("http://" + "a." * 50_000 + "bad.example/ads" + "/b" * 50_000, start, True),
        ("http://bad.example/ads", start - timedelta(seconds=1), False),
        ("http://bad.example/ads", end + timedelta(seconds=1), False),
        ("http://bad.example/ads", None, False),
        ("http://bad.example/adsense", start, False),
        ("http://notbad.example/ads", start, False),
        ("http://bad.example@good.example/ads", start, False),
        ("http://good.example/?to=http://bad.example/ads", start, False),
        *((url, start, False) for url in (None, "", "http:///ads", "http://[::1]/ads")),
    ]
    rows = [
        (n, url, fetched_at, "mine", "kept")
        for n, (url, fetched_at, _) in enumerate(cases)
    ]
    rows += [(None, "bad.example/ads", start, None, "kept")] * 2
    captures = table(spark, rows, f"{CAPTURES_SCHEMA}, blocked string, host string")
    changes = [("add", day(2)), ("remove", day(6))]
    entries = table(
        spark,
        [(None, "block", "bad.example/ads", *change) for change in changes],
        ENTRIES_SCHEMA,
    )
    actual = sort_rows(screen_captures(captures, entries), "page_id")
    assert [row["blocked"] for row in actual] == [
        *(case[2] for case in cases),
        True,
        True,
    ]
    assert {row["host"] for row in actual} == {"kept"}
    assert screen_captures(captures.limit(0), entries).collect() == []
    assert screen_captures(captures, entries.limit(0)).where(
        "NOT blocked"
    ).count() == len(rows)
