"""Sessions of page edits, with edits that come late, twice and in any order."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.operators.sessions import session_cells, sessions
from tidemark.plans import edits
from tidemark.streaming import medallion as m

START = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
PAUSE = 60


def _messages(n=300, seed=4):
    """Made-up broker messages: pauses around the limit, equal times, missing fields, and some redelivered."""
    pick, at, rows = random.Random(seed), START, []
    for i in range(n):
        at += dt.timedelta(milliseconds=pick.choice([0, 1, 20_000, 59_999, 60_000, 60_001, 200_000]))
        edit = {"wikipedia": pick.choice(["a", "a", "b", None]), "page": pick.choice(["P", "P", "p", "é", None]),
                "user": pick.choice(["u", "v", "w", None]), "timestamp": at.isoformat(timespec="milliseconds").replace("+00:00", "Z")}
        value = pick.choice([json.dumps(edit)] * 9 + ["{broken", json.dumps(edit | {"timestamp": None})]).encode()
        rows.append((None, value, "edits", i % 3, i, START, 0))
    return rows + pick.sample(rows, 50)


def _expected(rows):
    pages = defaultdict(list)
    for value in {r[2:5]: r[1] for r in rows}.values():
        e = {} if value == b"{broken" else json.loads(value)
        if e.get("wikipedia") and e.get("page") and e.get("timestamp"):
            pages[e["wikipedia"], e["page"]].append((dt.datetime.fromisoformat(e["timestamp"]), e["user"]))
    found = []
    for page, events in pages.items():
        events.sort(key=lambda e: e[0])
        groups = [[events[0]]]
        for event in events[1:]:
            if event[0] - groups[-1][-1][0] > dt.timedelta(seconds=PAUSE):
                groups.append([])
            groups[-1].append(event)
        found += [(*page, g[0][0].timestamp(), g[-1][0].timestamp(), len(g), len({u for _, u in g if u})) for g in groups]
    return sorted(found)


def _rows(found):
    times = [F.unix_micros(c).alias(c) for c in ("session_start", "session_end")]
    return sorted((r[0], r[1], r[2] / 1e6, r[3] / 1e6, r[4], r[5]) for r in found.select("wikipedia", "page", *times, "edits", "users").collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_after_restarts_in_any_order(spark, tmp_path, seed):
    rows = _messages()
    random.Random(seed).shuffle(rows)
    source, seen = str(tmp_path / "messages"), []
    for start in range(0, len(rows), 120):
        for half in (rows[start:start + 60], rows[start + 60:start + 120]):
            if half:
                spark.createDataFrame(half, m.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
                seen += half
        found = edits.keep_page_sessions(spark, source, f"sessions_{seed}", str(tmp_path / "checkpoint"), PAUSE, max_files_per_trigger=1)
        assert _rows(found) == _expected(seen)


def test_times_before_1970_and_no_events(spark):
    events = spark.sql("""SELECT 'k' AS k, timestamp_millis(ms) AS t, CAST(NULL AS STRING) AS who
                          FROM VALUES (-60001L), (-1L), (0L), (59999L), (60000L), (120001L) AS v(ms)""")
    found = lambda df: sorted((r[0], r[1], r["events"], r["members"]) for r in sessions(
        session_cells(df, ["k"], "t", "who", 60), ["k"], "who", 60)
        .select(F.unix_millis("session_start"), F.unix_millis("session_end"), "events", "members").collect())
    assert found(events) == [(-60001, 60000, 5, 0), (120001, 120001, 1, 0)]
    assert found(events.where("false")) == []
    with pytest.raises(ValueError):
        session_cells(events, ["k"], "t", "who", 0)
