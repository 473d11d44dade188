"""The stored device states under any order, cut and repetition of the stream, and the open intervals."""

from __future__ import annotations

import random

import pytest

from tidemark.plans import devices
from tidemark.streaming import stored

ACTIONS = ["Open", "close ", " OPEN", "Close", None, "broken", "Open"]


def _events(n=300, devices_=7, seed=4):
    pick = random.Random(seed)
    return [(pick.choice(ACTIONS), pick.randrange(60), None, pick.randrange(devices_)) for _ in range(n)]


def _clean(events):
    name = lambda a: {"open": "Open", "close": "Close"}.get((a or "").strip(" ").lower())
    return [(d, t, name(a)) for a, t, _, d in events if name(a)]


def _expected_states(events):
    out = {}
    for device, time, action in _clean(events):
        last = out.get(device, (-1, "", 0))
        best = max((last[0], last[1] == "Close"), (time, action == "Close"))
        out[device] = (best[0], "Close" if best[1] else "Open", last[2] + 1)
    return {(d, action, time, n) for d, (time, action, n) in out.items()}


def _write(spark, events, path):
    spark.createDataFrame(events, devices.DEVICE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("order", [1, 2])
def test_any_order_and_cut_gives_the_same_states(spark, tmp_path, order):
    events = _events()
    random.Random(order).shuffle(events)
    source, table, checkpoint = str(tmp_path / "events"), f"states_{order}", str(tmp_path / "checkpoint")
    cuts = sorted(random.Random(order).sample(range(300), 5))
    for start, end in zip([0, *cuts[:-1]], cuts):
        _write(spark, events[start:end], source)
    # All files so far in batches of one, then the rest after a restart.
    first = devices.keep_states(spark, source, table, checkpoint, max_files_per_trigger=1)
    assert set(map(tuple, first.collect())) == _expected_states(events[:cuts[-1]])
    _write(spark, events[cuts[-1]:], source)
    for _ in range(2):
        final = devices.keep_states(spark, source, table, checkpoint)
        assert set(map(tuple, final.collect())) == _expected_states(events)


def test_a_batch_delivered_twice_changes_nothing(spark):
    stored.create_stored(spark, "twice", spark.createDataFrame([], "k int, n int").schema)
    rows = lambda *r: spark.createDataFrame(list(r), "k int, n int")
    stored.store_batch(rows((1, 1), (2, 1)), "twice", 0)
    for _ in range(2):
        stored.store_batch(rows((1, 5), (3, 1)), "twice", 1)
        assert spark.table("twice").count() == 4
        assert set(map(tuple, stored.newest(spark, "twice", ["k"]).collect())) == {(1, 5), (2, 1), (3, 1)}
    assert set(map(tuple, stored.latest(spark, "twice").collect())) == {(1, 5), (3, 1)}


def test_no_events(spark, tmp_path):
    _write(spark, [], str(tmp_path / "events"))
    assert devices.keep_states(spark, str(tmp_path / "events"), "no_states", str(tmp_path / "checkpoint")).count() == 0


@pytest.mark.parametrize("block_seconds", [5, 86_400])
def test_intervals_follow_a_state_machine(spark, tmp_path, block_seconds):
    events = _events(400, 9, seed=11) + [("Open", 99, None, 8), ("Open", 99, None, 8)]
    _write(spark, events, str(tmp_path / "device_events.parquet"))
    expected = set()
    for device in range(9):
        opened = None
        for time, opens in sorted((t, a == "Open") for d, t, a in _clean(events) if d == device):
            if opens and opened is None:
                opened = time
            elif not opens and opened is not None:
                expected.add((device, opened, time - opened))
                opened = None
        if opened is not None:
            expected.add((device, opened, None))
    found = devices.open_intervals(spark, str(tmp_path), block_seconds)
    assert found.count() == len(expected)
    assert {(r["deviceId"], int(r["opened_at"].timestamp()), r["seconds_open"]) for r in found.collect()} == expected
