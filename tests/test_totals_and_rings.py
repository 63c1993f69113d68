"""Stored totals that only new events update, and users who rate in concert."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from ratekit.operators.totals import RatingTotals

RATINGS = "user_id long, item_id long, rating double, ts long"
START = datetime(2020, 2, 27, tzinfo=timezone.utc)


def made_up_events(days=5, n=120):
    rng = random.Random(5)
    return [(rng.randrange(6), rng.randrange(5) * 2**40, rng.randrange(1, 11) / 2, rng.randrange(40), START + timedelta(days=rng.randrange(days), minutes=rng.randrange(1440))) for _ in range(n)]


def brute_totals(history, events):
    current, out = {}, {}
    for u, i, r, t in history:
        if r is not None and t is not None:
            current[u, i] = max(current.get((u, i), (t, r)), (t, r))
    for day in sorted({e[4].date() for e in events}):
        todays = [e for e in events if e[4].date() == day]
        for u, i, r, t, _ in todays:
            current[u, i] = max(current.get((u, i), (t, r)), (t, r))
        for k, entity in enumerate(("user", "item")):
            for key in {e[k] for e in todays}:
                ratings = [r for pair, (_, r) in current.items() if pair[k] == key]
                out[day, entity, key] = (len(ratings), pytest.approx(sum(ratings) / len(ratings)))
    return out


def stored(totals):
    rows = totals.by_day().collect()
    assert len({r[:3] for r in rows}) == len(rows)
    return {r[:3]: r[3:] for r in rows}


def test_totals_day_by_day_at_once_and_again(spark, tmp_path):
    history = [(0, 0, 3.0, 10), (0, 0, 3.0, 10), (0, 0, 5.0, 2), (1, 2**40, None, 5), (9, 9, 1.0, 1), (2, 0, 4.0, None)]
    events = made_up_events(3)
    want = brute_totals(history, events)
    table = spark.createDataFrame(events, RATINGS + ", arrived_at timestamp")
    at_once, nightly = (RatingTotals(spark, str(tmp_path / name)) for name in ("once", "nightly"))
    for totals in (at_once, nightly):
        totals.start(spark.createDataFrame(history, RATINGS))
        assert totals.by_day().count() == 0
    at_once.add(table)
    assert stored(at_once) == want
    for day in range(3):
        todays = table.where(f"date(arrived_at) = '{(START + timedelta(days=day)).date()}'")
        if day == 2:
            nightly.add(todays.where("user_id % 2 = 0"))  # the day is given again with what was missing
        nightly.add(todays)
    assert stored(nightly) == want
    nightly.add(table)
    assert stored(nightly) == want
    with pytest.raises(ValueError):
        nightly.start(spark.createDataFrame(history, RATINGS))


def test_a_run_that_broke_off_changes_nothing(spark, tmp_path):
    totals = RatingTotals(spark, str(tmp_path / "store"))
    totals.start(spark.createDataFrame([], RATINGS))
    events = made_up_events(1, 30)
    broken = spark.createDataFrame([(1, 1, 1, (99, 5.0))], "run int, user_id long, item_id long, latest struct<ts: long, rating: double>")
    broken.write.parquet(str(tmp_path / "store" / "run-000001-broken" / "pairs"))  # its totals were never written
    totals.add(spark.createDataFrame(events, RATINGS + ", arrived_at timestamp"))
    assert stored(totals) == brute_totals([], events)


def brute_rings(rows):
    times, items = defaultdict(list), defaultdict(set)
    for u, i, _, t in rows:
        times[u, i].append(t)
        items[u].add(i)
    links = defaultdict(set)
    for a in items:
        for b in items:
            met = sum(any(abs(x - y) <= 86400 for x in times[a, i] for y in times[b, i]) for i in items[a] & items[b])
            if a != b and met >= 3 and 2 * met >= max(len(items[a]), len(items[b])):
                links[a].add(b)
    out = {}
    for user in links:
        ring, todo = {user}, [user]
        while todo:
            new = links[todo.pop()] - ring
            ring |= new
            todo += new
        out[user] = (min(ring), len(ring), len(links[user]))
    return out
