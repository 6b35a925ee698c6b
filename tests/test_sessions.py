"""Sessions found batch by batch, on made-up events, against a plain search."""

from __future__ import annotations

import datetime as dt
import random

from staryard.streaming.sessions import EVENT, add_events, sessions_so_far

START = dt.datetime(2024, 5, 1)


def plain_sessions(events):
    found = []
    for event_id, user, ts in sorted({e for e in events if None not in e[1:]}, key=lambda e: (e[1], e[2])):
        if found and found[-1][0] == user and ts - found[-1][2] < dt.timedelta(minutes=30):
            found[-1][2:] = [ts, found[-1][3] + 1]
        else:
            found.append([user, ts, ts, 1])
    return sorted(map(tuple, found))


def test_sessions_over_batches(spark, scratch_dir):
    chooser = random.Random(3)
    events = [(k, chooser.randrange(4), START + dt.timedelta(minutes=5 * chooser.randrange(1200))) for k in range(700)]
    # One pause of exactly 30 minutes, one session over midnight, a repeat, and rows that don't count.
    events += [(900, 9, START), (901, 9, START + dt.timedelta(minutes=30)), (902, 8, START + dt.timedelta(hours=23, minutes=50)),
               (903, 8, START + dt.timedelta(hours=24, minutes=5)), (900, 9, START), (904, None, START), (905, 9, None)]
    days = [[e for e in events if (e[2] or START).day == day] for day in range(1, 6)]
    chooser.shuffle(days[0])
    batches = [days[0][:60], days[0][60:] + days[1][:9], days[1][9:], days[2] + days[3], days[4]]
    for batch_id, rows in enumerate(batches):
        for _ in range(1 + batch_id % 2):  # some batches come twice, as after a stop
            add_events(spark.createDataFrame(rows, EVENT), batch_id, scratch_dir)
    assert sorted(map(tuple, sessions_so_far(spark, scratch_dir).collect())) == plain_sessions(events)
    assert spark.read.parquet(f"{scratch_dir}/open/0").count() < 250  # the rest is forgotten
