"""The bucketed sessionizer against a brute-force computation on small rows."""

from __future__ import annotations

import datetime
import random

import pytest

from farebox.operators.sessions import sessionize

T0 = datetime.datetime(2025, 10, 1, 0, 0, 0)


def brute_force(events, gap):
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    out = []
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((start, prev + datetime.timedelta(seconds=gap), k, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((start, prev + datetime.timedelta(seconds=gap), k, n))
    return sorted(out, key=lambda r: (r[2] is None, r[2] or 0, r[0]))


def run(spark, events, gap, bucket):
    df = spark.createDataFrame(events, "k int, ts timestamp")
    rows = sessionize(df, "k", "ts", gap, bucket).collect()
    got = [(r["window_start"], r["window_end"], r["k"], r["num_trips"]) for r in rows]
    return sorted(got, key=lambda r: (r[2] is None, r[2] or 0, r[0]))


def test_events_exactly_one_gap_apart_share_a_session(spark):
    # Made-up events: a pair exactly one gap apart, one just over, NULL keys.
    s = datetime.timedelta(seconds=1)
    events = [(1, T0), (1, T0 + 300 * s), (1, T0 + 601 * s), (None, T0), (None, T0)]
    assert run(spark, events, 300, 60) == brute_force(events, 300)
    assert run(spark, events, 300, 60)[0][3] == 2


@pytest.mark.parametrize("bucket", [7, 60, 3600])
def test_random_events_match_brute_force_across_bucket_sizes(spark, bucket):
    rng = random.Random(bucket)
    events = []
    for _ in range(400):
        k = rng.choice([1, 2, 3, None])
        events.append((k, T0 + datetime.timedelta(seconds=rng.randint(0, 4000))))
    # A hot key with a long unbroken session spanning many buckets.
    events += [(9, T0 + datetime.timedelta(seconds=10 * i)) for i in range(300)]
    assert run(spark, events, 60, bucket) == brute_force(events, 60)
