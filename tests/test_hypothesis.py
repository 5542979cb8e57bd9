"""Property tests: the sessionizer and half-up rounding on generated input."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.functions.scalar import round_hours
from farebox.operators.sessions import sessionize
from tests.test_sessions import T0, brute_force

events_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), st.integers(min_value=0, max_value=3600)),
    min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=events_strategy, gap=st.sampled_from([1, 30, 300]),
       bucket=st.sampled_from([5, 60, 900]))
def test_sessions_equal_brute_force(spark, events, gap, bucket):
    rows = [(k, T0 + dt.timedelta(seconds=s)) for k, s in events]
    df = spark.createDataFrame(rows, "k int, ts timestamp")
    got = sorted(((r["window_start"], r["window_end"], r["k"], r["num_trips"])
                  for r in sessionize(df, "k", "ts", gap, bucket).collect()),
                 key=lambda r: (r[2] is None, r[2] or 0, r[0]))
    assert got == brute_force(rows, gap)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seconds=st.lists(st.integers(min_value=-10**7, max_value=10**7), min_size=1, max_size=50))
def test_round_hours_is_exact_half_up(spark, seconds):
    df = spark.createDataFrame([(s,) for s in seconds], "s long")
    got = [r[0] for r in df.select(round_hours("s")).collect()]
    want = [float((Decimal(s) / Decimal(3600)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
            for s in seconds]
    assert got == want
