"""Every job with a SQL statement of its result equals that SQL, run by DuckDB."""

from __future__ import annotations

import pytest

from farebox.jobs import  streams
from tests.conftest import duck
from tests.helpers import rows_of, sql_rows

# Streaming jobs whose every window closes equal the batch answer when all
# messages sit in one micro-batch (nothing can be late).
STREAM_EQUALS_BATCH = {
    "stream_pickup_counts_tumbling": (streams.stream_pickup_counts_tumbling,
                                      streams.PICKUP_WINDOW_COUNTS_SQL),
    "stream_pickup_sessions": (streams.stream_pickup_sessions, streams.PICKUP_SESSIONS_SQL),
    "stream_hourly_tips": (streams.stream_hourly_tips, streams.HOURLY_TIPS_SQL),
    "stream_windows_to_database": (streams.stream_windows_to_database,
                                   streams.PICKUP_WINDOW_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(STREAM_EQUALS_BATCH))
def test_stream_equals_batch(spark, sf001, name):
    job, sql = STREAM_EQUALS_BATCH[name]
    assert rows_of(job(spark, sf001)) == sql_rows(duck(sf001), sql)
