"""Results of a stream that are merged from every micro-batch.

A watermark closes windows and drops what comes later. Here each micro-batch
adds its own partial result as a part of the stored result, and parts are merged
when they are read, so no message is ever late. A repeated micro-batch replaces
its part. Parts are folded into one from time to time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.relational import among
from farebox.sinks.lake import read_started, replace_period

#: The micro-batches that a part covers, the last one included.
COVERS = ["first_batch", "last_batch"]
#: So many parts are folded into one.
FOLD = 50


@dataclass(frozen=True)
class MergedResult:
    """A result stored under ``path``: ``partial`` turns events into rows of
    the given schema, and ``merge`` joins the rows of several micro-batches."""

    path: str
    schema: str
    partial: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's part. Adding the same batch again changes nothing."""
        spark = events.sparkSession
        self._write(self.partial(events), (batch_id, batch_id))
        # A part that was folded in this batch may be incomplete if the batch is repeated.
        parts = self._parts(spark, lambda first, last: last < batch_id or first == batch_id)
        if len(parts) >= FOLD:
            self._write(self._merged(spark, parts), (parts[0][0], batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        """The result over all micro-batches so far."""
        return self._merged(spark, self._parts(spark, lambda first, last: True))

    def _write(self, rows: DataFrame, covers: tuple[int, int]) -> None:
        replace_period(rows.withColumns({name: F.lit(batch) for name, batch in zip(COVERS, covers)}), self.path, COVERS)

    def _parts(self, spark: SparkSession, usable: Callable[[int, int], bool]) -> list[tuple[int, int]]:
        """Parts that cover each micro-batch once: folded ones before those they were made of."""
        found = [tuple(r) for r in self._stored(spark).select(*COVERS).distinct().collect()]
        parts: list[tuple[int, int]] = []
        for first, last in sorted((p for p in found if usable(*p)), key=lambda p: (p[0], -p[1])):
            if not parts or first > parts[-1][1]:
                parts.append((first, last))
        return parts

    def _stored(self, spark: SparkSession) -> DataFrame:
        return read_started(spark, self.path, ", ".join([self.schema, *[f"{name} long" for name in COVERS]]), COVERS)

    def _merged(self, spark: SparkSession, parts: list[tuple[int, int]]) -> DataFrame:
        return self.merge(self._stored(spark).where(among(COVERS, parts)).drop(*COVERS))
