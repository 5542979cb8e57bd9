"""Storing trips so that a filter on any of several columns skips most of them.

Rows are put in the order of a space-filling curve (Z-order) over the columns'
places in their own distributions. Neighbours on the curve are alike in every
column, so each file covers a narrow range of all of them, and Parquet's smallest
and largest values let a filter on one column skip the files outside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Each column's distribution is cut into 2**BITS places.
BITS = 5
#: Files of a small table, and rows of a file in a large one.
LEAST_FILES, FILE_ROWS = 128, 2_000_000


def _place(value: Column, edges: list) -> Column:
    """How many of the edges lie below the value; 0 for NULL. A frequent value
    is an edge several times over, which parts it from its neighbours early on."""
    below = F.filter(F.array(*[F.lit(edge) for edge in edges]), lambda edge: edge < value)
    return F.coalesce(F.size(below), F.lit(0)) if edges else F.lit(0)


def write_for_filters(trips: DataFrame, path: str, filters: dict[str, Column]) -> None:
    """Store trips along a curve over ``filters``: whole numbers, each derived
    from a column that keeps its order. Equal rows may go to different files."""
    parts = [(i + 0.5) / 2**BITS for i in range(2**BITS)]
    found = trips.agg(F.count("*"), *[F.percentile_approx(value, parts, 10_000) for value in filters.values()]).first()
    places = [_place(value, edges or []) for value, edges in zip(filters.values(), found[1:])]
    curve = sum((F.shiftleft(F.shiftright(place, bit).bitwiseAND(F.lit(1)), bit * len(places) + i)
                 for i, place in enumerate(places) for bit in range(BITS + 1)), F.lit(0))
    order = ["_curve", *[f"_{name}" for name in filters], "_row"]
    placed = trips.withColumns({"_curve": curve, **{f"_{name}": value for name, value in filters.items()}, "_row": F.monotonically_increasing_id()})
    files = max(LEAST_FILES, found[0] // FILE_ROWS)
    placed.repartitionByRange(files, *order).sortWithinPartitions(*order).drop(*order).write.parquet(path)


def rows_read(spark: SparkSession, path: str, filters: dict[str, Column]) -> DataFrame:
    """Per filter and value (as a whole number): the rows that match, and the
    rows of all files whose range of values holds it.

    A file counts from its smallest value on and no longer after its largest, so
    running sums over the values do without comparing each value with each file.
    """
    stored = spark.read.parquet(path).select(F.col("_metadata.file_path").alias("file"), *[value.alias(name) for name, value in filters.items()])
    files = stored.groupBy("file").agg(F.count("*").alias("n"), *[f(name).alias(f"{f.__name__}_{name}") for name in filters for f in (F.min, F.max)])

    def each(frame: DataFrame, value: str, **measures: Column) -> DataFrame:
        """(filter_column, value, measures) for every filter."""
        cells = F.array(*[F.struct(F.lit(name).alias("filter_column"), F.col(value.format(name)).cast("long").alias("value")) for name in filters])
        return frame.select(F.inline(cells), *[m.alias(n) for n, m in measures.items()]).where("value is not null")

    one, none, n = F.lit(1).cast("long"), F.lit(0).cast("long"), F.col("n")
    counted = each(stored, "{}", matching=one, opened=none, closed=none)
    events = counted.union(each(files, "min_{}", matching=none, opened=n, closed=none)).union(each(files, "max_{}", matching=none, opened=none, closed=n))
    values = events.groupBy("filter_column", "value").agg(*[F.sum(c).alias(c) for c in ("matching", "opened", "closed")])
    order = Window.partitionBy("filter_column").orderBy("value")
    opened = F.sum("opened").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    closed = F.coalesce(F.sum("closed").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return values.select("filter_column", "value", F.col("matching").alias("matching_rows"), (opened - closed).alias("read_rows"))
