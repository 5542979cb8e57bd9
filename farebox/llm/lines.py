"""Fuzzy line dedup.

Lines that say nearly the same are grouped and one line of each group stays.
A line is described by its shingles: the nine characters from each of its
characters on. MinHash signatures of the shingles, cut into bands, bring lines
together; the exact Jaccard similarity of their shingles decides; linked lines
form groups.

Every pair of lines that share a band is decided, but not every one is
compared. Sketches rule out pairs that can't be similar enough. Of the rest,
each line is first compared with its bands' centres: the lines that share bands
with the most others, as the original of many near copies does. Pairs that hang
together by then need no comparison; the others are compared once, however many
bands they share.

Texts are shuffled once. Later steps read only the lines that share a band.

Equal lines collapse to one before anything is compared, so a line that
stands in a third of all documents costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.keys import text_key
from farebox.session import shared_dir

SHINGLE_CHARS = 9
#: Lines as similar as 0.8 share one of 7 bands of 3 hashes with a chance of
#: 0.993, at 0.9 of 0.9999.
BANDS, BAND_ROWS = 7, 3
#: Lines of one band that a task compares with the others at a time.
TOGETHER = 1024
#: 64-bit words of a sketch. With 32, the code that Spark generates to compare
#: them passes the 8,000 bytes up to which the JVM compiles a method.
SKETCH_WORDS = 24
#: Shingles of a line that are hashed in one row.
AT_ONCE = 8


def _shingle(wide: Column, at: Column) -> Column:
    """The hash of the shingle that starts at a character, of a line with four
    bytes a character: so it is cut out without reading the line from its start."""
    return F.xxhash64(F.substring(wide, at * 4 + 1, F.lit(4 * SHINGLE_CHARS)))


def _last_shingle(wide: Column) -> Column:
    """Where the last shingle starts; a shorter line is one shingle."""
    return F.greatest(F.length(wide) / 4 - SHINGLE_CHARS, F.lit(0)).cast("int")


def _shingles(wide: Column) -> Column:
    """The hashes of all shingles."""
    # A column would be copied for each shingle, which takes long for long lines; an array's element isn't.
    return F.transform(F.array(wide), lambda line: F.transform(F.sequence(F.lit(0), _last_shingle(line)), lambda at: _shingle(line, at)))[0]


def _numbered_lines(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, doc, line_no, line): the lines that aren't blank, from 0."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return (documents.select(F.col(id_column).alias("doc_id"), text_key(text)["a"].alias("doc"),
                             F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
            .where(F.regexp_like("line", F.lit(r"\S")))
            .withColumn("line_id", F.xxhash64("line"))
            .withColumn("place", F.xxhash64("doc_id", "doc", "line_no")))


def _signatures(distinct: DataFrame) -> DataFrame:
    """(line_id, band): the hash of each band of a line's signature."""
    steps = range(AT_ONCE)
    # A row for every few shingles, as updating the minima costs more than the hashes. The last row repeats the last shingle.
    hashed = (distinct.select("line_id", F.encode("line", "UTF-32").alias("wide")).withColumn("last", _last_shingle(F.col("wide")))
              .select("line_id", "wide", "last", F.explode(F.sequence(F.lit(0), "last", F.lit(AT_ONCE))).alias("at"))
              .select("line_id", *[_shingle(F.col("wide"), F.least(F.col("at") + step, "last")).alias(f"h0_{step}") for step in steps])
              .select("*", *[F.xxhash64(F.lit(row), f"h0_{step}").alias(f"h{row}_{step}") for row in range(1, BAND_ROWS) for step in steps]))
    # The smallest hash after XOR with a constant: another order for each band.
    flips = [(band * 0x9E3779B97F4A7C15 & (1 << 64) - 1) - (1 << 63) for band in range(1, BANDS + 1)]
    least = [F.min(F.least(*[F.col(f"h{row}_{step}").bitwiseXOR(F.lit(flip)) for step in steps])).alias(f"m{band}_{row}")
             for band, flip in enumerate(flips) for row in range(BAND_ROWS)]
    signed = hashed.groupBy("line_id").agg(*least)
    bands = [F.xxhash64(F.lit(band), *[f"m{band}_{row}" for row in range(BAND_ROWS)]) for band in range(BANDS)]
    return signed.select("line_id", F.explode(F.array(*bands)).alias("band"))


def _sketches(distinct: DataFrame) -> DataFrame:
    """(line_id, size, w0, w1, ...): the number of different shingles, and words
    whose bits tell if an odd number of their hashes falls there. Two lines'
    words differ in no more bits than there are shingles that only one of the
    lines has; those that both have don't hide any."""
    hashed = (distinct.select("line_id", "line").repartition("line_id").select("line_id", F.encode("line", "UTF-32").alias("wide"))
              .select("line_id", F.explode(F.array_distinct(_shingles(F.col("wide")))).alias("h")))
    words = (hashed.groupBy("line_id", F.pmod(F.shiftright("h", 6), F.lit(SKETCH_WORDS)).alias("word"))
             .agg(F.count("*").alias("n"), F.bit_xor(F.expr("shiftleft(1L, cast(h & 63 as int))")).alias("bits")))
    return words.groupBy("line_id").agg(F.sum("n").alias("size"), *[
        F.max(F.when(F.col("word") == i, F.col("bits"))).alias(f"w{i}") for i in range(SKETCH_WORDS)]).na.fill(0)


def _may_be_similar(x: str, y: str, similarity: float) -> Column:
    """Whether the sketches of two lines, named by alias, leave it open."""
    differing = sum((F.bit_count(F.col(f"{x}.w{i}").bitwiseXOR(F.col(f"{y}.w{i}"))) for i in range(SKETCH_WORDS)), F.lit(0))
    most = (1 - similarity) / (1 + similarity) * (F.col(f"{x}.size") + F.col(f"{y}.size")) + 1e-6
    return (F.abs(F.col(f"{x}.size") - F.col(f"{y}.size")) <= most) & (differing <= most)


def _similar(pairs: DataFrame, distinct: DataFrame, similarity: float) -> DataFrame:
    """The (a, b) pairs of lines that are similar enough."""
    left = distinct.select(F.col("line_id").alias("a"), F.col("line").alias("line_a"))
    right = distinct.select(F.col("line_id").alias("b"), F.col("line").alias("line_b"))
    wide = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.encode("line_a", "UTF-32").alias("wide_a"), F.encode("line_b", "UTF-32").alias("wide_b"))
    # As a generator's output the shingles are hashed once, not at each use. Grouping rows of shingles instead would spill.
    both = wide.select("a", "b", F.inline(F.array(F.struct(_shingles(F.col("wide_a")).alias("x"), _shingles(F.col("wide_b")).alias("y")))))
    return (both.select("a", "b", F.size(F.array_intersect("x", "y")).alias("common"), F.size(F.array_union("x", "y")).alias("either"))
            .where(F.col("common") >= similarity * F.col("either")).select("a", "b"))


def _pairs_apart(members: DataFrame, groups: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """(a, b) pairs that share a band but no group yet, without those whose
    sketches differ too much. ``members`` has (line_id, shared, band, n)."""
    grouped = (members.join(groups.withColumnRenamed("node", "line_id"), "line_id", "left")
               .withColumn("component", F.coalesce("component", "line_id")))
    apart = (grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("band"))
    lines = grouped.join(apart, "band").select("line_id", "shared", "band", "component", F.ceil(F.col("n") / TOGETHER).alias("parts")).checkpoint()
    sketched = lines.join(sketches, "line_id")
    # Each line meets every part of its band, so that a large band is dealt to many tasks.
    left = sketched.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).alias("x")
    right = sketched.withColumn("part", F.pmod(F.xxhash64("line_id"), F.col("parts"))).alias("y")
    return (left.join(right, (F.col("x.band") == F.col("y.band")) & (F.col("x.part") == F.col("y.part"))
                      & (F.col("x.line_id") > F.col("y.line_id")) & (F.col("x.component") != F.col("y.component"))
                      & _may_be_similar("x", "y", similarity)
                      & (F.col("x.band") == F.array_min(F.array_intersect("x.shared", "y.shared"))))
            .select(F.col("x.line_id").alias("a"), F.col("y.line_id").alias("b")))


def _banded(distinct: DataFrame) -> DataFrame:
    """The distinct lines with ``bands``: those (band, n) that a line shares
    with others, and the number of lines there; null if there are none."""
    # One shuffle of the bands serves to count and to look up, as both read the same columns: so "line_id" tells if a band is shared.
    bands = _signatures(distinct).repartition("band")
    shared = (bands.groupBy("band").agg(F.count("*").alias("n"), F.min("line_id").alias("low"), F.max("line_id").alias("high"))
              .where("low < high").select("band", "n"))
    found = bands.join(shared, "band").groupBy("line_id").agg(F.collect_list(F.struct("band", "n")).alias("bands"))
    return distinct.join(found, "line_id", "left")


def _links(banded: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect, directly or through others, all lines
    (line_id, line, bands) that share a band and are similar enough."""
    company = F.aggregate("bands", F.lit(0).cast("long"), lambda n, band: n + band["n"])
    members = banded.select("line_id", company.alias("company"), F.col("bands.band").alias("shared"), F.inline("bands"))
    sketches = _sketches(banded).checkpoint()
    centres = members.groupBy("band").agg(F.max(F.struct("company", "line_id"))["line_id"].alias("centre"))
    central = (members.join(centres, "band").where("line_id != centre").select(F.greatest("line_id", "centre").alias("a"), F.least("line_id", "centre").alias("b"))
               .distinct().alias("p").join(sketches.alias("x"), F.col("a") == F.col("x.line_id")).join(sketches.alias("y"), F.col("b") == F.col("y.line_id"))
               .where(_may_be_similar("x", "y", similarity)).select("a", "b"))
    groups = connected_components(_similar(central, banded, similarity))
    # Bands of two lines are settled by now.
    apart = _pairs_apart(members.where("n > 2").select("line_id", "shared", "band", "n"), groups, sketches, similarity)
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_similar(apart, banded, similarity))


def similar_lines(distinct: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Links (a, b) that connect, directly or through others, all distinct
    lines (line_id, line) that share a band and whose shingle sets have at
    least the given Jaccard similarity."""
    return _links(_banded(distinct).where("bands is not null").checkpoint(), similarity)


def repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   similarity: float = 0.8) -> DataFrame:
    """Per document: ``n_lines``, ``n_removed`` and ``removed``, the sorted
    numbers (from 0) of lines that another document or an earlier place
    already has, word for word or nearly.

    Which line of a group stays is arbitrary but fixed. Blank lines always
    stay; null and empty texts have one blank line. Rows that repeat both id
    and text are decided alike and come as one.
    """
    shared_dir(documents.sparkSession)
    lines = _numbered_lines(documents, id_column, text_column)
    # The condition always holds. It makes the signatures read the same columns as the rest, so that the texts are shuffled once.
    distinct = (lines.groupBy("line_id").agg(F.max("line").alias("line"), F.min("place").alias("place"), F.max("place").alias("last"))
                .where("place <= last"))
    # Only lines that stand in more than one place or share a band can go, and only the latter's texts are still needed.
    some = (_banded(distinct).where("bands is not null or place != last")
            .withColumn("line", F.when(F.col("bands").isNotNull(), F.col("line"))).checkpoint())
    groups = connected_components(_links(some.where("bands is not null").select("line_id", "line", "bands"), similarity))
    places = (some.select("line_id", "place", "last").join(groups, F.col("line_id") == F.col("node"), "left")
              .select("line_id", "place", "last", "component"))
    kept = places.groupBy(F.coalesce("component", "line_id").alias("component")).agg(F.min("place").alias("keep"))
    # Only lines that stand in more than one place can go.
    repeated = (places.where("component is not null or last != place")
                .withColumn("component", F.coalesce("component", "line_id")).join(kept, "component").select("line_id", "keep"))
    removed = (lines.select("doc_id", "doc", "line_no", "line_id", "place").join(repeated, "line_id")
               .where("place != keep").groupBy("doc_id", "doc").agg(F.sort_array(F.collect_set("line_no")).alias("removed")))
    text = F.coalesce(F.col(text_column), F.lit(""))
    every = documents.select(F.col(id_column).alias("doc_id"), text_key(text)["a"].alias("doc"),
                             F.size(F.split(text, "\n")).cast("long").alias("n_lines")).distinct()
    found = every.alias("e").join(removed.alias("r"), F.col("e.doc_id").eqNullSafe(F.col("r.doc_id"))
                                  & (F.col("e.doc") == F.col("r.doc")), "left")
    return found.select("e.doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
                        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines of the given numbers."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line, number: ~F.array_contains(removed, number)), "\n")
