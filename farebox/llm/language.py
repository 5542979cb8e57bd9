"""Language identification by language-bitmask n-gram filters.

The frequent n-grams of each language go into one bit-sliced Bloom filter: a
cell holds a bit per language, so a single lookup returns every language that
contains an n-gram. A text's hits are counted per language, corrected for the
filter's false positives, and the language with the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from farebox.llm.keys import row_slices

UNDETERMINED = "und"
NGRAM_BYTES = 5
#: Bits of the filter's cell number, and how many cells each n-gram sets.
CELL_BITS = 20
PROBES = 3
#: Languages whose bits fit in a cell; more languages take further layers of cells.
LAYER = 64
#: A text with fewer n-grams is too short to be rejected for its score.
FEW_NGRAMS = 20
ADDED = ["lang_pred", "score"]


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram of the lower-cased texts as a number, and each text's
    number of n-grams. Texts get a blank at both ends."""
    blank = pa.scalar(" ", pa.large_string())
    lowered = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    padded = pc.binary_join_element_wise(blank, lowered, blank, pa.scalar("", pa.large_string())).cast(pa.large_binary())
    offsets = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset:padded.offset + len(padded) + 1]
    data = np.frombuffer(padded.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    ends = offsets - offsets[0]
    counts = np.maximum(np.diff(ends) - NGRAM_BYTES + 1, 0)
    if not counts.sum():
        return np.empty(0, np.uint64), counts
    grams = np.zeros(len(data) - NGRAM_BYTES + 1, np.uint64)
    for i in range(NGRAM_BYTES):
        grams <<= np.uint64(8)
        grams |= data[i:len(grams) + i]
    # Drop the n-grams that reach into the next text.
    inside = np.ones(len(grams), bool)
    for back in range(1, NGRAM_BYTES):
        across = ends[1:-1] - back
        inside[across[(across >= 0) & (across < len(grams))]] = False
    return grams[inside], counts


def _cells(grams: np.ndarray) -> Iterator[np.ndarray]:
    mixed = grams * np.uint64(0x9E3779B97F4A7C15)
    for probe in range(PROBES):
        yield (mixed >> np.uint64(64 - CELL_BITS - 6 * probe)) & np.uint64((1 << CELL_BITS) - 1)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class LanguageModel:
    """Each layer of ``cells`` holds a bit for each of its languages, 64 at
    most; ``false_hits`` is a language's chance to be returned for an n-gram it
    doesn't contain."""

    languages: list[str]
    cells: list[np.ndarray]
    false_hits: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, np.ndarray]) -> LanguageModel:
        """``grams``: each language's n-grams, the most common language first."""
        layers, filled, all_grams = [], [], list(grams.values())
        for start in range(0, len(all_grams), LAYER):
            own_grams = all_grams[start:start + LAYER]
            width = next(w for w in (8, 16, 32, 64) if len(own_grams) <= w)
            cells = np.zeros(1 << CELL_BITS, f"u{width // 8}")
            for bit, own in enumerate(own_grams):
                for cell in _cells(own):
                    cells[cell] |= cells.dtype.type(1 << bit)
            layers.append(cells)
            filled += [np.mean(cells >> cells.dtype.type(bit) & cells.dtype.type(1)) for bit in range(len(own_grams))]
        return cls(list(grams), layers, np.array(filled) ** PROBES)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's language and the share of its n-grams that the language
        contains. Texts without a letter, and all texts of a model without
        languages, are undetermined with score 0."""
        lettered = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        best, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        grams, counts = ngrams(texts)
        edges = np.concatenate([[0], np.cumsum(counts)])
        shares = np.empty((len(self.languages), len(texts)))
        for layer, cells in enumerate(self.cells):
            found = np.full(len(grams), -1, np.int64).astype(cells.dtype)
            for cell in _cells(grams):
                found &= cells[cell]
            for bit, false_hit in enumerate(self.false_hits[layer * LAYER:(layer + 1) * LAYER]):
                hits = np.concatenate([[0], np.cumsum(found >> found.dtype.type(bit) & found.dtype.type(1), dtype=np.int64)])
                share = (hits[edges[1:]] - hits[edges[:-1]]) / np.maximum(counts, 1)
                shares[layer * LAYER + bit] = np.clip((share - false_hit) / max(1 - false_hit, 1e-9), 0, 1)
        top = shares.argmax(axis=0)
        for i in np.flatnonzero(lettered):
            best[i], score[i] = self.languages[top[i]], shares[top[i], i]
        return best, score


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(*part) for whole in batches for part in row_slices(whole["text"], 1 << 22)):
        names = batch["lang"].to_numpy(zero_copy_only=False)
        for name in np.unique(names.astype(str)):
            grams, n = np.unique(ngrams(batch["text"].filter(pa.array(names == name)))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n, pa.int64())],
                ["lang", "gram", "n"])


def train(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
          sample_rows: int = 3000, grams_per_language: int = 30000) -> LanguageModel:
    """Learns from about ``sample_rows`` random rows of each language (all,
    where it has fewer) and keeps its ``grams_per_language`` most frequent
    n-grams. Rows without text or language are passed over. The languages'
    names and n-grams come to the Spark driver, so ``lang`` must be a label."""
    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count()
             .orderBy(F.desc("count"), "lang").collect()}
    if not sizes:
        return LanguageModel.of({})
    drawn = rows.sampleBy("lang", {name: min(1.0, sample_rows / n) for name, n in sizes.items()}, seed=7)
    counts = (drawn.mapInArrow(_gram_counts, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (counts.withColumn("place", F.row_number().over(frequent))
           .where(F.col("place") <= grams_per_language).select("lang", "gram").toPandas())
    return LanguageModel.of({name: top.gram[top.lang == name].to_numpy(np.int64).view(np.uint64) for name in sizes})


def predicted(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` for each text."""
    @F.arrow_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType())]))
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in row_slices(texts):
            found = model.predict(texts.slice(*part))
            names += found[0]
            scores += found[1].tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])
    return predict(text)


def identify_languages(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Every row with ``lang_pred`` and ``score`` (0 to 1)."""
    kept = [c for c in documents.columns if c.lower() not in ADDED]
    return (documents.select(F.struct(*kept).alias("row"), predicted(model, F.col(text_column)).alias("found"))
            .select("row.*", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def keep_known_languages(documents: DataFrame, model: LanguageModel, text_column: str = "text",
                         least_score: float = 0.1) -> DataFrame:
    """The documents in one of the model's languages. Rejected are texts
    without letters, null and empty ones among them, and those of whose n-grams
    under ``least_score`` belong to the best language. Lettered texts with fewer
    than FEW_NGRAMS n-grams stay, as their score says little. A model without
    languages, as a corpus without labels gives, rejects nothing.
    """
    if not model.languages:
        return documents
    text = F.col(f"`{text_column}`")
    found = predicted(model, text)
    # With a blank at both ends, a text has so many n-grams.
    short = F.octet_length(F.lower(text)) + 2 - NGRAM_BYTES + 1 < FEW_NGRAMS
    return documents.where((found["lang"] != UNDETERMINED) & (short | (found["score"] >= least_score)))
