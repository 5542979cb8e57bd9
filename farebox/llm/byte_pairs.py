"""Byte-level BPE encoding and decoding by a published rank file.

Texts are split by the vocabulary's pattern, and each distinct piece of an
Arrow batch is encoded once: its bytes merge pairwise, the pair of lowest rank
first. Decoding puts the tokens' bytes together again. No tokenizer is trained.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from farebox.llm.keys import keep_columns, kept_columns

#: How texts are split before encoding; (?U) makes \s all Unicode white space.
SPLIT = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Encoded pieces that a Python worker remembers before it starts anew.
REMEMBERED = 300_000
#: Texts encoded at a time.
ROWS = 1000
TOKENS = "tokens"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The rank of each token, from a file of base64 tokens and ranks; the
    default is the 50k file in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of one piece: while any two neighbours form a token, the
    two that form the one of lowest rank merge, the leftmost first."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    # ends[i]: where the token that starts at i ends; before[i]: where the token that ends at i starts.
    ends, before = list(range(1, size + 1)), list(range(-1, size))
    pairs = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(size - 1) if piece[i:i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = ends[start]
        if not middle or middle >= size or ends[middle] != end:
            continue  # one of the two has merged since
        ends[start], ends[middle], before[end] = end, 0, start
        if end < size and (rank := ranks.get(piece[start:ends[end]])) is not None:
            heappush(pairs, (rank, start, ends[end]))
        if start and (rank := ranks.get(piece[before[start]:end])) is not None:
            heappush(pairs, (rank, before[start], end))
    tokens, start = [], 0
    while start < size:
        tokens.append(ranks[piece[start:ends[start]]])
        start = ends[start]
    return tokens


def _encoder(ranks: dict[bytes, int]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, list[int]] = {}
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, len(whole), ROWS)):
            pieces = batch["pieces"]
            coded = pieces.flatten().cast(pa.binary()).dictionary_encode()
            if len(known) > REMEMBERED:
                known.clear()
            tokens = []
            for piece in coded.dictionary.to_pylist():
                if piece not in known:
                    known[piece] = merge_bytes(piece, ranks)
                tokens.append(known[piece])
            # Each piece's tokens, laid out in text order.
            sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
            flat = np.fromiter((t for ts in tokens for t in ts), np.int32, int(sizes.sum()))
            order = coded.indices.to_numpy()
            counts = sizes[order]
            ends = np.concatenate([[0], np.cumsum(counts)])
            starts = (np.cumsum(sizes) - sizes)[order]
            laid = flat[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], counts)]
            of_text = np.concatenate([[0], np.cumsum(pieces.value_lengths().fill_null(0).to_numpy())])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.ListArray.from_arrays(pa.array(ends[of_text], pa.int32()), pa.array(laid))], ["row", TOKENS])
    return rows


def encode(documents: DataFrame, ranks: dict[bytes, int], text_column: str = "text") -> DataFrame:
    """Every row with ``tokens``, the ids of its text; empty for null and
    empty texts. Strings that look like special tokens are ordinary text."""
    rows = documents.select(
        F.struct(F.lit(0).alias("_"), *kept_columns(documents, [TOKENS])).alias("row"),
        F.regexp_extract_all(F.coalesce(F.col(text_column), F.lit("")), F.lit(SPLIT), F.lit(0)).alias("pieces"))
    encoded = rows.mapInArrow(_encoder(ranks), rows.select("row").schema.add(TOKENS, ArrayType(IntegerType())))
    return encoded.select(*[F.col("row").getField(name).alias(name) for name in keep_columns(documents, [TOKENS])], TOKENS)


def decode(tokens: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that the tokens stand for."""
    @F.arrow_udf("binary")
    def joined(lists: pa.Array) -> pa.Array:
        vocabulary = pa.array([token for token, _ in sorted(ranks.items(), key=lambda item: item[1])], pa.large_binary())
        pieces = vocabulary.take(lists.flatten())
        at = np.frombuffer(pieces.buffers()[1], np.int64)[:len(pieces) + 1] if len(pieces) else np.zeros(1, np.int64)
        of_list = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
        return pa.Array.from_buffers(pa.large_binary(), len(lists),
                                     [None, pa.py_buffer(at[of_list].tobytes()), pieces.buffers()[2]]).cast(pa.binary())
    return joined(tokens)
