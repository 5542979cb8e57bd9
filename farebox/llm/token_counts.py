"""How many BPE tokens texts have, without building the tokens.

The distinct words of a batch merge side by side: in each step every word that
can still merge does so once, the pair of lowest rank first, and has one token
less. A few array operations then serve thousands of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.llm.byte_pairs import SPLIT, merge_bytes

#: Words up to these lengths (in bytes) merge together; longer ones one by one.
WIDTHS = (8, 16, 32, 64)
#: Texts whose words are counted at a time.
ROWS = 2000
NEVER = np.iinfo(np.int64).max


class TokenCounter:
    """Counts the tokens of words by a vocabulary's ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte = np.array([ranks[bytes([i])] for i in range(256)])
        # Two neighbours merge if together they are a token, whose rank is also its id.
        pairs = {(ranks[token[:i]] << 32 | ranks[token[i:]]): rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.made = np.append(np.array([pairs[pair] for pair in self.pairs.tolist()], np.int64), NEVER)
        self.pairs = np.append(self.pairs, NEVER)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that two neighbours make, or NEVER."""
        pair = left << 32 | right
        found = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[found] == pair, self.made[found], NEVER)

    def _together(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
        """Numbers of tokens of words that are up to ``width`` bytes long."""
        place, counts = np.arange(width + 1), sizes.copy()
        tokens = self.byte[data[np.minimum(starts[:, None] + place, len(data) - 1)]]
        after, before = np.tile(place + 1, (len(sizes), 1)), np.tile(place - 1, (len(sizes), 1))
        made = np.where(place[:-1] + 1 < sizes[:, None], self._merged(tokens[:, :-1], tokens[:, 1:]), NEVER)
        word = np.arange(len(sizes))
        while len(word):
            at = made[word].argmin(axis=1)
            new = made[word, at]
            word, at, new = word[new < NEVER], at[new < NEVER], new[new < NEVER]
            gone = after[word, at]
            then, last = after[word, gone], before[word, at]
            counts[word] -= 1
            tokens[word, at], after[word, at], made[word, gone] = new, then, NEVER
            inner = then < sizes[word]
            before[word[inner], then[inner]] = at[inner]
            made[word, at] = np.where(inner, self._merged(new, tokens[word, np.minimum(then, width)]), NEVER)
            led = last >= 0
            made[word[led], last[led]] = self._merged(tokens[word[led], last[led]], new[led])
        return counts

    def count(self, words: pa.Array) -> np.ndarray:
        """The number of tokens of each word (a binary array)."""
        words = words.cast(pa.large_binary())
        ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int64)
        sizes, counts = np.diff(ends), np.zeros(len(words), np.int64)
        data = np.frombuffer(words.buffers()[2], np.uint8) if ends[-1] else np.zeros(1, np.uint8)
        shorter = 0
        for width in WIDTHS:
            ours = np.flatnonzero((sizes > shorter) & (sizes <= width))
            if len(ours):
                counts[ours] = self._together(data, ends[:-1][ours], sizes[ours], width)
            shorter = width
        for i in np.flatnonzero(sizes > shorter):
            counts[i] = len(merge_bytes(words[int(i)].as_py(), self.ranks))
        return counts


def token_count(text: Column, ranks: dict[bytes, int]) -> Column:
    """The number of tokens that ``byte_pairs.encode`` gives a text; 0 for null
    and empty texts."""
    counter = TokenCounter(ranks)

    @F.arrow_udf("long")
    def count(lists: pa.Array) -> pa.Array:
        found = [np.empty(0, np.int64)]
        for start in range(0, len(lists), ROWS):
            part = lists.slice(start, ROWS)
            coded = part.flatten().dictionary_encode()
            sums = np.concatenate([[0], np.cumsum(counter.count(coded.dictionary)[coded.indices.to_numpy()])])
            edges = np.concatenate([[0], np.cumsum(part.value_lengths().fill_null(0).to_numpy())])
            found.append(np.diff(sums[edges]))
        return pa.array(np.concatenate(found))

    return count(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT), F.lit(0)))
