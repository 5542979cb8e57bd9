"""BPE encoding by guessing the tokens and checking the guess.

For each distinct word, the longest token that fits is taken again and again.
Such a guess is the word's encoding exactly if merging would leave every two
neighbours apart, which is checked for all pairs of a batch at once; only words
that fail the check are merged pair by pair. No tokenizer is trained.

Texts are split by the vocabulary's pattern in the JVM. Python workers get the
words alone, so other columns may have any name and type.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from farebox.llm.byte_pairs import SPLIT, decode
from farebox.llm.keys import keep_columns

VOCABULARY_FILE = "byte_bpe_50k.json"
TOKENS = "tokens"
#: Encoded words that a Python worker remembers before it starts anew.
REMEMBERED = 400_000
#: Words of more bytes are merged with a heap.
LONG_WORD = 100
NEVER = np.iinfo(np.int64).max


def _printable_bytes() -> dict[str, int]:
    """The byte that each character of a vocabulary file stands for: visible
    Latin-1 characters are themselves, the rest follows from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


@dataclass(frozen=True)
class Vocabulary:
    """``merges`` gives for two neighbouring tokens the rank of their merge
    and the token that it makes. ``special`` tokens are matched in the text as
    they stand, before it is split into words."""

    ids: dict[bytes, int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int]

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """From a tokenizer's JSON file; the default is the 50k file in the
        folder that TOKENIZER_DIR names."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
            stored = json.load(file)
        special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        byte = _printable_bytes()
        ids = {bytes(map(byte.__getitem__, token)): i for token, i in stored["model"]["vocab"].items() if token not in special}
        parts = [[bytes(map(byte.__getitem__, part)) for part in merge] for merge in stored["model"]["merges"]]
        return cls(ids, {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(parts)}, special)

    @property
    def bytes_of(self) -> dict[bytes, int]:
        """All tokens, special ones included, with their ids."""
        return self.ids | {token.encode(): i for token, i in self.special.items()}

    def merge(self, word: bytes) -> tuple[list[int], tuple[int, int] | None]:
        """The word's tokens, and the two that merged last. The pair of lowest
        rank merges first; of equal pairs, the leftmost."""
        if len(word) > LONG_WORD:
            return self._merge_long(word)
        none, get = (NEVER, -1), self.merges.get
        tokens = [self.ids[word[i:i + 1]] for i in range(len(word))]
        found, last = [get(pair, none) for pair in zip(tokens, tokens[1:])], None
        while found and (best := min(found)) is not none:
            i = found.index(best)
            last = tokens[i], tokens[i + 1]
            tokens[i:i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = get((tokens[i - 1], tokens[i]), none)
            if i < len(found):
                found[i] = get((tokens[i], tokens[i + 1]), none)
        return tokens, last

    def _merge_long(self, word: bytes) -> tuple[list[int], tuple[int, int] | None]:
        """The same with a heap of the pairs, so that time doesn't grow with the square of the length."""
        tokens = [self.ids[word[i:i + 1]] for i in range(len(word))]
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        waiting = [(self.merges[pair][0], i, pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.merges]
        heapify(waiting)
        last = None
        while waiting:
            _, i, pair = heappop(waiting)
            right = after[i]
            if right >= len(word) or (tokens[i], tokens[right]) != pair:
                continue  # one of the two has merged since
            last, tokens[i], tokens[right], after[i] = pair, self.merges[pair][1], -1, after[right]
            if after[i] < len(word):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(word) and (new := (tokens[left], tokens[right])) in self.merges:
                    heappush(waiting, (self.merges[new][0], left, new))
        return [token for token in tokens if token >= 0], last

    @cached_property
    def guesser(self) -> Guesser:
        return Guesser(self)


class Guesser:
    """Guesses the tokens of words and checks the guesses."""

    def __init__(self, vocabulary: Vocabulary):
        size = max(vocabulary.ids.values()) + 1
        # How each token came about: when, and from which two. Single bytes were there before all merges.
        self.made, self.left, self.right = np.full(size, -1), np.arange(size), np.arange(size)
        self.ids = {}
        for word, token in vocabulary.ids.items():
            tokens, pair = vocabulary.merge(word)
            if tokens == [token]:  # others never result from merging
                self.ids[word] = token
                if pair:
                    self.made[token], self.left[token], self.right[token] = vocabulary.merges[pair][0], *pair
        # How long a token with these first two bytes can be.
        self.longest = {}
        for word in self.ids:
            self.longest[word[:2]] = max(len(word), self.longest.get(word[:2], 1))
        keys = np.array([a << 32 | b for a, b in vocabulary.merges], np.int64)
        order = np.argsort(keys)
        self.pairs = np.append(keys[order], NEVER)
        self.ranks = np.append(np.array([rank for rank, _ in vocabulary.merges.values()], np.int64)[order], NEVER)

    def guess(self, word: bytes) -> list[int]:
        """The longest token that the rest of the word begins with, until none is left."""
        ids, tokens, start = self.ids, [], 0
        while start < len(word):
            end = min(len(word), start + self.longest.get(word[start:start + 2], 1))
            while (token := ids.get(word[start:end])) is None:
                end -= 1
            tokens.append(token)
            start = end
        return tokens

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the bytes of both tokens together gives the same two.

        The merges that made the tokens are taken back, the latest first. What
        then meets at the border must not have a merge that comes before the
        ones taken back; of equal merges, the one further left comes first.
        """
        a, b, apart = a.copy(), b.copy(), np.ones(len(a), bool)
        ends_a, ends_b, at = np.full(len(a), NEVER), np.full(len(a), NEVER), np.arange(len(a))
        while len(at):
            key = a << 32 | b
            found = np.searchsorted(self.pairs, key)
            rank = np.where(self.pairs[found] == key, self.ranks[found], NEVER)
            joined = (rank < ends_a) & (rank <= ends_b) & (rank != NEVER)
            apart[at[joined]] = False
            made_a, made_b = self.made[a], self.made[b]
            left_later = made_a > made_b
            ends_a, ends_b = np.where(left_later, made_a, ends_a), np.where(left_later, ends_b, made_b)
            more = ~joined & (np.maximum(made_a, made_b) >= 0)
            a, b = np.where(left_later, self.right[a], a)[more], np.where(left_later, b, self.left[b])[more]
            ends_a, ends_b, at = ends_a[more], ends_b[more], at[more]
        return apart


def encode_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all words in a row, and each word's number of tokens."""
    guesser = vocabulary.guesser
    guesses = [guesser.guess(word) for word in words]
    sizes = np.fromiter(map(len, guesses), np.int64, len(words))
    flat = np.fromiter((token for guess in guesses for token in guess), np.int64, int(sizes.sum()))
    of_word = np.repeat(np.arange(len(words)), sizes)
    inner = np.flatnonzero(of_word[1:] == of_word[:-1])
    pairs, where = np.unique(flat[inner] << 32 | flat[inner + 1], return_inverse=True)
    failed = of_word[inner[~guesser.stay_apart(pairs >> 32, pairs & 0xFFFFFFFF)[where]]]
    if len(failed):
        for i in np.unique(failed):
            guesses[i] = vocabulary.merge(words[i])[0]
        sizes = np.fromiter(map(len, guesses), np.int64, len(words))
        flat = np.fromiter((token for guess in guesses for token in guess), np.int64, int(sizes.sum()))
    return flat.astype(np.int32), sizes


class _Encoder:
    """Encodes lists of words; remembers the words that it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.places = {token.encode(): i for i, token in enumerate(self.vocabulary.special)}
        self.tokens = np.fromiter(self.vocabulary.special.values(), np.int32, len(self.places))
        self.sizes = np.ones(len(self.places), np.int64)

    def __call__(self, lists: pa.Array) -> pa.Array:
        coded = lists.flatten().cast(pa.binary()).dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.places) > REMEMBERED:
            self.forget()
        new = [word for word in words if word not in self.places]
        if new:
            tokens, sizes = encode_words(new, self.vocabulary)
            self.places.update(zip(new, range(len(self.sizes), len(self.sizes) + len(new))))
            self.tokens, self.sizes = np.concatenate([self.tokens, tokens]), np.concatenate([self.sizes, sizes])
        places = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        sizes = self.sizes[places]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        starts = (np.cumsum(self.sizes) - self.sizes)[places]
        laid = self.tokens[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        of_list = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
        return pa.ListArray.from_arrays(pa.array(ends[of_list], pa.int32()), pa.array(laid))


def _words(text: Column, special: list[str]) -> Column:
    """The words of a text, special tokens among them as words of their own."""
    def split(part: Column) -> Column:
        return F.regexp_extract_all(part, F.lit(SPLIT), F.lit(0))

    words = split(text)
    if special:
        either = "|".join(r"\Q" + token + r"\E" for token in sorted(special, key=len, reverse=True))
        between = F.transform(F.split(text, either), split)
        found = F.transform(F.regexp_extract_all(text, F.lit(either), F.lit(0)), lambda token: F.array(token))
        mixed = F.flatten(F.flatten(F.zip_with(between, found, lambda a, b: F.array(a, F.coalesce(b, F.array().cast("array<string>"))))))
        words = F.when(F.regexp_like(text, F.lit(either)), mixed).otherwise(words)
    return words


def encode(documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text") -> DataFrame:
    """Every row with ``tokens``, the ids of its text; empty for null and
    empty texts. Special tokens in a text count as such. Rows may repeat, an
    empty table gives an empty one, and an input column ``tokens`` is replaced.
    """
    known = _Encoder(vocabulary)

    @F.arrow_udf(ArrayType(IntegerType()))
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [known(batch.slice(*part)) for part in _list_slices(batch)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    kept = [F.col(f"`{name}`") for name in keep_columns(documents, [TOKENS])]
    return documents.select(*kept, encoded(_words(text, list(vocabulary.special))).alias(TOKENS))


def _list_slices(lists: pa.Array, most_words: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """(first row, number of rows) of runs that hold up to ``most_words`` words, or one longer text."""
    ends, first = np.cumsum(lists.value_lengths().fill_null(0).to_numpy()), 0
    while first < len(lists):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most_words, side="right")))
        yield first, last - first
        first = last


def decoded(tokens: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that the tokens stand for, special tokens included."""
    return decode(tokens, vocabulary.bytes_of)
