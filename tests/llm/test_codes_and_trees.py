"""Guessed tokens, vector codes and the prefix tree against plain versions.

All texts, vectors and conversations are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm import guessed_tokens, prefix_trie, vector_codes

END = "<|endoftext|>"


@pytest.fixture(scope="module")
def vocabulary():
    return guessed_tokens.Vocabulary.read()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], guessed_tokens.VOCABULARY_FILE))


def odd_texts() -> list[str | None]:
    draw = random.Random(5)
    alphabet = "aeinrst lhd019=-_.,'\n\t éßĀ中🙂  \x1c"
    return [None, "", " ", "  \n ", END, f"a  {END}b", f"{END}{END} x", "<|endoftext", "we'll it's I'M", "a" * 5000, "=-" * 3000,
            "lorem" * 40_000, *["".join(draw.choices(alphabet, k=draw.randint(1, 80))) for _ in range(400)]]


def test_guessed_tokens_equal_the_tokenizer(spark, vocabulary, tokenizer):
    texts = odd_texts()
    rows = [(i, text, "x", {"k": 1}) for i, text in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[9]], "`source-url` long, text string, tokens string, `meta.map` map<string,int>").repartition(3)
    encoded = guessed_tokens.encode(table, vocabulary)
    assert encoded.columns == ["source-url", "text", "meta.map", "tokens"]
    got = encoded.select("source-url", "text", "tokens", guessed_tokens.decoded(F.col("tokens"), vocabulary).alias("back")).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert r.tokens == tokenizer.encode(r.text or "", add_special_tokens=False).ids, r["source-url"]
        assert bytes(r.back).decode() == (r.text or "")
    assert guessed_tokens.encode(table.limit(0), vocabulary).collect() == []


def test_only_right_guesses_are_kept(vocabulary):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdeinorst", k=draw.randint(1, 14))).encode() for _ in range(3000)]
    merged = [vocabulary.merge(word)[0] for word in words]
    assert any(vocabulary.guesser.guess(word) != tokens for word, tokens in zip(words, merged))
    tokens, sizes = guessed_tokens.encode_words(words, vocabulary)
    assert [part.tolist() for part in np.split(tokens, np.cumsum(sizes)[:-1])] == merged


def test_long_words_merge_alike(vocabulary):
    word = b"abracadabra" * 9
    assert len(word) < guessed_tokens.LONG_WORD
    assert vocabulary.merge(word) == vocabulary._merge_long(word)


@pytest.mark.parametrize("width", [1, 3, 4, 5, 8, 13])
def test_nearest_entries(width):
    draw = np.random.default_rng(width)
    parts, entries = draw.integers(-9, 9, (500, width)), draw.integers(-9, 9, (64, width))
    entries[7] = entries[2]  # a tie
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    entry, error = vector_codes.nearest_entries(parts, entries)
    assert (entry == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()


def vector_rows() -> list[tuple]:
    draw = np.random.default_rng(3)
    rows = [(int(i), draw.normal(size=8).round(3).tolist(), "old") for i in draw.permutation(200)]
    nan, infinite = float("nan"), float("inf")
    return [*rows, rows[0], (3, [0.5] * 8, "a"), (None, [0.25] * 8, "b"), (900, None, "c"), (901, [None] + [1.0] * 7, "d"), (902, [nan] * 8, "e"),
            (903, [1.0] * 7 + [-infinite], "f"), (904, [1.0, 2.0], "short"), (905, [], "empty"), (906, [1e30, -1e30] * 4, "huge")]


def test_vector_codes_equal_a_plain_version(spark):
    table = spark.createDataFrame(vector_rows(), "vec_id long, embedding array<double>, code string").repartition(4)
    books = vector_codes.train_codebooks(table, parts=4, entries=16, rounds=2)
    got = vector_codes.compress(table, books).collect()

    kept = [(i, v) for i, v, _ in vector_rows() if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    most = vector_codes.LARGEST
    whole = np.array([np.clip(np.floor(np.array(v + [0.0] * (8 - len(v))) * 256), -most, most) for _, v in kept]).astype(int).reshape(-1, 4, 2)
    first = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0, kept[i][1]))[:16]
    entries = whole[first].swapaxes(0, 1).copy()

    def nearest():
        distances = ((whole[:, :, None] - entries) ** 2).sum(axis=-1)
        return distances.argmin(axis=2), distances.min(axis=2)

    for _ in range(2):
        codes, _ = nearest()
        for p in range(4):
            for e in range(16):
                if (mine := whole[codes[:, p] == e, p]).size:
                    entries[p, e] = mine.sum(axis=0) // len(mine)
    codes, errors = nearest()
    assert (books.entries == entries).all()
    want = sorted((str(i), bytes(code.astype(np.uint8)), int(error)) for (i, _), code, error in zip(kept, codes, errors.sum(axis=1)))
    assert sorted((str(r.vec_id), bytes(r.code), r.error) for r in got) == want
    assert books.decode(bytes(got[0].code)) == [x / 256 for p, e in enumerate(got[0].code) for x in entries[p, e]]


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")
    for none in (table, table.limit(0)):
        assert vector_codes.train_codebooks(none) is None
        assert vector_codes.compress(none, None).collect() == []


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple, tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, said in conversations.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def total(node) -> tuple[int, int]:
        below = [total(child) for child in children[node]]
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        return sum(leaves for leaves, _ in below) or 1, own + sum(saved for _, saved in below)

    return {(min(of), len(node)): (min(members[node[:-1]]) if node else None, len(of), len(children[node]), *total(node))
            for node, of in members.items()}


def test_prefix_tree_equals_a_plain_version(spark):
    draw = random.Random(8)
    said = {c: [(draw.choice(["user", "assistant", ""]), draw.choice(["", "yes", "no no", " a\tb c "])) for _ in range(draw.randint(1, 6))]
            for c in range(60)}
    said |= {c: list(said[3]) for c in range(100, 130)}  # copies
    said[200] = [("user", f"turn {i}") for i in range(70)]  # one long chain, and one that leaves it late
    said[201] = said[200][:50] + [("user", "other")]
    said[300] = []
    rows = [(c, None if turn == 0 else turn, role or None, text or None, "x") for c, turns in said.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x")], "conv_id long, turn long, role string, text string, depth string")
    nodes, ends = prefix_trie.prefix_trie(turns.repartition(3), spark.createDataFrame([(c,) for c in said], "conv_id long"))
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in nodes.collect()}
    assert got == plain_tree(said)
    assert {r.ended: r.depth for r in ends.collect()} == {c: len(turns) for c, turns in said.items()}


def test_no_conversations(spark):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.collect() == [] and ends.collect() == []
