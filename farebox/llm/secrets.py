"""Credentials in texts, found with a trigram inverted index.

From each rule's regular expression a Boolean query over trigrams is derived:
the strings that every match must contain. The index lists the texts that
hold each trigram; intersecting the lists leaves few candidates, and only
those are searched with the expression. A rule without mandatory trigrams
searches all texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as expressions

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.keys import keep_columns, row_key, row_of, text_key

#: Alternatives followed before a part of an expression counts as unknown.
MOST_ALTERNATIVES = 64
#: Matches of a text that are placed together.
BLOCK = 256
SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"


@dataclass(frozen=True)
class Rule:
    """``pattern`` must read alike in Java and Python. A match counts if
    ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)


def _cross(left: set[str], right: set[str]) -> set[str] | None:
    return {a + b for a in left for b in right} if len(left) * len(right) <= MOST_ALTERNATIVES else None


def _strings(parsed, required: list[set[str]]) -> set[str] | None:
    """All strings a parsed expression can match, or None if they are too
    many. What any match must contain is then added to ``required``."""
    known: set[str] | None = {""}
    whole = True
    for op, value in parsed:
        name, found = str(op), None
        if name == "LITERAL":
            found = {chr(value).lower()}
        elif name == "SUBPATTERN":
            found = _strings(value[-1], required)
        elif name == "BRANCH":
            branches = [_strings(branch, []) for branch in value[1]]
            found = None if None in branches else set().union(*branches)
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
            found = {chr(code).lower() for _, code in value}
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            inner = _strings(value[2], [])
            found = None if inner is None else inner | {""}
        elif name == "MAX_REPEAT" and value[0]:
            _strings(value[2], required)
        joined = None if found is None else _cross(known, found)
        if joined is None:
            required.append(known)
            whole = False
            joined = found or {""}
        known = joined
    if not whole:
        required.append(known)
        return None
    return known


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams (lower case) that every match holds: all groups must hold, and
    of each group at least one set with all its trigrams. Empty if the
    expression has no mandatory trigram."""
    required: list[set[str]] = []
    whole = _strings(expressions.parse(pattern), required)
    query = []
    for strings in [*required, *([whole] if whole is not None else [])]:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if all(sets):
            query.append(sorted((s for s in sets if not any(o < s for o in sets)), key=sorted))
    return query


def _trigrams(queries: dict[str, list[list[frozenset[str]]]]) -> list[str]:
    return sorted({t for query in queries.values() for group in query for s in group for t in s})


def trigram_index(documents: DataFrame, key: Column, trigrams: list[str], text_column: str = "text") -> DataFrame:
    """The inverted index (trigram, key): the rows whose texts hold each of the
    given trigrams, in either case. A trigram goes by its place in the list; a
    row that holds none comes once, with null."""
    lowered = documents.select(key.alias("key"), F.lower(text_column).alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(i)) for i, t in enumerate(trigrams)]))
    return lowered.select(F.explode_outer(held).alias("trigram"), "key")


def candidate_texts(index: DataFrame, trigrams: list[str], queries: dict[str, list[list[frozenset[str]]]]) -> DataFrame:
    """(key, kinds): the rules whose queries each row satisfies, by intersecting
    the index's lists. Lists merge per row before the shuffle, a bit for each
    trigram in words of 64 bits."""
    place, nothing = {t: i for i, t in enumerate(trigrams)}, F.lit(0).cast("long")
    bit = F.expr("shiftleft(1L, trigram & 63)")
    lists = index.groupBy("key").agg(*[
        F.bit_or(F.when(F.shiftright("trigram", 6) == word, bit).otherwise(nothing)).alias(f"held{word}")
        for word in range((len(trigrams) + 63) // 64)])

    def holds(needed: frozenset[str]) -> Column:
        return reduce(and_, [F.getbit(f"held{place[t] // 64}", F.lit(place[t] % 64)) == 1 for t in sorted(needed)])

    def satisfied(query: list[list[frozenset[str]]]) -> Column:
        return reduce(and_, [reduce(or_, [holds(needed) for needed in group]) for group in query])
    kinds = F.array_compact(F.array(*[F.when(satisfied(q), F.lit(kind)) for kind, q in queries.items()]))
    return lists.select("key", kinds.alias("kinds"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The states after each item, from ``first`` on. An array is copied whenever
    it grows, so states gather in blocks: a text may hold any number of matches."""
    def grow(states: Column, item: Column) -> Column:
        return F.concat(states, F.array(step(F.element_at(states, -1), item)))

    def gather(items: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int")),
                             lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))
        # Each block begins with the last state of the one before.
        done = F.aggregate(blocks, F.array(F.array(first)), lambda done, block: F.concat(
            done, F.array(F.aggregate(block, F.array(F.element_at(F.element_at(done, -1), -1)), grow))))
        return F.flatten(F.transform(done, lambda states: F.slice(states, F.lit(2), F.size(states))))
    return _once(items, gather)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's leftmost non-overlapping matches as (start, order, end, kind),
    in code points. A match starts where the gaps and matches before it end."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    tested = matches if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    # After the last match comes a gap without one.
    pairs = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"), tested.alias("tested"))

    def step(before: Column, pair: Column) -> Column:
        start = before["end"] + F.length(pair["gap"])
        return F.struct(start.alias("start"), (start + F.coalesce(F.length(pair["match"]), F.lit(0))).alias("end"),
                        F.coalesce(F.length(pair["tested"]) >= rule.least, F.lit(False)).alias("counts"))
    nowhere = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit(False).alias("counts"))
    found = F.transform(F.filter(_running(pairs, nowhere, step), lambda s: s["counts"]), lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(rule.kind).alias("kind")))
    return F.when(F.regexp_like(text, pattern), found).otherwise(F.array().cast(SPANS))


def _searched(documents: DataFrame, text_column: str, rules: tuple[Rule, ...]) -> DataFrame:
    """(row, text, secrets): each whole row, its text and the secrets in it."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    queries = {kind: query for kind, query in queries.items() if query}
    # With the whole row in the key, the copies of a text spread over all tasks.
    key = F.struct(text_key(F.col(text_column))["a"].alias("text"), row_key(documents).alias("row"))
    rows = documents.select(row_of(documents, []).alias("row"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), key.alias("key"))
    if queries:
        trigrams = _trigrams(queries)
        rows = rows.join(candidate_texts(trigram_index(documents, key, trigrams, text_column), trigrams, queries), "key", "left")

    def spans(rule: Rule, order: int) -> Column:
        found = _spans(F.col("text"), rule, order)
        if rule.kind not in queries:
            return found
        # A row that the index lacks, as its columns change with each reading, is searched.
        return F.when(F.coalesce(F.array_contains("kinds", rule.kind), F.lit(True)), found).otherwise(F.array().cast(SPANS))
    return rows.select("row", "text", F.sort_array(F.concat(*[spans(rule, i) for i, rule in enumerate(rules)])).alias("secrets"))


def find_secrets(documents: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row with ``secrets``: an array of (start, order, end, kind) sorted
    by start, then by the rules' order. Null and empty texts have none. An
    input column named ``secrets`` is replaced; rules need kinds of their own."""
    kept = [F.col("row").getField(name).alias(name) for name in keep_columns(documents, ["secrets"])]
    return _searched(documents, text_column, rules).select(*kept, "secrets")


def redact_secrets(documents: DataFrame, text_column: str = "text", mark: str = "[secret]",
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with every secret replaced by ``mark``; overlapping ones
    by a single mark. Other columns stay as they are, and so do null texts."""
    def step(before: Column, span: Column) -> Column:
        return F.struct(before["end"].alias("at"), span["start"].alias("start"), F.greatest(before["end"], span["end"]).alias("end"))
    nowhere = F.struct(F.lit(0).alias("at"), F.lit(0).alias("start"), F.lit(0).alias("end"))

    def clean(wide: Column) -> Column:
        # With four bytes a character, a piece is cut out without reading the text from its start.
        def piece(start: Column, end: Column) -> Column:
            return F.decode(F.substring(wide, start * 4 + 1, (end - start) * 4), "UTF-32")

        def join(states: Column) -> Column:
            gaps = F.transform(F.filter(states, lambda s: s["start"] >= s["at"]), lambda s: F.concat(piece(s["at"], s["start"]), F.lit(mark)))
            return F.concat(F.array_join(gaps, ""), piece(F.element_at(states, -1)["end"], F.length(wide)))
        return _once(_running(F.col("secrets"), nowhere, step), join)
    text = F.when(F.size("secrets") > 0, _once(F.encode("text", "UTF-32"), clean))
    columns = {name: F.col("row").getField(name) for name in documents.columns}
    return _searched(documents, text_column, rules).select(*[
        (F.coalesce(text, value) if name.lower() == text_column.lower() else value).alias(name) for name, value in columns.items()])
