"""The operators over whole tables, with digests of their results.

``root`` is a folder holding each input table as ``<name>.parquet``. Digests
(SHA-256 of texts, spans or tokens) let two runs be compared without keeping
their full output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (byte_pairs, chat, copies, guessed_tokens, language, lines, near_copies, neighbours, packing, prefix_trie,
                         repeats, secrets, vector_codes)
from farebox.session import table_path


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many credentials of each kind it holds and where."""
    found = secrets.find_secrets(_texts(spark, root))
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.col("secrets.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
              for rule in secrets.RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the document that stays of its group of equal texts."""
    return copies.mark_copies(_texts(spark, root)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its SimHash and the smallest id among its near copies."""
    return near_copies.mark_near_copies(_texts(spark, root)).select("doc_id", "fingerprint", "component_id")


def packed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the padded batch it is trained in."""
    return packing.pack_tokens(_texts(spark, root), byte_pairs.read_ranks(), keep_text=False)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by id, that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its predicted language; learned from the labelled
    documents that are not held out."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "lang")
    model = language.train(documents.where(~held_out(F.col("doc_id"))))
    return language.identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats (conv_id, turn, role, text) rows and reads them back: per
    conversation, digests of all turns and of all trainable text."""
    examples = chat.chat_examples(conversations)
    complete = F.col("example") == F.col("n_examples") - 1
    read = examples.select("conv_id", "example", F.when(complete, chat.parse_turns(F.col("formatted"))).alias("turns"),
                           chat.loss_text(examples).alias("loss"), F.length("formatted").alias("chars"))
    whole = read.groupBy("conv_id").agg(
        F.first("turns", ignorenulls=True).alias("turns"), F.sum("chars").alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        "formatted_chars")


def fuzzy_line_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the lines that go because a similar one stays elsewhere."""
    return lines.repeated_lines(_texts(spark, root))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding")
    return neighbours.nearest_vectors(vectors, F.col("vec_id") % 100 == 0)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its number of tokens, their digest, and the digest of
    the text decoded from them."""
    ranks = byte_pairs.read_ranks()
    encoded = byte_pairs.encode(_texts(spark, root), ranks).select("doc_id", "tokens")
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2(byte_pairs.decode(F.col("tokens"), ranks), 256).alias("decoded_sha256"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document, what is left once passages of 200 bytes that stand in
    the corpus more than once are taken out."""
    left = repeats.remove_repeats(_texts(spark, root))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def guessed_token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its number of tokens by guess and check, their digest,
    and the digest of the text decoded from them."""
    vocabulary = guessed_tokens.Vocabulary.read()
    encoded = guessed_tokens.encode(_texts(spark, root), vocabulary).select("doc_id", "tokens")
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2(guessed_tokens.decoded(F.col("tokens"), vocabulary), 256).alias("decoded_sha256"))


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's code and error, the error of all embeddings with its
    label, and a digest of the codebooks."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding", "label")
    books = vector_codes.train_codebooks(vectors)
    entries = "" if books is None else ",".join(map(str, books.entries.ravel().tolist()))
    coded = vector_codes.compress(vectors, books).drop("embedding").withColumn("unlabelled", F.col("label").isNull())
    coded = coded.withColumn("label", F.coalesce("label", F.lit(0)))
    by_label = coded.groupBy("label", "unlabelled").agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, ["label", "unlabelled"]).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))


def _digests_in_order(parts: DataFrame) -> DataFrame:
    """(conv_id, depth, sha256) of (conv_id, depth, part, text): the digest of a
    node's texts, comma-joined by part. Each text is hashed as it is read, so a
    node may have more of them than fit in memory."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for conv_id, depth, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "text"))):
                if (conv_id, depth) == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (conv_id, depth), hashlib.sha256()
                digest.update(text.encode())
            yield _digest_batch(done)
        if node:
            yield _digest_batch([(*node, digest.hexdigest())])

    ordered = parts.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
    return ordered.mapInArrow(digests, "conv_id long, depth long, sha256 string")


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = {"conv_id": pa.int64(), "depth": pa.int64(), "sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(names.values())], list(names))


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefix tree of (conv_id, turn, role, text) rows, each node with a
    digest of the conversations that end there."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    # Neighbouring ids are joined first, a bounded number at a time.
    parts = ends.groupBy("conv_id", "depth", F.shiftright("ended", 12).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("ended")).cast("array<string>"), ",").alias("text"))
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.join(_digests_in_order(parts), ["conv_id", "depth"], "left").select(*nodes.columns, digest)
