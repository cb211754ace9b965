"""The corpus jobs: each takes a session and a folder of Parquet tables and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import (
    chat,
    fill_in_middle,
    licenses,
    near_dup,
    near_vectors,
    packing,
    pieces,
    prefix_trie,
    quality,
    repeats,
    sharding,
    top_k,
    toxicity,
)
from tripwise.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents that share at least 85 % of their five-word shingles, to keep one of each group."""
    return near_dup.near_duplicates(read_table(spark, tables, "documents"), width=5, percent=85)


def repeated_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages of 35 or more words that recur in the documents; report counts and a digest of what is kept."""
    docs = repeats.remove_repeats(read_table(spark, tables, "documents").select("doc_id", "text"), width=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select(
        "doc_id",
        F.col("_n_words").alias("n_words"),
        F.col("_n_removed").alias("n_removed"),
        F.sha2(words.cast("binary"), 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenise all documents and pack them into sequences of 2,048 ids, to train without padding."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read_table(spark, tables, "documents"), path, capacity=2048, end_id=0)


def byte_balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Divide the documents into eight shards of near equal bytes, so that loaders finish together."""
    placed = sharding.shard_documents(read_table(spark, tables, "documents"), shards=8)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def formatted_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training on the assistant's texts; digest what the output says when read back."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = chat.read_marked_turns(text)
                learnt = "".join(
                    chat.unescape(text[s["text_start"] : s["text_end"]]) for s in row["spans"] if s["role"] == "assistant"
                )
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((row["conv_id"], len(turns), sha(said), len(learnt), sha(learnt), len(text)))
            columns = zip(*rows) if rows else [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return chat.format_conversations(turns).mapInArrow(digests, schema)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others, to inspect what the corpus repeats."""
    return top_k.top_k(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Group embeddings with a cosine of 0.95 or more, to keep one of each group."""
    return near_vectors.near_vectors(read_table(spark, tables, "embeddings"), threshold=0.95)


def _held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels no model sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def _labels(spark: SparkSession, tables: str, label: str) -> DataFrame:
    return read_table(spark, tables, "labels").where(~_held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score the quality of every document with a model of the labelled ones, to filter the corpus."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "n_chars")
    scored = quality.score_quality(docs, quality.fit_quality(docs, _labels(spark, tables, "quality")), "score")
    return scored.select(
        "doc_id",
        _held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Grade how toxic every document is with a model of the labelled ones, to filter the corpus."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _labels(spark, tables, "toxic")))
    return scored.select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "severity", F.col("toxic").cast("int").alias("predicted")
    )


def encoded_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """SentencePiece ids of every document, with the size and checksum of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_pieces(read_table(spark, tables, "documents"), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.octet_length("decoded").cast("long").alias("decoded_bytes"),
        F.crc32(F.col("decoded").cast("binary")).alias("decoded_crc32"),
    )


def fill_in_middle_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Cut every document between its lines to train on filling gaps; digest the outputs and what they restore to."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    restored = fill_in_middle.original_texts(fill_in_middle.fill_in_middle(docs, rate=100, spm=50, seed=7))
    return restored.select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        F.sha2(F.col("text").cast("binary"), 256).alias("restored_sha256"),
    )


def shared_conversation_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Count the conversations behind every distinct beginning, and the text that sharing it saves at inference."""
    nodes = prefix_trie.conversation_trie(turns, conversations)
    return nodes.withColumnRenamed("saved_bytes", "saved_tokens")


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Licences named or quoted in every document, so that text under unwanted terms can be left out."""
    found = licenses.scan_licenses(read_table(spark, tables, "documents"))
    named = F.filter("matches", lambda m: m["phrase"])
    places = F.flatten(F.transform(named, lambda m: m["places"]))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(F.filter(named, lambda m: F.size(m["places"]) > 0)).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"),
    )
