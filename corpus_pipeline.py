"""Turn raw documents into packed training sequences, one written stage after another.

Every stage takes what the one before kept. The first four return documents in
the layout they came in; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import near_dup, packing, quality, repeats, toxicity
from tripwise.llm.names import free_names
from tripwise.llm.scratch import Scratch
from tripwise.sources.tables import read_table


def _labels(spark: SparkSession, tables: str, label: str) -> DataFrame:
    return read_table(spark, tables, "labels").select("doc_id", F.col(label).alias("label"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are more likely of poor than of good quality."""
    model = quality.fit_quality(docs, _labels(spark, tables, "quality"))
    [score] = free_names(docs, "quality_score")
    return quality.score_quality(docs, model, score).where(F.col(score) >= 0.5).select(*docs.columns)


def keep_harmless(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.fit_toxicity(docs, _labels(spark, tables, "toxic"))
    severity, toxic = free_names(docs, "severity", "toxic")
    return toxicity.score_toxicity(docs, model, severity, toxic).where(~F.col(toxic)).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of each group of near duplicates (five-word shingles, similarity 0.8 or more).

    Rows are told apart by a number of their own, since a doc_id may be null or
    stand in several rows. The row with the smallest doc_id stays.
    """
    [number] = free_names(docs, "row_number")
    with Scratch(spark, "one-of-each") as scratch:
        rows = scratch.save(docs.withColumn(number, F.monotonically_increasing_id()), "rows", keep=True)
        alike = near_dup.near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"))
        members = alike.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
        groups = members.where("row <> group").select("group").distinct()
        ids = rows.select(F.col(number).alias("row"), "doc_id")
        members = scratch.save(members.join(groups, "group").join(ids, "row"), "members")
        first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
        stay = members.groupBy("group").agg(first.alias("row")).select("row")
        extra = members.select("row").join(stay, "row", "left_anti").withColumnRenamed("row", number)
        extra = scratch.save(extra, "extra", keep=True)
    return rows.join(extra, number, "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that recur in the corpus out of the texts."""
    words, removed = free_names(docs, "words_before", "words_removed")
    cut = repeats.remove_repeats(docs, n_words=words, n_removed=removed)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        shorter = F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", shorter.cast(kind))
    return cut.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the texts and place them in sequences of 2,048 ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", keep_harmless),
    ("MinHash near-dedup", keep_one_of_each),
    ("substring dedup", drop_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder; each result is written and read back."""
    docs = read_table(spark, tables, "documents")
    with Scratch(spark, "corpus") as scratch:
        for number, (_, stage) in enumerate(STAGES):
            docs = scratch.save(stage(spark, docs, tables), f"stage-{number}", keep=number == len(STAGES) - 1)
    return docs
