"""From raw documents to packed training sequences, in stages that can each be run and looked at alone.

A stage takes the session, the documents that the one before it left, and the folder of the tables. All but
the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speakline.llm import decontamination, ngram_join, packing, quality, repeats
from speakline.llm.queries import table, tokenizer
from speakline.llm.row_ids import free_name, number_rows
from speakline.session import write_table


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """`docs` with `n_chars`, where they have it, counted anew."""
    return (docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in columns else docs).select(columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a network trained on the labels rejects."""
    return quality.keep_good(docs, quality.learn_quality(docs, table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates, and one of equal rows."""
    rows, row_id, ids_differ = number_rows(docs)
    links = ngram_join.link_texts(rows.select(F.col(row_id).alias("doc_id"), "text"))
    others = links.where("doc_id != component_id").select(F.col("doc_id").alias(row_id))
    kept = rows.join(others, row_id, "left_anti")
    if not ids_differ:  # equal rows without words link with nothing
        first = rows.groupBy("doc_id", F.sha2("text", 256)).agg(F.min(row_id).alias(row_id))
        kept = kept.join(first.select(row_id), row_id, "left_semi")
    return kept.select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the long strings that occur more than once, with the characters that a cut splits.

    No copy stays: near-duplicates are gone by now, so what documents still share word for word is a header, a footer or
    another passage that comes with the page and not with its text.
    """
    rows, row_id, _ = number_rows(docs)
    changed = repeats.remove_repeats(rows.select(F.col(row_id).alias("doc_id"), "text"), whole_characters=True)
    left = free_name(rows.columns, "text_left")
    changed = changed.select(F.col("doc_id").alias(row_id), F.col("kept").cast("string").alias(left))
    return _with_text(rows.join(changed, row_id, "left").withColumn("text", F.coalesce(left, "text")), docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the passages that documents share with benchmark items."""
    return _with_text(decontamination.remove_contamination(docs, table(spark, folder, "benchmark")), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' ids into pieces of sequences of 1,024."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`, each written out before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), name)
    return docs
