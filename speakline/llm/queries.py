"""The corpus jobs over stored tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speakline.llm import (
    decontamination, language, licenses, ngram_join, packing, periodic_runs, prefix_trie, quality, repeats, sharding, token_files, vector_dedup,
)
from speakline.llm.row_ids import number_rows
from speakline.session import work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    docs = table(spark, folder, "documents")
    held_out = language.remainder("doc_id", 4) == 2
    dictionaries = language.learn_dictionaries(docs.where(~held_out))
    found = language.identify_languages(docs, dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "reliable")


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into pieces of sequences of 1,024 ids, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), 1024, end_id=0)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def write_and_read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to seekable files and read them back, with a checksum of each document's ids."""
    docs = table(spark, folder, "documents")
    files = token_files.write_token_files(docs, work_dir(spark, "ids"), tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(files).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which, with the spans to remove."""
    found = decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from labels outside the held-out fold."""
    docs, held_out = table(spark, folder, "documents"), language.remainder("doc_id", 3) == 1
    network = quality.learn_quality(docs, table(spark, folder, "labels").where(~held_out))
    scored = quality.score_quality(docs, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def place_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, out of 256."""
    return sharding.assign_shards(table(spark, folder, "documents"), [f"shard-{i:03d}" for i in range(256)])


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of each label, by cosine of 0.98 or more."""
    return vector_dedup.link_vectors(table(spark, folder, "embeddings"), 0.98)


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose sets of five-word shingles are 75 % similar or more, as connected groups."""
    return ngram_join.link_documents(table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that the corpus repeats."""
    docs, row_id, _ = number_rows(table(spark, folder, "documents").select("doc_id", "text"))
    cut = repeats.remove_repeats(docs.select(F.col(row_id).alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row_id"), F.octet_length("kept").cast("bigint").alias("n_kept"), F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("row_id", "doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), F.sha2(text, 256).alias("sha256"))
    return whole.join(cut, "row_id", "left").select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.coalesce("n_kept", "n_bytes")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("bigint").alias("n_spans"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )


def summarise_periodic_runs(docs: DataFrame) -> DataFrame:
    """How many runs of words repeat with a period in every text, the one that repeats most often, and checksums of
    all runs and of the text with each run cut to one period."""
    found = periodic_runs.find_periodic_runs(docs)
    # Of runs that repeat equally often the first counts, then the one of the smallest period.
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("turns"), r["start"], r["period"], r["length"]))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", F.array_min(ranked)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def list_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names: where the three most frequent ones are named in full, and the labels of all."""
    found = licenses.find_licences(table(spark, folder, "documents"))
    frequent = F.filter("notices", lambda n: n["phrase"].isin("mit license", "apache license", "general public license"))
    places = F.transform(frequent, lambda n: n["word"])
    labels = F.array_sort(F.array_distinct(F.transform(frequent, lambda n: n["label"])))
    return found.select(
        "doc_id", "n_words", F.size(frequent).cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score", "terms",
    )


def summarise_prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What conversations share at their beginning: a row for each different sequence of first turns, with a checksum of
    the conversations that end there."""
    nodes, ends = prefix_trie.build_prefix_trie(turns, conversations)
    return nodes.join(prefix_trie.digest_members(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_words").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
