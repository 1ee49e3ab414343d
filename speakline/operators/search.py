"""An index of everything said, to find words and phrases without reading transcripts, and what sets recordings apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speakline.functions.text import fold_case

KEYWORDS = 10

_OUTER = r"^[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+\z"


def search_term(text: Column | str) -> Column:
    """`text` in lower case without the characters at its ends that are no letter, mark or number; null if nothing is left."""
    return F.nullif(F.regexp_replace(fold_case(text), _OUTER, ""), F.lit(""))


def word_terms(words: DataFrame) -> DataFrame:
    """(recording_id, word_idx, start_ms, term) of the words that have a term."""
    return words.select("recording_id", "word_idx", "start_ms", search_term("text").alias("term")).where("term is not null")


def search_index(words: DataFrame) -> DataFrame:
    """One row for each term of a recording: `hits` lists where it is said, as (word_idx, start_ms) in order."""
    hits = F.sort_array(F.collect_list(F.struct("word_idx", "start_ms")))
    found = word_terms(words).groupBy("term", "recording_id").agg(hits.alias("hits"))
    return found.select("term", "recording_id", F.size("hits").cast("bigint").alias("n_hits"), "hits")


def find_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """(recording_id, word_idx, start_ms) of each place where the words of `phrase` are said in a row.

    Only the index rows of these words are read. Case and punctuation around words don't matter; a phrase without any term is found nowhere.
    """
    spoken = index.sparkSession.createDataFrame([(phrase,)], "phrase string")
    split = F.transform(F.split("phrase", r"\s+"), search_term)
    terms = [t for t in spoken.select(split).first()[0] if t]
    if not terms:
        return index.where("false").select("recording_id", F.col("n_hits").alias("word_idx"), F.col("n_hits").alias("start_ms"))
    places = F.explode(F.array(*(F.struct(F.lit(t).alias("wanted"), F.lit(i).alias("nth")) for i, t in enumerate(terms))))
    said = index.where(F.col("term").isin(terms)).select("recording_id", "term", F.explode("hits").alias("hit"))
    placed = said.select("recording_id", "term", "hit", places.alias("place")).where("term = place.wanted")
    begins = placed.groupBy("recording_id", (F.col("hit.word_idx") - F.col("place.nth")).alias("word_idx")).agg(
        F.count("*").alias("n"), F.min_by("hit.start_ms", "place.nth").alias("start_ms")
    )
    return begins.where(F.col("n") == len(terms)).select("recording_id", "word_idx", "start_ms")


def recording_keywords(words: DataFrame, most: int = KEYWORDS) -> DataFrame:
    """The `most` terms that set each recording apart: those said often in it and in few others.

    A term's score is how often the recording says it, times the logarithm of how rare recordings with it are. Terms
    that all recordings have don't count. Equal scores are ordered by term.
    """
    counts = word_terms(words).groupBy("term", "recording_id").agg(F.count("*").alias("n_hits"))
    n_recordings = counts.agg(F.count_distinct("recording_id")).first()[0]
    spread = counts.groupBy("term").agg(F.count("*").alias("n_recordings")).where(F.col("n_recordings") < n_recordings)
    score = F.round(F.col("n_hits") * F.log(F.lit(float(n_recordings)) / F.col("n_recordings")), 6)
    best = Window.partitionBy("recording_id").orderBy(F.desc("score"), "term")
    ranked = counts.join(spread, "term").withColumn("score", score).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= most).select("recording_id", "rank", "term", "n_hits", "n_recordings", "score")
