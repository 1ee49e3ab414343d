"""Language identification by compression.

A text compresses best with a dictionary in its own language. Each language gets a zstandard
raw-content dictionary of sample text; every document is compressed with each of them, and the
language with the smallest result wins. Where the runner-up comes close, the decision is marked as
not reliable.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speakline.llm.batches import by_size
from speakline.session import configure

DICTIONARY_BYTES = 48 << 10
SAMPLE_DOCUMENTS = 150
"""How many documents a language's dictionary is drawn from, about."""
CHUNK_BYTES = 4 << 10
"""Texts are compressed in chunks of this size, so that the dictionary counts for all of a long text."""
LEVEL = 6
"""From this level on, zstandard also finds the short matches that tell languages apart."""
MIN_MARGIN = 0.02
"""A decision is reliable if the runner-up needs this much more space, as a part of its own."""
UNKNOWN = "und"

PREDICTED = "doc_id bigint, lang_pred string, score double, reliable boolean"


def _shared_out(texts: list[str], most: int) -> bytes:
    """The beginnings of all texts in a row, `most` bytes at most; what short texts leave goes to the others."""
    data = [text.lower().encode() for text in texts]
    parts, left = [b""] * len(data), most
    for done, i in enumerate(sorted(range(len(data)), key=lambda i: len(data[i]))):
        share = max(left // (len(data) - done) - 1, 0)
        parts[i] = data[i][:share].decode(errors="ignore").encode()
        left -= len(parts[i]) + 1
    return b"\n".join(parts)[:most]


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each language of `labelled` (doc_id, text, lang).

    The sample is spread over the whole table by a hash of the ids and is bounded by `SAMPLE_DOCUMENTS`
    and `DICTIONARY_BYTES` for each language, which all sampled documents share. Rows without language or text are left out.
    """
    known = labelled.where("lang is not null and length(text) > 0").select("doc_id", "text", "lang")
    counts = known.groupBy("lang").agg(F.count("*").alias("n_known"))  # a row per language
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    most = DICTIONARY_BYTES // 20
    sampled = known.join(F.broadcast(counts), "lang").where(share * F.col("n_known") < SAMPLE_DOCUMENTS)
    texts: dict[str, list[str]] = {}
    for row in sampled.select("lang", F.substring("text", 1, most).alias("text")).orderBy("lang", "doc_id").toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"])
    return {lang: _shared_out(found, DICTIONARY_BYTES) for lang, found in texts.items()}


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """The language of every text of `docs` (doc_id, text; further columns are ignored).

    `lang_pred` is one of the dictionaries' languages, or 'und' for a null text, one without any letter,
    or when there are no dictionaries; equal sizes go to the first language in order. `score` (0 to 1)
    is how much less space the best dictionary needs than the runner-up, as a part of the latter's;
    `reliable` says whether that reaches `MIN_MARGIN`. Repeated rows are answered one by one.
    """
    configure(docs.sparkSession)
    languages = sorted(dictionaries)

    def identify(batches):
        packers = []
        for lang in languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_dict_id=False).compress)
        for batch in by_size(batches, "text"):
            found = []
            for text in batch["text"].to_pylist():
                if not packers or not text or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0, False))
                    continue
                data = text.lower().encode()
                chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
                sizes = [sum(len(pack(c)) for c in chunks) for pack in packers]
                best = int(np.argmin(sizes))
                second = min((s for i, s in enumerate(sizes) if i != best), default=sizes[best])
                margin = 1 - sizes[best] / second
                found.append((languages[best], margin, margin >= MIN_MARGIN))
            predicted, score, reliable = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(predicted, pa.string()), pa.array(score, pa.float64()), pa.array(reliable)],
                ["doc_id", "lang_pred", "score", "reliable"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(identify, PREDICTED)


def remainder(doc_id: Column | str, parts: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo `parts`."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts
