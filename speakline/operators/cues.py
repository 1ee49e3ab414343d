"""Subtitle cues and the greedy line merge.

The merge walks a recording's cues in cue_idx order with one open cue. The next
cue is absorbed when both speakers are set and equal, the open text does not end
in a sentence stop, and the open text has fewer than N words (tested before
appending). Absorbing appends one space and the next text; the open cue keeps
its cue_idx and start and takes the absorbed cue's end.

Because absorbing only appends, the open cue's word count is the sum of its
cues' counts and its last character is the last absorbed cue's. The walk is
then a small state machine: the state is the open line's word count (0 when
the next cue must start a new line), and each cue maps state s to
`(reset ? 0 : s) + words`, closing the line once that reaches N. That lets the
walk run in parallel over chunks of cues:

1. each chunk is walked once from state 0, in the JVM. Unless a line runs
   through a whole chunk, that gives the state in which the next one starts;
2. recordings where lines do so are resolved from running word counts, which
   give a chunk's exit for every entry state at once, whatever N is
   (Arrow-batched; see `LineExits`);
3. per chunk, each cue's line is found from its entry state, and lines are
   aggregated.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from speakline.functions.text import SENTENCE_STOPS, ends_with_any, word_count
from speakline.operators.sentences import by_block
from speakline.operators.words import BUCKET
from speakline.session import write_bucketed, write_table

DEFAULT_WORDS_PER_LINE = 7

# Cues per chunk for the parallel merge walk.
CUE_CHUNK = 256

CUE_COLUMNS = ["recording_id", "cue_idx", "start_ms", "end_ms", "speaker", "text"]


def _joinable(prev: Column, cur: Column) -> Column:
    """Can `cur` be absorbed into an open line that ends with cue `prev` (ignoring length)?"""
    return F.coalesce(
        prev["speaker"].isNotNull()
        & cur["speaker"].isNotNull()
        & (prev["speaker"] == cur["speaker"])
        & ~prev["stop"],
        F.lit(False),
    )


def _step(s: Column, wc: Column, n: Column) -> Column:
    total = s + wc
    return F.when(total >= n, F.lit(0)).otherwise(total)


_ENTRY_SCHEMA = "recording_id long, chunk long, entry int, carry long"
_SUPER_SCHEMA = (
    "recording_id long, super long, first_speaker string, last_speaker string, last_stop boolean, "
    "counts array<long>, words array<long>, through array<boolean>, begins array<long>"
)
_SUPER_ENTRY_SCHEMA = "recording_id long, super long, super_entry long, super_carry long"

# Chunk summaries composed together before the per-recording scan.
SUPER_CHUNK = 256


class LineExits(NamedTuple):
    """The line that is open after a stretch of cues, for every word count the line before it can have.

    Counts from `counts[i]` up to the next one share an outcome: a line of `words[i]` words that began
    at cue `begins[i]`. Where `through[i]`, no line ends within the stretch, and the count before it is
    added. A begin of -1 stands for that of the line before. Count 0 means that the first cue begins a line.
    """

    counts: np.ndarray
    words: np.ndarray
    through: np.ndarray
    begins: np.ndarray

    @staticmethod
    def of_cues(cue_idx: np.ndarray, words: np.ndarray, resets: np.ndarray, n: int) -> LineExits:
        """Of cues with so many `words` each; those flagged in `resets` begin a line in any case."""
        size = len(cue_idx)
        before = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
        forced = np.append(np.flatnonzero(resets), size + 1)
        # The cue that begins the next line after one begun at each cue; size + 1 if that is still open at the end.
        following = np.minimum(
            np.searchsorted(before, before[:-1] + n), forced[np.searchsorted(forced, np.arange(size), "right")]
        )
        left, begins = np.zeros(size + 1, np.int64), np.full(size + 1, -1, np.int64)
        for k in range(size - 1, -1, -1):
            if following[k] > size:
                left[k], begins[k] = before[-1] - before[k], cue_idx[k]
            else:
                left[k], begins[k] = left[following[k]], begins[following[k]]
        # A line that comes in with c words ends before the first cue i with c + before[i] >= n, or at a reset.
        cuts = np.arange(min(forced[0], size), 0, -1)
        least = np.maximum(n - before[cuts], 1)
        if forced[0] <= size:
            least[0] = 1
        through = int(least[0] > 1)
        kept = np.append(least[1:] != least[:-1], True)
        cuts, least = cuts[kept], least[kept]
        return LineExits(
            np.concatenate([[0], [1] * through, least]).astype(np.int64),
            np.concatenate([left[:1], [before[-1]] * through, left[cuts]]).astype(np.int64),
            np.arange(len(cuts) + 1 + through) == (1 if through else -1),
            np.concatenate([begins[:1], [-1] * through, begins[cuts]]).astype(np.int64),
        )

    def after(self, count: int, begin: int) -> tuple[int, int]:
        """(words, begin) of the open line after the stretch, from those before it."""
        i = np.searchsorted(self.counts, count, "right") - 1
        return int(self.words[i]) + count * bool(self.through[i]), begin if self.begins[i] < 0 else int(self.begins[i])

    def then(self, later: LineExits, joinable: bool) -> LineExits:
        """Of this stretch and a `later` one together; `joinable` says whether a line can go on between them."""
        if not joinable:
            return LineExits(*(column[:1] for column in later))
        counts = self.counts
        for i in np.flatnonzero(self.through):  # one at most
            cuts = later.counts - self.words[i]
            end = self.counts[i + 1] if i + 1 < len(self.counts) else np.inf
            counts = np.union1d(counts, cuts[(cuts > self.counts[i]) & (cuts < end)])
        own = np.searchsorted(self.counts, counts, "right") - 1
        through = self.through[own]
        found = self.words[own] + np.where(through, counts, 0)
        next_ = np.searchsorted(later.counts, found, "right") - 1
        goes_on = later.through[next_]
        added = np.where(through, self.words[own], found)
        return LineExits(
            counts,
            later.words[next_] + np.where(goes_on, added, 0),
            through & goes_on,
            np.where(later.begins[next_] < 0, self.begins[own], later.begins[next_]),
        )


def _of_chunk(row) -> LineExits:
    return LineExits.of_cues(row.cue_idx, row.words, row.resets, row.n)


def _of_super(row) -> LineExits:
    return LineExits(row.counts, row.words, row.through, row.begins)


def _can_go_on(before, row) -> bool:
    """Can a line go on from the last cue of one summary to the first of the next?"""
    return isinstance(before.last_speaker, str) and before.last_speaker == row.first_speaker and not before.last_stop


def _follow(rows: list, exits_of, count: int = 0, begin: int = -1) -> list[tuple[int, int]]:
    """(words, begin) of the line open before each of the ordered `rows`; `count` and `begin` are the first's."""
    found = []
    for i, row in enumerate(rows):
        if i and not _can_go_on(rows[i - 1], row):
            count = 0
        found.append((count, begin))
        count, begin = exits_of(row).after(count, begin)
    return found


def _compose_super(chunks: pd.DataFrame) -> pd.DataFrame:
    """One summary of all chunks of a super-chunk."""
    rows = list(chunks.sort_values("chunk").itertuples())
    exits = _of_chunk(rows[0])
    for before, row in zip(rows, rows[1:]):
        exits = exits.then(_of_chunk(row), _can_go_on(before, row))
    return pd.DataFrame({
        "recording_id": [rows[0].recording_id],
        "super": [rows[0].super],
        "first_speaker": [rows[0].first_speaker],
        "last_speaker": [rows[-1].last_speaker],
        "last_stop": [bool(rows[-1].last_stop)],
        **{name: [column] for name, column in exits._asdict().items()},
    })


def _scan_supers(supers: pd.DataFrame) -> pd.DataFrame:
    """The line open before each super-chunk of a recording."""
    supers = supers.sort_values("super")
    counts, begins = zip(*_follow(list(supers.itertuples()), _of_super))
    return pd.DataFrame({
        "recording_id": supers["recording_id"].to_numpy(), "super": supers["super"].to_numpy(),
        "super_entry": counts, "super_carry": begins,
    })


def _resolve_chunks(chunks: pd.DataFrame) -> pd.DataFrame:
    """The line open before each chunk of a super-chunk, from the one open before that."""
    chunks = chunks.sort_values("chunk")
    rows = list(chunks.itertuples())
    counts, begins = zip(*_follow(rows, _of_chunk, int(rows[0].super_entry), int(rows[0].super_carry)))
    return pd.DataFrame({
        "recording_id": chunks["recording_id"].to_numpy(), "chunk": chunks["chunk"].to_numpy(),
        "entry": counts, "carry": begins,
    })


def _entries(summaries: DataFrame, chunks: DataFrame) -> DataFrame:
    """Each chunk's entry state and carried line start.

    A chunk's entry depends on the previous chunk's exit, and that exit
    depends on the previous chunk's own entry only when no cue inside it
    starts a new line. So in the usual case each chunk is resolved from its
    predecessor alone, with an equi-join on (recording_id, chunk - 1) and no
    scan. Recordings with a chain of chunks that all continue one line (or
    with gaps in their cue numbers) are resolved by the scan of
    `_chunk_entries` instead.
    """
    keys = ["recording_id", "chunk"]
    prev = summaries.select(
        "recording_id",
        (F.col("chunk") + 1).alias("chunk"),
        F.col("last_speaker").alias("_p_speaker"),
        F.col("last_stop").alias("_p_stop"),
        F.col("internal_reset").alias("_p_internal"),
        F.col("exit").alias("_p_exit"),
    )
    linked = summaries.join(prev, keys, "left").withColumn(
        "_joinable_in",
        F.coalesce(
            F.col("_p_speaker").isNotNull()
            & F.col("first_speaker").isNotNull()
            & (F.col("_p_speaker") == F.col("first_speaker"))
            & ~F.col("_p_stop"),
            F.lit(False),
        ),
    )
    prev_in = linked.select(
        "recording_id", (F.col("chunk") + 1).alias("chunk"), F.col("_joinable_in").alias("_p_joinable_in")
    )
    linked = linked.join(prev_in, keys, "left")
    chained = F.col("_joinable_in") & ~F.col("_p_internal") & F.coalesce(F.col("_p_joinable_in"), F.lit(False))
    per_recording = linked.groupBy("recording_id").agg(
        F.max(chained.cast("int")).alias("_chained"),
        (F.max("chunk") - F.min("chunk") + 1 - F.count(F.lit(1))).alias("_gaps"),
    )
    hard = per_recording.where((F.col("_chained") > 0) | (F.col("_gaps") > 0)).select("recording_id")
    scanned = linked.join(hard, "recording_id", "left_semi").select(*keys)  # by both keys, as the chunks are stored
    easy = linked.join(hard, "recording_id", "left_anti").select(
        *keys,
        F.when(F.col("_joinable_in"), F.col("_p_exit.s")).otherwise(F.lit(0)).cast("int").alias("entry"),
        F.col("_p_exit.last").cast("long").alias("carry"),
    )
    # Usually empty; then the scan stages get no rows and no Python worker runs.
    return easy.unionByName(_chunk_entries(chunks.join(scanned, keys, "left_semi")))


def _chunk_entries(chunks: DataFrame) -> DataFrame:
    """(recording_id, chunk, entry, carry) of chunks that depend on each other in chains.

    Chunks are composed per super-chunk, the super-chunks are followed per recording (one row per
    SUPER_CHUNK * CUE_CHUNK cues), and each one's chunks are resolved from the line that is open before it.
    """
    staged = chunks.select(
        "recording_id",
        "chunk",
        "n",
        F.floor(F.col("chunk") / F.lit(SUPER_CHUNK)).cast("long").alias("super"),
        F.get(F.col("cues"), 0)["speaker"].alias("first_speaker"),
        F.element_at(F.col("cues"), -1)["speaker"].alias("last_speaker"),
        F.element_at(F.col("cues"), -1)["stop"].alias("last_stop"),
        F.col("cues.cue_idx").alias("cue_idx"),
        F.col("cues.wc").alias("words"),
        F.col("cues.reset").alias("resets"),
    )
    supers = staged.groupBy("recording_id", "super").applyInPandas(_compose_super, _SUPER_SCHEMA)
    entries = supers.groupBy("recording_id").applyInPandas(_scan_supers, _SUPER_ENTRY_SCHEMA)
    located = staged.join(entries, ["recording_id", "super"])
    return located.groupBy("recording_id", "super").applyInPandas(_resolve_chunks, _ENTRY_SCHEMA)


def merge_adjacent_cues(
    cues: DataFrame,
    max_words: int | DataFrame = DEFAULT_WORDS_PER_LINE,
    stops: tuple[str, ...] = SENTENCE_STOPS,
) -> DataFrame:
    """Greedy merge of consecutive same-speaker cues into lines of limited length.

    `max_words` is one N for all recordings, or a frame of (recording_id,
    max_words) with N per recording (missing recordings get the default). N <= 1
    merges nothing. cue_idx values are kept, not renumbered.
    """
    if isinstance(max_words, int):
        with_n = cues.withColumn("_n", F.lit(max_words))
    else:
        with_n = cues.join(max_words, "recording_id", "left").withColumn(
            "_n", F.coalesce(F.col("max_words"), F.lit(DEFAULT_WORDS_PER_LINE))
        ).drop("max_words")
    single = with_n.where(F.col("_n") <= 1).select(*CUE_COLUMNS)
    work = with_n.where(F.col("_n") > 1).select(
        *CUE_COLUMNS,
        F.col("_n").cast("int").alias("_n"),
        F.floor(F.col("cue_idx") / F.lit(CUE_CHUNK)).cast("long").alias("chunk"),
    )
    stop, n_words = ends_with_any("text", stops).alias("stop"), word_count("text").cast("int").alias("wc")

    def in_chunks(dealt: DataFrame) -> DataFrame:
        chunks = dealt.groupBy("recording_id", "chunk").agg(
            F.first("_n").alias("n"),
            F.array_sort(F.collect_list(F.struct("cue_idx", "speaker", stop, n_words, "start_ms", "end_ms", "text"))).alias("cues"),
        )
        # Mark, inside each chunk, the cues that must start a new line whatever the state.
        return chunks.withColumn(
            "cues",
            F.transform(
                "cues",
                lambda x, i: x.withField("i", i).withField(
                    "reset", (i > 0) & ~_joinable(F.get(F.col("cues"), i - 1), x)
                ),
            ),
        )

    # The chunks feed both the summaries and the final walk; writing them once keeps the (possibly costly)
    # input plan from running twice, and in buckets they needn't be shuffled again.
    chunks = write_bucketed(work, "merge_chunks", ["recording_id", "chunk"], in_chunks)

    def visit(acc, x):
        s0 = F.when(x["reset"], F.lit(0)).otherwise(acc["s"])
        last = F.when(s0 == 0, x["cue_idx"]).otherwise(acc["last"])
        return F.struct(_step(s0, x["wc"], F.col("n")).alias("s"), last.alias("last"))

    summaries = chunks.select(
        "recording_id",
        "chunk",
        F.get(F.col("cues"), 0)["speaker"].alias("first_speaker"),
        F.element_at(F.col("cues"), -1)["speaker"].alias("last_speaker"),
        F.element_at(F.col("cues"), -1)["stop"].alias("last_stop"),
        F.exists("cues", lambda x: x["reset"]).alias("internal_reset"),
        F.aggregate("cues", F.struct(F.lit(0).alias("s"), F.lit(None).cast("long").alias("last")), visit).alias("exit"),
    )
    entries = _entries(write_table(summaries, "merge_summaries"), chunks)

    located = chunks.join(entries, ["recording_id", "chunk"])

    def assign(acc, x):
        s0 = F.when(x["reset"], F.lit(0)).otherwise(acc["s"])
        last = F.when(s0 == 0, x["cue_idx"]).otherwise(acc["last"])
        return F.struct(
            _step(s0, x["wc"], F.col("n")).alias("s"),
            last.alias("last"),
            F.concat(acc["lines"], F.array(last)).alias("lines"),
        )

    start = F.struct(
        F.col("entry").alias("s"),
        F.col("carry").alias("last"),
        F.array().cast("array<bigint>").alias("lines"),
    )
    lined = located.select(
        "recording_id",
        "chunk",
        F.arrays_zip(
            F.col("cues").alias("cues"),
            F.aggregate("cues", start, assign)["lines"].alias("lines"),
        ).alias("z"),
    ).select("recording_id", "chunk", F.explode("z").alias("z"))
    members = lined.select(
        "recording_id",
        "chunk",
        F.col("z.lines").alias("line"),
        F.col("z.cues.cue_idx").alias("cue_idx"),
        F.col("z.cues.start_ms").alias("start_ms"),
        F.col("z.cues.end_ms").alias("end_ms"),
        F.col("z.cues.speaker").alias("speaker"),
        F.col("z.cues.text").alias("text"),
    )

    def joined(parts: GroupedData) -> DataFrame:
        return parts.agg(
            F.min("cue_idx").alias("cue_idx"),
            F.min_by("start_ms", "cue_idx").alias("start_ms"),
            F.max_by("end_ms", "cue_idx").alias("end_ms"),
            F.min_by("speaker", "cue_idx").alias("speaker"),
            F.array_join(
                F.transform(
                    F.array_sort(F.collect_list(F.struct("cue_idx", "text"))), lambda x: x["text"]
                ),
                " ",
            ).alias("text"),
        )

    # Within the chunks first, where no row moves; then what a line has in several chunks.
    parts = joined(members.groupBy("recording_id", "chunk", "line"))
    merged = joined(parts.groupBy("recording_id", "line")).select(
        "recording_id",
        F.col("line").alias("cue_idx"),
        "start_ms",
        "end_ms",
        "speaker",
        "text",
    )
    return merged.unionByName(single)


def sentence_cues(filled: DataFrame) -> DataFrame:
    """One cue per filled sentence with text: cue_idx is the sentence_id."""
    return filled.where(F.col("text").isNotNull()).select(
        "recording_id",
        F.col("sentence_id").alias("cue_idx"),
        "start_ms",
        "end_ms",
        "speaker",
        "text",
    )


def with_speakers(words: DataFrame, filled: DataFrame) -> DataFrame:
    """Numbered words with the speaker of their filled sentence; words of recordings without filled sentences are left out.

    The speakers of a bucket's sentences, whose ids follow one another, are brought to it in one row, so the words stay where they are.
    """
    met = words.select(*BUCKET, "sentence_id").distinct()
    speakers = met.join(filled.select("recording_id", "sentence_id", "speaker"), ["recording_id", "sentence_id"]).groupBy(*BUCKET).agg(
        F.min("sentence_id").alias("_first"), F.array_sort(F.collect_list(F.struct("sentence_id", "speaker"))).alias("_speakers")
    )
    nth = (F.col("sentence_id") - F.col("_first")).cast("int")
    return words.join(speakers, BUCKET).withColumn("speaker", F.get("_speakers", nth)["speaker"]).drop("_first", "_speakers")


def word_cues(words: DataFrame, filled: DataFrame) -> DataFrame:
    """One cue per word, speaker taken from the word's filled sentence (before merging)."""
    return with_speakers(words, filled).select(
        "recording_id",
        F.col("word_idx").alias("cue_idx"),
        "start_ms",
        "end_ms",
        "speaker",
        "text",
    )


def phrase_cues(words: DataFrame, filled: DataFrame) -> DataFrame:
    """One cue per phrase (words up to a comma or sentence stop), before merging.

    start_ms is the first word's start and end_ms the last word's end; the
    speaker is the filled speaker of the sentence holding the first word.
    """
    keys = ["recording_id", "phrase_id"]
    # Two levels, as for sentences: a phrase has no length limit.
    pieces = by_block(with_speakers(words, filled), "phrase_id").agg(
        F.min("word_idx").alias("at"),
        F.min_by("start_ms", "word_idx").alias("start_ms"),
        F.max_by("end_ms", "word_idx").alias("end_ms"),
        F.min_by("speaker", "word_idx").alias("speaker"),
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("word_idx", "text"))), lambda x: x["text"]
            ),
            " ",
        ).alias("piece"),
    )
    phrases = pieces.groupBy(*keys).agg(
        F.min_by("start_ms", "at").alias("start_ms"),
        F.max_by("end_ms", "at").alias("end_ms"),
        F.min_by("speaker", "at").alias("speaker"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("at", "piece"))), lambda x: x["piece"]),
            " ",
        ).alias("text"),
    )
    return phrases.select(
        "recording_id",
        F.col("phrase_id").alias("cue_idx"),
        "start_ms",
        "end_ms",
        "speaker",
        "text",
    )
