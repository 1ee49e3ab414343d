"""The alignment pipeline over a whole archive, as one lazy plan.

    current runs ─ segments + documents ─ words ─ sentences ─┐
                                                             ├─ containment ─ fill ─ cues
    current runs ─ turn lines ─────────── turns ─────────────┘

Every stage is a DataFrame property built on first use; nothing is collected.
The stages that many later ones read (current runs, parsed documents, numbered
words, parsed turn lines, sentences, filled sentences) are written once as
Parquet under the checkpoint root and read back, so a plan never recomputes
them and a lost executor only re-reads them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakline.operators import cues as cue_ops
from speakline.operators.runs import DIARIZE, TRANSCRIBE, select_current_runs
from speakline.operators.sentences import build_sentences, sentence_parts
from speakline.operators.speakers import attribute_speakers, fill_speakers
from speakline.operators.words import BUCKET, number_words, run_segments
from speakline.session import keep_buckets, write_table
from speakline.sources.archive import Archive
from speakline.sources.transcripts import parse_docs_table
from speakline.sources.turns import parse_turn_lines, split_parsed


class Pipeline:
    """Lazily built stages of the cue pipeline for one archive."""

    def __init__(self, archive: Archive, store: bool = True):
        self.archive = archive
        self.store = store

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, name) if self.store else df

    @cached_property
    def current_runs(self) -> DataFrame:
        return self._keep(select_current_runs(self.archive.model_runs), "current_runs")

    @cached_property
    def doc_table(self) -> DataFrame:
        """Every transcript document parsed once (see `parse_docs_table`)."""
        return self._keep(parse_docs_table(self.archive.transcript_docs), "parsed_docs")

    def _current(self, kind: str) -> DataFrame:
        return self.current_runs.where(F.col("kind") == F.lit(kind)).select("recording_id", "run_id")

    @cached_property
    def transcription_runs(self) -> DataFrame:
        return self._current(TRANSCRIBE)

    @cached_property
    def diarization_runs(self) -> DataFrame:
        return self._current(DIARIZE)

    @cached_property
    def _segments_and_problems(self) -> tuple[DataFrame, DataFrame]:
        segments, problems = run_segments(self.archive.transcript_segments, self.doc_table, self.transcription_runs)
        return segments, self._keep(problems, "transcript_problems")

    @cached_property
    def transcript_problems(self) -> DataFrame:
        """(recording_id, run_id, reason) for current transcriptions that cannot be used."""
        return self._segments_and_problems[1]

    @cached_property
    def segments(self) -> DataFrame:
        """Segments of each recording's current transcription, usable or not."""
        return self._segments_and_problems[0]

    @cached_property
    def numbered_words(self) -> DataFrame:
        """Words of each recording's current transcription, with sentence and phrase ids."""
        words = number_words(self.segments, self.transcript_problems)
        return keep_buckets(words, "words", BUCKET) if self.store else words

    @cached_property
    def words(self) -> DataFrame:
        return self.numbered_words.select("recording_id", "word_idx", "start_ms", "end_ms", "text")

    @cached_property
    def sentences(self) -> DataFrame:
        return self._keep(build_sentences(self.numbered_words), "sentences")

    @cached_property
    def sentence_parts(self) -> DataFrame:
        return sentence_parts(self.numbered_words)

    @cached_property
    def parsed_turn_lines(self) -> DataFrame:
        """Kept lines of every current diarization file, parsed, with a `good` flag."""
        return self._keep(
            parse_turn_lines(self.archive.turn_lines, self.diarization_runs), "turn_lines"
        )

    @cached_property
    def _turns_and_quarantine(self) -> tuple[DataFrame, DataFrame]:
        return split_parsed(self.parsed_turn_lines)

    @cached_property
    def turns(self) -> DataFrame:
        """Turns of each recording's current, valid diarization file."""
        return self._turns_and_quarantine[0]

    @cached_property
    def turn_quarantine(self) -> DataFrame:
        """(recording_id, run_id, line_no) of current diarization files that are malformed."""
        return self._keep(self._turns_and_quarantine[1], "turn_quarantine")

    @cached_property
    def attributed(self) -> DataFrame:
        """Sentences with the speaker of the last containing turn, before filling."""
        usable = self.sentences.join(
            self.turn_quarantine.select("recording_id"), "recording_id", "left_anti"
        )
        return attribute_speakers(usable, self.turns.drop("run_id"))

    @cached_property
    def filled(self) -> DataFrame:
        return self._keep(fill_speakers(self.attributed), "filled")

    @cached_property
    def cues(self) -> DataFrame:
        """Numbered, speaker-labelled sentence cues."""
        return cue_ops.sentence_cues(self.filled)

    def word_cues(self, max_words: int = cue_ops.DEFAULT_WORDS_PER_LINE) -> DataFrame:
        return cue_ops.merge_adjacent_cues(
            cue_ops.word_cues(self.numbered_words, self.filled), max_words
        )

    def phrase_cues_unmerged(self) -> DataFrame:
        return cue_ops.phrase_cues(self.numbered_words, self.filled)

    def phrase_cues(self, max_words: int | DataFrame = cue_ops.DEFAULT_WORDS_PER_LINE) -> DataFrame:
        return cue_ops.merge_adjacent_cues(self.phrase_cues_unmerged(), max_words)
