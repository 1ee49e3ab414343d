"""Archive jobs: each takes a session and the folder holding the archive tables.

Every job reads `<root>/<table>.parquet`, builds its plan from the operators,
and returns a DataFrame. Jobs that produce files or tables write them to the
archive's stable output folder under the checkpoint root (see
`speakline.session.output_dir`), replacing an earlier run's, and return what
they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speakline.operators import agreement, analysis, search
from speakline.operators.cues import DEFAULT_WORDS_PER_LINE, merge_adjacent_cues
from speakline.operators.doubts import doubtful_speakers as _doubtful
from speakline.operators.intervals import turn_overlap_time as _overlap
from speakline.operators.render import srt_documents, transcript_documents
from speakline.operators.runs import DIARIZE, TRANSCRIBE, previous_ok_run, run_history as _history
from speakline.operators.runs import select_current_runs as _current
from speakline.operators.words import number_words, run_segments
from speakline.plans import exports, reissue, requests as req, status
from speakline.plans.pipeline import Pipeline
from speakline.plans.retire import retire_superseded_output as _retire
from speakline.session import configure, output_dir, size_partitions, work_dir
from speakline.sources import deliveries, probes, recordings as rec
from speakline.sources.archive import Archive, snapshot
from speakline.sources.files import write_files
from speakline.sources.transcripts import ingest_transcript_segments as _ingest
from speakline.sources.transcripts import parse_transcript_docs as _parse_docs
from speakline.sources.turns import parse_turn_files

# Search term used when keyword_search runs without one.
DEFAULT_TERM = "drani"


# By far the largest table; its size decides how finely the work is cut.
SEGMENT_FEED = "transcript_segments.parquet"

# Pipelines already built in this application, by archive folder and its file listing.
_PIPELINES: dict[tuple[str, str, tuple], Pipeline] = {}


def prepare(spark: SparkSession, root: str) -> tuple:
    """Set the session up for jobs that read the transcripts at `root`; returns the archive's `snapshot`."""
    configure(spark)
    files = snapshot(root)
    size_partitions(spark, sum(size for path, size, _ in files if f"/{SEGMENT_FEED}" in path))
    return files


def pipeline(spark: SparkSession, root: str) -> Pipeline:
    """The stage tables for the archive at `root`.

    Stages are written once and shared by every job of the application that
    reads the same archive; a change to any input file (new, removed, resized or
    touched) starts a fresh pipeline.
    """
    files = prepare(spark, root)
    key = (spark.sparkContext.applicationId, root, files)
    if key not in _PIPELINES:
        _PIPELINES[key] = Pipeline(Archive.load(spark, root))
    return _PIPELINES[key]


def _archive(spark: SparkSession, root: str) -> Archive:
    configure(spark)
    return Archive.load(spark, root)


def _write(df: DataFrame, root: str, name: str, sort: list[str]) -> DataFrame:
    """Write a keyed output table range-partitioned and sorted by its key, and read it back.

    The table goes to the archive's stable output folder, replacing an earlier
    run's, so re-running a job on the same input leaves the same table.
    """
    spark = df.sparkSession
    path = output_dir(spark, root, name)
    df.repartitionByRange(*sort).sortWithinPartitions(*sort).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Runs -----------------------------------------------------------------------------------


def select_current_runs(spark: SparkSession, root: str) -> DataFrame:
    """The run per recording and kind whose output later jobs use."""
    return _current(_archive(spark, root).model_runs)


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Attempts by status and the latest outcome per recording and kind."""
    return _history(_archive(spark, root).model_runs)


def retire_superseded_output(spark: SparkSession, root: str) -> DataFrame:
    """Write the feeds without what superseded and failed runs delivered, and an archive of that; count the rows per run."""
    return _retire(_archive(spark, root), work_dir(spark, "feeds")).runs


# Ingest ---------------------------------------------------------------------------------


def ingest_transcript_segments(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean segment table and its quarantine; return the table."""
    table, quarantine = _ingest(_archive(spark, root).transcript_segments)
    _write(quarantine, root, "segment_quarantine", ["segment_id"])
    return _write(table, root, "segments", ["segment_id"])


def parse_transcript_docs(spark: SparkSession, root: str) -> DataFrame:
    """Write parsed document segments and the document quarantine; return the segments."""
    segments, quarantine = _parse_docs(_archive(spark, root).transcript_docs)
    _write(quarantine, root, "document_quarantine", ["doc_id"])
    return _write(segments, root, "document_segments", ["doc_id", "seg_no"])


def explode_words(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per word of each recording's current transcription."""
    return pipeline(spark, root).words


def parse_turn_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed turns of each recording's current, valid diarization file."""
    p = pipeline(spark, root)
    _write(p.turn_quarantine, root, "turn_quarantine", ["recording_id"])
    return p.turns.select("recording_id", "turn_idx", "start_ms", "end_ms", "speaker")


def quarantine_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Recordings whose current transcript or turn file cannot be used, and why."""
    p = pipeline(spark, root)
    return status.quarantine_inputs(p.transcript_problems, p.turn_quarantine)


# Sentences, speakers and cues --------------------------------------------------------------


def build_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Punctuation-ended sentences with bounds, joined text and word count."""
    return pipeline(spark, root).sentences.select(
        "recording_id", "sentence_id", "start_ms", "end_ms", "text", "n_words"
    )


def sentence_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each sentence with its timed words nested in order."""
    return pipeline(spark, root).sentence_parts


def attribute_speakers(spark: SparkSession, root: str) -> DataFrame:
    """Each sentence with the last fully containing turn's speaker, before filling."""
    return pipeline(spark, root).attributed.select(
        "recording_id", "sentence_id", "start_ms", "end_ms", "text", "speaker", "n_matches"
    )


def fill_speakers(spark: SparkSession, root: str) -> DataFrame:
    """Sentences with gaps in speakers filled forward, then backward."""
    return pipeline(spark, root).filled.select(
        "recording_id", "sentence_id", "start_ms", "end_ms", "text", "speaker", "fill"
    )


def build_cues(spark: SparkSession, root: str) -> DataFrame:
    """Write the cue table keyed by (recording_id, cue_idx) and return it."""
    cues = pipeline(spark, root).cues.select(
        "recording_id", "cue_idx", "start_ms", "end_ms", "speaker", "text"
    )
    return _write(cues, root, "cues", ["recording_id", "cue_idx"])


def merge_adjacent_cues_job(spark: SparkSession, root: str) -> DataFrame:
    """Phrase cues merged per recording with its latest request's words per line."""
    p = pipeline(spark, root)
    n = req.words_per_line(p.archive.render_requests)
    return merge_adjacent_cues(p.phrase_cues_unmerged(), n)


def word_cues(spark: SparkSession, root: str) -> DataFrame:
    """One cue per word, merged into lines of up to seven words."""
    return pipeline(spark, root).word_cues(DEFAULT_WORDS_PER_LINE)


def phrase_cues(spark: SparkSession, root: str) -> DataFrame:
    """Cues cut after commas and stops, merged into lines of up to seven words."""
    return pipeline(spark, root).phrase_cues(DEFAULT_WORDS_PER_LINE)


def render_srt_documents(spark: SparkSession, root: str) -> DataFrame:
    """One SRT document per recording, numbered by cue_idx."""
    return srt_documents(pipeline(spark, root).cues)


def renumbered_srt(spark: SparkSession, root: str) -> DataFrame:
    """SRT documents numbered from 1 without gaps."""
    return srt_documents(pipeline(spark, root).cues, renumber=True)


def render_plain_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """One plain speaker-timestamped transcript per recording."""
    return transcript_documents(pipeline(spark, root).cues)


def fulfil_render_requests(spark: SparkSession, root: str) -> DataFrame:
    """Write the files each latest render request asks for; list those that cannot be served."""
    p = pipeline(spark, root)
    files, unserved = req.fulfil_render_requests(p.cues, p.archive.render_requests)
    files = _write(files, root, "render_files", ["recording_id", "format"])
    write_files(req.writable_files(files), output_dir(spark, root, "rendered"))
    _write(unserved, root, "unserved_requests", ["recording_id"])
    return files


def render_request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What happened to every render request."""
    p = pipeline(spark, root)
    return req.render_request_outcomes(p.archive.render_requests, p.cues)


def subtitles_to_reissue(spark: SparkSession, root: str) -> DataFrame:
    """Requested files that deliveries and re-runs since the request have changed."""
    p = pipeline(spark, root)
    return reissue.files_to_reissue(p.archive, p.cues)


# Exports --------------------------------------------------------------------------------


def write_transcript_json(spark: SparkSession, root: str) -> DataFrame:
    """Each current transcription as one JSON document; one file per recording."""
    p = pipeline(spark, root)
    usable = p.segments.join(p.words.select("recording_id").distinct(), "recording_id", "left_semi")
    docs = _write(exports.transcript_json(usable), root, "transcript_json", ["recording_id"])
    write_files(
        docs.select(
            F.concat(F.col("recording_id").cast("string"), F.lit(".json")).alias("path"),
            F.col("json").alias("content"),
        ),
        output_dir(spark, root, "transcript_json_files"),
    )
    return docs


def write_turn_csv(spark: SparkSession, root: str) -> DataFrame:
    """Each current valid turn file as headerless CSV; one file per recording."""
    p = pipeline(spark, root)
    docs = _write(exports.turn_csv(p.turns), root, "turn_csv", ["recording_id"])
    write_files(
        docs.select(F.concat(F.col("recording_id").cast("string"), F.lit(".csv")).alias("path"), "content"),
        output_dir(spark, root, "turn_csv_files"),
    )
    return docs


# Media and manifest ---------------------------------------------------------------------


def probe_media(spark: SparkSession, root: str) -> DataFrame:
    """Container facts from each recording's latest successful probe."""
    media, failed = probes.probe_media(_archive(spark, root).probe_results)
    _write(failed, root, "failed_probes", ["recording_id"])
    return media


def list_media_streams(spark: SparkSession, root: str) -> DataFrame:
    """One row per stream of the chosen probe."""
    return probes.list_media_streams(_archive(spark, root).probe_results)


def codec_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Streams and recordings per codec."""
    return probes.codec_inventory(probes.list_media_streams(_archive(spark, root).probe_results))


def media_duration_by_format(spark: SparkSession, root: str) -> DataFrame:
    """Hours of audio per container format."""
    media, _ = probes.probe_media(_archive(spark, root).probe_results)
    return probes.media_duration_by_format(media)


def duration_check(spark: SparkSession, root: str) -> DataFrame:
    """Transcript end against probed duration."""
    p = pipeline(spark, root)
    media, _ = probes.probe_media(p.archive.probe_results)
    return probes.duration_check(media, p.words)


def audio_manifest_check(spark: SparkSession, root: str) -> DataFrame:
    """File type and repeated paths in the manifest."""
    return rec.audio_manifest_check(_archive(spark, root).recordings)


def resolve_speaker_hints(spark: SparkSession, root: str) -> DataFrame:
    """Diarization mode per recording from its hints."""
    return rec.resolve_speaker_hints(_archive(spark, root).recordings)


def language_hint_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Transcription runs whose language differs from the registered hint."""
    a = _archive(spark, root)
    return rec.language_hint_mismatch(a.recordings, a.model_runs)


# Deliveries -------------------------------------------------------------------------------


def late_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments written more than a day after their run finished."""
    a = _archive(spark, root)
    return deliveries.late_segments(a.transcript_segments, a.model_runs)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Ids delivered more than once in the segment and turn-line feeds."""
    a = _archive(spark, root)
    return deliveries.duplicate_deliveries(a.transcript_segments, a.turn_lines)


def daily_delivery_volume(spark: SparkSession, root: str) -> DataFrame:
    """Segments, words and turn lines arriving per day."""
    a = _archive(spark, root)
    return deliveries.daily_delivery_volume(a.transcript_segments, a.turn_lines)


def segment_text_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Segments whose text differs from their words."""
    return deliveries.segment_text_mismatch(_archive(spark, root).transcript_segments)


# Reports ----------------------------------------------------------------------------------


def speaker_talk_time(spark: SparkSession, root: str) -> DataFrame:
    """Per recording and speaker: cues, words and attributed milliseconds."""
    return analysis.speaker_talk_time(pipeline(spark, root).filled)


def speaking_rate(spark: SparkSession, root: str) -> DataFrame:
    """Words per minute of each recording's current transcription."""
    return analysis.speaking_rate(pipeline(spark, root).words)


def attribution_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per recording, how sentences got their speakers: matched by one or several turns,
    filled forward or backward, or left unknown."""
    return analysis.attribution_outcomes(pipeline(spark, root).filled)


def ambiguous_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Sentences inside turns of two or more labels, where turn order picks the speaker."""
    return analysis.ambiguous_sentences(pipeline(spark, root).filled)


def doubtful_speakers(spark: SparkSession, root: str) -> DataFrame:
    """Cues with a filled-in speaker during which someone else spoke longer."""
    p = pipeline(spark, root)
    cues = p.filled.where(F.col("text").isNotNull()).withColumnRenamed("sentence_id", "cue_idx")
    return _doubtful(cues.select("recording_id", "cue_idx", "start_ms", "end_ms", "speaker", "fill"), p.turns)


def turn_overlap_time(spark: SparkSession, root: str) -> DataFrame:
    """Per recording: total turn time, time covered by any turn, and time covered by two or more."""
    return _overlap(pipeline(spark, root).turns)


def silence_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Pauses of two seconds or more between consecutive words."""
    return analysis.silence_gaps(pipeline(spark, root).words)


def speaker_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every cue whose speaker differs from the previous cue's."""
    return analysis.speaker_changes(pipeline(spark, root).cues)


def longest_monologues(spark: SparkSession, root: str) -> DataFrame:
    """The 100 longest uninterrupted stretches by one speaker across the archive."""
    return analysis.longest_monologues(pipeline(spark, root).cues)


def word_time_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Words whose times are missing, reversed, or earlier than the previous word's."""
    return analysis.word_time_anomalies(pipeline(spark, root).words)


def sentence_speaker_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch of cues by one speaker, with its start and end in seconds."""
    return analysis.speaker_timeline(pipeline(spark, root).cues)


def processing_speed(spark: SparkSession, root: str) -> DataFrame:
    """Processing time per length of audio for each model."""
    archive = _archive(spark, root)
    return analysis.processing_speed(archive.model_runs, probes.probe_media(archive.probe_results)[0])


def keyword_search(spark: SparkSession, root: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Cues mentioning `term` (case-blind), with speaker and dotted timecode."""
    return analysis.keyword_search(pipeline(spark, root).cues, term)


def unattributed_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Recordings whose cues all lack a speaker, and why."""
    p = pipeline(spark, root)
    return analysis.unattributed_recordings(p.cues, p.diarization_runs, p.turns)


def speaker_count_vs_hint(spark: SparkSession, root: str) -> DataFrame:
    """Distinct speakers diarization found against the hints given for the recording."""
    p = pipeline(spark, root)
    return analysis.speaker_count_vs_hint(p.turns, rec.resolve_speaker_hints(p.archive.recordings))


def approx_sentence_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Archive-wide p50, p90 and p99 of sentence duration, in one approximate pass."""
    return analysis.sentence_duration_quantiles(pipeline(spark, root).sentences)


def build_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the search index in order of term, so that looking one up reads only its part, and return it."""
    return _write(search.search_index(pipeline(spark, root).words), root, "search_index", ["term", "recording_id"])


def recording_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that best set each recording apart from the rest of the archive."""
    return search.recording_keywords(pipeline(spark, root).words)


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Words and approximate vocabulary size per recording language hint."""
    p = pipeline(spark, root)
    return analysis.distinct_words_by_language(p.words, p.archive.recordings)


def approx_speaking_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile of words per minute by transcription model."""
    p = pipeline(spark, root)
    runs = p.current_runs.where(F.col("kind") == TRANSCRIBE)
    return analysis.speaking_rate_quantiles(analysis.speaking_rate(p.words), runs)


def transcription_run_diff(spark: SparkSession, root: str) -> DataFrame:
    """Current against previous successful transcription, word by word."""
    p = pipeline(spark, root)
    pairs = previous_ok_run(p.archive.model_runs, TRANSCRIBE)
    sides = pairs.select(
        "recording_id",
        F.explode(F.array(
            F.struct(F.col("current_run").alias("run_id"), F.lit(True).alias("current")),
            F.struct(F.col("previous_run").alias("run_id"), F.lit(False).alias("current")),
        )).alias("side"),
    ).select("recording_id", "side.*")
    segs, problems = run_segments(p.archive.transcript_segments, p.doc_table, sides.select("recording_id", "run_id"))
    words = number_words(segs, problems)
    # Both runs' words meet once, by position; a struct keeps null texts in the comparison.
    text = F.struct("text")
    positions = words.join(sides, ["recording_id", "run_id"]).groupBy("recording_id", "word_idx").agg(
        F.count(F.when(F.col("current"), 1)).alias("current"),
        F.count(F.when(~F.col("current"), 1)).alias("previous"),
        F.min(text).eqNullSafe(F.max(text)).alias("same"),
    )
    counts = positions.groupBy("recording_id").agg(
        F.sum("current").alias("current_words"),
        F.sum("previous").alias("previous_words"),
        F.count(F.when(~F.col("same"), 1)).alias("n_diff"),
    )
    return pairs.join(counts, "recording_id", "left").select(
        "recording_id",
        "current_run",
        "previous_run",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("current_words", "previous_words", "n_diff")),
    )


def diarization_run_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Current against previous successful diarization: do they give sentences the same speaker?"""
    p = pipeline(spark, root)
    pairs = previous_ok_run(p.archive.model_runs, DIARIZE)
    runs = pairs.select("recording_id", F.col("current_run").alias("run_id")).unionByName(
        pairs.select("recording_id", F.col("previous_run").alias("run_id"))
    )
    turns, _ = parse_turn_files(p.archive.turn_lines, runs)

    def side(column: str) -> DataFrame:
        chosen = pairs.select("recording_id", F.col(column).alias("run_id"))
        return turns.join(chosen, ["recording_id", "run_id"], "left_semi").drop("run_id")

    return agreement.run_agreement(p.sentences, side("current_run"), side("previous_run"), pairs)


# Status ----------------------------------------------------------------------------------


def pending_work_queue(spark: SparkSession, root: str) -> DataFrame:
    """Per recording, the stages still to run before subtitles can be made, and why."""
    p = pipeline(spark, root)
    q = status.quarantine_inputs(p.transcript_problems, p.turn_quarantine)
    a = p.archive
    return status.pending_work_queue(a.recordings, a.model_runs, a.probe_results, q)


def recording_status_report(spark: SparkSession, root: str) -> DataFrame:
    """One status line per registered recording, from probe to rendered files."""
    p = pipeline(spark, root)
    a = p.archive
    media, _ = probes.probe_media(a.probe_results)
    q = status.quarantine_inputs(p.transcript_problems, p.turn_quarantine)
    outcomes = req.render_request_outcomes(a.render_requests, p.cues)
    return status.recording_status_report(
        a.recordings, media, p.current_runs, q, p.cues, outcomes, a.render_requests
    )

