"""Scalar column expressions: text cleaning, time conversion and rendering."""
from speakline.functions.text import (
    PHRASE_STOPS,
    SENTENCE_STOPS,
    WHITESPACE,
    ends_with_any,
    fold_case,
    rstrip_text,
    strip_text,
    word_count,
)
from speakline.functions.timecode import format_timecode, seconds_to_ms

__all__ = [
    "PHRASE_STOPS",
    "SENTENCE_STOPS",
    "WHITESPACE",
    "ends_with_any",
    "fold_case",
    "format_timecode",
    "rstrip_text",
    "seconds_to_ms",
    "strip_text",
    "word_count",
]
