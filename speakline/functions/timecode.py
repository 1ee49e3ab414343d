"""Time conversions and timecode formatting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_to_ms(c: Column | str) -> Column:
    """Seconds (double) to integer milliseconds, truncating toward zero.

    The product is taken in binary double arithmetic, so 2.01 s gives 2009 ms,
    exactly as model output has always been converted. Null stays null, and so
    does a value no integer can hold (NaN, infinite or out of range), rather
    than failing the whole job under ANSI casts.
    """
    return (_col(c).cast("double") * F.lit(1000.0)).try_cast("long")


def _floor_div(x: Column, d: int) -> Column:
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def format_timecode(ms: Column | str, delim: str = ",") -> Column:
    """`HH:MM:SS<delim>mmm` from integer milliseconds.

    Hours never wrap at 24 and are not cut to two digits (90000000 gives
    25:00:00,000). Minutes, seconds and milliseconds use floor arithmetic, so a
    negative offset renders as it would with Python's // and %.
    """
    m = _col(ms).cast("long")
    hours = _floor_div(m, 3_600_000)
    minutes = _floor_div(F.pmod(m, F.lit(3_600_000)), 60_000)
    seconds = _floor_div(F.pmod(m, F.lit(60_000)), 1_000)
    millis = F.pmod(m, F.lit(1_000))
    return F.format_string(
        "%02d:%02d:%02d" + delim.replace("%", "%%") + "%03d", hours, minutes, seconds, millis
    )
