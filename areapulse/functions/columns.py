"""Column expressions for the raw incident export.

Every field of the export is text.  These helpers turn text into typed values
without ever raising: under ANSI mode a plain ``cast`` or ``to_timestamp`` fails
the whole job on one bad row, so parsing goes through the ``try_`` forms and
leaves null for text that does not read.  All of them stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of incident and update times in the export, MM/DD/YYYY hh:mm:ss AM or PM on the
# 12-hour clock, with every digit written as '#'.
INCIDENT_TIME_SHAPES = ("##/##/#### ##:##:## AM", "##/##/#### ##:##:## PM")

# Digits with an optional sign, decimal point and exponent.
DECIMAL_NUMBER = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_incident_time(c: Column | str) -> Column:
    """Read 'MM/DD/YYYY hh:mm:ss AM' text as a timestamp without time zone.

    Text in any other layout, or naming a time that does not exist (month 13,
    30 February, hour 00 or 13 on the 12-hour clock, second 60), gives null.
    12:30 AM is half past midnight and 12:30 PM half past noon.

    The layout check maps every digit to '#' and compares the result with the
    two allowed shapes, which is much cheaper per row than a regular
    expression and accepts exactly the same text.  The fields then sit at
    fixed offsets, so they are cut out with ``substring`` and assembled with
    ``try_make_timestamp_ntz``, which returns null for impossible dates.
    """
    c = _col(c)
    shape = F.translate(c, "0123456789", "##########")

    def part(pos: int, length: int = 2) -> Column:
        return F.substring(c, pos, length).try_cast("int")

    hour12, minute, second = part(12), part(15), part(18)
    hour = hour12 % 12 + F.when(F.substring(c, 21, 2) == "PM", 12).otherwise(0)
    valid = (
        shape.isin(*INCIDENT_TIME_SHAPES)
        & hour12.between(1, 12)
        & (minute <= 59)
        & (second <= 59)
    )
    return F.when(
        valid, F.try_make_timestamp_ntz(part(7, 4), part(1), part(4), hour, minute, second)
    )


def blank(c: Column | str) -> Column:
    """True when the text is null, empty or only spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def text_blank(c: Column | str) -> Column:
    """True for non-null text made only of spaces, tabs or line breaks.

    A no-break space is not blank.
    """
    return _col(c).rlike(r"\A[ \t\r\n]*\z")


def trimmed_int(c: Column | str) -> Column:
    """Trim the text and read it as an integer; null when it does not read."""
    return F.trim(_col(c)).try_cast("int")


def trimmed_double(c: Column | str) -> Column:
    """Trim the text and read it as a decimal number; null for anything else.

    A cast alone would also take names of numbers ('NaN', 'Infinity') and type
    suffixes ('5d', or the class code '06F').
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def month_from_text(c: Column | str) -> Column:
    """The month as the first two characters of the date text, 1-12, else null."""
    m = F.substring(_col(c), 1, 2).try_cast("int")
    return F.when(m.between(1, 12), m)


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the month from integer year and month columns; null when either is missing."""
    return F.try_make_timestamp_ntz(_col(year), _col(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")


def shift_months(date: Column | str, months: int) -> Column:
    """The date moved by a whole number of months."""
    return F.add_months(_col(date), months)


def exact_flag(c: Column | str, value: str = "true") -> Column:
    """1 when the text is exactly ``value`` (case and spaces matter), else 0."""
    return F.coalesce((_col(c) == value).cast("int"), F.lit(0))


def lenient_flag(c: Column | str) -> Column:
    """True or false from 'true'/'false' after trimming, in any case; else null."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t == "true", True).when(t == "false", False)


def bucket_right_closed(c: Column | str, edges: Sequence[float]) -> Column:
    """Level of a count with right-closed edges: <= edges[0] is 0, ... above the last is len(edges).

    A null count stays null; it never falls through to the top level.
    """
    c = _col(c)
    out = F.when(c.isNull(), F.lit(None).cast("int"))
    for level, edge in enumerate(edges):
        out = out.when(c <= edge, F.lit(level))
    return out.otherwise(F.lit(len(edges)))


def unit_hash(*parts: Column | str | int) -> Column:
    """A repeatable number in [0, 1) from the text 'p1|p2|...'.

    The first eight hex digits of the MD5 of the text, read as an unsigned
    32-bit integer and divided by 2^32.  The value depends only on the parts,
    never on partitioning or row order.
    """
    cols = [F.lit(str(p)) if isinstance(p, int) else _col(p).cast("string") for p in parts]
    text = F.concat_ws("|", *cols)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(2**32)
