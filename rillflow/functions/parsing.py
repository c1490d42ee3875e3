"""Strict, zone-free parsing of text fields.

A field that does not read exactly as the declared format becomes null instead of
failing the job, and no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: an optional minus followed by ASCII digits, nothing else.
INTEGER_TEXT = r"\A-?[0-9]+\z"


def strict_integer(text: Column, dtype: str = "bigint") -> Column:
    """``text`` as an integer of ``dtype`` when it is an optional minus and ASCII digits
    within range; otherwise null (``n/a``, ``12.5``, `` 42`` and ``1e3`` are null)."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))


def strict_timestamp_ntz(text: Column, fmt: str) -> Column:
    """``text`` read as a zone-free timestamp in ``fmt``; null when it is not a real time.

    ``try_to_timestamp`` decides validity, and ``to_timestamp_ntz`` reads the wall-clock
    value without passing through the session zone, so no daylight-saving gap can move it.
    """
    return F.when(
        F.try_to_timestamp(text, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(text, F.lit(fmt))
    )


def strict_timestamp_utc(text: Column, fmt: str) -> Column:
    """``text`` read as wall-clock time in UTC, giving an instant; null when not a real time."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "X"))


def strict_date(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """``text`` read as a calendar date in ``fmt``; null when it is not a real date."""
    return F.try_to_date(text, fmt)


def empty_as_null(text: Column) -> Column:
    """Empty text becomes null; anything else is kept exactly."""
    return F.when(text != "", text)
