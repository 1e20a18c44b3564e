"""Text and time parsing expressions for submitted documents and display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIME_TEXT = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"


def strip_space(text: Column) -> Column:
    """Trim white space (not only blanks) at both ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_day(text: Column) -> Column:
    """Strict YYYY-MM-DD after trimming; NULL when malformed or not a calendar date."""
    t = strip_space(text)
    return F.when(t.rlike(_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def parse_clock(text: Column) -> Column:
    """Seconds after midnight for HH:MM; NULL text means midnight, malformed gives NULL."""
    seconds = F.substring(text, 1, 2).cast("int") * 3600 + F.substring(text, 4, 2).cast("int") * 60
    return F.when(text.isNull(), F.lit(0)).when(text.rlike(_TIME_TEXT), seconds)


def at_clock(day: Column, seconds: Column) -> Column:
    """A date plus seconds after midnight, as a timestamp without time zone."""
    midnight = F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd"))
    return F.timestamp_add("SECOND", seconds, midnight)


def truncate_second(ts: Column) -> Column:
    return F.date_trunc("second", ts).cast("timestamp_ntz")


def blank(text: Column) -> Column:
    """True when text is NULL or empty."""
    return text.isNull() | (text == F.lit(""))


def mobile_display(phone: Column) -> Column:
    """Four digits, dash, three digits, dash, the rest; NULL and empty stay as they are."""
    formatted = F.concat(
        F.substring(phone, 1, 4),
        F.lit("-"),
        F.substring(phone, 5, 3),
        F.lit("-"),
        F.substring(phone, 8, 1 << 20),
    )
    return F.when(blank(phone), phone).otherwise(formatted)


def office_display(phone: Column) -> Column:
    """A number starting with 0 gets its first two digits bracketed as the area code."""
    formatted = F.concat(F.lit("("), F.substring(phone, 1, 2), F.lit(")"), F.substring(phone, 3, 1 << 20))
    return F.when(blank(phone), phone).when(phone.startswith("0"), formatted).otherwise(phone)
