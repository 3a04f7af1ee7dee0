"""Date and time column expressions that do not depend on the session time zone.

Instants are built with ``try_make_timestamp`` and an explicit offset, and
wall-clock renderings go through ``timestamp_ntz`` arithmetic, so results are
the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driverlens.functions.text import ustrip

MOSCOW_OFFSET_HOURS = 3

# English month abbreviations of RFC 822 dates.
ENGLISH_MONTHS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}

# Russian month abbreviations of search-result dates; May appears as both 'мая' and 'май'.
RUSSIAN_MONTHS = {
    "янв": 1, "фев": 2, "мар": 3, "апр": 4, "мая": 5, "май": 5, "июн": 6,
    "июл": 7, "авг": 8, "сен": 9, "окт": 10, "ноя": 11, "дек": 12,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(mapping: dict[str, int], key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of (year, month)."""
    return F.make_date(_col(year), _col(month), F.lit(1))


def wall_clock(ts: Column | str, offset_hours: int = 0) -> Column:
    """The wall-clock ``timestamp_ntz`` of instant ``ts`` at a fixed UTC offset."""
    micros = F.unix_micros(_col(ts)) + F.lit(offset_hours * 3600 * 1_000_000)
    return F.timestamp_add("MICROSECOND", micros, F.expr("timestamp_ntz'1970-01-01 00:00:00'"))


def local_date(ts: Column | str, offset_hours: int = 0) -> Column:
    """Calendar date of instant ``ts`` at a fixed UTC offset."""
    seconds = F.unix_seconds(_col(ts)) + F.lit(offset_hours * 3600)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def local_month(ts: Column | str, offset_hours: int = 0) -> Column:
    """First day of the month of instant ``ts`` at a fixed UTC offset."""
    return F.trunc(local_date(ts, offset_hours), "month")


def format_instant(ts: Column | str, pattern: str = "dd.MM.yyyy HH:mm", offset_hours: int = 0) -> Column:
    """Render instant ``ts`` at a fixed UTC offset with a datetime pattern."""
    return F.date_format(wall_clock(ts, offset_hours), pattern)


def ntz_as_instant(ts: Column | str, offset_hours: int = 0) -> Column:
    """Read a ``timestamp_ntz`` as wall-clock time at a fixed offset and return the instant."""
    c = _col(ts)
    return _instant(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c), offset_hours)


def _offset_text(offset_hours: int) -> str:
    sign = "+" if offset_hours >= 0 else "-"
    return f"{sign}{abs(offset_hours):02d}:00"


def _instant(y, mo, d, h, mi, s, offset_hours: int | None = None, offset: Column | None = None) -> Column:
    tz = offset if offset is not None else F.lit(_offset_text(offset_hours or 0))
    return F.try_make_timestamp(y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"), mi.cast("int"), s.cast("decimal(16,6)"), tz)


def parse_iso_utc(text: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` as a UTC instant; anything else is null."""
    s = _col(text)
    rx = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z$"
    ok = s.rlike(rx)
    parts = [F.regexp_extract(s, rx, i) for i in range(1, 7)]
    return F.when(ok, _instant(*parts, offset_hours=0))


def parse_rfc822(text: Column | str) -> Column:
    """``EEE, dd MMM yyyy HH:mm:ss`` with English months and an offset: ``+hhmm``, ``GMT``, ``UT``, ``UTC`` or ``Z``."""
    s = F.regexp_replace(_col(text), " (?:GMT|UTC?|Z)$", " +0000")
    rx = r"^[A-Za-z]{3}, (\d{1,2}) ([A-Za-z]{3}) (\d{4}) (\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})$"
    ok = s.rlike(rx)
    day, mon, year, hh, mm, ss = (F.regexp_extract(s, rx, i) for i in range(1, 7))
    month = _lookup(ENGLISH_MONTHS, F.lower(mon))
    offset = F.concat(F.regexp_extract(s, rx, 7), F.regexp_extract(s, rx, 8), F.lit(":"), F.regexp_extract(s, rx, 9))
    return F.when(ok & month.isNotNull(), _instant(year, month, day, hh, mm, ss, offset=offset))


def parse_russian_date(text: Column | str, offset_hours: int = MOSCOW_OFFSET_HOURS) -> Column:
    """``Rubric, D mon YYYY, HH:MM`` read from its last two comma-separated parts, in Moscow time.

    A day and month without a year gives null.
    """
    s = _col(text)
    rx = r"(?:^|,)\s*(\d{1,2})\s+(\S+)\s+(\d{4})\s*,\s*(\d{1,2}):(\d{2})$"
    ok = s.rlike(rx)
    day, mon, year, hh, mm = (F.regexp_extract(s, rx, i) for i in range(1, 6))
    month = _lookup(RUSSIAN_MONTHS, F.lower(mon))
    return F.when(ok & month.isNotNull(), _instant(year, month, day, hh, mm, F.lit(0), offset_hours=offset_hours))


def parse_dotted_datetime(text: Column | str, offset_hours: int = MOSCOW_OFFSET_HOURS) -> Column:
    """``dd.MM.yyyy HH:mm`` in Moscow time."""
    s = _col(text)
    rx = r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):(\d{2})$"
    day, month, year, hh, mm = (F.regexp_extract(s, rx, i) for i in range(1, 6))
    return F.when(s.rlike(rx), _instant(year, month, day, hh, mm, F.lit(0), offset_hours=offset_hours))


def parse_approximate_date(text: Column | str, offset_hours: int = MOSCOW_OFFSET_HOURS) -> Column:
    """``dd.MM.yyyy ~``: local midnight of that day, marked approximate by the caller."""
    s = _col(text)
    rx = r"^(\d{2})\.(\d{2})\.(\d{4}) ~$"
    day, month, year = (F.regexp_extract(s, rx, i) for i in range(1, 4))
    zero = F.lit(0)
    return F.when(s.rlike(rx), _instant(year, month, day, zero, zero, zero, offset_hours=offset_hours))


def parse_article_date(text: Column | str) -> tuple[Column, Column]:
    """Publication instant and approximate flag of a feed's date text; first fitting form wins.

    Forms: ISO with ``Z``; RFC 822 with offset; then Moscow local time as
    ``Rubric, D mon YYYY, HH:MM``, ``dd.MM.yyyy HH:mm`` or ``dd.MM.yyyy ~``.
    The single-form parsers expect text already stripped of surrounding
    white space; this one strips it.  Stage the text in its own column
    first (see :func:`with_article_date`) to keep generated code small.
    """
    s = ustrip(text)
    iso = parse_iso_utc(s)
    rfc = parse_rfc822(s)
    rus = parse_russian_date(s)
    dotted = parse_dotted_datetime(s)
    approx = parse_approximate_date(s)
    published = F.coalesce(iso, rfc, rus, dotted, approx)
    is_approx = F.coalesce(iso.isNull() & rfc.isNull() & rus.isNull() & dotted.isNull() & approx.isNotNull(), F.lit(False))
    return published, is_approx


def parse_day_first(text: Column | str) -> Column:
    """``dd.MM.yyyy`` (surrounding white space ignored) to a date; otherwise null."""
    return F.try_to_date(ustrip(text), "dd.MM.yyyy")


def parse_day_first_or_iso(text: Column | str) -> Column:
    s = ustrip(text)
    return F.coalesce(F.try_to_date(s, "dd.MM.yyyy"), F.try_to_date(s, "yyyy-MM-dd"))


def parse_month_cell(text: Column | str) -> Column:
    """A statistics date cell (``dd.MM.yyyy``, ``yyyy-MM-dd``, ``MM.yyyy`` or ``yyyy-MM``) floored to its month."""
    s = ustrip(text)
    d = F.coalesce(
        F.try_to_date(s, "dd.MM.yyyy"),
        F.try_to_date(s, "yyyy-MM-dd"),
        F.try_to_date(s, "MM.yyyy"),
        F.try_to_date(s, "yyyy-MM"),
    )
    return F.trunc(d, "month")


def period_key_dot(year: Column | str, month: Column | str) -> Column:
    """``M.YYYY`` without a leading zero, the key-rate period key."""
    return F.format_string("%d.%d", _col(month), _col(year))


def period_key_slash(year: Column | str, month: Column | str) -> Column:
    return F.format_string("%d/%d", _col(month), _col(year))


def period_key_iso(year: Column | str, month: Column | str) -> Column:
    return F.format_string("%04d-%02d", _col(year), _col(month))


def with_article_date(df, text_col: str, published: str = "published_at", approximate: str = "is_approximate"):
    """Add the publication instant and approximate flag of ``text_col``, stripping the text once."""
    staged = df.withColumn("_date_text_stripped", ustrip(text_col))
    pub, approx = parse_article_date(F.col("_date_text_stripped"))
    return staged.withColumn(published, pub).withColumn(approximate, approx).drop("_date_text_stripped")
