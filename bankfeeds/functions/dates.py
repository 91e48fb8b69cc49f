"""Free-form statement dates to calendar dates.

Readings are tried in a fixed order and the first valid calendar date wins.
Each reading is guarded by a regular expression so that the whole text must
match its pattern (Spark's parser alone would accept some partial matches).
Day-first readings come before month-first ones, value by value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankfeeds.functions.text import strip_unicode

# (guard regex, Spark datetime pattern), in the order they are tried.
DATE_READINGS = [
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "M-d-yyyy"),
    # ISO date-time: only its date part is read.
    (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$", "iso"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    (r"^\d{8}$", "yyyyMMdd"),
    (r"^\d{1,2} [A-Za-z]{3} \d{4}$", "d MMM yyyy"),
    (r"^[A-Za-z]{3} \d{1,2}, \d{4}$", "MMM d, yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{2}$", "M/d/yy"),
    (r"^\d{1,2}/\d{1,2}/\d{2}$", "d/M/yy"),
]


def parse_statement_date(text: Column, stripped: bool = False) -> Column:
    """The first reading of ``DATE_READINGS`` that gives a valid date, else null.

    Pass ``stripped=True`` when ``text`` is already free of edge whitespace.
    The guards of different separators exclude each other, so rows are first
    dispatched on their separator and only that group's readings are tried,
    in their listed order.
    """
    t = text if stripped else strip_unicode(text)

    def attempt(guard: str, pattern: str) -> Column:
        if pattern == "iso":
            parsed = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
        else:
            parsed = F.try_to_date(t, pattern)
        return F.when(t.rlike(guard), parsed)

    groups: dict[str, list[Column]] = {"/": [], "-": [], "digits": [], "words": []}
    for guard, pattern in DATE_READINGS:
        if "/" in pattern:
            groups["/"].append(attempt(guard, pattern))
        elif "-" in pattern or pattern == "iso":
            groups["-"].append(attempt(guard, pattern))
        elif pattern == "yyyyMMdd":
            groups["digits"].append(attempt(guard, pattern))
        else:
            groups["words"].append(attempt(guard, pattern))
    return (F.when(t.contains("/"), F.coalesce(*groups["/"]))
            .when(t.contains("-"), F.coalesce(*groups["-"]))
            .when(t.rlike(r"^\d{8}$"), F.coalesce(*groups["digits"]))
            .when(t.rlike("[A-Za-z]"), F.coalesce(*groups["words"])))


def parse_open_date(text: Column, day_first: bool) -> Column:
    """A date written as two short numbers and a year, with the day or the month first; else null.

    Years have four digits, or two after slashes.
    """
    t = strip_unicode(text)
    first, second = ("d", "M") if day_first else ("M", "d")
    return F.coalesce(*[F.when(t.rlike(guard), F.try_to_date(t, f"{first}{mark}{second}{mark}{year}")) for guard, mark, year in [
        (r"^\d{1,2}/\d{1,2}/\d{4}$", "/", "yyyy"), (r"^\d{1,2}-\d{1,2}-\d{4}$", "-", "yyyy"), (r"^\d{1,2}/\d{1,2}/\d{2}$", "/", "yy")]])


def parse_day_first(text: Column) -> Column:
    """Purchase dates: ``dd/MM/yyyy``, else ``yyyy-MM-dd``; anything else null."""
    t = strip_unicode(text)
    return F.coalesce(
        F.when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(t, "d/M/yyyy")),
        F.when(t.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(t, "yyyy-M-d")),
    )


def parse_iso_date(text: Column) -> Column:
    """Provider dates written ``yyyy-MM-dd``; unreadable text gives null."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def month_start(date: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date, "month")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def parse_utc_timestamp(text: Column) -> Column:
    """ISO-8601 text as a timestamp; text without a zone is read as UTC."""
    zoned = text.rlike(r"(Z|z|[+-]\d{2}(:?\d{2})?)$")
    return F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")
