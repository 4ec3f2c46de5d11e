"""Date and timestamp expressions that are independent of the session time zone and parser policy."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from windfare.costing import DateRange

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000
EPOCH = date(1970, 1, 1)

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Date and timestamp formats used by the source feeds: 2025-06-02, 2025-06-02T00:00:00+00:00 and
# Mon, 02 Jun 2025 00:00:01 +0000.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_DATE_PATTERN = rf"\A{_DATE_PATTERN}\z"
_ISO_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)\z"
_RFC2822_TIMESTAMP_PATTERN = rf"\A[A-Za-z]{{3}}, (\d\d?) ({'|'.join(_MONTHS)}) (?!0000)(\d{{4}}) (\d\d:\d\d:\d\d) ([+-]\d\d)(\d\d)\z"


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_iso_moment(text: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` timestamp ending in ``Z`` or an offset, returning null if invalid."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def written_date(text: Column) -> Column:
    """Return the date part of an ISO string, ignoring any UTC offset."""
    return text.try_cast("date")


def parse_mail_moment(text: Column) -> Column:
    """Parse an RFC 2822 timestamp, returning null if invalid. The weekday name is not validated."""
    month = F.find_in_set(
        F.regexp_extract(text, _RFC2822_TIMESTAMP_PATTERN, 2), F.lit(",".join(_MONTHS))
    )
    replacement = F.concat(F.lit("$3-"), month.cast("string"), F.lit("-$1T$4$5:$6"))
    iso_text = F.regexp_replace(text, F.lit(_RFC2822_TIMESTAMP_PATTERN), replacement)
    return F.when(
        text.rlike(_RFC2822_TIMESTAMP_PATTERN), iso_text.try_cast("timestamp")
    )


def periods_since_epoch(moment: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` between the epoch and the timestamp."""
    return F.floor(F.unix_seconds(moment) / seconds)


def utc_date(moment: Column | str) -> Column:
    return F.date_from_unix_date(
        periods_since_epoch(moment, SECONDS_PER_DAY).cast("int")
    )


def date_of_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date. Only values that overflow the date type become null."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def date_to_epoch_seconds(day: Column | str) -> Column:
    """Return epoch seconds for 00:00 UTC on the given date."""
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def weekday_name(day: Column | str) -> Column:
    return F.date_format(day, "EEEE")


def month_name(day: Column | str) -> Column:
    return F.date_format(day, "MMMM")


def weekend_flag(day: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (F.weekday(day) >= 5).cast("int")


def date_in_ranges(day: Column | str, date_ranges: Sequence[DateRange]) -> Column:
    """Check whether the date is in any of the ranges, using comparisons that allow predicate pushdown."""
    day = F.col(day) if isinstance(day, str) else day
    return reduce(
        or_, (day.between(*date_range) for date_range in date_ranges), F.lit(False)
    )


def timestamp_in_range(moment: str, date_range: DateRange) -> Column:
    """Check whether the timestamp's UTC date is in the range, using comparisons that allow predicate pushdown."""
    start = F.timestamp_seconds(
        F.lit((date_range.first - EPOCH).days * SECONDS_PER_DAY)
    )
    end_exclusive = F.timestamp_seconds(
        F.lit(((date_range.last - EPOCH).days + 1) * SECONDS_PER_DAY)
    )
    return (F.col(moment) >= start) & (F.col(moment) < end_exclusive)
