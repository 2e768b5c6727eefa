"""Column expressions shared by the jobs.

All are built from Spark's own functions, so they stay inside whole-stage
code generation and never depend on the session time zone or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A landed snapshot file is named {video key}_{UTC poll time}.json. The key is the
# run of lower-case letters and digits directly before the time; the match is
# neither anchored nor case-insensitive, so '%20abc_...' yields '20abc' and
# 'ABc9_...' yields 'c9'.
SNAPSHOT_FILE_PATTERN = r"([a-z0-9]+)_(\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2})\.json"

# A file name that is exactly a clean key, time and extension.
CLEAN_SNAPSHOT_FILE_PATTERN = r"^[a-z0-9]+_\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}\.json$"

# ISO-8601 receive instants: date, 'T', time to the minute or finer, then nothing, 'Z' or
# a numeric offset (+05, +0500 or +05:00). Anything else (text, empty, date only) does not parse.
ISO_INSTANT_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?(?:Z|([+-]\d{2}):?(\d{2})?)?$"
# The usual spelling, which is parsed as it stands.
_FULL_INSTANT_PATTERN = r"T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

# Delivery asset types in order of preference; anything else ranks after them.
ASSET_TYPE_PRIORITY = ("Mp4VideoFile", "HdMp4VideoFile", "OriginalFile")

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_key(file_name: Column | str) -> Column:
    """Video key carried by a snapshot file name; '' when there is none."""
    return F.regexp_extract(_col(file_name), SNAPSHOT_FILE_PATTERN, 1)


def snapshot_time(file_name: Column | str) -> Column:
    """UTC poll time carried by a file name; null when absent or not a calendar time."""
    text = F.regexp_extract(_col(file_name), SNAPSHOT_FILE_PATTERN, 2)
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH-mm-ssXXX"))


def is_clean_snapshot_file(file_name: Column | str) -> Column:
    """True when the name is exactly key, valid time and '.json'."""
    c = _col(file_name)
    return F.coalesce(c.rlike(CLEAN_SNAPSHOT_FILE_PATTERN) & snapshot_time(c).isNotNull(), F.lit(False))


def iso_instant(text: Column | str) -> Column:
    """Parse an ISO-8601 time as an instant; a missing offset means UTC, missing seconds mean zero."""
    c = _col(text)

    def part(group: int, default: str) -> Column:
        found = F.regexp_extract(c, ISO_INSTANT_PATTERN, group)
        return F.when(found != F.lit(""), found).otherwise(F.lit(default))

    spelled_out = F.concat(part(1, ""), part(2, ":00"), part(3, "+00"), F.lit(":"), part(4, "00"))
    full = F.when(c.rlike(_FULL_INSTANT_PATTERN), c).otherwise(spelled_out)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(full, F.lit(_ISO_FORMAT)))


def written_date(text: Column | str) -> Column:
    """The calendar date written at the start of a time string, ignoring time and offset."""
    day = F.regexp_extract(_col(text), r"^(\d{4}-\d{2}-\d{2})", 1)
    return F.try_to_date(day, "yyyy-MM-dd")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_second(ts: Column | str) -> Column:
    """An instant truncated to the whole second."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed hours between two instants, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_HOUR))


def country_code(country: Column | str) -> Column:
    """Country without surrounding white space and upper-cased; null when empty after trimming."""
    code = F.upper(F.regexp_replace(_col(country), r"^\s+|\s+$", ""))
    return F.when(code != F.lit(""), code)


def asset_rank(asset_type: Column | str, priority: tuple[str, ...] = ASSET_TYPE_PRIORITY) -> Column:
    """1-based rank of an asset type by exact match; unknown or null types rank last."""
    c = _col(asset_type)
    rank = None
    for i, name in enumerate(priority, start=1):
        rank = F.when(c == F.lit(name), F.lit(i)) if rank is None else rank.when(c == F.lit(name), F.lit(i))
    return rank.otherwise(F.lit(len(priority) + 1))


def page_of_url(url: Column | str) -> Column:
    """Embedding page of a URL: no query or fragment, scheme and host lower-cased."""
    c = F.regexp_replace(_col(url), r"[?#].*$", "")
    pattern = r"^([A-Za-z][A-Za-z0-9+.\-]*://)([^/]*)(.*)$"
    scheme = F.regexp_extract(c, pattern, 1)
    return F.when(
        scheme != F.lit(""),
        F.concat(F.lower(scheme), F.lower(F.regexp_extract(c, pattern, 2)), F.regexp_extract(c, pattern, 3)),
    ).otherwise(c)


def monday_of(day: Column | str) -> Column:
    """Monday that starts the ISO week holding a date."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))
