"""DuckDB spellings of the parsing rules, used by the reference SQL of each job.

Each returns a SQL expression over a column; the rules are the ones in
`mediamart.functions.columns`.
"""

from __future__ import annotations

_FILE = r"([a-z0-9]+)_(\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2})\.json"
_ISO = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?(?:Z|([+-]\d{2}):?(\d{2})?)?$"


def key_sql(c: str) -> str:
    return f"regexp_extract({c}, '{_FILE}', 1)"


def time_sql(c: str) -> str:
    return f"try_strptime(regexp_extract({c}, '{_FILE}', 2), '%Y-%m-%dT%H-%M-%S')"


def instant_sql(c: str) -> str:
    def part(group: int, default: str) -> str:
        return f"coalesce(nullif(regexp_extract({c}, '{_ISO}', {group}), ''), '{default}')"

    return (
        f"(CASE WHEN regexp_matches({c}, '{_ISO}') THEN "
        f"(try_cast({part(1, '')} || {part(2, ':00')} || {part(3, '+00')} || ':' || {part(4, '00')} "
        f"AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END)"
    )


def date_sql(c: str) -> str:
    return f"CAST(try_strptime(regexp_extract({c}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '%Y-%m-%d') AS DATE)"


def country_sql(c: str) -> str:
    return f"nullif(upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '')"


def latest_sql(table: str, key: str, cols: str) -> str:
    """Newest row per key by file-name time, then file name."""
    return (
        f"(SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY snapshot_ts DESC NULLS LAST, source_file DESC) AS rn FROM {table}) WHERE rn = 1)"
    )


def keyed_sql(table: str) -> str:
    """A snapshot table with the key and time of its file names."""
    return (
        f"(SELECT *, {key_sql('source_file')} AS media_id, {time_sql('source_file')} AS snapshot_ts "
        f"FROM {table})"
    )


def dedupe_latest_sql(cols: str = "*") -> str:
    """One play_events row per event_key: the copy of the last-landed batch."""
    return (
        f"(SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY "
        f"{time_sql('source_file')} DESC NULLS LAST, source_file DESC) AS rn FROM play_events) WHERE rn = 1)"
    )
