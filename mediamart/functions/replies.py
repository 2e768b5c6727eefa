"""Judging raw API reply bodies with Spark's JSON support.

A landing job keeps a reply only when its status is 200 and its body is a
complete JSON value that is not empty or false. The checks run on executors,
one reply at a time, so one bad reply never affects another. Each body is
parsed once per row and the result bound with a one-element `transform`, so the
rules never parse it again, even after the optimizer inlines them into a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard JSON only: Spark's reader otherwise also takes single quotes and NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_END = "~end~"


def _let(value: Column, body) -> Column:
    """Evaluate `value` once per row and pass it to `body`, however often `body` uses it."""
    return F.transform(F.array(value), body).getItem(0)


def judged_body(body: Column | str) -> Column:
    """struct(opening, text): the first character of a complete JSON body and its value as
    text (strings without their quotes); both null unless the body is exactly one JSON value.

    A parser stops after the first value, so the body is read as the first element of
    an array: it is complete exactly when the element placed after it comes second.
    Objects with a repeated key are complete.
    """
    b = F.col(body) if isinstance(body, str) else body
    items = F.from_json(F.concat(F.lit("["), b, F.lit(f',"{_END}"]')), "array<string>", STRICT_JSON)
    return _let(
        items,
        lambda x: F.when(
            (F.size(x) == 2) & (F.get(x, F.lit(1)) == F.lit(_END)),
            F.struct(F.regexp_extract(b, r"^\s*(\S)", 1).alias("opening"), F.get(x, F.lit(0)).alias("text")),
        ),
    )


def is_json_object(body: Column | str) -> Column:
    """True when the body is one complete JSON object."""
    return F.coalesce(judged_body(body).getField("opening") == F.lit("{"), F.lit(False))


def _empty_payload(j: Column) -> Column:
    """True for {}, [], null, false, numeric zero and the empty string."""
    opening, text = j.getField("opening"), j.getField("text")
    return (
        text.isNull()
        | F.concat(opening, text).isin("{{}", "[[]", "ffalse", '"')
        | (opening.rlike("[-0-9]") & F.coalesce(text.try_cast("double") == F.lit(0.0), F.lit(False)))
    )


def reply_reason(status: Column | str, body: Column | str) -> Column:
    """Why a reply is rejected, by the first rule that applies; null when it is kept."""
    s = F.col(status) if isinstance(status, str) else status
    b = F.col(body) if isinstance(body, str) else body
    return _let(
        judged_body(b),
        lambda j: F.when(s.isNull() | (s != F.lit(200)), F.lit("http_status"))
        .when(b.isNull() | b.rlike(r"^\s*$"), F.lit("no_body"))
        .when(j.isNull(), F.lit("malformed_json"))
        .when(_empty_payload(j), F.lit("empty_payload")),
    )


def with_reply_reason(df: DataFrame, status: str = "status", body: str = "body") -> DataFrame:
    """Add `reason`: why a reply is rejected, by the first rule that applies; null when kept."""
    return df.withColumn("reason", reply_reason(status, body))


def page_stop_reason(status: Column | str, body: Column | str) -> Column:
    """Why a fetched event page ends paging; null when paging goes on past it."""
    s = F.col(status) if isinstance(status, str) else status
    return _let(
        judged_body(body),
        lambda j: F.when(s.isNull() | (s != F.lit(200)), F.lit("http_status"))
        .when(j.isNull() | (j.getField("opening") != F.lit("[")), F.lit("malformed_body"))
        .when(j.getField("text") == F.lit("[]"), F.lit("empty_page")),
    )


def with_page_stop_reason(df: DataFrame, status: str = "status", body: str = "body") -> DataFrame:
    """Add `stop_reason`: why a fetched event page ends paging; null when paging goes on."""
    return df.withColumn("stop_reason", page_stop_reason(status, body))
