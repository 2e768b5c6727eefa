"""Which reply bodies count as complete JSON; the bodies are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mediamart.functions.columns import country_code
from mediamart.functions.replies import page_stop_reason, reply_reason

BODIES = {
    '{"a":1}\n': None,
    ' \t{"a": "x}"} ': None,
    '[{"a":1}]\r\n': None,
    '{"a":1}{"b":2}': "malformed_json",
    '{"a":1} x}': "malformed_json",
    '{"a":1': "malformed_json",
    "\n\t ": "no_body",
    "": "no_body",
    "{}\n": "empty_payload",
    "0": "empty_payload",
    "7\n": None,
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_reply_bodies(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = spark.createDataFrame([(b,) for b in BODIES], "body string")
        got = {r["body"]: r["reason"] for r in rows.select("body", reply_reason(F.lit(200), "body").alias("reason")).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got == BODIES


def test_page_bodies_may_end_in_a_newline(spark):
    rows = spark.createDataFrame([('[{"event_key":"e"}]\n',), ("[]\n",), ("[1][2]",)], "body string")
    got = [r[0] for r in rows.select(page_stop_reason(F.lit(200), "body")).collect()]
    assert got == [None, "empty_page", "malformed_body"]


def test_country_codes_lose_any_white_space(spark):
    row = spark.range(1).select(country_code(F.lit("\t de\n")), country_code(F.lit(" \n"))).first()
    assert tuple(row) == ("DE", None)
