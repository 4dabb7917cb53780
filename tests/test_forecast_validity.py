"""Forecasts are distributions, payloads are whole JSON values, and tables may be folders."""

from __future__ import annotations

import numpy as np
import pytest

from frames import data_dir
from touchline.operators.staging import is_json_object
from touchline.plans.reports import unpivot_match_stats
from touchline.plans.checks import quality_report
from touchline.sources.pages import extract_payloads
from touchline.streaming.shots import shot_feed_stream


@pytest.mark.parametrize("text,valid", [("{}", True), ('{"a":[1]}\n', True), (" {} ", True), ("{} {}", False), ("{} junk}", False), ("{},{}", False),
                                        ("[]", False), ('{"a":', False), ("", False), (None, False), ("3", False)])
def test_payload_is_exactly_one_object(spark, text, valid):
    frame = spark.createDataFrame([(text,)], "payload string")
    assert bool(frame.select(is_json_object(frame.payload)).first()[0]) is valid


def test_page_payloads_allow_free_white_space(spark):
    # Pages made up for the test.
    script = "<script>var datesData = JSON.parse ( '{}' )</script>"
    pages = [(i, f"https://a.example/league/X/2020", 200, script.replace("{}", body)) for i, body in enumerate((r"\x5B1\x5D\n".replace(r"\n", "\n"), "{} x}"))]
    found = {r.page_id: r for r in extract_payloads(spark.createDataFrame(pages, "page_id long, url string, status int, html string")).collect()}
    assert found[0].payload == "[1]" and found[1].error == "payload is not valid JSON"


def test_unpivoted_fields(spark):
    fields = {r[0] for r in unpivot_match_stats(spark, data_dir("sf0.001")).select("field_name").distinct().collect()}
    assert fields == {"home_goals", "away_goals", "home_xg", "away_xg", "forecast_h", "forecast_d", "forecast_a"}


def test_report_has_every_declared_check(spark):
    rows = quality_report(spark, data_dir("sf0.001")).collect()
    found = {(r.table_name, r.column_name, r.check_name) for r in rows}
    assert {("match", "home_xg", "not_negative"), ("team", "short_title", "not_null"), ("shot", "opponent_id", "not_null"),
            ("backtest_outcome", "match_id", "relationships")} <= found


def test_stream_reads_a_folder_of_part_files(spark, scratch_dir):
    feeds = spark.read.parquet(f"{data_dir('sf0.001')}/shot_feeds.parquet")
    feeds.repartition(3).write.parquet(f"{scratch_dir}/shot_feeds.parquet")
    query = shot_feed_stream(spark, scratch_dir).writeStream.format("memory").queryName("folder_feeds").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("folder_feeds").count() == feeds.count()
