"""Plan shapes the jobs rely on for speed at scale."""

import re
from datetime import datetime

import pytest

from keytime.functions.decode import decode, field_types
from keytime.plans import correlation, feeds, records, titles
from keytime.schemas import ENVELOPE, TITLE, WORK_TIME
from keytime.sources.topics import read_topic_table, read_topics


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_payload_is_parsed_once(spark, sf001):
    for table, spec in (("title_records", TITLE), ("time_records", WORK_TIME)):
        df = decode(read_topic_table(spark, sf001, table), spec).where("decode_status = 'kept'")
        plan = _optimized(df)
        assert plan.count("from_json(") == 1, table
        assert plan.count("json_object_keys") + plan.count("jsonObjectKeys") == 1, table


@pytest.mark.parametrize("table, spec", [("title_records", TITLE), ("time_records", WORK_TIME)])
def test_decoding_is_compiled(spark, tmp_path, table, spec):
    """The JVM interprets methods of over 8,000 bytes for every record."""
    df = decode(read_topic_table(spark, _topics(spark, tmp_path), table), spec).where("decode_status = 'kept'")
    code = df._jdf.queryExecution().debug().codegenToSeq()
    assert code.size() and max(code.apply(i)._3().maxMethodCodeSize() for i in range(code.size())) <= 8000


def test_field_types_parse_each_payload_once(spark, tmp_path):
    plan = _optimized(read_topic_table(spark, _topics(spark, tmp_path), "title_records").select(field_types()))
    assert plan.count("from_json(") == 2  # the second is for numbers beyond 64 bits and fractions alone


def test_rejects_are_counted_in_one_pass(spark, tmp_path):
    plan = _optimized(records.reject_summary(spark, _topics(spark, tmp_path)))
    assert plan.count("from_json(") == 2  # one for each topic


def test_routing_keeps_no_payloads_to_find_copies(spark, tmp_path):
    topics = read_topics(spark, _topics(spark, tmp_path))
    keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", _physical(records.route(topics)))
    assert keys and not any("payload" in k for k in keys)


def test_join_keys_include_time_bucket(spark, sf001):
    pairs = correlation.typed_pairs(feeds.titles(spark, sf001), feeds.times(spark, sf001), correlation.SEVEN_DAYS_MS)
    plan = _physical(pairs)
    joins = re.findall(r"(?:SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin) \[([^\]]*)\]", plan)
    assert joins and all("_bucket" in keys and "id" in keys for keys in joins)


# Made up for these tests: one title and one report for each id.
def _topics(spark, folder) -> str:
    for table, payload in (("title_records", '{"id": %d, "name": "n"}'), ("time_records", '{"titleId": %d, "hours": 1}')):
        rows = [(b"k", (payload % i).encode(), table.replace("_records", "s"), 0, i, datetime(2024, 1, 1, i % 24)) for i in range(40)]
        spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)
