"""Replayed rejects, repeated output and the field report against brute force."""

import json
from collections import Counter

import pytest

import brute
import strict_json
from keytime.plans import records


def relaxed(folder, table, fields):
    """Records that only unknown fields keep from being decoded, as (partition, offset) to (id, ms)."""
    out = {}
    for row in brute.raw(folder, table).itertuples():
        if strict_json.decode(row.payload, fields)[1] == "unknown_field":
            text = bytes(row.payload).decode().strip()
            pairs = json.JSONDecoder(object_pairs_hook=list).raw_decode(text)[0]
            own = json.dumps({k: v for k, v in dict(pairs).items() if k in fields})
            status, _, values = strict_json.decode(own.encode(), fields)
            if status == "kept":
                out[row.topic_partition, row.record_offset] = (next(iter(values.values())), int(row.record_ts.timestamp() * 1000))
    return out


def kept(df, key):
    return {(r.topic_partition, r.record_offset): (int(getattr(r, key)), int(r.ts.timestamp() * 1000)) for r in df.dropna(subset=[key]).itertuples()}


def json_type(value):
    kinds = {tuple: "object", type(None): "null", bool: "boolean", str: "string", list: "array", strict_json._Int: "integer", strict_json._Float: "fraction"}
    return kinds[type(value)]


def test_field_report(spark, odd):
    expected = Counter()
    for table, fields in (("title_records", strict_json.TITLE_FIELDS), ("time_records", strict_json.WORK_TIME_FIELDS)):
        for row in brute.raw(odd, table).itertuples():
            status, reason, _ = strict_json.decode(row.payload, fields)
            if status == "null" or reason == "malformed":
                continue
            decoder = json.JSONDecoder(object_pairs_hook=tuple,
                                       parse_int=strict_json._spelt(strict_json._Int), parse_float=strict_json._spelt(strict_json._Float))
            for field, value in dict(decoder.raw_decode(bytes(row.payload).decode().lstrip())[0]).items():
                expected[row.topic, row.record_ts.date(), field, json_type(value), field in fields, status == "rejected"] += 1
    got = Counter()
    for r in records.payload_field_report(spark, odd).collect():
        assert r.known or r.rejected == r.records
        got[r.topic, r.day, r.field, r.json_type, r.known, True] += r.rejected
        got[r.topic, r.day, r.field, r.json_type, r.known, False] += r.records - r.rejected
    assert +got == expected


def test_number_types(spark):
    from keytime.functions.decode import field_types

    df = spark.createDataFrame([(bytearray(b'{"a":1.0,"b":1e2,"c":123456789012345678901234567890123456789012,"d":-5,"a":null,"\\u0065":[1],"f":{"a":1}}'),)], "payload binary")
    assert [tuple(f) for f in df.select(field_types()).first()[0]] == [
        ("b", "fraction"), ("c", "integer"), ("d", "integer"), ("a", "null"), ("e", "array"), ("f", "object")]
