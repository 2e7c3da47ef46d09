"""Reports checked against pandas brute force over the decoded records."""

import collections

import pandas as pd
import pyarrow.parquet as pq

import brute
import strict_json
from keytime.plans import correlation, records


def _rejects(folder):
    out = {}
    for table, fields in (("title_records", strict_json.TITLE_FIELDS), ("time_records", strict_json.WORK_TIME_FIELDS)):
        d = brute.decoded(folder, table, fields)
        for r in d[d.status == "rejected"].itertuples():
            out[(r.topic, r.topic_partition, r.record_offset)] = r.reason
    return out


def test_decode_rejects(spark, sf001):
    got = {(r["topic"], r["topic_partition"], r["record_offset"]): r["reason"]
           for r in records.decode_rejects(spark, sf001).collect()}
    assert got == _rejects(sf001)


def test_reject_summary(spark, sf001):
    rejects = _rejects(sf001)
    day_of = {}
    per_day = collections.Counter()
    for table in ("title_records", "time_records"):
        raw = brute.raw(sf001, table)
        for r in raw.itertuples():
            day = r.record_ts.date()
            day_of[(r.topic, r.topic_partition, r.record_offset)] = day
            per_day[(r.topic, day)] += 1
    counts = collections.Counter((k[0], reason, day_of[k]) for k, reason in rejects.items())
    got = {(r["topic"], r["reason"], r["day"]): (r["rejects"], r["records"]) for r in records.reject_summary(spark, sf001).collect()}
    assert got == {k: (n, per_day[(k[0], k[2])]) for k, n in counts.items()}


def test_key_payload_mismatch(spark, sf001):
    expected = set()
    for table, fields, id_field in (("title_records", strict_json.TITLE_FIELDS, "id"),
                                    ("time_records", strict_json.WORK_TIME_FIELDS, "titleId")):
        raw = brute.raw(sf001, table)
        for r in raw.itertuples():
            status, _, values = strict_json.decode(r.payload, fields)
            if status != "kept":
                continue
            job_key = "null" if values[id_field] is None else str(values[id_field])
            incoming = None if r.record_key is None else bytes(r.record_key).decode("utf-8", "replace")
            if incoming != job_key:
                expected.add((r.topic, r.topic_partition, r.record_offset))
    got = {(r["topic"], r["topic_partition"], r["record_offset"]) for r in records.key_payload_mismatch(spark, sf001).collect()}
    assert got == expected


def test_hours_per_id_day_and_orphans(spark, sf001):
    w = brute.times(sf001)
    w = w[w.title_id.notna()].copy()
    w["day"] = w.ts.map(lambda x: x.date())
    exp = {}
    for (i, day), g in w.groupby(["title_id", "day"]):
        h = g.hours.dropna()
        exp[(int(i), day)] = (len(g), int(h.sum()) if len(h) else 0, int(g.hours.isna().sum()))
    got = {(r["title_id"], r["day"]): (r["records"], r["hours"], r["null_hours"])
           for r in correlation.hours_per_id_day(spark, sf001).collect()}
    assert got == exp
    announced = set(brute.titles(sf001).id.dropna().astype("int64"))
    orphans = {int(i) for i in w.title_id.astype("int64") if int(i) not in announced}
    assert {r["title_id"] for r in correlation.orphan_times(spark, sf001).collect()} == orphans


def test_null_key_collisions(spark, sf001):
    t = brute.titles(sf001)
    w = brute.times(sf001)
    t = t[t.id.isna()]
    w = w[w.title_id.isna()]
    exp = sorted((a.topic_partition, a.record_offset, b.topic_partition, b.record_offset)
                 for a in t.itertuples() for b in w.itertuples()
                 if int(a.ts.timestamp() * 1000) == int(b.ts.timestamp() * 1000))
    got = sorted((r["title_partition"], r["title_offset"], r["time_partition"], r["time_offset"])
                 for r in correlation.null_key_collisions(spark, sf001).collect())
    assert got == exp


def test_days_do_not_follow_session_time_zone(spark, sf001):
    utc = sorted(tuple(r) for r in correlation.hours_per_id_day(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(tuple(r) for r in correlation.hours_per_id_day(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
