"""Totals within windows and nearest events against brute force, on handmade and whole tables."""

import random
from datetime import datetime, timedelta, timezone

import pandas as pd

import brute
from keytime.plans import correlation

T0 = datetime(2024, 1, 1, 0, 59, 59, 990_000, tzinfo=timezone.utc)
WEEK = correlation.SEVEN_DAYS_MS


def made(n, seed):
    """Rows (number, key, ms after T0, hours) around the border of two hours."""
    rng = random.Random(seed)
    return [(i, rng.choice((1, 1, 1, 2, None)), rng.choice((rng.randrange(40), rng.randrange(10**7))), rng.choice((None, -3, 8, 2**62))) for i in range(n)]


def frame(spark, rows):
    return spark.createDataFrame([(i, k, T0 + timedelta(milliseconds=ms), h) for i, k, ms, h in rows], "n long, k long, t timestamp, hours long")


def at(row):
    return (row["_key"], row["_ms"] - int(T0.timestamp() * 1000))


def seven_days(folder):
    """Times of the same id around every title: (title, [(gap, partition, offset, hours)])."""
    times = {}
    for w in brute.times(folder).itertuples():
        if not pd.isna(w.title_id):
            times.setdefault(int(w.title_id), []).append((int(w.ts.timestamp() * 1000), w.topic_partition, w.record_offset, w.hours))
    for t in brute.titles(folder).itertuples():
        own = [] if pd.isna(t.id) else times.get(int(t.id), [])
        ms = int(t.ts.timestamp() * 1000)
        yield (t.topic_partition, t.record_offset), [(w[0] - ms, *w[1:]) for w in own]


def test_title_reports(spark, odd):
    around = dict(seven_days(odd))
    inside = {t: [w for w in own if abs(w[0]) <= WEEK] for t, own in around.items()}
    sums = correlation.title_hours_sum_7d(spark, odd).collect()
    assert {(r[0], r[1]): (r.times, r.sum_hours) for r in sums} == {
        t: (len(own), sum(int(w[3]) for w in own if not pd.isna(w[3]))) for t, own in inside.items()}
    assert {(r[0], r[1]) for r in correlation.unmatched_titles_7d(spark, odd).collect()} == {t for t, own in inside.items() if not own}
    near = correlation.nearest_time_per_title(spark, odd).collect()
    best = {t: min(own, key=lambda w: (abs(w[0]), w), default=None) for t, own in around.items()}
    assert len(near) == len(best)
    assert {(r[0], r[1]): (r.gap_ms, r.time_partition, r.time_offset) for r in near} == {t: w[:3] if w else (None,) * 3 for t, w in best.items()}


def test_time_reports(spark, odd):
    titles, times = brute.titles(odd), brute.times(odd)
    pairs = brute.pairs(titles, times, WEEK)
    matched = set(zip(pairs.time_partition, pairs.time_offset))
    lonely = {(r[0], r[1]) for r in correlation.unmatched_times_7d(spark, odd).collect()}
    assert lonely == set(zip(times.topic_partition, times.record_offset)) - matched
    busy = pairs.groupby("id").size().sort_index().sort_values(ascending=False, kind="stable")[:20]
    assert [(r.id, r.pairs) for r in correlation.busy_join_keys(spark, odd).orderBy("rank").collect()] == list(busy.items())

    per_id = {}
    for w in times[times.title_id.notna()].itertuples():
        per_id.setdefault(int(w.title_id), []).append((int(w.ts.timestamp() * 1000), 0 if pd.isna(w.hours) else int(w.hours)))
    peaks = {}
    for i, own in per_id.items():
        periods = [[h for s, h in own if e - WEEK <= s <= e] for e, _ in own]
        peaks[i] = min((-sum(p), e, len(p)) for p, (e, _) in zip(periods, own))
    got = {r.title_id: (-int(r.hours), int(r.period_end.timestamp() * 1000), r.records) for r in correlation.peak_hours_7d(spark, odd).collect()}
    assert {i: (h, n) for i, (h, _, n) in got.items()} == {i: (h, n) for i, (h, _, n) in peaks.items()}


def test_join_state(spark, odd):
    titles, times = brute.titles(odd), brute.times(odd)
    held = {}
    for at, (df, key) in enumerate(((titles, "id"), (times, "title_id"))):
        for i, ts in df[df[key].notna()][[key, "ts"]].itertuples(index=False):
            for day in range(8):
                held.setdefault((int(i), ts.date() + timedelta(days=day)), [0, 0])[at] += 1
    last = max(df[df[key].notna()].ts.max().date() for df, key in ((titles, "id"), (times, "title_id")))
    got = {(r.id, r.day): [r.titles, r.times] for r in correlation.join_state_estimate(spark, odd).collect()}
    assert got == {k: v for k, v in held.items() if k[1] <= last}
