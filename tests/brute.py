"""Brute-force versions of the jobs for the tests: pandas, one record at a time."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq

import strict_json


def raw(folder: str, table: str) -> pd.DataFrame:
    df = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pandas()
    df["record_ts"] = pd.to_datetime(df["record_ts"], utc=True)
    return df.drop_duplicates(["topic", "topic_partition", "record_offset"]).reset_index(drop=True)


def decoded(folder: str, table: str, fields: dict) -> pd.DataFrame:
    df = raw(folder, table)
    out = []
    for row in df.itertuples(index=False):
        status, reason, values = strict_json.decode(row.payload, fields)
        out.append((row.topic, row.topic_partition, row.record_offset, row.record_ts, status, reason,
                    *[(values or {}).get(name) for name in fields]))
    cols = ["topic", "topic_partition", "record_offset", "ts", "status", "reason", *fields]
    return pd.DataFrame(out, columns=cols)


def titles(folder: str) -> pd.DataFrame:
    d = decoded(folder, "title_records", strict_json.TITLE_FIELDS)
    d = d[d.status == "kept"].rename(columns={"isManager": "is_manager"})
    return d[["topic_partition", "record_offset", "ts", "id", "name", "role", "is_manager"]].reset_index(drop=True)


def times(folder: str) -> pd.DataFrame:
    d = decoded(folder, "time_records", strict_json.WORK_TIME_FIELDS)
    d = d[d.status == "kept"].rename(columns={"titleId": "title_id"})
    return d[["topic_partition", "record_offset", "ts", "title_id", "hours"]].reset_index(drop=True)


def ms(series: pd.Series) -> pd.Series:
    return series.astype("int64") // 1_000_000 if str(series.dtype).startswith("datetime64[ns") else series.map(
        lambda t: int(t.timestamp() * 1000))


def pairs(t: pd.DataFrame, w: pd.DataFrame, window_ms: int) -> pd.DataFrame:
    t = t[t.id.notna()].copy()
    w = w[w.title_id.notna()].copy()
    t["id"] = t.id.astype("int64")
    w["title_id"] = w.title_id.astype("int64")
    m = t.merge(w, left_on="id", right_on="title_id", suffixes=("_t", "_w"))
    lt = m.ts_t.map(lambda x: int(x.timestamp() * 1000))
    rt = m.ts_w.map(lambda x: int(x.timestamp() * 1000))
    m = m[(rt >= lt - window_ms) & (rt <= lt + window_ms)]
    return m.rename(columns={
        "topic_partition_t": "title_partition", "record_offset_t": "title_offset",
        "topic_partition_w": "time_partition", "record_offset_w": "time_offset",
        "ts_t": "title_ts", "ts_w": "time_ts",
    })
