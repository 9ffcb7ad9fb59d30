"""Upserts, landing files and vendor payloads on hand-made rows."""

import datetime as dt
import os
import re
import time
import uuid
from pathlib import Path

import pytest
from barwright.plans.ingest import (
    _table_folder,
    load_untyped_files,
    planned_trades,
    untyped_table,
)
from barwright.schemas import AGG_RESPONSE_SCHEMA, LANDING_LINE_SCHEMA
from barwright.sources import sinks

BARS = "ticker string, timestamp timestamp, open double, close double, volume double"
BATCH = "ticker string, day date, open double, close double, volume double"


def d(i):
    return dt.datetime(2024, 1, i)


def rows(df):
    return sorted((r.ticker, r.timestamp, r.close) for r in df.collect())


def lines_frame(spark, files):
    data = []
    for file_id, text in files.items():
        for no, line in enumerate(text.split("\n"), start=1):
            data.append((file_id, f"landing/x/{file_id}.csv", dt.datetime(2024, 5, 1, file_id), no, line))
    return spark.createDataFrame(data, LANDING_LINE_SCHEMA)


def response(spark, rid, ticker, status, fetched, bars, count=None):
    payload = None if bars is None else [
        {"timestamp": ms, "open": o, "high": None, "low": None, "close": c, "volume": v, "vwap": None,
         "transactions": None} for ms, o, c, v in bars]
    return spark.createDataFrame([(rid, ticker, status, True, count, count, dt.date(2025, 9, 28),
                                   dt.date(2025, 9, 30), fetched, payload)], AGG_RESPONSE_SCHEMA)


def test_landing_csv_round_trip_one_file_per_response(spark, scratch):
    from barwright.plans.ingest import land_vendor_csv, read_landing_csv

    ms = 1759118400000
    parts = [response(spark, "r1", "SPY", "OK", dt.datetime(2025, 9, 30), [(ms, 1.0, 2.0, 12.9), (ms, 1.0, 2.0, 12.9)]),
             response(spark, "r2", "QQQ", "DELAYED", dt.datetime(2025, 9, 30), [(ms, 3.0, 4.0, None)]),
             response(spark, "r3", "QQQ", "ERROR", dt.datetime(2025, 9, 30), None)]
    responses = parts[0].unionByName(parts[1]).unionByName(parts[2])
    path = os.path.join(scratch, f"landing-{uuid.uuid4().hex}")
    written = sorted(land_vendor_csv(spark, responses, path).collect())
    assert sorted(read_landing_csv(spark, path).collect()) == written
    assert sorted(n for n in os.listdir(path) if n.startswith("request_id=")) == ["request_id=r1", "request_id=r2"]
    for rid in ("r1", "r2"):
        files = [f for f in os.listdir(f"{path}/request_id={rid}") if f.endswith(".csv")]
        assert len(files) == 1
        with open(f"{path}/request_id={rid}/{files[0]}") as fh:
            assert fh.readline().strip() == "ticker,timestamp,open,close,volume"


def test_csv_files_per_key_in_a_new_folder_equal_sparks_in_less_time(spark, scratch):
    home = os.path.join(scratch, f"keys-{uuid.uuid4().hex}")
    os.makedirs(f"{home}/existing")
    rows = spark.range(1_600).selectExpr("concat('a/', id % 800) AS k", "if(id % 7 = 0, NULL, concat('x, \"', id)) AS name", "id / 3 AS price",
                                         "timestamp_seconds(id) AS at").checkpoint()
    seconds, files = {}, {}
    for folder in ("existing", "new"):
        start = time.perf_counter()
        sinks.write_csv_per_key(rows, f"{home}/{folder}", "k")
        seconds[folder] = time.perf_counter() - start
        files[folder] = {p.parent.name: sorted(p.read_text().splitlines()) for p in Path(home, folder).glob("*/*.csv")}
    assert len(files["new"]) == 800 and files["new"] == files["existing"]
    assert seconds["new"] < seconds["existing"] / 2
    sinks.write_csv_per_key(rows.where("k = 'a/1'").limit(1), f"{home}/new", "k")
    assert {len(p.read_text().splitlines()) for p in Path(home, "new").glob("k=a%2F1/*.csv")} == {2}
    assert len(list(Path(home, "new").glob("*/*.csv"))) == 800


def test_planned_trades_push_the_day_range_of_each_mode_to_the_scan(spark, scratch):
    path = os.path.join(scratch, f"trades-{uuid.uuid4().hex}")
    trades = spark.createDataFrame([("A", d(1)), ("A", d(2)), ("B", d(1)), ("B", d(2)), ("C", d(2))], "ticker string, ts timestamp")
    trades.write.parquet(path)
    plan = spark.createDataFrame(
        [("A", "daily", d(2).date(), d(2).date()), ("B", "backfill", dt.date(2020, 1, 1), d(2).date()), ("C", "daily", None, None)],
        "ticker string, mode string, range_start date, range_end date")
    got = planned_trades(spark.read.parquet(path), plan)
    assert sorted((r.ticker, r.ts.day) for r in got.collect()) == [("A", d(2).day), ("B", d(1).day), ("B", d(2).day)]
    text = got._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"GreaterThanOrEqual\(ts,(\d{4})", text)) == {"2020", "2024"}


def test_outputs_are_numbered_and_the_newest_published_one_is_current(spark, scratch):
    home = os.path.join(scratch, f"outputs-{uuid.uuid4().hex}")
    assert sinks.current_output(spark, home) is None
    published = []
    for rows in (3, 5):
        out = sinks.next_output(spark, home)
        spark.range(rows).write.parquet(f"{out}/rows")
        sinks.publish(spark, out)
        published.append(out)
    spark.range(1).write.parquet(f"{sinks.next_output(spark, home)}/rows")  # stopped before it was published
    assert sinks.current_output(spark, home) == published[1]
    assert spark.read.parquet(f"{published[1]}/rows").count() == 5


def test_untyped_files_load_into_typed_tables(spark, scratch):
    files = {
        1: "N, Price ,day,at,note,none\r\n1,2,2024-01-02,2024-01-02,x,\r\n\r\n-7,.5,,2024-01-02T03:04:05Z,5\r,\r\n",
        2: "n,price,day,at,note,none\n3,,2024-01-03,,,",
        3: "n,price\n1,2\n1",
        4: "n,n,\n99999999999999999999, 1,2024-02-30",
        5: "only,header",
    }
    home = os.path.join(scratch, f"untyped-{uuid.uuid4().hex}")
    columns, report = load_untyped_files(spark, home, lines_frame(spark, files))
    got = sorted((r.header, r.position, r.type, r.rows, r.nulls) for r in columns.collect())
    kinds = [("long", 0), ("double", 1), ("date", 1), ("timestamp", 1), ("string", 1), ("string", 3)]
    assert got == [("n,n,", 1, "double", 1, 0), ("n,n,", 2, "string", 1, 0), ("n,n,", 3, "string", 1, 0),
                   *[("n,price,day,at,note,none", i, kind, 3, nulls) for i, (kind, nulls) in enumerate(kinds, 1)]]
    assert [r.file_id for r in spark.read.parquet(f"{sinks.current_output(spark, f'{home}/loads')}/rejected").collect()] == [3]
    assert {r.header: (r.rows_loaded, r.total_rows) for r in report.collect()} == {"n,n,": (1, 1), "n,price,day,at,note,none": (3, 3)}
    table = untyped_table(spark, home, "n,price,day,at,note,none")
    assert dict(table.dtypes) == {"n": "bigint", "price": "double", "day": "date", "at": "timestamp", "note": "string", "none": "string"}
    assert {r.n: r["at"] for r in table.collect()} == {1: d(2), -7: dt.datetime(2024, 1, 2, 3, 4, 5), 3: None}
    # A load that stopped before its tables were complete leaves nothing behind.
    table.limit(2).write.parquet(f"{sinks.next_output(spark, f'{home}/loads')}/{_table_folder('n,price,day,at,note,none')}")
    again = load_untyped_files(spark, home, lines_frame(spark, {2: files[2], 6: files[1]}))[1].collect()
    assert [(r.rows_loaded, r.total_rows) for r in again] == [(3, 6)]
    replaced = load_untyped_files(spark, home, lines_frame(spark, {2: files[2]}), "overwrite")[1].collect()
    assert [(r.rows_loaded, r.total_rows) for r in replaced] == [(1, 1)]
