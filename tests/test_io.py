"""Round trips of the readers and writers."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from trafficlens.sources.tables import RAW_PAGE_VIEW_COLUMNS, read_locations, read_page_views


def test_locations_from_utf8_csv(spark, sf001):
    stored = read_locations(spark, sf001)
    rows = sorted(stored.collect())
    path = os.path.join(tempfile.mkdtemp(prefix="loc-"), "LocMapping.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Loc_id,Location\n")
        for r in rows:
            f.write(f"{r.loc_id},{r.location}\n")
    from_csv = read_locations(spark, csv_path=path)
    assert from_csv.columns == ["loc_id", "location"]
    assert sorted(from_csv.collect()) == rows
    assert any(any(ord(ch) > 127 for ch in r.location) for r in rows)


def test_raw_log_with_untyped_null_columns(spark):
    # A made-up two-row log whose collector columns were written with no type.
    data = {c: pa.nulls(2) for c in RAW_PAGE_VIEW_COLUMNS}
    data["view_id"] = pa.array([1, 2], pa.int64())
    data["dt"] = pa.array(["2023-01-01 00:00:00", None])
    data["domain"] = pa.array(["a.example", "a.example"])
    data["path"] = pa.array(["/x", "/y"])
    data["loc_id"] = pa.array([4, None], pa.int64())
    data["received_at"] = pa.array([0, 1], pa.timestamp("us"))
    folder = tempfile.mkdtemp(prefix="raw-")
    pq.write_table(pa.table(data), os.path.join(folder, "page_views.parquet"))
    df = read_page_views(spark, folder)
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    assert types["cookietime"] == "string" and types["milis"] == "string" and types["loc_id"] == "bigint"
    assert df.count() == 2
