"""Streaming ingest and league aggregate: stops and restarts give the batch result exactly once."""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import functions as F
from statline.streaming import league_stream
from tests.conftest import assert_same_rows

T0 = datetime.datetime(2025, 3, 1)
GOOD = "100001,2001,ABC,400,120,10,60,55,40,5,2000,600,50,300,280,200,A,E,300,20,5,550.5,A"
SCHEMA = "file_name string, line_no int, line string, received_at timestamp"


def test_league_stream_counts_each_record_once(spark):
    base = tempfile.mkdtemp(prefix="league-stream-")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    schema = "record_id bigint, league string, salary double, loaded_at timestamp"
    rows1 = [(1, "A", 100.0, T0), (2, "A", None, T0), (3, " A", float("nan"), T0), (4, None, 5.0, T0)]
    rows2 = [(1, "A", 100.0, T0), (5, "N", 300.0, T0 - datetime.timedelta(days=90))]  # a repeat and a late row
    for i, rows in enumerate((rows1, rows2)):
        spark.createDataFrame(rows, schema).write.parquet(f"{landing}/wave-{i}")
        league_stream.run_league_stream(spark, f"{landing}/*", schema, out, ckpt)
    got = league_stream.current_result(spark, out)
    assert_same_rows([tuple(r) for r in got.collect()],
                     [("A", 2, 1, 100.0), (" A", 1, 0, None), ("N", 1, 1, 300.0)])
    assert got.where(F.col("league") == "A").first()["n_records"] == 2
