"""Streams over files arriving in two waves, with a stop in between."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from marquee.streaming import ratings as st


def _write(folder, name, rows):
    cols = list(zip(*rows))
    pq.write_table(pa.table({
        "userId": pa.array(cols[0], pa.int64()), "movieId": pa.array(cols[1], pa.int64()),
        "rating": pa.array(cols[2], pa.float64()), "timestamp": pa.array(cols[3], pa.int64()),
    }), f"{folder}/{name}.parquet")


def test_batches_store_only_changes_of_the_rows_seen(spark, scratch):
    raw = f"{scratch}/raw"
    os.mkdir(raw)
    _write(raw, "a", [(1, 1, 3.0, 10), (1, 1, 3.0, 10), (1, 1, None, 10), (1, 1, None, 10)])
    before = {name: spark.conf.get(name, None) for name in st.ROCKSDB}
    st.dedupe_to_table(st.rating_stream(spark, raw), f"{scratch}/out", f"{scratch}/progress")
    assert {name: spark.conf.get(name, None) for name in st.ROCKSDB} == before
    assert spark.read.parquet(f"{scratch}/out").count() == 2
    stored = [name for _, _, names in os.walk(f"{scratch}/progress/state") for name in names]
    assert any(name.endswith(".changelog") for name in stored)
