"""Bounded blocks of Arrow rows for functions that run inside Spark tasks.

Spark deals the rows out; these helpers only cut what a task receives into pieces that
fit in memory, by bytes of text or by whole groups of a sorted key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, return.
#: ``bytes.split()`` without arguments splits at exactly these.
SPACES = "[ \\t-\\r]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def usable_vector(value: Column) -> Column:
    """Whether an array has components, all of them finite and not all zero."""
    finite = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce((F.size(value) > 0) & finite & F.exists(value, lambda v: v != 0), F.lit(False))


def by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 12 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def raw_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The UTF-8 bytes of a text column; NULL counts as empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def by_group(
    batches: Iterable[pa.RecordBatch],
    key: str,
    rows: int,
    shrink: Callable[[pa.Table], tuple[pa.RecordBatch, pa.Table]] | None = None,
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Join batches sorted by ``key`` into tables of about ``rows`` rows that cut no group.

    A group that outgrows ``rows`` is passed to ``shrink``, which returns a finished part
    of the output and the fewer rows that still matter; the finished part is yielded as a
    RecordBatch, whole groups as a Table. What stays of a group must double before it is
    joined and shrunk again, so that the work grows with the rows and not with their square.
    """
    held: list[pa.Table] = []
    count, enough = 0, rows
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        count += batch.num_rows
        if count < enough:
            continue
        table = pa.concat_tables(held).combine_chunks()
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
        table = table.slice(cut)
        if shrink and table.num_rows >= rows:
            done, table = shrink(table)
            yield done
        held, count = [table], table.num_rows
        enough = max(rows, 2 * count)
    if count:
        yield pa.concat_tables(held).combine_chunks()


def in_tiles(df: DataFrame, keys: list[str], spread_by: Column, limit: int) -> DataFrame:
    """Split groups of over ``limit`` rows into parts, so that each two parts meet once.

    Adds ``part`` (the row's own part) and ``low`` and ``high`` (the two parts that meet in
    a tile; equal where a part meets itself). Groups within the limit stay one tile. The
    broadcast table names only groups over the limit: at most rows / limit of them.
    """
    large = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > limit)
        .select(*keys, F.ceil(F.col("rows") / limit).cast("int").alias("parts"))
    )
    out = df.join(F.broadcast(large), keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    out = out.withColumn("part", F.pmod(spread_by, F.col("parts")).cast("int"))
    out = out.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return out.withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    ).drop("parts", "other")
