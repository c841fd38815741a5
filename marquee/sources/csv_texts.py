"""Headed CSV files held as whole texts, one per row, read by header name.

The files of a delivery may order their columns differently, which a shared schema cannot
express. Each file is cut into records inside a task. A file must fit in a task's memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

#: One field and what ends it. Quotes inside quoted fields are doubled; a backslash means itself.
_FIELD = re.compile(r'("(?:[^"]|"")*"|[^,\n]*)(,|\r?\n|\r?\Z)')


def split_records(text: str) -> Iterator[tuple[str, list[str | None]]]:
    """Each record's own text and fields; empty fields are NULL and blank lines no records."""
    start, fields = 0, []
    for found in _FIELD.finditer(text):
        field, end = found.groups()
        if field[:1] == '"' == field[-1:] and len(field) > 1:
            field = field[1:-1].replace('""', '"')
        elif end != ",":
            field = field.removesuffix("\r")
        fields.append(field or None)
        if end != ",":
            if fields != [None]:
                yield text[start : found.start(2)], fields
            start, fields = found.end(), []


def _records(columns: list[str]):
    names = [*columns, "_file", "_record", "_fields", "_expected"]
    types = [pa.string()] * (len(columns) + 2) + [pa.int32()] * 2
    schema = pa.schema(list(zip(names, types)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, text in zip(*(batch.column(c).to_pylist() for c in ("file", "text"))):
                records = split_records((text or "").removeprefix("\ufeff"))
                _, header = next(records, ("", []))
                place = {name: i for i, name in enumerate(header)}
                at = [place.get(c, len(header)) for c in columns]
                rows = [
                    [*(fields[i] if i < min(len(fields), len(header)) else None for i in at),
                     file, record, len(fields), len(header)]
                    for record, fields in records
                ]
                if rows:
                    arrays = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                    yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return run


def read_csv_texts(files: DataFrame, columns: list[str], seen: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantined records) of headed CSV files given as (file, text).

    ``seen`` takes the numbers of all (``rows_read``) and of quarantined records (``rows_rejected``).

    Rows hold ``columns`` as text; fields that a short record or a file lacks are NULL.
    Records with more fields than their header are quarantined with their own text.
    """
    fields = ", ".join(f"`{c}` string" for c in columns)
    # Grouped, as a task would otherwise take in thousands of whole files at once.
    records = files.select("file", "text").groupBy("file").applyInArrow(
        _records(columns), f"{fields}, _file string, _record string, _fields int, _expected int"
    )
    over = F.col("_fields") > F.col("_expected")
    if seen:
        records = records.observe(seen, F.count(F.lit(1)).alias("rows_read"), F.count_if(over).alias("rows_rejected"))
    quarantined = records.where(over).select(
        F.col("_file").alias("file"),
        F.col("_record").alias("record"),
        F.col("_fields").alias("fields"),
        F.col("_expected").alias("expected_fields"),
    )
    return records.where(~over).select(*columns), quarantined
