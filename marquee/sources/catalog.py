"""Published tables offered to SQL users by name.

Each name is a catalog table over the folders of the current version. Its columns are the
declared ones; publishing a new version moves the name, so readers never see half a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.sources.publish import Warehouse


def _forget(spark: SparkSession, database: str, table: str) -> None:
    """Free a name that points to files elsewhere; a table that owns its files is never dropped."""
    kind = {t.name: t.tableType for t in spark.catalog.listTables(database)}.get(table)
    if kind == "MANAGED":
        raise FileExistsError(f"{database}.{table} is a table of its own and would lose its rows")
    if kind:
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {database}.{table}")


def offer(spark: SparkSession, warehouse: Warehouse, table: str, database: str = "default") -> None:
    """Make ``database.table`` mean the current rows of a published table.

    A version of one folder becomes an external table. Rows that were added since lie in
    further folders, so the name is then a view over all of them.
    """
    name, ddl = f"{database}.{table}", warehouse.tables[table]
    paths = warehouse.versions(spark, table)
    if not paths:
        raise LookupError(f"table {table!r} has never been published in {warehouse.root}")
    _forget(spark, database, table)
    if len(paths) == 1:
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{paths[0]}'")
        return
    columns = ", ".join(f"`{c}`" for c in StructType.fromDDL(ddl).names)
    for i, path in enumerate(paths):
        _forget(spark, database, f"{table}_part{i}")
        spark.sql(f"CREATE TABLE {name}_part{i} ({ddl}) USING parquet LOCATION '{path}'")
    rows = " UNION ALL ".join(f"SELECT {columns} FROM {name}_part{i}" for i in range(len(paths)))
    spark.sql(f"CREATE VIEW {name} AS {rows}")


def filled_columns(spark: SparkSession, tables: list[str], database: str = "default") -> DataFrame:
    """(table_name, column_name, column_type, filled_rows) of catalog tables; filled means not NULL."""

    def of(table: str) -> DataFrame:
        df = spark.table(f"{database}.{table}")
        counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns])
        rows = [
            F.struct(F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("column_type"), F.col(f"`{f.name}`").alias("filled_rows"))
            for f in df.schema
        ]
        return counts.select(F.inline(F.array(*rows)))

    return reduce(DataFrame.unionAll, map(of, tables))
