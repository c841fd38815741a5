"""Safe publication of tables on plain Parquet.

Overwriting a Parquet table in place destroys the old data before the new data is
complete. Instead every run writes each table into its own version folder, and a table
becomes current only when a row naming that folder is appended to the publication log,
itself a Parquet table. An append is committed by Spark's output committer in one step,
so readers see either the old versions or the new ones, never a partial table.

The log doubles as the audit log: each row carries the counts measured while the
version was written, and the step's start and finish times. A run repeated under the
same run tag rewrites its own version folders and appends nothing twice.

A version replaces the table, adds to it, or creates it and fails if it exists (``mode``).
Tables with declared columns refuse other ones before anything is written, and are read by
them: a column declared later is NULL in the rows of older versions.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee import schemas

LOG_SCHEMA = (
    "run_tag string, table_name string, path string, rows_read bigint, rows_written bigint, "
    "rows_rejected bigint, started_at timestamp, finished_at timestamp, committed_ms bigint, "
    "mode string, adds_to string, merged array<string>"
)
REPLACE, APPEND, CREATE = "replace", "append", "create"


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds committed files or partitions, on any file system.

    A write that died leaves only hidden entries such as ``_temporary``.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    system = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(p):
        return False
    names = (entry.getPath().getName() for entry in system.listStatus(p))
    return any("=" in name or name[:1] not in "_." for name in names)


def declared(df: DataFrame, table: str, ddl: str) -> DataFrame:
    """``df`` in the declared order; raises if a column is missing, unknown or of another type."""
    want = {f.name: f.dataType.simpleString() for f in StructType.fromDDL(ddl)}
    have = {f.name: f.dataType.simpleString() for f in df.schema}
    wrong = sorted(c for c in {*want, *have} if want.get(c) != have.get(c))
    if wrong:
        found = ", ".join(f"{c}: {have.get(c, 'missing')} instead of {want.get(c, 'nothing')}" for c in wrong)
        raise TypeError(f"table {table!r} was not written, as its columns differ from the declared ones ({found})")
    return df.select(*want)


@dataclass
class Written:
    table_name: str
    path: str
    rows_read: int
    rows_written: int
    rows_rejected: int
    started_at: datetime
    finished_at: datetime
    mode: str = REPLACE
    adds_to: str | None = None
    merged: list[str] | None = None


@dataclass
class Warehouse:
    """A folder of versioned tables plus the publication log that names current versions.

    ``tables`` declares the columns of tables by name; others are stored as they are.
    """

    root: str
    tables: dict[str, str] = field(default_factory=lambda: dict(schemas.TABLES))
    pending: list[Written] = field(default_factory=list)

    @property
    def log_path(self) -> str:
        return f"{self.root.rstrip('/')}/_publication_log"

    def version_path(self, table: str, run_tag: str) -> str:
        return f"{self.root.rstrip('/')}/{table}/run={run_tag}"

    def write_version(
        self,
        df: DataFrame,
        table: str,
        run_tag: str,
        read: Observation | None = None,
        read_metric: str = "rows_read",
        rejected: Observation | None = None,
        rejected_metric: str = "rows_rejected",
        mode: str = REPLACE,
        sort_by: str | None = None,
    ) -> Written:
        """Write ``df`` as a new version of ``table``, counting rows during the write.

        ``read`` / ``rejected`` are observations placed upstream in ``df``'s plan by the
        caller; they are filled by the same job that writes, not by a second pass. With
        ``sort_by``, each file holds a range of that column, so that a question about a few
        of its values skips the others.
        """
        adds_to = None
        if mode != REPLACE:
            exists = self.versions(df.sparkSession, table)
            if mode == CREATE and exists:
                raise FileExistsError(f"table {table!r} exists already in {self.root}")
            adds_to = exists[0] if exists and mode == APPEND else None
        if table in self.tables:
            df = declared(df, table, self.tables[table])
        if sort_by:
            df = df.repartitionByRange(sort_by).sortWithinPartitions(sort_by)
        started = datetime.now(timezone.utc)
        out = Observation(f"written_{table}_{run_tag}")
        path = self.version_path(table, run_tag)
        df.observe(out, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
        written = int(out.get["n"])
        w = Written(
            table_name=table,
            path=path,
            rows_read=int(read.get[read_metric]) if read is not None else written,
            rows_written=written,
            rows_rejected=int(rejected.get[rejected_metric]) if rejected is not None else 0,
            started_at=started,
            finished_at=datetime.now(timezone.utc),
            mode=mode,
            adds_to=adds_to,
        )
        self.pending.append(w)
        return w

    def write_split(self, df: DataFrame, by: str, table: str, other: str, run_tag: str) -> tuple[Written, Written]:
        """Write rows in one pass as versions of two tables: ``other`` takes those where ``by`` is true.

        ``df`` may hold more columns than either table declares; each is read by its own.
        """
        started, seen = datetime.now(timezone.utc), Observation(f"split_{table}_{run_tag}")
        counts = [F.count(F.lit(1)).alias("n"), F.count_if(F.col(by)).alias("other")]
        for name in (table, other):
            declared(df.select(*[f.name for f in StructType.fromDDL(self.tables[name])]), name, self.tables[name])
        path = self.version_path(table, run_tag)
        df.observe(seen, *counts).write.mode("overwrite").partitionBy(by).parquet(path)
        total, apart = int(seen.get["n"]), int(seen.get["other"])
        times = {"started_at": started, "finished_at": datetime.now(timezone.utc)}
        both = (
            Written(table, f"{path}/{by}=false", total, total - apart, apart, **times),
            Written(other, f"{path}/{by}=true", total, apart, 0, **times),
        )
        self.pending += both
        return both

    def log(self, spark: SparkSession) -> DataFrame:
        """Every publication so far; empty before the first commit."""
        if not has_data(spark, self.log_path):
            return spark.createDataFrame([], LOG_SCHEMA)
        return spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def commit(self, spark: SparkSession, run_tag: str) -> None:
        """Publish every pending version of this run with one append to the log.

        Of several runs that create the same table, one succeeds and the others raise.
        """
        done = self.log(spark).where(F.col("run_tag") == run_tag).limit(1).count() > 0
        pending, self.pending = self.pending, []
        if done or not pending:
            return
        for w in pending:
            if w.mode == CREATE:
                self._claim(spark, w.table_name, run_tag)
            elif w.mode == APPEND and (self.versions(spark, w.table_name) or [None])[0] != w.adds_to:
                raise RuntimeError(f"table {w.table_name!r} was replaced while rows were being added to it")
        now = int(time.time() * 1000)
        rows = [
            (run_tag, w.table_name, w.path, w.rows_read, w.rows_written, w.rows_rejected,
             w.started_at, w.finished_at, now, w.mode, w.adds_to, w.merged)
            for w in pending
        ]
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def _claim(self, spark: SparkSession, table: str, run_tag: str) -> None:
        """Take the right to create ``table``: a file that only one run can make."""
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root.rstrip('/')}/{table}/_created")
        system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not system.createNewFile(path):
            raise FileExistsError(f"table {table!r} was created by another run than {run_tag}")

    def versions(self, spark: SparkSession, table: str) -> list[str]:
        """Folders of the current rows of ``table``: the last replacement, then what was added to it."""
        rows = self.log(spark).where(F.col("table_name") == table)
        first = (
            rows.where(F.col("adds_to").isNull())
            .orderBy(F.col("committed_ms").desc(), F.col("finished_at").desc())
            .select("path").limit(1).collect()
        )
        if not first:
            return []
        added = rows.where(F.col("adds_to") == first[0]["path"]).orderBy("committed_ms", "path").select("path").collect()
        return [first[0]["path"], *[r["path"] for r in added]]

    def superseded(self, spark: SparkSession, keep: timedelta = timedelta(days=7)) -> DataFrame:
        """(table_name, path) of versions that nobody reads any more.

        A version counts once a later one has replaced it for longer than ``keep``, so that
        readers that started before still finish. Removing the folders is left to whoever
        looks after the storage.
        """
        log = self.log(spark)
        replaced = log.where(F.col("adds_to").isNull()).select("table_name", "path", "committed_ms")
        later = replaced.select("table_name", F.col("committed_ms").alias("later_ms"))
        # a table's versions are few: one per run
        since = replaced.join(later, "table_name").where("later_ms > committed_ms").groupBy("table_name", "path").agg(
            F.min("later_ms").alias("since")
        )
        old = since.where(F.col("since") < int((time.time() - keep.total_seconds()) * 1000)).select("table_name", "path")
        added = log.select("table_name", F.col("path").alias("added"), F.col("adds_to").alias("path"))
        return old.unionAll(added.join(old, ["table_name", "path"]).select("table_name", "added"))

    def read(self, spark: SparkSession, table: str, *paths: str) -> DataFrame:
        """Rows of ``table`` in version folders, with the declared columns if there are any."""
        ddl = self.tables.get(table)
        if not ddl:
            return spark.read.parquet(*paths)
        present = [p for p in paths if has_data(spark, p)]
        reader = spark.read.schema(ddl)
        return reader.parquet(*present) if present else spark.createDataFrame([], StructType.fromDDL(ddl))

    def version(self, spark: SparkSession, table: str, run_tag: str) -> DataFrame:
        """The version of ``table`` that run ``run_tag`` has written, published or not."""
        paths = [w.path for w in self.pending if w.table_name == table]
        return self.read(spark, table, *(paths or [self.version_path(table, run_tag)]))

    def current(self, spark: SparkSession, table: str) -> DataFrame:
        """The published rows of ``table``."""
        paths = self.versions(spark, table)
        if not paths:
            raise LookupError(f"table {table!r} has never been published in {self.root}")
        return self.read(spark, table, *paths)
