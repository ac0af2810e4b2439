"""A folder of versioned tables with an append-only load log.

Stock Spark has no MERGE on Parquet, and overwriting a path that is being
read destroys it.  So every load writes the next state of a table to a new
folder and only then appends one row to the load log: the log row is the
commit.  Readers take the newest logged folder, so a load that stops before
its log row leaves the previous state in force, and a rerun starts over
from it.  This assumes one writer per table.

A table may lie in parts, split by a hash of its key.  The log row then names
the folder of every part, and a load writes only the parts that its changes
touch; the others keep their files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("watermark", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
    T.StructField("parts", T.ArrayType(T.StructType([
        T.StructField("path", T.StringType()), T.StructField("rows", T.LongType())]))),
])

#: Rows that a part of a table has about; a works row takes about 150 bytes on disk.
PART_ROWS = 100_000
PART = "_part"


def parts_for(rows: int) -> int:
    """How many parts a table of so many rows is split into."""
    return max(1, -(-rows // PART_ROWS))


def part_of(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def fresh_path(base: str) -> str:
    """A folder name under ``base``'s parent that no earlier write used.

    Writers never overwrite: a replacement goes to a fresh folder and the
    load log points at the newest, so nothing written before is deleted.
    """
    return f"{base}-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def now_stamp() -> dt.datetime:
    """The run's stamp: naive UTC with microseconds."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def stamp_literal(stamp: dt.datetime):
    return F.lit(stamp.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def committed_files(spark: SparkSession, path: str) -> list[str] | None:
    """Names of the data files in a folder, through its own file system; None if there is no such folder.

    Any other failure to list it is an error: a log that can't be read is not an empty log.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(folder):
        return None
    return sorted(f.getPath().getName() for f in system.listStatus(folder) if f.getPath().getName().startswith("part-"))


# Load logs already read in this process, by store root, with the files that they were read from.
_LOGS: dict[str, tuple[list[str], list]] = {}


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_load_log"

    def entries(self, table: str | None = None) -> list:
        """Logged loads in commit order (the log holds one small row per load)."""
        files = committed_files(self.spark, self.log_path) or []
        if self.root not in _LOGS or _LOGS[self.root][0] != files:
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).collect() if files else []
            _LOGS[self.root] = files, sorted(rows, key=lambda r: (r.seq, r.loaded_at))
        return [r for r in _LOGS[self.root][1] if table is None or r.table == table]

    def latest(self, table: str):
        found = self.entries(table)
        return found[-1] if found else None

    def watermark(self, table: str) -> str | None:
        entry = self.latest(table)
        return entry.watermark if entry else None

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The table's current state; an absent table reads as an empty typed DataFrame."""
        entry = self.latest(table)
        if entry is None:
            return self.spark.createDataFrame([], schema)
        return self.read_entry(entry, schema)

    def write(self, table: str, df: DataFrame, step: str, watermark: str | None,
              loaded_at: dt.datetime, files: int | None = None,
              sort_by: list[str] | None = None, check=None) -> str:
        """Write ``df`` as the table's next state, then commit it to the log.

        ``check``, when given, runs after the write and before the commit;
        if it raises, the written folder is never logged and so never read.
        """
        path = f"{self.root}/{table}/{step}-{uuid.uuid4().hex}"
        counter = Observation(f"rows_{uuid.uuid4().hex}")
        out = df.observe(counter, F.count(F.lit(1)).alias("rows"))
        if files is not None:
            out = out.repartition(files) if sort_by is None else out.repartition(files, *sort_by)
        if sort_by is not None:
            out = out.sortWithinPartitions(*sort_by)
        out.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        rows = int(counter.get.get("rows", 0))
        if check is not None:
            check()
        self.append_log(table, step, watermark, path, rows, loaded_at)
        return path

    def read_entry(self, entry, schema: T.StructType, parts: list[int] | None = None) -> DataFrame:
        """The state that a load committed, or only some of its parts."""
        folders = self.folders(entry, parts)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def folders(self, entry, parts: list[int] | None = None) -> list[str]:
        """The folders that hold a committed state, or some of its parts; empty parts have none."""
        if entry.parts is None:
            return [entry.path]
        return [p.path for i, p in enumerate(entry.parts) if p.rows and (parts is None or i in parts)]

    def touched_parts(self, entry, changes: DataFrame, key: str) -> list[int] | None:
        """The parts of a committed state that rows with these keys belong to; None if it isn't in parts."""
        if entry is None or entry.parts is None:
            return None
        if len(entry.parts) == 1:
            return [0]
        found = changes.select(part_of(key, len(entry.parts)).alias(PART)).distinct().collect()
        return sorted(r[0] for r in found)

    def write_parts(self, table: str, df: DataFrame, key: str, parts: int, step: str, watermark: str | list[str] | None,
                    loaded_at: dt.datetime, entry=None, touched: list[int] | None = None,
                    others: DataFrame | None = None) -> str:
        """Write a table's next state in parts by a hash of ``key``, then commit it.

        With ``touched``, ``df`` holds only these parts of the committed state
        ``entry``, and all others stay as they are, files included.  A write that
        does the work of several loads has a list of their watermarks; each
        gets its log row, all in one commit.  ``others`` are more rows of the same
        parts, which are written as they are read, so they come from the parts'
        own files.
        """
        path = f"{self.root}/{table}/{step}-{uuid.uuid4().hex}"
        counter = Observation(f"rows_{uuid.uuid4().hex}")
        # Rebalanced by part, so that a part is few files and a large one still is several tasks' work.
        rows = df.withColumn(PART, part_of(key, parts)).hint("rebalance", PART)
        if others is not None:
            rows = rows.unionByName(others.withColumn(PART, part_of(key, parts)))
        (rows.observe(counter, F.count(F.lit(1)).alias("rows"))
         .write.mode("errorifexists").option("compression", "zstd").partitionBy(PART).parquet(path))
        counts = {0: int(counter.get.get("rows", 0))}
        if parts > 1:
            written = self.spark.read.schema(f"{PART} int").option("basePath", path).parquet(path)
            counts = {r[0]: r[1] for r in written.groupBy(PART).count().collect()}
        kept = {} if touched is None else {i: (p.path, p.rows) for i, p in enumerate(entry.parts) if i not in touched}
        state = [kept.get(i, (f"{path}/{PART}={i}", counts.get(i, 0))) for i in range(parts)]
        marks = watermark if isinstance(watermark, list) else [watermark]
        self.commit([(table, step, mark, path, sum(n for _, n in state), loaded_at, state) for mark in marks])
        return path

    def adopt(self, table: str, entry) -> None:
        """Start this store's table from a state another store committed (folders are immutable)."""
        self.commit([(table, *entry[1:6], entry.parts)])

    def append_log(self, table: str, step: str, watermark: str | None, path: str,
                   rows: int, loaded_at: dt.datetime) -> None:
        self.commit([(table, step, watermark, path, rows, loaded_at)])

    def commit(self, loads: list[tuple]) -> None:
        """Log several loads at once; they are one file, so a reader sees all of them or none.

        A load is its table, step, watermark, folder, rows and time, and its parts if it has any.
        """
        seq = len(self.entries()) + 1
        rows = [(*load[:6], seq + i, load[6] if len(load) > 6 else None) for i, load in enumerate(loads)]
        (self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.log_path))
