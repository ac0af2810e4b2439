"""Local development extracts and file compaction."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Target size of a compacted file.
TARGET_FILE_BYTES = 256 * 1024 * 1024


def seeded_sample(df: DataFrame, key: str, seed: str, rows: int) -> DataFrame:
    """``rows`` distinct rows chosen by a seeded hash of the key; the same seed gives the same rows.

    Each key's rank is ``xxhash64(seed, key)``, which is uniform, so every
    row has the same chance.  ``orderBy(...).limit(n)`` plans as a
    take-ordered: each task keeps its n best rows and only those meet, so the
    sample never gathers the whole table in one place.
    """
    rank = F.xxhash64(F.lit(seed), F.col(key))
    return df.orderBy(rank, F.col(key)).limit(rows)


def write_single_sorted(df: DataFrame, path: str, sort_by: list[Column | str]) -> str:
    """Write one Parquet file sorted by ``sort_by``.

    One task sorts and writes, as one file asks for; it is meant for samples
    and slices.
    """
    df.orderBy(*sort_by).coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes under a folder, from the file system's summary (no data read)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def compact(spark: SparkSession, source_paths: list[str], target_path: str, schema,
            target_bytes: int = TARGET_FILE_BYTES) -> str:
    """Rewrite the Parquet files of a table's folders as few files of about ``target_bytes``, rows unchanged.

    The file count comes from the folders' size, so no data is read to plan
    it.  Each task reads its share of the small files and writes one file, so no
    row is shuffled.  Writes to a new folder, never over the input.
    """
    if target_path.rstrip("/") in [p.rstrip("/") for p in source_paths]:
        raise ValueError("compaction must write to a new location")
    files = max(1, math.ceil(sum(folder_bytes(spark, p) for p in source_paths) / target_bytes))
    (spark.read.schema(schema).parquet(*source_paths).coalesce(files)
     .write.mode("errorifexists").parquet(target_path))
    return target_path
