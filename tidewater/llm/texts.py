"""Helpers for operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import shared_root
from tidewater.sources.store import fresh_path

#: Bytes of text that an operator works on at once; a longer text is worked on alone.
SLICE_BYTES = 4 << 20


def checkpoint(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder, so that lost executors cost no recomputation."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """The same rows as a table of their own in the shared folder, for rounds that join what earlier rounds have made.

    A checkpoint keeps the size that Spark guessed for it, and guesses for joins
    are products, which grow beyond all bounds within some twenty rounds.
    """
    path = fresh_path(f"{shared_root(df.sparkSession)}/tidewater/rounds/table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: str, folds: int) -> Column:
    """One of ``folds`` parts that an id belongs to, by the CRC-32 of its text; 0 for a null id."""
    return F.coalesce(F.crc32(F.col(f"`{doc_id}`").cast("string").cast("binary")) % folds, F.lit(0))


def draw_labelled(rows: DataFrame, label: str, per_label: int, doc_id: str) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of their ids; only counts by label reach the driver."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in sorted(counts.items()) for x in (k, per_label / n)])[F.col(label)]
    draw = F.pmod(F.xxhash64(F.lit("sample"), doc_id), F.lit(1 << 30)) / (1 << 30)
    return rows.where(draw < share)


def labelled_sample(drawn: DataFrame, label: str, doc_id: str, text: str) -> list[tuple[str, str]]:
    """Text and label of the rows of a bounded sample, in the order of their ids."""
    rows = drawn.select(doc_id, text, label).collect()
    return [(r[1], r[2]) for r in sorted(rows, key=lambda r: (r[0], r[1]))]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of consecutive texts of about ``limit`` bytes, each with the place of its first text."""
    run, size, start = [], 0, 0
    for i, value in enumerate(texts):
        text = value.as_py()
        run.append(text)
        size += len(text or "")
        if size >= limit:
            yield start, run
            run, size, start = [], 0, i + 1
    if run:
        yield start, run


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def map_texts(df: DataFrame, work: Callable[[list[str | None]], dict[str, list]], out: str,
              keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` beside what ``work`` returns for the texts, a few MB of text at a time.

    ``out`` declares the columns that ``work`` returns (name and type, as in a
    schema string); each comes as a list or array with one value per text.
    """
    made = T._parse_datatype_string(out)
    # Own names inside, so that no column of the caller's can clash with another.
    at = keep.index(text) if text in keep else len(keep)
    source = df.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate([*keep, text][:max(at + 1, len(keep))])])
    schema = T.StructType([T.StructField(f"k{i}", source.schema[i].dataType) for i in range(len(keep))]
                          + list(made.fields))
    names, kept = [f.name for f in made.fields], len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        target = to_arrow_schema(schema)
        for batch in batches:
            for start, texts in slices(batch.column(at)):
                result = work(texts)
                columns = [batch.column(i).slice(start, len(texts)) for i in range(kept)]
                columns += [pa.array(result[n], type=target.field(n).type) for n in names]
                yield pa.RecordBatch.from_arrays(columns, names=target.names)

    result = source.mapInArrow(run, schema)
    return result.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], *names)
