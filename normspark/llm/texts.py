"""Helpers shared by the text operators."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Text held in one output batch, in characters: bounds a worker's memory with long documents.
BATCH_CHARS = 8_000_000


def read_folder_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def map_values(df: DataFrame, make_row, schema: str, keys: tuple[str, ...], value: str) -> DataFrame:
    """One output row per input row: the ``keys`` columns, then what ``make_row()(value)`` returns.

    ``make_row`` is called once per task and returns the function applied to each value of
    the column ``value``, nulls being passed as ``None``; it returns a tuple with the
    columns that ``schema`` names. The order of rows is kept.
    """
    kept = df.select(*keys, F.col(value).alias("_value"))
    out = StructType([*kept.select(*keys).schema.fields, *_parse_datatype_string(schema).fields])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = make_row()
        for batch in batches:
            for part in slices(batch, len(keys)):
                made = [row(v) for v in part.column(len(keys)).to_pylist()]
                columns = [part.column(i).cast(arrow.field(i).type) for i in range(len(keys))]
                columns += [
                    pa.array([m[i] for m in made], arrow.field(len(keys) + i).type) for i in range(len(arrow) - len(keys))
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return kept.mapInArrow(run, out)


def map_texts(df: DataFrame, make_row, schema: str, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``map_values`` over the column ``text``."""
    return map_values(df, make_row, schema, keys, "text")


def slices(batch: pa.RecordBatch, column: int, limit: int = BATCH_CHARS) -> Iterator[pa.RecordBatch]:
    """Consecutive non-empty pieces of ``batch`` whose texts in ``column`` hold about ``limit`` bytes.

    Columns of another type are not measured: their batches pass whole.
    """
    if batch.num_rows == 0:
        return
    values = batch.column(column)
    if not pa.types.is_string(values.type) and not pa.types.is_large_string(values.type):
        yield batch
        return
    sizes = pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    yield batch.slice(start)


def spans_text(spans: Iterable[tuple[str, int, int]], order: tuple[str, ...]) -> str:
    """``kind:start:end`` of each span by start, then by the kind's place in ``order``, comma-joined."""
    rank = {kind: i for i, kind in enumerate(order)}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], rank[s[0]], s[2])))


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file below ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
