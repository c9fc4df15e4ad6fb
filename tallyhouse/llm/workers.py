"""Helpers for running NumPy and Arrow code on size-limited batches in Spark's Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import slice_by_weight
from tallyhouse.operators.shipping import ship_package

Columns = Mapping[str, Sequence]
Record = dict[str, Any]

# Keep slices small: tokenization uses roughly 30x the input size in memory.
SLICE_BYTES = 2 * 1024 * 1024
_RECORD_OVERHEAD = 1024


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Batch non-null texts into slices of at most `max_bytes`. An oversized text is not split."""
    return slice_by_weight(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Columns], ddl: str
) -> Callable[[Column | str], Column]:
    """Wrap a function over a batch of texts as an Arrow UDF, treating nulls as empty strings.

    The function is broadcast, so any model bound to it is sent to each worker only once.
    """
    ship_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)
    result_type = StructType.fromDDL(ddl)
    schema = to_arrow_schema(result_type)

    @arrow_udf(result_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        results = (
            broadcast_func.value(texts[text_slice]) for text_slice in slice_texts(texts)
        )
        batches = [pa.RecordBatch.from_pydict(columns, schema) for columns in results]
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    return lambda text: process_texts(coalesce(text, lit("")))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and cast its output to the `ddl` schema."""
    ship_package(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, schema)

    return df.mapInArrow(process_partition, ddl)


def map_records(
    df: DataFrame, func: Callable[[Iterator[Record]], Iterable[Record]], ddl: str
) -> DataFrame:
    """Apply `func` to each partition as an iterator of dicts. Missing output fields are null."""
    names = StructType.fromDDL(ddl).names

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, size = [], 0
        for record in func(record for batch in batches for record in batch.to_pylist()):
            buffer.append(record)
            size += _RECORD_OVERHEAD
            size += sum(
                len(value)
                for value in record.values()
                if isinstance(value, (str, bytes))
            )
            if size >= SLICE_BYTES:
                yield {name: [record.get(name) for record in buffer] for name in names}
                buffer, size = [], 0
        yield {name: [record.get(name) for record in buffer] for name in names}

    return map_batches(df, process_partition, ddl)


def get_column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()
