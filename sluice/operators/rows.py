"""Caller-supplied Python functions applied row by row, in Arrow batches.

For logic that has no column expression: ``fn`` receives each row as a dict
(plus any keyword arguments) and returns a dict (map), a bool (filter) or an
iterable of dicts (flat-map).  Rows travel to Python in Arrow batches, never
one by one, and the work is spread over the input's partitions.  Prefer column
expressions wherever they can say the same thing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluice.session import ship_package


def _apply(df: DataFrame, schema: StructType, per_row: Callable[[dict], Iterable[dict]]) -> DataFrame:
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [r for row in batch.to_pylist() for r in per_row(row)]
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return df.mapInArrow(run, schema)


def map_rows(df: DataFrame, fn: Callable[..., dict], schema: StructType | str, **kwargs) -> DataFrame:
    out = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return _apply(df, out, lambda row: [fn(row, **kwargs)])


def filter_rows(df: DataFrame, fn: Callable[..., bool], **kwargs) -> DataFrame:
    return _apply(df, df.schema, lambda row: [row] if fn(row, **kwargs) else [])


def flat_map_rows(df: DataFrame, fn: Callable[..., Iterable[dict]], schema: StructType | str, **kwargs) -> DataFrame:
    out = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return _apply(df, out, lambda row: list(fn(row, **kwargs)))
