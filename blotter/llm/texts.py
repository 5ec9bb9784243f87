"""Running a text function over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Rows handed to a function at once: bounds what one call holds beside its input batch.
ROWS_PER_CALL = 256


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without its columns of these names, so that a result column replaces an earlier one."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def with_text_columns(df: DataFrame, make: Callable, schema: str, text: str = "text") -> DataFrame:
    """Add the columns of ``schema`` that ``make(texts)`` returns as Arrow arrays, in order.

    ``make`` gets a list of whole texts; NULL arrives as an empty string.
    Each task streams its own rows, so memory is bounded by a batch. A
    column of ``df`` with the name of a new one is replaced.
    """
    added = StructType.fromDDL(schema)
    kept = without(df, [f.name for f in added if f.name.lower() != text.lower()])
    at = [c.lower() for c in kept.columns].index(text.lower())
    names = [*kept.columns, *added.names]

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_CALL):
                part = batch.slice(start, ROWS_PER_CALL)
                texts = [t or "" for t in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, *make(texts)], names=names)

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added.fields]))
