"""Lookup lists ("seeds"): loaded as tables, with chosen columns forced to a type.

Codes such as '05' or '10-28' must stay text. For CSV seeds the types are
inferred, the named columns are overridden, and the file is read again with
the patched schema, so inference never turns a code into a number.
Unnamed columns (blank headers) are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SEED_COLUMN_TYPES = {
    "beat_codes": {"beat": "bigint", "neighborhood": "string"},
    "call_type_codes": {"call_type": "string", "description": "string"},
    "dispo_codes": {"dispo_code": "string", "description": "string"},
}


def read_seed(spark: SparkSession, path: str, column_types: dict[str, str], fmt: str | None = None) -> DataFrame:
    """Read a lookup list keeping every row; ``column_types`` overrides inferred types."""
    is_csv = fmt == "csv" or (fmt is None and path.lower().endswith(".csv"))
    if is_csv:
        inferred = spark.read.option("header", True).option("inferSchema", True).csv(path).schema
        ddl = ", ".join(f"`{f.name}` {column_types.get(f.name, f.dataType.simpleString())}" for f in inferred.fields)
        df = spark.read.option("header", True).schema(ddl).csv(path)
        named = [f.name for f in inferred.fields if f.name and not f.name.startswith("_c")]
        return df.select(*[f"`{n}`" for n in named])
    df = spark.read.parquet(path)
    return df.selectExpr(
        *[f"CAST(`{n}` AS {column_types[n]}) AS `{n}`" if n in column_types else f"`{n}`" for n in df.columns]
    )
