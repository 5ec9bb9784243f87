"""Jobs that read the saved API pages and load the lookup lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import scratch_database
from blotter.sources import api_pages
from blotter.sources.feeds import IncidentSources
from blotter.sources.seeds import SEED_COLUMN_TYPES, read_seed
from blotter.sources.sinks import write_table

SEED_NAMES = {"beat_codes": "beats", "call_type_codes": "call_types", "dispo_codes": "dispositions"}


def json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Austin API records mapped to feed columns; pages with broken bodies go to a quarantine table."""
    pages = IncidentSources(spark, root).api_pages()
    db = scratch_database(spark, "api_pages")
    api_pages.invalid_pages(pages).write.mode("overwrite").saveAsTable(f"{db}.quarantined_pages")
    return api_pages.records_as_feed(pages)


def seed_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the three lookup lists as tables, codes kept as text; return rows and distinct keys per list."""
    sources = IncidentSources(spark, root)
    db = scratch_database(spark, "seeds")
    summaries = []
    for table, label in SEED_NAMES.items():
        types = SEED_COLUMN_TYPES[table]
        write_table(read_seed(spark, sources.path(table), types), f"{db}.{table}")
        loaded = spark.table(f"{db}.{table}")
        key = next(iter(types))
        summaries.append(
            loaded.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys")).select(
                F.lit(label).alias("lookup"), "rows", "distinct_keys"
            )
        )
    return reduce(DataFrame.unionByName, summaries)


# Expected-result SQL over the input tables, as DuckDB reads them.

SEED_LOAD_SQL = """
SELECT 'beats' AS lookup, COUNT(*) AS rows, COUNT(DISTINCT beat) AS distinct_keys FROM beat_codes
UNION ALL SELECT 'call_types', COUNT(*), COUNT(DISTINCT call_type) FROM call_type_codes
UNION ALL SELECT 'dispositions', COUNT(*), COUNT(DISTINCT dispo_code) FROM dispo_codes
"""


def _iso(field: str, target: str) -> str:
    value = f"(r ->> '{field}')"
    parsed = (
        f"CASE WHEN regexp_full_match({value}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{{3}}') "
        f"THEN try_strptime({value}, '%Y-%m-%dT%H:%M:%S.%g') END"
    )
    return f"CAST({parsed} AS DATE)" if target == "date" else parsed


def _json_columns() -> str:
    """The feed columns of an API record ``r``."""
    columns = []
    for api, column, target in api_pages.AUSTIN_API_FIELDS:
        if target == "string":
            columns.append(f"(r ->> '{api}') AS {column}")
        elif target in ("timestamp", "date"):
            columns.append(f"{_iso(api, target)} AS {column}")
        else:
            columns.append(f"TRY_CAST((r ->> '{api}') AS {target.upper()}) AS {column}")
    return ", ".join(columns)


JSON_COLUMNS_SQL = _json_columns()

VALID_PAGES_SQL = "SELECT * FROM austin_api_pages WHERE json_valid(body) AND json_type(body) = 'ARRAY' AND rtrim(body) LIKE '%]'"

JSON_SCAN_SQL = f"""
WITH valid AS ({VALID_PAGES_SQL}),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY page_offset ORDER BY fetched_at DESC, page_id DESC) AS pick FROM valid),
recs AS (SELECT page_id, unnest(CAST(body AS JSON[])) AS r FROM latest WHERE pick = 1)
SELECT page_id, {JSON_COLUMNS_SQL} FROM recs
"""
