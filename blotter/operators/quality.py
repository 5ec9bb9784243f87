"""Data-quality checks on keys, codes, parsing and lookups.

Checks report; they never raise or stop a build. Each one is a single
aggregation with partial (map-side) combining, so a key or value that holds
a large share of the rows is counted in many tasks before one small
shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import (
    CLEARANCE_STATUS,
    PRIORITY_LABELS,
    VICTIM_DESCENT,
    VICTIM_SEX,
    date_mdy,
    date_of_timestamp_12h,
    date_plus_hhmm,
    digits_to_bigint_sql,
    strip_first_char_sql,
    timestamp_12h,
    unknown_code_sql,
)
from blotter.operators.joins import broadcast_small

c = F.col


def duplicate_keys(df: DataFrame, key: str = "incident_num") -> DataFrame:
    """Non-NULL key values found in two or more rows: ``key``, ``occurrences``."""
    return (
        df.where(c(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(c("occurrences") > 1)
    )


def null_key_rows(df: DataFrame, key: str = "incident_num") -> DataFrame:
    """One row: the number of rows whose key is NULL (0 when none)."""
    return df.agg(F.count_if(c(key).isNull()).alias("null_rows"))


def key_check_summary(df: DataFrame, key: str = "incident_num") -> DataFrame:
    """One row with both key checks from a single aggregation.

    ``duplicate_keys``: distinct non-NULL keys in more than one row;
    ``null_rows``: rows with a NULL key.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.count_if(c(key).isNotNull() & (c("n") > 1)).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(c(key).isNull(), c("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
    )


def quality_report(staged: dict[str, DataFrame], key: str = "incident_num") -> DataFrame:
    """The unique and not-NULL checks on each staged model, at warn severity.

    Columns: model, check, column, failures, severity, status ('pass' or
    'warn'). A failure is reported, never raised.
    """
    parts = []
    for model, df in staged.items():
        summary = key_check_summary(df, key)
        parts.append(
            summary.select(
                F.lit(model).alias("model"),
                F.inline(
                    F.array(
                        F.struct(F.lit("unique").alias("check"), c("duplicate_keys").alias("failures")),
                        F.struct(F.lit("not_null").alias("check"), c("null_rows").alias("failures")),
                    )
                ),
            )
        )
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        "model",
        "check",
        F.lit(key).alias("column"),
        c("failures").cast("bigint").alias("failures"),
        F.lit("warn").alias("severity"),
        F.when(c("failures") == 0, F.lit("pass")).otherwise(F.lit("warn")).alias("status"),
    )


def freshness(newest: dict[str, DataFrame], as_of: str, max_age_hours: float) -> DataFrame:
    """Whether each source's newest value is older than ``as_of`` minus ``max_age_hours``.

    ``newest`` maps a source name to a one-column DataFrame of candidate
    timestamps; NULL newest counts as stale.
    """
    parts = [
        df.agg(F.max(df.columns[0]).cast("timestamp_ntz").alias("newest")).select(F.lit(name).alias("city"), "newest")
        for name, df in newest.items()
    ]
    limit = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(secs=F.lit(float(max_age_hours) * 3600.0))
    return reduce(DataFrame.unionByName, parts).select(
        "city", "newest", (c("newest").isNull() | (c("newest") < limit)).alias("is_stale")
    )


def _failures(raw: DataFrame, city: str, key_sql: str, checks: list[tuple[str, str, str]]) -> DataFrame:
    """Explode (field, raw value) pairs whose check failed; ``checks`` holds (field, raw SQL, failed SQL)."""
    items = ", ".join(
        f"named_struct('field', '{field}', 'raw_value', CAST({value} AS STRING), 'failed', {failed})"
        for field, value, failed in checks
    )
    return raw.selectExpr(
        f"'{city}' AS city",
        f"CAST({key_sql} AS STRING) AS record_key",
        f"filter(array({items}), x -> x.failed) AS bad",
    ).selectExpr("city", "inline(bad)", "record_key").select("city", "field", "record_key", "raw_value")


def austin_parse_checks() -> list[tuple[str, str, str]]:
    """Austin date and time texts that are present but do not parse."""
    parsers = [
        ("Occurred_Date_Time", timestamp_12h),
        ("Occurred_Date", date_mdy),
        ("Report_Date_Time", timestamp_12h),
        ("Report_Date", date_mdy),
        ("Clearance_Date", date_mdy),
    ]
    return [(field, field, f"{field} IS NOT NULL AND ({parse(field)}) IS NULL") for field, parse in parsers]


def la_parse_checks() -> list[tuple[str, str, str]]:
    """Los Angeles date texts that do not parse, and times that fail on a parsed date."""
    occ = date_of_timestamp_12h("DATE_OCC")
    return [
        ("DATE_OCC", "DATE_OCC", f"DATE_OCC IS NOT NULL AND ({occ}) IS NULL"),
        ("Date_Rptd", "Date_Rptd", f"Date_Rptd IS NOT NULL AND ({date_of_timestamp_12h('Date_Rptd')}) IS NULL"),
        (
            "TIME_OCC",
            "TIME_OCC",
            f"TIME_OCC IS NOT NULL AND ({occ}) IS NOT NULL AND ({date_plus_hhmm(occ, 'TIME_OCC')}) IS NULL",
        ),
    ]


def sd_parse_checks() -> list[tuple[str, str, str]]:
    """San Diego call ids whose remainder after the prefix is not a plain integer."""
    rest = strip_first_char_sql("incident_num")
    return [("incident_num", "incident_num", f"incident_num IS NOT NULL AND ({digits_to_bigint_sql(rest)}) IS NULL")]


def unparsed_values_sql(checks: list[tuple[str, str, str]]) -> str:
    """How many of a raw row's values fail the given parse checks."""
    return " + ".join(f"IF({failed}, 1, 0)" for _, _, failed in checks)


def parse_failures_austin(raw: DataFrame) -> DataFrame:
    return _failures(raw, "Austin", "Incident_Number", austin_parse_checks())


def parse_failures_la(raw: DataFrame) -> DataFrame:
    return _failures(raw, "Los Angeles", "DR_NO", la_parse_checks())


def parse_failures_sd(raw: DataFrame) -> DataFrame:
    return _failures(raw, "San Diego", "incident_num", sd_parse_checks())


def unknown_codes(austin_raw: DataFrame, la_raw: DataFrame, sd_raw: DataFrame) -> DataFrame:
    """Raw codes outside their decode lists, counted per city, field and value."""

    def count(df: DataFrame, city: str, field: str, value_sql: str, mapping) -> DataFrame:
        return (
            df.selectExpr(f"{value_sql} AS raw_value")
            .where(unknown_code_sql("raw_value", mapping))
            .groupBy("raw_value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(city).alias("city"), F.lit(field).alias("field"), "raw_value", "rows")
        )

    priority_codes = {str(k): v for k, v in PRIORITY_LABELS.items()}
    parts = [
        count(austin_raw, "Austin", "Clearance_Status", "Clearance_Status", CLEARANCE_STATUS),
        count(la_raw, "Los Angeles", "Vict_Sex", "Vict_Sex", VICTIM_SEX),
        count(la_raw, "Los Angeles", "Vict_Descent", "Vict_Descent", VICTIM_DESCENT),
        count(sd_raw, "San Diego", "priority", "CAST(TRY_CAST(priority AS INT) AS STRING)", priority_codes),
    ]
    return reduce(DataFrame.unionByName, parts)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column of ``df``.

    Columns are unpivoted to (column, value-as-text) pairs and counted in
    two aggregations, so the cost grows with the data, not with the number
    of distinct aggregates. Text compares byte for byte; NaN is one value.
    """
    pairs = ", ".join(
        f"named_struct('column_name', '{name}', 'value', CAST(`{name}` AS STRING))" for name in df.columns
    )
    long = df.selectExpr(f"inline(array({pairs}))")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(c("value").isNull(), c("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("value").alias("distinct_values"),
    ).select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "distinct_values")


def lookup_duplicate_keys(lookups: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Keys listed more than once in each lookup and how many distinct descriptions they carry.

    ``lookups`` maps a lookup name to (DataFrame, key column, description column).
    """
    parts = []
    for name, (df, key, description) in lookups.items():
        parts.append(
            df.groupBy(c(key).cast("string").alias("key"))
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(description).alias("descriptions"))
            .where(c("copies") > 1)
            .select(F.lit(name).alias("lookup"), "key", "copies", "descriptions")
        )
    return reduce(DataFrame.unionByName, parts)


def id_collisions(raw_calls: DataFrame) -> DataFrame:
    """Numeric call ids reached from two or more distinct raw ids once the prefix is dropped.

    Raw ids are first counted per (numeric id, raw id), so the list built
    per numeric id only holds its distinct raw spellings.
    """
    numeric = digits_to_bigint_sql(strip_first_char_sql("incident_num"))
    per_raw = (
        raw_calls.selectExpr(f"{numeric} AS numeric_id", "incident_num AS raw_id")
        .where(c("numeric_id").isNotNull())
        .groupBy("numeric_id", "raw_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_raw.groupBy("numeric_id")
        .agg(F.sort_array(F.collect_list("raw_id")).alias("raw_ids"), F.sum("n").alias("rows"))
        .where(F.size("raw_ids") >= 2)
        .select(c("numeric_id").alias("incident_num"), "raw_ids", "rows")
    )


def cross_city_ids(fact: DataFrame) -> DataFrame:
    """Incident numbers used by more than one city, with the cities and total rows."""
    per_city = fact.where(c("incident_num").isNotNull()).groupBy("incident_num", "city").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_city.groupBy("incident_num")
        .agg(F.sort_array(F.collect_list("city")).alias("cities"), F.sum("n").alias("rows"))
        .where(F.size("cities") >= 2)
    )


def unmatched_calls(calls: DataFrame, call_types: DataFrame, dispositions: DataFrame, areas: DataFrame) -> DataFrame:
    """Calls with no exact lookup match for call type, disposition or beat, naming what they miss.

    ``calls`` has ``incident_num`` (raw text), ``call_type``, ``disposition``
    and integer ``beat``. Each lookup contributes its distinct keys only,
    so repeated lookup rows never multiply calls.
    """
    ct, dispo, area = broadcast_small(
        [
            call_types.selectExpr("call_type AS ct_key").distinct(),
            dispositions.selectExpr("dispo_code AS dispo_key").distinct(),
            areas.selectExpr("CAST(area_code AS BIGINT) AS area_key").distinct(),
        ]
    )
    joined = (
        calls.join(ct, c("call_type") == c("ct_key"), "left")
        .join(dispo, c("disposition") == c("dispo_key"), "left")
        .join(area, c("beat") == c("area_key"), "left")
    )
    missing = F.concat_ws(
        ",",
        F.when(c("ct_key").isNull(), F.lit("call_type")),
        F.when(c("dispo_key").isNull(), F.lit("disposition")),
        F.when(c("area_key").isNull(), F.lit("beat")),
    )
    return joined.select("incident_num", "call_type", "disposition", "beat", missing.alias("missing")).where(
        c("missing") != ""
    )
