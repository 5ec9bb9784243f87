import pytest

from blotter.plans import checks, layers
from tests.conftest import assert_same

LAYER_CASES = [
    ("normalize_austin", layers.NORMALIZED_AUSTIN_SQL),
    ("normalize_la", layers.NORMALIZED_LA_SQL),
    ("normalize_sd", layers.NORMALIZED_SD_SQL),
    ("stage_austin", layers.STAGED_AUSTIN_SQL),
    ("stage_la", layers.STAGED_LA_SQL),
    ("stage_sd", layers.STAGED_SD_SQL),
    ("fact_sd", layers.FACT_SD_SQL),
    ("fact_sd_distinct", layers.FACT_SD_DISTINCT_SQL),
    ("fact_sd_keep_all", layers.FACT_SD_KEEP_ALL_SQL),
    ("dim_areas", layers.DIM_AREAS_SQL),
    ("dim_call_types", layers.DIM_CALL_TYPES_SQL),
    ("dim_dispositions", layers.DIM_DISPOSITIONS_SQL),
    ("fact_incidents", layers.FACT_INCIDENTS_SQL),
]

CHECK_CASES = [
    ("check_unique", checks.CHECK_UNIQUE_SQL),
    ("check_not_null", checks.CHECK_NOT_NULL_SQL),
    ("quality_report", checks.QUALITY_REPORT_SQL),
    ("unknown_codes", checks.UNKNOWN_CODES_SQL),
    ("lookup_duplicate_keys", checks.LOOKUP_DUPLICATE_KEYS_SQL),
    ("sd_id_collisions", checks.SD_ID_COLLISIONS_SQL),
    ("cross_city_id_overlap", checks.CROSS_CITY_ID_OVERLAP_SQL),
    ("sd_unmatched_calls", checks.SD_UNMATCHED_CALLS_SQL),
    ("check_freshness", checks.CHECK_FRESHNESS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", LAYER_CASES, ids=[c[0] for c in LAYER_CASES])
def test_layer_matches_sql(spark, which, name, sql, request):
    root = request.getfixturevalue(which)
    assert_same(getattr(layers, name)(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CHECK_CASES, ids=[c[0] for c in CHECK_CASES])
def test_check_matches_sql(spark, which, name, sql, request):
    root = request.getfixturevalue(which)
    assert_same(getattr(checks, name)(spark, root), root, sql)
