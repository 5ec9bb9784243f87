"""The large-data code paths give the same answers as the simple ones (made-up and real rows)."""

from pyspark.sql import functions as F

from blotter.operators import marts
from blotter.operators.joins import broadcast_small, rows_within
from blotter.operators.ranking import top_k
from blotter.plans.model import IncidentModel
from tests.conftest import rows_of


def test_size_check_counts_each_lookup(spark):
    small = spark.range(5)
    big = spark.range(50)
    assert rows_within([small, big, spark.range(0)], 10) == [True, False, True]
    kept, hinted = broadcast_small([big, small], 10)
    assert kept is big and hinted is not small


def test_fact_sd_without_broadcast_matches(spark, sf001):
    model = IncidentModel.at(spark, sf001)
    args = (model.staged_sd(), model.dim_call_types(), model.dim_dispositions(), model.dim_areas())
    broadcast = rows_of(marts.fact_sd(*args))
    # Beyond the bound no broadcast is requested; the planner picks the join from its own estimates.
    unhinted = marts.fact_sd(*args, broadcast_max_rows=1)
    assert rows_of(unhinted) == broadcast


def test_bucketed_top_k_equals_single_window(spark):
    # Made-up counts: group "hot" holds most keys, with many ties in the count.
    rows = [("hot", f"k{i:04d}", i % 7) for i in range(3000)] + [("cold", f"k{i}", 10 - i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, key string, n long")
    order = [F.col("n").desc(), F.col("key").asc()]
    for k in (1, 3, 10):
        bucketed = rows_of(top_k(df, ["g"], order, k, ["key"], buckets=64))
        single = rows_of(top_k(df, ["g"], order, k, ["key"], buckets=None))
        assert bucketed == single
        assert sum(1 for r in single if r[0] == "hot") == k


def test_first_n_is_exact_and_repeatable(spark):
    from collections import Counter

    from blotter.operators import sampling

    # Made-up rows with repeats, so identical rows must not be over-picked.
    df = spark.createDataFrame([(i % 300, f"v{i % 7}") for i in range(1000)], "a long, b string")
    first = sampling.first_n(df, 250).collect()
    second = sampling.first_n(df.repartition(5), 250).collect()
    assert len(first) == 250
    assert Counter(first) == Counter(second)
    available = Counter(df.collect())
    assert all(count <= available[row] for row, count in Counter(first).items())
    assert len(sampling.first_n(df, 5000).collect()) == 1000


def test_first_n_of_a_view_with_many_computed_columns(spark):
    from blotter.operators import sampling

    df = spark.range(1000).select(*[(F.col("id") * k).cast("string").alias(f"c{k}") for k in range(1, 28)])
    first = sampling.first_n(df, 30).collect()
    assert len(first) == 30 and len({r.c1 for r in first}) == 30


def test_reports_scan_the_fact_once(spark, sf001):
    """Each table is read as often as the fact itself reads it."""
    from blotter.plans import dashboard, modelling
    from blotter.plans.model import IncidentModel

    def scans(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("sd_calls") or df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")

    once = scans(dashboard.monthly_counts(spark, sf001))
    for report in ("area_anomalies", "crime_type_correlation", "same_month_last_year", "rolling_30d_counts"):
        assert scans(getattr(dashboard, report)(spark, sf001)) == once, report
    assert scans(modelling.monthly_forecast(spark, sf001)) == once
    assert scans(modelling.stratified_sample(spark, sf001)) <= 2 * scans(IncidentModel.at(spark, sf001).fact_incidents())
