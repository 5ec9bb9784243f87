"""Checks for jobs whose result is not fixed row for row: samples, cuts, clusters, scores and forecasts."""

import math

import numpy as np
import pandas as pd
import pytest

from blotter.operators import learning
from blotter.plans import checks, layers, marts_build, modelling
from blotter.plans.model import IncidentModel
from blotter.session import run_dir
from blotter.sources.feeds import IncidentSources
from tests.conftest import assert_same, rows_of


def test_stratified_sample_within_bounds_and_repeatable(spark, sf001):
    fact = IncidentModel.at(spark, sf001).fact_incidents().toPandas()
    sample = modelling.stratified_sample(spark, sf001, 0.05, 7).toPandas()
    again = modelling.stratified_sample(spark, sf001, 0.05, 7).toPandas()
    key = list(sample.columns)
    assert sample.sort_values(key, na_position="first").reset_index(drop=True).equals(
        again.sort_values(key, na_position="first").reset_index(drop=True)
    )

    def month(df):
        return pd.to_datetime(df["crime_date"]).dt.to_period("M").astype(str).where(df["crime_date"].notna(), "none")

    n = fact.groupby([fact["city"], month(fact)]).size()
    got = sample.groupby([sample["city"], month(sample)]).size()
    f = 0.05
    for stratum, size in n.items():
        k = got.get(stratum, 0)
        slack = 3 * math.sqrt(size * f * (1 - f)) + 1
        assert size * f - slack <= k <= size * f + slack
    from collections import Counter

    fact_counts = Counter(IncidentModel.at(spark, sf001).fact_incidents().collect())
    sample_counts = Counter(modelling.stratified_sample(spark, sf001, 0.05, 7).collect())
    for row, count in sample_counts.items():
        assert count <= fact_counts[row]


def test_dev_limit_takes_repeatable_rows_from_each_view(spark, sf001):
    cut = layers.dev_limit(spark, sf001, 100)
    first, second = rows_of(cut), rows_of(layers.dev_limit(spark, sf001, 100))
    assert first == second
    per_city = {}
    for city, _, _ in first:
        per_city[city] = per_city.get(city, 0) + 1
    assert per_city == {"Austin": 100, "Los Angeles": 100, "San Diego": 100}
    small = rows_of(layers.dev_limit(spark, sf001, 10**9))
    assert len(small) == sum(
        df.count() for df in (layers.stage_austin(spark, sf001), layers.stage_la(spark, sf001), layers.stage_sd(spark, sf001))
    )


def test_hotspot_clusters_are_a_fixed_point(spark, sf001):
    clusters = modelling.hotspot_clusters(spark, sf001, k=8).toPandas()
    la = IncidentModel.at(spark, sf001).normalized_la().where(
        "latitude IS NOT NULL AND longtitude IS NOT NULL AND NOT (latitude = 0 AND longtitude = 0)"
    ).select("latitude", "longtitude").toPandas()
    points = la.to_numpy()
    centers = clusters[["centroid_lat", "centroid_lon"]].to_numpy()
    nearest = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(-1).argmin(1)
    assert list(clusters["cluster_id"]) == list(range(8))
    assert (np.bincount(nearest, minlength=8) == clusters["members"].to_numpy()).all()
    for i in range(8):
        assert np.abs(points[nearest == i].mean(0) - centers[i]).max() <= 1e-6
    assert list(clusters["members"]) == sorted(clusters["members"], reverse=True)


def test_hotspot_clusters_of_few_points(spark):
    points = spark.createDataFrame([(1.0, 1.0)] * 3 + [(5.0, 2.0)], "lat double, lon double")
    assert [tuple(r) for r in learning.kmeans_fixed_point(points, 20).collect()] == [(0, 1.0, 1.0, 3), (1, 5.0, 2.0, 1)]
    assert learning.kmeans_fixed_point(points.limit(0), 20).collect() == []


def _auc(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.asarray(labels)
    pos, neg = labels.sum(), len(labels) - labels.sum()
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clearance_model_beats_chance_on_held_out_years(spark, which, request):
    root = request.getfixturevalue(which)
    scored = modelling.clearance_model(spark, root).toPandas()
    assert scored["score"].between(0, 1).all()
    assert (pd.to_datetime(scored["crime_date"]) >= "2023-01-01").all()
    assert _auc(scored["label"], scored["score"]) >= 0.6


def test_monthly_forecast_covers_next_twelve_months(spark, sf001):
    forecast = modelling.monthly_forecast(spark, sf001).toPandas()
    assert set(forecast["city"]) == {"Austin", "Los Angeles", "San Diego"}
    assert (forecast.groupby("city").size() == 12).all()
    assert (forecast["forecast"] >= 0).all()


def test_build_marts_reports_checks_and_keeps_objects(spark, sf001):
    location = run_dir(spark, "marts_test")
    name = "marts_test_" + location.rsplit("-", 1)[-1]
    report = marts_build.build_marts(spark, IncidentSources(spark, sf001), name, location)
    again = marts_build.build_marts(spark, IncidentSources(spark, sf001), name, location)
    assert rows_of(report) == rows_of(again)
    assert_same(report, sf001, checks.QUALITY_REPORT_SQL)
    tables = {t.name for t in spark.catalog.listTables(name)}
    assert {"dim_areas", "dim_call_types", "dim_dispositions", "stage_austin", "stage_la", "stage_sd", "fact_sd", "fact_incidents"} <= tables
    assert spark.table(f"{name}.fact_incidents").count() == IncidentModel.at(spark, sf001).fact_incidents().count()


def test_fact_sd_plan_broadcasts_lookups_without_python(spark, sf001):
    plan = IncidentModel.at(spark, sf001).fact_sd()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3
    assert "EvalPython" not in plan and "SortMergeJoin" not in plan


def test_monthly_counts_reads_only_needed_columns(spark, sf001):
    from blotter.plans import dashboard

    plan = dashboard.monthly_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Occurred_Date:string>" in plan or "Occurred_Date:string>" in plan
    assert "Address" not in plan


def test_monthly_forecast_matches_brute_force_fit(spark, sf001):
    from blotter.plans import dashboard
    from tests.conftest import sql_rows

    monthly = pd.DataFrame(sql_rows(sf001, dashboard.MONTHLY_COUNTS_SQL), columns=["city", "crime_month", "incidents"])
    got = modelling.monthly_forecast(spark, sf001).toPandas()
    for city, part in monthly.groupby("city"):
        months = pd.date_range(part["crime_month"].min(), part["crime_month"].max(), freq="MS")
        counts = dict(zip(pd.to_datetime(part["crime_month"]), part["incidents"]))
        y = np.array([counts.get(m, 0) for m in months], dtype=float)
        t = np.arange(len(y), dtype=float)

        def design(tt, mm):
            return np.column_stack([np.ones_like(tt), tt] + [(mm == m).astype(float) for m in range(2, 13)])

        beta, *_ = np.linalg.lstsq(design(t, months.month.to_numpy()), y, rcond=None)
        future = pd.date_range(months[-1] + pd.offsets.MonthBegin(1), periods=12, freq="MS")
        want = np.clip(design(np.arange(len(y), len(y) + 12, dtype=float), future.month.to_numpy()) @ beta, 0, None)
        mine = got[got["city"] == city].sort_values("crime_month")
        assert list(pd.to_datetime(mine["crime_month"])) == list(future)
        assert np.allclose(mine["forecast"].to_numpy(), want, atol=1e-6)
