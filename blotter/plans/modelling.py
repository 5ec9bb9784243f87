"""Model jobs: hot spots, clearance scoring, forecasts and samples of the unified fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import month_start
from blotter.operators import learning, sampling, trends
from blotter.plans.model import IncidentModel


def hotspot_clusters(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """K-means hot spots of Los Angeles incident coordinates (unknown (0, 0) points left out)."""
    la = IncidentModel.at(spark, root).normalized_la()
    points = la.where(
        "latitude IS NOT NULL AND longtitude IS NOT NULL AND NOT (latitude = 0 AND longtitude = 0)"
    ).selectExpr("latitude AS lat", "longtitude AS lon")
    return learning.kmeans_fixed_point(points, k)


def clearance_model(spark: SparkSession, root: str, split_date: str = "2023-01-01") -> DataFrame:
    features = learning.clearance_features(IncidentModel.at(spark, root).staged_austin())
    return learning.clearance_model(features, split_date)


def monthly_forecast(spark: SparkSession, root: str, horizon: int = 12) -> DataFrame:
    """Twelve-month forecast per city from the zero-filled monthly history of the unified fact."""
    monthly = trends.monthly_counts(IncidentModel.at(spark, root).fact_incidents())
    filled = trends.zero_filled_months(monthly)
    return learning.monthly_forecast(filled, horizon)


def stratified_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of the unified fact with ``fraction`` of each city-month stratum."""
    fact = IncidentModel.at(spark, root).fact_incidents()
    keyed = fact.withColumn("_crime_month", month_start(F.col("crime_date")))
    keys = ["city", "incident_num", "crime_datetime", "crime_code", "area_code"]
    return sampling.stratified_sample(keyed, ["city", "_crime_month"], fraction, seed, key_columns=keys).drop(
        "_crime_month"
    )
