"""Model fitting: k-means hot spots, a clearance classifier and a monthly forecast."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

c = F.col


def _assign(points: DataFrame, centers: list[tuple[float, float]]) -> DataFrame:
    """Add ``cluster``: the index of the nearest center (squared distance, ties to the lower index).

    The centers (``k`` of them) are literals in one expression, so the
    assignment runs in generated code with no join.
    """
    candidates = F.array(
        *[
            F.struct(
                ((c("lat") - F.lit(lat)) ** 2 + (c("lon") - F.lit(lon)) ** 2).alias("d"),
                F.lit(i).alias("i"),
            )
            for i, (lat, lon) in enumerate(centers)
        ]
    )
    return points.withColumn("cluster", F.array_min(candidates)["i"])


def kmeans_fixed_point(points: DataFrame, k: int = 20, seed: int = 7, tolerance: float = 1e-9) -> DataFrame:
    """Cluster (``lat``, ``lon``) points into ``k`` groups and return a k-means fixed point.

    Spark ML's k-means|| gives the starting centers; Lloyd steps then run
    until no center moves more than ``tolerance``, so every point belongs
    to its nearest center and every center is the mean of its points. An
    empty cluster is restarted at the point farthest from its center. Each
    step brings points closer to their centers, so the steps come to an end.

    Equal points are counted once at the start and weigh by their number, so
    a step reads different coordinates, not rows. Only the ``k`` centers
    travel to the driver. With fewer different points than ``k`` each is a
    cluster; without points there is none. Result: ``cluster_id`` (numbered
    by members descending, ties by latitude), ``centroid_lat``,
    ``centroid_lon``, ``members``.
    """
    points = points.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    k = min(k, points.count())
    centers = _starting_centers(points, k, seed) if k else []
    stats, moved = [], float("inf") if k else 0.0
    while moved > tolerance:
        weight = F.sum("n")
        means = [(F.sum(c(axis) * c("n")) / weight).alias(axis) for axis in ("lat", "lon")]
        stats = _assign(points, centers).groupBy("cluster").agg(*means, weight.alias("n")).collect()
        found = {r["cluster"]: (r["lat"], r["lon"]) for r in stats}
        new_centers = [found.get(i, center) for i, center in enumerate(centers)]
        empty = [i for i in range(k) if i not in found]
        if empty:
            far = _assign(points, new_centers).orderBy(_distance(new_centers).desc(), "lat", "lon").limit(len(empty)).collect()
            for i, row in zip(empty, far):
                new_centers[i] = (row["lat"], row["lon"])
        moved = float("inf") if empty else max(abs(a - x) + abs(b - y) for (a, b), (x, y) in zip(centers, new_centers))
        centers = new_centers
    rows = sorted(((r["n"], r["lat"], r["lon"]) for r in stats), key=lambda t: (-t[0], t[1]))
    points.unpersist()
    return points.sparkSession.createDataFrame(
        [(i, lat, lon, n) for i, (n, lat, lon) in enumerate(rows)],
        "cluster_id int, centroid_lat double, centroid_lon double, members bigint",
    )


def _starting_centers(points: DataFrame, k: int, seed: int) -> list[tuple[float, float]]:
    features = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=20, tol=1e-6, featuresCol="features", weightCol="n").fit(features)
    centers = [(float(v[0]), float(v[1])) for v in model.clusterCenters()]
    # Fewer come back where starting points coincide; the empty clusters find their place in the first step.
    return centers + centers[:1] * (k - len(centers))


def _distance(centers: list[tuple[float, float]]) -> Column:
    """Squared distance of a point to the center of its ``cluster``."""
    lats, lons = (F.element_at(F.array(*[F.lit(center[axis]) for center in centers]), c("cluster") + 1) for axis in (0, 1))
    return (c("lat") - lats) ** 2 + (c("lon") - lons) ** 2


CLEARANCE_FEATURES = [
    "crime_code",
    "family_violence",
    "location_type",
    "zip_code",
    "council_district",
    "apd_sector",
    "apd_district",
    "pra",
    "ucr_category",
    "category_description",
    "report_delay",
    "crime_hour",
    "crime_weekday",
    "crime_month_of_year",
    "census_bucket",
]
CATEGORICAL = [
    "crime_code",
    "family_violence",
    "location_type",
    "zip_code",
    "council_district",
    "apd_sector",
    "apd_district",
    "pra",
    "ucr_category",
    "category_description",
    "crime_hour",
    "crime_weekday",
    "crime_month_of_year",
    "census_bucket",
]


def clearance_features(staged_austin: DataFrame) -> DataFrame:
    """Labelled Austin reports with model inputs; ``label`` is 1 when cleared by arrest or exception."""
    delay = F.datediff("report_date", "crime_date")
    labelled = staged_austin.where(c("clearance_status").isNotNull())
    return labelled.select(
        "incident_num",
        "crime_date",
        F.when(c("clearance_status").isin("Arrested", "Exception"), 1).otherwise(0).alias("label"),
        c("crime_code").cast("string").alias("crime_code"),
        F.coalesce(c("family_violence"), F.lit("?")).alias("family_violence"),
        F.coalesce(c("location_type"), F.lit("?")).alias("location_type"),
        c("zip_code").cast("string").alias("zip_code"),
        c("council_district").cast("string").alias("council_district"),
        F.coalesce(c("apd_sector"), F.lit("?")).alias("apd_sector"),
        F.coalesce(c("apd_district"), F.lit("?")).alias("apd_district"),
        c("pra").cast("string").alias("pra"),
        F.coalesce(c("ucr_category"), F.lit("?")).alias("ucr_category"),
        F.coalesce(c("category_description"), F.lit("?")).alias("category_description"),
        F.coalesce(F.signum(delay) * F.log1p(F.abs(delay)), F.lit(0.0)).alias("report_delay"),
        F.coalesce(F.hour("crime_datetime"), F.lit(-1)).cast("string").alias("crime_hour"),
        F.coalesce(F.dayofweek("crime_date"), F.lit(-1)).cast("string").alias("crime_weekday"),
        F.coalesce(F.month("crime_date"), F.lit(-1)).cast("string").alias("crime_month_of_year"),
        F.floor(c("census_tract")).cast("string").alias("census_bucket"),
    )


def clearance_model(features: DataFrame, split_date: str = "2023-01-01") -> DataFrame:
    """Fit a logistic regression on reports before ``split_date`` and score those on or after it.

    Categorical inputs are hashed into a fixed-width sparse vector, so no
    vocabulary is gathered on the driver however many codes appear.
    Returns ``incident_num``, ``crime_date``, ``label``, ``score``.
    """
    boundary = F.lit(split_date).cast("date")
    train = features.where(c("crime_date") < boundary)
    test = features.where(c("crime_date") >= boundary)
    hasher = FeatureHasher(inputCols=CLEARANCE_FEATURES, categoricalCols=CATEGORICAL, outputCol="features", numFeatures=1 << 14)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=100)
    model = Pipeline(stages=[hasher, lr]).fit(train)
    scored = model.transform(test)
    return scored.select(
        "incident_num", "crime_date", c("label").cast("int").alias("label"), vector_to_array("probability")[1].alias("score")
    )


FORECAST_SCHEMA = "city string, crime_month date, forecast double, method string"


def monthly_forecast(monthly: DataFrame, horizon: int = 12) -> DataFrame:
    """Next ``horizon`` months per city from ``city``, ``crime_month``, ``incidents`` (zero-filled).

    Each city's series (one row per month) is fitted in its own task with
    ``applyInPandas``: a trend plus month-of-year effects around the mean, by
    least squares. Where a short history leaves effects open, the smallest
    ones that fit are taken. The
    series length grows with calendar time, not with the number of
    incidents. The fit is defined inside this function so that it travels
    to the Python workers by value and they need only numpy and pandas.
    """

    def fit(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("crime_month")
        months = pd.to_datetime(history["crime_month"])
        y = history["incidents"].to_numpy(dtype=float)
        t = np.arange(len(y), dtype=float)

        def design(tt, mm):
            return np.column_stack([np.ones_like(tt), tt] + [(mm == m).astype(float) for m in range(2, 13)])

        future = pd.date_range(months.iloc[-1] + pd.offsets.MonthBegin(1), periods=horizon, freq="MS")
        level = y.mean()
        beta, *_ = np.linalg.lstsq(design(t, months.dt.month.to_numpy()), y - level, rcond=None)
        pred = level + design(np.arange(len(y), len(y) + horizon, dtype=float), future.month.to_numpy()) @ beta
        return pd.DataFrame(
            {
                "city": history["city"].iloc[0],
                "crime_month": future.date,
                "forecast": np.clip(pred, 0.0, None),
                "method": "trend+season",
            }
        )

    return monthly.groupBy("city").applyInPandas(fit, FORECAST_SCHEMA)
