"""Jobs that look for patterns: codes that go together, lasting changes, misspelled addresses, emerging hot spots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import hotspots, patterns, trends
from blotter.operators.reports import incident_addresses
from blotter.plans.model import IncidentModel
from blotter.sources.feeds import IncidentSources


def mocode_patterns(spark: SparkSession, root: str, min_share: float = 0.005) -> DataFrame:
    """Modus operandi codes that occur together in Los Angeles reports, to recognize habits that link offenses."""
    return patterns.mocode_patterns(IncidentSources(spark, root).la(), min_share)


def trend_breaks(spark: SparkSession, root: str) -> DataFrame:
    """When each city's level of incidents changed lastingly, and by how much."""
    monthly = trends.monthly_counts(IncidentModel.at(spark, root).fact_incidents())
    return patterns.trend_breaks(trends.zero_filled_months(monthly))


def address_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Probably misspelled addresses of each city and their likely right spelling, so that one place isn't counted as several."""
    model = IncidentModel.at(spark, root)
    return patterns.address_spellings(incident_addresses(model.normalized_austin(), model.normalized_la(), model.normalized_sd()))


def emerging_hotspots(spark: SparkSession, root: str, as_of: str = "2023-04-01") -> DataFrame:
    """Places in Los Angeles where incidents lately rose beyond chance, to send patrols before a series grows."""
    return hotspots.emerging_hotspots(IncidentModel.at(spark, root).normalized_la(), as_of)
