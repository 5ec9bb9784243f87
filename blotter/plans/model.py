"""The pipeline's layers wired together from a set of input tables.

``IncidentModel`` builds each layer lazily from :class:`IncidentSources`:
raw feed, normalized rows, typed staging rows, the San Diego call fact and
the unified fact. Nothing runs until an action, so a query that needs only
two columns of the fact reads only the raw columns behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import marts, normalize, staging
from blotter.sources.feeds import IncidentSources


class IncidentModel:
    """Lazy layers of the incident pipeline over one set of input tables."""

    def __init__(self, sources: IncidentSources):
        self.sources = sources
        self.spark = sources.spark

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> IncidentModel:
        return cls(IncidentSources(spark, root))

    # normalized layer
    def normalized_austin(self) -> DataFrame:
        return normalize.normalize_austin(self.sources.austin())

    def normalized_la(self) -> DataFrame:
        return normalize.normalize_la(self.sources.la())

    def normalized_sd(self) -> DataFrame:
        return normalize.normalize_sd(self.sources.sd())

    # staging layer
    def staged_austin(self) -> DataFrame:
        return staging.stage_austin(self.normalized_austin())

    def staged_la(self) -> DataFrame:
        return staging.stage_la(self.normalized_la())

    def staged_sd(self) -> DataFrame:
        return staging.stage_sd(self.normalized_sd())

    # dimensions
    def dim_areas(self) -> DataFrame:
        return marts.dim_areas(self.sources.beats())

    def dim_call_types(self) -> DataFrame:
        return marts.dim_call_types(self.sources.call_types())

    def dim_dispositions(self) -> DataFrame:
        return marts.dim_dispositions(self.sources.dispositions())

    # facts
    def fact_sd(self, how: str = "inner", one_description_per_type: bool = False) -> DataFrame:
        call_types = self.dim_call_types()
        if one_description_per_type:
            call_types = marts.one_description_per_call_type(call_types)
        return marts.fact_sd(self.staged_sd(), call_types, self.dim_dispositions(), self.dim_areas(), how=how)

    def fact_incidents(self) -> DataFrame:
        return marts.fact_incidents(self.staged_austin(), self.staged_la(), self.fact_sd())
