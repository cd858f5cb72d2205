"""Stored statistics that are updated incrementally, without rescanning earlier loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from priceloupe.operators.rules import REPORT_RULES, AggregationRules
from priceloupe.operators.summaries import (
    merge_summaries,
    summarize,
    summary_statistics,
)
from priceloupe.schema import CLEAN_LISTING_SCHEMA
from priceloupe.storage import empty_dataframe
from priceloupe.tables.versioned import VersionedTable


class SummaryTable:
    """A table with one price summary per key, accumulated over all loads."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = ("brand",)
    ):
        self._keys = list(keys)
        schema = summarize(empty_dataframe(spark, CLEAN_LISTING_SCHEMA), keys).schema
        self._table = VersionedTable(spark, path, schema)

    def add(self, listings: DataFrame, label: str) -> bool:
        """Merge in a load of cleaned listings. Return False if ``label`` was already applied."""
        summaries = summarize(listings, self._keys).unionByName(self._table.read())
        return self._table.replace(merge_summaries(summaries, self._keys), label)

    def statistics(self, rules: AggregationRules = REPORT_RULES) -> DataFrame:
        """Return the row count, mean, standard deviation, maximum and minimum per key."""
        return summary_statistics(self._table.read(), self._keys, rules=rules)
