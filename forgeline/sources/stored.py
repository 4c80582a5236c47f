"""The stored warehouse as a set of Parquet tables.

A ``StoredTables`` object maps the five logical warehouse tables to the
folders holding them. ``from_landing_layout`` reads the layout in which the
earlier loads were exported (``production_facts``, ``calendar_days``,
``machine_registry``, ``operator_roster`` beside ``build_records``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.schemas import WAREHOUSE_SCHEMAS

# Names of the exported warehouse tables, by logical table.
EXPORTED_NAMES = {
    "fact_production": "production_facts",
    "dim_date": "calendar_days",
    "dim_machine": "machine_registry",
    "dim_operator": "operator_roster",
}
EXPORTED_LOG = "logged_anomalies"


def _table_path(data_dir: str, name: str) -> str:
    parquet = os.path.join(data_dir, f"{name}.parquet")
    return parquet


@dataclass
class StoredTables:
    """Locations of warehouse tables; each table may span several folders."""

    spark: SparkSession
    paths: dict[str, list[str]] = field(default_factory=dict)
    version: int | None = None  # the warehouse version seen, where there is one
    largest_ids: dict[str, int] = field(default_factory=dict)  # by folder of facts, where known

    @classmethod
    def from_landing_layout(cls, spark: SparkSession, data_dir: str) -> "StoredTables":
        return cls(spark, {t: [_table_path(data_dir, n)] for t, n in EXPORTED_NAMES.items()})

    def read(self, table: str) -> DataFrame:
        """The table's rows with its declared column types."""
        return self._read(table, self.paths.get(table, []))

    def _read(self, table: str, paths: list[str]) -> DataFrame:
        schema = WAREHOUSE_SCHEMAS[table]
        if not paths:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.parquet(*paths)
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

    def facts(self) -> DataFrame:
        return self.read("fact_production")

    def largest_production_id(self) -> int:
        """The largest fact id, 0 without facts; only folders whose largest id isn't known are read."""
        paths = self.paths.get("fact_production", [])
        unread = [p for p in paths if p not in self.largest_ids]
        found = self._read("fact_production", unread).agg(F.max("production_id")).first()[0] if unread else None
        known = [self.largest_ids[p] for p in paths if p in self.largest_ids]
        return max([*known, *([] if found is None else [int(found)])], default=0)

    def dates(self) -> DataFrame:
        return self.read("dim_date")

    def machines(self) -> DataFrame:
        return self.read("dim_machine")

    def operators(self) -> DataFrame:
        return self.read("dim_operator")

    def anomalies(self) -> DataFrame:
        return self.read("production_anomalies")


def landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landing rows exported beside the warehouse tables."""
    return spark.read.parquet(_table_path(data_dir, "build_records"))
