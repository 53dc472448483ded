"""Lakehouse storage layout and per-dataset load configuration."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tierhouse.operators.cleanse import CleanseSpec
from tierhouse.operators.quality import QualityGate
from tierhouse.operators.star import StarSchema
from tierhouse.runtime import scratch_folder
from tierhouse.sources import filesystem
from tierhouse.sources.catalog import Layer
from tierhouse.sources.versions import Versions

logger = logging.getLogger(__name__)

LAYER_NAMES = ("raw", "bronze", "silver", "gold")
RAW_FILES_DIR = "files"


@dataclass(frozen=True)
class Lakehouse:
    """The raw, bronze, silver and gold layers, plus a root directory for run metadata."""

    root: str
    raw: Layer
    bronze: Layer
    silver: Layer
    gold: Layer

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        databases: Mapping[str, str] | None = None,
        locations: Mapping[str, str] | None = None,
    ) -> Lakehouse:
        """Build a lakehouse whose layers default to database ``<name>`` at ``<root>/<name>``."""
        databases, locations = databases or {}, locations or {}
        unknown_layers = {*databases, *locations} - set(LAYER_NAMES)
        if unknown_layers:
            raise ValueError(
                f"Unknown layers {sorted(unknown_layers)}; the layers are {LAYER_NAMES}"
            )
        layers = [
            Layer(
                spark,
                databases.get(name, name),
                locations.get(name, filesystem.join(root, name)),
            )
            for name in LAYER_NAMES
        ]
        return cls(root, *layers)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Return an empty lakehouse in shared scratch space, with unique database names."""
        suffix = uuid.uuid4().hex[:12]
        databases = {name: f"{name}_{suffix}" for name in LAYER_NAMES}
        return cls.at(spark, scratch_folder(spark, "lakehouse"), databases)

    @property
    def spark(self) -> SparkSession:
        """The Spark session shared by the layers."""
        return self.raw.spark

    @property
    def layers(self) -> dict[str, Layer]:
        """The layers by name, from raw to gold."""
        return dict(
            zip(
                LAYER_NAMES,
                (self.raw, self.bronze, self.silver, self.gold),
                strict=True,
            )
        )

    @property
    def landings(self) -> Versions:
        """The version store for landed batches. Falls back to the raw directory if none exist."""
        return Versions(self.spark, self.raw.folder)

    @property
    def raw_files(self) -> str:
        """The directory containing the CSV files from the last successful landing."""
        return filesystem.join(self.landings.current_path(), RAW_FILES_DIR)

    def checkpoint_of(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return filesystem.join(self.root, "checkpoints", stream_name)

    def create(self) -> Lakehouse:
        """Create missing databases and warn if a database's location does not match its layer."""
        for layer in self.layers.values():
            if not layer.create().is_at_its_folder():
                logger.warning(
                    "Database %s was not made for %s", layer.database, layer.folder
                )
        return self


@dataclass(frozen=True)
class LoadSpec:
    """Configuration for loading one dataset from CSV files into a star schema.

    Attributes:
        table: The table name in both bronze and silver.
        raw_schema: The CSV schema, or None to infer it.
        cleanse: The bronze-to-silver cleansing rules.
        silver_schema: The silver column types used in the gold table definitions.
        star: The gold star schema built from silver.
        buckets: The number of buckets for silver, bucketed by its key; gold inherits it. By
            default, each full load derives the count from the size of bronze.
    """

    table: str
    raw_schema: StructType | None
    cleanse: CleanseSpec
    silver_schema: StructType
    star: StarSchema
    buckets: int | None = None

    @property
    def bronze_gate(self) -> QualityGate:
        """The quality gate requiring a non-empty bronze table."""
        return QualityGate.requiring("bronze")

    @property
    def silver_gate(self) -> QualityGate:
        """The quality gate requiring a non-empty silver table with no nulls in required columns."""
        return QualityGate.requiring("silver", self.cleanse.required)
