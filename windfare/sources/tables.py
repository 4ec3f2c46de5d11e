"""Readers for a directory of input tables, each stored at ``<name>.parquet`` as a single file or a directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from windfare import schemas
from windfare.operators.dimensions import StarDimensions
from windfare.schemas import Table

# Approximate micro-batch size when processing a backlog.
BYTES_PER_BATCH = 64 << 30


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return (
            self.spark.read.schema(table.ddl)
            .parquet(self.path(table))
            .select(*table.columns)
        )

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, including files that already exist."""
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": BYTES_PER_BATCH}
        )
        # The file stream source treats a plain path as a directory; a glob pattern also matches a single file.
        pattern = f"{self.folder}/{{{table.name}}}.parquet"
        return (
            self.spark.readStream.schema(table.ddl)
            .options(**rate_limit)
            .parquet(pattern)
        )

    @property
    def zones(self) -> DataFrame:
        return self.read(schemas.SEA_ZONES)

    @property
    def wind_hours(self) -> DataFrame:
        return self.read(schemas.WIND_HOURS)

    @property
    def weather(self) -> DataFrame:
        return self.read(schemas.STORED_WEATHER)

    @property
    def prices(self) -> DataFrame:
        return self.read(schemas.STORED_PRICES)

    @property
    def rates(self) -> DataFrame:
        return self.read(schemas.STORED_RATES)

    @property
    def star(self) -> StarDimensions:
        return StarDimensions(self.weather, self.prices, self.rates)

    @property
    def dimension_paths(self) -> dict[str, str]:
        """Paths of the exported dimensions, keyed by store table name."""
        return {
            schemas.DIM_WEATHER.name: self.path(schemas.STORED_WEATHER),
            schemas.DIM_PRICES.name: self.path(schemas.STORED_PRICES),
            schemas.DIM_RATES.name: self.path(schemas.STORED_RATES),
        }
