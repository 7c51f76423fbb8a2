"""Build inventories from regional resource listings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    inline,
    lit,
    raise_error,
    struct,
)

from stowline.functions.documents import parse_json_object
from stowline.functions.states import DELETING
from stowline.functions.tags import TAGS_TYPE
from stowline.operators.filters import union_inventories
from stowline.sources.documents import read_documents
from stowline.sources.parquet import overwrite_parquet
from stowline.sources.stored import MergeTable
from stowline.workspace import materialize

VOLUME_PAGE_SCHEMA = """struct<Volumes: array<struct<
    VolumeId: string,
    State: string,
    Size: int,
    Tags: array<struct<Key: string, Value: string>>>>>"""


def read_volume_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read volumes from a folder of paginated JSON listings.

    An unreadable page fails the job: treating its volumes as absent would stop their backups.
    """
    volumes = parse_json_object(col("body"), VOLUME_PAGE_SCHEMA, exact_types=True)[
        "Volumes"
    ]
    parse_error = raise_error(concat(lit("unreadable volume listing: "), "path"))
    entries = read_documents(spark, folder).select(
        inline(coalesce(volumes, parse_error))
    )
    return entries.select(
        col("VolumeId").alias("volume_id"),
        col("State").alias("state"),
        col("Size").alias("size_gib"),
        col("Tags").cast(TAGS_TYPE).alias("tags"),
    )


def combine_volume_listings(
    spark: SparkSession, folders_by_region: Mapping[str, str], output_path: str
) -> DataFrame:
    """Overwrite the volume inventory with the union of all regional listings and return it."""
    listings = {
        region: read_volume_pages(spark, path)
        for region, path in folders_by_region.items()
    }
    # Materialize before overwriting so a malformed page leaves the previous inventory intact.
    return overwrite_parquet(
        materialize(union_inventories(listings), "volumes"), output_path
    )


class SnapshotInventory:
    """A persisted table with one row per snapshot, updated from batches of observations.

    Every column is aggregated with min or max, so batches may overlap, be replayed or arrive out
    of order.
    """

    _SCHEMA = """
        snapshot_id string, state string, created_at timestamp_ntz, size_gib int,
        first_seen timestamp_ntz, last_seen timestamp_ntz"""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = MergeTable(spark, folder, self._SCHEMA, self._combine)

    def merge(self, observations: DataFrame) -> None:
        """Merge a batch of snapshot observations into the inventory."""
        seen_at = col("seen_at")
        self._table.merge(
            observations.withColumns({"first_seen": seen_at, "last_seen": seen_at})
        )

    def live(self) -> DataFrame:
        """Return the snapshots that are not being deleted.

        Rows in the deleting state remain as tombstones so late-arriving data cannot reinsert them.
        """
        return self._table.read().filter(~col("state").eqNullSafe(DELETING))

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("snapshot_id").agg(
            F.max(struct("last_seen", "state"))["state"].alias("state"),
            F.min("created_at").alias("created_at"),
            F.max("size_gib").alias("size_gib"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
