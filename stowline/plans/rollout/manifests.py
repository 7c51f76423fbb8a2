"""Image manifests: JSON documents that specify the latest image for each account and region."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_or,
    col,
    create_map,
    desc,
    explode,
    from_json,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    when,
    zeroifnull,
)

from stowline.functions.documents import parse_json_object
from stowline.functions.evaluation import once
from stowline.functions.text import null_if_empty
from stowline.operators.changes import latest_per_key
from stowline.operators.ordered import NearestNonNull, OrderedGroups
from stowline.sources.documents import read_documents
from stowline.sources.parquet import overwrite_parquet

log = logging.getLogger(__name__)

# Array elements are read as strings and parsed separately to isolate malformed elements.
MANIFEST_SCHEMA = "struct<Accounts: array<string>>"
ACCOUNT_SCHEMA = (
    "struct<AccountNumber: string, AccountName: string, Regions: array<string>>"
)
REGION_SCHEMA = "struct<RegionName: string, LatestAmiId: string>"


@dataclass(frozen=True)
class Manifests:
    """Parsed manifest versions, with ``manifest_id`` and ``accounts`` (null if unreadable)."""

    parsed: DataFrame

    @classmethod
    def from_table(cls, manifests: DataFrame) -> Manifests:
        """Parse each ``body``. A manifest is readable if it is valid JSON with an accounts array.

        Array elements that are not objects keep their position, with all fields null.
        """
        accounts = parse_json_object(col("body"), MANIFEST_SCHEMA)["Accounts"]
        return cls(manifests.select("manifest_id", once(accounts).alias("accounts")))

    @classmethod
    def from_files(cls, spark: SparkSession, download_dir: str) -> Manifests:
        """Parse downloads kept as ``<folder>/manifest_id=<number>/<any file name>``."""
        manifest_id = regexp_extract("path", r"/manifest_id=(-?[0-9]+)/[^/]+$", 1).cast(
            "bigint"
        )
        return cls.from_table(
            read_documents(spark, download_dir).withColumn("manifest_id", manifest_id)
        )

    def unreadable(self) -> DataFrame:
        """Return the ``manifest_id`` of each unreadable version."""
        return self.parsed.filter(col("accounts").isNull()).select("manifest_id")

    def readable(self) -> DataFrame:
        """Return the versions that parsed successfully."""
        return self.parsed.filter(col("accounts").isNotNull())

    def current(self) -> Manifests:
        """Return the latest readable version, so a corrupt download cannot affect a rollout."""
        return Manifests(self.readable().orderBy(desc("manifest_id")).limit(1))

    def accounts(self) -> DataFrame:
        """Return one row per version and account entry, with the entry's ``regions``."""
        exploded_accounts = posexplode("accounts").alias("account_pos", "account")
        accounts = self.parsed.select("manifest_id", exploded_accounts)
        return accounts.withColumn(
            "account", once(from_json("account", ACCOUNT_SCHEMA))
        ).select(
            "manifest_id",
            "account_pos",
            col("account.AccountNumber").alias("account_number"),
            col("account.AccountName").alias("account_name"),
            col("account.Regions").alias("regions"),
        )

    def entries(self) -> DataFrame:
        """Return one row per version, account and region entry, with raw values and positions."""
        exploded_regions = posexplode("regions").alias("region_pos", "entry")
        return (
            self.accounts()
            .select("*", exploded_regions)
            .withColumn("entry", once(from_json("entry", REGION_SCHEMA)))
            .select(
                "manifest_id",
                "account_pos",
                "region_pos",
                "account_number",
                "account_name",
                col("entry.RegionName").alias("region_name"),
                col("entry.LatestAmiId").alias("latest_image_id"),
            )
        )

    def account_names(self) -> DataFrame:
        """Return ``(manifest_id, account, account_name)``, using each account's last entry."""
        by_account = self.accounts().groupBy(
            "manifest_id", col("account_number").alias("account")
        )
        return by_account.agg(
            max_by("account_name", "account_pos").alias("account_name")
        )

    def latest_images(self) -> DataFrame:
        """Return ``(manifest_id, account, region, latest_image_id)``, dropping rows with nulls.

        The last entry for an account and region takes precedence, even if it has no image ID.
        """
        entry_keys = ["manifest_id", "account_number", "region_name"]
        last_entries = latest_per_key(
            self.entries(), entry_keys, ["account_pos", "region_pos"]
        )
        return last_entries.select(
            "manifest_id",
            col("account_number").alias("account"),
            col("region_name").alias("region"),
            null_if_empty(col("latest_image_id")).alias("latest_image_id"),
        ).dropna()


def flatten_downloads(
    spark: SparkSession, download_dir: str, output_dir: str
) -> DataFrame:
    """Write and return the entries of downloaded manifests, and report unreadable manifests."""
    manifests = Manifests.from_files(spark, download_dir)
    unreadable = overwrite_parquet(
        manifests.unreadable(), f"{output_dir}/unreadable_manifests"
    )
    if count := unreadable.count():
        log.warning(
            "%d unreadable manifests, see %s/unreadable_manifests", count, output_dir
        )
    return overwrite_parquet(manifests.entries(), f"{output_dir}/entries")


def validate_manifests(manifests: Manifests, images: DataFrame) -> DataFrame:
    """Return one row per distinct validation ``problem``, by version, account and region."""
    entry_keys = ["manifest_id", "account_number", "region_name"]
    image_id = col("latest_image_id")
    catalog = images.select(
        col("image_id").alias("latest_image_id"), lit(True).alias("listed")
    )
    checks = {
        "duplicate": F.count("*") > 1,
        "no_image": bool_or(null_if_empty(image_id).isNull()),
        "unknown_image": bool_or((image_id != "") & col("listed").isNull()),
    }
    problems = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    entry_problems = (
        manifests.entries()
        .join(catalog, "latest_image_id", "left")
        .groupBy(*entry_keys)
        .agg(problems.alias("problems"))
        .select("manifest_id", explode("problems").alias("problem"), *entry_keys[1:])
    )
    account_problems = (
        manifests.accounts()
        .filter(zeroifnull(array_size("regions")) == 0)
        .select("manifest_id", lit("no_regions").alias("problem"), "account_number")
        .distinct()
    )
    parse_problems = manifests.unreadable().withColumn("problem", lit("unreadable"))
    return entry_problems.unionByName(account_problems, True).unionByName(
        parse_problems, True
    )


def diff_manifest_versions(manifests: Manifests) -> DataFrame:
    """Return image changes between consecutive readable versions, by account and region."""
    versions = OrderedGroups.of(
        manifests.readable().select("manifest_id"), [], ["manifest_id"]
    )
    version_pairs = versions.scan(
        previous_id=NearestNonNull(col("manifest_id"))
    ).rows.dropna()
    sides = create_map(lit("old"), "previous_id", lit("new"), "manifest_id")
    unpivoted_pairs = version_pairs.select(
        "manifest_id", explode(sides).alias("side", "version")
    )
    images = manifests.latest_images().withColumnRenamed("manifest_id", "version")
    return (
        images.join(unpivoted_pairs, "version")
        .groupBy("manifest_id", "account", "region")
        .pivot("side", ["old", "new"])
        .agg(F.max("latest_image_id"))
        .filter(~col("old").eqNullSafe(col("new")))
        .withColumnsRenamed({"old": "old_image_id", "new": "new_image_id"})
    )
