"""Schemas and readers for the input tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.functions.tags import TAGS_TYPE

SCHEMAS = {
    "stacks": """
        instance_nm string, source_region string, retention_days string, instance_group string,
        env_level string, app_owner string, db_key string, volume_key string, topic string""",
    "snapshots": f"""
        snapshot_id string, kind string, region string, account_id string, seen_at timestamp_ntz,
        state string, created_at timestamp_ntz, size_gib int, instance_nm string,
        db_snapshot_name string, snapshot_type string, volume_id string,
        source_snapshot_id string, encryption_key string, tags {TAGS_TYPE}""",
    "disk_volumes": f"""
        volume_id string, region string, state string, size_gib int, source_snapshot_id string,
        tags {TAGS_TYPE}""",
    "run_log": """
        run_id bigint, seq bigint, instance_nm string, logged_at timestamp_ntz, log_level string,
        message string""",
    "scaling_groups": f"""
        group_name string, region string, desired_capacity int, launch_config string,
        tags {TAGS_TYPE}""",
    "db_instances": "db_instance_id string, region string, status string",
    "power_requests": """
        request_id bigint, requested_at timestamp_ntz, region string, power_action string,
        instance_group string, instance_list string""",
    "servers": f"""
        instance_id string, server_name string, image_id string, launched_at timestamp_ntz,
        identity_doc string, tags {TAGS_TYPE}""",
    "machine_images": """
        image_id string, image_name string, owner_account string, region string,
        created_at timestamp_ntz, parent_image_id string""",
    "image_manifests": "manifest_id bigint, published_at timestamp_ntz, body string",
    "word_lists": """
        list_id bigint, words array<string>,
        pairs array<struct<first_word:string,second_word:string>>""",
    "catalog_entries": """
        entry_id bigint, object_id bigint, owner_name string, table_name string,
        tablespace_name string, status string, num_rows bigint, size_mb decimal(14,2),
        last_analyzed timestamp_ntz, changed_at timestamp_ntz, remarks string""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same data folder."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Read a table as a file stream, with roughly ``batch_bytes`` of input per micro-batch.

    Files are processed regardless of age. Backfilled and moved files keep their old modification
    times, and by default Spark would skip any file more than a week older than the newest.
    """
    # The file source rejects a literal path to a single file, but accepts a glob that matches one.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=f"{2**62}ms"
    ).parquet(pattern)
