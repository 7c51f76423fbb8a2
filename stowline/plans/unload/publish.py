"""Restartable job that copies a staged unload to its final storage location, file by file."""

from __future__ import annotations

import hashlib
import posixpath
import shutil
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr

from stowline.sources.documents import list_files
from stowline.sources.files import FileSystemClient


def publish(
    spark: SparkSession,
    staging: str,
    target: str,
    workers: int,
    max_files: int | None = None,
) -> dict[str, int]:
    """Sync the target's data files with the staging directory and return file counts by outcome.

    Files with matching checksums are ``skipped``. The others are ``copied``, and the job fails on
    a checksum mismatch after copying. Nothing is deleted: outdated and ``surplus`` files are
    archived under ``<target>.superseded`` for manual review. The ``_SUCCESS`` marker exists only
    while the target is complete, so it is not written when ``max_files`` is set.

    Executors must be able to access both directories through Arrow's file systems.
    """
    fs_client = FileSystemClient(spark)
    staging, target = fs_client.uri(staging), fs_client.uri(target)
    if f"{staging}/".startswith(f"{target}/") or target.startswith(f"{staging}/"):
        raise ValueError("the staging and target folders must lie apart")
    staged_files = _relative_paths(spark, staging).withColumn("staged", lit(True))
    archive_dir = f"{target}.superseded/{uuid.uuid4().hex}"

    # Nested functions are pickled by value, so executors do not need this package installed.
    def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(quote(uri, safe=":/@%"))

    def file_exists(uri: str) -> bool:
        filesystem, path = resolve_uri(uri)
        return filesystem.get_file_info(path).is_file

    def compute_checksum(uri: str) -> bytes:
        filesystem, path = resolve_uri(uri)
        with filesystem.open_input_file(path) as reader:
            return hashlib.file_digest(reader, "sha256").digest()

    def make_parent_dir(uri: str) -> str:
        filesystem, path = resolve_uri(uri)
        filesystem.create_dir(posixpath.dirname(path))
        return path

    def archive_file(name: str) -> None:
        dirname, basename = posixpath.split(name)
        for relative_path in (name, posixpath.join(dirname, f".{basename}.crc")):
            if file_exists(f"{target}/{relative_path}"):
                filesystem, path = resolve_uri(f"{target}/{relative_path}")
                filesystem.move(path, make_parent_dir(f"{archive_dir}/{relative_path}"))

    def publish_file(name: str, is_staged: bool | None) -> str:
        source_uri = f"{staging}/{name}"
        dest_uri = f"{target}/{name}"
        expected_checksum = is_staged and compute_checksum(source_uri)
        if (
            is_staged
            and file_exists(dest_uri)
            and compute_checksum(dest_uri) == expected_checksum
        ):
            return "skipped"
        archive_file(name)
        if not is_staged:
            return "surplus"
        (source_fs, source_path), (dest_fs, _) = resolve_uri(source_uri), resolve_uri(
            dest_uri
        )
        with source_fs.open_input_file(source_path) as reader:
            with dest_fs.open_output_stream(
                make_parent_dir(dest_uri), compression=None
            ) as writer:
                shutil.copyfileobj(reader, writer, 2**20)
        if compute_checksum(dest_uri) != expected_checksum:
            raise OSError(f"{dest_uri} differs from {source_uri}")
        return "copied"

    def publish_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"outcome": list(map(publish_file, *batch.to_pydict().values()))}
            )

    make_parent_dir(f"{target}/_SUCCESS")
    archive_file("_SUCCESS")
    all_files = staged_files.join(_relative_paths(spark, target), "name", "full")
    if max_files is not None:
        all_files = all_files.orderBy("name").limit(max_files)
    outcomes = all_files.repartition(workers).mapInArrow(
        publish_files, "outcome string"
    )
    counts = dict(outcomes.groupBy("outcome").count().collect())
    if max_files is None:
        fs_client.touch(f"{unquote(target)}/_SUCCESS")
    return counts


def _relative_paths(spark: SparkSession, base_uri: str) -> DataFrame:
    paths = list_files(spark, unquote(base_uri))
    return paths.select(substr("path", lit(len(base_uri) + 2)).alias("name"))
