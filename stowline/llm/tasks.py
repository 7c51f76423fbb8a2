"""Helpers for running NumPy on Spark in bounded Arrow batches and materializing the results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from stowline.llm.arrays import batch_slices, run_offsets
from stowline.workspace import (
    materialize,
    materialize_with_counts,
    materialize_and_clean_up,
)

BATCH_BYTES = 2**20

Columns = Mapping[str, "np.ndarray | pa.Array | list"]
# A function whose output can be much larger than its input batch should yield it in chunks.
BatchFunction = Callable[[pa.RecordBatch], "Columns | Iterator[Columns]"]

# Shuffle files are not read again once the result is materialized, so delete them to free disk.
_WHILE_STORING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# By default Spark only builds a runtime Bloom filter for a very large scan, from a table that is
# small but too large to broadcast. These settings use a 4 MiB filter regardless of table size.
_WHILE_MATCHING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": str(2**62),
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**25),
}


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` in the shared directory to truncate lineage and free shuffle files."""
    with _temporary_spark_conf(rows.sparkSession, _WHILE_STORING):
        return materialize(rows, purpose)


def store_counting(
    rows: DataFrame, purpose: str, condition: Column
) -> tuple[DataFrame, int]:
    """Materialize like ``store`` and count the rows matching ``condition`` in the same pass."""
    with _temporary_spark_conf(rows.sparkSession, _WHILE_STORING):
        materialized, counts = materialize_with_counts(rows, purpose, matches=condition)
    return materialized, counts["matches"]


def store_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute`` like ``store``, then drop its intermediate tables."""
    with _temporary_spark_conf(spark, _WHILE_STORING):
        return materialize_and_clean_up(spark, compute, purpose)


def store_bloom_filtered_join(joined: DataFrame, purpose: str) -> DataFrame:
    """Materialize a join to a filtered table, pruning unmatched rows with a runtime Bloom filter.

    Pruning happens at the scan, so few columns are computed for those rows. The false positive rate
    is 2% at four million keys and grows beyond that, which costs time but never changes the result.
    """
    with _temporary_spark_conf(joined.sparkSession, _WHILE_MATCHING):
        return store(joined, purpose)


def map_values(
    function: Callable[..., np.ndarray | pa.Array | list],
    result_type: str,
    *columns: Column | str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``function`` to ``columns`` as an Arrow UDF, sizing batches by the first column."""
    _add_library_to_worker_path()
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in batch_slices(_row_sizes(arrays[0]), batch_bytes):
                yield _as_array(
                    function(*(array[row_slice] for array in arrays)), arrow_type
                )

    return arrow_udf(evaluate, result_type)(*columns)


def map_texts(
    rows: DataFrame,
    function: BatchFunction,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``function`` to batches holding about ``batch_bytes`` of the ``text`` column."""

    def rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                batch[row_slice]
                for row_slice in batch_slices(_row_sizes(batch["text"]), batch_bytes)
            )

    return _map_batches(rows, rebatch, function, schema)


def map_chunks(
    rows: DataFrame, function: BatchFunction, schema: str, batch_rows: int
) -> DataFrame:
    """Apply ``function`` to each partition in batches of about ``batch_rows`` rows."""

    def rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            if sum(map(len, buffer)) >= batch_rows:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch)
        if buffer:
            yield pa.concat_batches(buffer)

    return _map_batches(rows, rebatch, function, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: BatchFunction,
    schema: str,
    batch_rows: int,
) -> DataFrame:
    """Apply ``function`` to batches of complete groups, sorted by their numeric keys.

    Unlike ``applyInArrow``, this passes many small groups per call. The caller must ensure that
    group sizes are bounded.
    """

    def rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for input_batch in batches:
            batch = pa.concat_batches([*buffer, input_batch])
            group_offsets = run_offsets(*(batch[key].to_numpy() for key in keys))
            group_slices = batch_slices(np.diff(group_offsets), batch_rows)
            chunks = [
                batch[group_offsets[s.start] : group_offsets[s.stop]]
                for s in group_slices
            ]
            yield from chunks[:-1]
            buffer = chunks[-1:]
        yield from buffer

    grouped = rows.repartition(*keys).sortWithinPartitions(*keys)
    return _map_batches(grouped, rebatch, function, schema)


def map_group_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``function`` to each matching pair of bounded-size groups."""
    _add_library_to_worker_path()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def evaluate(left_group, right_group):
        if not (len(left_group) and len(right_group)):
            return arrow_schema.empty_table()
        return pa.table(_as_batch(function(left_group, right_group), arrow_schema))

    return (
        left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(evaluate, schema)
    )


class MemoCache:
    """Memoizes an expensive function for short byte strings, evicting once over ``capacity``."""

    _LONGEST_KEY = 64

    def __init__(
        self, compute: Callable[[list[bytes]], list], capacity: int = 2**18
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._known: dict[bytes, object] = {}

    def __call__(self, keys: pa.Array) -> tuple[list, np.ndarray]:
        """Return the results for the distinct keys, and each input key's index into them."""
        if len(self._known) > self._capacity:
            # Frequent keys tend to appear early, so keep the oldest half of the cache.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        encoded = keys.dictionary_encode()
        cache = self._known
        distinct_keys = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        missing_keys = [key for key in distinct_keys if key not in cache]
        cache.update(zip(missing_keys, self._compute(missing_keys)))
        results = list(map(cache.__getitem__, distinct_keys))
        for key in missing_keys:
            if len(key) > self._LONGEST_KEY:
                del cache[key]
        return results, encoded.indices.to_numpy()


def _map_batches(
    rows: DataFrame, divide: Callable, function: BatchFunction, schema: str
) -> DataFrame:
    _add_library_to_worker_path()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def evaluate(batches):
        for result in map(function, divide(batches)):
            for columns in result if isinstance(result, Iterator) else [result]:
                yield _as_batch(columns, arrow_schema)

    return rows.mapInArrow(evaluate, schema)


def _row_sizes(values: pa.Array) -> np.ndarray:
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    return length(values).fill_null(0).to_numpy()


def _as_array(
    values: np.ndarray | pa.Array | list, arrow_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [_as_array(columns[field.name], field.type) for field in schema]
    return pa.record_batch(arrays, schema=schema)


def _add_library_to_worker_path() -> None:
    """Add the repository root to PYTHONPATH so local workers can import an uninstalled checkout."""
    environment = SparkContext.getOrCreate().environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
