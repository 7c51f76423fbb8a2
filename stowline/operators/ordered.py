"""Window computations for groups that are too large for one task.

``Window.partitionBy(key)`` sorts an entire group in one task. This module range-partitions rows by
both key and sort order, splitting a large group into as many slices as its size requires. Windows
run within slices, and only one summary row per slice crosses a slice boundary.

This shuffles every row twice, so groups that fit in one task can optionally be left unsliced.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from stowline.operators.joins import join_null_safe
from stowline.workspace import materialize

SLICE = "slice_no"
ROW = "slice_row"

_TOP_FAN_IN = 64

# The minimum support that ``freqItems`` accepts.
_LEAST_SHARE = 1e-4


def sort_into_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort by a unique sort key and add ``SLICE`` and ``ROW``, which is consecutive within a slice.

    Range boundaries are sampled and differ between evaluations, so either use the result in only
    one branch of a plan or materialize it.
    """
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({SLICE: spark_partition_id(), ROW: monotonically_increasing_id()})
    )


@dataclass(frozen=True)
class ExclusivePrefixSum:
    """The sum of a value over the preceding rows of the group; 0 for the first row."""

    value: Column

    def over(
        self, value: Column, partition_by: Sequence[str], *order_by: str
    ) -> Column:
        """Return the sum of the preceding rows within one window partition."""
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def summary(self) -> Column:
        """Return the slice total to carry into subsequent slices."""
        return F.sum(self.value)

    def combine(self, local: Column, carry: Column) -> Column:
        """Add the slice-local sum to the carry from preceding slices."""
        return coalesce(local, lit(0)) + coalesce(carry, lit(0))


@dataclass(frozen=True)
class NearestNonNull:
    """The nearest non-null value in the group's preceding rows, or following rows if ``later``."""

    value: Column
    later: bool = False

    def over(
        self, value: Column, partition_by: Sequence[str], *order_by: str
    ) -> Column:
        """Return the nearest non-null value within one window partition."""
        # Both directions share one sort. ``F.lead`` and ``F.lag`` do not expose ``ignoreNulls``.
        offset = lit(1)
        default = lit(None)
        ignore_nulls = lit(True)
        function_name = "lead" if self.later else "lag"
        nearest = call_function(function_name, value, offset, default, ignore_nulls)
        return nearest.over(Window.partitionBy(*partition_by).orderBy(*order_by))

    def summary(self) -> Column:
        """Return the value to carry: the slice's last non-null value, or its first if ``later``."""
        return max_by(self.value, when(self.value.isNotNull(), self._directed(ROW)))

    def combine(self, local: Column, carry: Column) -> Column:
        """Return the slice-local value, falling back to the carry from other slices."""
        return coalesce(local, carry)

    def _directed(self, position_col: str) -> Column:
        return -col(position_col) if self.later else col(position_col)


@dataclass(frozen=True)
class OrderedGroups:
    """Groups of rows, sorted and sliced once for any number of scans.

    Groups that need no slicing can be stored separately in ``whole`` and are scanned by ``order``.
    """

    sliced: DataFrame
    keys: Sequence[str]
    whole: DataFrame | None = None
    order: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        slice_all: bool = True,
    ) -> OrderedGroups:
        """Group by ``keys``, which may be empty. ``order_by`` must be unique within a group.

        If ``slice_all`` is false, only large groups are sliced and the rest are shuffled just once.
        ``df`` is then evaluated several times, so it should be read directly from a table. It may
        contain duplicate rows if the caller does not depend on them: large groups are deduplicated.
        """
        if slice_all or not keys:
            return cls(
                materialize(sort_into_slices(df, [*keys, *order_by]), "slices"), keys
            )
        is_large = _in_large_group(df, keys)
        # Deduplicate first: range partitioning cannot split identical rows, however many there are.
        sliced = cls.of(df.filter(is_large).distinct(), keys, order_by).sliced
        return cls(sliced, keys, df.filter(~is_large).repartition(*keys), order_by)

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added by previous scans."""
        df = self.sliced.drop(SLICE, ROW)
        return df if self.whole is None else df.unionByName(self.whole)

    def scan(self, **scans: ExclusivePrefixSum | NearestNonNull) -> OrderedGroups:
        """Add one column per scan."""
        slice_keys = [SLICE, *self.keys]
        carry_cols = {name: f"carried_{name}" for name in scans}
        summaries = self.sliced.groupBy(*slice_keys).agg(
            *(scan.summary().alias(name) for name, scan in scans.items())
        )
        carries = summaries.select(
            *slice_keys,
            F.count("*").over(Window.partitionBy(*self.keys)).alias("slice_count"),
            *(
                scan.over(col(name), self.keys, SLICE).alias(carry_cols[name])
                for name, scan in scans.items()
            ),
        )
        # At most two rows per slice are broadcast: only its first and last groups can span slices.
        boundary_carries = broadcast(
            carries.filter(col("slice_count") > 1).drop("slice_count")
        )
        scanned = join_null_safe(
            self.sliced, boundary_carries, slice_keys, "left"
        ).withColumns(
            {
                name: scan.combine(
                    scan.over(scan.value, slice_keys, ROW), col(carry_cols[name])
                )
                for name, scan in scans.items()
            }
        )
        return replace(
            self,
            sliced=scanned.drop(*carry_cols.values()),
            whole=self._scan_whole(scans),
        )

    def _scan_whole(
        self, scans: dict[str, ExclusivePrefixSum | NearestNonNull]
    ) -> DataFrame | None:
        if self.whole is None:
            return None
        return self.whole.withColumns(
            {
                name: scan.combine(
                    scan.over(scan.value, self.keys, *self.order), lit(None)
                )
                for name, scan in scans.items()
            }
        )


def _in_large_group(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching the few groups larger than an average shuffle partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*keys)
    support = max(1 / num_partitions, _LEAST_SHARE)
    # Counting all groups would need a large shuffle. Candidates never outnumber the partitions.
    (candidates,) = (
        df.select(key_hash.alias("group")).freqItems(["group"], support).first()
    )
    sizes = dict(
        df.groupBy(when(key_hash.isin(candidates), key_hash)).count().collect()
    )
    threshold = support * sum(sizes.values())
    return key_hash.isin(
        [candidate for candidate in candidates if sizes[candidate] > threshold]
    )


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    counted = OrderedGroups.of(df, keys, order_by).scan(
        **{name: ExclusivePrefixSum(lit(1))}
    )
    return counted.rows.withColumn(name, col(name) + 1)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``count`` rows by a unique sort key, ranked from 1 in ``rank_col``.

    Each task keeps only its local top rows. These are merged in two stages, so that no single task
    receives a group's candidates from every task of a very large scan.
    """

    def take_top_n(candidates: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            col(rank_col) <= count
        )

    salted = df.withColumn("heat", pmod(spark_partition_id(), lit(_TOP_FAN_IN)))
    return take_top_n(take_top_n(salted, [*keys, "heat"]).drop("heat"), keys)
