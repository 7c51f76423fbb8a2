"""Resolve which stacks own a snapshot or volume.

Matching every stack by name or name pattern would require a nested loop join. Instead, these
functions derive candidate stack names from each resource and expose them as the join key
``instance_nm``. An equi-join with the stacks table then drops candidates that do not exist.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    explode,
    instr,
    left,
    length,
    lit,
    position,
    right,
    sequence,
    size,
    split,
    substring_index,
    when,
)

from stowline.functions.states import DB, SNAPSHOT_KINDS, VOLUME_KIND
from stowline.functions.tags import BACKUP_TAG, NAME_TAG, all_tag_values_if_has_key
from stowline.plans.backup.policy import NAME_INFIX, REGIONS

_DAY_LENGTH = len("yyyyMMdd")
_SUFFIX_LENGTH = len(NAME_INFIX) + _DAY_LENGTH


def get_daily_observations(snapshots: DataFrame, day: date | None = None) -> DataFrame:
    """Return one row per observation and matching daily snapshot name, optionally for one day.

    Database snapshots match on their own name. Volume snapshots match on any tag value, provided
    they have a Name tag. Adds ``snapshot_name`` and its eight-digit date suffix, ``day_digits``.
    """
    kind, name = col("kind"), col("snapshot_name")
    candidate_names = when(kind == DB, array("db_snapshot_name")).when(
        kind == VOLUME_KIND, all_tag_values_if_has_key(col("tags"), NAME_TAG)
    )
    if day:
        is_daily = name.endswith(f"{NAME_INFIX}{day:%Y%m%d}")
    else:
        suffix = right(name, lit(_SUFFIX_LENGTH))
        is_daily = name.contains(NAME_INFIX) & suffix.rlike(
            f"{NAME_INFIX}[0-9]{{{_DAY_LENGTH}}}"
        )
    observations = snapshots.withColumn(
        "snapshot_name", explode(candidate_names)
    ).filter(is_daily)
    return observations.withColumns(
        {
            "instance_nm": left(name, length(name) - _SUFFIX_LENGTH),
            "day_digits": right(name, lit(_DAY_LENGTH)),
        }
    )


def get_observations_with_owners(
    snapshots: DataFrame, kinds: Sequence[str] = SNAPSHOT_KINDS, keep_all: bool = False
) -> DataFrame:
    """Return one row per observation and candidate owner, a stack whose expiry rule would match it.

    In the two managed regions, a stack owns its database's manual snapshots regardless of name,
    and volume snapshots with a name starting with ``<stack>-save-``. Only the columns required for
    ``kinds`` are read. With ``keep_all``, every observation also gets a row with a null
    ``instance_nm``.
    """
    kind, name = col("kind"), col("name")
    names_by_kind = {
        DB: when(col("snapshot_type") == "manual", array("instance_nm")),
        VOLUME_KIND: all_tag_values_if_has_key(col("tags"), NAME_TAG),
    }
    names = coalesce(*(when(kind == k, names_by_kind[k]) for k in kinds))
    is_managed = kind.isin(*kinds) & col("region").isin(*REGIONS)
    if keep_all:
        names = array_append(coalesce(when(is_managed, names), array()), None)
    else:
        snapshots = snapshots.filter(is_managed)
    skip_split = (kind == DB) | name.isNull()
    prefix_count, prefix = _split_before_infix(name, col("claim_no"))
    return (
        snapshots.withColumn("name", explode(names))
        .filter(skip_split | name.contains(NAME_INFIX))
        .withColumn("claims", when(skip_split, 1).otherwise(prefix_count))
        .withColumn("claim_no", explode(sequence(lit(1), "claims")))
        .withColumn("instance_nm", when(skip_split, name).otherwise(prefix))
        .drop("name", "claims", "claim_no")
    )


def _split_before_infix(name: Column, occurrence: Column) -> tuple[Column, Column]:
    """Return the number of infix occurrences and the prefix before the given 1-based occurrence.

    ``name`` must contain the infix. A stack name may itself contain or overlap the infix, so every
    occurrence counts. The common single-occurrence case avoids a regular expression.
    """
    first_char, rest = NAME_INFIX[0], NAME_INFIX[1:]
    parts = split(name, f"{first_char}(?={rest})")
    occurs_once = position(lit(NAME_INFIX), name, instr(name, NAME_INFIX) + 1) == 0
    count = when(occurs_once, 1).otherwise(size(parts) - 1)
    prefix = when(occurs_once, substring_index(name, NAME_INFIX, 1))
    return count, prefix.otherwise(
        array_join(F.slice(parts, 1, occurrence), first_char)
    )


def get_backup_tagged_volumes(volumes: DataFrame) -> DataFrame:
    """Return distinct ``(instance_nm, region, volume_id)`` rows for volumes tagged for backup."""
    names = all_tag_values_if_has_key(col("tags"), BACKUP_TAG)
    return volumes.select(
        explode(names).alias("instance_nm"), "region", "volume_id"
    ).distinct()
