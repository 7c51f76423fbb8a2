"""Streaming job that evaluates word distance lookups on incoming word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from stowline.plans.proximity.lists import min_distances
from stowline.sources.stored import MergeTable
from stowline.streaming.job import AppendJob


class DistanceCounts(AppendJob):
    """Appends each lookup result and maintains lookup and list counts per distance.

    Each list arrives only once, so distinct list counts are additive across micro-batches.
    """

    input_table = "word_lists"
    appended_table = "answers"
    _COUNTS = "distance int, lookup_count bigint, list_count bigint"

    def __init__(self, word_lists: DataFrame, folder: str) -> None:
        super().__init__(word_lists, folder)
        self._counts = MergeTable(
            self.spark, f"{folder}/counts", self._COUNTS, self._add_up
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return min_distances(stream)

    def after_append(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_per_list = batch_df.groupBy("distance", "list_id").agg(
            count("*").alias("lookup_count")
        )
        self._counts.merge(counts_per_list.withColumn("list_count", lit(1)), batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("lookup_count", "list_count"))
        return counts.groupBy("distance").agg(*sums)
