"""Streaming job that tracks backup run progress from incoming log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from stowline.plans.runlog.runs import is_error
from stowline.streaming.job import MergeJob


class RunProgress(MergeJob):
    """Tracks each run's line and error counts, sequence gaps and latest message."""

    input_table = "run_log"

    def transform(self, stream: DataFrame) -> DataFrame:
        # Only the counts need deduplication, so messages can stay out of the state store.
        lines = stream.select(
            "run_id", "seq", is_error().cast("int").alias("error_count")
        )
        counts = lines.dropDuplicates().withColumn("line_count", lit(1))
        min_max_inputs = stream.select(
            "run_id",
            struct("seq", "instance_nm").alias("opening"),
            col("seq").alias("last_seq"),
            col("logged_at").alias("first_logged_at"),
            col("logged_at").alias("last_logged_at"),
            when(col("message").isNotNull(), struct("seq", "message")).alias("latest"),
        )
        return counts.unionByName(min_max_inputs, allowMissingColumns=True)

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("run_id").agg(
            *(F.min(name).alias(name) for name in ("opening", "first_logged_at")),
            *(
                F.max(name).alias(name)
                for name in ("last_seq", "last_logged_at", "latest")
            ),
            *(F.sum(name).alias(name) for name in ("line_count", "error_count")),
        )

    def result(self) -> DataFrame:
        has_gaps = (col("opening.seq") != 1) | (col("last_seq") != col("line_count"))
        return self.table.read().select(
            "run_id",
            "opening.instance_nm",
            "first_logged_at",
            "last_logged_at",
            "line_count",
            "error_count",
            has_gaps.alias("has_gaps"),
            col("latest.message").alias("last_message"),
        )
