"""Streaming job that tracks stop and start requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from stowline.plans.power.requests import REQUEST_ORDER, explode_listed_names
from stowline.streaming.job import MergeJob


class PowerState(MergeJob):
    """Tracks the latest request per region and listed name by event time, not arrival order."""

    input_table = "power_requests"

    def transform(self, stream: DataFrame) -> DataFrame:
        names = explode_listed_names(stream.drop("instance_group").dropDuplicates())
        request = struct(*REQUEST_ORDER, "power_action")
        return names.withColumns({"latest": request, "request_count": lit(1)})

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("region", "listed_name").agg(
            F.max("latest").alias("latest"),
            F.sum("request_count").alias("request_count"),
        )

    def result(self) -> DataFrame:
        request_cols = "latest.power_action", "latest.request_id", "latest.requested_at"
        return self.table.read().select(
            "region", "listed_name", *request_cols, "request_count"
        )
