"""Read directories that contain one JSON document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``(path, body)`` for every file under the directory; empty files have a null body.

    Spark's readers silently skip empty files, but an empty file indicates a failed download rather
    than an empty listing. They are recovered by anti-joining the listed paths with the files read.
    """
    files = _scan_binary_files(spark, directory)
    documents = files.select(
        col("_metadata.file_path").alias("path"),
        col("content").cast("string").alias("body"),
    )
    empty_files = _get_input_file_paths(files).join(documents, "path", "left_anti")
    return documents.unionByName(empty_files, allowMissingColumns=True)


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``path``, as a URI, of every non-hidden file under the directory."""
    return _get_input_file_paths(_scan_binary_files(spark, directory))


def _scan_binary_files(spark: SparkSession, directory: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(directory)
    )


def _get_input_file_paths(files: DataFrame) -> DataFrame:
    """Return the scan's existing file listing as a DataFrame, built entirely in the JVM."""
    spark = files.sparkSession
    to_scala_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray
    input_files = to_scala_seq(files._jdf.inputFiles())
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths = DataFrame(
        spark._jsparkSession.createDataset(input_files, encoder).toDF(), spark
    )
    return paths.select(replace("value", lit(":///"), lit(":/")).alias("path"))
