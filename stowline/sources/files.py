"""Hadoop file system operations that the DataFrame writer does not provide."""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import accumulate

from pyspark.sql import SparkSession

# Writer option that controls whether a _SUCCESS marker is written on job commit.
MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class FileSystemClient:
    """Client for the Hadoop file systems configured in a Spark session."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def uri(self, path: str) -> str:
        """Return a path's fully qualified, percent-encoded URI, as in Spark's file listings."""
        qualified = self._system(path).makeQualified(self._path(path))
        return qualified.toUri().toString().replace(":///", ":/")

    def glob(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each matching path, sorted by path."""
        matches = self._system(pattern).globStatus(self._path(pattern)) or []
        return dict(
            sorted((match.getPath().toString(), match.getLen()) for match in matches)
        )

    def total_size(self, path: str) -> int:
        """Return the total size in bytes of all files under a path."""
        return self._system(path).getContentSummary(self._path(path)).getLength()

    def touch(self, path: str) -> None:
        """Create an empty file."""
        self._system(path).create(self._path(path)).close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file atomically."""
        with self.staging_folder(beside=path) as staging_dir:
            temp_path = f"{staging_dir}/draft"
            with closing(
                self._system(temp_path).create(self._path(temp_path))
            ) as output:
                output.write(bytearray(text, "utf-8"))
            self.move(temp_path, path)

    def concatenate(self, parts: Sequence[str], target: str) -> None:
        """Concatenate non-empty, newline-terminated files into a new file in the same directory.

        No data passes through the driver. HDFS only relinks blocks, and on a mounted file system
        executors write to the file in parallel. Other stores allow only one writer per file, so
        a single task streams the data.
        """
        fs = self._system(target)
        target_path = self._path(target)
        if not parts:
            self.touch(target)
        elif fs.hasPathCapability(target_path, "fs.capability.paths.concat"):
            self.touch(target)
            fs.concat(
                target_path,
                self._array(self._path, [self._path(part) for part in parts]),
            )
        elif self._is_mounted(target):
            self._join_in_place(parts, target)
        else:
            self._join_in_one_task(parts, target)

    def move(self, source: str, target: str) -> None:
        """Rename a file, overwriting any existing file. Raise if the target is a directory."""
        fs = self._system(target)
        target_path = self._path(target)
        if fs.isDirectory(target_path):
            raise IsADirectoryError(target)
        if self._is_mounted(target):
            # Only LocalFileSystem avoids applying the overwritten file's checksum to the new file.
            local_fs = self._hadoop.fs.LocalFileSystem()
            local_fs.initialize(fs.getUri(), self._conf)
            if not local_fs.rename(self._path(source), target_path):
                raise OSError(f"cannot rename {source} to {target}")
            return
        context = self._hadoop.fs.FileContext.getFileContext(fs.getUri(), self._conf)
        option = getattr(self._hadoop.fs, "Options$Rename")
        context.rename(
            self._path(source), target_path, self._array(option, [option.OVERWRITE])
        )

    @contextmanager
    def staging_folder(self, beside: str) -> Iterator[str]:
        """Yield a hidden temporary directory and delete it on exit.

        It is created as a sibling of ``beside``, so that both are on the same file system.
        """
        fs = self._system(beside)
        parent = fs.makeQualified(self._path(beside)).getParent()
        staging_dir = self._path(parent, f"_staging-{uuid.uuid4().hex}")
        fs.mkdirs(staging_dir)
        try:
            yield staging_dir.toString()
        finally:
            fs.delete(staging_dir, True)

    def _join_in_place(self, parts: Sequence[str], target: str) -> None:
        """Copy each part to its own byte range of the target, so task retries are idempotent."""
        target_path, *sources = (
            self._path(path).toUri().getPath() for path in (target, *parts)
        )
        part_offsets = list(
            zip(sources, accumulate(map(os.path.getsize, sources), initial=0))
        )

        def copy_part(part_offset: tuple[str, int]) -> None:
            source, offset = part_offset
            with open(
                os.open(target_path, os.O_WRONLY | os.O_CREAT, 0o666), "wb"
            ) as output:
                output.seek(offset)
                with open(source, "rb") as part:
                    shutil.copyfileobj(part, output, 2**20)

        self._spark.sparkContext.parallelize(part_offsets, len(part_offsets)).foreach(
            copy_part
        )

    def _join_in_one_task(self, parts: Sequence[str], target: str) -> None:
        """Stream the parts to the target in order, line by line, in a single task."""
        mapred, io = self._hadoop.mapred, self._hadoop.io
        job_conf = mapred.JobConf(self._conf)
        job_conf.set("textinputformat.record.delimiter", "\n")
        # Multithreaded listing would return the parts in a nondeterministic order.
        job_conf.setInt("mapreduce.input.fileinputformat.list-status.num-threads", 1)
        paths = self._array(self._path, [self._path(part) for part in parts])
        mapred.FileInputFormat.setInputPaths(job_conf, paths)
        input_types = (mapred.TextInputFormat, io.LongWritable, io.Text)
        java_classes = (input_type._java_lang_class for input_type in input_types)
        lines = self._spark.sparkContext._jsc.hadoopRDD(
            job_conf, *java_classes, 1
        ).values()
        with self.staging_folder(beside=target) as staging_dir:
            lines.coalesce(1).saveAsTextFile(f"{staging_dir}/whole")
            (merged_file,) = self.glob(f"{staging_dir}/whole/part-*")
            self.move(merged_file, target)

    def _is_mounted(self, path: str) -> bool:
        return self._system(path).getUri().getScheme() == "file"

    def _system(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def _array(self, java_class, items: Sequence):
        array = self._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array
