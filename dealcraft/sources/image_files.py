"""Decoding folders of image files (JPEG, PNG and others) into a table of pixels."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote, urlparse

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from dealcraft.session import output_path, stored

#: Files that Spark's driver plans at once, about: it holds the name and state of each.
FILES_AT_ONCE = 50_000
#: How many tasks look up the files of a job; by default Spark starts one for each file.
LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@F.pandas_udf(BinaryType())
def _rgb_order(data: pd.Series, channels: pd.Series) -> pd.Series:
    """Pixel bytes from Spark's B, G, R(, A) order to R, G, B(, A)."""
    order = {1: [0], 3: [2, 1, 0], 4: [2, 1, 0, 3]}
    return pd.Series([np.frombuffer(d, dtype=np.uint8).reshape(-1, c)[:, order[c]].tobytes()
                      for d, c in zip(data, channels)])


def _below(folder: str, path: Column) -> Column:
    """``path`` relative to ``folder``, whichever way the scheme is written."""
    top = urlparse(folder).path.rstrip("/") + "/"
    return F.substring(path, F.locate(top, path) + F.lit(len(top)), F.length(path))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, length) of every file below ``folder``, listed by tasks, one level of folders after the other.

    Paths are relative to ``folder``.  Like Spark's readers, this leaves out names that begin with a dot or an underscore.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    place = re.sub("^file:/+", "file:///", store.makeQualified(path).toString()).replace("s3a://", "s3://", 1)

    def children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = fs.FileSystem.from_uri(quote(place, safe=":/@"))
        for batch in batches:
            for parent in batch["path"]:
                found = store.get_file_info(fs.FileSelector(f"{top}/{parent}".rstrip("/")))
                for low in range(0, len(found), 10_000):
                    rows = [(f"{parent}/{f.base_name}".lstrip("/"), f.size, f.type == fs.FileType.Directory)
                            for f in found[low:low + 10_000] if not f.base_name.startswith((".", "_"))]
                    yield pd.DataFrame(rows, columns=["path", "length", "is_folder"])

    levels = []
    folders = spark.createDataFrame([("",)], "path string")
    while not folders.isEmpty():
        level = stored(folders.repartition(spark.sparkContext.defaultParallelism, "path")
                       .mapInPandas(children, "path string, length long, is_folder boolean"), "file-names")
        levels.append(level.where("NOT is_folder").select("path", "length"))
        folders = level.where("is_folder").select("path")
    return reduce(DataFrame.unionByName, levels)


def decode_image_files(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    """(path, width, height, channels, pixels, file_bytes) of those files ``paths`` below ``folder`` that decode.

    The format is told by a file's content, not by its name.  A damaged file gives no row and
    does not stop the job.
    """
    # Spark takes paths for patterns.
    exact = [f"{folder.rstrip('/')}/" + re.sub(r"([\[\]{}*?\\])", r"\\\1", p) for p in paths]
    tasks = spark.conf.get(LOOKUP_TASKS)
    spark.conf.set(LOOKUP_TASKS, spark.sparkContext.defaultParallelism)
    try:
        files = spark.read.format("image").option("dropInvalid", "true").option("ignoreCorruptFiles", "true").load(exact)
    finally:
        spark.conf.set(LOOKUP_TASKS, tasks)
    image = files.select("image.*", F.col("_metadata.file_size").alias("file_bytes"))
    # Spark gives the origin as an encoded address, in which a plus sign stands for itself.
    origin = F.url_decode(F.replace("origin", F.lit("+"), F.lit("%2B")))
    return image.select(_below(folder, origin).alias("path"), "width", "height",
                        F.col("nChannels").alias("channels"), _rgb_order("data", "nChannels").alias("pixels"), "file_bytes")


def image_file_ingest(spark: SparkSession, folder: str, out_path: str | None = None,
                      quarantine_path: str | None = None) -> DataFrame:
    """Store the pixels of all image files below ``folder``, and the files that do not decode in a table of their own.

    The second table (path, reason) goes to ``quarantine_path``.  Both have a default place in
    the session's output folder.  Every file is decoded once, about ``FILES_AT_ONCE`` files in a job.
    """
    out_path = out_path or output_path(spark, "image_pixels")
    names = list_files(spark, folder)
    jobs = names.count() // FILES_AT_ONCE + 1
    schema = "path string, width int, height int, channels int, pixels binary, file_bytes long"
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(out_path)
    for job in range(jobs):
        # Empty files have no image.
        some = names.where((F.pmod(F.xxhash64("path"), F.lit(jobs)) == job) & (F.col("length") > 0))
        paths = [r["path"] for r in some.select("path").toLocalIterator()]
        if paths:
            decode_image_files(spark, folder, paths).write.mode("append").parquet(out_path)
    pixels = spark.read.schema(schema).parquet(out_path)
    rejected = names.join(pixels.select("path"), "path", "left_anti") \
        .select("path", F.when(F.col("length") == 0, "empty file").otherwise("no readable image").alias("reason"))
    rejected.write.mode("overwrite").parquet(quarantine_path or output_path(spark, "image_quarantine"))
    return pixels
