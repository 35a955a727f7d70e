"""Finding and reading the datasets under two snapshot roots.

A root is a folder whose direct child folders are datasets. A file belongs
to a dataset when it lies below such a folder and neither its own name nor
any folder between it and the root starts with ``_`` or ``.`` (markers,
hidden files, leftovers of unfinished writes). Files directly in a root
belong to no dataset.

The same rules apply to a file listing held as a table (``path, side,
size_bytes, modified_at``) and to a live listing of two roots, so discovery
is a DataFrame job either way.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = "path string, side string, size_bytes bigint, modified_at timestamp_ntz"

_ABSENT_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_dataset(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path`` with its partition columns, or ``None`` if absent.

    A missing folder, an empty one, or one holding only markers or hidden
    files is absent. Any other error (a corrupt file, for example) is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        condition = error.getCondition() or ""
        if any(code in condition or code in str(error) for code in _ABSENT_ERRORS):
            return None
        raise


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI Spark reports for files under it, ending in ``/``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/") + "/"


def list_root_files(spark: SparkSession, root: str, side: str) -> DataFrame:
    """Every file under ``root`` as a listing table, without reading file contents.

    Uses the ``binaryFile`` source with only its path, length and
    modification-time columns, so no file body is read; Spark lists large
    folder trees in parallel. Spark's listing already leaves out names
    starting with ``_`` or ``.``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(literal_path(root))
        .select("path", "length", "modificationTime")
    )
    return files.select(
        F.col("path"),
        F.lit(side).alias("side"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def _starts_hidden(name: Column) -> Column:
    return name.startswith("_") | name.startswith(".")


def literal_path(name: str) -> str:
    """A path escaped so that Spark's reader does not treat ``*?[]{}`` in it as a glob."""
    return "".join("\\" + ch if ch in "*?[]{}\\" else ch for ch in name)


def _is_partition(name: Column) -> Column:
    return name.startswith("_") & name.contains("=")


def classify_listing(listing: DataFrame, left_root: str, right_root: str, partitions: bool = False) -> DataFrame:
    """The listing with ``dataset`` and ``reason`` columns.

    ``reason`` is null for a data file, else the first that applies:
    ``loose`` (directly in a root, or outside it), ``temporary`` (the dataset
    folder or a folder below it starts with ``_`` or ``.``), ``hidden`` (name
    starts with ``.``) or ``marker`` (name starts with ``_``). ``dataset`` is
    the first path segment under the root, exact text. With ``partitions``, a
    folder ``_name=value`` below the dataset's is a partition, as Spark reads it.
    """
    left_root = left_root.rstrip("/") + "/"
    right_root = right_root.rstrip("/") + "/"
    root = F.when(F.col("side") == "left", F.lit(left_root)).otherwise(F.lit(right_root))
    inside = F.col("path").startswith(root)
    rel = F.when(inside, F.expr("substring(path, length(_root) + 1)"))
    framed = listing.withColumn("_root", root).withColumn("_rel", rel).withColumn("_parts", F.split("_rel", "/"))
    parts = F.col("_parts")
    n = F.size(parts)
    dataset = F.when(n >= 2, parts.getItem(0))
    name = F.element_at(parts, -1)
    folders = F.slice(parts, 1, F.greatest(n - 1, F.lit(1)))
    reason = (
        F.when(F.col("_rel").isNull() | (n < 2), F.lit("loose"))
        .when(_starts_hidden(dataset), F.lit("temporary"))
        .when(F.exists(folders, lambda x: _starts_hidden(x) & ~(F.lit(partitions) & _is_partition(x))), F.lit("temporary"))
        .when(name.startswith("."), F.lit("hidden"))
        .when(name.startswith("_"), F.lit("marker"))
    )
    return framed.withColumn("dataset", dataset).withColumn("reason", reason).drop("_root", "_rel", "_parts")


def data_files(listing: DataFrame, left_root: str, right_root: str, partitions: bool = False) -> DataFrame:
    """Only the data files of a listing, with their dataset."""
    return classify_listing(listing, left_root, right_root, partitions).where(F.col("reason").isNull())


def ignored_entries(listing: DataFrame, left_root: str, right_root: str) -> DataFrame:
    """Listing rows that are not data files: ``path, side, reason``."""
    c = classify_listing(listing, left_root, right_root)
    return c.where(F.col("reason").isNotNull()).select("path", "side", "reason")


def pair_datasets(listing: DataFrame, left_root: str, right_root: str) -> DataFrame:
    """One row per dataset with a data file on either side: ``dataset, in_left, in_right``.

    Names are exact text, so names differing only in case are different
    datasets.
    """
    files = data_files(listing, left_root, right_root)
    return files.groupBy("dataset").agg(
        F.max(F.col("side") == "left").alias("in_left"),
        F.max(F.col("side") == "right").alias("in_right"),
    )


def dataset_inventory(listing: DataFrame, left_root: str, right_root: str) -> DataFrame:
    """Per dataset: data file count, bytes and latest modification on each side."""
    files = data_files(listing, left_root, right_root)
    is_left, is_right = F.col("side") == "left", F.col("side") == "right"
    return files.groupBy("dataset").agg(
        F.count(F.when(is_left, 1)).alias("left_files"),
        F.count(F.when(is_right, 1)).alias("right_files"),
        F.coalesce(F.sum(F.when(is_left, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("left_bytes"),
        F.coalesce(F.sum(F.when(is_right, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("right_bytes"),
        F.max(F.when(is_left, F.col("modified_at"))).alias("left_latest"),
        F.max(F.when(is_right, F.col("modified_at"))).alias("right_latest"),
    )


def list_roots(spark: SparkSession, left_root: str, right_root: str) -> tuple[DataFrame, str, str]:
    """A live listing of both roots and the qualified roots it is relative to."""
    lq, rq = qualified(spark, left_root), qualified(spark, right_root)
    listing = list_root_files(spark, left_root, "left").unionByName(list_root_files(spark, right_root, "right"))
    return listing, lq, rq
