"""Reconciling a snapshot that was delivered as text with its stored original."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.diff import diff
from snapdiff.options import DEFAULT_OPTIONS, DiffOptions
from snapdiff.sources.delimited import read_delimited


def compare_delivery(
    spark: SparkSession, original: DataFrame, path: str, rejected: str, options: DiffOptions = DEFAULT_OPTIONS, reject_label: str = "R"
) -> DataFrame:
    """Whole-row diff of ``original`` and the delimited text at ``path``, read by the original's types.

    Records that can't be read are stored as a table at ``rejected``, as
    delivered and with the reason, and appear once each with ``reject_label`` and
    nulls for the unreadable fields. Only the others are compared.
    """
    accepted, refused = read_delimited(spark, path, original.schema)
    refused.write.parquet(rejected)
    stored = spark.read.schema(refused.schema).parquet(rejected)
    labelled = stored.select(F.lit(reject_label).alias(options.diff_type_column), *stored.columns[:-2]).distinct()
    return diff(original, accepted, options=options).drop(options.changed_columns_column).union(labelled)
