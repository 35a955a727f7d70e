"""Discovery jobs over the recorded file listing of two snapshot roots (``root_listing``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapdiff.jobs.tables import read_table
from snapdiff.sources import datasets

# The two snapshot roots the recorded listing was taken from.
SNAPSHOT_LEFT_ROOT = "hdfs://nn-lake.corp.example:8020/warehouse/snapshots/2026-06-30/"
SNAPSHOT_RIGHT_ROOT = "hdfs://nn-lake.corp.example:8020/warehouse/snapshots/2026-07-01/"


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "root_listing")


def pair_root_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets under the two roots, paired by folder name."""
    return datasets.pair_datasets(_listing(spark, tables_dir), SNAPSHOT_LEFT_ROOT, SNAPSHOT_RIGHT_ROOT)


def dataset_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files, bytes and latest change per dataset and side."""
    return datasets.dataset_inventory(_listing(spark, tables_dir), SNAPSHOT_LEFT_ROOT, SNAPSHOT_RIGHT_ROOT)


def ignored_listing_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files a root reconciliation skips, with the reason."""
    return datasets.ignored_entries(_listing(spark, tables_dir), SNAPSHOT_LEFT_ROOT, SNAPSHOT_RIGHT_ROOT)


# Reference SQL (DuckDB) for the jobs above, over the view root_listing.

_CLASSIFIED_LISTING_SQL = f"""
WITH r AS (
  SELECT path, side, size_bytes, modified_at,
         CASE WHEN side = 'left' THEN '{SNAPSHOT_LEFT_ROOT}' ELSE '{SNAPSHOT_RIGHT_ROOT}' END AS root
  FROM root_listing),
p AS (
  SELECT *, CASE WHEN starts_with(path, root) THEN string_split(substr(path, length(root) + 1), '/') END AS parts
  FROM r),
c AS (
  SELECT *,
    CASE WHEN parts IS NULL OR len(parts) < 2 THEN 'loose'
         WHEN len(list_filter(parts[1:len(parts) - 1], lambda x: starts_with(x, '_') OR starts_with(x, '.'))) > 0 THEN 'temporary'
         WHEN starts_with(parts[len(parts)], '.') THEN 'hidden'
         WHEN starts_with(parts[len(parts)], '_') THEN 'marker'
    END AS reason,
    CASE WHEN len(parts) >= 2 THEN parts[1] END AS dataset
  FROM p)
"""

PAIR_ROOT_DATASETS_SQL = _CLASSIFIED_LISTING_SQL + """
SELECT dataset, bool_or(side = 'left') AS in_left, bool_or(side = 'right') AS in_right
FROM c WHERE reason IS NULL GROUP BY dataset
"""

DATASET_INVENTORY_SQL = _CLASSIFIED_LISTING_SQL + """
SELECT dataset,
       count(*) FILTER (WHERE side = 'left') AS left_files, count(*) FILTER (WHERE side = 'right') AS right_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE side = 'left'), 0) AS BIGINT) AS left_bytes,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE side = 'right'), 0) AS BIGINT) AS right_bytes,
       max(modified_at) FILTER (WHERE side = 'left') AS left_latest,
       max(modified_at) FILTER (WHERE side = 'right') AS right_latest
FROM c WHERE reason IS NULL GROUP BY dataset
"""

IGNORED_LISTING_ENTRIES_SQL = _CLASSIFIED_LISTING_SQL + "SELECT path, side, reason FROM c WHERE reason IS NOT NULL"
