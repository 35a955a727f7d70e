"""snapdiff: reconcile table snapshots at scale with PySpark.

Layers, from the bottom up:

- ``functions``: column expressions (comparable forms of values, null-aware
  row fingerprints, changed-column slots);
- ``operators``: DataFrame-to-DataFrame steps (exclusion and schema rules,
  the diff and its membership, aggregates, estimators, bisection, merging);
- ``sources``: reading datasets, discovering them under roots, writing
  samples, exports and versioned tables;
- ``plans``: verdicts for dataset pairs and reconciliation of whole roots;
- ``streaming``: the same results kept current while files arrive;
- ``jobs``: ready-made jobs over the ledger, partner, meter-reading and rate
  snapshots.

The main entry points are re-exported here; see the README for the model.
"""

from snapdiff.operators.columns import SchemaCheck, check_schemas, exclude_columns
from snapdiff.operators.diff import SchemaMismatch, diff, multiset_diff, prepare, row_membership
from snapdiff.operators.stats import comparison_counts, diff_type_counts, key_status
from snapdiff.options import DiffOptions
from snapdiff.plans.roots import RunSettings, compare_roots, discrepancy_report, invalid_datasets, parse_settings
from snapdiff.plans.verdict import Verdict, compare_pair
from snapdiff.sources.datasets import pair_datasets, read_dataset
from snapdiff.sources.sinks import sample_diff, write_diff_sample

__all__ = [
    "DiffOptions",
    "RunSettings",
    "SchemaCheck",
    "SchemaMismatch",
    "Verdict",
    "check_schemas",
    "compare_pair",
    "compare_roots",
    "comparison_counts",
    "diff",
    "diff_type_counts",
    "discrepancy_report",
    "exclude_columns",
    "invalid_datasets",
    "key_status",
    "multiset_diff",
    "pair_datasets",
    "parse_settings",
    "prepare",
    "read_dataset",
    "row_membership",
    "sample_diff",
    "write_diff_sample",
]
