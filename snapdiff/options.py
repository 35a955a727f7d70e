"""Names and labels of the diff table, chosen by the caller."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DiffOptions:
    """Output names of a diff.

    A diff row carries a label column, a changed-columns column, the key
    columns and, per value column ``x``, ``<left_prefix>_x`` and
    ``<right_prefix>_x``.
    """

    diff_type_column: str = "diff_type"
    changed_columns_column: str = "changed_columns"
    left_prefix: str = "left"
    right_prefix: str = "right"
    insert_label: str = "I"
    delete_label: str = "D"
    change_label: str = "C"
    separator: str = "::"

    def left_name(self, column: str) -> str:
        return f"{self.left_prefix}_{column}"

    def right_name(self, column: str) -> str:
        return f"{self.right_prefix}_{column}"


DEFAULT_OPTIONS = DiffOptions()
