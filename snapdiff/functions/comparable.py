"""Column expressions that make two snapshots comparable value by value.

Everything here builds Catalyst expressions; nothing runs in Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ATOMIC_NON_STRING = (
    T.NumericType,
    T.DateType,
    T.TimestampType,
    T.TimestampNTZType,
    T.BooleanType,
)


def is_map(dtype: T.DataType) -> bool:
    """True for a map type, which Spark can neither group nor compare."""
    return isinstance(dtype, T.MapType)


def comparable_form(column: Column, dtype: T.DataType) -> Column:
    """A form of ``column`` that set operations and ``<=>`` accept.

    Spark cannot group, join or compare map values. A top-level map is
    replaced by its entries sorted by key, so two maps with the same entries
    in another order become equal. Other types are returned unchanged.
    """
    if is_map(dtype):
        return F.array_sort(F.map_entries(column))
    return column


def string_alignment(left: T.DataType, right: T.DataType) -> T.DataType | None:
    """The type both sides are cast to before a union, if Spark must not pick it.

    With ANSI mode Spark would cast a string to the other side's number, date
    or timestamp, so ``'01'`` would equal ``1`` and ``'x'`` would fail the
    job. A string against any other atomic type is therefore compared as text.
    Every other pair is left to Spark's own widening (int to bigint, decimal
    scales, float to double).
    """
    if left == right:
        return None
    if isinstance(left, T.StringType) and isinstance(right, _ATOMIC_NON_STRING):
        return T.StringType()
    if isinstance(right, T.StringType) and isinstance(left, _ATOMIC_NON_STRING):
        return T.StringType()
    return None


def same_value(left: Column, right: Column) -> Column:
    """Null-safe equality: null equals null, NaN equals NaN, -0.0 equals 0.0."""
    return left.eqNullSafe(right)


def changed_columns(
    pairs: Sequence[tuple[Column, Column]], names: Sequence[str], separator: str
) -> Column:
    """One slot per value column, holding its name if the two sides differ.

    Slots are joined by ``separator``; an unchanged column leaves its slot
    empty, so with columns ``a, b, c`` and only ``b`` changed the result is
    ``::b::``. Without value columns the result is the empty string.
    """
    if not names:
        return F.lit("")
    slots = [
        F.when(same_value(lc, rc), F.lit("")).otherwise(F.lit(name))
        for (lc, rc), name in zip(pairs, names)
    ]
    return F.concat_ws(separator, *slots)


def _normalized_float(column: Column) -> Column:
    # NaN and -0.0 have several bit patterns; fold them so equal values hash alike.
    return F.when(F.isnan(column), F.lit(float("nan"))).when(
        column == 0, F.lit(0.0)
    ).otherwise(column.cast(T.DoubleType()))


def null_aware(column: Column, dtype: T.DataType) -> Column:
    """A value whose hash tells where nulls are, at every nesting level.

    Spark's hash functions skip null inputs, so ``(null, 5)`` and
    ``(5, null)`` would hash alike, as would ``[null, 'a']`` and
    ``['a', null]``. Pairing every value with its null flag removes that
    blind spot; floats are normalised so that equal values hash alike.
    """
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        inner = _normalized_float(column)
    elif isinstance(dtype, T.ArrayType):
        inner = F.transform(column, lambda x: null_aware(x, dtype.elementType))
    elif isinstance(dtype, T.StructType):
        inner = F.struct(
            *[
                null_aware(column.getField(f.name), f.dataType).alias(f"f{i}")
                for i, f in enumerate(dtype.fields)
            ]
        )
    elif isinstance(dtype, T.MapType):
        entries = T.ArrayType(
            T.StructType(
                [
                    T.StructField("key", dtype.keyType),
                    T.StructField("value", dtype.valueType),
                ]
            )
        )
        return null_aware(comparable_form(column, dtype), entries)
    else:
        inner = column
    return F.struct(inner.alias("v"), column.isNull().alias("n"))


def row_fingerprint(columns: Sequence[Column], dtypes: Sequence[T.DataType]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row, equal for equal rows.

    Used to compare groups of rows by a short summary instead of by value.
    """
    parts = [null_aware(c, t) for c, t in zip(columns, dtypes)]
    first = F.xxhash64(*parts)
    second = F.xxhash64(F.lit("second"), *parts)
    return first, second
