"""Tables as tab-separated text, in the text format that PostgreSQL's COPY reads and writes.

Tabs, line breaks and backslashes within texts are escaped, so each line is
one record and files can be split anywhere. Null is ``\\N``, which no text is
written as.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL = r"\N"
#: What stands for each character after a backslash.
ESCAPES = {"\b": "b", "\f": "f", "\n": "n", "\r": "r", "\t": "t", "\v": "v"}


def _escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for sign, letter in ESCAPES.items():
        text = F.replace(text, F.lit(sign), F.lit(f"\\{letter}"))
    return text


def _plain(text: Column) -> Column:
    # Pairs of backslashes are marked first: what follows them is no escape.
    text = F.replace(text, F.lit("\\\\"), F.lit(r"\;"))
    for sign, letter in ESCAPES.items():
        text = F.replace(text, F.lit(f"\\{letter}"), F.lit(sign))
    return F.replace(text, F.lit(r"\;"), F.lit("\\"))


def write_delimited(table: DataFrame, path: str) -> None:
    """Write ``table``, whose columns must hold plain values, as text files at ``path``."""
    nested = [f.name for f in table.schema if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))]
    if nested:
        raise ValueError(f"columns that text can't hold: {', '.join(nested)}")
    columns = table.toDF(*[f"c{i}" for i in range(len(table.columns))])
    fields = [F.coalesce(_escaped(F.col(c).cast("string")), F.lit(NULL)) for c in columns.columns]
    columns.select(F.concat_ws("\t", *fields)).write.option("lineSep", "\n").text(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The records at ``path`` that fit ``schema``, and those that don't.

    A record is rejected if it has another number of fields, or one that isn't
    null and can't be read as its column's type. Rejected records have the same
    columns, null where unreadable, then ``line``, the record as delivered, and
    ``reason``. A bad record never stops the read.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.split("value", "\t", -1).alias("fields"))
    texts = [F.get("fields", F.lit(i)) for i in range(len(schema))]
    texts = [F.when(text != NULL, _plain(text)) for text in texts]
    typed = lines.select(
        "value", F.size("fields").alias("size"), *[t.alias(f"t{i}") for i, t in enumerate(texts)],
        *[t.try_cast(f.dataType).alias(f"c{i}") for i, (t, f) in enumerate(zip(texts, schema))],
    )
    unread = [
        F.when(F.col(f"t{i}").isNotNull() & F.col(f"c{i}").isNull(), F.lit(f"{f.name} is no {f.dataType.simpleString()}"))
        for i, f in enumerate(schema)
    ]
    count = F.when(F.col("size") != len(schema), F.format_string(f"%d fields instead of {len(schema)}", "size"))
    named = [F.col(f"c{i}").alias(f.name) for i, f in enumerate(schema)]
    records = typed.withColumn("reason", F.concat_ws("; ", count, *unread))
    return records.where("reason = ''").select(*named), records.where("reason != ''").select(*named, F.col("value").alias("line"), "reason")
