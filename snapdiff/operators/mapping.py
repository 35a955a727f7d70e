"""Finding which columns of two tables hold the same data, whatever they are called.

Every distinct value is looked up once, together with all columns of either
side that hold it. So all pairs of columns are compared in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.comparable import row_fingerprint


def _values(table: DataFrame, side: str) -> DataFrame:
    """The non-null values of all columns: their type, two hashes, and the side and place of the column."""
    fields = table.toDF(*[f"c{i}" for i in range(len(table.columns))])
    entries = []
    for i, field in enumerate(table.schema):
        whole = isinstance(field.dataType, T.IntegerType)
        dtype = T.LongType() if whole else field.dataType
        value = fields[f"c{i}"].cast(dtype) if whole else fields[f"c{i}"]
        first, second = row_fingerprint([value], [dtype])
        entries.append(F.when(value.isNotNull(), F.struct(
            F.lit(dtype.simpleString()).alias("type"), first.alias("a"), second.alias("b"),
            F.struct(F.lit(side).alias("side"), F.lit(i).alias("place")).alias("column"),
        )))
    return fields.select(F.explode(F.array(*entries)).alias("v")).where("v is not null").select("v.*")


def shared_values(left: DataFrame, right: DataFrame) -> DataFrame:
    """How many distinct values columns hold: ``l`` and ``r`` are places, null for a count of the other column alone."""
    holders = _values(left, "l").unionByName(_values(right, "r")).groupBy("type", "a", "b").agg(
        F.collect_set("column").alias("columns")
    )

    def of_side(side: str):
        places = F.transform(F.filter("columns", lambda c: c["side"] == side), lambda c: c["place"])
        return F.concat(F.array(F.lit(None).cast("int")), places)

    return (
        holders.select(F.explode(of_side("l")).alias("l"), of_side("r").alias("rs"))
        .select("l", F.explode("rs").alias("r")).where("l is not null or r is not null")
        .groupBy("l", "r").agg(F.count("*").alias("n"))
    )


def column_mapping(left: DataFrame, right: DataFrame) -> DataFrame:
    """For each column of ``left``, the column of ``right`` whose values overlap most with its own.

    Only columns of one type are compared, int and bigint counting as one.
    ``common_values`` counts the distinct non-null values found in both columns,
    ``overlap`` is their share of the values found in either; ties go to the
    first column of ``right``. A column without a counterpart has null instead,
    and a row with a null ``left_column`` follows for each column of ``right``
    that none was mapped to. Names play no part.
    """
    spark = left.sparkSession
    counts = shared_values(left, right)
    single_l = counts.where("r is null").select("l", F.col("n").alias("l_n"))
    single_r = counts.where("l is null").select("r", F.col("n").alias("r_n"))
    pairs = counts.where("l is not null and r is not null").join(single_l, "l").join(single_r, "r").withColumn(
        "overlap", F.col("n") / (F.col("l_n") + F.col("r_n") - F.col("n"))
    )
    best = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("l").orderBy(F.desc("overlap"), "r"))).where("rank = 1")
    names = [
        spark.createDataFrame([(i, name) for i, name in enumerate(table.columns)], f"{side} int, {side}_name string")
        for table, side in ((left, "l"), (right, "r"))
    ]
    mapped = names[0].join(best.select("l", "r", "n", "overlap"), "l", "left").join(names[1], "r", "full")
    return mapped.select(
        F.col("l_name").alias("left_column"), F.col("r_name").alias("right_column"),
        F.coalesce("n", F.lit(0)).cast("long").alias("common_values"), "overlap",
    )
