"""Connected components of links too many for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.session import saved


def local_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number in each component of ``count`` points with links between ``a`` and ``b``."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for ``links`` (a, b); roots have no row.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours, then its smaller ones, to the smallest it knows. Links only
    ever shrink to stars, so no step writes more rows than the links have.
    """
    edges = saved(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links"
    )
    state = None
    while (found := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != state:
        state = found
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = saved(small.filter("a != b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
