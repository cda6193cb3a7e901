"""Connected components, inside one array and over a distributed table of links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import new_work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared working folder and read it back, which cuts lineage."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of n nodes reaches by the links a - b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _tied_in_batches(batches):
    """Tie every node to the smallest one that the links of its batch reach."""
    for batch in batches:
        nodes, at = np.unique(np.concatenate([c.to_numpy() for c in batch.columns]), return_inverse=True)
        root = local_components(len(nodes), at[:batch.num_rows], at[batch.num_rows:])
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])],
                                         names=["a", "b"])


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest of them.

    ``links`` lead from larger to smaller nodes, and so do the results, which may repeat.
    """
    ends = links.select("a", "b")
    if large:
        ends = ends.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = ends.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    tied = ends.join(low, "a")
    if large:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    # The link to the smallest neighbour stays and ties the node itself.
    return tied.select(F.when(F.col("b") > F.col("low"), F.col("b")).otherwise(F.col("a")).alias("a"),
                       F.col("low").alias("b"))


def _all_stars(links: DataFrame) -> bool:
    """Whether every ``a`` has one link only, to a ``b`` that is no ``a`` itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.where("up > 1 OR (up = 1 AND down = 1)").agg(F.count("*")).first()[0] == 0


def component_links(links: DataFrame) -> DataFrame:
    """Components of the links ``a`` - ``b`` (long) as links from each node to the smallest
    node it reaches; that node itself has none.

    Alternates between tying larger neighbours and smaller neighbours to the local minimum
    until every component is a star; links that are stars from the start need no pass.  The
    number of passes grows with the logarithm of a component's size.  Links that hold a null
    and links of a node with itself are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    # A node's links lie together here, which joins most groups before the first pass.
    links = staged(links.repartition("a").sortWithinPartitions("a")
                   .mapInArrow(_tied_in_batches, "a long, b long").distinct(), "links")
    while not _all_stars(links):
        links = staged(_star(_star(links, True), False).distinct(), "links")
    return links


def connected_components(links: DataFrame) -> DataFrame:
    """Each node of the links ``a`` - ``b`` (long) with the smallest node it reaches, as
    ``node`` and ``component``; see ``component_links``.
    """
    links = component_links(links)
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
