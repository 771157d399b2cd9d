"""Connected components of links between ids, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pipecleaner.session import materialize


def _written(rows: DataFrame, open_row: Column) -> tuple[DataFrame, bool]:
    """``rows`` from a written copy, and whether ``open_row`` holds for any: seen while writing, without further jobs."""
    seen = Observation()
    copy = materialize(rows.observe(seen, F.max(open_row).alias("open")))
    return copy, bool(seen.get.get("open"))


def _to_the_top(parent: DataFrame) -> DataFrame:
    """``id, root`` with each id's last ancestor; each round halves the way, so n steps take log n rounds."""
    while True:
        above = parent.select(F.col("id").alias("root"), F.col("root").alias("above"))
        moved = (F.col("above") != F.col("root")).alias("moved")
        hopped, any_moved = _written(parent.join(above, "root").select("id", F.col("above").alias("root"), moved), F.col("moved"))
        parent = hopped.drop("moved")
        if not any_moved:
            return parent


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) for every id in ``links(a, b)``.

    Each round sends every id to its smallest neighbour, follows these steps to their end, and
    merges what meets there.  At least half of the ids left merge in a round; a chain takes one.
    """
    both_ways = links.select("a", "b").union(links.select("b", "a"))
    edges, any_left = _written(both_ways.where("a != b").distinct(), F.lit(True))
    found = None
    while any_left:
        parent = _to_the_top(materialize(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")).toDF("id", "root")))
        to = lambda column: parent.select(F.col("id").alias(column), F.col("root").alias(f"{column}_root"))
        if found is None:
            found = parent.toDF("id", "component")
        else:
            root = F.coalesce("component_root", "component").alias("component")
            found = materialize(found.join(to("component"), "component", "left").select("id", root))
        merged = edges.join(to("a"), "a").join(to("b"), "b")
        between = merged.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).where("a != b").distinct()
        edges, any_left = _written(between, F.lit(True))
    return edges.toDF("id", "component") if found is None else found
