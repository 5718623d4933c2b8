"""Connected components of a graph held as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.storage import discard, store


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in
    ``links`` (columns ``a`` and ``b``). Ids without links aren't listed.

    In each round every id takes the smallest component among its neighbours
    and then that of the component itself, so chains shorten by more than half.
    The minimum is combined before the shuffle, so an id with very many links
    doesn't load one task.
    """
    both = links.where("a <> b").select("a", "b")
    both = store(both.union(both.select("b", "a")).distinct(), "links")
    now = both.groupBy(F.col("a").alias("id")).agg(
        F.least(F.col("a"), F.min("b")).alias("component")
    )
    now = store(now, "components")
    while True:
        offered = both.join(now.withColumnRenamed("id", "b"), "b").select(
            F.col("a").alias("id"), "component"
        )
        near = offered.union(now).groupBy("id").agg(F.min("component").alias("component"))
        roots = now.select(F.col("id").alias("component"), F.col("component").alias("root"))
        new = store(
            near.join(roots, "component", "left").select(
                "id", F.least("component", F.coalesce("root", "component")).alias("component")
            ),
            "components",
        )
        settled = new.join(now, ["id", "component"], "left_anti").isEmpty()
        discard(now)
        now = new
        if settled:
            discard(both)
            return now
