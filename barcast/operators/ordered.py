"""Ordered scans per key that stay balanced when one key is huge.

A window ``partitionBy(symbol).orderBy(time)`` puts every row of a symbol in
one task, so a symbol holding a third of the data becomes a third of the job
in a single task. These helpers split each key into chunks (days of bar
time), run the window per ``(key, chunk)``, and carry values across chunk
boundaries through a small per-chunk summary table (one row per key and
chunk) whose own window is tiny. Results equal the one-partition window.

The summary is joined back without a broadcast hint: it comes from the big
input, so counting it up front would run the whole upstream plan twice.
Adaptive execution measures its shuffle output at run time and broadcasts it
when it is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``, else
keeps a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keyed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with non-null keys and chunk. Stating this filter up front keeps
    the windowed rows and their per-chunk summary on one identical exchange
    (the optimizer would otherwise infer it for the join side only, and the
    shuffle could not be reused)."""
    cond = F.col("_chunk").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def neighbour_value(df: DataFrame, keys: Sequence[str], chunk: Column,
                    order: Sequence[Column], value: Column, out: str,
                    direction: str = "previous") -> DataFrame:
    """Add ``out``: ``value`` of the previous (or next) row of the same key
    in ``order``, across chunk boundaries and gaps.

    ``order`` must be a total order within a key (end it with a unique
    column), and ``chunk`` must be non-decreasing in that order. Rows with a
    null key or chunk are left out. The input is scanned and shuffled once:
    the per-chunk summary is taken from the windowed rows (each chunk's last
    or first row), so it shares their exchange.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    keys = list(keys)
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    first_row = F.row_number().over(within) == 1
    last_row = F.lead(F.lit(1)).over(within).isNull()
    staged = _keyed(df.withColumn("_chunk", chunk), keys).withColumn("_val", value)
    if direction == "previous":
        staged = staged.withColumns({"_near": F.lag("_val").over(within),
                                     "_edge": first_row, "_give": last_row})
        carry = F.lag("_val")
    else:
        staged = staged.withColumns({"_near": F.lead("_val").over(within),
                                     "_edge": last_row, "_give": first_row})
        carry = F.lead("_val")
    summary = (staged.where(F.col("_give")).select(*keys, "_chunk", "_val")
               .withColumn("_carry", carry.over(Window.partitionBy(*keys).orderBy("_chunk")))
               .select(*keys, "_chunk", "_carry"))
    joined = staged.join(summary, [*keys, "_chunk"], "left")
    return (joined.withColumn(out, F.when(F.col("_edge"), F.col("_carry")).otherwise(F.col("_near")))
            .drop("_chunk", "_val", "_near", "_edge", "_give", "_carry"))


def rows_after(df: DataFrame, keys: Sequence[str], chunk: Column, order: Sequence[Column],
               out: str, total: str) -> DataFrame:
    """Add ``out``, how many rows of the same key follow each row in ``order``, and
    ``total``, how many the key has. ``chunk`` and null keys are as in
    :func:`neighbour_value`."""
    keys = list(keys)
    staged = _keyed(df.withColumn("_chunk", chunk), keys)
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    staged = staged.withColumn("_place", F.row_number().over(within))
    from_here = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(0, Window.unboundedFollowing)
    chunks = (staged.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
              .select(*keys, "_chunk", F.sum("_n").over(from_here).alias("_left"),
                      F.sum("_n").over(Window.partitionBy(*keys)).alias(total)))
    joined = staged.join(chunks, [*keys, "_chunk"])
    return joined.withColumn(out, F.col("_left") - F.col("_place")).drop("_chunk", "_place", "_left")


def nearest_known(df: DataFrame, keys: Sequence[str], chunk: Column, position: str,
                  values: Sequence[str]) -> DataFrame:
    """For each column ``v`` in ``values`` add ``_v_prev_pos/_v_prev_val``
    and ``_v_next_pos/_v_next_val``: the nearest rows of the same key before
    and after each row (by the unique numeric ``position``) whose ``v`` is
    not null. All columns share one window pass, one per-chunk summary and
    one join. Rows with a null key or chunk are left out."""
    keys = list(keys)
    staged = _keyed(df.withColumn("_chunk", chunk), keys)
    # Both searches use frames that grow from the partition start (computed
    # incrementally); a frame reaching to the partition end would be
    # re-aggregated for every row.
    before = (Window.partitionBy(*keys, "_chunk").orderBy(position)
              .rowsBetween(Window.unboundedPreceding, -1))
    after = (Window.partitionBy(*keys, "_chunk").orderBy(F.col(position).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    cw = Window.partitionBy(*keys).orderBy("_chunk")
    cw_desc = Window.partitionBy(*keys).orderBy(F.col("_chunk").desc())
    summaries, carries, finals = [], [], []
    for v in values:
        known = F.when(F.col(v).isNotNull(), F.struct(F.col(position).alias("p"), F.col(v).alias("v")))
        staged = (staged.withColumn(f"_k_{v}", known)
                  .withColumn(f"_pin_{v}", F.last(f"_k_{v}", ignorenulls=True).over(before))
                  .withColumn(f"_nin_{v}", F.last(f"_k_{v}", ignorenulls=True).over(after)))
        order = F.when(F.col(f"_k_{v}").isNotNull(), F.col(position))
        summaries += [F.max_by(f"_k_{v}", order).alias(f"_last_{v}"),
                      F.min_by(f"_k_{v}", order).alias(f"_first_{v}")]
        carries += [F.last(f"_last_{v}", ignorenulls=True)
                    .over(cw.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_pc_{v}"),
                    F.last(f"_first_{v}", ignorenulls=True)
                    .over(cw_desc.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_nc_{v}")]
    per_chunk = staged.groupBy(*keys, "_chunk").agg(*summaries).select(*keys, "_chunk", *carries)
    joined = staged.join(per_chunk, [*keys, "_chunk"], "left")
    for v in values:
        prev = F.coalesce(F.col(f"_pin_{v}"), F.col(f"_pc_{v}"))
        nxt = F.coalesce(F.col(f"_nin_{v}"), F.col(f"_nc_{v}"))
        joined = joined.withColumns({
            f"_{v}_prev_pos": prev.getField("p"), f"_{v}_prev_val": prev.getField("v"),
            f"_{v}_next_pos": nxt.getField("p"), f"_{v}_next_val": nxt.getField("v")})
        finals += [f"_k_{v}", f"_pin_{v}", f"_nin_{v}", f"_pc_{v}", f"_nc_{v}"]
    return joined.drop("_chunk", *finals)


def running_max_before(df: DataFrame, order_col: str, value: str, out: str,
                       chunk_size: int = 250_000) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over rows with a smaller
    ``order_col`` (a unique long), over the whole table.

    A global running maximum would need one task for the whole table; this
    splits ``order_col`` into ranges of ``chunk_size``, takes a running max
    per range, and adds the maximum of all earlier ranges from a per-range
    summary (one row per range).
    """
    chunk = F.floor(F.col(order_col) / F.lit(chunk_size))
    w = Window.partitionBy("_chunk").orderBy(order_col)
    staged = (df.withColumn("_chunk", chunk).where(F.col("_chunk").isNotNull())
              .withColumn("_in", F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("_tail", F.lead(F.lit(1)).over(w).isNull()))
    # Each range's maximum comes from its last windowed row, so the summary
    # shares the rows' shuffle instead of scanning the input again.
    per_chunk = (staged.where(F.col("_tail"))
                 .select("_chunk", F.greatest("_in", value).alias("_chunk_max"))
                 .withColumn("_before", F.max("_chunk_max").over(
                     Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))))
    joined = staged.join(per_chunk.select("_chunk", "_before"), "_chunk", "left")
    return (joined.withColumn(out, F.greatest("_in", "_before"))
            .drop("_chunk", "_in", "_before", "_tail"))
