"""Building blocks shared by the transforms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row that is greatest in ``order``.

    The winner replaces the whole row, nulls included.  ``max_by`` is a
    declarative aggregate, so Spark combines partial winners before the
    shuffle and a hot key costs one row per map task.
    """
    winner = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(*keys).agg(winner.alias("_w")).select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def null_safe_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond


def sequence_positions(df: DataFrame, keys: Sequence[str], chunk: Column, order: Sequence[str],
                       name: str = "_pos") -> DataFrame:
    """Number each key's rows 0, 1, 2 ... in ``order`` without one task holding a whole key.

    Rows are counted per (key, chunk), where ``chunk`` is a coarse column that
    increases with ``order`` (a day, say), a running sum over those counts
    gives each chunk's first position, and a window over (key, chunk) numbers
    the rows inside it.  Only the per-chunk counts are ever grouped by key
    alone.  A batch input is checkpointed first (a reliable checkpoint in
    the shared checkpoint folder), so the rows are computed once although
    they are read twice.  Spark takes checkpointed rows for far fewer than
    they are, so the join is a merge join: it never sends them through the
    driver, and the window after it uses the same shuffle.
    """
    if not df.isStreaming:
        df = df.checkpoint()
    chunked = df.withColumn("_chunk", chunk)
    counts = chunked.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    return (chunked.hint("merge").join(starts, [*keys, "_chunk"])
            .withColumn(name, F.col("_start") + F.row_number().over(within) - 1)
            .drop("_chunk", "_start"))


def with_predecessors(df: DataFrame, keys: Sequence[str], chunk: Column, order: Sequence[str],
                      reach: int, block: int = 4096) -> DataFrame:
    """Lay out each key's rows so that a window sees every row's ``reach`` predecessors.

    Rows are numbered per key (``_pos``) and cut into blocks of ``block``
    consecutive rows; the last ``reach`` rows of each block are copied into
    the next block with ``_copy`` true.  A window over (key, ``_block``)
    ordered by ``_pos`` then sees, for every original row, the rows before it
    exactly as a window over the whole key would, while no task holds more
    than ``block + reach`` rows of a key.  Filter out ``_copy`` rows after the
    window.
    """
    if reach >= block:
        raise ValueError("reach must be smaller than block")
    numbered = sequence_positions(df, keys, chunk, order)
    home = F.floor(F.col("_pos") / block)
    spills = (F.col("_pos") % block) >= (block - reach)
    targets = F.when(spills, F.array(F.struct(home.alias("b"), F.lit(False).alias("c")),
                                     F.struct((home + 1).alias("b"), F.lit(True).alias("c"))))\
        .otherwise(F.array(F.struct(home.alias("b"), F.lit(False).alias("c"))))
    return (numbered.withColumn("_t", F.explode(targets))
            .withColumn("_block", F.col("_t.b")).withColumn("_copy", F.col("_t.c")).drop("_t"))
