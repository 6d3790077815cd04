"""Additive two-way models fitted by penalised least squares, as Spark joins and sums.

Every observation belongs to one row key and one column key and is explained by one effect of each.
Observations are first summed per (row, column) pair, so the work grows with the pairs that met, and
neither the pairs nor the effects ever pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources.sinks import bucketed, checkpointed


def two_way_effects(
    cells: DataFrame, penalty: float, tolerance: float = 1e-13, max_iterations: int = 500
) -> tuple[DataFrame, DataFrame]:
    """(row effects, column effects), both as (key, effect, n): the unique effects that minimise the
    sum of (y - row effect - column effect)^2 plus ``penalty`` times the sum of their squares.

    ``cells`` has one row per pair: ``row``, ``col``, ``n`` observations and their ``total``.
    ``penalty`` must be above 0, which makes the solution unique.

    Column effects follow from row effects directly, so only the row effects are solved for, by
    conjugate gradients scaled by the diagonal. A step costs two joins with the cells, which are stored
    in buckets of either key, so that only sums per key are shuffled. Fails if the
    residual is not below ``tolerance`` of the first one after ``max_iterations`` steps.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    cells = cells.select("row", "col", F.col("n").cast("double").alias("n"), "total")
    with bucketed(cells, "row") as by_row, bucketed(cells, "col") as by_col:
        return _solved(by_row, by_col, penalty, tolerance, max_iterations)


def _solved(
    by_row: DataFrame, by_col: DataFrame, penalty: float, tolerance: float, max_iterations: int
) -> tuple[DataFrame, DataFrame]:
    """The effects, from the cells in buckets of their row and of their column."""
    cols = checkpointed(
        by_col.groupBy("col").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    col_weight = F.col("n") + F.lit(float(penalty))

    def across(rows: DataFrame) -> DataFrame:
        """Per row key: the sum over its cells of n times the column effects that ``rows`` (row, v) imply."""
        implied = by_row.join(rows, "row").groupBy("col").agg(F.sum(F.col("n") * F.col("v")).alias("pull"))
        implied = implied.join(cols.select("col", col_weight.alias("w")), "col").select("col", (F.col("pull") / F.col("w")).alias("u"))
        return by_col.join(implied, "col").groupBy("row").agg(F.sum(F.col("n") * F.col("u")).alias("back"))

    # Right-hand side: the rows' totals less what the columns alone explain.
    alone = cols.select("col", (F.col("total") / col_weight).alias("u"))
    explained = by_col.join(alone, "col").groupBy("row").agg(F.sum(F.col("n") * F.col("u")).alias("explained"))
    rows = by_row.groupBy("row").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    diagonal = F.col("n") + F.lit(float(penalty))
    state = rows.join(explained, "row").select(
        "row", "n", diagonal.alias("d"), F.lit(0.0).alias("x"), (F.col("total") - F.col("explained")).alias("r")
    )
    state = checkpointed(state.withColumn("p", F.col("r") / F.col("d")))
    first = None
    for _ in range(max_iterations):
        moved = across(state.select("row", F.col("p").alias("v")))
        stepped = checkpointed(state.join(moved, "row").withColumn("q", F.col("d") * F.col("p") - F.col("back")))
        sums = stepped.agg(
            F.sum(F.col("r") * F.col("r") / F.col("d")), F.sum(F.col("p") * F.col("q")),
            F.sum(F.col("r") * F.col("q") / F.col("d")), F.sum(F.col("q") * F.col("q") / F.col("d")),
        ).first()
        size, curve, mixed, turned = (v or 0.0 for v in sums)
        first = size if first is None else first
        if size <= first * tolerance**2 or curve == 0.0:
            break
        step = size / curve
        ahead = max(size - 2 * step * mixed + step * step * turned, 0.0) / size
        state = (
            stepped.select("row", "n", "d", "x", "r", "p", "q")
            .withColumn("x", F.col("x") + F.lit(step) * F.col("p"))
            .withColumn("r", F.col("r") - F.lit(step) * F.col("q"))
            .withColumn("p", F.col("r") / F.col("d") + F.lit(ahead) * F.col("p"))
            .drop("q")
        )
    else:
        raise RuntimeError(f"effects not found to {tolerance} within {max_iterations} steps")
    effects = state.select("row", "x")
    pull = by_row.join(effects, "row").groupBy("col").agg(F.sum(F.col("n") * F.col("x")).alias("pull"))
    columns = checkpointed(cols.join(pull, "col").select(
        F.col("col").alias("key"), ((F.col("total") - F.col("pull")) / col_weight).alias("effect"), F.col("n").cast("long").alias("n")
    ))
    return state.select(F.col("row").alias("key"), F.col("x").alias("effect"), F.col("n").cast("long").alias("n")), columns
