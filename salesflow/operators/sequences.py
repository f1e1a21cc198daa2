"""Skew-tolerant window functions.

A standard window sorts all rows of a key in one task. ``with_window_measures`` splits each key's
rows into blocks, usually by time, and evaluates the window within each block. One summary row per
block then propagates results across blocks, so no window partition holds more than one block of a
key, or one row for each of its blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)


@dataclass(frozen=True)
class BlockPartitioning:
    """Block id expressions (``parts``) and an optional partition count override (``tasks``)."""

    parts: list[Column]
    tasks: int | None = None


# An integer block id, or several compared lexicographically. An empty list disables splitting.
BlockSpec = Column | list[Column] | BlockPartitioning


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed block by block.

    ``over`` applies it to a column of rows or of block summaries, ``summarize`` aggregates a block
    given its row order, and ``combine`` merges the within-block and cross-block results.
    """

    value: str
    over: Callable[[str, WindowSpec], Column]
    summarize: Callable[[str, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous_non_null(value: str) -> WindowMeasure:
    """Return a measure for the last non-null value before the current row."""
    return WindowMeasure(
        value,
        over=lambda name, window: last(name, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarize=lambda name, order: max_by(name, when(isnotnull(name), order)),
        combine=coalesce,
    )


def next_non_null(value: str) -> WindowMeasure:
    """Return a measure for the first non-null value after the current row."""
    return WindowMeasure(
        value,
        over=lambda name, window: expr(f"lead({name}) IGNORE NULLS").over(window),
        summarize=lambda name, order: min_by(name, when(isnotnull(name), order)),
        combine=coalesce,
    )


def sum_before(value: str) -> WindowMeasure:
    """Return a measure for the running sum of the preceding rows, 0 for the first row."""
    return WindowMeasure(
        value,
        over=lambda name, window: F.sum(name).over(_preceding_rows_frame(window)),
        summarize=lambda name, _order: F.sum(name),
        combine=lambda in_block, cross_block: zeroifnull(in_block)
        + zeroifnull(cross_block),
    )


def max_before(value: str) -> WindowMeasure:
    """Return a measure for the running maximum of the preceding rows."""
    return WindowMeasure(
        value,
        over=lambda name, window: F.max(name).over(_preceding_rows_frame(window)),
        summarize=lambda name, _order: F.max(name),
        combine=greatest,
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    block: BlockSpec,
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over each key's rows in ascending ``order``.

    ``block`` must be non-decreasing in ``order``. Null keys are grouped like any other value.
    Measures can reference any non-key column. If they reference all of them, the within-block and
    cross-block steps share one shuffle and the input is computed only once.
    """
    non_key_cols = [name for name in rows.columns if name not in keys]
    value_exprs = [f"{measure.value} AS {name}" for name, measure in measures.items()]
    if not isinstance(block, BlockPartitioning):
        block = BlockPartitioning(block if isinstance(block, list) else [block])
    if not block.parts:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        measure_cols = (
            measure.combine(measure.over(name, key_window), lit(None)).alias(name)
            for name, measure in measures.items()
        )
        return rows.selectExpr("*", *value_exprs).select(
            *keys, *non_key_cols, *measure_cols
        )

    block_cols = {
        f"_block_{index}": zeroifnull(part) for index, part in enumerate(block.parts)
    }
    block_keys = [*block_cols, "_keys"]
    keyed = rows.withColumns(block_cols).select(
        *block_cols, struct(*keys).alias("_keys"), *non_key_cols
    )
    partitioned = (
        keyed.repartition(block.tasks, *block_keys)
        if block.tasks
        else keyed.repartition(*block_keys)
    )
    block_rows = partitioned.selectExpr("*", *value_exprs)
    in_block_window = Window.partitionBy(*block_keys).orderBy(*order)
    cross_block_window = Window.partitionBy("_keys").orderBy(*block_cols)

    in_block_cols = {}
    summary_cols = []
    cross_block_cols = []
    combined_cols = []
    for name, measure in measures.items():
        in_block_cols[name] = measure.over(name, in_block_window)
        summary_cols.append(measure.summarize(name, struct(*order)).alias(name))
        cross_block_cols.append(
            measure.over(name, cross_block_window).alias(f"_outside_{name}")
        )
        combined_cols.append(
            measure.combine(col(name), col(f"_outside_{name}")).alias(name)
        )

    cross_block_results = (
        block_rows.groupBy(*block_keys)
        .agg(*summary_cols)
        .select(*block_keys, *cross_block_cols)
    )
    joined = block_rows.withColumns(in_block_cols).join(
        cross_block_results.hint("merge"), block_keys, "left"
    )
    return joined.select("_keys.*", *non_key_cols, *combined_cols)


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], block: BlockSpec, order: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the key's preceding row, or null for its first row."""
    non_key_sql = ", ".join(name for name in rows.columns if name not in keys)
    return with_window_measures(
        rows, keys, block, order, previous=previous_non_null(f"struct({non_key_sql})")
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
