"""Row numbering and lag/lead lookups for window partitions too large for one task.

A plain window sorts all rows of a key in one task. These operators split each key's rows into
slices, apply the window within each slice, and combine the results using a summary with one row
per slice. ``slice_by`` must be non-decreasing in ``order``, such as a timestamp truncated to the
minute or a code prefix. The input is read twice, so stage it if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickmart.operators.rows import SortOrder, null_safe_join


def with_row_number(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    output_col: str,
) -> DataFrame:
    """Add consecutive row numbers per key, starting from 1."""
    sliced = df.withColumn("_slice", slice_by)
    slice_key = [*key, "_slice"]
    row_offset = F.coalesce(
        F.sum("count").over(_preceding_rows_window(key, ["_slice"])), F.lit(0)
    )
    offsets = (
        sliced.groupBy(*slice_key)
        .count()
        .select(*slice_key, row_offset.alias("_offset"))
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(*slice_key).orderBy(*order)
    )
    return (
        null_safe_join(
            sliced.withColumn(output_col, slice_row_number), offsets, slice_key
        )
        .withColumn(output_col, F.col(output_col) + F.col("_offset"))
        .drop("_slice", "_offset")
    )


def with_adjacent_values(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    value: Column,
) -> DataFrame:
    """Add ``before`` and ``after``: the previous and next non-null ``value`` for each row.

    A direction that the caller does not select is pruned from the plan.
    """
    sliced = df.withColumns({"_slice": slice_by, "_value": value})
    slice_key = [*key, "_slice"]
    sort_key = F.when(F.col("_value").isNotNull(), F.struct(*order))
    boundary_values = sliced.groupBy(*slice_key).agg(
        F.max_by("_value", sort_key).alias("_last"),
        F.min_by("_value", sort_key).alias("_first"),
    )
    across_slices = boundary_values.select(
        *slice_key,
        _previous_non_null("_last", key, ["_slice"]).alias("_before"),
        _previous_non_null("_first", key, [F.desc("_slice")]).alias("_after"),
    )
    within_slice = sliced.withColumns(
        {
            "before": _previous_non_null("_value", slice_key, order),
            "after": _previous_non_null(
                "_value", slice_key, [F.desc(name) for name in order]
            ),
        }
    )
    adjacent_values = {
        side: F.coalesce(side, f"_{side}") for side in ("before", "after")
    }
    joined = null_safe_join(within_slice, across_slices, slice_key).withColumns(
        adjacent_values
    )
    return joined.drop("_slice", "_value", "_before", "_after")


def _preceding_rows_window(key: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _previous_non_null(column: str, key: Sequence[str], order: SortOrder) -> Column:
    return F.last(column, ignorenulls=True).over(_preceding_rows_window(key, order))
