"""Aggregate child rows into sorted arrays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    isnull,
    sort_array,
    struct,
)

from mergewright.operators.ordering import with_row_number


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    output_column: str,
    order: Sequence[str],
) -> DataFrame:
    """Add an array of each parent's child rows, without `key`, sorted ascending by `order` with nulls last.

    Parents without children get an empty array, and orphaned children are dropped. Each array is stored in
    a single row, so it must fit in a task's memory; `paginate_children` has no such limit.
    """
    element = struct(*(column for column in children.columns if column != key))
    sort_key = [expr for column in order for expr in (isnull(column), col(column))]
    sorted_elements = sort_array(
        collect_list(struct(*sort_key, element.alias("element")))
    )["element"]
    child_arrays = (
        children.join(parents.select(key), key, "left_semi")
        .groupBy(key)
        .agg(sorted_elements.alias(output_column))
    )
    return parents.join(child_arrays, key, "left").withColumn(
        output_column, coalesce(output_column, array())
    )


def paginate_children(
    children: DataFrame,
    key: str,
    output_column: str,
    order: Sequence[str],
    page_size: int,
) -> DataFrame:
    """Collect children as in `nest_children`, with one row per 1-based ``page`` of up to `page_size` elements.

    Pages are distributed across tasks, so no task has to hold all the children of a large parent.
    """
    element = struct(*(column for column in children.columns if column != key))
    sort_order = [asc_nulls_last(column) for column in order]
    numbered = with_row_number(
        children.filter(col(key).isNotNull()),
        sort_order,
        "_index",
        within=[key],
        start=0,
    )
    sorted_elements = sort_array(
        collect_list(struct("_index", element.alias("element")))
    )["element"]
    return numbered.groupBy(
        key, F.expr(f"_index div {page_size} + 1").alias("page")
    ).agg(sorted_elements.alias(output_column))
