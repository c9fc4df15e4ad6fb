"""FIFO matching of two lists of quantities without a cross join."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.operators.ordered import running


def match_fifo(
    entries: DataFrame,
    group_cols: Sequence[str],
    scan: Callable[..., DataFrame] = running,
) -> DataFrame:
    """Match each group's left and right entries by intersecting their cumulative quantity ranges.

    `entries` has `group_cols`, `is_left`, an `item` that identifies and orders an entry within
    its side, and a positive `quantity`. The result has `left_item`, `right_item`, the matched
    `quantity`, and `matched_before`, the quantity matched by earlier rows of the group. Each group
    produces fewer rows than it has entries; unmatched quantity on either side is omitted.

    `scan` may be `running_in_small_groups` when every group is known to be small.
    """
    intervals = scan(
        entries, [*group_cols, "is_left"], ["item"], sums={"ends": col("quantity")}
    )
    intervals = intervals.selectExpr(
        *group_cols, "is_left", "item", "ends", "ends - quantity AS starts"
    )
    # Every overlap begins at an interval start and involves the latest interval on each side.
    latest_by_side = {
        "on_left": expr("if(is_left, struct(ends, item), NULL)"),
        "on_right": expr("if(is_left, NULL, struct(ends, item))"),
    }
    return (
        scan(intervals, group_cols, ["starts", "is_left"], maxima=latest_by_side)
        .filter("on_left.ends > starts AND on_right.ends > starts")
        .selectExpr(
            *group_cols,
            "on_left.item AS left_item",
            "on_right.item AS right_item",
            "least(on_left.ends, on_right.ends) - starts AS quantity",
            "starts AS matched_before",
        )
    )
