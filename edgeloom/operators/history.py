"""Edge validity history built from a change feed, and point-in-time queries over it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit

from edgeloom.operators.changes import ADD, is_valid_change
from edgeloom.plans.ordering import with_row_numbers
from edgeloom.plans.sizing import with_bounded_partition_size
from edgeloom.plans.storage import materialize, tidy

_PAIR_COLUMNS = ["src", "dst"]


@tidy
def link_history(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``(src, dst, period, valid_from, valid_to)`` for each validity interval of each pair.

    Changes are applied in ``changed_at``, ``change_id`` order; a change that does not alter its
    pair's state is a no-op. ``valid_from`` is null for links present from the start, and
    ``valid_to`` is null for links that are still active. Even a heavily skewed pair is spread
    over many tasks.
    """
    change_events = changes.filter(is_valid_change()).select(
        *_PAIR_COLUMNS, "changed_at", "change_id", (col("op") == ADD).alias("live")
    )
    # Treat each existing link as an add with a null timestamp, which sorts first.
    initial_events = links.select(*_PAIR_COLUMNS, lit(True).alias("live")).dropna()
    all_events = with_bounded_partition_size(
        change_events.unionByName(initial_events, allowMissingColumns=True)
    )
    events = materialize(all_events.distinct()).frame
    max_events_per_pair = (
        events.groupBy(*_PAIR_COLUMNS).count().agg(F.max("count")).first()[0] or 0
    )

    ordered = with_row_numbers(
        events, _PAIR_COLUMNS, ["changed_at", "change_id"], "n", max_events_per_pair
    )
    numbered = materialize(ordered).frame
    lagged = numbered.selectExpr(*_PAIR_COLUMNS, "n + 1 AS n", "live AS was_live")
    transitions = numbered.join(lagged, [*_PAIR_COLUMNS, "n"], "left").filter(
        "live <> coalesce(was_live, false)"
    )
    periods = (
        with_row_numbers(transitions, _PAIR_COLUMNS, ["n"], "flip", max_events_per_pair)
        .groupBy(*_PAIR_COLUMNS, expr("int((flip + 1) DIV 2) AS period"))
        .agg(
            expr("max(IF(live, changed_at, NULL)) AS valid_from"),
            expr("max(IF(live, NULL, changed_at)) AS valid_to"),
        )
    )
    return materialize(periods, links.sparkSession).frame


def links_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the ``(src, dst)`` pairs active at ``timestamp``, including changes at that time."""
    has_started = isnull("valid_from") | (col("valid_from") <= lit(timestamp))
    has_not_ended = isnull("valid_to") | (col("valid_to") > lit(timestamp))
    return history.filter(has_started & has_not_ended).select(*_PAIR_COLUMNS)
