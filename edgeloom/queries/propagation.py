"""Queries that propagate vertex values along the edges of the weighted graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from edgeloom.jobs.launcher import run_job
from edgeloom.operators import messages, propagation
from edgeloom.queries.shared_sql import WEIGHTED_GRAPH_CTE, min_label_cte
from edgeloom.sources.tables import read_weighted_graph, table_path

_NEGATED_VALUES = "SELECT id, -val::BIGINT FROM v WHERE val IS NOT NULL"
_PROPAGATED_CTE = f"""{WEIGHTED_GRAPH_CTE}, {min_label_cte("negated", _NEGATED_VALUES, "arcs")},
propagated AS (SELECT id, (-label)::INT AS val FROM v LEFT JOIN negated USING (id))"""


def aggregate_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send each value once to neighbours with a null or smaller value; aggregate with max."""
    return messages.aggregate_messages(
        read_weighted_graph(spark, sf_dir), _message_if_larger("val"), F.max
    )


LARGEST_MESSAGE_SQL = f"""
WITH {WEIGHTED_GRAPH_CTE}
SELECT dst AS id, max(a.val) AS msg, count(*) AS messages
FROM arcs JOIN v a ON a.id = src JOIN v b ON b.id = dst
WHERE a.val IS NOT NULL AND (b.val IS NULL OR b.val < a.val)
GROUP BY dst"""


def pregel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run max-value propagation as a Pregel vertex program, limited to three supersteps."""
    states = messages.pregel(
        read_weighted_graph(spark, sf_dir),
        initial=col("val"),
        send=_message_if_larger("state"),
        merge=F.max,
        update=greatest("state", "msg"),
        max_iter=3,
    )
    return states.withColumnRenamed("last_change", "last_round")


THREE_STEP_MAXIMUM_SQL = f"""
WITH RECURSIVE {WEIGHTED_GRAPH_CTE},
senders AS (SELECT src, dst FROM arcs UNION SELECT id, id FROM v),
states(step, id, state) AS (
    SELECT 0, id, val FROM v
    UNION ALL
    SELECT step + 1, dst, max(state) FROM states JOIN senders ON src = id WHERE step < 3
    GROUP BY step, dst)
SELECT id, state, step AS last_round FROM states
QUALIFY row_number() OVER (PARTITION BY id ORDER BY state DESC NULLS LAST, step) = 1"""


def propagate_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the maximum value that can reach each vertex."""
    return propagation.propagate_max(read_weighted_graph(spark, sf_dir), "val")


PROPAGATED_MAXIMUM_SQL = (
    f"WITH RECURSIVE {_PROPAGATED_CTE} SELECT id, val FROM propagated"
)


def max_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the maximum vertex value in the graph."""
    return propagation.max_value(read_weighted_graph(spark, sf_dir), "val")


MAX_VALUE_SQL = f"WITH {WEIGHTED_GRAPH_CTE} SELECT max(val) AS max_value FROM v"


def max_value_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ``max-value`` job and return the maximum and how many vertices converge to it."""
    input_paths = {name: table_path(sf_dir, name) for name in ("nodes", "arcs")}
    return run_job(spark, "max-value", **input_paths)


MAX_VALUE_REPORT_SQL = f"""
WITH RECURSIVE {_PROPAGATED_CTE}
SELECT max(val) AS max_value, count(*) AS holders,
       max(val) || ' is the maximum value in the graph' AS line
FROM propagated WHERE val = (SELECT max(val) FROM v)"""


def _message_if_larger(value_col: str) -> Column:
    """Build a message with the source's ``value_col`` if the destination's is null or smaller."""
    return expr(
        f"IF(dst.{value_col} IS NULL OR dst.{value_col} < src.{value_col}, src.{value_col}, NULL)"
    )
