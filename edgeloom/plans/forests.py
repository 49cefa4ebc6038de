"""Root finding in ``(id, parent)`` forests, by pointer doubling in O(log n) steps.

Every parent must be an id in the table, and a root has a null parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from edgeloom.plans.joins import join_vertex_attributes
from edgeloom.plans.storage import materialize


def find_roots(parents: DataFrame) -> DataFrame:
    """Return ``(id, root)``, mapping each vertex to the root of its tree."""
    roots = materialize(parents.selectExpr("id", "coalesce(parent, id) AS root"))
    while True:
        next_roots = join_vertex_attributes(
            roots.frame, roots.frame.select("id", "root"), "root"
        ).selectExpr("id", "root_root AS root", "root <> root_root AS moved")
        previous = roots
        roots = materialize(next_roots, moved=count_if("moved"))
        previous.release()
        if not roots.metrics["moved"]:
            return roots.frame.drop("moved")
