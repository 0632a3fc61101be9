"""Connected components of a graph of any size, using iterative contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from faresight.functions.logic import explode_records
from faresight.operators.lookup import GroupLookup
from faresight.sources.scratch import checkpoint, checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ``label`` of each ``node`` that has an edge ``(a, b)`` to another.

    Each iteration labels every node with the minimum of itself and its neighbours, then merges
    nodes that share a label. Nodes are compared by hash, so even a path converges in a logarithmic
    number of iterations. Each iteration is checkpointed, and high-degree nodes use a broadcast join.
    """
    a, b = col("a"), col("b")
    label_lookups = []
    while True:
        canonical_edges = edges.filter(a != b).select(
            least(a, b).alias("a"), greatest(a, b).alias("b")
        )
        edges, metrics = checkpoint_with_metrics(
            canonical_edges.distinct(), n_links=count("*")
        )
        if not metrics["n_links"]:
            break
        min_node = when(xxhash64(a) < xxhash64(b), a).otherwise(b)
        candidates = edges.select(
            explode_records({"node": node, "label": min_node} for node in (a, b))
        )
        node_labels = candidates.groupBy("node").agg(
            min_by("label", xxhash64("label")).alias("label"),
            count("*").alias("degree"),
        )
        label_lookups.append(GroupLookup(node_labels, ["node"], "degree"))
        edges = _relabel_endpoint(
            _relabel_endpoint(edges, "a", label_lookups[-1]), "b", label_lookups[-1]
        )
    if not label_lookups:
        return edges.toDF("node", "label")
    labels = label_lookups[0].groups.select(
        col("node").alias("a"), col("label").alias("b")
    )
    for lookup in label_lookups[1:]:
        labels = _relabel_endpoint(labels, "b", lookup)
    return checkpoint(labels.toDF("node", "label"))


def _relabel_endpoint(
    edges: DataFrame, endpoint_col: str, lookup: GroupLookup
) -> DataFrame:
    labelled = lookup.attach(edges.withColumn("node", col(endpoint_col)))
    return labelled.withColumn(endpoint_col, coalesce("label", endpoint_col)).select(
        "a", "b"
    )
