"""Sample labelled examples for training a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from faresight.operators.ranking import sample_by_key


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int, seed: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents as ``text``, ``label`` and a random ``draw``.

    The sample depends only on the seed and the ids. Rows with a null id or a label other than 0
    or 1 are ignored. Rows are deduplicated by id, keeping the maximum label and the maximum
    text.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = sample_by_key(deduped_labels, "doc_id", max_examples, seed)
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label", xxhash64("doc_id", lit(seed)).alias("draw"))
    )
