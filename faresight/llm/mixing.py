"""Sample a training mix that matches target weights for domains, languages and sources.

The token budget is allocated top-down through the hierarchy domain > language > source. If a node
cannot fill its share, the remainder is redistributed to its siblings first, and to other branches
only when the siblings are also at capacity. Each leaf then samples its documents epoch by epoch,
with a different seeded order per epoch, until its budget is met.

Everything runs in Spark SQL on one narrow row per document. The documents themselves are not
shuffled: they are filtered by a per-leaf cutoff.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    sequence,
    shiftright,
    size,
    xxhash64,
)

from faresight.errors import ConfigurationError
from faresight.functions.logic import all_of, holds
from faresight.llm.columns import as_text, unwrap_rows, words, wrap_rows
from faresight.operators.lookup import GroupLookup
from faresight.sources.scratch import checkpoint_with_metrics, materialized

# The cutoff is narrowed down by bucketing on this many leading bits of the sampling key in each
# pass. This avoids sorting a whole leaf: only 1/65,536 of it is sorted.
_LEADING_BITS = (8, 16)


@dataclass(frozen=True)
class MixSettings:
    """Target weights and token budget for the training mix.

    ``domains`` maps each domain to its sources; unlisted sources belong to ``other_domain``.
    Weights are relative among siblings that have documents. The default weight is 1, and a weight
    of 0 excludes the entry. The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of
    the corpus token count. No document is used more than ``max_epochs`` times.
    """

    domains: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    other_domain: str = "other"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 42

    def __post_init__(self) -> None:
        all_weights = [weight for level in self.weights for weight in level.values()]
        if (
            min(
                [
                    *all_weights,
                    self.total_tokens or 0,
                    self.corpus_share,
                    self.max_epochs - 1,
                ]
            )
            < 0
        ):
            raise ConfigurationError(
                "weights and budgets must not be negative, nor epochs zero"
            )
        sources = [source for members in self.domains.values() for source in members]
        if len(sources) != len(set(sources)):
            raise ConfigurationError("a source can belong to one domain only")

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        return self.domain_weights, self.language_weights, self.source_weights


def mix_documents(
    docs: DataFrame, settings: MixSettings = MixSettings(), tokens: Column | None = None
) -> DataFrame:
    """Return each sampled row once per zero-based ``epoch``, with ``domain`` and ``n_tokens``.

    ``tokens`` is the token count of a row and defaults to the word count of its full text.
    Documents are never truncated, so the last document of a leaf may exceed the budget.

    Null is treated as a separate language or source with weight 1. Null or empty text has zero
    tokens and is included in any epoch that reaches it. The sampling order depends on the seed,
    the id (which may be null) and the text, so rows that tie on these are sampled together. Empty
    input yields empty output. Other columns pass through unless an output column has the same name.
    """
    wrapped_df = _with_leaf_paths(docs, settings, tokens)
    with materialized(wrapped_df.drop("row")) as narrow_df:
        leaves = _with_cutoffs(
            narrow_df, _compute_budgets(narrow_df, settings), settings
        )
        cutoff_lookup = GroupLookup(leaves, ["path"], "size")
    n_epochs = col("full_epochs") + holds(
        _sampling_key(settings) <= col("cutoff")
    ).cast("int")
    sampled_df = cutoff_lookup.attach(wrapped_df).filter(n_epochs > 0)
    return unwrap_rows(
        sampled_df.withColumn("epoch", explode(sequence(lit(0), n_epochs - 1))),
        domain=col("path")[0],
        epoch=col("epoch"),
        n_tokens=col("tokens"),
    )


def leaf_budgets(
    docs: DataFrame, settings: MixSettings = MixSettings(), tokens: Column | None = None
) -> DataFrame:
    """Return each leaf's ``available`` tokens and the ``budget`` :func:`mix_documents` targets."""
    path_columns = [
        col("path")[i].alias(name)
        for i, name in enumerate(("domain", "lang", "source"))
    ]
    leaves = _compute_budgets(_with_leaf_paths(docs, settings, tokens), settings)
    return leaves.select(*path_columns, "available", "budget")


def _with_leaf_paths(
    docs: DataFrame, settings: MixSettings, tokens: Column | None
) -> DataFrame:
    domain_by_source = {
        source: name for name, members in settings.domains.items() for source in members
    }
    n_tokens = size(words("text")) if tokens is None else tokens
    lang, source = as_text("lang"), as_text("source")
    return wrap_rows(
        docs,
        path=array(
            _map_lookup(domain_by_source, source, settings.other_domain), lang, source
        ),
        tokens=greatest(n_tokens, lit(0)).cast("bigint"),
        identity=xxhash64("doc_id", "text"),
    )


def _compute_budgets(df: DataFrame, settings: MixSettings) -> DataFrame:
    """Return ``path``, ``size`` (row count), ``available`` and ``budget`` per eligible leaf."""
    aggregates = count("*").alias("size"), F.sum("tokens").alias("available")
    leaves, metrics = checkpoint_with_metrics(
        df.groupBy("path").agg(*aggregates), size=F.sum("available")
    )
    total_budget = settings.total_tokens
    if total_budget is None:
        total_budget = round((metrics["size"] or 0) * settings.corpus_share)
    weights = [
        _map_lookup(level, col("path")[i], 1.0).cast("double")
        for i, level in enumerate(settings.weights)
    ]
    eligible_df = leaves.filter(
        all_of(value > 0 for value in (*weights, col("available")))
    )
    parent_budgets = None
    for depth, weight in enumerate(weights, start=1):
        nodes = eligible_df.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            F.sum("size").alias("size"), F.sum("available").alias("available")
        )
        children = nodes.withColumn("parent", F.slice("path", 1, depth - 1))
        if parent_budgets is None:
            children = children.withColumn("to_share", lit(total_budget))
        else:
            children = children.join(parent_budgets, "parent")
        allocated_df = _allocate_budget(
            children, weight, col("available") * settings.max_epochs
        )
        parent_budgets = allocated_df.select(
            col("path").alias("parent"), col("budget").alias("to_share")
        )
    return allocated_df.select("path", "size", "available", "budget")


def _allocate_budget(nodes: DataFrame, weight: Column, capacity: Column) -> DataFrame:
    """Split ``to_share`` among siblings by water-filling: ``min(capacity, level * weight)`` each.

    Siblings saturate in order of capacity / weight. Each yields a candidate level by assuming all
    earlier ones are saturated. This is a lower bound, and is exact for the first unsaturated one.
    """
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(capacity / weight, "path")
    desc_window = sibling_window.orderBy(desc(capacity / weight), desc("path"))
    remaining_budget = col("to_share") - (F.sum(capacity).over(asc_window) - capacity)
    # Round the running total instead of each share so the integer budgets preserve the total.
    running_total = F.round(F.sum("share").over(asc_window)).cast("bigint")
    return (
        nodes.withColumn("level", remaining_budget / F.sum(weight).over(desc_window))
        .withColumn(
            "share", least(capacity, weight * F.max("level").over(sibling_window))
        )
        .withColumn("running", running_total)
        .withColumn("budget", col("running") - lag("running", 1, 0).over(asc_window))
    )


def _with_cutoffs(df: DataFrame, leaves: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each leaf's ``full_epochs`` and the largest sampling key in its partial epoch."""
    budget_lookup = GroupLookup(
        leaves.select(
            "path",
            "size",
            expr("int(budget div available)").alias("full_epochs"),
            (col("budget") % col("available")).alias("missing"),
        ),
        ["path"],
        "size",
    )
    candidates = (
        budget_lookup.attach(df)
        .filter(col("missing") > 0)
        .withColumn("draw", _sampling_key(settings))
    )
    for bits in _LEADING_BITS:
        bucketed_df = candidates.withColumn("slice", shiftright("draw", 64 - bits))
        bucket_lookup = GroupLookup(
            _find_budget_cutoff(bucketed_df, "slice"), ["path", "slice"], "n_rows"
        )
        candidates = bucket_lookup.attach(bucketed_df.drop("missing", "n_rows")).filter(
            col("missing") > 0
        )
    cutoffs = _find_budget_cutoff(candidates, "draw").select(
        "path", col("draw").alias("cutoff")
    )
    return budget_lookup.groups.drop("missing").join(cutoffs, "path", "left")


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's cumulative tokens reach ``missing``.

    In the result, ``missing`` is the budget that remains for the rows with that value.
    """
    totals = df.groupBy("path", "missing", order_col).agg(
        F.sum("tokens").alias("tokens"), count("*").alias("n_rows")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - col("tokens")
    remaining_df = totals.withColumn("missing", col("missing") - preceding_tokens)
    return remaining_df.filter(col("missing").between(1, col("tokens"))).drop("tokens")


def _sampling_key(settings: MixSettings) -> Column:
    """Return the seeded hash that orders rows within their leaf's partial epoch."""
    return xxhash64(lit(settings.seed), "full_epochs", "identity")


def _map_lookup(mapping: Mapping[str, object], key: Column, default: object) -> Column:
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return coalesce(map_col[key], lit(default)) if mapping else lit(default)
