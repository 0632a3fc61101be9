"""Feature drift against a reference profile, measured by the population stability index (PSI).

A single aggregation computes the bin counts for all features and what-if scenarios, so all
downstream steps operate on only a few aggregated rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, when

from faresight.functions.logic import first_match, explode_records
from faresight.functions.numeric import sql_number
from faresight.operators.quantiles import Distribution, compute_distributions
from faresight.settings import DriftSettings
from faresight.sources.small import create_local_dataframe

STABLE = "stable"
MODERATE = "moderate drift (watch)"
SIGNIFICANT = "SIGNIFICANT drift (retrain)"

# Round edges so floating-point error in interpolated quantiles cannot change a value's bin.
_EDGE_DECIMALS = 9


def distinct_edges(quantiles: Sequence[float]) -> list[float]:
    """Return sorted, distinct bin edges. Binning treats the first and last as infinite."""
    return sorted({round(value, _EDGE_DECIMALS) + 0.0 for value in quantiles})


@dataclass(frozen=True)
class ReferenceProfile:
    """Reference distribution for drift detection: quantiles and bin counts per feature."""

    quantiles: Mapping[str, list[float]]
    counts: Mapping[str, list[int]]
    settings: DriftSettings

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        settings: DriftSettings = DriftSettings(),
        tolerance: float = 0.0,
    ) -> ReferenceProfile:
        """Fit a profile to ``df``. ``tolerance`` is the relative rank error; 0 means exact."""
        levels = [Fraction(step, settings.bins) for step in range(settings.bins + 1)]
        dists = compute_distributions(df, settings.features, levels, tolerance)
        quantiles = {name: d.quantiles for name, d in dists.items()}
        counts = {
            name: _precomputed_bin_counts(d, settings.bins) for name, d in dists.items()
        }
        if all(counts.values()):
            return cls(quantiles, counts, settings)
        count_rows = cls(quantiles, {}, settings)._count(df, (), (0,)).collect()
        return cls(quantiles, {row.feature: row.counts for row in count_rows}, settings)

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict) -> ReferenceProfile:
        raw_settings = data["settings"].items()
        settings = {k: tuple(v) if isinstance(v, list) else v for k, v in raw_settings}
        return cls(data["quantiles"], data["counts"], DriftSettings(**settings))

    @property
    def n_rows(self) -> int:
        return max((sum(counts) for counts in self.counts.values()), default=0)

    def compare(
        self, df: DataFrame, by: Sequence[str] = (), shifts: Sequence[int] = (0,)
    ) -> DataFrame:
        """Compute ``n_rows``, ``psi`` and ``verdict`` per ``by`` group, feature and shift.

        Each shift increases the fare features by that percentage before binning. ``empty_bins``
        counts the bins that are populated in the profile but empty in ``df``. Supports streaming
        input. Returns no rows if the input or the profile is empty.
        """
        terms = (
            f"zip_with(train_shares, shares, (was, now) -> {_psi_term('was', 'now')})"
        )
        empty_flags = (
            "zip_with(train_counts, counts, (was, now) -> was > 0 AND now = 0)"
        )
        psi_df = self._shares(df, by, shifts).selectExpr(
            *by,
            "feature",
            "shift_pct",
            "n_rows",
            f"size(array_remove({empty_flags}, false)) AS empty_bins",
            f"aggregate({terms}, 0D, (total, term) -> total + term) AS psi",
        )
        return psi_df.withColumn("verdict", classify_psi(col("psi"), self.settings))

    def compare_bins(self, df: DataFrame) -> DataFrame:
        """Return the edges, counts, shares and PSI term of each bin. Outer edges are null."""
        edges = _feature_lookup_sql(
            {name: distinct_edges(q) for name, q in self.quantiles.items()}
        )
        bins = self._shares(df, (), (0,)).selectExpr(
            "*", f"{edges} AS edges", "posexplode(counts) AS (bin_no, validation_rows)"
        )
        return bins.filter("bin_no < size(edges) - 1").selectExpr(
            "feature",
            "bin_no",
            "double(if(bin_no > 0, edges[bin_no], NULL)) AS lower_edge",
            "double(if(bin_no < size(edges) - 2, edges[bin_no + 1], NULL)) AS upper_edge",
            "train_counts[bin_no] AS train_rows",
            "validation_rows",
            "train_shares[bin_no] AS train_share",
            "shares[bin_no] AS validation_share",
            f"{_psi_term('train_shares[bin_no]', 'shares[bin_no]')} AS psi_term",
        )

    def edge_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature and bin edge."""
        rows = []
        for name, quantiles in self.quantiles.items():
            edges = distinct_edges(quantiles)
            rows += [
                (name, i, edge, i in (0, len(edges) - 1))
                for i, edge in enumerate(edges)
            ]
        schema = "feature string, edge_no int, edge double, is_outer boolean"
        return create_local_dataframe(spark, rows, schema)

    def quantile_column(self) -> Column:
        """Return a column with the reference quantiles for each row's ``feature``."""
        return expr(_feature_lookup_sql(self.quantiles)).cast("array<double>")

    def _shares(
        self, df: DataFrame, by: Sequence[str], shifts: Sequence[int]
    ) -> DataFrame:
        def shares_sql(counts: str, total: int | str) -> str:
            empty_share = sql_number(self.settings.empty_share)
            return f"transform({counts}, n -> if(n > 0, try_divide(n, {total}), {empty_share}))"

        train_counts = _feature_lookup_sql(self.counts)
        return self._count(df, by, shifts).selectExpr(
            "*",
            f"{train_counts} AS train_counts",
            f"{shares_sql(train_counts, self.n_rows)} AS train_shares",
            f"{shares_sql('counts', 'n_rows')} AS shares",
        )

    def _count(
        self, df: DataFrame, by: Sequence[str], shifts: Sequence[int]
    ) -> DataFrame:
        """Compute ``n_rows`` and the array of bin ``counts`` per group, feature and shift."""
        # Features unaffected by shifts are binned once, and all scenarios reuse their counts.
        series: dict[tuple[str, int], list[int]] = {}
        for name in self.settings.features:
            for shift in dict.fromkeys(shifts):
                effective_shift = shift if name in self.settings.shifted_features else 0
                series.setdefault((name, effective_shift), []).append(shift)
        values = ", ".join(_scale_sql(name, shift) for name, shift in series)
        limits = sql_number([self._upper_limits(name) for name, _ in series])
        counts = ", ".join(
            f"sum(if(bin_no = {i}, 1, 0))" for i in range(self.settings.bins)
        )
        # Pass the edges as an array: one branch per edge would exceed the JVM's method size limit.
        bin_counts = (
            df.selectExpr(*by, f"posexplode(array({values})) AS (series, value)")
            .selectExpr("*", f"{limits}[series] AS limits")
            .selectExpr(
                *by, "series", f"{_bin_index_sql(self.settings.bins)} AS bin_no"
            )
            .groupBy(*by, "series")
            .agg(count("*").alias("n_rows"), expr(f"array({counts}) AS counts"))
        )
        names = ", ".join(f"'{name}'" for name, _ in series)
        labelled = bin_counts.selectExpr(
            *by,
            f"array({names})[series] AS feature",
            f"explode({sql_number(list(series.values()))}[series]) AS shift_pct",
            "n_rows",
            "counts",
        )
        return labelled.filter(col("feature").isin(*self.quantiles))

    def _upper_limits(self, feature: str) -> list[float]:
        """Return exclusive upper bin bounds, padded with NaN (above every number in Spark)."""
        inner_edges = distinct_edges(self.quantiles.get(feature, ()))[1:-1]
        return inner_edges + [math.nan] * (self.settings.bins - len(inner_edges))


def _bin_index_sql(bins: int) -> str:
    """Build SQL for the first bin whose upper bound exceeds ``value``; null and NaN get no bin."""
    return f"CASE {' '.join(f'WHEN value < limits[{i}] THEN {i}' for i in range(bins))} END"


def scale_columns(df: DataFrame, columns: Sequence[str], shift: int) -> DataFrame:
    """Increase ``columns`` by ``shift`` percent for a what-if scenario, without rounding."""
    return df.withColumns({name: expr(_scale_sql(name, shift)) for name in columns})


def _scale_sql(column: str, shift: int) -> str:
    return f"{column} * {sql_number((100 + shift) / 100)}"


def _precomputed_bin_counts(dist: Distribution, bins: int) -> list[int] | None:
    """Derive bin counts from the quantile search to save a scan; return None if unavailable."""
    cumulative_counts = [
        dist.n_below(edge) for edge in distinct_edges(dist.quantiles)[1:-1]
    ]
    if None in cumulative_counts:
        return None
    counts = [
        end - start for start, end in pairwise([0, *cumulative_counts, dist.n_rows])
    ]
    return counts + [0] * (bins - len(counts))


def _feature_lookup_sql(lookup: Mapping[str, list]) -> str:
    """Build a SQL expression that maps each row's ``feature`` to its list in ``lookup``."""
    branches = " ".join(
        f"WHEN '{name}' THEN {sql_number(vals)}" for name, vals in lookup.items()
    )
    null_array = "cast(NULL AS array<bigint>)"
    return f"CASE feature {branches} ELSE {null_array} END" if lookup else null_array


def _psi_term(train_share: str, share: str) -> str:
    return f"({share} - {train_share}) * ln({share} / {train_share})"


def classify_psi(psi: Column, settings: DriftSettings = DriftSettings()) -> Column:
    levels = [
        (psi < settings.watch_from, STABLE),
        (psi < settings.retrain_from, MODERATE),
    ]
    return first_match(levels, default=SIGNIFICANT)


def with_retrain_decision(psi_df: DataFrame) -> DataFrame:
    """Add ``retrain``: whether any feature drifts significantly in the row's scenario."""
    retrain = bool_or(col("verdict") == SIGNIFICANT).over(
        Window.partitionBy("shift_pct")
    )
    return psi_df.withColumn("retrain", retrain)


def scenario_name(shift: int) -> str:
    """Return the column name suffix for a scenario in the wide report."""
    return f"shift_{shift}pct".replace("-", "minus") if shift else "real"


def to_wide(psi_df: DataFrame, shifts: Sequence[int]) -> DataFrame:
    """Pivot to one row per feature, with a ``psi_`` and a ``verdict_`` column per scenario."""
    pivot_columns = [
        F.max(when(col("shift_pct") == shift, col(metric))).alias(
            f"{metric}_{scenario_name(shift)}"
        )
        for shift in dict.fromkeys(shifts)
        for metric in ("psi", "verdict")
    ]
    return psi_df.groupBy("feature").agg(*pivot_columns)


def to_long(report: DataFrame) -> DataFrame:
    """Unpivot a wide report to one row per feature and scenario, for charts."""
    matches = (
        re.fullmatch(r"psi_shift_((?:minus)?\d+)pct", name) for name in report.columns
    )
    shifts = [0, *(int(match[1].replace("minus", "-")) for match in matches if match)]
    scenarios = explode_records(
        {
            "shift_pct": shift,
            "psi": col(f"psi_{scenario_name(shift)}"),
            "verdict": col(f"verdict_{scenario_name(shift)}"),
        }
        for shift in shifts
    )
    return report.select("feature", scenarios)
