"""Baselines and model artifacts for streaming jobs, frozen on a stream's first run.

The artifacts are persisted next to the stream's checkpoint. Restarts read only this snapshot, so
the stream's output stays consistent even if the source trips or models change.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from faresight.operators.baselines import route_lookup
from faresight.operators.drift import ReferenceProfile
from faresight.operators.forest import AnomalyDetector
from faresight.operators.lookup import GroupLookup
from faresight.plans.stages import load_detector, store_detector
from faresight.plans.study import Study
from faresight.settings import DriftSettings
from faresight.sources.tables import StoredTable


def load_or_fit_detector(
    ctx: Study, stream_dir: str
) -> tuple[GroupLookup, AnomalyDetector]:
    """Load or fit the route baselines, forest and threshold for the stream in ``stream_dir``."""
    model_table = StoredTable(ctx.spark, f"{stream_dir}/frozen_model")
    routes, version = _load_or_fit(
        ctx,
        stream_dir,
        lambda: store_detector(model_table, ctx.nodes, ctx.detector).name,
    )
    return routes, load_detector(ctx.spark, model_table.version(version), ctx.model)


def load_or_fit_profile(
    ctx: Study, stream_dir: str, settings: DriftSettings
) -> tuple[GroupLookup, ReferenceProfile]:
    """Load or fit the route baselines and drift profile for the stream in ``stream_dir``."""
    routes, profile_json = _load_or_fit(
        ctx, stream_dir, lambda: ReferenceProfile.learn(ctx.train, settings).to_json()
    )
    return routes, ReferenceProfile.from_json(profile_json)


def _load_or_fit(
    ctx: Study, stream_dir: str, fit: Callable[[], Any]
) -> tuple[GroupLookup, Any]:
    """Return the persisted route baselines and ``fit`` result, creating them on the first run.

    The baselines are committed last, together with the result, so both come from the same run.
    """
    routes_table = StoredTable(ctx.spark, f"{stream_dir}/frozen_routes")
    snapshot = routes_table.current()
    if snapshot is None:
        metadata = {"learned": fit()}
        snapshot = routes_table.overwrite(ctx.routes.groups, notes=metadata)
    return route_lookup(snapshot.read(ctx.spark)), snapshot.notes["learned"]
