"""Run an audit, profile or model over a warehouse's current tables, and save its result."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridfence.analysis import (
    audits,
    clusters,
    coverage,
    estimates,
    geofences,
    home_base,
    membership,
    movement,
    priorities,
    repairs,
    service,
)
from gridfence.functions.boxes import LONDON, BoundingBox
from gridfence.jobs import with_own_scratch
from gridfence.models import ownership, retries, work_areas
from gridfence.operators import groups, pending
from gridfence.sources.tables import Table
from gridfence.sources.warehouse import Warehouse

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "next-run": pending.size_next_run,
    "pending-pairs": pending.pending_pairs,
    "pending-by-square": estimates.pending_pairs_by_square,
    "nearest-known-pairs": coverage.nearest_known_pairs,
    "lookup-budget": priorities.lookup_budget,
    "deciding-pairs": priorities.deciding_pairs,
    "group-totals": groups.group_totals,
    "captures-inside": groups.captures_inside,
    "report-status": membership.report_status,
    "borderline-groups": membership.borderline_groups,
    "report-changes": membership.changes_from_enrichment,
    "fence-usage": geofences.fence_usage,
    "busiest-groups": geofences.busiest_groups,
    "fence-tags": geofences.tag_with_smallest_fence,
    "broken-links": audits.broken_links,
    "wrong-positions": audits.wrong_positions,
    "position-conflicts": audits.position_conflicts,
    "lookalike-names": audits.lookalike_names,
    "pair-repairs": repairs.pair_repairs,
    "fix-preview": repairs.fix_preview,
    "strays": movement.strays,
    "stays": movement.stays,
    "density": coverage.density_grid,
    "hot-pairs": estimates.hot_pairs,
    "repeat-quantiles": estimates.repeat_quantiles,
    "spot-check-sample": coverage.spot_check_sample,
    "sites": clusters.sites,
    "shared-marks": clusters.clusters_by_shared_marks,
    "home-bases": home_base.home_bases,
    "work-areas": work_areas.work_areas,
    "likely-owners": ownership.suggest_groups,
    "converter-agreement": service.agreement_by_square,
    "service-latency": service.daily_latency,
    "retry-chances": retries.retry_chances,
}

# Input tables are resolved from the analysis function's parameter names.
_TABLE_BY_PARAMETER = {
    "groups": "device_groups",
    "devices": "devices",
    "captures": "captures",
    "fences": "geofences",
    "fixes": "position_fixes",
    "replies": "lookup_replies",
}


@with_own_scratch
def analyse(warehouse: Warehouse, name: str, box: BoundingBox = LONDON) -> Table:
    """Run the named analysis, overwrite `analyses/<name>` with its result, and return the table."""
    analysis_fn = ANALYSES[name]
    parameters = inspect.signature(analysis_fn).parameters
    inputs = {
        parameter: warehouse.read(table_name)
        for parameter, table_name in _TABLE_BY_PARAMETER.items()
        if parameter in parameters
    }
    if "captures" in inputs:
        inputs["captures"] = pending.with_position_columns(inputs["captures"])
    options = {"box": box} if "box" in parameters else {}
    output_table = warehouse.table(f"analyses/{name}")
    output_table.replace(analysis_fn(**inputs, **options))
    return output_table
