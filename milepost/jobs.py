"""Registry of jobs by name, used by the CLI and by schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from milepost.models import (
    assignment,
    camera_faults,
    clock_offsets,
    next_camera,
    segments,
    speeding_risk,
    travel_times,
    volumes,
)
from milepost.plans import (
    camera_health,
    enforcement,
    estimates,
    feeds,
    investigations,
    loading,
    lookups,
    network,
    quality,
    revenue,
    service,
    traffic,
    upkeep,
)
from milepost.streaming import detection, ingest, monitoring

_MODULES = [
    loading,
    quality,
    service,
    lookups,
    enforcement,
    revenue,
    feeds,
    upkeep,
    investigations,
    traffic,
    camera_health,
    network,
    estimates,
    ingest,
    monitoring,
    detection,
    travel_times,
    volumes,
    speeding_risk,
    camera_faults,
    next_camera,
    segments,
    clock_offsets,
    assignment,
]

# A job is any public function defined in these modules whose signature starts with these parameters.
_JOB_PARAMETERS = ["spark", "data"]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(member).parameters)[:2] == _JOB_PARAMETERS
}
