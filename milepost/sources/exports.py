"""Export plain folders for downstream consumers without exposing partial writes."""

from __future__ import annotations

from collections.abc import Callable, Collection
from uuid import uuid4

from pyspark.sql import SparkSession

from milepost.sources.files import HadoopFileSystem


def export(
    spark: SparkSession,
    folder: str,
    names: Collection[str],
    write: Callable[[str], object],
) -> None:
    """Call ``write`` to create subfolders ``names`` in a staging folder, then move them to ``folder``.

    Existing output is never overwritten. An interrupted run can be retried: it either writes a new
    staging folder or finishes committing one that was fully written.
    """
    fs = HadoopFileSystem(spark)

    def commit_pending(ready_path: str) -> bool:
        pending = set(fs.names_in(ready_path)) & set(names)
        for name in pending:
            fs.rename(f"{ready_path}/{name}", f"{folder}/{name}")
        return bool(pending)

    existing = fs.names_in(folder)
    if any(
        commit_pending(f"{folder}/{name}")
        for name in existing
        if name.startswith("ready-")
    ):
        return
    if conflicts := sorted(set(existing) & set(names)):
        raise FileExistsError(f"{folder} already holds {', '.join(conflicts)}")
    staging_path, ready_path = (
        f"{folder}/{state}-{uuid4().hex}" for state in ("draft", "ready")
    )
    try:
        write(staging_path)
        fs.rename(staging_path, ready_path)
    finally:
        fs.remove(staging_path)
    commit_pending(ready_path)
    fs.remove(ready_path)
