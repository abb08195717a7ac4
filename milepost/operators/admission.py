"""Validate which dump lines can be loaded into the database, per line or per block.

Both modes use the output of ``add_line_keys``, which gives all seven tables a common format: a
primary key and an array of foreign keys, each encoded as a string prefixed with its table name.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.fields import key_text
from milepost.operators.joins import lookup, union_all
from milepost.operators.validation import has_null
from milepost.schema import DATABASE_TABLES, Table
from milepost.sources.dumps import BLOCK_KEY, LINE_KEY
from milepost.sources.scratch import measured, release_staged, stage

# Enough passes to propagate an error down the longest foreign key chain and confirm convergence.
_PARALLEL_PASSES = 4


def add_line_keys(lines_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Union the parsed lines, adding ``row_key``, ``parent_keys`` and ``flaw``.

    ``flaw`` is the line-level error, if any: ``malformed`` or ``null_key``. Such lines have a null
    row key.
    """
    return union_all(
        _with_keys(lines, DATABASE_TABLES[name])
        for name, lines in lines_by_table.items()
    )


def add_line_verdicts(keyed_lines: DataFrame) -> DataFrame:
    """Add each line's ``verdict`` when all dumps are loaded into the same tables.

    The first line for each key is kept, and later ones are duplicates. A kept line is an orphan if
    a row it references is missing or is itself an orphan.
    """
    first_lines = stage(
        keyed_lines.filter("flaw IS NULL")
        .groupBy("row_key")
        .agg(
            F.min(F.struct(*LINE_KEY, "parent_keys")).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    references = first_lines.select(
        "row_key", F.explode("first.parent_keys").alias("parent_key")
    )
    existing_keys = first_lines.selectExpr("row_key AS parent_key")
    orphans_by_depth = [
        references.join(existing_keys, "parent_key", "left_anti").select("row_key")
    ]
    for _ in range(max(map(_foreign_key_depth, DATABASE_TABLES.values())) - 1):
        orphan_keys = orphans_by_depth[-1].selectExpr("row_key AS parent_key")
        orphans_by_depth.append(
            references.join(orphan_keys, "parent_key", "left_semi").select("row_key")
        )

    duplicate_keys = first_lines.filter("copies > 1").selectExpr(
        "row_key", "first.dump_id AS first_dump_id", "first.line_no AS first_line_no"
    )
    orphans = union_all(orphans_by_depth).withColumn("is_orphan", F.lit(True))
    key_violations = stage(
        union_all([duplicate_keys, orphans])
        .groupBy("row_key")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("first_dump_id", "first_line_no", "is_orphan")
            )
        )
    )
    verdict = """CASE
        WHEN flaw IS NOT NULL THEN flaw
        WHEN dump_id != first_dump_id OR line_no != first_line_no THEN 'duplicate'
        WHEN is_orphan THEN 'orphan'
        ELSE 'loaded'
    END"""
    flagged_lines = keyed_lines.join(key_violations, "row_key", "left")
    return flagged_lines.select(*keyed_lines.columns, F.expr(verdict).alias("verdict"))


def add_block_statuses(blocks: DataFrame, keyed_lines: DataFrame) -> DataFrame:
    """Add each block's ``status`` when every dump is loaded in order into its own empty database.

    A block's status depends only on which earlier blocks loaded, so statuses are computed by
    fixed-point iteration: all blocks are validated in parallel against the previous pass until no
    block that others depend on changes. Each pass resolves at least one more level of every
    dependency chain, and converged dumps are excluded from later passes. The few dumps with longer
    chains fall back to a single sequential scan of their dependencies.
    """
    all_keys = "posexplode(array_prepend(parent_keys, row_key)) AS (place, key)"
    key_usages = stage(
        keyed_lines.selectExpr(*BLOCK_KEY, "flaw", all_keys)
        .groupBy(*BLOCK_KEY, "flaw", "key", F.expr("place = 0 AS is_held"))
        .count()
    )
    local_errors = (
        key_usages.filter("flaw IS NOT NULL OR (is_held AND count > 1)")
        .groupBy(*BLOCK_KEY)
        .agg(F.expr("if(bool_or(flaw = 'malformed'), 'malformed', 'bad_key') AS flaw"))
    )
    is_known_table = F.col("table_name").isin(*DATABASE_TABLES)
    local_error = F.when(is_known_table, F.col("flaw")).otherwise("unknown_table")
    statuses = stage(
        blocks.join(local_errors, BLOCK_KEY, "left")
        .select(*blocks.columns, local_error.alias("own_fault"))
        .withColumn("status", F.coalesce("own_fault", F.lit("loaded")))
    )
    # A block that is invalid on its own never loads, so exclude it from the dependencies.
    valid_usages = key_usages.join(
        statuses.filter("own_fault IS NULL"), BLOCK_KEY, "left_semi"
    )
    dependencies = stage(_find_block_dependencies(valid_usages))
    release_staged(key_usages)

    status = F.coalesce("own_fault", "fault", F.lit("loaded"))
    affects_others = F.col("holds_a_tie") & (
        (status == "loaded") != (F.col("status") == "loaded")
    )
    converged, pending_dependencies = [], dependencies
    for _ in range(_PARALLEL_PASSES):
        statuses, has_changes = measured(
            statuses.join(
                _faults_given(statuses, pending_dependencies), BLOCK_KEY, "left"
            )
            .withColumns({"status": status, "affects_others": affects_others})
            .drop("fault", "holds_a_tie"),
            F.bool_or("affects_others"),
            keep=stage,
        )
        if not has_changes:
            break
        pending_dumps = statuses.filter("affects_others").select("dump_id").distinct()
        converged.append(lookup(statuses, pending_dumps, ["dump_id"], "left_anti"))
        statuses = lookup(statuses, pending_dumps, ["dump_id"], "left_semi")
        pending_dependencies = lookup(
            dependencies, pending_dumps, ["dump_id"], "left_semi"
        )
    else:
        statuses = statuses.join(
            _find_block_errors(pending_dependencies), BLOCK_KEY, "left"
        ).withColumn("status", status)
    return stage(union_all([*converged, statuses]).select(*blocks.columns, "status"))


def _foreign_key_depth(table: Table) -> int:
    """Return the length of the longest foreign key chain starting at this table."""
    return max(
        (
            1 + _foreign_key_depth(DATABASE_TABLES[key.parent])
            for key in table.foreign_keys
        ),
        default=0,
    )


def _with_keys(lines: DataFrame, table: Table) -> DataFrame:
    def encode_key(table_name: str, columns: list[str]) -> str:
        key_expr = key_text([table.field(name) for name in columns])
        return f"if({has_null(columns)}, NULL, concat('{table_name}|', {key_expr}))"

    parent_keys = ", ".join(
        encode_key(key.parent, key.columns) for key in table.foreign_keys
    )
    null_string = "string(NULL)"
    return lines.selectExpr(
        "*",
        f"if(is_well_formed, if({has_null(table.key)}, 'null_key', NULL), 'malformed') AS flaw",
        f"if(is_well_formed, {encode_key(table.name, table.key)}, NULL) AS row_key",
        f"array_except(array({parent_keys or null_string}), array({null_string})) AS parent_keys",
    )


def _find_block_dependencies(key_usages: DataFrame) -> DataFrame:
    """Reduce the keys that each block inserts or references to its cross-block dependencies.

    Unreferenced keys inserted by a single block are dropped, which covers nearly all photo keys.
    Keys inserted by the same, possibly empty, set of blocks load or fail together, so they collapse
    into a single ``tie``: a 128-bit fingerprint of that set.
    """
    hash_parts = (
        f"bit_xor(if(is_held, xxhash64({salt}, start_line), 0))" for salt in (1, 2)
    )
    fingerprint = f"concat_ws(' ', {', '.join(hash_parts)})"
    key_fingerprints = (
        key_usages.groupBy("dump_id", "key")
        .agg(
            F.expr(f"{fingerprint} AS tie"),
            F.expr("count(*) > 1 OR NOT bool_and(is_held) AS matters"),
        )
        .filter("matters")
    )
    dependencies = lookup(key_usages, key_fingerprints, ["dump_id", "key"], "inner")
    return dependencies.select(*BLOCK_KEY, "tie", "is_held").distinct()


def _faults_given(judged: DataFrame, ties: DataFrame) -> DataFrame:
    """Compute each block's ``fault``, assuming the current statuses in ``judged`` are correct."""
    first_inserts = (
        ties.filter("is_held")
        .join(judged.filter("status = 'loaded'"), BLOCK_KEY, "left_semi")
        .groupBy("dump_id", "tie")
        .agg(F.min("start_line").alias("loaded_at"))
    )
    error = """CASE
        WHEN bool_or(is_held AND is_stored) THEN 'bad_key'
        WHEN bool_or(NOT is_held AND NOT is_stored) THEN 'orphan'
    END"""
    return (
        lookup(ties, first_inserts, ["dump_id", "tie"])
        .withColumn("is_stored", F.expr("coalesce(loaded_at < start_line, false)"))
        .groupBy(*BLOCK_KEY)
        .agg(F.expr(error).alias("fault"), F.bool_or("is_held").alias("holds_a_tie"))
    )


def _find_block_errors(ties: DataFrame) -> DataFrame:
    """Compute each block's ``fault`` by scanning each dump's dependencies in block order."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def validate_partition(batches):
        dump_id, loaded_keys = None, set()
        for batch in batches:
            errors = []
            for block in batch.to_pylist():
                if block["dump_id"] != dump_id:
                    dump_id, loaded_keys = block["dump_id"], set()
                if not loaded_keys.isdisjoint(block["held"]):
                    errors.append("bad_key")
                elif not loaded_keys.issuperset(block["needed"]):
                    errors.append("orphan")
                else:
                    errors.append(None)
                    loaded_keys.update(block["held"])
            yield batch.select(BLOCK_KEY).append_column(
                "fault", pa.array(errors, pa.string())
            )

    return (
        ties.groupBy(*BLOCK_KEY)
        .agg(
            F.expr("collect_list(if(is_held, tie, NULL)) AS held"),
            F.expr("collect_list(if(is_held, NULL, tie)) AS needed"),
        )
        .repartition("dump_id")
        .sortWithinPartitions(*BLOCK_KEY)
        .mapInArrow(
            validate_partition, "dump_id bigint, start_line bigint, fault string"
        )
    )
