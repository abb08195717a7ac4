"""Greedy maximum coverage: repeatedly select the set that adds the most uncovered items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import lookup
from milepost.sources.scratch import pin, stage

# Each shortlisted set uses one bit of a signed 64-bit mask.
SHORTLIST_SIZE = 62


def greedy_cover(
    members: DataFrame,
    set_id_col: str,
    item_cols: Sequence[str],
    max_sets: int,
    shortlist_size: int = SHORTLIST_SIZE,
) -> list[tuple[int, int]]:
    """Return up to ``max_sets`` (set id, marginal gain) pairs, breaking ties by lowest id.

    ``members`` has one distinct row per set and item. To avoid a shuffle per selection, the largest
    sets are shortlisted and each item is reduced to a bitmask of those that contain it. Marginal
    gains never increase, so a selection from the masks is correct as long as it beats the last
    known gain of the best set outside the shortlist. Otherwise the shortlist is rebuilt.
    """
    selected: list[tuple[int, int]] = []
    while len(selected) < max_sets:
        members = stage(members)
        set_sizes = (
            members.groupBy(set_id_col).count().orderBy(F.desc("count"), set_id_col)
        )
        top_sets = [
            (row[set_id_col], row["count"])
            for row in set_sizes.take(shortlist_size + 1)
        ]
        if not top_sets:
            break
        bit_by_set = {
            set_id: 1 << index
            for index, (set_id, _) in enumerate(top_sets[:shortlist_size])
        }
        shortlist_ids = F.lit(list(bit_by_set)).cast("array<bigint>")
        bit = F.map_from_arrays(shortlist_ids, F.lit(list(bit_by_set.values())))[
            F.col(set_id_col)
        ]
        masks = members.groupBy(*item_cols).agg(
            F.coalesce(F.sum(bit), F.lit(0)).alias("mask")
        )
        newly_selected = _pick_from_masks(
            pin(masks.groupBy("mask").count()),
            bit_by_set,
            top_sets[shortlist_size:],
            max_sets - len(selected),
        )
        selected += newly_selected
        if len(top_sets) <= shortlist_size:
            break
        selected_mask = sum(bit_by_set[set_id] for set_id, _ in newly_selected)
        members = lookup(
            members, masks.filter(f"mask & {selected_mask} = 0"), item_cols, "left_semi"
        )
    return selected


def _pick_from_masks(
    mask_counts: DataFrame,
    bit_by_set: dict[int, int],
    excluded_sets: list[tuple[int, int]],
    max_sets: int,
) -> list[tuple[int, int]]:
    gain_exprs = [
        f"coalesce(sum(if(mask & {bit} != 0, count, 0)), 0)"
        for bit in bit_by_set.values()
    ]
    selected, selected_mask = [], 0
    while len(selected) < max_sets:
        gains = (
            mask_counts.filter(f"mask & {selected_mask} = 0")
            .selectExpr(*gain_exprs)
            .first()
        )
        best_id, gain = max(
            [*zip(bit_by_set, gains), *excluded_sets], key=lambda x: (x[1], -x[0])
        )
        if best_id not in bit_by_set or gain == 0:
            break
        selected.append((best_id, gain))
        selected_mask |= bit_by_set[best_id]
    return selected
