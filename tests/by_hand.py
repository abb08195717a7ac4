"""Pure-Python reference implementations of jobs hard to express in SQL. Each takes a data directory."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, pairwise

from milepost.schema import DATABASE_TABLES, Field
from tests.support import read_rows


@dataclass
class DumpBlock:
    dump_id: int
    start_line: int
    table_name: str
    lines: list[tuple[int, str]] = field(default_factory=list)


def blocks(data_dir: str) -> list[DumpBlock]:
    parsed_blocks, current = [], None
    for dump_id, line_no, text in sorted(read_rows(data_dir, "dump_lines")):
        if current and current.dump_id != dump_id:
            current = None
        if current is None and text[:5].lower() == "copy ":
            tokens = [token for token in text.split(" ") if token] + [""]
            current = DumpBlock(dump_id, line_no, tokens[1].lower())
            parsed_blocks.append(current)
        elif text == "\\.":
            current = None
        elif current:
            current.lines.append((line_no, text))
    return parsed_blocks


class InvalidFieldError(Exception):
    pass


def parse_field(column: Field, raw: str):
    if raw == "\\N":
        return None
    if "\\" in raw:
        raise InvalidFieldError("bad_escape")
    if column.width:
        if len(raw.rstrip(" ")) > column.width:
            raise InvalidFieldError("too_long")
        return raw.rstrip(" ") if column.kind == "code" else raw[: column.width]
    text = raw.strip(" ")
    digit_mask = re.sub("[0-9]", "9", text)
    try:
        if column.kind == "boolean":
            return {"true": True, "false": False}[text.lower()]
        if column.kind == "date" and digit_mask == "9999-99-99":
            return date.fromisoformat(text)
        if column.kind == "timestamp" and re.fullmatch(
            r"9999-99-99 99:99:99(\.9{1,6})?", digit_mask
        ):
            return datetime.strptime(
                text if "." in text else text + ".0", "%Y-%m-%d %H:%M:%S.%f"
            )
    except (KeyError, ValueError):
        raise InvalidFieldError("unparseable") from None
    if column.kind == "decimal" and re.fullmatch(r"[+-]?9+(\.9+)?", digit_mask):
        if not Decimal("-999.95") < Decimal(text) < Decimal("999.95"):
            raise InvalidFieldError("out_of_range")
        return Decimal(text).quantize(Decimal("0.1"), ROUND_HALF_UP)
    if column.kind in ("int", "bigint") and re.fullmatch("[+-]?9+", digit_mask):
        bound = 2**31 if column.kind == "int" else 2**63
        if not -bound <= int(text) < bound:
            raise InvalidFieldError("out_of_range")
        return int(text)
    raise InvalidFieldError("unparseable")


def parse_line(table_name: str, text: str) -> dict | None:
    """Parse a line into a typed row; return None if the table is unknown or the line is malformed."""
    try:
        columns = DATABASE_TABLES[table_name].fields
        return {
            c.name: parse_field(c, raw)
            for c, raw in zip(columns, text.split("|"), strict=True)
        }
    except (InvalidFieldError, KeyError, ValueError):
        return None


def iter_data_lines(data_dir: str):
    for block in blocks(data_dir):
        for line_no, text in block.lines:
            yield block.dump_id, line_no, block.table_name, text


def get_primary_key(table_name: str, row: dict) -> tuple:
    return table_name, *(row[name] for name in DATABASE_TABLES[table_name].key)


def get_parent_keys(table_name: str, row: dict) -> set[tuple]:
    keys = [
        (fk.parent, *(row[n] for n in fk.columns))
        for fk in DATABASE_TABLES[table_name].foreign_keys
    ]
    return {key for key in keys if None not in key}


def load_delimited_tables(data_dir: str) -> list[tuple]:
    columns = dict.fromkeys(
        name for table in DATABASE_TABLES.values() for name in table.columns
    )
    rows = [
        (name, parse_line(name, text)) for _, _, name, text in iter_data_lines(data_dir)
    ]
    return [(name, *map(row.get, columns)) for name, row in rows if row]


def check_column_types(data_dir: str) -> list[tuple]:
    errors = []
    for dump_id, line_no, name, text in iter_data_lines(data_dir):
        if name not in DATABASE_TABLES:
            continue
        if text.count("|") + 1 != len(DATABASE_TABLES[name].fields):
            errors.append((dump_id, line_no, name, "*", text, "field_count"))
            continue
        for column, raw in zip(DATABASE_TABLES[name].fields, text.split("|")):
            try:
                parse_field(column, raw)
            except InvalidFieldError as exc:
                errors.append((dump_id, line_no, name, column.name, raw, str(exc)))
    return errors


def check_primary_keys(data_dir: str) -> list[tuple]:
    def format_value(value) -> str:
        if isinstance(value, datetime):
            return value.isoformat(" ", "microseconds")
        return "\\N" if value is None else str(value)

    rows = [
        (name, parse_line(name, text)) for _, _, name, text in iter_data_lines(data_dir)
    ]
    key_counts = Counter(get_primary_key(name, row) for name, row in rows if row)
    return [
        (
            name,
            "|".join(map(format_value, key)),
            "null_key" if None in key else "duplicate",
            count,
        )
        for (name, *key), count in key_counts.items()
        if None in key or count > 1
    ]


def load_dumps_strict(data_dir: str) -> list[tuple]:
    keys_by_dump, report = defaultdict(set), []
    for block in blocks(data_dir):
        loaded_keys, name = keys_by_dump[block.dump_id], block.table_name
        rows = [parse_line(name, text) for _, text in block.lines]
        keys = {get_primary_key(name, row) for row in rows if row}
        if name not in DATABASE_TABLES:
            status = "unknown_table"
        elif None in rows:
            status = "malformed"
        elif (
            len(keys) < len(rows)
            or keys & loaded_keys
            or any(None in key for key in keys)
        ):
            status = "bad_key"
        elif any(get_parent_keys(name, row) - loaded_keys for row in rows):
            status = "orphan"
        else:
            status = "loaded"
            loaded_keys |= keys
        loaded_count = len(rows) if status == "loaded" else 0
        report.append(
            (block.dump_id, block.start_line, name, len(rows), status, loaded_count)
        )
    return report


def load_dumps_with_quarantine(data_dir: str) -> list[tuple]:
    lines = list(iter_data_lines(data_dir))
    report = [
        (*line[:3], "unknown_table") for line in lines if line[2] not in DATABASE_TABLES
    ]
    seen_keys, loaded_keys = set(), set()
    for table_name in DATABASE_TABLES:
        for dump_id, line_no, name, text in lines:
            if name != table_name:
                continue
            row = parse_line(name, text)
            key = row and get_primary_key(name, row)
            if row is None:
                status = "malformed"
            elif None in key:
                status = "null_key"
            elif key in seen_keys:
                status = "duplicate"
            elif get_parent_keys(name, row) - loaded_keys:
                status = "orphan"
            else:
                status = "loaded"
                loaded_keys.add(key)
            seen_keys.add(key)
            report.append((dump_id, line_no, name, status))
    return report


def find_reachable_nodes(
    adjacency: dict, start, excluded_edge: set = frozenset()
) -> set:
    """Return the nodes reachable from ``start`` without using ``excluded_edge`` (a set of two nodes)."""
    visited, stack = {start}, [start]
    while stack:
        node = stack.pop()
        next_nodes = {
            neighbour
            for neighbour in adjacency[node] - visited
            if {node, neighbour} != excluded_edge
        }
        visited |= next_nodes
        stack += next_nodes
    return visited


def build_undirected_graph(edges) -> dict:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def bridges(edges) -> list[tuple]:
    adjacency = build_undirected_graph(edges)
    bridge_edges = []
    for low, high in {(min(edge), max(edge)) for edge in edges}:
        components = [
            find_reachable_nodes(adjacency, endpoint, {low, high})
            for endpoint in (low, high)
        ]
        if high not in components[0]:
            bridge_edges.append((low, high, min(map(len, components))))
    return bridge_edges


def compute_shortest_distances(edges: list[tuple], sources) -> dict:
    """Compute shortest distances from ``sources`` over directed ``(src, dst, cost)`` edges."""
    distances = dict.fromkeys(sources, 0)
    changed = True
    while changed:
        changed = False
        for src, dst, cost in edges:
            if src in distances and distances[src] + cost < distances.get(
                dst, float("inf")
            ):
                distances[dst], changed = distances[src] + cost, True
    return distances


def critical_highway_links(data_dir: str) -> list[tuple]:
    highway_nums = {row[0] for row in read_rows(data_dir, "highways")}
    return bridges(
        [
            (a, b)
            for a, _, b, _ in read_rows(data_dir, "interchanges")
            if {a, b} <= highway_nums
        ]
    )


def shortest_miles_from_hub(data_dir: str) -> list[tuple]:
    exits = [row for row in read_rows(data_dir, "exits") if row[3] is not None]
    markers = {row[:2]: row[3] for row in exits}
    usable_exits = {row[:2] for row in exits if row[6] is not False}
    ramps = [
        (r[:2], r[2:])
        for r in read_rows(data_dir, "interchanges")
        if {r[:2], r[2:]} <= usable_exits
    ]
    degrees = Counter(endpoint[0] for ramp in ramps for endpoint in ramp)
    hub = min(
        (row[0] for row in exits),
        key=lambda highway: (-degrees[highway], highway),
        default=None,
    )
    edges = [(a, b, 0) for a, b in ramps]
    same_highway_pairs = [(a, b) for a, b in combinations(markers, 2) if a[0] == b[0]]
    edges += [(a, b, abs(markers[a] - markers[b])) for a, b in same_highway_pairs]
    edges += [(b, a, cost) for a, b, cost in edges]
    distances = compute_shortest_distances(
        edges, [exit_key for exit_key in markers if exit_key[0] == hub]
    )
    return [(*exit_key, hub, distances.get(exit_key)) for exit_key in markers]


def photos_by_vehicle(data_dir: str) -> dict[tuple, list[tuple]]:
    """Return each vehicle's ``(timestamp, camera_id)`` pairs in sorted order."""
    trajectories = defaultdict(list)
    for camera, state, plate, taken_at in read_rows(data_dir, "photos"):
        if state is not None and plate is not None:
            trajectories[state, plate].append((taken_at, camera))
    return {vehicle: sorted(trajectory) for vehicle, trajectory in trajectories.items()}


def camera_flow_rank(data_dir: str) -> list[tuple]:
    transitions = {row[0]: Counter() for row in read_rows(data_dir, "cameras")}
    for trajectory in photos_by_vehicle(data_dir).values():
        for (src_time, src), (dst_time, dst) in pairwise(
            p for p in trajectory if p[1] in transitions
        ):
            if src != dst and dst_time - src_time <= timedelta(hours=1):
                transitions[src][dst] += 1
    ranks = {camera: 1 / len(transitions) for camera in transitions}
    for _ in range(20):
        dangling_mass = sum(
            rank for camera, rank in ranks.items() if not transitions[camera]
        )
        contributions = {
            camera: dangling_mass / len(transitions) for camera in transitions
        }
        for src, out_edges in transitions.items():
            for dst, weight in out_edges.items():
                contributions[dst] += ranks[src] * weight / out_edges.total()
        ranks = {
            camera: 0.15 / len(transitions) + 0.85 * contributions[camera]
            for camera in transitions
        }
    return list(ranks.items())


def linked_owner_groups(data_dir: str) -> list[tuple]:
    def normalize(text: str | None) -> str:
        return " ".join(word for word in (text or "").lower().split(" ") if word)

    rows = read_rows(data_dir, "owners")
    owners = {
        row[:2]: (normalize(row[2]), normalize(row[3]), row[7] or 0) for row in rows
    }
    adjacency = build_undirected_graph(
        (a, b)
        for (a, (name, address, _)), (b, other) in combinations(owners.items(), 2)
        if (address and address == other[1])
        or (name and name == other[0] and a[1] == b[1])
    )
    components = {owner: find_reachable_nodes(adjacency, owner) for owner in adjacency}
    return [
        (
            *owner,
            *min(component),
            len(component),
            sum(owners[member][2] for member in component),
        )
        for owner, component in components.items()
    ]


def greedy_set_cover(sets: dict[int, set], max_sets: int) -> list[tuple[int, int]]:
    selected, covered = [], set()
    while len(selected) < max_sets and any(items - covered for items in sets.values()):
        best_id = min(sets, key=lambda set_id: (-len(sets[set_id] - covered), set_id))
        selected.append((best_id, len(sets[best_id] - covered)))
        covered |= sets[best_id]
    return selected


def camera_repair_plan(data_dir: str) -> list[tuple]:
    camera_status = {row[0]: row[3] for row in read_rows(data_dir, "cameras")}
    vehicles_by_camera = defaultdict(set)
    for vehicle, trajectory in photos_by_vehicle(data_dir).items():
        if not any(camera_status.get(camera) for _, camera in trajectory):
            for _, camera in trajectory:
                if camera_status.get(camera) is False:
                    vehicles_by_camera[camera].add(vehicle)
    selected = greedy_set_cover(vehicles_by_camera, 10)
    return [
        (rank, camera, marginal_gain, sum(gain for _, gain in selected[:rank]))
        for rank, (camera, marginal_gain) in enumerate(selected, start=1)
    ]
