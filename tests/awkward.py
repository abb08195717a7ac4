"""Generate small random tables with ties, nulls, boundary values and skew on one license plate.

All names, addresses and malformed dump lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from milepost.schema import DATABASE_TABLES

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1

STATES = ["AA", "AA", "AA", "BB", "aa", "É", ""]
PLATES = [
    "P1",
    "P2",
    "P3",
    "Q1",
    "Q2",
    "p1",
    "P 1",
    "",
    "😀1",
    "ＰＱ",
    "1234567",
    "1234568",
    "2:X",
]
LICENCES = ["L1", "L2", "L3", "L4", "l1", "", "Ü1", "😀", "￮"]
MARKERS = [
    None,
    -999.9,
    -1.0,
    0.0,
    0.9,
    1.0,
    5.0,
    5.0,
    10.0,
    10.0,
    15.0,
    20.0,
    30.0,
    999.9,
]
FLAGS = [True, True, False, False, None]
FINES = [
    None,
    0,
    0,
    -7,
    -1,
    1,
    3,
    10,
    10,
    40,
    40,
    150,
    151,
    200,
    999,
    INT_MAX,
    -INT_MAX - 1,
]
CAPS = [
    None,
    -5,
    0,
    1,
    10,
    41,
    165,
    300,
    1200,
    INT_MAX,
    INT_MAX + 999,
    10**12,
    LONG_MAX,
]
NAMES = [
    None,
    "",
    "  ",
    "Ana Tél",
    " ana  TÉL ",
    "Ana Tel",
    "Bo|Ek",
    "back\\slash",
    "two\r\nlines",
]

# Raw dump field values by type, as (valid values, borderline or invalid values).
FIELDS = {
    "bigint": (
        ["1", "2", "3", "002", "+3", " 1 "],
        ["", "1.0", "٣", "1\t", str(2**63), str(-(2**63))],
    ),
    "int": (["0", "-0", "55"], ["1e3", str(2**31), "9" * 50, "--1", "0" * 50 + "7"]),
    "decimal": (
        ["1", "2.25", "-2.25", "999.94", "-0.04"],
        ["999.95", ".5", "5.", "1." + "4" * 60],
    ),
    "boolean": (["TRUE", "false", " tRuE "], ["t", "1", "", "FALſE"]),
    "date": (
        ["2024-02-29", " 1500-03-01"],
        ["2023-02-29", "2024-2-3", "0000-01-01", "2024-01-01T"],
    ),
    "timestamp": (
        [
            f"2024-03-10 02:{n}:00{part}"
            for n in range(10, 30)
            for part in ("", ".0", ".25")
        ],
        [
            "2024-03-10 24:00:00",
            "2024-03-10",
            "2024-03-10 01:00:60",
            "2024-03-10 01:00:00.1234567",
        ],
    ),
    "code": (["A", "A  ", "a", "B"], ["", " A", "😀😀", "TOOLONGCODE", "A\\B", "\\n"]),
    "text": (
        ["", "NULL", '"a",b', " é ", "x" * 20 + " " * 50],
        ["x" * 61, "\\N ", "😀" * 20],
    ),
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def deduplicate(rows: list[tuple], *key_indices: int) -> list[tuple]:
        return list(
            {tuple(row[index] for index in key_indices): row for row in rows}.values()
        )

    def simulate_redelivery(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    def random_timestamp() -> datetime:
        """Sample from a coarse time grid, so gaps hit thresholds exactly or miss by microseconds."""
        day = choice([6, 8, 9, 10, 10, 10, 11, 12])
        offset = timedelta(
            minutes=5 * rng.randrange(48), microseconds=choice([0, 0, 0, 1, -1])
        )
        return datetime(2024, 3, day) + offset

    def random_vehicle_key() -> tuple:
        if rng.random() < 0.35:
            return "AA", "P1"
        return choice([*STATES, None]), choice([*PLATES, None])

    def random_owner_key() -> tuple:
        return choice([*STATES, None]), choice([*LICENCES, None])

    speed_limits = [60, 60, 0, -5, None, 30, 120, INT_MAX]
    highways = [
        (n, choice(MARKERS), speed_limits[n % len(speed_limits)])
        for n in range(22)
        if n != 6
    ]
    exits = [
        (
            highway,
            exit_num,
            choice(NAMES),
            choice(MARKERS),
            choice(NAMES),
            choice(STATES),
            choice(FLAGS),
        )
        for highway in range(24)
        for exit_num in range(30 if highway == 0 else rng.randrange(2, 7))
    ]
    interchanges = [
        (
            choice([0, 1, *range(25)]),
            rng.randrange(4),
            rng.randrange(25),
            rng.randrange(4),
        )
        for _ in range(42)
    ]
    camera_highways = [0, 0, 0, 1, 1, *range(8), None]
    cameras = [
        (n, choice(camera_highways), choice(MARKERS), choice(FLAGS)) for n in range(30)
    ]
    cameras += [(40 + n, 1, 2.0 * n, choice(FLAGS)) for n in range(6)] + [
        (50, 0, 3.0, True)
    ]

    dates = [
        None,
        date(1500, 1, 1),
        date(2024, 3, 9),
        date(2024, 3, 10),
        date(9999, 12, 31),
    ]
    addresses = [
        None,
        "",
        " ",
        "1 Main St",
        "1  MAIN st ",
        *(f"{n} Elm Way" for n in range(25)),
    ]
    owners = [
        (choice(STATES), choice(LICENCES), choice(NAMES[:6] + NAMES), choice(addresses))
        + (
            choice(dates),
            choice(dates),
            choice([None, 0, 1, 2, 3, -1, INT_MAX]),
            choice(FINES),
        )
        for _ in range(90)
    ]
    owners.append(("AA", "L1", "Ana Tel", None, None, dates[2], 1, 10))
    vehicles = [
        (
            choice(STATES),
            choice(PLATES),
            *random_owner_key(),
            choice([None, 1899, 1900, 2025, 2026]),
            choice(STATES),
        )
        for _ in range(80)
    ]
    vehicles.append(("AA", "P1", "AA", "L1", 2020, "RE"))

    photos = [
        (choice([0, 0, *range(32)]), *random_vehicle_key(), random_timestamp())
        for _ in range(1100)
    ]
    for index, plate in enumerate(PLATES):
        start = datetime(2024, 3, 10, 1, 20) + timedelta(seconds=2.5 * index)
        photos += [
            (40 + n, "CC", plate, start + timedelta(minutes=25 * n)) for n in range(6)
        ]
    photos = deduplicate(photos, 0, 3)

    feed = []
    for upload_id in range(400):
        camera, state, plate, taken_at = (
            choice([0, 1, 2, *range(32), None]),
            *random_vehicle_key(),
            random_timestamp(),
        )
        if rng.random() < 0.25:
            camera, _, _, taken_at = choice(
                photos[:10] + [row[1:5] for row in feed if row[4]]
            )
        plate = choice([plate] * 8 + [plate and plate + "  ", " P1", "P" * 500])
        delay = timedelta(
            seconds=choice([0, 1, 60, 3600, 3600.000001, -0.000001, 90000])
        )
        state = choice([state] * 12 + ["AA ", "AAA"])
        feed.append(
            (
                upload_id,
                camera,
                state,
                plate,
                choice([taken_at] * 20 + [None]),
                taken_at + delay,
            )
        )

    change_times = [None, *(random_timestamp() for _ in range(25))]
    change_types = ["upsert"] * 6 + ["delete", "delete", "UPSERT", None]
    changes = [
        (
            n,
            choice(change_times),
            choice(change_types),
            *random_vehicle_key(),
            *choice([random_owner_key(), ("AA", "L1")]),
            2000,
            None,
        )
        for n in range(160)
    ]
    calls = [
        (
            n,
            random_timestamp(),
            choice(
                ["camera_report", "open_exits", "assess_fines"] * 3 + ["ping", None]
            ),
        )
        + (
            choice([None, 50, *range(34)]),
            choice([None, 0, 0, *range(26)]),
            choice(CAPS),
        )
        for n in range(150)
    ]
    return {
        "highways": highways,
        "exits": exits,
        "interchanges": deduplicate(interchanges, 0, 1, 2, 3),
        "cameras": cameras,
        "owners": deduplicate(owners, 0, 1),
        "vehicles": deduplicate(vehicles, 0, 1),
        "photos": photos,
        "photo_feed": simulate_redelivery(feed),
        "vehicle_changes": simulate_redelivery(changes),
        "service_calls": simulate_redelivery(calls),
        "dump_lines": [
            (dump_id, 3 * index - 5, line)
            for dump_id, num_blocks in enumerate([90, 25, 14, 7, 7, 1])
            for index, line in enumerate(_generate_dump_lines(rng, num_blocks))
        ],
    }


def _generate_dump_lines(rng: random.Random, num_blocks: int) -> list[str]:
    def random_field(field_type: str) -> str:
        valid_values, edge_cases = FIELDS[field_type]
        return rng.choice(
            rng.choices([valid_values, edge_cases, ["\\N"]], [30, 1, 2])[0]
        )

    lines = []
    for block_index in range(num_blocks):
        tables = list(DATABASE_TABLES.values())
        table = tables[block_index % 7] if rng.random() < 0.8 else rng.choice(tables)
        lines += rng.sample(
            ["", "-- COPY photos", " COPY exits", "\\.", "1|2|3", "COPY"], 2
        )
        headers = [
            f"COPY {table.name.title()} FROM stdin;",
            f"cOpY   {table.name.upper()}",
        ]
        lines.append(
            rng.choice(headers * 10 + ["COPY ", "COPY gantries x", "COPY a/b=c"])
        )
        for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 3, 12])):
            line = "|".join(random_field(column.kind) for column in table.fields)
            lines.append(
                rng.choice([line] * 60 + ["", line + "|", "COPY owners", "\\. "])
            )
        if rng.random() < 0.95 and block_index < num_blocks - 1:
            lines.append("\\.")
    return lines
