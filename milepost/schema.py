"""Table schemas for the road-camera database: columns, primary keys and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

VEHICLE_KEY = ["vehicle_state", "vehicle_license_plate"]
OWNER_KEY = ["owner_state", "owner_license_id"]
EXIT_KEY = ["highway_num", "exit_num"]
PHOTO_KEY = ["camera_id", "photo_timestamp"]

# Spark sorts fastest when the leading column has high cardinality, so sort by plate first.
PLATE_FIRST_KEY = ["vehicle_license_plate", "vehicle_state"]

_SPARK_TYPES = {
    "code": "string",
    "text": "string",
    "decimal": "decimal(4,1)",
    "timestamp": "timestamp_ntz",
}


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum character length of a code or text value."""

    name: str
    kind: str
    width: int | None = None

    @property
    def spark_type(self) -> str:
        return _SPARK_TYPES.get(self.kind, self.kind)


@dataclass(frozen=True)
class ForeignKey:
    """Columns that reference the primary key of ``parent``. Not enforced if any of them is null."""

    name: str
    columns: list[str]
    parent: str


@dataclass(frozen=True)
class Table:
    name: str
    fields: list[Field]
    key: list[str]
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.spark_type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


_VEHICLE_FIELDS = [
    Field("vehicle_state", "code", 2),
    Field("vehicle_license_plate", "code", 7),
]
_OWNER_FIELDS = [Field("owner_state", "code", 2), Field("owner_license_id", "code", 8)]

HIGHWAYS = Table(
    "highways",
    [
        Field("highway_num", "bigint"),
        Field("length", "decimal"),
        Field("speed_limit", "int"),
    ],
    key=["highway_num"],
)
EXITS = Table(
    "exits",
    [
        Field("highway_num", "bigint"),
        Field("exit_num", "bigint"),
        Field("description", "text", 60),
        Field("mile_marker", "decimal"),
        Field("exit_city", "text", 20),
        Field("exit_state", "code", 2),
        Field("is_exit_open", "boolean"),
    ],
    key=EXIT_KEY,
    foreign_keys=(ForeignKey("exits_highway", ["highway_num"], "highways"),),
)
INTERCHANGES = Table(
    "interchanges",
    [
        Field("highway_num1", "bigint"),
        Field("exit_num1", "bigint"),
        Field("highway_num2", "bigint"),
        Field("exit_num2", "bigint"),
    ],
    key=["highway_num1", "exit_num1", "highway_num2", "exit_num2"],
    foreign_keys=(
        ForeignKey("interchanges_exit1", ["highway_num1", "exit_num1"], "exits"),
        ForeignKey("interchanges_exit2", ["highway_num2", "exit_num2"], "exits"),
    ),
)
CAMERAS = Table(
    "cameras",
    [
        Field("camera_id", "bigint"),
        Field("highway_num", "bigint"),
        Field("mile_marker", "decimal"),
        Field("is_camera_working", "boolean"),
    ],
    key=["camera_id"],
    foreign_keys=(ForeignKey("cameras_highway", ["highway_num"], "highways"),),
)
OWNERS = Table(
    "owners",
    [
        *_OWNER_FIELDS,
        Field("name", "text", 60),
        Field("address", "text", 60),
        Field("start_date", "date"),
        Field("expiration_date", "date"),
        Field("speeding_violations", "int"),
        Field("fine", "int"),
    ],
    key=OWNER_KEY,
)
VEHICLES = Table(
    "vehicles",
    [*_VEHICLE_FIELDS, *_OWNER_FIELDS, Field("year", "int"), Field("color", "code", 2)],
    key=VEHICLE_KEY,
    foreign_keys=(ForeignKey("vehicles_owner", OWNER_KEY, "owners"),),
)
PHOTOS = Table(
    "photos",
    [
        Field("camera_id", "bigint"),
        *_VEHICLE_FIELDS,
        Field("photo_timestamp", "timestamp"),
    ],
    key=PHOTO_KEY,
    foreign_keys=(
        ForeignKey("photos_camera", ["camera_id"], "cameras"),
        ForeignKey("photos_vehicle", VEHICLE_KEY, "vehicles"),
    ),
)

PHOTO_FEED = Table(
    "photo_feed",
    [Field("upload_id", "bigint"), *PHOTOS.fields, Field("received_at", "timestamp")],
    key=["upload_id"],
)
VEHICLE_CHANGES = Table(
    "vehicle_changes",
    [
        Field("change_id", "bigint"),
        Field("changed_at", "timestamp"),
        Field("change_kind", "string"),
        *VEHICLES.fields,
    ],
    key=["change_id"],
)
SERVICE_CALLS = Table(
    "service_calls",
    [
        Field("call_id", "bigint"),
        Field("called_at", "timestamp"),
        Field("call_kind", "string"),
        Field("camera_id", "bigint"),
        Field("highway_num", "bigint"),
        Field("max_fine_total", "bigint"),
    ],
    key=["call_id"],
)
DUMP_LINES = Table(
    "dump_lines",
    [
        Field("dump_id", "bigint"),
        Field("line_no", "bigint"),
        Field("line_text", "string"),
    ],
    key=["dump_id", "line_no"],
)

HIGHWAY_CAPACITIES = Table(
    "highway_capacities",
    [
        Field("highway_num", "bigint"),
        Field("lanes", "int"),
        Field("hourly_capacity", "int"),
    ],
    key=["highway_num"],
)
TRIP_SURVEY = Table(
    "trip_survey",
    [
        Field("trip_id", "bigint"),
        Field("origin_highway_num", "bigint"),
        Field("origin_exit_num", "bigint"),
        Field("destination_highway_num", "bigint"),
        Field("destination_exit_num", "bigint"),
        Field("vehicles_per_hour", "decimal(7,2)"),
    ],
    key=["trip_id"],
)

# The seven database tables in dependency order (parents before children).
DATABASE_TABLES = {
    table.name: table
    for table in (HIGHWAYS, EXITS, INTERCHANGES, CAMERAS, OWNERS, VEHICLES, PHOTOS)
}

# Unvalidated inputs. In the first three, redelivered rows produce duplicate keys.
RAW_INPUTS = {
    table.name: table
    for table in (PHOTO_FEED, VEHICLE_CHANGES, SERVICE_CALLS, DUMP_LINES)
}

PLANNING_INPUTS = {table.name: table for table in (HIGHWAY_CAPACITIES, TRIP_SURVEY)}

ALL_TABLES = DATABASE_TABLES | RAW_INPUTS | PLANNING_INPUTS
