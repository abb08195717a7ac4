"""Register the database tables in the Spark catalog for SQL users and downstream jobs."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.concurrency import map_concurrently
from milepost.schema import DATABASE_TABLES, Table
from milepost.settings import TILE_ROWS
from milepost.sources.files import HadoopFileSystem

PAIR_VIEW = "distances_and_intervals"

# Salt the self-join to handle skew. If a plate's photos on a highway exceed the tile size, they are
# hashed into tiles and each pair of tiles gets its own join key. All other plates use a single
# tile, so their rows are not replicated.
_PAIR_VIEW_QUERY = """
WITH sightings AS (
    SELECT highway_num, vehicle_state, vehicle_license_plate, mile_marker, photo_timestamp,
        camera_id
    FROM {namespace}.photos JOIN {namespace}.cameras USING (camera_id)),
crowded AS (
    SELECT vehicle_license_plate, vehicle_state, highway_num, ceil(count(*) / {tile_rows}) AS tiles
    FROM sightings GROUP BY ALL HAVING tiles > 1),
tiled AS (
    SELECT *, pmod(xxhash64(camera_id, photo_timestamp), coalesce(tiles, 1)) AS tile,
        explode(sequence(0, coalesce(tiles, 1) - 1)) AS meets
    FROM sightings LEFT JOIN crowded USING (vehicle_license_plate, vehicle_state, highway_num))
SELECT highway_num, vehicle_state, vehicle_license_plate,
    abs(later.mile_marker - earlier.mile_marker) AS dist_between_camera_mile_markers,
    ((later.photo_timestamp - earlier.photo_timestamp) div INTERVAL '0.000001' SECOND) / 3.6e9
        AS photo_interval_in_hours
FROM (SELECT *, tile AS first_tile, meets AS second_tile FROM tiled) earlier
JOIN (SELECT *, meets AS first_tile, tile AS second_tile FROM tiled) later
    USING (vehicle_license_plate, vehicle_state, highway_num, first_tile, second_tile)
WHERE later.photo_timestamp > earlier.photo_timestamp
"""


def create_tables(
    spark: SparkSession,
    namespace: str,
    tables: Mapping[str, DataFrame],
    folder: str,
    reset: bool = False,
) -> None:
    """Drop ``namespace`` if it exists and recreate it with the seven tables and the pair view.

    The tables are external and stored in a new subfolder of ``folder``. Columns are cast to their
    declared types, except that ``bigint`` is not narrowed to ``int``. If the namespace location
    contains files (existing managed tables), raise ``FileExistsError`` unless ``reset`` is set.
    With ``reset``, those tables are dropped but their data files are preserved.
    """
    if not namespace.isidentifier():
        raise ValueError(f"{namespace!r} is not a plain namespace name")
    has_managed_data = False
    if spark.catalog.databaseExists(namespace):
        location = unquote(spark.catalog.getDatabase(namespace).locationUri)
        has_managed_data = bool(HadoopFileSystem(spark).names_in(location))
        if has_managed_data and not reset:
            raise FileExistsError(f"{namespace} has tables of its own in {location}")
    base_path = f"{folder}/{namespace}-{uuid4().hex}"

    def write_table(table: Table) -> str:
        df = tables[table.name]
        bigint_cols = {name for name, dtype in df.dtypes if dtype == "bigint"}
        target_types = {
            field.name: (
                "bigint"
                if field.kind == "int" and field.name in bigint_cols
                else field.spark_type
            )
            for field in table.fields
        }
        typed_df = df.select(
            *(F.col(name).cast(dtype) for name, dtype in target_types.items())
        )
        typed_df.write.parquet(f"{base_path}/{table.name}")
        return ", ".join(f"{name} {dtype}" for name, dtype in typed_df.dtypes)

    # Write the data files first so that a failed write leaves the existing namespace intact.
    schemas = map_concurrently(spark, write_table, DATABASE_TABLES.values())
    if has_managed_data:
        _detach_data_files(spark, namespace, f"{base_path}/nothing")
    spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")
    spark.sql(
        f"CREATE NAMESPACE {namespace} LOCATION {_quote_sql_string(f'{base_path}/namespace')}"
    )
    for table, schema in zip(DATABASE_TABLES.values(), schemas):
        spark.sql(
            f"CREATE TABLE {namespace}.{table.name} ({schema}) "
            f"USING parquet LOCATION {_quote_sql_string(f'{base_path}/{table.name}')}"
        )
    query = _PAIR_VIEW_QUERY.format(namespace=namespace, tile_rows=TILE_ROWS.get(spark))
    spark.sql(f"CREATE VIEW {namespace}.{PAIR_VIEW} AS {query}")


def _detach_data_files(spark: SparkSession, namespace: str, unused_folder: str) -> None:
    """Point a namespace and its managed tables at ``unused_folder`` so a drop deletes no data."""
    set_location = f"SET LOCATION {_quote_sql_string(HadoopFileSystem(spark).qualified(unused_folder))}"
    for table in spark.catalog.listTables(namespace):
        if table.tableType != "MANAGED":
            continue
        qualified_name = f"{namespace}.`{table.name}`"
        if any(
            column.isPartition for column in spark.catalog.listColumns(qualified_name)
        ):
            for (partition,) in spark.sql(
                f"SHOW PARTITIONS {qualified_name}"
            ).collect():
                values = (
                    map(unquote, segment.split("=", 1))
                    for segment in partition.split("/")
                )
                spec = ", ".join(
                    f"`{column}` = {_quote_sql_string(value)}"
                    for column, value in values
                )
                spark.sql(
                    f"ALTER TABLE {qualified_name} PARTITION ({spec}) {set_location}"
                )
        spark.sql(f"ALTER TABLE {qualified_name} {set_location}")
    spark.sql(f"ALTER NAMESPACE {namespace} {set_location}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
