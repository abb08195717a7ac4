"""Road network analysis, including the impact of closed exits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.speed import to_miles, to_tenths
from milepost.operators import graphs, roads
from milepost.operators.exits import closed_exits
from milepost.operators.joins import lookup, union_all
from milepost.operators.journeys import Timeline, legs
from milepost.operators.ordering import ChunkedWindow
from milepost.operators.passages import with_passing_vehicles
from milepost.schema import EXIT_KEY
from milepost.sources.scratch import stage
from milepost.sources.tables import TableSource, read_table, read_tables


def closed_exits_by_highway(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count and list each highway's closed exits, to show the impact of reopening them."""
    highways, exits = read_tables(spark, data, "highways", "exits")
    return (
        highways.join(exits, "highway_num", "left")
        .groupBy("highway_num")
        .agg(
            F.count("exit_num").alias("exit_count"),
            F.expr("count_if(NOT is_exit_open) AS closed_count"),
            F.expr("count(exit_num) - count(is_exit_open) AS unknown_count"),
            F.expr(
                "sort_array(collect_list(if(NOT is_exit_open, exit_num, NULL)))"
            ).alias("closed_exit_nums"),
        )
    )


def closed_exit_detours(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find the nearest open exit on the same highway for each closed exit."""
    exits = read_table(spark, data, "exits")
    # Window partitions are bounded: one row per distinct mile marker, at most 20,000 per highway.
    window_sql = "OVER (PARTITION BY highway_num ORDER BY mile_marker)"
    open_exit_sql = "if(open_exit IS NULL, NULL, struct(mile_marker, open_exit))"

    def build_detour_sql(direction: str) -> str:
        miles_sql = f"abs({direction}.mile_marker - mile_marker) AS detour_miles"
        return f"if({direction} IS NULL, NULL, struct({miles_sql}, {direction}.open_exit AS detour_exit_num))"

    nearest_open = (
        exits.filter("mile_marker IS NOT NULL AND is_exit_open IS NOT NULL")
        .groupBy("highway_num", "mile_marker")
        .agg(F.expr("min(if(is_exit_open, exit_num, NULL)) AS open_exit"))
        .selectExpr(
            "*",
            f"last({open_exit_sql}) IGNORE NULLS {window_sql} AS behind",
            f"lead({open_exit_sql}) IGNORE NULLS {window_sql} AS ahead",
        )
        .withColumn(
            "way",
            F.expr(f"least({build_detour_sql('behind')}, {build_detour_sql('ahead')})"),
        )
    )
    return (
        closed_exits(exits)
        .join(nearest_open, ["highway_num", "mile_marker"], "left")
        .select(*EXIT_KEY, "mile_marker", "way.detour_exit_num", "way.detour_miles")
    )


def closed_exit_stretches(
    spark: SparkSession, data: TableSource, min_exits: int = 2
) -> DataFrame:
    """Find highway stretches with at least ``min_exits`` consecutive closed exits."""
    located_exits = read_table(spark, data, "exits").filter("mile_marker IS NOT NULL")
    order_by = ["mile_marker", "exit_num"]
    return (
        ChunkedWindow(located_exits, ["highway_num"], order_by)
        .running(
            located_exits,
            passable_so_far=(F.sum, F.expr("int(is_exit_open IS NOT FALSE)")),
        )
        .filter("NOT is_exit_open")
        .groupBy("highway_num", "passable_so_far")
        .agg(
            F.min(F.struct(*order_by)).alias("first"),
            F.max(F.struct(*order_by)).alias("last"),
            F.count("*").alias("exit_count"),
        )
        .filter(F.col("exit_count") >= min_exits)
        .selectExpr(
            "highway_num",
            "first.exit_num AS first_exit_num",
            "last.exit_num AS last_exit_num",
            "exit_count",
            "first.mile_marker AS start_marker",
            "last.mile_marker AS end_marker",
        )
    )


def traffic_past_closed_exits(spark: SparkSession, data: TableSource) -> DataFrame:
    """Measure the traffic passing each closed exit, to decide which to reopen first."""
    photos, cameras, exits = read_tables(spark, data, "photos", "cameras", "exits")
    exit_positions = closed_exits(exits).select(
        *EXIT_KEY, to_tenths("mile_marker").alias("position")
    )
    return with_passing_vehicles(exit_positions, legs(photos, cameras)).select(
        *EXIT_KEY, "passing_legs", "vehicle_count"
    )


def highway_components(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find the connected components of the highway graph, excluding interchanges at closed exits."""
    highways, exits, interchanges = read_tables(
        spark, data, "highways", "exits", "interchanges"
    )
    passable_interchanges = roads.between_exits(
        roads.between_known_highways(interchanges, highways),
        roads.passable(exits).select(*EXIT_KEY),
    )
    edges = passable_interchanges.selectExpr(
        "highway_num1 AS src", "highway_num2 AS dst"
    )
    component_labels = graphs.connected_components(edges).toDF("highway_num", "group")
    members = highways.join(component_labels, "highway_num", "left").selectExpr(
        "highway_num", "coalesce(group, highway_num) AS group"
    )
    components = members.groupBy("group").agg(
        F.min("highway_num").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup(members, components, ["group"], "inner").drop("group")


def shortest_miles_from_hub(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute the shortest-path distance from the highway with the most open ramps to every exit.

    Closed exits can be driven past but not used to change highways.
    """
    exits, interchanges = read_tables(spark, data, "exits", "interchanges")
    located_exits = roads.placed_exits(exits)
    ramps = stage(roads.ramps(interchanges, exits).filter("is_open"))
    hub_row = (
        union_all(
            [ramps.withColumnRenamed("from_highway_num", "highway_num"), located_exits]
        )
        .groupBy("highway_num")
        .agg(F.count("leave").alias("ramps"))
        .orderBy(F.desc("ramps"), "highway_num")
        .first()
    )
    hub = hub_row.highway_num if hub_row else None
    return roads.with_distance_from(located_exits, ramps, hub).select(
        *EXIT_KEY,
        F.lit(hub).cast("bigint").alias("hub_highway_num"),
        to_miles(F.col("distance"), precision=12).alias("miles"),
    )


def critical_highway_links(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find bridge edges: highway links whose removal would disconnect the network."""
    highways, interchanges = read_tables(spark, data, "highways", "interchanges")
    edges = roads.highway_links(roads.between_known_highways(interchanges, highways))
    bridge_edges = graphs.find_bridges(edges.toDF("src", "dst"))
    return bridge_edges.toDF("highway_a", "highway_b", "highways_cut_off")


def camera_flow_rank(
    spark: SparkSession, data: TableSource, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank cameras by weighted PageRank over vehicle transitions between consecutive cameras."""
    photos, cameras = read_tables(spark, data, "photos", "cameras")
    camera_ids = cameras.select("camera_id")
    timeline = Timeline(photos)
    edges = (
        timeline.moves(timeline.photos.join(camera_ids, "camera_id"))
        .filter("camera_id != from_camera_id")
        .groupBy("from_camera_id", "camera_id")
        .count()
        .toDF("src", "dst", "weight")
    )
    ranks = graphs.page_rank(camera_ids.toDF("node"), edges, iterations, damping)
    return ranks.toDF("camera_id", "flow_rank")
