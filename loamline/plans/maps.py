"""Spatial soil moisture analysis: map tiles, dry patches and imputation of missing values."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.functions.clock import SECONDS_PER_HOUR, floor_time, utc_date
from loamline.functions.rules import (
    MEAN_DECIMALS,
    MOISTURE_THRESHOLD,
    has_coordinates,
    is_valid_reading,
)
from loamline.operators.tables import new_output_dir
from loamline.sources.schemas import SOIL_READINGS_SCHEMA, ZONES_SCHEMA

EARTH_RADIUS_METRES = 6_371_000.0
NEIGHBOUR_METRES = 1500.0

# Each grid level is GRID_SPLIT times finer than the previous one. Cells at the finest level are
# less than a micrometre wide and are treated as points.
GRID_SPLIT = 16
GRID_LEVELS = 8


def moisture_map_tiles(
    spark: SparkSession, data_dir: str, zoom_levels: Sequence[int] = (4, 16, 64)
) -> DataFrame:
    """Aggregate hourly moisture into square tiles at each zoom level (tiles per degree).

    Zones are weighted equally within a tile, regardless of their sensor count.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")

    zoom = F.col("tiles_per_degree")
    is_dry = F.round("moisture", MEAN_DECIMALS) < MOISTURE_THRESHOLD
    return (
        readings.filter(is_valid_reading())
        .groupBy(
            "zone_id", floor_time("received_at", SECONDS_PER_HOUR).alias("hour_start")
        )
        .agg(F.avg("moisture").alias("moisture"))
        .join(zones.filter(has_coordinates()), "zone_id")
        .withColumn("tiles_per_degree", F.explode(F.lit(list(zoom_levels))))
        .groupBy(
            "hour_start",
            "tiles_per_degree",
            F.floor(F.col("latitude") * zoom).cast("int").alias("tile_y"),
            F.floor(F.col("longitude") * zoom).cast("int").alias("tile_x"),
        )
        .agg(
            F.count("*").alias("zones"),
            F.avg("moisture").alias("avg_moisture"),
            F.min("moisture").alias("min_moisture"),
            F.count_if(is_dry).alias("dry_zones"),
        )
    )


def build_neighbour_index(
    zones: DataFrame, radius_metres: float
) -> tuple[DataFrame, DataFrame]:
    """Build a spatial index of neighbours within ``radius_metres`` without materialising all pairs.

    Returns ``zone_cells``, the grid cells containing each zone, and ``neighbour_cells``, the
    cells whose zones are all neighbours of that zone. Each neighbour is in exactly one such cell.
    Cells that straddle the search radius are subdivided at the next grid level. A dense cluster
    of zones around a default location therefore needs one row per zone, not one per pair.

    The grid is three-dimensional to avoid edge cases at the poles and the antimeridian.
    """
    # Scale so that one unit equals both the coarsest cell width and twice the search radius. All
    # neighbours of a zone then lie in the eight cells around its nearest grid corner.
    scale = 1 / (4 * math.sin(radius_metres / EARTH_RADIUS_METRES / 2))
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    axes = {
        "x": F.cos(latitude) * F.cos(longitude) * scale,
        "y": F.cos(latitude) * F.sin(longitude) * scale,
        "z": F.sin(latitude) * scale,
    }
    points = zones.filter(has_coordinates()).withColumns(axes).select("zone_id", *axes)
    root_cells = [
        F.array(
            F.lit(0),
            *[
                F.floor(F.col(axis) - 0.5) + offset
                for axis, offset in zip(axes, offsets)
            ],
        )
        for offsets in product((0, 1), repeat=3)
    ]

    def get_cell_id(level: int) -> Column:
        return F.array(
            F.lit(level), *[F.floor(F.col(axis) * GRID_SPLIT**level) for axis in axes]
        )

    # Minimum and maximum squared distances from a zone to the bounding box of a cell's zones.
    axis_gaps = [
        (F.col(f"min_{axis}") - F.col(axis), F.col(axis) - F.col(f"max_{axis}"))
        for axis in axes
    ]
    min_dist_sq = sum(F.greatest(*gap, F.lit(0.0)) ** 2 for gap in axis_gaps)
    max_dist_sq = sum(F.least(*gap) ** 2 for gap in axis_gaps)

    candidates = points.withColumn("parent", F.explode(F.array(*root_cells)))
    neighbour_cells = []
    for level in range(1, GRID_LEVELS + 1):
        bounding_boxes = points.groupBy(
            get_cell_id(level - 1).alias("parent"), get_cell_id(level).alias("cell")
        ).agg(
            *[F.min(axis).alias(f"min_{axis}") for axis in axes],
            *[F.max(axis).alias(f"max_{axis}") for axis in axes],
        )
        is_inside = (max_dist_sq <= 0.25) | (level == GRID_LEVELS)
        intersecting_cells = (
            candidates.join(bounding_boxes, "parent")
            .filter(min_dist_sq <= 0.25)
            .select("zone_id", *axes, "cell", is_inside.alias("is_inside"))
            .checkpoint()
        )
        neighbour_cells.append(
            intersecting_cells.filter(F.col("is_inside")).select("zone_id", "cell")
        )
        candidates = intersecting_cells.filter(~F.col("is_inside")).select(
            "zone_id", *axes, F.col("cell").alias("parent")
        )
        if candidates.isEmpty():
            break

    cell_ids = F.array(
        *[get_cell_id(level + 1) for level in range(len(neighbour_cells))]
    )
    zone_cells = points.select("zone_id", F.explode(cell_ids).alias("cell"))
    return zone_cells, reduce(DataFrame.unionByName, neighbour_cells)


def dry_patches(
    spark: SparkSession, data_dir: str, neighbour_metres: float = NEIGHBOUR_METRES
) -> DataFrame:
    """Cluster each day's neighbouring dry zones into patches, so dry spells can be managed by area.

    Patches are the connected components of the dry zones, found by randomised contraction
    (Bögeholz, Brand and Todor, 2020): each round ranks the nodes randomly and merges each into the
    lowest-ranked node in its neighbourhood. The graph shrinks by a constant factor each round, so
    even a chain of a million zones converges in a few dozen rounds.

    One patch may cover most of the farm. Adaptive query execution splits a skewed join key only if
    both sides are freshly shuffled, so each aggregate is checkpointed before it is joined back.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")

    dry_zones = (
        readings.filter(is_valid_reading())
        .groupBy("zone_id", utc_date("received_at").alias("report_date"))
        .agg(F.avg("moisture").alias("avg_moisture"))
        .filter(F.round("avg_moisture", MEAN_DECIMALS) < MOISTURE_THRESHOLD)
        .join(zones.filter(has_coordinates()), "zone_id", "left_semi")
        .checkpoint()
    )

    # Cells are small enough that all their zones are neighbours, so one dry zone represents each.
    zone_cells, neighbour_cells = build_neighbour_index(zones, neighbour_metres)
    cell_representatives = (
        dry_zones.join(zone_cells, "zone_id")
        .groupBy("report_date", "cell")
        .agg(F.min("zone_id").alias("other"))
        .checkpoint()
    )
    bidirectional_edges = F.array(
        F.struct(F.col("zone_id").alias("node"), F.col("other")),
        F.struct(F.col("other").alias("node"), F.col("zone_id").alias("other")),
    )
    edges = (
        dry_zones.join(zone_cells.unionByName(neighbour_cells), "zone_id")
        .join(cell_representatives, ["report_date", "cell"])
        .filter(F.col("zone_id") != F.col("other"))
        .select("report_date", F.inline(bidirectional_edges))
    )

    # Materialise each round's edges as Parquet. A checkpoint would also truncate the lineage, but it
    # keeps the planner's size estimate, which these self-joins would cube in every round.
    # Alternate between two directories so that scratch storage does not grow with the round count.
    work_dir = new_output_dir(spark, "dry_patches")
    leader_mappings = [dry_zones.withColumn("leader", F.col("zone_id"))]
    for round_no in count():
        edges.write.mode("overwrite").parquet(f"{work_dir}/edges-{round_no % 2}")
        edges = spark.read.schema(edges.schema).parquet(
            f"{work_dir}/edges-{round_no % 2}"
        )
        if edges.isEmpty():
            break
        sort_keys = [
            F.struct(
                F.xxhash64(endpoint, F.lit(round_no)).alias("place"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("node", "other")
        ]
        leaders = (
            edges.groupBy("report_date", "node")
            .agg(F.min(F.least(*sort_keys))["node"].alias("leader"))
            .checkpoint()
        )
        leader_mappings.append(leaders)
        edges = (
            edges.join(leaders, ["report_date", "node"])
            .join(
                leaders.toDF("report_date", "other", "other_leader"),
                ["report_date", "other"],
            )
            .filter(F.col("leader") != F.col("other_leader"))
            .select(
                "report_date",
                F.col("leader").alias("node"),
                F.col("other_leader").alias("other"),
            )
            .distinct()
        )

    # Compose the mappings in reverse order, so each join is bounded by that round's graph size.
    components = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        components = (
            mapping.join(
                components.toDF("report_date", "leader", "final"),
                ["report_date", "leader"],
                "left",
            )
            .withColumn("leader", F.coalesce("final", "leader"))
            .select(*mapping.columns)
        )
    components = components.checkpoint()

    patches = (
        components.groupBy("report_date", "leader")
        .agg(F.min("zone_id").alias("patch_id"), F.count("*").alias("patch_zones"))
        .checkpoint()
    )
    return components.join(patches, ["report_date", "leader"]).select(
        "report_date", "zone_id", "avg_moisture", "patch_id", "patch_zones"
    )


def moisture_neighbour_fill(
    spark: SparkSession, data_dir: str, neighbour_metres: float = NEIGHBOUR_METRES
) -> DataFrame:
    """Impute missing hourly moisture by propagating values from zones with readings.

    In each round, a zone without a value takes the mean of its neighbours that have one.
    ``fill_round`` is 0 for measured values, and otherwise the hop count to the nearest one.

    This is a breadth-first search over all hours at once. A zone is filled one round after its
    first neighbour, so each round needs only the last two frontiers, not all visited zones.
    """
    readings = spark.read.schema(SOIL_READINGS_SCHEMA).parquet(
        f"{data_dir}/soil_readings.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")

    zone_cells, neighbour_cells = build_neighbour_index(zones, neighbour_metres)
    frontiers = [
        readings.filter(is_valid_reading())
        .groupBy(
            floor_time("received_at", SECONDS_PER_HOUR).alias("hour_start"), "zone_id"
        )
        .agg(F.avg("moisture").alias("moisture"), F.lit(0).alias("fill_round"))
        .join(zones.filter(has_coordinates()), "zone_id", "left_semi")
        .checkpoint()
    ]

    while not frontiers[-1].isEmpty():
        neighbour_sums = (
            frontiers[-1]
            .join(zone_cells, "zone_id")
            .groupBy("hour_start", "cell")
            .agg(F.sum("moisture").alias("total"), F.count("*").alias("zones"))
            .join(neighbour_cells, "cell")
        )
        # Union in the visited zones and filter them out after aggregating to avoid an anti-join.
        frontiers.append(
            reduce(DataFrame.unionByName, frontiers[-2:])
            .unionByName(neighbour_sums, allowMissingColumns=True)
            .groupBy("hour_start", "zone_id")
            .agg(
                (F.sum("total") / F.sum("zones")).alias("offered"),
                F.count("moisture").alias("values"),
            )
            .filter(F.col("values") == 0)
            .select(
                "hour_start",
                "zone_id",
                F.col("offered").alias("moisture"),
                F.lit(len(frontiers)).alias("fill_round"),
            )
            .checkpoint()
        )

    return reduce(DataFrame.unionByName, frontiers).select(
        "hour_start", "zone_id", "moisture", "fill_round"
    )
