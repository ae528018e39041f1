"""Spatial joins by great-circle distance.

Positions are indexed in a 3D Cartesian grid of cubes, so the poles and the antimeridian need no
special handling. A cube's edge is twice the search radius, so all matches for a position lie in at
most eight cubes and the join becomes an equi-join on the cube ID. Adaptive query execution handles
skew from cubes with many points.

All inputs need ``lat`` and ``lon``. Rows with missing or out-of-range coordinates never match.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from airloom.functions.coordinates import (
    chord_to_arc_length,
    to_cartesian,
    length,
    is_valid_coordinate,
)
from airloom.operators.joins import Lookup
from airloom.operators.placement import (
    TASK_COLUMN,
    find_skewed_values,
    repartition_by_task,
    choose_task_count,
)
from airloom.sources.scratch import materialize_with_metrics
from airloom.sources.tables import count_rows

# Cubes are subdivided until none holds more than this many distinct target positions.
TARGETS_PER_CUBE = 256

_SUBDIVISION = 4
_PROBES = 8
# Distances are compared in whole millimetres, so anything this close to the minimum may tie.
_TIE_TOLERANCE_M = 0.002

_POINT_COLUMNS = ("_x", "_y", "_z")
_TARGET_COLUMNS = ("_target_x", "_target_y", "_target_z")


def join_within_distance(
    left: DataFrame, right: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join rows with equal ``on`` keys that are at most ``radius_m`` apart, adding ``distance_m``.

    The coordinate columns are dropped. Use this only when all pairs are needed in the result.
    Right-side rows in a dense cube are salted into blocks that are joined independently.
    """
    cube_keys = [*on, "_cube"]
    points = _explode_probe_cubes(
        _with_cartesian_coordinates(left, _POINT_COLUMNS).drop("lat", "lon"), radius_m
    )
    targets = _with_cartesian_coordinates(right, _TARGET_COLUMNS).drop("lat", "lon")
    targets = targets.withColumn("_cube", _cube_id(_max_cube_edge(radius_m)))
    block_counts = targets.groupBy(*cube_keys).agg(
        ceil(count("*") / TARGETS_PER_CUBE).alias("_blocks")
    )
    block_lookup = Lookup(block_counts, cube_keys)
    # A cube without targets has no blocks, so its probe rows are dropped before the shuffle.
    exploded_blocks = explode(sequence(lit(0), col("_blocks") - 1))
    points = (
        block_lookup.attach(points)
        .withColumn("_block", exploded_blocks)
        .drop("_blocks")
    )
    if block_lookup.rows.filter(col("_blocks") > 1).isEmpty():
        targets = targets.withColumn("_block", lit(0))
    else:
        salt = pmod(xxhash64(*targets.columns), col("_blocks"))
        targets = (
            block_lookup.attach(targets).withColumn("_block", salt).drop("_blocks")
        )
    return (
        points.join(targets, [*cube_keys, "_block"])
        .withColumn("distance_m", chord_to_arc_length(_chord_distance()))
        .filter(col("distance_m") <= radius_m)
        .drop("_cube", "_block", *_POINT_COLUMNS, *_TARGET_COLUMNS)
    )


def join_nearest(
    points: DataFrame,
    targets: DataFrame,
    target_column: str,
    radius_m: float,
    *,
    on: Sequence[str] = (),
    per: Sequence[str] = (),
    targets_per_cube: int = TARGETS_PER_CUBE,
) -> DataFrame:
    """Join each distinct row of ``points`` to its nearest target within ``radius_m``.

    Adds ``target_column`` and ``distance_m``. Distances are compared in millimetres, and ties go to
    the lowest ``target_column`` value. ``on`` lists additional equi-join keys. If ``per`` names
    columns of ``targets``, each point gets the nearest target in each of those groups. Unmatched
    points are dropped.

    To avoid a cross join of points and targets in dense areas, the search descends through
    progressively smaller cubes and prunes those that cannot contain the nearest target. The result
    is identical to a brute-force search.
    """
    group_keys = [*on, *per]
    positions = targets.groupBy(*group_keys, "lat", "lon").agg(
        F.min(target_column).alias(target_column)
    )
    sites, metrics = materialize_with_metrics(
        _with_cartesian_coordinates(positions, _TARGET_COLUMNS).drop("lat", "lon")
    )
    edges = [_max_cube_edge(radius_m)]
    if metrics["rows"] > targets_per_cube:
        while (
            edges[-1] > _TIE_TOLERANCE_M
            and _get_max_sites_per_cube(sites, on, edges[-1]) > targets_per_cube
        ):
            edges.append(edges[-1] / _SUBDIVISION)

    output_columns = [*points.columns, *per]
    if on and (copartitioned := _try_copartition(points, sites, metrics["rows"], on)):
        (points, sites), on, group_keys = (
            copartitioned,
            [*on, TASK_COLUMN],
            [*group_keys, TASK_COLUMN],
        )
    search_keys = [*points.columns, *per]
    candidates = _explode_probe_cubes(
        _with_cartesian_coordinates(points, _POINT_COLUMNS), radius_m
    ).withColumn("_reach", lit(radius_m + _TIE_TOLERANCE_M))
    join_keys = list(on)
    for outer_edge, inner_edge in zip(edges, edges[1:]):
        boxes = _compute_bounding_boxes(sites, group_keys, outer_edge, inner_edge)
        candidates = _prune_candidate_boxes(
            candidates.join(boxes, [*join_keys, "_cube"]), search_keys
        )
        join_keys = group_keys

    pairs = (
        candidates.join(
            sites.withColumn("_cube", _cube_id(edges[-1])), [*join_keys, "_cube"]
        )
        .filter(_chord_distance() <= col("_reach"))
        .withColumn("distance_m", chord_to_arc_length(_chord_distance()))
        .filter(col("distance_m") <= radius_m)
    )
    distance_mm = floor(col("distance_m") * 1000 + 0.5)
    nearest = F.min(struct(distance_mm, target_column, "distance_m")).alias("_best")
    return (
        pairs.groupBy(*search_keys)
        .agg(nearest)
        .select(*output_columns, f"_best.{target_column}", "_best.distance_m")
    )


def _try_copartition(
    points: DataFrame, sites: DataFrame, site_count: int, on: Sequence[str]
) -> tuple[DataFrame, DataFrame] | None:
    """Co-partition both inputs by ``on``, or return None if the keys are skewed or differ in type.

    The search then needs no further shuffle, even after exploding each point into eight cubes.
    """
    key_hash = xxhash64(*on)
    point_count = count_rows(points)
    key_dfs = points.select(*on), sites.select(*on)
    tasks = choose_task_count(points.sparkSession, _PROBES * point_count + site_count)
    if key_dfs[0].dtypes != key_dfs[1].dtypes:
        return None
    if find_skewed_values(
        key_dfs[0].union(key_dfs[1]), key_hash, point_count + site_count, tasks
    ):
        return None
    partition_id = pmod(key_hash, tasks).cast("int")
    return repartition_by_task(points, partition_id, tasks), repartition_by_task(
        sites, partition_id, tasks
    ).hint("merge")


def _max_cube_edge(radius_m: float) -> float:
    if radius_m <= 0:
        raise ValueError(f"the search radius must be positive, not {radius_m}")
    return 2 * (radius_m + _TIE_TOLERANCE_M)


def _with_cartesian_coordinates(df: DataFrame, axes: Sequence[str]) -> DataFrame:
    return df.filter(is_valid_coordinate()).withColumns(
        dict(zip(axes, to_cartesian("lat", "lon")))
    )


def _chord_distance() -> Column:
    return length(
        [
            col(point) - col(target)
            for point, target in zip(_POINT_COLUMNS, _TARGET_COLUMNS)
        ]
    )


def _cube_id(edge: float) -> Column:
    """Return the hashed ID of a target's cube. Hash collisions only add extra candidates."""
    return xxhash64(*(floor(col(axis) / edge) for axis in _TARGET_COLUMNS))


def _explode_probe_cubes(points: DataFrame, radius_m: float) -> DataFrame:
    """Explode each point into one row for each of the eight top-level cubes around it."""
    lower_indices = [
        floor(col(axis) / _max_cube_edge(radius_m) - 0.5) for axis in _POINT_COLUMNS
    ]
    corners = product(*((index, index + 1) for index in lower_indices))
    return points.withColumn(
        "_cube", explode(array(*(xxhash64(*corner) for corner in corners)))
    )


def _get_max_sites_per_cube(sites: DataFrame, on: Sequence[str], edge: float) -> int:
    return sites.groupBy(*on, _cube_id(edge)).count().agg(F.max("count")).first()[0]


def _compute_bounding_boxes(
    sites: DataFrame, group_keys: Sequence[str], outer_edge: float, inner_edge: float
) -> DataFrame:
    """Compute the bounding box of the targets in each inner cube, keyed by its outer cube."""
    return sites.groupBy(
        *group_keys,
        _cube_id(outer_edge).alias("_cube"),
        _cube_id(inner_edge).alias("_inner"),
    ).agg(
        *(
            F.min(target).alias(f"{axis}_low")
            for axis, target in zip(_POINT_COLUMNS, _TARGET_COLUMNS)
        ),
        *(
            F.max(target).alias(f"{axis}_high")
            for axis, target in zip(_POINT_COLUMNS, _TARGET_COLUMNS)
        ),
    )


def _prune_candidate_boxes(
    candidates: DataFrame, search_keys: Sequence[str]
) -> DataFrame:
    """Drop boxes whose minimum distance to the point exceeds another box's maximum distance."""
    axis_offsets = [
        (col(f"{axis}_low") - col(axis), col(axis) - col(f"{axis}_high"))
        for axis in _POINT_COLUMNS
    ]
    min_distance = length([greatest(low, high, lit(0.0)) for low, high in axis_offsets])
    max_distance = length([least(low, high) for low, high in axis_offsets])
    bounds_df = candidates.filter(min_distance <= col("_reach")).select(
        *search_keys,
        *_POINT_COLUMNS,
        col("_inner").alias("_cube"),
        min_distance.alias("_at_least"),
        least(max_distance + _TIE_TOLERANCE_M, col("_reach")).alias("_reach"),
    )
    return (
        bounds_df.withColumn(
            "_reach", F.min("_reach").over(Window.partitionBy(*search_keys))
        )
        .filter(col("_at_least") <= col("_reach"))
        .drop("_at_least")
    )
