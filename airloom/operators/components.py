"""Connected components of a graph, and proximity clustering of geographic points."""

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from airloom.functions.coordinates import to_cartesian, is_valid_coordinate
from airloom.operators.joins import salted_left_join
from airloom.operators.proximity import join_nearest
from airloom.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that ``edges`` (``a``, ``b``) connect to another.

    Nodes are 64-bit integers, and component ids are opaque. Each iteration labels every node with
    the minimum hash within two hops and contracts nodes with the same label. The graph shrinks by
    a constant factor each time, so even a long chain takes a logarithmic number of iterations
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). ``xxhash64``
    is a permutation of the 64-bit integers, so there are no hash collisions.
    """
    label_maps = []
    edges, metrics = materialize_with_metrics(_symmetrize_edges(edges))
    while metrics["rows"]:
        label_maps.append(materialize(_get_min_neighbour_labels(edges)))
        contracted = _relabel(_relabel(edges, "a", label_maps[-1]), "b", label_maps[-1])
        edges, metrics = materialize_with_metrics(_symmetrize_edges(contracted))

    def make_component_id(step: int, label_col: str):
        return struct(lit(step).alias("step"), col(label_col).alias("label"))

    components = edges.select(
        col("a").alias("node"), make_component_id(0, "b").alias("component")
    )
    for step, label_map in reversed(list(enumerate(label_maps))):
        components_by_label = components.withColumnRenamed("node", "label")
        components = label_map.join(components_by_label, "label", "left").select(
            "node",
            coalesce("component", make_component_id(step, "label")).alias("component"),
        )
    return components


def cluster_by_proximity(
    points: DataFrame, max_m: float, step: str | None = None
) -> DataFrame:
    """Return the rows with valid coordinates, with an opaque ``cluster`` id per connected group.

    Two rows are adjacent if they are at most ``max_m`` metres apart and their values in the
    integer column ``step``, if given, differ by at most 1.

    Row pairs are never enumerated, as their number is quadratic in dense areas. Instead, space is
    divided into grid cells small enough that all rows with the same cell and step are adjacent,
    and each such group becomes a node. Two nodes share an edge if a point in one has its nearest
    neighbour in the other within ``max_m``.
    """
    # Keep the cell diagonal slightly below max_m, since an arc is longer than its chord.
    cell_size = 0.9 * max_m / sqrt(3)
    cell = array(*(floor(axis / cell_size) for axis in to_cartesian("lat", "lon")))
    gridded = materialize(
        points.filter(is_valid_coordinate()).withColumns(
            {"_patch": cell, "_step": col(step) if step else lit(0)}
        )
    )
    cells = gridded.select("_patch", "_step").distinct()
    nodes = materialize(cells.withColumn("node", monotonically_increasing_id()))
    node_points = salted_left_join(gridded, nodes, ["_patch", "_step"])

    adjacent_steps = sequence("_step", col("_step") + (1 if step else 0))
    probes = node_points.select(
        "lat", "lon", col("node").alias("a"), explode(adjacent_steps).alias("_step")
    ).distinct()
    candidates = node_points.select(
        "lat", "lon", "_step", "node", col("node").alias("b")
    )
    edges = join_nearest(
        probes, candidates, "node", max_m, on=["_step"], per=["b"]
    ).select("a", "b")

    isolated_node = when(isnull("component"), col("node")).alias("alone")
    return salted_left_join(node_points, connected_components(edges), ["node"]).select(
        *points.columns, struct("component", isolated_node).alias("cluster")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("b").alias("a"), col("a").alias("b"))
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        inline(array(struct("a", "b"), reversed_edge))
    ).distinct()


def _get_min_neighbour_labels(edges: DataFrame) -> DataFrame:
    def get_min_labels(df: DataFrame, label) -> DataFrame:
        return df.groupBy(col("a").alias("node")).agg(F.min(label).alias("label"))

    one_hop_labels = get_min_labels(edges, least(xxhash64("a"), xxhash64("b")))
    return get_min_labels(_relabel(edges, "b", one_hop_labels), "b")


def _relabel(edges: DataFrame, endpoint_col: str, labels: DataFrame) -> DataFrame:
    labelled = edges.join(labels.withColumnRenamed("node", endpoint_col), endpoint_col)
    return labelled.drop(endpoint_col).withColumnRenamed("label", endpoint_col)
