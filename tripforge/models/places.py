"""Zone prediction and pickup clustering. All input trips must have pickup coordinates."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.operators.sketching import coalesce_for_sketching
from tripforge.schema import PICKUP_COORD_COLUMNS
from tripforge.sources.workspace import cached

Centre = tuple[float, float]

_COORDINATE_AXES = ("longitude", "latitude")
# Points are aggregated into grid cells of about 100 metres before clustering.
_CELLS_PER_DEGREE = 1024


def nearest_centre(centres: Sequence[Centre]) -> Column:
    """Return the index of the centre nearest to the pickup, by Euclidean distance in degrees."""

    def squared_distance_with_index(centre: Column, index: Column) -> Column:
        dx, dy = (
            F.col(name) - centre[axis] for axis, name in enumerate(PICKUP_COORD_COLUMNS)
        )
        return F.struct(dx * dx + dy * dy, index.alias("index"))

    # Iterating over an array literal keeps the generated code small for any number of centres.
    centres_array = F.expr(
        f"array({', '.join(f'array({x}D, {y}D)' for x, y in centres)})"
    )
    return F.array_min(F.transform(centres_array, squared_distance_with_index))["index"]


def with_known_zone_flag(trips: DataFrame, known_codes: DataFrame) -> DataFrame:
    """Add ``is_listed``, which is true if the pickup zone has an exact match in ``known_codes``."""
    known_zones = known_codes.filter("column_name = 'pickup_zone'")
    known_zones = known_zones.selectExpr(
        "code AS pickup_zone", "true AS is_listed"
    ).distinct()
    return trips.join(known_zones, "pickup_zone", "left").fillna({"is_listed": False})


def compute_zone_centres(trips: DataFrame) -> dict[str, Centre]:
    """Return each known zone's median pickup coordinates, which are robust to GPS outliers.

    ``trips`` must come from ``with_known_zone_flag``, giving at most one centre per known zone.
    """
    medians = (F.percentile_approx(name, 0.5, 200) for name in PICKUP_COORD_COLUMNS)
    centres = (
        coalesce_for_sketching(trips.filter("is_listed"))
        .groupBy("pickup_zone")
        .agg(*medians)
    )
    return {zone: (x, y) for zone, x, y in sorted(centres.collect())}


def predicted_zone(centres: dict[str, Centre]) -> Column:
    """Return the zone whose centre is nearest to the pickup, or null if ``centres`` is empty."""
    if not centres:
        return F.lit(None).cast("string")
    return F.get(F.lit(list(centres)), nearest_centre(list(centres.values())))


def cluster_pickups(trips: DataFrame, clusters: int = 12, seed: int = 0) -> DataFrame:
    """Add each trip's ``cluster_id`` and cluster centre. ``trips`` is scanned repeatedly.

    k-means runs on weighted grid cells, whose count is bounded by area rather than trip count.
    The centres are then refined against individual trips: empty clusters are dropped, and while
    there are too few clusters, the point farthest from its centre becomes a new centre.
    """
    centres = _cluster_cells(trips, clusters, seed)
    if not centres:
        return _assign_clusters(trips, [(0.0, 0.0)])
    offsets = (
        F.col(f"pickup_{axis}") - F.col(f"centre_{axis}") for axis in _COORDINATE_AXES
    )
    farthest = F.max(F.struct(F.hypot(*offsets), *PICKUP_COORD_COLUMNS))
    while True:
        farthest_by_cluster = dict(
            _assign_clusters(trips, centres)
            .groupBy("cluster_id")
            .agg(farthest)
            .collect()
        )
        centres = [centres[index] for index in sorted(farthest_by_cluster)]
        distance, *point = max(farthest_by_cluster.values())
        if len(centres) == clusters or distance == 0:
            return _assign_clusters(trips, centres)
        centres.append(tuple(point))


def _cluster_cells(trips: DataFrame, clusters: int, seed: int) -> list[Centre]:
    cell_keys = (
        F.floor(F.col(name) * _CELLS_PER_DEGREE) for name in PICKUP_COORD_COLUMNS
    )
    centroid = array_to_vector(F.array(*map(F.avg, PICKUP_COORD_COLUMNS))).alias(
        "features"
    )
    with cached(
        trips.groupBy(*cell_keys).agg(centroid, F.count("*").alias("trips"))
    ) as cells:
        first_cells = cells.take(clusters + 1)
        if len(first_cells) <= clusters:
            return sorted(tuple(map(float, cell.features)) for cell in first_cells)
        kmeans = KMeans(
            k=clusters, seed=seed, weightCol="trips", tol=1 / _CELLS_PER_DEGREE
        )
        return [(float(x), float(y)) for x, y in kmeans.fit(cells).clusterCenters()]


def _assign_clusters(trips: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    coordinates = {
        f"centre_{axis}": F.get(F.lit(list(values)), "cluster_id")
        for axis, values in zip(
            _COORDINATE_AXES, zip(*centres, strict=True), strict=True
        )
    }
    return trips.withColumn("cluster_id", nearest_centre(centres)).withColumns(
        coordinates
    )
