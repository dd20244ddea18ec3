"""Nearest-stop search for pings by their coordinates.

The number of stops does not grow with traffic, so they are shipped in the UDF closure to avoid shuffling the pings
for the search.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_RADIUS_METRES = 6_371_000
TIE_TOLERANCE_METRES = 0.001
MAX_STOP_LOCATIONS = 2_000_000

_PAIRS_AT_ONCE = 4096
_NEAREST_STOP_SCHEMA = (
    "struct<nearest_stop_id: string, nearest_metres: double, reported_metres: double>"
)


def locate_pings(pings: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each distinct ping's nearest stop and its distances to the nearest and the reported stop.

    Pings without valid coordinates are dropped. Distances are great-circle distances, and a stop with several
    locations is measured at the closest one. Ties within a millimetre resolve to the lowest stop id.
    Raises ``ValueError`` if there are more than ``MAX_STOP_LOCATIONS`` stop locations.
    """
    locations = stops.where(
        col("stop_id").isNotNull() & _has_valid_coordinates("stop_lat", "stop_lon")
    )
    locations = locations.select("stop_id", "stop_lat", "stop_lon").distinct()
    if locations.count() > MAX_STOP_LOCATIONS:
        raise ValueError(
            f"More than {MAX_STOP_LOCATIONS} stop places; locate the pings network by network"
        )
    stop_ids, stop_lats, stop_lons = (
        column.combine_chunks()
        for column in locations.toArrow().sort_by("stop_id").columns
    )

    @arrow_udf(_NEAREST_STOP_SCHEMA)
    def find_nearest_stop(
        reported_ids: pa.Array, latitudes: pa.Array, longitudes: pa.Array
    ) -> pa.Array:
        points = _to_unit_vectors(latitudes, longitudes)
        targets = _to_unit_vectors(stop_lats, stop_lons)
        nearest_indices, nearest_metres = _find_nearest_targets(points, targets)
        reported_metres = np.maximum(
            _metres_to_reported_stop(points, reported_ids, targets, stop_ids),
            nearest_metres,
        )
        columns = [
            stop_ids.take(nearest_indices),
            nearest_metres,
            pa.array(reported_metres, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(
            columns, ["nearest_stop_id", "nearest_metres", "reported_metres"]
        )

    nearest_stop = (
        find_nearest_stop("stop_id", "latitude", "longitude")
        if len(stop_ids)
        else lit(None).cast(_NEAREST_STOP_SCHEMA)
    )
    located_pings = pings.where(_has_valid_coordinates("latitude", "longitude")).select(
        "id", "trip_id", "stop_id", nearest_stop.alias("found")
    )
    return located_pings.select("id", "trip_id", "stop_id", "found.*").distinct()


def _has_valid_coordinates(lat_column: str, lon_column: str) -> Column:
    abs_lat = F.abs(lat_column)
    abs_lon = F.abs(lon_column)
    return (abs_lat <= 90) & (abs_lon <= 180) & (abs_lat + abs_lon > 0)


def _to_unit_vectors(latitudes: pa.Array, longitudes: pa.Array) -> np.ndarray:
    lat_rad = np.radians(latitudes.to_numpy())
    lon_rad = np.radians(longitudes.to_numpy())
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def _great_circle_metres(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    half_angle = np.arctan2(
        np.linalg.norm(a - b, axis=-1), np.linalg.norm(a + b, axis=-1)
    )
    return 2 * EARTH_RADIUS_METRES * half_angle


def _find_nearest_targets(
    points: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to each point's nearest target.

    Points are repeatedly split at the median, pruning targets that cannot be nearest to any point in the subset.
    """
    nearest_indices = np.empty(len(points), np.int64)
    metres = np.empty(len(points))
    stack = [(np.arange(len(points)), np.arange(len(targets)))]
    while stack:
        indices, candidates = stack.pop()
        if len(indices) == 1 or len(indices) * len(candidates) <= _PAIRS_AT_ONCE:
            distances = _great_circle_metres(points[indices, None], targets[candidates])
            metres[indices] = distances.min(axis=1)
            nearest_indices[indices] = candidates[
                (distances <= metres[indices, None] + TIE_TOLERANCE_METRES).argmax(
                    axis=1
                )
            ]
            continue
        indices = indices[
            np.argsort(points[indices, np.ptp(points[indices], axis=0).argmax()])
        ]
        pivot = points[indices[len(indices) // 2]]
        pivot_distances = _great_circle_metres(pivot, targets[candidates])
        radius = _great_circle_metres(pivot, points[indices]).max()
        candidates = candidates[
            pivot_distances
            <= pivot_distances.min() + 2 * (radius + TIE_TOLERANCE_METRES)
        ]
        stack += [(half, candidates) for half in np.array_split(indices, 2)]
    return nearest_indices, metres


def _metres_to_reported_stop(
    points: np.ndarray, reported_ids: pa.Array, targets: np.ndarray, stop_ids: pa.Array
) -> np.ndarray:
    """Return each point's distance to the closest location of its reported stop, or NaN if the stop is unknown.

    ``stop_ids`` must be sorted.
    """
    group_starts = np.append(pc.index_in(stop_ids, stop_ids).to_numpy(), -1)
    starts = pc.index_in(reported_ids, stop_ids).fill_null(-1).to_numpy()
    metres = np.full(len(points), np.nan)
    indices, offset = np.flatnonzero(starts >= 0), 0
    while len(indices):
        metres[indices] = np.fmin(
            metres[indices],
            _great_circle_metres(points[indices], targets[starts[indices] + offset]),
        )
        offset += 1
        indices = indices[group_starts[starts[indices] + offset] == starts[indices]]
    return metres
