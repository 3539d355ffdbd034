"""Distances between latitude/longitude coordinates in degrees.

These are deliberately native column expressions rather than Python UDFs: Spark loses partitioning
information when rows pass through Python, so a cumulative distance would need a second shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    atan2,
    cos,
    hypot,
    least,
    lit,
    nanvl,
    radians,
    sequence,
    sin,
    sqrt,
    try_divide,
    when,
)

from tideweir.functions.columns import let, record

# The WGS-84 ellipsoid, the mean radius of the Earth, and the international mile.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
MEAN_RADIUS_KM = 6371.0088
KM_PER_UNIT = {"km": 1.0, "miles": 1.609344}

_POLAR_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)
_SHORT_CHORD_KM = 10
_MAX_ITERATIONS = 200
_TOLERANCE_RADIANS = 1e-13


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are in range. Null and NaN do not pass."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def sphere_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance, which is within 0.6% of the ellipsoidal distance."""
    lon_term = (
        _cos_latitude(lat1)
        * _cos_latitude(lat2)
        * sin(_longitude_difference(lon1, lon2) / 2) ** 2
    )
    return _chord_to_arc_km(
        2 * MEAN_RADIUS_KM * sqrt(sin(radians(lat2 - lat1) / 2) ** 2 + lon_term)
    )


def ellipsoid_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the WGS-84 geodesic distance, accurate to under 1 mm, or to 0.4% for nearly antipodal points.

    Almost every GPS segment is short enough that converting its chord to an arc at the mean radius is
    accurate to 0.01 mm. Only longer segments need Vincenty's iteration.
    """
    sin1, cos1 = _reduced_latitude(lat1)
    sin2, cos2 = _reduced_latitude(lat2)
    delta_lon = _longitude_difference(lon1, lon2)
    xy_distance_sq = (cos1 - cos2) ** 2 + 4 * cos1 * cos2 * sin(delta_lon / 2) ** 2
    chord = sqrt(
        EQUATORIAL_RADIUS_KM**2 * xy_distance_sq
        + (_POLAR_RADIUS_KM * (sin1 - sin2)) ** 2
    )
    ends = record(sin1=sin1, cos1=cos1, sin2=sin2, cos2=cos2, gap=delta_lon)
    return when(chord > _SHORT_CHORD_KM, let(ends, _vincenty_km)).otherwise(
        _chord_to_arc_km(chord)
    )


def _cos_latitude(latitude: Column) -> Column:
    """Return the cosine of the latitude, computed as a sine so that it is exactly 0 at the poles."""
    return sin(radians(90 - F.abs(latitude)))


def _longitude_difference(lon1: Column, lon2: Column) -> Column:
    """Return the smaller angle between two meridians, in radians."""
    degrees = F.abs(lon2 - lon1)
    return radians(least(degrees, 360 - degrees))


def _chord_to_arc_km(chord_km: Column) -> Column:
    # Rounding can push an antipodal pair just past the domain of the arcsine.
    return (
        2
        * MEAN_RADIUS_KM
        * nanvl(asin(chord_km / (2 * MEAN_RADIUS_KM)), lit(math.pi / 2))
    )


def _reduced_latitude(latitude: Column) -> tuple[Column, Column]:
    """Return the sine and cosine of the reduced latitude (the latitude on the auxiliary sphere)."""
    sin_lat = sin(radians(latitude))
    scale = sqrt(1 - FLATTENING * (2 - FLATTENING) * sin_lat**2)
    return (1 - FLATTENING) * sin_lat / scale, _cos_latitude(latitude) / scale


def _vincenty_km(ends: Column) -> Column:
    """Compute the geodesic distance with Vincenty's inverse method (1975).

    Solves for ``turn``, the longitude difference on the auxiliary sphere (Vincenty's lambda). The iteration
    fails to converge only for nearly antipodal points, where the distance falls back to half a meridian ellipse.
    """

    def has_converged(estimate: Column) -> Column:
        return F.abs(estimate["next_turn"] - estimate["turn"]) < _TOLERANCE_RADIANS

    def refine(estimate: Column, _: Column) -> Column:
        return when(has_converged(estimate), estimate).otherwise(
            _vincenty_step(ends, estimate["next_turn"])
        )

    def to_distance_km(estimate: Column) -> Column:
        half_meridian = math.pi * (EQUATORIAL_RADIUS_KM + _POLAR_RADIUS_KM) / 2
        return when(has_converged(estimate), _geodesic_km(estimate)).otherwise(
            half_meridian
        )

    null = lit(None).cast("double")
    initial_estimate = record(
        turn=null, next_turn=ends["gap"], arc=null, cos2_azimuth=null, cos_middle=null
    )
    # Each iteration gains about two digits of precision, except for points on nearly opposite meridians.
    num_iterations = when(ends["gap"] < 0.75 * math.pi, 10).otherwise(_MAX_ITERATIONS)
    return aggregate(
        sequence(lit(1), num_iterations), initial_estimate, refine, to_distance_km
    )


def _vincenty_step(ends: Column, lam: Column) -> Column:
    """Run one iteration: return the great-circle terms for longitude difference ``lam``, and its next estimate."""
    sin1, cos1, sin2, cos2 = (ends[name] for name in ("sin1", "cos1", "sin2", "cos2"))

    def update(arc: Column, sin_azimuth: Column) -> Column:
        cos2_azimuth = 1 - sin_azimuth**2
        cos_2sigma_m = when(
            cos2_azimuth > 0, cos(arc) - 2 * sin1 * sin2 / cos2_azimuth
        ).otherwise(0.0)
        c = FLATTENING / 16 * cos2_azimuth * (4 + FLATTENING * (4 - 3 * cos2_azimuth))
        series = arc + c * sin(arc) * (
            cos_2sigma_m + c * cos(arc) * (2 * cos_2sigma_m**2 - 1)
        )
        next_lam = ends["gap"] + (1 - c) * FLATTENING * sin_azimuth * series
        return record(
            turn=lam,
            next_turn=next_lam,
            arc=arc,
            cos2_azimuth=cos2_azimuth,
            cos_middle=cos_2sigma_m,
        )

    def update_from_arc(arc: Column) -> Column:
        return let(
            try_divide(cos1 * cos2 * sin(lam), sin(arc)),
            lambda sin_azimuth: update(arc, sin_azimuth),
        )

    sin_arc = hypot(cos2 * sin(lam), cos1 * sin2 - sin1 * cos2 * cos(lam))
    return let(atan2(sin_arc, sin1 * sin2 + cos1 * cos2 * cos(lam)), update_from_arc)


def _geodesic_km(estimate: Column) -> Column:
    """Convert a great-circle arc on the auxiliary sphere to a distance on the ellipsoid."""
    arc = estimate["arc"]
    cos_2sigma_m = estimate["cos_middle"]
    u2 = estimate["cos2_azimuth"] * ((EQUATORIAL_RADIUS_KM / _POLAR_RADIUS_KM) ** 2 - 1)
    a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    second_order = cos(arc) * (2 * cos_2sigma_m**2 - 1)
    third_order = (
        b / 6 * cos_2sigma_m * (4 * sin(arc) ** 2 - 3) * (4 * cos_2sigma_m**2 - 3)
    )
    arc_correction = (
        b * sin(arc) * (cos_2sigma_m + b / 4 * (second_order - third_order))
    )
    return _POLAR_RADIUS_KM * a * (arc - arc_correction)
