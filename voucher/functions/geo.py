"""Distances on the Earth as a sphere, free of the antimeridian and the poles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

RADIUS_KM = 6371.0


def in_space(lat: Column, lon: Column) -> Column:
    """array(x, y, z) in km from the Earth's centre."""
    phi, theta = F.radians(lat), F.radians(lon)
    return F.array(*[RADIUS_KM * c for c in (F.cos(phi) * F.cos(theta), F.cos(phi) * F.sin(theta), F.sin(phi))])


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two points in space."""
    squares = [(F.get(a, F.lit(i)) - F.get(b, F.lit(i))) ** 2 for i in range(3)]
    half = F.sqrt(squares[0] + squares[1] + squares[2]) / (2 * RADIUS_KM)
    return 2 * RADIUS_KM * F.asin(F.least(half, F.lit(1.0)))


def chord_km(km: float) -> float:
    """The straight line between two points a great-circle distance apart."""
    return 2 * RADIUS_KM * math.sin(km / (2 * RADIUS_KM))


def cube(point: Column, side: float) -> Column:
    """The cube of a grid in space that holds a point, as array(i, j, k)."""
    return F.transform(point, lambda x: F.floor(x / side))


def cubes_near(point: Column, side: float, km: float) -> Column:
    """Every cube that a point at most ``km`` away can be in."""
    i, j, k = (F.sequence(F.floor((F.get(point, F.lit(n)) - km) / side), F.floor((F.get(point, F.lit(n)) + km) / side)) for n in range(3))
    return F.flatten(F.transform(i, lambda a: F.flatten(F.transform(j, lambda b: F.transform(k, lambda c: F.array(a, b, c))))))
