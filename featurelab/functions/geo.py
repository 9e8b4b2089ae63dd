"""Web-Mercator pixel projection at a zoom level (radians in, origin at 0,0, y grows north)."""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F


def resolution(zoom: Column) -> Column:
    """Pixels per radian: 2^(zoom+8) / (2*pi)."""
    return F.pow(F.lit(2.0), zoom.cast("double") + 8.0) / F.lit(2.0 * math.pi)


def project(lat_deg: Column, lon_deg: Column, zoom: Column) -> tuple[Column, Column]:
    res = resolution(zoom)
    px = F.radians(lon_deg) * res
    py = F.log(F.tan(F.radians(lat_deg) / 2.0 + F.lit(math.pi / 4.0))) * res
    return px, py


def unproject(px: Column, py: Column, zoom: Column) -> tuple[Column, Column]:
    """Back to degrees: lon = px/res, lat = 2*atan(exp(py/res)) - pi/2."""
    res = resolution(zoom)
    lon = F.degrees(px / res)
    lat = F.degrees(2.0 * F.atan(F.exp(py / res)) - F.lit(math.pi / 2.0))
    return lat, lon
