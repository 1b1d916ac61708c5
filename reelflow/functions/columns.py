"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km used for great-circle distances (the default sphere
# radius of the MySQL spherical distance function).
EARTH_RADIUS_KM = 6370.986

# Video bitrate in Mbit/s reserved per playback, by normalised file resolution.
BITRATE_BY_RESOLUTION = {"720p": 3, "1080p": 5, "4k": 15}

# Rating bonus per award win, by award name (matched case-insensitively,
# ignoring trailing blanks); any other award is worth 0.
AWARD_BONUS = {
    "Oscar": "0.20",
    "Golden Globe Awards": "0.18",
    "BAFTA": "0.16",
    "Cannes Film Festival Awards": "0.19",
    "Venice Film Festival Awards": "0.19",
}

# Prices a subscription plan may have.
PLAN_PRICES = ("5", "10", "12.5", "15", "20")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Name as compared by the service: lower case, trailing blanks removed."""
    return F.lower(F.rtrim(col(c)))


def sunday_week(c: str | Column) -> Column:
    """Week number of a date or timestamp with weeks starting on Sunday.

    ``floor((day_of_year + 7 - weekday) / 7)`` with weekday 1 = Sunday; the
    days before the year's first Sunday are week 0 and the year is ignored.
    """
    c = col(c)
    return F.floor((F.dayofyear(c) + F.lit(7) - F.dayofweek(c)) / F.lit(7)).cast("int")


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in km between two (lon, lat) points in degrees."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def bitrate(resolution: str | Column) -> Column:
    """Bitrate of a file from its resolution; unknown resolutions cost 0."""
    r = norm(resolution)
    expr = F.lit(0)
    for name, rate in BITRATE_BY_RESOLUTION.items():
        expr = F.when(r == F.lit(name), F.lit(rate)).otherwise(expr)
    return expr.cast("long")


def award_bonus_value(award_name: str | Column) -> Column:
    """Bonus of one award win as an exact decimal(5,2)."""
    n = norm(award_name)
    expr = F.lit(0).cast("decimal(5,2)")
    for name, bonus in AWARD_BONUS.items():
        expr = F.when(n == F.lit(name.lower()), F.lit(bonus).cast("decimal(5,2)")).otherwise(expr)
    return expr


def review_weight(upvotes: str | Column, downvotes: str | Column) -> Column:
    """Weight of a review: net votes when not negative, else 1 / -net."""
    d = (col(upvotes) - col(downvotes)).cast("double")
    return F.when(d >= 0, d).otherwise(F.lit(1.0) / (-d))


def rating_points(rating: str | Column) -> Column:
    """``rating * 50`` on the decimal value of the rating, rounded half up."""
    dec = col(rating).cast("decimal(20,6)")
    return F.round(dec * F.lit(50), 0).cast("long")


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from start to end, truncated toward zero."""
    return F.timestamp_diff("MINUTE", col(start), col(end))


def to_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
