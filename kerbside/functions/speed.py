"""Speed measurement, limits and alert text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.config import TrafficConfig, DEFAULT_CONFIG


def round_one_decimal(v: Column) -> Column:
    """Round to one decimal, half to even on ``v * 10``.

    Spark's ``round`` rounds half up on the decimal expansion and ``bround``
    works on the decimal value too; scaling and ``rint`` rounds the binary
    double exactly as NumPy's ``round(v, 1)`` does.
    """
    return F.rint(v * F.lit(10.0)) / F.lit(10.0)


def zone_speed(first_cx: Column, first_cy: Column, last_cx: Column, last_cy: Column,
               n_zone: Column, direction: Column, cfg: TrafficConfig = DEFAULT_CONFIG) -> Column:
    """km/h from the displacement between the first and last zone points.

    ``(d * r) / (m * (1 / fps)) * 3.6`` with ``m`` the number of zone points
    and ``r`` the metres per pixel of the direction; null under the minimum
    number of zone points.
    """
    dx = (last_cx - first_cx).cast("double")
    dy = (last_cy - first_cy).cast("double")
    d = F.sqrt(dx * dx + dy * dy)
    r = F.when(direction == "outbound", F.lit(cfg.outbound_m_per_px)).otherwise(F.lit(cfg.inbound_m_per_px))
    v = (d * r) / (n_zone.cast("double") * F.lit(1.0 / cfg.fps)) * F.lit(3.6)
    return F.when(n_zone >= cfg.min_zone_points, round_one_decimal(v))


def limit_condition(vehicle_type: Column, speed: Column, cfg: TrafficConfig = DEFAULT_CONFIG) -> Column:
    """Plain predicate (null for null inputs): over the limit of its type.

    Used as a filter it translates into Parquet predicates, so row groups
    without speeders are skipped at the scan.
    """
    cond = None
    for vtype, limit in cfg.speed_limits:
        term = (vehicle_type == F.lit(vtype)) & (speed > F.lit(limit))
        cond = term if cond is None else cond | term
    return cond


def exceeds_limit(vehicle_type: Column, speed: Column, cfg: TrafficConfig = DEFAULT_CONFIG) -> Column:
    """Boolean: over the limit of its type; false for other types and nulls."""
    return F.coalesce(limit_condition(vehicle_type, speed, cfg), F.lit(False))


def speed_limit_flag(vehicle_type: Column, speed: Column, cfg: TrafficConfig = DEFAULT_CONFIG) -> Column:
    """1 when over the limit of its type, else 0."""
    return exceeds_limit(vehicle_type, speed, cfg).cast("int")


def is_alert(speed: Column, cfg: TrafficConfig = DEFAULT_CONFIG) -> Column:
    return F.coalesce(speed >= F.lit(cfg.alert_speed), F.lit(False))


def alert_message(vehicle_id: Column, vehicle_type: Column, speed: Column) -> Column:
    """``Speed Alert: Vehicle 7 (car) detected with speed 131.20 km/h.``"""
    return F.format_string("Speed Alert: Vehicle %d (%s) detected with speed %.2f km/h.",
                           vehicle_id, F.coalesce(vehicle_type, F.lit("unknown")), speed)


def vehicle_type(class_id: Column, cfg: TrafficConfig = DEFAULT_CONFIG) -> Column:
    """Vehicle type of a detector class; every other class is ``unknown``."""
    expr = None
    for cid, name in cfg.vehicle_classes:
        expr = (F.when(class_id == cid, F.lit(name)) if expr is None
                else expr.when(class_id == cid, F.lit(name)))
    return expr.otherwise(F.lit(cfg.unknown_type))


def direction(first_cy: Column, last_cy: Column) -> Column:
    """``inbound`` when the track moves down the picture, else ``outbound``."""
    return F.when(first_cy < last_cy, F.lit("inbound")).otherwise(F.lit("outbound"))
