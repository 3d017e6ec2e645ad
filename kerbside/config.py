"""Constants of the traffic pipeline, gathered in one frozen object.

Every operator takes a ``TrafficConfig`` so that a deployment with a
different camera (frame rate, measuring zone, pixel scale) changes one
object rather than code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TrafficConfig:
    # Recording and cutting.
    fps: int = 25
    outer_segment_s: int = 500
    inner_segment_s: int = 120

    # Detector thresholds: minimum confidence and non-maximum suppression IoU.
    min_score: float = 0.5
    nms_iou: float = 0.4

    # Detector class ids and the vehicle type each one stands for.
    vehicle_classes: tuple = ((2, "car"), (7, "truck"))
    unknown_type: str = "unknown"

    # Tracking: a point links to a detection of the next frame strictly
    # closer than this many pixels.
    link_radius_px: int = 50

    # A track becomes a passage only with more than this many points.
    min_track_points: int = 3

    # Horizontal measuring zone (inclusive) and the minimum points in it.
    zone_y_min: int = 420
    zone_y_max: int = 550
    min_zone_points: int = 2

    # Measuring zone shape: "band" uses the rows above; "sloped" counts points
    # on or between two slanted lines y = (a/b) x + (c/d), given as (a, b, c, d):
    # upper y = 3x/145 + 12033/29, lower y = x/73 + 38255/71.
    zone_shape: str = "band"
    sloped_upper: tuple = (3, 145, 12033, 29)
    sloped_lower: tuple = (1, 73, 38255, 71)

    # Metres per pixel by direction.
    outbound_m_per_px: float = 0.18
    inbound_m_per_px: float = 0.09

    # Alerts and speed limits (km/h).  A limit is exceeded strictly above it;
    # an alert fires at or above ``alert_speed``.
    alert_speed: float = 130.0
    speed_limits: tuple = (("car", 90.0), ("truck", 80.0))

    # Reports bucket time of day into windows of this many minutes.
    bucket_minutes: int = 5

    # Frame pre-processing: Gaussian blur kernel size and sigma.
    blur_kernel: int = 15
    blur_sigma: float = 2.6

    # Detector input size.
    model_input: int = 608

    extra: dict = field(default_factory=dict)

    @property
    def frames_per_inner_segment(self) -> int:
        return self.fps * self.inner_segment_s


DEFAULT_CONFIG = TrafficConfig()
