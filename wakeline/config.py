"""Parameters that affect search results. Performance-only settings are in `runtime`."""

from __future__ import annotations

from dataclasses import dataclass

# AIS sentinel values for unavailable speed and course over ground.
UNKNOWN_SOG = 102.3
UNKNOWN_COG = 360.0

# Grid cell size, in degrees, for traffic aggregation.
MAP_CELL_DEG = 0.05


@dataclass(frozen=True)
class Circle:
    """A great-circle geofence. The default covers the Baltic around Bornholm."""

    lat: float = 55.225
    lon: float = 14.245
    radius_nm: float = 50.0

    def __post_init__(self) -> None:
        if not (abs(self.lat) <= 90 and abs(self.lon) <= 180 and self.radius_nm >= 0):
            raise ValueError(f"not a circle on Earth: {self}")


@dataclass(frozen=True)
class KeepRules:
    """Ping filter rules for a search. Strings are matched exactly; `circle=None` disables the geofence."""

    circle: Circle | None = Circle()
    # Placeholder MMSIs sent by unconfigured transponders.
    invalid_ids: tuple[str, ...] = ("000000000", "111111111", "123456789")
    nav_statuses: tuple[str, ...] = ("Under way using engine",)
    # Ship transponders, as opposed to base stations and buoys.
    mobile_types: tuple[str, ...] = ("Class A", "Class B")
    # Service vessels, which routinely operate close to other ships.
    excluded_types: tuple[str, ...] = (
        "Tug",
        "Dredging",
        "Law enforcement",
        "SAR",
        "Pilot",
    )


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for track cleaning and encounter detection.

    Attributes:
        max_knots: Maximum implied speed between two pings; anything faster is a GPS jump.
        min_spread_deg: A vessel is stationary if its latitude and longitude ranges are both below this value.
        max_dist_m: Maximum distance, inclusive, for two pings to match.
        bucket_s: Time bucket size; tracks are downsampled to one ping per bucket.
        bucket_offsets: Allowed values of side a's bucket minus side b's.
        window_s: Length of the trajectory window before and after an encounter.
    """

    max_knots: float = 60.0
    min_spread_deg: float = 0.005
    max_dist_m: float = 100.0
    bucket_s: int = 60
    bucket_offsets: tuple[int, ...] = (-1, 0, 1)
    window_s: int = 600

    def __post_init__(self) -> None:
        if min(self.max_knots, self.min_spread_deg, self.max_dist_m, self.window_s) < 0:
            raise ValueError(f"limits cannot be negative: {self}")
        if self.bucket_s < 1 or not self.bucket_offsets:
            raise ValueError(
                "a search needs buckets of at least a second and at least one bucket offset"
            )


DEFAULT_RULES = KeepRules()
DEFAULT_THRESHOLDS = Thresholds()
