"""Study settings, with defaults and validation."""

import json
import math
import re
import tomllib
from collections.abc import Callable
from dataclasses import asdict, dataclass, fields
from datetime import date
from pathlib import Path
from typing import Any, get_args, get_origin

from trackframe.functions.projection import DEFAULT_EPSG, Projection, from_epsg


class SettingsError(ValueError):
    """Raised when a setting is missing, unknown or invalid."""


@dataclass(frozen=True)
class Settings:
    """All parameters that determine a study's results. The defaults describe a study of birds tagged in Paris."""

    # Loading: the individual's ID is the first id_width characters of its label. Ages increment on age_cutoff (MM-DD).
    epsg: int = DEFAULT_EPSG
    id_width: int = 4
    excluded_ids: tuple[str, ...] = ("[FRP",)
    fallback_protocol: str = "SMS"
    age_cutoff: str = "05-01"

    # Cleaning: a fix is dropped when both its incoming and outgoing steps reach a threshold.
    max_kmh: float = 65.0
    max_km: float = 60.0

    # Resampling: maximum offset of a fix from the hour, in units of 10 minutes.
    resample_limit: int = 3

    # Communal roosting: a winter is identified by its start year, which also names the cohort tagged in that year.
    communal_radius_m: float = 25.0
    winters: tuple[int, ...] = (2020, 2021, 2022, 2024)
    excluded_cohorts: tuple[str, ...] = ("RESCUE", "RURAL")

    # Natal territories: cluster_min_days is also the number of neighbours required for a core point.
    season_months: tuple[int, ...] = (5, 6, 7, 8, 9, 10, 11, 12)
    cohorts: tuple[str, ...] = ("2020", "2021", "2022", "2024")
    cluster_dist_m: float = 30.0
    cluster_min_core_points: int = 9
    cluster_min_days: int = 3
    cooccur_min_days: int = 3
    cooccur_same_year: bool = True
    capture_lon: float = 2.3611
    capture_lat: float = 48.8440

    # Movement: minimum number of fixes with coordinates required to estimate a daily range.
    range_min_points: int = 2

    def __post_init__(self) -> None:
        for field in fields(self):
            object.__setattr__(
                self,
                field.name,
                _coerce_value(field.name, getattr(self, field.name), field.type),
            )
        for names, is_valid, expected in _RANGE_CHECKS:
            for name in names:
                if not is_valid(getattr(self, name)):
                    raise SettingsError(
                        f"{name} must be {expected}, not {getattr(self, name)!r}"
                    )
        try:
            from_epsg(self.epsg)
        except ValueError as error:
            raise SettingsError(str(error)) from None

    @property
    def projection(self) -> Projection:
        return from_epsg(self.epsg)

    @classmethod
    def from_file(cls, path: str | Path) -> "Settings":
        """Load a JSON, TOML or YAML file. Every setting is required, so that the file fully defines the study."""
        values = _read_mapping(Path(path))
        field_names = {field.name for field in fields(cls)}
        for reason, keys in (
            ("unknown", values.keys() - field_names),
            ("missing", field_names - values.keys()),
        ):
            if keys:
                raise SettingsError(
                    f"{path}: {reason} settings: {', '.join(sorted(map(str, keys)))}"
                )
        return cls(**values)

    def to_json(self) -> str:
        """Serialize the settings as JSON that :meth:`from_file` can load."""
        lines = (
            f"  {json.dumps(name)}: {json.dumps(value)}"
            for name, value in asdict(self).items()
        )
        return "{\n" + ",\n".join(lines) + "\n}"


def _coerce_value(name: str, value: Any, field_type: Any) -> Any:
    """Validate a value against a field's type, coercing lists to tuples and ints to floats where needed."""
    if get_origin(field_type) is tuple:
        if not isinstance(value, list | tuple | range):
            raise SettingsError(f"{name} must be a list, not {value!r}")
        return tuple(
            _coerce_value(name, item, get_args(field_type)[0]) for item in value
        )
    if field_type is float and type(value) is int:
        return float(value)
    if type(value) is not field_type:
        raise SettingsError(f"{name} takes {field_type.__name__} values, not {value!r}")
    return value


def _is_month_day(text: str) -> bool:
    try:
        return bool(
            re.fullmatch(r"\d\d-\d\d", text) and date.fromisoformat(f"2000-{text}")
        )
    except ValueError:
        return False


def _read_mapping(path: Path) -> dict:
    if not path.is_file():
        raise SettingsError(f"there is no settings file at {path}")
    parse = tomllib.loads if path.suffix == ".toml" else json.loads
    error_type = ValueError
    if path.suffix in (".yaml", ".yml"):
        try:
            import yaml
        except ImportError:
            raise SettingsError(
                "YAML settings need PyYAML; JSON and TOML work without it"
            ) from None
        parse, error_type = yaml.safe_load, yaml.YAMLError
    try:
        values = parse(path.read_text(encoding="utf-8"))
    except error_type as error:
        raise SettingsError(f"{path} cannot be read: {error}") from None
    if not isinstance(values, dict):
        raise SettingsError(f"{path} must map setting names to values")
    return values


_RANGE_CHECKS: list[tuple[tuple[str, ...], Callable[[Any], bool], str]] = [
    (("max_kmh", "max_km"), lambda limit: limit > 0, "positive"),
    (
        ("communal_radius_m", "cluster_dist_m"),
        lambda metres: 0 < metres < math.inf,
        "a positive distance",
    ),
    (
        ("id_width", "resample_limit", "range_min_points"),
        lambda count: count >= 1,
        "at least 1",
    ),
    (
        ("cluster_min_core_points", "cluster_min_days", "cooccur_min_days"),
        lambda count: count >= 1,
        "at least 1",
    ),
    (
        ("season_months",),
        lambda months: months and set(months) <= set(range(1, 13)),
        "months from 1 to 12",
    ),
    (
        ("winters",),
        lambda years: all(1000 <= year <= 9998 for year in years),
        "years of four digits",
    ),
    (("age_cutoff",), _is_month_day, "a day written as MM-DD"),
    (("capture_lat",), lambda lat: abs(lat) < 90, "between -90 and 90"),
    (("capture_lon",), lambda lon: abs(lon) <= 180, "between -180 and 180"),
]

DEFAULTS = Settings()
