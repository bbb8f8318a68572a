"""Conversions between WGS84 degrees and projected coordinates in metres, following IOGP Guidance Note 7-2.

Each conversion is a sequence of named SQL expressions for :func:`derive`. The datum shift and the projection share
``__phi`` and ``__lambda``: latitude and longitude in radians on the projection's ellipsoid.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trackframe.functions.expressions import derive, double, with_pushdown_barrier

Steps = dict[str, str]
Shift = tuple[float, float, float]

# Each iteration scales the latitude error by the squared eccentricity, about 1/150.
LATITUDE_ITERATIONS = 6


@dataclass(frozen=True)
class Ellipsoid:
    """A reference ellipsoid, defined by its semi-axes in metres."""

    a: float
    b: float

    @property
    def e2(self) -> float:
        return 1 - (self.b / self.a) ** 2

    @property
    def e(self) -> float:
        return math.sqrt(self.e2)

    def isometric_latitude(self, phi: str) -> str:
        """Return the isometric latitude (the unit-radius Mercator northing) used by conformal projections."""
        return f"(-ln(tan(pi() / 4 - {phi} / 2)) - {double(self.e)} * atanh({double(self.e)} * sin({phi})))"

    def latitude(self, psi: str) -> str:
        """Invert :meth:`isometric_latitude` by fixed-point iteration."""
        phi = f"atan(sinh({psi}))"
        for _ in range(LATITUDE_ITERATIONS):
            phi = f"atan(sinh({psi} + {double(self.e)} * atanh({double(self.e)} * sin({phi}))))"
        return phi


WGS84 = Ellipsoid(6378137.0, 6378137.0 * (1 - 1 / 298.257223563))
GRS80 = Ellipsoid(6378137.0, 6378137.0 * (1 - 1 / 298.257222101))
CLARKE_1880 = Ellipsoid(6378249.2, 6356515.0)


@dataclass(frozen=True)
class LambertConic:
    """Lambert conformal conic projection, tangent at the origin latitude or secant at two standard ``parallels``."""

    ellipsoid: Ellipsoid
    origin_lat: float
    origin_lon: float
    scale: float
    false_easting: float
    false_northing: float
    shift_from_wgs84: Shift | None = None
    parallels: tuple[float, float] | None = None

    def _cone(self) -> tuple[str, str, str]:
        """Return the cone constant and the projected radii of the equator and the origin parallel."""
        e = self.ellipsoid.e

        def psi(lat: float) -> float:
            sin_lat = math.sin(math.radians(lat))
            return math.atanh(sin_lat) - e * math.atanh(e * sin_lat)

        def parallel_radius(lat: float) -> float:
            phi = math.radians(lat)
            return (
                self.ellipsoid.a
                * math.cos(phi)
                / math.sqrt(1 - (e * math.sin(phi)) ** 2)
            )

        if self.parallels:
            lat1, lat2 = self.parallels
            n = math.log(parallel_radius(lat1) / parallel_radius(lat2)) / (
                psi(lat2) - psi(lat1)
            )
        else:
            lat1 = self.origin_lat
            n = math.sin(math.radians(self.origin_lat))
        equator_radius = (
            self.scale * parallel_radius(lat1) * math.exp(n * psi(lat1)) / n
        )
        return (
            double(n),
            double(equator_radius),
            double(equator_radius * math.exp(-n * psi(self.origin_lat))),
        )

    def forward(self) -> Steps:
        n, equator_radius, origin_radius = self._cone()
        return {
            "__radius": f"{equator_radius} * exp(-{n} * {self.ellipsoid.isometric_latitude('__phi')})",
            "__angle": f"{n} * (__lambda - radians({double(self.origin_lon)}))",
            "x": f"{double(self.false_easting)} + __radius * sin(__angle)",
            "y": f"{double(self.false_northing)} + {origin_radius} - __radius * cos(__angle)",
        }

    def inverse(self) -> Steps:
        n, equator_radius, origin_radius = self._cone()
        return {
            "__across": f"(x - {double(self.false_easting)}) / {equator_radius}",
            "__along": f"({origin_radius} - (y - {double(self.false_northing)})) / {equator_radius}",
            "__psi": f"-ln(hypot(__across, __along)) / {n}",
            "__lambda": f"radians({double(self.origin_lon)}) + atan2(__across, __along) / {n}",
            "__phi": self.ellipsoid.latitude("__psi"),
        }


@dataclass(frozen=True)
class TransverseMercator:
    """Transverse Mercator with an equatorial origin. Uses Krueger's series, accurate to millimetres in a UTM zone."""

    ellipsoid: Ellipsoid
    origin_lon: float
    scale: float = 0.9996
    false_easting: float = 500_000.0
    false_northing: float = 0.0
    shift_from_wgs84: Shift | None = None

    @property
    def _n(self) -> float:
        return (self.ellipsoid.a - self.ellipsoid.b) / (
            self.ellipsoid.a + self.ellipsoid.b
        )

    @property
    def _radius(self) -> str:
        return double(
            self.scale
            * self.ellipsoid.a
            / (1 + self._n)
            * (1 + self._n**2 / 4 + self._n**4 / 64)
        )

    @staticmethod
    def _series(coefficients: list[float], xi_func: str, eta_func: str) -> str:
        terms = (
            f"{double(coefficient)} * {xi_func}({2 * order} * __xi) * {eta_func}({2 * order} * __eta)"
            for order, coefficient in enumerate(coefficients, start=1)
        )
        return f"({' + '.join(terms)})"

    def forward(self) -> Steps:
        n = self._n
        alpha = [
            n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16,
            13 * n**2 / 48 - 3 * n**3 / 5,
            61 * n**3 / 240,
        ]
        return {
            "__psi": self.ellipsoid.isometric_latitude("__phi"),
            "__turn": f"__lambda - radians({double(self.origin_lon)})",
            "__xi": "atan2(sinh(__psi), cos(__turn))",
            "__eta": "asinh(sin(__turn) / hypot(sinh(__psi), cos(__turn)))",
            "x": f"{double(self.false_easting)} + {self._radius} * (__eta + {self._series(alpha, 'cos', 'sinh')})",
            "y": f"{double(self.false_northing)} + {self._radius} * (__xi + {self._series(alpha, 'sin', 'cosh')})",
        }

    def inverse(self) -> Steps:
        n = self._n
        beta = [
            n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96,
            n**2 / 48 + n**3 / 15,
            17 * n**3 / 480,
        ]
        return {
            "__xi": f"(y - {double(self.false_northing)}) / {self._radius}",
            "__eta": f"(x - {double(self.false_easting)}) / {self._radius}",
            "__north": f"__xi - {self._series(beta, 'sin', 'cosh')}",
            "__east": f"__eta - {self._series(beta, 'cos', 'sinh')}",
            "__psi": "atanh(sin(__north) / cosh(__east))",
            "__lambda": f"radians({double(self.origin_lon)}) + atan2(sinh(__east), cos(__north))",
            "__phi": self.ellipsoid.latitude("__psi"),
        }


Projection = LambertConic | TransverseMercator

# The Paris meridian in degrees east of Greenwich, and the geocentric translation in metres from WGS84 to NTF.
PARIS_LON = 2.33722917
WGS84_TO_NTF = (168.0, 60.0, -320.0)

# EPSG definitions: the NTF Lambert zones I to III, Lambert-93 and the pan-European conic.
CONICS = {
    27571: LambertConic(
        CLARKE_1880, 49.5, PARIS_LON, 0.999877341, 600_000, 1_200_000, WGS84_TO_NTF
    ),
    27572: LambertConic(
        CLARKE_1880, 46.8, PARIS_LON, 0.99987742, 600_000, 2_200_000, WGS84_TO_NTF
    ),
    27573: LambertConic(
        CLARKE_1880, 44.1, PARIS_LON, 0.999877499, 600_000, 3_200_000, WGS84_TO_NTF
    ),
    2154: LambertConic(
        GRS80, 46.5, 3.0, 1.0, 700_000, 6_600_000, parallels=(49.0, 44.0)
    ),
    3034: LambertConic(
        GRS80, 52.0, 10.0, 1.0, 4_000_000, 2_800_000, parallels=(35.0, 65.0)
    ),
}
DEFAULT_EPSG = 27571
DEFAULT_PROJECTION = CONICS[DEFAULT_EPSG]


def from_epsg(code: int) -> Projection:
    """Look up one of ``CONICS``, or a UTM zone on WGS84 (326xx north, 327xx south) or ETRS89 (258xx)."""
    if code in CONICS:
        return CONICS[code]
    prefix, zone = divmod(code, 100)
    if prefix in (326, 327) and 1 <= zone <= 60:
        return TransverseMercator(
            WGS84, 6 * zone - 183, false_northing=0 if prefix == 326 else 10_000_000
        )
    if prefix == 258 and 28 <= zone <= 37:
        return TransverseMercator(GRS80, 6 * zone - 183)
    raise ValueError(
        f"EPSG:{code} is not supported; use a UTM zone or one of {sorted(CONICS)}"
    )


def _datum_shift(
    phi: str, lam: str, source: Ellipsoid, target: Ellipsoid, shift: Shift | None
) -> Steps:
    """Build the datum shift steps for a position at height 0, producing ``__to_phi`` and ``__to_lambda``."""
    if shift is None:
        return {"__to_phi": phi, "__to_lambda": lam}
    dx, dy, dz = map(double, shift)
    return {
        "__sin": f"sin({phi})",
        "__normal": f"{double(source.a)} / sqrt(1 - {double(source.e2)} * __sin * __sin)",
        "__ring": f"__normal * cos({phi})",
        "__gx": f"__ring * cos({lam}) + {dx}",
        "__gy": f"__ring * sin({lam}) + {dy}",
        "__gz": f"__normal * {double(1 - source.e2)} * __sin + {dz}",
        # Bowring's closed-form formula, using the sine and cosine of the parametric latitude.
        "__axis": "sqrt(__gx * __gx + __gy * __gy)",
        "__rise": f"__gz * {double(target.a / target.b)}",
        "__slant": "sqrt(__rise * __rise + __axis * __axis)",
        "__s": "__rise / __slant",
        "__c": "__axis / __slant",
        "__to_phi": f"""atan2(__gz + {double(target.e2 / (1 - target.e2) * target.b)} * __s * __s * __s,
                              __axis - {double(target.e2 * target.a)} * __c * __c * __c)""",
        "__to_lambda": "atan2(__gy, __gx)",
    }


def is_valid_position(lat: str = "lat", lon: str = "lon") -> str:
    """Check that coordinates in degrees can be projected. NaN fails because Spark orders it above all numbers."""
    return f"(abs({lat}) < 90 AND abs({lon}) <= 180)"


def project(
    points: DataFrame, projection: Projection = DEFAULT_PROJECTION
) -> DataFrame:
    """Add projected ``x``, ``y`` in metres, computed from WGS84 ``lat``, ``lon`` in degrees."""
    datum_steps = _datum_shift(
        "radians(lat)",
        "radians(lon)",
        WGS84,
        projection.ellipsoid,
        projection.shift_from_wgs84,
    )
    projected_df = derive(
        points,
        **datum_steps,
        __phi="__to_phi",
        __lambda="__to_lambda",
        **projection.forward(),
    )
    return with_pushdown_barrier(projected_df, "x", "y")


def unproject(
    points: DataFrame, projection: Projection = DEFAULT_PROJECTION
) -> DataFrame:
    """Add WGS84 ``lon``, ``lat`` in degrees, computed from projected ``x``, ``y`` in metres."""
    shift_to_wgs84 = projection.shift_from_wgs84 and tuple(
        -offset for offset in projection.shift_from_wgs84
    )
    datum_steps = _datum_shift(
        "__phi", "__lambda", projection.ellipsoid, WGS84, shift_to_wgs84
    )
    geo_df = derive(
        points,
        **projection.inverse(),
        **datum_steps,
        lon="degrees(__to_lambda)",
        lat="degrees(__to_phi)",
    )
    return with_pushdown_barrier(geo_df, "lon", "lat")
