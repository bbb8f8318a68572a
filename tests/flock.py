"""A small synthetic study for tests, with a much higher rate of edge cases than real data."""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import ring, square, utc

TIME = pa.timestamp("us", "UTC")
EVENT_FIELDS = {
    "raw_id": pa.string(),
    "ts": TIME,
    "lat": pa.float64(),
    "lon": pa.float64(),
    "battery": pa.float64(),
}
REGISTER_FIELDS = {
    "ind": pa.string(),
    "birthyear": pa.int32(),
    "cohort": pa.string(),
    "ringed": pa.date32(),
    "tag_lost": TIME,
}
SCHEMAS = {
    "fixes": {
        "event_id": pa.int64(),
        **EVENT_FIELDS,
        "protocol": pa.string(),
        "hdop": pa.float64(),
        "received_at": TIME,
    },
    "individuals": REGISTER_FIELDS,
    "register_edits": {"edit_id": pa.int64(), **REGISTER_FIELDS},
    "fix_revisions": {
        "revision_id": pa.int64(),
        "batch_no": pa.int32(),
        "event_id": pa.int64(),
        "withdrawn": pa.bool_(),
        **EVENT_FIELDS,
        "protocol": pa.string(),
    },
    "areas": {
        "area_id": pa.int64(),
        "habitat": pa.string(),
        "area_year": pa.int32(),
        "ring": pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})),
    },
    "capture_sites": {"site_id": pa.int64(), "lat": pa.float64(), "lon": pa.float64()},
    "known_nests": {"ind": pa.string(), "lat": pa.float64(), "lon": pa.float64()},
}

# The date range spans the end of daylight saving time in the test session's time zone.
FIRST_DAY = utc("2021-11-03")
DAYS = 8

# Minutes between fixes, by raw id. The data is skewed: the first bird accounts for over a third of all rows.
FIX_INTERVAL_MINUTES = {
    "BUSY [1]": 10,
    "A002 [2]": 60,
    "A003": 30,
    "a003": 90,
    '"\\,é [4]': 60,
    "🐦🐦": 45,
    "Ａ005": 60,
    "": 240,
}

# Location of the shared roost, in degrees and in projected metres.
ROOST = (48.8440, 2.3611)
ROOST_X, ROOST_Y = 601_805.0, 1_127_059.0


def _generate_track(
    rng: random.Random, bird_index: int, raw_id: str, interval_minutes: int
) -> list[dict]:
    fixes, outliers_left = [], 0
    for step in range(DAYS * 24 * 60 // interval_minutes):
        ts = FIRST_DAY + timedelta(
            minutes=step * interval_minutes, microseconds=rng.choice([0, 0, 1, 250_000])
        )
        day = (ts - FIRST_DAY + timedelta(hours=12)).days
        is_daytime = 6 <= ts.hour < 17
        if bird_index % 3 == 2 and day in (3, 4):
            continue
        lat_offset = 0.0005 * bird_index * ((day + bird_index) % 2)
        stddev = 2e-3 if is_daytime else 1e-4
        lat = rng.gauss(ROOST[0] + lat_offset, stddev)
        lon = rng.gauss(ROOST[1], stddev)
        outliers_left = (
            outliers_left - 1
            if outliers_left
            else rng.choice([1, 1, 2, 3, 4]) * (rng.random() < 0.04)
        )
        if outliers_left:
            lat += rng.choice([0.2, 0.7, 0.7, 3.0])
        if fixes and rng.random() < 0.03:
            lat, lon = fixes[-1]["lat"], fixes[-1]["lon"]
        fixes.append(
            {
                "raw_id": raw_id,
                "ts": ts,
                "lat": lat,
                "lon": lon,
                "battery": 90.0 - day,
                "protocol": "GPRS",
            }
        )
    return fixes


def _corrupt_fix(rng: random.Random, fix: dict) -> dict:
    """Return a copy of a fix with one randomly chosen fault injected."""
    faults = [
        {"raw_id": None},
        {"raw_id": "[FRP-1]"},
        {"ts": None},
        {"lat": None},
        {"lat": math.nan},
        {"lat": 90.0},
        {"lon": -215.0},
        {"lat": 0.0, "lon": 0.0},
        {"lat": 48.8, "battery": None},
        {"battery": math.inf},
        {"protocol": "SMS"},
        {"protocol": None},
    ]
    return fix | rng.choice(faults)


def generate_study_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    fixes = [
        fix
        for i, bird in enumerate(FIX_INTERVAL_MINUTES.items())
        for fix in _generate_track(rng, i, *bird)
    ]
    fixes = [_corrupt_fix(rng, fix) if rng.random() < 0.05 else fix for fix in fixes]
    fixes += [_corrupt_fix(rng, fix) for fix in rng.sample(fixes, 200)]
    for event_id, fix in enumerate(fixes):
        received_at = (fix["ts"] or FIRST_DAY) + timedelta(
            hours=rng.choice([1, 1, 1, 1, 60, 2000])
        )
        fix |= {
            "event_id": event_id,
            "hdop": rng.choice([1.0, 2.0, None]),
            "received_at": received_at,
        }
    revisions = [
        _corrupt_fix(rng, fix)
        | {
            "raw_id": rng.choice([fix["raw_id"], "A002"]),
            "event_id": rng.choice([fix["event_id"], -7]),
        }
        for fix in rng.choices(rng.sample(fixes, 40), k=80)
    ]
    for revision_id, revision in enumerate(revisions):
        revision |= {
            "revision_id": revision_id,
            "batch_no": rng.randint(1, 3),
            "withdrawn": rng.random() < 0.3,
        }

    juvenile = {"birthyear": 2021, "cohort": "2021"}
    individuals = [
        {"ind": raw_id[:4], **juvenile}
        for raw_id in list(FIX_INTERVAL_MINUTES)[:-1]
        if raw_id != "a003"
    ]
    individuals[1] |= {"tag_lost": FIRST_DAY + timedelta(days=6)}
    individuals[2] |= {"birthyear": None, "cohort": "RURAL"}
    x, y = ROOST_X, ROOST_Y
    star_vertices = [(400 + 300 * (i % 2), i * math.pi / 100) for i in range(200)]
    rings = [
        square(x - 20, y - 20, 40),
        square(x - 20, y - 20, 40)[::-1],
        square(x - 300_000, y - 300_000, 400_000),
        ring(
            (x - 200, y - 200),
            (x + 200, y + 200),
            (x + 200, y - 200),
            (x - 200, y + 200),
        ),
        ring(
            *(
                (x + radius * math.cos(angle), y + radius * math.sin(angle))
                for radius, angle in star_vertices
            )
        ),
        ring((x, y), (x + 5, y)),
        ring((x, y), (None, y), (x, y + 90)),
        [],
        None,
    ]
    habitats = ["Park", " park ", None, "", "Étang"]
    return {
        "fixes": fixes + rng.choices(fixes, k=100) + [fixes[0]] * 100,
        "individuals": [*individuals, {"ind": "NONE"}],
        "register_edits": [
            {"edit_id": 2, "ind": "A002", **juvenile},
            {"edit_id": 1, "ind": "A002"},
            {"edit_id": 3, "ind": "a003", **juvenile},
            {
                "edit_id": 4,
                "ind": "BUSY",
                **juvenile,
                "tag_lost": FIRST_DAY + timedelta(days=7),
            },
        ],
        "fix_revisions": revisions + revisions[:5],
        "areas": [
            {
                "area_id": area_id,
                "habitat": habitats[area_id % 5],
                "area_year": [2021, None, 2021][area_id % 3],
                "ring": vertices,
            }
            for area_id, vertices in enumerate(rings)
        ],
        "capture_sites": [
            {"site_id": site_id, "lat": lat, "lon": lon}
            for site_id, (lat, lon) in enumerate(
                [(None, 2.0), (48.85, 2.36), (48.85, 2.36), (48.0, 2.0), (-80.0, 170.0)]
            )
        ],
        "known_nests": [
            {"ind": "BUSY", "lat": ROOST[0], "lon": ROOST[1]},
            {"ind": None, "lat": 0.0, "lon": 0.0},
        ],
    }


def write_study_tables(directory: Path, **overrides: list[dict]) -> str:
    """Write the study's input tables as Parquet, replacing any named in ``overrides``, and return the directory."""
    directory.mkdir(exist_ok=True)
    for name, rows in (generate_study_tables() | overrides).items():
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])),
            directory / f"{name}.parquet",
        )
    return str(directory)
