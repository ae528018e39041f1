"""A small test dataset in which nearly every row is an edge case.

All ids, names, addresses and malformed values are synthetic.
"""

import csv
import io
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from airloom import schema
from airloom.sources.tables import TABLE_SCHEMAS, table_path
from tests.support import DAY, INF, NAN, make_arrow_table

HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "007",
    " padded\u3000",
    'a "b", c',
    "a\nb",
    "a\r\nb",
    "back\\",
    "#東京",
]

# Covers two towns, both sides of the antimeridian, the pole, and invalid coordinates.
STATION_COORDINATES = {
    "01000000": (35.0, 139.0),
    "01000001": (35.0, 139.0),
    "01000002": (35.008, 139.0),
    "01000003": (35.016, 139.0),
    "01000004": (35.2, 139.1),
    "east": (-16.5, 179.998),
    "west": (-16.5, -179.997),
    "pole": (90.0, 0.0),
    "near pole": (89.95, -120.0),
    "": (35.05, 139.05),
    "swapped": (139.0, 35.0),
    "nowhere": (NAN, None),
    "twice": (35.0, 139.001),
}
STATION_IDS = [*STATION_COORDINATES, None, "1000001", "1000009", " 01000001", "EAST"]

# Start times of observation periods spanning a DST transition, a leap day, two year boundaries
# and the Unix epoch.
SPELLS = [
    DAY - 12 * HOUR,
    datetime(2024, 2, 29, 10),
    datetime(2021, 12, 31, 9),
    datetime(2022, 12, 31, 14),
    datetime(1969, 12, 31, 12),
]

# Values at and around each measure's label and rule thresholds.
MEASURE_VALUES = {
    "so2": [-0.001, 0.1, 0.2, 0.3, 3 * 0.1, 0.4, 0.41],
    "no": [0.0, 0.001, 0.002, 0.003],
    "no2": [0.04, 0.04, 0.04, 0.06, 0.12, 0.18, 0.5],
    "nox": [0.04, 0.042, 0.043, 0.062],
    "co": [0.3, 20.0, 40.0, 60.0, 80.0, 200.0],
    "ox": [0.01, 0.06, 0.061, 0.12, 0.18, 0.24, 0.3],
    "nmhc": [0.1],
    "ch4": [1.9, 1.92, 1.95],
    "thc": [2.0, 2.02, 2.05],
    "spm": [0.0, 0.02, 0.2, 0.4, 0.6, 0.8],
    "pm25": [-2.5, 2.5, 35.0, 35.0, 70.0, 105.0, 140.0, 500.0],
    "sp": [999.9, 1000.0, 1000.1, 1013.25],
    "wd": [-9.0, -1.0, 0.0, 22.4, 22.5, 67.5, 180.0, 337.4, 337.5, 360.0, 999.0],
    "ws": [0.0, -0.0, 1.5, 2.0, 90.0],
    "temp": [-0.1, 0.1, 12.5, 30.0],
    "hum": [-1.0, 0.0, 55.0, 100.0, 101.0],
}
TIME_CELLS = [
    "2024-03-10 02:30",
    "2024-03-10T02:30:59",
    " 2024-02-29 23:59:59 ",
    None,
    "",
    " ",
    "2023-02-29 00:00",
    "2024-03-10 24:00",
    "2024-03-10 02:30:60",
    "2024/03/10 02:30",
    "2024-03-10",
    "2024-03-10 02:30:00.5",
    "2024-03-10 02:30Z",
    "2024-03-10 02:30\n",
    "soon",
]
NUMBER_CELLS = [
    None,
    "",
    " ",
    " 1.5 ",
    "+2",
    "-.5",
    "5.",
    "1E-3",
    "1e999",
    "NaN",
    "nan",
    "Infinity",
    "0.012F",
    "1d",
    "0x1p3",
    "0,004",
    "１２",
    "1e",
    ".",
    "\t1",
    "1\n",
    "n/a",
]
GEOLOCATIONS = [
    None,
    "",
    "n/a",
    "(0,0)",
    "(-0,0.)",
    "(139.0,35.0)",
    "35.0, 139.0",
    "( 139.05 , 35.05 ) roof",
    "\u3000(１３９.１,\u3000３５.２)",
    "（139.1，35.2）",
    "+35.0,139.0",
    "at (139.0,35.0)",
    "1.2.3,4",
    "-,5",
    "(139.0,35.0-1)",
    ".5,5.",
    "(179.999,-16.5,12)",
    "89.99,45",
    "(200,100)",
    "(2.25,48.75)",
]


def write_data_folder(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all tables to the folder as Parquet. Tables missing from ``tables`` are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, table_schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(table_schema, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = Random(seed)
    observations = _make_observations(rng)
    station_list = _make_station_list(rng)
    return {
        "observations": observations,
        "observation_feed": _make_feed(rng, observations),
        "observation_csv": _make_raw_cells(rng),
        "stations": _make_stations(rng),
        "station_info": station_list,
        "station_files": _make_uploads(rng, station_list),
        "places": _make_places(rng),
        "geocache": _make_geocache(),
        "holiday_rules": _make_holiday_rules(),
        "holidays": [
            {"date": day, "holiday_name": rng.choice(EDGE_CASE_TEXTS)}
            for day in (
                DAY.date(),
                DAY.date(),
                date(2022, 1, 1),
                date(1969, 12, 31),
                None,
            )
        ],
    }


def _make_measures(rng: Random) -> dict:
    def sample_value(name: str) -> float | None:
        draw = rng.random()
        if draw < 0.01:
            return rng.choice([NAN, INF, -INF])
        return None if draw < 0.08 else rng.choice(MEASURE_VALUES[name])

    return {name: sample_value(name) for name in schema.MEASURES}


def _make_observations(rng: Random) -> list[dict]:
    rows = []
    for stationid in STATION_IDS:
        timestamps = [
            start + hour * HOUR for start in rng.sample(SPELLS, 4) for hour in range(30)
        ]
        timestamps += [
            datetime(2019, month, 1) for month in rng.sample(range(1, 13), 4)
        ]
        measures = _make_measures(rng)
        for obsdate in [*timestamps, None, None]:
            if rng.random() < 0.45:
                measures = _make_measures(rng)
            if rng.random() < 0.12:
                continue
            rows.append({"stationid": stationid, "obsdate": obsdate, **measures})
            if stationid == "01000002":
                rows[-1].update(temp=None, nmhc=None)
            if stationid == "01000000" and obsdate:
                offsets = [timedelta(0), MICROSECOND, HOUR / 2, HOUR - MICROSECOND]
                rows += [
                    {
                        "stationid": stationid,
                        "obsdate": obsdate + offset,
                        **_make_measures(rng),
                    }
                    for offset in rng.choices(offsets, k=4)
                ]
    rows += rng.sample(rows, 40) + [rows[7]] * 300 + [{}, {"stationid": "blank"}]
    rng.shuffle(rows)
    return rows


def _make_feed(rng: Random, observations: list[dict]) -> list[dict]:
    delays = [hours * HOUR for hours in (0, 0, 0, 0, 3, 24)]
    delays = [-HOUR - MICROSECOND, *delays, 24 * HOUR + MICROSECOND]
    keys = [
        (rng.choice(STATION_IDS), DAY + rng.randrange(40) * HOUR) for _ in range(500)
    ]
    keys += [("01000000", DAY + rng.randrange(4000) * HOUR / 100) for _ in range(150)]
    keys += [
        (row.get("stationid"), row.get("obsdate"))
        for row in rng.sample(observations, 40)
    ]
    rows = [
        {
            "message_id": message_id,
            "received_at": max(obsdate or DAY, DAY) + rng.choice(delays),
            "stationid": stationid,
            "obsdate": obsdate,
            **_make_measures(rng),
        }
        for message_id, (stationid, obsdate) in enumerate([*keys, ("east", None)])
        if stationid != "01000004"
    ]
    rows += rng.sample(rows, 60) + [{"message_id": -1, "received_at": DAY + 66 * HOUR}]
    rng.shuffle(rows)
    return rows


def _make_raw_cells(rng: Random) -> list[dict]:
    def make_record(**overrides: str | None) -> dict:
        return {
            "stationid": rng.choice(STATION_IDS),
            "obsdate": str(DAY + rng.randrange(30) * HOUR),
            "remark": rng.choice(EDGE_CASE_TEXTS),
            **{name: str(rng.choice(MEASURE_VALUES[name])) for name in schema.MEASURES},
            **overrides,
        }

    rows = [make_record() for _ in range(80)] + [
        make_record(obsdate=cell) for cell in TIME_CELLS
    ]
    rows += [
        make_record(**{rng.choice(schema.MEASURES): cell}) for cell in NUMBER_CELLS
    ]
    rows += [rows[0], make_record(obsdate="soon", co="n/a", hum=" wet "), {}]
    return [{"record_no": record_no, **row} for record_no, row in enumerate(rows)]


def _make_stations(rng: Random) -> list[dict]:
    extra_stations = [
        ("twice", (35.0, 139.001)),
        (None, (35.1, 139.0)),
        ("idle", (0, 0)),
    ]
    return [
        {
            "stationid": stationid,
            "prefecture_en": rng.choice(["North", "North", "North", "north", "", None]),
            "lat": lat,
            "lon": lon,
            **{
                name: rng.choice(EDGE_CASE_TEXTS)
                for name in ("stationname", "city_en", "street_en")
            },
            "pincode": rng.choice(["001-0001", "0010001", "", None]),
        }
        for stationid, (lat, lon) in [*STATION_COORDINATES.items(), *extra_stations]
    ]


def _make_station_list(rng: Random) -> list[dict]:
    station_ids = STATION_IDS[2:] + [f"new {i}" for i in range(len(GEOLOCATIONS))]
    rows = [
        {
            "stationid": stationid,
            "stationname": rng.choice(EDGE_CASE_TEXTS),
            "address": rng.choice(EDGE_CASE_TEXTS),
            "geolocation": geolocation,
        }
        for stationid, geolocation in zip(
            station_ids, rng.sample(GEOLOCATIONS, len(GEOLOCATIONS))
        )
    ]
    return [*rows, rows[1], {}]


def _make_uploads(rng: Random, station_list: list[dict]) -> list[dict]:
    contents = ["", "\ufeff", "\r\n\n", "stationid,geolocation"]
    contents += ["stationid\n1\n", "geolocation\n\n2"]
    for _ in range(8):
        n_columns = rng.randint(5, 6)
        columns = rng.sample(
            [*schema.STATION_LIST.names, "stationid", "spare"], n_columns
        )
        records = [[rng.choice([name, f" {name.upper()}\u3000"]) for name in columns]]
        records += [
            [row.get(name) for name in columns] for row in rng.sample(station_list, 8)
        ]
        records += [
            [],
            ["short"],
            [*columns, "long"],
            [None] * n_columns,
            list("abcdef"[:n_columns]),
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(records)
        contents.append(rng.choice(["", "\ufeff", "\n"]) + buffer.getvalue())
    return [
        {"file_name": f"list {i}+100% 局.csv", "content": content}
        for i, content in enumerate(contents)
    ]


def _make_places(rng: Random) -> list[dict]:
    address_keys = (
        "state State province region city village county suburb postcode".split()
    )
    coordinates = [(35 + rng.random() / 4, 139 + rng.random() / 4) for _ in range(40)]
    coordinates += [
        (0.0, 0.01),
        (0.0, -0.01),
        (0.0, 0.01),
        (-16.5, -179.999),
        (89.97, 170.0),
    ]
    coordinates += [(None, 139.0), (NAN, NAN), (35.0, 499.0), (139.0, 35.0)]
    rng.shuffle(coordinates)
    rows = [
        {
            "place_id": place_id,
            "lat": lat,
            "lon": lon,
            "address": [
                (key, rng.choice(EDGE_CASE_TEXTS))
                for key in rng.sample(address_keys, place_id % 9)
            ],
        }
        for place_id, (lat, lon) in enumerate(coordinates)
    ]
    return [*rows, {"place_id": 99, "lat": 35.05, "lon": 139.05}]


def _make_geocache() -> list[dict]:
    return [
        {
            "lat": 35.0,
            "lon": 139.0,
            "prefecture": "Cached",
            "city": "",
            "pincode": "001",
        },
        {"lat": 35.2, "lon": 139.1},
        {"lat": 35.050001, "lon": 139.05, "street": "Off by a hair"},
        {"lat": 10.0, "lon": 10.0},
        {"lat": 200.0, "lon": 100.0, "city": "Off the globe"},
    ]


def _make_holiday_rules() -> list[dict]:
    rules = [
        ("fixed", 12, 31, None, None, None),
        ("fixed", 1, 2, None, 2019, None),
        ("fixed", 2, 29, None, None, None),
        ("fixed", 4, 31, None, None, None),
        ("fixed", 13, 1, None, None, None),
        ("fixed", 5, None, None, None, None),
        ("fixed", 6, 1, None, 2024, 2020),
        *(("fixed", 5, day, None, None, 2023) for day in (3, 4, 4, 5, 7)),
        ("monday", 7, 5, None, None, None),
        ("monday", 7, 0, None, None, None),
        ("monday", 7, 2**31 - 1, None, None, None),
        ("equinox", 3, None, 20.8431, None, None),
        *(("equinox", 9, 1, base, None, None) for base in (30.5, NAN, 1e300, None)),
        ("full moon", 8, 15, None, None, None),
    ]
    return [
        dict(zip(schema.HOLIDAY_RULES.names, (i, f"Day {i}", *rule)))
        for i, rule in enumerate(rules)
    ]
