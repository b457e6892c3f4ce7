"""Builders for small test tables. All codes, names, requests and malformed lines are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gatelag.functions.delays import DELAY_CAUSES
from gatelag.sources.schemas import TABLES

NAN = math.nan
NOON = datetime(2024, 2, 1, 12, 0, 0, 123456)
ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
}

AIRLINES = [
    ("AA", "Alpha Air"),
    (" bb", "Beta, Inc."),
    ("CC\t", "Cóndor"),
    ("DD", "Idle Air"),
]
AIRPORTS = [
    ("HUB", "Hub International", "Hubton", "HS", "Z", 40.0, -100.0),
    ("sea ", 'Seaside "Field"', " ", "SS", "Z", 35.0, -120.0),
    ("MTN", "Ñandú Regional", None, "MS", "Z", 45.0, -110.0),
    ("ECP", "Rough Position", "Coast", "FS", "Z", 30.0, -85.0),
    ("PBG", "No Position", "Lake", None, "Z", None, NAN),
    ("FOG", "Lost Position", "Mist", "FS", "Z", NAN, math.inf),
    ("NAN", "Hub International", "Island", "IS", "Z", -40.0, 80.0),
    ("NEW", "Opened in October", "Newton", "NS", "Z", 41.0, -75.0),
]


def write(folder, name: str, rows, without=(), part: str | None = None) -> None:
    """Write rows as a Parquet table or one part file. Rows are tuples or dicts; omitted dict keys become null."""
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in TABLES[name].items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path = Path(folder, f"{name}.parquet", *([f"{part}.parquet"] if part else []))
    path.parent.mkdir(parents=True, exist_ok=True)
    # Omit statistics, from which DuckDB would wrongly infer that a column contains no NaN.
    pq.write_table(
        pa.Table.from_pylist(records, schema).drop_columns(list(without)),
        path,
        write_statistics=False,
    )


def make_data_folder(folder, **tables) -> str:
    """Write the given tables to a data folder, along with the two default catalogues unless overridden."""
    for name, rows in {"airlines": AIRLINES, "airports": AIRPORTS, **tables}.items():
        write(folder, name, rows)
    return str(folder)


def make_flight(**overrides) -> dict:
    """Build a valid, on-time flight record with optional field overrides."""
    return {
        "year": 2023,
        "month": 1,
        "day": 1,
        "day_of_week": 1,
        "airline": "AA",
        "flight_number": 1,
        "origin_airport": "HUB",
        "destination_airport": "SEA",
        "scheduled_departure": 900,
        "departure_time": 900,
        "departure_delay": 0.0,
        "scheduled_time": 120.0,
        "distance": 800.0,
        "scheduled_arrival": 1100,
        "arrival_time": 1100,
        "arrival_delay": 0.0,
        "diverted": 0,
        "cancelled": 0,
        **overrides,
    }


def make_request_body(**overrides) -> str:
    """Build a valid JSON request body with optional field overrides."""
    defaults = {
        "month": 5,
        "day_of_week": 2,
        "airline": "AA",
        "origin_airport": "HUB",
        "destination_airport": "SEA",
        "scheduled_departure": 930,
        "scheduled_arrival": 1130,
        "scheduled_time": 120.0,
        "distance": 800.0,
    }
    return json.dumps(defaults | overrides)


def make_edge_case_flights(count: int = 3000) -> list[dict]:
    """Generate flights with edge-case values. A third of the rows are duplicates of a single record."""
    choice = random.Random(1).choice
    airports = [
        "HUB",
        "HUB",
        "hub",
        "SEA",
        "\xa0SEA",
        "MTN ",
        "ECP",
        "PBG",
        "FOG",
        "NAN",
        "10397",
        "",
        None,
    ]
    hhmm_times = [
        None,
        -5,
        0,
        5,
        59,
        100,
        559,
        600,
        1199,
        1200,
        1275,
        1430,
        1799,
        1800,
        2359,
        2400,
        2560,
    ]
    delays = [
        None,
        NAN,
        -21.0,
        -20.0,
        -15.0,
        -3.0,
        0.0,
        0.5,
        12.0,
        15.0,
        15.5,
        16.0,
        44.0,
        300.0,
        301.0,
        1500.0,
    ]
    rows = [
        make_flight(
            month=choice([*range(14), 6, 7]),
            day=choice([1, 2, 31]),
            day_of_week=choice(range(9)),
            flight_number=number,
            airline=choice(["AA", "AA", " aa ", "BB", "bb\t", "CC", "CC", "ZZ", None]),
            origin_airport=choice(airports),
            destination_airport=choice(airports),
            scheduled_departure=choice(hhmm_times),
            scheduled_arrival=choice(hhmm_times),
            departure_time=choice([None, 5, 40_000]),
            departure_delay=choice(delays),
            arrival_delay=choice(delays),
            scheduled_time=choice([None, NAN, -0.001, 60.0, 60.5, 61.5, 180.0]),
            distance=choice([100.0, 801.0, 2500.0]),
            cancelled=choice([0] * 20 + [1, 2]),
            diverted=choice([0] * 20 + [1]),
            **{
                cause: choice([None, NAN, 0.0, -1.0, 5.0, 20.0])
                for cause in DELAY_CAUSES
            },
        )
        for number in range(count * 2 // 3)
    ]
    new_airport_flights = [
        make_flight(
            month=11, origin_airport="NEW", scheduled_time=None, arrival_delay=None
        )
    ]
    return (
        rows
        + new_airport_flights
        + [make_flight(month=7, scheduled_arrival=1900, arrival_delay=30.0)]
        * (count // 3)
    )


def make_flights_with_signal(count: int) -> list[dict]:
    """Generate flights with higher delay rates in the evening and on one airline, and some missing values."""
    rng = random.Random(2)
    rows = []
    for _ in range(count):
        hour = rng.randrange(5, 23)
        airline = rng.choice(["AA", "BB", "CC"])
        is_delayed = rng.random() < 0.05 + 0.4 * (hour >= 16) + 0.25 * (airline == "BB")
        origin, destination = rng.sample(["HUB", "SEA", "MTN", "FOG"], 2)
        rows.append(
            make_flight(
                month=rng.randint(1, 12),
                day_of_week=rng.randint(1, 7),
                airline=airline,
                origin_airport=origin,
                destination_airport=destination,
                scheduled_departure=rng.choice([hour * 100] * 50 + [None]),
                scheduled_time=rng.choice([None, NAN, 90.0, 120.0]),
                departure_delay=rng.choice([None, *[35.0 * is_delayed] * 9]),
                arrival_delay=40.0 * is_delayed,
            )
        )
    return [*rows, make_flight(month=12, airline="DD", origin_airport="NEW")]


def make_edge_case_api_requests() -> list[tuple]:
    bodies = [
        make_request_body(),
        make_request_body(),
        make_request_body(airline="aa", origin_airport=""),
        make_request_body(airline="<unknown>"),
        make_request_body(airline="9E"),
        make_request_body(month="7", distance="1e3"),
        make_request_body(
            day_of_week=5.0, scheduled_departure=1275, scheduled_arrival=None
        ),
        make_request_body(note={"deep": [1, 2]}),
        make_request_body(month=0, distance=0),
        make_request_body(month=5.5, airline=17),
        make_request_body(scheduled_departure=2360, scheduled_time=True),
        make_request_body(scheduled_arrival="soon", destination_airport=["SEA"]),
        "{}",
        "",
        None,
        "null",
        f"[{make_request_body()}]",
        make_request_body()[:40],
    ]
    rows = [
        (request_id, NOON + timedelta(minutes=request_id // 2), body)
        for request_id, body in enumerate(bodies)
    ]
    return rows + rows[:3] + rows[-2:]


def make_edge_case_trip_plans() -> list[tuple]:
    choice = random.Random(3).choice
    airport_labels = [
        "HUB — Hubton",
        "HUB — Hubton — East",
        "SEA",
        "MTN",
        "ECP — Coast",
        "NEW — Newton",
        "hub",
        "XXX — Void",
    ]
    return [
        (
            plan_id,
            NOON,
            choice(["AA — Alpha Air", "AA", "BB", "DD — Idle Air"]),
            choice(airport_labels),
            choice([*airport_labels, None]),
            choice([0, 1, 6, 7, 11]),
            choice([0, 1, 2]),
            choice([0, 9, 23]),
            choice([0, 30, 59]),
        )
        for plan_id in range(600)
    ]


def make_edge_case_upcoming_flights() -> list[tuple]:
    choice = random.Random(4).choice
    airports = [
        "HUB",
        "HUB",
        "SEA",
        "SEA",
        "MTN",
        "hub",
        "",
        None,
        "\U0001f6eb",
        "\uffee",
    ]
    coordinates = [None, NAN, math.inf, 40.0, 40.0, -40.0, 35.123456789, -100.0, 80.0]
    return [
        (
            leg_id,
            choice([None, 1, 6, 12]),
            choice([None, 1, 7, 7]),
            choice(["AA", "BB", "BB", "aa", None]),
            choice(airports),
            choice(airports),
            choice([None, 0, 900, 1275, 1800, 2400]),
            *(choice(coordinates) for _ in range(4)),
            choice([None, NAN, math.inf, 800.0]),
        )
        for leg_id in range(300)
    ]


def make_edge_case_scores() -> list[tuple]:
    rng = random.Random(5)
    edge_scores = [
        None,
        NAN,
        -0.1,
        0.0,
        0.1,
        0.29,
        0.3,
        0.4027,
        0.423,
        0.5,
        0.57,
        0.7,
        0.9,
        1.0,
        1.1,
    ]
    rows = []
    for case_id in range(300):
        y = rng.choice([0, 0, 0, 1, 1, None, 2])
        rows += [
            (case_id, "smooth", y, (rng.random() + (y == 1) * 0.5) / 1.5),
            (case_id, "on edges", y, rng.choice(edge_scores)),
            (case_id, "constant", y, 0.18),
            (case_id, "only zeros", 0, rng.choice(edge_scores)),
            (case_id, "Only ones", 1, rng.choice(edge_scores)),
            (case_id, "unusable", y, NAN),
        ]
    return rows + rows[:50]


def make_edge_case_prediction_log(named: bool = False) -> list[dict]:
    choice = random.Random(6).choice
    rows = [
        {
            "timestamp_utc": NOON
            + timedelta(
                minutes=choice([0, 59, 60, 600]),
                microseconds=choice([0, -123456, -123457]),
            ),
            "airline": choice(["AA", " aa", "", None]),
            "origin_code": "HUB",
            "dest_code": "SEA",
            "month": 1,
            "day_of_week": 1,
            "scheduled_dep": choice([5, 1275, 2400]),
            "scheduled_arr": choice([0, -1, 930]),
            "scheduled_time": 90.5,
            "distance": 800.0,
            "prob_delay": choice([NAN, 0.1, 0.4027, 0.9]),
            **(
                {"origin_name": 'HUB — "Hubton", Ñ', "dest_name": choice(["SEA", None])}
                if named
                else {}
            ),
        }
        for _ in range(40)
    ]
    return rows + rows[:3]


def make_edge_case_csv_lines() -> list[tuple]:
    code_columns = "AIRLINE,ORIGIN_AIRPORT,DESTINATION_AIRPORT"
    files = {
        "plain.csv": [
            f"MONTH,{code_columns},SCHEDULED_DEPARTURE,ARRIVAL_DELAY,MONTH,FL_DATE",
            "1,AA,HUB,SEA,0930,-3,9,2023-05-01",
            ',"A,""A""", hub,"", 930.0 ,1e2,,2023-05-01',
            '1.5,AA,HUB,SEA,3000000000,"1,204",,',
            "n/a,,,,12 min,NaN,,",
            "",
            "1,AA",
            "1,AA,HUB,SEA,1,1,1,1,1",
            '1,AA,HUB,SEA,1,1,1,"open',
        ],
        "dated.csv": [
            f'"FL_DATE",ARRIVAL_DELAY,SCHEDULED_DEPARTURE,{code_columns},DISTANCE',
            *(
                f"{date},.5,+5,AA,HUB,SEA,7."
                for date in ("2023-02-28", "2023-02-30", "2023-2-3", "")
            ),
        ],
        "unlabelled.csv": [
            f"month,{code_columns},SCHEDULED_DEPARTURE, ARRIVAL_DELAY",
            "1,AA,HUB,SEA,930,5",
        ],
        "header only.csv": [f"MONTH,{code_columns},SCHEDULED_DEPARTURE,ARRIVAL_DELAY"],
    }
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=7)
    ][::-1]


def make_edge_case_tables() -> dict[str, list]:
    return {
        "flights": make_edge_case_flights(),
        "flight_csv_lines": make_edge_case_csv_lines(),
        "api_requests": make_edge_case_api_requests(),
        "trip_plans": make_edge_case_trip_plans(),
        "upcoming_flights": make_edge_case_upcoming_flights(),
        "holdout_scores": make_edge_case_scores(),
        "api_log": make_edge_case_prediction_log(),
        "dashboard_log": make_edge_case_prediction_log(named=True),
    }
