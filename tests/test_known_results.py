"""Test jobs on small synthetic datasets against hand-calculated results."""

import math

import pytest
from gatelag.plans.dashboard import most_delayed_airports
from tests.building import (
    NAN,
    NOON,
    make_request_body,
    make_data_folder,
    make_flight,
    make_edge_case_csv_lines,
)
from tests.comparing import rows

FLIGHT_COLUMNS = (
    "month",
    "day",
    "day_of_week",
    "airline",
    "origin_airport",
    "destination_airport",
    "scheduled_departure",
    "scheduled_arrival",
    "departure_delay",
    "arrival_delay",
    "scheduled_time",
    "weather_delay",
    "airline_delay",
)
# Six training flights (the third and fourth are delayed) and two December flights (the first is delayed).
VALID_FLIGHTS = [
    (6, 1, 1, "AA", "HUB", "SEA", 600, 1159, 0.0, -20.0, 100.0, None, None),
    (6, 1, 1, " aa", "HUB", "SEA", 600, 1200, 16.0, 15.0, 120.0, 0.0, None),
    (6, 2, 2, "BB", "HUB", "MTN", 1800, 1800, 15.0, 16.0, 100.0, 16.0, 0.0),
    (8, 1, 6, "BB", "SEA", "HUB", 1800, 2400, 60.0, 300.0, 120.0, 100.0, 200.0),
    (8, 1, 6, "AA", "SEA", "HUB", 600, 559, None, NAN, 100.0, None, None),
    (8, 1, 1, "BB", "HUB", "SEA", 1800, None, 0.0, 12.0, 120.0, None, None),
    (12, 1, 5, "CC", "MTN", "HUB", None, 1829, 60.0, 301.0, None, None, None),
    (12, 1, 5, "AA", "HUB", "SEA", 600, 1229, 0.0, 0.0, 130.0, None, None),
]
INVALID_FLIGHTS = [
    make_flight(airline="ZZ"),
    make_flight(airline="zz", cancelled=1),
    make_flight(airline="ZZ", origin_airport="XXX"),
]
SCORES_BY_MODEL = {
    "m": [
        (1, 1.0),
        (0, 0.5),
        (1, 0.5),
        (1, 0.423),
        (0, 0.4027),
        (0, 0.0),
        (None, 0.9),
        (1, NAN),
        (1, 1.1),
    ],
    "low": [(1, 0.01), (1, 0.02), (1, 0.3), (0, 0.1)],
    "zeros": [(0, 0.2), (0, 0.2)],
}
ON_TIME = "A tiempo (≤ 15 min)"
LATE = "Retrasados (> 15 min)"


def make_prediction_log_record(
    airline, destination: str, month: int, weekday: int, probability: float
) -> dict:
    trip = {
        "airline": airline,
        "origin_code": "HUB",
        "dest_code": destination,
        "month": month,
        "day_of_week": weekday,
    }
    return {
        **trip,
        "timestamp_utc": NOON,
        "scheduled_dep": 1275,
        "scheduled_arr": 5,
        "prob_delay": probability,
    }


INPUT_TABLES = {
    "flights": [
        *(
            make_flight(**dict(zip(FLIGHT_COLUMNS, values, strict=True)))
            for values in VALID_FLIGHTS
        ),
        *INVALID_FLIGHTS,
    ],
    "holdout_scores": [
        (0, model, *case) for model, cases in SCORES_BY_MODEL.items() for case in cases
    ],
    "api_requests": [
        (1, NOON, make_request_body()),
        (1, NOON, make_request_body()),
        (2, NOON, make_request_body(airline="aa")),
        (3, NOON, "{}"),
    ],
    "upcoming_flights": [
        (1, 3, 1, "AA", "HUB", "SEA", 675, 0.0, 0.0, 0.0, 90.0, 1.0),
        (2, None, 1, None, "hub", "SEA", None, NAN, 0.0, 0.0, 90.0, 500.0),
    ],
    "trip_plans": [
        (1, NOON, "AA — Alpha Air", "HUB — Hubton", "SEA", 6, 1, 23, 0),
        (2, NOON, "AA", "HUB", "SEA", 1, 1, 23, 0),
        (3, NOON, "AA", "HUB", "HUB — Hubton", 6, 1, 0, 0),
        (4, NOON, "CC", "MTN", "HUB", 12, 5, 9, 30),
    ],
    "api_log": [
        make_prediction_log_record(" bb", "MTN", 6, 2, 0.75),
        *[make_prediction_log_record("AA", "SEA", 6, 1, 0.5)] * 2,
        make_prediction_log_record(None, "SEA", 6, 1, 0.9),
        make_prediction_log_record("AA", "SEA", 6, 1, 1.5),
    ],
    "dashboard_log": [
        make_prediction_log_record("AA", "SEA", 1, 1, 0.1)
        | {"origin_name": "HUB — Hubton"}
    ],
    "flight_csv_lines": make_edge_case_csv_lines(),
}


def normalize_records(records) -> list[tuple]:
    def normalize_value(value):
        return round(float(value), 9) + 0.0 if type(value) in (int, float) else value

    return sorted((tuple(map(normalize_value, record)) for record in records), key=repr)


def test_airport_ranking_requires_500_flights_and_breaks_ties_by_code(spark, tmp_path):
    def make_flights(origin: str, num_flights: int, num_delayed: int) -> list[dict]:
        return [
            make_flight(
                origin_airport=origin, arrival_delay=16.0 if n < num_delayed else 15.0
            )
            for n in range(num_flights)
        ]

    data_dir = make_data_folder(
        tmp_path,
        flights=[
            *make_flights("MTN", 500, 100),
            *make_flights("HUB", 1000, 200),
            *make_flights("ECP", 499, 499),
        ],
    )
    ranked_df = (
        most_delayed_airports(spark, data_dir)
        .filter("side = 'origin'")
        .select("place", "airport_code", "pct_delayed")
    )
    assert rows(ranked_df) == [(1, "HUB", 20.0), (2, "MTN", 20.0)]
