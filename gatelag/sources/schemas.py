"""Table schemas, declared as ordered mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]


def _parse_schema(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


FLIGHTS = _parse_schema(
    """
    year int, month int, day int, day_of_week int, airline string, flight_number bigint, tail_number string,
    origin_airport string, destination_airport string, scheduled_departure int, departure_time int,
    departure_delay double, taxi_out double, wheels_off int, scheduled_time double, elapsed_time double,
    air_time double, distance double, wheels_on int, taxi_in double, scheduled_arrival int, arrival_time int,
    arrival_delay double, diverted int, cancelled int, cancellation_reason string, air_system_delay double,
    security_delay double, airline_delay double, late_aircraft_delay double, weather_delay double"""
)

AIRPORTS = _parse_schema(
    """
    iata_code string, airport string, city string, state string, country string, latitude double, longitude double"""
)

AIRLINES = _parse_schema("iata_code string, airline string")

FLIGHTS_CLEAN = _parse_schema("""
    month int, day int, day_of_week int, airline string, origin_airport string, destination_airport string,
    scheduled_departure int, departure_time int, departure_delay double, scheduled_time double, distance double,
    scheduled_arrival int, arrival_time int, arrival_delay double, airline_name string,
    origen_aeropuerto string, origen_ciudad string, origen_estado string, origen_lat double, origen_lon double,
    dest_aeropuerto string, dest_ciudad string, dest_estado string, dest_lat double, dest_lon double,
    motivo_retraso string, cantidad_causas int, retrasado_llegada int, retrasado_salida int,
    hora_salida int, hora_llegada int, min_salida int, min_llegada int, minuto_dia_salida int, minuto_dia_llegada int,
    salida_sin double, salida_cos double, llegada_sin double, llegada_cos double,
    periodo_salida string, periodo_llegada string""")

FLIGHT_CSV_LINES = _parse_schema("file_name string, line_no bigint, line string")

API_REQUESTS = _parse_schema("request_id bigint, received_at timestamp, body string")

TRIP_PLANS = _parse_schema("""
    plan_id bigint, submitted_at timestamp, airline_label string, origin_label string, destination_label string,
    month int, day_of_week int, dep_hour int, dep_minute int""")

UPCOMING_FLIGHTS = _parse_schema("""
    leg_id bigint, month int, day_of_week int, airline string, origin_airport string, destination_airport string,
    scheduled_departure int, origen_lat double, origen_lon double, dest_lat double, dest_lon double,
    distance double""")

HOLDOUT_SCORES = _parse_schema("case_id bigint, model_name string, y int, score double")

API_LOG = _parse_schema(
    """
    timestamp_utc timestamp, airline string, origin_code string, dest_code string, month int, day_of_week int,
    scheduled_dep int, scheduled_arr int, scheduled_time double, distance double, prob_delay double"""
)

DASHBOARD_LOG = _parse_schema("""
    timestamp_utc timestamp, airline string, origin_code string, origin_name string, dest_code string,
    dest_name string, month int, day_of_week int, scheduled_dep int, scheduled_arr int, scheduled_time double,
    distance double, prob_delay double""")

TABLES: Mapping[str, Schema] = {
    "flights": FLIGHTS,
    "airports": AIRPORTS,
    "airlines": AIRLINES,
    "flights_clean": FLIGHTS_CLEAN,
    "flight_csv_lines": FLIGHT_CSV_LINES,
    "api_requests": API_REQUESTS,
    "trip_plans": TRIP_PLANS,
    "upcoming_flights": UPCOMING_FLIGHTS,
    "holdout_scores": HOLDOUT_SCORES,
    "api_log": API_LOG,
    "dashboard_log": DASHBOARD_LOG,
}
