"""Schema of the accident reports table."""

N_LABELS = 4
LABELS = range(N_LABELS)

# Flags for road features near the accident location, in table order.
ROAD_FLAGS = (
    "amenity",
    "bump",
    "crossing",
    "give_way",
    "junction",
    "no_exit",
    "railway",
    "roundabout",
    "station",
    "stop",
    "traffic_calming",
    "traffic_signal",
)

# Column names and Spark types, in the order used by the table and the CSV exports.
REPORT_COLUMNS = {
    "id": "string",
    "source": "string",
    "severity": "int",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "start_lat": "double",
    "start_lng": "double",
    "end_lat": "double",
    "end_lng": "double",
    "distance_mi": "double",
    "description": "string",
    "street": "string",
    "city": "string",
    "county": "string",
    "state": "string",
    "zipcode": "string",
    "country": "string",
    "timezone": "string",
    "airport_code": "string",
    "weather_timestamp": "timestamp_ntz",
    "temperature_f": "double",
    "wind_chill_f": "double",
    "humidity_pct": "double",
    "pressure_in": "double",
    "visibility_mi": "double",
    "wind_direction": "string",
    "wind_speed_mph": "double",
    "precipitation_in": "double",
    "weather_condition": "string",
    **dict.fromkeys(ROAD_FLAGS, "boolean"),
    "turning_loop": "boolean",
    "sunrise_sunset": "string",
    "civil_twilight": "string",
    "nautical_twilight": "string",
    "astronomical_twilight": "string",
}


def columns_of_type(data_type: str) -> list[str]:
    """Return the names of the report columns with the given Spark type, in table order."""
    return [
        name for name, column_type in REPORT_COLUMNS.items() if column_type == data_type
    ]
