"""Edge-case rows for every input table. All rows are synthetic, and some are intentionally malformed."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from hazeline.sources import inputs
from tests.building import (
    at_hour,
    make_document,
    make_landed_file,
    make_readings_for_aqi,
    make_reading,
    records,
    make_response,
)

CONFLICTING_VALUES = [
    ("9", "100"),
    ("9", "NA"),
    ("1.5", "10"),
    ("5", "5.0", "5.00"),
    ("-5", "-50.5", "-6"),
    ("-2.5", "n/a"),
    ("007", "06.9"),
    ("-0", "-0.0"),
    ("0.499999", None),
    ("999999999.999999", "999999999"),
    ("12\n", "1e3", "+5", ".5", "5.", "1234567890", "1.1234567", "٣", "", " 42", "NaN"),
]
EDGE_CASE_NAMES = [
    'O\'Hare "North"',
    "",
    " padded ",
    "ünïcode",
    "\U0001f32b",
    "�",
    "x" * 400,
    "100%_\\",
    None,
]
EDGE_CASE_COORDINATES = [
    (0, 0),
    (0.0000001, -0.0000001),
    (-0.25, -4),
    (10, 179.99),
    (10, -179.97),
    (10.01, 180),
    (10.01, -180),
    (89.97, 10),
    (89.98, -170),
    (-90, 0),
    (999, 5),
    (12345, 5),
    (None, 5),
    (5, None),
]


def _make_readings() -> list[dict]:
    rows = []
    for hour, values in enumerate(CONFLICTING_VALUES):
        rows += make_readings_for_aqi(at_hour(hour), 3, station="Rivals")
        rows += [
            make_reading(at_hour(hour), pollutant, value, station="Rivals")
            for value in values
            for pollutant in ("pm10", "Ozone")
        ]
    rows += [
        make_reading(at_hour(0), pollutant, "7", station="Unknown ids")
        for pollutant in ("O3", " NO2", "", None)
    ]
    for min_value, max_value in (("8", "9"), ("8", "NA"), ("1", "2")):
        rows.append(
            make_reading(
                at_hour(1), "SO2", "7", pollutant_min=min_value, pollutant_max=max_value
            )
        )

    # One station with both spellings of its state, plus a second city and station at the same coordinates.
    rows += (
        make_readings_for_aqi(at_hour(0), 210)
        + make_readings_for_aqi(at_hour(0), 90, state="Test State")
        + make_readings_for_aqi(at_hour(30), 40, city="Beta", station="B")
    )
    # Timestamps not aligned to the hour, in a DST gap and before the Unix epoch, plus a file that landed before its snapshot time.
    rows += (
        make_readings_for_aqi(at_hour(0.5), 320)
        + make_readings_for_aqi(at_hour(1) - timedelta(microseconds=1), 201)
        + make_readings_for_aqi(at_hour(1), 200)
    )
    rows += make_readings_for_aqi(
        datetime(2024, 3, 31, 2, 30),
        55,
        file_load_ts=datetime(2024, 3, 31, 2, 29, 58, 500000),
    )
    rows += make_readings_for_aqi(
        datetime(1969, 12, 31, 23, 30), 250, station="Old", point=(1, 1)
    )

    for index, name in enumerate(EDGE_CASE_NAMES):
        for column in ("country", "state", "city", "station"):
            rows += make_readings_for_aqi(
                at_hour(2),
                50 + 50 * index,
                point=(20 + index / 100, 30),
                **{column: name},
            )
    for index, point in enumerate(EDGE_CASE_COORDINATES):
        for hour in (0, 1):
            rows += make_readings_for_aqi(
                at_hour(hour),
                190 + 5 * index,
                point=point,
                city=f"Edge {index % 3}",
                station=f"Edge {index}",
            )
    # Many cities with null coordinates map to the same location, so they share each other's readings.
    for index in range(40):
        rows += make_readings_for_aqi(
            at_hour(index % 3), 10 + index, point=(None, None), city=f"Lost {index}"
        )
    # A station that relocates, reports two locations at the same timestamp, then returns to its original location.
    for hour, latitude in (
        (0, 40),
        (1, 40),
        (2, 41),
        (25, 41),
        (26, 42),
        (26, 41.5),
        (80, 40),
    ):
        rows += make_readings_for_aqi(
            at_hour(hour),
            100 + hour,
            point=(latitude, 8),
            city="Gamma",
            station="Rover",
        )
    # Two cities in the same state, one with a constant AQI.
    for hour in range(60):
        rows += make_readings_for_aqi(
            at_hour(hour), 100, point=(50, 8), state="Calm", city="Flat"
        )
        rows += make_readings_for_aqi(
            at_hour(hour),
            195 + hour * 7 % 11,
            point=(50, 8.05),
            state="Calm",
            city="Wavy",
        )
    return rows + rows[::7]


def _make_resent_readings() -> list[dict]:
    later_load = {"file_name": "test_feed/fix.json", "file_load_ts": at_hour(500)}
    tied_load = {"file_load_ts": at_hour(3) + timedelta(minutes=10)}
    return [
        *make_readings_for_aqi(at_hour(30), 45, **later_load),
        *make_readings_for_aqi(
            at_hour(30),
            46,
            file_name="test_feed/first_fix.json",
            file_load_ts=at_hour(499),
        ),
        *make_readings_for_aqi(
            at_hour(80), 70, point=(50, 8), city="Newcomer", **later_load
        ),
        *make_readings_for_aqi(at_hour(3), 11, file_name="z", **tied_load),
        make_reading(
            at_hour(3), "PM10", None, station=None, file_name="z", **tied_load
        ),
        *make_readings_for_aqi(at_hour(4), 12, file_name="z", file_load_ts=at_hour(4)),
        *make_readings_for_aqi(at_hour(5), 13),
        *make_readings_for_aqi(at_hour(200), 14, **later_load) * 2,
    ]


def _make_documents() -> list[str]:
    valid_records = records(at_hour(0), 80)

    def make_document_with_timestamp(last_update) -> str:
        return make_document([{**valid_records[0], "last_update": last_update}])

    mixed_records = [
        valid_records[0],
        5,
        None,
        "text",
        [valid_records[1]],
        {},
        {**valid_records[1], "latitude": 12.12345675, "longitude": "-77.12345675"},
        {**valid_records[1], "avg_value": 80.5, "min_value": 80.0, "station": 17},
        {
            **valid_records[2],
            "latitude": 1.5e-7,
            "longitude": "1e1",
            "last_update": None,
            "flags": {"city": True},
        },
        {
            "Avg_Value": "3",
            "latitude": "",
            "longitude": 123456,
            "city": None,
            "tags": [],
            "checked": False,
        },
    ]
    return [
        *(
            "",
            " ",
            "null",
            "[1]",
            "503 Service Unavailable",
            "<html></html>",
            "{'records': []}",
        ),
        *(
            make_document(valid_records) + suffix
            for suffix in ("\r\n", "}", "]", ",1", make_document(valid_records))
        ),
        make_document(valid_records)[:-20],
        f"[{make_document(valid_records)}]",
        *(
            make_document(valid_records, records=content)
            for content in ([], [None], {"0": valid_records[0]})
        ),
        make_document(valid_records).replace("records", "Records"),
        *map(make_document_with_timestamp, ("5-3-2024 1:2:3", "", None, 5)),
        *map(
            make_document_with_timestamp,
            ("31-02-2024 13:00:00", " 05-03-2024 13:00:00", "05-03-24 13:00:00"),
        ),
        *map(
            make_document_with_timestamp,
            ("31-03-2024 02:30:00", "05-03-2024 13:00:00\n", "2024-03-05T13:00:00"),
        ),
        *(
            make_document(valid_records, total=total)
            for total in ("007", 20.0, -1, "1" * 19, None, True, " 5")
        ),
        *(
            make_document(valid_records, version=version)
            for version in (2, 1.0, "", None, True, ["1"])
        ),
        make_document(
            [
                {
                    **valid_records[0],
                    "last_update": "05-03-2024 07:00:00",
                    "city": "Zürich \U0001f32b",
                },
                *mixed_records[1:],
            ]
        ),
    ]


def _make_landed_files() -> list[dict]:
    file_names = ["no_folder", "air_quality_data_.json.gz", "_hidden/.dot.json.gz"]
    file_names += ["../up/a b+c%20:[1]*.json", "ü//x.bz2", "k=v/x/"]
    return [
        *(
            make_landed_file(
                f"odd/{n}.json{'.gz' * (n % 2)}", text, at_hour(n % 5), "odd"
            )
            for n, text in enumerate(_make_documents())
        ),
        *(
            make_landed_file(file_name, make_document(records(at_hour(9), 60 + n // 2)))
            for n, file_name in enumerate(file_names)
        ),
        make_landed_file(
            "test_feed/2024_03_05/air_quality_data_2024_03_05_10_00_00.json.gz",
            make_document(records(at_hour(10), 70)),
        ),
    ]


def _make_responses() -> list[dict]:
    bodies = [None, *_make_documents(), make_document(records(at_hour(10), 71))]
    rows = [
        make_response(-1 - n, body, at_hour(n % 4)) for n, body in enumerate(bodies)
    ]
    # Failures with identical timestamps, exactly 90 minutes apart, and one microsecond over 90 minutes apart.
    failure_times = [
        at_hour(0),
        at_hour(0),
        at_hour(1.5),
        at_hour(3) + timedelta(microseconds=1),
        at_hour(3.1),
        at_hour(30),
    ]
    valid_body = make_document(records(at_hour(0), 1))
    rows += [
        make_response(-500 - n, valid_body, timestamp, [500, None][n % 2], feed="down")
        for n, timestamp in enumerate(failure_times)
    ]
    return rows


def _make_requests() -> list[tuple]:
    day = date(2024, 3, 5)
    locations = [
        ("Test State", "Alpha", name) for name in ("A", "a", "Rivals", *EDGE_CASE_NAMES)
    ]
    locations += [
        ("Test State", f"Edge {n % 3}", f"Edge {n}")
        for n in range(len(EDGE_CASE_COORDINATES))
    ]
    locations += [
        ("Test_State", "Alpha", "A"),
        ("Test State", "Lost 1", "A"),
        ("x' OR '1'='1", "Alpha", "A"),
    ]
    requests = [
        (at_hour(3), dashboard, *location, day)
        for location in locations
        for dashboard in ("trend", "map", "Trend")
    ]
    request_times = [
        at_hour(0),
        at_hour(1 / 6),
        at_hour(1 / 6) - timedelta(microseconds=1),
        at_hour(0.9),
        at_hour(400),
    ]
    request_times.append(datetime(2024, 3, 31, 2, 29, 59, 500000))
    requests += [
        (timestamp, "trend", "Test State", "Alpha", "A", None)
        for timestamp in request_times
    ]
    rows = [(-1 - n, *request) for n, request in enumerate(requests)]
    return rows + rows[::5]


ROWS = {
    inputs.STATION_READINGS: _make_readings(),
    inputs.RESENT_READINGS: _make_resent_readings(),
    inputs.LANDED_FILES: _make_landed_files(),
    inputs.FEED_RESPONSES: _make_responses(),
    inputs.DASHBOARD_REQUESTS: _make_requests(),
    inputs.POLLUTANT_LIMITS: [
        (-1, "Testland", "PM25", 8, Decimal(0), None, None),
        (-2, "Testland", "PM25", 8, None, None, None),
        (-3, None, "PM25", 24, Decimal(1), None, None),
        (-4, "Testland", "CO", 8, Decimal(1), date(2024, 3, 6), date(2024, 3, 5)),
    ],
    inputs.LOAD_HISTORY: [
        (10**12, None, None),
        (-1, "no_folder", at_hour(1)),
        (-2, "no_folder", None),
        (-3, "gone", at_hour(1)),
    ],
}
