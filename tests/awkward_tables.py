"""A small synthetic dataset of boundary values and deliberately corrupt records."""

from __future__ import annotations

import datetime
import math
import random

from tests.builders import (
    HEADER,
    LOADED_AT,
    day,
    make_reading,
    make_daily_readings,
    make_station,
    make_station_line,
)

HUGE_VALUE = 4_000_000_000_000_000


def build_edge_case_tables() -> dict[str, list]:
    files, lines = _build_csv_delivery()
    return {
        "countries": [
            ("US", "United States"),
            ("CA", "Twin"),
            ("AS", "Twin"),
            ("ZZ", None),
        ],
        "states": [
            ("CO", "COLORADO"),
            ("UT", None),
            ("WY", "WYOMING"),
            ("DC", "DISTRICT OF COLUMBIA"),
            ("BC", "COLORADO"),
        ],
        "stations": _build_stations(),
        "weather": _build_typical_weather() + _build_edge_case_weather(),
        "weather_archive": _build_archive(),
        "questions": list(
            enumerate([None, "", "  ", "\t", " Où? ", *["How many stations?"] * 2])
        ),
        "country_lines": [
            "US United States",
            "US United States  ",
            "",
            " ",
            "us\tlow\t",
            "É😀 Côte",
        ]
        + ["CA Canada", "CA " + "long " * 20, "X"],
        "state_lines": [
            "CO COLORADO",
            "CO COLORADO",
            "   NOWHERE",
            "UT",
            "WY WYO\rMING\r",
        ],
        "station_lines": _build_station_lines(),
        "weather_files": files,
        "weather_lines": lines,
        "catalog_notes": [
            ("countries", None, 'It\'s "quoted" ${spark.app.name} :note {rows}'),
            ("countries", "country", "back\\slash\\"),
            ("countries", "Country", "wrong case"),
            ("countries", "gone", None),
            ("stations", None, None),
            ("stations", "wmo_id", " two\nlines "),
            ("stations", "gsn_flag", ""),
            ("weather", None, ""),
            ("weather", "date", None),
            ("elsewhere", "date", "another table"),
        ],
    }


def build_extreme_value_tables() -> dict[str, list]:
    """Build tables with values at their type limits, which are unrealistic but possible in a feed."""
    extreme_values = [2**63 - 1, 2**63 - 1, -(2**63), None, -(2**63), 0] * 20
    start_dates = ("0001-01-01", "1582-10-01", "2021-12-01", "9999-09-03")
    elements = ("TMAX", "TMIN", "PRCP", "SNOW", "SNWD")
    stations = [
        make_station("USC00000001", state_code="CO", elevation=math.inf),
        make_station("USC00000002", state_code="CO", elevation=math.nan),
        make_station("USC00000005", state_code="CO", elevation=1e308),
        make_station("USC00000004", -math.inf, math.inf, elevation=-math.inf),
    ]
    weather = [
        row
        for station_index, station in enumerate(stations)
        for start_date in start_dates
        for element in elements
        for row in make_daily_readings(
            station["station_id"], start_date, element, extreme_values[station_index:]
        )
    ]
    weather += make_daily_readings(
        "USC00000001", "2010-01-01", "TMAX", [2**63 - 1, -(2**63), 7] * 500
    )
    weather += make_daily_readings(
        "USC00000002", "2010-01-01", "TMAX", [2**63 - 1] * 1500
    )
    weather += make_daily_readings("USC00000002", "2010-01-01", "TMIN", [-5, -(2**63)])
    lines = [
        f"USC00000001,{date},TMAX,{2**63 - 1}" for date in ("00010101", "99991231") * 2
    ]
    return {
        "countries": [("US", "United States")],
        "states": [("CO", "COLORADO")],
        "stations": stations,
        "weather": weather,
        "weather_files": [(1, "csv/by_year/2000.csv", LOADED_AT, HEADER)],
        "weather_lines": [(1, line) for line in lines],
    }


def _build_stations() -> list[dict]:
    return [
        make_station(
            "USC00000001",
            39.5,
            -106.5,
            state_code="CO",
            elevation=3048.1,
            gsn_flag="GSN",
        ),
        make_station(
            "USC00000002", 39.504, -106.5, state_code="CO", elevation=3048.0, wmo_id=7
        ),
        make_station(
            "USS00000003",
            39.508,
            -106.5,
            state_code="UT",
            elevation=3500.0,
            gsn_flag=" ",
        ),
        make_station("USW00000004", 39.0, -107.0, state_code="DC", hcn_crn_flag="hcn"),
        make_station(
            "CA100000005",
            90.0,
            180.0,
            state_code="BC",
            elevation=4000.0,
            hcn_crn_flag="CRN",
        ),
        make_station(
            "ASN00000006", -0.0001, 179.999, elevation=-999.9, station_name=None
        ),
        make_station(
            "ASN00000007",
            0.0,
            -179.999,
            elevation=None,
            country_code=None,
            state_code=None,
        ),
        make_station("QQ?00000008", None, None, state_code="XX", gsn_flag=None),
        make_station("us", 89.999, 0.0, country_code="US"),
        make_station("", 10.0, 200.0),
        make_station("USÉ0000😀009", 39.2, -106.9, state_code="WY"),
        make_station("USC00000010", float("nan"), 0.0, elevation=1.0),
    ]


def _build_typical_weather() -> list[dict]:
    """Build four years of noisy data for seven stations, with gaps, flags, duplicates and corrections."""
    rng = random.Random(7)
    station_ids = [row["station_id"] for row in _build_stations()[:6]] + ["UNLISTED001"]
    rows = []
    for station_index, station_id in enumerate(station_ids):
        for offset in range(4 * 365 + 70):
            if rng.random() < 0.01 + 0.02 * station_index:
                continue
            tmax = round(
                120
                + 25 * station_index
                - 40 * math.cos(offset / 58.1)
                + rng.gauss(0, 50)
            )
            values = {"TMAX": tmax}
            if station_index % 2 == 0 or offset % 365 < 40:
                values["SNWD"] = rng.choice([0, 0, 10, 250, 900])
            if station_index in (1, 2):
                values["TMIN"] = tmax - rng.randint(-5, 120)
                values["PRCP"] = rng.choice([0, 0, 0, 9, 10, 200])
                values["SNOW"] = rng.choice([0, 0, 0, 0, 15])
            for element, value in values.items():
                row = make_reading(
                    station_id,
                    day("2019-01-01", offset),
                    element,
                    value,
                    q_flag=rng.choice([None] * 150 + ["X", " ", "", "i"]),
                    m_flag=rng.choice([None, None, "T", "t", ""]),
                    s_flag=rng.choice([None, "A", "B", "a", "0", "ASOS"]),
                    obs_time=rng.choice(
                        [None, "0700", "2400", "2401", "700", "0760", "0700\n"]
                    ),
                    source_file_path=f"csv/by_year/{2019 + offset // 365}.csv",
                )
                rows.append(row)
                if rng.random() < 0.03:
                    ingested_at = LOADED_AT + datetime.timedelta(
                        seconds=rng.choice([-1.5, 0, 90.25])
                    )
                    revised_value = rng.choice([value, value + 7, None])
                    rows.append(
                        {**row, "data_value": revised_value, "ingested_at": ingested_at}
                    )
    rng.shuffle(rows)
    return rows


def _build_edge_case_weather() -> list[dict]:
    before_load = LOADED_AT - datetime.timedelta(microseconds=1)
    return [
        make_reading(None, "2020-01-01"),
        make_reading("USC00000001", None),
        make_reading("USC00000001", "2020-01-01", None),
        *[
            make_reading(
                None,
                None,
                None,
                None,
                source_file_path="nothing",
                ingested_at=before_load,
            )
        ]
        * 2,
        make_reading("", "2020-01-01", ""),
        make_reading(" USC00000001", "2020-01-01", "tmax"),
        make_reading("USS00000003", "2020-03-03", "TMAX", HUGE_VALUE),
        make_reading("USS00000003", "2020-03-03", "TMIN", -HUGE_VALUE),
        *[
            make_reading("USC00000002", "2021-05-05", "TMAX", n % 40)
            for n in range(3000)
        ],
        *make_daily_readings(
            "USÉ0000😀009",
            "1899-12-28",
            "TMIN",
            [-9999] * 6 + [None, 3, None, None, None, 11],
        ),
        *make_daily_readings(
            "USÉ0000😀009",
            "1969-12-25",
            "PRCP",
            [0, 0, 5, 0, 0, 0, 0, 0, 5, None, 0, 0],
        ),
        *make_daily_readings("USÉ0000😀009", "1900-02-01", "SNOW", [0] * 40),
        *make_daily_readings("ASN00000007", "1999-06-28", "SNWD", [0, 4, 4, 9, 0, 9]),
        *make_daily_readings("STUCK", "2000-02-26", "TMAX", [5] * 5, q_flag="K"),
        # Means of exactly 65 and exactly 80 degrees Fahrenheit.
        *make_daily_readings("QQ?00000008", "2001-02-01", "TMAX", [183, 183, 184] * 7),
        *make_daily_readings("USC00000010", "2001-02-01", "TMAX", [266, 267, 267] * 7),
    ]


def _build_archive() -> list[dict]:
    """Build a 33-year series with gaps, plus daily values duplicated across months of every length."""
    rng = random.Random(3)
    precipitation = [
        rng.choice([0] * 40 + [None, -1, 5, rng.randrange(900)])
        for _ in range(33 * 365)
    ]
    precipitation[4000:4000] = [None] * 90
    rows = make_daily_readings("USC00000002", "1986-06-01", "PRCP", precipitation)
    shared_values = [day_number % 7 for day_number in range(28)]
    tails_by_month = {
        "01": [1, 2, 3],
        "02": [],
        "03": [1, 2, 4],
        "04": [1, 2],
        "06": [None, 2],
        "07": [1],
    }
    for station_id in ("OLD", "É", "old"):
        for month, tail in tails_by_month.items():
            flag = rng.choice([None, "D", "X"])
            rows += make_daily_readings(
                station_id,
                f"1903-{month}-01",
                "SNOW",
                shared_values + tail,
                q_flag=flag,
            )
    return (
        rows + make_daily_readings("OLD", "1904-02-01", "SNOW", shared_values + [1]) * 2
    )


def _build_station_lines() -> list[str]:
    return [
        make_station_line("USC00000001", "39.5000", "-106.5000", "3048.1"),
        make_station_line(
            "USC00000002", "39.5040", "-106.5", "+3048.", name="A FIRST NAME"
        ),
        make_station_line(
            "USC00000002", "39.5040", "-106.5", "+3048.", name="\tÉ😀 SECOND", wmo="+12"
        ),
        make_station_line("USS00000003", "39.6", "-106.5", "3500", wmo="12.0"),
        make_station_line("ASN00000007", "-0.0", "-179.999", ".5", wmo="00042")
        + " trailing text",
        *[make_station_line("NEW00000001", wmo="7A301")] * 2,
        make_station_line(""),
        make_station_line("CUT00000001")[:37],
        make_station_line("USW00000004")[:20],
        *(
            make_station_line("BAD00000001", lat=text)
            for text in ("", "NaN", "1e1", "12d", "\t1", ".")
        ),
        "",
    ]


def _build_csv_delivery() -> tuple[list[tuple], list[tuple]]:
    after_load = LOADED_AT + datetime.timedelta(microseconds=1)
    files = [
        (9, "csv/by_year/2020.csv", LOADED_AT, HEADER),
        (3, "csv/by_year/2020.csv", after_load, HEADER),
        (4, "csv/by_year/1900.csv", LOADED_AT, "DATA_VALUE,X,DATE,ELEMENT,ID"),
        (5, "csv/by_year/1900.csv", LOADED_AT, HEADER + ",REMARK"),
        (-6, "odd + %20 [path]/_é/2024.csv", after_load, HEADER),
        (7, "csv/by_year/12024.csv", LOADED_AT, None),
        (8, "1999.csv", LOADED_AT, HEADER),
        (10, "csv/by_year/2025.csv", LOADED_AT, "id,date"),
    ]
    raw_dates = (
        "20230229",
        "2024011",
        "202401011",
        " 20240101",
        "00000101",
        "2024-1-1",
        "٢٠٢٤٠١٠١",
    )
    raw_values = (
        "12.5",
        "1e3",
        "\t5",
        "9223372036854775808",
        " ",
        "+",
        " +15 ",
        "0042",
        "-0",
    )
    lines_by_file = {
        9: [
            "USC00000001,20200101,TMAX,1,,,,",
            "STRAY\rRETURN,20200101,TMAX,1,,,,0700\r",
        ],
        3: [
            "USC00000001,20200102,TMAX,9999,,X,,0700",
            "USC00000001,20200102,TMAX,5,,,,",
            "USC00000001,20200103,TMAX,,,,,",
            "USC00000002,20210505,TMAX,1,,,,",
            "USC00000001,17630101,TMIN,-5",
        ],
        4: ["7,x,19000228,PRCP,OLD", "8,x,19000229,PRCP,OLD", "9"],
        5: ["OLD,19000101,SNOW,1,T,,0,0000,remark,more"],
        -6: [
            *(f"A,{date},TMAX,1,,,," for date in raw_dates),
            *(f"A,20240229,TMAX,{value},,,," for value in raw_values),
            *['"quoted, id",20240101', " A ,20240101,PRCP ,3, , , , ", "A,bad,TMAX,bad"]
            * 2,
            *("", "   ", "\t", ",,,,,,,", ",20240101,TMAX,1", "A,,TMAX,1", HEADER),
        ],
        7: ["A,20240101,TMAX,1,,,,"],
        10: ["id,date", "A,x"],
        99: ["A,20240101,TMAX,unlisted file"],
    }
    return files, [
        (file_id, line) for file_id, lines in lines_by_file.items() for line in lines
    ]
