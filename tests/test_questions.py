"""Tests for natural-language question parsing, rule-based answering and question space storage."""

import hashlib
from dataclasses import asdict

import pytest

from skyledger.plans.questions import answer_english_question
from skyledger.questions.answers import answer_question
from skyledger.questions.question import UnsupportedQuestion
from skyledger.questions.reading import parse_question
from skyledger.questions.space import (
    QUESTION_SPACES,
    AnsweringRules,
    QuestionSpace,
    load_space,
    save_space,
)
from skyledger.sources.tables import StoredTables
from tests.builders import (
    day,
    make_reading,
    make_daily_readings,
    make_station,
    write_tables,
)
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("questions"),
        countries=[
            ("US", "United States"),
            ("CA", "Canada"),
            ("GG", "Georgia"),
            ("ZZ", ""),
        ],
        states=[
            ("CO", "COLORADO"),
            ("GA", "GEORGIA"),
            ("VA", "VIRGINIA"),
            ("WV", "WEST VIRGINIA"),
            ("ON", "ONTARIO"),
            ("PR", None),
        ],
        stations=[
            make_station("US-peak", state_code="CO", elevation=3100.0),
            make_station(
                "US-town",
                state_code="CO",
                elevation=1600.0,
                station_name="OLD MILL 2NW",
            ),
            make_station("US-patchy", state_code="CO", elevation=-999.9),
            make_station("US-west", state_code="WV"),
            make_station("US-isle", -14.0, state_code="PR", gsn_flag="GSN"),
            make_station("CA-lake", state_code="ON"),
        ],
        weather=[
            *make_daily_readings("US-peak", "2020-01-01", "SNWD", [500] * 31),
            *make_daily_readings("US-peak", "2021-01-01", "SNWD", [400] * 31),
            *make_daily_readings("US-town", "2021-01-01", "SNWD", [0] * 31),
            *make_daily_readings("US-town", "2021-01-01", "TMAX", [100] * 365),
            *make_daily_readings("US-town", "2021-01-01", "TMIN", [-50, -70, -70]),
            *make_daily_readings("US-patchy", "2021-07-01", "TMAX", [350] * 30),
            *make_daily_readings("US-isle", "2021-01-01", "TMAX", [250] * 365),
            *make_daily_readings("US-west", "2021-02-01", "TMAX", [150, 250] * 14),
            *make_daily_readings("CA-lake", "2021-01-01", "TMAX", [40] * 365),
            *make_daily_readings("US-peak", "2019-12-01", "SNOW", [2] * 91),
            *make_daily_readings("US-peak", "2020-12-01", "SNOW", [100] * 31),
            *make_daily_readings("US-west", "2018-06-01", "PRCP", [0, 100] * 15),
            *make_daily_readings("US-west", "2019-06-01", "PRCP", [0, 200] * 12),
            *make_daily_readings("US-west", "2020-06-01", "PRCP", [0, 300] * 15),
            *make_daily_readings("US-isle", "2020-06-01", "PRCP", [9, 10, 11] * 10),
            make_reading("US-town", "2021-01-05", "TMIN", -9999, q_flag="X"),
            make_reading("US-town", "2021-01-05", "TMAX", None),
        ],
    )
    return StoredTables(spark, data_dir)


@pytest.mark.parametrize(
    "text, understood",
    [
        (
            "Number of stations per country?",
            {"topic": "station_count", "breakdown": "country"},
        ),
        (
            "Has the January snowpack above 10000 ft changed?",
            {"topic": "trend", "element": "SNWD", "months": (1,), "above_m": 3048},
        ),
        (
            "May I have holiday ideas for November to January, with highs of 65–80°F?",
            {
                "topic": "travel",
                "element": "TMAX",
                "months": (1, 11, 12),
                "highs_f": (65, 80),
            },
        ),
        (
            "Where is it -5 to 10 degrees Celsius in May?",
            {"topic": "travel", "months": (5,), "highs_f": (23, 50)},
        ),
        (
            "Rainfall by year from 1990 to 2000 below 1,500 metres",
            {
                "topic": "trend",
                "element": "PRCP",
                "first_year": 1990,
                "last_year": 2000,
                "below_m": 1500,
            },
        ),
        (
            "Coldest night in the United States before 1950",
            {
                "topic": "record",
                "element": "TMIN",
                "extreme": "lowest",
                "places": (
                    {"name": "the United States", "level": None, "excluded": False},
                ),
                "last_year": 1949,
            },
        ),
        (
            "What were the 3 wettest states in the 1990s?",
            {
                "topic": "average",
                "element": "PRCP",
                "breakdown": "state",
                "extreme": "highest",
                "limit": 3,
                "first_year": 1990,
                "last_year": 1999,
                "total": True,
            },
        ),
        (
            "How many summer days are above 95 degrees?",
            {"topic": "average", "months": (6, 7, 8), "days_with": (">", 35)},
        ),
        (
            "What was the low on July 4th, 1976, in Fahrenheit?",
            {
                "topic": "average",
                "element": "TMIN",
                "day": day("1976-07-04"),
                "imperial": True,
            },
        ),
        (
            "Where should we go skiing?",
            {
                "topic": "average",
                "element": "SNWD",
                "breakdown": "station",
                "extreme": "highest",
                "is_advice": True,
            },
        ),
    ],
)
def test_parse_question_extracts_fields(text, understood):
    parsed_fields = {
        name: value for name, value in asdict(parse_question(text)).items() if value
    }
    assert parsed_fields == {"text": text, **understood}


@pytest.mark.parametrize(
    "text",
    [
        "Who won the cup?",
        "Which country is the largest?",
        "What is the temperature trend in Atlantis?",
        "How has the wind changed over the years?",
        "What was the high on 2021-02-30?",
        "What is the oldest record?",
        "",
        "How many stations are painted green?",
        "How many stations per year?",
        "How many stations are above 3000?",
        "what is the average high in denver?",
        "What is the average high in Colorado Springs?",
        "What is the average high in the country of Colorado?",
        "What was the average high in 1990 and 2000?",
        "What was the average high in January and December 2020?",
        "What are the average rain and temperature?",
        "Which states have an average high above 30 C?",
        "What is the record high of stations with at least 300 days?",
        "How many stations are outside Canada and Colorado?",
        "Where can I ski with highs of 20 to 30 F?",
        "What is the highest average high?",
        "How many stations are dry?",
        "How many stations have 2000 readings?",
    ],
)
def test_rejects_unsupported_questions(tables, text):
    with pytest.raises(UnsupportedQuestion):
        answer_question(text, tables)


@pytest.mark.parametrize(
    "text, counts",
    [
        ("How many stations are there?", [("", 6)]),
        ("How many stations by country?", [("CA", 1), ("GG", 0), ("US", 5), ("ZZ", 0)]),
        (
            "How many stations in each U.S. state?",
            [("CO", 3), ("GA", 0), ("VA", 0), ("WV", 1)],
        ),
        ("How many stations are in West Virginia?", [("WV", 1)]),
        ("How many stations in Georgia and Ontario?", [("GA", 0), ("ON", 1)]),
        ("How many stations in Colorado and Canada?", [("CA", 1), ("CO", 3)]),
        ("How many stations in the USA are below 2000 m?", [("US", 3)]),
        ("How many stations are outside the United States?", [("", 1)]),
        ("How many stations in the US are not in Colorado?", [("US", 2)]),
        ("how many stations are in the country of georgia?", [("GG", 0)]),
        ("How many stations are in ON?", [("ON", 1)]),
        ("How many stations have no temperature data?", [("", 1)]),
        ("How many stations have no daily low readings at all?", [("", 5)]),
        ("How many GSN stations are there?", [("", 1)]),
        ("How many stations are above 3 km?", [("", 1)]),
        ("How many stations recorded a high above 77 F?", [("", 1)]),
        ("How many stations recorded a high above 100 F?", [("", 0)]),
    ],
)
def test_station_counts_resolve_places_from_lookup_tables(tables, text, counts):
    assert (
        collect_sorted_rows(answer_question(text, tables), "region_code", "value")
        == counts
    )


def test_trend_defaults_to_tmax_of_well_covered_stations_in_fifty_states(tables):
    columns = ("region_code", "year", "measure", "value", "n_stations")
    text = "What is the temperature trend by state?"
    assert collect_sorted_rows(answer_question(text, tables), *columns) == [
        ("CO", 2021, "mean daily TMAX", 10.0, 1)
    ]

    lenient_rules = AnsweringRules(min_coverage_percent=0, fifty_states_only=False)
    assert collect_sorted_rows(
        answer_question(text, tables, lenient_rules), "region_code", "value"
    ) == [
        ("CO", 22.5),
        ("ON", 4.0),
        ("PR", 25.0),
        ("WV", 20.0),
    ]


@pytest.mark.parametrize(
    "text, columns, expected",
    [
        (
            "What is the average high in Colorado in July?",
            "value n_stations",
            [(22.5, 2)],
        ),
        ("How warm is it at Old Mill, in Fahrenheit?", "value unit", [(50, "degF")]),
        ("What was the high in West Virginia on 2021-02-02?", "value", [(25,)]),
        ("Mean high by month in West Virginia", "month value", [(2, 20)]),
        ("What was the average temperature on 2021-01-02?", "value", [(1.5,)]),
        ("How much snow fell in Colorado in winter 2020?", "value n_days", [(182, 91)]),
        (
            "Total snowfall at station US-peak in the winter of 2020/21",
            "value",
            [(3100,)],
        ),
        ("Which stations lie south of the equator?", "station_id", [("US-isle",)]),
        (
            "Which stations recorded a low below -6 °C in 2021?",
            "station_id",
            [("US-town",)],
        ),
        (
            "On how many days did station US-west report a high from 65 to 80 F?",
            "value",
            [(14,)],
        ),
        (
            "Mean high of stations with at least 330 days of 2021",
            "value n_stations",
            [(13, 3)],
        ),
        (
            "Where should I vacation in July if I want cold weather?",
            "value",
            [(39.2,), (50,)],
        ),
        (
            "A June trip with highs of 30 to 85 F and no rain?",
            "station_id",
            [("US-isle",)],
        ),
        (
            "A June trip with highs of 30 to 85 F, under 1 mm of rain a day?",
            "station_id",
            [],
        ),
        ("What are the 2 hottest months in Colorado?", "rank month", [(1, 7), (2, 1)]),
        (
            "Which state is the coldest in February?",
            "rank region_code",
            [(1, "CO"), (2, "WV")],
        ),
        (
            "Which 2 stations are the warmest in July?",
            "rank station_id region",
            [(1, "US-patchy", "United States"), (2, "US-isle", "United States")],
        ),
        (
            "Which 2 countries have the most stations?",
            "rank region_code",
            [(1, "US"), (2, "CA")],
        ),
        (
            "Total June rainfall in West Virginia by year",
            "year value",
            [(2018, 150), (2019, 300), (2020, 450)],
        ),
        (
            "Total June rainfall in West Virginia by decade",
            "year value",
            [(2010, 225), (2020, 450)],
        ),
        (
            "How fast is total June rainfall changing?",
            "value unit n_stations",
            [(1500, "mm per decade", 1)],
        ),
        (
            "How many rainy days does each station have in June?",
            "station_id value",
            [("US-isle", 20), ("US-west", 15)],
        ),
        (
            "How many February days are above 68°F in West Virginia?",
            "value unit",
            [(14, "days")],
        ),
        (
            "What is the lowest high ever?",
            "station_id date value",
            [("CA-lake", day("2021-01-01"), 4)],
        ),
        (
            "Which stations in Colorado have the most complete data for July?",
            "rank station_id value",
            [(1, "US-town", 100), (2, "US-patchy", 3000 / 31)],
        ),
        (
            "Which 2 stations recorded the highest temperature?",
            "rank station_id value",
            [(1, "US-patchy", 35), (2, "US-isle", 25)],
        ),
        (
            "What are the 2 warmest months in each state?",
            "region_code rank month",
            [("CO", 1, 7), ("CO", 2, 1), ("WV", 1, 2)],
        ),
        ("How many stations had frost nights?", "value", [(1,)]),
        (
            "Has the January snowpack above 3 km elevation changed?",
            "value",
            [(400,), (500,)],
        ),
        (
            "A February trip, if I'm looking for highs between 70–80°F?",
            "value",
            [(77,)],
        ),
        ("How many stations report snow depth?", "value", [(2,)]),
        ("How many stations reported in Jan 2020?", "value", [(1,)]),
        (
            "List the stations in Colorado",
            "station_id value",
            [("US-patchy", None), ("US-peak", 3100), ("US-town", 1600)],
        ),
        (
            "What is the lowest station in Colorado?",
            "rank value",
            [(1, 1600), (2, 3100)],
        ),
        ("When should I visit West Virginia?", "rank month value", [(1, 2, 50)]),
        ("Is Canada getting warmer?", "topic year value", [("trend", 2021, 4)]),
        (
            "Where can I ski in January?",
            "rank station_id",
            [(1, "US-peak"), (2, "US-town")],
        ),
        (
            "Where should I go in July for highs above 30 C?",
            "station_id",
            [("US-patchy",)],
        ),
    ],
)
def test_answers_match_hand_computed_results(tables, text, columns, expected):
    rows = collect_sorted_rows(answer_question(text, tables), *columns.split())
    assert rows == [pytest.approx(row) for row in expected]


def test_rankings_return_all_rows_unless_limit_is_given(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    station_ids = [f"{n % 220:03}-{n}" for n in range(1200)]
    data_dir = write_tables(
        tmp_path,
        countries=[(f"{n:03}", f"Land {n}") for n in range(220)],
        stations=[
            make_station(station_id, country_code=station_id[:3])
            for station_id in station_ids
        ],
        weather=[
            make_reading(station_id, "2020-01-01", value=n)
            for n, station_id in enumerate(station_ids)
        ],
    )
    tables = StoredTables(spark, data_dir)
    countries_df = answer_question("Rank all countries by number of stations", tables)
    assert collect_sorted_rows(countries_df, "rank", "value") == [
        (n + 1, 6 if n < 100 else 5) for n in range(220)
    ]
    hottest_df = answer_question("Top 1000 hottest stations on 2020-01-01", tables)
    assert collect_sorted_rows(hottest_df, "rank", "station_id") == list(
        enumerate(station_ids[:199:-1], start=1)
    )


def test_state_and_country_with_same_code_are_counted_separately(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        countries=[("CA", "Canada")],
        states=[("CA", "CALIFORNIA")],
        stations=[
            make_station("CA-1"),
            make_station("CA-2"),
            make_station("US-1", state_code="CA"),
        ],
    )
    counts_df = answer_question(
        "How many stations in California and Canada?", StoredTables(spark, data_dir)
    )
    assert collect_sorted_rows(counts_df, "region", "value") == [
        ("CALIFORNIA", 1),
        ("Canada", 2),
    ]


def test_sample_questions_return_expected_answers(spark, tables):
    _, snow_question, travel_question, _, record_question = (
        QuestionSpace().sample_questions
    )
    answers = answer_english_question(spark, tables.folder).collect()

    def get_answer_rows(question, *columns):
        return sorted(
            tuple(r[c] for c in columns) for r in answers if r.question == question
        )

    assert {row.question for row in answers} == set(QuestionSpace().sample_questions)
    assert get_answer_rows(snow_question, "year", "value", "unit") == [
        (2020, 500.0, "mm"),
        (2021, 400.0, "mm"),
    ]
    assert get_answer_rows(
        travel_question, "rank", "station_id", "region", "value"
    ) == [
        (1, "US-isle", "United States", 77.0),
        (2, "US-west", "United States", 68.0),
    ]
    assert get_answer_rows(
        record_question, "region", "station_id", "date", "value"
    ) == [("COLORADO", "US-town", day("2021-01-02"), -7.0)]


def test_save_space_upserts_by_title_with_stable_ids(warehouse, tables):
    assert load_space(warehouse, "Snow") is None
    save_space(warehouse, QuestionSpace(), tables)
    save_space(
        warehouse, QuestionSpace("Snow", sample_questions=("Old?", "Kept é?")), tables
    )
    updated_space = QuestionSpace(
        "Snow", "New", ("Kept é?",), AnsweringRules(default_element="TMIN")
    )
    entries_df = save_space(warehouse, updated_space, tables)

    assert load_space(warehouse, "Snow") == updated_space
    assert load_space(warehouse, QuestionSpace.title) == QuestionSpace()
    assert warehouse.read(QUESTION_SPACES).where("kind = 'space'").count() == 2
    assert collect_sorted_rows(
        entries_df.where("kind = 'sample_question'"), "entry_id"
    ) == [(hashlib.md5("Kept é?".encode()).hexdigest(),)]
    assert collect_sorted_rows(
        entries_df.where("kind = 'table'"), "name", "n_rows"
    ) == [
        ("countries", 4),
        ("states", 6),
        ("stations", 6),
        ("weather", tables.weather.count()),
    ]
