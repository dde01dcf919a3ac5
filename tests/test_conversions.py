"""Test strict string parsing, sums and date arithmetic against Python equivalents."""

import calendar
import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.frames import create_local_dataframe
from skyledger.functions.aggregates import exact_sum
from skyledger.functions.dates import MONTHS, days_in_months
from skyledger.functions.text import (
    parse_compact_date,
    decimal_number,
    minute_of_day,
    parse_integer,
)

# Characters that some lenient parsers accept, used to deliberately corrupt the inputs.
NOISE_CHARS = " \t\n+-._eEdfTx٣"
DIGITS = "0123456789"


@st.composite
def almost(draw, well_formed):
    text = draw(well_formed)
    pos = draw(st.integers(0, len(text)))
    return (
        text[:pos]
        + draw(st.text(NOISE_CHARS, max_size=1))
        + text[pos + draw(st.integers(0, 1)) :]
    )


TEXTS = almost(
    st.text(DIGITS, max_size=4)
    | st.dates().map(lambda date: date.isoformat().replace("-", ""))
    | st.sampled_from(
        [2**63 - 1, 2**63, -(2**63), -(2**63) - 1, 19000229, 20240229]
    ).map(str)
)


def convert_strictly(convert, extra_chars, text):
    try:
        return convert(text) if set(text) <= set(DIGITS + extra_chars) else None
    except ValueError:
        return None


def to_bigint(text):
    return int(text) if -(2**63) <= int(text) < 2**63 else None


def to_date(text):
    return (
        datetime.date(int(text[:4]), int(text[4:6]), int(text[6:]))
        if len(text) == 8
        else None
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.data())
def test_parses_only_well_formed_numbers_and_dates(spark, data):
    texts = [data.draw(TEXTS) for _ in range(60)]
    text = F.col("text")
    parsed_df = create_local_dataframe(spark, zip(texts), "text string").select(
        text, parse_integer(text), decimal_number(text), parse_compact_date(text)
    )
    assert parsed_df.collect() == [
        (
            t,
            convert_strictly(to_bigint, " +-", t),
            convert_strictly(float, " +-.", t),
            convert_strictly(to_date, "", t),
        )
        for t in texts
    ]


def test_minute_of_day_accepts_only_valid_times_including_2400(spark):
    hhmm = F.format_string("%04d", "id")
    valid_df = (
        spark.range(10_000)
        .select(hhmm, minute_of_day(hhmm))
        .toDF("time", "minute")
        .dropna()
    )
    assert dict(valid_df.collect()) == {
        f"{n // 60:02}{n % 60:02}": n for n in range(24 * 60 + 1)
    }


def test_days_in_months_matches_calendar_over_year_ranges(spark):
    year_ranges = [(1763, 2024), (1900, 1900), (1896, 1904), (2000, 2000), (2023, 2024)]
    day_counts_df = create_local_dataframe(
        spark, year_ranges, "first int, last int"
    ).select(
        *(days_in_months([month], F.col("first"), F.col("last")) for month in MONTHS)
    )
    assert [list(row) for row in day_counts_df.collect()] == [
        [
            sum(calendar.monthrange(year, m)[1] for year in range(first, last + 1))
            for m in MONTHS
        ]
        for first, last in year_ranges
    ]


def test_exact_sum_is_order_independent_and_null_when_total_overflows(spark):
    max_long, min_long = 2**63 - 1, -(2**63)
    groups = [
        [max_long, max_long, min_long, min_long],
        [max_long, 1, -1],
        [min_long],
        [max_long, 1],
        [-5, None, 3],
        [None],
    ]
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    sums_df = (
        create_local_dataframe(spark, rows, "id int, value bigint")
        .groupBy("id")
        .agg(exact_sum("value"))
    )
    assert [total for _, total in sorted(sums_df.collect())] == [
        -2,
        max_long,
        min_long,
        None,
        -2,
        None,
    ]
