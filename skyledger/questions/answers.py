"""Answer a question with a Spark job over the four tables.

Each topic pre-aggregates observations per station before joining to the requested stations.
Regional averages are computed from per-station values, so every station has equal weight.
"""

from __future__ import annotations

import datetime
import operator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.frames import create_local_dataframe
from skyledger.functions.codes import TEMPERATURES
from skyledger.functions.dates import MONTHS, days_in_months
from skyledger.functions.geo import is_known_elevation
from skyledger.functions.text import stable_id_from_string
from skyledger.functions.units import (
    IMPERIAL_CONVERSIONS,
    UNITS,
    to_fahrenheit,
    to_metric_units,
)
from skyledger.operators import travel
from skyledger.operators.daily import (
    MIN_DAYS_PER_MONTH,
    daily_values,
    filter_usable_readings,
)
from skyledger.operators.observations import pivot_elements
from skyledger.operators.pruning import prune_by_stations
from skyledger.operators.ranking import with_global_rank
from skyledger.questions.places import (
    REGION_COLUMNS,
    Area,
    resolve_area,
    find_mentioned_regions,
)
from skyledger.questions.question import (
    ANY_TEMPERATURE,
    DAILY_MEAN,
    Question,
    UnsupportedQuestion,
)
from skyledger.questions.reading import parse_question
from skyledger.questions.space import AnsweringRules
from skyledger.sources.tables import StoredTables

# Output schema shared by all answers. Columns that don't apply to a topic are null.
ANSWER_COLUMNS = (
    "question_id string, question string, topic string, rank int, "
    "region_level string, region_code string, region string, year int, month int, "
    "station_id string, station_name string, date date, "
    "measure string, value double, unit string, n_stations bigint, n_days bigint"
)
_STATION_COLUMNS = ("station_id", "station_name", "country_code", "country")
_COMPARISONS = {"<": operator.lt, ">": operator.gt, ">=": operator.ge}
_MIN_YEARS_FOR_RATE = 3


def answer_question(
    text: str, tables: StoredTables, rules: AnsweringRules = AnsweringRules()
) -> DataFrame:
    """Answer an English question about stations, coverage, averages, trends, records or travel.

    The question may filter by element, months or season, years or date, elevation, and states,
    countries or stations. It may group or rank by state, country, station, month, year or decade.
    Rankings return all rows unless a limit is given. Only usable readings from stations in the
    stations table are included. The `measure` and `unit` columns describe `value`. Raises
    `UnsupportedQuestion` if any word or option in the question would otherwise be ignored.
    """
    mentioned_regions = find_mentioned_regions(text, tables)
    question = parse_question(
        text, {region.name for region in mentioned_regions if region.name}
    )
    area = resolve_area(question, mentioned_regions, tables, rules.fifty_states_only)
    context = _AnswerContext(question, rules, area, tables.weather)
    handlers = {
        "station_count": context.station_counts,
        "station_list": context.station_list,
        "day_count": context.day_counts,
        "coverage": context.coverage,
        "average": context.averages,
        "trend": context.averages,
        "rate": context.rates,
        "record": context.records,
        "travel": (
            context.best_months
            if question.period == "month"
            else context.recommendations
        ),
    }
    metadata = {
        "question_id": stable_id_from_string(text),
        "question": text,
        "topic": question.topic,
    }
    answer_df = handlers[question.topic]().withColumns(
        {key: F.lit(metadata[key]) for key in metadata}
    )
    return _with_station_country(answer_df).to(StructType.fromDDL(ANSWER_COLUMNS))


def answer_or_refusal(
    text: str, tables: StoredTables, rules: AnsweringRules = AnsweringRules()
) -> DataFrame:
    """Answer the question or, if unsupported, return a `refused` row with the reason in `measure`."""
    try:
        return answer_question(text, tables, rules)
    except UnsupportedQuestion as exc:
        schema = "question_id string, question string, topic string, measure string"
        refusal_df = create_local_dataframe(
            tables.spark,
            [(stable_id_from_string(text), text, "refused", str(exc))],
            schema,
        )
        return refusal_df.to(StructType.fromDDL(ANSWER_COLUMNS))


@dataclass(frozen=True)
class _AnswerContext:
    """A parsed question with the rules, resolved area and fact table needed to answer it."""

    question: Question
    rules: AnsweringRules
    area: Area
    all_weather: DataFrame

    @cached_property
    def weather(self) -> DataFrame:
        df = _filter_by_question_dates(self.question, self.all_weather)
        return (
            prune_by_stations(df, self.area.stations) if self.area.is_narrowed else df
        )

    @property
    def element(self) -> str:
        return self.question.element or self.rules.default_element

    @property
    def stored_element(self) -> str:
        """The element used for unit lookups. Derived temperature elements map to TMAX."""
        return self.element if self.element in UNITS else "TMAX"

    @property
    def year(self) -> Column:
        """The season year of each date. A season spanning two years takes its January's year."""
        is_prior_year_month = F.month("date").isin(*self.question.months_of_year_before)
        return F.year("date") + is_prior_year_month.cast("int")

    @property
    def n_wanted(self) -> int | None:
        """The result limit. Only recommendations have a default when the question gives none."""
        question = self.question
        is_advice = question.is_advice or (
            question.topic == "travel" and not question.period
        )
        return (
            self.rules.n_recommendations
            if is_advice and question.limit is None
            else question.limit
        )

    @property
    def comfort(self) -> travel.ComfortCriteria:
        min_days = self.question.min_days or MIN_DAYS_PER_MONTH
        return travel.ComfortCriteria(*self.question.highs_f or (), min_days=min_days)

    def station_counts(self) -> DataFrame:
        """Count the stations in each region, including regions with none."""
        join_keys = ["region_level", "region_code"]
        counts = (
            self._stations_meant()
            .groupBy(join_keys)
            .agg(F.count("*").alias("n_stations"))
        )
        region_df = self.area.regions.join(counts, join_keys, "left").fillna(0)
        return self._ranked(
            _with_measure(region_df, "station count", F.col("n_stations"), "stations")
        )

    def station_list(self) -> DataFrame:
        """List stations with their elevation. Rankings exclude stations with unknown elevation."""
        elevation = F.when(is_known_elevation(F.col("elevation")), F.col("elevation"))
        return self._ranked(
            _with_measure(self._stations_meant(), "elevation", elevation, "m")
        )

    def day_counts(self) -> DataFrame:
        """Count station-days that have a reading and meet any conditions in the question."""
        question = self.question
        days = self._matching_days()
        measure = self._kind_of_day()
        if question.highs_f:
            low, high = question.highs_f
            days = pivot_elements(self.weather, "TMAX", "PRCP")
            days = days.where(
                travel.ComfortCriteria(low, high).holds_mean(F.col("TMAX"), F.lit(1))
            )
            measure = f"days with TMAX from {low:g} to {high:g} degF"
            if question.max_rain_mm is not None:
                days = days.where((F.col("PRCP") / 10).between(0, question.max_rain_mm))
                measure += f" and PRCP up to {question.max_rain_mm:g} mm"
        station_stats = days.groupBy("station_id").agg(F.count("*").alias("n_days"))
        region_df = self._per_region(
            station_stats.withColumn("value", F.col("n_days")), combine=F.sum
        )
        return _with_measure(region_df, measure, F.col("value"), "days")

    def coverage(self) -> DataFrame:
        """Compute the percentage of days with a reading, by default over a station's active years."""
        first_year = F.coalesce(F.lit(self.question.first_year), F.min("year"))
        last_year = F.coalesce(F.lit(self.question.last_year), F.max("year"))
        coverage_pct = F.count("*") * 100 / self._possible_days(first_year, last_year)
        station_stats = (
            self._days()
            .withColumn("year", self.year)
            .groupBy("station_id")
            .agg(coverage_pct.alias("value"), F.count("*").alias("n_days"))
        )
        region_df = self._per_region(station_stats)
        return _with_measure(
            region_df, f"days with {self.element}", F.col("value"), "%"
        )

    def averages(self) -> DataFrame:
        """Average station-years with sufficient coverage, optionally by year, decade or month."""
        periods = {}
        if self.question.topic == "trend":
            year = F.col("year")
            periods["year"] = (
                year - year % 10 if self.question.period == "decade" else year
            )
        if self.question.period == "month":
            periods["month"] = F.col("month")
        station_years, measure, unit = self._station_years()
        station_stats = (
            station_years.withColumns(periods)
            .groupBy("station_id", *periods)
            .agg(F.avg("value").alias("value"), F.sum("n_days").alias("n_days"))
        )
        return _with_measure(
            self._per_region(station_stats, *periods), measure, F.col("value"), unit
        )

    def rates(self) -> DataFrame:
        """Compute the change per decade, fitted per station to avoid bias from network changes."""
        month_cols = ["month"] if self.question.period == "month" else []
        station_years, measure, unit = self._station_years()
        station_stats = (
            station_years.groupBy("station_id", *month_cols)
            .agg(
                (F.regr_slope("value", "year") * 10).alias("value"),
                F.sum("n_days").alias("n_days"),
                F.count("*").alias("n_years"),
            )
            .where(F.col("n_years") >= _MIN_YEARS_FOR_RATE)
        )
        region_df = self._per_region(station_stats, *month_cols)
        return _with_measure(
            region_df, f"change of {measure}", F.col("value"), f"{unit} per decade"
        )

    def records(self) -> DataFrame:
        """Return each region's most extreme reading, with the station and date it first occurred."""
        extreme = self.question.extreme or (
            "lowest" if self.element == "TMIN" else "highest"
        )
        sort_key = F.col("value").cast("double") * (1 if extreme == "lowest" else -1)
        reading = F.struct(sort_key.alias("order"), "date", "value")
        month_cols = (
            {"month": F.month("date")} if self.question.period == "month" else {}
        )
        top_reading = F.min(F.struct("reading", "station_id", "station_name"))
        records_df = (
            self._days()
            .withColumns(month_cols)
            .groupBy("station_id", *month_cols)
            .agg(F.min(reading).alias("reading"))
            .join(self.area.stations, "station_id")
            .groupBy(*self._place_columns(), *month_cols)
            .agg(top_reading.alias("best"), F.count("*").alias("n_stations"))
            .withColumns(
                {name: F.col("best")[name] for name in ("station_id", "station_name")}
            )
            .withColumn("date", F.col("best.reading.date"))
        )
        value_and_unit = self._in_units_asked_for(F.col("best.reading.value"))
        return self._ranked(
            _with_measure(records_df, f"{extreme} {self.element}", *value_and_unit)
        )

    def recommendations(self) -> DataFrame:
        """Return each region's most reliably comfortable stations whose mean high is in range."""
        window = Window.partitionBy(*REGION_COLUMNS).orderBy(
            *travel.recommendation_order()
        )
        top_stations = (
            self._comfortable_days()
            .where(self.comfort.holds_mean(F.col("high_sum"), F.col("n_days")))
            .join(self.area.stations, "station_id")
            .withColumn("rank", F.row_number().over(window))
            .where(F.col("rank") <= self.n_wanted)
        )
        mean_high = to_fahrenheit(F.col("high_sum") / F.col("n_days"))
        return _with_measure(top_stations, "mean daily TMAX", mean_high, "degF")

    def best_months(self) -> DataFrame:
        """Rank travel months by the percentage of daily highs in the requested range."""
        comfort = self.comfort
        station_stats = self._comfortable_days(F.month("date").alias("month"))
        percentages = station_stats.withColumn(
            "value", F.col("days_in_range") * 100 / F.col("n_days")
        )
        measure = f"days with TMAX from {comfort.low_f:g} to {comfort.high_f:g} degF"
        return _with_measure(
            self._per_region(percentages, "month"), measure, F.col("value"), "%"
        )

    def _comfortable_days(self, *periods: Column) -> DataFrame:
        """Count comfortable days per station, filtering on mean precipitation if a limit is set."""
        station_stats = travel.count_comfortable_days(
            self.weather, self.comfort, *periods
        )
        if self.question.max_rain_mm is None:
            return station_stats
        rain = daily_values(self.weather.where("data_value >= 0"), "PRCP")
        mean_rain = rain.groupBy("station_id", *periods).agg(
            (F.avg("value") / 10).alias("mm")
        )
        dry_stations = mean_rain.where(F.col("mm") <= self.question.max_rain_mm).drop(
            "mm"
        )
        return station_stats.join(dry_stations, dry_stations.columns, "left_semi")

    def _days(self) -> DataFrame:
        """Return the element's daily `value` rows for each station, in stored units."""
        if self.element == DAILY_MEAN:
            pivoted_df = pivot_elements(self.weather, *TEMPERATURES).dropna()
            return pivoted_df.withColumn("value", F.expr("(double(TMAX) + TMIN) / 2"))
        elements = TEMPERATURES if self.element == ANY_TEMPERATURE else [self.element]
        return daily_values(self.weather, *elements)

    def _matching_days(self) -> DataFrame:
        return (
            self._days().where(self._day_matches())
            if self.question.days_with
            else self._days()
        )

    def _day_matches(self) -> Column:
        op, threshold = self.question.days_with
        return _COMPARISONS[op](
            to_metric_units(F.col("value"), F.lit(self.stored_element)), threshold
        )

    def _kind_of_day(self) -> str:
        if not self.question.days_with:
            return f"days with {self.element}"
        op, threshold = self.question.days_with
        return (
            f"days with {self.element} {op} {threshold:g} {UNITS[self.stored_element]}"
        )

    def _stations_meant(self) -> DataFrame:
        """Return the area's stations, filtered by presence or absence of any requested readings."""
        question = self.question
        if question.element or question.days_with:
            readings = self._matching_days()
        elif (
            question.lacking
            or question.day
            or question.months
            or question.first_year
            or question.last_year
        ):
            readings = filter_usable_readings(self.weather)
        else:
            return self.area.stations
        join_type = "left_anti" if question.lacking else "left_semi"
        return self.area.stations.join(
            readings.select("station_id").distinct(), "station_id", join_type
        )

    def _station_years(self) -> tuple[DataFrame, str, str]:
        """Return values per sufficiently covered station-year or month, with the measure and unit.

        Totals and day counts are extrapolated to the full period so missing days don't count as
        zero. Questions about named stations in a single year use the reported days without scaling.
        """
        question, year = self.question, F.col("year")
        periods = {"year": self.year}
        expected_days = self._possible_days(year, year)
        if question.period == "month":
            periods["month"] = F.month("date")
            expected_days = F.expr("day(last_day(make_date(year, month, 1)))")
        is_single_year = (
            question.first_year and question.first_year == question.last_year
        )
        if is_single_year and {place.level for place in question.places} == {"station"}:
            expected_days = F.col("n_days")
        has_min_coverage = (
            F.col("n_days") * 100 >= expected_days * self.rules.min_coverage_percent
        )
        if question.min_days:
            has_min_coverage = F.col("n_days") >= question.min_days

        daily_value, unit = self._in_units_asked_for(F.col("value"))
        measure = f"mean daily {self.element}"
        scale = F.lit(1)
        if question.days_with:
            daily_value = self._day_matches().cast("int")
            measure = self._kind_of_day()
            unit, scale = "days", expected_days
        elif question.total:
            measure = f"total {self.element}"
            scale = expected_days

        station_years = (
            self._days()
            .withColumns(periods)
            .groupBy("station_id", *periods)
            .agg(F.avg(daily_value).alias("mean"), F.count("*").alias("n_days"))
            .where(has_min_coverage)
            .withColumn("value", F.col("mean") * scale)
        )
        return station_years, measure, unit

    def _per_region(
        self, station_stats: DataFrame, *periods: str, combine=F.avg
    ) -> DataFrame:
        """Aggregate the selected stations' `value` by place and period, and rank if requested."""
        return self._ranked(
            station_stats.join(self.area.stations, "station_id")
            .groupBy(*self._place_columns(), *periods)
            .agg(
                combine("value").alias("value"),
                F.count("*").alias("n_stations"),
                F.sum("n_days").alias("n_days"),
            )
        )

    def _ranked(self, df: DataFrame) -> DataFrame:
        if self.question.extreme is None:
            return df
        df = df.where("value IS NOT NULL")
        by_value = (
            F.asc("value") if self.question.extreme == "lowest" else F.desc("value")
        )
        tiebreakers = ("station_id", "region_code", "region_level", "year", "month")
        by_day_count = [F.desc("n_days")] if "n_days" in df.columns else []
        sort_cols = [
            by_value,
            *by_day_count,
            *(name for name in tiebreakers if name in df.columns),
        ]
        if self.question.ranks_per_place:
            window = Window.partitionBy(*self._place_columns())
            ranked = df.withColumn(
                "rank", F.row_number().over(window.orderBy(*sort_cols))
            )
        else:
            ranked = with_global_rank(df, *sort_cols)
        return (
            ranked
            if self.n_wanted is None
            else ranked.where(F.col("rank") <= self.n_wanted)
        )

    def _place_columns(self) -> tuple[str, ...]:
        return (
            REGION_COLUMNS + _STATION_COLUMNS
            if self.question.breakdown == "station"
            else REGION_COLUMNS
        )

    def _possible_days(self, first_year: Column, last_year: Column) -> Column:
        if self.question.day:
            return F.lit(1)
        return days_in_months(self.question.months or MONTHS, first_year, last_year)

    def _in_units_asked_for(self, raw_value: Column) -> tuple[Column, str]:
        value = to_metric_units(raw_value, F.lit(self.stored_element))
        unit = UNITS[self.stored_element]
        if not self.question.imperial:
            return value, unit
        unit, factor, offset = IMPERIAL_CONVERSIONS[unit]
        return value * factor + offset, unit


def _filter_by_question_dates(question: Question, weather: DataFrame) -> DataFrame:
    date = F.col("date")
    if question.day:
        weather = weather.where(date == question.day)
    if question.months:
        weather = weather.where(F.month(date).isin(*question.months))

    def get_start_date(year: int) -> datetime.date:
        prior_months = question.months_of_year_before
        return (
            datetime.date(year - 1, prior_months[0], 1)
            if prior_months
            else datetime.date(year, 1, 1)
        )

    if question.first_year:
        weather = weather.where(date >= get_start_date(question.first_year))
    if question.last_year:
        weather = weather.where(date < get_start_date(question.last_year + 1))
    return weather


def _with_station_country(df: DataFrame) -> DataFrame:
    """Replace the world region with the station's country in station-level results."""
    if "country" not in df.columns:
        return df
    is_worldwide = F.col("region_level") == "world"
    country_cols = (F.lit("country"), F.col("country_code"), F.col("country"))
    return df.withColumns(
        {
            name: F.when(is_worldwide, col).otherwise(F.col(name))
            for name, col in zip(REGION_COLUMNS, country_cols)
        }
    )


def _with_measure(df: DataFrame, measure: str, value: Column, unit: str) -> DataFrame:
    return df.withColumns(
        {"measure": F.lit(measure), "value": value, "unit": F.lit(unit)}
    )
