"""Every job with a DuckDB statement of its result gives the same rows as that statement."""

from __future__ import annotations

import pytest

from blotter.plans import (
    cleaning, displays, exchange, hotspots, hours, near_repeats, neighborhoods, quality, real_estate, reports, restaurants,
    revisions, trends, weather,
)
from blotter.sources.slices import SLICE_LINES_SQL
from tests.conftest import assert_same_rows, data_dir, duck

PAIRS = [
    (exchange.typed_complaints, exchange.TYPED_COMPLAINTS_SQL),
    (cleaning.cleaned_complaints, cleaning.CLEANED_COMPLAINTS_SQL),
    (hours.offense_hour_profile, hours.OFFENSE_HOUR_PROFILE_SQL),
    (near_repeats.near_repeat_burglaries, near_repeats.NEAR_REPEAT_BURGLARIES_SQL),
    (revisions.complaint_revisions, revisions.COMPLAINT_REVISIONS_SQL),
    (neighborhoods.stray_complaint_neighborhoods, neighborhoods.STRAY_COMPLAINT_NEIGHBORHOODS_SQL),
    (exchange.slice_line_repair, SLICE_LINES_SQL),
    (hotspots.crime_hotspots, hotspots.CRIME_HOTSPOTS_SQL),
    (hotspots.offense_yearly_change, hotspots.OFFENSE_YEARLY_CHANGE_SQL),
    (neighborhoods.slice_neighborhood_counts, neighborhoods.SLICE_NEIGHBORHOOD_COUNTS_SQL),
    (neighborhoods.borough_location_check, neighborhoods.BOROUGH_LOCATION_CHECK_SQL),
    (neighborhoods.neighborhood_daily_spikes, neighborhoods.NEIGHBORHOOD_DAILY_SPIKES_SQL),
    (exchange.count_file_roundtrip, exchange.COUNT_FILE_ROUNDTRIP_SQL),
    (quality.current_complaints, quality.CURRENT_COMPLAINTS_SQL),
    (quality.quality_dates, quality.QUALITY_DATES_SQL),
    (quality.quality_times, quality.QUALITY_TIMES_SQL),
    (quality.quality_codes_text, quality.QUALITY_CODES_TEXT_SQL),
    (quality.quality_domains_precinct, quality.QUALITY_DOMAINS_PRECINCT_SQL),
    (quality.quality_coordinates, quality.QUALITY_COORDINATES_SQL),
    (quality.complaint_quality_profile, quality.COMPLAINT_QUALITY_PROFILE_SQL),
    (quality.complaint_cell_annotations, quality.COMPLAINT_CELL_ANNOTATIONS_SQL),
    (quality.duplicate_complaints, quality.DUPLICATE_COMPLAINTS_SQL),
    (quality.quality_profile_by_year, quality.QUALITY_PROFILE_BY_YEAR_SQL),
    (restaurants.inspections_typed, restaurants.INSPECTIONS_TYPED_SQL),
    (restaurants.restaurant_first_inspection, restaurants.RESTAURANT_FIRST_INSPECTION_SQL),
    (restaurants.new_restaurants_by_borough, restaurants.NEW_RESTAURANTS_BY_BOROUGH_SQL),
    (restaurants.new_restaurants_by_borough_year, restaurants.NEW_RESTAURANTS_BY_BOROUGH_YEAR_SQL),
    (restaurants.restaurant_crime_panel, restaurants.RESTAURANT_CRIME_PANEL_SQL),
    (restaurants.restaurant_crime_correlation_by_borough,
     restaurants.RESTAURANT_CRIME_CORRELATION_BY_BOROUGH_SQL),
    (real_estate.sales_typed, real_estate.SALES_TYPED_SQL),
    (real_estate.area_yearly_prices, real_estate.AREA_YEARLY_PRICES_SQL),
    (real_estate.saved_price_burglary_report, real_estate.SAVED_PRICE_BURGLARY_REPORT_SQL),
    (real_estate.area_price_crime_correlation, real_estate.AREA_PRICE_CRIME_CORRELATION_SQL),
    (weather.weather_typed, weather.WEATHER_TYPED_SQL),
    (weather.daily_weather_join, weather.DAILY_WEATHER_JOIN_SQL),
    (weather.weather_crime_correlation, weather.WEATHER_CRIME_CORRELATION_SQL),
    (weather.weather_correlation_by_year, weather.WEATHER_CORRELATION_BY_YEAR_SQL),
    (weather.weather_correlation_by_level, weather.WEATHER_CORRELATION_BY_LEVEL_SQL),
    (trends.daily_counts, trends.DAILY_COUNTS_SQL),
    (trends.daily_stats, trends.DAILY_STATS_SQL),
    (trends.daily_spikes, trends.DAILY_SPIKES_SQL),
    (trends.daily_spikes_by_borough, trends.DAILY_SPIKES_BY_BOROUGH_SQL),
    (neighborhoods.polygon_bounds, neighborhoods.POLYGON_BOUNDS_SQL),
    (neighborhoods.neighborhood_tagging, neighborhoods.NEIGHBORHOOD_TAGGING_SQL),
    (neighborhoods.map_window_complaints, neighborhoods.MAP_WINDOW_COMPLAINTS_SQL),
    (neighborhoods.count_by_year_offense_neighborhood,
     neighborhoods.COUNT_BY_YEAR_OFFENSE_NEIGHBORHOOD_SQL),
    (neighborhoods.area_burglary_totals, neighborhoods.AREA_BURGLARY_TOTALS_SQL),
    (neighborhoods.neighborhood_level_pivot, neighborhoods.NEIGHBORHOOD_LEVEL_PIVOT_SQL),
    (neighborhoods.borough_slice, neighborhoods.BOROUGH_SLICE_SQL),
    (displays.pivot_levels_by_year, displays.PIVOT_LEVELS_BY_YEAR_SQL),
    (displays.pivot_levels_by_borough, displays.PIVOT_LEVELS_BY_BOROUGH_SQL),
    (displays.pivot_levels_by_borough_year, displays.PIVOT_LEVELS_BY_BOROUGH_YEAR_SQL),
    (displays.pivot_levels_by_season, displays.PIVOT_LEVELS_BY_SEASON_SQL),
    (displays.pivot_levels_by_hour, displays.PIVOT_LEVELS_BY_HOUR_SQL),
    (displays.hour_counts_folded, displays.HOUR_COUNTS_FOLDED_SQL),
    (displays.stacked_level_offsets, displays.STACKED_LEVEL_OFFSETS_SQL),
    (displays.season_report_order, displays.SEASON_REPORT_ORDER_SQL),
    (reports.count_by_year, reports.COUNT_BY_YEAR_SQL),
    (reports.count_by_month, reports.COUNT_BY_MONTH_SQL),
    (reports.count_by_month_year, reports.COUNT_BY_MONTH_YEAR_SQL),
    (reports.count_by_season, reports.COUNT_BY_SEASON_SQL),
    (reports.count_by_season_year, reports.COUNT_BY_SEASON_YEAR_SQL),
    (reports.count_by_hour, reports.COUNT_BY_HOUR_SQL),
    (reports.count_by_day_part, reports.COUNT_BY_DAY_PART_SQL),
    (reports.count_by_borough, reports.COUNT_BY_BOROUGH_SQL),
    (reports.count_by_borough_year, reports.COUNT_BY_BOROUGH_YEAR_SQL),
    (reports.count_by_offense, reports.COUNT_BY_OFFENSE_SQL),
    (reports.count_by_year_offense, reports.COUNT_BY_YEAR_OFFENSE_SQL),
    (reports.count_by_offense_detail, reports.COUNT_BY_OFFENSE_DETAIL_SQL),
    (reports.count_by_location, reports.COUNT_BY_LOCATION_SQL),
    (reports.count_by_location_premises, reports.COUNT_BY_LOCATION_PREMISES_SQL),
    (reports.count_by_season_location, reports.COUNT_BY_SEASON_LOCATION_SQL),
    (reports.count_by_year_offense_borough, reports.COUNT_BY_YEAR_OFFENSE_BOROUGH_SQL),
    (reports.yearly_totals, reports.YEARLY_TOTALS_SQL),
    (reports.yearly_level_totals, reports.YEARLY_LEVEL_TOTALS_SQL),
    (reports.felonies_by_borough_year, reports.FELONIES_BY_BOROUGH_YEAR_SQL),
    (reports.all_count_reports, reports.ALL_COUNT_REPORTS_SQL),
]


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd"), duck(data_dir("odd"))


@pytest.mark.parametrize("job, sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, odd, job, sql):
    folder, con = odd
    assert_same_rows(job(spark, folder), con, sql)


def test_flagship_rows_are_ordered(spark):
    rows = reports.felonies_by_borough_year(spark, data_dir("sf0.001")).collect()
    keys = [(r.borough, r.year) for r in rows]
    assert rows and keys == sorted(keys)


def test_season_report_rows_are_ordered(spark):
    rows = displays.season_report_order(spark, data_dir("sf0.001")).collect()
    order = {"FELONY": 0, "MISDEMEANOR": 1, "VIOLATION": 2}
    keys = [(order[r.level], r.season_rank) for r in rows]
    assert rows and keys == sorted(keys)


def test_one_pass_reports_equal_the_separate_reports(spark, odd):
    from blotter.operators.counts import REPORTS, report_from
    folder, con = odd
    combined = reports.all_count_reports(spark, folder)
    assert {r.report for r in combined.select("report").distinct().collect()} == set(REPORTS)
    for name in REPORTS:
        assert_same_rows(report_from(combined, name), con, getattr(reports, f"{name.upper()}_SQL"))
