"""Each named job equals its expected-result SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

from tests.oracle import compare, duck
from tidemark.plans import devices, edits, flights, invoices, pageviews, people, products, ratings, retail, sales, warehouse

CASES = [
    (flights.routes_by_count, flights.ROUTES_BY_COUNT_SQL),
    (invoices.basket_totals, invoices.BASKET_TOTALS_SQL),
    (invoices.tax_freight_summary, invoices.TAX_FREIGHT_SQL),
    (invoices.date_parsing, invoices.DATE_PARSING_SQL),
    (devices.device_correction, devices.DEVICE_CORRECTION_SQL),
    (devices.zorder_layout, devices.ZORDER_LAYOUT_SQL),
    (devices.distinct_events, devices.DISTINCT_EVENTS_SQL),
    (devices.event_times, devices.EVENT_TIMES_SQL),
    (pageviews.requests_by_site, pageviews.REQUESTS_BY_SITE_SQL),
    (pageviews.traffic_spikes, pageviews.TRAFFIC_SPIKES_SQL),
    (pageviews.sorted_views, pageviews.SORTED_SQL),
    (pageviews.first_views, pageviews.TOP_K_SQL),
    (pageviews.cached_hourly, pageviews.CACHED_HOURLY_SQL),
    (edits.three_hop, edits.GOLD_SQL),
    (edits.lambda_country_totals, edits.GOLD_SQL),
    (edits.bronze_ingest, edits.BRONZE_SQL),
    (edits.silver_refine, edits.SILVER_SQL),
    (edits.flatten_geocoding, edits.FLATTEN_GEOCODING_SQL),
    (edits.drop_geo_coordinates, edits.DROP_GEO_COORDINATES_SQL),
    (edits.enrich_with_country, edits.ENRICH_WITH_COUNTRY_SQL),
    (edits.local_time, edits.LOCAL_TIME_SQL),
    (people.people_enrichment, people.PEOPLE_ENRICHMENT_SQL),
    (people.first_name_popularity, people.FIRST_NAME_SQL),
    (people.pascal_case_columns, people.PASCAL_CASE_SQL),
    (people.count_by_divorces, people.COUNT_BY_DIVORCES_SQL),
    (people.height_units, people.HEIGHT_UNITS_SQL),
    (people.movies_enrichment, people.MOVIES_ENRICHMENT_SQL),
    (people.budget_amounts, people.BUDGET_AMOUNTS_SQL),
    (products.category_report, products.CATEGORY_REPORT_SQL),
    (products.product_null_counts, products.PRODUCT_NULL_COUNTS_SQL),
    (products.audit_nulls, products.NULL_AUDIT_SQL),
    (products.product_nulls_per_row, products.PRODUCT_NULLS_PER_ROW_SQL),
    (products.color_null_count, products.COLOR_NULL_COUNT_SQL),
    (products.product_fill_nulls, products.PRODUCT_FILL_NULLS_SQL),
    (products.product_drop_null_rows, products.PRODUCT_DROP_NULL_ROWS_SQL),
    (products.product_replace_values, products.PRODUCT_REPLACE_VALUES_SQL),
    (products.size_numeric_validation, products.SIZE_NUMERIC_SQL),
    (products.size_non_empty_validation, products.SIZE_NON_EMPTY_SQL),
    (products.max_list_price, products.MAX_LIST_PRICE_SQL),
    (products.cost_price_by_model, products.COST_PRICE_BY_MODEL_SQL),
    (products.derived_columns, products.DERIVED_COLUMNS_SQL),
    (ratings.cleanup, ratings.CLEANUP_SQL),
    (ratings.mean_votes, ratings.VOTE_MEAN_SQL),
    (ratings.median_votes, ratings.VOTE_MEDIAN_SQL),
    (ratings.vote_deviation, ratings.VOTE_DEVIATION_SQL),
    (ratings.cohort_comparison, ratings.COHORT_SQL),
    (retail.customer_upsert, retail.CUSTOMER_UPSERT_SQL),
    (retail.conflicts, retail.UPSERT_CONFLICTS_SQL),
    (retail.stock_code_lookup, retail.STOCK_CODE_LOOKUP_SQL),
    (retail.cluster_by_stock_code, retail.CLUSTERED_SQL),
    (retail.as_of, retail.READ_AS_OF_SQL),
    (retail.history, retail.SNAPSHOT_HISTORY_SQL),
    (retail.expire, retail.EXPIRE_SNAPSHOTS_SQL),
    (retail.country_revenue, retail.COUNTRY_REVENUE_SQL),
    (devices.state_stream, devices.STATE_STREAM_SQL),
    (devices.open_intervals, devices.OPEN_INTERVALS_SQL),
    (retail.changes, retail.SNAPSHOT_CHANGES_SQL),
    (sales.bought_together, sales.BOUGHT_TOGETHER_SQL),
    (sales.customer_scores, sales.CUSTOMER_SCORES_SQL),
    (devices.daily_action_counts, devices.DAILY_ACTION_COUNTS_SQL),
    (edits.daily_top_pages, edits.DAILY_TOP_PAGES_SQL),
    (edits.hop_tables_audit, edits.HOP_TABLES_SQL),
    (edits.page_sessions, edits.PAGE_SESSIONS_SQL),
    (edits.arrival_delay, edits.ARRIVAL_DELAY_SQL),
    (pageviews.minute_series, pageviews.MINUTE_SERIES_SQL),
    (warehouse.star_schema, warehouse.STAR_SCHEMA_SQL),
    (warehouse.reload_days, warehouse.RELOAD_DAYS_SQL),
    (warehouse.forget_customers, warehouse.FORGET_CUSTOMERS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    path = sf001 if request.param == "sf0.01" else odd
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    assert compare(job(spark, folder), duck(folder), sql) is None


def test_sort_order(spark, sf001):
    con = duck(sf001)
    assert compare(pageviews.sorted_views(spark, sf001), con, pageviews.SORTED_SQL,
                   ordered_by=[0, 1, 2]) is None
    assert compare(pageviews.first_views(spark, sf001), con, pageviews.TOP_K_SQL,
                   ordered_by=[0, 1, 2]) is None
    assert compare(flights.routes_by_count(spark, sf001), con, flights.ROUTES_BY_COUNT_SQL,
                   ordered_by=[2]) is None
    assert compare(people.first_name_popularity(spark, sf001), con, people.FIRST_NAME_SQL,
                   ordered_by=[1]) is None
    assert compare(edits.three_hop(spark, sf001), con, edits.GOLD_SQL, ordered_by=[1]) is None


def test_partition_sweep_totals(spark, sf001):
    assert compare(pageviews.partition_sweep(spark, sf001, (1, 7, 200), (1, 3)), duck(sf001), """
        WITH t AS (SELECT site, CAST(SUM(requests) AS BIGINT) AS total_requests FROM page_views GROUP BY site)
        SELECT method, CAST(n AS INTEGER) AS partitions, site, total_requests FROM t CROSS JOIN
        (VALUES ('repartition', 1), ('repartition', 7), ('repartition', 200), ('coalesce', 1),
                ('coalesce', 3)) AS v(method, n)""") is None


def test_file_profile_data_part(spark, sf001):
    prof = retail.file_profile_of_lines(spark, sf001).select("Country", "rows", "min_stock_code",
                                                              "max_stock_code")
    assert compare(prof, duck(sf001), retail.FILE_PROFILE_DATA_SQL) is None
