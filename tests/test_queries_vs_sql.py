"""Every query that has an SQL statement of its result agrees with it on the shared test tables.

The SQL states each result the plain way (row-by-row joins, ordinary
windows); the Spark plans aggregate before joining, split hot keys and
number rows without one task, so agreement checks those rewrites.
"""

import pytest

from daybook.plans import billing, copies, cube, customers, feeds, films, integrity, payments, report, stages, stages_sql, trends
from daybook.streaming import feeds as streams
from daybook.streaming import rentals as rental_streams
from oracle import assert_same

CASES = {
    "film_stockouts": (copies.film_stockouts, copies.FILM_STOCKOUTS_SQL),
    "double_booked_copies": (copies.double_booked_copies, copies.DOUBLE_BOOKED_COPIES_SQL),
    "rental_cube": (cube.rental_cube, cube.RENTAL_CUBE_SQL),
    "customer_balances": (billing.customer_balances, billing.CUSTOMER_BALANCES_SQL),
    "store_settlement": (billing.store_settlement, billing.STORE_SETTLEMENT_SQL),
    "payment_rental_version": (billing.payment_rental_version, billing.PAYMENT_RENTAL_VERSION_SQL),
    "stream_unpaid_rentals": (rental_streams.stream_unpaid_rentals, rental_streams.STREAM_UNPAID_RENTALS_SQL),
    "stream_customer_visits": (rental_streams.stream_customer_visits, rental_streams.STREAM_CUSTOMER_VISITS_SQL),
    "daily_report": (report.daily_report, stages_sql.DAILY_REPORT_SQL),
    "daily_report_range": (report.daily_report_range, stages_sql.DAILY_REPORT_RANGE_SQL),
    "report_key_check": (report.report_key_check, stages_sql.REPORT_KEY_CHECK_SQL),
    "daily_revenue": (stages.daily_revenue, stages_sql.DAILY_REVENUE_SQL),
    "daily_duration_stats": (stages.daily_duration_stats, stages_sql.DAILY_DURATION_STATS_SQL),
    "daily_top_category": (stages.daily_top_category, stages_sql.DAILY_TOP_CATEGORY_SQL),
    "daily_bottom_category": (stages.daily_bottom_category, stages_sql.DAILY_BOTTOM_CATEGORY_SQL),
    "daily_top_movie": (stages.daily_top_movie, stages_sql.DAILY_TOP_MOVIE_SQL),
    "daily_top_city": (stages.daily_top_city, stages_sql.DAILY_TOP_CITY_SQL),
    "daily_top_rating": (stages.daily_top_rating, stages_sql.DAILY_TOP_RATING_SQL),
    "daily_customer_activity": (stages.daily_customer_activity, stages_sql.DAILY_CUSTOMER_ACTIVITY_SQL),
    "daily_multi_film_customers": (stages.daily_multi_film_customers, stages_sql.DAILY_MULTI_FILM_CUSTOMERS_SQL),
    "daily_top_staff": (stages.daily_top_staff, stages_sql.DAILY_TOP_STAFF_SQL),
    "daily_category_counts": (stages.daily_category_counts, stages_sql.DAILY_CATEGORY_COUNTS_SQL),
    "daily_film_counts": (stages.daily_film_counts, stages_sql.DAILY_FILM_COUNTS_SQL),
    "daily_rating_counts": (stages.daily_rating_counts, stages_sql.DAILY_RATING_COUNTS_SQL),
    "daily_city_counts": (stages.daily_city_counts, stages_sql.DAILY_CITY_COUNTS_SQL),
    "daily_staff_counts": (stages.daily_staff_counts, stages_sql.DAILY_STAFF_COUNTS_SQL),
    "rental_elapsed_days": (stages.rental_elapsed_days, stages_sql.RENTAL_ELAPSED_DAYS_SQL),
    "rental_payment_totals": (stages.rental_payment_totals, stages_sql.RENTAL_PAYMENT_TOTALS_SQL),
    "customer_day_film_counts": (stages.customer_day_film_counts, stages_sql.CUSTOMER_DAY_FILM_COUNTS_SQL),
    "staff_display_names": (stages.staff_display_names, stages_sql.STAFF_DISPLAY_NAMES_SQL),
    "daily_revenue_change": (stages.daily_revenue_change, stages_sql.DAILY_REVENUE_CHANGE_SQL),
    "source_integrity_report": (integrity.source_integrity_report, integrity.SOURCE_INTEGRITY_REPORT_SQL),
    "weekly_report": (trends.weekly_report, trends.WEEKLY_REPORT_SQL),
    "monthly_revenue_by_category": (trends.monthly_revenue_by_category, trends.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    "monthly_revenue_by_store": (trends.monthly_revenue_by_store, trends.MONTHLY_REVENUE_BY_STORE_SQL),
    "daily_store_report": (trends.daily_store_report, trends.DAILY_STORE_REPORT_SQL),
    "calendar_daily_rentals": (trends.calendar_daily_rentals, trends.CALENDAR_DAILY_RENTALS_SQL),
    "rolling_7day_revenue": (trends.rolling_7day_revenue, trends.ROLLING_7DAY_REVENUE_SQL),
    "rental_hour_profile": (trends.rental_hour_profile, trends.RENTAL_HOUR_PROFILE_SQL),
    "rating_mix_by_month": (trends.rating_mix_by_month, trends.RATING_MIX_BY_MONTH_SQL),
    "open_rentals_per_day": (trends.open_rentals_per_day, trends.OPEN_RENTALS_PER_DAY_SQL),
    "daily_distinct_customers": (trends.daily_distinct_customers, trends.DAILY_DISTINCT_CUSTOMERS_SQL),
    "staff_monthly_ranking": (trends.staff_monthly_ranking, trends.STAFF_MONTHLY_RANKING_SQL),
    "active_share_by_city": (trends.active_share_by_city, trends.ACTIVE_SHARE_BY_CITY_SQL),
    "film_revenue_ranking": (films.film_revenue_ranking, films.FILM_REVENUE_RANKING_SQL),
    "top_films_per_category": (films.top_films_per_category, films.TOP_FILMS_PER_CATEGORY_SQL),
    "late_return_rate_by_category": (films.late_return_rate_by_category, films.LATE_RETURN_RATE_BY_CATEGORY_SQL),
    "never_rented_films": (films.never_rented_films, films.NEVER_RENTED_FILMS_SQL),
    "never_rented_inventory": (films.never_rented_inventory, films.NEVER_RENTED_INVENTORY_SQL),
    "inventory_utilization": (films.inventory_utilization, films.INVENTORY_UTILIZATION_SQL),
    "similar_films": (films.similar_films, films.SIMILAR_FILMS_SQL),
    "film_pair_cooccurrence": (films.film_pair_cooccurrence, films.FILM_PAIR_COOCCURRENCE_SQL),
    "customer_lifetime_value": (customers.customer_lifetime_value, customers.CUSTOMER_LIFETIME_VALUE_SQL),
    "customer_rfm_scores": (customers.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
    "inactive_customers": (customers.inactive_customers, customers.INACTIVE_CUSTOMERS_SQL),
    "cohort_retention": (customers.cohort_retention, customers.COHORT_RETENTION_SQL),
    "customer_rental_streaks": (customers.customer_rental_streaks, customers.CUSTOMER_RENTAL_STREAKS_SQL),
    "customer_rental_intervals": (customers.customer_rental_intervals, customers.CUSTOMER_RENTAL_INTERVALS_SQL),
    "late_returns_by_customer": (customers.late_returns_by_customer, customers.LATE_RETURNS_BY_CUSTOMER_SQL),
    "overdue_open_rentals": (customers.overdue_open_rentals, customers.OVERDUE_OPEN_RENTALS_SQL),
    "payment_reconciliation": (payments.payment_reconciliation, payments.PAYMENT_RECONCILIATION_SQL),
    "refund_summary": (payments.refund_summary, payments.REFUND_SUMMARY_SQL),
    "duplicate_payment_report": (payments.duplicate_payment_report, payments.DUPLICATE_PAYMENT_REPORT_SQL),
    "payment_delay_stats": (payments.payment_delay_stats, payments.PAYMENT_DELAY_STATS_SQL),
    "rental_current_state": (feeds.rental_current_state, feeds.RENTAL_CURRENT_STATE_SQL),
    "rental_enriched": (feeds.rental_enriched, feeds.RENTAL_ENRICHED_SQL),
    "late_arrival_report": (feeds.late_arrival_report, feeds.LATE_ARRIVAL_REPORT_SQL),
    "stream_daily_payments": (streams.stream_daily_payments, streams.STREAM_DAILY_PAYMENTS_SQL),
    "stream_daily_rentals": (streams.stream_daily_rentals, streams.STREAM_DAILY_RENTALS_SQL),
    "stream_open_rentals_by_store": (streams.stream_open_rentals_by_store, streams.STREAM_OPEN_RENTALS_BY_STORE_SQL),
    "stream_rental_dedup": (streams.stream_rental_dedup, streams.STREAM_RENTAL_DEDUP_SQL),
    "rental_feed_stream_merge": (streams.rental_feed_stream_merge, streams.RENTAL_FEED_STREAM_MERGE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_small_tables(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf001), sf001, sql)


ODD_CASES = ["daily_report", "source_integrity_report", "customer_rental_intervals", "customer_rfm_scores",
             "inventory_utilization", "payment_reconciliation", "rental_enriched", "open_rentals_per_day",
             "similar_films", "daily_store_report"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_sql_on_odd_tables(spark, data_root, name):
    odd = data_root / "odd"
    if not odd.exists():
        odd = data_root.parent / "odd"
    if not odd.exists():
        pytest.skip("no odd tables next to the scale folders")
    fn, sql = CASES[name]
    assert_same(fn(spark, str(odd)), str(odd), sql)
