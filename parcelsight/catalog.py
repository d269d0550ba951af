"""Every job of the library by name, with its reference SQL where one states the result.

A job is a function of (spark, base_dir) that reads the raw tables in
``base_dir`` and returns a DataFrame. The reference SQL is DuckDB over the raw
tables registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from .operators import cleaning
from .plans import (accounts, activity, couriers, customers, delivery_times, demand, ingredients, orders, preparation,
                    pricing, quality, sales_reports, sql_operators, suggestions)
from .streaming import alerts
from .streaming import jobs as streaming

JOBS = {
    # Preparation
    "clean_lines": (preparation.run_clean_lines, cleaning.CLEAN_LINES_SQL),
    "clean_deliveries": (preparation.run_clean_deliveries, cleaning.CLEAN_DELIVERIES_SQL),
    "normalize_recipes": (preparation.run_normalize_recipes, cleaning.NORMALIZE_RECIPES_SQL),
    "load_ratings": (preparation.run_load_ratings, cleaning.LOAD_RATINGS_SQL),
    "clean_couriers": (preparation.run_clean_couriers, cleaning.CLEAN_COURIERS_SQL),
    "lines_with_parsed_lists": (preparation.run_lines_with_parsed_lists, cleaning.LINES_WITH_PARSED_LISTS_SQL),
    # Incremental and streaming maintenance
    "lines_incremental_merge": (streaming.run_lines_incremental_merge, cleaning.CLEAN_LINES_SQL),
    "deliveries_upsert": (streaming.run_deliveries_upsert, cleaning.CLEAN_DELIVERIES_SQL),
    "stream_clean_lines": (streaming.run_stream_clean_lines, cleaning.CLEAN_LINES_SQL),
    "stream_deliveries": (streaming.run_stream_deliveries, cleaning.CLEAN_DELIVERIES_SQL),
    "stream_hourly_items": (streaming.run_stream_hourly_items, streaming.STREAM_HOURLY_ITEMS_SQL),
    "stream_courier_status": (streaming.run_stream_courier_status, streaming.STREAM_COURIER_STATUS_SQL),
    "stream_daily_revenue": (streaming.run_stream_daily_revenue, pricing.REVENUE_BY_DAY_SQL),
    "stream_order_status": (streaming.run_stream_order_status, streaming.STREAM_ORDER_STATUS_SQL),
    "missing_delivery_alerts": (alerts.run_missing_delivery_alerts, alerts.MISSING_DELIVERY_ALERTS_SQL),
    "ratings_latest": (quality.run_ratings_latest, None),
    # Order metrics
    "items_ordered": (orders.run_items_ordered, orders.ITEMS_ORDERED_SQL),
    "unique_orders": (orders.run_unique_orders, orders.UNIQUE_ORDERS_SQL),
    "delivered_by_courier": (orders.run_delivered_by_courier, orders.DELIVERED_BY_COURIER_SQL),
    "delivered_by_product": (orders.run_delivered_by_product, orders.DELIVERED_BY_PRODUCT_SQL),
    "customer_product_mix": (orders.run_customer_product_mix, orders.CUSTOMER_PRODUCT_MIX_SQL),
    "items_per_delivered_order": (orders.run_items_per_delivered_order, orders.ITEMS_PER_DELIVERED_ORDER_SQL),
    "changes_by_customer": (orders.run_changes_by_customer, orders.CHANGES_BY_CUSTOMER_SQL),
    "both_modifiers": (orders.run_both_modifiers, orders.BOTH_MODIFIERS_SQL),
    "volume_by_hour": (orders.run_volume_by_hour, orders.VOLUME_BY_HOUR_SQL),
    "volume_by_weekday": (orders.run_volume_by_weekday, orders.VOLUME_BY_WEEKDAY_SQL),
    # Courier and delivery metrics
    "weekly_signups": (couriers.run_weekly_signups, couriers.WEEKLY_SIGNUPS_SQL),
    "pickup_time_by_courier": (couriers.run_pickup_time_by_courier, couriers.PICKUP_TIME_BY_COURIER_SQL),
    "prep_time_by_order_size": (couriers.run_prep_time_by_order_size, couriers.PREP_TIME_BY_ORDER_SIZE_SQL),
    "distance_by_customer": (couriers.run_distance_by_customer, couriers.DISTANCE_BY_CUSTOMER_SQL),
    "distance_by_customer_per_order": (couriers.run_distance_by_customer_per_order,
                                       couriers.DISTANCE_BY_CUSTOMER_PER_ORDER_SQL),
    "duration_range": (couriers.run_duration_range, couriers.DURATION_RANGE_SQL),
    "delivery_speed": (couriers.run_delivery_speed, couriers.DELIVERY_SPEED_SQL),
    "courier_success_rate": (couriers.run_courier_success_rate, couriers.COURIER_SUCCESS_RATE_SQL),
    "delivery_summary": (couriers.run_delivery_summary, couriers.DELIVERY_SUMMARY_SQL),
    "cancellation_reasons": (couriers.run_cancellation_reasons, couriers.CANCELLATION_REASONS_SQL),
    "courier_rating_summary": (couriers.run_courier_rating_summary, couriers.COURIER_RATING_SUMMARY_SQL),
    "pickup_elapsed_by_courier": (couriers.run_pickup_elapsed_by_courier, couriers.PICKUP_ELAPSED_BY_COURIER_SQL),
    "courier_pay_by_courier": (couriers.run_courier_pay_by_courier, couriers.COURIER_PAY_BY_COURIER_SQL),
    "approx_duration_quantiles": (couriers.run_approx_duration_quantiles, None),
    "hourly_delivery_performance": (couriers.run_hourly_delivery_performance,
                                    couriers.HOURLY_DELIVERY_PERFORMANCE_SQL),
    "courier_daily_activity": (couriers.run_courier_daily_activity, couriers.COURIER_DAILY_ACTIVITY_SQL),
    "courier_weekly_scorecard": (couriers.run_courier_weekly_scorecard, couriers.COURIER_WEEKLY_SCORECARD_SQL),
    # Ingredients
    "shared_ingredients": (ingredients.run_shared_ingredients, ingredients.SHARED_INGREDIENTS_SQL),
    "standard_ingredients": (ingredients.run_standard_ingredients, ingredients.STANDARD_INGREDIENTS_SQL),
    "top_extra": (ingredients.run_top_extra, ingredients.TOP_EXTRA_SQL),
    "top_exclusion": (ingredients.run_top_exclusion, ingredients.TOP_EXCLUSION_SQL),
    "line_labels": (ingredients.run_line_labels, ingredients.LINE_LABELS_SQL),
    "ingredient_lists": (ingredients.run_ingredient_lists, ingredients.INGREDIENT_LISTS_SQL),
    "ingredient_usage": (ingredients.run_ingredient_usage, ingredients.INGREDIENT_USAGE_SQL),
    "ingredient_usage_per_line": (ingredients.run_ingredient_usage_per_line,
                                  ingredients.INGREDIENT_USAGE_PER_LINE_SQL),
    "ingredient_weekly_usage": (ingredients.run_ingredient_weekly_usage, ingredients.INGREDIENT_WEEKLY_USAGE_SQL),
    "modifier_counts": (ingredients.run_modifier_counts, ingredients.MODIFIER_COUNTS_SQL),
    "unknown_ingredient_refs": (ingredients.run_unknown_ingredient_refs, ingredients.UNKNOWN_INGREDIENT_REFS_SQL),
    # Pricing and business summaries
    "revenue": (pricing.run_revenue, pricing.REVENUE_SQL),
    "revenue_with_extras": (pricing.run_revenue_with_extras, pricing.REVENUE_WITH_EXTRAS_SQL),
    "revenue_per_line": (pricing.run_revenue_per_line, pricing.REVENUE_PER_LINE_SQL),
    "net_revenue": (pricing.run_net_revenue, pricing.NET_REVENUE_SQL),
    "revenue_by_product": (pricing.run_revenue_by_product, pricing.REVENUE_BY_PRODUCT_SQL),
    "revenue_by_day": (pricing.run_revenue_by_day, pricing.REVENUE_BY_DAY_SQL),
    "order_size_distribution": (pricing.run_order_size_distribution, pricing.ORDER_SIZE_DISTRIBUTION_SQL),
    "daily_order_kpis": (pricing.run_daily_order_kpis, pricing.DAILY_ORDER_KPIS_SQL),
    "customer_order_summary": (pricing.run_customer_order_summary, pricing.CUSTOMER_ORDER_SUMMARY_SQL),
    "customer_top_product": (pricing.run_customer_top_product, pricing.CUSTOMER_TOP_PRODUCT_SQL),
    "approx_customers_by_month": (pricing.run_approx_customers_by_month, None),
    # Orders, money and sign-ups counted once
    "build_order_table": (accounts.run_build_order_table, accounts.BUILD_ORDER_TABLE_SQL),
    "delivery_summary_with_rating": (accounts.run_delivery_summary_with_rating,
                                     accounts.DELIVERY_SUMMARY_WITH_RATING_SQL),
    "net_revenue_per_order": (accounts.run_net_revenue_per_order, accounts.NET_REVENUE_PER_ORDER_SQL),
    "revenue_at_list_prices": (accounts.run_revenue_at_list_prices, accounts.REVENUE_AT_LIST_PRICES_SQL),
    "signups_from_start_date": (accounts.run_signups_from_start_date, accounts.SIGNUPS_FROM_START_DATE_SQL),
    # Customers and their baskets
    "customer_retention": (customers.run_customer_retention, customers.CUSTOMER_RETENTION_SQL),
    "products_ordered_together": (customers.run_products_ordered_together, customers.PRODUCTS_ORDERED_TOGETHER_SQL),
    "excluded_share_by_recipe": (customers.run_excluded_share_by_recipe, customers.EXCLUDED_SHARE_BY_RECIPE_SQL),
    "changes_made_together": (customers.run_changes_made_together, None),
    "active_customers": (activity.run_active_customers, None),
    "customer_sessions": (activity.run_customer_sessions, activity.CUSTOMER_SESSIONS_SQL),
    "suggest_products": (suggestions.run_suggest_products, suggestions.SUGGEST_PRODUCTS_SQL),
    "time_to_next_order": (activity.run_time_to_next_order, activity.TIME_TO_NEXT_ORDER_SQL),
    # Sales at every level, and what to expect
    "revenue_subtotals": (sales_reports.run_revenue_subtotals, sales_reports.REVENUE_SUBTOTALS_SQL),
    "morning_report_corrections": (sales_reports.run_morning_report_corrections, sales_reports.MORNING_REPORT_CORRECTIONS_SQL),
    "price_change_effect": (sales_reports.run_price_change_effect, sales_reports.PRICE_CHANGE_EFFECT_SQL),
    "forecast_hourly_items": (demand.run_forecast_hourly_items, None),
    # Time in deliveries
    "courier_success_change": (delivery_times.run_courier_success_change, delivery_times.COURIER_SUCCESS_CHANGE_SQL),
    "courier_peak_load": (delivery_times.run_courier_peak_load, delivery_times.COURIER_PEAK_LOAD_SQL),
    "courier_speed_trend": (delivery_times.run_courier_speed_trend, delivery_times.COURIER_SPEED_TREND_SQL),
    "predict_delivery_minutes": (delivery_times.run_predict_delivery_minutes, None),
    "late_arrival_report": (delivery_times.run_late_arrival_report, delivery_times.LATE_ARRIVAL_REPORT_SQL),
    # Data quality
    "orders_without_delivery": (quality.run_orders_without_delivery, quality.ORDERS_WITHOUT_DELIVERY_SQL),
    "deliveries_without_lines": (quality.run_deliveries_without_lines, quality.DELIVERIES_WITHOUT_LINES_SQL),
    "unknown_product_lines": (quality.run_unknown_product_lines, quality.UNKNOWN_PRODUCT_LINES_SQL),
    "unregistered_couriers": (quality.run_unregistered_couriers, quality.UNREGISTERED_COURIERS_SQL),
    "pickup_before_order": (quality.run_pickup_before_order, quality.PICKUP_BEFORE_ORDER_SQL),
    "repeated_rows": (quality.run_repeated_rows, quality.REPEATED_ROWS_SQL),
    "conflicting_ratings": (quality.run_conflicting_ratings, quality.CONFLICTING_RATINGS_SQL),
    "ratings_without_delivery": (quality.run_ratings_without_delivery, quality.RATINGS_WITHOUT_DELIVERY_SQL),
}

JOBS.update(sql_operators.JOBS)
