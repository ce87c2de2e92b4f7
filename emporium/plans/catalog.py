"""Every analysis by name, for callers that choose analyses at run time (report refreshes,
command-line runs and the test suite)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from emporium.plans import (alerts, audit, baskets, basics, categories, customers, delivery, enrich, forecasts, growth_drivers,
                            outliers, payments, primitives, products, propensity, recommendations, review_words, sales, sellers, suspicious)

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "table_shapes": basics.table_shapes,
    "payment_rollup": basics.payment_rollup,
    "review_rollup": basics.review_rollup,
    "order_item_fact": enrich.order_item_fact,
    "fact_summary": enrich.fact_summary,
    "purchase_time_features": enrich.purchase_time_features,
    "purchase_time_span": basics.purchase_time_span,
    "geolocation_city_centroids": basics.geolocation_city_centroids,
    "order_status_mix": basics.order_status_mix,
    "monthly_item_trend": sales.monthly_item_trend,
    "orders_by_weekday": sales.orders_by_weekday,
    "monthly_gmv": sales.monthly_gmv,
    "yearly_comparison": sales.yearly_comparison,
    "gmv_trend_summary": sales.gmv_trend_summary,
    "gmv_yoy_growth": sales.gmv_yoy_growth,
    "gmv_growth_breakdown": sales.gmv_growth_breakdown,
    "period_kpis": sales.period_kpis,
    "orders_by_hour": sales.orders_by_hour,
    "weekday_vs_weekend": sales.weekday_vs_weekend,
    "state_sales": sales.state_sales,
    "city_sales_geo": sales.city_sales_geo,
    "category_pareto": categories.category_pareto,
    "category_mom_growth": categories.category_mom_growth,
    "category_rating_sales": categories.category_rating_sales,
    "category_rating_sales_per_order": categories.category_rating_sales_per_order,
    "category_stars": categories.category_stars,
    "category_share_trend": categories.category_share_trend,
    "category_abc": categories.category_abc,
    "category_concentration": categories.category_concentration,
    "rating_sales_correlation": categories.rating_sales_correlation,
    "niche_categories": categories.niche_categories,
    "category_competition": categories.category_competition,
    "category_freight_share": categories.category_freight_share,
    "rfm_scores": customers.rfm_scores,
    "rfm_segments": customers.rfm_segments,
    "buyer_cohorts": customers.buyer_cohorts,
    "cohort_retention": customers.cohort_retention,
    "order_sequence": customers.order_sequence,
    "repurchase_funnel": customers.repurchase_funnel,
    "funnel_by_cohort": customers.funnel_by_cohort,
    "purchase_frequency_mix": customers.purchase_frequency_mix,
    "repeat_buyer_gmv": customers.repeat_buyer_gmv,
    "monthly_buyers_approx": customers.monthly_buyers_approx,
    "rfm_scores_approx": customers.rfm_scores_approx,
    "payment_mix_by_year": payments.payment_mix_by_year,
    "installment_mix": payments.installment_mix,
    "payment_pivot": payments.payment_pivot,
    "delivery_timeliness": delivery.delivery_timeliness,
    "delay_vs_rating": delivery.delay_vs_rating,
    "state_delivery_timeliness": delivery.state_delivery_timeliness,
    "category_delivery_delay": delivery.category_delivery_delay,
    "freight_by_weight_band": delivery.freight_by_weight_band,
    "freight_by_distance_band": delivery.freight_by_distance_band,
    "order_amount_quartiles": outliers.order_amount_quartiles,
    "order_outliers": outliers.order_outliers,
    "order_outliers_as_written": outliers.order_outliers_as_written,
    "orders_without_outliers": outliers.orders_without_outliers,
    "order_amount_quartiles_approx": outliers.order_amount_quartiles_approx,
    "seller_benchmark": sellers.seller_benchmark,
    "seller_benchmark_mean_filled": sellers.seller_benchmark_mean_filled,
    "seller_concentration": sellers.seller_concentration,
    "seller_quadrants": sellers.seller_quadrants,
    "seller_price_benchmark": sellers.seller_price_benchmark,
    "monthly_seller_activity": sellers.monthly_seller_activity,
    "seller_customer_flows": sellers.seller_customer_flows,
    "audit_marketplace_tables": audit.audit_marketplace_tables,
    "buyer_profile": customers.buyer_profile,
    "repurchase_propensity": propensity.repurchase_propensity,
    "returning_gmv_forecast": forecasts.returning_gmv_forecast,
    "category_growth_drivers": growth_drivers.category_growth_drivers,
    "categories_bought_together": baskets.categories_bought_together,
    "suspicious_orders": suspicious.suspicious_orders,
    "seller_service_scorecard": sellers.seller_service_scorecard,
    "complaint_words": review_words.complaint_words,
    "daily_sales_alerts": alerts.daily_sales_alerts,
    "price_elasticity": products.price_elasticity,
    "product_sales_gaps": products.product_sales_gaps,
    "product_demand_forecast": forecasts.product_demand_forecast,
    "product_recommendations": recommendations.product_recommendations,
    "late_delivery_risk": propensity.late_delivery_risk,
    "copied_review_rings": suspicious.copied_review_rings,
    "table_scan": primitives.table_scan,
    "project_alias": primitives.project_alias,
    "filter_equal": primitives.filter_equal,
    "filter_in_list": primitives.filter_in_list,
    "filter_compare_and": primitives.filter_compare_and,
    "filter_or": primitives.filter_or,
    "filter_having": primitives.filter_having,
    "case_when": primitives.case_when,
    "cte_subquery": primitives.cte_subquery,
    "join_inner": primitives.join_inner,
    "join_snowflake": primitives.join_snowflake,
    "join_left_expand": primitives.join_left_expand,
    "join_left_lookup": primitives.join_left_lookup,
    "join_preaggregated": primitives.join_preaggregated,
    "join_back_to_detail": primitives.join_back_to_detail,
    "join_aggregates": primitives.join_aggregates,
    "join_cross_scalar": primitives.join_cross_scalar,
    "agg_group_keys": primitives.agg_group_keys,
    "agg_sum": primitives.agg_sum,
    "agg_avg": primitives.agg_avg,
    "agg_count": primitives.agg_count,
    "agg_count_distinct": primitives.agg_count_distinct,
    "agg_min_max": primitives.agg_min_max,
    "agg_conditional_flag": primitives.agg_conditional_flag,
    "agg_ratio": primitives.agg_ratio,
    "win_grand_total": primitives.win_grand_total,
    "win_running_sum": primitives.win_running_sum,
    "win_row_number_global": primitives.win_row_number_global,
    "win_ntile": primitives.win_ntile,
    "win_lag": primitives.win_lag,
    "win_partition_aggregate": primitives.win_partition_aggregate,
    "sort_multi_key": primitives.sort_multi_key,
    "top_k": primitives.top_k,
    "top_k_per_group": primitives.top_k_per_group,
    "sort_by_list": primitives.sort_by_list,
    "union_all": primitives.union_all,
    "fn_parse_timestamp": primitives.fn_parse_timestamp,
    "fn_datediff": primitives.fn_datediff,
    "fn_round": primitives.fn_round,
    "fn_nullif": primitives.fn_nullif,
    "fn_coalesce": primitives.fn_coalesce,
    "fn_arithmetic": primitives.fn_arithmetic,
    "calendar_labels": primitives.calendar_labels,
}
