"""Every report job against its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import rows_of_duck, rows_of_spark, same_rows
from visitlens.plans import feature_tables, model_studies, products, quality, traffic

CASES = {
    "conversion_rate": (traffic.conversion_rate, traffic.CONVERSION_RATE_SQL),
    "top_products": (products.top_products, products.TOP_PRODUCTS_SQL),
    "return_buyer_labels": (traffic.return_buyer_labels_job, traffic.RETURN_BUYER_LABELS_SQL),
    "return_buyer_counts": (traffic.return_buyer_counts_job, traffic.RETURN_BUYER_COUNTS_SQL),
    "longest_first_visits": (feature_tables.longest_first_visits, feature_tables.LONGEST_FIRST_VISITS_SQL),
    "return_buyer_rate": (traffic.return_buyer_rate, traffic.RETURN_BUYER_RATE_SQL),
    "checkout_progress": (products.checkout_progress_job, products.CHECKOUT_PROGRESS_SQL),
    "features_basic": (feature_tables.features_basic, feature_tables.FEATURES_BASIC_SQL),
    "features_extended": (feature_tables.features_extended, feature_tables.FEATURES_EXTENDED_SQL),
    "features_scoring": (feature_tables.features_scoring, feature_tables.FEATURES_SCORING_SQL),
    "temporal_split": (feature_tables.temporal_split, feature_tables.TEMPORAL_SPLIT_SQL),
    "unnest_hits": (products.unnest_hits_job, products.UNNEST_HITS_SQL),
    "unnest_products": (products.unnest_products_job, products.UNNEST_PRODUCTS_SQL),
    "session_id_collisions": (quality.session_id_collisions, quality.SESSION_ID_COLLISIONS_SQL),
    "conversion_by_channel": (traffic.conversion_by_channel, traffic.CONVERSION_BY_CHANNEL_SQL),
    "conversion_by_device_country": (traffic.conversion_by_device_country,
                                     traffic.CONVERSION_BY_DEVICE_COUNTRY_SQL),
    "daily_sessions_summary": (traffic.daily_sessions_summary, traffic.DAILY_SESSIONS_SUMMARY_SQL),
    "checkout_funnel": (products.checkout_funnel, products.CHECKOUT_FUNNEL_SQL),
    "product_category_revenue": (products.product_category_revenue, products.PRODUCT_CATEGORY_REVENUE_SQL),
    "top_visitors_by_sessions": (traffic.top_visitors_by_sessions, traffic.TOP_VISITORS_BY_SESSIONS_SQL),
    "first_visit_profile_by_label": (traffic.first_visit_profile_by_label,
                                     traffic.FIRST_VISIT_PROFILE_BY_LABEL_SQL),
    "session_quality_report": (quality.session_quality_report, quality.SESSION_QUALITY_REPORT_SQL),
    "revenue_consistency_check": (quality.revenue_consistency_check, quality.REVENUE_CONSISTENCY_CHECK_SQL),
    "new_vs_returning_daily": (traffic.new_vs_returning_daily, traffic.NEW_VS_RETURNING_DAILY_SQL),
    "cohort_return_rates": (traffic.cohort_return_rates, traffic.COHORT_RETURN_RATES_SQL),
    "return_purchase_delay": (traffic.return_purchase_delay, traffic.RETURN_PURCHASE_DELAY_SQL),
    "country_revenue_top10": (traffic.country_revenue_top10, traffic.COUNTRY_REVENUE_TOP10_SQL),
    "cart_abandonment": (products.cart_abandonment, products.CART_ABANDONMENT_SQL),
    "product_view_to_purchase": (products.product_view_to_purchase, products.PRODUCT_VIEW_TO_PURCHASE_SQL),
    "landing_pages_top": (traffic.landing_pages_top, traffic.LANDING_PAGES_TOP_SQL),
    "traffic_source_mix": (traffic.traffic_source_mix, traffic.TRAFFIC_SOURCE_MIX_SQL),
    "sessions_per_visitor_histogram": (traffic.sessions_per_visitor_histogram,
                                       traffic.SESSIONS_PER_VISITOR_HISTOGRAM_SQL),
    "utc_hour_traffic": (traffic.utc_hour_traffic, traffic.UTC_HOUR_TRAFFIC_SQL),
    "campaign_performance": (traffic.campaign_performance, traffic.CAMPAIGN_PERFORMANCE_SQL),
    "keyword_normalized_counts": (traffic.keyword_normalized_counts, traffic.KEYWORD_NORMALIZED_COUNTS_SQL),
    "feature_drift": (model_studies.feature_drift, model_studies.FEATURE_DRIFT_SQL),
    "products_bought_together": (products.products_bought_together, products.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "product_name_variants": (products.product_name_variants, products.PRODUCT_NAME_VARIANTS_SQL),
}

ORDERED = {"top_products", "longest_first_visits", "country_revenue_top10", "landing_pages_top",
           "top_visitors_by_sessions"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(name, spark, sf_dir, duck):
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, sf_dir))
    want = rows_of_duck(duck, sql)
    problem = same_rows(got, want, ordered=name in ORDERED)
    assert problem is None, f"{name}: {problem}"
