"""Declared schemas of the CRM source extracts.

Every job reads its inputs through these schemas, so a changed extract fails
at read time instead of silently producing nulls or re-typed columns.
Money is DECIMAL(18,2); timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MEMBERS = _schema(
    ("member_id", LongType()),
    ("gender", StringType()),
    ("birth_date", DateType()),
    ("region", StringType()),
    ("household_type", IntegerType()),
    ("status", StringType()),
    ("created_at", TimestampNTZType()),
)

INVOICES = _schema(
    ("invoice_id", LongType()),
    ("member_id", LongType()),
    ("billed_amount", MONEY),
    ("created_at", TimestampNTZType()),
    ("loaded_at", TimestampNTZType()),
)

SUBSCRIPTION_PERIODS = _schema(
    ("subscription_id", LongType()),
    ("member_id", LongType()),
    ("product_id", LongType()),
    ("status", StringType()),
    ("started_at", TimestampNTZType()),
    ("end_at", TimestampNTZType()),
    ("reason_code", StringType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("product_type", StringType()),
    ("product_category", StringType()),
    ("price", IntegerType()),
)

PLAN_LIMITS = _schema(
    ("product_name", StringType()),
    ("limit_mb", IntegerType()),
)

FEATURE_CONSULTATION = _schema(
    ("member_id", LongType()),
    ("feature_base_date", DateType()),
    ("total_consult_count", IntegerType()),
    ("last_7d_consult_count", IntegerType()),
    ("last_30d_consult_count", IntegerType()),
    ("avg_monthly_consult_count", DoubleType()),
    ("last_consult_date", DateType()),
    ("night_consult_count", IntegerType()),
    ("weekend_consult_count", IntegerType()),
    ("top_consult_category", IntegerType()),
    ("total_complaint_count", IntegerType()),
    ("last_consult_days_ago", IntegerType()),
)

FEATURE_MONETARY = _schema(
    ("member_id", LongType()),
    ("feature_base_date", DateType()),
    ("total_revenue", MONEY),
    ("last_payment_amount", MONEY),
    ("avg_monthly_bill", MONEY),
    ("last_payment_date", DateType()),
    ("payment_count_6m", IntegerType()),
    ("monthly_revenue", MONEY),
    ("payment_delay_count", IntegerType()),
    ("prev_monthly_revenue", MONEY),
    ("is_vip_prev_month", StringType()),
    ("avg_order_val", MONEY),
    ("purchase_cycle", DoubleType()),
)

FEATURE_LIFECYCLE = _schema(
    ("member_id", LongType()),
    ("feature_base_date", DateType()),
    ("member_lifetime_days", IntegerType()),
    ("days_since_last_activity", IntegerType()),
    ("contract_end_days_left", IntegerType()),
    ("is_dormant_flag", StringType()),
    ("is_new_customer_flag", StringType()),
    ("is_terminated_flag", StringType()),
    ("signup_date", DateType()),
)

FEATURE_USAGE = _schema(
    ("member_id", LongType()),
    ("feature_base_date", DateType()),
    ("total_usage_amount", DoubleType()),
    ("avg_daily_usage", DoubleType()),
    ("max_usage_amount", DoubleType()),
    ("usage_peak_hour", IntegerType()),
    ("premium_service_count", IntegerType()),
    ("last_activity_date", DateType()),
    ("usage_active_days_30d", IntegerType()),
)

ADVICE = _schema(
    ("advice_id", LongType()),
    ("member_id", LongType()),
    ("category_id", IntegerType()),
    ("promotion_id", IntegerType()),
    ("direction", StringType()),
    ("advice_content", StringType()),
    ("satisfaction_score", IntegerType()),
    ("created_at", TimestampNTZType()),
)

CONSULT_CATEGORIES = _schema(
    ("category_id", IntegerType()),
    ("category_name", StringType()),
)

PROMOTIONS = _schema(
    ("promotion_id", IntegerType()),
    ("promotion_name", StringType()),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "members": MEMBERS,
    "invoices": INVOICES,
    "subscription_periods": SUBSCRIPTION_PERIODS,
    "products": PRODUCTS,
    "plan_limits": PLAN_LIMITS,
    "feature_consultation": FEATURE_CONSULTATION,
    "feature_monetary": FEATURE_MONETARY,
    "feature_lifecycle": FEATURE_LIFECYCLE,
    "feature_usage": FEATURE_USAGE,
    "advice": ADVICE,
    "consult_categories": CONSULT_CATEGORIES,
    "promotions": PROMOTIONS,
}

# Dimension tables: fixed size, small enough to broadcast once their row count is checked.
DIMENSIONS = ("products", "plan_limits", "consult_categories", "promotions")
