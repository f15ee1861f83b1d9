"""Domain constants and row-level expressions for orders."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, month, weekday

from orderlens.functions.dates import is_weekend
from orderlens.functions.numbers import flag, ratio

AMOUNT_COLUMNS = ("quantity", "unit_price", "items_in_cart", "total_price")
CORRELATED_COLUMNS = (*AMOUNT_COLUMNS, "cart_fill_ratio", "customer_order_count")
SCALED_COLUMNS = (*CORRELATED_COLUMNS, "order_month", "order_day_of_week")
CHECKOUT_FEATURES = (
    "order_month",
    "order_day_of_week",
    "is_weekend_order",
    "coupon_used",
    "cart_fill_ratio",
)
ORDER_FLAGS = ("is_weekend_order", "coupon_used", "is_repeat_customer")
OUTLIER_FLAGS = tuple(f"{name}_was_outlier" for name in AMOUNT_COLUMNS)
CATEGORICAL_COLUMNS = ("product", "payment_method", "order_status", "referral_source")
ENCODED_COLUMNS = (*CATEGORICAL_COLUMNS, "coupon_code")

LABEL = "is_fraud"
# Order statuses used as a proxy for fraud, and the placeholder code for orders without a coupon.
PROBLEM_STATUSES = ("Returned", "Cancelled")
NO_COUPON = "NoCoupon"
RATIO_DIGITS = 3


def problem_label(statuses: Sequence[str] = PROBLEM_STATUSES) -> Column:
    """Return 1 if the order status exactly matches one of ``statuses``, otherwise 0."""
    return flag(col("order_status").isin(*statuses))


def coupon_used() -> Column:
    """Return 1 if the coupon code is non-null, even if it is empty. Compute this before filling null codes."""
    return flag(isnotnull("coupon_code"))


def coupon_or_default() -> Column:
    """Return the coupon code, filling nulls with ``NO_COUPON``."""
    return coalesce("coupon_code", lit(NO_COUPON))


def checkout_features() -> dict[str, Column]:
    """Return the expressions for ``CHECKOUT_FEATURES``. Days of the week are numbered from Monday = 0."""
    return {
        "order_month": month("order_date"),
        "order_day_of_week": weekday("order_date"),
        "is_weekend_order": flag(is_weekend("order_date")),
        "coupon_used": coupon_used(),
        "cart_fill_ratio": ratio("quantity", "items_in_cart", RATIO_DIGITS),
    }
