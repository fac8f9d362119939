"""Column expressions used across the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and reach nested fields without reading whole structs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Checkout steps encoded in hits.eCommerceAction.action_type:
# 0 none, 1 product list click, 2 product detail view, 3 add to cart,
# 4 remove from cart, 5 checkout, 6 completed purchase.
PURCHASE_ACTION = "6"
DETAIL_VIEW_ACTION = "2"
CART_ACTIONS = ("3", "5")

# Quality bands of a ROC AUC, strict lower bounds, first match wins.
QUALITY_BANDS = ((0.9, "good"), (0.8, "fair"), (0.7, "not great"))
LOWEST_BAND = "poor"


def is_return_purchase() -> Column:
    """A session that bought (transactions > 0) on a return visit (newVisits NULL)."""
    return (F.col("totals.transactions") > 0) & F.col("totals.newVisits").isNull()


def is_first_visit() -> Column:
    return F.col("totals.newVisits") == 1


def has_hits() -> Column:
    """At least one hit. Sized through one leaf so the scan still prunes the hit struct."""
    return F.coalesce(F.size("hits.eCommerceAction.action_type") > 0, F.lit(False))


def session_progress() -> Column:
    """Highest numeric checkout step among a row's hits; NULL without hits or numeric steps."""
    steps = F.col("hits.eCommerceAction.action_type").try_cast("array<bigint>")
    return F.array_max(steps)


def valid_day() -> Column:
    """A row's `date` (yyyyMMdd) as a calendar day; NULL if it names none."""
    return F.when(F.col("date").rlike(r"^\d{8}$"), F.try_to_date("date", "yyyyMMdd"))


def session_id(separator: str = "") -> Column:
    """Visitor id and visit id as one string; training uses no separator, scoring uses '-'."""
    parts = [F.col("fullVisitorId")]
    if separator:
        parts.append(F.lit(separator))
    parts.append(F.col("visitId").cast("string"))
    return F.concat(*parts)


def micros_to_units(total: Column) -> Column:
    """Money in millionths to currency units as a double."""
    return total.cast("double") / F.lit(1000000.0)


def micros_to_cents_rounded(total: Column) -> Column:
    """Money in millionths rounded half away from zero to cents, as a double.

    Rounds in exact decimal arithmetic before the one division, so the result
    does not depend on the float error of summing divided values.
    """
    exact = total.cast("decimal(20,0)")
    cents = F.when(total >= 0, F.floor((exact + 5000) / 10000)).otherwise(-F.floor((-exact + 5000) / 10000))
    return cents.cast("double") / F.lit(100.0)


def quality_band(auc: Column) -> Column:
    """'good' above 0.9, 'fair' above 0.8, 'not great' above 0.7, else 'poor' (NULL included)."""
    expr = None
    for bound, name in QUALITY_BANDS:
        expr = F.when(auc > bound, name) if expr is None else expr.when(auc > bound, name)
    return expr.otherwise(LOWEST_BAND)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def row_fingerprint(columns: list[str]) -> Column:
    """SHA-256 of the whole row as JSON: equal rows, equal fingerprints."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)
