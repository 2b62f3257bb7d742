"""Business rule constants."""

from decimal import Decimal

# Orders missing a value in any of these columns are dropped.
REQUIRED_ORDER_COLUMNS = ("order_id", "order_ts", "customer_id")

# Missing values in these columns are imputed with UNKNOWN.
IMPUTED_ORDER_COLUMNS = ("region", "payment_method")
UNKNOWN = "Unknown"

# Discounts are fractions, clamped to the allowed range. Values above
# INVALID_DISCOUNT are more likely data entry errors than real discounts.
MIN_DISCOUNT = Decimal("0.00")
MAX_DISCOUNT = Decimal("0.30")
INVALID_DISCOUNT = Decimal("0.50")

# Expected values and ranges in the source data.
REGIONS = ("North", "South", "East", "West")
PAYMENT_METHODS = ("Card", "Wallet", "Cash")
ORDER_STATUSES = ("Completed", "Cancelled", "Returned")
LOST_STATUSES = ("Cancelled", "Returned")
CURRENCY = "EUR"
MIN_LINES_PER_ORDER = 1
MAX_LINES_PER_ORDER = 6

# Sentinel order id used on orphan order lines.
PLACEHOLDER_ORDER_ID = "ORD-99999999"

# Top-N limits for rankings.
TOP_PRODUCT_RANKS = 10
TOP_MONTHS = 5
