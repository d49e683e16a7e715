"""Domain constants: values stored in tables and labels used in reports."""

from decimal import Decimal

# Order states.
IN_PROGRESS = ("NEW", "PENDING", "ON_WAY")
FINISHED = "END"
CANCELLED = "CANCEL"

# Values of the `hot` and `vegan` product flags.
FLAG_SET = "1"
FLAG_CLEAR = "0"

# Category ids.
PIZZA_ID = 1
DESSERT_ID = 2
DRINK_ID = 3
ROLL_ID = 4

# Search terms for category names: "pizza", its stem, "dessert" and the stem of "drinks".
PIZZA = "пицца"
PIZZA_STEM = "пицц"
DESSERT = "десерт"
DRINK_STEM = "напит"

# The job title "courier".
COURIER = "Курьер"

# Report labels: manager, chief, no area, unassigned, house and apartment.
MANAGER_SUFFIX = " (начальник)"
CHIEF = "шеф"
NO_AREA = "нет"
UNASSIGNED = "не назначен"
HOUSE_PREFIX = ", дом "
APARTMENT_PREFIX = " кв "

# Delivery status labels: undelivered, late and on time.
UNDELIVERED = "не доставлен"
LATE = "с опозданием"
ON_TIME = "вовремя"

# Seasons, as month numbers.
SUMMER_MONTHS = (6, 7, 8)
LATE_SUMMER_MONTHS = (8, 9)
EARLY_AUTUMN_MONTHS = (9, 10)

# Pricing rules: multipliers for the late-delivery discount and the dessert markup, and amount
# thresholds for large orders and large order lines.
LATE_DISCOUNT_FACTOR = Decimal("0.85")
DESSERT_MARKUP_FACTOR = Decimal("1.05")
LARGE_ORDER_THRESHOLD = Decimal("5000")
LARGE_LINE_THRESHOLD = Decimal("3000")
