"""Domain enumerations and business constants for the platform."""

from decimal import Decimal

# Allowed values for the services' status, method and role columns.
ORDER_STATUSES = (
    "PLACED",
    "ACCEPTED",
    "IN_PROGRESS",
    "READY",
    "COMPLETED",
    "CANCELLED",
)
TICKET_STATUSES = ("NEW", "ACCEPTED", "IN_PROGRESS", "READY", "DELIVERED_TO_SERVICE")
BILL_STATUSES = ("PENDING", "PAID", "CANCELLED")
PAYMENT_METHODS = ("cash", "card", "upi")
USER_ROLES = ("user", "rest", "kitch")

# Kafka topics.
ORDER_TOPIC = "order.events"
BILL_TOPIC = "bill.events"
USER_TOPIC = "user.events"
MENU_TOPIC = "menu.events"
TOPICS = (ORDER_TOPIC, BILL_TOPIC, USER_TOPIC, MENU_TOPIC)

# Billing defaults.
TAX_RATE = Decimal("0.10")
DEFAULT_PAYMENT_METHOD = "cash"

# Sign-in defaults.
CODE_LENGTH = 6
CODE_LIFETIME_SECONDS = 300
SESSION_LIFETIME_SECONDS = 7200

# Maximum column lengths, in code points.
MAX_NAME_LENGTH = 255
MAX_EMAIL_LENGTH = 255
MAX_PHONE_LENGTH = 20
