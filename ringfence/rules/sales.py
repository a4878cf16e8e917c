"""Rules for identifying sales and attributing them to a channel and program."""

from datetime import date

from ringfence.functions.matching import (
    Contains,
    Equals,
    Labels,
    Matcher,
    IsNull,
    StartsWith,
)

PRODUCTION = "P"
TEST_BUYER = Contains("teste")

# Product types.
PROGRAM = "P"
COURSE = "C"

# The daily report has a fixed start date; recent sales use a lookback window in months.
REPORT_SINCE = date(2026, 3, 1)
RECENT_MONTHS = 3

# This seller's orders are excluded from recent sales.
INTERNAL_SELLER = "123"
# Like web orders, this seller's orders have UTC timestamps. All others use local time.
UTC_SELLER = "8000"

WEB = "eCommerce"
REPRESENTATIVES = "Representantes"
INBOUND = "Receptivo"
RENEWAL = "Renovacao"
CALL_CENTER = "Call Center"


def _build_channel_labels(inbound: Matcher) -> Labels:
    return Labels(
        (
            (IsNull(), WEB),
            (StartsWith("8"), REPRESENTATIVES),
            (inbound, INBOUND),
            (StartsWith("R"), RENEWAL),
        ),
        default=CALL_CENTER,
    )


# Sales channel by seller code. Reports and order lines differ on which sellers are inbound.
REPORT_CHANNEL = _build_channel_labels(Equals("9186", "9323", "9325", "9326"))
LINE_CHANNEL = _build_channel_labels(StartsWith("90", "93"))

# Maps non-standard checkout program codes to the standard ones.
STANDARD_PROGRAM = Labels.exact(
    {
        "PROENDÓCRINO": "PROENDOCRINO",
        "PROENF-URG": "PROENF/URG",
        "PROFISIO/NEURO": "PROFISIO/NEF",
        "PROFISIO/TRAUMA": "PROFISIO/TO",
        "PROMEVET": "PROMEVET/PA",
        "PROTERAPÊUTICA": "PROTERAPEUTICA",
        "PROURGEM": "PROURGEN",
        "PRO-UROLOGIA": "PROUROLOGIA",
    },
    keep_others=True,
)

# A subscription with fewer months left than this is due for renewal; with more it is active.
RENEWAL_MONTHS = 2
# A settled payment is current if it was due at most this many days ago and is not for a course.
CURRENT_PAYMENT_DAYS = 60
COURSE_PAYMENT = "curso"
LEGACY_CODE_LENGTH = 9
