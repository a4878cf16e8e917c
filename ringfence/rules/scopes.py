"""Campaign, queue and time window filters for each job's input."""

from dataclasses import dataclass, replace
from datetime import date

from ringfence.functions.dates import shift_months
from ringfence.functions.matching import Contains, Equals, Matcher

# Jobs take a run date instead of reading the system clock. This is the default for named queries.
RUN_DATE = date(2026, 6, 1)


@dataclass(frozen=True)
class Scope:
    """A history table filter that combines a match on `column` with a start date.

    The start date is `months_back` months before the run date, or else `since`. If neither is set,
    there is no lower bound.
    """

    time_column: str
    column: str | None = None
    match: Matcher | None = None
    months_back: int | None = None
    since: date | None = None

    def first_day(self, as_of: date) -> date | None:
        return (
            self.since
            if self.months_back is None
            else shift_months(as_of, -self.months_back)
        )

    def starting(self, start_date: date | None) -> "Scope":
        """Return a copy that starts on `start_date`, or this scope if `start_date` is None."""
        return (
            self
            if start_date is None
            else replace(self, months_back=None, since=start_date)
        )


# Dialer campaigns used for sales, counted towards the call cap, and included in scoring.
SALES_CAMPAIGNS = Equals(1025, 1299, 1553, 1605, 1690)
CAPPED_CAMPAIGNS = Equals(1025, 1299, 1553, 1605)
SCORED_CAMPAIGNS = Equals(1025, 1553, 1605, 1690)

# Chat queues and accounts for the health programs.
HEALTH_ROUTERS = Equals("saudeativo", "saudeativo2", "saudereceptivo")
HEALTH_ACCOUNTS = Contains("saude")

CALL_CAP = Scope("start_agent_date", "campaign_id", CAPPED_CAMPAIGNS, months_back=2)
CALL_HISTORY = Scope("start_agent_date", "campaign_id", SCORED_CAMPAIGNS, months_back=6)
TICKET_HISTORY = Scope("started_date", "ticket_router", HEALTH_ROUTERS, months_back=6)
CHAT_HISTORY = Scope("started_date", "account_id", HEALTH_ACCOUNTS, months_back=6)
LAST_MONTH_CALLS = Scope("start_agent_date", months_back=1)

SALES_CALLS = Scope("start_agent_date", "campaign_id", SALES_CAMPAIGNS)
DIALER_REPORT = Scope(
    "start_agent_date", "campaign_id", SALES_CAMPAIGNS, since=date(2026, 5, 1)
)
OUTCOME_REPORT = Scope(
    "start_agent_date", "campaign_id", SALES_CAMPAIGNS, since=date(2025, 4, 1)
)

# A phone with more calls than this within the CALL_CAP scope is suppressed.
CALL_LIMIT = 10
