"""Registry of queries and streaming jobs, looked up by name by the CLI and other callers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ringfence.models import queries as models
from ringfence.plans.compliance import queries as compliance
from ringfence.plans.contacts import queries as contacts
from ringfence.plans.enrollment import queries as enrollment
from ringfence.plans.history import queries as history
from ringfence.plans.leads import queries as leads
from ringfence.plans.reports import queries as reports
from ringfence.plans.sales import queries as sales
from ringfence.plans.uploads import queries as uploads
from ringfence.streaming.ingest import CallIngest, InFlight
from ringfence.streaming.patterns import MissedCallChats, RedialSessions
from ringfence.streaming.phones import CallCapAlerts, CallScore, LastContact
from ringfence.streaming.reports import ChannelRevenue, DialerHourly

STREAM_JOBS = {
    "call-ingest": CallIngest,
    "in-flight": InFlight,
    "dialer-hourly": DialerHourly,
    "channel-revenue": ChannelRevenue,
    "last-contact": LastContact,
    "call-score": CallScore,
    "call-cap-alerts": CallCapAlerts,
    "redial-sessions": RedialSessions,
    "missed-call-chats": MissedCallChats,
}

_MODULES = (
    leads,
    enrollment,
    history,
    reports,
    sales,
    uploads,
    compliance,
    contacts,
    models,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `queries` functions by name. Each takes a session and a data directory."""
    return {
        name: func
        for module in _MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }
