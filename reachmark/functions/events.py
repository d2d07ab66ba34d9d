"""Event types, lead lifecycle states, and expressions for event counts and conversion rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachmark.functions.values import ratio

# The valid event types, in lifecycle order.
INVITE = "INVITE_SENT"
ACCEPT = "INVITE_ACCEPTED"
MESSAGE = "MESSAGE_SENT"
REPLY = "REPLY_RECEIVED"
GHOST = "GHOSTED"
EVENT_TYPES = (INVITE, ACCEPT, MESSAGE, REPLY, GHOST)

# The resulting lead state and the count column name for each event type.
STATES = ("INVITED", "ACCEPTED", "MESSAGED", "REPLIED", "GHOSTED")
COUNT_COLUMNS = ("invites", "accepts", "messages", "replies", "ghosted")
STATE_BY_EVENT_TYPE = dict(zip(EVENT_TYPES, STATES))

INITIAL_STATE = "NEW"
VALID_JOURNEYS = (
    ("INVITED", "ACCEPTED", "MESSAGED", "REPLIED"),
    ("INVITED", "ACCEPTED", "MESSAGED", "GHOSTED"),
)


def is_event_type(*event_types: str) -> Column:
    """Check whether ``event_type`` is one of the given types (case- and whitespace-sensitive)."""
    return F.col("event_type").isin(*event_types)


def state_number() -> Column:
    """Return the 1-based ``STATES`` index of an event's resulting state, or 0 for unknown types."""
    return F.array_position(F.lit(list(EVENT_TYPES)), F.col("event_type")).cast("int")


def state_name(state_index: Column) -> Column:
    """Map a ``state_number`` value to its state name, preserving nulls."""
    return F.try_element_at(F.lit(list(STATES)), state_index)


def type_counts() -> list[Column]:
    """Return one count aggregate per valid event type, aliased as in ``COUNT_COLUMNS``."""
    return [
        F.count_if(is_event_type(event_type)).alias(name)
        for event_type, name in zip(EVENT_TYPES, COUNT_COLUMNS)
    ]


def conversion_rates() -> dict[str, Column]:
    """Return acceptance, reply and ghosting rate expressions over the count columns.

    Rates divide counts from the same period rather than tracking lead cohorts, so can exceed 1.
    """
    return {
        "acceptance_rate": ratio("accepts", "invites"),
        "reply_rate": ratio("replies", "messages"),
        "ghosting_rate": ratio("ghosted", "messages"),
    }
