"""Model each campaign's lead lifecycle as an absorbing Markov chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmark.functions.events import REPLY, STATE_BY_EVENT_TYPE, STATES
from reachmark.operators.journeys import EVENT_ORDER, state_events
from reachmark.operators.ordered import with_next

_END_STATE = 0
_STATES = dict(enumerate(STATES, start=1))
_REPLIED = STATES.index(STATE_BY_EVENT_TYPE[REPLY]) + 1
_TRANSIENT_STATES = [state for state in _STATES if state != _REPLIED]


def estimate_reply_probabilities(fact: DataFrame, leads: DataFrame) -> DataFrame:
    """Return the ``visits`` and the probability of an eventual reply for each campaign and state.

    Transitions are estimated from the campaign's leads, and the chain ends after a lead's last event.
    """
    partition_cols = ["lead_id", "campaign_sk"]
    events = state_events(fact, leads).select(*partition_cols, "state", *EVENT_ORDER)
    transitions = (
        with_next(events, "next_state", "state", partition_cols, EVENT_ORDER)
        .fillna(_END_STATE, ["next_state"])
        .groupBy("campaign_sk", "state", "next_state")
        .count()
    )
    visit_exprs = [
        f"sum(IF(state = {state}, count, 0)) AS visits_{state}" for state in _STATES
    ]
    transition_exprs = [
        f"sum(IF(state = {source} AND next_state = {target}, count, 0D)) AS {_transition_column_name(source, target)}"
        for source in _TRANSIENT_STATES
        for target in (_END_STATE, *_STATES)
    ]
    campaigns = transitions.groupBy("campaign_sk").agg(
        *map(F.expr, visit_exprs + transition_exprs)
    )

    targets = [_END_STATE, *_STATES]
    for state in _TRANSIENT_STATES:
        targets.remove(state)
        campaigns = _eliminate_state(campaigns, state, targets)

    def build_probability_sql(state: int) -> str:
        replied = _transition_column_name(state, _REPLIED)
        ended = _transition_column_name(state, _END_STATE)
        return (
            "1D" if state == _REPLIED else f"try_divide({replied}, {replied} + {ended})"
        )

    stack_args = ", ".join(
        f"'{name}', visits_{idx}, {build_probability_sql(idx)}"
        for idx, name in _STATES.items()
    )
    return campaigns.selectExpr(
        "campaign_sk",
        f"stack({len(_STATES)}, {stack_args}) AS (lead_state, visits, reply_chance)",
    ).where("visits > 0")


def _transition_column_name(source: int, target: int) -> str:
    return f"flow_{source}_{target}"


def _eliminate_state(campaigns: DataFrame, state: int, targets: list[int]) -> DataFrame:
    """Redirect transitions into ``state`` to ``targets``, in proportion to its outgoing transitions.

    This is Gaussian elimination without subtraction, so a zero reply probability stays exactly 0.
    """
    outgoing_total = " + ".join(
        _transition_column_name(state, target) for target in targets
    )
    updated_cols = {}
    for target in targets:
        probability = f"coalesce(try_divide({_transition_column_name(state, target)}, {outgoing_total}), 0)"
        for source in _TRANSIENT_STATES:
            if source != state:
                expr = f"{_transition_column_name(source, target)} + {_transition_column_name(source, state)} * {probability}"
                updated_cols[_transition_column_name(source, target)] = F.expr(expr)
    return campaigns.withColumns(updated_cols)
