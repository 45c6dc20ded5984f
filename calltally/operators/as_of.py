"""As-of join: match each event to the state in effect at its timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from calltally.operators.arguments import require_columns
from calltally.operators.running import running_per_key


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, time: str, version: str
) -> DataFrame:
    """Join each event to the latest state with the same ``key`` at or before the event's ``time``.

    Ties on ``time`` go to the highest ``version``. Events with no matching state, or with a null key or time,
    get nulls in the state columns.

    To avoid joining every event to all states of its key, both inputs are unioned into one timeline and the
    latest state is forward-filled.
    """
    require_columns(events, [key, time])
    require_columns(states, [key, time, version])
    state = struct(time, version, *states.drop(key, time, version).columns).alias(
        "_state"
    )
    changes = states.dropna(subset=[key, time]).select(key, time, state)
    timeline = events.unionByName(changes, allowMissingColumns=True)
    return (
        running_per_key(
            timeline, key, [time, isnull("_state")], F.max, "_state", "_held"
        )
        .filter(isnull("_state"))
        .select(
            *events.columns,
            *(
                col("_held")[name].alias(name)
                for name in states.drop(key, time).columns
            ),
        )
    )
