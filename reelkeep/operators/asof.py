"""As-of (point-in-time) join of events to the state in effect at event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.operators.ordered import OrderedGroups


def join_as_of(
    events: DataFrame,
    states: DataFrame,
    key: str,
    *,
    event_order: tuple[str, str],
    state_order: tuple[str, str],
    columns: Sequence[str],
) -> DataFrame:
    """Add to each event the `columns` of its key's latest state at or before the event time.

    `event_order` and `state_order` each name a time column and an id column; ties between states
    go to the highest id. The added columns are null if the event has a null time or no prior state.
    Both tables are unioned into one timeline per key, so an event never matches multiple states.
    """
    event_time, event_id = event_order
    state_time, state_id = state_order
    state_rows = states.filter(F.col(state_time).isNotNull()).select(
        key,
        F.col(state_time).alias("_time"),
        F.lit(False).alias("_is_event"),
        F.col(state_id).alias("_id"),
        F.struct(*columns).alias("_state"),
    )
    event_rows = events.withColumnsRenamed({event_time: "_time", event_id: "_id"})
    timeline = state_rows.unionByName(
        event_rows.withColumn("_is_event", F.lit(True)), allowMissingColumns=True
    )
    return (
        OrderedGroups.of(timeline, [key], ["_time", "_is_event", "_id"])
        .with_previous("_in_force", F.col("_state"))
        .rows.filter("_is_event")
        .withColumnsRenamed({"_time": event_time, "_id": event_id})
        .select(*events.columns, "_in_force.*")
    )
