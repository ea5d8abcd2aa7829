"""State machines given as a table of transitions, followed per key.

The events of one stretch of time take each state to some other state. Such a
map needs no knowledge of earlier events, and the maps of following stretches
combine. So a busy key's stretches are computed apart, and only their short
maps are put in order before every stretch is replayed from its true start.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.operators.ordered import time_bucket
from lumenflow.operators.sequences import HOUR_MS

INITIAL, MATCHED, TERMINAL = "Initial", "Matched", "Terminal"


class Machine:
    """Transitions by number of state; state 0 is where every key starts."""

    def __init__(self, transitions: Sequence[tuple[str, str, str]]):
        inner = {state for start, _, end in transitions for state in (start, end)} - {INITIAL, MATCHED, TERMINAL}
        self.states = [INITIAL, *sorted(inner)]
        number = {state: i for i, state in enumerate(self.states)}
        self.steps: dict[tuple[int, str], tuple[int, bool]] = {}
        for start, event, end in transitions:
            if start in number:
                at = number[start]
                self.steps[at, event] = (at, True) if end == MATCHED else (number.get(end, 0), False)

    def follow(self, state: int, events: Sequence[str]) -> list[tuple[int, bool]]:
        """The state after each event, and whether it matched. An event without a transition leads to the start."""
        out = []
        for event in events:
            state, matched = self.steps.get((state, event), (0, False))
            out.append((state, matched))
        return out


def track_transitions(events: DataFrame, transitions: DataFrame, key: str, ts: str, order: Sequence[str], event: str,
                      bucket_ms: int = HOUR_MS) -> DataFrame:
    """``events`` with the ``state`` of their ``key`` after each one, and whether it raised an ``alert``.

    ``transitions(state, event, next_state)`` is the definition of one
    machine, which the driver reads whole. The next state ``Matched`` raises
    an alert and leaves the state as it was; ``Terminal`` leads back to
    ``Initial``, as does an event without a transition. A key's events are
    taken by ``ts``, then by ``order``.
    """
    machine = Machine([tuple(row) for row in transitions.select("state", "event", "next_state").collect()])
    columns = [c for c in events.columns if c not in (key, ts, *order)]
    entry = F.struct(ts, *order, *columns)
    parts = events.groupBy(key, time_bucket(ts, bucket_ms).alias("_bucket")).agg(F.sort_array(F.collect_list(entry)).alias("_events"))

    def ends(batches):
        for batch in batches:
            found = [[machine.follow(state, names)[-1][0] for state in range(len(machine.states))] for names in batch.column("_names").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column("_bucket"), pa.array(found, pa.list_(pa.int32()))], [key, "_bucket", "_ends"])

    kind = events.schema[key].dataType.simpleString()
    maps = parts.select(key, "_bucket", F.col(f"_events.{event}").alias("_names")).mapInArrow(ends, f"`{key}` {kind}, _bucket long, _ends array<int>")

    def starts(batches):
        for batch in batches:
            keys, buckets, begin = [], [], []
            for name, stretches in zip(batch.column(key).to_pylist(), batch.column("_maps").to_pylist()):
                state = 0
                for stretch in stretches:
                    keys.append(name)
                    buckets.append(stretch["_bucket"])
                    begin.append(state)
                    state = stretch["_ends"][state]
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.column(key).type), pa.array(buckets, pa.int64()), pa.array(begin, pa.int32())], [key, "_bucket", "_start"])

    begun = maps.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_bucket", "_ends"))).alias("_maps")).mapInArrow(
        starts, f"`{key}` {kind}, _bucket long, _start int")
    joined = parts.join(begun, [key, "_bucket"]).select(key, "_start", "_events")

    def replay(names: pa.Array, begin: pa.Array) -> pa.Array:
        out = [[{"state": machine.states[state], "alert": matched} for state, matched in machine.follow(start, stretch)]
               for stretch, start in zip(names.to_pylist(), begin.to_pylist())]
        return pa.array(out, pa.list_(pa.struct([("state", pa.string()), ("alert", pa.bool_())])))

    replayed = F.arrow_udf(replay, "array<struct<state: string, alert: boolean>>")(F.col(f"_events.{event}"), F.col("_start"))
    each = joined.select(key, F.explode(F.arrays_zip(F.col("_events").alias("e"), replayed.alias("s"))).alias("_x"))
    return each.select(key, *[F.col(f"_x.e.{c}").alias(c) for c in (ts, *order, *columns)], "_x.s.state", "_x.s.alert")
