"""Keyed table maintenance: ordered index, create, update and delete changes.

``apply_changes(snapshot, changes)`` gives a new snapshot and one outcome
per change. An outcome depends on the earlier changes of the same id, but
only through running values: whether the document exists (the last change
that settled it), each field (its last assignment) and the version (a count
of effective changes). Each is a running aggregate over the changes of an id,
which meet in one task. Those of a busy id are cut into stretches of ``seq``
and spread over many tasks. Ids without changes are carried over by an
anti-join.

Outcomes (result, status): index -> updated 200 / created 201; create ->
conflict 409 / created 201; update -> not_found 404, noop 200 (nothing
changed) or updated 200; delete -> deleted 200 / not_found 404; any other
op -> invalid 400. Versions grow by one per effective change and continue
across a delete and re-creation. For that to hold over several calls, give
the snapshot a boolean column ``deleted``: deleted ids then stay as rows
with their last version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenflow.operators.ordered import running_aggregates

# A row's place among those of its id: the stretch of seq, then the number within it.
_STRETCH, _PLACE = "_stretch", "_place"
# The stretch of stored documents, before that of any change.
_STORED = -(2**62)
# So many busy ids are split at most, which keeps their table small. Any other has less than a thousandth of the changes.
_MOST_BUSY = 1000
EFFECTIVE = ("created", "updated", "deleted")


def _value_columns(snapshot: DataFrame, id_col: str) -> list[str]:
    return [c for c in snapshot.columns if c not in (id_col, "version", "deleted")]


def _touched(snapshot: DataFrame, changes: DataFrame, id_col: str, how: str) -> DataFrame:
    ids = changes.select(F.col(id_col).alias("_id")).distinct()
    return snapshot.join(ids, snapshot[id_col].eqNullSafe(ids["_id"]), how)


def _last(value: Column, where: Column) -> tuple[str, Column]:
    """The running aggregate of the latest ``value`` among the rows that ``where`` names."""
    return "max", F.when(where, F.struct(_STRETCH, _PLACE, value.alias("value")))


def document_states(snapshot: DataFrame, changes: DataFrame, id_col: str = "doc_id", seq: str = "seq",
                    carry: Sequence[str] = (), stretch: int = 65_536) -> DataFrame:
    """Every touched document as stored and after each of its changes.

    One row per change, and one with a null ``op`` per stored document:
    ``id_col``, ``seq``, ``op``, the columns ``carry`` of the change,
    ``result``, ``status``, ``was`` and ``present`` (whether the document
    exists before and after it), ``version`` and the document's values, null
    while it does not exist. Of stored rows that repeat an id the one with the
    greatest version counts. An id with more than ``stretch`` changes is busy:
    one task takes that much of its ``seq`` at a time.
    """
    counts = changes.groupBy(id_col).count().filter(F.col("count") > stretch)
    busy = F.broadcast(counts.orderBy(F.desc("count"), id_col).limit(_MOST_BUSY).select(F.col(id_col).alias("_busy")))
    if busy.isEmpty():
        return _states(snapshot, changes, id_col, seq, carry, stretch, split=False)
    part = lambda rows, how: rows.join(busy, rows[id_col].eqNullSafe(busy["_busy"]), how)
    whole = _states(snapshot, part(changes, "left_anti"), id_col, seq, carry, stretch, split=False)
    split = _states(part(snapshot, "left_semi"), part(changes, "left_semi"), id_col, seq, carry, stretch, split=True)
    return whole.unionByName(split)


def _states(snapshot: DataFrame, changes: DataFrame, id_col: str, seq: str, carry: Sequence[str], stretch: int,
            split: bool) -> DataFrame:
    """``document_states`` with the changes of an id in one task, or ``split`` by stretches."""
    values = _value_columns(snapshot, id_col)
    here = ~F.coalesce("deleted", F.lit(False)) if "deleted" in snapshot.columns else F.lit(True)
    types = {f.name: f.dataType for f in changes.schema.fields}
    stored = (_touched(snapshot, changes, id_col, "left_semi").groupBy(id_col)
              .agg(F.max(F.struct(F.col("version").cast("long").alias("_step"), here.alias("_here"), *values)).alias("_doc"))
              .select(id_col, "_doc.*", F.lit(_STORED).alias(_STRETCH),
                      *[F.lit(None).cast(types[c]).alias(c) for c in (seq, "op", "fields", *carry)]))
    new = changes.select(
        id_col, seq, "op", "fields", *carry, F.lit(None).cast("long").alias("_step"), F.lit(None).cast("boolean").alias("_here"),
        F.coalesce(F.floor(F.col(seq) / stretch).cast("long"), F.lit(_STORED + 1)).alias(_STRETCH),
        *[F.col(c).cast(snapshot.schema[c].dataType).alias(c) for c in values])
    together, bucket = ([id_col, _STRETCH], _STRETCH) if split else ([id_col], None)
    number = F.row_number().over(Window.partitionBy(*together).orderBy(_STRETCH, seq, "op", "fields", *values))
    # Split running values read their input twice, so it is stored for them.
    stored_if_split = lambda rows: rows.checkpoint() if split else rows
    rows = stored_if_split(stored.unionByName(new).withColumn(_PLACE, number))

    op, is_stored = F.col("op"), F.col(_STRETCH) == _STORED
    order = [F.col(_PLACE)]
    settled = F.when(is_stored, F.col("_here")).when(op.isin("index", "create"), True).when(op == "delete", False)
    rows = running_aggregates(rows, [id_col], order, bucket, {"_was": _last(settled, settled.isNotNull())}, exclusive=True)
    rows = rows.withColumn("was", F.coalesce("_was.value", F.lit(False))).drop("_was")
    was = F.col("was")

    def assigns(c: str) -> Column:
        named = F.coalesce(F.array_contains("fields", c), F.lit(False))
        return F.coalesce(F.when(is_stored, F.col("_here")).when(op == "index", True).when(op == "create", ~was)
                          .when(op == "update", was & named), F.lit(False))

    before = {f"_old_{i}": _last(F.col(c), assigns(c)) for i, c in enumerate(values)}
    rows = running_aggregates(rows, [id_col], order, bucket, before, exclusive=True) if values else rows
    changed = F.lit(False)
    for i, c in enumerate(values):
        changed = changed | (assigns(c) & ~F.col(c).eqNullSafe(F.col(f"_old_{i}.value")))
    result = (F.when(is_stored, F.lit(None))
              .when(op == "index", F.when(was, "updated").otherwise("created"))
              .when(op == "create", F.when(was, "conflict").otherwise("created"))
              .when(op == "update", F.when(~was, "not_found").when(changed, "updated").otherwise("noop"))
              .when(op == "delete", F.when(was, "deleted").otherwise("not_found"))
              .otherwise("invalid"))
    present = F.coalesce(settled, was)
    after = [F.when(present, F.when(assigns(c), F.col(c)).otherwise(F.col(f"_old_{i}.value"))).alias(c)
             for i, c in enumerate(values)]
    rows = rows.withColumn("result", result).select(
        id_col, seq, "op", *carry, _STRETCH, _PLACE, "result", "was", present.alias("present"), *after,
        F.when(is_stored, F.coalesce("_step", F.lit(0))).otherwise(F.col("result").isin(*EFFECTIVE).cast("long")).alias("_step"))
    rows = running_aggregates(stored_if_split(rows), [id_col], order, bucket, {"version": ("sum", "_step")})
    found = F.col("result")
    status = (F.when(found == "created", 201).when(found == "conflict", 409).when(found == "not_found", 404)
              .when(found == "invalid", 400).when(found.isNotNull(), 200))
    return rows.withColumn("status", status).drop("_step")


def apply_changes(snapshot: DataFrame, changes: DataFrame, id_col: str = "doc_id",
                  seq: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Apply ordered changes to a keyed snapshot; return (outcomes, new snapshot).

    Changes without an id belong to the document without an id. Values must
    be of types that can be ordered, which leaves out maps.
    """
    values = _value_columns(snapshot, id_col)
    states = document_states(snapshot, changes, id_col, seq)
    known = F.col("present") | (F.col("result") == "deleted")
    outcomes = states.filter(F.col(_STRETCH) != _STORED).select(
        seq, id_col, "op", "result", "status", F.when(known, F.col("version")).alias("version"))
    last = (states.groupBy(id_col).agg(F.max(F.struct(_STRETCH, _PLACE, "present", "version", *values)).alias("_doc"))
            .select(id_col, "_doc.*").withColumn("deleted", ~F.col("present")))
    kept = last.filter("present or version > 0" if "deleted" in snapshot.columns else "present")
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in snapshot.schema.fields]
    return outcomes, _touched(snapshot, changes, id_col, "left_anti").unionByName(kept.select(*columns))


def document_history(snapshot: DataFrame, changes: DataFrame, id_col: str = "doc_id", seq: str = "seq",
                     at: str = "changed_at") -> DataFrame:
    """Every state of each document with the changes that began and ended it.

    ``from_seq`` and ``from_time`` (the change's column ``at``) are null for
    documents as stored, ``to_seq`` and ``to_time`` while a state is in force.
    """
    columns = [id_col, "version", *_value_columns(snapshot, id_col)]
    states = document_states(snapshot, changes, id_col, seq, [at])
    # Read backwards, so that the running minimum is the next effective change.
    effective = F.when(F.col("result").isin(*EFFECTIVE), F.struct(_STRETCH, _PLACE, seq, at))
    ended = running_aggregates(states.withColumn("_back", -F.col(_STRETCH)), [id_col], [F.col(_PLACE).desc()], "_back",
                               {"_end": ("min", effective)}, exclusive=True)
    begins = F.col("present") & (F.col("result").isNull() | F.col("result").isin("created", "updated"))
    span = [F.col(seq).alias("from_seq"), F.col(at).alias("from_time"),
            F.col(f"_end.{seq}").alias("to_seq"), F.col(f"_end.{at}").alias("to_time")]
    untouched = _touched(snapshot, changes, id_col, "left_anti")
    if "deleted" in snapshot.columns:
        untouched = untouched.filter("deleted is not true")
    return untouched.select(*columns).unionByName(ended.filter(begins).select(*columns, *span), allowMissingColumns=True)


def documents_as_of(history: DataFrame, seq: int) -> DataFrame:
    """The documents of a history as they were after change ``seq``."""
    began = F.col("from_seq").isNull() | (F.col("from_seq") <= seq)
    return history.filter(began & (F.col("to_seq").isNull() | (F.col("to_seq") > seq))).drop(
        "from_seq", "from_time", "to_seq", "to_time")
