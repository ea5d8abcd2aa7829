"""Structured Streaming jobs: continuous word counts, file sinks, batched delivery, windows.

Every job reads its input as a stream (``table_stream``), keeps its progress
in a checkpoint folder and writes to a sink that tolerates a restart:

* the file sink commits part files together with the checkpoint, so readers
  never see files of an unfinished batch;
* ``foreachBatch`` sinks write each micro-batch to a folder named by its
  batch id through a staging folder and an atomic rename, so a batch
  replayed after a failure finds its output committed and adds nothing.

``run_available`` drives a query over everything available now and stops,
which is how a scheduled (or restarted) run consumes its input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lumenflow.operators import aggregates
from lumenflow.operators.timewindows import event_time, flatten_window


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table (a folder of files, or one file) as a stream with its declared schema.

    The file stream source watches folders, so a single-file table is read
    as its parent folder filtered to that file name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p, _ = _fs(spark, path)
    if fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(str(p.getParent()))
    return reader.parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all available input from ``checkpoint``'s position, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def batch_ids(spark: SparkSession, target: str) -> list[int]:
    """The ids of the batches committed to a ``commit_batch`` target."""
    fs, p, _ = _fs(spark, target)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return [int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id=")]


def commit_batch(batch: DataFrame, target: str, batch_id: int, fmt: str = "parquet", partition_by: str | None = None) -> None:
    """Write one micro-batch as ``target/batch_id=<id>`` atomically and idempotently.

    The batch is written to a staging folder of its own and renamed into
    place. A batch id that is already committed is left as it is: a replay
    of a batch reads the same input, so its first commit stands and nothing
    is written twice. Nothing is ever deleted.
    """
    import uuid
    spark = batch.sparkSession
    final = f"{target}/batch_id={batch_id}"
    fs, final_path, jvm = _fs(spark, final)
    if fs.exists(final_path):
        return
    staging = f"{target}/_staging/batch_id={batch_id}-{uuid.uuid4().hex}"
    batch.write.format(fmt).save(staging, partitionBy=partition_by)
    fs.mkdirs(final_path.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), final_path) and not fs.exists(final_path):
        raise RuntimeError(f"could not commit batch {batch_id} to {final}")


def committed_batches(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """All committed batches of a ``commit_batch`` target, with their ``batch_id``."""
    return spark.read.format(fmt).option("basePath", target).load(f"{target}/batch_id=*")


# ------------------------------------------------------------ word counts

def streaming_word_count(stream: DataFrame, text: str, out: str, checkpoint: str) -> None:
    """Continuously updated word counts: each batch's updated counts are committed.

    The aggregation state lives in the checkpoint, so a restart resumes the
    counts without counting any row twice.
    """
    counts = aggregates.word_count(stream, text, " ")

    def commit(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, out, batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(commit), checkpoint)


def latest_counts(spark: SparkSession, out: str, key: str = "word") -> DataFrame:
    """The current count per key: its value in the newest batch that updated it."""
    batches = committed_batches(spark, out)
    return batches.groupBy(key).agg(F.max_by("cnt", "batch_id").alias("cnt"))


# -------------------------------------------------------------- file sink

def stream_to_files(stream: DataFrame, out: str, checkpoint: str, max_records_per_file: int = 100_000,
                    fmt: str = "parquet") -> None:
    """Write the stream's rows unchanged as part files under ``out``.

    A new part file starts every micro-batch (the time roll) and whenever a
    file reaches ``max_records_per_file`` (the count roll). The sink commits
    files in its metadata log together with the checkpoint, so a restart
    neither loses nor repeats rows and readers see only committed files.
    """
    writer = (stream.writeStream.format(fmt).option("path", out)
              .option("maxRecordsPerFile", max_records_per_file).outputMode("append"))
    run_available(writer, checkpoint)


# -------------------------------------------------------- batched delivery

GROUP_SIZE = 10


def with_delivery_groups(batch: DataFrame, batch_id: int, size: int = GROUP_SIZE) -> DataFrame:
    """Number rows into groups of at most ``size`` within each partition of the batch.

    ``monotonically_increasing_id`` holds the partition in its upper bits and
    the row's position in the partition in its lower 33 bits; the group id
    combines the batch id, partition and position // size.
    """
    mid = F.monotonically_increasing_id()
    part = F.shiftright(mid, 33)
    pos = mid.bitwiseAND(F.lit((1 << 33) - 1))
    group = (F.lit(batch_id).cast("long") * F.lit(1 << 40)
             + part * F.lit(1 << 24) + F.floor(pos / size).cast("long"))
    return batch.withColumn("group_id", group)


def batched_delivery(stream: DataFrame, target: str, checkpoint: str, size: int = GROUP_SIZE) -> None:
    """Deliver every row exactly once, in groups of at most ``size``, each micro-batch as a unit.

    A final short group is flushed with its micro-batch; a replayed batch
    finds its folder committed, so groups are never repeated.
    """
    def deliver(batch: DataFrame, batch_id: int) -> None:
        commit_batch(with_delivery_groups(batch, batch_id, size), target, batch_id)

    run_available(stream.writeStream.foreachBatch(deliver), checkpoint)


# ------------------------------------------------------- windowed top urls

def hot_urls_stream(stream: DataFrame, out: str, checkpoint: str, delay: str = "2 hours",
                    size: str = "10 seconds", slide: str = "5 seconds", n: int = 2) -> None:
    """Top ``n`` URLs per sliding window, appended once each window closes.

    Windows close when the watermark (max event time minus ``delay``) passes
    their end; the delay must exceed the stream's disorder for every row to
    count. Closed windows arrive complete in one micro-batch, so ranking them
    there needs no state.
    """
    views = (stream.withColumn("event_time", event_time("ts_ms")).withWatermark("event_time", delay)
             .dropDuplicatesWithinWatermark(["view_id"]).where(F.col("url").isNotNull()))
    counts = views.groupBy(F.window("event_time", size, slide).alias("window"), "url").agg(
        F.count(F.lit(1)).alias("cnt"))

    def rank(batch: DataFrame, batch_id: int) -> None:
        flat = flatten_window(batch)
        w = Window.partitionBy("window_start").orderBy(F.col("cnt").desc(), F.col("url"))
        top = flat.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        commit_batch(top.select("window_start", "window_end", "url", "cnt", "rank"), out, batch_id)

    run_available(counts.writeStream.outputMode("append").foreachBatch(rank), checkpoint)


# ---------------------------------------------------------------- de-dupe

def dedupe_stream(stream: DataFrame, id_col: str, ts: str, horizon: str, out: str, checkpoint: str,
                  transform: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Keep the first arrival of each id; de-duplication state expires after ``horizon``."""
    s = stream.withWatermark(ts, horizon).dropDuplicatesWithinWatermark([id_col])
    if transform is not None:
        s = transform(s)
    writer = s.writeStream.format("parquet").option("path", out).outputMode("append")
    run_available(writer, checkpoint)


# ------------------------------------------------------ updating aggregates

def updating_aggregate(counts: DataFrame, out: str, checkpoint: str) -> None:
    """Run a streaming aggregate in update mode, committing each batch's changed rows."""
    def commit(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, out, batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(commit), checkpoint)


def latest_rows(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The newest committed version of each key's aggregate row."""
    batches = committed_batches(spark, out)
    values = [c for c in batches.columns if c not in keys and c != "batch_id"]
    latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# --------------------------------------------------------- split outputs

def split_outputs(stream: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame]], root: str,
                  checkpoint: str) -> None:
    """Write several derived outputs of every micro-batch, each committed per batch id."""
    def commit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, derive in outputs.items():
                commit_batch(derive(batch), f"{root}/{name}", batch_id)
        finally:
            batch.unpersist()

    run_available(stream.writeStream.foreachBatch(commit), checkpoint)


# ----------------------------------------------------------- stream joins

def interval_join_stream(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                         left_ts: str, right_ts: str, lower_ms: int, upper_ms: int, delay: str,
                         out: str, checkpoint: str) -> None:
    """Stream-stream interval join; watermarks on both sides bound the join state.

    State for a row is dropped once the other side's watermark passes its
    interval, so ``delay`` must exceed the disorder of either stream for no
    pair to be missed.
    """
    lt, rt = f"_{left_ts}_t", f"_{right_ts}_t"
    lw = left.withColumn(lt, event_time(left_ts)).withWatermark(lt, delay)
    rw = right.withColumn(rt, event_time(right_ts)).withWatermark(rt, delay)
    cond = F.expr(f"{left_key} = {right_key} AND {rt} >= {lt} + INTERVAL {lower_ms} MILLISECONDS "
                  f"AND {rt} <= {lt} + INTERVAL {upper_ms} MILLISECONDS")
    pairs = lw.join(rw, cond, "inner").drop(lt, rt)
    run_available(pairs.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)


# ------------------------------------------------------------ change feed

def apply_change_feed(changes_stream: DataFrame, initial_snapshot: str, root: str, checkpoint: str,
                      apply: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]) -> None:
    """Apply change batches from a stream to a keyed snapshot, idempotently by batch id.

    Batch ``n`` reads the snapshot committed by the newest earlier batch (or
    ``initial_snapshot``), applies its changes with ``apply(snapshot,
    changes) -> (outcomes, new snapshot)`` and commits the new snapshot and
    the outcomes under ``batch_id=n``. A replayed batch reads the same
    earlier snapshot and replaces its own output, so it is applied once.
    """
    spark = changes_stream.sparkSession
    snapshots, outcomes = f"{root}/snapshots", f"{root}/outcomes"

    def previous(batch_id: int) -> str:
        fs, p, jvm = _fs(spark, snapshots)
        best = -1
        if fs.exists(p):
            for st in fs.listStatus(p):
                name = st.getPath().getName()
                if name.startswith("batch_id="):
                    n = int(name.split("=", 1)[1])
                    if best < n < batch_id:
                        best = n
        return initial_snapshot if best < 0 else f"{snapshots}/batch_id={best}"

    def run(batch: DataFrame, batch_id: int) -> None:
        base = spark.read.parquet(previous(batch_id))
        out, new = apply(base, batch)
        commit_batch(new, snapshots, batch_id)
        commit_batch(out, outcomes, batch_id)

    run_available(changes_stream.writeStream.foreachBatch(run), checkpoint)


def current_snapshot(spark: SparkSession, root: str, initial_snapshot: str) -> DataFrame:
    """The snapshot committed by the newest batch of a change feed."""
    fs, p, _ = _fs(spark, f"{root}/snapshots")
    ids = [int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(p)
           if s.getPath().getName().startswith("batch_id=")] if fs.exists(p) else []
    return spark.read.parquet(f"{root}/snapshots/batch_id={max(ids)}" if ids else initial_snapshot)
