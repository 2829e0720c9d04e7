"""Structured Streaming jobs over files landing in a folder.

Every job reads Parquet files as they land (the file source records which
files each micro-batch took in its checkpoint), keeps whatever state it needs
in Spark's state store, and writes through a sink that makes a re-run of a
batch harmless:

* stateless jobs use the Parquet file sink, which commits each batch once
  through its own log;
* ``foreachBatch`` jobs write batch ``N`` to partition ``batch_id=N`` in
  overwrite mode, so a batch retried after a failure replaces its own output;
  the running-statistics job instead rewrites its one-row result each batch.

Each function starts the query, runs it until the available input is consumed
(``availableNow``; ``files_per_batch`` caps the files per micro-batch, default
all) and returns the query; readers take the results with the
matching ``read_*`` function.  Stopping at any point and starting again with
the same checkpoint resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nutriseg.functions.geometry import scaled
from nutriseg.functions.nutrients import all_of, as_float, is_finite
from nutriseg.operators.features import scaled_names
from nutriseg.operators.label_table import merge_labels, read_labels
from nutriseg.operators.scoring import CentroidModel, assign
from nutriseg.schema import LABEL_COLUMN, LOADED_COLUMNS, PRODUCT_SCHEMA, FeatureRoles
from nutriseg.sources.export_lines import is_header, parse_export_lines, typed_fields

LINES_SCHEMA = "file_name string, line_no bigint, line string"
LABELS_SCHEMA = "run_id bigint, code bigint, prediction int, written_at timestamp"
ARRIVALS_SCHEMA = f"{LABELS_SCHEMA}, received_at timestamp"
MANIFEST_SCHEMA = (
    "file_name string, exported_at timestamp, received_at timestamp, declared_lines bigint, sender string"
)


def _source(spark: SparkSession, path: str, schema, files_per_batch: int | None):
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(writer, available_now: bool = True, once: bool = False) -> StreamingQuery:
    if once:
        query = writer.trigger(once=True).start()
    else:
        query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _batch_write(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


# -- export ingest ------------------------------------------------------------------------

def ingest_export_stream(
    spark: SparkSession,
    landing_dir: str,
    export_files: DataFrame,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Parse export lines as their files land; append accepted rows, quarantine the rest.

    Only files listed in the manifest are loaded, each line once. An export file may
    arrive in several pieces and batches. A ledger tells which batches held lines of a
    file, so that a batch is compared by line number with those alone. A repeated
    delivery thus loads nothing new, while a retried batch ignores its own earlier
    output and so replaces, not loses, it.
    """
    listed = export_files.select("file_name").distinct()
    ledger = f"{out_dir}/loaded_files"
    # An empty first partition, so the ledger can be read before any file is loaded.
    spark.createDataFrame([], "file_name string").write.mode("ignore").parquet(f"{ledger}/batch_id=-1")

    def load(batch: DataFrame, batch_id: int) -> None:
        bspark = batch.sparkSession
        todo = batch.join(listed, "file_name", "left_semi").dropDuplicates(["file_name", "line_no"])
        seen = bspark.read.parquet(ledger).filter(F.col("batch_id") < batch_id).join(batch, "file_name", "left_semi")
        batches = [r.batch_id for r in seen.select("batch_id").distinct().collect()]
        if batches:
            loaded = "file_name string, line_no bigint, batch_id bigint"  # a batch of headers alone leaves no file to infer it from
            done = bspark.read.schema(loaded).parquet(f"{out_dir}/lines").filter(F.col("batch_id").isin(batches))
            todo = todo.join(done, ["file_name", "line_no"], "left_anti")
        parsed = parse_export_lines(todo.filter(~is_header()))
        rows = parsed.select(
            "file_name", "line_no", "line", F.col("status").alias("reason"), *typed_fields(parsed),
            F.lit(None).cast("int").alias(LABEL_COLUMN), (F.col("status") == "ok").alias("accepted"),
        )
        rows.write.mode("overwrite").partitionBy("accepted").parquet(f"{out_dir}/lines/batch_id={batch_id}")
        _batch_write(todo.select("file_name").distinct(), ledger, batch_id)

    lines = _source(spark, landing_dir, LINES_SCHEMA, files_per_batch)
    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return _run(writer, once=once)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted rows loaded so far, with ``file_name`` and ``line_no``."""
    lines = spark.read.parquet(f"{out_dir}/lines")
    return lines.filter(F.col("accepted").cast("boolean")).select(
        "file_name", "line_no", *LOADED_COLUMNS, LABEL_COLUMN
    )


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines so far: where they came from, the text and the reason."""
    lines = spark.read.parquet(f"{out_dir}/lines")
    return lines.filter(~F.col("accepted").cast("boolean")).select("file_name", "line_no", "line", "reason")


# -- scoring --------------------------------------------------------------------------------

def score_product_stream(
    spark: SparkSession,
    landing_dir: str,
    roles: FeatureRoles,
    model: CentroidModel,
    sink_dir: str,
    checkpoint: str,
    schema=None,
    files_per_batch: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Label complete product rows with a stored model as they land; append ``(code, prediction, distance)``.

    Scoring is a stateless projection with the model's literals; the Parquet
    file sink commits each batch exactly once.
    """
    rows = _source(spark, landing_dir, schema or PRODUCT_SCHEMA, files_per_batch)
    cast = rows.select("code", *[as_float(c).alias(c) for c in roles.numeric])
    complete = cast.filter(all_of([is_finite(F.col(c)) for c in roles.numeric]))
    names = scaled_names(len(roles.numeric))
    xs = scaled(roles.numeric, model.deviations)
    labelled = assign(complete.select("code", *[x.alias(n) for x, n in zip(xs, names)]), names, model.centres)
    out = labelled.select("code", F.col("prediction").cast("int").alias("prediction"), "distance")
    writer = out.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), once=once)


# -- label upkeep ----------------------------------------------------------------------------

def label_upsert_stream(
    spark: SparkSession,
    landing_dir: str,
    model_runs: DataFrame,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Merge each batch of label writes into the keyed label table at ``out_dir``.

    A merge compares a write with the stored label of its code, so late, repeated and
    retried rows can never put an older label over a newer one, and no state is kept
    between batches. :func:`read_label_table` reads the table at any time.
    """
    labels = _source(spark, landing_dir, LABELS_SCHEMA, files_per_batch)
    runs = model_runs.select("run_id", "started_at", "status")
    writer = labels.writeStream.foreachBatch(lambda batch, _: merge_labels(batch, runs, out_dir))
    return _run(writer.option("checkpointLocation", checkpoint), once=once)


def read_label_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The keyed current-label table: one row per code."""
    return read_labels(spark, out_dir)


def label_count_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = False,
    lateness: str | None = None,
) -> StreamingQuery:
    """Hourly counts of distinct label writes per (run, cluster), repeats counted once.

    Exact repeats are dropped with streaming de-duplication and the remaining
    rows counted per one-hour window of ``written_at``; both keep their state
    across restarts in the checkpoint.  Without ``lateness`` no late row is
    dropped (state grows with the distinct rows); with it, a watermark bounds
    the state to that delay.  Spark judges late rows against the watermark of
    the batch before, so a row behind the bound is dropped from the batch after
    the one that moved the watermark past it.
    """
    labels = _source(spark, landing_dir, LABELS_SCHEMA, files_per_batch)
    if lateness:
        labels = labels.withWatermark("written_at", lateness)
    counts = (
        labels.dropDuplicates(["run_id", "code", "prediction", "written_at"])
        .groupBy("run_id", "prediction", F.window("written_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("labels"))
        .select("run_id", "prediction", F.col("window.start").alias("window_start"), "labels")
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        _batch_write(batch, f"{out_dir}/changes", batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint)
    return _run(writer, once=once)


def read_label_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest count per (run, cluster, hour): counts only grow, so the latest is the largest."""
    changes = spark.read.parquet(f"{out_dir}/changes")
    return changes.groupBy("run_id", "prediction", "window_start").agg(F.max("labels").alias("labels"))


def bounded_label_count_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, max_lateness_hours: int = 24, files_per_batch: int | None = None, once: bool = False
) -> None:
    """Hourly counts of distinct label writes that arrived in time, with bounded state.

    An arrival counts when it is received at most ``max_lateness_hours`` after it was
    written, and not before. Files must land in the order in which rows were received.
    Then no row that counts can be older than the newest write seen by more than that
    time, so windows and writes behind it leave the state. A second query counts the
    arrivals set aside. Both resume from ``checkpoint``.
    """
    arrivals = _source(spark, landing_dir, ARRIVALS_SCHEMA, files_per_batch)
    delay = F.unix_micros("received_at") - F.unix_micros("written_at")
    in_time = F.coalesce(delay.between(0, max_lateness_hours * 3_600_000_000), F.lit(False))
    # Spark drops a row as old as the watermark itself; one more minute keeps it.
    writes = arrivals.filter(in_time).withWatermark("written_at", f"{60 * max_lateness_hours + 1} minutes")
    counts = (
        writes.dropDuplicates(["run_id", "code", "prediction", "written_at"])
        .groupBy("run_id", "prediction", F.window("written_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("labels"))
        .select("run_id", "prediction", F.col("window.start").alias("window_start"), "labels")
    )

    def save(folder: str):
        return lambda batch, batch_id: _batch_write(batch, f"{out_dir}/{folder}", batch_id)

    def count(batch: DataFrame, batch_id: int) -> None:
        _batch_write(batch.agg(F.count(F.lit(1)).alias("arrivals")), f"{out_dir}/set_aside", batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(save("changes")).option("checkpointLocation", f"{checkpoint}/counts"), once=once)
    _run(arrivals.filter(~in_time).writeStream.foreachBatch(count).option("checkpointLocation", f"{checkpoint}/set_aside"), once=once)


def read_set_aside(spark: SparkSession, out_dir: str) -> int:
    """How many arrivals came too late, or before they were written."""
    return spark.read.schema("arrivals long").parquet(f"{out_dir}/set_aside").agg(F.sum("arrivals")).first()[0] or 0


# -- manifest and statistics -----------------------------------------------------------------

def late_delivery_stream(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint: str,
    hours: float = 24.0,
    files_per_batch: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Flag manifest rows received more than ``hours`` after export, as they arrive."""
    manifest = _source(spark, landing_dir, MANIFEST_SCHEMA, files_per_batch)
    delay = (F.unix_micros("received_at") - F.unix_micros("exported_at")) / F.lit(3.6e9)
    late = manifest.select("file_name", "exported_at", "received_at", delay.alias("delay_hours")).filter(
        F.col("delay_hours") > F.lit(hours)
    )
    writer = late.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), once=once)


def nutrient_stats_stream(
    spark: SparkSession,
    landing_dir: str,
    roles: FeatureRoles,
    out_dir: str,
    checkpoint: str,
    schema=None,
    files_per_batch: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Maintain count, mean and sample deviation of each nutrient over complete rows.

    A global streaming aggregate keeps mergeable moments in the state store, so
    the result does not depend on how rows are split into batches.  Each batch
    rewrites the one-row result.
    """
    rows = _source(spark, landing_dir, schema or PRODUCT_SCHEMA, files_per_batch)
    cast = rows.select(*[as_float(c).alias(c) for c in roles.numeric])
    complete = cast.filter(all_of([is_finite(F.col(c)) for c in roles.numeric]))
    aggs = [F.count(F.lit(1)).alias("n")]
    for j, c in enumerate(roles.numeric):
        aggs += [F.avg(c).alias(f"m{j}"), F.stddev_samp(c).alias(f"d{j}")]
    stats = complete.agg(*aggs)

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/stats")

    writer = stats.writeStream.outputMode("complete").foreachBatch(save).option("checkpointLocation", checkpoint)
    return _run(writer, once=once)


def read_nutrient_stats(spark: SparkSession, out_dir: str, roles: FeatureRoles) -> DataFrame:
    """The latest statistics as rows ``(feature, position, n, mean, stddev)``."""
    one = spark.read.parquet(f"{out_dir}/stats")
    arr = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.lit(j).alias("position"),
                F.col(f"m{j}").alias("mean"),
                F.col(f"d{j}").alias("stddev"),
            )
            for j, c in enumerate(roles.numeric)
        ]
    )
    return one.select("n", F.inline(arr)).select(
        "feature",
        F.col("position").cast("int"),
        F.col("n").cast("long"),
        "mean",
        F.when(F.col("n") < 2, F.lit(0.0)).otherwise(F.coalesce("stddev", F.lit(0.0))).alias("stddev"),
    )


__all__ = [
    "ingest_export_stream",
    "read_ingested",
    "read_quarantine",
    "score_product_stream",
    "label_upsert_stream",
    "read_label_table",
    "label_count_stream",
    "read_label_counts",
    "bounded_label_count_stream",
    "read_set_aside",
    "late_delivery_stream",
    "nutrient_stats_stream",
    "read_nutrient_stats",
]
