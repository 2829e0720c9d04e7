"""Loading product export files: validation, manifest checks, ingest and upsert.

Lines arrive as rows ``(file_name, line_no, line)``; the delivery manifest
``export_files`` lists each delivered file with its export and arrival times,
declared line count and sender.  A file may be re-delivered (same name, later
arrival); the latest delivery by ``received_at`` describes it.  Only listed
files are loaded, each once.

The manifest is one row per delivery (about one per several thousand lines),
so it is reduced to one row per file and broadcast after a size check.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.functions.nutrients import all_of, is_writeback_leftover
from nutriseg.operators.scoring import load_run, score_products
from nutriseg.schema import LABEL_COLUMN, LOADED_COLUMNS, PRODUCT_COLUMNS
from nutriseg.session import scratch_path
from nutriseg.sources.catalog import add_label_column, create_product_table, replace_load
from nutriseg.sources.export_lines import is_header, parse_export_lines, typed_fields
from nutriseg.sources.tables import Tables

REJECTED = ("empty", "field_count", "bad_number")


def latest_deliveries(export_files: DataFrame) -> DataFrame:
    """One row per listed file: its delivery count and its latest delivery's fields."""
    latest = F.max(F.struct("received_at", "exported_at", "declared_lines", "sender"))
    return export_files.groupBy("file_name").agg(F.count(F.lit(1)).alias("deliveries"), latest.alias("d")).select(
        "file_name",
        "deliveries",
        F.col("d.received_at").alias("received_at"),
        F.col("d.exported_at").alias("exported_at"),
        F.col("d.declared_lines").alias("declared_lines"),
        F.col("d.sender").alias("sender"),
    )


# -- validation and manifest ---------------------------------------------------------

def csv_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every raw export line: header, empty, field_count, bad_number or ok."""
    t = Tables(spark, tables_dir)
    return parse_export_lines(t.product_csv_lines).select(
        "file_name", "line_no", F.col("n_fields").alias("fields"), "status"
    )


def sender_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (sender, line status): distinct files and lines; unlisted files left out."""
    t = Tables(spark, tables_dir)
    senders = latest_deliveries(t.export_files).select("file_name", "sender")
    parsed = parse_export_lines(t.product_csv_lines).select("file_name", "status")
    return (
        parsed.join(senders, "file_name")
        .groupBy("sender", "status")
        .agg(F.countDistinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines"))
    )


EXPORT_MANIFEST_CHECK_SQL = """
WITH m AS (
  SELECT file_name, count(*) AS deliveries, arg_max(declared_lines, received_at) AS declared_lines
  FROM export_files GROUP BY file_name
),
l AS (SELECT file_name, count(*) AS actual_lines FROM product_csv_lines GROUP BY file_name)
SELECT coalesce(m.file_name, l.file_name) AS file_name,
       CAST(coalesce(m.deliveries, 0) AS INTEGER) AS deliveries,
       m.declared_lines,
       CAST(coalesce(l.actual_lines, 0) AS BIGINT) AS actual_lines,
       CASE WHEN m.file_name IS NULL THEN 'unlisted'
            WHEN l.file_name IS NULL THEN 'missing_lines'
            WHEN m.declared_lines <> l.actual_lines THEN 'count_mismatch'
            ELSE 'ok' END AS status
FROM m FULL OUTER JOIN l ON m.file_name = l.file_name
"""


def export_manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the manifest with the received lines, one row per file seen in either."""
    t = Tables(spark, tables_dir)
    manifest = latest_deliveries(t.export_files).select("file_name", "deliveries", "declared_lines")
    actual = t.product_csv_lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("actual_lines"))
    joined = manifest.join(actual, "file_name", "full_outer")
    status = (
        F.when(F.col("deliveries").isNull(), F.lit("unlisted"))
        .when(F.col("actual_lines").isNull(), F.lit("missing_lines"))
        .when(F.col("declared_lines") != F.col("actual_lines"), F.lit("count_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "file_name",
        F.coalesce("deliveries", F.lit(0)).cast("int").alias("deliveries"),
        "declared_lines",
        F.coalesce("actual_lines", F.lit(0)).cast("long").alias("actual_lines"),
        status.alias("status"),
    )


# -- ingest ------------------------------------------------------------------------------

def listed_lines(lines: DataFrame, export_files: DataFrame) -> DataFrame:
    """Lines of files listed in the manifest, each file once however often re-delivered."""
    listed = export_files.select("file_name").distinct()
    return lines.join(listed, "file_name", "left_semi")


def parsed_rows(lines: DataFrame) -> DataFrame:
    """Every non-header line with its status and typed product columns.

    Headers are dropped by a cheap test before the split, so the parse runs
    once per line (a filter on the parsed status would be pushed below the
    projection and repeat the split).
    """
    parsed = parse_export_lines(lines.filter(~is_header()))
    return parsed.select("file_name", "line_no", "line", "status", *typed_fields(parsed))


def stage_exports(spark: SparkSession, lines: DataFrame, export_files: DataFrame, path: str) -> DataFrame:
    """Parse the lines of listed files once into a staging folder, with each file's export time.

    Every later step (quarantine, winners, merge) reads the staged rows, so the
    text is split once and the lineage is cut at a reliable copy.
    """
    files = latest_deliveries(export_files).select("file_name", "exported_at")
    parsed_rows(lines.join(files.select("file_name"), "file_name", "left_semi")).join(files, "file_name").write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted data lines as product rows with their origin, prediction null."""
    return parsed.filter(F.col("status") == "ok").select(
        "file_name", "line_no", *LOADED_COLUMNS, F.lit(None).cast("int").alias(LABEL_COLUMN)
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: the rejected line, where it came from and why."""
    return parsed.filter(F.col("status").isin(*REJECTED)).select(
        "file_name", "line_no", "line", F.col("status").alias("reason")
    )


def _safe_name(s: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", "_", s)


def ingest_exports(
    spark: SparkSession,
    lines: DataFrame,
    export_files: DataFrame,
    database: str,
    location: str,
    table: str = "food_products",
) -> DataFrame:
    """Load every listed, not yet loaded export file into ``database.table``.

    Creates the database, the tables and the label column if absent. Each load first notes
    which files it takes, then writes its accepted rows and its rejected lines as one
    partition each, and last records the files as loaded. A load that stopped on the way is
    repeated under its own name and replaces what it had written, so every file counts once.
    Returns the accepted rows of this run with ``file_name`` and ``line_no``.
    """
    name = create_product_table(spark, database, table, location, by_load=True)
    add_label_column(spark, name)
    columns = {
        "planned_files": "file_name STRING, load_id STRING",
        "loaded_files": "file_name STRING, load_id STRING, loaded_at TIMESTAMP",
        "quarantine": "file_name STRING, line_no BIGINT, line STRING, reason STRING, load_id STRING",
    }
    planned, ledger, quarantine = (f"`{database}`.`{table}_{kind}`" for kind in columns)
    for kind, ddl in columns.items():
        by_load = "PARTITIONED BY (load_id) " if kind == "quarantine" else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}_{kind}` ({ddl}) USING parquet {by_load}LOCATION '{location}/{table}_{kind}'")
    listed = listed_lines(lines, export_files)
    new = listed.select("file_name").distinct().join(spark.table(planned), "file_name", "left_anti")
    new.select("file_name", F.lit(uuid.uuid4().hex).alias("load_id")).write.insertInto(planned)
    todo = spark.table(planned).join(spark.table(ledger), ["file_name", "load_id"], "left_anti")

    staging = f"{location}/_staging/{uuid.uuid4().hex[:12]}"
    parsed_rows(listed.join(todo.select("file_name"), "file_name", "left_semi")).write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    for load in [r.load_id for r in todo.select("load_id").distinct().collect()]:  # this load, and any that stopped
        files = todo.filter(F.col("load_id") == load).select("file_name", "load_id")
        mine = staged.join(files.select("file_name"), "file_name", "left_semi")
        replace_load(rejected(mine), quarantine, load)
        replace_load(accepted(mine), name, load)
        finish_load(files, ledger)
    return accepted(staged)


def finish_load(files: DataFrame, ledger: str) -> None:
    """Record files as loaded: from here on their load is never repeated."""
    files.withColumn("loaded_at", F.current_timestamp()).write.insertInto(ledger)


def product_ingest_job(spark: SparkSession, tables_dir: str, location: str | None = None, database: str | None = None) -> DataFrame:
    """Create the product table if absent, load the listed export files, quarantine bad lines.

    By default a new database below the checkpoint folder is used.
    """
    t = Tables(spark, tables_dir)
    location = location or scratch_path(spark, "product_db")
    database = database or _safe_name(f"products_{uuid.uuid4().hex[:8]}")
    return ingest_exports(spark, t.product_csv_lines, t.export_files, database, location)


# -- upsert and incremental rescoring --------------------------------------------------------

def upsert_winners(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows of staged export lines, and the winning row per real code.

    For each non-null, non-zero code the winner is the row from the file with the
    latest export time (ties: greater file name), then the greatest line number.
    ``max`` over that ordered struct is a partial aggregate, so a code repeated
    across many files is reduced per task before the shuffle.
    """
    good = staged.filter(F.col("status") == "ok").select(
        "file_name", "line_no", "exported_at", *LOADED_COLUMNS, F.lit(None).cast("int").alias(LABEL_COLUMN)
    )
    real = good.filter(F.col("code").isNotNull() & (F.col("code") != 0))
    best = F.max(F.struct("exported_at", "file_name", "line_no", *[c for c in LOADED_COLUMNS if c != "code"]))
    winners = real.groupBy("code").agg(best.alias("w")).select(
        "code", *[F.col(f"w.{c}").alias(c) for c in LOADED_COLUMNS if c != "code"]
    )
    return good, winners.select(*LOADED_COLUMNS, F.lit(None).cast("int").alias(LABEL_COLUMN))


def merge_by_code(products: DataFrame, good: DataFrame, winners: DataFrame) -> DataFrame:
    """Stored rows whose code has no winner, plus the winners, plus accepted rows without a code.

    Rows with a null or 0 code never match a winner, so they bypass the anti
    join (which would otherwise put them all in one partition).
    """
    keyed = products.filter(F.col("code").isNotNull() & (F.col("code") != 0))
    unkeyed = products.filter(F.col("code").isNull() | (F.col("code") == 0))
    kept = keyed.join(winners.select("code"), "code", "left_anti")
    no_code = good.filter(F.col("code").isNull() | (F.col("code") == 0)).select(*PRODUCT_COLUMNS)
    return (
        kept.select(*PRODUCT_COLUMNS)
        .unionByName(unkeyed.select(*PRODUCT_COLUMNS))
        .unionByName(winners.select(*PRODUCT_COLUMNS))
        .unionByName(no_code)
    )


def export_upsert_by_code(
    spark: SparkSession, tables_dir: str, out_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Merge newly exported rows into the product table by barcode, as a new table version.

    Rejected lines are quarantined.  The merged rows are written to a new
    folder while the source stays readable; the new version is returned.
    """
    t = Tables(spark, tables_dir)
    base = scratch_path(spark, "export_upsert")
    out_path = out_path or f"{base}/food_products"
    quarantine_path = quarantine_path or f"{base}/quarantine"
    staged = stage_exports(spark, t.product_csv_lines, t.export_files, f"{base}/staging")
    rejected(staged).write.mode("errorifexists").parquet(quarantine_path)
    good, winners = upsert_winners(staged)
    merge_by_code(t.food_products, good, winners).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def incremental_rescore(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, out_path: str | None = None
) -> DataFrame:
    """Label only the rows an export merge replaced or added, with a stored run's model.

    The changed rows are the upsert winners; complete ones are scored.  The
    merged product table is written with those labels set on the winners' rows.
    Returns ``(code, prediction, distance)`` of the rescored rows.
    """
    t = Tables(spark, tables_dir)
    model = load_run(t.model_runs, t.run_centres, run_id)
    base = scratch_path(spark, "incremental_rescore")
    good, winners = upsert_winners(stage_exports(spark, t.product_csv_lines, t.export_files, f"{base}/staging"))
    changed = f"{base}/changed"
    winners.write.mode("errorifexists").parquet(changed)
    winners = spark.read.parquet(changed)
    scored = score_products(winners, t.roles, model).select("code", F.col("prediction").cast("int"), "distance")
    labels_path = f"{base}/labels"
    scored.write.mode("errorifexists").parquet(labels_path)
    labels = spark.read.parquet(labels_path)
    labelled = winners.drop(LABEL_COLUMN).join(
        labels.select("code", F.col("prediction").alias(LABEL_COLUMN)), "code", "left"
    )
    merged = merge_by_code(t.food_products, good, labelled.select(*PRODUCT_COLUMNS))
    merged.write.mode("errorifexists").parquet(out_path or f"{base}/food_products")
    return labels


def change_report(products: DataFrame, winners: DataFrame) -> DataFrame:
    """What each winning export row would change among the stored rows of its code.

    Returns ``code, stored_rows, status, changed_columns``; a column counts as changed when no
    stored row of the code has the winning value. Null equals null, and NaN equals NaN.
    """
    others = [c for c in LOADED_COLUMNS if c != "code"]
    stored = products.filter(~is_writeback_leftover() & (F.col("code") != 0)).select(*LOADED_COLUMNS)
    new = winners.select("code", F.struct(*others).alias("new"))
    equal = {c: F.col(c).eqNullSafe(F.col("new")[c]) for c in others}
    found = stored.join(new, "code").groupBy("code").agg(
        F.count("*").alias("stored_rows"),
        F.bool_or(all_of(list(equal.values()))).alias("unchanged"),
        F.array(*[F.when(~F.bool_or(same), F.lit(c)) for c, same in sorted(equal.items())]).alias("changed"),
    )
    status = F.when(F.col("stored_rows").isNull(), "new").when(F.col("unchanged"), "unchanged").otherwise("changed")
    changed = F.when(status == "changed", F.array_compact("changed")).otherwise(F.array().cast("array<string>"))
    report = winners.select("code").join(found, "code", "left")
    return report.select("code", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"), status.alias("status"), changed.alias("changed_columns"))


def export_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For review before a merge: what the newest export row of each barcode would change in the product table."""
    t = Tables(spark, tables_dir)
    _, winners = upsert_winners(stage_exports(spark, t.product_csv_lines, t.export_files, scratch_path(spark, "change_report")))
    return change_report(t.food_products, winners)
