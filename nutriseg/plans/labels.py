"""Upkeep and reports over the label history written back by training runs.

``label_history`` holds ``(run_id, code, prediction, written_at)`` rows appended
by earlier runs.  Retried appends repeat rows exactly, some rows arrive late,
failed runs leave partial label sets and code 0 (no barcode) collects many,
conflicting labels.  Every report here is a grouped aggregate with partial
aggregation per task, so a hot code (such as 0) is combined before the shuffle;
joins to ``model_runs`` broadcast it only after counting that it is small.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from nutriseg.functions.nutrients import is_writeback_leftover
from nutriseg.operators.label_table import merge_labels, read_labels
from nutriseg.operators.scoring import latest_run
from nutriseg.schema import LOADED_COLUMNS, PRODUCT_COLUMNS
from nutriseg.session import scratch_path
from nutriseg.sources.tables import Tables

log = logging.getLogger(__name__)

LABEL_KEY = ["run_id", "code", "prediction", "written_at"]


def _runs(t: Tables) -> DataFrame:
    return t.model_runs.select("run_id", "started_at", "finished_at", "status")


def distinct_labels(label_history: DataFrame) -> DataFrame:
    """Label rows with exact repeats collapsed, and their copy count ``n``."""
    return label_history.groupBy(*LABEL_KEY).agg(F.count(F.lit(1)).alias("n"))


def latest_labelled_runs(t: Tables, n: int) -> list[int]:
    """The ``n`` latest-started succeeded runs that wrote labels, newest first."""
    labelled = t.label_history.select("run_id").distinct()
    runs = (
        t.model_runs.filter(F.col("status") == "succeeded")
        .join(labelled, "run_id", "left_semi")
        .orderBy(F.col("started_at").desc(), F.col("run_id").desc())
        .select("run_id")
        .limit(n)
        .collect()
    )
    return [int(r["run_id"]) for r in runs]


# -- duplicates, conflicts, orphans -------------------------------------------

LABEL_WRITE_DUPLICATES_SQL = """
SELECT run_id, code, prediction, written_at, count(*) AS copies
FROM label_history
GROUP BY run_id, code, prediction, written_at
HAVING count(*) >= 2
"""


def label_write_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label rows written more than once (retried appends), with their copy counts."""
    t = Tables(spark, tables_dir)
    return (
        distinct_labels(t.label_history)
        .filter(F.col("n") >= 2)
        .select(*LABEL_KEY, F.col("n").alias("copies"))
    )


LABEL_CONFLICTS_SQL = """
SELECT run_id, code, list_sort(list(DISTINCT prediction)) AS labels, count(*) AS rows
FROM label_history
WHERE code IS NOT NULL
GROUP BY run_id, code
HAVING count(DISTINCT prediction) >= 2
"""


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes given two or more different labels within one run.

    The set of a code's labels is bounded by the run's k, so ``collect_set``
    stays small even for a hot code, and it is combined per task first.
    """
    t = Tables(spark, tables_dir)
    return (
        t.label_history.filter(F.col("code").isNotNull())
        .groupBy("run_id", "code")
        .agg(F.array_sort(F.collect_set("prediction")).alias("labels"), F.count(F.lit(1)).alias("rows"))
        .filter(F.size("labels") >= 2)
    )


LABEL_ORPHANS_SQL = """
SELECT code, CAST(count(DISTINCT run_id) AS INTEGER) AS runs, count(*) AS rows
FROM label_history
WHERE code IS NOT NULL AND code <> 0
  AND code NOT IN (SELECT code FROM food_products WHERE code IS NOT NULL)
GROUP BY code
"""


def label_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled codes (not null, not 0) that match no product row.

    Both sides are reduced to one row per code before the anti join, so a code
    repeated in either table cannot skew the join.
    """
    t = Tables(spark, tables_dir)
    labelled = (
        t.label_history.filter(F.col("code").isNotNull() & (F.col("code") != 0))
        .groupBy("code")
        .agg(F.countDistinct("run_id").cast("int").alias("runs"), F.count(F.lit(1)).alias("rows"))
    )
    products = t.food_products.select("code").filter(F.col("code").isNotNull() & (F.col("code") != 0)).distinct()
    return labelled.join(products, "code", "left_anti")


def _leftover_free(products: DataFrame) -> DataFrame:
    return products.filter(~is_writeback_leftover())


UNLABELLED_PRODUCTS_SQL = f"""
WITH r AS (
  SELECT run_id FROM model_runs WHERE status = 'succeeded'
  ORDER BY started_at DESC, run_id DESC LIMIT 1
)
SELECT DISTINCT code FROM food_products
WHERE code IS NOT NULL AND code <> 0
  AND NOT ({' AND '.join(f'{c} IS NULL' for c in LOADED_COLUMNS if c != 'code')})
  AND code NOT IN (
    SELECT code FROM label_history WHERE run_id = (SELECT run_id FROM r) AND code IS NOT NULL)
"""


def unlabelled_products(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Product codes (not null, not 0, leftovers ignored) that run ``run_id`` never labelled.

    The default run is the latest-started succeeded run.
    """
    t = Tables(spark, tables_dir)
    run = latest_run(t.model_runs, require_scaler=False) if run_id is None else run_id
    codes = (
        _leftover_free(t.food_products)
        .select("code")
        .filter(F.col("code").isNotNull() & (F.col("code") != 0))
        .distinct()
    )
    labelled = t.label_history.filter((F.col("run_id") == F.lit(run)) & F.col("code").isNotNull()).select("code").distinct()
    return codes.join(labelled, "code", "left_anti")


# -- run health -----------------------------------------------------------------

RUN_SUMMARY_SQL = """
WITH d AS (
  SELECT run_id, code, prediction, written_at, count(*) AS n
  FROM label_history GROUP BY run_id, code, prediction, written_at
),
c AS (
  SELECT run_id, code FROM label_history WHERE code IS NOT NULL
  GROUP BY run_id, code HAVING count(DISTINCT prediction) > 1
),
agg AS (
  SELECT d.run_id, sum(d.n) AS label_rows, count(*) AS distinct_rows,
         count(DISTINCT d.code) AS codes,
         sum(CASE WHEN m.finished_at IS NOT NULL AND d.written_at > m.finished_at THEN d.n ELSE 0 END) AS late_rows
  FROM d JOIN model_runs m ON d.run_id = m.run_id
  GROUP BY d.run_id
),
cc AS (SELECT run_id, count(*) AS conflicting_codes FROM c GROUP BY run_id)
SELECT m.run_id, m.status,
       CAST(coalesce(agg.label_rows, 0) AS BIGINT) AS label_rows,
       CAST(coalesce(agg.distinct_rows, 0) AS BIGINT) AS distinct_rows,
       CAST(coalesce(agg.codes, 0) AS BIGINT) AS codes,
       CAST(coalesce(agg.late_rows, 0) AS BIGINT) AS late_rows,
       CAST(coalesce(cc.conflicting_codes, 0) AS BIGINT) AS conflicting_codes
FROM model_runs m
LEFT JOIN agg ON m.run_id = agg.run_id
LEFT JOIN cc ON m.run_id = cc.run_id
"""


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: label rows, distinct rows, codes, late rows and conflicting codes.

    Three stacked aggregates, each shrinking the data: exact repeats, then
    (run, code), then run.  Runs without labels get zeros.
    """
    t = Tables(spark, tables_dir)
    runs = _runs(t)
    d = distinct_labels(t.label_history).join(runs.select("run_id", "finished_at"), "run_id", "left")
    late = F.when(
        F.col("finished_at").isNotNull() & (F.col("written_at") > F.col("finished_at")), F.col("n")
    ).otherwise(F.lit(0))
    per_code = d.groupBy("run_id", "code").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(late).alias("late"),
        F.countDistinct("prediction").alias("labels"),
    )
    per_run = per_code.groupBy("run_id").agg(
        F.sum("rows").alias("label_rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count("code").alias("codes"),
        F.sum("late").alias("late_rows"),
        F.count_if(F.col("code").isNotNull() & (F.col("labels") > 1)).alias("conflicting_codes"),
    )
    out = runs.select("run_id", "status").join(per_run, "run_id", "left")
    counts = ["label_rows", "distinct_rows", "codes", "late_rows", "conflicting_codes"]
    return out.select("run_id", "status", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


LATE_LABEL_WRITES_SQL = """
SELECT l.run_id, l.code, l.prediction, l.written_at,
       (epoch_us(l.written_at) - epoch_us(m.finished_at)) // 1000000 AS delay_seconds
FROM label_history l JOIN model_runs m ON l.run_id = m.run_id
WHERE m.finished_at IS NOT NULL AND l.written_at > m.finished_at
"""


def late_label_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label rows written after their run finished, with the delay in whole seconds."""
    t = Tables(spark, tables_dir)
    runs = _runs(t).filter(F.col("finished_at").isNotNull()).select("run_id", "finished_at")
    return (
        t.label_history.join(runs, "run_id")
        .filter(F.col("written_at") > F.col("finished_at"))
        .select(
            *LABEL_KEY,
            F.expr("(unix_micros(written_at) - unix_micros(finished_at)) div 1000000").cast("long").alias("delay_seconds"),
        )
    )


CLUSTER_SIZES_SQL = """
WITH d AS (SELECT DISTINCT run_id, code, prediction, written_at FROM label_history)
SELECT run_id, prediction, count(*) AS labels, count(DISTINCT code) AS codes,
       count(*) FILTER (WHERE code = 0) AS no_barcode
FROM d GROUP BY run_id, prediction
"""


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (run, cluster): distinct label rows, distinct codes and rows without barcode."""
    t = Tables(spark, tables_dir)
    return (
        distinct_labels(t.label_history)
        .groupBy("run_id", "prediction")
        .agg(
            F.count(F.lit(1)).alias("labels"),
            F.countDistinct("code").alias("codes"),
            F.count_if(F.col("code") == 0).alias("no_barcode"),
        )
    )


# -- current label, purge, merge ---------------------------------------------------

LABEL_LATEST_SQL = """
SELECT code, run_id, prediction, written_at FROM (
  SELECT l.code, l.run_id, l.prediction, l.written_at,
         row_number() OVER (PARTITION BY l.code
                            ORDER BY m.started_at DESC, l.run_id DESC, l.written_at DESC, l.prediction ASC) AS rn
  FROM label_history l JOIN model_runs m ON l.run_id = m.run_id
  WHERE m.status = 'succeeded' AND l.code IS NOT NULL
) WHERE rn = 1
"""


def label_latest(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Current label per product code: all label writes merged into the keyed label table at ``table_path``.

    Merging again, or merging into a table that a stream also keeps, is harmless. By default
    the table is a new folder below the checkpoint folder.
    """
    t = Tables(spark, tables_dir)
    path = table_path or scratch_path(spark, "label_latest")
    merge_labels(t.label_history, _runs(t), path)
    return read_labels(spark, path)


FAILED_RUN_LABEL_PURGE_SQL = """
SELECT DISTINCT run_id, code, prediction, written_at FROM label_history
WHERE run_id IN (SELECT run_id FROM model_runs WHERE status = 'succeeded')
"""


def failed_run_label_purge(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Compact the label history: keep one copy of each row of a succeeded run.

    Rows of failed runs, of runs missing from the run table, and retried copies
    are removed and their counts logged (:func:`purge_report`).  The distinct
    rows are aggregated once and cached for both the write and the report; the
    compacted history is written as a new table version and read back.
    """
    t = Tables(spark, tables_dir)
    runs = _runs(t).select("run_id", "status")
    d = distinct_labels(t.label_history).join(runs, "run_id", "left").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        path = out_path or scratch_path(spark, "label_history")
        d.filter(F.col("status") == "succeeded").select(*LABEL_KEY).write.mode("errorifexists").parquet(path)
        log.info("label purge: %s", purge_report(d))
    finally:
        d.unpersist()
    return spark.read.parquet(path)


def purge_report(d: DataFrame) -> dict:
    """Removed row counts by reason (failed run, unknown run, repeated copy) from
    distinct label rows with their copy count ``n`` and their run's ``status``."""
    row = d.agg(
        F.sum(F.when(F.col("status").isNull(), F.col("n")).otherwise(0)).alias("unknown_run"),
        F.sum(F.when(F.col("status").isNotNull() & (F.col("status") != "succeeded"), F.col("n")).otherwise(0)).alias("failed_run"),
        F.sum(F.when(F.col("status") == "succeeded", F.col("n") - 1).otherwise(0)).alias("repeats"),
    ).first()
    return {k: int(row[k] or 0) for k in ("unknown_run", "failed_run", "repeats")}


def single_labels(label_history: DataFrame, run_id: int, drop_zero: bool) -> DataFrame:
    """``(code, label)`` for codes with exactly one distinct label in the run; also ``labels`` count."""
    cond = (F.col("run_id") == F.lit(run_id)) & F.col("code").isNotNull()
    if drop_zero:
        cond = cond & (F.col("code") != 0)
    return (
        label_history.filter(cond)
        .groupBy("code")
        .agg(F.min("prediction").alias("label"), F.max("prediction").alias("_hi"))
        .select("code", "label", (F.col("label") == F.col("_hi")).alias("unique"))
    )


PREDICTION_MERGE_SQL = f"""
WITH r AS (
  SELECT m.run_id FROM model_runs m
  WHERE m.status = 'succeeded' AND m.run_id IN (SELECT run_id FROM label_history)
  ORDER BY m.started_at DESC, m.run_id DESC LIMIT 1
),
lab AS (
  SELECT code, min(prediction) AS p FROM label_history
  WHERE run_id = (SELECT run_id FROM r) AND code IS NOT NULL
  GROUP BY code HAVING count(DISTINCT prediction) = 1
)
SELECT {', '.join('f.' + c for c in LOADED_COLUMNS)}, lab.p AS prediction
FROM food_products f LEFT JOIN lab ON f.code = lab.code
WHERE NOT ({' AND '.join(f'f.{c} IS NULL' for c in LOADED_COLUMNS if c != 'code')})
"""


def attach_labels(products: DataFrame, labels: DataFrame) -> DataFrame:
    """Set ``prediction`` on product rows from a one-row-per-code label frame.

    Rows with a null code never match, so they bypass the join instead of
    landing in one shuffle partition.  Code 0 stands for a missing barcode and is
    on many rows; its one label is broadcast, so those rows are not shuffled either.
    """
    unlabelled = products.drop("prediction")
    keyed = unlabelled.filter("code <> 0").join(labels.filter("code <> 0"), "code", "left")
    zero = unlabelled.filter("code = 0").join(F.broadcast(labels.filter("code = 0")), "code", "left")
    joined = keyed.unionByName(zero).select(*LOADED_COLUMNS, F.col("label").cast("int").alias("prediction"))
    nulls = products.filter(F.col("code").isNull()).select(*LOADED_COLUMNS, F.lit(None).cast("int").alias("prediction"))
    return joined.unionByName(nulls)


def prediction_merge(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, out_path: str | None = None
) -> DataFrame:
    """Put each product's label from run ``run_id`` on its own product row.

    A code gets its label when it has exactly one distinct label in the run
    (one row per code, so the merged keys are unique by construction); codes
    with several are written to ``<out_path>_conflicts`` and left unlabelled.
    Write-back leftovers are dropped, repeated rows stay.  The merged rows are
    written to a new table (the source is never touched) and read back.
    """
    t = Tables(spark, tables_dir)
    run = run_id if run_id is not None else latest_labelled_runs(t, 1)[0]
    path = out_path or scratch_path(spark, "food_products_merged")
    per_code_path = f"{path}_labels"
    single_labels(t.label_history, run, drop_zero=False).write.mode("errorifexists").parquet(per_code_path)
    per_code = spark.read.parquet(per_code_path)
    conflicts = per_code.filter(~F.col("unique"))
    n_conflicts = conflicts.count()
    if n_conflicts:
        log.info("prediction merge, run %s: %d codes with conflicting labels left unlabelled", run, n_conflicts)
    conflicts.select("code").write.mode("errorifexists").parquet(f"{path}_conflicts")
    labels = per_code.filter(F.col("unique")).select("code", "label")
    merged = attach_labels(_leftover_free(t.food_products), labels)
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*PRODUCT_COLUMNS)


# -- agreement between runs ------------------------------------------------------------

def _run_pair(t: Tables, run_a: int | None, run_b: int | None) -> tuple[int, int]:
    if run_a is not None and run_b is not None:
        return run_a, run_b
    newest = latest_labelled_runs(t, 2)
    if len(newest) < 2:
        raise ValueError("fewer than two succeeded runs wrote labels")
    return (newest[1] if run_a is None else run_a), (newest[0] if run_b is None else run_b)


def contingency(label_history: DataFrame, run_a: int, run_b: int) -> DataFrame:
    """Codes per (cluster in A, cluster in B), over codes labelled once in each run."""
    a = single_labels(label_history, run_a, drop_zero=True).filter("unique").select("code", F.col("label").alias("cluster_a"))
    b = single_labels(label_history, run_b, drop_zero=True).filter("unique").select("code", F.col("label").alias("cluster_b"))
    return a.join(b, "code").groupBy("cluster_a", "cluster_b").agg(F.count(F.lit(1)).alias("codes"))


_PAIR_SQL = """
WITH runs AS (
  SELECT run_id, row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS rn
  FROM model_runs
  WHERE status = 'succeeded' AND run_id IN (SELECT run_id FROM label_history)
),
one AS (
  SELECT run_id, code, min(prediction) AS p FROM label_history
  WHERE code IS NOT NULL AND code <> 0
  GROUP BY run_id, code HAVING count(DISTINCT prediction) = 1
),
a AS (SELECT code, p FROM one WHERE run_id = (SELECT run_id FROM runs WHERE rn = 2)),
b AS (SELECT code, p FROM one WHERE run_id = (SELECT run_id FROM runs WHERE rn = 1)),
ct AS (SELECT a.p AS cluster_a, b.p AS cluster_b, count(*) AS codes FROM a JOIN b ON a.code = b.code GROUP BY 1, 2)
"""

RUN_AGREEMENT_SQL = _PAIR_SQL + "SELECT cluster_a, cluster_b, codes FROM ct\n"


def run_agreement(spark: SparkSession, tables_dir: str, run_a: int | None = None, run_b: int | None = None) -> DataFrame:
    """Cross-tabulation of two runs' labels by code (default: the two newest labelled runs)."""
    t = Tables(spark, tables_dir)
    a, b = _run_pair(t, run_a, run_b)
    return contingency(t.label_history, a, b).select(
        F.col("cluster_a").cast("int"), F.col("cluster_b").cast("int"), "codes"
    )


RUN_ADJUSTED_RAND_SQL = _PAIR_SQL + """,
s AS (
  SELECT sum(codes) AS n, sum(codes * (codes - 1) / 2) AS idx FROM ct
),
sa AS (SELECT sum(x * (x - 1) / 2) AS v FROM (SELECT sum(codes) AS x FROM ct GROUP BY cluster_a)),
sb AS (SELECT sum(x * (x - 1) / 2) AS v FROM (SELECT sum(codes) AS x FROM ct GROUP BY cluster_b))
SELECT (SELECT run_id FROM runs WHERE rn = 2) AS run_a, (SELECT run_id FROM runs WHERE rn = 1) AS run_b,
       CAST(s.n AS BIGINT) AS codes,
       CASE WHEN (sa.v + sb.v) / 2 = sa.v * sb.v / (s.n * (s.n - 1) / 2) THEN 1.0
            ELSE (s.idx - sa.v * sb.v / (s.n * (s.n - 1) / 2))
                 / ((sa.v + sb.v) / 2 - sa.v * sb.v / (s.n * (s.n - 1) / 2)) END AS ari
FROM s, sa, sb
"""


def c2(x):
    """Pairs among ``x`` items: x (x - 1) / 2, as a double."""
    return x * (x - F.lit(1)) / F.lit(2.0)


def adjusted_rand(ct: DataFrame) -> DataFrame:
    """One-row adjusted Rand index from a contingency table ``(cluster_a, cluster_b, codes)``.

    Row and column sums come from windows over the (k_a x k_b)-row table; the
    pair counts C(x) = x(x-1)/2 are summed once per row, column and cell.
    """
    w_a = W.partitionBy("cluster_a")
    w_b = W.partitionBy("cluster_b")
    first_a = F.row_number().over(w_a.orderBy("cluster_b")) == 1
    first_b = F.row_number().over(w_b.orderBy("cluster_a")) == 1
    sums = ct.select(
        "codes",
        F.when(first_a, c2(F.sum("codes").over(w_a))).otherwise(0.0).alias("ca"),
        F.when(first_b, c2(F.sum("codes").over(w_b))).otherwise(0.0).alias("cb"),
    ).agg(
        F.coalesce(F.sum("codes"), F.lit(0)).alias("n"),
        F.coalesce(F.sum(c2(F.col("codes"))), F.lit(0.0)).alias("idx"),
        F.coalesce(F.sum("ca"), F.lit(0.0)).alias("sa"),
        F.coalesce(F.sum("cb"), F.lit(0.0)).alias("sb"),
    )
    expected = F.when(F.col("n") < 2, 0.0).otherwise(F.col("sa") * F.col("sb") / c2(F.col("n")))
    maximum = (F.col("sa") + F.col("sb")) / 2
    ari = F.when(maximum == expected, F.lit(1.0)).otherwise((F.col("idx") - expected) / (maximum - expected))
    return sums.select(F.col("n").cast("long").alias("codes"), ari.alias("ari"))


def run_adjusted_rand(spark: SparkSession, tables_dir: str, run_a: int | None = None, run_b: int | None = None) -> DataFrame:
    """Adjusted Rand index between two runs' labelings, indifferent to renumbering."""
    t = Tables(spark, tables_dir)
    a, b = _run_pair(t, run_a, run_b)
    return adjusted_rand(contingency(t.label_history, a, b)).select(
        F.lit(a).cast("long").alias("run_a"), F.lit(b).cast("long").alias("run_b"), "codes", "ari"
    )


def approx_distinct_codes(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null codes labelled by each run (HyperLogLog++, 1 % error)."""
    t = Tables(spark, tables_dir)
    return t.label_history.groupBy("run_id").agg(
        F.approx_count_distinct("code", rsd=rsd).cast("long").alias("approx_codes")
    )


LABEL_COVERAGE_SQL = f"""
WITH p AS (
  SELECT DISTINCT code FROM food_products
  WHERE code IS NOT NULL AND code <> 0
    AND NOT ({' AND '.join(f'{c} IS NULL' for c in LOADED_COLUMNS if c != 'code')})
),
l AS (
  SELECT run_id, count(DISTINCT code) AS labelled FROM label_history
  WHERE code IN (SELECT code FROM p) GROUP BY run_id
)
SELECT m.run_id, (SELECT count(*) FROM p) AS products, coalesce(l.labelled, 0) AS labelled,
       coalesce(l.labelled, 0) / (SELECT count(*) FROM p) AS coverage
FROM model_runs m LEFT JOIN l ON m.run_id = l.run_id
WHERE m.status = 'succeeded'
"""


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per succeeded run: current product codes, how many the run labelled, and the share.

    Product codes are the distinct non-null, non-zero codes of rows that are not
    write-back leftovers.  A drop in coverage between runs points at a partial
    write-back.  Both sides are one row per (run, code) or per code before the
    semi join, so hot codes cannot skew it.
    """
    t = Tables(spark, tables_dir)
    codes = (
        _leftover_free(t.food_products)
        .select("code")
        .filter(F.col("code").isNotNull() & (F.col("code") != 0))
        .distinct()
    )
    n = codes.count()
    labelled = (
        t.label_history.select("run_id", "code")
        .filter(F.col("code").isNotNull())
        .distinct()
        .join(codes, "code", "left_semi")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("labelled"))
    )
    runs = _runs(t).filter(F.col("status") == "succeeded").select("run_id")
    out = runs.join(labelled, "run_id", "left").select(
        "run_id", F.lit(n).cast("long").alias("products"), F.coalesce("labelled", F.lit(0)).cast("long").alias("labelled")
    )
    return out.withColumn("coverage", F.col("labelled") / F.lit(float(n)) if n else F.lit(None).cast("double"))
