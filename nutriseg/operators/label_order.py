"""Which of a product's labels counts: the newest succeeded run's, as a plain maximum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# A label write's precedence packed into one exact decimal(38,0), so that "the
# newest run, then the latest write, then the smaller label" is a plain max()
# over a fixed-width value and runs as a hash aggregate:
#     key = run_rank * 10^29 + (written_at in microseconds + 4 * 10^18) * 10^10 + (2147483647 - prediction)
# with run_rank < 10^9, any int as prediction and written_at within 100,000 years of 1970.
_RANK_SCALE = "CAST(1" + 29 * "0" + " AS DECIMAL(38,0))"
_TIME_SCALE = "CAST(10000000000 AS DECIMAL(38,0))"
_TIME_SHIFT = 4 * 10**18
MAX_LABEL = 2**31 - 1


def ranked_runs(runs: DataFrame) -> DataFrame:
    """Succeeded runs numbered 1.. by start time (then run id); the table is one row per run."""
    ok = runs.filter(F.col("status") == "succeeded").select("run_id", "started_at")
    return ok.withColumn("run_rank", F.row_number().over(Window.orderBy("started_at", "run_id")))


def label_key() -> Column:
    """The packed precedence of a row with ``run_rank``, ``written_at`` and ``prediction``."""
    return F.expr(
        f"CAST(run_rank AS DECIMAL(38,0)) * {_RANK_SCALE}"
        f" + (CAST(unix_micros(written_at) AS DECIMAL(38,0)) + CAST({_TIME_SHIFT} AS DECIMAL(38,0))) * {_TIME_SCALE}"
    ) + (F.lit(MAX_LABEL) - F.col("prediction").cast("long")).cast("decimal(38,0)")


def decode_label_key(key: str) -> list:
    """Columns ``run_rank``, ``written_at`` and ``prediction`` of a packed key column."""
    shift = f"CAST({_TIME_SHIFT} AS DECIMAL(38,0))"
    return [
        F.expr(f"{key} div {_RANK_SCALE}").cast("int").alias("run_rank"),
        F.expr(f"timestamp_micros(CAST((pmod({key}, {_RANK_SCALE}) div {_TIME_SCALE}) - {shift} AS BIGINT))").alias(
            "written_at"
        ),
        F.expr(f"CAST({MAX_LABEL} - pmod({key}, {_TIME_SCALE}) AS INT)").alias("prediction"),
    ]


def winning_labels(labels: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per code: the newest succeeded run's label, latest write, smaller label on ties.

    The precedence is one fixed-width key per row, so the reduction is an
    ordinary partial hash aggregate: a code with millions of rows is combined
    inside each task before the shuffle, and the result does not depend on row
    order or repeats.
    """
    ranked = ranked_runs(runs)
    best = (
        labels.filter(F.col("code").isNotNull())
        .join(ranked.select("run_id", "run_rank"), "run_id")
        .groupBy("code")
        .agg(F.max(label_key()).alias("k"))
    )
    decoded = best.select("code", *decode_label_key("k"))
    return decoded.join(ranked.select("run_id", "run_rank"), "run_rank").select("code", "run_id", "prediction", "written_at")
