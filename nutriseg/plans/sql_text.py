"""DuckDB text shared by the reference queries that state the feature and scoring jobs' results.

Views are named like the tables.  The numeric columns are taken in role order
(the order of ``feature_roles``).
"""

from __future__ import annotations

from nutriseg.schema import LOADED_COLUMNS, NUTRIENT_COLUMNS

X = NUTRIENT_COLUMNS


def complete_rows_cte() -> str:
    """CTEs ``c`` (float-cast role columns) and ``ok`` (complete rows)."""
    casts = ", ".join(f"CAST(TRY_CAST({x} AS FLOAT) AS DOUBLE) AS {x}" for x in X)
    finite = " AND ".join(f"isfinite({x})" for x in X)
    return (
        f"c AS (SELECT code, product_name, categories_en, {casts} FROM food_products),\n"
        f"ok AS (SELECT * FROM c WHERE {finite})"
    )


def own_deviation_cte() -> str:
    """CTE ``st``: row count and sample deviation of each feature over the complete rows."""
    devs = ", ".join(f"stddev_samp({x}) AS d{j}" for j, x in enumerate(X))
    return f"st AS (SELECT count(*) AS n, {devs} FROM ok)"


def own_scaled(j: int) -> str:
    return f"CASE WHEN st.n < 2 OR coalesce(st.d{j}, 0) = 0 THEN 0 ELSE {X[j]} / st.d{j} END"


def saved_run_cte() -> str:
    """CTE ``r``: the latest-started succeeded run with a saved scaler."""
    return (
        "r AS (SELECT run_id, scaler_std FROM model_runs WHERE status = 'succeeded' AND scaler_std IS NOT NULL "
        "ORDER BY started_at DESC, run_id DESC LIMIT 1)"
    )


def saved_scaled(j: int) -> str:
    return f"CASE WHEN r.scaler_std[{j + 1}] = 0 THEN 0 ELSE {X[j]} / r.scaler_std[{j + 1}] END"


def scored_cte(own_space: bool) -> str:
    """CTEs ending in ``scored``: complete rows, scaled features ``s0..``, prediction, distance.

    With ``own_space`` the rows are scaled by their own deviations and labelled
    with the latest succeeded run's centres; otherwise the run with a saved
    scaler provides both.
    """
    parts = [complete_rows_cte()]
    if own_space:
        parts.append(own_deviation_cte())
        parts.append(
            "r AS (SELECT run_id FROM model_runs WHERE status = 'succeeded' ORDER BY started_at DESC, run_id DESC LIMIT 1)"
        )
        scaled = ", ".join(f"{own_scaled(j)} AS s{j}" for j in range(len(X)))
        parts.append(f"sc AS (SELECT row_number() OVER () AS rid, ok.*, {scaled} FROM ok, st)")
    else:
        parts.append(saved_run_cte())
        scaled = ", ".join(f"{saved_scaled(j)} AS s{j}" for j in range(len(X)))
        parts.append(f"sc AS (SELECT row_number() OVER () AS rid, ok.*, {scaled} FROM ok, r)")
    dist = " + ".join(f"(s{j} - rc.centre[{j + 1}]) * (s{j} - rc.centre[{j + 1}])" for j in range(len(X)))
    parts.append(
        f"dd AS (SELECT sc.rid, rc.cluster, {dist} AS d FROM sc JOIN run_centres rc ON rc.run_id = (SELECT run_id FROM r))"
    )
    parts.append("best AS (SELECT rid, arg_min(cluster, (d, cluster)) AS prediction, min(d) AS distance FROM dd GROUP BY rid)")
    parts.append("scored AS (SELECT sc.*, best.prediction, best.distance FROM sc JOIN best ON sc.rid = best.rid)")
    return ",\n".join(parts)


def silhouette_cte() -> str:
    """CTEs over ``scored``: cluster moments ``cs`` and each row's silhouette ``sil``."""
    means = ", ".join(f"avg(s{j}) AS m{j}" for j in range(len(X)))
    variances = ", ".join(f"var_pop(s{j}) AS v{j}" for j in range(len(X)))
    dist = " + ".join(f"(s.s{j} - cs.m{j}) * (s.s{j} - cs.m{j})" for j in range(len(X)))
    var_sum = " + ".join(f"cs.v{j}" for j in range(len(X)))
    return ",\n".join(
        [
            f"cs AS (SELECT prediction AS k, count(*) AS n, {means}, {variances} FROM scored GROUP BY prediction)",
            f"dk AS (SELECT s.rid, s.prediction AS c, cs.k, cs.n, ({dist}) + ({var_sum}) AS dm FROM scored s, cs)",
            "ab AS (SELECT rid, c, max(CASE WHEN k = c THEN n END) AS nc, "
            "max(CASE WHEN k = c AND n > 1 THEN dm * n / (n - 1) END) AS a, min(CASE WHEN k <> c THEN dm END) AS b "
            "FROM dk GROUP BY rid, c)",
            "sil AS (SELECT rid, c, CASE WHEN nc = 1 OR a = b THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s FROM ab)",
        ]
    )
