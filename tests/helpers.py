"""Small product tables built by the tests."""

from __future__ import annotations

from nutriseg.schema import NUTRIENT_COLUMNS, PRODUCT_SCHEMA

ROLES_SCHEMA = "column_name string, role string, position int"


def roles_rows(numeric=NUTRIENT_COLUMNS):
    rows = [("code", "id", 0), ("product_name", "id", 1), ("categories_en", "categorical", 0)]
    rows += [(c, "numeric", i) for i, c in enumerate(numeric)]
    return rows


def product(code, values, name="p", categories="Snacks", prediction=None):
    """A product row; ``values`` fills the nutrients in order, the rest are 0."""
    vals = list(values) + [0.0] * (len(NUTRIENT_COLUMNS) - len(values))
    return (code, name, *[None if v is None else float(v) for v in vals], categories, prediction)


def products_table(rows):
    return rows, PRODUCT_SCHEMA


def shuffled_bytes(df):
    """Collect ``df`` and return its rows with the bytes, before compression, that its shuffles moved."""

    def moved(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return moved(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return moved(node.plan())
        own = node.metrics().apply("dataSize").value() if name == "ShuffleExchangeExec" else 0
        children = node.children()
        return own + sum(moved(children.apply(i)) for i in range(children.size()))

    rows = df.collect()
    return rows, moved(df._jdf.queryExecution().executedPlan())
