"""Column layout of the product table and the roles that drive feature selection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The 18 loaded columns of the product table, in table order (the order of
# the export file header), followed by the label column added after the load.
LOADED_COLUMNS = (
    "code",
    "product_name",
    "energy_kcal_100g",
    "energy_100g",
    "fat_100g",
    "saturated_fat_100g",
    "trans_fat_100g",
    "cholesterol_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "fiber_100g",
    "proteins_100g",
    "salt_100g",
    "sodium_100g",
    "calcium_100g",
    "iron_100g",
    "nutrition_score_fr_100g",
    "categories_en",
)
LABEL_COLUMN = "prediction"
PRODUCT_COLUMNS = LOADED_COLUMNS + (LABEL_COLUMN,)

NUTRIENT_COLUMNS = LOADED_COLUMNS[2:17]
TEXT_COLUMNS = ("product_name", "categories_en")

# Declared width of product_name in the width-limited product table.
PRODUCT_NAME_WIDTH = 255

PRODUCT_SCHEMA = T.StructType(
    [T.StructField("code", T.LongType(), True), T.StructField("product_name", T.StringType(), True)]
    + [T.StructField(c, T.DoubleType(), True) for c in NUTRIENT_COLUMNS]
    + [
        T.StructField("categories_en", T.StringType(), True),
        T.StructField(LABEL_COLUMN, T.IntegerType(), True),
    ]
)

# Header line of an export file: the loaded column names, comma-separated.
EXPORT_HEADER = ",".join(LOADED_COLUMNS)


@dataclass(frozen=True)
class FeatureRoles:
    """Ordered column roles: ids and categoricals are carried, numerics feed the model."""

    ids: tuple[str, ...]
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def carried(self) -> tuple[str, ...]:
        return self.ids + self.categorical

    @classmethod
    def from_mapping(cls, mapping: dict) -> FeatureRoles:
        """Build roles from ``{"id": [...], "numeric": [...], "categorical": [...]}``."""
        return cls(
            tuple(mapping.get("id", ())),
            tuple(mapping.get("numeric", ())),
            tuple(mapping.get("categorical", ())),
        )

    @classmethod
    def from_table(cls, roles: DataFrame) -> FeatureRoles:
        """Read roles from a ``(column_name, role, position)`` table.

        The table has one row per column of the product table, so it is bounded by
        the schema width.
        """
        rows = roles.select("column_name", "role", "position").collect()
        by_role: dict[str, list[tuple[int, str]]] = {}
        for r in rows:
            by_role.setdefault(r["role"], []).append((r["position"], r["column_name"]))
        ordered = {k: [name for _, name in sorted(v)] for k, v in by_role.items()}
        result = cls.from_mapping(ordered)
        if not result.numeric:
            raise ValueError("feature roles declare no numeric column")
        return result


DEFAULT_ROLES = FeatureRoles(
    ids=("code", "product_name"), numeric=NUTRIENT_COLUMNS, categorical=("categories_en",)
)
