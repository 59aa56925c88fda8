"""What a load changes: the difference between stored rows and the rows that replace them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.entities import EntitySpec
from docmart.functions import array_or_empty
from docmart.functions.json_text import one_json_value


def comparable(spec: EntitySpec, name: str, value: Column) -> Column:
    """A value in the form in which it is compared with another version of itself.

    Lists that a load repairs are never NULL. JSON text is brought into one form, so that spacing and
    escapes make no difference; text that is not JSON is compared as it is.
    """
    if name in spec.repaired_arrays:
        return array_or_empty(value)
    if name in spec.json_columns:
        return F.coalesce(F.to_json(one_json_value(value)), value)
    return value


def row_changes(spec: EntitySpec, stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row (table_name, key_value, change, changed_columns) per incoming row that is new or differs.

    Both sides hold a key once. NULL equals NULL. A key that is not stored is inserted; changed_columns then
    is empty. For an updated one it lists the differing columns by name. Stored rows are read once and meet
    the batch in one join on the key.
    """
    values = [c for c in spec.column_names if c != spec.key]
    side = lambda df, name: df.select(
        spec.key, F.struct(*[comparable(spec, c, F.col(c)).alias(c) for c in values]).alias(name)
    )
    old, new = side(stored, "old"), side(incoming, "new")
    both = new.join(old, spec.key, "left")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(values)]
    changed = F.filter(F.array(*differs), lambda c: c.isNotNull())
    inserted = F.col("old").isNull()
    return both.select(
        F.lit(spec.name).alias("table_name"),
        F.col(spec.key).alias("key_value"),
        F.when(inserted, "inserted").otherwise("updated").alias("change"),
        F.when(inserted, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    ).where((F.col("change") == "inserted") | (F.size("changed_columns") > 0))
