"""Schema-aligning unions and column-inventory analysis.

Unions line columns up by name (case-insensitively, as Spark resolves
names), cast explicitly so a type conflict never fails at run time, and tag
each row with the table it came from.  Inventory functions work on the
small ``(table_name, column_name, data_type, ordinal_position)`` table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_aligned(tables: dict[str, DataFrame], source_col: str = "source_table", order: str = "first",
                  types: str = "first") -> DataFrame:
    """Bag union of any number of tables, all columns of all of them, lineage column last.

    ``order='first'``  columns in first-seen order (table order as given);
    ``order='sorted'`` columns sorted by name (byte order).
    ``types='first'``  each column takes its type in the first table that has it;
    other tables' values are cast with ``try_cast`` (NULL when impossible).
    Absent columns are NULL.
    """
    names: dict[str, str] = {}  # lower name -> first spelling
    dtypes: dict[str, str] = {}
    for df in tables.values():
        for field in df.schema.fields:
            key = field.name.lower()
            if key not in names:
                names[key] = field.name
                dtypes[key] = field.dataType.simpleString()
    keys = list(names)
    if order == "sorted":
        keys = sorted(keys, key=lambda k: names[k].encode())
    elif order != "first":
        raise ValueError(f"order must be 'first' or 'sorted', not {order!r}")

    parts = []
    for table, df in tables.items():
        present = {f.name.lower(): f for f in df.schema.fields}
        cols = []
        for k in keys:
            target = dtypes[k]
            if k in present:
                f = present[k]
                c = F.col(f"`{f.name}`")
                if types == "first" and f.dataType.simpleString() != target:
                    c = c.try_cast(target)
            else:
                c = F.lit(None).cast(target)
            cols.append(c.alias(names[k]))
        parts.append(df.select(*cols, F.lit(table).alias(source_col)))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _lower_inventory(inventory: DataFrame) -> DataFrame:
    return inventory.withColumn("column_name", F.lower(F.col("column_name")))


def schema_diff(inventory: DataFrame, a: str, b: str) -> DataFrame:
    """Each column name of tables ``a`` and ``b``: common, only_in_a or only_in_b, with both types."""
    inv = _lower_inventory(inventory)
    left = inv.filter(F.col("table_name") == a).groupBy("column_name").agg(F.min("data_type").alias("type_a"))
    right = inv.filter(F.col("table_name") == b).groupBy(F.col("column_name").alias("_b_name")).agg(
        F.min("data_type").alias("type_b")
    )
    joined = left.join(right, left["column_name"] == right["_b_name"], "full_outer")
    return joined.select(
        F.coalesce(F.col("column_name"), F.col("_b_name")).alias("column_name"),
        F.when(F.col("column_name").isNotNull() & F.col("_b_name").isNotNull(), "common")
        .when(F.col("column_name").isNotNull(), "only_in_a")
        .otherwise("only_in_b")
        .alias("status"),
        "type_a",
        "type_b",
    )


def _sorted_list(c: str):
    return F.array_join(F.array_sort(F.collect_set(c)), ", ")


def column_usage(inventory: DataFrame) -> DataFrame:
    """Per column name: how many tables use it, which ones and with which types; most used first."""
    return (
        _lower_inventory(inventory)
        .groupBy("column_name")
        .agg(
            F.count_distinct("table_name").alias("n_tables"),
            _sorted_list("table_name").alias("tables"),
            _sorted_list("data_type").alias("data_types"),
        )
        .orderBy(F.col("n_tables").desc(), "column_name")
    )


def column_presence(inventory: DataFrame, tables: list[str]) -> DataFrame:
    """Yes/No matrix: one row per column name, one column per table."""
    inv = _lower_inventory(inventory).filter(F.col("table_name").isin(tables))
    wide = inv.groupBy("column_name").pivot("table_name", tables).agg(F.count(F.lit(1)))
    return wide.select(
        "column_name",
        *[F.when(F.coalesce(F.col(t), F.lit(0)) > 0, "Yes").otherwise("No").alias(t) for t in tables],
    )


def common_columns(inventory: DataFrame, tables: list[str]) -> DataFrame:
    """Column names present in every one of ``tables``, with their distinct types."""
    inv = _lower_inventory(inventory).filter(F.col("table_name").isin(tables))
    return (
        inv.groupBy("column_name")
        .agg(F.count_distinct("table_name").alias("_n"), _sorted_list("data_type").alias("data_types"))
        .filter(F.col("_n") == len(set(tables)))
        .select("column_name", "data_types")
    )
