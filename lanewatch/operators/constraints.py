"""Key checks of the stored tables: null keys, repeated keys and orphan references."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

VIOLATION_COLUMNS = ["table_name", "kind", "key_value", "rows"]


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """One ``null_key`` row (if any key is null) and one ``repeated_key`` row per repeated value."""
    nulls = (df.agg(F.count_if(F.col(key).isNull()).alias("rows")).where("rows > 0")
             .select(F.lit(table).alias("table_name"), F.lit("null_key").alias("kind"),
                     F.lit(None).cast("bigint").alias("key_value"), F.col("rows").cast("bigint")))
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
                .select(F.lit(table).alias("table_name"), F.lit("repeated_key").alias("kind"),
                        F.col(key).cast("bigint").alias("key_value"), F.col("count").cast("bigint").alias("rows")))
    return nulls.unionByName(repeated)


def orphan_references(child: DataFrame, table: str, ref: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-null references without a parent, with the number of child rows holding each.

    The child is reduced to one row per reference value before the anti join.
    """
    refs = child.where(F.col(ref).isNotNull()).groupBy(ref).count()
    parents = parent.select(F.col(parent_key).alias(ref)).where(F.col(ref).isNotNull())
    return (refs.join(parents, ref, "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit("orphan").alias("kind"),
                    F.col(ref).cast("bigint").alias("key_value"), F.col("count").cast("bigint").alias("rows")))


def store_violations(lanes: DataFrame | None, orders: DataFrame | None, detections: DataFrame | None) -> DataFrame:
    """Every violation in whichever of the three stored tables are given."""
    parts = []
    if lanes is not None:
        parts.append(key_violations(lanes, "lane_scores", "supplier_id"))
    if orders is not None:
        parts.append(key_violations(orders, "order_store", "order_id"))
        if lanes is not None:
            parts.append(orphan_references(orders, "order_store", "supplier_id", lanes, "supplier_id"))
    if detections is not None:
        parts.append(key_violations(detections, "detections", "result_id"))
        if orders is not None:
            parts.append(orphan_references(detections, "detections", "order_id", orders, "order_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_violations(lanes: DataFrame, merged: DataFrame, references: DataFrame) -> DataFrame:
    """Violations that a merge can have brought into tables that had none.

    ``merged`` holds the buckets of orders that were written anew, ``references`` the detections that point into
    them. Keys repeat only within a bucket, and no merge removes a lane or an order.
    """
    return (store_violations(lanes, merged, None)
            .unionByName(orphan_references(references, "detections", "order_id", merged, "order_id")))


class ConstraintViolation(RuntimeError):
    """Raised before publishing when a stored table would break its keys."""


def assert_no_violations(violations: DataFrame, sample: int = 20) -> None:
    found = violations.limit(sample).collect()
    if found:
        raise ConstraintViolation(f"{len(found)}+ key violations, for example: {[r.asDict() for r in found]}")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
