"""Data-quality reports and quarantine routing for trip tables.

Reports are single-pass global aggregates: each worker folds its partition
into one partial row, so their cost grows with the data but their shuffle
does not. Results are reshaped into long form with ``stack``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions.time import strip_outer_space
from tripwise.operators import cleaning as C
from tripwise.operators.digest import row_hashes
from tripwise.schema import UNUSED_COLUMNS


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def column_null_counts(df: DataFrame) -> DataFrame:
    """Nulls, NaN and blank text per column: one row per column, in table order.

    ``nan_count`` counts NaN in floating columns and ``blank_count`` non-null
    text that is empty after trimming white space; both are 0 for other types.
    """
    aggs = []
    names = []
    for i, field in enumerate(df.schema.fields):
        col = F.col(field.name)
        nulls = F.count_if(col.isNull())
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            nans = F.count_if(F.isnan(col))
        else:
            nans = F.lit(0).cast("bigint")
        if isinstance(field.dataType, T.StringType):
            blanks = F.count_if(strip_outer_space(col) == "")
        else:
            blanks = F.lit(0).cast("bigint")
        aggs += [nulls.alias(f"n{i}"), nans.alias(f"a{i}"), blanks.alias(f"b{i}")]
        names.append(field.name)
    wide = df.agg(*aggs)
    pieces = ", ".join(f"{_sql_str(n)}, {i}, n{i}, a{i}, b{i}" for i, n in enumerate(names))
    long = wide.selectExpr(
        f"stack({len(names)}, {pieces}) AS (column_name, position, null_count, nan_count, blank_count)"
    )
    return long.orderBy("position").drop("position")


def rule_predicates(df: DataFrame) -> dict[str, Column]:
    """Row predicates of the single-row cleaning rules, each applied alone."""
    model_columns = [c for c in df.columns if c not in UNUSED_COLUMNS]
    return {
        "drop_null_rows": C.all_valid(df, model_columns),
        "filter_nonzero_passengers": C.nonzero("passenger_count"),
        "filter_nonzero_distance": C.nonzero("trip_distance"),
        "filter_duration_wide": C.duration_wide_ok(),
        "filter_duration_narrow": C.duration_narrow_ok(),
        "filter_passenger_range": C.passengers_ok(),
        "filter_distance_range": C.distance_ok(),
        "filter_bounding_box": C.in_box(),
    }


def cleaning_rule_report(df: DataFrame) -> DataFrame:
    """Rows kept and removed by each cleaning rule applied alone, in one pass.

    The distinct-row rule keeps one row per distinct row. Those are counted by two
    hashes of the row, so the shuffle carries hashes and counts instead of whole rows.
    Repeats collapse before it, and a hot taxi or trip number cannot skew it. One scan
    and one shuffle serve all nine rules.
    """
    preds = rule_predicates(df)
    aggs = [F.count_if(p).alias(f"k{i}") for i, p in enumerate(preds.values())]
    wide = df.agg(F.count(F.lit(1)).alias("total"), *aggs, F.count_distinct(*row_hashes(df)).alias(f"k{len(preds)}"))
    names = list(preds) + ["drop_duplicate_rows"]
    pieces = ", ".join(f"{_sql_str(name)}, {i}, k{i}" for i, name in enumerate(names))
    report = wide.selectExpr(f"stack({len(names)}, {pieces}) AS (rule, position, kept)", "total")
    return report.orderBy("position").select("rule", "kept", (F.col("total") - F.col("kept")).alias("removed"))


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose predicate is not true (null counts as failing)."""
    reason = F.lit(None).cast("string")
    for name, ok in reversed(list(rules)):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


GBT_RULES = (
    ("duration", C.duration_wide_ok),
    ("passengers", C.passengers_ok),
    ("bounding_box", C.in_box),
)


def tag_gbt_failures(df: DataFrame, name: str = "reason") -> DataFrame:
    """Append the first failing boosted-tree cleaning rule, or null when all pass."""
    return df.withColumn(name, first_failure([(n, f()) for n, f in GBT_RULES]))


def route_by_reason(tagged: DataFrame, folder: str, reason: str = "reason") -> tuple[str, str]:
    """Write passing and failing rows as two Parquet tables and return their paths.

    The clean table holds the passing rows unchanged, the quarantine the failing
    ones with their reason. Two filtered writes read the input twice but spare
    the sort by route that one partitioned write needs.
    """
    clean, quarantine = f"{folder}/clean", f"{folder}/quarantine"
    tagged.where(F.col(reason).isNull()).drop(reason).write.mode("errorifexists").parquet(clean)
    tagged.where(F.col(reason).isNotNull()).write.mode("errorifexists").parquet(quarantine)
    return clean, quarantine
