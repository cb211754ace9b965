"""Cleaning rules for trip tables: projections, null, range and box filters.

Every rule is a plain ``DataFrame -> DataFrame`` function built from native
predicates, so Catalyst merges consecutive filters and pushes the comparisons
into the Parquet scan. A null operand always rejects a row. NaN follows
Spark's ordering, where NaN is above every number: it passes ``!= 0`` and a
lower bound alone, and fails any range with an upper bound.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.schema import CITY_BOX, ENDPOINTS, UNUSED_COLUMNS


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip outer white space from every column name; values are untouched."""
    mapping = {name: name.strip() for name in df.columns if name != name.strip()}
    return df.withColumnsRenamed(mapping) if mapping else df


def drop_columns(df: DataFrame, names: Iterable[str] = UNUSED_COLUMNS) -> DataFrame:
    """Drop the named columns; names that are not columns are ignored."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present)


def move_column_first(df: DataFrame, name: str) -> DataFrame:
    """Put one column first and keep the others in their order."""
    if name not in df.columns:
        raise ValueError(f"no column {name!r} in {df.columns}")
    return df.select(name, *[c for c in df.columns if c != name])


def valid_value(df: DataFrame, name: str) -> Column:
    """True when the column is not null and, for floating columns, not NaN."""
    col = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def all_valid(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """Conjunction of :func:`valid_value` over ``subset`` (all columns by default)."""
    names = list(subset) if subset is not None else df.columns
    cond = F.lit(True)
    for name in names:
        cond = cond & valid_value(df, name)
    return cond


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows where no column of ``subset`` is null or NaN.

    Written as explicit ``IS NOT NULL`` / ``NOT isnan`` predicates rather than
    ``na.drop`` so that the null tests reach the Parquet scan.
    """
    return df.where(all_valid(df, subset))


def nonzero(column: str) -> Column:
    """``column != 0``; null fails, NaN and negatives pass, -0.0 counts as 0."""
    return F.col(column) != 0


def in_range(column: str, lo: float | None, hi: float | None, closed: str = "neither") -> Column:
    """Range predicate; ``closed`` is 'neither', 'left', 'right' or 'both'."""
    col = F.col(column)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((col >= lo) if closed in ("left", "both") else (col > lo))
    if hi is not None:
        cond = cond & ((col <= hi) if closed in ("right", "both") else (col < hi))
    return cond


def filter_range(df: DataFrame, column: str, lo: float | None, hi: float | None, closed: str = "neither") -> DataFrame:
    """Keep rows whose ``column`` lies in the range."""
    return df.where(in_range(column, lo, hi, closed))


def filter_nonzero_passengers(df: DataFrame) -> DataFrame:
    """Keep rows with a passenger count other than 0 (negatives and >6 pass)."""
    return df.where(nonzero("passenger_count"))


def filter_nonzero_distance(df: DataFrame) -> DataFrame:
    """Keep rows with a distance other than 0 (NaN and negatives pass)."""
    return df.where(nonzero("trip_distance"))


# Range presets of the model workflows.
DURATION_WIDE = dict(column="trip_time_in_secs", lo=60, hi=7200, closed="right")
DURATION_NARROW = dict(column="trip_time_in_secs", lo=30, hi=3000, closed="neither")
PASSENGER_RANGE = dict(column="passenger_count", lo=0, hi=6, closed="right")
DISTANCE_RANGE = dict(column="trip_distance", lo=0, hi=50, closed="neither")


def duration_wide(df: DataFrame) -> DataFrame:
    """Trips of more than one minute and at most two hours: 60 < t <= 7200."""
    return filter_range(df, **DURATION_WIDE)


def duration_narrow(df: DataFrame) -> DataFrame:
    """Trips of more than 30 s and less than 3000 s."""
    return filter_range(df, **DURATION_NARROW)


def passenger_range(df: DataFrame) -> DataFrame:
    """One to six passengers: 0 < n <= 6."""
    return filter_range(df, **PASSENGER_RANGE)


def distance_range(df: DataFrame) -> DataFrame:
    """Distance above 0 and below 50."""
    return filter_range(df, **DISTANCE_RANGE)


def in_box(box: dict = CITY_BOX, endpoints: Sequence[tuple[str, str]] = ENDPOINTS) -> Column:
    """Every endpoint's latitude and longitude lie in the box, bounds included."""
    cond = F.lit(True)
    for lon, lat in endpoints:
        cond = (
            cond
            & F.col(lat).between(box["lat_min"], box["lat_max"])
            & F.col(lon).between(box["lon_min"], box["lon_max"])
        )
    return cond


def filter_bounding_box(df: DataFrame, box: dict = CITY_BOX, endpoints: Sequence[tuple[str, str]] = ENDPOINTS) -> DataFrame:
    """Keep rows whose endpoints all lie in the box."""
    return df.where(in_box(box, endpoints))


def duration_wide_ok() -> Column:
    return in_range(**DURATION_WIDE)


def duration_narrow_ok() -> Column:
    return in_range(**DURATION_NARROW)


def passengers_ok() -> Column:
    return in_range(**PASSENGER_RANGE)


def distance_ok() -> Column:
    return in_range(**DISTANCE_RANGE)


def clean_for_gbt(df: DataFrame) -> DataFrame:
    """The boosted-tree rules together: wide duration, 1-6 passengers, city box."""
    return df.where(duration_wide_ok() & passengers_ok() & in_box())


def clean_for_linear(df: DataFrame) -> DataFrame:
    """The least-squares rules together: narrow duration and 0 < distance < 50."""
    return df.where(duration_narrow_ok() & distance_ok())


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (null = null, NaN = NaN).

    A partial aggregate runs before the shuffle, so repeats collapse on the
    map side; the grouping key is the whole row, so a hot taxi or trip number
    does not concentrate rows in one task.
    """
    return df.distinct()


def add_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Append a unique, non-null 64-bit id; values have gaps and follow the layout.

    No shuffle and no job: each partition numbers its own rows.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def dedupe_then_number(df: DataFrame, name: str = "id") -> DataFrame:
    """Remove repeated rows, then number what is left, id first.

    Numbering first would make every row distinct and the de-duplication a
    no-op; numbering last also lets filters reach the scan.
    """
    return move_column_first(add_row_id(drop_duplicate_rows(df), name), name)


def preview_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows as a table; repeatable when sort keys are given.

    Ascending with nulls first, NaN above every number, text by code point.
    With keys this plans as a top-k (``TakeOrderedAndProject``), not a sort.
    """
    if order_by is None:
        return df.limit(n)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the row with the largest ``order`` value.

    Ties on ``order`` go to the largest remaining columns, so the choice does
    not depend on the layout; exact repeats collapse. Written as a max over a
    struct, which Spark aggregates partially before the shuffle: a key that
    holds a third of all rows sends one partial row per task, not its rows.
    """
    others = [c for c in df.columns if c not in (key, order)]
    latest = df.groupBy(key).agg(F.max(F.struct(order, *others)).alias("_latest"))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in [order, *others]]).select(*df.columns)


def last_correction(df: DataFrame, key: str, sequence: str, ignored: Sequence[str] = ()) -> DataFrame:
    """One row per key: the last in ``sequence`` that does not repeat an earlier one.

    Rows repeat each other if they agree in all columns but ``sequence``, which
    is unique, and the ignored ones. An original sent again after its correction
    therefore does not undo the correction.
    """
    content = [c for c in df.columns if c != sequence and c not in ignored]
    versions = df.groupBy(*content).agg(F.min(sequence).alias(sequence))
    latest = versions.groupBy(key).agg(F.max(sequence).alias(sequence)).select(sequence)
    return df.join(latest, sequence, "left_semi")
