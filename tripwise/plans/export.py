"""Export of raw trip records to the filtered layout as CSV.

The export trims the column names, drops the trip number and the
identifying and unused columns, keeps trips with a non-null, non-zero
distance and passenger count (NaN and negative values pass), puts a fresh
unique id first and writes CSV with a header to a new folder. Time texts are
kept as given. The id is assigned per partition without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripwise.operators import cleaning as C
from tripwise.schema import EXPORT_DROPPED_COLUMNS, EXPORT_SCHEMA
from tripwise.sources.csv_files import read_csv, write_csv


def export_selection(raw: DataFrame) -> DataFrame:
    """The exported rows and columns, before numbering."""
    rows = C.drop_columns(C.trim_column_names(raw), EXPORT_DROPPED_COLUMNS)
    return rows.where(C.nonzero("trip_distance") & C.nonzero("passenger_count"))


def export_rows(raw: DataFrame) -> DataFrame:
    """The exported rows, id first, before writing."""
    return C.move_column_first(C.add_row_id(export_selection(raw), "id"), "id")


def export_trips(raw: DataFrame, path: str, num_files: int | None = None) -> DataFrame:
    """Write the export to ``path`` (which must not exist) and read it back."""
    write_csv(export_rows(raw), path, num_files)
    return read_csv(raw.sparkSession, path, EXPORT_SCHEMA, escaped_breaks=True)
