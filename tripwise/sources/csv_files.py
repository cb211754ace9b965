"""CSV files on shared storage: reading with inferred or declared types, writing.

Writing is parallel by default: one file per partition, each with its own
header line. A set number of files is produced by a round-robin
``repartition(n)`` rather than ``coalesce(n)``, which would also squeeze the
upstream stage into ``n`` tasks. The writer never overwrites: an existing
target folder makes the write fail.

Text is written exactly: outer white space is kept, an empty string is
written quoted so that it stays distinct from null, NaN is ``NaN`` and
times keep their microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.operators.ids import with_batch_ids
from tripwise.storage import count_data_files, write_text

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Options shared by the writer and the reader so that a round trip is exact.
# Null is written as an empty field and an empty string as "" (quoted).
ROUND_TRIP_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "nanValue": "NaN",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "escape": '"',
}

# On reading, the parser hands back its null marker for an empty unquoted
# field and an empty string for a quoted one. With the marker set to a NUL
# character, which CSV text never holds, only the unquoted field becomes
# null and the quoted empty string survives.
READ_OPTIONS = {**ROUND_TRIP_OPTIONS, "nullValue": "\u0000"}


# Line breaks would end a row, since files are split at them. They are written
# as two characters, and so is the backslash that marks them.
BREAKS = (("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"))


def _replaced(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    texts = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            texts[field.name] = F.col(f"`{field.name}`")
            for old, new in pairs:
                texts[field.name] = F.replace(texts[field.name], F.lit(old), F.lit(new))
    return df.withColumns(texts) if texts else df


def hide_breaks(df: DataFrame) -> DataFrame:
    """Write line breaks in texts as ``\\n`` and ``\\r``, and a backslash as ``\\s``."""
    return _replaced(df, BREAKS)


def show_breaks(df: DataFrame) -> DataFrame:
    """Undo ``hide_breaks``."""
    return _replaced(df, [(new, old) for old, new in reversed(BREAKS)])


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV files with a header, inferring each column's type from its values.

    Times are read without a zone. Inference costs an extra pass over the data; prefer a declared schema for
    large inputs.
    """
    if not isinstance(paths, str):
        paths = list(paths)
    found = spark.read.csv(paths, header=True, inferSchema=True).schema
    local = [
        T.StructField(f.name, T.TimestampNTZType() if isinstance(f.dataType, T.TimestampType) else f.dataType)
        for f in found.fields
    ]
    return spark.read.csv(paths, header=True, schema=T.StructType(local))


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    check_header: bool = True,
    trim_spaces: bool = False,
    escaped_breaks: bool = False,
) -> DataFrame:
    """Read CSV files with a header and a declared schema (no inference pass).

    With ``check_header`` the header of every file is compared with the
    schema, so a file with reordered columns raises instead of being read by
    position. ``trim_spaces`` drops spaces around every field, header names
    included: files whose headers are padded (``k, f, t``) then pass the
    check, at the price of trimming text values too. ``escaped_breaks`` restores
    the line breaks and backslashes of files that ``write_csv`` wrote.
    """
    if not isinstance(paths, str):
        paths = list(paths)
    options = dict(READ_OPTIONS)
    if trim_spaces:
        options.update(ignoreLeadingWhiteSpace="true", ignoreTrailingWhiteSpace="true")
    reader = spark.read.schema(schema).options(**options)
    if check_header:
        reader = reader.option("enforceSchema", "false")
    rows = reader.csv(paths)
    return show_breaks(rows) if escaped_breaks else rows


def write_csv(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write ``df`` as CSV with a header line in every file to a new folder.

    ``num_files`` gives exactly that many data files, with rows dealt evenly;
    files beyond the number of rows hold just the header. Otherwise Spark writes
    one file per partition in parallel. Line breaks in texts are escaped (see
    ``hide_breaks``). Fails when ``path`` exists.
    """
    out = hide_breaks(df)
    if num_files is None:
        out.write.mode("errorifexists").options(**ROUND_TRIP_OPTIONS).csv(path)
        return
    if num_files < 1:
        raise ValueError("num_files must be at least 1")
    numbered, backing = with_batch_ids(out, 0, "_file")
    try:
        dealt = numbered.repartitionById(num_files, (F.col("_file") % num_files).cast("int")).drop("_file")
        dealt.write.mode("errorifexists").options(**ROUND_TRIP_OPTIONS).csv(path)
    finally:
        backing.unpersist()
    for number in range(count_data_files(df.sparkSession, path), num_files):
        write_text(df.sparkSession, f"{path}/part-{number:05d}-empty.csv", ",".join(df.columns) + "\n")
