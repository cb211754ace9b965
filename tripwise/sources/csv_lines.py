"""Raw CSV files landed as a line table: one row per line of each file.

Files on storage become such a table with :func:`read_lines`.

A landing table ``(file_name, line_no, line)`` holds CSV files line by line,
line 1 being each file's header. Parsing it with column functions keeps the
whole job inside Spark: lines are split, unquoted and typed where they lie,
and only the per-file header verdicts (one short row per file) are joined
back, broadcast when their number is bounded.

Rules shared by every reader here:

* a trailing carriage return is removed, and double quotes around a value;
* a line that is then empty is blank and gives no row;
* a file whose header names, each trimmed of outer white space, differ from
  the layout gives no rows;
* a data line must have exactly as many comma-separated fields as the layout;
* an empty cell is null; an integer cell must be an optional minus sign and
  digits within the type's range, a double cell a decimal number or exactly
  ``NaN``, a time cell a ``yyyy-MM-dd HH:mm:ss`` text naming a real time;
  any other cell content is null (or, for the quarantine, a type failure);
* text cells are kept as given.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions.time import local_time, strip_outer_space
from tripwise.operators.joins import join_lookup
from tripwise.storage import new_run_folder

INTEGER_PATTERN = r"^-?\d+$"
DECIMAL_PATTERN = r"^-?(\d+(\.\d*)?|\.\d+)$"


def read_lines(spark: SparkSession, paths: str | Sequence[str], root: str) -> DataFrame:
    """Land text files as a line table: file_name, line_no (from 1), line.

    ``file_name`` is the path relative to ``root``. A folder of ``part-`` files, as
    Spark writes them, counts as one file whose lines run on from part to part, in the
    order of the parts' names. Spark reads each file in
    splits, in parallel; a line's number is the count of lines in the earlier
    splits of its file plus its place in its own split. Each split is counted
    once (one small row per split), the counts become per-file offsets, and
    the offsets are joined back to the lines, broadcast while the number of
    splits is bounded; no line is sorted or moved to another task. Line
    breaks are ``\n``, ``\r\n`` or ``\r``, and are not part of ``line``.

    Where Spark splits a file depends on the task slots at hand, so the lines
    are stored once, with their split and place, in a new run folder;
    counting and numbering both read that table.
    """
    if not isinstance(paths, str):
        paths = list(paths)
    raw = (
        spark.read.text(paths)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
            F.col("value").alias("line"),
        )
    )
    landed = f"{new_run_folder(spark, 'read_lines')}/lines"
    raw.write.mode("errorifexists").parquet(landed)
    raw = spark.read.schema(raw.schema).parquet(landed)
    splits = raw.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    whole = F.regexp_replace("_path", "/part-[^/]*$", "")
    earlier = Window.partitionBy(whole).orderBy("_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    # Local paths are written with one slash or three after their scheme.
    prefix = re.escape(re.sub("^file:/+", "/", root).rstrip("/")) + "/"
    lines = join_lookup(raw, offsets, ["_path", "_block"], "inner")
    return lines.select(
        F.regexp_extract(whole, f"{prefix}(.*)$", 1).alias("file_name"),
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )


def strip_cr(c: Column | str) -> Column:
    """The line without one trailing carriage return."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def unquote(c: Column) -> Column:
    """A value without one pair of surrounding double quotes.

    String tests and a substring rather than a regular expression: this runs
    on every cell of every line.
    """
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def glob_regex(pattern: str) -> str:
    """Regular expression for a file glob: ``*`` and ``?`` stop at ``/``."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def select_files(lines: DataFrame, pattern: str) -> DataFrame:
    """Lines of the files whose name matches a glob such as ``raw/*.csv``."""
    fixed = re.split(r"[*?]", pattern, maxsplit=1)[0]  # a prefix test reaches the scan, a pattern does not
    return lines.where(F.col("file_name").startswith(fixed) & F.col("file_name").rlike(glob_regex(pattern)))


def select_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of the files whose name starts with ``prefix``."""
    return lines.where(F.col("file_name").startswith(prefix))


def trimmed_names(header: Column) -> Column:
    """Comma-separated header names, each trimmed of outer white space."""
    return F.transform(F.split(header, ",", -1), strip_outer_space)


def header_names(lines: DataFrame) -> DataFrame:
    """One row per header piece: file_name, position (from 1), raw_name, name."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", strip_cr("line").alias("header")
    )
    return headers.select(
        "file_name", F.posexplode(F.split("header", ",", -1)).alias("pos", "raw_name")
    ).select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        strip_outer_space("raw_name").alias("name"),
    )


# Header verdicts, best first, with the codes they are aggregated as.
HEADER_STATUSES = ("exact", "padded", "reordered", "other")


def header_status_code(header: Column, layout: Sequence[str]) -> Column:
    """0 'exact', 1 'padded', 2 'reordered' or 3 'other' for a header against a layout."""
    names = trimmed_names(header)
    expected = F.array(*[F.lit(n) for n in layout])
    return (
        F.when(header == ",".join(layout), F.lit(0))
        .when(names == expected, F.lit(1))
        .when(
            (F.size(names) == len(layout)) & (F.array_sort(names) == F.array_sort(expected)),
            F.lit(2),
        )
        .otherwise(F.lit(3))
    )



def status_name(code: Column) -> Column:
    out = F.lit("other")
    for i, name in reversed(list(enumerate(HEADER_STATUSES))):
        out = F.when(code == i, F.lit(name)).otherwise(out)
    return out


def classify_headers(
    lines: DataFrame,
    layouts: Sequence[tuple[str, str, Sequence[str]]],
    default: tuple[str, Sequence[str]],
) -> DataFrame:
    """One row per file: file_name, layout, header_status, data_lines.

    ``layouts`` lists ``(file-name prefix, layout name, columns)``; a file
    matching no prefix gets the ``default`` ``(layout name, columns)``.
    ``data_lines`` counts non-blank lines after the header.

    The verdict is computed on the header line itself, as a small integer,
    so the per-file aggregation only carries fixed-width values: Spark plans
    it as a hash aggregate, partial before the shuffle and final after, and a
    file holding a third of all lines costs one partial row per task.
    """
    text = strip_cr("line")
    code = header_status_code(text, default[1])
    for prefix, _, columns in reversed(list(layouts)):
        code = F.when(F.col("file_name").startswith(prefix), header_status_code(text, columns)).otherwise(code)
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, code)).alias("_code"),
        F.count_if((F.col("line_no") > 1) & (text != "")).alias("data_lines"),
    )
    layout = F.lit(default[0])
    for prefix, name, _ in reversed(list(layouts)):
        layout = F.when(F.col("file_name").startswith(prefix), F.lit(name)).otherwise(layout)
    return per_file.select(
        "file_name",
        layout.alias("layout"),
        status_name(F.coalesce(F.col("_code"), F.lit(3))).alias("header_status"),
        F.col("data_lines").cast("bigint").alias("data_lines"),
    )


def _cell(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, type check) for one unquoted cell; empty cells are null."""
    empty = raw.isNull() | (raw == "")
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        value = F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast(dtype))
        return value, empty | value.isNotNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        value = F.when(raw == "NaN", F.lit(float("nan")).cast(dtype)).when(
            raw.rlike(DECIMAL_PATTERN), raw.try_cast(dtype)
        )
        return value, empty | value.isNotNull()
    if isinstance(dtype, T.TimestampNTZType):
        return local_time(raw), F.lit(True)
    return F.when(~empty, raw), F.lit(True)


@dataclass(frozen=True)
class ParsedLines:
    """Result of parsing a line table against a layout.

    ``lines``: file_name, line_no, reason (null when accepted) and the typed
    columns, one row per non-blank data line. ``rows``: the typed rows of
    every line with a good header and the right width, unreadable cells null.
    ``accepted``: the typed rows of lines with no failure at all.
    ``rejected_files``: files whose header does not match the layout.
    """

    lines: DataFrame
    rows: DataFrame
    accepted: DataFrame
    rejected_files: DataFrame


def parse_lines(lines: DataFrame, schema: T.StructType, type_checked: Sequence[str] | None = None) -> ParsedLines:
    """Parse every file of a line table against one declared layout.

    ``type_checked`` names the columns whose unreadable cells make a line a
    type failure (default: every numeric column). Other unreadable cells are
    null. Reasons, first match wins: 'header', 'width', 'type'.
    """
    names = [f.name for f in schema.fields]
    if type_checked is None:
        type_checked = [
            f.name
            for f in schema.fields
            if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.DoubleType, T.FloatType))
        ]
    expected = F.array(*[F.lit(n) for n in names])
    # Only rejected files are joined: those whose first line is another header or missing.
    wrong = lines.where(F.col("line_no") == 1).where(trimmed_names(strip_cr("line")) != expected).select("file_name")
    headless = lines.groupBy("file_name").agg(F.min("line_no").alias("_first")).where(F.col("_first") > 1)
    bad = wrong.union(headless.select("file_name")).distinct().withColumn("bad_header", F.lit(True))
    data = (
        lines.where(F.col("line_no") > 1)
        .select("file_name", "line_no", "line", strip_cr("line").alias("text"))
        .where(F.col("text") != "")
    )
    joined = join_lookup(data, bad, "file_name", "left").withColumn("header_ok", F.col("bad_header").isNull())
    # Staged projections: split each line once, unquote each cell once, then
    # type the cells. Catalyst keeps a non-trivial expression that is used
    # several times in its own projection, so each stage stays small enough
    # for whole-stage code generation.
    split = joined.select("file_name", "line_no", "line", "header_ok", F.split("text", ",", -1).alias("_fields"))
    cells = split.select(
        "file_name",
        "line_no",
        "line",
        "header_ok",
        F.size("_fields").alias("_width"),
        *[unquote(F.get(F.col("_fields"), i)).alias(f"_c{i}") for i in range(len(names))],
    )
    typed = {}
    checks = []
    for i, field in enumerate(schema.fields):
        value, ok = _cell(F.col(f"_c{i}"), field.dataType)
        typed[field.name] = value.cast(field.dataType)
        if field.name in type_checked:
            checks.append(ok)
    # Spark does not fuse an operator that holds a lambda into one generated method. It generates many small
    # ones instead, which the JVM compiles; a method for all cells would be too long for that.
    type_ok = F.forall(F.array(*checks), lambda ok: ok) if checks else F.lit(True)
    reason = (
        F.when(~F.col("header_ok"), F.lit("header"))
        .when(F.col("_width") != len(names), F.lit("width"))
        .when(~type_ok, F.lit("type"))
    )
    # A filter on the reason would take a copy of all the tests above it to wherever it is pushed. It does not
    # pass a generator, so each line is typed once, into a list of one row. (The outer form adds no filter of its own.)
    outcome = F.array(F.struct(reason.alias("reason"), *[typed[n].alias(n) for n in names]))
    parsed = cells.select("file_name", "line_no", "line", outcome.alias("_row")).select(
        "file_name", "line_no", "line", F.inline_outer("_row")
    )
    # Readable lines are chosen on the cheap header and width tests before
    # any cell is typed, so the typing is not repeated inside a filter.
    readable = cells.where(F.col("header_ok") & (F.col("_width") == len(names)))
    rows = readable.select(*[typed[n].alias(n) for n in names])
    accepted = parsed.where(F.col("reason").isNull()).select(*names)
    return ParsedLines(lines=parsed, rows=rows, accepted=accepted, rejected_files=bad.select("file_name"))
