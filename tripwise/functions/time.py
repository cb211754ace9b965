"""Parsing of trip time texts into local date-times.

Trip times are wall-clock readings with no zone. They are parsed into
``TIMESTAMP_NTZ`` so that no session time zone can shift them: the text
``2013-03-10 02:30:00`` stays 02:30 even in a zone where that hour does not
exist. Unreadable texts give null and never raise, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# yyyy-MM-dd HH:mm:ss, with T allowed in place of the space.
LOCAL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters counted as white space when trimming: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    A character-set trim, not a regular expression: it runs on every time
    text of every row.
    """
    return F.trim(_col(c), F.lit(WHITE_SPACE))



def local_time(c: Column | str) -> Column:
    """Parse a time text into ``TIMESTAMP_NTZ``, or null when it does not parse.

    The text must be ``yyyy-MM-dd HH:mm:ss`` (``T`` may replace the space)
    after trimming outer white space, and must name a real date and time.
    """
    if isinstance(c, Column):
        text = c
    else:
        text = F.col(c)
    trimmed = strip_outer_space(text)
    # The cast accepts either separator; the pattern has already fixed the
    # shape, and the cast rejects dates and times that do not exist.
    return F.when(trimmed.rlike(LOCAL_TIME_PATTERN), trimmed.try_cast(TimestampNTZType()))


def parse_local_time(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the time texts of a column parsed by ``local_time``, once a row.

    Later filters on the time, or on what is derived from it, would be moved below a
    plain projection and parse the text again for each condition. They stay above
    ``explode``, here of one value a row.
    """
    return df.withColumn(name, F.explode(F.array(local_time(name))))
