"""C `ctime` text (`Mon Jan  6 02:15:35 2025`), the time stamp format of run records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations in calendar order, as ctime prints them.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_CTIME = r"^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+([0-9]{1,2})\s+([0-9]{2}):([0-9]{2}):([0-9]{2})\s+([0-9]{4})\s*$"


def format_ctime(ts: Column) -> Column:
    """`Www Mmm d HH:MM:SS YYYY` with the day padded by a space to two characters; seconds truncated."""
    return F.concat(
        F.date_format(ts, "EEE MMM "),
        F.lpad(F.dayofmonth(ts).cast("string"), 2, " "),
        F.date_format(ts, " HH:mm:ss yyyy"),
    )


def parse_ctime(text: Column) -> Column:
    """Parse ctime text into a TIMESTAMP_NTZ; NULL when absent or not a valid date and time."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, _CTIME, i)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), part(1))
    return F.when(
        (part(2) != "") & (month > 0),
        F.try_make_timestamp_ntz(
            part(6).cast("int"),
            month.cast("int"),
            part(2).cast("int"),
            part(3).cast("int"),
            part(4).cast("int"),
            part(5).cast("decimal(8,6)"),
        ),
    )
