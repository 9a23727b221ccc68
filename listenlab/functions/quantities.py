"""Memory quantities as printed by container statistics and the job (`41.7MiB`, `12.50 MiB`)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number, optional spaces, then a binary unit (case-sensitive).
_QUANTITY = r"^([0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*(B|KiB|MiB|GiB|TiB)$"

# Size of each unit in MiB, by powers of 1024.
_MIB_PER_UNIT = {"B": 1.0 / 1048576.0, "KiB": 1.0 / 1024.0, "MiB": 1.0, "GiB": 1024.0, "TiB": 1048576.0}


def to_mib(c: Column) -> Column:
    """Parse a quantity such as `1.5GiB` into MiB; NULL when absent or not a quantity (`n/a`)."""
    text = F.regexp_replace(c, r"^\s+|\s+$", "")
    number = F.regexp_extract(text, _QUANTITY, 1)
    unit = F.regexp_extract(text, _QUANTITY, 2)
    factor = F.lit(None).cast("double")
    for name, mib in _MIB_PER_UNIT.items():
        factor = F.when(unit == name, F.lit(mib)).otherwise(factor)
    return F.when(number != "", number.cast("double") * factor)


def mib_text(num_bytes: Column) -> Column:
    """Bytes as the job prints memory: MiB with two decimals and a spaced unit (`12.50 MiB`)."""
    return F.format_string("%.2f MiB", num_bytes / F.lit(1048576.0))
