"""Duration parsing for timing logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def elapsed_seconds(text: Column) -> Column:
    """``SS.cc`` or ``M:SS.cc`` as seconds; more than one colon (hours) or junk gives NULL."""
    parts = F.split(text, ":")
    n = F.size(parts)
    secs = F.get(parts, n - 1).try_cast("double")
    mins = F.get(parts, 0).try_cast("double")
    return (
        F.when(n == 1, secs)
        .when(n == 2, mins * 60 + secs)
    )
