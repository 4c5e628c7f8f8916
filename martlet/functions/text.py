"""Text normalisation used for matching names, e-mails and statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match Unicode white space (no-break and ideographic spaces too).
_EDGES = r"(?U)^\s+|\s+$"
_RUNS = r"(?U)\s+"


def strip_text(col: Column) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(col, _EDGES, "")


def normalise_text(col: Column) -> Column:
    """Trim, lower-case and collapse inner runs of white space to one space."""
    return F.lower(F.regexp_replace(strip_text(col), _RUNS, " "))
