"""Safe folder names for user-typed group names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_folder_name(name: Column) -> Column:
    """Trim white space, lower-case, map runs of characters outside
    ``a-z 0-9 . _ -`` to ``_``, collapse ``_`` runs, strip edge ``_``;
    an empty result becomes ``out``."""
    s = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    s = F.lower(s)
    s = F.regexp_replace(s, r"[^a-z0-9._-]+", "_")
    s = F.regexp_replace(s, r"_+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.when(s == F.lit(""), F.lit("out")).otherwise(s)
