"""Code lists of the trip export."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# user_type codes and their meaning.
USER_TYPE_LABELS = {0: "unknown", 1: "annual pass", 2: "occasional", 3: "company employee"}

# ageRange codes and the age band each one stands for.
AGE_BAND_LABELS = {0: "unknown", 1: "0-16", 2: "17-18", 3: "19-26", 4: "27-40", 5: "41-65", 6: "66+"}

AGE_BANDS = tuple(sorted(AGE_BAND_LABELS))
ANNUAL_PASS = 1
STAFF = 3


def label_of(code: Column, labels: dict[int, str]) -> Column:
    """Look a code up in a small literal map; unknown or null codes give null."""
    table = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in labels.items()))
    return F.when(code.isNotNull(), F.try_element_at(table, code))
