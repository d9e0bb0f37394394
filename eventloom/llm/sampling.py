"""Bounded samples of labelled rows on which models are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_class(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows at most of each value of ``label``, chosen by a hash of ``key``.

    The choice depends only on the rows, not on their order or partitions. Rows without a label are
    left out. The counts of the classes go through the driver, so there should be few classes.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000))
    wanted = F.lit(False)
    for value, n in counts.items():
        wanted = wanted | ((F.col(label) == F.lit(value)) & (share < F.lit(round(1_000_000 * min(1.0, most / n)))))
    return rows.where(wanted)
