"""Shapes of combined records: building them from matched events and rendering them as JSON."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields of the combined (result) record, in order.
RESULT_FIELDS = ("correlationId", "someField1", "someField2", "someField3")


def combine_payloads(sources: Mapping[str, Column | str | None]) -> list[Column]:
    """Columns of the combined record: each field taken from the given column, or typed null."""
    out = []
    for name, src in sources.items():
        if src is None:
            out.append(F.lit(None).cast("string").alias(name))
        else:
            out.append((F.col(src) if isinstance(src, str) else src).alias(name))
    return out


def json_record(fields: Mapping[str, Column | str | None]) -> Column:
    """A JSON object text with exactly these names, nulls written explicitly."""
    return F.to_json(F.struct(*combine_payloads(fields)), {"ignoreNullFields": "false"})
