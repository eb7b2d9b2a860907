"""Checks on the header line of each delivered feed file.

Columns bind by name, so a file may reorder columns or add unknown ones; a file whose
header lacks one of the 18 feed columns cannot be read and is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.schemas import FEED_COLUMNS, FEED_SEPARATOR

_BYTE_ORDER_MARK = "\ufeff"


def header_names(header_line: Column | str) -> Column:
    """The header's column names: one leading byte-order mark dropped, split on ';'."""
    h = F.col(header_line) if isinstance(header_line, str) else header_line
    without_bom = F.when(
        h.startswith(_BYTE_ORDER_MARK), F.substring(h, 2, 1 << 30)
    ).otherwise(h)
    return F.split(without_bom, FEED_SEPARATOR, -1)


def missing_columns(header_line: Column | str) -> Column:
    """Required feed columns absent from the header, in dictionary order, no repeats."""
    required = F.array(*[F.lit(c) for c in FEED_COLUMNS])
    return F.array_except(required, header_names(header_line))


def header_is_complete(header_line: Column | str) -> Column:
    return F.size(missing_columns(header_line)) == 0


def check_feed_header(deliveries: DataFrame) -> DataFrame:
    """Deliveries whose header lacks a required column, with the names it lacks.

    Output: delivery_id, file_name, missing_columns array<string>.
    """
    return (
        deliveries.select(
            "delivery_id", "file_name", missing_columns("header_line").alias("missing_columns")
        ).where(F.size("missing_columns") > 0)
    )


def header_status(deliveries: DataFrame) -> DataFrame:
    """One row per delivery: delivery_id, header_ok."""
    return deliveries.select("delivery_id", header_is_complete("header_line").alias("header_ok"))
