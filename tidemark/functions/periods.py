"""Period labels of wide tables: ``2000M01`` (month) and ``2000Q1`` (quarter)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_LABEL = r"^([0-9]{4})M(0[1-9]|1[0-2])$"
QUARTER_LABEL = r"^([0-9]{4})Q([1-4])$"


def period_kind(label: Column) -> Column:
    """'month', 'quarter' or NULL for a label that is neither."""
    return F.when(label.rlike(MONTH_LABEL), F.lit("month")).when(
        label.rlike(QUARTER_LABEL), F.lit("quarter")
    )


def period_start(label: Column) -> Column:
    """UTC timestamp of the first instant of the labelled period, else NULL.

    A quarter ``q`` starts in month ``3q - 2``.
    """
    m_year = F.regexp_extract(label, MONTH_LABEL, 1).cast("int")
    m_month = F.regexp_extract(label, MONTH_LABEL, 2).cast("int")
    q_year = F.regexp_extract(label, QUARTER_LABEL, 1).cast("int")
    q_num = F.regexp_extract(label, QUARTER_LABEL, 2).cast("int")

    def at(year: Column, month: Column) -> Column:
        return F.make_timestamp(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))

    return F.when(label.rlike(MONTH_LABEL), at(m_year, m_month)).when(
        label.rlike(QUARTER_LABEL), at(q_year, q_num * 3 - 2)
    )
