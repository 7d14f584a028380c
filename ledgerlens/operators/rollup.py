"""Guarded roll-up of monthly values to quarterly means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import is_month_end, month_index, quarter_end


def guarded_quarter_means(
    monthly: DataFrame,
    means: dict[str, str],
    date_col: str = "report_date",
    precision: int = 18,
    scale: int = 6,
) -> DataFrame:
    """Equal-weight quarterly means of monthly values, only where a quarter is complete.

    Output: ``report_date`` (the quarter end), ``rows_in_quarter``, a
    ``complete_months`` flag and one column per entry of ``means`` (output
    name -> monthly column). A quarter is complete when it holds exactly three
    rows, in three distinct months, all dated month ends. A mean is the
    average of its three values rounded half away from zero to ``scale``
    places, when the quarter is complete and all three are non-NULL; else it
    alone is NULL. Rows without a date belong to no quarter. One partial
    aggregate per task, one shuffle of at most one row per quarter and task.
    """
    d = F.col(date_col)
    grouped = (
        monthly.where(d.isNotNull())
        .groupBy(quarter_end(d).alias("report_date"))
        .agg(
            F.count(F.lit(1)).alias("rows_in_quarter"),
            F.count_distinct(month_index(d)).alias("_months"),
            F.count_if(is_month_end(d)).alias("_month_ends"),
            *[F.count(src).alias(f"_n_{out}") for out, src in means.items()],
            *[F.avg(src).alias(f"_avg_{out}") for out, src in means.items()],
        )
    )
    complete = (F.col("rows_in_quarter") == 3) & (F.col("_months") == 3) & (F.col("_month_ends") == 3)
    return grouped.select(
        "report_date",
        "rows_in_quarter",
        complete.alias("complete_months"),
        *[
            F.when(complete & (F.col(f"_n_{out}") == 3), F.col(f"_avg_{out}").cast(f"decimal({precision},{scale})")).alias(
                out
            )
            for out in means
        ],
    )
