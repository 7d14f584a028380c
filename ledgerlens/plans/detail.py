"""The price-detail workbooks: wide sheets of series by quarter.

``sheet_rows`` holds one row per sheet row, its cells as a list of text from
column A. Rows 1-9 carry series metadata, the row whose first cell is
``Series ID`` names one series per column, and the rows below hold one
quarter each. Every operator here pairs a data row with its sheet's header
by zipping the two cell lists, which stays linear in the sheet's width.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import quarter_end, quarter_index, serial_to_date
from ledgerlens.functions.text import CELL_WHITESPACE, is_missing, is_number_text, parse_decimal, strip_cell
from ledgerlens.operators.audits import counts_long
from ledgerlens.operators.availability import within_ranges
from ledgerlens.operators.constraints import enforce_constraints
from ledgerlens.operators.ranking import top_values_per_group
from ledgerlens.operators.typing import Checked, decimal_field, serial_field, type_fields

HEADER_LABEL = "Series ID"
UNIT_LABEL = "Unit"
# Last quarter every detail series is expected to reach, and its expected number of quarters.
DETAIL_LAST_QUARTER = _dt.date(2026, 6, 30)
DETAIL_QUARTERS = 312


def _first_cell() -> Column:
    return F.try_element_at(F.col("cells"), F.lit(1))


def family(sheet: Column, position: Column) -> Column:
    """Metric family of a cell from its 1-based column position in its sheet.

    In ``Data1`` positions 2-133 are index numbers and later ones changes;
    in ``Data2`` positions 2-15 are changes and later ones contributions;
    other sheets hold changes from position 2.
    """
    return (
        F.when((sheet == "Data1") & (position <= 133), F.lit("index"))
        .when(sheet == "Data1", F.lit("change"))
        .when((sheet == "Data2") & (position <= 15), F.lit("change"))
        .when(sheet == "Data2", F.lit("contribution"))
        .otherwise(F.lit("change"))
    )


def sheet_row_with_label(sheet_rows: DataFrame, label: str, name: str) -> DataFrame:
    """Per sheet, the cells of its first row whose first cell is exactly ``label``.

    A row that arrives twice is one row, so repeats do not matter.
    """
    return (
        sheet_rows.where(_first_cell() == F.lit(label))
        .groupBy("workbook", "sheet_name")
        .agg(F.min("row_number").alias(f"{name}_row"), F.min_by("cells", "row_number").alias(f"{name}_cells"))
    )


def headers(sheet_rows: DataFrame) -> DataFrame:
    """Per sheet with a header row: its row number and cells."""
    return sheet_row_with_label(sheet_rows, HEADER_LABEL, "header")


def header_series(sheet_rows: DataFrame) -> DataFrame:
    """One row per non-NULL header cell after column A: workbook, sheet, position, series_id."""
    h = headers(sheet_rows)
    return (
        h.select("workbook", "sheet_name", F.posexplode("header_cells").alias("_pos", "series_id"))
        .where((F.col("_pos") >= 1) & F.col("series_id").isNotNull())
        .select("workbook", "sheet_name", (F.col("_pos") + 1).alias("position"), "series_id")
    )


def detail_cells(sheet_rows: DataFrame) -> DataFrame:
    """Long text cells of every data row, with the cell's 1-based ``position``.

    Data rows are rows below the header; each yields one cell per non-NULL
    header cell after column A, NULL where the row is shorter. Text is
    copied unchanged, and a repeated sheet row repeats its cells.
    """
    h = headers(sheet_rows)
    data = sheet_rows.join(h, ["workbook", "sheet_name"], "inner").where(F.col("row_number") > F.col("header_row"))
    zipped = data.select(
        "workbook",
        "sheet_name",
        "row_number",
        _first_cell().alias("period_raw"),
        F.posexplode(F.arrays_zip(F.col("header_cells").alias("h"), F.col("cells").alias("v"))).alias("_pos", "_c"),
    )
    return zipped.where((F.col("_pos") >= 1) & F.col("_c.h").isNotNull()).select(
        "workbook",
        "sheet_name",
        "row_number",
        "period_raw",
        F.col("_c.h").alias("series_id"),
        F.col("_c.v").alias("raw_value"),
        (F.col("_pos") + 1).alias("position"),
    )


def detail_sheet_unpivot(sheet_rows: DataFrame) -> DataFrame:
    """Every wide detail sheet as long text cells keyed by the header's series IDs."""
    return detail_cells(sheet_rows).drop("position")


def stage_price_detail(sheet_rows: DataFrame, series_register: DataFrame) -> Checked:
    """One typed row per series and quarter with register metadata; NULL observations kept."""
    register = series_register.select(
        "workbook", F.col("source_sheet").alias("sheet_name"), "series_id", "category_name", "metric", "unit"
    )
    cells = detail_sheet_unpivot(sheet_rows).join(register, ["workbook", "sheet_name", "series_id"], "left")
    fields = [
        serial_field("report_date", "period_raw", then=quarter_end),
        decimal_field("metric_value", "raw_value", 18, 6),
    ]
    checked = type_fields(
        cells.withColumnRenamed("sheet_name", "source_sheet"),
        fields,
        keep=["workbook", "source_sheet", "series_id", "category_name", "metric", "unit"],
        carry=["row_number"],
    )
    return checked.with_rows(
        "workbook", "source_sheet", "series_id", "report_date", "category_name", "metric", "unit", "metric_value"
    )


def _cell_flags(cells: DataFrame) -> DataFrame:
    """Adds ``_missing``, ``_numeric``, ``_value`` (double) and ``_quarter`` (valid period only)."""
    return cells.select(
        "*",
        is_missing("raw_value").alias("_missing"),
        is_number_text("raw_value").alias("_numeric"),
        strip_cell("raw_value").try_cast("double").alias("_value"),
        quarter_end(serial_to_date("period_raw")).alias("_quarter"),
    )


def numeric_profile_price_detail(sheet_rows: DataFrame) -> DataFrame:
    """Cells per sheet and metric family: series, cells, missing, unparseable, negative and zero."""
    cells = _cell_flags(detail_cells(sheet_rows))
    parsed = F.col("_numeric")
    return cells.groupBy(
        F.col("sheet_name").alias("source_sheet"), family(F.col("sheet_name"), F.col("position")).alias("family")
    ).agg(
        F.count_distinct("series_id").alias("series_count"),
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if("_missing").alias("missing_count"),
        F.count_if(~F.col("_missing") & ~parsed).alias("cast_fail_count"),
        F.count_if(parsed & (F.col("_value") < 0)).alias("negative_count"),
        F.count_if(parsed & (F.col("_value") == 0)).alias("zero_count"),
    )


def _series_aggregate(cells: DataFrame) -> DataFrame:
    counting = F.col("_numeric") & F.col("_quarter").isNotNull()
    q = F.when(counting, F.col("_quarter"))
    return cells.groupBy("workbook", "sheet_name", "series_id").agg(
        F.count_distinct(q).alias("valid_periods"),
        F.min(q).alias("first_date"),
        F.max(q).alias("last_date"),
    )


def series_coverage_price_detail(sheet_rows: DataFrame) -> DataFrame:
    """Per series: quarters with a numeric value, first and last such quarter, and gaps between."""
    per_series = _series_aggregate(_cell_flags(detail_cells(sheet_rows)))
    series = header_series(sheet_rows).select("workbook", "sheet_name", "series_id").distinct()
    out = series.join(per_series, ["workbook", "sheet_name", "series_id"], "left")
    span = quarter_index(F.col("last_date")) - quarter_index(F.col("first_date")) + 1
    return out.select(
        "workbook",
        "sheet_name",
        "series_id",
        F.coalesce("valid_periods", F.lit(0)).cast("bigint").alias("valid_periods"),
        "first_date",
        "last_date",
        (span - F.col("valid_periods")).cast("bigint").alias("gap_count"),
    )


def sheet_layout_audit(sheet_rows: DataFrame) -> DataFrame:
    """Per sheet with a header: column count, first header and series per metric family."""
    header = F.col("header_cells")

    def columns(name: str) -> Column:
        """Counted inside the header row: one row per header cell would repeat the whole header."""
        return F.size(F.filter(header, lambda h, i: h.isNotNull() & (i >= 1) & (family(F.col("sheet_name"), i + 1) == name)))

    return headers(sheet_rows).select(
        "workbook",
        "sheet_name",
        F.size(header).alias("column_count"),
        F.try_element_at(header, F.lit(1)).alias("first_header"),
        *[columns(name).alias(f"{name}_columns") for name in ("index", "change", "contribution")],
    )


def _description_field(desc: Column, n: int) -> Column:
    return strip_cell(F.try_element_at(F.split(desc, ";"), F.lit(n)), CELL_WHITESPACE)


def _catalog(sheet_rows: DataFrame) -> DataFrame:
    """:func:`detail_series_catalog` with each series' ``position`` in its sheet."""
    h = headers(sheet_rows)
    desc = (
        sheet_rows.where(F.col("row_number") == 1)
        .groupBy("workbook", "sheet_name")
        .agg(F.first("cells").alias("desc_cells"))
    )
    unit = sheet_row_with_label(sheet_rows, UNIT_LABEL, "unit")
    sheets = h.join(desc, ["workbook", "sheet_name"], "left").join(unit, ["workbook", "sheet_name"], "left")
    zipped = sheets.select(
        "workbook",
        "sheet_name",
        F.posexplode(
            F.arrays_zip(
                F.col("header_cells").alias("h"),
                F.coalesce("desc_cells", F.array().cast("array<string>")).alias("d"),
                F.coalesce("unit_cells", F.array().cast("array<string>")).alias("u"),
            )
        ).alias("_pos", "_c"),
    ).where((F.col("_pos") >= 1) & F.col("_c.h").isNotNull())
    d = F.col("_c.d")
    return zipped.select(
        "workbook",
        "sheet_name",
        F.col("_c.h").alias("series_id"),
        _description_field(d, 1).alias("metric"),
        _description_field(d, 2).alias("category_name"),
        _description_field(d, 3).alias("region"),
        F.col("_c.u").alias("unit"),
        (F.col("_pos") + 1).alias("position"),
    )


def detail_series_catalog(sheet_rows: DataFrame) -> DataFrame:
    """Series catalog from the metadata rows: metric, category, region and unit per series."""
    return _catalog(sheet_rows).drop("position")


CONTRIBUTION = "Contribution to Total CPI"


def price_contribution_leaders(sheet_rows: DataFrame, n: int = 10) -> DataFrame:
    """The series with the ``n`` highest contributions to the total index, per workbook and quarter.

    Ties share a rank and all stay. Contributions are published values and are
    not added up, as categories overlap. A repeated sheet row counts once.
    """
    place = ["workbook", "sheet_name", "position"]
    series = _catalog(sheet_rows).where(F.col("metric") == CONTRIBUTION).select(*place, "category_name", "region")
    cells = detail_cells(sheet_rows).join(series, place).dropDuplicates([*place, "row_number"])
    value, date = parse_decimal("raw_value", 18, 6), quarter_end(serial_to_date(strip_cell("period_raw")))
    read = cells.withColumns({"contribution": value, "report_date": date}).where("contribution IS NOT NULL AND report_date IS NOT NULL")
    top = top_values_per_group(read, ["workbook", "report_date"], "contribution", n)
    return top.select("workbook", "report_date", "rank", "sheet_name", "series_id", "category_name", "region", "contribution")


def fact_price_detail(staged: DataFrame) -> Checked:
    """The price-detail fact: one value per series and quarter, NULL where none was available.

    Rows without a date, or of an unregistered series, and all rows of a
    repeated series and quarter are rejected.
    """
    registered = F.col("category_name").isNotNull() & F.col("metric").isNotNull() & F.col("unit").isNotNull()
    checks = {"null_key": F.col("report_date").isNotNull(), "unregistered_series": registered}
    return enforce_constraints(staged, ["series_id", "report_date"], [], checks).with_rows("series_id", "report_date", "metric_value")


def dim_series(series_register: DataFrame) -> DataFrame:
    """The series dimension of the price-detail fact."""
    return series_register.select("series_id", "category_name", "metric", "unit", "source_sheet")


def explode_register(groups: DataFrame, last: _dt.date = DETAIL_LAST_QUARTER) -> DataFrame:
    """One expectation per series from groups that share one and list their ``series_ids``.

    An ID listed twice gives two rows, a missing or empty list none.
    """
    shared = ["metric", "expected_start"]
    return groups.select(
        "workbook", "source_sheet", F.explode("series_ids").alias("series_id"), *shared,
        F.lit(last).alias("expected_end"), "expected_numeric_count", F.size("series_ids").alias("group_size"),
    )


SERIES_REGISTER_ISSUES = [
    "missing_series",
    "unexpected_series",
    "misclassified",
    "wrong_row_count",
    "wrong_numeric_count",
    "wrong_first_date",
    "wrong_last_date",
    "misplaced_nulls",
    "index_not_positive",
    "change_out_of_range",
]


def series_register_audit(sheet_rows: DataFrame, series_register: DataFrame) -> DataFrame:
    """Issue counts, in series, from comparing the detail sheets with the series register.

    Cells are joined to the register (a dimension of series) and reduced to
    one row per series; the per-series flags are then counted in one
    aggregate over series, never over cells. A cell is misplaced when it is
    blank inside the series' date range, or filled (with any text) outside.
    """
    register = series_register.select(
        "workbook",
        F.col("source_sheet").alias("sheet_name"),
        "series_id",
        F.col("metric").alias("_r_metric"),
        F.col("category_name").alias("_r_category"),
        "expected_start",
        "expected_numeric_count",
        F.lit(True).alias("_registered"),
    )
    keys = ["workbook", "sheet_name", "series_id"]
    available = register.select(*keys, "expected_start", F.lit(DETAIL_LAST_QUARTER).alias("expected_end"))
    cells = within_ranges(_cell_flags(detail_cells(sheet_rows)), available, keys, "_quarter", "expected_start", "expected_end", "_expected")
    # One entry per series is small enough to hash, so that the cells need no sorting.
    cells = cells.join(register.select(*keys, "_r_metric").hint("shuffle_hash"), keys, "left")
    numeric = F.col("_numeric") & F.col("_quarter").isNotNull()
    q = F.when(numeric, F.col("_quarter"))
    is_index = F.col("_r_metric") == F.lit("Index Numbers")
    per_series = cells.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_cells"),
        F.count_if(numeric).alias("_numeric_cells"),
        F.min(q).alias("_first"),
        F.max(q).alias("_last"),
        F.count_if(F.col("_missing") == F.col("_expected")).alias("_misplaced"),
        F.count_if(numeric & is_index & (F.col("_value") <= 0)).alias("_not_positive"),
        F.count_if(numeric & ~F.coalesce(is_index, F.lit(False)) & (F.abs(F.col("_value")) > 100)).alias("_out_of_range"),
    )
    catalog = detail_series_catalog(sheet_rows).select(*keys, F.col("metric").alias("_d_metric"), F.col("category_name").alias("_d_category"))
    in_sheets = header_series(sheet_rows).select(*keys).distinct().withColumn("_in_sheets", F.lit(True))
    series = (
        in_sheets.join(register, keys, "full")
        .join(per_series, keys, "left")
        .join(catalog, keys, "left")
    )
    both = F.coalesce(F.col("_in_sheets"), F.lit(False)) & F.coalesce(F.col("_registered"), F.lit(False))
    flags = {
        "missing_series": F.col("_registered") & F.col("_in_sheets").isNull(),
        "unexpected_series": F.col("_in_sheets") & F.col("_registered").isNull(),
        "misclassified": both
        & (~F.col("_r_metric").eqNullSafe(F.col("_d_metric")) | ~F.col("_r_category").eqNullSafe(F.col("_d_category"))),
        "wrong_row_count": F.col("_in_sheets") & (F.coalesce(F.col("_cells"), F.lit(0)) != DETAIL_QUARTERS),
        "wrong_numeric_count": both & (F.coalesce(F.col("_numeric_cells"), F.lit(0)) != F.col("expected_numeric_count")),
        "wrong_first_date": both & ~F.col("_first").eqNullSafe(F.col("expected_start")),
        "wrong_last_date": F.col("_in_sheets") & ~F.col("_last").eqNullSafe(F.lit(DETAIL_LAST_QUARTER)),
        "misplaced_nulls": both & (F.col("_misplaced") > 0),
        "index_not_positive": both & (F.col("_not_positive") > 0),
        "change_out_of_range": both & (F.col("_out_of_range") > 0),
    }
    counts = series.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in flags.items()])
    return counts_long(counts, SERIES_REGISTER_ISSUES, "issue_name", "issue_count")
