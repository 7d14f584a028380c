"""Sheet ranges stored as text tables with the names of their header rows.

Each sheet becomes a Parquet table of its own shape. One pass over all sheet
rows brings every sheet to one task in row order, which streams it to a file;
the number of sheets and their names don't matter to the plan. A table is
written under a name of its own and moved into place when complete, so a rerun
after a stop adds what is missing, and a table that exists is never replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.workbook import CellRange

LOADED = "workbook string, sheet_name string, column_names array<string>, row_count long, filled_cells long"


def sheet_table_path(folder: str, workbook: str, sheet_name: str) -> str:
    """Where the table of a sheet is stored under ``folder``."""
    return f"{folder.rstrip('/')}/{quote(workbook, safe='')}/{quote(sheet_name, safe='')}"


def read_sheet_table(spark: SparkSession, folder: str, workbook: str, sheet_name: str) -> DataFrame:
    """The stored table of one sheet."""
    return spark.read.parquet(sheet_table_path(folder, workbook, sheet_name))


def _described(store: fs.FileSystem, path: str) -> tuple[list[str], int, int] | None:
    """Column names, rows and filled cells of a stored table, from the ends of its files; None if there is none."""
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return None
    names, rows, filled = [], 0, 0
    for info in store.get_file_info(fs.FileSelector(path)):
        meta = pq.read_metadata(info.path, filesystem=store)
        names, rows = meta.schema.to_arrow_schema().names, rows + meta.num_rows
        for g in range(meta.num_row_groups):
            group = meta.row_group(g)
            filled += sum(group.num_rows - group.column(c).statistics.null_count for c in range(group.num_columns))
    return names, rows, filled


class _SheetWriter:
    """Streams the rows of one sheet to its table."""

    def __init__(self, store: fs.FileSystem, path: str, renames: dict[str, str]):
        self.store, self.path, self.renames = store, path, renames
        self.found = _described(store, path)
        self.header: int | None = None
        self.writer: pq.ParquetWriter | None = None
        self.own = f"{path}._incomplete-{uuid.uuid4().hex}"

    def add(self, numbers: np.ndarray, cells: pa.ListArray, first_row: int) -> None:
        """Append rows, given in order; rows without a number are outside the range."""
        if self.found is not None:
            return
        if self.header is None and len(numbers) and numbers[0] == first_row:
            self.header = first_row
            names = [self.renames.get(n, n) for n in cells[0].as_py() or []]
            self.places = [i for i, n in enumerate(names) if n is not None]
            self.names = [names[i] for i in self.places]
            if self.names and len({n.lower() for n in self.names}) == len(self.names):
                self.store.create_dir(self.own, recursive=True)
                schema = pa.schema([(n, pa.string()) for n in self.names])
                self.writer = pq.ParquetWriter(f"{self.own}/rows.parquet", schema, filesystem=self.store)
        if self.writer is None:
            return
        data = cells.filter(pa.array(numbers > first_row))
        if not len(data):
            return
        starts = np.asarray(data.offsets)[:-1]
        lengths, values = data.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), data.values
        columns = [values.take(pa.array(starts + i, mask=lengths <= i)) for i in self.places]
        self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.writer.schema))

    def close(self) -> tuple[list[str] | None, int | None, int | None]:
        if self.writer is not None:
            self.writer.close()
            # Another run of the same task may have been faster.
            if _described(self.store, self.path) is None:
                self.store.move(self.own, self.path)
            self.found = _described(self.store, self.path)
        return self.found or (None, None, None)


def load_sheet_tables(sheet_rows: DataFrame, ranges: dict[str, str], folder: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Store the ranges of all sheets named in ``ranges`` as tables under ``folder``, a URI that all executors reach.

    The first row of a range is the header. Columns are named by its cells,
    some changed by ``renames``; places without a name are left out. All values
    are text, NULL beyond a row's end. Returns each table's ``column_names``,
    ``row_count`` and ``filled_cells``. A sheet without a header, or with a
    name that occurs twice ignoring case, is not stored and has NULL there.
    Tables that exist are described as they are. The work is done when the
    result is computed.
    """
    areas = {name: CellRange.parse(text) for name, text in ranges.items()}
    cells, number = F.lit(None).cast("array<string>"), F.lit(None).cast("int")
    for name, area in areas.items():
        here = F.col("sheet_name") == name
        inside = here & F.col("row_number").between(area.first_row, area.last_row)
        number = F.when(inside, F.col("row_number")).otherwise(number)
        cells = F.when(inside, F.slice("cells", area.first_column, area.last_column - area.first_column + 1)).otherwise(cells)
    chosen = sheet_rows.where(F.col("sheet_name").isin(list(ranges))).select("workbook", "sheet_name", number.alias("number"), cells.alias("cells"))
    ordered = chosen.repartition("workbook", "sheet_name").sortWithinPartitions("workbook", "sheet_name", F.asc_nulls_last("number"))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        now, writer = None, None

        def done() -> pa.RecordBatch:
            columns = [[x] for x in (*now, *writer.close())]
            kinds = [pa.string(), pa.string(), pa.list_(pa.string()), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [x.split()[0] for x in LOADED.split(", ")])

        for batch in batches:
            books, sheets = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            start = 0
            for end in range(1, len(books) + 1):
                if end < len(books) and (books[end], sheets[end]) == (books[start], sheets[start]):
                    continue
                if (key := (books[start], sheets[start])) != now:
                    if writer is not None:
                        yield done()
                    now, writer = key, _SheetWriter(store, sheet_table_path(root, *key), renames or {})
                numbers = batch.column(2).slice(start, end - start).fill_null(-1).to_numpy(zero_copy_only=False)
                writer.add(numbers, batch.column(3).slice(start, end - start), areas[key[1]].first_row)
                start = end
        if writer is not None:
            yield done()

    return ordered.mapInArrow(load, LOADED)
