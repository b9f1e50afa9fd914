"""Trafficking sheets held as rows: ``(sheet_id, row_no, cells array<string>)``.

Each sheet has a few title rows, a header row whose first cell is a marker
(``Property``), instruction rows, then data.  Header promotion runs per
sheet on the cluster; only header *names* are ever grouped, never data rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HEADER_MARKER = "Property"  # first cell of a sheet's header row
HEADER_SCAN_ROWS = 20  # the header must lie within a sheet's first rows
ROWS_AFTER_HEADER = 1  # instruction rows between header and data


def find_headers(rows: DataFrame, marker: str = HEADER_MARKER, scan: int = HEADER_SCAN_ROWS) -> DataFrame:
    """``(sheet_id, header_row, header)``: the first row among each sheet's first ``scan``
    rows whose first cell equals ``marker`` exactly.

    ``row_number() <= scan`` becomes a window group limit that Spark applies
    before the shuffle, so a very long sheet sends only its first rows.
    """
    first_rows = rows.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("sheet_id").orderBy("row_no"))
    ).filter(F.col("_rn") <= scan)
    marked = first_rows.filter(F.get(F.col("cells"), 0) == marker)
    return marked.groupBy("sheet_id").agg(F.min(F.struct("row_no", "cells")).alias("_h")).select(
        "sheet_id", F.col("_h.row_no").alias("header_row"), F.col("_h.cells").alias("header")
    )


def promote_header(rows: DataFrame, marker: str = HEADER_MARKER, scan: int = HEADER_SCAN_ROWS,
                   skip_after: int = ROWS_AFTER_HEADER, headers: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split sheets into data rows keyed by their header, and rejected sheets.

    Returns ``(data, rejected)``: data rows ``(sheet_id, row_no, header,
    cells)`` after the header and the ``skip_after`` rows following it, and
    ``(sheet_id, reason)`` for sheets without a header.
    """
    if headers is None:
        headers = find_headers(rows, marker, scan)
    h = headers.withColumnRenamed("sheet_id", "_sid")
    after = rows.join(h, rows["sheet_id"] == h["_sid"], "inner").filter(F.col("row_no") > F.col("header_row"))
    if skip_after > 0:
        skipped = (
            after.withColumn("_rn", F.row_number().over(Window.partitionBy("sheet_id").orderBy("row_no")))
            .filter(F.col("_rn") <= skip_after)
            .groupBy(F.col("sheet_id").alias("_skip_sid"))
            .agg(F.max("row_no").alias("_last_skipped"))
        )
        after = after.join(skipped, after["sheet_id"] == skipped["_skip_sid"], "left").filter(
            F.col("row_no") > F.coalesce(F.col("_last_skipped"), F.col("header_row"))
        )
    data = after.select("sheet_id", "row_no", "header", "cells")
    rejected = (
        rows.select("sheet_id").distinct().join(headers, "sheet_id", "left_anti").withColumn("reason", F.lit("no header"))
    )
    return data, rejected
