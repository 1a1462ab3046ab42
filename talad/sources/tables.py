"""Table access. Tables are Parquet files named after the table inside one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``. Column pruning and filters reach the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def scan_sheet_exports(spark: SparkSession, path: str, key: str = "row_no", most_columns: int = 64) -> DataFrame:
    """CSV sheet exports below ``path``, whatever columns each file has: one map ``cells`` from header to text per sheet row.

    Every file starts with its own header, which names the column ``key``; columns may come in any order and differ between
    files. Nothing is inferred; quoted cells keep commas, quotes and line breaks. A folder named ``column=value`` adds
    that column. Files are read in one pass whatever their number, apart from finding their headers.
    """
    names = [f"_cell{i}" for i in range(most_columns)]
    files = (
        spark.read.schema(", ".join(f"{name} string" for name in names)).option("multiLine", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("emptyValue", "").csv(path)
    )
    folders = [name for name in files.columns if name not in names]
    rows = files.select(*folders, F.col("_metadata.file_path").alias("_file"), F.array(*names).alias("_row"))
    is_header = F.array_contains("_row", key)
    headers = rows.filter(is_header).select("_file", F.filter("_row", lambda name: name.isNotNull()).alias("_header"))
    rows = rows.filter(~F.coalesce(is_header, F.lit(False))).join(headers, "_file")
    cells = F.map_from_arrays("_header", F.slice("_row", F.lit(1), F.size("_header")))
    return rows.select(*folders, cells.alias("cells"))


def conform_schema(exports: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns of sheet exports of any layout; a column that a file lacks is blank, and unnamed ones are left out."""
    return exports.select(*[name for name in exports.columns if name != "cells"],
                          *[F.coalesce(F.col("cells")[name], F.lit("")).alias(name) for name in columns])
