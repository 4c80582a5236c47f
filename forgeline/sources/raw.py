"""Raw landing rows: gateway CSV exports or their Parquet landing table.

Columns are always bound by header name, never by position, and every data
column is read as text; parsing happens in ``forgeline.operators.cleaning``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from forgeline.operators.joins import bounded_broadcast
from forgeline.schemas import RAW_COLUMNS
from forgeline.sources.scratch import materialize

# Columns that a landing file can have (less one), and files that an error names at most.
MAX_COLUMNS = 64
# Columns read at first: Spark spends about a microsecond on each column that a record lacks.
USUAL_COLUMNS = len(RAW_COLUMNS) + 3
FILES_NAMED = 20


def missing_required_columns(df: DataFrame, required: tuple[str, ...] = RAW_COLUMNS) -> list[str]:
    """Required column names absent from ``df`` (exact match), sorted."""
    present = set(df.columns)
    return sorted(c for c in required if c not in present)


def require_columns(df: DataFrame, required: tuple[str, ...] = RAW_COLUMNS) -> DataFrame:
    """Fail naming every missing required column; extra columns are allowed."""
    missing = missing_required_columns(df, required)
    if missing:
        raise ValueError(f"Missing required raw columns: {missing}")
    return df


def positional_cells(reader: DataFrameReader | DataStreamReader, path: str, columns: int = MAX_COLUMNS) -> DataFrame:
    """Every record of headered CSV files, headers included, as an array of texts with its file and landing time.

    Texts after the first ``columns`` of a record are left out.

    Text in quotes may hold commas, line breaks and doubled quotes, so each file is read by one task.
    In files whose lines end in CR LF, such a break inside a text becomes LF.
    """
    names = [f"c{i}" for i in range(columns)]
    options = {"header": False, "multiLine": True, "quote": '"', "escape": '"', "recursiveFileLookup": True}
    return reader.options(**options).schema(", ".join(f"{n} string" for n in names)).csv(path).select(
        F.array(*names).alias("cells"),
        F.col("_metadata.file_path").alias("batch_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def bind_by_header(cells: DataFrame, files: list[str] | None = None, wider: Callable[[], DataFrame] | None = None) -> DataFrame:
    """The required columns of ``positional_cells``, each taken from where its own file's header names it.

    Other columns are ignored; of two columns with one name the first counts. A record that is
    shorter than its header has nulls at the end. Fails if a file lacks required columns, naming them.
    A file without any record lacks them all; that is seen only if the names of all ``files`` are given.
    The records are stored once, so that they keep their order and a file's header is known as its
    first record. If a header fills all places of ``cells`` or lacks a required column there, those of
    ``wider()``, the same records with more places, are taken instead.
    """
    stored = materialize(cells.withColumn("position", F.monotonically_increasing_id()), "csv-records")
    headers = materialize(
        stored.groupBy("batch_file").agg(F.min("position").alias("header_at"), F.min_by("cells", "position").alias("names")), "csv-headers"
    )
    if wider is not None and not headers.where((F.size(_lacking()) > 0) | F.element_at("names", -1).isNotNull()).isEmpty():
        return bind_by_header(wider(), files)
    _require_headers(headers)
    if files and len(files) > headers.count():
        one_slash = F.regexp_replace("batch_file", "^file:/+", "file:/").alias("batch_file")
        listed = cells.sparkSession.createDataFrame([(f,) for f in files], "batch_file string").select(one_slash)
        empty = listed.join(headers.select(one_slash), "batch_file", "left_anti")
        _require_headers(empty.select("batch_file", F.array().cast("array<string>").alias("names")))
    places = [(F.array_position("names", c) - 1).cast("int").alias(f"at_{c}") for c in RAW_COLUMNS]
    placed = bounded_broadcast(headers.select("batch_file", "header_at", *places))
    return stored.join(placed, "batch_file").where("position > header_at").select(
        *[F.get("cells", F.col(f"at_{c}")).alias(c) for c in RAW_COLUMNS], "batch_file", "received_at"
    )


def _lacking() -> Column:
    """The required columns that a file's ``names`` lack, in ascending order."""
    return F.sort_array(F.array_except(F.array(*map(F.lit, RAW_COLUMNS)), "names"))


def _require_headers(headers: DataFrame) -> None:
    """Fail if a file's header lacks a required column or is too long to be read whole."""
    faults = headers.select("batch_file", _lacking().alias("missing"), F.get("names", F.lit(MAX_COLUMNS - 1)).isNotNull().alias("too_long"))
    bad = faults.where("size(missing) > 0 OR too_long").orderBy("batch_file").limit(FILES_NAMED).collect()
    if bad:
        lines = [f"{r.batch_file}: {r.missing if r.missing else f'{MAX_COLUMNS} columns or more'}" for r in bad]
        raise ValueError("Missing required raw columns in landing files: " + "; ".join(lines))


def read_gateway_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered gateway CSV files, every required column as text, bound by each file's own header.

    ``batch_file`` is the file a row comes from (so that a whole file can be accepted or refused as one
    batch) and ``received_at`` the file's landing time. A missing path is an error, and so is a file
    that lacks a required column; an empty file lacks them all.
    """
    cells = positional_cells(spark.read, path, USUAL_COLUMNS)
    return bind_by_header(cells, cells.inputFiles(), wider=lambda: positional_cells(spark.read, path))


def raw_column_check(raw: DataFrame, spark: SparkSession) -> DataFrame:
    """One row per required raw column the input lacks, as ``column_name``."""
    missing = missing_required_columns(raw)
    return spark.createDataFrame([(c,) for c in missing], "column_name string")
