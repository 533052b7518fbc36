"""Delimited text (CSV) input and output of rating rows.

Reading takes column names from the header and every field as text; a field that is
empty or exactly a missing-value token becomes null, every other field is kept as
written (outer white space, inner line breaks and case included).  Writing quotes
fields that hold the delimiter, a quote or a line break, doubles inner quotes and
keeps outer white space.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ratingscope.functions.text import missing_to_null
from ratingscope.schema import CLEAN_SCHEMA, REQUIRED_COLUMNS

_COMMON = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}

#: Headers read at a time.
HEADER_READS = 16

#: Rows of a written file.  A file with line breaks in its fields is read by one task, so
#: this bounds what that task reads, however many rows the writing task had.
ROWS_PER_FILE = 500_000


def _reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(**_COMMON).option("multiLine", str(multiline).lower()).option("mode", "FAILFAST")


def _columns_by_file(spark: SparkSession, path: str, multiline: bool) -> dict[str, list[str]]:
    """The column names of each delimited file under ``path``, from a short read of its header."""
    files = sorted(unquote(f) for f in spark.read.text(path).inputFiles())
    with ThreadPool(HEADER_READS) as pool:
        return dict(zip(files, pool.map(lambda file: _reader(spark, multiline).csv(file).columns, files)))


def read_delimited_text(
    spark: SparkSession,
    path: str,
    multiline: bool = True,
    columns: Sequence[str] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Every column of the delimited files under ``path`` as raw text, by header name.

    Each file may have its own column order and further columns, which are null in the rows
    of files without them.  A file that lacks a ``required`` column fails with its name
    before any row is read, and so does one without a header.  Pass ``columns`` if all files
    are known to have them in this order; headers are then only checked.

    ``multiline`` lets quoted fields span lines; it makes each file one split, so the
    parallelism comes from the number of files.
    """

    def rows(names: Sequence[str], *files: str) -> DataFrame:
        schema = StructType([StructField(name, StringType()) for name in names])
        return _reader(spark, multiline).schema(schema).option("enforceSchema", "false").csv(list(files))

    if columns is not None:
        return rows(columns, path)
    files_by_columns: dict[tuple[str, ...], list[str]] = {}
    for file, names in _columns_by_file(spark, path, multiline).items():
        missing = sorted(set(required) - set(names))
        if missing:
            raise ValueError(f"Missing required columns in {file}: {', '.join(missing)}")
        files_by_columns.setdefault(tuple(names), []).append(file)
    frames = [rows(names, *files) for names, files in files_by_columns.items() if names]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def csv_scan(
    spark: SparkSession,
    path: str,
    multiline: bool = True,
    columns: Sequence[str] | None = None,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Raw rating rows from delimited files: text columns, missing-value tokens as null.

    Files are read as ``read_delimited_text`` does.
    """
    raw = read_delimited_text(spark, path, multiline, columns, required)
    return raw.select(*[missing_to_null(F.col(f"`{c}`")).alias(c) for c in raw.columns])


def write_delimited(df: DataFrame, path: str) -> None:
    """Write rows as delimited text with one header per file, replacing the folder's content."""
    (
        df.write.mode("overwrite")
        .options(**_COMMON)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Clean rows written by ``csv_sink``, cast back by name to the clean column types."""
    raw = read_delimited_text(spark, path, columns=CLEAN_SCHEMA.fieldNames())
    return raw.select(
        *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in CLEAN_SCHEMA.fields]
    )


def csv_sink(clean: DataFrame, path: str) -> DataFrame:
    """Write the clean rows (14 columns, in order) as delimited text and read them back."""
    write_delimited(clean.select(*CLEAN_SCHEMA.fieldNames()), path)
    return read_clean_csv(clean.sparkSession, path)
