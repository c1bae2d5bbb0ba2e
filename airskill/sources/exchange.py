"""JSON archives and CSV exports. Writers require a new output folder and never overwrite an existing one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    raise_error,
    substr,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from airskill.functions.text import quoted_col
from airskill.sources import files

# RFC 4180 quoting. Setting lineSep explicitly preserves line breaks inside quoted fields.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_SPARE_COLUMNS = 20480
COLUMN_LIST_FILE = "_columns.txt"


def archive_json(payloads: DataFrame, output_dir: str) -> None:
    """Archive raw payloads, including invalid ones, as UTF-8 JSON Lines with their text unchanged."""
    payloads.write.json(
        output_dir, encoding="UTF-8", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )


def export_csv(df: DataFrame, output_dir: str) -> None:
    """Write headed UTF-8 CSV files with nested values as JSON, and the column names to ``_columns.txt``."""
    columns = [
        (
            to_json(quoted_col(field.name)).alias(field.name)
            if isinstance(field.dataType, ArrayType | MapType | StructType)
            else quoted_col(field.name)
        )
        for field in df.schema
    ]
    df.select(*columns).write.options(**_CSV_OPTIONS, emptyValue="").csv(output_dir)
    files.create_file(
        df.sparkSession,
        f"{output_dir}/{COLUMN_LIST_FILE}",
        "".join(f"{name}\n" for name in df.columns),
    )


def build_string_schema(columns: Sequence[str]) -> StructType:
    """Build a schema with a string field for each column."""
    return StructType([StructField(name, StringType()) for name in columns])


def read_catalog_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with headers and multiline quoted fields. Empty fields become null; whitespace is preserved.

    If ``schema`` is omitted, it is inferred, which requires an extra pass. Otherwise, a file whose header
    does not match the schema causes an error.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine="true")
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.csv(
        path, schema, enforceSchema=False, maxColumns=len(schema) + _SPARE_COLUMNS
    )


def bundle_csv_files(
    archive_df: DataFrame, columns: Sequence[str], output_dir: str, per_file: int = 1000
) -> None:
    """Compact the CSV documents in the ``content`` column into files of up to ``per_file`` documents.

    Listing and opening one small file per document would cost more than reading it. Every document must start
    with the header for ``columns``, which is written only once per output file.
    """
    header = ",".join(columns)
    content = col("content")
    has_header = substring_index(content, "\n", 1) == header
    # The ID's lower 33 bits are the row index within a partition, matching the writer's maxRecordsPerFile counter.
    is_first_in_file = monotonically_increasing_id() % 2**33 % per_file == 0
    csv_text = (
        when(~has_header, raise_error(f"an archived file does not start with {header}"))
        .when(col("starts_file"), content)
        .otherwise(substr(content, lit(len(header) + 2)))
    )
    output_df = archive_df.withColumn("starts_file", is_first_in_file).select(csv_text)
    output_df.write.option("maxRecordsPerFile", per_file).text(output_dir)
