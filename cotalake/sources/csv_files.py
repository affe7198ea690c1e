"""Readers and writers for comma-separated scraper output and spreadsheet CSV exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cotalake.functions.csv_text import BYTE_ORDER_MARK

# Values may contain line breaks, so the files are not splittable. This limit keeps each file small
# enough for a single task to read and for a spreadsheet to open.
RECORDS_PER_FILE = 50_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str, sep: str = ",") -> None:
    """Overwrite a folder with UTF-8 CSV files, each with a header row.

    Nulls and empty strings are written as empty fields. All other text is preserved, including
    line breaks and NUL characters.
    """
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE)
    writer.csv(folder, mode="overwrite", sep=sep, emptyValue="", lineSep="\n")


def read_csv_text(
    spark: SparkSession, folder: str, schema: StructType, sep: str = ","
) -> DataFrame:
    """Read CSV files with an explicit schema, treating empty fields as null.

    Short records are padded with nulls. The read fails if a header does not match the schema, or
    if a record has extra fields, since its values may be misaligned.
    """
    reader = spark.read.options(**_CSV_OPTIONS, columnNameOfCorruptRecord="_misfit")
    read_schema = StructType([*schema.fields, StructField("_misfit", StringType())])
    records = reader.csv(
        folder, schema=read_schema, sep=sep, multiLine=True, enforceSchema=False
    )
    separators = F.regexp_replace("_misfit", f'"[^"]*+"|[^"{sep}]++', "")
    width_error = F.raise_error(F.concat(F.lit("too_wide: "), "_misfit"))
    width_check = F.when(F.length(separators) >= len(schema), width_error).otherwise(
        True
    )
    return records.where(width_check).drop("_misfit")


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per CSV file, with its path as ``file_id`` and its content as ``csv_text``."""
    return spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_id"), F.col("value").alias("csv_text")
    )


def write_spreadsheet_csv(df: DataFrame, folder: str) -> None:
    """Overwrite a folder with semicolon-separated files that use a dot as the decimal separator.

    Each file starts with a byte-order mark (BOM) so that spreadsheets detect UTF-8. Spark has no
    option to write one, so the BOM is prepended to the first column name.
    """
    formatted_doubles = {
        name: _format_plain_decimal(F.col(name))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    first_col = df.columns[0]
    export_df = df.withColumns(formatted_doubles).withColumnRenamed(
        first_col, BYTE_ORDER_MARK + first_col
    )
    write_csv(export_df, folder, sep=";")


def read_spreadsheet_csv(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read files written by :func:`write_spreadsheet_csv`. The reader skips the BOM."""
    return read_csv_text(spark, folder, schema, sep=";")


def _format_plain_decimal(number: Column) -> Column:
    """Spell market values as ``1500000000.0``. Spark would use an exponent from ten million on."""
    magnitude = F.abs(number)
    return (
        F.when((magnitude < 1e7) | (magnitude >= 1e16), number.cast("string"))
        .when(
            number == F.rint(number),
            F.concat(number.cast("bigint").cast("string"), F.lit(".0")),
        )
        .otherwise(
            F.regexp_replace(number.cast("decimal(26,10)").cast("string"), "0+$", "")
        )
    )
