"""Read and write ``##``-delimited UTF-8 text files with no header or quoting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldtally.config import FIELD_SEPARATOR
from fieldtally.functions.text import extract_first_field, extract_remaining_fields


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a ``line`` column, splitting only on LF and keeping empty lines."""
    return spark.read.text(path, lineSep="\n").toDF("line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one small file, such as the report catalog, with 1-based line numbers in ``pos``.

    Numbering loads the file as a single record, so use :func:`read_lines` for growing datasets.
    """
    file_df = spark.read.text(path, wholetext=True)
    if len(file_df.inputFiles()) > 1:
        raise ValueError(
            f"line numbers are defined for a single file, but {path} holds several"
        )
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n")
    numbered_df = file_df.select(F.posexplode(lines).alias("offset", "line"))
    return numbered_df.selectExpr("offset + 1L AS pos", "line")


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = FIELD_SEPARATOR,
    numbered: bool = False,
) -> DataFrame:
    """Parse fields by position. Missing or malformed fields are null; extra fields are ignored."""
    lines_df = read_numbered_lines(spark, path) if numbered else read_lines(spark, path)
    df = lines_df.withColumnRenamed("line", "_unread")
    for field in schema:
        df = df.withColumns(
            {
                field.name: extract_first_field("_unread", separator).try_cast(
                    field.dataType
                ),
                "_unread": extract_remaining_fields("_unread", separator),
            }
        )
    return df.drop("_unread")


def write_delimited(df: DataFrame, path: str, separator: str = FIELD_SEPARATOR) -> None:
    """Write one line per row to a new directory. Nulls are written as empty fields."""
    fields = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in df.columns)
    df.select(F.concat_ws(separator, *fields)).write.text(path, compression="none")
