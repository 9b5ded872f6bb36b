"""Readers and writers for CSV and JSON Lines that round-trip arbitrary comment text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
ROWS_PER_CSV_FILE = 500_000

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_UTC_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
}


def write_csv(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV files with a header. Nulls and empty strings are both written as empty fields."""
    writer = rows.write.options(
        **_CSV_DIALECT, **_UTC_TIMESTAMP_OPTIONS, lineSep="\n", emptyValue=""
    )
    writer.option("maxRecordsPerFile", ROWS_PER_CSV_FILE).partitionBy(
        *partition_by
    ).csv(folder)


def read_csv(
    spark: SparkSession, folder: str, schema: str, **options: object
) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on malformed records."""
    reader = spark.read.schema(schema).options(**_CSV_DIALECT, **options)
    return reader.csv(folder, lineSep="\n", multiLine=True, mode="FAILFAST")


def to_csv_record(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Serialize ``columns`` as one CSV record in the :func:`write_csv` dialect, without a line terminator."""

    def format_field(name: str) -> Column:
        is_timestamp = (name, "timestamp") in rows.dtypes
        value = (
            F.to_csv(F.struct(name), _UTC_TIMESTAMP_OPTIONS)
            if is_timestamp
            else F.coalesce(F.col(name).cast("string"), F.lit(""))
        )
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike(r'[,"\r\n]'), quoted).otherwise(value)

    return F.concat_ws(",", *map(format_field, columns))


def to_json_record(columns: Sequence[str]) -> Column:
    """Serialize ``columns`` as one JSON record in the :func:`write_json_lines` format."""
    return F.to_json(
        F.struct(*columns), _UTC_TIMESTAMP_OPTIONS | {"ignoreNullFields": "false"}
    )


def write_json_lines(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write UTF-8 JSON Lines files, keeping null fields and leaving non-ASCII text unescaped."""
    rows.write.options(**_UTC_TIMESTAMP_OPTIONS, ignoreNullFields=False).partitionBy(
        *partition_by
    ).json(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read files written by :func:`write_json_lines`, failing on malformed records."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(folder)
