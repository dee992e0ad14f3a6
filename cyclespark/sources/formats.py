"""File formats with reader and writer options chosen so that data round-trips unchanged."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options. Schemas are always explicit, never inferred."""

    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, schema: StructType | str, *paths: str
    ) -> DataFrame:
        """Read the given files or folders into a single DataFrame."""
        reader = (
            spark.read.format(self.name).schema(schema).options(**self.read_options)
        )
        return reader.load(list(paths))

    def write(self, df: DataFrame, path: str, partition_by: str | None = None) -> None:
        """Append a DataFrame to a folder, optionally partitioned by the ``partition_by`` column."""
        writer = df.write.format(self.name).options(**self.write_options)
        writer.save(path, mode="append", partitionBy=partition_by)


PARQUET = FileFormat("parquet")

JSON = FileFormat(
    "json",
    read_options={"mode": "FAILFAST"},
    write_options={"timestampFormat": _TIMESTAMP_FORMAT},
)

# Header row, quotes escaped by doubling, and nulls as empty fields. Whitespace and line breaks
# are preserved.
_CSV_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}

CSV = FileFormat(
    "csv",
    read_options={
        **_CSV_DIALECT,
        "enforceSchema": "false",
        "multiLine": "true",
        "preferDate": "false",
        "mode": "FAILFAST",
    },
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": _TIMESTAMP_FORMAT,
        # Multiline CSV files are not splittable (one task per file), so cap the file size.
        "maxRecordsPerFile": "2000000",
    },
)
