"""A folder of named tables, each with a commit marker that records a completed write."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from starmart.storage import files
from starmart.storage.csv_folder import read_csv_folder, write_csv_folder

FILE_FORMATS = ("csv", "parquet")


class IncompleteTableError(RuntimeError):
    """A table was never written, or its write was interrupted."""


@dataclass(frozen=True)
class CommitMarker:
    """Metadata stored alongside a table's data files when a write completes."""

    run_id: str
    file_format: str
    row_count: int
    schema: dict

    @property
    def column_count(self) -> int:
        return len(self.schema["fields"])


@dataclass(frozen=True)
class Warehouse:
    """The tables under ``path``. Writes use ``file_format``; reads accept any supported format.

    A commit marker is invalidated before any of its table's files are modified, so a table with a
    valid marker is complete no matter when a writer was interrupted.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"file_format must be one of {FILE_FORMATS}: {self.file_format!r}"
            )

    def write(self, table_name: str, df: DataFrame, run_id: str) -> CommitMarker:
        """Overwrite a table, counting its rows in the same pass."""
        if self.stamp(table_name):
            files.write_json(self.spark, self._stamp_file(table_name), None)
        files.write_json(self.spark, self._writing_file(table_name), True)
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("row_count"))
        if self.file_format == "csv":
            write_csv_folder(observed_df, self._folder(table_name))
        else:
            observed_df.write.mode("overwrite").parquet(self._folder(table_name))
        row_count = observation.get["row_count"]
        marker = CommitMarker(
            run_id, self.file_format, row_count, df.schema.jsonValue()
        )
        files.write_json(self.spark, self._writing_file(table_name), False)
        files.write_json(self.spark, self._stamp_file(table_name), asdict(marker))
        return marker

    def is_half_written(self, table_name: str) -> bool:
        """Return whether this class or any Spark job started writing a table but did not finish.

        A table written by another tool has no commit marker, but is not considered partial.
        """
        try:
            write_in_progress = files.read_json(
                self.spark, self._writing_file(table_name)
            )
        except FileNotFoundError:
            write_in_progress = False
        return write_in_progress or files.exists(
            self.spark, f"{self._folder(table_name)}/_temporary"
        )

    def stamp(self, table_name: str) -> CommitMarker | None:
        """Return a table's commit marker, or None if the table is missing or incomplete."""
        try:
            marker_fields = files.read_json(self.spark, self._stamp_file(table_name))
        except FileNotFoundError:
            return None
        return CommitMarker(**marker_fields) if marker_fields else None

    def written_by(self, table_name: str) -> str | None:
        """Return the ID of the run that wrote a table, or None if it is missing or incomplete."""
        marker = self.stamp(table_name)
        return marker.run_id if marker else None

    def read(self, table_name: str) -> DataFrame:
        """Read a table with the schema it was written with."""
        marker = self.stamp(table_name)
        if marker is None:
            raise IncompleteTableError(
                f"{self._folder(table_name)} is missing or incomplete"
            )
        schema = StructType.fromJson(marker.schema)
        if marker.file_format == "csv":
            return read_csv_folder(self.spark, self._folder(table_name), schema)
        return self.spark.read.schema(schema).parquet(self._folder(table_name))

    def _folder(self, table_name: str) -> str:
        return f"{self.path}/{table_name}"

    def _stamp_file(self, table_name: str) -> str:
        return f"{self._folder(table_name)}/_stamp.json"

    def _writing_file(self, table_name: str) -> str:
        # Stored outside the table's folder, which is cleared on overwrite.
        return f"{self.path}/_writing/{table_name}.json"
