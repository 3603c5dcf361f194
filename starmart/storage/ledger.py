"""Track which input files have been loaded into a table.

The files that are new at the start of a run form one numbered load. Its manifest is written before
any rows are merged, so an interrupted run is retried on exactly the same rows, and a batch named
after its load refers to the same data in every attempt.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from json import JSONDecodeError

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.mapping import Schema, to_ddl
from starmart.storage import files

# File sizes, keyed by path relative to the source.
FileSizes = dict[str, int]


class ChangedInputError(RuntimeError):
    """A file was modified after it was loaded, so its new rows cannot be identified."""


@dataclass(frozen=True)
class Ledger:
    """Load history of the Parquet file or folder ``source``, stored in ``folder``."""

    spark: SparkSession
    source: str
    schema: Schema
    folder: str

    def open_loads(self) -> Iterator[tuple[int, DataFrame]]:
        """Yield the ID and rows of each pending load, interrupted loads first.

        A load is marked as complete when the caller requests the next one.
        """
        manifests = self._recorded()
        if new_files := self._unloaded(manifests):
            if changed_files := [
                name for manifest in manifests for name in manifest if name in new_files
            ]:
                raise ChangedInputError(
                    f"{self.source}{changed_files[0]} changed after it was loaded"
                )
            files.write_json(
                self.spark, f"{self.folder}/{len(manifests)}.json", new_files
            )
            manifests.append(new_files)
        for load_id in self._unfinished(manifests):
            reader = self.spark.read.schema(to_ddl(self.schema))
            paths = [self.source + name for name in manifests[load_id]]
            yield load_id, reader.parquet(
                *paths, basePath=self.source.rpartition("/")[0]
            )
            files.write_json(self.spark, f"{self.folder}/{load_id}.done", True)

    def is_up_to_date(self) -> bool:
        """Return whether at least one load exists and every source file is in a completed load."""
        manifests = self._recorded()
        return (
            bool(manifests)
            and not self._unfinished(manifests)
            and not self._unloaded(manifests)
        )

    def _recorded(self) -> list[FileSizes]:
        manifests = []
        for load_id in count():
            try:
                manifests.append(
                    files.read_json(self.spark, f"{self.folder}/{load_id}.json")
                )
            except (FileNotFoundError, JSONDecodeError):
                # A partially written manifest is safe to ignore: none of its rows were merged.
                break
        return manifests

    def _unfinished(self, manifests: list[FileSizes]) -> list[int]:
        file_names = set(files.list_names(self.spark, self.folder))
        return [
            load_id
            for load_id in range(len(manifests))
            if f"{load_id}.done" not in file_names
        ]

    def _unloaded(self, manifests: list[FileSizes]) -> FileSizes:
        listing_df = (
            self.spark.read.format("binaryFile")
            .load(self.source)
            .select("path", "length")
        )
        root = files.qualify_path(self.spark, self.source)
        source_files = {
            (path.removeprefix(root), size) for path, size in listing_df.collect()
        }
        return dict(
            sorted(
                source_files.difference(*(manifest.items() for manifest in manifests))
            )
        )
