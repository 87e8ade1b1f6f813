"""Output tables with atomic commits, so readers never see partial writes.

Each write goes to a new versioned folder under the table's location and is committed once Spark
writes its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so a job can read a table while
replacing it, an interrupted write leaves the previous state readable, and retrying a write with
the same version number is idempotent. Concurrent writers are not supported. Cleanup of
superseded folders is left to the storage retention policy.
"""

import math
import re
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from carsift.sources.folders import exists, list_names

_VERSION_FOLDER_PATTERN = re.compile(r"v([0-9]{8,})-[0-9a-f]{8}")


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker even if the cluster disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


class _NumberedFolders:
    def __init__(
        self,
        spark: SparkSession,
        location: str,
        split_by: str | None = None,
        schema: StructType | None = None,
    ):
        """Partition by ``split_by`` if given. Reading an empty partitioned table requires ``schema``."""
        self.spark = spark
        self.location = location
        self._split_by = split_by
        self._schema = schema

    def finished(self, after: int = -1) -> dict[int, str]:
        """Map each committed version greater than ``after`` to its folder, in ascending order."""
        return dict(sorted(self._newest_first(after)))

    def last_number(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return next((version for version, _ in self._newest_first()), -1)

    def folder_of(self, version: int) -> str | None:
        """Return the committed folder for ``version``, if any."""
        return dict(self._newest_first(pattern=f"v{version:08d}-*")).get(version)

    def read_number(self, version: int) -> DataFrame:
        """Read the rows written as ``version``."""
        return self._read(self.folder_of(version))

    def new_folder(self, version: int | None = None) -> str:
        """Return a unique folder path for ``version``, which defaults to the next version."""
        version = self.last_number() + 1 if version is None else version
        return f"{self.location}/v{version:08d}-{uuid4().hex[:8]}"

    def _newest_first(
        self, after: int = -1, pattern: str = "v[0-9]*"
    ) -> Iterator[tuple[int, str]]:
        for name in reversed(list_names(self.spark, f"{self.location}/{pattern}")):
            version_match = _VERSION_FOLDER_PATTERN.fullmatch(name)
            folder = f"{self.location}/{name}"
            if (
                version_match
                and int(version_match[1]) > after
                and exists(self.spark, f"{folder}/_SUCCESS")
            ):
                yield int(version_match[1]), folder

    def _write(self, df: DataFrame, version: int | None) -> str:
        folder = self.new_folder(version)
        writer_with_success_marker(df).parquet(folder, partitionBy=self._split_by)
        self._schema = df.schema
        return folder

    def _read(self, *folders: str | None) -> DataFrame:
        if not any(folders):
            raise FileNotFoundError(f"Nothing has been written to {self.location}.")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*folders)


class VersionedTable(_NumberedFolders):
    """A table that is fully replaced on each write. Readers see the latest committed version."""

    def current_folder(self) -> str | None:
        """Return the folder of the latest version, if any."""
        return next((folder for _, folder in self._newest_first()), None)

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as a table version and read it back."""
        return self._read(self._write(df, version))

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self._read(self.current_folder())


class AppendTable(_NumberedFolders):
    """An append-only table that commits each batch ID exactly once."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append ``df`` unless ``batch_id`` is already committed, and return the stored batch."""
        return self._read(self.folder_of(batch_id) or self._write(df, batch_id))

    def read(self, after: int = -1, up_to: float = math.inf) -> DataFrame:
        """Read the batches with ``after < batch_id <= up_to``."""
        return self._read(
            *(
                folder
                for batch_id, folder in self.finished(after).items()
                if batch_id <= up_to
            )
        )


def publish(df: DataFrame, location: str) -> DataFrame:
    """Replace the table at ``location`` with ``df`` and read it back."""
    return VersionedTable(df.sparkSession, location).publish(df)


def resolve_read_path(spark: SparkSession, location: str) -> str:
    """Return the folder of the latest published version, falling back to ``location`` itself."""
    return VersionedTable(spark, location).current_folder() or location
