"""Input folders for streaming file sources."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitrine.errors import SettingsError
from vitrine.scratch import generate_scratch_path
from vitrine.sources.files import SOURCE_SCHEMAS, read_source, get_source_path

# By default Spark ignores files a week older than the newest one, which would drop late files.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inbox:
    """A folder of incoming Parquet files for one of the four sources.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch; all available files if unset.
        schema: DDL schema that overrides the source's default schema.
    """

    source: str
    folder: str
    files_per_batch: int | None = None
    schema: str | None = None

    def __post_init__(self) -> None:
        if self.source not in SOURCE_SCHEMAS:
            raise SettingsError(
                f"unknown source {self.source}; use {', '.join(SOURCE_SCHEMAS)}"
            )

    @classmethod
    def replaying(
        cls, spark: SparkSession, folder: str, source: str, num_batches: int = 3
    ) -> "Inbox":
        """Create an inbox that replays a completed delivery in about ``num_batches`` micro-batches.

        A source with enough files is read in place. Otherwise it is first split into smaller
        files in the shared scratch directory, since a micro-batch cannot read part of a file.
        """
        source_df = read_source(spark, folder, source)
        path = get_source_path(folder, source)
        if len(source_df.inputFiles()) < num_batches:
            path = generate_scratch_path(spark, "inbox")
            num_files = num_batches * spark.sparkContext.defaultParallelism
            source_df.write.option(
                "maxRecordsPerFile", math.ceil(source_df.count() / num_files)
            ).parquet(path)
            source_df = spark.read.schema(source_df.schema).parquet(path)
        return cls(
            source, path, max(1, math.ceil(len(source_df.inputFiles()) / num_batches))
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame that reads each file exactly once."""
        reader = spark.readStream.schema(self.schema or SOURCE_SCHEMAS[self.source])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.option("maxFileAge", _MAX_FILE_AGE).parquet(self.folder)
