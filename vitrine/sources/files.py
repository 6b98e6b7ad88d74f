"""Parquet source readers and file utilities for any file system that Spark supports."""

import re
from collections.abc import Iterable, Mapping
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from vitrine.concurrency import run_concurrently
from vitrine.errors import SettingsError, SourceError, reported_as

# Default schemas of the four sources. Batch jobs infer the schema from the files instead.
SOURCE_SCHEMAS = {
    "vendas": (
        "id_venda bigint, data_venda timestamp_ntz, id_cliente bigint, id_produto bigint, "
        "canal_venda string, quantidade int, preco_unitario decimal(10,3)"
    ),
    "clientes": (
        "id_cliente bigint, nome_cliente string, estado string, pais string, "
        "data_cadastro timestamp_ntz"
    ),
    "produtos": (
        "id_produto bigint, nome_produto string, categoria string, marca string, "
        "preco_atual decimal(10,3), data_criacao timestamp_ntz"
    ),
    "preco_competidores": (
        "id_produto bigint, nome_concorrente string, preco_concorrente decimal(10,3), "
        "data_coleta timestamp_ntz"
    ),
}
SOURCES = tuple(SOURCE_SCHEMAS)

# A folder containing the four sources, or DataFrames by source name if stored separately.
Delivery = str | Mapping[str, DataFrame]

# An incremental delivery is stored next to the initial one, as <source>_delta.parquet.
DELTA_SUFFIX = "_delta"

# Spark writes this marker to a folder once a write commits; the option ensures it is enabled.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Spark's defaults neither compress hash keys nor delta-encode increasing IDs and timestamps.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Spark's size estimate defaults to exabytes for DataFrames that are not file-backed.
_UNKNOWN_SIZE = 2**56


def get_source_path(folder: str, name: str) -> str:
    """Return the path of a source's Parquet file or folder."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source, inferring the schema from its files.

    Raises:
        SourceError: The source is missing or is not Parquet.
    """
    with reported_as(SourceError, f"cannot read source {name}"):
        return spark.read.parquet(get_source_path(folder, name))


def read_sources(
    spark: SparkSession, folder: str, names: Iterable[str] = SOURCES, suffix: str = ""
) -> dict[str, DataFrame]:
    """Load all named sources up front, so a missing one fails the job before it writes anything."""
    return run_concurrently(
        spark, names, lambda name: read_source(spark, folder, name + suffix)
    )


def read_delivery(spark: SparkSession, delivery: Delivery) -> dict[str, DataFrame]:
    """Return the four source DataFrames of a delivery, keyed by name.

    Raises:
        SourceError: A source is missing or is not Parquet.
    """
    if not isinstance(delivery, Mapping):
        return read_sources(spark, delivery)
    if missing := [name for name in SOURCES if name not in delivery]:
        raise SourceError(f"the delivery lacks: {', '.join(missing)}")
    return {name: delivery[name] for name in SOURCES}


def resolve_absolute_location(spark: SparkSession, location: str) -> str:
    """Fully qualify a table location, since the catalog would resolve a relative path elsewhere.

    Raises:
        SettingsError: The path has glob characters, which are literal on write but expand on read.
    """
    if re.search(r"[\\*?\[\]{}]", location):
        raise SettingsError(
            f"cannot keep tables in {location}: it reads as a file pattern"
        )
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_committed_folders(
    spark: SparkSession, parent: str, marker: str = SUCCESS_MARKER
) -> list[str]:
    """List the names of the folders in ``parent`` that contain the commit ``marker``."""
    return [path.split("/")[-2] for path in _glob(spark, f"{parent}/*/{marker}")]


def list_entries(spark: SparkSession, parent: str) -> list[str]:
    """List the file and folder names in ``parent``, excluding hidden entries and markers."""
    return [path.split("/")[-1] for path in _glob(spark, f"{parent}/[^_.]*")]


def has_marker(spark: SparkSession, folder: str, marker: str) -> bool:
    """Return whether a folder contains a marker matching the given name or glob pattern."""
    return bool(_glob(spark, f"{folder}/{marker}"))


def write_marker(spark: SparkSession, folder: str, marker: str) -> None:
    """Write an empty marker file to a folder."""
    write_file(spark, f"{folder}/{marker}", b"")


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write(bytearray(content))


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders the caller created in this run."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.delete(path, True)


def fingerprint(scan: DataFrame) -> int | None:
    """Hash the path, size and modification time of the input files of ``scan``, if any."""
    if not (paths := [unquote(path) for path in scan.inputFiles()]):
        return None
    files_df = scan.sparkSession.read.format("binaryFile").load(paths)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def estimate_scan_bytes(scan: DataFrame) -> int:
    """Return the input file size of a plain scan, or 0 if unknown. No data is read."""
    size_bytes = int(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes if size_bytes < _UNKNOWN_SIZE else 0


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
