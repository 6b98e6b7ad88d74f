"""Job exceptions. Each identifies the table or setting that caused the failure."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (PySparkException, Py4JJavaError)


class JobError(Exception):
    """Base class for errors that the CLI reports with exit code 1."""


class SettingsError(JobError):
    """A required setting is missing or invalid."""


class SourceError(JobError):
    """A source or a stored table cannot be read."""


class LoadError(JobError):
    """A raw table could not be overwritten, or the loaded data does not match the source."""


class ModelError(JobError):
    """A model could not be built or written."""


class BuildError(ModelError):
    """One or more models in a build failed.

    Attributes:
        statuses: The status of each model in the build: ``rebuilt``, ``failed`` or ``skipped``.
    """

    def __init__(self, message: str, statuses: Mapping[str, str]) -> None:
        super().__init__(message)
        self.statuses = statuses


class MalformedValueError(JobError):
    """A source value cannot be cast to its column's type."""


class StatementError(JobError):
    """An ad hoc SQL statement is not a valid read-only query."""


@contextmanager
def reported_as(error_type: type[JobError], what: str) -> Iterator[None]:
    """Re-raise job and Spark errors as ``error_type``, prefixing the message with ``what``."""
    try:
        yield
    except (JobError, *SPARK_ERRORS) as error:
        raise error_type(f"{what}: {summarize_error(error)}") from error


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message, without the query plan or stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
