"""Exceptions raised and handled by the jobs."""

from json import JSONDecodeError

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# A missing or corrupt file raises one of these, depending on which layer accesses it first.
STORAGE_ERRORS = (OSError, JSONDecodeError, PySparkException, Py4JJavaError)


class JobError(RuntimeError):
    """A fatal job error with a user-facing message."""


class ModelUnavailableError(JobError):
    """There is no saved model, or the latest one is corrupt."""


class ConcurrentCommitError(JobError):
    """Another writer committed to the table concurrently."""


class ExportMismatchError(JobError):
    """An exported file doesn't match its source rows when read back."""


class LoadFailedError(JobError):
    """Writing to the review table failed after all retries."""


def is_unreadable_input(error: BaseException) -> bool:
    """Return whether the error indicates missing or corrupt input rather than a job failure."""
    if isinstance(error, JSONDecodeError | UnicodeDecodeError | FileNotFoundError):
        return True
    return "[PATH_NOT_FOUND]" in str(error) or "[FAILED_READ_FILE" in str(error)
