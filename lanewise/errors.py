"""Exceptions with actionable messages for operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class LanewiseError(Exception):
    """Base class for fatal job errors. The CLI prints the message instead of a stack trace."""


class InputError(LanewiseError):
    """Raised when an input is missing, unreadable, malformed or empty."""


class OutputError(LanewiseError):
    """An output cannot be written, or writing it would destroy other data."""


@contextmanager
def explained_as(kind: type[LanewiseError], what: str) -> Iterator[None]:
    """Re-raise a Spark or filesystem error as ``kind``, using ``what`` and the cause's first line as the message."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        first_line = cause.strip().partition("\n")[0]
        raise kind(f"{what}: {first_line}") from error
