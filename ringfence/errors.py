"""Errors that a job raises instead of producing a wrong or partial result."""


class RingfenceError(Exception):
    """Base class of every error raised by this library."""


class MissingInputError(RingfenceError):
    """A required table or directory does not exist."""


class SchemaError(RingfenceError):
    """A required column is missing or duplicated."""


class UsageError(RingfenceError):
    """A job was given an option that it does not support."""


class ExportError(RingfenceError):
    """An output could not be written or moved to its destination."""
