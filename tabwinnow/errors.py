"""Exceptions that abort a job and require user action."""


class DataError(ValueError):
    """The input cannot be processed as it is, for instance because a class is missing."""


class OutputError(FileExistsError):
    """Raised when the output directory contains data that the job must not overwrite."""
