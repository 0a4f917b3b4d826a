"""Exceptions for expected job failures, with user-facing messages."""


class InputError(ValueError):
    """An input or setting is missing, malformed or invalid for the job."""


class SizeLimitError(RuntimeError):
    """Data that must fit in a single process's memory exceeds its size limit."""
