"""Exceptions raised by eventprep jobs. Each keeps the underlying cause."""


class EventPrepError(Exception):
    """Base class of every error raised on purpose by this package."""


class InputError(EventPrepError):
    """An input could not be read, or was empty where rows are required."""


class MissingInputError(InputError):
    """An input path or table does not exist or cannot be opened."""


class EmptyInputError(InputError):
    """An input exists but holds no rows."""


class PublishError(EventPrepError):
    """Writing to a topic, folder or database table failed."""


class QualityCheckError(EventPrepError):
    """A quality check failed; ``report`` holds the check figures."""

    def __init__(self, message: str, report: dict | None = None):
        super().__init__(message)
        self.report = dict(report or {})


class WorkspaceError(EventPrepError):
    """No shared folder is configured for checkpoints and scratch tables."""
