"""Exceptions that callers can catch and handle."""


class RiskloomError(Exception):
    """Base class for all riskloom errors."""


class MissingInputError(RiskloomError):
    """A required table, saved split or column is missing."""


class ModelError(RiskloomError):
    """No model is registered, or the model cannot be used."""


class TrainingDataError(RiskloomError):
    """The input data is unsuitable for training a classifier."""


class CheckpointError(RiskloomError):
    """A stream's checkpoint does not match its source or sink."""


class ConcurrentWriteError(RiskloomError):
    """Another writer modified the table before this write could commit."""


class IncompleteRecordsError(RiskloomError):
    """Spark has not delivered all progress events for a terminated query."""
