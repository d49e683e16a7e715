"""Custom exceptions raised by ordermill jobs."""


class OrdermillError(Exception):
    """Base class for all ordermill exceptions."""


class SchemaError(OrdermillError):
    """A required column is missing or has the wrong data type."""


class MissingTableError(OrdermillError, KeyError):
    """A required table is missing from the job's source or target."""


class AmbiguousMatchError(OrdermillError):
    """A lookup expected a single row but matched several."""


class IntegrityError(OrdermillError):
    """A write was rejected because its rows violate a constraint."""


class ConcurrentWriteError(OrdermillError):
    """Another writer published to the same store first."""


class ConfigurationError(OrdermillError):
    """The job cannot run safely with the given session configuration or arguments."""
