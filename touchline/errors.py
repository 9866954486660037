"""Exceptions caused by data problems, as opposed to cluster failures or bugs."""


class DataError(RuntimeError):
    """A job ran to completion but must be marked as failed because of a data problem."""


class FetchFailed(DataError):
    """One or more requested files could not be fetched."""


class StaleSource(DataError):
    """The raw table received no new rows within the freshness threshold."""


class ChecksFailed(DataError):
    """A declared data test failed, or raw values could not be cast to their expected types."""


class NotConverged(DataError):
    """An iterative algorithm failed to converge and produced no result."""
