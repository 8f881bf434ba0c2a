"""Custom exceptions raised by jobs."""


class DataQualityError(ValueError):
    """Raised when the data violates a quality rule that the job is configured to enforce."""


class TableNotEmptyError(RuntimeError):
    """Raised when loading into a non-empty table without specifying overwrite or append."""


class PartialRunError(RuntimeError):
    """Raised when some files or years failed. All others were processed, and a rerun retries the failed ones."""
