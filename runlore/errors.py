"""Exception types that callers can handle separately."""


class RunloreError(Exception):
    """Base class for errors explicitly raised by this package."""


class MissingInputError(RunloreError):
    """A required table, directory or index is missing or empty."""


class IntegrityError(RunloreError):
    """Data violates a constraint, or the stored data does not match the computed data."""


class TableBusyError(RunloreError):
    """A concurrent writer is modifying the same table."""


class DocumentWriteError(RunloreError):
    """Some documents could not be written; the rest were written successfully."""


class NonSelectStatementError(RunloreError):
    """A statement passed to the read-only SQL tool is not a SELECT."""


class UnsafeStatementError(RunloreError):
    """A SELECT accesses something other than the allowed tables."""
