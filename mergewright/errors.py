"""Exceptions that abort a run without publishing anything."""


class MergewrightError(Exception):
    """Base class for errors explicitly raised by this library."""


class LoadRejectedError(MergewrightError):
    """Pre-write validation found that the load would lose or corrupt data."""


class VerificationError(MergewrightError):
    """The written data does not match its source or violates a constraint."""


class TransactionRolledBackError(VerificationError):
    """The database contents did not match the data sent, so the transaction was rolled back."""


class PublishConflictError(MergewrightError):
    """Another run published to the same target first."""


class ColumnLeakError(MergewrightError):
    """An output contains a column that its readers are not authorized to see."""
