"""Exceptions for failures that an operator can act on."""


class TieoutError(Exception):
    """Base class for all tieout exceptions."""


class MissingFeedError(TieoutError):
    """Raised when a feed has no file for the business date."""


class RejectedLinesError(TieoutError):
    """Raised when a run in strict mode encounters invalid feed lines."""


class SchemaMismatchError(TieoutError):
    """Raised when a table does not match its expected schema."""


class WorkspaceError(TieoutError):
    """Raised when the session is not configured with a directory shared by all executors."""


class SplitFileError(TieoutError):
    """Raised when a file that must be read in one micro-batch is split across several."""
