"""Exceptions raised to abort a job."""


class ReelyardError(Exception):
    """Base class for all Reelyard exceptions."""


class ConfigurationError(ReelyardError):
    """Raised when a required setting is missing or invalid."""


class MissingColumnError(ReelyardError):
    """Raised when a column or attribute required downstream is missing."""


class TooManyColumnsError(ReelyardError):
    """Raised when the output would exceed the caller's column limit."""


class ValidationError(ReelyardError):
    """Raised when a strict cast encounters a value that is invalid for the column's type."""


class LoadError(ReelyardError):
    """Raised when a write cannot be committed. Existing data is left unchanged."""
