"""Exceptions raised when a job fails input validation or reconciliation."""


class InputError(ValueError):
    """An input cannot be used: it lacks columns or, in strict mode, holds malformed values."""


class CheckFailed(RuntimeError):
    """Raised when a control total does not match its source. The output is not published."""
