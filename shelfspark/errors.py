"""Exceptions with actionable messages for operators."""


class InputError(ValueError):
    """An input table, saved model or setting is invalid."""


class ReconciliationError(RuntimeError):
    """The outputs of a job do not account for all of its input."""
