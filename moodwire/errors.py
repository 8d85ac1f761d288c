"""Exceptions that fail a job before it publishes incorrect results."""


class SchemaError(ValueError):
    """An input is missing a required column or value."""


class ReconciliationError(RuntimeError):
    """A job's output does not reconcile with its input."""


def reconcile(description: str, actual: object, expected: object) -> None:
    if actual != expected:
        raise ReconciliationError(f"{description}: found {actual}, expected {expected}")
