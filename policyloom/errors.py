"""Library exceptions and shared argument validation."""


class MissingColumnsError(ValueError):
    """An input is missing columns required by a stage."""


class DataQualityError(ValueError):
    """An enforced data quality check failed."""


class ModelError(RuntimeError):
    """A model returned an invalid response or could not be trained."""


class UnansweredError(RuntimeError):
    """A required answer could not be produced."""


class ConcurrentWriteError(RuntimeError):
    """A table write conflicted with a concurrent writer."""


def require_positive(name: str, value: int) -> None:
    """Raise `ValueError` unless the argument called `name` is at least 1."""
    if value < 1:
        raise ValueError(f"{name} must be at least 1, not {value}")
