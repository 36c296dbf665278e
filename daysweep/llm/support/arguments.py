"""Checks of an operator's parameters, made before any job starts."""

from daysweep.errors import InvalidArgument


def check_at_least(least: float, **values: float) -> None:
    """Refuse any of the named values that is below `least`."""
    for name, value in values.items():
        if not value >= least:
            raise InvalidArgument(f"{name} must be at least {least}, not {value}")


def check_fraction(**values: float) -> None:
    """Refuse any of the named values that is not above 0 and at most 1."""
    for name, value in values.items():
        if not 0 < value <= 1:
            raise InvalidArgument(f"{name} must be above 0 and at most 1, not {value}")
