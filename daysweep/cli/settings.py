"""Load per-table retention rules and database credentials from TOML config files."""

import tomllib

from daysweep.errors import InvalidArgument
from daysweep.rules import STANDARD_POLICY, Expiry
from daysweep.sources.database import Database

_REQUIRED_KEYS = {"start", "end"}
_OPTIONAL_KEYS = {"column", "match", "zone"}


def read_rules(path: str) -> dict[str, Expiry]:
    """Read one section per table, with `start`, `end` and optionally `column`, `match` and `zone`.

    Unknown keys are rejected, since a typo would silently change what gets deleted.
    """
    rules = {}
    for table, section in _read_toml(path).items():
        keys = set(section) if isinstance(section, dict) else set()
        if not _REQUIRED_KEYS <= keys <= _REQUIRED_KEYS | _OPTIONAL_KEYS:
            raise InvalidArgument(
                f"[{table}] in {path} needs {sorted(_REQUIRED_KEYS)} and may have "
                f"{sorted(_OPTIONAL_KEYS)}, but has {sorted(keys)}"
            )
        rules[table] = Expiry(**{"zone": STANDARD_POLICY.expiry.zone, **section})
    return rules


def read_connection(path: str) -> Database:
    """Read a JDBC `url`, treating all other keys, such as `user` and `password`, as JDBC options."""
    options = {key: str(value) for key, value in _read_toml(path).items()}
    if "url" not in options:
        raise InvalidArgument(f"{path} has no url")
    return Database(options.pop("url"), options)


def _read_toml(path: str) -> dict:
    try:
        with open(path, "rb") as file:
            return tomllib.load(file)
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise InvalidArgument(f"cannot read {path}: {error}") from error
