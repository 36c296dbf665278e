"""Small JSON records in a table's versions directory that persist state between runs."""

import json

from daysweep.sources.catalog import CatalogTable
from daysweep.sources.storage import Storage, parent_path

# Data file readers skip names that start with an underscore.
_RECORD_FILE = "_record.json"


def write_record(
    storage: Storage, table: CatalogTable, record_type: str, payload: dict
) -> str:
    """Write a record atomically and return its directory."""
    record_dir = storage.new_folder(table.versions_folder, f"_{record_type}_")
    storage.write(f"{record_dir}/{_RECORD_FILE}", json.dumps(payload).encode())
    return record_dir


def read_record(storage: Storage, record_dir: str) -> dict:
    """Read the JSON record in `record_dir`."""
    return json.loads(storage.read(f"{record_dir}/{_RECORD_FILE}"))


def read_records(
    storage: Storage, table: CatalogTable, record_type: str
) -> dict[str, dict]:
    """Read all records of the given type, keyed by directory, oldest first."""
    paths = sorted(
        storage.glob(table.versions_folder, f"_{record_type}_*/{_RECORD_FILE}")
    )
    record_dirs = (f"{table.versions_folder}/{parent_path(path)}" for path in paths)
    return {record_dir: read_record(storage, record_dir) for record_dir in record_dirs}
