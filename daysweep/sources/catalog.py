"""Parquet and ORC tables in Spark's session catalog.

These tables support neither DELETE nor transactions, and a failed in-place overwrite loses data.
The catalog can, however, atomically change a table or partition location, or drop a partition.
New data is therefore staged next to the table and swapped in by updating the location.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    split,
    substring_index,
    to_json,
    url_decode,
    when,
)
from pyspark.sql.types import DateType, IntegralType, StringType, StructType

from daysweep.errors import InvalidArgument, TableChanged
from daysweep.functions.columns import column, is_case_sensitive, quote_identifier
from daysweep.rules import check_table_name
from daysweep.sources.datasets import create_small_df
from daysweep.sources.storage import Storage, parent_path, unique_name, escape_glob

PARTITION_NAME = "_partition_name"

_FORMATS = ("parquet", "orc")
_VERSIONS_SUFFIX = ".versions"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITIONS_PER_STATEMENT = 100
_PROPERTY_PREFIX = "daysweep."


@dataclass(frozen=True)
class CatalogTable:
    """A snapshot of a table's catalog metadata. `notes` holds the `daysweep.*` table properties."""

    spark: SparkSession
    database: str
    name: str
    location: str
    file_format: str
    options: Mapping[str, str]
    file_properties: Mapping[str, str]
    columns: Sequence[Mapping]
    partition_columns: tuple[str, ...]
    bucketed: bool
    managed: bool
    notes: Mapping[str, str]

    @classmethod
    def find(cls, spark: SparkSession, database: str, name: str) -> CatalogTable:
        """Load table metadata. Raises InvalidArgument for a bad name or an unsupported table."""
        sql_name = qualified_name(database, name)
        if not spark.catalog.tableExists(sql_name):
            raise InvalidArgument(
                f"there is no table {name} in the database {database}"
            )
        metadata = json.loads(
            spark.sql(f"DESCRIBE TABLE EXTENDED {sql_name} AS JSON").first()[0]
        )
        file_format = _get_file_format(metadata)
        properties = metadata.get("table_properties", {})
        return cls(
            spark=spark,
            database=database,
            name=name if is_case_sensitive(spark) else name.lower(),
            file_format=file_format,
            location=metadata["location"].rstrip("/"),
            options=metadata.get("storage_properties", {}),
            file_properties={
                key: value
                for key, value in properties.items()
                if key.startswith(f"{file_format}.")
            },
            columns=metadata["columns"],
            partition_columns=tuple(metadata.get("partition_columns", ())),
            bucketed="bucket_columns" in metadata,
            managed=metadata["type"] == "MANAGED",
            notes={
                key.removeprefix(_PROPERTY_PREFIX): value
                for key, value in properties.items()
                if key.startswith(_PROPERTY_PREFIX)
            },
        )

    @property
    def sql_name(self) -> str:
        """The quoted, qualified table name for use in SQL."""
        return qualified_name(self.database, self.name)

    @property
    def schema(self) -> StructType:
        """The table schema, as cached by this session."""
        return self.spark.table(self.sql_name).schema

    @property
    def file_options(self) -> dict[str, str]:
        """Reader and writer options that match the table's file settings."""
        return {**self.file_properties, **self.options}

    @property
    def partition_key(self) -> Column:
        """A partition's values as one text. It uses partition columns only, so it still prunes."""
        values = (column(name).cast("string") for name in self.partition_columns)
        # Empty strings and nulls are stored in the same partition.
        return to_json(array(*(when(value != "", value) for value in values)))

    @property
    def home(self) -> str:
        """The table's original location."""
        parent = parent_path(self.location)
        is_versioned = parent.endswith(_VERSIONS_SUFFIX)
        return parent.removesuffix(_VERSIONS_SUFFIX) if is_versioned else self.location

    @property
    def versions_folder(self) -> str:
        """The directory for later table versions: a sibling of `home` on the same file system."""
        if not urlsplit(self.home).path.strip("/"):
            raise InvalidArgument(
                f"{self.name} fills {self.home}, so nothing can go beside it"
            )
        return self.home + _VERSIONS_SUFFIX

    def among(self, keys: Iterable[str]) -> Column:
        """Build a `partition_key` IN filter, with per-column predicates for metastore pushdown."""
        keys = list(keys)
        condition = self.partition_key.isin(keys)
        schema = self.schema
        for name, values in zip(self.partition_columns, zip(*map(json.loads, keys))):
            dtype = schema[name].dataType
            if None not in values and isinstance(
                dtype, (DateType, IntegralType, StringType)
            ):
                condition &= column(name).isin(
                    [lit(value).cast(dtype) for value in set(values)]
                )
        return condition

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid writing a small file per task and partition.

        The rebalance hint still lets Spark split a skewed partition across multiple tasks.
        """
        keys = list(map(column, self.partition_columns))
        return df.hint("rebalance", *keys) if keys else df

    def with_note(self, name: str, value: str | None) -> CatalogTable:
        """Set a `daysweep.*` table property, or unset it if None, and return fresh metadata."""
        key = _PROPERTY_PREFIX + name
        if value is None:
            self._alter("UNSET TBLPROPERTIES IF EXISTS (:name)", name=key)
        else:
            self._alter("SET TBLPROPERTIES (:name = :setting)", name=key, setting=value)
        return self.current()

    def check_columns(self, schema: StructType) -> None:
        """Raise InvalidArgument unless column names and types match `schema`, ignoring order."""
        actual, expected = (
            {field.name: field.dataType.simpleString() for field in fields}
            for fields in (self.schema, schema)
        )
        if actual != expected:
            raise InvalidArgument(
                f"{self.name} has the columns {actual}, not {expected}"
            )

    def current(self) -> CatalogTable:
        """Return the table's latest metadata from the catalog."""
        return CatalogTable.find(self.spark, self.database, self.name)

    def check_unchanged(self) -> None:
        """Raise TableChanged if the table was moved or altered since its metadata was loaded."""
        if self.current() != self:
            raise TableChanged(
                f"{self.name} was moved or altered while it was being purged"
            )

    def refresh(self) -> None:
        """Invalidate the session's cached schema and file listing for the table."""
        self.spark.catalog.refreshTable(self.sql_name)

    def read(self) -> DataFrame:
        """Refresh and read the table, picking up changes made by other sessions."""
        self.refresh()
        return self.spark.table(self.sql_name)

    def snapshot(self) -> DataFrame:
        """Recursively read an unpartitioned table's current files, excluding any added later."""
        return self.read_files(
            [self.location] if Storage(self.spark).exists(self.location) else []
        )

    def read_files(self, paths: Iterable[str]) -> DataFrame:
        """Read the given files or directories of an unpartitioned table."""
        reader = self.spark.read.format(self.file_format).options(**self.file_options)
        escaped_paths = [escape_glob(path) for path in paths]
        return reader.schema(self.schema).load(escaped_paths, recursiveFileLookup=True)

    def insert(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        names = self.schema.names
        if sorted(map(str.lower, names)) != sorted(map(str.lower, df.columns)):
            raise InvalidArgument(
                f"{self.name} has the columns {names}, not {df.columns}"
            )
        df.select(*map(column, names)).write.insertInto(self.sql_name)

    @contextmanager
    def twin(self, location: str) -> Iterator[CatalogTable]:
        """Yield a temporary staging table with the same schema, format, partitioning and bucketing.

        It is an external table at `location`, so dropping it keeps its files. Only file format
        properties, such as compression and encryption, are copied from this table.
        """
        name = f"{self.name}__staged_{unique_name()}"
        staging = replace(self, name=name, location=location, managed=False)
        self.spark.sql(
            f"CREATE TABLE {staging.sql_name} LIKE {self.sql_name} LOCATION ?",
            [location],
        )
        try:
            for key, value in self.file_properties.items():
                # Hive writers read TBLPROPERTIES; Spark's native writers read SERDEPROPERTIES.
                for kind in ("TBLPROPERTIES", "SERDEPROPERTIES"):
                    staging._alter(
                        f"SET {kind} (:name = :setting)", name=key, setting=value
                    )
            yield staging
        finally:
            self.spark.sql(f"DROP TABLE {staging.sql_name}")

    def set_location(self, location: str, partition: str | None = None) -> None:
        """Set the location of the table or of one partition."""
        clause, params = self._partition_clauses([partition] if partition else [])
        self._alter(f"{clause} SET LOCATION :folder", folder=location, **params)

    def partitions(self) -> DataFrame:
        """The partition columns of every partition, and its name as in `month=2016-07-01`.

        The name is in the column PARTITION_NAME. Statements need it, because the catalog
        tells `hour=07` from `hour=7` although both read as the same number.
        """
        return self._with_values(self._listed_partitions())

    def partition_names(self, scope: Column | None = None) -> dict[str, str]:
        """Map each `partition_key` to its name in the catalog, optionally filtered by `scope`."""
        partitions_df = self.partitions()
        try:
            scoped_df = partitions_df if scope is None else partitions_df.filter(scope)
        except AnalysisException as error:
            raise InvalidArgument(
                f"the scope may use only the partition columns {self.partition_columns}"
            ) from error
        pairs = scoped_df.select(self.partition_key, PARTITION_NAME).collect()
        names_by_key = dict(pairs)
        if len(names_by_key) != len(pairs):
            raise InvalidArgument(
                f"{self.name} has several partitions for the same values"
            )
        return names_by_key

    def partition_location(self, partition: str) -> str:
        """Return a partition's location."""
        clause, params = self._partition_clauses([partition])
        metadata_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.sql_name} {clause} AS JSON", params
        )
        return json.loads(metadata_df.first()[0])["location"].rstrip("/")

    def abandoned_partitions(self, df: DataFrame) -> list[str]:
        """List the dropped partitions that `df` would write to and whose directories still exist.

        Spark would reuse these orphaned directories, making their stale files visible again.
        """
        pattern = "/".join("*=*" for _ in self.partition_columns)
        dropped = Storage(self.spark).glob(self.location, pattern)
        dropped -= {name for (name,) in self._listed_partitions().collect()}
        if not dropped:
            return []
        names_df = create_small_df(
            self.spark, [(name,) for name in dropped], "partition string"
        )
        schema = self.schema
        key = self.partition_key.alias("key")
        values = (
            column(name).cast(schema[name].dataType) for name in self.partition_columns
        )
        target_keys_df = df.select(*values).distinct().select(key)
        orphaned_df = self._with_values(names_df).select(key, PARTITION_NAME)
        return [
            name
            for _, name in orphaned_df.join(
                target_keys_df, "key", "left_semi"
            ).collect()
        ]

    def add_partition(self, partition: str, location: str) -> None:
        """Register a partition at `location` if it does not already exist."""
        clause, params = self._partition_clauses([partition])
        self._alter(
            f"ADD IF NOT EXISTS {clause} LOCATION :folder", folder=location, **params
        )

    def drop_partitions(self, partitions: Sequence[str]) -> None:
        """Drop partitions in the given order. Spark deletes their files if the table is managed."""
        for offset in range(0, len(partitions), _PARTITIONS_PER_STATEMENT):
            batch = partitions[offset : offset + _PARTITIONS_PER_STATEMENT]
            clauses, params = self._partition_clauses(batch)
            self._alter(f"DROP IF EXISTS {clauses}", **params)

    def _listed_partitions(self) -> DataFrame:
        return self.spark.sql(f"SHOW PARTITIONS {self.sql_name}")

    def _with_values(self, names_df: DataFrame) -> DataFrame:
        """Read the partition columns out of each name in the column `partition`."""
        schema = self.schema
        segments = split("partition", "/")
        values = []
        for index, name in enumerate(self.partition_columns):
            escaped = substring_index(segments[index], "=", -1)
            decoded = url_decode(F.replace(escaped, lit("+"), lit("%2B")))
            value = when(
                decoded != _NULL_PARTITION, decoded.cast(schema[name].dataType)
            )
            values.append(value.alias(name))
        return names_df.select(col("partition").alias(PARTITION_NAME), *values)

    def _alter(self, clause: str, **params: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql_name} {clause}", params)

    def _partition_clauses(
        self, partitions: Sequence[str]
    ) -> tuple[str, dict[str, str]]:
        """Build a `PARTITION (...)` clause for each partition, along with the bind parameters.

        Uses named parameters because Spark 4.1 binds five or more positional ones out of order.
        """
        clauses, params = [], {}
        for partition in partitions:
            conditions = []
            for name, segment in zip(
                self.partition_columns, partition.split("/"), strict=True
            ):
                param_name = f"value_{len(params)}"
                params[param_name] = unquote(segment.rsplit("=", 1)[1])
                conditions.append(f"{quote_identifier(name)} = :{param_name}")
            clauses.append(f"PARTITION ({', '.join(conditions)})")
        return ", ".join(clauses), params


def qualified_name(database: str, table: str) -> str:
    """Return the quoted, qualified table name. Raises InvalidArgument if `table` is malformed."""
    return f"{quote_identifier(database)}.{quote_identifier(check_table_name(table))}"


def create_table(
    spark: SparkSession,
    database: str,
    name: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    exist_ok: bool = False,
) -> CatalogTable:
    """Create an empty managed Parquet table. An existing table is never replaced."""
    spark.sql(
        f"CREATE TABLE {'IF NOT EXISTS' if exist_ok else ''} {qualified_name(database, name)} "
        f"({schema.toNullable().toDDL()}) USING parquet "
        + (
            f"PARTITIONED BY ({', '.join(map(quote_identifier, partition_by))})"
            if partition_by
            else ""
        )
    )
    return CatalogTable.find(spark, database, name)


def _get_file_format(metadata: Mapping) -> str:
    provider = metadata.get("provider", metadata.get("type", "view")).lower()
    if (
        provider == "hive"
        and metadata.get("table_properties", {}).get("transactional") != "true"
    ):
        serde = metadata.get("serde_library", "").lower()
        provider = next((name for name in _FORMATS if f".{name}." in serde), provider)
    if provider not in _FORMATS:
        raise InvalidArgument(
            f"{metadata['table_name']} ({provider}) is not a Parquet or ORC table"
        )
    return provider
