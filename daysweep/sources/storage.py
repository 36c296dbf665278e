"""File operations on any file system the session can access: HDFS, object stores or local disk."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from urllib.parse import unquote

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import input_file_name, lit, replace, url_decode

from daysweep.errors import InvalidArgument, RetentionError
from daysweep.session import batched_listing

COMPLETE_MARKER = "_SUCCESS"


class Storage:
    """File system client that tracks the directories a run creates and refuses to delete others."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._made: set[str] = set()

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, so that equivalent paths compare equal."""
        return self._locate(path)[1].toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def new_folder(self, parent: str, prefix: str = "") -> str:
        """Create an empty, uniquely named directory and return its path."""
        fs, hadoop_path = self._locate(f"{parent}/{prefix}{unique_name()}")
        if not fs.mkdirs(hadoop_path):
            raise RetentionError(f"could not make {hadoop_path.toString()}")
        self._made.add(hadoop_path.toString())
        return hadoop_path.toString()

    def scratch_folder(self) -> str:
        """Create a temporary directory shared by all executors and deleted on application exit."""
        scratch_dir = self.new_folder(self._scratch_root(), "daysweep_")
        fs, hadoop_path = self._locate(scratch_dir)
        fs.deleteOnExit(hadoop_path)
        return scratch_dir

    def owns(self, path: str) -> bool:
        """Return whether the path is at or under a directory created by this run."""
        qualified_path = self.qualify(path)
        return any(
            is_within(qualified_path, directory) for directory in self._made.copy()
        )

    def remove(self, directory: str) -> None:
        """Recursively delete a directory owned by this run."""
        fs, hadoop_path = self._locate_own(directory)
        fs.delete(hadoop_path, True)
        self._made.discard(hadoop_path.toString())

    def write(self, path: str, content: bytes) -> None:
        """Atomically write a small file to a directory owned by this run."""
        temp_path = f"{parent_path(path)}/_{unique_name()}"
        fs, hadoop_path = self._locate_own(temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)
        self.move(temp_path, path)

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def publish(self, path: str, target_dir: str) -> None:
        """Move a file staged by this library into `target_dir` without overwriting."""
        fs, source = self._locate(path)
        target = self._locate(f"{target_dir}/{source.getName()}")[1]
        fs.mkdirs(target.getParent())
        if fs.exists(target):
            raise RetentionError(
                f"{path} is in {target_dir} too, since a rename broke off; remove it"
            )
        if not fs.rename(source, target):
            raise RetentionError(f"could not move {path} to {target_dir}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory owned by this run. The target must not exist."""
        fs, hadoop_path = self._locate_own(source)
        if self.exists(target) or not fs.rename(hadoop_path, self._locate(target)[1]):
            raise RetentionError(f"could not move {source} to {target}")

    @contextmanager
    def publishing(self, target: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to `target` if the block succeeds.

        The rename is atomic on HDFS and local disk but not on object stores, so the success marker
        is written only after the rename completes.
        """
        target = self.qualify(target)
        if self.exists(target):
            raise InvalidArgument(f"the target {target} exists already")
        staging_dir = self.new_folder(parent_path(target), "_incomplete_")
        try:
            yield f"{staging_dir}/data"
            self.move(f"{staging_dir}/data", target)
            fs, marker = self._locate(f"{target}/{COMPLETE_MARKER}")
            fs.create(marker).close()
        finally:
            self.remove(staging_dir)

    def files_under(self, directory: str) -> frozenset[str]:
        """Recursively list a directory's data files using Spark's distributed file listing."""
        if not self.exists(directory):
            return frozenset()
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return files_of(reader.load(escape_glob(directory)))

    def glob(self, directory: str, pattern: str) -> set[str]:
        """Return the paths matching a glob pattern, relative to `directory`."""
        fs, glob_path = self._locate(f"{escape_glob(directory)}/{pattern}")
        file_util = self._spark._jvm.org.apache.hadoop.fs.FileUtil
        paths = _fetch_path_strings(
            self._spark, file_util.stat2Paths(fs.globStatus(glob_path))
        )
        prefix = self.qualify(directory) + "/"
        return {path.removeprefix(prefix) for path in paths}

    def _scratch_root(self) -> str:
        sc = self._spark.sparkContext
        checkpoint_dir = (
            self._spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        is_local = re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master)
        if not is_local:
            raise InvalidArgument(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        return f"file:{tempfile.gettempdir()}"

    def _locate_own(self, path: str) -> tuple[JavaObject, JavaObject]:
        if not self.owns(path):
            raise RetentionError(
                f"{path} was not made by this run, which must leave it alone"
            )
        return self._locate(path)

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Resolve a path to its Hadoop FileSystem and fully qualified Path."""
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._hadoop_conf)
        return fs, fs.makeQualified(hadoop_path)


def files_of(df: DataFrame) -> frozenset[str]:
    """Return a DataFrame's input files after partition pruning, in `Storage.qualify` format.

    Spark has already listed these files to plan the scan.
    """
    with batched_listing(df.sparkSession):
        uris = _fetch_path_strings(df.sparkSession, df._jdf.inputFiles())
    return frozenset(unquote(uri).replace(":///", ":/", 1) for uri in uris)


def source_file() -> Column:
    """Return each row's input file path, normalized to match `files_of`."""
    decoded = url_decode(replace(input_file_name(), lit("+"), lit("%2B")))
    return replace(decoded, lit(":///"), lit(":/"))


def writer_without_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that skips the success marker, which `Storage.publishing` writes instead."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)


def unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%d%H%M%S}_{uuid.uuid4().hex[:12]}"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def parent_path(path: str) -> str:
    """Return the parent directory of a qualified path."""
    return path.rsplit("/", 1)[0]


def is_within(path: str, directory: str) -> bool:
    """Return whether `path` is at or under `directory`. Both must be fully qualified."""
    return path == directory or path.startswith(directory.rstrip("/") + "/")


def _fetch_path_strings(spark: SparkSession, paths: JavaArray) -> list[str]:
    """Fetch a JVM array of paths in bulk. `DataFrame.inputFiles` makes one Py4J call per file."""
    joined = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return joined.split("\0") if joined else []
