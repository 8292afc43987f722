"""File system utilities built on the Hadoop FileSystem API, for any supported path scheme."""

import re
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches ``path``, which may be a glob."""
    fs, target = _resolve(spark, path)
    return bool(fs.globStatus(target))


def require_path(spark: SparkSession, path: str, what: str, advice: str = "") -> None:
    """Raise a descriptive ``FileNotFoundError`` if an input path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found at {path}. {advice}".strip())


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List data files under ``path`` recursively, one per row. A file is opened only if its ``content`` is used."""
    return spark.read.format("binaryFile").load(path, recursiveFileLookup=True)


def list_hidden_paths(spark: SparkSession, path: str) -> list[str]:
    """List the files and directories under ``path`` that Spark skips because their names start with ``_`` or ``.``.

    ``_SUCCESS`` markers and ``.crc`` checksum files are excluded.
    """
    fs, base_dir, pattern, hidden_paths = (
        _resolve(spark, path)[0],
        _get_base_dir(spark, path),
        path,
        [],
    )
    while exists(spark, f"{pattern}/*"):
        statuses = fs.globStatus(_resolve(spark, f"{pattern}/[_.]*")[1])
        hidden_paths += [
            status.getPath().toUri().getPath().removeprefix(base_dir)
            for status in statuses
        ]
        pattern += "/*"
    return [
        name for name in hidden_paths if not re.search(r"(^|/)_SUCCESS$|\.crc$", name)
    ]


def relative_name(spark: SparkSession, path: str, uri: Column) -> Column:
    """Return the path of the file at ``uri`` relative to the base directory of ``path``."""
    # Escape plus signs first: they are literal in a URI, but url_decode would turn them into spaces.
    abs_path = F.url_decode(
        F.replace(
            F.regexp_replace(uri, "^[^:]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")
        )
    )
    return F.substr(abs_path, F.lit(len(_get_base_dir(spark, path)) + 1))


def is_larger_than(limit: int) -> Column:
    """Return a predicate for source files over ``limit`` bytes. Spark evaluates it during scan planning."""
    return F.col("_metadata.file_size") > limit


def has_file(files_df: DataFrame, condition: Column) -> bool:
    """Return whether any file in a ``list_files`` result matches a metadata predicate."""
    return not files_df.filter(condition).select("path").isEmpty()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of everything matching ``path``, including directory contents."""
    fs, target = _resolve(spark, path)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(target) or ()
    )


def get_last_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last glob match in sort order, or ``None`` if nothing matches."""
    fs, target = _resolve(spark, pattern)
    statuses = fs.globStatus(target)
    return statuses[-1].getPath().getName() if statuses else None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, target = _resolve(spark, path)
    return fs.makeQualified(target).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a URI that Python tasks can open with ``pyarrow.fs``."""
    return quote(qualify_path(spark, path), safe=":/@").replace("s3a://", "s3://", 1)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, target = _resolve(spark, path)
    fs.mkdirs(target)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, target = _resolve(spark, path)
    stream = fs.create(target, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_note(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_text_file(spark, temp_path, text)
    (fs, source), (_, target) = _resolve(spark, temp_path), _resolve(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"Another job has written {path} in the meantime.")


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, overwriting it atomically where the file system supports that."""
    source_path = _resolve(spark, source)[1]
    target_path = _resolve(spark, target)[1]
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    fs = _resolve(spark, target)[0]
    context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(
        fs.makeQualified(source_path), fs.makeQualified(target_path), options
    )


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, target = _resolve(spark, path)
    if not fs.exists(target):
        return ""
    stream = fs.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedFolder:
    """A new, uniquely named directory. This library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._system, self._folder = _resolve(spark, f"{parent}/{label}-{uuid4().hex}")
        self._system.mkdirs(self._folder)
        self.path: str = self._system.makeQualified(self._folder).toString()

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._folder, True)

    def remove_at_exit(self) -> None:
        """Delete the directory and its contents when the application exits."""
        self._system.deleteOnExit(self._folder)


def _get_base_dir(spark: SparkSession, path: str) -> str:
    """Return the deepest directory covering a directory, file or glob, with a trailing slash and no scheme."""
    fs, directory = _resolve(spark, qualify_path(spark, path))
    while not fs.isDirectory(directory):
        directory = directory.getParent()
    return directory.toUri().getPath().rstrip("/") + "/"


def _resolve(spark: SparkSession, path: str):
    target = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target
