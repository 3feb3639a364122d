"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from collections.abc import Collection

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path as Spark would and return it as a fully qualified, encoded URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def move_files(
    spark: SparkSession,
    source: str,
    target: str,
    prefix: str = "",
    only: Collection[str] = (),
) -> None:
    """Move files from ``source`` to ``target``, prepending ``prefix`` and skipping names that already exist there.

    ``only`` optionally restricts the move to the named files. The whole directory is renamed when that is equivalent.
    """
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if prefix or only or fs.exists(target_path):
        fs.mkdirs(target_path)
        target_names = set(list_child_names(spark, target))
        source_names = set(list_child_names(spark, source))
        names = [
            name
            for name in source_names.intersection(only or source_names)
            if prefix + name not in target_names
        ]
        moves = [
            (source_path.suffix(f"/{name}"), target_path.suffix(f"/{prefix}{name}"))
            for name in names
        ]
    else:
        fs.mkdirs(target_path.getParent())
        moves = [(source_path, target_path)]
    for src, dst in moves:
        if not fs.rename(src, dst):
            raise OSError(f"Could not move {src} to {dst}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or an empty string if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
