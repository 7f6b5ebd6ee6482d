"""File system helpers that use the Hadoop FileSystem API to support any storage backend."""

import re

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def find_first_existing(spark: SparkSession, folder: str, *names: str) -> str:
    """Return the first of ``names`` that exists in ``folder``."""
    for name in names:
        if exists(spark, join(folder, name)):
            return name
    raise FileNotFoundError(f"{folder} has no {' and no '.join(dict.fromkeys(names))}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", str(path))


def build_stream_glob(folder: str, name: str) -> str:
    """Build a glob matching only ``name``. File streams reject a single file but accept a glob."""
    return join(escape_glob(folder), "{" + name + "}")
