"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from wardline.errors import InputError

COPY_BUFFER_BYTES = 2**20


@dataclass(frozen=True)
class FileInfo:
    """File metadata. ``uri`` matches Spark's ``_metadata.file_path``, and ``modified`` is in epoch milliseconds."""

    path: str
    uri: str
    size: int
    modified: int


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _locate(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))


def _move(spark: SparkSession, path: str, target: str) -> None:
    fs, hadoop_path = _locate(spark, target)
    if not fs.rename(_locate(spark, path)[1], hadoop_path):
        raise OSError(f"could not move {path} to {target}")


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path if ``path`` is on a local or mounted file system, otherwise None."""
    fs, hadoop_path = _locate(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that the path matches only itself."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_files(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """Recursively list the non-hidden files at or under a glob pattern, sorted by path."""
    (fs, hadoop_path), path_class = _locate(spark, pattern), _get_hadoop_class(
        spark, "fs.Path"
    )
    queue = list(fs.globStatus(hadoop_path) or ())
    file_infos = []
    if not queue:
        raise InputError(f"{pattern} does not exist")
    for status in queue:
        path = status.getPath().toString()
        if status.isDirectory():
            children = fs.listStatus(status.getPath())
            queue += [
                entry for entry in children if _is_visible(entry.getPath().getName())
            ]
        elif _is_visible(path.rpartition("/")[2]):
            uri = path_class(path).toUri().toString()
            file_infos.append(
                FileInfo(path, uri, status.getLen(), status.getModificationTime())
            )
    # Spark only pads part numbers to five digits, so pad them further to sort numerically.
    return sorted(
        file_infos,
        key=lambda file: re.sub(
            r"(?<=part-)[0-9]+", lambda match: match[0].zfill(10), file.path
        ),
    )


def list_visible(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's non-hidden entries in name order. The directory must exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.isDirectory(hadoop_path):
        raise InputError(f"{folder} is not a folder")
    return list(filter(_is_visible, list_names(spark, folder)))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entries in name order, or return an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Read the first ``size`` bytes, decompressing by file extension. Return empty bytes if decompression fails."""
    fs, hadoop_path = _locate(spark, path)
    codec_factory = _get_hadoop_class(spark, "io.compress.CompressionCodecFactory")(
        spark._jsc.hadoopConfiguration()
    )
    with closing(fs.open(hadoop_path)) as stream:
        if (codec := codec_factory.getCodec(hadoop_path)) is None:
            return bytes(stream.readNBytes(size))
        try:
            with closing(codec.createInputStream(stream)) as decompressed_stream:
                return bytes(decompressed_stream.readNBytes(size))
        except Py4JJavaError:
            return b""


def copy(spark: SparkSession, path: str, target: str) -> None:
    """Copy a file within or across file systems. The target must not already exist."""
    src_and_dst = (*_locate(spark, path), *_locate(spark, target))
    _get_hadoop_class(spark, "fs.FileUtil").copy(
        *src_and_dst, False, False, spark._jsc.hadoopConfiguration()
    )


def create_folder_atomically(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> None:
    """Write a staging directory with ``write_fn``, then rename it to ``path``. No-op if ``path`` exists."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        staging_path = f"{path.rpartition('/')[0]}/_pending-{uuid.uuid4().hex}"
        write_fn(staging_path)
        _move(spark, staging_path, path)


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _locate(spark, path)
    staging_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        raise FileExistsError(f"another run has already written {path}")


@contextmanager
def work_folder_beside(spark: SparkSession, file: str) -> Iterator[str]:
    """Yield a hidden staging directory next to ``file`` to allow an atomic rename. It is deleted on exit."""
    fs, hadoop_path = _locate(spark, file)
    if fs.isDirectory(hadoop_path):
        raise InputError(f"{file} is a folder")
    staging_path = f"{fs.makeQualified(hadoop_path).getParent().toString()}/_pending-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        fs.delete(_locate(spark, staging_path)[1], True)


def join_files(spark: SparkSession, part_files: Sequence[str], target: str) -> None:
    """Concatenate non-empty part files into a new file. The part files may be removed in the process.

    Uses native concat where supported, such as on HDFS, and otherwise streams the parts through a small buffer.
    """
    fs, hadoop_path = _locate(spark, target)
    if fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat"):
        concat_sources = spark.sparkContext._gateway.new_array(
            _get_hadoop_class(spark, "fs.Path"), len(part_files)
        )
        for index, part_file in enumerate(part_files):
            _move(spark, part_file, f"{target}.{index}")
            concat_sources[index] = hadoop_path.suffix(f".{index}")
        fs.create(hadoop_path, False).close()
        fs.concat(hadoop_path, concat_sources)
        return
    with closing(fs.create(hadoop_path, False)) as output_stream:
        for part_file in part_files:
            with closing(fs.open(_locate(spark, part_file)[1])) as input_stream:
                _get_hadoop_class(spark, "io.IOUtils").copyBytes(
                    input_stream, output_stream, COPY_BUFFER_BYTES
                )


def commit_file(spark: SparkSession, staging_path: str, file: str) -> None:
    """Move a staged file to its final path, archiving any existing file in a sibling ``_replaced`` directory."""
    fs, hadoop_path = _locate(spark, file)
    if fs.exists(hadoop_path):
        archive_dir = (
            f"{fs.makeQualified(hadoop_path).getParent().toString()}/_replaced"
        )
        modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
        fs.mkdirs(_locate(spark, archive_dir)[1])
        _move(
            spark,
            file,
            f"{archive_dir}/{modified_at}-{uuid.uuid4().hex[:8]}-{hadoop_path.getName()}",
        )
    _move(spark, staging_path, file)
