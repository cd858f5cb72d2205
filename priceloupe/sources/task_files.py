"""Direct file I/O from Spark tasks, using Arrow.

Spark's writers choose their own file names and its readers choose their own byte ranges. These
helpers are for jobs that need to control either.
"""

from collections.abc import Callable, Iterable
from string import punctuation
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from priceloupe.storage import Folder

# The S3 URI schemes used by Hadoop and Arrow, respectively.
_S3_SCHEMES = ("s3a://", "s3://")


def make_file_writer(
    spark: SparkSession, folder: str
) -> Callable[[str, Iterable[bytes]], None]:
    """Return a function that tasks can call to write blocks of bytes to a file in ``folder``.

    Each file is written under a hidden temporary name and then renamed, so readers never see a
    partial file and a retried task simply overwrites it. The function is serialized by value, so
    this package does not need to be installed on the executors.
    """
    uri = Folder(spark, folder).create().uri().replace(*_S3_SCHEMES, 1)
    connection = None

    def write_file(name: str, blocks: Iterable[bytes]) -> None:
        nonlocal connection
        fs, root = connection = connection or FileSystem.from_uri(uri)
        temp_path = f"{root}/.{uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            stream.writelines(blocks)
        fs.move(temp_path, f"{root}/{name}")

    return write_file


def make_file_opener() -> Callable[[str], pa.NativeFile]:
    """Return a function that tasks can call to open a file for reading by its Spark URI."""

    def open_file(uri: str) -> pa.NativeFile:
        encoded_uri = quote(uri, safe=punctuation)
        fs, path = FileSystem.from_uri(encoded_uri.replace(*_S3_SCHEMES, 1))
        return fs.open_input_file(path)

    return open_file
