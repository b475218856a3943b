"""Write one binary file for each row, as a sink for ``DataFrame.write``.

Tasks write files under temporary names and give them their final ones when complete, so a task that runs again
replaces its own files and leaves no others.  The driver marks the folder as finished with ``_SUCCESS``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from lumen.session import ship_package
from lumen.sources.idx import qualified


@dataclass
class WrittenFiles(WriterCommitMessage):
    """How many files a task wrote, and the folder where it kept unfinished ones."""

    count: int
    attempt: str


class BinaryFileWriter(DataSourceArrowWriter):
    """Writes ``name`` (a path below ``folder``) and ``content``."""

    def __init__(self, folder: str):
        self.folder = folder
        self.job = f"_temporary-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        storage, root = fs.FileSystem.from_uri(self.folder)
        attempt, count = f"{root}/{self.job}/{uuid.uuid4().hex}", 0
        known: set[str] = set()
        for batch in iterator:
            for name, content in zip(batch.column("name").to_pylist(), batch.column("content"), strict=True):
                parts = (name or "").split("/")
                if not all(parts) or {".", ".."} & {*parts}:
                    raise ValueError(f"not a file name below the folder: {name!r}")
                if not known:
                    storage.create_dir(attempt, recursive=True)
                parent = "/".join([root, *parts[:-1]])
                if parent not in known:
                    storage.create_dir(parent, recursive=True)
                    known.add(parent)
                with storage.open_output_stream(f"{attempt}/{count}", compression=None) as out:
                    out.write(content.as_buffer() if content.is_valid else b"")
                storage.move(f"{attempt}/{count}", f"{root}/{name}")
                count += 1
        return WrittenFiles(count, attempt)

    def _drop_unfinished(self) -> tuple[fs.FileSystem, str]:
        storage, root = fs.FileSystem.from_uri(self.folder)
        if storage.get_file_info(f"{root}/{self.job}").type == fs.FileType.Directory:
            storage.delete_dir(f"{root}/{self.job}")
        return storage, root

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        storage, root = self._drop_unfinished()
        storage.create_dir(root, recursive=True)
        with storage.open_output_stream(f"{root}/_SUCCESS", compression=None):
            pass

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        self._drop_unfinished()


class BinaryFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "binary_files"

    def writer(self, schema: StructType, overwrite: bool) -> BinaryFileWriter:
        return BinaryFileWriter(self.options["path"])


def write_files(files: DataFrame, folder: str) -> None:
    """Write ``content`` of each row to the file ``name`` below ``folder``; names have to differ.

    The folder must not hold finished files yet.
    """
    spark = files.sparkSession
    ship_package(spark)
    target = qualified(spark, folder)
    storage, root = fs.FileSystem.from_uri(target)
    if storage.get_file_info(f"{root}/_SUCCESS").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} holds files of an earlier run")
    spark.dataSource.register(BinaryFiles)
    files.select("name", "content").write.format("binary_files").mode("append").save(target)
