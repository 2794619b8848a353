"""File and directory operations on the file system that Spark resolves for a path (local, HDFS, object store)."""

from collections.abc import Iterator
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """Thin wrapper over the Hadoop FileSystem API for readers and publishers. It never handles row data."""

    def __init__(self, spark: SparkSession):
        self._java = spark._jvm.java
        self._apache = spark._jvm.org.apache
        self._new_path = self._apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def _visible_names(self, directory: str) -> Iterator[str]:
        fs, hadoop_path = self._locate(directory)
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name

    def names_in(self, directory: str) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden. Empty if the directory is missing."""
        return sorted(self._visible_names(directory)) if self.exists(directory) else []

    def any_file(self, path: str) -> str | None:
        """Return one of the files that Spark would read at ``path``, or None if there are none."""
        fs, hadoop_path = self._locate(path)
        if fs.getFileStatus(hadoop_path).isFile():
            return path
        candidates = (
            self.any_file(f"{path}/{name}") for name in self._visible_names(path)
        )
        return next(filter(None, candidates), None)

    def parquet_columns(self, path: str) -> list[str]:
        """Read the column names from a Parquet file's footer."""
        parquet = self._apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._new_path(path), self._configuration
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]

    def first_line(self, uri: str) -> str | None:
        """Return the first line of the text file at ``uri``, decompressing if needed, or None if the file is empty."""
        hadoop_path = self._new_path(self._java.net.URI(uri))
        codec = self._apache.hadoop.io.compress.CompressionCodecFactory(
            self._configuration
        ).getCodec(hadoop_path)
        with closing(
            hadoop_path.getFileSystem(self._configuration).open(hadoop_path)
        ) as stream:
            reader = self._java.io.InputStreamReader(
                codec.createInputStream(stream) if codec else stream, "UTF-8"
            )
            return self._java.io.BufferedReader(reader).readLine()

    def are_same(self, path: str, other: str) -> bool:
        """Return whether two paths resolve to the same fully qualified path."""
        qualified = (
            fs.makeQualified(hadoop_path).toString()
            for fs, hadoop_path in map(self._locate, (path, other))
        )
        return len(set(qualified)) == 1

    def make_folder(self, directory: str) -> None:
        fs, hadoop_path = self._locate(directory)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"could not create {directory}")

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory, failing if the target already exists."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._new_path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode("utf-8"))

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")


class ManagedFolder:
    """A new, uniquely named directory. The library never deletes paths outside such directories.

    As a context manager, it returns its path and deletes the directory on exit.
    """

    def __init__(self, files: Files, parent: str, prefix: str):
        self._files = files
        self.unique_id = uuid4().hex
        self.name = f"{prefix}-{self.unique_id}"
        self.path = f"{parent}/{self.name}"
        files.make_folder(self.path)

    def discard(self, entry: str | None = None) -> None:
        """Recursively delete the directory, or only the given entry within it."""
        fs, hadoop_path = self._files._locate(
            f"{self.path}/{entry}" if entry else self.path
        )
        fs.delete(hadoop_path, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self.discard()
