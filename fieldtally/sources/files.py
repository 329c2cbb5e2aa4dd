"""Single-file I/O and directory listings on any file system that Spark supports."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system: local, HDFS or an object store.

    Files are written to a hidden temporary path and renamed, so readers never see a partial file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = self._hadoop("fs.Path")(str(path))
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path.getFileSystem(self._settings)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self._files.exists(self._path):
            return []
        # Fetch the listing as a single string to avoid several Py4J calls per file.
        paths = self._hadoop("fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        lines = (
            self._spark._jvm.scala.Predef.genericWrapArray(paths)
            .mkString("\n")
            .splitlines()
        )
        names = (line.rpartition("/")[2] for line in lines)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        with self._open(name) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Write a new file, raising ``FileExistsError`` if it already exists."""
        with self._write(name, overwrite=False) as stream:
            stream.write(text.encode())

    def replace_text(self, name: str, text: str) -> None:
        with self._write(name, overwrite=True) as stream:
            stream.write(text.encode())

    def replace_from_parts(self, name: str, parts_dir: "Folder") -> None:
        """Overwrite a file with the files in ``parts_dir``, concatenated in name order."""
        with self._write(name, overwrite=True) as output_stream:
            for part_name in parts_dir.names():
                with parts_dir._open(part_name) as input_stream:
                    input_stream.transferTo(output_stream)

    def replace_with(self, name: str, source_dir: "Folder", source_name: str) -> None:
        """Overwrite ``name`` by moving a file from another directory on the same file system."""
        self._rename_over(source_dir._child(source_name), self._child(name))

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, f"org.apache.hadoop.{class_name}")

    def _child(self, name: str) -> JavaObject:
        return self._hadoop("fs.Path")(self._path, name)

    def _open(self, name: str) -> closing:
        return closing(self._files.open(self._child(name)))

    @contextmanager
    def _write(self, name: str, overwrite: bool) -> Iterator[JavaObject]:
        temp_path = self._child(f"_draft-{uuid4().hex}")
        target = self._child(name)
        with closing(self._files.create(temp_path, False)) as stream:
            yield stream
        if overwrite:
            self._rename_over(temp_path, target)
        elif self._files.exists(target) or not self._files.rename(temp_path, target):
            self._files.delete(temp_path, False)
            raise FileExistsError(target.toString())

    def _rename_over(self, source: JavaObject, target: JavaObject) -> None:
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_cls = self._hadoop("fs.FileContext")
        context_cls.getFileContext(self._files.getUri(), self._settings).rename(
            source, target, options
        )
