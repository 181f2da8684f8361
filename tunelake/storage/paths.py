"""Hadoop file system operations that Spark's readers and writers do not expose."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self._text: str = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self, prefix: str) -> list[str]:
        """Return the sorted child names that start with ``prefix``, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        # Concatenate the paths in the JVM, because a Py4J round trip takes longer than listing an entry.
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if name.startswith(prefix))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def copy(self, target: SharedPath) -> None:
        """Copy a folder of small files to ``target`` on any file system. Fails if the target already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            self._fs,
            self._path,
            target._fs,
            target._path,
            False,
            self._spark._jsc.hadoopConfiguration(),
        )

    def rename(self, target: SharedPath) -> None:
        """Rename this folder to ``target``. Fails if the target already exists."""
        # If another writer creates the target after the check, Hadoop moves this folder into it and reports success.
        moved = not target.exists() and self._fs.rename(self._path, target._path)
        if not moved or (target / self._path.getName()).exists():
            raise FileExistsError(f"cannot rename {self} to {target}")


class OwnedFolder(SharedPath):
    """A new folder created and owned by this object. Only owned folders can be deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
