"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Append path components to a directory path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


class HadoopPath:
    """Wrapper around a Hadoop path to a file, directory or glob pattern."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a single file rather than a directory or glob pattern."""
        return self._fs.isFile(self._path)

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or ``subdir``, or an empty list if it is missing."""
        dir_path = self._path.suffix(f"/{subdir}") if subdir else self._path
        if not self._fs.exists(dir_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(dir_path)
        )

    def first_file_name(self) -> str | None:
        """Return the name of the first data file found at or under this path, skipping hidden entries."""
        for match in self._fs.globStatus(self._path) or []:
            depth = match.getPath().toString().count("/")
            files = self._fs.listFiles(match.getPath(), True)
            while files.hasNext():
                parts = files.next().getPath().toString().split("/")
                if not any(
                    part.startswith(("_", "."))
                    for part in [*parts[depth + 1 :], parts[-1]]
                ):
                    return parts[-1]
        return None

    def make_folder(self) -> None:
        """Create the directory and any missing parents, if it does not already exist."""
        self._fs.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file."""
        self._fs.create(self._path).close()

    @contextmanager
    def kept_until_done(self) -> Iterator[None]:
        """Create an empty marker file and delete it only if the block exits without an exception."""
        self.touch()
        yield
        self._fs.delete(self._path, False)

    def write(self, content: bytes) -> None:
        """Create a file with the given content."""
        with closing(self._fs.create(self._path)) as stream:
            stream.write(content)

    def uri(self) -> str:
        """Return the fully qualified URI, so that the path resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toString()


class ManagedFolder(HadoopPath):
    """A directory created and owned by this instance, and therefore safe to delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)

    def remove_entry(self, name: str) -> None:
        """Delete the named file or subdirectory recursively."""
        self._fs.delete(self._path.suffix(f"/{name}"), True)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion on JVM shutdown."""
        self._fs.deleteOnExit(self._path)
