"""Directory listing and small text file I/O on any Hadoop file system configured for Spark."""

from uuid import uuid4

from pyspark.sql import SparkSession

# Directories created by this application. It never deletes any others.
_owned_folders: set[str] = set()


class FileSystemClient:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        file_system, hadoop_path = self._resolve(path)
        return file_system.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        file_system, hadoop_path = self._resolve(path)
        return file_system.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path is a regular file."""
        file_system, hadoop_path = self._resolve(path)
        return file_system.isFile(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        file_system, hadoop_path = self._resolve(path)
        return file_system.getContentSummary(hadoop_path).getLength()

    def list_names(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        file_system, hadoop_path = self._resolve(folder)
        if not file_system.exists(hadoop_path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
        )

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        file_system, hadoop_path = self._resolve(path)
        stream = file_system.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. The path must not already exist."""
        file_system, hadoop_path = self._resolve(path)
        temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(hadoop_path) or not file_system.rename(
            temp_path, hadoop_path
        ):
            raise FileExistsError(path)

    def new_path(self, parent: str) -> str:
        """Return a unique path under ``parent`` and register it as owned by this application."""
        path = f"{parent}/{uuid4().hex}"
        _owned_folders.add(self.qualified(path))
        return path

    def move(self, source: str, target: str) -> None:
        """Move a directory to a target path that must not already exist."""
        file_system, target_path = self._resolve(target)
        file_system.mkdirs(target_path.getParent())
        source_path = self._path_type(source)
        if file_system.exists(target_path) or not file_system.rename(
            source_path, target_path
        ):
            raise OSError(f"{source} could not be moved to {target}.")
        if self.qualified(source) in _owned_folders:
            _owned_folders.remove(self.qualified(source))
            _owned_folders.add(self.qualified(target))

    def discard(self, path: str) -> bool:
        """Delete a directory only if this application created it. Return whether it was deleted."""
        if self.qualified(path) not in _owned_folders:
            return False
        _owned_folders.remove(self.qualified(path))
        file_system, hadoop_path = self._resolve(path)
        return file_system.delete(hadoop_path, True)

    def _resolve(self, path: str) -> tuple:
        hadoop_path = self._path_type(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
