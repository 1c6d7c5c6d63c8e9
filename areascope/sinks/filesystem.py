"""File operations missing from the DataFrame API, for any Hadoop-compatible storage."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the entry names in `directory`, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(directory))
        ]

    def is_folder(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isDirectory()

    def sizes_in(self, directory: str) -> dict[str, int]:
        """Return the size in bytes of each file in `directory`, keyed by file name."""
        files = (
            status
            for status in self._hadoop.listStatus(self._path(directory))
            if status.isFile()
        )
        return {status.getPath().getName(): status.getLen() for status in files}

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file, failing if the destination already exists."""
        if self.exists(new_path) or not self._hadoop.rename(
            self._path(path), self._path(new_path)
        ):
            raise OSError(f"Cannot rename {path} to {new_path}.")

    def create_empty(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._hadoop.create(self._path(path), False).close()
