"""Hadoop file system operations that Spark's readers and writers do not provide."""

from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    """Wraps the Hadoop file system for ``path``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    def _matches(self, pattern: str):
        return self._hadoop.globStatus(self._path(pattern)) or ()

    def absolute(self, path: str) -> str:
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        return len(self._matches(pattern))

    def paths(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern. Intended for small result sets."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def path_table(self, pattern: str) -> DataFrame:
        """Return glob matches as a DataFrame with a ``path`` column, without copying them out of the JVM."""
        if not (statuses := self._matches(pattern)):
            return self._spark.range(0).selectExpr("string(NULL) AS path")
        # Py4J requires an array's type to match the parameter type exactly.
        object_array = self._spark.sparkContext._gateway.new_array(
            self._java("java.lang.Object"), len(statuses)
        )
        hadoop_paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        self._java("java.lang.System").arraycopy(
            hadoop_paths, 0, object_array, 0, len(statuses)
        )
        guava = "org.apache.hadoop.thirdparty.com.google.common"
        to_string = self._java(f"{guava}.base.Functions").toStringFunction()
        path_strings = self._java(f"{guava}.collect.Lists").transform(
            self._java("java.util.Arrays").asList(object_array), to_string
        )
        dataset = self._spark._jsparkSession.createDataset(
            path_strings, self._java("org.apache.spark.sql.Encoders").STRING()
        )
        return DataFrame(dataset.toDF(), self._spark).toDF("path")

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        self._hadoop.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"Could not move {source} to {target}")

    def create_temporary(self, directory: str) -> None:
        """Create a directory that is deleted on application exit. The caller must supply a new, random name."""
        path = self._path(directory)
        self._hadoop.mkdirs(path)
        self._hadoop.deleteOnExit(path)

    def remove_own(self, directory: str) -> None:
        """Recursively delete a directory. Use only on randomly named directories the caller created in this run."""
        path = self._path(directory)
        self._hadoop.delete(path, True)
        self._hadoop.cancelDeleteOnExit(path)
