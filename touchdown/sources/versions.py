"""Stored tables and models that are replaced as a whole.

Every write goes to a new folder, which becomes current by a commit: an empty
file whose name holds a running number and the folder's name.  Readers take the
folder of the last commit, so they see the old version or the new one and
never a mixture, and a run that breaks off changes nothing.  Former versions
stay on disk, for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


class VersionedStore:
    """Versions of named parts below one folder; each part is replaced on its own.

    Of two commits at the same moment the one whose name sorts last is current.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _files(self, pattern: str) -> list[str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(f.getPath().toString() for f in fs.globStatus(path) or [])

    def parts(self) -> list[str]:
        """Names of the parts that have a current version."""
        return sorted({p.split("/part=")[-1].split("/")[0] for p in self._files("part=*/_commits/*")})

    def new_version(self, part: str) -> str:
        """A folder for the part's next version; it counts only once it is committed."""
        return f"{self.root}/part={part}/version={uuid.uuid4().hex}"

    def commit(self, part: str, folder: str) -> None:
        """Make a folder from :meth:`new_version`, written to its end, the part's current version."""
        number = len(self._files(f"part={part}/_commits/*"))
        name = f"{number:08d}-{folder.rpartition('=')[2]}"
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/part={part}/_commits/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(path, False).close()

    def current(self, part: str) -> str | None:
        """Folder of the part's current version, or None."""
        commits = self._files(f"part={part}/_commits/*")
        return f"{self.root}/part={part}/version={commits[-1].rpartition('-')[2]}" if commits else None

    def replace(self, part: str, table: DataFrame) -> None:
        """Make ``table`` all that the part holds; a table without rows empties the part."""
        folder = self.new_version(part)
        table.write.parquet(folder)
        self.commit(part, folder)

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The current tables of the named parts as one; all parts by default, and parts never stored are left out."""
        stored = self.parts()
        folders = [self.current(p) for p in (stored if parts is None else sorted(set(parts) & set(stored)))]
        if not folders:
            raise FileNotFoundError(f"nothing is stored in {self.root}")
        return self.spark.read.parquet(*folders)
