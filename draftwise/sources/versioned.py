"""A Parquet table kept as numbered versions.

A version is either the whole table or, for a table that is merged by key, only the
rows that changed. A merge then writes no more than its own rows, however large the
table is, and ``newest`` picks each key's last rows when the table is read. Now and
then ``compact`` writes those rows together, so that reading opens few folders
however many merges there were. Old versions stay, and can still be read.

Each write lands in a fresh hidden folder and is then renamed to
``v=<n>``; a rename is atomic on HDFS and local file systems, so readers
always see a complete version.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        root = self._Path(folder)
        if not self._fs.exists(root):
            return []
        out = []
        for st in self._fs.listStatus(root):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(prefix):
                out.append(int(name[len(prefix) :]))
        return sorted(out)

    def versions(self) -> list[int]:
        return self._numbers(self.path, "v=")

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def has(self, version: int) -> bool:
        return self._fs.exists(self._Path(f"{self.path}/v={int(version)}"))

    def at_or_before(self, version: int) -> int | None:
        """The newest version number not above ``version``."""
        older = [v for v in self.versions() if v <= version]
        return older[-1] if older else None

    def read(self, version: int | None = None) -> DataFrame:
        """One version alone, by default the newest."""
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no version of {self.path}")
        return self.spark.read.parquet(f"{self.path}/v={version}")

    def changes(self, last: int | None = None) -> DataFrame:
        """The rows of all versions, up to ``last`` if given, with their version ``v``.

        Of versions that were compacted, only each key's newest rows.
        """
        wanted = [v for v in self.versions() if last is None or v <= last]
        if not wanted:
            raise FileNotFoundError(f"no version of {self.path}")
        compacted = [v for v in self._numbers(f"{self.path}/_compacted", "upto-") if v <= wanted[-1]]
        parts = []
        if compacted:
            wanted = [v for v in wanted if v > compacted[-1]]
            parts.append(self.spark.read.parquet(f"{self.path}/_compacted/upto-{compacted[-1]}"))
        if wanted:
            paths = [f"{self.path}/v={v}" for v in wanted]
            parts.append(self.spark.read.option("basePath", self.path).parquet(*paths))
        return reduce(DataFrame.unionByName, parts)

    def compact(self, keys=("gameid",)) -> int:
        """Write each key's newest rows together, for ``changes`` to start from; returns the last version in them.

        Rows keep the number of their version. Versions that newer ones replace are left out of later
        ``changes``, but their folders stay. Compacting twice changes nothing.
        """
        last = self.latest()
        if last is None:
            raise FileNotFoundError(f"no version of {self.path}")
        if last not in self._numbers(f"{self.path}/_compacted", "upto-"):
            self._publish(_newest(self.changes(last), keys), f"_compacted/upto-{last}")
        return last

    def _publish(self, df: DataFrame, name: str) -> None:
        staging = f"{self.path}/_staging-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(staging)
        target = self._Path(f"{self.path}/{name}")
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._Path(staging), target):
            raise RuntimeError(f"could not publish {name} of {self.path}")

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (default: the next one) and return its number.

        A published version is never rewritten: writing a version that already
        exists leaves it as it is, which makes replays of the same step no-ops.
        """
        version = (self.latest() or 0) + 1 if version is None else int(version)
        if self.has(version):
            return version
        self._publish(df, f"v={version}")
        return version


def _newest(changes: DataFrame, keys) -> DataFrame:
    last = F.max("v").over(Window.partitionBy(*keys))
    return changes.withColumn("_last", last).where(F.col("v") == F.col("_last")).drop("_last")


def newest(changes: DataFrame, keys=("gameid",)) -> DataFrame:
    """Of the rows of all versions, those of the newest version that has their key."""
    return _newest(changes, keys).drop("v")
