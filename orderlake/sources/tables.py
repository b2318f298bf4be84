"""A namespace of tables that are replaced whole on every write."""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "_refresh_log"
_LOG_SCHEMA = "table_name string, run_id string, fingerprint string, state string, row_count bigint, at timestamp"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, applied to the SparkContext if only configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once: checkpointed where the session has a folder for that, else cached."""
    return df.checkpoint() if checkpoint_dir(df.sparkSession) else df.cache()


class TableStore:
    """Tables under ``{root}/{namespace}.db``, registered in the session catalog.

    Each write goes to a folder of its own and counts once it is complete, so
    a write that fails leaves the table as it was.

    ``root`` defaults to the session's ``spark.sql.warehouse.dir``, which on a
    cluster is shared storage. Each write replaces the table's rows and
    schema. Writes are logged in a small append-only
    table so an interrupted refresh can tell finished tables from partly
    written ones: a table counts as finished only when its latest log entry
    is ``done`` for the same input fingerprint.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, namespace: str = "sales", fmt: str = "parquet", catalog: str | None = None):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        self.namespace = namespace
        self.fmt = fmt
        self.catalog = catalog
        self.run_id = uuid.uuid4().hex
        self._made: dict[str, list[str]] = {}

    @classmethod
    def for_source(cls, spark: SparkSession, source: str, root: str | None = None, prefix: str = "sales") -> "TableStore":
        """A namespace of its own for the tables derived from one source.

        Stateful tables (merges, histories, ingest logs) then never mix rows
        of different inputs.
        """
        tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
        return cls(spark, root=root, namespace=f"{prefix}_{tag}")

    @property
    def base(self) -> str:
        return f"{self.root}/{self.namespace}.db"

    def _folder(self, path: str):
        """A Hadoop path and its file system, for listing folders on any storage."""
        at = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return at, at.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def folders(self, path: str) -> list[str]:
        """Names of the folders in ``path``; none if it does not exist."""
        at, fs = self._folder(path)
        return [f.getPath().getName() for f in fs.listStatus(at) if f.isDirectory()] if fs.exists(at) else []

    def has(self, path: str) -> bool:
        at, fs = self._folder(path)
        return fs.exists(at)

    def has_files(self, path: str) -> bool:
        at, fs = self._folder(path)
        return any(f.isFile() for f in fs.listStatus(at))

    def make_folder(self, path: str) -> None:
        at, fs = self._folder(path)
        fs.mkdirs(at)

    def remove_folder(self, path: str) -> None:
        at, fs = self._folder(path)
        fs.delete(at, True)

    def _versions(self, name: str) -> str:
        return f"{self.base}/_versions/{name}"

    def location(self, name: str) -> str:
        """Folder of the table's latest complete version, or of its appended rows."""
        complete = [v for v in self.folders(self._versions(name)) if self.has(f"{self._versions(name)}/{v}/{self._done_mark}")]
        return f"{self._versions(name)}/{max(complete)}" if complete else f"{self.base}/{name}"

    @property
    def _done_mark(self) -> str:
        return "_delta_log" if self.fmt == "delta" else "_SUCCESS"

    @property
    def _database(self) -> str:
        return f"`{self.catalog}`.`{self.namespace}`" if self.catalog else f"`{self.namespace}`"

    def qualified(self, name: str) -> str:
        return f"{self._database}.`{name}`"

    def ensure_namespace(self) -> None:
        """Create the namespace if it is missing; never changes the current one."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION '{self.base}'")

    def write(self, name: str, df: DataFrame, fingerprint: str = "") -> int:
        """Replace table ``name`` with ``df``, which may read it, and return its row count."""
        self.ensure_namespace()
        self._log(name, fingerprint, "started", None)
        path = f"{self._versions(name)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.format(self.fmt).save(path)
        self._made.setdefault(name, []).append(path)
        # The entry only points to the folder, so dropping it removes no data.
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} USING {self.fmt} LOCATION '{path}'")
        n = self.read(name).count()
        self._log(name, fingerprint, "done", n)
        return n

    def remove_replaced(self, name: str) -> None:
        """Delete the versions of table ``name`` that this object wrote and has replaced since.

        Versions of other runs stay: ``replaced_versions`` lists them. Call it
        once nothing reads the replaced rows any more.
        """
        replaced = self.replaced_versions(name)
        for path in self._made.get(name, []):
            if path in replaced:
                self.remove_folder(path)

    def replaced_versions(self, name: str) -> list[str]:
        """Folders of complete versions of table ``name`` older than its present one.

        A folder newer than that belongs to a write that runs or has failed.
        """
        present = self.location(name)
        return [path for v in sorted(self.folders(self._versions(name))) if (path := f"{self._versions(name)}/{v}") < present]

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to table ``name``, creating it on first use."""
        self.ensure_namespace()
        df.write.mode("append").format(self.fmt).save(self.location(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.location(name))

    def exists(self, name: str) -> bool:
        return self.has(self.location(name))

    def _log(self, name: str, fingerprint: str, state: str, row_count: int | None) -> None:
        row = [(name, self.run_id, fingerprint, state, row_count, dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(row, _LOG_SCHEMA).write.parquet(f"{self.base}/{_LOG}/{uuid.uuid4().hex}")

    def finished(self, fingerprint: str) -> dict[str, int]:
        """Tables whose latest write finished for ``fingerprint``, with row counts."""
        at, fs = self._folder(f"{self.base}/{_LOG}")
        if not fs.exists(at):
            return {}
        log = self.spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.base}/{_LOG}")
        rows = (
            log.groupBy("table_name")
            .agg(F.max_by(F.struct("state", "fingerprint", "row_count"), F.struct("at", "state")).alias("last"))
            .where((F.col("last.state") == "done") & (F.col("last.fingerprint") == fingerprint))
            .select("table_name", "last.row_count")
            .collect()
        )
        return {r["table_name"]: r["row_count"] for r in rows}
