"""A writable star-schema warehouse of Parquet folders with atomic commits.

Each table is a list of Parquet folders ("segments"). The lists of all
tables live in one small JSON manifest per warehouse version,
``<root>/_versions/<n>.json``. A write adds segment folders first and then
publishes version n+1 by renaming a finished manifest to its final name, which
fails if another writer was first. Readers use the highest version, so a load becomes
visible in every table at once, and a job that stops half-way leaves only
unreferenced folders behind.

A warehouse can start from tables exported elsewhere (the stored facts and
dimensions) by listing their folders in version 1, without copying them.
"""

from __future__ import annotations

import json
import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from forgeline.schemas import WAREHOUSE_SCHEMAS
from forgeline.sources.stored import EXPORTED_LOG, EXPORTED_NAMES, StoredTables

# Tables kept beside the star schema: the quarantine of refused raw rows and
# the log of loaded landing files.
QUARANTINE = "quarantined_rows"
LOAD_LOG = "load_log"


class CommitConflict(RuntimeError):
    """Another writer published the same warehouse version first."""


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- versions -----------------------------------------------------------------

    def _versions_dir(self) -> str:
        return f"{self.root}/_versions"

    def version(self) -> int:
        path = self._Path(self._versions_dir())
        if not self._fs.exists(path):
            return 0
        names = [s.getPath().getName() for s in self._fs.listStatus(path)]
        numbers = [int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()]
        return max(numbers, default=0)

    def manifest(self, version: int | None = None) -> dict:
        v = self.version() if version is None else version
        if v == 0:
            return {"tables": {}, "counters": {}}
        stream = self._fs.open(self._Path(f"{self._versions_dir()}/{v:010d}.json"))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = []
        line = reader.readLine()
        while line is not None:
            text.append(line)
            line = reader.readLine()
        reader.close()
        return json.loads("\n".join(text))

    def _publish(self, manifest: dict, expected_version: int) -> int:
        target = self._Path(f"{self._versions_dir()}/{expected_version + 1:010d}.json")
        self._fs.mkdirs(self._Path(self._versions_dir()))
        # Written under another name first, so that a stop half-way leaves the newest version readable.
        draft = self._Path(f"{self._versions_dir()}/{uuid.uuid4().hex}.draft")
        out = self._fs.create(draft, False)
        out.write(bytearray(json.dumps(manifest, indent=1, sort_keys=True).encode("utf-8")))
        out.close()
        hadoop_fs = self._jvm.org.apache.hadoop.fs
        keep_existing = self.spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
        keep_existing[0] = hadoop_fs.Options.Rename.NONE
        context = hadoop_fs.FileContext.getFileContext(self._fs.getUri(), self._fs.getConf())
        try:
            context.rename(self._fs.makeQualified(draft), self._fs.makeQualified(target), keep_existing)
        except Py4JJavaError as exc:
            self._fs.delete(draft, False)
            if self._fs.exists(target):
                raise CommitConflict(f"version {expected_version + 1} already exists") from exc
            raise
        return expected_version + 1

    # -- reading ------------------------------------------------------------------

    def segments(self, table: str) -> list[str]:
        return list(self.manifest()["tables"].get(table, []))

    def exists(self, table: str) -> bool:
        return table in self.manifest()["tables"]

    def read(self, table: str, schema=None) -> DataFrame:
        schema = schema or WAREHOUSE_SCHEMAS.get(table)
        paths = self.segments(table)
        if not paths:
            if schema is None:
                raise KeyError(f"table {table} has no rows and no known schema")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*paths)
        if schema is not None:
            df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return df

    def stored(self) -> StoredTables:
        """The star tables as a read-only view for planning a load.

        Pass it to ``commit`` along with what was planned on it.
        """
        version = self.version()
        manifest = self.manifest(version)
        paths = {t: list(manifest["tables"].get(t, [])) for t in WAREHOUSE_SCHEMAS}
        return StoredTables(self.spark, paths, version, manifest.get("largest_ids", {}))

    # -- writing ------------------------------------------------------------------

    def write_segment(self, table: str, df: DataFrame, name: str | None = None) -> str:
        """Write ``df`` as a new (not yet visible) segment folder of ``table``."""
        path = f"{self.root}/{table}/{name or uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(path)
        return path

    def commit(
        self,
        appends: dict[str, list[str]] | None = None,
        replaces: dict[str, list[str]] | None = None,
        counters: dict[str, int] | None = None,
        planned_on: StoredTables | None = None,
        largest_ids: dict[str, int] | None = None,
    ) -> int:
        """Publish a new version adding and replacing segments of several tables.

        ``largest_ids`` gives segments of facts their largest id, so that later loads need not read them for it.
        It fails if another writer has published a version since the tables ``planned_on`` were read.
        """
        base_version = self.version() if planned_on is None or planned_on.version is None else planned_on.version
        manifest = self.manifest(base_version)
        tables = {k: list(v) for k, v in manifest["tables"].items()}
        for table, paths in (replaces or {}).items():
            tables[table] = list(paths)
        for table, paths in (appends or {}).items():
            tables.setdefault(table, [])
            tables[table].extend(p for p in paths if p not in tables[table])
        merged_counters = dict(manifest.get("counters", {}))
        merged_counters.update(counters or {})
        listed = {path for paths in tables.values() for path in paths}
        known = {**manifest.get("largest_ids", {}), **(largest_ids or {})}
        known = {path: largest for path, largest in known.items() if path in listed}
        return self._publish({"tables": tables, "counters": merged_counters, "largest_ids": known}, base_version)

    def require_tables(self, tables: tuple[str, ...]) -> None:
        """Fail naming every one of ``tables`` that the warehouse lacks, such as when its path is mistyped."""
        present = self.manifest()["tables"]
        missing = sorted(t for t in tables if t not in present)
        if missing:
            raise ValueError(f"The warehouse at {self.root} lacks the tables {missing}")

    def compact(self, table: str, files: int | None = None, schema=None) -> int:
        """Rewrite a table's segments as one segment and publish it.

        Many small loads leave many small folders; compaction rewrites the
        rows unchanged (``files`` output files, default: Spark's choice) and
        swaps the segment list in one commit. Readers of older versions keep
        working because the old folders stay in place.
        """
        paths = self.segments(table)
        if len(paths) <= 1:
            return self.version()
        df = self.read(table, schema)
        if files is not None:
            df = df.repartition(files)
        path = self.write_segment(table, df)
        base = self.version()
        manifest = self.manifest(base)
        if manifest["tables"].get(table, []) != paths:
            raise CommitConflict(f"{table} changed while it was being compacted")
        manifest["tables"][table] = [path]
        return self._publish(manifest, base)

    # -- life cycle ---------------------------------------------------------------

    @classmethod
    def from_export(cls, spark: SparkSession, root: str, data_dir: str, with_log: bool = False) -> "Warehouse":
        """A warehouse whose first version lists the exported star tables in place.

        Its anomaly log is empty, or the exported one ``with_log``.
        """
        wh = cls(spark, root)
        if wh.version() == 0:
            tables = {t: [os.path.join(data_dir, f"{n}.parquet")] for t, n in EXPORTED_NAMES.items()}
            tables["production_anomalies"] = [os.path.join(data_dir, f"{EXPORTED_LOG}.parquet")] if with_log else []
            wh._publish({"tables": tables, "counters": {}}, 0)
        return wh

    def reset(self) -> int:
        """Recreate every table empty: the star, the anomaly log, the quarantine
        and the load log. Id counters restart, since ids follow the stored maximum."""
        base = self.version()
        tables = {t: [] for t in (*WAREHOUSE_SCHEMAS, QUARANTINE, LOAD_LOG)}
        return self._publish({"tables": tables, "counters": {}}, base)
