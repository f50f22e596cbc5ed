"""The star schema on Parquet, plus quarantine, log and result tables.

Every write goes to a new folder, and one small file per *version* names the
folders that make up each table. A load writes all its tables first and then
that file, so readers see all of a load or none of it, in every table at once,
and a load that stops part way leaves nothing behind but folders that no version
names. Folders are never changed or removed, so a reader keeps the state it began
with for as long as it likes.

Facts have one folder per month and load. Replacing rows of some months leaves
the folders of all others in place.

    <root>/_versions/000007.json                      {"fact_prices": ["load=.../month_key=202401", ...], ...}
    <root>/fact_prices/load=000007-1f2e3d4c/month_key=202401/part-...parquet
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketstar import schemas

_VERSIONS = "_versions"
#: A month's or a dimension's folders are merged once there are more than this.
MOST_FOLDERS = 100


class VersionConflict(RuntimeError):
    """Another load committed since this one began; run it again."""


def _clustered(rows: DataFrame, part: str) -> DataFrame:
    """Range-partition by (partition, day, row id) so tasks are balanced even when one day is
    huge, each month lands in few files, and files are sorted by day for min/max skipping."""
    row_id = "id" if "id" in rows.columns else "article_id"
    return rows.repartitionByRange(part, "date_key", row_id).sortWithinPartitions(part, "date_key")


class Files:
    """Minimal file-system access through Hadoop's API, valid for any cluster store."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._Path = self._jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def names(self, path: str, folders: bool) -> list[str]:
        """Names of the folders, or of the files, in ``path``; none if it does not exist."""
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() == folders]

    def read_text(self, path: str) -> str:
        p, fs = self._fs(path)
        stream = fs.open(p)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a file that readers see whole or not at all; False if it exists already."""
        target, fs = self._fs(path)
        written = self._Path(f"{path}.{uuid.uuid4().hex}.tmp")
        stream = fs.create(written, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        return not fs.exists(target) and bool(fs.rename(written, target))


class View:
    """The tables of one version of a warehouse."""

    def __init__(self, warehouse: Warehouse, version: int, folders: dict[str, list[str]]):
        self.spark, self.root = warehouse.spark, warehouse.root
        self.version = version
        self.folders = folders

    def read(self, table: str) -> DataFrame:
        """A dimension or fact."""
        return self.read_side(table, schemas.WAREHOUSE[table])

    def read_side(self, name: str, schema: StructType) -> DataFrame:
        """A quarantine, log or result table; empty if nothing was stored."""
        schema = schemas.relaxed(schema)
        folders = self.folders.get(name)
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{name}"
        rows = self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{f}" for f in folders])
        return rows.select(schema.fieldNames())

    def is_empty(self, table: str) -> bool:
        return not self.folders.get(table)

    def counts(self) -> DataFrame:
        """Row count of every warehouse table."""
        from marketstar.operators.checks import table_counts

        return table_counts({t: self.read(t) for t in schemas.WAREHOUSE})


class Load(View):
    """Changes that readers see together once committed. Reading from a load includes its own changes."""

    def __init__(self, warehouse: Warehouse):
        begun = warehouse.view()
        super().__init__(warehouse, begun.version + 1, {t: list(f) for t, f in begun.folders.items()})
        self.files = warehouse.files
        # A stopped load may have used the same number.
        self.name = f"{self.version:06d}-{uuid.uuid4().hex[:8]}"
        self._writes = 0

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows; facts are clustered by partition so each month gets few, large files."""
        schema = schemas.WAREHOUSE.get(table)
        rows = df.select(schema.fieldNames()) if schema else df
        part = schemas.PARTITIONED.get(table)
        self._writes += 1
        folder = f"load={self.name}-{self._writes}"
        target = f"{self.root}/{table}/{folder}"
        if part:
            _clustered(rows, part).write.partitionBy(part).parquet(target)
            added = [f"{folder}/{month}" for month in sorted(self.files.names(target, folders=True)) if month.startswith(f"{part}=")]
        else:
            rows.write.parquet(target)
            added = [folder]
        self.folders.setdefault(table, []).extend(added)

    def replace(self, table: str, df: DataFrame) -> None:
        """Make ``df`` the new content of a table."""
        self.append(table, df)
        self.folders[table] = [f for f in self.folders[table] if f.startswith(f"load={self.name}-{self._writes}")]

    def replace_months(self, table: str, df: DataFrame, months: Iterable[int]) -> None:
        """Make ``df`` all rows of these months; other months keep their files."""
        gone = tuple(f"/{schemas.PARTITIONED[table]}={m}" for m in months)
        kept = [f for f in self.folders.get(table, []) if not f.endswith(gone)]
        self.append(table, df)
        new = [f for f in self.folders[table] if f.startswith(f"load={self.name}-{self._writes}")]
        self.folders[table] = kept + new

    def commit(self) -> None:
        """Show all changes to readers at once."""
        path = f"{self.root}/{_VERSIONS}/{self.version:06d}.json"
        if not self.files.create_text(path, json.dumps(self.folders, indent=0)):
            raise VersionConflict(f"version {self.version} of {self.root} exists already")


class Warehouse:
    """The warehouse under ``root``: six tables of a star schema and the side tables of its loads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark)

    def view(self) -> View:
        """The newest version, which stays as it is while later loads commit."""
        names = [n for n in self.files.names(f"{self.root}/{_VERSIONS}", folders=False) if n.endswith(".json")]
        if not names:
            return View(self, 0, {})
        newest = max(names)
        return View(self, int(newest.removesuffix(".json")), json.loads(self.files.read_text(f"{self.root}/{_VERSIONS}/{newest}")))

    def begin(self) -> Load:
        return Load(self)

    def create(self) -> list[str]:
        """Create every missing warehouse table, empty; return the ones created."""
        load = self.begin()
        missing = [t for t in schemas.WAREHOUSE if t not in load.folders]
        if missing:
            load.folders |= {t: [] for t in missing}
            load.commit()
        return missing

    def read(self, table: str) -> DataFrame:
        return self.view().read(table)

    def read_side(self, name: str, schema: StructType) -> DataFrame:
        return self.view().read_side(name, schema)

    def append(self, table: str, df: DataFrame) -> None:
        """Append to one table as a load of its own."""
        load = self.begin()
        load.append(table, df)
        load.commit()

    def counts(self) -> DataFrame:
        return self.view().counts()

    def compact(self, most: int = MOST_FOLDERS) -> list[str]:
        """Merge the folders of months and dimensions that many small loads left; return the tables rewritten."""
        load, merged = self.begin(), []
        for table in schemas.WAREHOUSE:
            part = schemas.PARTITIONED.get(table)
            per_month = Counter(f.rpartition("=")[2] if part else "" for f in load.folders.get(table, []))
            full = [m for m, n in per_month.items() if n > most]
            if not full:
                continue
            merged.append(table)
            if part:
                rows = load.read(table)
                load.replace_months(table, rows.where(rows[part].isin([int(m) for m in full])), full)
            else:
                load.replace(table, load.read(table))
        if merged:
            load.commit()
        return merged
