"""A versioned Parquet table with atomic commits that applies each load exactly once.

Data is written to a new ``part-*`` directory, whose subdirectories (*sections*) are then listed in a
small ``version-*.json`` manifest. Readers use the latest manifest, so they never see an in-progress
or failed write. A table must have a single writer at a time. A writer that detects a concurrent
commit fails, but this is a best-effort check and not a lock.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tagpulse.files import HadoopDirectory
from tagpulse.scratch import scratch_scope

Transform = Callable[[DataFrame], DataFrame]
# Maps each section name to its directory, relative to the table root.
Sections = dict[str, str]

# Number of superseded versions retained for queries that are still reading them.
KEPT_VERSIONS = 20
_VERSION_FILE_GLOB = "version-*.json"
_STREAM_PREFIX = "stream-"


@dataclass(frozen=True)
class LoadId:
    """Idempotency key for a write, such as a daily import or a micro-batch. Numbers must increase per source."""

    source: str
    number: int = 0

    @classmethod
    def of_stream(cls, query_id: str, batch: int) -> LoadId:
        return cls(_STREAM_PREFIX + query_id, batch)


@dataclass(frozen=True)
class TableVersion:
    number: int = 0
    sections: Sections = field(default_factory=dict)
    last_loads: dict[str, int] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        return f"version-{self.number:012d}.json"

    def includes(self, load: LoadId | None) -> bool:
        return load is not None and load.number <= self.last_loads.get(load.source, -1)


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. The failed write changed nothing and can be retried."""


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    columns = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def _find_unreferenced_folders(
    folders: Iterable[str], referenced: Collection[str]
) -> set[str]:
    """Return unreferenced section folders, or the whole part folder if none of its sections is referenced."""
    referenced_parts = {folder.partition("/")[0] for folder in referenced}
    unreferenced = set(folders) - set(referenced)
    return {
        folder if (part := folder.partition("/")[0]) in referenced_parts else part
        for folder in unreferenced
    }


class ResultTable:
    """A table at ``path`` that is fully overwritten by each write. Subclasses overwrite only some sections."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._superseded: deque[list[str]] = deque()

    def exists(self) -> bool:
        return self._current().number > 0

    def includes(self, load: LoadId | None) -> bool:
        return self._current().includes(load)

    def read(self, signed: bool = False) -> DataFrame:
        """Return the current rows, or an empty DataFrame with the table's schema before the first write.

        A ``signed`` read is cheaper for sums and counts. Each current row then has ``sign`` 1, and replaced
        rows may also be included, each offset by a retraction with ``sign`` -1.
        """
        sections = self._current().sections
        return self._signed_rows(sections) if signed else self._rows(sections)

    def replace(self, df: DataFrame, load: LoadId | None = None) -> bool:
        """Overwrite the table with ``df``. Like all writes, returns False if the load was already applied."""
        return self.rewrite(lambda _: df, load)

    def rewrite(
        self, transform: Transform, load: LoadId | None = None, afresh: bool = False
    ) -> bool:
        """Overwrite the table with the result of applying ``transform`` to its current rows.

        Set ``afresh`` if the rewrite discards the rows of earlier named loads, so those can be applied again.
        Streaming batch IDs are always retained, because their checkpoints are too.
        """
        return self._commit(
            lambda base, part: self._write_all(
                transform(self._rows(base.sections)), part
            ),
            load,
            afresh,
        )

    def stale_paths(self) -> list[str]:
        """List paths left by earlier runs that no retained version references. They are safe to delete."""
        versions = [
            self._read_version(name) for name in self._folder.names(_VERSION_FILE_GLOB)
        ]
        expired = versions[: -KEPT_VERSIONS - 1]
        retained = versions[-KEPT_VERSIONS - 1 :]
        referenced = {
            folder for version in retained for folder in version.sections.values()
        }
        candidates = {
            name
            for version in expired
            for name in (version.file_name, *version.sections.values())
        }
        return [
            self._folder.path_of(name)
            for name in sorted(_find_unreferenced_folders(candidates, referenced))
        ]

    def _rows(self, sections: Sections) -> DataFrame:
        return self._scan(sections, sections)

    def _signed_rows(self, sections: Sections) -> DataFrame:
        return self._rows(sections).withColumn("sign", lit(1))

    def _write_all(self, df: DataFrame, part: str) -> Sections:
        return self._write(cast_to_schema(df, self._schema), part, "rows")

    def _write(self, df: DataFrame, part: str, section: str) -> Sections:
        df.write.parquet(self._folder.path_of(f"{part}/{section}"))
        return {section: f"{part}/{section}"}

    def _scan(
        self, sections: Sections, names: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self._schema
        paths = [self._folder.path_of(sections[n]) for n in names if n in sections]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self._spark, schema)
        )

    def _current(self) -> TableVersion:
        version_files = self._folder.names(_VERSION_FILE_GLOB)
        return (
            self._read_version(version_files[-1]) if version_files else TableVersion()
        )

    def _read_version(self, name: str) -> TableVersion:
        return TableVersion(**json.loads(self._folder.read_text(name)))

    def _commit(
        self,
        write_fn: Callable[[TableVersion, str], Sections],
        load: LoadId | None,
        afresh: bool = False,
    ) -> bool:
        """Call ``write_fn`` with the current version and a new part directory, and commit the sections it returns."""
        base = self._current()
        if base.includes(load):
            return False
        part = self._folder.reserve("part")
        try:
            with scratch_scope():
                sections = write_fn(base, part)
            if self._current().number != base.number:
                raise ConcurrentWriteError(self._folder.path)
        except Exception:
            self._folder.discard(part)
            raise
        loads = {
            source: n
            for source, n in base.last_loads.items()
            if source.startswith(_STREAM_PREFIX) or not afresh
        }
        version = TableVersion(
            base.number + 1,
            sections,
            loads | ({load.source: load.number} if load else {}),
        )
        self._folder.create_text(version.file_name, json.dumps(asdict(version)))
        unused_parts = (
            []
            if any(folder.startswith(part) for folder in sections.values())
            else [part]
        )
        self._superseded.append(
            [
                base.file_name,
                *unused_parts,
                *_find_unreferenced_folders(base.sections.values(), sections.values()),
            ]
        )
        while len(self._superseded) > KEPT_VERSIONS:
            for name in self._superseded.popleft():
                self._folder.discard(name)
        return True
