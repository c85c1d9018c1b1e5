"""Where the layered tables of one set of raw exports live, and building them once."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardlake.sources.exports import load_export
from cardlake.sources.scratch import remove_folder
from cardlake.sources.tables import read_table, write_table

Builder = Callable[["Warehouse"], None]

# Table name -> function that writes it (and the schema to read it back with, if any).
BUILDERS: dict[str, Builder] = {}
READ_SCHEMAS: dict[str, StructType] = {}


def builds(*names: str, schema: StructType | None = None):
    """Register a function as the writer of the named tables."""
    def register(fn: Builder) -> Builder:
        for n in names:
            BUILDERS[n] = fn
            if schema is not None:
                READ_SCHEMAS[n] = schema
        return fn
    return register


def _register_builders() -> None:
    """Import the modules whose functions register themselves as table writers."""
    import importlib

    for module in ("cardlake.plans.layers", "cardlake.plans.star", "cardlake.plans.aggregates"):
        importlib.import_module(module)


def _written_with(name: str) -> list[str]:
    """The tables that the builder of ``name`` writes."""
    return [n for n, fn in BUILDERS.items() if fn is BUILDERS[name]]


class Warehouse:
    """The bronze, silver, gold and star tables derived from one folder of raw exports.

    ``root`` must be storage every executor reaches (on a cluster, a folder
    under ``spark.checkpoint.dir`` or the warehouse location). Tables are
    written once per Warehouse object and read back from storage afterwards,
    which also cuts the lineage between pipeline steps.
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._copies: dict[str, str] = {}
        self._built: set[str] = set()
        self._replaced: dict[str, str] = {}
        self._added: dict[str, list[str]] = {}
        self._frames: dict[str, DataFrame] = {}
        self._wrote: set[str] = set()

    def raw(self, table: str) -> DataFrame:
        """A raw export, read with its declared all-text schema, or the copy that took its place."""
        if table in self._copies:
            return read_table(self.spark, self._copies[table])
        return load_export(self.spark, self.source_dir, table, self.fmt)

    def read_raw_from(self, copies: Mapping[str, str]) -> None:
        """Read these raw exports from copies of them; tables built already stay."""
        self._copies.update(copies)

    def fork(self, root: str) -> Warehouse:
        """A warehouse that starts with this one's tables and writes its own changes to ``root``."""
        other = Warehouse(self.spark, self.source_dir, root, self.fmt)
        other._copies = dict(self._copies)
        other._built = set(self._built)
        other._replaced = {name: self.path(name) for name in self._built}
        other._added = {name: list(paths) for name, paths in self._added.items()}
        other._frames = dict(self._frames)
        return other

    def path(self, name: str) -> str:
        """Where the table was last written in full."""
        return self._replaced.get(name, f"{self.root}/{name}")

    def paths(self, name: str) -> list[str]:
        """The folders that together hold the table's current rows."""
        return [self.path(name), *self._added.get(name, [])]

    def replace(self, name: str, path: str) -> None:
        """Make a completely written ``path`` the table's current state; the old files stay readable."""
        self._replaced[name] = path
        self._added.pop(name, None)
        self.mark_built(name)

    def restore(self, name: str, paths: Sequence[str]) -> None:
        """Take the folders that ``paths`` gave earlier for the table's current state."""
        self.replace(name, paths[0])
        self._added[name] = list(paths[1:])

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a table. They get a folder of their own, so the table's other files stay as they are."""
        path = f"{self.root}/{name}-added-{uuid.uuid4().hex[:8]}"
        write_table(rows.select(*self.table(name).columns), path)
        self._added.setdefault(name, []).append(path)
        self.mark_built(name)

    def ensure(self, name: str) -> None:
        if name not in self._built:
            if name not in BUILDERS:
                _register_builders()
            BUILDERS[name](self)
            self.mark_built(name)
            self._wrote.update(self.path(n) for n in _written_with(name))

    def mark_built(self, *names: str) -> None:
        self._built.update(names)
        for n in names:
            self._frames.pop(n, None)

    def mark_written(self, *names: str) -> None:
        """The tables are built, and their files are this object's own."""
        self.mark_built(*names)
        self._wrote.update(self.path(n) for n in names)

    def wrote(self, path: str) -> bool:
        """Whether this object wrote the folder, and may therefore remove it."""
        return path in self._wrote

    def remove(self, path: str) -> None:
        """Delete a folder that this object wrote and no table uses any more."""
        if not self.wrote(path) or path in self._in_use():
            raise ValueError(f"{path} is in use or belongs to another warehouse")
        remove_folder(self.spark, path)
        self._wrote.discard(path)

    def _in_use(self) -> set[str]:
        together = {n for name in self._built for n in (_written_with(name) if name in BUILDERS else [name])}
        return {path for n in together for path in self.paths(n)} | set(self._copies.values())

    def remove_unused(self) -> list[str]:
        """Delete every folder that this object wrote and no table uses any more, and return their paths.

        Until then, DataFrames over earlier states and forks of them stay
        readable, and rows that were erased or replaced are still on disk.
        """
        unused = sorted(self._wrote - self._in_use())
        for path in unused:
            self.remove(path)
        return unused

    def is_built(self, name: str) -> bool:
        return name in self._built

    def rebuild(self, name: str, builder: Builder | None = None) -> None:
        """Write the table anew, with all tables that its builder writes.

        They go to new folders, so that whoever still reads the old state can
        finish, and a failed build leaves it in place.
        """
        _register_builders()
        together = _written_with(name)
        before = {n: self._replaced[n] for n in together if n in self._replaced}
        self._replaced.update({n: f"{self.root}/{n}-{uuid.uuid4().hex[:8]}" for n in together})
        try:
            (builder or BUILDERS[name])(self)
        except BaseException:
            for n in together:
                self._replaced.pop(n)
            self._replaced.update(before)
            raise
        for n in together:
            self._added.pop(n, None)
        self.mark_written(*together)

    def derive_from(self, copies: Mapping[str, str]) -> None:
        """Take these tables for the raw exports of their names and build everything else anew from them.

        The new tables go to a new folder; the old files stay readable.
        """
        self.root = f"{self.root}/derived-{uuid.uuid4().hex[:8]}"
        self._copies.update(copies)
        self._built.clear()
        self._frames.clear()
        self._added.clear()
        self._replaced = {f"bronze/{table}": path for table, path in self._copies.items()}
        self._built.update(self._replaced)

    def table(self, name: str) -> DataFrame:
        """A written table, built first if this Warehouse has not written it yet.

        The DataFrame is kept, so its file listing (thousands of day
        partitions for gold) is done once, not on every read.
        """
        self.ensure(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.paths(name), READ_SCHEMAS.get(name))
        return self._frames[name]
