"""Stored query results that know when their sources have changed."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidemark.sources.warehouse import Warehouse

SOURCE_STATE = "tidemark.source_state"


class MaterializedView:
    """Table ``name``: the result of ``build``, stored with the state of the sources it was built from.

    A state is any text that changes whenever the sources do: the time of the latest
    load, say, or what :func:`files_state` gives for stored tables. The rows and their
    state are published in one catalog statement, so a reader never sees one without the
    other, and a refresh that fails half-way leaves the old result with its old state.
    """

    def __init__(self, wh: Warehouse, name: str):
        self.wh, self.name = wh, name

    def refresh(self, state: str, build: Callable[[], DataFrame], keep_versions: int | None = None) -> bool:
        """Build and store the result again unless it was built from ``state``; tells whether it did."""
        if self.wh.property(self.name, SOURCE_STATE) == state:
            return False
        self.wh.replace_versioned(self.name, build(), keep_versions=keep_versions, properties={SOURCE_STATE: state})
        return True

    def read(self) -> DataFrame:
        return self.wh.read(self.name)


def files_state(*sources: DataFrame) -> str:
    """The state of tables stored in files: a digest of their files' names.

    Spark never writes to a file again, and gives each new one a name of its own, so the
    names change with every write. They come from the listing that any query starts with;
    no row is read.
    """
    names = sorted(name for source in sources for name in source.inputFiles())
    return hashlib.sha256("\n".join(names).encode()).hexdigest()
