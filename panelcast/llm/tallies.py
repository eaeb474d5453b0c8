"""Counts of 64-bit keys over a whole table, with few and small rows to shuffle.

A task merges the counts of its own keys and sends them on in packs, one for each share of
the keys. All packs of a share meet in one group, which adds them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.words import mix

# Different keys after which a task sends its counts on.
KEPT = 2_000_000
PACKS = "kind int, share int, pack binary"


def merge(parts: list[np.ndarray]) -> np.ndarray:
    """Columns sorted by key (the first row of each part), with the counts (the last row) of equal keys added up."""
    columns = parts[0] if len(parts) == 1 else np.concatenate(parts, axis=1)
    order = np.argsort(columns[0])
    keys = columns[0][order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    pick = order[first]
    n = np.add.reduceat(columns[-1][order], first) if len(first) else columns[-1]
    return np.stack([keys[first], *(x[pick] for x in columns[1:-1]), n])


def pack(columns: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: those of sorted keys and small counts compress well."""
    return np.ascontiguousarray(columns).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).reshape(width, -1)


def packs(kind: int, columns: np.ndarray, by: np.ndarray, shares: int) -> Iterator[pa.RecordBatch]:
    """One row for each share of the keys; columns whose ``by`` is equal go to the same share."""
    share = (mix(by) % np.uint64(shares)).astype(np.uint16)
    order = np.argsort(share, kind="stable")
    found, first = np.unique(share[order], return_index=True)
    parts = [pack(x) for x in np.split(columns[:, order], first[1:], axis=1)] if len(found) else []
    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), kind, np.int32)), pa.array(found.astype(np.int32)), pa.array(parts, pa.binary())], names=["kind", "share", "pack"])


class Tally:
    """Counts of one kind of keys within a task. ``by`` gives what decides the share of a key."""

    def __init__(self, kind: int, shares: int, by: Callable[[np.ndarray], np.ndarray] = lambda keys: keys):
        self.kind, self.shares, self.by = kind, shares, by
        self.parts: list[np.ndarray] = []

    def add(self, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Count each key once, with what else belongs to it."""
        if len(columns) == 1:
            keys, n = np.unique(columns[0], return_counts=True)
            self.parts.append(np.stack([keys, n.astype(np.uint64)]))
        else:
            self.parts.append(np.stack([*columns, np.ones(len(columns[0]), np.uint64)]))
        if len(self.parts) >= 8:
            self.parts = [merge(self.parts)]
            if self.parts[0].shape[1] > KEPT:
                yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.parts:
            columns = merge(self.parts)
            # Equal values side by side compress better than sorted keys.
            columns = columns[:, np.argsort(columns[1])] if len(columns) > 2 else columns
            self.parts = []
            yield from packs(self.kind, columns, self.by(columns[0]), self.shares)


def add_up(rows: DataFrame, finish: Callable[[int, np.ndarray], dict[str, np.ndarray]], widths: tuple[int, ...], schema: str) -> DataFrame:
    """Merge the packs of each share; ``finish`` makes the columns to return from a kind and its merged columns."""

    def run(table: pa.Table) -> pa.Table:
        kind = table.column("kind")[0].as_py()
        merged = merge([unpack(x.as_py(), widths[kind]) for x in table.column("pack")])
        return pa.table({name: pa.array(x.view(np.int64) if x.dtype == np.uint64 else x) for name, x in finish(kind, merged).items()})

    return rows.groupBy("kind", "share").applyInArrow(run, schema)

