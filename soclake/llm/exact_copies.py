"""Exact copies of texts, found by comparing whole texts in radix tries.

Each task first puts its own texts into a compressed radix (Patricia) trie, so a text that is repeated a
million times leaves one row per task. Those rows are dealt out by length and content hash and sorted; a
second trie per length and hash takes them in, its end nodes holding the smallest identifier in the wanted
order. Spark's sort spills to disk, and only the subtree of the current length and hash is in memory.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from soclake.llm.staging import staged
from soclake.llm.words import as_bytes


class RadixTrie:
    """Byte strings in a compressed trie; each distinct string has one owner, a mutable list."""

    def __init__(self):
        self.root: list = [b"", {}, None]  # edge, children by first byte, owner

    def owner(self, text: bytes) -> list:
        """The owner of ``text``, empty where the text is new."""
        node, at = self.root, 0
        while True:
            if at == len(text):
                if node[2] is None:
                    node[2] = []
                return node[2]
            child = node[1].get(text[at])
            if child is None:
                node[1][text[at]] = child = [text[at:], {}, []]
                return child[2]
            edge = child[0]
            if not text.startswith(edge, at):
                same = len(os.path.commonprefix([edge, text[at:at + len(edge)]]))
                node[1][text[at]] = upper = [edge[:same], {edge[same]: child}, None]
                child[0], child = edge[same:], upper
            node, at = child, at + len(child[0])


def _first(a: tuple, b: tuple) -> tuple:
    """The smaller of two (rank, identifier, row); a null identifier comes last."""
    return min(a, b, key=lambda x: (x[0] is None, x[0] or 0, x[2]))


def _local_rows(largest: bool, block_bytes: int, names: list[str]):
    """A function that gives every row its row number, its text's owner among the rows near it, and a hash."""

    def run(batches):
        task, n = TaskContext.get().partitionId() << 36, 0
        for batch in batches:
            texts = as_bytes(batch.column(batch.num_columns - 1))
            ids = batch.column(batch.num_columns - 2).to_pylist()
            first = 0
            while first < len(texts):
                last, held = first, 0
                while last < len(texts) and (last == first or held + len(texts[last]) <= block_bytes):
                    held += len(texts[last])
                    last += 1
                trie, owners, lowered = RadixTrie(), [], [t.lower() for t in texts[first:last]]
                for i, t in enumerate(lowered, first):
                    mine = (ids[i] if ids[i] is None else -ids[i] if largest else ids[i], ids[i], task + n + i)
                    owner = trie.owner(t)
                    owner[:] = [_first(owner[0], mine), owner[1] + 1] if owner else [mine, 1]
                    owners.append(owner)
                rows = range(task + n + first, task + n + last)
                mine = [o[0][2] == r for o, r in zip(owners, rows)]
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([
                    *(part.column(i) for i in range(batch.num_columns - 2)), part.column(batch.num_columns - 2),
                    pa.array([t if m else None for t, m in zip(part.column(batch.num_columns - 1).to_pylist(), mine)], pa.string()),
                    pa.array(rows, pa.int64()), pa.array([o[0][2] for o in owners], pa.int64()),
                    pa.array([o[1] if m else None for o, m in zip(owners, mine)], pa.int64()),
                    pa.array([hashlib.sha256(t).digest() for t in lowered], pa.binary()),
                ], names=names)
                first = last
            n += len(texts)

    return run


def _merged(largest: bool):
    """A function that takes owners sorted by length and hash and gives each the owner of all its copies."""

    def close(owners: list[list]) -> pa.RecordBatch:
        rows = [(near, o[0][1], o[0][2], o[1]) for o in owners for near in o[2]]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * 4)],
                                          names=["near_row", "keep_id", "keep_row", "group_size"])

    def run(batches):
        trie, open_key, owners = RadixTrie(), None, []
        for batch in batches:
            size, code, ids, rows, counts, texts = (c.to_pylist() for c in batch.columns)
            for key, i, row, count, text in zip(zip(size, code), ids, rows, counts, texts):
                if key != open_key:
                    trie, open_key = RadixTrie(), key  # the subtree of the key before is complete
                    if len(owners) > 10_000:
                        yield close(owners)
                        owners = []
                owner = trie.owner((text or "").encode().lower())
                mine = (i if i is None else -i if largest else i, i, row)
                if owner:
                    owner[0], owner[1] = _first(owner[0], mine), owner[1] + count
                    owner[2].append(row)
                else:
                    owner[:] = [mine, count, [row]]
                    owners.append(owner)
        yield close(owners)

    return run


class ExactCopies:
    """The groups of equal texts of a table; ``members`` and ``kept`` read tables that are written once.

    Texts are equal when they are the same after lower-casing A-Z; null counts as empty. Of equal texts,
    the row with the largest (or smallest) identifier stays; among rows that repeat the identifier, the one
    read first. A null identifier stays only where the group has no other.
    """

    def __init__(self, df: DataFrame, key: str = "doc_id", text: str = "text", largest: bool = True, block_bytes: int = 32 << 20):
        self.columns, self.key, self.text = df.columns, key, text
        numbered = df.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(df.columns) if c not in (key, text)],
                             F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
        schema = StructType([*(StructField(f.name, f.dataType) for f in numbered.schema), *StructType.fromDDL("row long, near_row long, copies long, sha binary")])
        self._rows = staged(numbered.mapInArrow(_local_rows(largest, block_bytes, schema.names), schema), "copies_rows")
        owners = self._rows.where(F.col("copies").isNotNull()).select(
            F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"), F.substring("sha", 1, 8).alias("code"), "id", "row", "copies", "text")
        dealt = owners.repartition("size", "code").sortWithinPartitions("size", "code")
        self._groups = staged(dealt.mapInArrow(_merged(largest), "near_row long, keep_id long, keep_row long, group_size long"), "copies_groups")

    def members(self) -> DataFrame:
        """Every row's identifier, keep_id, group_size, kept and text_sha256 (of the lower-cased text)."""
        return self._rows.select("id", "row", "near_row", "sha").join(self._groups, "near_row").select(
            F.col("id").alias(self.key), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
            F.lower(F.hex("sha")).alias("text_sha256"))

    def kept(self) -> DataFrame:
        """The rows that stay, with the columns of the input."""
        stay = self._groups.where("near_row = keep_row").select(F.col("keep_row").alias("row"))
        rows = self._rows.where(F.col("copies").isNotNull()).join(stay, "row", "left_semi")
        at = {c: f"c{i}" for i, c in enumerate(self.columns)} | {self.key: "id", self.text: "text"}
        return rows.select(*[F.col(at[c]).alias(c) for c in self.columns])
