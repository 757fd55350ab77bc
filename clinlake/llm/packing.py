"""Hierarchical packing of documents into training sequences of several lengths.

Each document goes to the shortest context tier that holds it; whole windows
of the longest tier are cut off longer ones first. Every tier is packed in
turn, the longest first, and gaps in a window are filled with documents of
shorter tiers, the last of which is cut to fit. So every sequence but one per
task is exactly as long as its tier. Sequences are dealt into step groups of
one tier and equal token counts.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.bytetext import text_buffer, text_rows
from clinlake.llm.tokens import UnitEncoder

TIERS = (512, 1024, 2048, 4096)
STEP_TOKENS = 65_536
COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step_group")


class Packer:
    """Packs the pieces of one task. A piece is (document, start, ids, the document's tokens)."""

    def __init__(self, task: int, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS):
        self.tiers, self.step_tokens, self.base = tiers, step_tokens, task << 33
        self.waiting = {t: deque() for t in tiers}
        self.made = dict.fromkeys(tiers, 0)
        self.groups: dict[int, int] = {}
        self.held = self.sequences = 0
        self.rows: list[tuple] = []

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        top, n = self.tiers[-1], len(ids)
        for start in range(0, n - n % top, top):
            self._emit(top, [(doc, start, ids[start : start + top], n)])
        if n % top:
            self._route((doc, n - n % top, ids[n - n % top :], n))

    def _route(self, piece: tuple) -> None:
        self.waiting[next(t for t in self.tiers if t >= len(piece[2]))].append(piece)
        self.held += len(piece[2])

    def _take(self, gap: int) -> tuple:
        """A waiting piece for a gap: whole from the longest tier that surely fits, else cut from the shortest."""
        tier = next((t for t in reversed(self.tiers) if t <= gap and self.waiting[t]), None)
        tier = tier or next(t for t in self.tiers if self.waiting[t])
        doc, start, ids, n = self.waiting[tier].popleft()
        self.held -= len(ids)
        if len(ids) > gap:
            self._route((doc, start + gap, ids[gap:], n))
        return doc, start, ids[:gap], n

    def pack(self, keep: int) -> None:
        """Make full sequences while more than keep tokens wait."""
        while self.held > keep:
            tier = next(t for t in reversed(self.tiers) if self.waiting[t])
            while tier > self.held and tier > self.tiers[0]:
                tier = self.tiers[self.tiers.index(tier) - 1]
            gap, pieces = min(tier, self.held), []
            if len(self.waiting[tier]):
                pieces.append(self.waiting[tier].popleft())
                self.held -= len(pieces[0][2])
                gap -= len(pieces[0][2])
            while gap:
                pieces.append(self._take(gap))
                gap -= len(pieces[-1][2])
            self._emit(tier, pieces)

    def _emit(self, tier: int, pieces: list[tuple]) -> None:
        per_group, offset = max(1, self.step_tokens // tier), 0
        if self.made[tier] % per_group == 0:
            self.groups[tier] = self.base + sum(-(-n // max(1, self.step_tokens // t)) for t, n in self.made.items())
        self.made[tier] += 1
        for doc, start, ids, n in pieces:
            self.rows.append((doc, start, len(ids), zlib.crc32(ids), n, self.base + self.sequences, offset, tier, self.groups[tier]))
            offset += len(ids)
        self.sequences += 1

    def settle(self) -> None:
        """Let go of the block that waiting pieces are part of."""
        for queue in self.waiting.values():
            for i, (doc, start, ids, n) in enumerate(queue):
                queue[i] = doc, start, ids.copy(), n

    def take_rows(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[] for _ in COLUMNS]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], COLUMNS)


def pack_documents(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", end_id: int = 2,
                   tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document, telling the sequence that holds it and where.

    A document is its token ids and an end id, so a null or empty text is one
    token. Each id lies in exactly one piece. tier is the length of the piece's
    sequence; the last sequence of a task may be shorter than the shortest tier
    and needs padding. step_group holds sequences of one tier, step_tokens
    tokens in all. An empty table gives no rows. Each task packs the rows it
    reads, without a shuffle; tokenizer_path must exist on every worker.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = UnitEncoder(tokenizer_path, end_id), Packer(TaskContext.get().partitionId(), tiers, step_tokens)
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, ids, at in encoder.encode(*text_buffer(batch.column(1))):
                for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                    packer.add(keys[first + i], ids[a:b])
                packer.pack(4 * tiers[-1])
                packer.settle()
                yield packer.take_rows()
        del encoder
        pa.default_memory_pool().release_unused()  # the worker may stay idle beside others
        packer.pack(0)
        yield packer.take_rows()

    return text_rows(docs).select(F.col(key).cast("long"), F.col(text)).mapInArrow(pack, ", ".join(f"{c} long" for c in COLUMNS))
