"""Token files: ids in as few bits as the vocabulary needs, with an index for random access.

A file holds blocks of packed ids, then an index: the documents' ids and first tokens and the blocks'
byte offsets, all as little-endian 64-bit integers, then a tail of eight such integers: number of documents, of
tokens, of blocks, bits of an id, ids in a block, where the index begins, whether ``doc_id`` is null in the first documents (how many), and a mark.
Within a block the bits follow each other, lowest first.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from kiln.llm.storage import fresh_path, written
from kiln.llm.tokens import ID_TYPE, TextEncoder
from kiln.llm.workers import kept

MARK = 0x4B4E454C4F544B31
BLOCK_IDS = 1 << 16


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first, filled up to whole bytes."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    ones = np.unpackbits(ids.astype(ID_TYPE).view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(ones[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of packed data."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", n).astype(ID_TYPE)
    ones = np.zeros((n, 32), np.uint8)
    ones[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    return np.packbits(ones, axis=1, bitorder="little").view(ID_TYPE).ravel()


class TokenWriter:
    """Writes one token file; documents are added in order."""

    def __init__(self, path: str, bits: int, block_ids: int = BLOCK_IDS):
        system, own = fs.FileSystem.from_uri(path)
        self.out = system.open_output_stream(own)
        self.bits, self.block_ids = bits, block_ids
        self.docs: list[int | None] = []
        self.starts, self.blocks = [0], [0]
        self.waiting: list[bytes] = []
        self.n_waiting = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append(doc_id)
        self.starts.append(self.starts[-1] + len(ids) // ID_TYPE.itemsize)
        self.waiting.append(ids)
        self.n_waiting += len(ids) // ID_TYPE.itemsize
        if self.n_waiting >= self.block_ids:
            self._flush(False)

    def _flush(self, rest: bool) -> None:
        ids = np.frombuffer(b"".join(self.waiting), ID_TYPE)
        whole = len(ids) if rest else len(ids) // self.block_ids * self.block_ids
        for at in range(0, whole, self.block_ids):
            data = pack(ids[at:at + self.block_ids], self.bits)
            self.out.write(data)
            self.blocks.append(self.blocks[-1] + len(data))
        self.waiting, self.n_waiting = [ids[whole:].tobytes()], len(ids) - whole

    def close(self) -> None:
        self._flush(True)
        nulls = sum(d is None for d in self.docs)
        tail = [len(self.docs), self.starts[-1], len(self.blocks) - 1, self.bits, self.block_ids, self.blocks[-1], nulls, MARK]
        for numbers in ([d or 0 for d in self.docs], self.starts, self.blocks, tail):
            self.out.write(np.array(numbers, "<i8").tobytes())
        self.out.close()


class TokenFile:
    """Reads a token file; only the index and the blocks that are asked for."""

    def __init__(self, path: str):
        system, own = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(own)
        size = self.file.size()
        n, self.n_tokens, n_blocks, self.bits, self.block_ids, at, nulls, mark = self._numbers(size - 64, 8).tolist()
        if mark != MARK:
            raise ValueError(f"{path} is not a token file")
        docs = self._numbers(at, n)
        self.docs = [None] * nulls + docs[nulls:].tolist()  # nulls come first in ascending order
        self.starts = self._numbers(at + 8 * n, n + 1)
        self.blocks = self._numbers(at + 8 * (2 * n + 1), n_blocks + 1)

    def _numbers(self, at: int, n: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at(8 * n, at), "<i8")

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` (excluded) of the file."""
        if start >= end:
            return np.empty(0, ID_TYPE)
        first, last = start // self.block_ids, (end - 1) // self.block_ids
        data = self.file.read_at(int(self.blocks[last + 1] - self.blocks[first]), int(self.blocks[first]))
        parts = []
        for k in range(first, last + 1):
            own = data[int(self.blocks[k] - self.blocks[first]):int(self.blocks[k + 1] - self.blocks[first])]
            parts.append(unpack(own, self.bits, min(self.block_ids, self.n_tokens - k * self.block_ids)))
        return np.concatenate(parts)[start - first * self.block_ids:end - first * self.block_ids]

    def documents(self, at_once: int = 1 << 21) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, first token and ids, in order; about ``at_once`` ids are read at a time."""
        k = 0
        while k < len(self.docs):
            end = max(k + 1, int(np.searchsorted(self.starts, self.starts[k] + at_once, "right")) - 1)
            base, ids = int(self.starts[k]), self.tokens(int(self.starts[k]), int(self.starts[end]))
            for i in range(k, end):
                yield self.docs[i], int(self.starts[i]), ids[int(self.starts[i]) - base:int(self.starts[i + 1]) - base]
            k = end

    def close(self) -> None:
        self.file.close()


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Write the ids of all texts, ``end_id`` after each, to token files in ascending ``doc_id`` order.

    Returns a table of the files: ``path, start`` (ids in all files before it)``, n_docs, n_tokens``. Files go to
    ``folder``, which all executors must share; by default a new one below the shared folder. A task that
    is repeated writes a file of its own, and only files of finished tasks are listed.
    """
    spark = docs.sparkSession
    folder = folder or fresh_path(spark, "tokens")
    system, own = fs.FileSystem.from_uri(folder)
    system.create_dir(own, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = kept(("words", tokenizer), lambda: TextEncoder(tokenizer, spaces_kept=True, most_words=900_000))
        out, end = None, np.array([end_id], ID_TYPE).tobytes()
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].astype(object), encoder.encode(list(batch["text"]))):
                if out is None:
                    path = f"{folder}/{uuid.uuid4().hex}.tokens"
                    largest = max(end_id, encoder.tokenizer.get_vocab_size() - 1)
                    out, first = TokenWriter(path, largest.bit_length()), doc_id
                out.add(None if pd.isna(doc_id) else int(doc_id), ids + end)
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "first_doc": pd.array([None if pd.isna(first) else int(first)], "Int64"),
                                "n_docs": [len(out.docs)], "n_tokens": [out.starts[-1]]})

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = written(ordered.mapInPandas(write, "path string, first_doc bigint, n_docs bigint, n_tokens bigint"), "token-files")
    rows, start = [], 0
    for r in files.orderBy(F.asc_nulls_first("first_doc")).collect():  # a row for each file
        rows.append((r["path"], start, r["n_docs"], r["n_tokens"]))
        start += r["n_tokens"]
    return spark.createDataFrame(rows, "path string, start bigint, n_docs bigint, n_tokens bigint")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in token files, ``start`` counted over all files.

    The checksum is that of the ids as little-endian 32-bit integers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                file = TokenFile(path)
                rows = [(doc, start + first, len(ids), zlib.crc32(ids.tobytes())) for doc, first, ids in file.documents()]
                file.close()
                out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield out.astype({"doc_id": "Int64"})

    n = max(1, files.count())
    return files.repartitionByRange(n, "start").mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
