"""Encoding and decoding with text chunks that documents share encoded once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from kiln.llm.tokens import ID_TYPE, TextEncoder, sliced
from kiln.llm.workers import kept

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROLLED = 8  # bytes in the rolling window
_ROWS_AT_ONCE = 500
_ENCODED = StructType().add("token_ids", ArrayType(IntegerType())).add("decoded_text", StringType())


class ChunkedCodec:
    """Encodes texts by chunks whose ends their own content fixes, so that shared passages give the same chunks.

    A chunk ends before a space where the hash of the eight bytes ahead of it has ``2**-rarity`` luck. Each distinct chunk
    is encoded once while it stays in memory. Where two chunks meet, the words on both sides are encoded together; if
    that differs from their own ids, the chunks are joined and encoded again as one, until all joins agree.
    """

    def __init__(self, path: str, rarity: int = 7, most_chunk_bytes: int = 16_000_000):
        self.encoder = TextEncoder(path, spaces_kept=False)
        self.rarity, self.most = np.uint64(64 - rarity), most_chunk_bytes
        self.chunks: dict[bytes, bytes] = {}
        self.held = 0
        self.joins: dict[tuple[bytes, bytes], bool] = {}
        tokenizer = self.encoder.tokenizer
        self.joined_by_space = tokenizer.decoder is None
        self.names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        self.numbers = [str(i) for i in range(len(self.names))]

    def cut(self, data: bytes) -> list[bytes]:
        """The chunks of a UTF-8 text; together they are the text."""
        if len(data) <= _ROLLED:
            return [data] if data else []
        spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
        spaces = spaces[spaces >= _ROLLED]
        windows = np.ndarray((len(data) - _ROLLED + 1,), "<u8", data, strides=(1,))
        ends = spaces[(windows[spaces - _ROLLED] * _MULTIPLIER) >> self.rarity == 0].tolist()
        return [data[a:b] for a, b in zip([0, *ends], [*ends, len(data)]) if a < b]

    def _learn(self, chunks: set[bytes]) -> None:
        """Encode the chunks that are not in memory."""
        new = [c for c in chunks if c not in self.chunks]
        size = sum(map(len, new))
        if self.held + size > self.most:
            self.chunks.clear()
            self.held, new = 0, list(chunks)
        self.held += size
        self.chunks.update(zip(new, self.encoder.encode([c.decode("utf-8") for c in new])))

    def _agree(self, left: bytes, right: bytes) -> bool:
        """Whether the words at a join have the same ids together as apart."""
        after = right.find(b" ", 1)
        sides = left[left.rfind(b" ") + 1:], right[:after] if after > 0 else right
        known = self.joins.get(sides)
        if known is None:
            a, b = (s.decode("utf-8") for s in sides)
            both, first, second = self.encoder.encode_whole([a + b, a, b])
            if len(self.joins) >= 100_000:
                self.joins.clear()
            known = self.joins[sides] = both == first + second
        return known

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of whole texts, as the tokenizers library gives them; none for a null text."""
        out = []
        for part in sliced(texts):
            cuts = [[] if not t or any(s in t for s in self.encoder.specials) else self.cut(t.encode("utf-8")) for t in part]
            self._learn(set().union(*cuts))
            out += [self._joined(cut) if cut or not t else self.encoder.encode_whole([t])[0] for t, cut in zip(part, cuts)]
        return [np.frombuffer(ids, ID_TYPE) for ids in out]

    def _joined(self, cut: list[bytes]) -> bytes:
        parts: list[bytes] = []
        ids: list[bytes] = []
        for chunk in cut:
            own = self.chunks[chunk]
            while parts and not self._agree(parts[-1], chunk):
                chunk = parts.pop() + chunk
                ids.pop()
                own = self.encoder.encode_whole([chunk.decode("utf-8")])[0]
            parts.append(chunk)
            ids.append(own)
        return b"".join(ids)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the tokenizers library gives for ids, special tokens included."""
        if self.joined_by_space:
            return " ".join(map(self.names.__getitem__, ids.tolist()))
        return self.encoder.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def codec(path: str) -> ChunkedCodec:
    """The codec of a worker process, which keeps its chunks from task to task."""
    return kept(("chunks", path), lambda: ChunkedCodec(path))


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document, from its ids and their decoded text.

    Ids are hashed as decimal numbers with a space between them. Null texts count as empty. Digests leave
    the worker instead of the ids, which would be larger than the texts.
    """
    @F.pandas_udf("struct<n_tokens:bigint, ids_sha256:string, decoded_sha256:string>")
    def digests(texts: pd.Series) -> pd.DataFrame:
        own, rows = codec(tokenizer), []
        for part in sliced(texts):
            for ids in own.encode(part):
                numbers = " ".join(map(own.numbers.__getitem__, ids.tolist()))
                rows.append((len(ids), hashlib.sha256(numbers.encode()).hexdigest(),
                             hashlib.sha256(own.decode(ids).encode("utf-8")).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded_text``, the text that these stand for; columns of these names are replaced.

    All other columns stay as they are, the original ``text`` too. A null text has no ids and an empty decoded text.
    """
    rest = docs.drop("token_ids", "decoded_text")
    schema = StructType([*rest.schema, *_ENCODED])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):  # small parts keep little outside of Arrow's own memory
                part = batch.slice(at, _ROWS_AT_ONCE)
                ids = own.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(map(own.decode, ids), part.schema.field("text").type)],
                    [*part.schema.names, *_ENCODED.names])
            pa.default_memory_pool().release_unused()  # else the worker holds several times what a part needs

    return rest.mapInArrow(encoded, schema)
