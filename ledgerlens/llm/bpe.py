"""Byte-level BPE over Arrow batches: encoding with the tokenizers library, and exact decoding.

A byte-level vocabulary writes every byte as one printable character. Ranks map
byte strings to ids; this module turns them into a ``tokenizers`` model with
that character table, and reverses the table to decode. Tokens may cut a UTF-8
character in two, so decoding joins bytes first and reads characters after.

Words repeat far more often than they are new. A text is therefore cut before
single spaces between visible characters, where the split pattern always begins
a new match, and each distinct piece of a batch is encoded once.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from ledgerlens.llm.text import prefix_hash, slices, span_hash

#: Pieces remembered between batches, some 100 bytes each; beyond it the memory begins anew.
REMEMBERED = 200_000
#: New pieces that go to the tokenizer as one text.
JOINED = 500


def byte_characters() -> list[str]:
    """The printable character of each byte: itself where printable, else the next one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ids from the text of a rank file: base64 and a number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def tokenizer_of(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizers model that merges by these ranks. Each longer token's merge is the last step that forms it."""
    chars = byte_characters()
    shown = {token: "".join(chars[b] for b in token) for token in ranks}
    merges = []
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        if len(token) == 1:
            continue
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], rank))
            if ranks.get(parts[best] + parts[best + 1], rank) >= rank:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        if len(parts) == 2:
            merges.append((shown[parts[0]], shown[parts[1]]))
    out = Tokenizer(models.BPE(vocab={shown[t]: r for t, r in ranks.items()}, merges=merges))
    out.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    out.decoder = decoders.ByteLevel()
    return out


class BatchCodec:
    """Encodes and decodes columns of texts; made once in each Python worker."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.tokenizer = tokenizer
        back = {c: b for b, c in enumerate(byte_characters())}
        vocab = tokenizer.get_vocab()
        tokens = [b""] * (max(vocab.values(), default=-1) + 1)
        for token, i in vocab.items():
            tokens[i] = bytes(back[c] for c in token) if all(c in back for c in token) else token.encode()
        self.token_length = np.array([len(t) for t in tokens], np.int64)
        self._flat = np.frombuffer(b"".join(tokens), np.uint8)
        self._starts = np.cumsum(self.token_length) - self.token_length
        self._forget()

    def _forget(self) -> None:
        self._piece: dict[int, int] = {}
        self._table = (np.zeros(0, np.uint32), np.zeros(1, np.int64))

    def _ids(self, texts: list[str]) -> np.ndarray:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *(np.array(x, np.uint32) for x in ids)])

    def _encoded(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, alone: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """For each distinct piece its place in the table of known pieces."""
        if len(self._piece) > REMEMBERED:
            self._forget()
        known = self._piece
        place = np.array([known.get(h, -1) for h in hashes.tolist()], np.int64)
        raw = data.tobytes()
        for new, together in ((np.flatnonzero((place < 0) & ~alone), JOINED), (np.flatnonzero((place < 0) & alone), 1)):
            if not len(new):
                continue
            parts = [raw[a:b] for a, b in zip(start[new].tolist(), end[new].tolist(), strict=True)]
            ids = self._ids([b"".join(parts[i : i + together]).decode() for i in range(0, len(parts), together)])
            stops = np.searchsorted(np.cumsum(self.token_length[ids]), np.cumsum(end[new] - start[new])) + 1
            flat, at = self._table
            place[new] = np.arange(len(at) - 1, len(at) - 1 + len(new))
            self._table = (np.concatenate([flat, ids]), np.concatenate([at, at[-1] + stops]))
            known.update(zip(hashes[new].tolist(), place[new].tolist(), strict=True))
        return place

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, row offsets) for runs of rows, in order; null and empty texts have no ids."""
        for _, data, at in slices(texts):
            rows = len(at) - 1
            if not len(data):
                yield np.zeros(0, np.uint32), np.zeros(rows + 1, np.int64)
                continue
            visible = (data > 0x20) & (data < 0x7F)
            latin = data == 0xC3  # leads a letter or sign, never white space
            before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
            before[1:] = visible[:-1]
            before[2:] |= latin[:-2]
            after[:-1] = visible[1:] | latin[1:]
            cut = (data == 0x20) & before & after
            cut[at[:-1][at[:-1] < len(data)]] = True
            start = np.flatnonzero(cut)
            end = np.append(start[1:], len(data))
            own_end = np.zeros(len(start), bool)
            own_end[end < len(data)] = before[end[end < len(data)]]
            own_end &= ~np.isin(end, at)
            alone = ~(own_end & (data[start] == 0x20) & before[start] & after[start])  # next to others these could merge with them
            distinct, first, which = np.unique(span_hash(prefix_hash(data), start, end), return_index=True, return_inverse=True)
            place = self._encoded(data, start[first], end[first], alone[first], distinct)[which]
            flat, offsets = self._table
            size = offsets[place + 1] - offsets[place]
            total = np.concatenate([[0], np.cumsum(size)])
            ids = flat[np.repeat(offsets[place] - total[:-1], size) + np.arange(total[-1])]
            yield ids, total[np.searchsorted(start, at)]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The exact bytes that the ids stand for, as one array."""
        size = self.token_length[ids]
        end = np.cumsum(size)
        total = int(end[-1]) if len(end) else 0
        return self._flat[np.repeat(self._starts[ids] - (end - size), size) + np.arange(total)]

    def character_spans(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-plus-one character of each token; characters cut in two belong to both tokens."""
        end = np.cumsum(self.token_length[ids])
        text = self.decode(ids)
        begun = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
        inside = np.append((text & 0xC0) == 0x80, False)
        start = end - self.token_length[ids]
        return begun[start] - inside[start], begun[end]


def ranks_file(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file's content, a few megabytes at most, from a local or shared path."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first().content)
    with open(path, "rb") as file:
        return file.read()


@lru_cache(2)
def codec(content: bytes) -> BatchCodec:
    """A worker's codec for a vocabulary file: a tokenizers JSON file or a rank file."""
    if content[:1] == b"{":
        json.loads(content)  # a clear error for a broken file
        return BatchCodec(Tokenizer.from_str(content.decode()))
    return BatchCodec(tokenizer_of(read_ranks(content)))


def encode_texts(docs: DataFrame, vocabulary: bytes, text_col: str = "text", offsets: bool = False, packed: bool = False, decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``, and with ``offsets`` also ``token_starts`` and ``token_ends`` in characters.

    With ``decoded`` the column ``decoded`` holds the bytes that the ids decode
    to, as ``decode_tokens`` gives them, without a second pass.

    Ids are an array of int, or with ``packed`` binary: little-endian unsigned
    32-bit numbers, as training loaders map them. Null and empty texts have no
    ids. Strings of special tokens inside a text are ordinary text. Columns of
    the added names are replaced; all others stay. Memory follows the longest
    text, not the number of rows.
    """
    whole = T.ArrayType(T.IntegerType())
    kinds = {"token_ids": T.BinaryType() if packed else whole} | ({"token_starts": whole, "token_ends": whole} if offsets else {}) | ({"decoded": T.BinaryType()} if decoded else {})
    added = list(kinds)
    schema = T.StructType([f for f in docs.schema if f.name not in added] + [T.StructField(n, k) for n, k in kinds.items()])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            row = 0
            for ids, at in own.encode(batch.column(text_col)):
                part = batch.slice(row, len(at) - 1)
                row += len(at) - 1
                arrays = [_binary(ids.astype("<u4"), at * 4) if packed else _lists(ids, at)]
                if offsets:
                    spans = [own.character_spans(ids[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
                    arrays += [_lists(np.concatenate([s[i] for s in spans]), at) for i in (0, 1)]
                if decoded:
                    arrays.append(_decoded(own, ids, at))
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in schema if f.name not in added] + arrays, names=schema.names)

    return docs.drop(*added).mapInArrow(encode, schema)


def _lists(values: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values.astype(np.int32)))


def _binary(values: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _decoded(own: BatchCodec, ids: np.ndarray, at: np.ndarray) -> pa.Array:
    end = np.concatenate([[0], np.cumsum(own.token_length[ids])])
    return _binary(own.decode(ids), end[at])


def decode_tokens(tokens: DataFrame, vocabulary: bytes, ids_col: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``: the exact bytes of each row's ids, an array of int or packed.

    Null ids and no ids both give no bytes. Bytes rather than text, because ids
    that end inside a character are no valid text. A column named ``decoded``
    is replaced.
    """
    packed = isinstance(tokens.schema[ids_col].dataType, T.BinaryType)
    schema = T.StructType([f for f in tokens.schema if f.name != "decoded"] + [T.StructField("decoded", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            row = 0
            for ids, at in _parts(batch.column(ids_col), packed):
                rows = batch.slice(row, len(at) - 1)
                row += len(at) - 1
                yield pa.RecordBatch.from_arrays([*rows.columns, _decoded(own, ids, at)], names=schema.names)

    return tokens.drop("decoded").mapInArrow(decode, schema)


def _parts(column: pa.Array, packed: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, row offsets) of runs of rows."""
    if packed:
        for _, data, at in slices(column, 4 << 20):
            yield data.view("<u4") if data.flags.aligned and not data.ctypes.data % 4 else np.frombuffer(data.tobytes(), "<u4"), at // 4
    else:
        size = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        yield np.asarray(column.flatten()), np.concatenate([[0], np.cumsum(size)])
