"""Packing documents into fixed-length token sequences along a space-filling curve.

Each document becomes a point: its tokens, hashed to random directions, are averaged in a few
dimensions. A Hilbert curve through that space gives the point a place on a line, and near
places hold similar documents. Documents are sorted by place across the cluster, and every
task fills sequences with the neighbours it received.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.tables import written
from feedgate.llm.text import text_batches

DIMENSIONS, BITS = 3, 12
# How byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a tokenizers file, for the faster encoder of tiktoken.

    The ids are the same. Strings of special tokens are ordinary text to ``encode_ordinary``.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level BPE vocabulary")
    # Such files write bytes that print as their own sign, the others from sign 256 on.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in own}
    byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _id_type(encoding: tiktoken.Encoding) -> np.dtype:
    return np.dtype("<u2" if encoding.n_vocab <= 1 << 16 else "<u4")


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer points (rows) with ``bits`` bits per dimension."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:                       # undo the turns and reflections of ever smaller cubes
        for i in range(n):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(high, bit - 1, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn, bit = np.zeros_like(x[0]), 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where(x[n - 1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> b & 1
    return key


def _cut(pieces: list[tuple[int, int, int]], sizes: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Lays (document, start, length) runs into sequences of ``sizes``: (document, start, length,
    sequence, offset)."""
    sequence = offset = 0
    for doc, start, length in pieces:
        while length:
            take = min(length, sizes[sequence] - offset)
            yield doc, start, take, sequence, offset
            start, length, offset = start + take, length - take, offset + take
            if offset == sizes[sequence]:
                sequence, offset = sequence + 1, 0


def pack_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                   length: int = 1024, end_id: int = 0) -> DataFrame:
    """Sequences of at most ``length`` tokens, filled along the curve; one row per piece.

    A document's tokens are its ids and ``end_id``; null and empty texts have only that. Every
    token lies in exactly one piece. The string of a special token in a text gets that token's id. Returns doc_id, start, length, ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id and offset, where start counts the document's tokens before
    the piece and offset the sequence's. All sequences are full but the last tokens of a task,
    which go into sequences whose lengths are powers of two, so nothing is padded.
    ``tokenizer`` is a file of the tokenizers library, by default byte_bpe_50k.json in the folder
    that TOKENIZER_DIR names; every executor must see it. Equal rows are packed one by one.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = documents.schema[doc_id].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(tokenizer)
        dtype = _id_type(encoding)
        directions = np.random.default_rng(5).standard_normal((encoding.n_vocab, DIMENSIONS)).astype(np.float32)
        for batch in text_batches(batches, 2 << 20):
            encoded = [np.array(encoding.encode(t or "", allowed_special="all"), dtype) for t in batch.column("text").to_pylist()]
            points = np.zeros((len(encoded), DIMENSIONS))
            for i, e in enumerate(encoded):
                if len(e):
                    points[i] = directions[e].mean(axis=0)
            place = ((np.tanh(points * 3) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(hilbert_keys(place, BITS)), pa.array([e.tobytes() for e in encoded], pa.binary())],
                names=["doc_id", "place", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = _id_type(byte_level_encoding(tokenizer))
        base, done, open_runs = TaskContext.get().partitionId() << 40, 0, []

        def rows(runs: list[tuple], sizes: list[int]) -> pa.RecordBatch:
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            out = [(runs[r][0], at, n, runs[r][1][at:at + n].tobytes(), len(runs[r][1]), base + done + s, offset)
                   for r, at, n, s, offset in _cut([(r, run[2], run[3]) for r, run in enumerate(runs)], sizes)]
            columns = list(zip(*out))
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        id_type = pa.int64()
        for batch in text_batches(batches):
            id_type = batch.column("doc_id").type
            for doc, e in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                tokens = np.append(np.frombuffer(e, dtype), end_id).astype("<u4")
                open_runs.append((doc, tokens, 0, len(tokens)))
            held = sum(r[3] for r in open_runs)
            full = held // length
            if not full:
                continue
            # The tokens behind the last full sequence wait for the next batch.
            ready, left, rest = [], full * length, []
            for doc, tokens, start, n in open_runs:
                take = min(n, left)
                left -= take
                if take:
                    ready.append((doc, tokens, start, take))
                if n > take:
                    rest.append((doc, tokens, start + take, n - take))
            yield rows(ready, [length] * full)
            done, open_runs = done + full, rest
        if open_runs:
            held = sum(r[3] for r in open_runs)
            yield rows(open_runs, [1 << b for b in range(held.bit_length() - 1, -1, -1) if held >> b & 1])

    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    tokens = written(source.mapInArrow(tokenize, f"doc_id {ids}, place bigint, ids binary"), "tokens")
    order = ["place", "doc_id", F.crc32("ids")]
    return tokens.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pack, f"doc_id {ids}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
