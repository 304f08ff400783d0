"""Token ids as directly addressable codes.

Ids are cut into chunks of eight bits.  The lowest chunk of every id lies in the
first level; ids that need more continue in the next level.  A bitmap per level
marks those that continue, and a directory of counts tells how many do before
any place, so a single id is read by a few lookups, without unpacking a block.

A file holds a run of documents in ascending order of their ids::

    "DAC1", number of documents, ids and levels (3 x int64)
    document ids (int64) and their numbers of tokens (int64)
    per level: number of chunks (int64), chunks (uint8), bitmap, directory (int64)

A null text has no tokens but its end mark.  Null document ids sort first and
are stored as the smallest integer.  Rows that repeat an id are kept, ordered by
a hash of their text.  An empty table gives no file.  Columns other than the
id and the text are ignored.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import file_rows, filesystem, scratch, session, stored, worker_cache, write_file
from .pieces import PieceEncoder

MAGIC = b"DAC1"
TOKENIZER = "byte_bpe_50k.json"
NULL_ID = np.iinfo(np.int64).min
#: Bits covered by one count of a directory.
STRIDE = 512


class Level:
    """One chunk of the ids that reach this level."""

    def __init__(self, chunks: np.ndarray, bits: np.ndarray, counts: np.ndarray):
        self.chunks, self.bits, self.counts = chunks, bits, counts

    def continues(self, i: int) -> bool:
        return bool(self.bits[i >> 3] >> (i & 7) & 1)

    def rank(self, i: int) -> int:
        """How many ids before place ``i`` continue."""
        block = i // STRIDE
        rest = int.from_bytes(self.bits[block * STRIDE >> 3:(i >> 3) + 1].tobytes(), "little")
        return int(self.counts[block]) + (rest & (1 << (i - block * STRIDE)) - 1).bit_count()


class Codes:
    """Random access to a row of ids by their levels."""

    def __init__(self, levels: list[Level]):
        self.levels = levels

    @classmethod
    def of(cls, ids: np.ndarray) -> Codes:
        levels, rest = [], ids.astype(np.uint32)
        while len(rest) or not levels:
            more = rest > 255
            padded = np.zeros(-(-len(rest) // STRIDE) * STRIDE, bool)
            padded[:len(rest)] = more
            counts = np.concatenate([[0], np.cumsum(padded.reshape(-1, STRIDE).sum(1))])
            levels.append(Level((rest & 255).astype(np.uint8), np.packbits(padded, bitorder="little"), counts.astype(np.int64)))
            rest = rest[more] >> 8
        return cls(levels)

    def __len__(self) -> int:
        return len(self.levels[0].chunks)

    def __getitem__(self, i: int) -> int:
        value = 0
        for k, level in enumerate(self.levels):
            value |= int(level.chunks[i]) << 8 * k
            if not level.continues(i):
                return value
            i = level.rank(i)
        return value

    def all(self) -> np.ndarray:
        """Every id; each level fills in the places that continue."""
        out = np.zeros(0, np.uint32)
        for level in reversed(self.levels):
            value = level.chunks.astype(np.uint32)
            more = np.unpackbits(level.bits, count=len(value), bitorder="little").astype(bool)
            value[more] |= out << np.uint32(8)
            out = value
        return out


def pack(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> list[bytes]:
    """The parts of a file, in the order of the format above."""
    codes = Codes.of(ids)
    head = np.array([len(doc_ids), len(ids), len(codes.levels)], np.int64)
    parts = [MAGIC, head.tobytes(), doc_ids.astype(np.int64).tobytes(), sizes.astype(np.int64).tobytes()]
    for level in codes.levels:
        parts += [np.int64(len(level.chunks)).tobytes(), level.chunks.tobytes(), level.bits.tobytes(), level.counts.tobytes()]
    return parts


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray, Codes]:
    """Document ids, numbers of tokens and codes of a file."""
    if data[:4] != MAGIC:
        raise ValueError("not a file of token codes")
    at = 4

    def take(count, kind):
        nonlocal at
        out = np.frombuffer(data, kind, count, at)
        at += out.nbytes
        return out

    docs, _, levels = take(3, np.int64).tolist()
    doc_ids, sizes, found = take(docs, np.int64), take(docs, np.int64), []
    for _ in range(levels):
        n = int(take(1, np.int64)[0])
        blocks = -(-n // STRIDE)
        found.append(Level(take(n, np.uint8), take(blocks * STRIDE // 8, np.uint8), take(blocks + 1, np.int64)))
    return doc_ids, sizes, Codes(found)


def _encoder(tokenizer: str) -> PieceEncoder:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses the cores
    known = Tokenizer.from_str(tokenizer)
    known.encode_special_tokens = True
    return PieceEncoder(lambda pieces: [e.ids for e in known.encode_batch_fast(pieces, add_special_tokens=False)])


def write_codes(docs: DataFrame, folder: str | None = None, tokenizer: str | None = None, end_id: int = 2,
                id_col: str = "doc_id", text_col: str = "text", file_tokens: int = 1 << 24) -> DataFrame:
    """Encode every text with a byte-level BPE tokenizer, add ``end_id`` and
    write files of about ``file_tokens`` ids in ascending order of documents.
    Returns one row a file: part, number, file, n_docs, n_tokens."""
    spark = session(docs.sparkSession)
    folder = folder or scratch(spark, "token-codes")
    with open(tokenizer or posixpath.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    key = f"tokenizer-{hashlib.sha256(shared.value.encode()).hexdigest()}"
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    order = ["id", F.xxhash64("text")]

    def finish(number, open_docs, open_sizes, open_ids):
        path = posixpath.join(folder, f"{uuid.uuid4().hex}.dac")
        sizes, ids = np.concatenate(open_sizes), np.concatenate(open_ids)
        write_file(path, pack(np.concatenate(open_docs), sizes, ids))
        row = [TaskContext.get().partitionId(), number, path, len(sizes), len(ids)]
        return pa.RecordBatch.from_pylist([dict(zip(("part", "number", "file", "n_docs", "n_tokens"), row, strict=True))], schema)

    def run(batches):
        encoder = worker_cache(key, lambda: _encoder(shared.value))
        number, fill, open_docs, open_sizes, open_ids = 0, 0, [], [], []
        for batch in batches:
            doc_ids = batch["id"].fill_null(int(NULL_ID)).to_numpy(zero_copy_only=False)
            for at, ids, bounds in encoder.by_size(batch["text"].to_pylist()):
                open_docs.append(doc_ids[at:at + len(bounds) - 1])
                open_sizes.append(np.diff(bounds) + 1)
                open_ids.append(np.insert(ids, bounds[1:], end_id))
                fill += len(open_ids[-1])
                if fill >= file_tokens:
                    yield finish(number, open_docs, open_sizes, open_ids)
                    number, fill, open_docs, open_sizes, open_ids = number + 1, 0, [], [], []
        if fill:
            yield finish(number, open_docs, open_sizes, open_ids)

    schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
    files = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(run, "part int, number int, file string, n_docs long, n_tokens long"))
    return stored(files, "token-files")


def read_codes(files: DataFrame) -> DataFrame:
    """From the files: id, start (ids of all documents before it), n_tokens and
    ids_crc32 (CRC-32 of its ids as little-endian unsigned 32-bit integers)."""
    listed, start = [], 0
    for r in sorted(files.collect(), key=lambda r: (r.part, r.number)):  # one row a file
        listed.append((r.file, start))
        start += r.n_tokens

    def run(batches):
        for batch in batches:
            for path, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                where, inner = filesystem(path)
                with where.open_input_file(inner) as f:
                    doc_ids, sizes, codes = unpack(f.read())
                ids, ends = codes.all().astype("<u4"), np.cumsum(sizes)
                sums = [zlib.crc32(ids[e - n:e]) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                yield pa.record_batch([pa.array(doc_ids, mask=doc_ids == NULL_ID), pa.array(start + ends - sizes), pa.array(sizes),
                                       pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])

    return file_rows(files.sparkSession, listed, "file string, start long").mapInArrow(run, "id long, start long, n_tokens long, ids_crc32 long")
