"""Byte-level BPE as a finite-state transducer, and streaming decoding.

The merges of a vocabulary are compiled into a transducer from bytes to token
ids.  Read byte by byte, a piece of text may be cut in several ways that no
later byte has ruled out yet; a state holds all of them, each with the tokens it
has not emitted.  What all of them agree on is emitted at once, so output lags
by a bounded number of bytes.  The machine is deterministic; its states are
built only when a text first needs them.

One fact carries the construction: a row of tokens is what the merges make of
its bytes exactly if that holds for each pair of neighbours.  So a new token is
only compared with the one before it.

A null text is empty and has no ids.  Any text can be encoded, since all single
bytes are tokens, and decoding gives its bytes back.  Repeated rows get equal
results; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
import posixpath

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import session, worker_cache
from .pieces import PieceEncoder

RANKS = "byte_bpe_50k.tiktoken"
#: States that a transducer keeps before it starts afresh: more of them save time, at about 1 MB for a thousand.
STATES = 60_000


def read_ranks(path: str | None = None) -> bytes:
    """A rank file as it is; by default that of the folder TOKENIZER_DIR."""
    with open(path or posixpath.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return f.read()


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, which is also the token's id."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


class Transducer:
    """``encode`` runs a piece of bytes through the machine.

    A state is a tuple of readings ``(begun, before, waiting)``: the bytes of
    the token being read, the token before it and the tokens not yet emitted.
    """

    START = ((b"", -1, ()),)

    def __init__(self, ranks: dict[bytes, int], most_states: int = STATES):
        self.ranks, self.most_states = ranks, most_states
        self.tokens = {i: t for t, i in ranks.items()}
        self.edges: dict[tuple[int, int], list[tuple[bytes, int]]] = {}
        self.begun = {b: b for t in ranks for k in range(1, len(t) + 1) for b in (t[:k],)}
        self.forget()

    def forget(self) -> None:
        self.states, self.numbers, self.next, self.pairs = [self.START], {self.START: 0}, {}, {}

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes this one: what the earlier merges leave of its bytes."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranked = [(self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            i = min(ranked)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What stands at the left (0) or right (1) end of a token while it is
        merged, from its single byte on, each with the rank that ends it."""
        if (known := self.edges.get((token, side))) is None:
            part, ends, known = self.tokens[token], 1 << 40, []
            while True:
                known.append((part, ends))
                if len(part) == 1:
                    break
                ends = self.ranks[part]
                part = self.halves(part)[side]
            known = self.edges[token, side] = known[::-1]
        return known

    def follows(self, before: int, token: int) -> bool:
        """Whether the merges leave these two neighbours as they are: no merge
        across their border comes before the merges that end its two sides."""
        if before < 0:
            return True
        if (known := self.pairs.get((before, token))) is None:
            left, right = self.edge(before, 1), self.edge(token, 0)
            i = j = 0
            known = True
            while True:
                (a, a_ends), (b, b_ends) = left[i], right[j]
                across = self.ranks.get(a + b, 1 << 40)
                if across < a_ends and across <= b_ends and across < 1 << 40:
                    known = False
                    break
                if a_ends == b_ends == 1 << 40:
                    break
                if a_ends <= b_ends:
                    i += 1
                else:
                    j += 1
            self.pairs[before, token] = known
        return known

    def step(self, number: int, byte: bytes) -> tuple[int, tuple[int, ...]]:
        """The state after one more byte and the tokens that are now certain."""
        readings = []
        for begun, before, waiting in self.states[number]:
            grown = self.begun.get(begun + byte)  # one object for equal bytes, whatever the number of states
            if grown is None:
                continue
            readings.append((grown, before, waiting))
            token = self.ranks.get(grown)
            if token is not None and self.follows(before, token):
                readings.append((b"", token, (*waiting, token)))
        sure = os.path.commonprefix([r[2] for r in readings])
        state = tuple((a, b, w[len(sure):]) for a, b, w in readings)
        if (found := self.numbers.get(state)) is None:
            found = self.numbers[state] = len(self.states)
            self.states.append(state)
        return found, tuple(sure)

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        state, out = 0, []
        for byte in piece:
            key = state << 8 | byte
            if (after := self.next.get(key)) is None:
                after = self.next[key] = self.step(state, bytes((byte,)))
            state, sure = after
            if sure:
                out += sure
        out += next((w for begun, _, w in self.states[state] if not begun), ())
        if len(self.states) > self.most_states:
            self.forget()
        return out


class StreamDecoder:
    """Turns ids into text piece by piece.  ``held`` are the bytes of a
    character whose end has not come yet: the state between two calls."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens, self.held = tokens, b""

    def bytes_of(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def feed(self, ids: list[int]) -> str:
        """All characters that are complete; bytes that are no UTF-8 become U+FFFD."""
        data = self.held + self.bytes_of(ids)
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte & 0xC0 != 0x80:  # the first byte of the last character
                needs = 4 if byte >= 0xF0 else 3 if byte >= 0xE0 else 2 if byte >= 0xC0 else 1
                cut -= back if needs > back else 0
                break
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        rest, self.held = self.held, b""
        return rest.decode("utf-8", "replace")


class Codec:
    """A transducer with the memo of pieces, and the tables to print and decode ids."""

    def __init__(self, ranks: bytes, most_states: int = STATES):
        self.machine = Transducer(parse_ranks(ranks), most_states)
        self.encoder = PieceEncoder(lambda pieces: [self.machine.encode(p.encode()) for p in pieces])
        self.tokens = self.machine.tokens
        self.printed = {i: str(i) for i in self.tokens}


def _shared_ranks(spark: SparkSession, ranks: str | None):
    data = read_ranks(ranks)
    return spark.sparkContext.broadcast(data), f"bpe-{hashlib.sha256(data).hexdigest()}"


def encode(docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) of every row."""
    shared, key = _shared_ranks(session(docs.sparkSession), ranks)

    def run(batches):
        codec = worker_cache(key, lambda: Codec(shared.value))
        for batch in batches:
            for at, ids, bounds in codec.encoder.by_size(batch["text"].to_pylist()):
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.record_batch([batch["id"].slice(at, len(lists)), lists], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, ranks: str | None = None, id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """(id, text) of every row; a null list gives an empty text."""
    shared, key = _shared_ranks(session(encoded.sparkSession), ranks)

    def run(batches):
        codec = worker_cache(key, lambda: Codec(shared.value))
        for batch in batches:
            texts = []
            for ids in batch["ids"].to_pylist():
                stream = StreamDecoder(codec.tokens)
                texts.append(stream.feed(ids or []) + stream.close())
            yield pa.record_batch([batch["id"], pa.array(texts, pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(run, f"id {encoded.schema[id_col].dataType.simpleString()}, text string")


def round_trip(docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text",
               chunk: int = 1 << 16, most_states: int = 150_000) -> DataFrame:
    """Encode every text, decode its ids again and return (id, n_tokens,
    ids_sha256, decoded_sha256).  The digests are of the ids in decimal, joined
    by blanks, and of the decoded text; texts and ids do not leave the task."""
    shared, key = _shared_ranks(session(docs.sparkSession), ranks)

    def run(batches):
        codec = worker_cache(f"{key}-{most_states}", lambda: Codec(shared.value, most_states))
        for batch in batches:
            rows = []
            for _, ids, bounds in codec.encoder.by_size(batch["text"].to_pylist()):
                ids = ids.tolist()
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    own, stream, decoded = ids[a:b], StreamDecoder(codec.tokens), hashlib.sha256()
                    for i in range(0, len(own), chunk):
                        decoded.update(stream.feed(own[i:i + chunk]).encode())
                    decoded.update(stream.close().encode())
                    printed = " ".join(map(codec.printed.__getitem__, own))
                    rows.append((b - a, hashlib.sha256(printed.encode()).hexdigest(), decoded.hexdigest()))
            sizes, printed, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch([batch["id"], pa.array(sizes, pa.int64()), pa.array(printed, pa.string()), pa.array(decoded, pa.string())],
                                  ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, schema)
