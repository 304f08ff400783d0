"""Removal of long passages that occur more than once, with sorted suffixes.

Texts are bytes.  Every byte goes that lies in a string of ``length`` bytes
which also starts anywhere else, in another document or the same one.

A full suffix array would hold every position.  Here each string of ``length``
bytes chooses one place within it, its anchor, by its content alone; equal
strings choose alike, so only suffixes at anchors need sorting.  A segment is the
text around an anchor that all strings with this anchor span.

1. Anchors are sorted by their leading bytes, as hashes.  An anchor that occurs
   once is dropped; segments that are equal as a whole, by a digest with a secret
   key, are repeated as a whole.
2. What is left, mostly the two ends of each passage, is range-partitioned by the
   leading bytes of its suffixes with sampled splitters.  Equal leading bytes
   always meet in one partition, so no match crosses a boundary.
3. There the suffixes are sorted, and so are the reversed texts before the
   anchors.  The lengths that neighbours have in common tell which strings are
   equal, to the byte.
4. A passage that very many documents surround differently gives a large group of
   equal leading bytes.  Its strings are counted by 128-bit digests instead, so
   that no task holds the group.

A null text is empty.  Texts shorter than ``length`` keep all bytes.  Of
repeated rows nothing is left if they are long enough: each repeats the other.
An empty table gives an empty result.  Columns other than the id and the text
are ignored.
"""

from __future__ import annotations

import secrets
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import session, stored, worker_cache
from .shingles import _mix

LENGTH = 200
#: Leading bytes by which anchors are compared first.
LEAD = 64
#: Segments with equal leading bytes that one task compares at most; it takes about 5 KB for each.
GROUP = 1024
PLACE = (1 << 28) - 1
BASE = 0xD6E8FEB86659FD93


def powers(n: int, base: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Anchors:
    """Finds the segments of many texts at once."""

    def __init__(self, length: int = LENGTH, key: bytes = b"", lead: int = LEAD, at_once: int = 1 << 21):
        self.length, self.key, self.lead, self.at_once = length, key, lead, at_once
        self.value = _mix(np.arange(1, 257, dtype=np.uint64))
        self.scale = self.unscale = powers(0, 1)

    def _segments(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Text, first start, anchor, last start, hash of the leading bytes and digest of the segment, for each."""
        joined = b"".join(texts)
        data = np.frombuffer(joined, np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        begins = ends - [len(t) for t in texts]
        counts = np.maximum(ends - begins - self.length + 1, 0)
        total = int(counts.sum())
        if not total:
            return tuple(np.zeros(0, np.int64) for _ in range(6))
        if len(data) >= len(self.scale):
            self.scale, self.unscale = (powers(len(data) * 5 // 4, b) for b in (BASE, pow(BASE, -1, 1 << 64)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.value[data] * self.scale[:len(data)], dtype=np.uint64)])
        gram = _mix((sums[self.lead:] - sums[:-self.lead]) * self.unscale[:len(data) - self.lead + 1])
        width = self.length - self.lead + 1
        key = np.full(-(-len(gram) // width) * width, np.iinfo(np.uint64).max)
        key[:len(gram)] = gram & np.uint64(~PLACE & (1 << 64) - 1) | np.arange(len(gram), dtype=np.uint64)
        rows = key.reshape(-1, width)
        before = np.minimum.accumulate(rows, 1).ravel()
        after = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
        starts = np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(total)
        anchor = (np.minimum(after[starts], before[starts + width - 1]) & np.uint64(PLACE)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)]))
        first, last, anchor = starts[new], starts[np.append(new[1:], total) - 1], anchor[new]
        whole = np.frombuffer(b"".join(blake2b(joined[a:b], digest_size=8, key=self.key).digest()
                                       for a, b in zip(first.tolist(), (last + self.length).tolist(), strict=True)), np.int64)
        text = np.searchsorted(ends, first, "right")
        return text, first - begins[text], anchor - begins[text], last - begins[text], (gram[anchor] >> np.uint64(20)).astype(np.int64), whole

    def __call__(self, texts: list[bytes]):
        """For groups of texts: the place of the first and the group's segments."""
        at, fill = 0, 0
        for i, t in enumerate(texts):
            if fill and fill + len(t) > self.at_once:
                yield at, self._segments(texts[at:i])
                at, fill = i, 0
            fill += len(t)
        if at < len(texts):
            yield at, self._segments(texts[at:])


def numbered_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, id, text): a number for each row and its text, compressed."""
    def run(batches):
        packer, row = zstandard.ZstdCompressor(level=1), TaskContext.get().partitionId() << 36
        for batch in batches:
            texts = [packer.compress((t or "").encode()) for t in batch["text"].to_pylist()]
            yield pa.record_batch([pa.array(np.arange(row, row + len(texts))), batch["id"], pa.array(texts, pa.binary())], ["row", "id", "text"])
            row += len(texts)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return stored(rows.mapInArrow(run, f"row long, id {docs.schema[id_col].dataType.simpleString()}, text binary"), "texts")


def _unpack(texts: list[bytes]) -> list[bytes]:
    unpack = zstandard.ZstdDecompressor()
    return [unpack.decompress(t) for t in texts]


def repeated_anchors(texts: DataFrame, length: int) -> DataFrame:
    """(row, place, kind) of anchors that occur more than once.  ``place`` packs
    the first start, and the distances of anchor and last start from it.  Kinds:
    0, the segment as a whole is repeated; 1, it occurs once but shares its
    anchor; 2, one copy of a repeated segment, for others to be compared with."""
    key = secrets.token_bytes(16)

    def find(batches):
        anchors = worker_cache(f"anchors-{length}-{key.hex()}", lambda: Anchors(length, key))
        for batch in batches:
            rows = batch["row"].to_numpy()
            for at, (text, first, anchor, last, lead, whole) in anchors(_unpack(batch["text"].to_pylist())):
                place = first << 16 | (anchor - first) << 8 | last - first
                yield pa.record_batch([pa.array(x) for x in (lead, whole, rows[at + text], place)], ["lead", "whole", "row", "place"])

    found = texts.select("row", "text").mapInArrow(find, "lead long, whole long, row long, place long")
    same_lead = Window.partitionBy("lead")
    order = same_lead.orderBy("whole")
    found = (found.withColumn("before", F.lag("whole").over(order)).withColumn("after", F.lead("whole").over(order))
             .where("before is not null or after is not null")
             .withColumn("mixed", F.min("whole").over(same_lead) != F.max("whole").over(same_lead)))
    repeated = F.coalesce(F.col("before") == F.col("whole"), F.lit(False)) | F.coalesce(F.col("after") == F.col("whole"), F.lit(False))
    first = F.coalesce(F.col("before") != F.col("whole"), F.lit(True))
    kinds = F.array_compact(F.array(F.when(repeated, 0), F.when(F.col("mixed") & first, F.when(repeated, 2).otherwise(1))))
    return stored(found.select("row", "place", F.explode(kinds).alias("kind")), "repeated-anchors")


def segments(texts: DataFrame, anchors: DataFrame, length: int) -> DataFrame:
    """(lead, segment, at, row, first, asked): the text around the anchors to be
    compared, where the anchor lies in it, and whether a result is asked for."""
    packed = F.col("place") * 2 + (F.col("kind") == 1).cast("long")
    places = stored(anchors.where("kind > 0").groupBy("row").agg(F.collect_list(packed).alias("places")), "places")

    def cut(batches):
        for batch in batches:
            out = []
            for row, text, places in zip(batch["row"].to_pylist(), _unpack(batch["text"].to_pylist()), batch["places"].to_pylist(), strict=True):
                for place in places:
                    first, at, last = place >> 17, place >> 9 & 255, place >> 1 & 255
                    own = text[first:first + last + length]
                    out.append((own[at:at + LEAD], own, at, row, first, bool(place & 1)))
            if out:
                yield pa.record_batch([pa.array(x) for x in zip(*out, strict=True)], ["lead", "segment", "at", "row", "first", "asked"])

    # Both sides grow with the corpus, so they are merged at every size.
    return stored(texts.select("row", "text").join(places.hint("merge"), "row")
                  .mapInArrow(cut, "lead binary, segment binary, at long, row long, first long, asked boolean"), "segments")


def _common(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of byte strings (rows) and how many bytes each has in common with the one before it."""
    order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel(), kind="stable")
    differs = rows[order[1:]] != rows[order[:-1]]
    return order, np.concatenate([[0], np.where(differs.any(1), differs.argmax(1), rows.shape[1])])


def equal_strings(parts: list[bytes], at: list[int], length: int) -> np.ndarray:
    """For segments with the same leading bytes: whether the string that starts
    ``o`` bytes before the anchor (row o) of each (column) occurs in another."""
    m, most = len(parts), length - LEAD + 1
    right, left = np.zeros((m, length), np.uint8), np.zeros((m, most), np.uint8)
    for i, (part, k) in enumerate(zip(parts, at, strict=True)):
        data = np.frombuffer(part, np.uint8)
        right[i, :len(part) - k], left[i, :k] = data[k:], data[:k][::-1]
    offsets = np.arange(most)[:, None]
    classes = []
    for rows, needed in ((right, length - offsets), (left, offsets)):
        order, common = _common(rows)
        own = np.empty((most, m), np.int64)
        own[:, order] = np.cumsum(common[None] < needed, 1)
        classes.append(own)
    key = classes[0] * (m + 1) + classes[1]
    sizes, place = np.array([len(p) for p in parts]), np.array(at)
    inside = (offsets <= place) & (place - offsets + length <= sizes)
    key = np.where(inside, key, -1 - np.arange(m))
    order = np.argsort(key, 1, kind="stable")
    ranked = np.take_along_axis(key, order, 1)
    same = ranked[:, 1:] == ranked[:, :-1]
    twice = np.zeros((most, m), bool)
    twice[:, 1:] |= same
    twice[:, :-1] |= same
    out = np.empty_like(twice)
    np.put_along_axis(out, order, twice, 1)
    return out


def counted(parts: DataFrame, length: int) -> DataFrame:
    """(row, span) as from ``compared``, for groups of any size: every string is
    a row of its own, and those that occur once go."""
    start = F.explode(F.sequence(F.lit(0), F.length("segment") - length)).alias("start")
    text = F.substring(F.col("segment"), F.col("start") + 1, F.lit(length))
    strings = (parts.select("row", "first", "asked", "segment", start)
               .select("row", "asked", (F.col("first") + F.col("start")).alias("start"), F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("digest")))
    # Equal strings lie alike around their anchor, so a segment has each of its strings once.
    repeated = strings.groupBy("digest").count().where("count > 1").select("digest")
    return (strings.where("asked").join(repeated.hint("merge"), "digest", "left_semi")
            .select("row", (F.shiftleft("start", 16) + length).alias("span")))


def compared(parts: DataFrame, length: int) -> DataFrame:
    """(row, span) for the strings of single segments that occur elsewhere.
    ``span`` packs where the bytes to remove begin and how many they are."""
    lead = F.xxhash64("lead").alias("group")
    large = stored(parts.groupBy(lead).count().where(F.col("count") > GROUP).select("group"), "large-groups")
    if not large.isEmpty():
        # At most one in GROUP segments has a row in ``large``.
        own, large = parts.withColumn("group", lead), F.broadcast(large)
        rest = own.join(large, "group", "left_anti").select(parts.columns)
        return counted(own.join(large, "group", "left_semi"), length).unionByName(in_groups(rest, length))
    return in_groups(parts, length)


def in_groups(parts: DataFrame, length: int) -> DataFrame:
    """(row, span) as from ``compared``, each group of equal leading bytes at once."""
    def resolve(group):
        if len(group) < 2:
            return
        found = equal_strings([g[1] for g in group], [g[2] for g in group], length)
        for k in np.flatnonzero([g[5] for g in group] & found.any(0)).tolist():
            _, _, at, row, first, _ = group[k]
            starts = first + at - np.flatnonzero(found[:, k])[::-1]
            breaks = np.flatnonzero(np.diff(starts) > 1) + 1
            for run in np.split(starts, breaks):
                yield row, int(run[0]) << 16 | int(run[-1] - run[0]) + length

    def run(batches):
        group, out = [], []
        for batch in batches:
            for item in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group and item[0] != group[0][0]:
                    out += resolve(group)
                    group = []
                group.append(item)
            if out:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], ["row", "span"])
                out = []
        if out := list(resolve(group)):
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], ["row", "span"])

    return parts.repartitionByRange("lead").sortWithinPartitions("lead").mapInArrow(run, "row long, span long")


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, spans, kept) of every row: the runs of bytes removed, as
    (begin, end), and the bytes that stay."""
    if not LEAD <= length <= LEAD + 191:
        raise ValueError(f"length must be from {LEAD} to {LEAD + 191}")
    session(docs.sparkSession)
    texts = numbered_texts(docs, id_col, text_col)
    anchors = repeated_anchors(texts, length)
    whole = (F.col("place").bitwiseAND(F.lit(~0xFFFF)) + F.col("place").bitwiseAND(F.lit(255)) + F.lit(length)).alias("span")
    spans = anchors.where("kind = 0").select("row", whole).unionByName(compared(segments(texts, anchors, length), length))
    spans = stored(spans.groupBy("row").agg(F.collect_list("span").alias("spans")), "spans")

    def remove(batches):
        for batch in batches:
            out = []
            for text, found in zip(_unpack(batch["text"].to_pylist()), batch["spans"].to_pylist(), strict=True):
                if not found:
                    out.append((len(text), [], text))
                    continue
                found = np.sort(np.array(found))
                begin, end = found >> 16, np.maximum.accumulate((found >> 16) + (found & 0xFFFF))
                new = np.concatenate([[True], begin[1:] > end[:-1]])
                begin, end = begin[new].tolist(), end[np.append(new[1:], True)].tolist()
                kept = b"".join(text[a:b] for a, b in zip([0, *end], [*begin, len(text)], strict=True))
                out.append((len(text), [{"begin": a, "end": b} for a, b in zip(begin, end, strict=True)], kept))
            sizes, runs, kept = zip(*out, strict=True) if out else ((), (), ())
            yield pa.record_batch([batch["id"], pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                                   pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, spans array<struct<begin:long,end:long>>, kept binary"
    return texts.join(spans.hint("merge"), "row", "left").select("id", "text", "spans").mapInArrow(remove, schema)
