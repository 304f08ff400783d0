"""Near-duplicate documents: a similarity join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Shingles are ordered by their hash.  Of two linked documents only a
known part of each set can be missing from the other, so the first shingles of
both, their prefixes, must have some in common; and the longer the prefixes,
the more.  The join uses this in rounds:

1. Every document sends a short prefix.  It stays in the race only if as many
   of these shingles occur elsewhere as a link needs.
2. Documents that still have candidates, and so would cost comparisons, send a
   longer prefix and must match correspondingly more of it.
3. The documents left are grouped by the first document that shares a shingle
   of the prefix.  A document that has fewer very common shingles than it must
   share in all does not need those to find its partners, and leaves their groups.
4. Within a group the true similarity of all pairs is computed from whole
   texts.  Large groups are cut into blocks and compared block by block.  A
   task returns a few links that hold its documents together, not all pairs.

All of this is exact: nothing is sampled or capped, and shingles are compared
as 63-bit hashes with a secret key.  Equal sets are one set from the start.  Comparing a group of
near copies takes time with the square of its size, spread over its blocks.

A text that is null or without words has an empty set and links with nothing.  A
text with fewer words than a shingle has its whole sequence as the one shingle.
Rows that repeat an id are documents of their own.  An empty table gives an
empty result.  Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import session, stored, worker_cache
from .components import components
from .shingles import WORDS, Shingler

#: Shares of its shingles that a document must match in each round, beyond the shortest prefix.
SHARES = (10, 30)
#: A shingle that more documents have in their prefixes is a very common one.
COMMON = 32
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 1 << 21


def least_overlap(n, percent: int):
    """How many of its ``n`` shingles a document has in common with any that it links with."""
    return -(-percent * n // 100)


def least_matches(n, percent: int, share: int):
    """How many shingles two linked documents share in their prefixes, seen from one of ``n``."""
    return np.maximum(1, -(-share * least_overlap(n, percent) // 100))


def prefix(shingles: np.ndarray, percent: int, share: int) -> np.ndarray:
    """The first shingles, so many that a linked document has at least ``share``
    percent of all of them among its own first ones; cut to 40 bits, since a
    false match costs a comparison at most."""
    n = len(shingles)
    return (shingles[:n - least_overlap(n, percent) + max(1, -(-share * n // 100))] >> np.uint64(23)).astype(np.int64)


def new_shingler(words: int) -> Callable[[], Shingler]:
    """What the tasks of one run call for their shingler: all have the same new key."""
    key = secrets.token_bytes(16)
    return lambda: worker_cache(f"shingler-{words}-{key.hex()}", lambda: Shingler(words, key))


def shingle_table(docs: DataFrame, id_col: str, text_col: str, shingler: Callable[[], Shingler], percent: int) -> DataFrame:
    """(row, rep, id, n, prefix, text): a number for each row, and that of the
    first row of its batch with the same set, which alone has prefix and text."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        shingles, packer = shingler(), zstandard.ZstdCompressor(level=1)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            first, out = {}, []
            texts = batch["text"].to_pylist()
            for text, s in zip(texts, shingles(texts), strict=True):
                rep = first.setdefault(s.tobytes(), row)
                own = rep == row and len(s)
                out.append((row, rep, len(s), prefix(s, percent, SHARES[0]) if own else None, packer.compress(text.encode()) if own else None))
                row += 1
            rows, reps, sizes, prefixes, packed = zip(*out, strict=True) if out else ((),) * 5
            yield pa.record_batch([pa.array(rows, pa.int64()), pa.array(reps, pa.int64()), batch["id"], pa.array(sizes, pa.int64()),
                                   pa.array(prefixes, pa.list_(pa.int64())), pa.array(packed, pa.binary())],
                                  ["row", "rep", "id", "n", "prefix", "text"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return stored(rows.mapInArrow(run, f"row long, rep long, id {kind}, n long, prefix array<long>, text binary"), "shingles")


def shared_shingles(prefixes: DataFrame) -> DataFrame:
    """(row, hub, common) for each shingle that several prefixes hold: ``hub``
    is the first of their rows.  Reads sorted rows as a stream, so a shingle of
    any frequency takes bounded memory."""

    def groups(token, row):
        starts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
        sizes = np.diff(np.append(starts, len(token)))
        size, hub = np.repeat(sizes, sizes), np.repeat(row[starts], sizes)
        return [(row[size > 1], hub[size > 1], size[size > 1] > COMMON)]

    def run(batches):
        token = row = np.zeros(0, np.int64)  # of a shingle whose end has not come
        hot = None  # or the shingle, if it is very common, and its hub
        for batch in batches:
            token = np.concatenate([token, batch["token"].to_numpy()])
            row = np.concatenate([row, batch["row"].to_numpy()])
            out = []
            if hot:
                k = int(np.searchsorted(token, hot[0], "right"))
                out.append((row[:k], np.full(k, hot[1]), np.ones(k, bool)))
                token, row = token[k:], row[k:]
            if len(token):
                hot, last = None, int(np.searchsorted(token, token[-1], "left"))
                if len(token) - last > COMMON:
                    hot, last = (token[-1], row[last]), len(token)
                if last:
                    out += groups(token[:last], row[:last])
                token, row = token[last:], row[last:]
            if out:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["row", "hub", "common"])
        if len(token):
            yield pa.record_batch([pa.array(x) for x in groups(token, row)[0]], ["row", "hub", "common"])

    tokens = prefixes.select("row", F.explode("prefix").alias("token")).select("token", "row")
    return stored(tokens.repartition("token").sortWithinPartitions("token", "row")
                  .mapInArrow(run, "row long, hub long, common boolean"), "shared-shingles")


def still_possible(shared: DataFrame, sizes: DataFrame, percent: int, share: int) -> DataFrame:
    """(row, all_groups) of the documents that share enough; ``all_groups`` if
    the very common shingles alone might be what a partner shares."""
    overlap = F.ceil(F.col("n") * percent / 100)
    needed = F.greatest(F.lit(1), F.ceil(overlap * share / 100))
    counts = shared.groupBy("row").agg(F.count("*").alias("matches"), F.sum(F.col("common").cast("long")).alias("commons"))
    return (counts.join(sizes.select("row", "n"), "row").where(F.col("matches") >= needed)
            .select("row", (F.col("commons") >= needed).alias("all_groups")))


def linked(sets: list[np.ndarray], percent: int, columns: int = 2048) -> np.ndarray:
    """Whether each pair of sets reaches the similarity, from exact overlaps."""
    n = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), n)
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, place = owner[count[place] > 1], place[count[place] > 1]
    place = np.unique(place, return_inverse=True)[1]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
        a, b = np.searchsorted(place, [at, at + columns])
        part = np.zeros((len(sets), columns), np.float32)
        part[owner[a:b], place[a:b] - at] = 1
        overlap += part @ part.T
    overlap = overlap.astype(np.int64)
    return 100 * overlap >= percent * (n[:, None] + n[None] - overlap)


def roots(links: np.ndarray) -> np.ndarray:
    """For each place the first place it is connected with."""
    label = np.arange(len(links))
    while True:
        lower = np.where(links, label[None], len(label)).min(1)
        lower = np.minimum(lower, label)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def document_links(texts: DataFrame, shared: DataFrame, possible: DataFrame, shingler: Callable[[], Shingler], percent: int) -> DataFrame:
    """(a, b): links that connect the same documents as all true links do."""
    member = (shared.join(possible, "row").where("all_groups or not common").select("row", "hub").distinct())
    member = stored(member.join(texts.select("row", "n"), "row"), "group-members")
    sizes = member.groupBy("hub").agg(F.count("*").alias("docs"), F.sum("n").alias("shingles")).where("docs > 1")
    blocks = F.greatest(F.ceil(F.col("docs") / BLOCK_DOCS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    member = member.join(stored(sizes.select("hub", blocks.alias("blocks")), "group-sizes"), "hub")
    own = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    member = (member.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("row", "hub", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def compare(group: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor()
        group = group.sort_by("row")
        rows = group["row"].to_numpy()
        sets = list(shingler()([unpack.decompress(t).decode() for t in group["text"].to_pylist()]))
        root = roots(linked(sets, percent))
        a, b = rows, rows[root]
        return pa.table([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return (stored(member, "group-blocks").hint("merge").join(texts.select("row", "text"), "row").groupBy("hub", "i", "j")
            .applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = WORDS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) of every row: the size of its set and the
    smallest id that it reaches over links of at least ``percent`` similarity."""
    session(docs.sparkSession)
    shingler = new_shingler(words)
    table = shingle_table(docs, id_col, text_col, shingler, percent)
    texts = table.where("prefix is not null").select("row", "n", "text")
    shared = shared_shingles(table.where("prefix is not null"))
    possible = stored(still_possible(shared, table, percent, SHARES[0]), "possible")
    for share in SHARES[1:]:
        # Both sides grow with the corpus, so they are merged at every size.
        texts = stored(texts.join(possible.select("row").hint("merge"), "row"), "possible-texts")

        def longer(batches, share=share):
            unpack = zstandard.ZstdDecompressor()
            for batch in batches:
                sets = shingler()([unpack.decompress(t).decode() for t in batch["text"].to_pylist()])
                yield pa.record_batch([batch["row"], pa.array([prefix(s, percent, share) for s in sets], pa.list_(pa.int64()))], ["row", "prefix"])

        shared = shared_shingles(texts.select("row", "text").mapInArrow(longer, "row long, prefix array<long>"))
        possible = stored(still_possible(shared, texts, percent, share), "possible")
    label = stored(components(document_links(texts, shared, possible, shingler, percent)), "components")
    rows = table.select("rep", "id", F.col("n").alias("n_shingles")).join(label, F.col("rep") == F.col("node"), "left")
    # An empty set links with nothing: such a row has no component but its own.
    rows = stored(rows.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "rep")).alias("root")), "document-roots")
    first = stored(rows.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id")), "first-ids")
    return rows.join(first, "root", "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def keep_one(docs: DataFrame, percent: int = 80, words: int = WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest
    id, with all its columns.  Rows without an id come last.  Where an id
    repeats, each row is judged by its own text; of rows that repeat id and text
    any one stays.  Rows with an empty set all stay."""
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("key")
    found = near_duplicates(docs.select(key, F.col(text_col).alias("text")), percent, words, "key", "text")
    first = (F.col("id") == F.col("component_id")).alias("first")
    marked = stored(found.where("n_shingles > 0").groupBy(F.col("id").alias("key"), first).count()
                    .where("not first or count > 1").select("key", "first"), "marked-documents")
    rows = docs.select(F.struct("*").alias("row"), key)
    kept = rows.join(marked, "key", "left_anti").select("row.*")
    repeated = marked.where("first")
    if repeated.isEmpty():
        return kept
    return kept.union(rows.join(repeated, "key", "left_semi").dropDuplicates(["key"]).select("row.*"))
