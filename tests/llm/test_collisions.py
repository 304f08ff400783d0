"""Texts made so that plain polynomial hashes of them collide: no operator may
take two of them for the same.  The words are made up for the tests."""

import json
import os
import secrets
import subprocess
import sys

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from fleetlens.llm import bpe, exact_dedup, near_duplicates, suffix_dedup, token_codes
from fleetlens.llm.keyed_hash import KeyedHash
from fleetlens.llm.pieces import PATTERN


def twins(length, a="a", b="b"):
    """A Thue-Morse word and its complement.  Modulo 2^64 both have the same
    polynomial hash, whatever its base."""
    bits = [i.bit_count() & 1 for i in range(length)]
    return "".join((a, b)[x] for x in bits), "".join((b, a)[x] for x in bits)


@pytest.mark.parametrize("length", [128, 256, 512, 1024, 2048])
def test_colliding_pieces_get_their_own_ids(length):
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.parse_ranks(bpe.read_ranks()), special_tokens={})
    one, two = twins(length)
    for texts in ([one, two], [f"{one} {two} the {two}", "the", None, two]):
        codec = bpe.Codec(bpe.read_ranks())
        for text in texts:  # the memo keeps what earlier calls have learnt
            assert codec.encoder([text])[0].tolist() == known.encode_ordinary(text or "")
        ids, bounds = bpe.Codec(bpe.read_ranks()).encoder(texts)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [known.encode_ordinary(t or "") for t in texts]


def test_keyed_hashes_equal_those_of_the_interpreter():
    """Python hashes bytes by the same function; its key is 16 zero bytes for seed 0."""
    parts = [b"a" * n for n in range(1, 40)] + ["é words".encode(), b"x" * 512]
    ends = np.cumsum([len(p) for p in parts])
    found = KeyedHash(bytes(16))(np.frombuffer(b"".join(parts), np.uint8), ends - [len(p) for p in parts], ends)
    known = subprocess.run([sys.executable, "-c", f"print([hash(p) for p in {parts!r}])"], env={**os.environ, "PYTHONHASHSEED": "0"}, capture_output=True, text=True, check=True)
    assert sys.hash_info.algorithm == "siphash13" and found.astype(np.int64).tolist() == json.loads(known.stdout.splitlines()[-1])
    long = np.frombuffer(b"y" * 1300, np.uint8)
    assert len({*KeyedHash(b"k" * 16)(long, np.array([0, 0, 1, 0]), np.array([600, 601, 601, 600])).tolist()}) == 2


def test_colliding_words_in_token_files(spark):
    texts = [*twins(256), *twins(1024)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = token_codes.read_codes(token_codes.write_codes(docs)).orderBy("id").collect()
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_codes.TOKENIZER))
    assert [r.n_tokens for r in found] == [len(known.encode(t, add_special_tokens=False).ids) + 1 for t in texts]
    assert len({r.ids_crc32 for r in found}) == len(texts)


def test_colliding_words_do_not_link_documents(spark):
    one, two = twins(1024)
    docs = spark.createDataFrame([(1, one), (2, two), (3, f"{two} "), (4, f"w x y z {one}"), (5, f"w x y z {two}")], "doc_id bigint, text string")
    found = {r.id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {1: 1, 2: 2, 3: 2, 4: 4, 5: 5}


def test_colliding_passages_are_not_repeats(spark):
    one, two = twins(256)
    lead = secrets.token_hex(60)
    docs = spark.createDataFrame([(1, one + lead), (2, two + lead)], "doc_id bigint, text string")
    found = {r.id: len(r.spans) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert found == {1: 0, 2: 0}


def test_a_batch_delivered_again_has_nothing_new(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "A"), (3, "b"), (None, "c")], "doc_id bigint, text string")
    index = exact_dedup.new_index(docs)
    assert sorted((r.text for r in exact_dedup.drop_copies(docs, index).collect())) == ["A", "b", "c"]
    assert exact_dedup.drop_copies(docs, index).count() == 0
    again = exact_dedup.DigestIndex(spark, index.path)  # opened from its folder
    more = docs.union(spark.createDataFrame([(9, "d")], docs.schema))
    assert [r.text for r in exact_dedup.drop_copies(more, again).collect()] == ["d"]
