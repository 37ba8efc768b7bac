import os
import tracemalloc

import pyarrow as pa
import pytest
import tiktoken

from stationlake.llm import bpe
from tests.llm.texts import SCHEMA, documents

# The split pattern as published with the vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_match_the_public_encoder_and_decode_to_the_text(spark, name):
    vocabulary = bpe.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))
    reference = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={}, mergeable_ranks={t: i for i, t in enumerate(vocabulary)})
    rows = documents(200)
    found = bpe.encode_texts(spark.createDataFrame(rows, SCHEMA), vocabulary, remembered=100).collect()
    got = {r["doc_id"]: (bytes(r["ids"]), bytes(r["decoded"])) for r in found}
    for doc, text, *_ in rows:
        ids = reference.encode_ordinary(text or "")
        assert got[doc] == (b"".join(i.to_bytes(4, "little") for i in ids), (text or "").encode())
    assert len(got) == len(rows)


def test_a_merge_that_becomes_possible_early_goes_first():
    """A made-up vocabulary where joining ``a b`` opens a merge of lower rank."""
    vocabulary = [bytes([b]) for b in range(256)] + [b"xab", b"xaba", b"ab", b"xa"]
    replay = bpe.MergeReplay(vocabulary)
    ranks = {t: i for i, t in enumerate(vocabulary)}
    reference = tiktoken.Encoding("own", pat_str=r".+", special_tokens={}, mergeable_ranks=ranks)
    words = ["xabab", "abxabxab", "aabxab", "xaxabaab", "ababab", "xxab"]
    for word, ids in replay.encode(words).items():
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == reference.encode_ordinary(word)


def test_only_a_small_slice_of_the_texts_is_split_at_a_time():
    """1 MB of made-up short words would take over 20 MB as pieces."""
    vocabulary = [bytes([b]) for b in range(256)] + [b" a"]
    text = " a b" * 12_500
    batch = pa.record_batch([pa.array(range(20)), pa.array([text] * 20)], names=["id", "text"])
    tracemalloc.start()
    try:
        rows = sum(out.num_rows for out in bpe.encode_batches([batch], vocabulary))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 20
    assert peak < 16 << 20
