import base64
import os
from functools import cache
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm import bpe, jobs
from tests.helpers import assert_same_rows, make_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_table_rows

EDGE_CASE_INPUTS = [
    "it's  we'LL\n\n x  ",
    "<|endoftext|>",
    "a" * 40_001,
    " " * 999,
    "1234567 ½ \x1c\x85\xa0",
]


@cache
def tokenizers(name=jobs.RANKS_FILE):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.Vocabulary.from_file(path), reference.encode_ordinary


@pytest.mark.parametrize("name", [jobs.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@given(texts=st.lists(st.text() | st.text("ab =-.\n'st0é"), min_size=1, max_size=8))
def test_encode_texts_matches_tiktoken(name, texts):
    vocabulary, reference_encode = tokenizers(name)
    actual = bpe.encode_texts(vocabulary, [text.encode() for text in texts])
    assert actual.to_pylist() == list(map(reference_encode, texts))


@pytest.mark.parametrize("replay_bytes", [1, bpe.REPLAY_BYTES])
def test_edge_case_documents_round_trip(spark, replay_bytes):
    vocabulary, reference_encode = tokenizers()
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_INPUTS, random_text(1, 30_000)]),
        (None, "no id"),
        (4, "a"),
    ]
    encoded_df = bpe.encode(
        documents(spark, rows), vocabulary, replay_bytes=replay_bytes
    )
    assert_same_rows(
        encoded_df.withColumn("restored", bpe.decode("token_ids", vocabulary)),
        [
            (doc_id, reference_encode(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_invalid_utf8_round_trips(spark):
    vocabulary, _ = tokenizers()
    # Synthetic input that is deliberately invalid UTF-8.
    invalid_utf8 = b"caf\xe9 \xff\xfe cut \xe2\x82"
    encoded_df = bpe.encode(
        make_dataframe(spark, "doc_id LONG, text BINARY", [(1, invalid_utf8)]),
        vocabulary,
    )
    assert (
        encoded_df.select(bpe.decode("token_ids", vocabulary)).first()[0]
        == invalid_utf8
    )


def test_decode_returns_null_for_invalid_token_ids(spark):
    vocabulary, _ = tokenizers()
    token_id_lists = [[64], [], None, [64, None], [-1], [10**6]]
    df = make_dataframe(spark, "n INT, ids ARRAY<INT>", list(enumerate(token_id_lists)))
    decoded_df = df.select("n", bpe.decode("ids", vocabulary))
    assert_same_rows(decoded_df, enumerate([b"a", b"", None, None, None, None]))


def test_vocabulary_rejects_invalid_ranks():
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="not a merge"):
        bpe.Vocabulary(byte_ranks | {b"abc": 256})
    with pytest.raises(ValueError, match="single byte"):
        bpe.Vocabulary({b"a": 0})


def test_job_reports_token_id_and_text_digests(spark, small_dir):
    _, reference_encode = tokenizers()

    def build_expected_row(doc_id, text):
        ids = reference_encode(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    assert_same_rows(
        jobs.token_round_trip(spark, small_dir),
        [build_expected_row(*row) for row in rows],
    )
