"""Test BPE encoding and token counts against the reference tokenizer libraries."""

import base64
import hashlib
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from linkrank.llm import bpe, queries, token_counts
from linkrank.llm.perfect_hash import PerfectHash
from linkrank.llm.tables import get_tokenizer_path
from linkrank.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import (
    column,
    connect_corpus_database,
    document_table,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import table

_EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\0\x1c\x85\xa0\u2003\u3000\u0301▁'.!1٣aéΣß東😀",
    "  ",
    "'s",
    "'ll",
    " the",
]
_EDGE_CASE_FRAGMENTS += [*'"),/:;?、。！，？', "b.", "東。"]
_SPECIAL_TOKENS = ["<|endoftext|>", "<|startoftext|>", "<s>", "</s>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS + _SPECIAL_TOKENS)).map("".join),
    min_size=1,
)
EDGE_CASE_TEXTS = [
    None,
    "",
    generate_prose(0, 2000) * 200,
    "a" * 50_000,
    "tie tie",
    "tie tie",
]


@cache
def own_bpe():
    return bpe.ByteLevelBpe.from_file(get_tokenizer_path(queries.BPE_RANKS))


@cache
def library_bpe():
    lines = map(
        bytes.split,
        Path(get_tokenizer_path(queries.BPE_RANKS)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding_kwargs = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("plain", **encoding_kwargs).encode_ordinary


@cache
def counter(file_name):
    return TokenCounter(get_tokenizer_path(file_name))


@cache
def library_encoder(file_name):
    if file_name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(file_name)).encode
    tokenizer = Tokenizer.from_file(get_tokenizer_path(file_name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("size", [1, 2, 7, 5000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    keys = [b"%d" % n for n in random.Random(size).sample(range(10**9), size)]
    perfect_hash = PerfectHash(pa.array(keys))
    assert sorted(perfect_hash.find(pa.array(keys))) == list(range(size))
    assert set(perfect_hash.find(pa.array([key + b"x" for key in keys]))) == {-1}


def test_merge_prefers_lowest_rank_then_leftmost_pair():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    tokenizer = bpe.ByteLevelBpe({**single_bytes, b"bc": 256, b"ab": 257, b"aa": 258})
    assert tokenizer.merge(b"abc") == [ord("a"), 256]
    assert tokenizer.merge(b"aaa") == [258, ord("a")]


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_bpe_matches_tiktoken_and_round_trips(texts):
    ids = own_bpe().encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library_bpe(), texts))
    assert own_bpe().decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.text("ab", min_size=1, max_size=200),
    st.integers(1, 12),
)
def test_windowed_merge_matches_full_merge_for_any_vocabulary(
    tokens, pre_token, window_bytes
):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    tokenizer = bpe.ByteLevelBpe({token: rank for rank, token in enumerate(vocabulary)})
    windowed_ids = tokenizer.merge_in_windows(pre_token.encode(), window_bytes)
    assert list(windowed_ids) == tokenizer.merge(pre_token.encode())


def test_last_byte_can_invalidate_merges_in_all_earlier_windows():
    pre_token = bytes(range(101))
    descending_pair_ranks = {
        pre_token[start : start + 2]: 400 - start for start in range(100)
    }
    tokenizer = bpe.ByteLevelBpe(
        {bytes([byte]): byte for byte in range(256)} | descending_pair_ranks
    )
    assert list(tokenizer.merge_in_windows(pre_token, 20)) == [0, *range(399, 300, -2)]


def test_long_texts_without_spaces_are_encoded_in_bounded_windows(monkeypatch):
    tokenizer, input_sizes = own_bpe(), []
    original_merge = tokenizer.merge
    monkeypatch.setattr(bpe, "PRE_TOKENS_AT_ONCE", 100)
    monkeypatch.setattr(
        bpe.ByteLevelBpe,
        "merge",
        lambda _, x: input_sizes.append(len(x)) or original_merge(x),
    )
    dna_sequence = "".join(random.Random(0).choices("acgt", k=30_000))
    for text in (
        dna_sequence,
        "東京都" * 3000,
        "=" * 20_001,
        " " * 20_001,
        "it's,1;" * 1000,
    ):
        assert tokenizer.encode(pa.array([text])).to_pylist() == [library_bpe()(text)]
    assert max(input_sizes) < 2 * bpe.WINDOW_BYTES


def test_bpe_round_trips_edge_case_rows(spark):
    df = with_conflicting_columns(
        document_table(spark, EDGE_CASE_TEXTS), "token_ids", "decoded"
    )
    result = (
        bpe.decode(bpe.encode(df, own_bpe()), own_bpe()).toArrow().sort_by("doc_id")
    )
    assert result["token_ids"].to_pylist() == [
        library_bpe()(text or "") for text in EDGE_CASE_TEXTS
    ]
    assert result["decoded"].to_pylist() == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]
    assert bpe.round_trip(document_table(spark, []), own_bpe()).collect() == []


def test_unknown_ids_decode_to_null(spark):
    token_id_lists = [None, [None], [-1], [10**6], [], library_bpe()("ok")]
    df = table(spark, enumerate(token_id_lists), "doc_id BIGINT, token_ids ARRAY<INT>")
    assert column(bpe.decode(df, own_bpe()), "decoded") == [None] * 4 + [b"", b"ok"]


def test_bpe_round_trips_query_matches_reference_digests(spark, medium_data):
    texts = dict(
        connect_corpus_database(medium_data)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    rows = queries.bpe_round_trips(spark, medium_data).collect()
    assert len(rows) == len(texts)
    for doc_id, n_tokens, *digests in rows:
        ids = np.array(library_bpe()(texts[doc_id]), "<u4")
        assert n_tokens == len(ids)
        assert digests == [
            hashlib.sha256(x).hexdigest() for x in (ids, texts[doc_id].encode())
        ]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
@settings(deadline=None, database=None, max_examples=300)
@given(texts=TEXTS)
def test_splitting_preserves_token_counts(name, texts):
    assert counter(name).split
    counts = counter(name).count(pa.array(texts))["n_tokens"]
    assert counts.tolist() == [len(library_encoder(name)(text)) for text in texts]


def test_text_is_not_split_when_tokens_can_span_whitespace(tmp_path):
    path = str(tmp_path / "whole.json")
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(path)
    assert TokenCounter(path).count(pa.array(["all one token", ""]))["n_tokens"] == [
        1,
        0,
    ]


@pytest.mark.parametrize("unit", ["word\n", '{"key":12},', "今天天气很好。"])
def test_long_texts_without_spaces_are_counted_in_short_segments(unit, monkeypatch):
    name = queries.COUNTING_TOKENIZER
    segment_sizes = [0]
    original_lengths = counter(name)._lengths
    monkeypatch.setattr(token_counts, "SEGMENTS_AT_ONCE", 999)
    monkeypatch.setattr(
        TokenCounter,
        "_lengths",
        lambda _, segments: segment_sizes.extend(map(len, segments))
        or original_lengths(segments),
    )
    counts = counter(name).count(pa.array([unit * 5000]))["n_tokens"]
    assert counts.tolist() == [len(library_encoder(name)(unit * 5000))]
    assert max(segment_sizes) <= len(unit.encode())


@pytest.mark.parametrize(
    "pre_tokenizer, added",
    [
        (pre_tokenizers.WhitespaceSplit(), []),
        (pre_tokenizers.Whitespace(), ["tool.call"]),
    ],
)
def test_tokens_that_span_punctuation_are_not_split(pre_tokenizer, added, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    path = tmp_path / "words.json"
    tokenizer.pre_tokenizer = pre_tokenizer
    tokenizer.add_tokens(added)
    tokenizer.save(str(path))
    token_counter = TokenCounter(str(path))
    assert token_counter.split
    assert token_counter.count(pa.array(["one tool.call"]))["n_tokens"].tolist() == [2]


def test_count_tokens_handles_edge_case_rows(spark):
    name = queries.COUNTING_TOKENIZER
    counts_df = count_tokens(
        with_conflicting_columns(document_table(spark, EDGE_CASE_TEXTS), "N_TOKENS"),
        counter(name),
    )
    expected = [
        (len(text or ""), len(library_encoder(name)(text or "")))
        for text in EDGE_CASE_TEXTS
    ]
    rows = sorted(counts_df.select("doc_id", "n_bytes", "n_tokens").collect())
    assert [row[1:] for row in rows] == expected
    assert count_tokens(document_table(spark, []), counter(name)).collect() == []


def test_document_token_counts_query_matches_reference_tokenizer(spark, small_data):
    encode = library_encoder(queries.COUNTING_TOKENIZER)
    documents = (
        connect_corpus_database(small_data)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    expected = [
        (doc_id, len(text.encode()), len(encode(text)), len(encode(text)) > 2048)
        for doc_id, text in documents
    ]
    assert sorted(queries.document_token_counts(spark, small_data).collect()) == sorted(
        expected
    )
