"""Wavelet matrix tests against NumPy arrays, and token store tests against the tokenizer."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from platterwatch.llm import tokenizing
from platterwatch.llm.token_shards import Shard, TokenStore
from platterwatch.llm.wavelet import WaveletMatrix
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows

EOS_TOKEN_ID = 2
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x1f",
    "\0",
    "'s",
    "'",
    "word",
    "é",
    "42",
    ".",
    "😀",
]
tricky_texts = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=2)
).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = tokenizing.read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return tokenizing.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(tricky_texts, min_size=1, max_size=4))
def test_piecewise_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [encoded.row(i).tolist() for i in range(len(texts))] == expected


def assert_encodings_match(tokenizer, encoder, texts):
    encoded = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [encoded.row(i).tolist() for i in range(len(texts))] == expected


def test_alphabetic_text_skips_pre_tokenization(monkeypatch):
    tokenizer_json = tokenizing.read_tokenizer()
    encoder = tokenizing.Encoder(tokenizer_json)
    monkeypatch.setattr(encoder, "_tokenizer", None)
    code_points = [
        *range(0x80),
        *range(0xC0, 0x180),
        *range(0x3B1, 0x3CA),
        *range(0x410, 0x450),
    ]
    texts = [
        f"{char} the{char} {char}ing {char * 9}"
        for char in filter(str.isalpha, map(chr, code_points))
    ]
    assert_encodings_match(Tokenizer.from_str(tokenizer_json), encoder, texts)


@pytest.mark.parametrize(
    ("token", "merges", "ignore_merges"),
    [("aā", [("a", "ā")], False), ("Ġsea", [], True)],
)
def test_pre_tokenizes_when_model_requires_word_boundaries(
    token, merges, ignore_merges
):
    vocabulary = {
        symbol: n
        for n, symbol in enumerate([*pre_tokenizers.ByteLevel.alphabet(), token])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=ignore_merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert_encodings_match(
        tokenizer, tokenizing.Encoder(tokenizer.to_str()), ["a sea a\x01"]
    )


def test_worker_reuses_encoding_cache_across_tasks(monkeypatch):
    tokenizer_json = tokenizing.read_tokenizer()
    texts = [generate_text(1, 200), "", "it's 42."]
    tokenizing.worker_encoder(tokenizer_json).encode(pa.array(texts))
    monkeypatch.delattr(tokenizing.Encoder, "_encode_pieces")
    encoder = tokenizing.worker_encoder(tokenizing.read_tokenizer())
    assert_encodings_match(Tokenizer.from_str(tokenizer_json), encoder, texts[::-1])


def test_encoder_clears_cache_when_full(encoders, monkeypatch):
    encoder, tokenizer = encoders
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 100)
    for text in (generate_text(1, 200), generate_text(2, 200), "word"):
        assert_encodings_match(tokenizer, encoder, [text])
    assert list(encoder._known) == [b"word"]


@pytest.mark.parametrize(
    ("length", "bound"), [(1, 1), (512, 2), (513, 256), (40_000, 7), (3000, 200_000)]
)
def test_wavelet_matrix_access_count_and_locate_match_numpy(length, bound):
    values = np.random.default_rng(length).integers(bound, size=length)
    matrix = WaveletMatrix.of(values)
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in {*values[:20].tolist(), 0, bound, 1 << 40, -1}:
        assert matrix.locate(value).tolist() == np.flatnonzero(values == value).tolist()
        assert (
            matrix.count(value, length // 3, 600)
            == (values[length // 3 : 600] == value).sum()
        )
    with pytest.raises(IndexError):
        matrix.access([length])


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Return a multi-shard store with edge-case rows, and the ordered (doc_id, tokens) pairs."""
    rows = [(None, "no id"), (-5, None), (0, ""), *[(1, "twice <|endoftext|> #")] * 2]
    rows += [(n, generate_text(n, 40_000 if n == 50 else n)) for n in range(2, 120)]
    tokenizer = Tokenizer.from_str(tokenizing.read_tokenizer())
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, EOS_TOKEN_ID])
        for doc_id, text in rows
    ]
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, "false")
    try:
        path = str(tmp_path_factory.mktemp("tokens") / "store")
        return (
            TokenStore.write(
                documents(spark, rows[::-1]), path, EOS_TOKEN_ID, shard_tokens=1500
            ),
            expected,
        )
    finally:
        spark.conf.unset(coalesce_conf_key)


def test_store_round_trips_documents_in_id_order(written):
    store, expected = written
    start_offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    expected_rows = [
        (doc_id, start, ids) for (doc_id, ids), start in zip(expected, start_offsets)
    ]
    assert_same_rows(store.documents(), expected_rows)
    expected_checksums = [
        (*row, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *row, ids in expected_rows
    ]
    assert_same_rows(store.checksums(), expected_checksums)


def test_store_access_count_and_locate_match_token_stream(written):
    store, expected = written
    stream = [
        (doc_id, offset, token_id)
        for doc_id, ids in expected
        for offset, token_id in enumerate(ids)
    ]
    positions = [*range(0, len(stream), 997), len(stream) - 1]
    assert_same_rows(
        store.access([-1, *positions, len(stream)]),
        [(pos, stream[pos][2]) for pos in positions],
    )
    eos_rows = [
        (pos, doc_id, offset)
        for pos, (doc_id, offset, token_id) in enumerate(stream)
        if token_id == EOS_TOKEN_ID
    ]
    assert_same_rows(store.locate(EOS_TOKEN_ID), eos_rows)
    assert_same_rows(
        store.count([EOS_TOKEN_ID, 50256, 99_999]),
        [(EOS_TOKEN_ID, len(eos_rows)), (50256, 2), (99_999, 0)],
    )


def test_each_shard_is_one_file_that_opens_without_spark(written):
    store, expected = written
    manifest = store.manifest().orderBy("start").collect()
    assert (
        len({shard.file for shard in manifest})
        == len(manifest)
        > len({shard.part for shard in manifest})
        > 1
    )
    shards = [Shard.open(f"{store.path}/shards/{shard.file}") for shard in manifest]
    tokens = np.concatenate([shard.tokens.values() for shard in shards])
    assert tokens.tolist() == [token_id for _, ids in expected for token_id in ids]


def test_empty_table(spark, tmp_path):
    assert (
        TokenStore.write(documents(spark, []), f"{tmp_path}/store", EOS_TOKEN_ID)
        .checksums()
        .isEmpty()
    )
