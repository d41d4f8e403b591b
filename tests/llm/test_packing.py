"""Tests for sequence packing: parity with the reference tokenizer and lossless round trips."""

import os
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import queries, tokens
from quayside.llm.packing import (
    PackingSettings,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from quayside.llm.packing_plan import (
    enumerate_exact_packings,
    plan_patterns,
    solve_repeat_counts,
)
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.texts import (
    make_documents_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

EDGE_CASE_STRINGS = [
    *"aJÉßİΣж.,!'s1 \n\t\x1c\x85\xa0́̌漢😀\0",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(queries.load_word_vocabulary().path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def ids_in(content):
    return np.frombuffer(content, "<u4").tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(plain_ids, texts):
    encoded = queries.load_word_vocabulary().encode(
        pa.array([text.encode() for text in texts])
    )
    assert list(map(ids_in, encoded)) == list(map(plain_ids, texts))


def test_latin_and_cyrillic_letters_before_punctuation_match_reference(plain_ids):
    texts = [f"{chr(code_point)}." for code_point in range(0x41, 0x500)]
    encoded = queries.load_word_vocabulary().encode(
        pa.array([text.encode() for text in texts])
    )
    assert list(map(ids_in, encoded)) == list(map(plain_ids, texts))


def test_word_cache_eviction_preserves_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 5_000)
    monkeypatch.setattr(tokens, "MAX_MEMORY_CHUNKS", 2)
    for text in (random_text(seed % 4, 60) for seed in range(12)):
        [encoded] = queries.load_word_vocabulary().encode(pa.array([text.encode()]))
        assert ids_in(encoded) == plain_ids(text)


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = replace(queries.load_word_vocabulary(), path=path)
    texts = pa.array([b"Two words"])
    with pytest.raises(ValueError, match="word by word"):
        vocabulary.encode(texts)
    [encoded] = replace(vocabulary, by_word=False).encode(texts)
    assert ids_in(encoded) == [*Tokenizer.from_file(path).encode("Two words").ids, 2]


def test_repeat_counts_are_optimal():
    histogram = np.append(0, np.random.default_rng(1).integers(1000, size=40))
    combinations = enumerate_exact_packings(40)
    weights = np.linspace(0, 1, 41)
    matrix = (
        np.array([np.bincount(lengths, minlength=41) for lengths in combinations])
        * weights
    )
    repeats = solve_repeat_counts(combinations, histogram)
    gradient = matrix @ (repeats @ matrix - weights * histogram)
    assert repeats.min() >= 0 and gradient.min() > -1e-3
    assert np.abs(gradient[repeats > 0]).max() < 1e-3


def test_solver_outperforms_greedy_packing():
    histogram = np.zeros(17, np.int64)
    histogram[[7, 5, 4]] = 10**9
    assert plan_patterns(histogram) == [((7, 5, 4), 10**9)]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=24),
    st.integers(1, 24),
)
def test_patterns_cover_each_chunk_exactly_once(counts, max_units):
    packed_counts = Counter()
    for lengths, count in plan_patterns(np.array([0, *counts]), max_units):
        assert count > 0 and sum(lengths) <= len(counts)
        for length in lengths:
            packed_counts[length] += count
    assert packed_counts == Counter(dict(enumerate(counts, start=1)))


@pytest.mark.parametrize("longest", [1, 12, 150])
def test_short_chunks_pack_with_minimal_padding(longest):
    histogram = np.zeros(4097, np.int64)
    histogram[1 : longest + 1] = 10**7
    num_sequences = sum(count for _, count in plan_patterns(histogram))
    assert histogram @ np.arange(4097) / (4096 * num_sequences) > 0.999


def test_packs_sample_documents_losslessly_with_minimal_padding(
    spark, sample_dir, plain_ids
):
    ids_by_doc = {
        doc_id: plain_ids(text)
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    chunks = collect_rows(queries.sequence_packing(spark, sample_dir))
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in sorted(chunks):
        assert (start, doc_tokens) == (doc_lengths[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4")
        )
        doc_lengths[doc_id] += length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for sequence_id, offset, length in sorted(
        (*chunk[5:], chunk[2]) for chunk in chunks
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 4096
    )
    assert sequence_lengths.total() / (4096 * len(sequence_lengths)) > 0.99


@pytest.mark.parametrize("max_units", [32, 7])
def test_edge_case_rows_round_trip_through_packing(
    spark, as_if_large, plain_ids, max_units
):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "a " * 31),
        (3, "a " * 31),
        (4, random_text(1, 5_000)),
    ]
    rows += [(i, random_text(i, i % 9)) for i in range(5, 60)]
    config = PackingSettings(window=32, max_units=max_units)
    chunks_df = chunk_documents(
        make_documents_df(spark, rows, "ids", "length"),
        queries.load_word_vocabulary(),
        config,
    )
    sequences = collect_rows(
        assemble_sequences(pack_chunks(chunks_df, config), config, padding_id=9)
    )
    actual = []
    for _, num_tokens, padding, doc_ids, starts, lengths, content in sequences:
        token_ids = ids_in(content)
        assert len(token_ids) == (num_tokens if num_tokens.bit_count() == 1 else 32)
        assert token_ids[num_tokens:] == [9] * padding
        for doc_id, start, end, length in zip(
            doc_ids, starts, np.cumsum(lengths), lengths
        ):
            actual += [
                (doc_id, start + i, token_id)
                for i, token_id in enumerate(token_ids[end - length : end])
            ]
    assert Counter(actual) == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(plain_ids(text))
    )


def test_pack_chunks_depends_only_on_length_column(spark):
    config = PackingSettings(window=8)
    chunks_df = with_conflicting_columns(
        make_df(spark, [(4,), (4,)], "length long"), "units", "rank", "offset", "_piece"
    )
    packed_df = pack_chunks(chunks_df, config).select(
        "sequence_id", "offset", "units", "_piece"
    )
    assert sorted(collect_rows(packed_df)) == [
        (0, 0, "extra", "extra"),
        (0, 4, "extra", "extra"),
    ]
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(make_df(spark, [(0,), (9,), (None,)], "length long"), config)


def test_handles_empty_input(spark):
    chunks_df = chunk_documents(
        make_documents_df(spark, []), queries.load_word_vocabulary()
    )
    assert assemble_sequences(pack_chunks(chunks_df)).isEmpty()


def test_limits_arrow_batch_size_for_long_texts(spark):
    def measure_batches(batches):
        yield pa.record_batch({"size": [batch.nbytes for batch in batches]})

    input_df = spark.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 4000) AS text"
    )
    # Simulate a session created outside the library.
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    chunk_documents(input_df, queries.load_word_vocabulary())
    batch_sizes = [
        size
        for (size,) in collect_rows(input_df.mapInArrow(measure_batches, "size long"))
    ]
    assert sum(batch_sizes) > 40_000_000
    assert max(batch_sizes) < 5_000_000
