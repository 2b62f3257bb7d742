from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    get_executed_plan,
    random_words,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillhouse.llm.packing import HarmonicBins, pack_documents
from tillhouse.llm.queries import TOKENIZER, packed_sequences
from tillhouse.llm.token_ids import WordwiseEncoder


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_lengths(chunks: list, capacity: int) -> list[int]:
    """Return the sequence lengths, asserting that each sequence is contiguous from offset 0 and within capacity."""
    end_offsets = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
    assert max(end_offsets.values()) <= capacity
    return list(end_offsets.values())


def test_wordwise_encoding_matches_full_text_encoding(tokenizer_file, ids_of):
    rng = random.Random(3)
    fragments = [
        *"  \n\t\xa0\u3000",
        "  ",
        "'s",
        "'",
        "the",
        "é",
        "漢",
        "12",
        "!?",
        "\0",
        "<|endoftext|>",
    ]
    texts = [
        "skipped",
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)),
    ]
    encoder = WordwiseEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    token_ids, offsets = encoder.encode(pa.array(texts)[1:])
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == [
        ids_of(text) for text in texts[1:]
    ]
    assert encoder.encode(pa.array(["", None]))[1].tolist() == [0, 0, 0]


def test_rejects_tokenizer_that_modifies_text(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        WordwiseEncoder(
            Path(tokenizer_file)
            .with_name("word_bpe_49k.json")
            .read_text(encoding="utf-8")
        )


def test_class_k_sequence_contains_k_chunks_of_same_size_class():
    rng = random.Random(4)
    bins = HarmonicBins(capacity=120, classes=6, slack=120)
    classes_by_sequence = defaultdict(list)
    for length in (rng.randint(21, 120) for _ in range(2000)):
        assert list(bins.cut(length)) == [length]
        classes_by_sequence[bins.place(length)[0]].append(120 // length)
    assert all(len(set(classes)) == 1 for classes in classes_by_sequence.values())
    assert (
        sum(len(classes) != classes[0] for classes in classes_by_sequence.values()) < 6
    )


def test_chunking_limits_unused_slot_capacity():
    bins = HarmonicBins(capacity=1024, classes=12, slack=16)
    assert [list(bins.cut(num_tokens)) for num_tokens in (1, 500, 700, 1024, 2058)] == [
        [1],
        [500],
        [512, 188],
        [1024],
        [1024, 1024, 10],
    ]


def test_chunks_reconstruct_edge_case_documents(spark, tokenizer_file, ids_of):
    rng = random.Random(5)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, " ".join(random_words(rng, 60_000))),
        *[(4, "twice " * 50)] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "start length ids offset sequence_id"
    ).repartition(3, "doc_id")
    chunks = pack_documents(
        docs, tokenizer_file, capacity=64, end_id=7, slack=2
    ).collect()
    sequence_lengths(chunks, 64)
    actual = Counter(
        (chunk.doc_id, chunk.doc_tokens, *token)
        for chunk in chunks
        for token in enumerate(np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start)
    )
    tokenized_docs = ((doc_id, [*ids_of(text), 7]) for doc_id, text in rows)
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_docs
        for token in enumerate(ids)
    )
    assert pack_documents(documents(spark, []), tokenizer_file).collect() == []


def test_packs_stored_documents_efficiently_without_shuffle(spark, medium, ids_of):
    result_df = packed_sequences(spark, medium)
    chunks = result_df.collect()
    token_ids = {
        doc["doc_id"]: np.array([*ids_of(doc["text"]), 0], "<u4")
        for doc in read_parquet_rows(medium, "documents")
    }
    assert all(
        chunk.ids_crc32
        == zlib.crc32(token_ids[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
    lengths = sequence_lengths(chunks, 1024)
    assert (
        sum(map(len, token_ids.values())) == sum(lengths) >= 0.98 * 1024 * len(lengths)
    )
    assert "Exchange" not in get_executed_plan(result_df)
