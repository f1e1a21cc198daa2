"""Test Stream VByte encoding and the token file write/read round trip."""

import os
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesflow.llm import stream_vbyte
from salesflow.llm.token_files import (
    read_token_files,
    token_id_files,
    write_token_files,
)
from salesflow.llm.words import WordCache, as_contiguous_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_skewed_id_documents,
    make_documents,
    generate_text,
    get_test_data_dir,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_dicts, settings


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(texts, tokenizer_path):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def test_encoding_matches_hand_computed_bytes():
    control, data = stream_vbyte.encode(
        np.array([1, 256, 65_536, 2**24, 5]), np.array([5])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes([1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 5])]


@given(st.lists(st.lists(st.integers(0, 2**32 - 1)), min_size=1))
def test_sequences_decode_in_batch_and_individually(sequences):
    counts = np.array(list(map(len, sequences)))
    values = sum(sequences, [])
    control, data = stream_vbyte.encode(np.array(values, np.uint32), counts)
    for selection, expected in [
        (slice(None), values),
        (slice(-1, None), sequences[-1]),
    ]:
        buffers = as_contiguous_bytes(control[selection]), as_contiguous_bytes(
            data[selection]
        )
        assert stream_vbyte.decode(*buffers, counts[selection]).tolist() == expected


def test_word_cache_encodes_correctly_after_eviction():
    cache = WordCache(lambda words: [list(word) for word in words], capacity=200)
    for seed in range(5):
        words = generate_text(seed % 2, 30).split()
        assert cache.encode(pa.array([words, []])).to_pylist() == [
            list("".join(words).encode()),
            [],
        ]


def test_stored_documents(spark):
    ids_by_doc = encode(
        [row["text"] for row in read_stored_rows(name="sf0.001")], get_tokenizer_path()
    )
    offsets = accumulate(map(len, ids_by_doc), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, (offset, ids) in enumerate(zip(offsets, ids_by_doc))
    ]
    assert_rows_equal(token_id_files(spark, get_test_data_dir("sf0.001")), expected)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_order_across_multiple_files(
    spark, tmp_path, name, by_word
):
    rows = [
        (None, "no id"),
        *[(-5, "twice")] * 2,
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 40_000)]),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    output_dir = tmp_path / "token files"
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        write_token_files(
            docs,
            f"file://{output_dir}",
            get_tokenizer_path(name),
            1,
            by_word,
            file_bytes=1,
        )
    assert len(list(output_dir.glob("*.svb"))) > 3
    (output_dir / "tokens-of-a-lost-task.svb").write_bytes(b"made up for the test")

    ids_by_doc = encode([text for _, text in rows], get_tokenizer_path(name))
    stored_rows = collect_dicts(
        read_token_files(spark, str(output_dir)).orderBy("start")
    )
    assert [row["doc_id"] for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [
        np.frombuffer(row["ids"], "<u4").tolist() for row in stored_rows
    ] == ids_by_doc
    assert [row["start"] + row["n_tokens"] for row in stored_rows] == list(
        accumulate(map(len, ids_by_doc))
    )
    token_counts = Counter(token for ids in ids_by_doc for token in ids)
    ranking = np.fromfile(output_dir / "ranking.bin", "<u4")[
        : len(token_counts)
    ].tolist()
    assert ranking == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )


def test_skewed_ids_are_written_by_multiple_tasks(spark, tmp_path):
    write_token_files(
        make_skewed_id_documents(spark),
        str(tmp_path),
        get_tokenizer_path(),
        1,
        by_word=True,
    )
    assert (
        max(
            entry["n_docs"]
            for entry in collect_dicts(spark.read.parquet(f"{tmp_path}/manifest"))
        )
        < 700
    )
    stored_rows = collect_dicts(read_token_files(spark, str(tmp_path)).orderBy("start"))
    non_null_ids = sorted([7] * 1000 + list(range(2, 3000, 3)))
    assert [row["doc_id"] for row in stored_rows] == [None] * 1000 + non_null_ids


def test_rejects_existing_output_and_corrupt_files(spark, tmp_path):
    docs = make_documents(spark, ["some text"])
    write_token_files(docs, str(tmp_path), get_tokenizer_path(), 1)
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), get_tokenizer_path(), 1)
    (token_file,) = tmp_path.glob("*.svb")
    token_file.write_bytes(
        token_file.read_bytes()[:-1] + b"\x7f"
    )  # Deliberately corrupt the last byte.
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    write_token_files(make_documents(spark, []), str(tmp_path), get_tokenizer_path(), 1)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
