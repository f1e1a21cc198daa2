"""SentencePiece encoding and decoding for DataFrames, built on the ``transducer`` module."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from salesflow.llm.rows import evaluate_once, pack_row, read_corpus, unpack_row
from salesflow.llm.transducer import TEXT_START, PieceTransducer
from salesflow.llm.words import (
    WordCache,
    as_binary_array,
    bounded_slices,
    as_contiguous_bytes,
    sizes_to_offsets,
    cache_per_worker,
)

# Limit the slice size: encoding and decoding allocate arrays many times larger than the input.
_SLICE_BYTES = 2 * 2**20


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report whether the result matches the original."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return encode_pieces(docs, get_default_model_path(tokenizer_dir)).drop("text")


def get_default_model_path(tokenizer_dir: str | None = None) -> Path:
    """Return the path of the 32,000-piece BPE model, under ``TOKENIZER_DIR`` by default."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Tokenize ``text``, adding ``ids`` (matching the SentencePiece library) and ``n_tokens``.

    The ids are decoded in the same pass, and ``round_trip`` reports whether that reproduces the
    text exactly; it is false if the model normalises a character or has no piece for it. Null text
    gives null ids, and empty text an empty array. Runtime is linear in text length, with or without
    spaces. Ties between equal-cost paths go to the one with the longer last piece. Rows are encoded
    independently, so duplicates get identical results.
    """
    model = Path(model_file).read_bytes()
    transducer = PieceTransducer(model)
    get_cache = cache_per_worker(docs.sparkSession, _build_word_cache, model)
    decode = _build_decoder(transducer)
    open_ends = transducer.open_ends

    def encode_slice(texts: pa.Array) -> pa.Array:
        ids = get_cache().encode(
            _words(texts.fill_null("").cast(pa.binary()), open_ends)
        )
        ids = pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())
        round_trip = pc.equal(decode(ids), texts).fill_null(True)
        return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in bounded_slices(
                pc.binary_length(texts).fill_null(0), _SLICE_BYTES
            ):
                yield encode_slice(texts[row_slice])
                # Otherwise Arrow's memory pool retains the old buffers each time the cache grows.
                pa.default_memory_pool().release_unused()

    encoded = arrow_udf(encode, "ids ARRAY<INT>, round_trip BOOLEAN")(
        make_valid_utf8("text")
    )
    tokenized = pack_row(docs, encoded=evaluate_once(encoded)).selectExpr(
        "row", "encoded.*", "bigint(array_size(encoded.ids)) AS n_tokens"
    )
    return unpack_row(tokenized, "ids", "n_tokens", "round_trip")


def decode_pieces(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column.

    The result is the original text as normalised by the model; a literal space marker decodes to a
    space. A null array gives null. Control ids are skipped, while null ids, unknown ids and invalid
    UTF-8 bytes decode to U+FFFD.
    """
    decode_slice = _build_decoder(PieceTransducer(Path(model_file).read_bytes()))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            sizes = id_lists.value_lengths().fill_null(0)
            yield from (
                decode_slice(id_lists[row_slice]) for row_slice in bounded_slices(sizes)
            )

    return unpack_row(
        pack_row(df, decoded=arrow_udf(decode, "string")("ids")), "decoded"
    )


def _build_decoder(transducer: PieceTransducer) -> Callable[[pa.ListArray], pa.Array]:
    invalid_id = len(transducer.surfaces)
    dummy_prefix = b" " * transducer.adds_space
    surfaces = pa.array([*transducer.surfaces, "\ufffd".encode()], pa.binary())

    def decode(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(invalid_id).to_numpy()
        pieces = surfaces.take(
            np.where((ids < 0) | (ids > invalid_id), invalid_id, ids)
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces), b""
        ).to_pylist()
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace") for text in joined
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))

    return decode


def _build_word_cache(model: bytes) -> WordCache:
    transducer = PieceTransducer(model)
    return WordCache(lambda words: [transducer.encode(word) for word in words])


def _words(texts: pa.Array, open_ends: set[int]) -> pa.ListArray:
    """Split texts before each run of spaces, where every lexicon path is in the start state."""
    prefixed = pc.binary_join_element_wise(TEXT_START, texts, b"")
    content = as_contiguous_bytes(prefixed)
    text_offsets = sizes_to_offsets(pc.binary_length(prefixed))
    ends_word = ~np.isin(np.arange(256), list(open_ends))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (content[1:] == ord(" ")) & ends_word[content[:-1]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = as_binary_array(content, word_offsets)
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)
