"""Store a tokenized corpus as binary files that a training job can read using only NumPy.

Token ids are replaced by their frequency rank in the corpus, most frequent first, so that most take
a single byte when encoded with ``stream_vbyte``. The output folder contains (all little-endian):

- ``ranking.bin``: the token id for each rank, as 32-bit integers;
- ``*.svb``: ``MAGIC``, a 64-bit document count, one ``INDEX_DTYPE`` record per document, all
  control bytes, then all data bytes;
- ``manifest``: a Parquet table listing those files and the starting token offset of each.

The manifest is written last and lists only files from successful tasks, so orphan files left by
failed or speculative tasks are never read.
"""

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, xxhash64
from tokenizers import AddedToken, Tokenizer

from salesflow.llm import stream_vbyte
from salesflow.llm.ordering import with_start_offset
from salesflow.llm.rows import read_corpus, sanitized_text
from salesflow.llm.words import (
    ID_LIST_TYPE,
    WordCache,
    as_binary_array,
    bounded_slices,
    as_contiguous_bytes,
    sizes_to_offsets,
    cache_per_worker,
)
from salesflow.scratch import materialize, new_scratch_path, short_lived_scratch
from salesflow.storage.files import child_names, make_folder

MAGIC = b"SVBTOK01"
INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("n_tokens", "<i4"), ("n_bytes", "<i4"), ("has_id", "?")]
)

_TOKENS_PER_SLICE = 2**21
_SAMPLES_PER_RANGE = 32
_WORD_SEPARATOR = b"\n"
_TOKENIZED_SCHEMA = "doc_id BIGINT, tie BIGINT, ids BINARY"
_COMPRESSED_SCHEMA = (
    "part INT, doc_id BIGINT, tie BIGINT, n_tokens INT, control BINARY, data BINARY"
)
_MANIFEST_SCHEMA = "file STRING, part INT, n_docs BIGINT, n_tokens BIGINT, n_bytes BIGINT, crc32 BIGINT"


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read them back and return each document's offset and checksum."""
    tokenizer_file = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    folder = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus(spark, data_dir), folder, tokenizer_file, end_id=1, by_word=True
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    by_word: bool = False,
    file_bytes: int = 64 * 2**20,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the documents sorted by ``doc_id``.

    ``folder`` must be new or empty, on a filesystem that executors can access through PyArrow. Set
    ``by_word`` for a tokenizer that discards whitespace, so each distinct word is encoded once.

    A null or empty text encodes to just ``end_id``. Null ids sort first, rows with duplicate ids
    are all written in text hash order, and other columns are ignored. Files roll over after the
    batch that reaches ``file_bytes``, never within a document. Empty input writes no token files.
    """
    spark = docs.sparkSession
    if child_names(spark, folder):
        raise FileExistsError(folder)
    make_folder(spark, folder)
    definition = Path(tokenizer_file).read_bytes()
    vocab_size = (
        max(end_id, *Tokenizer.from_buffer(definition).get_vocab().values()) + 1
    )
    id_type = np.min_scalar_type(vocab_size)
    encoder = cache_per_worker(
        spark, partial(_build_text_encoder, by_word=by_word), definition
    )

    with short_lived_scratch(spark):
        texts = docs.select(
            col("doc_id").cast("long"), xxhash64("text"), sanitized_text()
        )
        tokenize = partial(_tokenize, encoder=encoder, end_id=end_id, id_type=id_type)
        staging_path = new_scratch_path(spark, "ids")
        texts.toDF("doc_id", "tie", "text").mapInArrow(
            tokenize, _TOKENIZED_SCHEMA
        ).write.parquet(staging_path, compression="zstd")
        tokenized = spark.read.parquet(staging_path)

        ids_by_rank = _rank_ids_by_frequency(tokenized, vocab_size, id_type)
        _write_file(f"{folder}/ranking.bin", [ids_by_rank])
        ranks = ids_by_rank.argsort().astype("<u4")
        boundaries = _compute_range_boundaries(tokenized)
        files = materialize(
            tokenized.mapInArrow(
                partial(_compress, ranks=ranks, cuts=boundaries, id_type=id_type),
                _COMPRESSED_SCHEMA,
            )
            .repartitionById(len(boundaries) + 1, "part")
            .sortWithinPartitions("doc_id", "tie")
            .mapInArrow(
                partial(_write_partition, folder=folder, file_bytes=file_bytes),
                _MANIFEST_SCHEMA,
            )
        )
        bucket = expr("part DIV 1024")
        manifest = with_start_offset(
            files, [], bucket, ["part", "file"], col("n_tokens")
        )
        manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian 32-bit
    integers. The job fails if a file does not match its checksum in the manifest.
    """
    ids_by_rank = np.frombuffer(_read_file(f"{folder}/ranking.bin"), "<u4")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            content = _read_file(f"{folder}/{entry['file']}")
            if zlib.crc32(content) != entry["crc32"]:
                raise ValueError(f"{entry['file']} is damaged")
            yield from decode_token_file(content, ids_by_rank, entry["start"])

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest = spark.read.parquet(f"{folder}/manifest").repartition(n_partitions)
    return manifest.mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def decode_token_file(
    content: bytes, ids_by_rank: np.ndarray, start: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of documents from a file that begins at corpus token offset ``start``."""
    if not content.startswith(MAGIC):
        raise ValueError("not a token file")
    n_docs = np.frombuffer(content, "<i8", 1, len(MAGIC))
    index = np.frombuffer(content, INDEX_DTYPE, n_docs[0], len(MAGIC) + n_docs.nbytes)
    payload = np.frombuffer(
        content, np.uint8, offset=len(MAGIC) + n_docs.nbytes + index.nbytes
    )
    counts = index["n_tokens"].astype(np.int64)
    token_offsets = start + sizes_to_offsets(counts)
    control_offsets = sizes_to_offsets(stream_vbyte.control_sizes(counts))
    data_offsets = control_offsets[-1] + sizes_to_offsets(index["n_bytes"])
    for chunk in bounded_slices(counts, _TOKENS_PER_SLICE):
        control, data = (
            payload[offsets[chunk.start] : offsets[chunk.stop]]
            for offsets in (control_offsets, data_offsets)
        )
        ids = ids_by_rank.take(stream_vbyte.decode(control, data, counts[chunk]))
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    index["doc_id"][chunk].copy(), mask=~index["has_id"][chunk]
                ),
                "start": token_offsets[chunk],
                "n_tokens": counts[chunk],
                "ids": as_binary_array(ids, sizes_to_offsets(counts[chunk])),
            }
        )


def _build_text_encoder(
    definition: bytes, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    # Disable tokenizer parallelism, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if not by_word:
        return lambda texts: pa.array(encode(texts.to_pylist()), ID_LIST_TYPE)

    # Encode many words per call, delimited by a separator token that no word contains.
    tokenizer.add_tokens([AddedToken(_WORD_SEPARATOR.decode(), normalized=False)])
    separator_id = tokenizer.token_to_id(_WORD_SEPARATOR.decode())

    def encode_words(words: list[bytes]) -> pa.ListArray:
        chunks = [
            _WORD_SEPARATOR.join([*chunk, b""]).decode() for chunk in batched(words, 64)
        ]
        ids = np.fromiter(chain.from_iterable(encode(chunks)), np.int32)
        end_offsets = np.flatnonzero(ids == separator_id) - np.arange(len(words))
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), ids[ids != separator_id]
        )

    cache = WordCache(encode_words)
    return lambda texts: cache.encode(pc.ascii_split_whitespace(texts))


def _tokenize(
    batches: Iterable[pa.RecordBatch], encoder: Callable, end_id: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches, "text"):
        id_lists = encoder()(batch["text"])
        counts = id_lists.value_lengths().to_numpy()
        ids = np.insert(
            id_lists.flatten().to_numpy().astype(id_type), counts.cumsum(), end_id
        )
        packed_ids = as_binary_array(ids, sizes_to_offsets(counts + 1))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "tie": batch["tie"], "ids": packed_ids}
        )


def _rank_ids_by_frequency(
    tokenized: DataFrame, vocab_size: int, id_type: np.dtype
) -> np.ndarray:
    """Sort all ids by descending frequency, then by id. Collects one row per id to the driver."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in _slice_batches(batches, "ids"):
            counts += np.bincount(
                as_contiguous_bytes(batch["ids"]).view(id_type), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_tokens, "id BIGINT, uses BIGINT"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return np.argsort(-counts, kind="stable").astype("<u4")


def _compute_range_boundaries(tokenized: DataFrame) -> np.ndarray:
    """Return sampled sort keys that split the documents into one range per shuffle partition.

    Spark's built-in range partitioner would compress every document a second time to sample them.
    """
    n_partitions = int(tokenized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_samples = _SAMPLES_PER_RANGE * n_partitions
    sample = tokenized.select("doc_id", "tie").sample(
        n_samples / max(tokenized.count(), n_samples), seed=0
    )
    return np.sort(_sort_keys(sample.toArrow()))[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _sort_keys(docs: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return composite sort keys. The tiebreaker lets rows with the same id span partitions."""
    fields = [docs["doc_id"].is_valid(), docs["doc_id"].fill_null(0), docs["tie"]]
    return np.rec.fromarrays(fields, formats="?,i8,i8")


def _compress(
    batches: Iterable[pa.RecordBatch],
    ranks: np.ndarray,
    cuts: np.ndarray,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches, "ids"):
        counts = pc.binary_length(batch["ids"]).to_numpy() // id_type.itemsize
        ids = as_contiguous_bytes(batch["ids"]).view(id_type)
        control, data = stream_vbyte.encode(ranks.take(ids), counts)
        partition_ids = np.searchsorted(cuts, _sort_keys(batch)).astype(np.int32)
        key_columns = {
            "part": partition_ids,
            "doc_id": batch["doc_id"],
            "tie": batch["tie"],
        }
        yield pa.record_batch(
            key_columns | {"n_tokens": counts, "control": control, "data": data}
        )


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition of compressed documents and yield one manifest row per file."""

    def rebatch_by_file_size() -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(buffered.nbytes for buffered in pending) >= file_bytes:
                yield pa.concat_batches(pending)
                pending = []
        if pending:
            yield pa.concat_batches(pending)

    partition_id = TaskContext.get().partitionId()
    for file_number, docs in enumerate(rebatch_by_file_size()):
        index = np.empty(len(docs), INDEX_DTYPE)
        index["doc_id"], index["has_id"] = (
            docs["doc_id"].fill_null(0),
            docs["doc_id"].is_valid(),
        )
        index["n_tokens"], index["n_bytes"] = docs["n_tokens"], pc.binary_length(
            docs["data"]
        )
        header = MAGIC + len(docs).to_bytes(8, "little") + index.tobytes()
        sections = [
            header,
            as_contiguous_bytes(docs["control"]),
            as_contiguous_bytes(docs["data"]),
        ]
        file_name = f"tokens-{partition_id:06}-{file_number:06}-{uuid.uuid4().hex}.svb"
        yield pa.record_batch(
            {
                "file": [file_name],
                "part": pa.array([partition_id], pa.int32()),
                "n_docs": [len(docs)],
                "n_tokens": [index["n_tokens"].sum(dtype=np.int64)],
                "n_bytes": [sum(map(len, sections))],
                "crc32": [_write_file(f"{folder}/{file_name}", sections)],
            }
        )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[chunk] for chunk in bounded_slices(pc.binary_length(batch[column]))
        )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and path."""
    path = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:(//)?", "", path))
    return FileSystem.from_uri(path if "://" in path else os.path.abspath(path))


def _write_file(path: str, sections: Iterable[bytes | np.ndarray]) -> int:
    """Write the sections in order and return the file's CRC-32 checksum."""
    fs, fs_path = _resolve_filesystem(path)
    checksum = 0
    with fs.open_output_stream(fs_path) as file:
        for section in sections:
            file.write(section)
            checksum = zlib.crc32(section, checksum)
    return checksum


def _read_file(path: str) -> bytes:
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_input_stream(fs_path) as file:
        return file.read()
