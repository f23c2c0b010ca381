"""On-disk storage for token ids, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, and whole-file compression prevents random access.
A dictionary trained on the corpus keeps each document small and retrievable in a single read.
A store is a folder containing:

- ``dictionary.zstd``: the dictionary;
- ``data/*.bin``: ``MAGIC``, the dictionary's SHA-256, then one frame per document, sorted by id.
  Frames hold little-endian token ids of two bytes, or four if the vocabulary requires it;
- ``index/``: a Parquet table with ``INDEX_SCHEMA`` that records the location of each frame;
- ``manifest.json``: the hashes, the token id width, the totals and whether the dictionary was
  trained. It is written last.

Tasks write uniquely named data files through PyArrow. Only files referenced by the index are
read, so partial output from a lost executor is ignored.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, xxhash64

from cardsignal.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    rebatch_by_bytes,
    find_run_bounds,
)
from cardsignal.llm.corpus import select_texts
from cardsignal.llm.intermediates import IntermediateStore
from cardsignal.llm.tokenizing import Encoder, get_encoder, broadcast_tokenizer
from cardsignal.operators.lookup import Lookup
from cardsignal.session import SHUFFLE_PARTITIONS_KEY, create_small_df
from cardsignal.sources import files

MAGIC = b"TOKENZD1"
INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, file string, offset bigint, size bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Maximum size of a text chunk used to train the dictionary.
SAMPLE_BYTES = 16 << 10
# Training needs several samples, totalling several times the minimum dictionary size.
MIN_SAMPLES = 16
MIN_DICTIONARY_BYTES = 256
SAMPLED_PER_DICTIONARY_BYTE = 4

TOKENS_PER_READ = 1 << 20
TOKENS_PER_TASK = 1 << 26


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    dictionary_bytes: int = 110 << 10,
    max_samples: int = 2000,
    level: int = 3,
) -> dict:
    """Write each text's token ids, followed by ``end_id``, to a new store and return its manifest.

    The dictionary is trained on at most ``max_samples`` chunks, sampled by ``doc_id`` hash from
    documents of any length, and shrinks if the sample is small. Less than a kilobyte of token ids
    is too little to train on; the raw sample is then used as the dictionary, and
    ``dictionary_trained`` is false.

    A null or empty text is stored as just ``end_id``. Rows with the same id are all stored, sorted
    by text. Rows with a null id are dropped, other columns are ignored, and empty input gives an
    empty store.
    """
    spark = docs.sparkSession
    if dictionary_bytes < MIN_DICTIONARY_BYTES:
        raise ValueError(f"dictionary_bytes must be at least {MIN_DICTIONARY_BYTES}")
    if files.entries(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    uri = _resolve_uri(spark, folder)
    texts = select_texts(docs, "binary")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    encoder = get_encoder(tokenizer)
    id_type = (
        "<u2"
        if max(end_id, *encoder.tokenizer.get_vocab().values()) < 1 << 16
        else "<u4"
    )
    samples = _encode_texts(
        encoder, _sample_chunks(texts, max_samples), end_id, id_type
    )
    dictionary, is_trained = _train_dictionary(samples, dictionary_bytes, level)
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(f"{root}/data")
    with fs.open_output_stream(f"{root}/dictionary.zstd", compression=None) as stream:
        stream.write(dictionary)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_file(
            rebatch_by_bytes(batches),
            uri,
            tokenizer,
            end_id,
            id_type,
            dictionary,
            level,
        )

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with IntermediateStore() as store:
        totals = _write_index(
            store.table(sorted_texts.mapInArrow(write_partition, INDEX_SCHEMA)), folder
        )
    manifest = {
        "format": MAGIC.decode(),
        "id_type": id_type,
        "end_id": end_id,
        "tokenizer_sha256": hashlib.sha256(
            tokenizer.value["definition"].encode()
        ).hexdigest(),
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "dictionary_trained": is_trained,
        **totals,
    }
    files.commit_json(spark, f"{folder}/manifest.json", manifest)
    return manifest


def read_token_store(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read a store as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32).

    ``start`` is the total token count of all preceding documents. ``where`` is an optional filter
    on the index; only matching frames are read. Raises an error if the store is incomplete, the
    dictionary does not match the data files, or a frame is corrupt.
    """
    if not files.exists(spark, f"{folder}/manifest.json"):
        raise FileNotFoundError(f"{folder} holds no finished token store")
    manifest = files.read_json(spark, f"{folder}/manifest.json")
    uri = _resolve_uri(spark, folder)
    fs, root = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{root}/dictionary.zstd") as stream:
        dictionary = stream.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {folder} is not the one that its manifest names"
        )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in batches:
            yield from _read_frames(entries, uri, manifest["id_type"], dictionary)

    index = spark.read.schema(INDEX_SCHEMA).parquet(
        files.escape_glob(f"{folder}/index")
    )
    if where is not None:
        index = index.filter(where)
    # Index entries are much smaller than their frames, so size the partitions by token count.
    n_partitions = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
        manifest["n_tokens"] // TOKENS_PER_TASK,
    )
    sorted_index = index.repartitionByRange(n_partitions, "start").sortWithinPartitions(
        "start"
    )
    return sorted_index.mapInArrow(read_partition, DOCUMENT_SCHEMA)


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI in the form PyArrow expects."""
    fs, path = files.resolve_hadoop_path(spark, folder)
    return re.sub(r"^s3[an]:", "s3:", fs.makeQualified(path).toUri().toASCIIString())


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _encode_texts(
    encoder: Encoder, texts: pa.Array, end_id: int, id_type: str
) -> list[np.ndarray]:
    ids, bounds = encoder.encode(texts, end_id)
    return np.split(ids.astype(id_type), bounds[1:-1])


def _sample_chunks(texts: DataFrame, max_samples: int) -> pa.ChunkedArray:
    """Sample texts by id hash, then take their chunks round-robin from pseudorandom offsets."""
    doc_hash = xxhash64("doc_id")
    smallest_hashes = (
        texts.select(doc_hash.alias("draw")).orderBy("draw").limit(max_samples)
    )
    is_sampled = doc_hash <= lit(smallest_hashes.agg(F.max("draw")).first()[0])
    starts_sql = f"sequence(1, greatest(length(text), 1), {SAMPLE_BYTES})"
    chunks_sql = f"posexplode(transform({starts_sql}, at -> substring(text, at, {SAMPLE_BYTES})))"
    chunks = texts.filter(is_sampled).select(
        doc_hash.alias("draw"),
        expr(f"size({starts_sql}) AS n"),
        expr(f"{chunks_sql} AS (number, chunk)"),
    )
    interleaved = chunks.orderBy(expr("(number + pmod(draw, n)) % n"), "draw", "chunk")
    return interleaved.limit(max_samples).toArrow()["chunk"]


def _train_dictionary(
    samples: list[np.ndarray], size: int, level: int
) -> tuple[bytes, bool]:
    """Return ``(dictionary, is_trained)``, falling back to the raw samples with a zeroed header."""
    size = min(
        size, sum(sample.nbytes for sample in samples) // SAMPLED_PER_DICTIONARY_BYTE
    )
    if size < MIN_DICTIONARY_BYTES:
        return bytes(8) + b"".join(sample.tobytes() for sample in samples), False
    step = sum(map(len, samples)) // MIN_SAMPLES
    pieces = [
        ids[i : i + step].tobytes() for ids in samples for i in range(0, len(ids), step)
    ]
    trained = zstandard.train_dictionary(
        size, pieces, k=200, d=6, split_point=1.0, level=level
    )
    return trained.as_bytes(), True


def _write_file(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    tokenizer: Broadcast,
    end_id: int,
    id_type: str,
    dictionary: bytes,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents and yield index entries with a file-relative ``start``."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}.bin"
    fs, root = FileSystem.from_uri(uri)
    with fs.open_output_stream(f"{root}/data/{file_name}") as stream:
        stream.write(_build_header(dictionary))
        tokens_written = 0
        for batch in chain([first_batch], batches):
            documents = _encode_texts(
                get_encoder(tokenizer), batch["text"], end_id, id_type
            )
            frames = [compressor.compress(ids) for ids in documents]
            starts = tokens_written + sizes_to_bounds([len(ids) for ids in documents])
            offsets = stream.tell() + sizes_to_bounds([len(frame) for frame in frames])
            stream.write(b"".join(frames))
            tokens_written = starts[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": starts[:-1],
                    "n_tokens": np.diff(starts),
                    "file": [file_name] * len(frames),
                    "offset": offsets[:-1],
                    "size": np.diff(offsets),
                }
            )


def _write_index(entries: DataFrame, folder: str) -> dict[str, int]:
    """Write the index with ``start`` as a global token offset, and return the store's totals."""
    aggs = {
        "n_documents": count("*"),
        "n_tokens": F.sum("n_tokens"),
        "n_bytes": F.sum("size"),
    }
    file_totals = sorted(
        entries.groupBy("file")
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .collect()
    )
    token_offsets = accumulate((row.n_tokens for row in file_totals), initial=0)
    file_starts = zip((row.file for row in file_totals), token_offsets, strict=False)
    lookup = Lookup.of(
        create_small_df(entries.sparkSession, file_starts, "file string, before bigint")
    )
    index = lookup.attach_to(entries, ["file"]).withColumn(
        "start", expr("before + start")
    )
    index.drop("before").write.parquet(f"{folder}/index")
    return {name: sum(row[name] for row in file_totals) for name in aggs}


def _read_frames(
    entries: pa.RecordBatch, uri: str, id_type: str, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    """Decompress the frames for a batch of index entries, coalescing reads of adjacent frames."""
    fs, root = FileSystem.from_uri(uri)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    header = _build_header(dictionary)
    file_names = entries["file"].to_numpy(zero_copy_only=False)
    starts, offsets, sizes = (
        entries[name].to_numpy() for name in ("start", "offset", "size")
    )
    read_bounds = find_run_bounds(
        file_names, offsets - sizes_to_bounds(sizes)[:-1], starts // TOKENS_PER_READ
    )
    for first, stop in zip(read_bounds[:-1], read_bounds[1:], strict=True):
        frame_bounds = sizes_to_bounds(sizes[first:stop])
        with fs.open_input_file(f"{root}/data/{file_names[first]}") as stream:
            if stream.read(len(header)) != header:
                raise ValueError(
                    f"{file_names[first]} was not written with this store's dictionary"
                )
            compressed = np.frombuffer(
                stream.read_at(frame_bounds[-1], offsets[first]), np.uint8
            )
        documents = [
            np.frombuffer(decompressor.decompress(frame), id_type)
            for frame in np.split(compressed, frame_bounds[1:-1])
        ]
        bounds = sizes_to_bounds([len(ids) for ids in documents])
        yield pa.record_batch(
            {
                "doc_id": entries["doc_id"][first:stop],
                "start": starts[first:stop],
                "n_tokens": np.diff(bounds),
                "ids": to_binary_array(np.concatenate(documents, dtype="<u4"), bounds),
            }
        )
