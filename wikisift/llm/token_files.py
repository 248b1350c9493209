"""Binary storage for a tokenized corpus, with random access to individual tokens.

The folder contains ``part-NNNNN.dac`` files sorted by ascending ``doc_id``, and a Parquet ``index``
table with one row per segment. Each file is a sequence of segments holding complete documents:

    bytes[8]              "WSDAC001"
    int64                 document count, n
    int64[n], uint8[n]    document ids and their null mask
    int64[n + 1]          token offsets of the documents within the segment
    token ids, encoded by ``addressable_codes``

Tasks read and write the files directly, so the folder must be accessible through pyarrow from every
executor. Files are written to a temporary path and renamed once complete. The index is written last.
"""

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikisift.llm.addressable_codes import (
    AddressableCodes,
    AlignedReader,
    pack_aligned,
    encode_numbers,
)
from wikisift.llm.batches import chunks, prepare_workers
from wikisift.llm.byte_bpe import text_encoder
from wikisift.llm.corpus import materialize_with_stats, sanitized_text
from wikisift.operators.skew import shuffle_partitions
from wikisift.sources import filesystem
from wikisift.sources.scratch import store

_MAGIC = np.frombuffer(b"WSDAC001", np.uint8)
_INDEX_DDL = "file int, offset bigint, size bigint, first_token bigint, n_tokens bigint"
_TOKENS_PER_TASK = 1 << 26
# Bin size, in tokens, for the range join between positions and segments.
_TOKENS_PER_CHUNK = 1 << 20


class Segment(NamedTuple):
    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: AddressableCodes

    @staticmethod
    def encode(doc_ids: pa.Array, offsets: np.ndarray, tokens: np.ndarray) -> bytes:
        ids = doc_ids.fill_null(0).to_numpy()
        null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
        header = [
            _MAGIC,
            np.array([len(ids)], "<i8"),
            ids.astype("<i8"),
            null_mask,
            offsets.astype("<i8"),
        ]
        return pack_aligned(header) + encode_numbers(tokens)

    @classmethod
    def open(cls, folder: str, file_id: int, offset: int, size: int) -> "Segment":
        """Open a segment, memory-mapping local files so that only the accessed pages are read."""
        arrow_fs, path = _resolve_file_path(folder, file_id)
        is_local = isinstance(arrow_fs, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else arrow_fs.open_input_file(path)
        ) as source:
            source.seek(offset)
            reader = AlignedReader(source.read_buffer(size))
        if len(reader.rest) != size or not np.array_equal(
            reader.take("u1", len(_MAGIC)), _MAGIC
        ):
            raise ValueError(f"{path} has no whole segment at byte {offset}")
        (num_docs,) = reader.take("<i8", 1)
        doc_ids = pa.array(
            reader.take("<i8", num_docs), mask=reader.take("?", num_docs)
        )
        return cls(
            doc_ids, reader.take("<i8", num_docs + 1), AddressableCodes(reader.rest)
        )


def _resolve_file_path(folder: str, file_id: int) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(f"{folder.replace('s3a:', 's3:', 1)}/part-{file_id:05d}.dac", ":/@")
    )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    segment_bytes: int = 4 << 20,
) -> None:
    """Tokenize texts using a ``tokenizer.json``, append ``end_id`` to each, and write to a new folder.

    Null ids sort first, ties on id are broken by text hash, and duplicate rows are preserved. Null
    or empty text is encoded as just ``end_id``. Empty input writes only an empty index. Only
    ``doc_id`` and ``text`` are read. Each segment holds about ``segment_bytes`` of text, or a single
    larger document, which is never split.
    """
    spark = documents.sparkSession
    if filesystem.list_visible_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    if not 0 <= end_id < 1 << 32:
        raise ValueError("end_id must be an unsigned 32-bit number")
    prepare_workers(spark)
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = spark.sparkContext.broadcast(source.read())

    sort_cols = ["doc_id", "text_hash"]
    texts = documents.select(F.col("doc_id").cast("bigint"), sanitized_text())
    # The input partition id is a salt, not a sort key: it lets heavily duplicated rows span partitions.
    texts = texts.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_texts = texts.repartitionByRange(*sort_cols, "origin").sortWithinPartitions(
        *sort_cols
    )
    write_partition = partial(
        _write_file,
        filesystem.qualify_path(spark, folder),
        definition,
        end_id,
        segment_bytes,
    )
    segments, _ = materialize_with_stats(
        sorted_texts.select("doc_id", "text").mapInArrow(write_partition, _INDEX_DDL)
    )

    # Collect only one token count per task, then broadcast each file's starting token offset.
    totals = sorted(segments.groupBy("file").agg(F.sum("n_tokens")).collect())
    starts = list(accumulate((n_tokens for _, n_tokens in totals), initial=0))[:-1]
    file_offsets = {
        "file": pa.array([file_id for file_id, _ in totals], "int32"),
        "start": pa.array(starts, "int64"),
    }
    index = segments.join(
        F.broadcast(spark.createDataFrame(pa.table(file_offsets))), "file"
    )
    store(
        index.withColumn("first_token", F.expr("start + first_token")).drop("start"),
        f"{folder}/index",
    )


def _write_file(
    folder: str,
    definition: Broadcast,
    end_id: int,
    segment_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk_iter = chunks(batches, segment_bytes)
    if (first_chunk := next(chunk_iter, None)) is None:
        return
    file_id = TaskContext.get().partitionId()
    arrow_fs, path = _resolve_file_path(folder, file_id)
    arrow_fs.create_dir(posixpath.dirname(path))
    temp_path = posixpath.join(posixpath.dirname(path), f"_{uuid.uuid4().hex}")
    sizes, token_counts = [], []
    with arrow_fs.open_output_stream(temp_path) as sink:
        for chunk in chain([first_chunk], chunk_iter):
            ids, offsets = text_encoder(definition.value).encode(chunk["text"])
            tokens = np.insert(ids, offsets[1:], end_id)
            segment = Segment.encode(
                chunk["doc_id"], offsets + np.arange(len(offsets)), tokens
            )
            sizes.append(sink.write(segment))
            token_counts.append(len(tokens))
    arrow_fs.move(temp_path, path)
    yield pa.record_batch(
        {
            "file": np.full(len(sizes), file_id, np.int32),
            "offset": np.cumsum(sizes) - sizes,
            "size": sizes,
            "first_token": np.cumsum(token_counts) - token_counts,
            "n_tokens": token_counts,
        }
    )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    prepare_workers(spark)
    return spark.read.schema(_INDEX_DDL).parquet(
        filesystem.escape_glob(f"{folder}/index")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for every document in the token files.

    ``start`` is the document's global token offset. ``ids`` holds its token ids, including the end
    token, packed as little-endian unsigned 32-bit integers.
    """
    index = _read_index(spark, folder)
    folder_uri = filesystem.qualify_path(spark, folder)

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            doc_ids, offsets, tokens = Segment.open(
                folder_uri, entry["file"], entry["offset"], entry["size"]
            )
            buffers = [
                None,
                pa.py_buffer(4 * offsets),
                pa.py_buffer(tokens.decode().astype("<u4", copy=False)),
            ]
            ids = pa.Array.from_buffers(pa.large_binary(), len(doc_ids), buffers).cast(
                pa.binary()
            )
            columns = [
                doc_ids,
                entry["first_token"] + offsets[:-1],
                np.diff(offsets),
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    num_partitions = max(
        shuffle_partitions(spark),
        (index.agg(F.sum("n_tokens")).first()[0] or 0) // _TOKENS_PER_TASK,
    )
    segments = index.repartition(num_partitions, "first_token")
    return segments.mapInArrow(
        decode_segments, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Return ``(position, token_id)`` for each distinct zero-based ``position`` that is in range.

    Only the requested tokens are decoded.
    """
    spark = positions.sparkSession
    folder_uri = filesystem.qualify_path(spark, folder)

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, group_starts = np.unique(
                batch["first_token"].to_numpy(), return_index=True
            )
            positions_by_segment = np.split(
                batch["position"].to_numpy(), group_starts[1:]
            )
            for entry, token_positions in zip(
                batch.take(group_starts).to_pylist(), positions_by_segment
            ):
                tokens = Segment.open(
                    folder_uri, entry["file"], entry["offset"], entry["size"]
                ).tokens
                token_ids = tokens.at(token_positions - entry["first_token"]).astype(
                    np.int64
                )
                yield pa.record_batch(
                    [token_positions, token_ids], ["position", "token_id"]
                )

    bins_expr = f"sequence(first_token DIV {_TOKENS_PER_CHUNK}, (first_token + n_tokens) DIV {_TOKENS_PER_CHUNK})"
    segments = _read_index(spark, folder).withColumn(
        "stretch", F.explode(F.expr(bins_expr))
    )
    requested = positions.select(F.col("position").cast("bigint")).distinct()
    # Positions are distinct, so the rows per bin are bounded and the join has no hot keys.
    requested = requested.withColumn(
        "stretch", F.expr(f"position DIV {_TOKENS_PER_CHUNK}")
    )
    return (
        requested.join(segments, "stretch")
        .filter("position >= first_token AND position < first_token + n_tokens")
        .repartition("first_token")
        .sortWithinPartitions("position")
        .mapInArrow(fetch_tokens, "position bigint, token_id bigint")
    )
