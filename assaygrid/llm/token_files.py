"""Read and write a tokenized corpus as compact binary shards, sorted by ascending ``doc_id``.

Token ids are replaced by their corpus-wide frequency rank, so the most frequent tokens take one
byte in Stream VByte. An output folder contains:

- ``ids_by_rank.u32``: the token id for each rank;
- ``shard-*.tok``: the magic bytes, a 64-bit document count, one index entry per document, all
  control bytes, then all data bytes;
- ``manifest``: a Parquet table of the shards, written last to commit the output.

All integers are little-endian. Each document is padded to a multiple of four tokens so it can be
decoded independently.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from assaygrid.llm import ragged, vbyte
from assaygrid.llm.token_ids import TokenEncoder
from assaygrid.llm.workers import count_codes
from assaygrid.operators.ordering import add_running_totals
from assaygrid.operators.skew import repartition_for_fan_out
from assaygrid.sources.files import Folder
from assaygrid.sources.task_files import create_file, open_file
from assaygrid.workspace import staged

_MAGIC = b"TOKVB001"
_HEADER_BYTES = 16
_INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("n_bytes", "<u4")]
)
_RANKS_FILE = "ids_by_rank.u32"
_SHARD_DDL = "file string, first_doc_id bigint, n_docs bigint, n_tokens bigint, n_bytes bigint, crc32 bigint"
_CHUNK_TOKENS = 2**19


def write_token_files(
    docs: DataFrame, folder: str, encoder: TokenEncoder, shard_tokens: int = 2**24
) -> DataFrame:
    """Tokenize every row of ``docs``, write the shards to a new folder, and return the manifest.

    Documents are never split across shards. A shard holds at most ``shard_tokens`` tokens unless
    a single document exceeds that. A null or empty text is written as just the end-of-text token.
    Null ids sort first, and rows with duplicate ids are all written, ordered by content hash.
    Other columns are ignored. Empty input produces no shards. Raises ``FileExistsError`` if the
    folder is not empty.
    """
    spark = docs.sparkSession
    folder = Folder(spark, folder).require_empty().qualified()
    id_type = encoder.id_type
    with staged(
        docs.select("doc_id", encoder.encode("text").alias("ids")), "zstd"
    ) as tokens:
        counts = count_codes(
            tokens, "ids", encoder.id_count, lambda ids: _unpack_ids(ids, id_type)[0]
        )
        ids_by_rank = np.argsort(-counts, kind="stable").astype("<u4")
        with create_file(f"{folder}/{_RANKS_FILE}") as file:
            file.write(ids_by_rank)
        encoded = tokens.mapInArrow(
            partial(_vbyte_encode_documents, np.argsort(ids_by_rank).astype(id_type)),
            "doc_id bigint, n_tokens bigint, control binary, data binary",
        )
        shards = (
            encoded.orderBy("doc_id", xxhash64("control", "data"))
            .mapInArrow(partial(_write_shards, folder, shard_tokens), _SHARD_DDL)
            .withColumn("folder", lit(folder))
        )
        with staged(shards) as staged_shards:
            with_offsets = add_running_totals(
                staged_shards, ["folder"], ["file"], ["n_tokens"]
            )
            manifest = with_offsets.withColumnRenamed("n_tokens_before", "start")
            manifest.drop("folder", "n_tokens_overall").write.parquet(
                f"{folder}/manifest"
            )
    return _read_manifest(spark, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` holds the original token ids as
    little-endian uint32 values. The job fails if a shard does not match its manifest checksum.
    """
    folder = Folder(spark, folder).qualified()
    return repartition_for_fan_out(_read_manifest(spark, folder), "file").mapInArrow(
        partial(_read_shards, folder),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_DDL}, start bigint").parquet(
        f"{folder}/manifest"
    )


def _unpack_ids(packed_ids: pa.Array, id_type: str | np.dtype) -> ragged.Ragged:
    data, offsets = ragged.from_binary(packed_ids)
    ids = data.view(id_type)
    return ids, offsets // ids.itemsize


def _vbyte_encode_documents(
    rank_of_id: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = np.diff(_unpack_ids(batch["ids"], rank_of_id.dtype)[1])
        for chunk in ragged.chunk_slices(lengths, _CHUNK_TOKENS, len(batch)):
            ids, offsets = _unpack_ids(batch["ids"][chunk], rank_of_id.dtype)
            pad_indices = np.repeat(offsets[1:], -lengths[chunk] % vbyte.GROUP_SIZE)
            control, data = vbyte.encode(
                np.insert(rank_of_id.take(ids), pad_indices, 0)
            )
            group_offsets = _group_offsets(lengths[chunk])
            data_offsets = ragged.lengths_to_offsets(vbyte.GROUP_BYTES.take(control))[
                group_offsets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].cast(pa.int64()),
                    "n_tokens": lengths[chunk],
                    "control": ragged.to_binary(control, group_offsets),
                    "data": ragged.to_binary(data, data_offsets),
                }
            )


def _group_offsets(lengths: np.ndarray) -> np.ndarray:
    return ragged.lengths_to_offsets(
        (lengths + vbyte.GROUP_SIZE - 1) // vbyte.GROUP_SIZE
    )


def _write_shards(
    folder: str, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's shards. File names sort in row order, and task retries are idempotent."""
    for shard_index, docs in enumerate(_split_into_shards(batches, shard_tokens)):
        file_name = f"shard-{TaskContext.get().partitionId():08d}-{shard_index:06d}.tok"
        control, _ = ragged.from_binary(docs["control"])
        data, data_offsets = ragged.from_binary(docs["data"])
        doc_ids = docs["doc_id"]
        index_cols = [
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
            docs["n_tokens"],
            np.diff(data_offsets),
        ]
        index = np.rec.fromarrays(index_cols, dtype=_INDEX_DTYPE)
        header = _MAGIC + len(docs).to_bytes(8, "little")
        content = b"".join([header, index.tobytes(), control, data])
        with create_file(f"{folder}/{file_name}") as file:
            file.write(content)
        yield pa.record_batch(
            {
                "file": [file_name],
                "first_doc_id": doc_ids[:1],
                "n_docs": [len(docs)],
                "n_tokens": [int(index["n_tokens"].sum())],
                "n_bytes": [len(content)],
                "crc32": [zlib.crc32(content)],
            }
        )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], max_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        *full_chunks, last_chunk = ragged.chunk_slices(
            buffer["n_tokens"].to_numpy(), max_tokens, len(buffer)
        )
        yield from (buffer[chunk] for chunk in full_chunks)
        buffer = buffer[last_chunk]
    if buffer is not None:
        yield buffer


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with open_file(f"{folder}/{_RANKS_FILE}") as file:
        ids_by_rank = np.frombuffer(file.read(), "<u4")
    for shard in (row for batch in batches for row in batch.to_pylist()):
        with open_file(f"{folder}/{shard['file']}") as file:
            content = file.read()
        if not content.startswith(_MAGIC) or zlib.crc32(content) != shard["crc32"]:
            raise OSError(f"{folder}/{shard['file']} is damaged")
        yield from _decode_shard(content, ids_by_rank, shard["start"])


def _decode_shard(
    content: bytes, ids_by_rank: np.ndarray, start: int
) -> Iterator[pa.RecordBatch]:
    n_docs = int.from_bytes(content[len(_MAGIC) : _HEADER_BYTES], "little")
    index = np.frombuffer(content, _INDEX_DTYPE, n_docs, _HEADER_BYTES)
    lengths = index["n_tokens"].astype(np.int64)
    group_offsets = _group_offsets(lengths)
    data_offsets = ragged.lengths_to_offsets(index["n_bytes"])
    streams = np.frombuffer(content, np.uint8, offset=_HEADER_BYTES + index.nbytes)
    control = streams[: group_offsets[-1]]
    data = streams[group_offsets[-1] :]
    starts = start + ragged.lengths_to_offsets(lengths)
    for chunk in ragged.chunk_slices(lengths, _CHUNK_TOKENS, len(lengths)):
        ranks = vbyte.decode(
            control[group_offsets[chunk.start] : group_offsets[chunk.stop]],
            data[data_offsets[chunk.start] : data_offsets[chunk.stop]],
        )
        run_lengths = np.column_stack(
            [lengths[chunk], -lengths[chunk] % vbyte.GROUP_SIZE]
        ).ravel()
        is_token = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ids = ids_by_rank.take(ranks[is_token])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    index["doc_id"][chunk].copy(), mask=~index["has_id"][chunk]
                ),
                "start": starts[chunk],
                "n_tokens": lengths[chunk],
                "ids": ragged.to_binary(ids, ragged.lengths_to_offsets(lengths[chunk])),
            }
        )
