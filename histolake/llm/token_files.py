"""Read and write tokenised documents as compressed binary files with random access.

A folder contains ``.pfor`` files whose names sort in document order, and a Parquet ``manifest``
table. The manifest is written last and records each file's offset in the global token stream.
Each file is self-contained, and all numbers outside the blocks are little-endian int64::

    blocks           the documents' concatenated token ids, encoded with ``pfor``
    block index      the byte offset of each block, plus the end offset
    document index   the token offset of each document, plus the end offset
    doc ids          the non-null doc ids; documents with a null id come first
    footer           the lengths of those three arrays, then the 8-byte magic ``PFORTOK1``
"""

import itertools
import json
import re
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import AddedToken, Tokenizer

from histolake.functions.columns import ColumnOrName
from histolake.llm import pfor
from histolake.llm.arrays import lengths_to_offsets, to_list_array, to_string_array
from histolake.llm.tasks import (
    Batches,
    id_and_text,
    worker_singleton,
    chunk_by_size,
    rebatch_by_text_size,
)
from histolake.llm.words import WordTokenCache, split_words
from histolake.operators.ordered import with_running_totals
from histolake.sources import storage
from histolake.sources.tables import read_complete_table, write_table

# Number of text chunks per output file, or about 512 MB of input text.
CHUNKS_PER_FILE = 128

_FOOTER_FORMAT = "<3q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MAGIC = b"PFORTOK1"
_MANIFEST_SCHEMA = (
    "file string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint,"
    " n_bytes bigint"
)
_IDS_PER_READ = 1 << 20
_WORDS_PER_CALL = 64
_CACHE_TTL_CHUNKS = 12
# A pre-tokeniser that keeps only matches of this pattern never crosses whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = pfor.PERCENTILE,
    chunks_per_file: int = CHUNKS_PER_FILE,
    id_column: ColumnOrName = "doc_id",
    text_column: ColumnOrName = "text",
) -> DataFrame:
    """Tokenise documents into a new or empty folder in ascending id order; return the manifest.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. No special tokens are added except
    ``end_id``, which is appended to each document, so a null or empty text yields only that token.
    Rows are not deduplicated. Null ids sort first, and ties are broken by a hash of the text.
    Empty input produces an empty manifest. Other columns are ignored.

    The folder must be on a file system that pyarrow can access from the executors. Each file is
    written to a temporary path and renamed when complete. Task retries are idempotent: they write
    the same bytes under the same name.
    """
    spark = documents.sparkSession
    if not 0 <= end_id < 2**32 or not 0 <= percentile <= 100:
        raise ValueError(
            "end_id must fit 32 bits, and the percentile lie between 0 and 100"
        )
    if storage.glob_paths(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    location = storage.qualify_path(spark, folder)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = worker_singleton(spark, lambda: _build_text_encoder(tokenizer_json))

    def encode_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        offsets, token_ids = get_encoder()(batch["text"])
        terminated_ids = np.insert(token_ids.astype(np.uint32), offsets[1:], end_id)
        return batch["doc_id"], np.diff(offsets) + 1, terminated_ids

    def write_partition(batches: Batches) -> Batches:
        chunks = map(encode_batch, rebatch_by_text_size(batches))
        for file_index, first_chunk in enumerate(chunks):
            file_name = (
                f"tokens-{TaskContext.get().partitionId():07}-{file_index:05}.pfor"
            )
            file_chunks = itertools.chain(
                [first_chunk], itertools.islice(chunks, chunks_per_file - 1)
            )
            yield _write_file(location, file_name, file_chunks, percentile)

    sort_keys = ["doc_id", "tie_break"]
    files_df = (
        documents.select(*id_and_text(id_column, text_column))
        .withColumn("tie_break", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    cumulative_df = with_running_totals(files_df, [], ["file"], end="n_tokens")
    manifest_df = cumulative_df.select(
        *files_df.columns, (col("end") - col("n_tokens")).alias("start")
    )
    write_table(manifest_df, f"{folder}/manifest")
    return read_complete_table(spark, f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files into one (doc_id, start, n_tokens, ids) row per document.

    ``start`` is the document's global token offset. ``ids`` is binary: little-endian uint32.
    """
    location = storage.qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        file_system, root = storage.resolve_arrow_path(location)
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with file_system.open_input_file(f"{root}/{entry['file']}") as source:
                yield from _read_documents(TokenFile(source), entry["start"])

    manifest_df = read_complete_table(spark, f"{folder}/manifest").select(
        "file", "start"
    )
    files_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return files_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Random-access reader for a token file. Only the indexes are held in memory."""

    def __init__(self, source: pa.NativeFile):
        footer_offset = source.size() - _FOOTER_BYTES
        footer = source.read_at(_FOOTER_BYTES, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        *lengths, _ = struct.unpack(_FOOTER_FORMAT, footer)
        indexes = np.frombuffer(
            source.read_at(8 * sum(lengths), footer_offset - 8 * sum(lengths)), "<i8"
        )
        self._source = source
        self._block_starts, self.offsets, doc_ids = np.split(
            indexes, np.cumsum(lengths[:2])
        )
        null_doc_ids = pa.nulls(len(self.offsets) - 1 - len(doc_ids), pa.int64())
        self.doc_ids = pa.concat_arrays([null_doc_ids, pa.array(doc_ids)])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"the file has {self.offsets[-1]} ids")
        first_block, skip = divmod(start, pfor.BLOCK_SIZE)
        bounds = self._block_starts[
            first_block : (stop + pfor.BLOCK_SIZE - 1) // pfor.BLOCK_SIZE + 1
        ]
        content = np.frombuffer(
            self._source.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8
        )
        return pfor.decode(content, bounds[:-1] - bounds[0])[skip : skip + stop - start]


def _read_documents(file: TokenFile, base_offset: int) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_size(np.diff(file.offsets), _IDS_PER_READ):
        bounds = file.offsets[chunk.start : chunk.stop + 1]
        content = file.ids(bounds[0], bounds[-1]).astype("<u4").view(np.uint8)
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids[chunk],
                "start": base_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_string_array(4 * (bounds - bounds[0]), content).view(
                    pa.binary()
                ),
            }
        )


def _write_file(
    location: str, file_name: str, chunks: Iterable[tuple], percentile: float
) -> pa.RecordBatch:
    """Stream (doc ids, lengths, token ids) chunks into one file and return its manifest row."""
    file_system, root = storage.resolve_arrow_path(location)
    file_system.create_dir(root)
    temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
    doc_ids = []
    lengths = []
    block_sizes = []
    buffer = np.zeros(0, np.uint32)
    with file_system.open_output_stream(temp_path) as sink:

        def write_blocks(token_ids: np.ndarray) -> None:
            offsets, content = pfor.encode(token_ids, percentile)
            block_sizes.append(np.diff(offsets))
            sink.write(content)

        for chunk_doc_ids, chunk_lengths, token_ids in chunks:
            doc_ids.append(chunk_doc_ids)
            lengths.append(chunk_lengths)
            buffer = np.concatenate([buffer, token_ids])
            full_blocks, buffer = np.split(
                buffer, [len(buffer) - len(buffer) % pfor.BLOCK_SIZE]
            )
            write_blocks(full_blocks)
        write_blocks(buffer)
        all_doc_ids = pa.concat_arrays(doc_ids)
        offsets = lengths_to_offsets(np.concatenate(lengths))
        non_null_doc_ids = all_doc_ids.drop_null().to_numpy()
        indexes = [
            lengths_to_offsets(np.concatenate(block_sizes)),
            offsets,
            non_null_doc_ids,
        ]
        sink.write(np.concatenate(indexes).astype("<i8"))
        sink.write(struct.pack(_FOOTER_FORMAT, *map(len, indexes), _MAGIC))
        file_size = sink.tell()
    file_system.move(temp_path, f"{root}/{file_name}")
    return pa.record_batch(
        {
            "file": [file_name],
            "first_doc_id": all_doc_ids[:1],
            "last_doc_id": all_doc_ids[-1:],
            "n_documents": [len(all_doc_ids)],
            "n_tokens": offsets[-1:],
            "n_bytes": [file_size],
        }
    )


def _build_text_encoder(
    tokenizer_json: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that encodes texts into (offsets, token ids)."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> np.ndarray:
        # encode_batch_fast skips token offsets, and a single-text batch uses only one core.
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = list(map(encode, texts.to_pylist()))
        return lengths_to_offsets(np.array(list(map(len, ids)))), np.concatenate(ids)

    if not _supports_per_word_encoding(json.loads(tokenizer_json)):
        return encode_texts
    # Add newline as a separator token so one call can encode many words independently.
    tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def encode_words(words: list[str]) -> pa.ListArray:
        groups = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [encode("\n"), *(encode("\n".join(group) + "\n") for group in groups)]
        )
        separators = np.flatnonzero(ids == ids[0])
        return to_list_array(
            separators - np.arange(len(separators)), np.delete(ids, separators)
        )

    cache = WordTokenCache(encode_words, _CACHE_TTL_CHUNKS)
    return lambda texts: cache.ids_of(split_words(texts))


def _supports_per_word_encoding(config: dict) -> bool:
    """Check whether encoding each word separately is guaranteed to match encoding the full text."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *other_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    split_config = {
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        first_step == {"type": "Split", **split_config}
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and all(step in _WORD_NORMALISERS for step in normalizers)
        and "\n" not in config["model"]["vocab"]
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    )
