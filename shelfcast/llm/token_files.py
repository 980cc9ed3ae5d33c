"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder contains parts in ascending ``doc_id`` order. Each part is three headerless little-endian arrays:

- ``<name>.ids``: the concatenated token ids of its documents, as unsigned 16- or 32-bit integers;
- ``<name>.offsets``: unsigned 64-bit offsets into that array: each document's start, then the end of the last;
- ``<name>.docs``: the signed 64-bit ``doc_id`` of each document. Null ids sort first and are omitted here.

``manifest.json`` lists the parts in order, each with its ``base``: the total token count of the preceding parts.
It is written last, and any files it does not list are orphans from failed attempts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import lru_cache
from itertools import accumulate, chain, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfcast.llm import arrays
from shelfcast.llm.batches import Batches, split_by_size, map_batches
from shelfcast.llm.chunks import (
    ChunkEncoder,
    BoundaryFn,
    byte_level_boundaries,
    make_batch_encoder,
)
from shelfcast.llm.frames import sanitize_text
from shelfcast.sources import files
from shelfcast.sources.inputs import create_local_df

MANIFEST_FILE = "manifest.json"
IDS_PER_BATCH = 2 << 20


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> dict:
    """Encode each ``text`` with a ``tokenizers`` file, append ``end_id``, write the parts and return the manifest.

    A null or empty text encodes to just ``end_id``, and long texts are not truncated. Every row is written,
    including duplicates. Null ids sort first, and equal ids are ordered by text hash. Empty input produces a
    manifest with no parts. Other columns are ignored. Raises ``FileExistsError`` if a manifest already exists.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        raise FileExistsError(f"{folder} holds token files already")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    dtype = "<u2" if max_token_id <= np.iinfo(np.uint16).max else "<u4"

    # The secondary keys let range partitioning split a skewed doc_id. All three are stable across task retries.
    sort_keys = ["doc_id", "text_hash", "origin"]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    parts_df = map_batches(
        sorted_docs.select("doc_id", "text"),
        "number int, name string, n_docs long, n_tokens long",
        lambda batches: _write_part(
            batches, folder, _build_encoder(definition), end_id, dtype
        ),
    )
    parts = sorted(parts_df.collect())
    bases = accumulate((part.n_tokens for part in parts), initial=0)
    entries = [
        {**part.asDict(), "base": base}
        for part, base in zip(parts, bases, strict=False)
    ]
    manifest = {"dtype": dtype, "end_id": end_id, "parts": entries}
    files.write_text_atomically(
        spark,
        f"{folder}/{MANIFEST_FILE}",
        json.dumps(manifest, indent=1),
        f"{folder}/{uuid4().hex}.draft",
    )
    return manifest


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    If ``packed`` is true, ``ids`` is a binary value of little-endian unsigned 32-bit integers instead of an array.
    """
    folder = files.qualify_path(spark, folder)
    manifest = json.loads(files.read_text(spark, f"{folder}/{MANIFEST_FILE}"))
    dtype = manifest["dtype"]
    entries = [(part["name"], part["base"]) for part in manifest["parts"]]
    parts_df = create_local_df(spark, entries, "name string, base long").repartition(
        max(len(entries), 1)
    )

    def read_parts(batches: Batches) -> Iterator[Sequence]:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_part(
                f"{folder}/{part['name']}", part["base"], dtype, packed
            )

    id_type = "binary" if packed else "array<int>"
    return map_batches(
        parts_df, f"doc_id long, start long, n_tokens long, ids {id_type}", read_parts
    )


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> ChunkEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = make_batch_encoder(
        lambda chunk: tokenizer.encode(chunk, add_special_tokens=False).ids
    )
    return ChunkEncoder(_safe_chunk_boundaries(tokenizer), encode)


def _safe_chunk_boundaries(tokenizer: Tokenizer) -> BoundaryFn:
    """Return a boundary function that splits on words for plain byte-level tokenizers and never splits otherwise."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    needs_context = tokenizer.normalizer is not None or any(
        t.lstrip or t.rstrip or t.single_word for t in added_tokens
    )
    if is_plain and not needs_context:
        return byte_level_boundaries([token.content for token in added_tokens])
    return lambda data: np.zeros(len(data[1:]), bool)


def _write_part(
    batches: Batches, folder: str, encoder: ChunkEncoder, end_id: int, dtype: str
) -> Iterator[Sequence]:
    """Stream one sorted partition to its part files. Names are unique per task attempt to avoid collisions."""
    slices = split_by_size(batches, "text")
    if (first_slice := next(slices, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:06d}-{uuid4().hex}"
    fs, path = _resolve_file_system(folder)
    fs.create_dir(path)
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        id_file, offset_file, doc_file = (
            stack.enter_context(fs.open_output_stream(f"{path}/{name}.{extension}"))
            for extension in ("ids", "offsets", "docs")
        )
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_slice], slices):
            ids, offsets = encoder.encode(batch["text"])
            ends = n_tokens + np.cumsum(np.diff(offsets) + 1)
            id_file.write(np.insert(ids.astype(dtype), offsets[1:], end_id))
            offset_file.write(ends.astype("<u8"))
            doc_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + batch.num_rows, int(ends[-1])
    yield [partition_id], [name], [n_docs], [n_tokens]


def _read_part(stem: str, base: int, dtype: str, packed: bool) -> Iterator[Sequence]:
    with _open_input_file(f"{stem}.ids") as id_file, _open_input_file(
        f"{stem}.offsets"
    ) as offset_file, _open_input_file(f"{stem}.docs") as doc_file:
        offsets = np.frombuffer(offset_file.read(), "<u8").astype(np.int64)
        non_null_ids = pa.array(np.frombuffer(doc_file.read(), "<i8"))
        doc_ids = pa.concat_arrays(
            [pa.nulls(len(offsets) - 1 - len(non_null_ids), pa.int64()), non_null_ids]
        )
        item_size = np.dtype(dtype).itemsize
        for start, end in pairwise(arrays.run_offsets(offsets[:-1] // IDS_PER_BATCH)):
            bounds = offsets[start : end + 1] - offsets[start]
            id_file.seek(offsets[start] * item_size)
            ids = np.frombuffer(
                id_file.read_buffer(bounds[-1] * item_size), dtype
            ).astype("<u4")
            rows = (
                arrays.pack_bytes(ids, bounds)
                if packed
                else pa.LargeListArray.from_arrays(bounds, ids)
            )
            yield doc_ids[start:end], base + offsets[start:end], np.diff(bounds), rows


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open_input_file(uri: str) -> pa.NativeFile:
    """Memory-map a local file, or open a remote file for range reads."""
    fs, path = _resolve_file_system(uri)
    return (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    )
