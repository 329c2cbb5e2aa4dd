"""Tokenized text stored as Arrow stream files for zero-copy random access during training.

Documents are ordered by id, terminated with an end token, concatenated and split into fixed-length
sequences. Each file has one row per sequence:

- ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit if the vocabulary requires it;
- ``attention_mask``: a fixed-size list of booleans, false for the padding in a file's last row;
- ``doc_ids`` and ``doc_ends``: the documents ending in this sequence and their exclusive end
  offsets.

Each task attempt writes a uniquely named file. The ``manifest`` Parquet table in the same directory
lists only the files from successful attempts, so orphan files from failed or retried tasks are
never read.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldtally.llm.arrays import (
    build_list_array,
    byte_lengths,
    get_byte_view,
    lengths_to_offsets,
    split_words,
)
from fieldtally.llm.frames import (
    DOC_KEY,
    doc_key_columns,
    compute_partition_count,
    rebatch_by_bytes,
    total,
    sanitize_utf8,
)
from fieldtally.llm.vocabulary import PACKED_ID_DTYPE, PieceCache

_BATCH_BYTES = 4 << 20
_WORDS_PER_CALL = 128


@dataclass(frozen=True)
class TokenFormat:
    """Tokenization and sequence packing settings.

    ``tokenizer`` is the path to a ``tokenizers`` library file, applied without adding special
    tokens. Set ``by_word`` if the tokenizer discards whitespace and encodes words independently:
    each task then encodes a distinct word only once, giving the same ids several times faster.
    """

    tokenizer: Path | str
    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    by_word: bool = False


def write_token_files(
    docs: DataFrame, target: str, layout: TokenFormat, file_bytes: int = 160 << 20
) -> DataFrame:
    """Tokenize ``docs``, write the token files to ``target`` and return the manifest.

    Each file covers about ``file_bytes`` of input text. The manifest lists each file's ordinal
    ``position``, ``name``, ``n_docs``, ``n_tokens`` and ``n_sequences``. ``target`` must be
    accessible to all executors and must not already contain a manifest.

    A null or empty text produces only the end token. Every row is a separate document; null ids
    sort last, and texts with the same id are ordered by hash. Empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    n_bytes = total(docs, F.zeroifnull(F.octet_length("text")) + 1)
    n_files = max(
        spark.sparkContext.defaultParallelism,
        compute_partition_count(n_bytes, file_bytes),
    )
    tokenizer_json = Path(layout.tokenizer).read_text(encoding="utf-8")
    write_partition = partial(
        _write_file, target=target, layout=layout, definition=tokenizer_json
    )
    (
        docs.select(
            *doc_key_columns(),
            F.col("doc_id").cast("long"),
            sanitize_utf8().alias("text"),
        )
        .repartitionByRange(n_files, *DOC_KEY)
        .sortWithinPartitions(DOC_KEY)
        .mapInArrow(
            write_partition, "position long, name string, n_docs long, n_tokens long"
        )
        .withColumn("n_sequences", F.ceil(F.col("n_tokens") / layout.sequence_length))
        .write.parquet(f"{target}/manifest")
    )
    return spark.read.parquet(f"{target}/manifest")


def read_token_files(spark: SparkSession, target: str) -> DataFrame:
    """Read token files into one row per document: ``doc_id``, packed ``ids`` and ``start``.

    ``start`` is the document's token offset in the corpus, excluding padding.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            yield from TokenFile(f"{target}/{file['name']}").documents(file["start"])

    manifest = spark.read.parquet(f"{target}/manifest")
    # An unpartitioned window is fine: one row per file, a few hundred thousand at most.
    start_offset = F.sum("n_tokens").over(Window.orderBy("position")) - F.col(
        "n_tokens"
    )
    return (
        manifest.select("name", start_offset.alias("start"))
        .repartition(max(1, manifest.count()))
        .mapInArrow(read_partition, "doc_id long, ids binary, start long")
    )


class TokenFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped."""

    def __init__(self, path: str):
        filesystem, path = fs.FileSystem.from_uri(path)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_stream(path)
        ) as source:
            self.table = pa.ipc.open_stream(source).read_all()

    def __len__(self) -> int:
        return len(self.table)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        ids, mask = (
            self.table[name][index].values for name in ("input_ids", "attention_mask")
        )
        return ids.to_numpy(), mask

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches of reassembled documents, with token offsets beginning at ``start``."""
        carryover = np.empty(0, PACKED_ID_DTYPE)
        for batch in self.table.to_batches():
            sequences = batch["input_ids"]
            doc_ends = batch["doc_ends"]
            rows = doc_ends.value_parent_indices().to_numpy()
            ends = rows * sequences.type.list_size + doc_ends.flatten().to_numpy()
            bounds = np.append(0, len(carryover) + ends)
            ids = np.concatenate(
                (carryover, sequences.flatten().to_numpy()), dtype=PACKED_ID_DTYPE
            )
            packed = pa.array(
                (ids[a:b].tobytes() for a, b in pairwise(bounds)), pa.binary()
            )
            columns = [batch["doc_ids"].flatten(), packed, start + bounds[:-1]]
            yield pa.record_batch(columns, ["doc_id", "ids", "start"])
            carryover = ids[bounds[-1] :]
            start = start + bounds[-1]


def _write_file(
    batches: Iterator[pa.RecordBatch], target: str, layout: TokenFormat, definition: str
) -> Iterator[pa.RecordBatch]:
    batches = rebatch_by_bytes(batches, "text", _BATCH_BYTES)
    if (first := next(batches, None)) is None:
        return
    tokenizer = Tokenizer.from_str(definition)
    encode = _build_encoder(tokenizer, layout.by_word)
    max_token_id = max(layout.end_id, layout.pad_id, *tokenizer.get_vocab().values())
    packer = _SequencePacker(layout, np.uint16 if max_token_id < 1 << 16 else np.uint32)

    partition_id = TaskContext.get().partitionId()
    name = f"tokens-{partition_id:06d}-{uuid4().hex}.arrows"
    filesystem, output_dir = fs.FileSystem.from_uri(target)
    filesystem.create_dir(output_dir)
    with (
        filesystem.open_output_stream(f"{output_dir}/{name}") as sink,
        pa.ipc.new_stream(sink, packer.schema) as writer,
    ):
        encoded = (
            (batch["doc_id"], encode(batch["text"]))
            for batch in chain([first], batches)
        )
        for sequences in packer.pack(encoded):
            writer.write_batch(sequences)
    entry = {
        "position": partition_id,
        "name": name,
        "n_docs": packer.docs,
        "n_tokens": packer.tokens,
    }
    yield pa.RecordBatch.from_pylist([entry])


def _build_encoder(
    tokenizer: Tokenizer, by_word: bool
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts as packed token ids."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word:
        cache = PieceCache(partial(_encode_words, tokenizer))
        return lambda texts: cache.encode(split_words(texts))

    def encode(texts: pa.Array) -> pa.Array:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            (np.array(enc.ids, PACKED_ID_DTYPE).tobytes() for enc in encodings),
            pa.binary(),
        )

    return encode


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Return the packed token ids of each word.

    Words are encoded in batches, which halves the cost. Offsets map the tokens back to their words.
    """
    word_starts = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
    ids, token_starts = [], []
    for batch_start in range(0, len(words), _WORDS_PER_CALL):
        text = " ".join(words[batch_start : batch_start + _WORDS_PER_CALL])
        encoding = tokenizer.encode(text, add_special_tokens=False)
        ids += encoding.ids
        starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        token_starts.append(word_starts[batch_start] + starts)
    packed = np.array(ids, PACKED_ID_DTYPE).tobytes()
    bounds = 4 * np.searchsorted(np.concatenate(token_starts), word_starts)
    return [packed[start:end] for start, end in pairwise(bounds.tolist())]


class _SequencePacker:
    """Packs a stream of documents into record batches of fixed-length sequences."""

    def __init__(self, layout: TokenFormat, id_type: type):
        self._layout, self._id_type = layout, id_type
        self.docs = self.tokens = 0
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(id_type), layout.sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), layout.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )

    def pack(
        self, documents: Iterable[tuple[pa.Array, pa.Array]]
    ) -> Iterator[pa.RecordBatch]:
        """Pack (document ids, packed token ids) batches into sequences, padding only the last."""
        ids = np.empty(0, self._id_type)
        ends = np.empty(0, np.int64)
        doc_ids = pa.array([], pa.int64())
        for new_doc_ids, packed in documents:
            lengths = byte_lengths(packed) // 4
            new_ids = get_byte_view(packed).view(PACKED_ID_DTYPE).astype(self._id_type)
            new_ids = np.insert(new_ids, np.cumsum(lengths), self._layout.end_id)
            self.docs, self.tokens = self.docs + len(lengths), self.tokens + len(
                new_ids
            )
            ends = np.append(ends, len(ids) + np.cumsum(lengths + 1))
            ids = np.append(ids, new_ids)
            doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])

            if flush_size := len(ids) - len(ids) % self._layout.sequence_length:
                n_docs = np.searchsorted(ends, flush_size, "right")
                yield self._batch(ids[:flush_size], doc_ids[:n_docs], ends[:n_docs])
                ids = ids[flush_size:]
                doc_ids = doc_ids[n_docs:]
                ends = ends[n_docs:] - flush_size
        if len(ids):
            yield self._batch(ids, doc_ids, ends)

    def _batch(
        self, ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray
    ) -> pa.RecordBatch:
        length = self._layout.sequence_length
        padding = (0, -len(ids) % length)
        padded = np.pad(ids, padding, constant_values=self._layout.pad_id)
        rows, last_offsets = np.divmod(ends - 1, length)
        ends_per_row = np.bincount(rows, minlength=len(padded) // length)
        columns = [
            pa.FixedSizeListArray.from_arrays(padded, length),
            pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(ids), bool), padding), length
            ),
            build_list_array(doc_ids, ends_per_row),
            build_list_array((last_offsets + 1).astype(np.int32), ends_per_row),
        ]
        return pa.record_batch(columns, schema=self.schema)
