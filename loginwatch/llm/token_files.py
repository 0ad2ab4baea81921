"""Tokenizes documents and stores their ids in files that open at any document.

A file is a row of independent zstandard frames, one for each document, in the order asked
for (by ``doc_id`` unless told otherwise). At its end are two frames that zstandard readers skip:

* the ids of the documents: width of a token id in bytes (1 byte), then for each document a
  flag (1 byte, 0 for a null id) and the id (8 bytes);
* the seek table of the public seekable format: compressed size, size and checksum (the low
  32 bits of XXH64) of each frame, then their number, a flag byte and a magic number.

A reader finds a document in these tables and decompresses its frame only. ``zstd -d`` turns a
file into the plain ids of all its documents. All numbers are little-endian.

Each attempt at writing a file takes a new name. The list of files, a table in the folder
``files`` beside them, names those of the attempts that succeeded and their order. So a lost
executor leaves a file that nobody reads, and :func:`stored_token_files` finds a corpus again from
its folder alone.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loginwatch.llm.remembered import Remembered
from loginwatch.llm.words import SPACED, Words, blocks, distinct_words, find_words
from loginwatch.session import new_work_dir

END_ID = 1
SKIP_IDS, SKIP_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CACHE = 400_000
_MARK = "\x01"
FILES = "part bigint, name string, documents bigint, tokens bigint"


def _drops_case_and_space(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer's own normalizer lower-cases and its own splitter drops white space."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(" A \t\n B "))
    return [piece for piece, _ in pieces] == ["a", "b"]


class WordEncoder:
    """Encodes texts, word by word if the tokenizer drops white space and lower-cases letters.

    Such a tokenizer never joins what white space parts, so a text's ids are those of its
    words, one after the other. Words recur: the different words of a block of texts are
    looked up once, and those met lately are remembered. New words are encoded in one go, with
    a control character between them whose id tells where one ends. Any other tokenizer gets
    whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.kind = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.by_word = _drops_case_and_space(tokenizer)
        self.known: Remembered[bytes, bytes] = Remembered(self._learn, CACHE)
        self.mark = self._ids(_MARK)
        # Added tokens may be spelt with capitals or not at all; texts with one stay as they are.
        self.added = [t.content.encode().lower() for t in tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)

    def _learn(self, words: list[bytes]) -> list[bytes]:
        plain = [w for w in words if b"\x01" not in w] if len(self.mark) == 1 else []
        new = {w: self._ids(w.decode()).tobytes() for w in set(words) - set(plain)}
        for at in range(0, len(plain), 4096):
            part = plain[at : at + 4096]
            ids = self._ids(f" {_MARK} ".join(w.decode() for w in part) + f" {_MARK}")
            ends = np.flatnonzero(ids == self.mark[0])
            start = 0
            for word, end in zip(part, ends.tolist(), strict=True):
                new[word] = ids[start:end].tobytes()
                start = end + 1
        return [new[w] for w in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        if not self.by_word:
            return [np.array(e.ids, self.kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        out = self._encode_words(find_words(texts, SPACED))
        for i, text in enumerate(texts):
            data = text.encode()
            low = data.lower()
            if any(a in low for a in self.added):
                out[i] = b"".join(self.known.of(data.split()))
        return out

    def _encode_words(self, words: Words) -> list[bytes]:
        number, one = distinct_words(words)
        different = [words.data[a:b] for a, b in zip(words.start[one].tolist(), words.end[one].tolist(), strict=True)]
        ids = self.known.of(different)
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // self.kind.itemsize
        begin = np.cumsum(size) - size
        # Each word takes the ids of its like.
        length = size[number]
        ends = np.concatenate(([0], np.cumsum(length)))
        taken = np.frombuffer(b"".join(ids), self.kind)[np.repeat(begin[number] - ends[:-1], length) + np.arange(ends[-1])]
        return [taken[a:b].tobytes() for a, b in zip(ends[words.first[:-1]].tolist(), ends[words.first[1:]].tolist(), strict=True)]


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, so that later tasks find the words of earlier ones."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks are the unit of parallel work
        _ENCODERS[path] = WordEncoder(Tokenizer.from_file(path))
    return _ENCODERS[path]


def _skipped(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


class TokenWriter:
    """Writes one file, document by document."""

    def __init__(self, out, width: int) -> None:
        self.out, self.width = out, width
        self.ids, self.table = bytearray([width]), bytearray()
        self.documents = self.tokens = 0
        self.compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.out.write(frame)
        self.ids += struct.pack("<?q", doc_id is not None, doc_id or 0)
        self.table += struct.pack("<III", len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF)
        self.documents += 1
        self.tokens += len(ids) // self.width

    def close(self) -> None:
        self.out.write(_skipped(SKIP_IDS, bytes(self.ids)))
        self.out.write(_skipped(SKIP_TABLE, bytes(self.table) + struct.pack("<IBI", self.documents, 0x80, SEEKABLE)))
        self.out.close()


class TokenReader:
    """Reads a file from any source with ``seek`` and ``read``."""

    def __init__(self, source) -> None:
        self.source = source
        size = source.seek(0, 2) or source.tell()
        source.seek(size - 9)
        n, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE:
            raise ValueError("not a file of token frames")
        table_at = size - 9 - 12 * n - 8
        ids_at = table_at - 1 - 9 * n - 8
        source.seek(ids_at + 8)
        head = source.read(1 + 9 * n)
        self.kind = np.dtype(f"<u{head[0]}")
        self.doc_ids = [i if known else None for known, i in struct.iter_unpack("<?q", head[1:])]
        source.seek(table_at + 8)
        self.table = np.frombuffer(source.read(12 * n), "<u4").reshape(n, 3)
        self.start = np.concatenate(([0], np.cumsum(self.table[:, 0], dtype=np.int64)))
        self.decompressor = zstandard.ZstdDecompressor()

    def read(self, number: int) -> np.ndarray:
        """The ids of the file's ``number``-th document."""
        self.source.seek(int(self.start[number]))
        size, length, checksum = self.table[number].tolist()
        ids = self.decompressor.decompress(self.source.read(size), max_output_size=length) if length else b""
        if len(ids) != length or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {self.doc_ids[number]} is damaged")
        return np.frombuffer(ids, self.kind).astype("<u4")


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID, order: Sequence[Column] = ()) -> DataFrame:
    """Writes ``docs`` (``doc_id``, ``text``) to ``folder`` and returns the list of files.

    ``folder`` must be shared by all executors (a path, or a URI such as ``hdfs://`` or
    ``s3://``). Each document gets ``end_id`` at its end; a null text is an empty one. Documents
    are sorted by the columns in ``order``, or by ``doc_id`` if there are none; nulls come first,
    and rows with equal keys are sorted by the text's checksum. The list has ``part`` (the file's
    place in the order), ``path``, ``documents`` and ``tokens``, and is stored with the files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, name = word_encoder(tokenizer_path), None, f"{uuid.uuid4().hex}.zst"
        end = np.array([end_id], encoder.kind).tobytes()
        for batch in batches:
            for part in blocks(batch, "text"):
                if writer is None:
                    store, place = fs.FileSystem.from_uri(f"{folder}/{name}")
                    store.create_dir(os.path.dirname(place))
                    writer = TokenWriter(store.open_output_stream(place, compression=None), encoder.kind.itemsize)
                encoded = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoded, strict=True):
                    writer.add(doc_id, ids + end)
        if writer is not None:
            writer.close()
            row = {"part": TaskContext.get().partitionId(), "name": name, "documents": writer.documents, "tokens": writer.tokens}
            yield pa.RecordBatch.from_pylist([row])

    named = {f"order_{i}": column for i, column in enumerate(order)}
    # The checksum parts rows with equal keys, such as those without an id.
    keys = [*(named or ["doc_id"]), F.crc32("text")]
    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", *(column.alias(key) for key, column in named.items()))
        .repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
    )
    ordered.mapInArrow(run, FILES).write.parquet(f"{folder}/files")
    return stored_token_files(docs.sparkSession, folder)


def stored_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The list of the token files in ``folder``, wherever that lies now."""
    files = spark.read.schema(FILES).parquet(f"{folder}/files")
    return files.select("part", F.concat(F.lit(f"{folder}/"), "name").alias("path"), "documents", "tokens")


def read_token_files(files: DataFrame) -> DataFrame:
    """What the listed files hold, one row for each document: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` (of the ids as 32-bit integers), ``path`` and
    ``number`` (the document's place in that file, from 0)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                store, place = fs.FileSystem.from_uri(file["path"])
                with store.open_input_file(place) as source:
                    reader, start, rows = TokenReader(source), file["first"], []
                    for number, doc_id in enumerate(reader.doc_ids):
                        ids = reader.read(number)
                        rows.append({"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.tobytes()), "path": file["path"], "number": number})
                        start += len(ids)
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    numbers = ["doc_id", "start", "n_tokens", "ids_crc32"]
    kinds = pa.schema([*((c, pa.int64()) for c in numbers), ("path", pa.string()), ("number", pa.int64())])
    # One row for each file: a short list, whatever the files hold.
    first = F.sum("tokens").over(W.orderBy("part")) - F.col("tokens")
    listed = files.withColumn("first", first).repartition(max(1, files.count()))
    return listed.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, path string, number bigint")


def encode_documents(docs: DataFrame, order: Sequence[Column] = ()) -> DataFrame:
    """Writes ``docs`` to a new folder of the session's shared storage and reads the files back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(docs, tokenizer, new_work_dir(docs.sparkSession, "tokens"), order=order))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token files of the ``documents`` table, read back."""
    return encode_documents(spark.read.parquet(f"{tables}/documents.parquet")).drop("path", "number")
