"""Write token ids of documents as Arrow files of equal-length sequences and read them back.

Each file is an Arrow IPC file whose record batches hold two fixed-size-list columns: row r of ``ids``
is sequence r, and row r of ``mask`` has one bit per token, 1 for tokens of documents and 0 for the
padding of a file's last sequence. Any sequence or token range can be used in place in a mapped file.
Documents follow each other without gaps; the index that :func:`write_token_files` returns tells
where each one begins.
"""

from __future__ import annotations

import functools
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from wearline.llm.words import SPACE, HashTable, hash_runs, join_texts, slices
from wearline.session import materialize, work_dir

SEQUENCE = 2048
BATCH_SEQUENCES = 256
KNOWN_PIECES = 1_200_000

# Bytes by kind: 0 apostrophes and all beyond ASCII, 1 letters, 2 digits, 3 other marks, 4 white space.
KIND = np.full(256, 3, np.int8)
KIND[[39, *range(128, 256)]], KIND[[*range(65, 91), *range(97, 123)]], KIND[48:58], KIND[SPACE] = 0, 1, 2, 4
#: Whether a token always ends between a byte of the row's kind and one of the column's.
CUT = np.array([[0, 0, 0, 0, 1], [0, 0, 1, 1, 1], [0, 1, 1, 1, 1], [0, 1, 1, 0, 1], [1, 1, 1, 1, 0]], bool).ravel()
PLAIN = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")
ACCENTED_CAPITAL = regex.compile(r"[A-Z]\p{M}")


class WordEncoder:
    """Encode texts with a tokenizer that ignores case and splits at white space, digits and marks.

    Texts are cut where a token always ends; each distinct piece is encoded once while it is remembered.
    """

    def __init__(self, path: str):
        self.tokenizer, self.plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        # Lower-case letters pass the tokenizer's own normalizer and word pattern unchanged.
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 65536 else np.uint32
        self._forget()

    def _forget(self) -> None:
        self.known, self.begin, self.ids = HashTable(), np.zeros(1, np.int64), np.zeros(0, self.dtype)

    def _learn(self, pieces: list[str]) -> None:
        plain = [bool(PLAIN.fullmatch(p)) for p in pieces]
        easy = [p for p, is_plain in zip(pieces, plain, strict=True) if is_plain]
        groups = self.plain.encode_batch([" ".join(easy[i: i + 100]) for i in range(0, len(easy), 100)], add_special_tokens=False)
        others = self.tokenizer.encode_batch([p for p, is_plain in zip(pieces, plain, strict=True) if not is_plain], add_special_tokens=False)
        owner = np.concatenate([np.zeros(0, np.int64), *(100 * k + np.array(e.word_ids, np.int64) for k, e in enumerate(groups))])
        sizes = np.zeros(len(pieces), np.int64)
        plain = np.array(plain, bool)
        sizes[plain] = np.bincount(owner, minlength=len(easy))
        sizes[~plain] = [len(e) for e in others]
        ids = np.zeros(sizes.sum(), self.dtype)
        of_plain = np.repeat(plain, sizes)
        ids[of_plain] = [i for e in groups for i in e.ids]
        ids[~of_plain] = [i for e in others for i in e.ids]
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, as if each whole text had been encoded by itself; null counts as empty."""
        # Special tokens depend on case, and some accents join lower-case letters only: such texts are encoded whole.
        whole = {k: self.tokenizer.encode(t, add_special_tokens=False).ids for k, t in enumerate(texts)
                 if t and ("<|" in t or not t.isascii() and ACCENTED_CAPITAL.search(t))}
        chars, begins = join_texts(["" if k in whole else t for k, t in enumerate(texts)])
        kind = KIND[chars]
        edges = np.concatenate([[0], np.flatnonzero(CUT[kind[:-1] * 5 + kind[1:]]) + 1, [len(chars)]])
        words = np.flatnonzero(kind[edges[:-1]] != 4)
        starts, ends = edges[words], edges[words + 1]
        h = hash_runs(chars, starts, ends)
        at = self.known.find(h)
        if (at < 0).any():
            new, first = np.unique(h[at < 0], return_index=True)
            if self.known.size + len(new) > KNOWN_PIECES and self.known.size:
                self._forget()
                return self.encode(texts)
            first = np.flatnonzero(at < 0)[first]
            raw = chars.tobytes()
            self._learn([raw[a:b].decode() for a, b in zip(starts[first], ends[first], strict=True)])
            self.known.add(new)
            at = self.known.find(h)
        sizes = self.begin[at + 1] - self.begin[at]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.begin[at] - upto[:-1], sizes) + np.arange(upto[-1])]
        cuts = upto[np.searchsorted(starts, begins)]
        return [np.array(whole[k], self.dtype) if k in whole else ids[a:b]
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class SequenceWriter:
    """Append ids to one Arrow file, cut into sequences of ``length``."""

    def __init__(self, uri: str, dtype: np.dtype, length: int):
        store, path = fs.FileSystem.from_uri(uri)
        self.length, self.dtype, self.waiting, self.held = length, dtype, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.uint8(), length // 8))])
        self.sink = store.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def append(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= self.length * BATCH_SEQUENCES:
            self._write(self.held - self.held % (self.length * BATCH_SEQUENCES))

    def _write(self, size: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, self.dtype)
        now, rest = ids[:size], ids[size:]
        self.waiting, self.held = [rest], len(rest)
        padding = -len(now) % self.length
        mask = np.packbits(np.concatenate([np.ones(len(now), np.uint8), np.zeros(padding, np.uint8)]))
        now = np.concatenate([now, np.zeros(padding, self.dtype)]).astype(self.dtype)
        for a in range(0, len(now), self.length * BATCH_SEQUENCES):
            b = min(len(now), a + self.length * BATCH_SEQUENCES)
            self.file.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(now[a:b]), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(mask[a // 8: b // 8]), self.length // 8)], schema=self.schema))

    def close(self) -> None:
        self._write(self.held)
        self.file.close()
        self.sink.close()


class SequenceFile:
    """Random access to a file that :class:`SequenceWriter` wrote."""

    def __init__(self, uri: str):
        store, path = fs.FileSystem.from_uri(uri)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path))
        self.length = self.reader.schema.field("ids").type.list_size

    def sequence(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask bits of one sequence."""
        batch, at = self.reader.get_batch(row // BATCH_SEQUENCES), row % BATCH_SEQUENCES
        mask = np.unpackbits(batch.column("mask")[at].values.to_numpy()).astype(bool)
        return batch.column("ids")[at].values.to_numpy(), mask

    def tokens(self, begin: int, size: int) -> np.ndarray:
        """``size`` ids from position ``begin`` of the file on, whatever sequences they are in."""
        per_batch, parts = self.length * BATCH_SEQUENCES, []
        while size:
            ids = self.reader.get_batch(begin // per_batch).column("ids").flatten().to_numpy()
            part = ids[begin % per_batch: begin % per_batch + size]
            parts.append(part)
            begin, size = begin + len(part), size - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint16)])


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, row_key: str = "doc_id", text: str = "text",
                      folder: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """Write all texts in ascending ``row_key`` order; return (file, part, row_key, begin, n_tokens) per document.

    Each document's ids are followed by ``end_id``; a null or empty text has only that. Rows that repeat
    a key are written one after the other, null keys first. ``folder`` must be shared by all executors;
    by default it is a new one below the checkpoint folder. A task that runs again writes a new file,
    and only the files named in the result count.
    """
    folder = folder or work_dir(docs.sparkSession, "token-files")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer, begin = _encoder(tokenizer), None, 0
        part = TaskContext.get().partitionId()
        uri = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:8]}.arrow"
        for batch in batches:
            for rows in slices(batch["text"].tolist()):
                some = batch.iloc[rows]
                writer = writer or SequenceWriter(uri, encoder.dtype, sequence)
                sizes = []
                for ids in encoder.encode(some["text"].tolist()):
                    writer.append(ids)
                    writer.append(np.array([end_id], encoder.dtype))
                    sizes.append(len(ids) + 1)
                ends = begin + np.cumsum(sizes)
                yield pd.DataFrame({"file": uri, "part": part, "row_key": some["row_key"], "begin": ends - sizes, "n_tokens": sizes})
                begin = int(ends[-1])
        if writer:
            writer.close()

    ordered = (docs.select(F.col(row_key).cast("long").alias("row_key"), F.col(text).alias("text"))
               .repartitionByRange("row_key").sortWithinPartitions("row_key", F.xxhash64("text")))
    index = ordered.mapInPandas(write, "file string, part int, row_key long, begin long, n_tokens long")
    return materialize(index, "token-index").withColumnRenamed("row_key", row_key)


def read_documents(index: DataFrame, row_key: str = "doc_id") -> DataFrame:
    """(row_key, start, n_tokens, ids_crc32) of every document in ``index``, from the files themselves.

    ``start`` counts the ids of all earlier documents; the checksum is that of the ids as little-endian
    32-bit integers.
    """
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    later = sizes.select(F.col("part").alias("p"), "total")
    before = (sizes.select("part").join(F.broadcast(later), F.col("p") < F.col("part"), "left")
              .groupBy("part").agg(F.coalesce(F.sum("total"), F.lit(0)).alias("base")))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, rows in batch.groupby("file", sort=False):
                file = SequenceFile(uri)
                sums = [zlib.crc32(file.tokens(b, n).astype("<u4").tobytes()) for b, n in zip(rows["begin"], rows["n_tokens"], strict=True)]
                yield pd.DataFrame({"row_key": rows["row_key"], "start": rows["base"] + rows["begin"],
                                    "n_tokens": rows["n_tokens"], "ids_crc32": sums})

    rows = index.select("file", "part", F.col(row_key).alias("row_key"), "begin", "n_tokens").join(F.broadcast(before), "part")
    return rows.mapInPandas(read, "row_key long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("row_key", row_key)
