"""Token ids of a corpus as Arrow files of equal-length sequences, open to random access.

``write_token_files`` encodes documents in ascending id order, ends each with an end
token, and cuts the stream of ids into sequences of ``sequence_length``. Every Spark
partition writes one Arrow file whose record batches hold fixed-size lists:

* ``ids``: the tokens, 16 bits wide when the vocabulary allows it, else 32;
* ``mask``: true for tokens, false for the padding of a file's last sequence.

All batches of a file but the last have ``BATCH_SEQUENCES`` rows, so sequence ``i`` lies
in batch ``i // BATCH_SEQUENCES``; a memory-mapped reader returns it without copying
(``read_sequence``). A second Arrow file beside it indexes the documents: id, first token
and number of tokens within the file. The returned manifest names the files in order.

A task writes under names of its own and the manifest is committed by Spark, so files of
a failed or repeated task attempt are never listed.

Defined results: a null text counts as empty (only the end token); rows with a null id
come first; rows that share an id follow each other by a hash of
the text; an empty table gives an
empty manifest; further columns are ignored.
"""

from __future__ import annotations

import itertools
import re
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carehouse.session import stage

BATCH_SEQUENCES = 128
MANIFEST_SCHEMA = (
    "part int, file string, index_file string, documents bigint, tokens bigint, sequences bigint"
)

# Characters up to U+00FF are composed already, so lower-casing them first changes nothing
# that the tokenizer would do.
_BEYOND_LATIN = re.compile("[^\x00-\xff]")
# A line with one word: letters alone, letters with closing marks, or anything else.
_LETTERS = "a-z\xdf-\xf6\xf8-\xff"
_WORD = re.compile(f"^(?:([{_LETTERS}]+)|([{_LETTERS}]*[a-z])([.,!?;:]+)|(.+))$", re.MULTILINE)


class WordTable:
    """The ids of numbered words, in one array."""

    def __init__(self, dtype: np.dtype):
        # Looking up a word that isn't there gives it the next number.
        self.numbers: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
        self.ids = np.empty(0, dtype)
        self.ends = np.zeros(1, np.int64)

    def add(self, encoded: list[bytes]) -> None:
        """Add the ids of the words numbered last."""
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // self.ids.itemsize
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(encoded), self.ids.dtype)])

    def get(self, word: bytes) -> bytes | None:
        if word not in self.numbers:
            return None
        i = self.numbers[word]
        return self.ids[self.ends[i] : self.ends[i + 1]].tobytes()

    def encode(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered words in a row, and where each word's begin and end."""
        sizes = self.ends[numbers + 1] - self.ends[numbers]
        edges = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.arange(edges[-1]) + np.repeat(self.ends[numbers] - edges[:-1], sizes)], edges


class CorpusEncoder:
    """Encodes texts with a ``tokenizers`` file, each distinct word once.

    Word tokenizers of this kind (white space dropped, lower case, one BPE run per word)
    never merge across white space, nor between a letter and a closing mark, so the ids of
    a text are those of its words in a row. Words already met come from a table; when it has
    ``remember`` entries a new one starts, which takes over what is still in use.
    """

    def __init__(self, tokenizer_json: str, remember: int = 400_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # For lower-case Latin words, which need no normalizing and no splitting but at spaces.
        self._plain = Tokenizer.from_str(tokenizer_json)
        self._plain.normalizer = None
        self._plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if max(vocabulary.values(), default=0) < 65536 else "<u4")
        ends = [i for token, i in vocabulary.items() if token.endswith("</w>")]
        self._ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self._ends_word[ends] = True
        self._remember = remember
        self._table = self._older = WordTable(self.dtype)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian integers of ``dtype``."""
        if len(self._table.numbers) > self._remember:
            self._older, self._table = self._table, WordTable(self.dtype)
        table, split = self._table, [self._words(t or "") for t in texts]
        firsts = np.cumsum([0, *map(len, split)])
        known = len(table.numbers)
        numbers = np.fromiter(map(table.numbers.__getitem__, itertools.chain.from_iterable(split)), np.int64, firsts[-1])
        new = list(itertools.islice(reversed(table.numbers), len(table.numbers) - known))[::-1]
        table.add(self._ids_of(new))
        ids, edges = table.encode(numbers)
        return [ids[a:b].tobytes() for a, b in itertools.pairwise(edges[firsts].tolist())]

    @staticmethod
    def _words(text: str) -> list[bytes]:
        # bytes.split parts at ASCII white space alone.
        simple = _BEYOND_LATIN.search(text) is None
        return (text.lower() if simple else text).encode("utf-8", "replace").split()

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        """The ids of words that the table lacks: from the one before it, or else encoded."""
        if self._older is self._table:
            return self._encode_words(words)
        found = [self._older.get(w) for w in words]
        rest = iter(self._encode_words([w for w, ids in zip(words, found) if ids is None]))
        return [next(rest) if ids is None else ids for ids in found]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        parts = _WORD.findall(b"\n".join(words).decode())
        plain = [alone or body for alone, body, _, other in parts if not other]
        marks = list({mark for _, _, mark, _ in parts if mark})
        joined = self._plain.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids if plain else []
        ids = np.array(joined, dtype=self.dtype)
        ends = (np.flatnonzero(self._ends_word[ids]) + 1) * self.dtype.itemsize
        if len(ends) != len(plain):  # a vocabulary without word ends
            return self._encode_any([w.decode() for w in words])
        data = ids.tobytes()
        bodies = iter([data[a:b] for a, b in itertools.pairwise([0, *ends.tolist()])])
        others = iter(self._encode_any([other for _, _, _, other in parts if other]))
        closing = {"": b"", **dict(zip(marks, self._encode_any(marks)))}
        return [next(others) if other else next(bodies) + closing[mark] for _, _, mark, other in parts]

    def _encode_any(self, words: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(x.ids, dtype=self.dtype).tobytes() for x in encoded]


_ENCODERS: dict[int, CorpusEncoder] = {}


def _encoder(tokenizer_json: str) -> CorpusEncoder:
    """The encoder of this Python worker, kept between tasks with the words it knows."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = CorpusEncoder(tokenizer_json)
    return _ENCODERS[key]


class TokenFileWriter:
    """Writes one token file and its document index, a record batch at a time."""

    def __init__(self, folder: str, dtype: np.dtype, length: int, pad_id: int):
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name = uuid.uuid4().hex
        self.file, self.index_file = f"{folder}/{name}.arrow", f"{folder}/{name}.index.arrow"
        self._dtype, self._length, self._pad = dtype, length, pad_id
        self._kind = pa.from_numpy_dtype(dtype)
        self._schema = pa.schema(
            {"ids": pa.list_(self._kind, length), "mask": pa.list_(pa.bool_(), length)}
        )
        self._index_schema = pa.schema(
            {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()}
        )
        self._out = files.open_output_stream(f"{path}/{name}.arrow")
        self._index_out = files.open_output_stream(f"{path}/{name}.index.arrow")
        self._data = ipc.new_file(self._out, self._schema)
        self._index = ipc.new_file(self._index_out, self._index_schema)
        self._rest = b""
        self.tokens = self.documents = self.sequences = 0

    def add(self, doc_ids: list[int | None], encoded: list[bytes]) -> None:
        sizes = np.array([len(x) // self._dtype.itemsize for x in encoded], dtype=np.int64)
        starts = self.tokens + np.cumsum(sizes) - sizes
        self._index.write_batch(
            pa.record_batch([pa.array(doc_ids, pa.int64()), starts, sizes], schema=self._index_schema)
        )
        self.tokens += int(sizes.sum())
        self.documents += len(encoded)
        data, full = b"".join([self._rest, *encoded]), BATCH_SEQUENCES * self._length * self._dtype.itemsize
        whole = len(data) - len(data) % full
        for at in range(0, whole, full):
            self._write(np.frombuffer(data, self._dtype, full // self._dtype.itemsize, at))
        self._rest = data[whole:]

    def _write(self, ids: np.ndarray) -> None:
        short = -len(ids) % self._length
        mask = np.ones(len(ids) + short, dtype=bool)
        if short:
            mask[len(ids):] = False
            ids = np.concatenate([ids, np.full(short, self._pad, self._dtype)])
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self._length) for x in (ids, mask)]
        self._data.write_batch(pa.record_batch(columns, schema=self._schema))
        self.sequences += len(columns[0])

    def close(self) -> None:
        if self._rest:
            self._write(np.frombuffer(self._rest, self._dtype))
        for x in (self._data, self._index, self._out, self._index_out):
            x.close()


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int = 2,
    sequence_length: int = 2048,
    partitions: int | None = None,
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into Arrow files under ``folder``; returns the manifest.

    ``folder`` must be reachable by every executor. The manifest has one row per file, in
    document order by ``part``: file, index_file, documents, tokens, sequences.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    if folder.startswith("file:"):  # Spark writes file:/folder as well as file:///folder
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    folder = folder if "://" in folder else f"file://{folder}"

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer = _encoder(tokenizer_json), None
        end = np.array([end_id], encoder.dtype).tobytes()
        for frame in frames:
            for at in range(0, len(frame), 500):
                some = frame.iloc[at : at + 500]
                writer = writer or TokenFileWriter(folder, encoder.dtype, sequence_length, end_id)
                ids = [None if pd.isna(x) else int(x) for x in some["doc_id"]]
                writer.add(ids, [x + end for x in encoder.encode(some["text"].tolist())])
        if writer:
            writer.close()
            row = (TaskContext.get().partitionId(), writer.file, writer.index_file)
            row += (writer.documents, writer.tokens, writer.sequences)
            yield pd.DataFrame([row], columns=[c.split()[0] for c in MANIFEST_SCHEMA.split(", ")])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    # Rows that share an id may spread over several ranges; the text's hash decides between them.
    order = ["doc_id", F.xxhash64("text")]
    rows = rows.repartitionByRange(partitions, *order) if partitions else rows.repartitionByRange(*order)
    return stage(rows.sortWithinPartitions(*order).mapInPandas(write, MANIFEST_SCHEMA), "token-files")


def _open(uri: str):
    """A reader of an Arrow file: memory-mapped when local, else through its file system."""
    files, path = fs.FileSystem.from_uri(uri)
    local = isinstance(files, fs.LocalFileSystem)
    return ipc.open_file(pa.memory_map(path) if local else files.open_input_file(path))


def read_sequence(file: str, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of sequence ``i`` of a token file; the ids are not copied."""
    batch = _open(file).get_batch(i // BATCH_SEQUENCES)
    ids, mask = (batch.column(c)[i % BATCH_SEQUENCES].values for c in (0, 1))
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def read_documents(file: str, index_file: str) -> Iterator[tuple[int | None, int, list[np.ndarray]]]:
    """Each document of a token file: id, first token, and its ids in one or more pieces."""
    reader, index = _open(file), _open(index_file)
    ids, base, batch = np.empty(0, np.uint16), 0, -1
    for k in range(index.num_record_batches):
        rows = index.get_batch(k)
        for doc_id, start, n in zip(*(rows.column(c).to_pylist() for c in range(3))):
            pieces, at, end = [], start, start + n
            while at < end:
                while at >= base + len(ids):
                    base, batch = base + len(ids), batch + 1
                    ids = reader.get_batch(batch).column(0).flatten().to_numpy()
                pieces.append(ids[at - base : end - base])
                at += len(pieces[-1])
            yield doc_id, start, pieces


def read_token_documents(manifest: DataFrame) -> DataFrame:
    """Read token files back: one row per document, from the files named by ``manifest``.

    Output: doc_id, start (tokens of all documents before it), n_tokens, ids_crc32 (of the
    ids as little-endian 32-bit integers), file, file_start (first token within the file).
    """

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", "start", "n_tokens", "ids_crc32", "file", "file_start"]
        for frame in frames:
            for file, index_file, before in zip(frame["file"], frame["index_file"], frame["before"]):
                documents = read_documents(file, index_file)
                while some := list(itertools.islice(documents, 5000)):
                    rows = []
                    for doc_id, start, pieces in some:
                        crc = 0
                        for ids in pieces:
                            crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
                        rows.append((doc_id, before + start, sum(map(len, pieces)), crc, file, start))
                    out = pd.DataFrame(rows, columns=names)
                    yield out.astype({"doc_id": "Int64"})

    # One row per file: the running sum is over as many rows as there are files.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, file string, file_start bigint"
    return files.repartition(max(1, manifest.count())).mapInPandas(read, schema)
