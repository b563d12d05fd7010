"""Token ids in compressed files that can be searched without unpacking them.

The documents, in the order of their ids, are cut into shards, and the token
ids of a shard are stored as a wavelet matrix.  Its first bit plane holds the
top bit of every id in order.  Each further plane holds the next bit, after
the ids with a 0 in the plane before have moved ahead of those with a 1.  With
the number of ones before each block of a plane, a token can be read, counted
and located by looking at one place in each plane.

Spark writes and reads the shards as Parquet files, one row a shard, on any
file system it knows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tickline.llm.tables import batched, documents, id_and_text, original_id, rows
from tickline.llm.words import pieces
from tickline.session import run_folder

SHARD_TOKENS = 1_000_000
TEXT_BYTES = 4 << 20  # of documents encoded together
KNOWN_BYTES = 8 << 20  # of words whose ids are remembered
MERGED_WORDS = 100  # in one call of the tokenizer
BLOCK_BYTES = 64  # of a plane, for each of which the ones before it are stored
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # without the apostrophe, which starts contractions
_LATIN_WORD = f"^[{_LETTERS}{_CAPITALS}]+[{re.escape(_MARKS)}]*$"
_LATIN_PART = f"^([{_LETTERS}]+|[{re.escape(_MARKS)}]+)$"
SHARD_SCHEMA = "part long, shard long, doc_ids array<long>, lengths array<long>, n_tokens long, bits int, planes binary, ones binary"


class WaveletMatrix:
    """A sequence of token ids as bit planes."""

    def __init__(self, size: int, planes: np.ndarray, ones: np.ndarray) -> None:
        self.size = size
        self.planes = planes  # one row of packed bits for each bit of an id, the top bit first
        self.ones = ones  # ones before each block, and in all at the end

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        width = -(-len(ids) // (8 * BLOCK_BYTES)) * BLOCK_BYTES
        planes = np.zeros((bits, width), np.uint8)
        for plane, bit in enumerate(reversed(range(bits))):
            one = (ids & (1 << bit)).astype(bool)
            packed = np.packbits(one)
            planes[plane, : len(packed)] = packed
            ids = np.concatenate((ids.compress(~one), ids.compress(one)))
        blocks = np.bitwise_count(planes.reshape(bits, -1, BLOCK_BYTES)).sum(2, dtype=np.uint32)
        return cls(len(ids), planes, np.pad(np.cumsum(blocks, 1, dtype=np.uint32), ((0, 0), (1, 0))))

    def _ones_before(self, plane: int, end: int) -> int:
        block, rest = divmod(end, 8 * BLOCK_BYTES)
        if not rest:
            return int(self.ones[plane, block])
        part = self.planes[plane, block * BLOCK_BYTES : (block + 1) * BLOCK_BYTES]
        return int(self.ones[plane, block]) + int(np.unpackbits(part, count=rest).sum())

    def __getitem__(self, at: int) -> int:
        """The id at position ``at``."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for plane in range(len(self.planes)):
            bit = self.planes[plane, at >> 3] >> (7 - (at & 7)) & 1
            ones = self._ones_before(plane, at)
            at = self._zeros(plane) + ones if bit else at - ones
            value = value << 1 | int(bit)
        return value

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` stands before position ``end``, or in all."""
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def find(self, token: int, nth: int) -> int:
        """Position of the occurrence number ``nth`` (from 0) of ``token``."""
        start, stop = self._range(token, self.size)
        if not 0 <= nth < stop - start:
            raise IndexError(nth)
        at = start + nth
        for plane in reversed(range(len(self.planes))):
            zeros = self._zeros(plane)
            at = self._nth(plane, at - zeros, True) if at >= zeros else self._nth(plane, at, False)
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        bits = len(self.planes)
        kind = np.uint16 if bits <= 16 else np.uint32
        out = np.zeros(self.size, kind)
        for bit, plane in enumerate(reversed(range(bits))):
            one = np.unpackbits(self.planes[plane], count=self.size).view(bool)
            zeros = self._zeros(plane)
            before = np.empty_like(out)
            before[np.flatnonzero(~one)] = out[:zeros]
            before[np.flatnonzero(one)] = out[zeros:] | kind(1 << bit)
            out = before
        return out

    def _zeros(self, plane: int) -> int:
        return self.size - int(self.ones[plane, -1])

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` stand after the last plane."""
        if token < 0 or token >> len(self.planes):
            return 0, 0
        start = 0
        for plane, bit in enumerate(reversed(range(len(self.planes)))):
            low, high = self._ones_before(plane, start), self._ones_before(plane, end)
            if token >> bit & 1:
                start, end = self._zeros(plane) + low, self._zeros(plane) + high
            else:
                start, end = start - low, end - high
        return start, end

    def _nth(self, plane: int, n: int, bit: bool) -> int:
        """Position of bit number ``n`` (from 0) among the ones, or zeros, of a plane."""
        before = self.ones[plane].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * 8 * BLOCK_BYTES - before
        block = int(np.searchsorted(before, n, side="right")) - 1
        part = np.unpackbits(self.planes[plane, block * BLOCK_BYTES : (block + 1) * BLOCK_BYTES])
        return block * 8 * BLOCK_BYTES + int(np.flatnonzero(part == bit)[n - before[block]])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text, close it with ``end_id``, and write the ids to a new folder ``path`` in ascending ``doc_id`` order.

    A null ``doc_id`` comes first.  Null and empty texts have the end id
    only.  Repeated rows are written as often as they occur.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder, part, shard = _TextEncoder(tokenizer.value), TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0
        for doc_id, found in encoder.encoded(rows(batches)):
            doc_ids.append(doc_id)
            ids.append(np.append(found, np.uint32(end_id)))
            size += len(ids[-1])
            if size >= SHARD_TOKENS:
                yield part, shard, *_packed(doc_ids, ids)
                doc_ids, ids, size, shard = [], [], 0, shard + 1
        if doc_ids:
            yield part, shard, *_packed(doc_ids, ids)

    numbers = pa.list_(pa.int64())
    kinds = [pa.int64(), pa.int64(), numbers, numbers, pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    names = [column.split()[0] for column in SHARD_SCHEMA.split(", ")]
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    in_order = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = in_order.mapInArrow(lambda batches: batched(shards(batches), schema, size=1), SHARD_SCHEMA)
    files.write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files: ``part`` and ``shard``, ``doc_id``, ``start`` in the shard, ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers.
    """

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for part, shard, doc_ids, lengths, n_tokens, bits, planes, ones in rows(batches):
            ids = open_shard(n_tokens, bits, planes, ones).ids().astype("<u4")
            start = 0
            for doc_id, length in zip(doc_ids, lengths, strict=True):
                yield part, shard, doc_id, start, length, ids[start : start + length].tobytes()
                start += length

    names = ["part", "shard", "doc_id", "start", "n_tokens"]
    schema = pa.schema([*((name, pa.int64()) for name in names), ("ids", pa.binary())])
    return (
        spark.read.schema(SHARD_SCHEMA)
        .parquet(path)
        .mapInArrow(
            lambda batches: batched(unpacked(batches), schema, size=500),
            "part long, shard long, doc_id long, start long, n_tokens long, ids binary",
        )
        .withColumn("doc_id", original_id())
    )


def open_shard(n_tokens: int, bits: int, planes: bytes, ones: bytes) -> WaveletMatrix:
    """The searchable ids of one row of the files."""
    return WaveletMatrix(
        n_tokens, np.frombuffer(planes, np.uint8).reshape(bits, -1), np.frombuffer(ones, "<u4").reshape(bits, -1)
    )


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """``part``, ``shard`` and ``before``, the number of ids in all shards before it."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path).select("part", "shard", "n_tokens")
    earlier = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)  # one row for each partition written
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.sum("n").over(earlier).alias("first"))
    within = W.partitionBy("part").orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    before = F.coalesce("first", F.lit(0)) + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return shards.join(parts, "part").select("part", "shard", before.alias("before"))


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the ``word_bpe_49k.json`` ids of all documents to files and read back where each stands, with a checksum."""
    path = run_folder(spark, "token_files")
    write_token_files(documents(spark, root), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    found = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return found.join(shard_starts(spark, path), ["part", "shard"]).select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def _packed(doc_ids: list[int], ids: list[np.ndarray]) -> tuple:
    matrix = WaveletMatrix.build(np.concatenate(ids))
    planes, ones = matrix.planes.tobytes(), matrix.ones.astype("<u4").tobytes()
    return list(doc_ids), list(map(len, ids)), matrix.size, len(matrix.planes), planes, ones


def _runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these starts and lengths, one after another."""
    shifts = starts - (np.cumsum(lengths) - lengths)
    return values[np.arange(lengths.sum()) + np.repeat(shifts, lengths)]


class _TextEncoder:
    """Encodes many texts together, each distinct word once.

    Only for tokenizers that drop white space before they merge, as then no
    token depends on the words around it.  Most words are Latin letters,
    perhaps with punctuation behind.  If the tokenizer turns such a word into
    its lower-case letters and the punctuation, the two parts are merged apart
    and remembered, so that a word costs little in another place of a
    sentence.  Such parts are merged many in one call, where the tokenizer
    marks the last token of each.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_padding()  # words of one call have different lengths
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.symbols = {ord(c): "".join(self._prepared(c)) for c in _LETTERS + _MARKS}
        self.splits = self._splits()
        self._forget()

    def encoded(self, docs: Iterator[tuple[int, bytes]]) -> Iterator[tuple[int, np.ndarray]]:
        """Each document's id with the token ids of its text."""
        doc_ids, texts, size = [], [], 0
        for doc_id, text in docs:
            if size + len(text) > TEXT_BYTES:
                yield from zip(doc_ids, self.ids(texts), strict=True)
                doc_ids, texts, size = [], [], 0
            if len(text) > TEXT_BYTES:
                yield doc_id, np.concatenate([self.ids([piece])[0] for piece in pieces(text)])
                continue
            doc_ids.append(doc_id)
            texts.append(text)
            size += len(text)
        yield from zip(doc_ids, self.ids(texts), strict=True)

    def ids(self, texts: list[bytes]) -> list[np.ndarray]:
        """The token ids of each text."""
        if self.parts.nbytes > KNOWN_BYTES:
            self._forget()
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.flatten().dictionary_encode()
        parts = self._places(words.dictionary)
        lengths = self.lengths[parts]
        known = _runs(self.values, self.starts[parts].ravel(), lengths.ravel())
        lengths = lengths.sum(1)
        at = words.indices.to_numpy()
        found = _runs(known, (np.cumsum(lengths) - lengths)[at], lengths[at])
        ends = np.append(0, np.cumsum(lengths[at]))[split.offsets.to_numpy()]
        return [found[start:end] for start, end in zip(ends[:-1], ends[1:], strict=True)]

    def _forget(self) -> None:
        self.parts = pa.array([], pa.large_string())
        self.starts, self.lengths = np.empty(0, np.int64), np.empty(0, np.int64)  # of the ids of each part in ``values``
        self.values = np.empty(0, np.uint32)

    def _places(self, words: pa.Array) -> np.ndarray:
        """The numbers of the two parts of each word among the known parts; the second part may be empty."""
        latin = pc.and_(pc.match_substring_regex(words, pattern=_LATIN_WORD), self.splits)
        letters = pc.utf8_lower(pc.utf8_rtrim(words, characters=_MARKS))
        marks = pc.utf8_ltrim(words, characters=_LETTERS + _CAPITALS)
        both = pa.concat_arrays([pc.if_else(latin, letters, words), pc.if_else(latin, marks, "")]).dictionary_encode()
        places = pc.fill_null(pc.index_in(both.dictionary, value_set=self.parts), -1).to_numpy().copy()
        new = np.flatnonzero(places < 0)
        latin = pc.and_(pc.match_substring_regex(both.dictionary.take(new), pattern=_LATIN_PART), self.splits)
        latin = latin.to_numpy(zero_copy_only=False)
        new = np.concatenate((new[latin], new[~latin]))
        places[new] = len(self.parts) + np.arange(len(new))
        self._learn(both.dictionary.take(new), int(latin.sum()))
        return places[both.indices.to_numpy()].reshape(2, -1).T

    def _learn(self, parts: pa.Array, n_latin: int) -> None:
        """Remember the ids of new parts, of which the first ``n_latin`` can be merged together."""
        groups = pa.array([*range(0, n_latin, MERGED_WORDS), n_latin], pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(groups, parts[:n_latin]), pa.scalar(" ", parts.type)).to_pylist()
        merged = np.concatenate([np.empty(0, np.uint32), *map(self._merged, joined)])
        values, lengths = [self.values, merged], [self.lengths]
        if n_latin:
            lengths.append(np.diff(np.flatnonzero(self.last[merged]), prepend=-1))
        for first in range(n_latin, len(parts), MERGED_WORDS):
            found = self.tokenizer.encode_batch_fast(parts[first : first + MERGED_WORDS].to_pylist(), add_special_tokens=False)
            values.extend(np.array(one.ids, np.uint32) for one in found)
            lengths.append(np.array([len(one.ids) for one in found]))
        self.parts = pa.concat_arrays([self.parts, parts])
        self.values, self.lengths = np.concatenate(values), np.concatenate(lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _merged(self, parts: str) -> np.ndarray:
        """The ids of parts with spaces between them."""
        return np.array(self.merger.encode_batch_fast([parts.translate(self.symbols)], add_special_tokens=False)[0].ids, np.uint32)

    def _splits(self) -> bool:
        """Whether letters and punctuation are merged apart, in lower case, and the last token of each part is marked."""
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        expected = [part.translate(self.symbols) for part in ("wordàéü", ".,")]
        if not suffix or self._prepared("WordÀÉü.,") != expected:
            return False
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        return bool(self.last[self._merged(" ".join(_LETTERS + _MARKS))].sum() == len(self.symbols))

    def _prepared(self, text: str) -> list[str]:
        """The parts that the tokenizer merges apart, in the symbols it merges."""
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)] if self.tokenizer.pre_tokenizer else [normal]
