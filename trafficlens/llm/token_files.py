"""Token-id files: one compressed frame per document, readable one document at a time.

A token table is a folder of Parquet files whose rows are blocks of consecutive
documents in ascending ``doc_id`` order:

=================  ==========================================================
``part``, ``block``  place of the block in the table
``first_doc``      smallest ``doc_id`` of the block, to find a document's block
``part_start``     ids stored before this block in the same part
``doc_ids``        the documents, in order
``offsets``        where each document's frame ends in ``frames``
``n_tokens``       ids of each document, end id included
``frames``         zstandard frames, one per document, joined
``dictionary``     hash of the shared dictionary the frames need
=================  ==========================================================

Short documents compress badly on their own, so all frames share one zstandard
dictionary, stored beside the blocks under its hash. Ids are little-endian unsigned
integers, 16 bits wide where the vocabulary allows it and 32 otherwise.

Spark's writer publishes the files when the job commits, so a lost executor leaves
neither half a file nor a repeated one.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.words import bounded_batches, row_slices
from trafficlens.session import new_table_path

BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 64 << 10
#: Documents and ids of each that the dictionary is trained on. It decides only how
#: small the frames get, never what they hold.
SAMPLE_DOCUMENTS, SAMPLE_IDS = 2000, 2048
CACHED_WORDS = 500_000

BLOCK_SCHEMA = ("part int, block int, first_doc long, part_start long, doc_ids array<long>, "
                "offsets array<int>, n_tokens array<int>, frames binary, dictionary string, width int")


class WordTokenizer(dict):
    """Encodes texts with a tokenizer that splits at white space, word by word.

    Every distinct word is encoded once and its ids are kept, which gives the same ids
    as encoding whole texts and is several times faster. When ``CACHED_WORDS`` are kept, a
    new generation begins. Words it meets again move over, the others go with the next
    change. So memory stays bounded and frequent words are never encoded twice.

    Normalisation and splitting take much of the tokenizer's time. Printable Latin, Greek and
    Cyrillic words in normal form need nothing but lower case and ``PIECES``, so only its model sees
    them. Others take the whole way.
    """

    #: The pieces into which the word tokenizer cuts a word.
    PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
    MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
    #: The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves.
    BYTES = dict(zip((b for b in range(256) if not 33 <= b <= 126 and not 161 <= b <= 255 or b == 173), range(256, 512)))

    def __init__(self, path: str, width: int):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.id_bytes = [i.to_bytes(width, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            low = word.lower()
            letters = low.rstrip(self.MARKS)
            if not letters.isalpha():
                ids = self._encode(word.decode("utf-8", "replace"))
            elif letters == word:
                ids = self._join(self.tokenize(word.decode()))
            else:  # the letters and the marks behind them are words of their own
                ids = self[letters] + (self[low[len(letters):]] if len(letters) < len(low) else b"")
        self[word] = ids
        return ids

    def _join(self, tokens: list) -> bytes:
        id_bytes = self.id_bytes
        return b"".join([id_bytes[t.id] for t in tokens])

    def _encode(self, word: str) -> bytes:
        """The ids of a word that is more than ASCII letters with marks behind them."""
        # Python lowers a capital sigma by its place in the word, the tokenizer does not.
        if (max(word) > "\u052f" or "\u03a3" in word or not word.isprintable()
                or not unicodedata.is_normalized("NFC", word) or any(t in word for t in self.special)):
            return b"".join([self.id_bytes[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])
        low = word.lower()
        pieces = [low] if low.isalpha() else self.PIECES.findall(low)
        return b"".join([self._join(self.tokenize(p.encode().decode("latin-1").translate(self.BYTES))) for p in pieces])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian bytes."""
        found = []
        for text in texts:
            if len(self) > CACHED_WORDS:
                self.older = dict(self)
                self.clear()
            found.append(b"".join(map(self.__getitem__, text.split())))  # at ASCII white space, as bytes do
        return found


_tokenizers: dict[tuple[str, int], WordTokenizer] = {}


def _tokenizer(path: str, width: int) -> WordTokenizer:
    """One tokenizer per Python worker, so that tasks share the kept words."""
    if (path, width) not in _tokenizers:
        _tokenizers[path, width] = WordTokenizer(path, width)
    return _tokenizers[path, width]


def id_width(tokenizer_path: str) -> int:
    """Bytes per stored id: 2 if every id of the vocabulary fits, else 4."""
    from tokenizers import Tokenizer

    return 2 if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else 4


def train_dictionary(docs: DataFrame, tokenizer_path: str, width: int) -> bytes:
    """A zstandard dictionary from the id arrays of a bounded sample of documents.

    A document's hash decides whether it is in the sample, so that only about
    ``SAMPLE_DOCUMENTS`` beginnings of texts leave their tasks, however many tasks there are.
    """
    share = SAMPLE_DOCUMENTS / max(docs.count(), 1)
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    sample = docs.where(place < share).select(F.substring("text", 1, 4 * SAMPLE_IDS).alias("text")).distinct()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in row_slices(batch):
                ids = _tokenizer(tokenizer_path, width).encode(texts)
                yield pa.RecordBatch.from_arrays([pa.array([i[:SAMPLE_IDS * width] for i in ids], pa.binary())], ["ids"])

    arrays = sorted(bytes(r.ids) for r in sample.mapInArrow(encode, "ids binary").collect() if r.ids)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform arrays: their content serves as it is
        return b"".join(arrays)[-DICTIONARY_BYTES:]


def _compression_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if len(dictionary) >= 8 else None


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write them as a token table to ``path``.

    Rows are dealt out by ranges of ``doc_id``. A null or empty text is stored as the
    end id alone; rows without an id come first; repeated rows are each stored.
    An empty input gives an empty table. Other columns are ignored.
    """
    spark = docs.sparkSession
    width = id_width(tokenizer_path)
    bounded_batches(spark)
    dictionary = train_dictionary(docs, tokenizer_path, width)
    name = hashlib.sha256(dictionary).hexdigest()
    end = int(end_id).to_bytes(width, "little")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number, written = TaskContext.get().partitionId(), 0, 0
        shared = _compression_dictionary(dictionary)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True)
        tokenizer = _tokenizer(tokenizer_path, width)
        ids, frames, counts, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            row = {"part": part, "block": number, "first_doc": ids[0], "part_start": written, "doc_ids": ids,
                   "offsets": np.cumsum([len(f) for f in frames]).tolist(), "n_tokens": counts,
                   "frames": b"".join(frames), "dictionary": name, "width": width}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_ARROW)

        for batch in batches:
            for rows, texts in row_slices(batch):
                for doc_id, encoded in zip(rows.column("doc_id").to_pylist(), tokenizer.encode(texts)):
                    frame = compressor.compress(encoded + end)
                    if ids and held + len(frame) > BLOCK_BYTES:
                        yield block()
                        number, written = number + 1, written + sum(counts)
                        ids, frames, counts, held = [], [], [], 0
                    ids.append(doc_id)
                    frames.append(frame)
                    counts.append(len(encoded) // width + 1)
                    held += len(frame)
        if ids:
            yield block()

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame([(name, bytearray(dictionary))], "hash string, content binary").coalesce(1) \
        .write.parquet(f"{path}/dictionary")


_BLOCK_ARROW = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("first_doc", pa.int64()), ("part_start", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int32())), ("n_tokens", pa.list_(pa.int32())),
    ("frames", pa.binary()), ("dictionary", pa.string()), ("width", pa.int32())])


def read_dictionary(spark: SparkSession, path: str) -> dict[str, bytes]:
    """The shared dictionary by its hash (one row of at most ``DICTIONARY_BYTES``)."""
    return {r.hash: bytes(r.content) for r in spark.read.parquet(f"{path}/dictionary").collect()}


def _open_block(row: dict, dictionaries: dict[str, bytes]) -> Iterator[tuple[int, int, np.ndarray]]:
    content = dictionaries[row["dictionary"]]
    if hashlib.sha256(content).hexdigest() != row["dictionary"]:
        raise ValueError("the token table's dictionary does not match its hash")
    reader = zstandard.ZstdDecompressor(dict_data=_compression_dictionary(content))
    begin = 0
    for doc_id, end, count in zip(row["doc_ids"], row["offsets"], row["n_tokens"]):
        ids = np.frombuffer(reader.decompress(row["frames"][begin:end]), f"<u{row['width']}")
        if len(ids) != count:
            raise ValueError(f"document {doc_id} holds {len(ids)} ids, its index says {count}")
        yield doc_id, count, ids
        begin = end


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document, decompressing nothing but its own frames.

    Parquet statistics on ``first_doc`` skip the blocks that begin after it; the offset
    index finds the frame. Returns one array per stored row with this id.
    """
    rows = (spark.read.parquet(f"{path}/blocks").where(F.col("first_doc") <= doc_id)
            .where(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
            .orderBy("part", "block").toLocalIterator())
    dictionaries = read_dictionary(spark, path)
    found = []
    for row in rows:
        begins = [0, *row.offsets[:-1]]
        for i in (i for i, d in enumerate(row.doc_ids) if d == doc_id):
            one = row.asDict() | {"doc_ids": [doc_id], "offsets": [row.offsets[i] - begins[i]],
                                  "n_tokens": [row.n_tokens[i]], "frames": row.frames[begins[i]:row.offsets[i]]}
            found += [ids for _, _, ids in _open_block(one, dictionaries)]
    return found


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document with its place in the id stream and a checksum of its ids.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of the
    ids as unsigned 32-bit little-endian integers). All are read back from the files.
    """
    stored = spark.read.parquet(f"{path}/blocks")
    # One row per part, so as many as the table has files.
    totals = (stored.select("part", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
              .groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect())
    starts = dict(zip((r.part for r in totals), itertools.accumulate((r.n for r in totals), initial=0)))
    dictionaries = read_dictionary(spark, path)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                start, out = starts[row["part"]] + row["part_start"], []
                for doc_id, count, ids in _open_block(row, dictionaries):
                    out.append((doc_id, start, count, zlib.crc32(ids.astype("<u4").tobytes())))
                    start += count
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored.mapInArrow(index, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_to_files(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write ``docs`` as a token table in the shared folder and return its index."""
    path = new_table_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer_path, end_id)
    return token_index(docs.sparkSession, path)
