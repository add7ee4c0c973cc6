"""Exact removal of long word spans that an earlier document already has.

Every run of ``window`` words is an edge of a De Bruijn graph over the corpus. Edges in a row
that share their smallest word k-mer (the anchor) travel as one piece, so the graph has about
one row for twenty words. Where all pieces of an anchor are equal, the path does not branch:
one minimum over the piece settles all its edges at once. Only where different pieces meet at
an anchor, at the ends of repeated spans, are the edges compared one by one, and there once
for each distinct piece, read back from its first document by its coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.words import RangeHash, as_long, bounded_batches, hash_words, rolling_hashes, row_slices
from trafficlens.session import stage

WINDOW, ANCHOR = 50, 10

_PIECES = "doc_id long, text_key long, anchor long, piece long, start int, edges int"


def smallest_in_window(values: np.ndarray, size: int) -> np.ndarray:
    """For every run of ``size`` values, the index of its smallest (the first of equals)."""
    count = len(values) - size + 1
    best, length = np.arange(len(values)), 1
    while 2 * length <= size:
        left, right = best[:-length], best[length:]
        best = np.where(values[left] <= values[right], left, right)
        length *= 2
    left, right = best[:count], best[size - length:size - length + count]
    return np.where(values[left] <= values[right], left, right)


def cut_pieces(words: np.ndarray, offsets: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Pieces of some texts: text, anchor hash, piece hash, first edge in the text, edges."""
    if len(words) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    grams = rolling_hashes(words, anchor)
    smallest = smallest_in_window(grams, window - anchor + 1)
    text = np.searchsorted(offsets, np.arange(len(smallest)), "right") - 1
    edges = np.flatnonzero(np.arange(len(smallest)) + window <= offsets[text + 1])
    if not len(edges):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    at = smallest[edges]
    first = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (np.diff(edges) != 1))))
    counts = np.diff(np.append(first, len(edges)))
    start = edges[first]
    pieces = RangeHash(words)(start, start + counts + window - 1)
    return text[start], grams[at[first]], pieces, start - offsets[text[start]], counts


def repeated_pieces(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """Pieces whose anchor occurs in several documents.

    Adds ``first_doc``, the smallest document of the anchor, and ``branches``, whether
    different pieces meet there.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in row_slices(batch):
                text, *columns, start, edges = cut_pieces(*hash_words(texts), window, anchor)
                if len(text):
                    # without the text, which would be copied for every piece
                    rows = rows.select(["doc_id", "text_key"]).take(pa.array(text))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id"), rows.column("text_key"), *map(as_long, columns),
                         pa.array(start, pa.int32()), pa.array(edges, pa.int32())],
                        ["doc_id", "text_key", "anchor", "piece", "start", "edges"])

    pieces = stage(docs.where("doc_id IS NOT NULL").mapInArrow(cut, _PIECES), docs.sparkSession, "pieces")
    anchors = (pieces.groupBy(F.col("anchor").alias("_anchor"))
               .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
                    F.min("piece").alias("low"), F.max("piece").alias("high"))
               .where("first_doc < last_doc")
               .select("_anchor", "first_doc", (F.col("low") != F.col("high")).alias("branches")))
    # As a table, the anchors can be split or copied in the join: one anchor may hold a third of the pieces.
    anchors = stage(anchors, docs.sparkSession, "shared-anchors")
    return pieces.join(anchors, F.col("anchor") == F.col("_anchor")).drop("_anchor")


def first_documents(texts: DataFrame, branching: DataFrame, window: int) -> DataFrame:
    """For every distinct piece at a branch, the smallest document of each of its edges.

    Returns anchor, piece and ``firsts``, an array in the order of the edges.
    """
    places = (branching.groupBy("anchor", "piece")
              .agg(F.min(F.struct("doc_id", "text_key", "start", "edges")).alias("at"))
              .groupBy(F.col("at.doc_id").alias("_doc"), F.col("at.text_key").alias("_key"))
              .agg(F.collect_list(F.struct("anchor", "piece", "at.start", "at.edges")).alias("pieces")))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in row_slices(batch):
                words, offsets = hash_words(found)
                lists = rows.column("pieces")
                pieces = lists.flatten()
                sizes = np.diff(lists.offsets.to_numpy())
                start, edges = (pieces.field(i).to_numpy() for i in (2, 3))
                start = start + np.repeat(offsets[:-1], sizes)
                number = np.arange(edges.sum()) - np.repeat(np.cumsum(edges) - edges, edges)
                begin = np.repeat(start, edges) + number
                repeat = pa.array(np.repeat(np.arange(len(edges)), edges))
                docs = rows.column("doc_id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
                yield pa.RecordBatch.from_arrays(
                    [pieces.field(0).take(repeat), pieces.field(1).take(repeat), pa.array(number, pa.int32()),
                     as_long(RangeHash(words)(begin, begin + window)), docs.take(repeat)],
                    ["anchor", "piece", "number", "edge", "doc_id"])

    edges = (texts.join(places, (F.col("doc_id") == F.col("_doc")) & (F.col("text_key") == F.col("_key")))
             .select("doc_id", "text", "pieces")
             .mapInArrow(expand, "anchor long, piece long, number int, edge long, doc_id long"))
    edges = stage(edges, texts.sparkSession, "repeat-edges")
    firsts = (edges.groupBy(F.col("anchor").alias("_anchor"), F.col("edge").alias("_edge"))
              .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")))
    return (edges.join(firsts, (F.col("anchor") == F.col("_anchor")) & (F.col("edge") == F.col("_edge")))
            .groupBy("anchor", "piece")
            # a set, as a repeated row gives its edges more than once
            .agg(F.transform(F.array_sort(F.collect_set(F.struct("number", "first_doc"))),
                             lambda x: x.first_doc).alias("firsts")))


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Remove the words of ``docs`` (doc_id, text) that lie in a repeated window.

    A window is ``window`` consecutive words of one document; it is repeated if the same
    words in a row also stand in a document with a smaller doc_id. Returns doc_id, text (the
    words kept, joined by one space), n_words and n_removed for every row of the input; other
    columns are left out. A null text has no words. Rows without an id keep all their words.
    Rows with the same id do not repeat each other.
    """
    bounded_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                        F.col("text").cast("string"))
    found = stage(repeated_pieces(texts, window, anchor), docs.sparkSession, "repeats")
    whole = (found.where("NOT branches AND doc_id > first_doc")
             .select("doc_id", "text_key", F.array(F.struct("start", "edges")).alias("spans")))
    branching = found.where("branches")
    firsts = stage(first_documents(texts, branching, window).select(
        F.col("anchor").alias("_anchor"), F.col("piece").alias("_piece"), "firsts"), docs.sparkSession, "first-documents")
    single = (branching.join(firsts, (F.col("anchor") == F.col("_anchor")) & (F.col("piece") == F.col("_piece")))
              .select("doc_id", "text_key", F.expr(
                  "transform(filter(sequence(0, edges - 1), i -> firsts[i] < doc_id),"
                  " i -> struct(start + i AS start, 1 AS edges))").alias("spans"))
              .where("size(spans) > 0"))
    spans = (whole.unionByName(single).groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
             .agg(F.flatten(F.collect_list("spans")).alias("spans")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, own in row_slices(batch):
                kept, counts, removed = [], [], []
                for text, repeats in zip(own, rows.column("spans")):
                    words = text.split()
                    counts.append(len(words))
                    if repeats.is_valid and len(words):
                        start, edges = (repeats.values.field(i).to_numpy() for i in (0, 1))
                        change = np.zeros(len(words) + 1, np.int64)
                        np.add.at(change, start, 1)
                        np.add.at(change, start + edges + window - 1, -1)
                        words = list(compress(words, (np.cumsum(change[:-1]) == 0).tolist()))
                    removed.append(counts[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(kept, pa.string()), pa.array(counts, pa.int64()),
                     pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return (texts.join(spans, (F.col("doc_id") == F.col("_doc")) & (F.col("text_key") == F.col("_key")), "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(keep, "doc_id long, text string, n_words long, n_removed long"))
