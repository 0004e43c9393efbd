"""Packing documents into training windows together with lexically close ones.

Every document becomes its token ids and one closing id.  Whole windows of long
documents stand alone.  What is left of each document goes to a shard with an
inverted BM25 index.  A seed document asks the index for its best unused
neighbours, which fill the seed's window one after the other.  The last one is
cut where the window ends, and the rest of it seeds the next window, so only
the last window of a shard needs padding.

Shards hold documents with near signatures.  They are cut by row count, so any
number of alike documents spreads over many shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.llm.tokens import text_slices, tokenizer_path, word_tokens
from quadrat.session import checkpoint_root
from quadrat.sources.tables import load_table

CLOSING_ID = 1
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_SHARD_BITS = 32
_WHOLE = 1 << 62


def _packed_ids(ids: np.ndarray) -> bytes:
    return ids.astype("<u4").tobytes()


def _signature(ids: np.ndarray) -> int:
    """A value that texts with many words in common tend to share: the least hash of the ids."""
    return int(((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).min())


class LexicalIndex:
    """BM25 over the token ids of one shard; answers with the best documents not used yet."""

    def __init__(self, docs: list[np.ndarray], query_terms: int = 12, k1: float = 1.2, b: float = 0.75):
        sizes = np.fromiter(map(len, docs), np.int64, len(docs))
        ids = np.concatenate(docs).astype(np.int64) if len(docs) else np.zeros(0, np.int64)
        pairs = np.sort(np.repeat(np.arange(len(docs)), sizes) + ids * len(docs))
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        tf = np.diff(first, append=len(pairs))
        terms, self.doc = np.divmod(pairs[first], max(1, len(docs)))
        self.terms, self.begin = np.unique(terms, return_index=True)
        self.end = np.append(self.begin[1:], len(terms))
        df = self.end - self.begin
        idf = np.log1p((len(docs) - df + 0.5) / (df + 0.5))
        norm = k1 * (1 - b + b * sizes / max(1.0, sizes.mean() if len(sizes) else 1.0))
        self.weight = np.repeat(idf, df) * tf * (k1 + 1) / (tf + norm[self.doc])
        # The query of a document: its terms of the greatest weight that another document has too.
        row = np.repeat(np.arange(len(self.terms)), df)
        shared = df[row] > 1
        order = np.lexsort((-self.weight[shared], self.doc[shared]))
        owner, row = self.doc[shared][order], row[shared][order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        self.query = row[rank < query_terms]
        self.query_at = np.searchsorted(owner[rank < query_terms], np.arange(len(docs) + 1))
        self.unused = np.ones(len(docs), bool)

    def neighbours(self, seed: int, most: int) -> np.ndarray:
        """Unused documents that share a query term with ``seed``, best first, at most ``most``."""
        rows = self.query[self.query_at[seed]:self.query_at[seed + 1]]
        if not len(rows):
            return np.zeros(0, np.int64)
        at = np.concatenate([np.arange(self.begin[r], self.end[r]) for r in rows])
        at = at[self.unused[self.doc[at]]]
        score = np.bincount(self.doc[at], self.weight[at])
        found = np.flatnonzero(score)
        if len(found) > most:
            found = found[np.argpartition(-score[found], most)[:most]]
        return found[np.lexsort((found, -score[found]))]


def fill_windows(docs: list[np.ndarray], window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack ``docs`` into windows; yields (document, start, length, sequence, offset) of every piece."""
    index = LexicalIndex(docs)
    sequence, room, waiting, following = 0, window, [], 0
    seed = None
    while True:
        if not waiting:
            found = index.neighbours(seed, 32) if seed is not None else ()
            waiting = [int(d) for d in found][::-1]
            if not waiting:
                while following < len(docs) and not index.unused[following]:
                    following += 1
                if following == len(docs):
                    return
                waiting = [following]
        doc = waiting.pop()
        index.unused[doc] = False
        seed = doc if seed is None else seed
        start = 0
        while start < len(docs[doc]):
            n = min(room, len(docs[doc]) - start)
            yield doc, start, n, sequence, window - room
            start, room = start + n, room - n
            if not room:
                sequence, room, waiting = sequence + 1, window, []
                seed = doc if start < len(docs[doc]) else None


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, shard_rows: int = 2000) -> DataFrame:
    """Pack all texts into sequences of at most ``window`` tokens; returns one row per piece.

    ``tokenizer`` is a tokenizer file that drops white space, readable by every
    worker.  Every token id of every document, its closing id included, lies in
    exactly one piece.  Columns: doc_id, start (ids of the document before the
    piece), length, ids (the piece's token ids, 4 bytes each, lowest byte first),
    doc_tokens, sequence_id and offset (place in the sequence).  The pieces of a
    sequence, joined by offset, are its training input.  A null text is an empty document of one closing id.  Repeated rows are
    packed as often as they occur.
    """
    checkpoint_root(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = _WHOLE + (TaskContext.get().partitionId() << _SHARD_BITS)
        for part in chain.from_iterable(map(text_slices, batches)):
            ids, offsets = word_tokens(tokenizer).encode(part.column("text"))
            rows = []
            for doc_id, a, b in zip(part.column("doc_id").to_pylist(), offsets, offsets[1:]):
                own = np.append(ids[a:b], np.uint32(CLOSING_ID))
                whole = len(own) // window * window
                for start in range(0, whole, window):
                    rows.append((doc_id, start, window, _packed_ids(own[start:start + window]), len(own), sequence, 0,
                                 None))
                    sequence += 1
                if whole < len(own):
                    rest = own[whole:]
                    rows.append((doc_id, whole, len(rest),
                                 rest.astype("<u4" if rest.max() > 0xFFFF else "<u2").tobytes(), len(own), None, None,
                                 _signature(rest)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for c, n in zip(zip(*rows), names)], names)

    names = [c.split()[0] for c in PIECES.split(", ")] + ["signature"]
    encoded = (docs.select(F.col("doc_id").cast("long"), "text")
               .mapInArrow(encode, PIECES + ", signature long").checkpoint())
    rest = encoded.where(F.col("sequence_id").isNull())
    shards = max(1, -(-rest.count() // shard_rows))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [f for f in frames if len(f)]
        if not frames:
            return
        shard = TaskContext.get().partitionId() << _SHARD_BITS
        own = pd.concat(frames).sort_values(["signature", "doc_id", "start", "ids"], ignore_index=True)
        ids = [np.frombuffer(b, "<u2" if len(b) == 2 * n else "<u4") for b, n in zip(own["ids"], own["length"])]
        pieces = np.array(list(fill_windows(ids, window)), np.int64)
        for at in range(0, len(pieces), 500):  # few at a time: their ids are copies
            doc, start, length, sequence, offset = pieces[at:at + 500].T
            yield pd.DataFrame({
                "doc_id": own["doc_id"].array[doc], "start": own["start"].to_numpy()[doc] + start, "length": length,
                "ids": [_packed_ids(ids[d][s:s + n]) for d, s, n in zip(doc, start, length)],
                "doc_tokens": own["doc_tokens"].to_numpy()[doc], "sequence_id": shard + sequence, "offset": offset})

    packed = (rest.select("doc_id", "start", "length", "doc_tokens", "signature", "ids")
              .repartitionByRange(shards, "signature", "doc_id", F.crc32("ids"), F.rand(7)).mapInPandas(pack, PIECES))
    return encoded.where(F.col("sequence_id").isNotNull()).drop("signature").unionByName(packed)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into windows of 2048 tokens; each piece with a checksum in place of its ids."""
    pieces = pack_documents(load_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
