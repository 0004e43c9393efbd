"""Packing documents into as few sequences as possible: best fit, longest first, in parallel sweeps.

Only lengths matter here, so texts are encoded once and their ids stay where they are.
Each superstep range-sorts the documents to place together with the gaps that are still
open, and deals them by rank to slices, which thus all see the same mix of lengths.
Every slice sweeps over its lengths from long to short.  A length looks for its successor
among the gaps, the smallest that holds it; documents that want the same gap take places
by rank, and the gap shrinks.  Where there is no successor, new sequences open.

A sweep handles all documents of a length and all gaps of a size at once, so its steps
depend on the window, not on the number of documents.  Each slice gives back the documents
of its emptiest sequence.  They and the gaps left meet again in the next superstep, with
fewer slices, until one slice holds them all.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.llm.joins import join_sized
from quadrat.llm.tokens import text_slices, tokenizer_path, word_tokens
from quadrat.operators.rank import positions
from quadrat.session import checkpoint_root
from quadrat.sources.tables import load_table

CLOSING_ID = 1
_PLACES = "unit long, sequence_id long, offset long, size long"
_ENCODED = "unit long, doc_id long, piece int, start long, length long, ids binary"


def sweep(lengths: np.ndarray, gaps: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best fit of all ``lengths``, longest first, into ``gaps`` and as many new windows as needed.

    Returns for every length its bin and the room left in the bin before it, and the number of
    bins.  Bins are numbered as ``gaps``; new ones follow.
    """
    order = np.argsort(-lengths, kind="stable")
    bins, room = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    n_bins, runs, sizes = len(gaps), {}, []  # bins with equal gaps, and the gaps in ascending order
    by_gap = np.argsort(gaps, kind="stable")
    for size, own in zip(*_groups(gaps[by_gap], by_gap)):
        runs[size] = [own]
        sizes.append(size)

    def put(size: int, own: np.ndarray) -> None:
        if size and len(own):
            if size not in runs:
                runs[size] = []
                insort(sizes, size)
            runs[size].append(own)

    for length, docs in zip(*_groups(lengths[order], order)):
        at = 0
        while at < len(docs):
            k = bisect_left(sizes, length)
            if k < len(sizes):
                gap = sizes[k]
                own = runs[gap].pop()
                if not runs[gap]:
                    del runs[gap], sizes[k]
            else:
                gap, own = window, np.arange(n_bins, n_bins - (at - len(docs)) // (window // length))
                n_bins += len(own)
            each, left = gap // length, len(docs) - at
            used = min(len(own), -(-left // each))
            taken = min(left, used * each)
            turn = np.arange(taken)
            bins[docs[at:at + taken]] = own[turn // each]
            room[docs[at:at + taken]] = gap - turn % each * length
            last = taken - (used - 1) * each  # the last bin may take fewer
            put(gap - each * length, own[:used - 1])
            put(gap - last * length, own[used - 1:used])
            put(gap, own[used:])
            at += taken
    return bins, room, n_bins


def _groups(values: np.ndarray, rows: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """The distinct ``values``, which must be sorted, and the rows of each."""
    cuts = np.flatnonzero(np.diff(values)) + 1
    return values[np.concatenate([[0], cuts])].tolist() if len(values) else [], np.split(rows, cuts) if len(values) else []


def place_units(units: DataFrame, window: int, slice_rows: int = 100_000) -> DataFrame:
    """A place for every row of ``units`` (a unique number ``unit`` and its ``size``, below ``window``).

    Returns unit, sequence_id (negative) and offset.
    """
    todo, placed, step = units.select("unit", "size", F.lit(None).cast("long").alias("gap")), None, 0
    while True:
        slices = max(1, -(-todo.count() // slice_rows))

        def place(frames: Iterator[pd.DataFrame], step: int = step, slices: int = slices) -> Iterator[pd.DataFrame]:
            own = pd.concat([f for f in frames] or [pd.DataFrame(columns=["unit", "size", "gap"])])
            is_gap = own["gap"].notna().to_numpy()
            docs, open_ = own[~is_gap].sort_values(["size", "unit"]), own[is_gap].sort_values(["gap", "unit"])
            if not len(docs):
                return
            gaps = open_["gap"].to_numpy(np.int64)
            bins, room, n = sweep(docs["size"].to_numpy(np.int64), gaps, window)
            first = -1 - (step << 52) - (TaskContext.get().partitionId() << 32)
            sequence = np.concatenate([open_["unit"].to_numpy(np.int64), first - np.arange(n - len(gaps))])
            filled = np.bincount(bins, docs["size"], n)
            left = np.concatenate([gaps, np.full(n - len(gaps), window)]) - filled.astype(np.int64)
            again = np.zeros(n, bool)
            if slices > 1 and n > len(gaps):
                again[len(gaps) + left[len(gaps):].argmax()] = True
            offset = np.where(again[bins], -1, window - room)  # -1: to be placed by the next superstep
            yield pd.DataFrame({"unit": docs["unit"], "sequence_id": sequence[bins], "offset": offset,
                                "size": docs["size"]})
            if slices > 1:
                on = np.flatnonzero((left > 0) & ~again)
                yield pd.DataFrame({"unit": -1, "sequence_id": sequence[on], "offset": -1, "size": left[on]})

        ranked = positions(todo, [], [F.coalesce("gap", "size"), "unit"], "_rank")
        dealt = ranked.repartition(slices, F.col("_rank") % slices) if slices > 1 else ranked.coalesce(1)
        found = dealt.select("unit", "size", "gap").mapInPandas(place, _PLACES).checkpoint()
        done = found.where("offset >= 0").select("unit", "sequence_id", "offset")
        placed = done if placed is None else placed.unionByName(done)
        again = found.where("unit >= 0 and offset < 0")
        if slices == 1 or again.isEmpty():
            return placed
        least = again.agg(F.min("size")).first()[0]
        gaps = found.where(F.col("unit") < 0).where(F.col("size") >= least)
        todo = again.select("unit", "size", F.lit(None).cast("long").alias("gap")).unionByName(
            gaps.select(F.col("sequence_id").alias("unit"), F.lit(0).cast("long").alias("size"), F.col("size").alias("gap")))
        step += 1


def pack_best_fit(docs: DataFrame, tokenizer: str, window: int = 4096, slice_rows: int = 100_000) -> DataFrame:
    """Pack all texts into as few sequences of at most ``window`` tokens as best fit finds.

    ``tokenizer`` is a tokenizer file that drops white space, readable by every worker.  A
    document is its token ids and a closing id.  Only documents longer than the window are
    cut, into full windows and a rest.  One row per piece: doc_id, piece (from 0), start (ids
    of the document before it), length, ids (4 bytes each, lowest byte first), sequence_id
    and offset (place in the sequence).  A null text is an empty document of one closing id.
    Repeated rows are packed as often as they occur.
    """
    checkpoint_root(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = TaskContext.get().partitionId() << 36
        for part in chain.from_iterable(map(text_slices, batches)):
            ids, offsets = word_tokens(tokenizer).encode(part.column("text"))
            rows = []
            for doc_id, a, b in zip(part.column("doc_id").to_pylist(), offsets, offsets[1:]):
                own = np.append(ids[a:b], np.uint32(CLOSING_ID)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), window)):
                    cut = own[start:start + window]
                    rows.append((unit, doc_id, piece, start, len(cut), cut.tobytes()))
                    unit += 1
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             [c.split()[0] for c in _ENCODED.split(", ")])

    encoded = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, _ENCODED).checkpoint()
    full = F.col("length") == window
    places = place_units(encoded.where(~full).select("unit", F.col("length").alias("size")), window, slice_rows)
    packed = join_sized(encoded.where(~full), places, ["unit"])
    alone = encoded.where(full).withColumns({"sequence_id": F.col("unit"), "offset": F.lit(0).cast("long")})
    return packed.unionByName(alone).drop("unit")


def documents_best_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into windows of 4096 tokens; each piece with a checksum in place of its ids."""
    pieces = pack_best_fit(load_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
