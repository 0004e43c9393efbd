"""Removal of passages that repeat anywhere in the corpus, to the byte.

A byte goes when a string of ``length`` bytes that covers it also starts somewhere else.

Comparing every start with every other would shuffle many times the corpus, so
starts are first cut into segments by content.  Each start belongs to the least
hash among the shorter strings inside its own string, its key.  Equal strings have
equal keys, wherever they stand.  Neighbouring starts with one place of their key form a segment.

- A key that occurs once: nothing in its segment repeats.
- A segment that occurs twice as a whole: everything in it repeats.
- Other segments lie at the ends of shared passages.  Only for them, and for one copy of
  each repeated segment with the same key, are the single starts compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.llm.joins import join_sized
from quadrat.session import checkpoint_root
from quadrat.sources.tables import load_table

LENGTH = 400
INNER = 200  # bytes of the strings whose least hash is the key
SLICE = 1 << 20  # starts handled at once
_FACTOR = 0x9E3779B97F4A7C15
_SEGMENTS = "doc_id long, text_id long, key long, whole long, first long, starts long"


@cache
def _powers(inverse: bool, size: int) -> np.ndarray:
    factor = pow(_FACTOR, -1, 1 << 64) if inverse else _FACTOR
    out = np.full(size, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@cache
def _letters() -> np.ndarray:
    return np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any part follows by one subtraction and one product."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_letters()[data] * _powers(True, SLICE + 4 * LENGTH)[:len(data)], out=out[1:])
    return out


def _hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """The hash of every string of ``length`` bytes."""
    n = len(sums) - length
    return (sums[length:] - sums[:n]) * _powers(False, SLICE + 4 * LENGTH)[:n]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = len(values)
    rows = np.concatenate([values, np.full(-n % width, ~np.uint64(0))]).reshape(-1, width)
    upto = np.minimum.accumulate(rows, 1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[:n - width + 1], upto[width - 1:n])


def segments(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, key, hash, first start and number of starts of all segments, in blocks."""
    parts = [(k, at) for k, t in enumerate(texts) for at in range(0, len(t) - LENGTH + 1, SLICE // 2)]
    while parts:
        taken, size = 0, 0
        while taken < len(parts) and (not taken or size < SLICE // 2):
            k, at = parts[taken]
            size += min(len(texts[k]) - at, SLICE // 2 + LENGTH - 1)
            taken += 1
        own, parts = parts[:taken], parts[taken:]
        pieces = [texts[k][at:at + SLICE // 2 + LENGTH - 1] for k, at in own]
        sizes = np.array([len(p) for p in pieces])
        begin = np.cumsum(sizes) - sizes
        sums = _sums(np.frombuffer(b"".join(pieces), np.uint8))
        inner = _mixed(_hashes(sums, INNER))
        keys = _least(inner, LENGTH - INNER + 1)
        owner = np.repeat(np.arange(len(own)), sizes)[:len(keys)]
        inside = np.arange(len(keys)) <= (begin + sizes - LENGTH)[owner]
        new = np.ones(len(keys), bool)
        # A key found at the first place of a start is left behind by the next start, even if that has an equal key.
        new[1:] = (keys[1:] != keys[:-1]) | (inner[:len(keys) - 1] == keys[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(new)
        starts = np.diff(first, append=len(keys))
        first, starts = first[inside[first]], starts[inside[first]]
        whole = (sums[first + starts + LENGTH - 1] - sums[first]) * _powers(False, SLICE + 4 * LENGTH)[first]
        text, at = np.array(own, np.int64).T
        yield (text[owner[first]], keys[first].view(np.int64), _mixed(whole + starts.astype(np.uint64)).view(np.int64),
               first - begin[owner[first]] + at[owner[first]], starts)


def _text_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _SEGMENTS.split(", ")]
    for batch in batches:
        ids, texts = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_id"))
        for text, *rest in segments([t.encode() for t in batch.column("text").to_pylist()]):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[text], texts[text], *rest)], names)


def _start_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of the single starts of the wanted segments, dealt out to as many parts as asked for."""
    for batch in batches:
        rows = []
        for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
            data = np.frombuffer(text.encode(), np.uint8)
            for w in wanted:
                found = _mixed(_hashes(_sums(data[w["first"]:w["first"] + w["starts"] + LENGTH - 1]), LENGTH))
                part = (found % np.uint64(w["parts"])).astype(np.int64)
                for p in np.unique(part):
                    places = np.flatnonzero(part == p)
                    rows.append((w["key"], int(p), w["whole"], found[places].tobytes(), places.astype("<u4").tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], t) for k, t in enumerate([pa.int64()] * 3 + [pa.binary()] * 2)],
            ["key", "part", "whole", "hashes", "places"])


def _repeated_starts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each segment, the runs of starts whose hash another start with the same key has too."""
    own = [f for f in frames if len(f)]
    if not own:
        return
    # Rows that were given twice, for repeated rows of one document, count once.
    rows = pd.concat(own).drop_duplicates(["key", "part", "whole"], ignore_index=True)
    sizes = rows["hashes"].str.len().to_numpy() // 8
    hashes = np.frombuffer(b"".join(rows["hashes"]), "<u8")
    places = np.frombuffer(b"".join(rows["places"]), "<u4").astype(np.int64)
    row = np.repeat(np.arange(len(rows)), sizes)
    keys = rows["key"].to_numpy()[row]
    order = np.lexsort((keys, hashes))
    same = (hashes[order][1:] == hashes[order][:-1]) & (keys[order][1:] == keys[order][:-1])
    twice = np.zeros(len(order), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    if not twice.any():
        return
    row, places = row[twice], places[twice]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (places[1:] != places[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row)) - 1
    yield pd.DataFrame({"key": rows["key"].to_numpy()[row[first]], "whole": rows["whole"].to_numpy()[row[first]],
                        "run_first": places[first], "run_starts": places[last] - places[first] + 1})


def repeated_spans(texts: DataFrame, part_segments: int = 1000, part_starts: int = 4_000_000) -> DataFrame:
    """The repeated starts of ``texts`` (doc_id, text_id, text), as runs: doc_id, text_id, first, starts.

    Keys with many segments are dealt out by the hash of the start, ``part_segments`` to a part.
    """
    found = texts.mapInArrow(_text_segments, _SEGMENTS)
    keys = (found.groupBy("key").agg(F.count("*").alias("n"), (F.min("whole") == F.max("whole")).alias("alike"))
            .where("n > 1").checkpoint())
    shared = join_sized(found, keys, ["key"]).checkpoint()
    place = F.struct("doc_id", "text_id", "first", "starts")
    kinds = shared.groupBy("key", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("place"),
                                               F.first("n").alias("n"), F.first("alike").alias("alike")).checkpoint()
    entire = join_sized(shared.select("doc_id", "text_id", "key", "whole", "first", "starts"),
                        kinds.where("copies > 1").select("key", "whole"), ["key", "whole"])
    open_ = kinds.where("not alike").select("key", "whole", "copies", "place.*",
                                            F.ceil(F.col("n") / part_segments).alias("parts"))
    wanted = open_.groupBy("doc_id", "text_id").agg(
        F.collect_list(F.struct("key", "whole", "first", "starts", "parts")).alias("wanted")).checkpoint()
    tasks = max(1, -(-(open_.agg(F.sum("starts")).first()[0] or 0) // part_starts))
    runs = (texts.join(wanted, ["doc_id", "text_id"]).select("text", "wanted")
            .mapInArrow(_start_hashes, "key long, part long, whole long, hashes binary, places binary")
            .repartition(max(tasks, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "key", "part")
            .mapInPandas(_repeated_starts, "key long, whole long, run_first long, run_starts long"))
    single = (runs.join(open_.where("copies = 1"), ["key", "whole"])
              .select("doc_id", "text_id", (F.col("first") + F.col("run_first")).alias("first"),
                      F.col("run_starts").alias("starts")))
    return entire.select("doc_id", "text_id", "first", "starts").union(single)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove all repeated strings of 400 bytes; returns one row per input row.

    Columns: doc_id, n_bytes, n_removed, n_spans (removed runs), ``spans`` (their byte offsets, end
    exclusive), ``kept`` (the remaining bytes) and kept_sha256.  A null text counts as empty.  All
    copies of a passage go, the first included; strings are judged on the input.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), F.xxhash64("text").alias("text_id"), "text",
                         F.col("doc_id").isNull().alias("no_id"))
    runs = (repeated_spans(texts.where(F.octet_length("text") >= LENGTH).drop("no_id"))
            .groupBy("doc_id", "text_id").agg(F.collect_set(F.struct("first", "starts")).alias("runs")).checkpoint())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                data, spans = text.encode(), []
                for start, end in sorted((r["first"], r["first"] + r["starts"] + LENGTH - 1) for r in found or ()):
                    if spans and start <= spans[-1]["end"]:
                        spans[-1]["end"] = max(end, spans[-1]["end"])
                    else:
                        spans.append({"start": start, "end": end})
                edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(data), len(data) - len(kept), len(spans), spans, kept, hashlib.sha256(kept).hexdigest()))
            types = [pa.int64()] * 3 + [kind, pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))]
                                             if rows else [batch.column("doc_id"), *(pa.array([], t) for t in types)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "spans", "kept", "kept_sha256"])

    return (texts.join(runs, ["doc_id", "text_id"], "left")
            .select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "text", "runs")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                             "spans array<struct<start long, end long>>, kept binary, kept_sha256 string"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from every document when all strings of 400 bytes that repeat in the corpus go."""
    return without_repeats(load_table(spark, data_dir, "documents")).drop("spans", "kept")
