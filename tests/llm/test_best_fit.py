"""Best-fit packing: every token once, no gaps, and as few sequences as one document at a time needs."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quadrat.llm import best_fit

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def plain_best_fit(lengths, window):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [k for k, room in enumerate(rooms) if room >= n]
        if fits:
            rooms[min(fits, key=lambda k: rooms[k])] -= n
        else:
            rooms.append(window - n)
    return len(rooms)


@pytest.mark.parametrize("seed", range(4))
def test_sweep_equals_one_at_a_time(seed):
    rng = np.random.default_rng(seed)
    lengths = (rng.integers(1, 60, 500) ** (1 + seed % 2) % 99 + 1).astype(np.int64)
    bins, room, n = best_fit.sweep(lengths, np.zeros(0, np.int64), 100)
    assert n == plain_best_fit(lengths, 100)
    for k in range(n):
        own = sorted(zip(100 - room[bins == k], lengths[bins == k]))
        assert [a for a, _ in own] == list(np.cumsum([0, *[b for _, b in own]])[:-1]) and sum(own[-1]) <= 100


def test_open_gaps_are_filled_first():
    bins, room, n = best_fit.sweep(np.array([5, 3, 9]), np.array([4, 10, 5]), 20)
    assert (bins.tolist(), room.tolist(), n) == ([2, 0, 1], [5, 4, 10], 3)


def test_slices_need_hardly_more_sequences(spark):
    units = spark.range(3000).select(F.col("id").alias("unit"), (F.col("id") * F.col("id") % 97 + 1).alias("size"))
    whole, dealt = (best_fit.place_units(units, 100, n).join(units, "unit").toPandas() for n in (10_000, 400))
    assert len(dealt) == len(whole) == 3000
    assert dealt["sequence_id"].nunique() <= 1.01 * whole["sequence_id"].nunique()
    for found in (whole, dealt):
        found = found.sort_values(["sequence_id", "offset"])
        upto = found.groupby("sequence_id")["size"].cumsum()
        assert (upto - found["size"] == found["offset"]).all() and upto.max() <= 100


@pytest.mark.parametrize("slice_rows", [1000, 7])
def test_documents(spark, slice_rows):
    texts = [None, "", " \n", "One", "a b. " * 90, "word " * 64, *[f"some {k} words {k * k}!" * (k % 9) for k in range(40)]]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(3, "One", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, unit string").repartition(3)
    found = best_fit.pack_best_fit(docs, TOKENIZER, 64, slice_rows).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = found[found["doc_id"] == doc_id].sort_values("piece").drop_duplicates("piece")
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids
        assert own["start"].tolist() == list(range(0, len(ids), 64)) and (own["length"][:-1] == 64).all()
    assert len(found[found["doc_id"] == 3]) == 2
    found = found.sort_values(["sequence_id", "offset"])
    upto = found.groupby("sequence_id")["length"].cumsum()
    assert (upto - found["length"] == found["offset"]).all() and upto.max() <= 64


def test_no_documents(spark):
    assert best_fit.pack_best_fit(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).isEmpty()
