"""The specimen stream counts every specimen once and keeps few, compact state entries."""

import datetime as dt
import os
import tempfile

from quadrat.sources.tables import schema_of
from quadrat.streaming import specimens as S


def land(spark, landing, ids):
    """Land made-up records of one site, two days and the given specimen ids."""
    day = ["6/1/2020", "6/2/2020"]
    rows = [(i, "Oak Hill", "Apis", "mellifera", "Apis mellifera", "F", 1, "net", day[(i or 0) % 2], "someone",
             dt.datetime(2020, 7, 1), None) for i in ids]
    spark.createDataFrame(rows, schema_of("bee_specimens")).coalesce(1).write.mode("append").parquet(landing)


def test_repeats_count_once_across_batches_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, checkpoint, sink = (os.path.join(root, p) for p in ("landing", "checkpoint", "counts"))
    sites = spark.createDataFrame([(7, "Oak Hill")], "site_id long, site_name string")
    land(spark, landing, [*range(1000), *range(500), None, None])
    S.daily_counts_stream(spark, landing, sites, checkpoint, sink)
    land(spark, landing, [*range(800, 2001), None, 2 ** 60, 2 ** 60 + 1, -3])
    S.daily_counts_stream(spark, landing, sites, checkpoint, sink)
    found = {(r.site_id, r.collected_on): r.specimens for r in S.read_counts(spark, sink).collect()}
    assert found == {(7, dt.date(2020, 6, 1)): 1001 + 2, (7, dt.date(2020, 6, 2)): 1000 + 2}
    assert spark.read.format("statestore").load(checkpoint).count() <= 256  # not one entry per specimen
