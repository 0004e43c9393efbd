"""Daily specimen counts per site, kept up to date as specimen records stream in.

Records are read from a landing folder of Parquet files in arrival order
(oldest file first).  Each record is validated with the same rules as the
batch ingest.  Repeated records are dropped by the stream's state, which holds the
specimen_ids seen so far.  Ids are dealt to buckets by hash, and the state has one
sorted array per bucket: a batch is compared with it at once, not id by id, and a
specimen takes eight bytes.  The state lives in the query's checkpoint folder, so a
stopped query restarts where it left off without losing or double-counting
records.  No watermark is set: a record entered years after collection still
counts.  The sink keeps the counts that every micro-batch adds in a folder
of its own.  A replayed batch overwrites its folder, so the sums stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quadrat.plans.bees import classified_specimens
from quadrat.sources.tables import schema_of

BUCKETS = 256  # of specimen_ids; part of every checkpoint
NO_ID = -1 << 63  # stands for a missing specimen_id
COUNTS = "site_id long, collected_on date, specimens long"


def new_specimens(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Site and day of every specimen of a bucket that the state does not hold yet; adds it to the state."""
    arrived = pd.concat(list(frames))
    ids, first = np.unique(arrived["specimen_id"].to_numpy(np.int64), return_index=True)
    seen = np.frombuffer(state.get[0], "<i8") if state.exists else np.zeros(0, "<i8")
    at = np.searchsorted(seen, ids)
    new = np.ones(len(ids), bool)
    inside = at < len(seen)
    new[inside] = seen[at[inside]] != ids[inside]
    if new.any():
        state.update((np.insert(seen, at[new], ids[new]).astype("<i8").tobytes(),))
    yield arrived[["site_id", "day"]].iloc[first[new]]


def daily_counts_stream(spark: SparkSession, landing: str, sites: DataFrame, checkpoint: str, sink: str,
                        files_per_batch: int = 1) -> None:
    """Process every record that has arrived in ``landing`` and stop (a restartable run)."""
    raw = (spark.readStream.schema(schema_of("bee_specimens")).option("maxFilesPerTrigger", files_per_batch)
           .parquet(landing))
    valid = classified_specimens(raw, sites).where(F.col("reason").isNull())
    distinct = (valid.select(F.pmod(F.xxhash64("specimen_id"), F.lit(BUCKETS)).alias("bucket"),
                             F.coalesce("specimen_id", F.lit(NO_ID)).alias("specimen_id"), "site_id",
                             F.unix_date("collected_on").alias("day"))
                .groupBy("bucket")
                .applyInPandasWithState(new_specimens, "site_id long, day int", "seen binary", "append",
                                        GroupStateTimeout.NoTimeout))

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("site_id", "day").agg(F.count(F.lit(1)).alias("specimens"))
        (counts.select("site_id", F.date_from_unix_date("day").alias("collected_on"), "specimens")
         .write.mode("overwrite").parquet(f"{sink}/batch={batch_id}"))

    query = (distinct.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()


def read_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Specimens per site and collection day over all batches so far."""
    return (spark.read.schema(COUNTS).parquet(sink).groupBy("site_id", "collected_on")
            .agg(F.sum("specimens").alias("specimens")))
