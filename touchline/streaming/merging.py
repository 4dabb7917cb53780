"""Streams whose state is a stored table, so that late rows still count and nothing grows in memory."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.sources import versioned

BATCH = "_batch"


def start_merging(stream: DataFrame, target_path: str, checkpoint_dir: str, keys: Sequence[str], summarise: Callable[[DataFrame], DataFrame],
                  join: Callable[[DataFrame], DataFrame], available_now: bool = True) -> StreamingQuery:
    """Folds every arriving batch into the versioned table at ``target_path``.

    ``summarise`` reduces a batch to rows like the stored ones, and ``join``
    reduces new and stored rows of the same keys together. Only rows of the
    batch's keys are written, each with the number of its batch, so a batch that
    is sent again after a failure is not counted twice. A target belongs to its
    checkpoint: a stream that starts anew needs a new one.
    """
    keys = list(keys)

    def merge(batch: DataFrame, number: int) -> None:
        stored = versioned.read_latest(batch.sparkSession, target_path, keys)
        new = summarise(batch)
        if stored is not None:
            if not stored.where(F.col(BATCH) >= number).isEmpty():
                return
            touched = stored.drop(BATCH).join(new.select(*keys).distinct(), keys, "left_semi")
            new = join(new.unionByName(touched))
        versioned.append(new.withColumn(BATCH, F.lit(number).cast("long")), target_path, keys)

    query = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    return (query.trigger(availableNow=True) if available_now else query).start()


def merged(spark, target_path: str, keys: Sequence[str]) -> DataFrame | None:
    """What the stream has stored so far."""
    stored = versioned.read_latest(spark, target_path, keys)
    return None if stored is None else stored.drop(BATCH)
