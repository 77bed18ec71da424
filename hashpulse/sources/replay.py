"""Replay historical data to a streaming job in arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    least,
    lit,
    try_divide,
    unix_micros,
    zeroifnull,
)

from hashpulse.functions.times import to_instant
from hashpulse.sinks.folders import Folder


class StreamReplayer:
    """Splits rows into ``stretches`` equal time slices by ``received_at`` and replays them in order.

    A row on a boundary belongs to the later slice. Rows are written once, in parallel and without a shuffle,
    to a new directory at ``path``; releasing a slice just moves it into the input directory of ``stream``.
    """

    def __init__(self, df: DataFrame, path: str, stretches: int):
        self._schema = df.schema
        self._waiting = Folder(df.sparkSession, path) / "waiting"
        self._inbox = Folder(df.sparkSession, path) / "inbox"
        self._unreleased = list(range(stretches))

        sliced_df = df.withColumn("stretch", _time_slice_index(df, stretches))
        sliced_df.write.partitionBy("stretch").parquet(self._waiting.path)
        self._inbox.make()

    def stream(self) -> DataFrame:
        """Return the released rows as a streaming DataFrame."""
        reader = self._inbox.spark.readStream.schema(self._schema)
        return reader.parquet(self._inbox.path, recursiveFileLookup=True)

    def release(self) -> bool:
        """Release the next time slice to the stream. Return False if none remain."""
        if not self._unreleased:
            return False
        partition_name = f"stretch={self._unreleased.pop(0)}"
        if (self._waiting / partition_name).exists():
            (self._waiting / partition_name).move_to(self._inbox / partition_name)
        return True


def _time_slice_index(df: DataFrame, num_slices: int) -> Column:
    """Return each row's time slice index. If all rows have the same timestamp, they go in the last slice."""

    def to_epoch_micros(timestamp: Column) -> Column:
        return zeroifnull(unix_micros(to_instant(timestamp)))

    start, end = df.agg(
        to_epoch_micros(F.min("received_at")), to_epoch_micros(F.max("received_at"))
    ).first()
    slice_micros = (end - start + num_slices - 1) // num_slices
    slice_index = floor(
        try_divide(to_epoch_micros(col("received_at")) - start, lit(slice_micros))
    )
    return least(slice_index, lit(num_slices - 1))
