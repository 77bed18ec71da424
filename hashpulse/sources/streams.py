"""Streaming sources that read files, sockets or Kafka topics with the schema of a standard table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, now, shiftleft
from pyspark.sql.types import StructType

from hashpulse.functions.times import to_wall_clock
from hashpulse.session import get_max_batch_bytes
from hashpulse.sinks.folders import BatchLog
from hashpulse.sources.schemas import SCHEMAS

ROW_FORMATS = ("parquet", "orc", "json", "csv")
PAYLOAD_FORMATS = ("text", "socket", "kafka")

# Source format for the lines that a relay forwards to one subscription.
RELAY_FORMAT = "relay"

# Tables that can be populated from raw payloads, mapped to their (ID column, text column).
_PAYLOAD_COLUMNS = {
    "raw_messages": ("delivery_id", "value"),
    "feed_lines": ("line_id", "line"),
}


def open_stream(
    spark: SparkSession,
    table: str,
    source: str,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return a streaming DataFrame with the declared schema of the standard table ``table``.

    ``source`` is an input directory, ``host:port`` for a socket, or a Kafka topic (the caller must supply
    the connector and bootstrap servers). ``options`` are passed to the ``DataStreamReader``.
    The socket source cannot be replayed after a failure, so use it only for demos.
    """
    if source_format == RELAY_FORMAT:
        return BatchLog(spark, source, SCHEMAS[table]).stream()
    options = {**_build_source_options(source, source_format), **(options or {})}
    if "path" in options and "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", str(get_max_batch_bytes(spark)))
    reader = spark.readStream.format(source_format).options(**options)
    if source_format in ROW_FORMATS:
        return reader.schema(SCHEMAS[table]).load()
    return parse_payloads(reader.load(), table)


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Add a heartbeat row to every trigger, so that a job also runs at startup and while the feed is idle.

    Heartbeat rows have ``is_tick`` set and the trigger time as ``received_at``; all other columns are null.
    """
    ticks = (
        stream.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    heartbeats = ticks.select(
        to_wall_clock(current_timestamp()).alias("received_at"),
        lit(True).alias("is_tick"),
    )
    return stream.unionByName(heartbeats, allowMissingColumns=True)


def _build_source_options(source: str, source_format: str) -> dict[str, str]:
    if source_format == "socket":
        host, _, port = source.rpartition(":")
        return {"host": host, "port": port}
    if source_format == "kafka":
        return {"subscribe": source}
    if source_format in ROW_FORMATS + PAYLOAD_FORMATS:
        return {"path": source, "recursiveFileLookup": "true"}
    raise ValueError(f"unknown source format {source_format!r}")


def parse_payloads(
    payloads: DataFrame, table: str, arrival: Column | None = None
) -> DataFrame:
    """Convert the raw payloads in ``value`` to the ``raw_messages`` or ``feed_lines`` schema.

    Kafka records derive their ID from the partition and offset, and ``received_at`` from the record
    timestamp. Other payloads get a null ID and use ``arrival``, which defaults to the batch timestamp.
    """
    if table not in _PAYLOAD_COLUMNS:
        raise ValueError(
            f"{table} cannot be read from bare payloads; use one of {', '.join(ROW_FORMATS)}"
        )
    id_column, text_column = _PAYLOAD_COLUMNS[table]
    columns = {
        text_column: col("value"),
        "received_at": to_wall_clock(now() if arrival is None else arrival),
    }
    if "offset" in payloads.columns:
        columns[id_column] = shiftleft(col("partition").cast("bigint"), 48) + col(
            "offset"
        )
        columns["received_at"] = to_wall_clock("timestamp")
    fields = StructType.fromDDL(SCHEMAS[table])
    return payloads.select(
        *(columns.get(f.name, lit(None)).cast(f.dataType).alias(f.name) for f in fields)
    )
