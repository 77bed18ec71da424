"""Base classes for streaming jobs: startup, checkpoint recovery and batch numbering."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hashpulse.functions.times import INTERVAL, MINUTE
from hashpulse.operators.frames import empty
from hashpulse.session import session_settings
from hashpulse.sinks.folders import Folder
from hashpulse.sources.replay import StreamReplayer

DEFAULT_INTERVAL = f"{INTERVAL} seconds"

# Allowed lateness: how long a windowed job waits for out-of-order lines before finalizing a window.
GRACE_SECONDS = 5 * MINUTE

# Settings for jobs whose state grows with the feed: off-heap state with changelog checkpointing.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings for low-cardinality keys: each task shuffles one row per key, so a few partitions suffice at any volume.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


class StreamingJob(ABC):
    """A Structured Streaming job that writes its results to tables under one ``output`` directory.

    Spark checkpoints the input offsets of each batch and retries the uncommitted batch after a failure.
    Writes are idempotent by batch ID, so a job can be stopped at any point and restarted without
    data loss or duplicates.
    """

    # The output mode of a job that aggregates in Spark's state store; None for a job that does not.
    state_mode: str | None = None

    # Spark SQL settings that apply only to this job's query.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = str(output)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Write the results of one batch of prepared rows. May be called again for the same batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current results from its output."""

    def start(
        self,
        stream: DataFrame,
        checkpoint: str,
        interval: str | None = DEFAULT_INTERVAL,
        after_batch: Callable[[int], None] | None = None,
    ) -> StreamingQuery:
        """Start the job, or resume it from an existing ``checkpoint``.

        A batch is triggered every ``interval`` if there is new input. With None, the job processes all
        available input and stops. ``after_batch`` is called after a batch is written but before it is committed.
        """
        checkpoint_dir = Folder(self.spark, checkpoint)
        may_be_retry = checkpoint_dir.exists()
        first_batch_id = self._first_batch(checkpoint_dir)
        self.begin_run(first_batch_id)

        def process_batch(rows: DataFrame, epoch_id: int) -> None:
            nonlocal may_be_retry
            if may_be_retry and self.state_mode:
                # Force evaluation so that the state store is updated even if the retried write is skipped.
                rows.write.format("noop").mode("append").save()
            may_be_retry = False
            self.process(rows, first_batch_id + epoch_id)
            if after_batch:
                after_batch(first_batch_id + epoch_id)

        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.state_mode or "append")
            .option("checkpointLocation", checkpoint_dir.path)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(process_batch)
        )
        with session_settings(
            stream.sparkSession,
            {**_local_settings(stream.sparkSession), **self.settings},
        ):
            return writer.start()

    def catch_up(self, stream: DataFrame, checkpoint: str) -> None:
        """Process all available input and block until the results are written."""
        self.start(stream, checkpoint, interval=None).awaitTermination()

    def play(
        self,
        replayer: StreamReplayer,
        checkpoint: str,
        after_batch: Callable[[int], None] | None = None,
    ) -> None:
        """Process the remaining chunks of a replay in order."""
        query = self.start(replayer.stream(), checkpoint, "0 seconds", after_batch)
        try:
            query.processAllAvailable()
            while replayer.release():
                # Wait twice: the first call may return based on a source poll from just before the release.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()

    def read_state(self, checkpoint: str, schema: str) -> DataFrame:
        """Read the columns in ``schema`` from the state store, as of the last committed batch."""
        empty_df = empty(self.spark, schema)
        if not any(
            name.isdigit()
            for name in (Folder(self.spark, checkpoint) / "commits").names()
        ):
            return empty_df
        state = self.spark.read.format("statestore").load(str(checkpoint))
        value_fields = state.schema["value"].dataType.names
        return state.select(
            *(
                f"{'value' if name in value_fields else 'key'}.{name}"
                for name in empty_df.columns
            )
        )

    def first_batch_of_new_run(self) -> int:
        """The number at which a run with a new checkpoint starts."""
        if Folder(self.spark, self.output).names():
            raise FileExistsError(
                f"{self.output} is not empty, and a new checkpoint would count its input again; "
                "resume with the old checkpoint or choose a new output folder"
            )
        return 0

    def begin_run(self, first_batch_id: int) -> None:
        """Hook called on every start with the ID of the checkpoint's first batch."""

    def _first_batch(self, checkpoint_dir: Folder) -> int:
        saved_batch_ids = checkpoint_dir.names("first_batch=")
        if saved_batch_ids:
            return int(saved_batch_ids[0])
        first_batch_id = self.first_batch_of_new_run()
        (checkpoint_dir / f"first_batch={first_batch_id}").make()
        return first_batch_id


class JobGroup(ABC):
    """Streaming jobs that read the same stream concurrently, each with a checkpoint directory named after it."""

    def __init__(self, jobs: Mapping[str, StreamingJob]):
        self._jobs = jobs

    def input_of(self, job: StreamingJob, stream: DataFrame) -> DataFrame:
        """Return the input stream for ``job``."""
        return stream

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the jobs' current results from their outputs."""

    def start(
        self,
        stream: DataFrame,
        checkpoint: str,
        interval: str | None = DEFAULT_INTERVAL,
    ) -> list[StreamingQuery]:
        """Start or resume all the jobs."""
        named_jobs = self._jobs.items()
        return [
            job.start(self.input_of(job, stream), f"{checkpoint}/{name}", interval)
            for name, job in named_jobs
        ]

    def catch_up(self, stream: DataFrame, checkpoint: str) -> None:
        """Process all available input. If one job fails, the others still run to completion."""
        with ExitStack() as stack:
            for query in self.start(stream, checkpoint, interval=None):
                stack.callback(query.awaitTermination)


def _local_settings(spark: SparkSession) -> dict[str, str]:
    """Default to one shuffle partition per core in local mode, since streaming never coalesces Spark's default 200."""
    sc = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    should_override = (
        sc.master.startswith("local") and spark.conf.get(conf_key, None) is None
    )
    return {conf_key: str(sc.defaultParallelism)} if should_override else {}
