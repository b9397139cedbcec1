"""Replay stored tables through a streaming job for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starload.sources.files import HadoopFileSystem
from starload.sources.scratch import create_scratch_folder

DELIVERIES = 3


class FileStreamSimulator:
    """Simulate a file source by splitting a table into deliveries that are moved into a watched folder on demand.

    Round-robin assignment spreads duplicates across deliveries and makes most rows arrive out of order.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark, "inbox")
        self._files = HadoopFileSystem(spark, self._folder)
        deliveries_df = rows.withColumn(
            "delivery", F.monotonically_increasing_id() % DELIVERIES
        )
        deliveries_df.write.parquet(f"{self._folder}/waiting", partitionBy="delivery")
        self._files.make_folder(f"{self._folder}/arrived")
        files_per_delivery = (
            len(self._files.names(f"{self._folder}/waiting/*/*.parquet")) // DELIVERIES
        )
        reader = spark.readStream.schema(rows.schema).option(
            "maxFilesPerTrigger", max(files_per_delivery, 1)
        )
        self.stream = reader.parquet(
            f"{self._folder}/arrived", recursiveFileLookup=True
        )

    def deliver(self, delivery_id: int) -> None:
        pending_path = f"{self._folder}/waiting/delivery={delivery_id}"
        if self._files.exists(pending_path):
            self._files.move(pending_path, f"{self._folder}/arrived/{delivery_id}")


def catch_up(writer: DataStreamWriter) -> None:
    """Resume a job from its checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(job: Callable[..., DataStreamWriter], *tables: DataFrame) -> None:
    """Stream every row of the tables through `job`, which takes one stream per table.

    The job is stopped before the last delivery and then restarted to simulate scheduled runs.
    """
    sources = [FileStreamSimulator(table) for table in tables]
    writer = job(*(source.stream for source in sources))
    for delivery_ids in (range(DELIVERIES - 1), [DELIVERIES - 1]):
        for source in sources:
            for delivery_id in delivery_ids:
                source.deliver(delivery_id)
        catch_up(writer)
