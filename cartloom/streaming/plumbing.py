"""Sources and sinks shared by the streaming jobs."""

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter

from cartloom.runtime.filesystem import FileSystem
from cartloom.runtime.session import recommended_settings
from cartloom.schema import Table
from cartloom.sources.warehouse import MicroBatch, Warehouse

# Takes the warehouse and one streaming DataFrame per input table.
Stream = Callable[..., DataStreamWriter]

# Cap the batch size to limit the work lost to a failure while processing a backlog.
_BYTES_PER_BATCH = 256 * 2**30


def inbox_path(warehouse: Warehouse, table: Table) -> str:
    """Return the landing directory for a table's new Parquet files. Subdirectories are allowed."""
    return f"{warehouse.root}/streams/inbox/{table.name}"


def read_inbox(
    warehouse: Warehouse, table: Table, max_bytes_per_batch: int = _BYTES_PER_BATCH
) -> DataFrame:
    """Read a table's inbox as a stream, using its declared schema."""
    path = inbox_path(warehouse, table)
    FileSystem(warehouse.spark, path).make_folder(path)
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": max_bytes_per_batch}
    return warehouse.spark.readStream.schema(table.ddl).options(**options).parquet(path)


def create_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    output_mode: str,
    process_batch: Callable[[DataFrame, MicroBatch], object],
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` with each micro-batch and its identifier."""
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/streams/checkpoints/{name}")
        .foreachBatch(
            lambda df, batch_id: process_batch(df, MicroBatch(name, batch_id))
        )
    )


def create_overwrite_writer(
    aggregate_df: DataFrame, warehouse: Warehouse, table: str
) -> DataStreamWriter:
    """Create a writer that overwrites ``table`` with a small streaming aggregate on each batch."""
    warehouse.create_like(table, aggregate_df)
    return create_batch_writer(
        aggregate_df,
        warehouse,
        table,
        "complete",
        lambda df, _: warehouse.replace(table, df),
    )


def run_available_now(warehouse: Warehouse, writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop it."""
    with recommended_settings(warehouse.spark):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def backfill(
    warehouse: Warehouse,
    history: Mapping[Table, DataFrame],
    stream: Stream,
    n_chunks: int = 2,
) -> None:
    """Backfill a stream's state and tables from ``history`` before live files arrive.

    Rows are randomly split into chunks that are moved to the inbox one at a time. The stream is
    drained and stopped after each chunk, and an interrupted backfill resumes where it left off.
    """
    fs = FileSystem(warehouse.spark, warehouse.root)
    backfill_paths = {
        table: f"{warehouse.root}/streams/backfill/{table.name}" for table in history
    }
    for table, df in history.items():
        if not fs.exists(backfill_paths[table]):
            staging_path = f"{backfill_paths[table]}.{uuid4().hex}.draft"
            chunked_df = df.withColumn("delivery", floor(rand(seed=0) * n_chunks))
            chunked_df.write.partitionBy("delivery").parquet(staging_path)
            fs.move(staging_path, backfill_paths[table])

    writer = stream(warehouse, *(read_inbox(warehouse, table) for table in history))
    for chunk_id in range(n_chunks):
        for table in history:
            chunk_path = f"{backfill_paths[table]}/delivery={chunk_id}"
            if fs.exists(chunk_path):
                fs.move(
                    chunk_path, f"{inbox_path(warehouse, table)}/backfill-{chunk_id}"
                )
        run_available_now(warehouse, writer)
