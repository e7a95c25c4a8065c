"""Keep the target tables current from a stream of fetched documents.

Documents are read as a file stream with a declared schema, and no watermark
is used: a document arriving late is still applied.  Each micro-batch is
staged as batch ``batch_base + epoch`` and merged with one commit that
records the batch id, so a micro-batch replayed after a restart is
recognised and skipped.  Progress lives in the stream checkpoint and in the
store's commit record together.

The final tables equal one batch merge of every document the stream has
seen, however the input was split and however often the job restarted.  For
the references a micro-batch touches, the merge reads every row this stream
has staged for them, in this and earlier micro-batches, and treats those rows
as one batch.  The latest version then wins by ``last_update`` and subject,
children are the distinct union of the staged versions' rows, and a child
staged before its parent arrived is kept once the parent does.  References
the micro-batch does not touch are not rewritten.  Each micro-batch reads
the stream's staging only between the least and the greatest reference it
touches: references start with their year and staged files are sorted by
reference, so a batch of recent documents skips the files of older years.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.plans.load import merge_tables, parse_batch, stage_parsed
from hazardlake.schemas import STAGING_TABLES, TARGET_TABLES, XML_DOCUMENTS
from hazardlake.sources.staging import read_batch
from hazardlake.sources.store import TableStore
from hazardlake.sources.tables import spread


def apply_micro_batch(store: TableStore, docs: DataFrame, batch_id: int, batch_base: int = 0) -> None:
    """Stage and merge one micro-batch, unless it was applied already.

    ``batch_base`` is the stream's first batch id; staged batches from
    ``batch_base`` up to ``batch_id`` belong to this stream.
    """
    snap = store.snapshot()
    if batch_id in snap.batches:
        return
    snap = stage_parsed(store, parse_batch(spread(docs)), batch_id)
    touched = None
    for name in STAGING_TABLES:
        refs = read_batch(store, name, [batch_id], snap).select("reference")
        touched = refs if touched is None else touched.unionByName(refs)
    touched = touched.distinct().checkpoint(eager=True)
    lowest, greatest = touched.agg(F.min("reference"), F.max("reference")).first()
    if lowest is None:
        store.commit({}, batches=[batch_id], base=snap)
        return
    staged = {
        name: store.read(name, snap)
        .where(F.col("batch_id").between(batch_base, batch_id))
        .where(F.col("reference").between(lowest, greatest))
        .join(touched, "reference", "left_semi")
        .withColumn("batch_id", F.lit(batch_base).cast("bigint"))
        for name in STAGING_TABLES
    }
    merge_tables(store, staged, [batch_id], snap, count=False)


def document_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Fetched documents arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(XML_DOCUMENTS).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def load_stream(
    store: TableStore,
    stream: DataFrame,
    checkpoint: str,
    batch_base: int | None = None,
) -> DataFrame:
    """Process every document available now, then stop.

    Returns ``table_name, rows_before, rows_after, rows_added`` for the
    three target tables over this run.  Each stream numbers its batches from a
    base of its own, derived from the id that its checkpoint keeps, so a stream
    with a fresh checkpoint never takes another's batches for its own.
    ``batch_base`` sets the base instead.
    """
    spark = store.spark
    before = store.counts(TARGET_TABLES)

    def each(batch: DataFrame, epoch: int) -> None:
        base = batch_base
        if base is None:
            stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            base = (1 << 62) + (uuid.UUID(stream_id).int % (1 << 30) << 32)
        apply_micro_batch(store, batch, base + int(epoch), base)

    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    after = store.counts(TARGET_TABLES)
    rows = [(t, before[t], after[t], after[t] - before[t]) for t in TARGET_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, rows_added bigint")
