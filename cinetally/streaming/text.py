"""Streaming word counts over text lines landing as Parquet files (``value`` column)."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinetally.functions.text import tokens
from cinetally.schemas import LINES
from cinetally.streaming import start_query
from cinetally.streaming.keyed_table import append_changes


def start_streaming_word_count(spark: SparkSession, source: str, output: str, checkpoint: str,
                               trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``output`` holding the occurrences of every token seen so far.

    Running counts live in the checkpointed aggregation state; each batch
    emits the words it changed, which replace their earlier counts.  Every line is counted once across stops and restarts.
    """
    reader = spark.readStream.schema(LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = (reader.parquet(source).select(F.explode(tokens("value")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))

    def apply(batch, batch_id):
        append_changes(output, batch_id, batch, ["word"])

    return start_query(spark, counts.writeStream.outputMode("update").foreachBatch(apply), checkpoint, trigger)
