"""Cases still to predict, kept current while the file listing streams in.

Each listed path is classified as a test input or an exported prediction of
one model fold; a streaming aggregation keeps, per case, whether an input and
an output have been seen, and writes changed rows to an upsert table
(exactly once with the query checkpoint).  The pending cases are those with an
input and no output, the same rule as the batch listing job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.sources.catalog import prediction_status
from lamina.streaming.upsert import read_current, start_upsert


def stream_new_cases(spark: SparkSession, listing_stream: DataFrame, model_dir: str, fold: int | str,
                     folder: str) -> DataFrame:
    """Run the stream over what the listing holds (resuming from ``folder``)
    and return the pending cases."""
    folder = folder.rstrip("/")
    status = prediction_status(listing_stream, model_dir, fold)
    updates = status.groupBy("case").agg(F.max(F.col("is_input").cast("int")).alias("has_input"),
                                         F.max(F.col("is_output").cast("int")).alias("has_output"))
    q = start_upsert(updates, f"{folder}/status", f"{folder}/checkpoint", "new_cases")
    q.awaitTermination()
    current = read_current(spark, f"{folder}/status", ["case"], spark.createDataFrame([], updates.schema))
    return current.where((F.col("has_input") == 1) & (F.col("has_output") == 0)).select("case")
