"""How long users wait for replies: requests and the model's outputs matched as both arrive.

Both tables are streams, and an output can arrive before its request or a week late. Each
micro-batch therefore only appends what it says about a request: when it was received, when
an output was finished. The earliest of each counts, so a fact that is stored twice changes
nothing, rows count however late they are, and no state is kept in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmill.operators.tokens import extract_completion_tokens
from pairmill.streaming import claims

REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz"
OUTPUT_SCHEMA = "request_id bigint, prompt_len int, output_ids array<int>, finished_at timestamp_ntz"
FACT_SCHEMA = "request_id bigint, received_at timestamp_ntz, finished_at timestamp_ntz"


def _earliest(facts: DataFrame) -> DataFrame:
    return facts.groupBy("request_id").agg(F.min("received_at").alias("received_at"), F.min("finished_at").alias("finished_at"))


def start_matching(spark: SparkSession, requests: str, outputs: str, table: str, checkpoint: str,
                   files_per_batch: int = 100, once: bool = True, interval: str = "1 minute"):
    """Start the stream that appends facts from two folders of Parquet files to ``table``.

    Outputs without a usable completion answer nothing. With ``once`` the query stops when no
    file is left; otherwise it runs every ``interval``. Returns the started query.
    """
    def arriving(path: str, schema: str) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)

    never = F.lit(None).cast("timestamp_ntz")
    received = arriving(requests, REQUEST_SCHEMA).select("request_id", "received_at", never.alias("finished_at"))
    finished = extract_completion_tokens(arriving(outputs, OUTPUT_SCHEMA)).select("request_id", never, "finished_at")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        query = claims.query_of(batch)
        if not claims.is_committed(spark, table, query, batch_id):
            claims.append_batch(_earliest(batch), table, query, batch_id)

    writer = received.union(finished).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)).start()


def hourly_latency(spark: SparkSession, table: str) -> DataFrame:
    """Per hour of receipt: requests, answered ones, and the mean and longest wait in seconds."""
    seen = _earliest(claims.read_claims(spark, table, FACT_SCHEMA)).where("received_at is not null")
    waited = (F.unix_micros(F.col("finished_at").cast("timestamp")) - F.unix_micros(F.col("received_at").cast("timestamp"))) / 1e6
    return (seen.groupBy(F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("hour"))
            .agg(F.count("*").alias("n_requests"), F.count("finished_at").alias("n_answered"),
                 F.avg(waited).alias("mean_seconds"), F.max(waited).alias("max_seconds")))
