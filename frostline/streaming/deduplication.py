"""Streaming deduplication of redelivered broker messages."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.operators.columns import compute_once
from frostline.session import resolve_output_dir
from frostline.sources.inputs import stream_table
from frostline.sources.messages import TOPIC_FILTER, matches_topic
from frostline.sources.tables import LogTable
from frostline.streaming.runner import TriggerConfig, Stream

# Pickle this module's UDF by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGE_KEY = ["topic", "payload_sha256"]


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages by topic and payload, with no time limit. The state store holds digests, not payloads.

    Streaming deduplication has no map-side step, so a burst of identical messages would all be shuffled to one task.
    Duplicates within each Arrow batch are therefore dropped before the shuffle. Only the keys are sent to Python;
    payloads stay in the JVM.
    """
    is_first_udf = F.arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()
    hashed_df = compute_once(messages_df, payload_sha256=F.sha2("payload", 256))
    return hashed_df.filter(is_first_udf(*MESSAGE_KEY)).dropDuplicates(MESSAGE_KEY)


def _is_first_in_batch(topics: pa.Array, digests: pa.Array) -> pa.Array:
    row_indices = np.arange(len(topics))
    keys = pa.table([topics, digests, row_indices], names=[*MESSAGE_KEY, "row"])
    first_occurrences = keys.group_by(MESSAGE_KEY, use_threads=False).aggregate(
        [("row", "min")]
    )
    return pa.array(np.isin(row_indices, first_occurrences["row_min"].to_numpy()))


@job
def stream_message_deduplication(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic_filter: str = TOPIC_FILTER,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append deduplicated broker messages to ``distinct_messages`` so redeliveries don't inflate counts and losses."""
    output_path = resolve_output_dir(spark, output_dir)
    messages_df = stream_table(
        spark, data_dir, "broker_messages", pace.max_files_per_batch
    )
    deduplicated_df = deduplicate_messages(
        messages_df.filter(matches_topic(topic_filter))
    )
    table = LogTable(spark, f"{output_path}/distinct_messages", deduplicated_df.schema)
    Stream(deduplicated_df, table.append, [table], stateful=True).run(pace)
    payload_bytes = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    return table.read().select(*MESSAGE_KEY, payload_bytes, "message_id", "received_at")
