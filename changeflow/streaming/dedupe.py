"""Pass the messages of a topic on once each, however late their copies arrive.

The state store keeps, per message digest, the stretches of broker time in which its copies
were seen. An entry is forgotten some time after its last copy, so the state is
bounded by the traffic of that time. No watermark is involved: a record that is late but
no copy is passed on.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from changeflow.streaming.sinks import ROCKSDB_STATE, run_to_completion, session_settings, write_batch_once

WINDOW = timedelta(minutes=10)
#: How long a digest is kept after its last copy arrived; longer than copies are delayed.
KEPT_FOR = timedelta(days=2)

SCHEMA = "topic string, digest string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def _first_copies(window: timedelta, kept_for: timedelta) -> StatefulProcessor:
    """Passes a record on unless a copy is known whose time is within ``window`` of its own."""
    reach = window // timedelta(microseconds=1)
    time_to_live = kept_for // timedelta(milliseconds=1)

    # A class of a function is sent to the workers whole, so they need not find this module.
    class FirstCopies(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.seen = handle.getValueState("seen", "bounds array<bigint>", time_to_live)

        def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
            known = list(self.seen.get()[0]) if self.seen.exists() else []
            spans = list(zip(known[::2], known[1::2]))
            for part in rows:
                passed = []
                for at in part["at"].tolist():
                    near = [s for s in spans if s[0] - reach <= at <= s[1] + reach]
                    passed.append(not near)
                    spans = [s for s in spans if s not in near]
                    spans.append((min([at, *(s[0] for s in near)]), max([at, *(s[1] for s in near)])))
                yield part[passed].drop(columns="at")
            self.seen.update(([bound for span in sorted(spans) for bound in span],))

        def close(self) -> None:
            pass

    return FirstCopies()


def dedupe_job(
    records: DataFrame, out_dir: str, checkpoint: str, window: timedelta = WINDOW, kept_for: timedelta = KEPT_FOR
) -> StreamingQuery:
    """Write each message of a stream of topic records to ``out_dir`` without its redelivered copies.

    Copies have the same topic and value bytes, and broker times at most ``window`` apart, also by
    way of others between them. Of the copies in one micro-batch any one is passed on. Records
    without a value are all passed on.
    """
    digest = F.coalesce(F.sha2("value", 256), F.concat_ws(":", F.lit("none"), "partition", "offset"))
    keyed = records.select(
        "topic", digest.alias("digest"), "partition", "offset", "timestamp", "key", "value", F.unix_micros("timestamp").alias("at")
    )
    once = keyed.groupBy("topic", "digest").transformWithStateInPandas(
        _first_copies(window, kept_for), SCHEMA, outputMode="Append", timeMode="ProcessingTime"
    )
    # Without this, Spark runs empty batches to expire entries, and a run over a backlog would never end.
    settings = ROCKSDB_STATE | {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    with session_settings(records.sparkSession, settings):
        return run_to_completion(once.drop("digest"), checkpoint, lambda df, b: write_batch_once(df, out_dir, b))
