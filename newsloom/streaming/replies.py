"""Streaming assembly of chat replies from their frames.

Frames are keyed by ``request_id`` and folded into per-request state with
``applyInPandasWithState``. The state holds the frames seen so far (one per
seq, the earliest valid one) until the watermark passes its last frame. Every
micro-batch logs, for each request it touches, the reply as known so far and the
batch's own frames. ``assembled_replies`` assembles the logged frames, so a frame
that arrives after its state was dropped still joins its reply.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from newsloom.operators.conversations import assemble_replies, parse_frames
from newsloom.sources.tables import REPLY_FRAME_SCHEMA
from newsloom.streaming.sinks import batch_log_writer, read_log, start_with_state_partitions

OUTPUT_SCHEMA = ("request_id long, conv_id long, reply_text string, complete boolean, error_code int, "
                 "final boolean, frames array<struct<conv_id: long, seq: int, received_us: long, frame: string>>")
STATE_SCHEMA = "conv_id long, frames string, done boolean, last_ms long"


def read_frame_stream(spark: SparkSession, frames_dir: str, files_per_batch: int = 1, recursive: bool = False) -> DataFrame:
    """Reply-frame files in arrival order, with the declared schema."""
    return (spark.readStream.schema(REPLY_FRAME_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", str(recursive).lower())
            .parquet(frames_dir))


def assemble(frames: dict[int, dict]) -> tuple[str, bool, int | None, bool]:
    """Reply text, completion, error code and whether the run has ended for good.

    ``frames`` maps seq to the parsed fields of its frame. The run is taken in
    seq order up to the first error or status-2 frame.
    """
    text, complete, error, ended = [], False, None, False
    seqs = sorted(frames)
    for s in seqs:
        f = frames[s]
        if f["is_error"]:
            error, ended = f["code"], True
            break
        if f["chunk"] is not None:
            text.append(f["chunk"])
        if f["status"] == 2:
            ended = True
            complete = [x for x in seqs if 0 <= x <= s] == list(range(s + 1))
            break
    end_seq = next((s for s in seqs if frames[s]["is_error"] or frames[s]["status"] == 2), None)
    settled = ended and end_seq is not None and [x for x in seqs if 0 <= x <= end_seq] == list(range(end_seq + 1))
    return "".join(text), complete, error, settled


def _number(value) -> int | None:
    return None if pd.isna(value) else int(value)


def _fold(key, pdfs: Iterator[pd.DataFrame], state):
    request_id = int(key[0])
    if state.hasTimedOut:
        state.remove()
        return
    if state.exists:
        conv_id, blob, done, last_ms = state.get
        frames = {int(k): v for k, v in json.loads(blob).items()}
    else:
        conv_id, frames, done, last_ms = None, {}, False, 0
    received = []
    for pdf in pdfs:
        for r in pdf.sort_values(["received_us", "seq", "frame"]).itertuples(index=False):
            row = {c: _number(getattr(r, c)) for c in ("conv_id", "seq", "received_us")}
            received.append(row | {"frame": r.frame})
            conv_id = row["conv_id"] if conv_id is None else conv_id
            last_ms = max(last_ms, row["received_us"] // 1000)
            if done or not r.parsed or row["seq"] in frames:
                continue
            frames[row["seq"]] = {"code": _number(r.code), "status": _number(r.status),
                                  "chunk": None if pd.isna(r.chunk) else r.chunk,
                                  "is_error": bool(_number(r.is_error))}
    text, complete, error, settled = assemble(frames)
    state.update((conv_id, json.dumps(frames), settled, last_ms))
    state.setTimeoutTimestamp(last_ms + 1)
    yield pd.DataFrame({"request_id": [request_id], "conv_id": [conv_id], "reply_text": [text],
                        "complete": [complete], "error_code": pd.array([error], dtype="Int32"),
                        "final": [settled], "frames": [received]})


def start_reply_assembly(frames: DataFrame, state_dir: str, watermark: str = "1 hour",
                         available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Starts the keyed-state assembly; state and progress live in the checkpoint."""
    parsed = (parse_frames(frames.withWatermark("received_at", watermark))
              .withColumn("received_us", F.unix_micros("received_at")))
    out = parsed.groupBy("request_id").applyInPandasWithState(
        _fold, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout)
    writer = (out.writeStream.outputMode("update").foreachBatch(batch_log_writer(f"{state_dir}/log"))
              .option("checkpointLocation", f"{state_dir}/checkpoint").queryName("reply_assembly"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_state_partitions(writer, frames.sparkSession, state_partitions)


def assembled_replies(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current ``request_id, conv_id, reply_text, complete, error_code`` rows."""
    log = read_log(spark, f"{state_dir}/log")
    if log is None:
        return spark.createDataFrame([], "request_id bigint, conv_id bigint, reply_text string, "
                                         "complete boolean, error_code int")
    frames = (log.select("request_id", F.inline("frames"))
              .withColumn("received_at", F.timestamp_micros("received_us")))
    return assemble_replies(frames).drop("last_received_at")
