"""Chat-assistant conversation tables: lengths, history trimming, requests, replies.

Conversations are rows ``(conv_id, turn, role, text, sent_at)``; logged reply
frames are rows ``(request_id, conv_id, seq, frame, received_at)``. Nothing here
makes a network call: requests are built and replies assembled in bulk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.text import parse_json_strictly

DEFAULT_BUDGET = 8000

# Generation parameters sent with every request.
DEFAULT_PARAMETERS = {"domain": "general", "random_threshold": 0.5, "max_tokens": 2048,
                      "auditing": "default"}


def distinct_turns(turns: DataFrame) -> DataFrame:
    """One row per ``(conv_id, turn)``; repeated rows are exact copies."""
    return turns.dropDuplicates(["conv_id", "turn"])


def _text_len(col: str = "text") -> Column:
    return F.coalesce(F.length(col), F.lit(0)).cast("bigint")


def conversation_lengths(turns: DataFrame) -> DataFrame:
    """Turns, total characters and longest text of each conversation, roles excluded."""
    return (distinct_turns(turns).groupBy("conv_id")
            .agg(F.count(F.lit(1)).alias("n_turns"),
                 F.sum(_text_len()).cast("bigint").alias("n_chars"),
                 F.max(_text_len()).cast("bigint").alias("longest_turn")))


def trim_history(turns: DataFrame, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """The latest turns of each conversation whose total length fits ``budget``.

    ``suffix_chars`` is the length of a turn plus all later ones. Suffix sums only
    grow towards older turns, so keeping ``suffix_chars <= budget`` keeps the
    longest fitting run and drops older turns whole. A last turn longer than the
    budget leaves nothing.
    """
    return (with_suffix_chars(distinct_turns(turns))
            .where(F.col("suffix_chars") <= budget)
            .select("conv_id", "turn", "role", "text", "suffix_chars"))


# Turns per chunk of the two-level suffix sum.
SUFFIX_CHUNK = 1024


def with_suffix_chars(turns: DataFrame, chunk: int = SUFFIX_CHUNK) -> DataFrame:
    """Adds ``suffix_chars``: the text length of each turn and all later turns.

    A two-level scan, so one very long conversation is not sorted in one task:
    a running sum inside chunks of ``chunk`` consecutive turns, plus the totals
    of all later chunks of the conversation (a window over one row per chunk).
    """
    t = turns.withColumn("_len", _text_len()).withColumn("_chunk", F.floor(F.col("turn") / chunk))
    inner = (Window.partitionBy("conv_id", "_chunk").orderBy(F.desc("turn"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    t = t.withColumn("_inner", F.sum("_len").over(inner))
    totals = t.groupBy("conv_id", "_chunk").agg(F.sum("_len").alias("_total"))
    later = (Window.partitionBy("conv_id").orderBy(F.desc("_chunk"))
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("conv_id", "_chunk", F.coalesce(F.sum("_total").over(later), F.lit(0)).alias("_later"))
    return (t.join(offsets, ["conv_id", "_chunk"])
            .withColumn("suffix_chars", (F.col("_inner") + F.col("_later")).cast("bigint"))
            .drop("_len", "_chunk", "_inner", "_later"))


def build_requests(turns: DataFrame, app_id: str, budget: int = DEFAULT_BUDGET,
                   uid: str = "1234", parameters: dict | None = None) -> DataFrame:
    """One JSON chat request per conversation with its trimmed history, oldest first."""
    p = {**DEFAULT_PARAMETERS, **(parameters or {})}
    kept = trim_history(turns, budget)
    msgs = F.sort_array(F.collect_list(F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("content"))))
    per_conv = kept.groupBy("conv_id").agg(msgs.alias("m"), F.count(F.lit(1)).alias("n"),
                                           F.sum(_text_len()).alias("chars"))
    request = F.struct(
        F.struct(F.lit(app_id).alias("app_id"), F.lit(uid).alias("uid")).alias("header"),
        F.struct(F.struct(F.lit(p["domain"]).alias("domain"),
                          F.lit(float(p["random_threshold"])).alias("random_threshold"),
                          F.lit(int(p["max_tokens"])).alias("max_tokens"),
                          F.lit(p["auditing"]).alias("auditing")).alias("chat")).alias("parameter"),
        F.struct(F.struct(F.transform("m", lambda x: F.struct(x["role"].alias("role"), x["content"].alias("content")))
                          .alias("text")).alias("message")).alias("payload"))
    return per_conv.select("conv_id", F.col("n").cast("int").alias("n_messages"),
                           F.col("chars").cast("bigint").alias("n_chars"), F.to_json(request).alias("request"))


def parse_frames(frames: DataFrame) -> DataFrame:
    """Return code, stream status and first text chunk of each frame.

    Frames are parsed as variants, so a truncated frame gives ``parsed`` false
    instead of failing the job.
    """
    frames = frames.select("request_id", "conv_id", "seq", "received_at", "frame",
                           F.inline(F.array(F.struct(parse_json_strictly("frame").alias("_parsed")))))
    v = F.col("_parsed")
    code = F.try_variant_get(v, "$.header.code", "int")
    return frames.select(
        "request_id", "conv_id", "seq", "received_at", "frame",
        v.isNotNull().alias("parsed"), code.alias("code"),
        F.try_variant_get(v, "$.payload.choices.status", "int").alias("status"),
        F.try_variant_get(v, "$.payload.choices.text[0].content", "string").alias("chunk"),
        F.when(code.isNotNull(), code != 0).alias("is_error"))


def parse_reply_frames(frames: DataFrame) -> DataFrame:
    """Public columns of ``parse_frames``: one row per frame row, repeats included."""
    return parse_frames(frames).select("request_id", "seq", "received_at", "parsed", "code", "status",
                                       "chunk", "is_error")


def assemble_frames(parsed: Column) -> dict[str, Column]:
    """Reply fields from an array of parsed frame structs ``(seq, received_at, frame, code, status, chunk, is_error)``.

    Frames are ordered by ``seq``; a repeated ``seq`` counts once, as its earliest
    received valid frame, ties to the smallest frame text. The run is taken up to and including the first error
    or status-2 frame.
    """
    ordered = F.sort_array(F.array_distinct(parsed))
    uniq = F.filter(ordered, lambda x, i: (i == 0) | (x["seq"] != F.get(ordered, i - 1)["seq"]))
    is_end = lambda x: F.coalesce(x["is_error"], F.lit(False)) | F.coalesce(x["status"] == 2, F.lit(False))
    end = F.get(F.filter(uniq, is_end), 0)
    taken = F.filter(uniq, lambda x: end.isNull() | (x["seq"] <= end["seq"]))
    chunks = F.transform(F.filter(taken, lambda x: ~F.coalesce(x["is_error"], F.lit(False))), lambda x: x["chunk"])
    ended_ok = end.isNotNull() & (end["status"] == 2) & ~F.coalesce(end["is_error"], F.lit(False))
    contiguous = F.size(F.filter(taken, lambda x: x["seq"] >= 0)) == end["seq"] + 1
    return {
        "reply_text": F.coalesce(F.array_join(chunks, ""), F.lit("")),
        "complete": F.coalesce(ended_ok & contiguous, F.lit(False)),
        "error_code": F.when(F.coalesce(end["is_error"], F.lit(False)), end["code"]).cast("int"),
        "ended_at": end["received_at"],
    }


def assemble_replies(frames: DataFrame) -> DataFrame:
    """The replies of ``timed_replies`` without their start and end times."""
    return timed_replies(frames).drop("first_received_at", "ended_at")


def timed_replies(frames: DataFrame) -> DataFrame:
    """One row per request: reply text in seq order, completion and error status.

    ``conv_id`` is that of the request's earliest received frame, the smallest if several. A single
    ``groupBy(request_id)``: each reply's parsed frames are gathered
    once (they make up the reply text itself) and assembled with array
    functions, so there is no second shuffle or self-join.
    """
    p = parse_frames(frames)
    frame = F.when(F.col("parsed"), F.struct("seq", "received_at", "frame", "code", "status", "chunk", "is_error"))
    per_request = p.groupBy("request_id").agg(F.min(F.struct("received_at", "conv_id"))["conv_id"].alias("conv_id"),
                                              F.collect_list(frame).alias("frames"),
                                              F.max("received_at").alias("last_received_at"),
                                              F.min("received_at").alias("first_received_at"))
    fields = assemble_frames(F.col("frames"))
    return per_request.select("request_id", "conv_id", fields["reply_text"].alias("reply_text"),
                              fields["complete"].alias("complete"), fields["error_code"].alias("error_code"),
                              "last_received_at", "first_received_at", fields["ended_at"].alias("ended_at"))


def service_report(frames: DataFrame) -> DataFrame:
    """Per UTC day of their first frame: replies completed, failed and broken off, and the median time to complete."""
    micros = F.unix_micros("first_received_at")
    seconds = F.when(F.col("complete"), (F.unix_micros("ended_at") - micros) / 1e6)
    failed = F.col("error_code").isNotNull()
    day = F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int"))
    return (timed_replies(frames).groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("n_replies"), F.count_if("complete").alias("n_complete"),
                 F.count_if(failed).alias("n_failed"), F.count_if(~F.col("complete") & ~failed).alias("n_broken_off"),
                 F.median(seconds).alias("median_seconds")))


def append_replies(turns: DataFrame, replies: DataFrame) -> DataFrame:
    """Conversation table with every complete reply appended as an assistant turn.

    New turns follow the conversation's highest turn (or start at 0), numbered in
    order of the reply's last frame time, ties by smaller request_id. History is
    kept; incomplete replies add nothing.
    """
    history = distinct_turns(turns).select("conv_id", "turn", "role", "text", "sent_at")
    last_turn = history.groupBy("conv_id").agg(F.max("turn").alias("max_turn"))
    done = replies.where(F.col("complete")).select("conv_id", "request_id", "reply_text",
                                                   F.col("last_received_at").alias("sent_at"))
    order = Window.partitionBy("conv_id").orderBy("sent_at", "request_id")
    new = (done.join(last_turn, "conv_id", "left")
           .select("conv_id",
                   (F.coalesce(F.col("max_turn"), F.lit(-1)) + F.row_number().over(order)).cast("bigint").alias("turn"),
                   F.lit("assistant").alias("role"), F.col("reply_text").alias("text"), "sent_at"))
    return history.unionByName(new)


def append_turns(turns: DataFrame, new: DataFrame, reset: bool = False) -> DataFrame:
    """Conversation table with ``new`` messages ``(conv_id, role, text, sent_at)`` appended.

    New messages follow the conversation's highest turn (or start at 0),
    numbered in ``sent_at`` order, ties by role then text. With ``reset`` the
    history of every conversation that receives a message is discarded first,
    so its new messages start again at turn 0.
    """
    history = distinct_turns(turns).select("conv_id", "turn", "role", "text", "sent_at")
    if reset:
        history = history.join(new.select("conv_id").distinct(), "conv_id", "left_anti")
    last_turn = history.groupBy("conv_id").agg(F.max("turn").alias("max_turn"))
    order = Window.partitionBy("conv_id").orderBy("sent_at", "role", "text")
    added = (new.join(last_turn, "conv_id", "left")
             .select("conv_id",
                     (F.coalesce(F.col("max_turn"), F.lit(-1)) + F.row_number().over(order)).cast("bigint").alias("turn"),
                     "role", "text", "sent_at"))
    return history.unionByName(added)
