"""Chat-assistant jobs over stored conversations and logged reply frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import conversations
from newsloom.sources.tables import output_dir, read_table, write_table

DEFAULT_APP_ID = "newsloom"


def conversation_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turns, characters and longest text of each stored conversation."""
    return conversations.conversation_lengths(read_table(spark, tables_dir, "chat_turns"))


CONVERSATION_LENGTHS_SQL = """
WITH t AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, coalesce(length(text), 0) AS n FROM chat_turns)
SELECT conv_id, count(*) AS n_turns, sum(n) AS n_chars, max(n) AS longest_turn FROM t GROUP BY conv_id
"""


def trim_history(spark: SparkSession, tables_dir: str, budget: int = conversations.DEFAULT_BUDGET) -> DataFrame:
    """Latest turns of each conversation that fit the character budget."""
    return conversations.trim_history(read_table(spark, tables_dir, "chat_turns"), budget)


TRIM_HISTORY_SQL = """
WITH t AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, role, text FROM chat_turns),
s AS (SELECT *, sum(coalesce(length(text), 0)) OVER (PARTITION BY conv_id ORDER BY turn DESC
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS suffix_chars FROM t)
SELECT conv_id, turn, role, text, suffix_chars FROM s WHERE suffix_chars <= 8000
"""


def build_chat_requests(spark: SparkSession, tables_dir: str, app_id: str = DEFAULT_APP_ID) -> DataFrame:
    """One JSON chat request per conversation with its trimmed history."""
    return conversations.build_requests(read_table(spark, tables_dir, "chat_turns"), app_id)


def parse_reply_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return code, stream status and text chunk of every logged frame."""
    return conversations.parse_reply_frames(read_table(spark, tables_dir, "reply_frames"))


PARSE_REPLY_FRAMES_SQL = """
WITH f AS (SELECT *, json_valid(frame) AS parsed FROM reply_frames)
SELECT request_id, seq, received_at, parsed,
       CASE WHEN parsed THEN CAST(json_extract(frame, '$.header.code') AS INT) END AS code,
       CASE WHEN parsed THEN CAST(json_extract(frame, '$.payload.choices.status') AS INT) END AS status,
       CASE WHEN parsed THEN json_extract_string(frame, '$.payload.choices.text[0].content') END AS chunk,
       CASE WHEN parsed THEN CAST(json_extract(frame, '$.header.code') AS INT) <> 0 END AS is_error
FROM f
"""


def assemble_chat_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each streamed reply rebuilt from its frames, with completion and error status."""
    replies = conversations.assemble_replies(read_table(spark, tables_dir, "reply_frames"))
    return replies.drop("last_received_at")


def chat_service_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health of the assistant: replies by outcome and how long complete ones took."""
    return conversations.service_report(read_table(spark, tables_dir, "reply_frames"))


def append_assistant_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversation table with every complete reply appended; written as a new table."""
    turns = read_table(spark, tables_dir, "chat_turns")
    replies = conversations.assemble_replies(read_table(spark, tables_dir, "reply_frames"))
    table = conversations.append_replies(turns, replies)
    return write_table(table, output_dir(spark, "append_assistant_replies"))
