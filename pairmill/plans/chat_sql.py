"""Reference SQL (DuckDB dialect) for the chat-request, conversation and pair-file jobs.

Each constant states what the job of the same name in ``chat_jobs`` returns, over the
raw tables ``chat_requests``, ``conversations``, ``system_prompts`` and ``pair_lines``.
"""

from __future__ import annotations

from pairmill.functions.text import sql_strip

NL = "chr(10)"


def render_sql(messages: str, generation_prompt: bool) -> str:
    body = (f"array_to_string(list_transform({messages}, lambda m: '<|im_start|>' || m.role || {NL} || m.content "
            f"|| '<|im_end|>' || {NL}), '')")
    return f"{body} || '<|im_start|>assistant' || {NL}" if generation_prompt else body


def null_part_sql(messages: str) -> str:
    return f"len(list_filter({messages}, lambda m: m.role IS NULL OR m.content IS NULL)) > 0"


def prompt_sql(name: str) -> str:
    return f"(SELECT text FROM system_prompts WHERE name = '{name}')"


VALIDATE_CHAT_REQUESTS_SQL = f"""
WITH filled AS (
  SELECT request_id, message, history, coalesce(temperature, 0.8) AS temperature,
         CAST(coalesce(max_new_tokens, 256) AS INTEGER) AS max_new_tokens
  FROM chat_requests),
checked AS (
  SELECT *, CASE
      WHEN message IS NULL OR {sql_strip('message')} = '' THEN 'no_message'
      WHEN NOT (temperature BETWEEN 0 AND 1.5) THEN 'bad_temperature'
      WHEN NOT (max_new_tokens BETWEEN 32 AND 512) THEN 'bad_max_tokens'
      WHEN coalesce(len(list_filter(history, lambda m: m.role IS NULL OR m.role NOT IN ('user', 'assistant')
                                                  OR m.content IS NULL)) > 0, false) THEN 'bad_history'
    END AS reason
  FROM filled)
SELECT request_id, temperature, max_new_tokens, temperature > 0 AS sampled, reason IS NULL AS valid, reason
FROM checked"""

DEDUP_REQUEST_RETRIES_SQL = """
SELECT session_id, client_seq, arg_min(request_id, (received_at, request_id)) AS request_id,
       count(*) AS n_attempts, max(received_at) AS last_received_at
FROM chat_requests GROUP BY session_id, client_seq"""

REQUEST_MESSAGES = f"""request_messages AS (
  SELECT request_id,
         list_concat([{{'role': 'system', 'content': {prompt_sql('app')}}}], coalesce(history, []),
                     [{{'role': 'user', 'content': message}}]) AS messages
  FROM chat_requests WHERE message IS NOT NULL)"""

REQUEST_TO_MESSAGES_SQL = f"WITH {REQUEST_MESSAGES} SELECT request_id, messages FROM request_messages"

PROMPT_TO_MESSAGES_SQL = f"""
SELECT request_id, [{{'role': 'system', 'content': {prompt_sql('training')}}},
                    {{'role': 'user', 'content': message}}] AS messages
FROM chat_requests WHERE message IS NOT NULL"""

RENDER_CHAT_PROMPTS_SQL = f"""WITH {REQUEST_MESSAGES}
SELECT request_id, {render_sql('messages', True)} AS prompt_text
FROM request_messages WHERE NOT ({null_part_sql('messages')})"""

CONVERSATIONS = """rows AS (SELECT DISTINCT conv_id, turn, role, text FROM conversations),
clashing AS (SELECT DISTINCT conv_id FROM rows GROUP BY conv_id, turn HAVING count(*) > 1),
kept AS (SELECT * FROM rows WHERE conv_id NOT IN (SELECT conv_id FROM clashing)),
last_user AS (
  SELECT conv_id, max(turn) AS last_turn, arg_max_null(text, turn) AS message
  FROM kept WHERE role = 'user' AND turn IS NOT NULL GROUP BY conv_id),
conv_requests AS (
  SELECT u.conv_id, u.message,
         coalesce((SELECT list({'role': k.role, 'content': k.text} ORDER BY k.turn)
                   FROM kept k WHERE k.conv_id = u.conv_id AND k.turn < u.last_turn
                     AND k.role IS DISTINCT FROM 'system'), []) AS history
  FROM last_user u)"""

CONVERSATION_REQUESTS_SQL = f"WITH {CONVERSATIONS} SELECT conv_id, message, history FROM conv_requests"

RENDER_CONVERSATIONS_SQL = f"""WITH {CONVERSATIONS},
conv_messages AS (
  SELECT conv_id, list_concat([{{'role': 'system', 'content': {prompt_sql('app')}}}], history,
                              [{{'role': 'user', 'content': message}}]) AS messages
  FROM conv_requests)
SELECT conv_id, {render_sql('messages', True)} AS prompt_text, CAST(len(messages) AS INTEGER) AS n_messages
FROM conv_messages WHERE NOT ({null_part_sql('messages')})"""

REQUEST_SESSION_LOAD_SQL = """
WITH per_request AS (
  SELECT session_id, client_seq, count(*) AS n, min(received_at) AS first_at, max(received_at) AS last_at
  FROM chat_requests GROUP BY session_id, client_seq)
SELECT session_id, CAST(sum(n) AS BIGINT) AS n_requests, count(*) AS n_logical,
       CAST(sum(n) - count(*) AS BIGINT) AS n_retries,
       sum(n) / (SELECT count(*) FROM chat_requests) AS share,
       min(first_at) AS first_received_at, max(last_at) AS last_received_at
FROM per_request GROUP BY session_id"""
