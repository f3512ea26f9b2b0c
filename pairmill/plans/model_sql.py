"""Reference SQL (DuckDB dialect) for the token-array jobs over ``generations``."""

from __future__ import annotations

CAP_SEQUENCE_LENGTH_SQL = """
SELECT gen_id, output_ids[1:2048] AS ids, CAST(len(output_ids[1:2048]) AS INTEGER) AS n_tokens,
       len(output_ids) > 2048 AS truncated
FROM generations WHERE output_ids IS NOT NULL"""

COMPLETIONS = """completions AS (
  SELECT gen_id, request_id, stop_reason, output_ids[prompt_len + 1:len(output_ids)] AS completion_ids
  FROM generations WHERE output_ids IS NOT NULL AND len(output_ids) >= prompt_len)"""

EXTRACT_COMPLETION_TOKENS_SQL = f"""WITH {COMPLETIONS}
SELECT gen_id, request_id, completion_ids, CAST(len(completion_ids) AS INTEGER) AS n_new,
       coalesce(completion_ids[-1] = 2, false) AS ends_with_eos
FROM completions"""

GENERATION_LENGTH_STATS_SQL = f"""WITH {COMPLETIONS},
per_reason AS (SELECT stop_reason, count(*) AS n_rows FROM generations GROUP BY stop_reason),
lengths AS (
  SELECT stop_reason, sum(len(completion_ids)) AS total_new, avg(len(completion_ids)) AS mean_new,
         max(len(completion_ids)) AS max_new, count(*) AS n_ok
  FROM completions GROUP BY stop_reason)
SELECT r.stop_reason, r.n_rows, r.n_rows - coalesce(l.n_ok, 0) AS n_unusable,
       CAST(l.total_new AS BIGINT) AS total_new, l.mean_new, CAST(l.max_new AS INTEGER) AS max_new
FROM per_reason r LEFT JOIN lengths l ON r.stop_reason IS NOT DISTINCT FROM l.stop_reason"""
