"""Reference SQL (DuckDB dialect) for the comment and pair jobs, used by the tests.

Each constant states, over the raw tables ``shards`` and ``comments``, what the job of
the same name in ``comment_jobs`` returns with its default parameters. The CTEs are
shared building blocks; every query spells out its own final SELECT.
"""

from __future__ import annotations

from pairmill.functions.text import (sql_clean, sql_mask_subs, sql_mask_urls, sql_mask_users,
                                     sql_parse_score, sql_strip)

COMMUNITY = "love_advice"
MIN_SCORE = 5

SELECTED = f"""selected AS (
  SELECT path, row_number() OVER (ORDER BY path) - 1 AS shard_idx
  FROM shards
  WHERE contains(path, '/{COMMUNITY}-') AND ends_with(path, '.parquet'))"""

SCANNED = f"""{SELECTED},
scanned AS (
  SELECT s.shard_idx, c.row_idx, c.id, c.parent_id, c.link_id, c.body, c.score
  FROM comments c JOIN selected s ON c.shard = s.path)"""

PARSED = f"""{SCANNED},
parsed AS (
  SELECT *, {sql_parse_score('score')} AS score_value FROM scanned
  WHERE {sql_parse_score('score')} IS NOT NULL)"""

USABLE = f"""{PARSED},
usable AS (
  SELECT shard_idx, row_idx, id, parent_id, link_id, body, score_value FROM parsed
  WHERE score_value >= {MIN_SCORE} AND body IS NOT NULL AND body <> ''
    AND body NOT IN ('[deleted]', '[removed]', '[ Removed by Reddit ]')
    AND length(body) BETWEEN 40 AND 2000)"""

CANDIDATES = f"""{USABLE},
cands AS (
  SELECT *, substr(parent_id, 4) AS parent_key FROM usable WHERE starts_with(parent_id, 't1_'))"""

PARENTS = f"""{CANDIDATES},
parents AS (
  SELECT shard_idx, link_id, id, max(row_idx) AS parent_row_idx,
         arg_max(body, row_idx) AS body, arg_max(score_value, row_idx) AS score_value,
         count(*) AS n_rows
  FROM usable GROUP BY shard_idx, link_id, id)"""

EDGES = f"""{PARENTS},
edges AS (
  SELECT c.shard_idx, c.link_id, c.row_idx AS child_row_idx, p.parent_row_idx,
         p.body AS parent_body, c.body AS child_body, p.score_value + c.score_value AS score_sum
  FROM cands c JOIN parents p
    ON c.shard_idx = p.shard_idx AND c.link_id IS NOT DISTINCT FROM p.link_id AND c.parent_key = p.id)"""

TOP = f"""{EDGES},
ranked_edges AS (
  SELECT *, row_number() OVER (PARTITION BY shard_idx, link_id
                               ORDER BY score_sum DESC, child_row_idx) AS rank
  FROM edges),
top AS (
  SELECT shard_idx, link_id, child_row_idx, parent_row_idx, CAST(rank AS INTEGER) AS rank, score_sum,
         {sql_clean('parent_body')} AS instruction, {sql_clean('child_body')} AS response
  FROM ranked_edges WHERE rank <= 3)"""

THREADS = f"""{TOP},
threads AS (
  SELECT shard_idx, link_id, count(*) AS n_usable, min(row_idx) AS first_row_idx
  FROM usable GROUP BY shard_idx, link_id)"""

DEDUP = f"""{THREADS},
occurrences AS (
  SELECT t.instruction, t.response, t.shard_idx, h.first_row_idx, t.rank,
         row_number() OVER (PARTITION BY t.instruction, t.response
                            ORDER BY t.shard_idx, h.first_row_idx, t.rank) AS occ,
         count(*) OVER (PARTITION BY t.instruction, t.response) AS n_occurrences
  FROM top t JOIN threads h ON t.shard_idx = h.shard_idx AND t.link_id IS NOT DISTINCT FROM h.link_id),
dedup AS (
  SELECT instruction, response, shard_idx, first_row_idx, rank, n_occurrences
  FROM occurrences WHERE occ = 1)"""

SHARD_YIELD = f"""{DEDUP},
yields AS (
  SELECT s.path, s.shard_idx,
         (SELECT count(*) FROM top t WHERE t.shard_idx = s.shard_idx) AS n_top,
         (SELECT count(*) FROM dedup d WHERE d.shard_idx = s.shard_idx) AS n_new
  FROM selected s),
yield_totals AS (
  SELECT path, shard_idx, n_top, n_new,
         coalesce(sum(n_new) OVER (ORDER BY shard_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS n_before
  FROM yields)"""


def ranked(prefix: str, source: str) -> str:
    """CTEs ``shuffled`` and ``split`` over the unique pairs of CTE ``source``.

    The seeded order is SHA-256 of "seed:len(instruction):instruction response".
    """
    return f"""{prefix},
shuffled AS (
  SELECT instruction, response,
         row_number() OVER (ORDER BY sha256('42:' || CAST(length(instruction) AS VARCHAR) || ':'
                                            || instruction || response), instruction, response) AS rank
  FROM {source}),
split AS (
  SELECT instruction, response, rank,
         CASE WHEN rank <= greatest(1, CAST(floor((SELECT count(*) FROM shuffled) * CAST(0.05 AS DOUBLE))
                                            AS BIGINT))
              THEN 'val' ELSE 'train' END AS split
  FROM shuffled)"""


RANKED = ranked(DEDUP, "dedup")

TARGET = 100

GLOBAL_DEDUP = f"""{CANDIDATES},
gparents AS (
  SELECT link_id, id, arg_max(body, (shard_idx, row_idx)) AS body,
         arg_max(score_value, (shard_idx, row_idx)) AS score_value
  FROM usable GROUP BY link_id, id),
gedges AS (
  SELECT c.link_id, c.shard_idx, c.row_idx, p.body AS parent_body, c.body AS child_body,
         p.score_value + c.score_value AS score_sum
  FROM cands c JOIN gparents p ON c.link_id IS NOT DISTINCT FROM p.link_id AND c.parent_key = p.id),
gtop AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY link_id
                                              ORDER BY score_sum DESC, shard_idx, row_idx) AS rank
                 FROM gedges) WHERE rank <= 3),
gdedup AS (
  SELECT DISTINCT {sql_clean('parent_body')} AS instruction, {sql_clean('child_body')} AS response FROM gtop)"""

TARGET_DEDUP = f"""{SHARD_YIELD},
kept_shards AS (SELECT shard_idx FROM yield_totals WHERE n_before < {TARGET}),
tdedup AS (SELECT * FROM dedup WHERE shard_idx IN (SELECT shard_idx FROM kept_shards))"""

FIRST_DEDUP = f"""{DEDUP},
fdedup AS (SELECT * FROM dedup WHERE shard_idx < 3)"""


SELECT_SHARDS_SQL = f"WITH {SELECTED} SELECT path, shard_idx FROM selected"

FIRST_N_SHARDS_SQL = f"WITH {SELECTED} SELECT path, shard_idx FROM selected WHERE shard_idx < 3"

SCAN_COMMUNITY_COMMENTS_SQL = f"WITH {SCANNED} SELECT * FROM scanned"

PARSE_COMMENT_SCORES_SQL = f"WITH {PARSED} SELECT shard_idx, row_idx, id, score_value FROM parsed"

SCORE_PARSE_REJECTIONS_SQL = f"""WITH {SCANNED}
SELECT score AS score_text, count(*) AS n_rows FROM scanned
WHERE {sql_parse_score('score')} IS NULL GROUP BY score"""

FILTER_BY_SCORE_SQL = f"""WITH {PARSED}
SELECT shard_idx, row_idx, id, score_value FROM parsed WHERE score_value >= {MIN_SCORE}"""

USABLE_COMMENTS_SQL = f"WITH {USABLE} SELECT * FROM usable"

BODY_REJECTION_REASONS_SQL = f"""WITH {PARSED},
reasons AS (
  SELECT CASE WHEN body IS NULL THEN 'null'
              WHEN body = '' THEN 'empty'
              WHEN body IN ('[deleted]', '[removed]', '[ Removed by Reddit ]') THEN 'tombstone'
              WHEN length(body) < 40 THEN 'too_short'
              WHEN length(body) > 2000 THEN 'too_long' END AS reason
  FROM parsed WHERE score_value >= {MIN_SCORE})
SELECT reason, count(*) AS n_rows FROM reasons WHERE reason IS NOT NULL GROUP BY reason"""

REPLY_CANDIDATES_SQL = f"WITH {CANDIDATES} SELECT shard_idx, row_idx, id, parent_key FROM cands"

PARENT_PER_ID_SQL = f"""WITH {PARENTS}
SELECT shard_idx, link_id, id, parent_row_idx, body, score_value, n_rows FROM parents"""

REPLY_PARENT_EDGES_SQL = f"WITH {EDGES} SELECT * FROM edges"

TOP_PAIRS_PER_THREAD_SQL = f"""WITH {TOP}
SELECT shard_idx, link_id, child_row_idx, rank, score_sum, instruction, response FROM top"""

THREAD_SUMMARY_SQL = f"""WITH {THREADS}
SELECT h.shard_idx, h.link_id, h.n_usable, h.first_row_idx,
       (SELECT count(*) FROM edges e WHERE e.shard_idx = h.shard_idx
          AND e.link_id IS NOT DISTINCT FROM h.link_id) AS n_edges
FROM threads h"""

CLEAN_COMMENT_TEXT_SQL = f"WITH {USABLE} SELECT shard_idx, row_idx, {sql_clean('body')} AS text FROM usable"
MASK_URLS_SQL = f"WITH {USABLE} SELECT shard_idx, row_idx, {sql_mask_urls('body')} AS text FROM usable"
MASK_USER_HANDLES_SQL = f"WITH {USABLE} SELECT shard_idx, row_idx, {sql_mask_users('body')} AS text FROM usable"
MASK_COMMUNITIES_SQL = f"WITH {USABLE} SELECT shard_idx, row_idx, {sql_mask_subs('body')} AS text FROM usable"
STRIP_WHITESPACE_SQL = f"WITH {USABLE} SELECT shard_idx, row_idx, {sql_strip('body')} AS text FROM usable"

DEDUP_PAIRS_SQL = f"WITH {DEDUP} SELECT * FROM dedup"

BUILD_COUNTS_SQL = f"""WITH {DEDUP}
SELECT (SELECT count(*) FROM selected) AS n_shards,
       (SELECT count(*) FROM scanned) AS n_scanned,
       (SELECT count(*) FROM usable) AS n_usable,
       n AS n_pairs,
       n - CASE WHEN n > 0 THEN greatest(1, CAST(floor(n * CAST(0.05 AS DOUBLE)) AS BIGINT)) ELSE 0 END AS n_train,
       CASE WHEN n > 0 THEN greatest(1, CAST(floor(n * CAST(0.05 AS DOUBLE)) AS BIGINT)) ELSE 0 END AS n_val
FROM (SELECT count(*) AS n FROM dedup)"""

SHARD_YIELD_SQL = f"WITH {SHARD_YIELD} SELECT path, shard_idx, n_top, n_new, n_before FROM yield_totals"

PAIR_JSON_RECORDS_SQL = f"""WITH {DEDUP}
SELECT instruction, response, to_json({{'instruction': instruction, 'response': response}}) AS record
FROM dedup"""

SHUFFLE_RANK_PAIRS_SQL = f"WITH {RANKED} SELECT instruction, response, rank FROM shuffled"

SPLIT_TRAIN_VAL_SQL = f"WITH {RANKED} SELECT instruction, response, rank, split FROM split"

BUILD_PAIR_DATASET_SQL = f"WITH {RANKED} SELECT instruction, response, split FROM split"

WRITE_PAIRS_JSONL_SQL = f"WITH {RANKED} SELECT split, instruction, response FROM split"

SPLIT_LEAKAGE_PARENTS_SQL = f"""WITH {RANKED}
SELECT instruction, count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'val') AS n_val
FROM split GROUP BY instruction
HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'val') > 0"""

PAIRS_PER_PARENT_SQL = f"""WITH {TOP}
SELECT k.shard_idx, k.parent_row_idx, k.n_kept,
       (SELECT count(*) FROM edges e WHERE e.shard_idx = k.shard_idx
          AND e.parent_row_idx = k.parent_row_idx) AS n_edges,
       k.best_rank
FROM (SELECT shard_idx, parent_row_idx, count(*) AS n_kept, CAST(min(rank) AS INTEGER) AS best_rank
      FROM top GROUP BY shard_idx, parent_row_idx) k"""

MASK_COUNTS_SQL = f"""WITH {TOP},
texts AS (SELECT shard_idx, instruction AS t FROM top UNION ALL SELECT shard_idx, response FROM top)
SELECT shard_idx, count(*) AS n_texts,
       count(*) FILTER (WHERE contains(t, '[link]')) AS n_link,
       count(*) FILTER (WHERE contains(t, '[user]')) AS n_user,
       count(*) FILTER (WHERE contains(t, '[sub]')) AS n_sub,
       count(*) FILTER (WHERE t = '') AS n_empty
FROM texts GROUP BY shard_idx"""

SELF_REPLIES_SQL = f"""WITH {EDGES}
SELECT c.shard_idx, c.row_idx, c.id,
       EXISTS (SELECT 1 FROM edges e WHERE e.shard_idx = c.shard_idx
                 AND e.child_row_idx = c.row_idx AND e.parent_row_idx = c.row_idx) AS in_edges
FROM cands c WHERE c.parent_key = c.id"""

ORPHAN_REPLIES_SQL = f"""WITH {EDGES}
SELECT c.shard_idx, c.row_idx, c.parent_key,
       CASE WHEN EXISTS (SELECT 1 FROM usable u WHERE u.shard_idx = c.shard_idx AND u.id = c.parent_key)
              THEN 'other_thread'
            WHEN EXISTS (SELECT 1 FROM usable u WHERE u.id = c.parent_key) THEN 'other_shard'
            WHEN EXISTS (SELECT 1 FROM scanned s WHERE s.id = c.parent_key) THEN 'filtered'
            ELSE 'missing' END AS cause
FROM cands c
WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.shard_idx = c.shard_idx AND e.child_row_idx = c.row_idx)"""

CROSS_SHARD_EDGES_SQL = f"""WITH {CANDIDATES},
gparents AS (
  SELECT link_id, id, arg_max(shard_idx, (shard_idx, row_idx)) AS parent_shard_idx,
         arg_max(row_idx, (shard_idx, row_idx)) AS parent_row_idx
  FROM usable GROUP BY link_id, id)
SELECT c.shard_idx AS child_shard_idx, c.row_idx AS child_row_idx,
       p.parent_shard_idx, p.parent_row_idx, c.link_id
FROM cands c JOIN gparents p ON c.link_id IS NOT DISTINCT FROM p.link_id AND c.parent_key = p.id
WHERE p.parent_shard_idx <> c.shard_idx"""

BODY_LENGTH_HISTOGRAM_SQL = f"""WITH {USABLE},
flagged AS (
  SELECT least(CAST(floor(length(s.body) / 100) AS BIGINT) * 100, 5000) AS bucket,
         u.row_idx IS NOT NULL AS is_usable
  FROM scanned s LEFT JOIN usable u ON s.shard_idx = u.shard_idx AND s.row_idx = u.row_idx
  WHERE s.body IS NOT NULL)
SELECT bucket, count(*) AS n_rows, count(*) FILTER (WHERE is_usable) AS n_usable
FROM flagged GROUP BY bucket"""

LARGEST_THREADS_SQL = f"""WITH {SCANNED},
sizes AS (
  SELECT link_id, count(*) AS n_rows, count(DISTINCT shard_idx) AS n_shards,
         count(*) / (SELECT count(*) FROM scanned) AS share
  FROM scanned GROUP BY link_id)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, link_id ASC NULLS LAST) AS INTEGER) AS rank,
       link_id, n_rows, n_shards, CAST(share AS DOUBLE) AS share
FROM sizes ORDER BY rank LIMIT 20"""

DUPLICATE_COMMENT_IDS_SQL = """
SELECT id, count(*) AS n_rows,
       count(DISTINCT (parent_id, link_id, body, score, author, subreddit, created_utc, retrieved_on))
         AS n_versions,
       count(DISTINCT shard) AS n_shards
FROM comments GROUP BY id HAVING count(*) >= 2"""

LATEST_COMMENT_VERSIONS_SQL = """
SELECT id, parent_id, link_id, body, score, author, subreddit, created_utc, retrieved_on, shard, row_idx,
       n_records
FROM (SELECT *, row_number() OVER (PARTITION BY id
                                   ORDER BY retrieved_on DESC NULLS LAST, shard DESC, row_idx DESC) AS pick,
             count(*) OVER (PARTITION BY id) AS n_records
      FROM comments)
WHERE pick = 1"""

SHARD_MANIFEST_AUDIT_SQL = f"""WITH {SELECTED},
paths AS (SELECT path FROM shards UNION SELECT shard FROM comments WHERE shard IS NOT NULL),
rows_per AS (
  SELECT shard, count(*) AS n_rows, list_sort(list(DISTINCT subreddit) FILTER (WHERE subreddit IS NOT NULL))
           AS communities
  FROM comments GROUP BY shard)
SELECT p.path, p.path IN (SELECT path FROM shards) AS listed,
       p.path IN (SELECT path FROM selected) AS selected,
       coalesce(r.n_rows, 0) AS n_rows, coalesce(r.communities, []) AS communities
FROM paths p LEFT JOIN rows_per r ON r.shard = p.path"""

LATE_COMMENTS_SQL = f"""WITH {SCANNED},
timed AS (
  SELECT s.shard_idx, s.row_idx, s.id, c.created_utc
  FROM scanned s JOIN selected m ON m.shard_idx = s.shard_idx
  JOIN comments c ON c.shard = m.path AND c.row_idx = s.row_idx),
ordered AS (
  SELECT shard_idx, created_utc,
         row_number() OVER (PARTITION BY shard_idx ORDER BY created_utc) AS pos,
         count(*) OVER (PARTITION BY shard_idx) AS n
  FROM timed WHERE created_utc IS NOT NULL),
lows AS (SELECT shard_idx, created_utc AS lo FROM ordered WHERE pos = (n + 99) // 100)
SELECT t.shard_idx, t.row_idx, t.id,
       date_diff('microsecond', t.created_utc, l.lo) // 1000000 AS lag_seconds
FROM timed t JOIN lows l ON t.shard_idx = l.shard_idx
WHERE t.created_utc < l.lo"""

THREAD_REPLY_DEPTH_SQL = f"""WITH RECURSIVE {SCANNED},
latest AS (
  SELECT id, parent_id FROM (
    SELECT id, parent_id, row_number() OVER (PARTITION BY id
             ORDER BY retrieved_on DESC NULLS LAST, shard DESC, row_idx DESC) AS pick
    FROM comments WHERE id IN (SELECT id FROM scanned))
  WHERE pick = 1),
walk(id, cur, depth, visited) AS (
  SELECT id, id, 0, [id] FROM latest
  UNION ALL
  SELECT w.id, substr(l.parent_id, 4), w.depth + 1, list_append(w.visited, substr(l.parent_id, 4))
  FROM walk w JOIN latest l ON l.id = w.cur
  WHERE starts_with(l.parent_id, 't1_') AND NOT list_contains(w.visited, substr(l.parent_id, 4))),
ends AS (
  SELECT w.id, w.cur, w.depth, l.parent_id
  FROM walk w JOIN latest l ON l.id = w.cur
  WHERE starts_with(l.parent_id, 't3_'))
SELECT l.id, e.depth::BIGINT AS depth, e.cur AS root_id
FROM latest l LEFT JOIN ends e ON e.id = l.id"""

UNSEEN_PAIRS_SQL = f"""WITH {DEDUP}
SELECT instruction, response FROM dedup
EXCEPT
SELECT json_extract_string(j, '$.instruction'), json_extract_string(j, '$.response')
FROM (SELECT CAST(trim(regexp_replace(line, '^\\x{{feff}}', ''), ' ' || chr(9) || chr(10) || chr(11)
                       || chr(12) || chr(13)) AS VARCHAR) AS c FROM pair_lines) x,
     LATERAL (SELECT TRY_CAST(c AS JSON) AS j)
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.instruction') = 'VARCHAR'
  AND json_type(j, '$.response') = 'VARCHAR'"""

BUILD_PAIR_DATASET_GLOBAL_SQL = f"WITH {ranked(GLOBAL_DEDUP, 'gdedup')} SELECT instruction, response, split FROM split"

BUILD_PAIR_DATASET_TO_TARGET_SQL = f"WITH {ranked(TARGET_DEDUP, 'tdedup')} SELECT instruction, response, split FROM split"

BUILD_PAIR_DATASET_FIRST_SHARDS_SQL = f"""WITH {ranked(FIRST_DEDUP, 'fdedup')}
SELECT instruction, response, split FROM split"""

TARGET_SHARD_CUTOFF_SQL = f"""WITH {SHARD_YIELD}
SELECT path, shard_idx FROM yield_totals WHERE n_before < {TARGET}"""

PAIR_SOURCE_REPORT_SQL = f"""WITH {RANKED},
sourced AS (
  SELECT d.shard_idx, d.first_row_idx, s.split
  FROM split s JOIN dedup d ON s.instruction = d.instruction AND s.response = d.response),
per AS (
  SELECT shard_idx, split, count(*) AS n_pairs, count(DISTINCT first_row_idx) AS n_threads
  FROM sourced GROUP BY shard_idx, split)
SELECT sel.path, per.shard_idx, per.split, per.n_pairs, per.n_threads,
       per.n_pairs / sum(per.n_pairs) OVER (PARTITION BY per.split) AS share
FROM per JOIN selected sel ON sel.shard_idx = per.shard_idx"""

MASKED_PAIR_COLLISIONS_SQL = f"""WITH {TOP},
kept AS (
  SELECT parent_body, child_body, {sql_clean('parent_body')} AS instruction,
         {sql_clean('child_body')} AS response
  FROM ranked_edges WHERE rank <= 3)
SELECT instruction, response, count(*) AS n_edges,
       count(DISTINCT {{'p': parent_body, 'c': child_body}}) AS n_raw_versions
FROM kept GROUP BY instruction, response
HAVING count(DISTINCT {{'p': parent_body, 'c': child_body}}) >= 2"""

REPLY_FANOUT_PROFILE_SQL = f"""WITH {SCANNED},
every_row AS (
  SELECT parent_id, body, {sql_parse_score('score')} AS score_value FROM scanned
  UNION ALL SELECT parent_id, body, score FROM scraped_comments),
parents AS (
  SELECT substr(parent_id, 4) AS parent_key, count(*) AS n_replies,
         count(*) FILTER (WHERE score_value >= {MIN_SCORE} AND length(body) BETWEEN 40 AND 2000) AS n_usable
  FROM every_row WHERE starts_with(parent_id, 't1_') GROUP BY 1)
SELECT parent_key, n_replies, n_usable, rank() OVER (ORDER BY n_replies DESC) AS fanout_rank FROM parents
"""
