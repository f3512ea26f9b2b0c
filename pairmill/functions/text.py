"""Text expressions for comment bodies and scores, all evaluated inside the JVM.

The masking rules follow Python's Unicode-aware ``\\w``, ``\\S`` and ``str.strip``.
Java's ``\\s`` and ``\\w`` are ASCII only, so both character classes are spelled out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unicode whitespace as Python's ``str.isspace`` defines it, as a regex class body:
#: tab to carriage return, U+001C to U+0020, U+0085, U+00A0, U+1680, U+2000 to U+200A,
#: U+2028, U+2029, U+202F, U+205F and U+3000.
WS = (r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
      r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")

#: Word characters: Unicode letters, Unicode digits and the underscore.
WORD = r"\p{L}\p{N}_"

#: The default masking rules, applied in this order: links, user handles, communities.
URL_RULE = (r"https?://[^" + WS + "]+", "[link]")
USER_RULE = (r"/?u/[" + WORD + "]+", "[user]")
SUB_RULE = (r"/?r/[" + WORD + "]+", "[sub]")
DEFAULT_MASKS: tuple[tuple[str, str], ...] = (URL_RULE, USER_RULE, SUB_RULE)

#: Bodies that mark a removed comment; compared exactly, case and spaces included.
TOMBSTONES = ("[deleted]", "[removed]", "[ Removed by Reddit ]")

#: ASCII whitespace removed around a score before it is parsed.
ASCII_WS = " \t\n\x0b\x0c\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_urls(text: Column | str) -> Column:
    """Replace each lower-case http(s) link, up to the next whitespace, with ``[link]``."""
    return F.regexp_replace(_col(text), *URL_RULE)


def mask_user_handles(text: Column | str) -> Column:
    """Replace ``u/name`` and ``/u/name`` with ``[user]``; no word boundary is required."""
    return F.regexp_replace(_col(text), *USER_RULE)


def mask_communities(text: Column | str) -> Column:
    """Replace ``r/name`` and ``/r/name`` with ``[sub]``; no word boundary is required."""
    return F.regexp_replace(_col(text), *SUB_RULE)


def strip_unicode_ws(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; inner whitespace is kept."""
    return F.regexp_replace(_col(text), r"\A[" + WS + r"]+|[" + WS + r"]+\z", "")


def clean_text(text: Column | str,
               masks: Sequence[tuple[str, str]] = DEFAULT_MASKS) -> Column:
    """Apply the ordered masks, then strip surrounding whitespace, as one expression."""
    out = _col(text)
    for pattern, replacement in masks:
        out = F.regexp_replace(out, pattern, replacement)
    return strip_unicode_ws(out)


def parse_score(score: Column | str) -> Column:
    """Parse a text score to BIGINT, or null.

    A score parses when, after trimming ASCII whitespace, it is an optional sign and
    one or more ASCII digits that fit a signed 64-bit integer. Decimals, exponents,
    hex, underscores and non-ASCII digits give null, as does overflow.
    """
    trimmed = F.trim(_col(score), F.lit(ASCII_WS))
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))


def body_rejection(body: Column | str, min_len: int = 40, max_len: int = 2000) -> Column:
    """The first body rule a raw body fails, or null when it passes.

    Rules, in order: null, empty, a tombstone text, under ``min_len`` code points,
    over ``max_len`` code points. Length is counted on the raw body.
    """
    b = _col(body)
    n = F.length(b)
    return (F.when(b.isNull(), F.lit("null"))
            .when(b == "", F.lit("empty"))
            .when(b.isin(*TOMBSTONES), F.lit("tombstone"))
            .when(n < min_len, F.lit("too_short"))
            .when(n > max_len, F.lit("too_long")))


def good_body(body: Column | str, min_len: int = 40, max_len: int = 2000) -> Column:
    """True when the raw body passes every body rule."""
    b = _col(body)
    return (b.isNotNull() & (b != "") & ~b.isin(*TOMBSTONES)
            & F.length(b).between(min_len, max_len))


# DuckDB spellings of the same rules, used by reference queries in tests. DuckDB's
# regexp_replace needs the 'g' flag to replace every match.
WS_SQL = (r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
          r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")


def sql_mask_urls(expr: str) -> str:
    return f"regexp_replace({expr}, 'https?://[^{WS_SQL}]+', '[link]', 'g')"


def sql_mask_users(expr: str) -> str:
    return rf"regexp_replace({expr}, '/?u/[\p{{L}}\p{{N}}_]+', '[user]', 'g')"


def sql_mask_subs(expr: str) -> str:
    return rf"regexp_replace({expr}, '/?r/[\p{{L}}\p{{N}}_]+', '[sub]', 'g')"


def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WS_SQL}]+|[{WS_SQL}]+$', '', 'g')"


def sql_clean(expr: str) -> str:
    return sql_strip(sql_mask_subs(sql_mask_users(sql_mask_urls(expr))))


def sql_parse_score(expr: str) -> str:
    trimmed = f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    return (f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({trimmed} AS BIGINT) END")
