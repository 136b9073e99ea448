"""Column expressions that pull typed fields out of raw ad-server log lines.

All extractors keep the *last* match on a line and fall back to a sentinel
(-1 for the ad id, '' for text) instead of null, so downstream equi-joins can
treat "unparsed" as a value of its own. Everything here is a built-in Spark
expression, so it runs inside whole-stage code generation.

The patterns are Java regular expressions (Spark's ``rlike`` /
``regexp_extract_all`` dialect): ``.`` stops at any line terminator (LF, CR,
U+0085, U+2028, U+2029), ``\\d`` is ASCII-only and ``(?i)`` folds ASCII case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log markers and patterns; the guards are case-sensitive, the patterns are not.
AD_MARKER = "hpstream"
BID_MARKER = "bid"
AD_ID_PATTERN = r"(?i)hpstream-.*-c(\d*)"
BID_PATTERN = r"(?i)bid=\[(.*?)\]"
USER_AGENT_PATTERN = r"(?i)user-agent=\[([^\]]*)"

# A dotted-quad IPv4 address: first octet 1-255, the others 0-255, no leading
# zeros, nothing before or after (\z also rejects a trailing line break).
IPV4_PATTERN = (
    r"^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)"
    r"(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}\z"
)

AD_ID_SENTINEL = -1
TEXT_SENTINEL = ""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Capture group ``group`` of the last non-overlapping match, or null."""
    return F.try_element_at(
        F.regexp_extract_all(_col(text), F.lit(pattern), group), F.lit(-1)
    )


def extract_ad_id(raw: Column | str) -> Column:
    """Numeric ad id after the last ``-c`` that follows ``hpstream-``; -1 if absent.

    Empty digit runs and values beyond the BIGINT range also give -1.
    """
    raw = _col(raw)
    parsed = last_match(raw, AD_ID_PATTERN).try_cast("bigint")
    return F.coalesce(
        F.when(raw.contains(AD_MARKER), parsed), F.lit(AD_ID_SENTINEL).cast("bigint")
    )


def extract_bid(raw: Column | str) -> Column:
    """Text inside the last ``bid=[...]`` on one line; '' unless both markers occur."""
    raw = _col(raw)
    guarded = F.when(
        raw.contains(AD_MARKER) & raw.contains(BID_MARKER), last_match(raw, BID_PATTERN)
    )
    return F.coalesce(guarded, F.lit(TEXT_SENTINEL))


def extract_user_agent(raw: Column | str) -> Column:
    """Text after the last ``user-agent=[`` up to ``]`` or the end; '' if absent."""
    return F.coalesce(last_match(raw, USER_AGENT_PATTERN), F.lit(TEXT_SENTINEL))


def extract_url_info(raw: Column | str) -> Column:
    """Kept for compatibility: the URL-info field has always carried the user agent."""
    return extract_user_agent(raw)


def is_ipv4(ip: Column | str) -> Column:
    """True for a valid dotted-quad IPv4 address, false otherwise (null included)."""
    return F.coalesce(_col(ip).rlike(IPV4_PATTERN), F.lit(False))


def ad_id_quarantine_reason(raw: Column | str) -> Column:
    """Why no ad id came out of a line: null_raw, no_marker or no_ad_id (null if parsed)."""
    raw = _col(raw)
    return (
        F.when(raw.isNull(), F.lit("null_raw"))
        .when(~raw.contains(AD_MARKER), F.lit("no_marker"))
        .when(extract_ad_id(raw) == AD_ID_SENTINEL, F.lit("no_ad_id"))
    )
