"""Text expressions: regex extraction, SQL LIKE, creative-name keys.

All helpers return Spark ``Column`` expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns whose results must match the business rules exactly.
# Java regex: ``\z`` is the very end of the text (``$`` would also match
# before a final newline).
RATE_PATTERN = r"(\d+\.?\d*)\D*\z"  # the last number in a package name
CREATIVE_CORE_PATTERN = r"^(?:\d+_)?([^_]+.*?)(?:_\d+x\d+.*)?\z"  # drops "<n>_" prefix and "_<w>x<h>..." suffix
PLACEMENT_ID_PATTERN = r"CP_(\d+)"  # placement number inside a placement name
URL_ID_PATTERN = r"-(\d+)&utm_term"  # placement number inside a tagged URL
UTM_TAG_PATTERN = "utm_{name}=(.*?)&"  # source, medium, campaign, content: up to the next '&'
UTM_TERM_PATTERN = r"utm_term=(.*)"  # the term runs to the end of the URL
PEACOCK_AFFIX_PATTERN = r"^peacock_|_peacock\z"  # partner affix dropped from the strict key


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_first(c: Column | str, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match of ``pattern``; NULL when nothing matches.

    Spark's ``regexp_extract`` returns ``''`` on no match, which would hide
    the difference between "no rate" and "empty rate"; guarding it with
    ``rlike`` (same find semantics) restores the NULL.
    """
    c = _col(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def matches_like(c: Column | str, pattern: str) -> Column:
    """SQL LIKE: ``%`` any run, ``_`` one character, case-sensitive, whole value."""
    return _col(c).like(pattern)


def like_to_regex(pattern: str) -> str:
    """Translate a SQL LIKE pattern into an anchored Python regex (for names)."""
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + r"\Z"


def title_clean(c: Column | str) -> Column:
    """Title-case a name and keep only ASCII letters and digits.

    A word is a run of letters or digits (any script); its first character
    is upper-cased and the rest lower-cased.  Everything outside
    ``A-Za-z0-9`` is then removed, so ``' big deal '`` and ``'Big-Deal'``
    both give ``'BigDeal'``.  NULL stays NULL; a name with nothing kept
    gives ``''``.
    """
    words = F.regexp_extract_all(_col(c), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    titled = F.transform(
        words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))
    )
    return F.regexp_replace(F.array_join(titled, ""), r"[^A-Za-z0-9]", "")


def light_creative_key(c: Column | str) -> Column:
    """Creative core (prefix and size suffix dropped), spaces removed, lower-cased."""
    return F.lower(F.replace(extract_first(c, CREATIVE_CORE_PATTERN), F.lit(" "), F.lit("")))


def strict_creative_key(c: Column | str) -> Column:
    """Light key without the partner affix and without any non-alphanumeric."""
    no_affix = F.regexp_replace(light_creative_key(c), PEACOCK_AFFIX_PATTERN, "")
    return F.lower(F.regexp_replace(no_affix, r"[^a-zA-Z0-9]", ""))
