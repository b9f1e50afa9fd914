"""Column expressions shared by the operators."""

from adledger.functions.text import (
    extract_first,
    like_to_regex,
    light_creative_key,
    matches_like,
    strict_creative_key,
    title_clean,
)

__all__ = [
    "extract_first",
    "like_to_regex",
    "light_creative_key",
    "matches_like",
    "strict_creative_key",
    "title_clean",
]
