"""Judge page addresses by pattern rules that are looked up by their rarest word."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A regular expression for ``host + path``; ``words`` are literals that any match contains."""

    verdict: str
    pattern: str
    words: tuple[str, ...]
    site: str | None = None  # host and path prefix, for site rules


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with its subdomains and a path prefix, such as ``example.com/de/``."""
    host, _, path = site.partition("/")
    pattern = rf"^([^/]*\.)?{re.escape(host)}\Q/{path}\E" if path else rf"^([^/]*\.)?{re.escape(host)}/"
    return Rule(verdict, pattern, tuple(re.findall("[a-z0-9]+", site.lower())), site)


SITE_RULES = [
    site_rule("block", "net/"),
    site_rule("allow", "example.net/en/"),
    site_rule("block", "example.com/de/"),
    site_rule("allow", "org/fr/"),
]

#: Pages without running text: sign-in, carts and search results.
PAGE_RULES = [
    Rule("block", r"^[^/]*/(.*/)?login(/|$)", ("login",)),
    Rule("block", r"^[^/]*/(.*/)?signin(/|$)", ("signin",)),
    Rule("block", r"^[^/]*/(.*/)?cart(/|$)", ("cart",)),
    Rule("block", r"^[^/]*/(.*/)?search(/|$)", ("search",)),
]

#: Words that name gambling, adult, pharmacy and similar spam hosts.  Words that
#: ordinary hosts have too, such as "bet", "adult" or "pharmacy", count only beside another.
SPAM_WORDS = (
    "casino casinos gambling sportsbook sportsbetting bets betting jackpot roulette blackjack togel"
    " porn porno pornos xxx hentai camgirls sexcam sexcams sexchat milf"
    " pills viagra cialis levitra kamagra sildenafil tadalafil tramadol xanax phentermine"
    " replicawatches warez"
).split()
SPAM_PAIRS = [
    ("adult", "x"), ("adult", "sex"), ("adult", "video"), ("adult", "videos"), ("adult", "cams"), ("adult", "dating"),
    ("free", "sex"), ("live", "sex"), ("sex", "cams"), ("sex", "videos"), ("online", "poker"), ("free", "bet"),
    ("online", "bet"), ("cheap", "meds"), ("online", "meds"), ("cheap", "pharmacy"), ("replica", "watches"),
    ("spam", "farm"), ("online", "slots"), ("free", "slots"), ("online", "baccarat"), ("payday", "loans"),
]


def host_rule(verdict: str, *words: str) -> Rule:
    """A rule for hosts that hold all ``words`` as whole tokens, in any order."""
    held = "".join(rf"(?=([^/]*[^a-z0-9/])?{re.escape(w)}([^a-z0-9]|$))" for w in words)
    return Rule(verdict, f"^{held}", words)


HOST_RULES = [host_rule("block", w) for w in SPAM_WORDS] + [host_rule("block", *pair) for pair in SPAM_PAIRS]


def judge_urls(pages: DataFrame, rules: list[Rule] | None = None, otherwise: str = "allow") -> DataFrame:
    """Give every page the verdict of the rule that fits its address.

    The host is what stands after the first ``://`` up to ``/``, ``?``, ``#`` or
    the end, with A-Z in lower case; the path follows up to ``?``, ``#`` or the
    end.  Among fitting site rules the longest wins; without one, a fitting page
    rule decides (``block`` before ``allow``), and then ``otherwise``.

    Each rule is filed under the one of its literal words that the fewest
    addresses hold.  An address fetches rules by its own words, and only those
    regular expressions run.  Each distinct address is judged once.

    Returns ``page_id, host, path, rule, verdict``, one row for each input row;
    ``rule`` is the site rule or NULL.  A NULL address, or one without ``://``,
    has an empty host and path and gets ``otherwise``.  Other columns are
    ignored.
    """
    rules = SITE_RULES + PAGE_RULES + HOST_RULES if rules is None else rules
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    parted = pages.select(
        "page_id", host.alias("host"), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path")
    )
    address = F.concat("host", "path")
    words = F.array_distinct(F.regexp_extract_all(F.lower(address), F.lit("[a-z0-9]+"), F.lit(0)))
    addresses = parted.select("host", "path").distinct().select("host", "path", F.explode(words).alias("word"))

    # Only words of rules are counted: one row for each comes back.
    known = sorted({w for r in rules for w in r.words})
    counts = addresses.where(F.col("word").isin(known)).groupBy("word").count().collect()
    held_by = {r["word"]: r["count"] for r in counts}
    filed = [(min(r.words, key=lambda w: (held_by.get(w, 0), w)), r.verdict, r.pattern, r.site) for r in rules]
    # As small as the list of rules.
    index = F.broadcast(
        pages.sparkSession.createDataFrame(filed, "word string, verdict string, pattern string, site string")
    )
    best = F.max_by(
        F.struct("site", "verdict"),
        F.struct(F.coalesce(F.length("site"), F.lit(0)), F.col("verdict") == "block", F.col("site")),
    )
    judged = (
        addresses.join(index, "word")
        .where(F.expr("concat(host, path) RLIKE pattern"))
        .groupBy("host", "path")
        .agg(best.alias("best"))
    )
    return parted.join(judged, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("best.site").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages to keep, judged by their address alone."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
