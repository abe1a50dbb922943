"""URL filter: rules for hosts and paths first, then a list of blocked URLs; DataFrame functions only.

The list may be far longer than what fits a machine.  A blocked Bloom filter of
its canonical URLs goes to all tasks; pages that it rules out are done, and only
possible hits are shuffled to an exact hash join with the list, which removes
the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.llm.names import others, unused
from adyield.session import materialize

#: A block is this many 64-bit words, and each listed URL sets one bit in every word of its block.
WORDS = 8
#: With so many bits a URL, about one unlisted page in two thousand passes.
BITS_PER_URL = 16
#: Listed URLs up to which the filter is sent to every task (about 130 MB there); a longer list joins all pages.
FILTER_URLS = 20_000_000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that name a campaign or a referrer, not a page.
TRACKING = r"^(utm_[^=]*|ref|gclid|fbclid)(=|$)"


class Rule(NamedTuple):
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://`` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for the addresses of a page; null without ``://``.

    Scheme, fragment, ``www.``, standard ports, closing slashes and tracking
    parameters go; the other parameters are put in order.
    """
    site = F.regexp_replace(host(url), r"^www\.|:(80|443)$", "")
    asked = F.split(F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_join(F.array_sort(F.filter(asked, lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    return F.when(url.contains("://"), F.concat(site, F.regexp_replace(path(url), "/+$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def _first_fit(site: Column, place: Column, rules: Sequence[Rule], of) -> Column:
    """``of(rule)`` for the longest rule that fits, else null."""
    fits = [F.when(((site == r.host) | site.endswith(f".{r.host}")) & place.startswith(r.path), F.lit(of(r)))
            for r in sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r))]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _bits(key: Column) -> list[Column]:
    """One bit for each word of a key's block."""
    drawn = F.xxhash64(key, F.lit(1))
    return [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(drawn, 6 * k).bitwiseAND(63).cast("int")) for k in range(WORDS)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def judge(pages: DataFrame, rules: Sequence[Rule], listed: DataFrame, url: str = "url", filter_urls: int = FILTER_URLS) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` (its host and path, null if none fits) and ``verdict``, allow or block.

    The longest rule that fits decides.  Where none does, pages whose canonical
    URL is that of a row of ``listed`` (its column ``url``) are blocked and
    others, those without a URL included, allowed.  Rows and their repeats stay;
    columns named like a result are replaced.  ``rules`` are written by hand, so
    they are part of the plan; ``listed`` may be of any length, with nulls and
    repeats.
    """
    site, place, known, key, block, at, *words = unused(pages, "site", "place", "known", "key", "block", "at", *(f"word{k}" for k in range(WORDS)))
    entries = materialize(listed.select(canonical(F.col("url")).alias(at)).where(F.col(at).isNotNull()).distinct())
    n = entries.count()

    split = pages.withColumns({site: host(F.col(url)), place: path(F.col(url))})
    split = split.withColumn(known, _first_fit(F.col(site), F.col(place), rules, lambda r: r.verdict)) \
        .withColumn(key, F.when(F.col(known).isNull(), canonical(F.col(url))))

    def result(judged: DataFrame, listed_too: Column) -> DataFrame:
        verdict = F.coalesce(F.col(known), F.when(listed_too, "block").otherwise("allow"))
        return judged.select(*others(pages, "host", "path", "rule", "verdict"), F.col(site).alias("host"), F.col(place).alias("path"),
                             _first_fit(F.col(site), F.col(place), rules, lambda r: r.host + r.path).alias("rule"), verdict.alias("verdict"))

    if not n:
        return result(split, F.lit(False))
    maybe = F.col(key).isNotNull()
    if n <= filter_urls:
        blocks = -(-n * BITS_PER_URL // (64 * WORDS))
        bloom = entries.select(_block(F.col(at), blocks).alias(block), *[b.alias(w) for b, w in zip(_bits(F.col(at)), words, strict=True)]) \
            .groupBy(block).agg(*[F.bit_or(w).alias(w) for w in words])
        split = split.withColumn(block, _block(F.col(key), blocks)).join(F.broadcast(materialize(bloom)), block, "left")
        for bit, word in zip(_bits(F.col(key)), words, strict=True):
            maybe &= F.coalesce(F.col(word).bitwiseAND(bit) != 0, F.lit(False))
    hits = split.where(maybe).join(entries.hint("shuffle_hash"), F.col(key) == F.col(at), "left")
    return result(split.where(~maybe), F.lit(False)).unionByName(result(hits, F.col(at).isNotNull()))
