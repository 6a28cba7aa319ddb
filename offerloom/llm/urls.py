"""Allow or block pages by URL, applying a few host and path rules first and then a block list of any size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.rules import first_match, translate
from offerloom.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from offerloom.llm.expressions import ascii_lower, let, sanitize_text
from offerloom.llm.frames import stored

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query string after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAMETER_PATTERN = (
    r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|mc_cid|mc_eid|ref)(=|$)"
)
# The two hex digits of a percent-encoded unreserved character: a letter, a digit or one of "-._~".
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        domain = self.host.lower()
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column) -> Column:
        digits = F.substr(part, F.lit(1), F.lit(2))
        rest = F.substr(part, F.lit(3))
        escape = (
            F.when(
                part.rlike(_UNRESERVED_ESCAPE_PATTERN), F.unhex(digits).cast("string")
            )
            .when(part.rlike(r"^\p{XDigit}{2}"), F.concat(F.lit("%"), F.upper(digits)))
            .otherwise(F.concat(F.lit("%"), digits))
        )
        return F.concat(escape, rest)

    parts = F.transform(
        F.split(text, "%"),
        lambda part, i: F.when(i > 0, normalize_escape(part)).otherwise(part),
    )
    return F.array_join(parts, "")


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, "www.", default ports, the host's trailing dot, repeated and
    trailing slashes, "/./", tracking parameters and the fragment. Remaining parameters are sorted.
    """
    host = F.regexp_replace(
        F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?", ""),
        r"\.?(:(80|443)?)?\z",
        "",
    )
    segments = F.filter(
        F.split(_normalize_percent_encoding(extract_path(url)), "/"),
        lambda segment: ~segment.isin("", "."),
    )
    parameters = F.filter(
        F.split(
            _normalize_percent_encoding(F.regexp_extract(url, _URL_PARTS_PATTERN, 3)),
            "&",
        ),
        lambda parameter: (parameter != "")
        & ~parameter.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.array_join(F.sort_array(parameters), "&")
    path_and_query = F.concat_ws(
        "?",
        F.array_join(segments, "/"),
        let(query, lambda value: F.when(value != "", value)),
    )
    return let(
        host,
        lambda hostname: F.when(
            hostname != "", F.concat(hostname, F.lit("/"), path_and_query)
        ),
    )


def _flag_blocklisted(
    pages: DataFrame, block_list: DataFrame, max_filter_bytes: int
) -> DataFrame:
    """Add a `listed` flag for blocklisted `canonical` URLs. Only Bloom filter hits are shuffled for the exact join."""
    blocked_urls = stored(
        block_list.select(
            canonicalize_url(sanitize_text("url")).alias("canonical")
        ).distinct()
    ).dropna()
    is_candidate = BloomFilter.of(
        blocked_urls, "canonical", max_filter_bytes
    ).might_contain(F.col("canonical"))
    lookup = blocked_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    candidates = pages.filter(is_candidate).join(lookup, "canonical", "left")
    return candidates.unionByName(
        pages.filter(~is_candidate).withColumn("listed", F.lit(False))
    )


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the matching `rule`, and a `verdict`.

    The longest matching rule takes precedence, with ties broken by list order. If none matches,
    `rule` is null and the page is blocked if its canonical URL matches that of a `url` in `block_list`.
    A Bloom filter of at most `max_filter_bytes` lets nearly all other pages skip the shuffle. A hash
    join removes its false positives, and adaptive query execution handles skew from frequent URLs.

    A URL that is null or has no "://" gets an empty host and path and is allowed; such URLs are
    ignored in the block list. Duplicate pages are preserved, and duplicate block list entries have
    no effect. Existing columns with the same names as the added ones are overwritten.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule can only {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    url = sanitize_text("url")
    host = F.col("host")
    path = F.col("path")
    parsed = pages.drop("host", "path", "rule", "verdict").select(
        F.struct("*").alias("page"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonicalize_url(url).alias("canonical"),
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    matched_rule = first_match(
        (rule.name, rule.fits(host, path)) for rule in sorted_rules
    ).cast("string")
    rule_verdict = translate(
        "rule", {rule.name: rule.verdict for rule in reversed(sorted_rules)}
    )
    verdict = F.coalesce(rule_verdict, F.when(F.col("listed"), BLOCK).otherwise(ALLOW))
    flagged = _flag_blocklisted(parsed, block_list, max_filter_bytes).withColumn(
        "rule", matched_rule
    )
    return flagged.select("page.*", "host", "path", "rule", verdict.alias("verdict"))
