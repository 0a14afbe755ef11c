"""URL filtering against large allowlists and blocklists, using only built-in Spark expressions.

A rule consists of a regex and its *literals*: the whole tokens (runs of ASCII letters and digits) that
every matching URL must contain. Each rule is indexed by the literal that occurs in the fewest URLs.
URLs are joined to this inverted index by token, and only the resulting candidate rules are evaluated.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundarium.operators.joins import join_lookup, broadcast_if_few
from fundarium.operators.partitioning import repeat_rows
from fundarium.sources.scratch import Scratch

_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_HOST_OR_SUBDOMAIN = r"\A(?:[^/?]*\.)?"
_TOKEN_BOUNDARY = r"(?:[^a-z0-9]|\A|\z)"
# Token added to every URL. Rules without a literal are indexed under it.
_CATCH_ALL_KEY = ""
_URLS_PER_KEY = 200_000


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _extract_literal_tokens(pattern: Column) -> Column:
    """Extract a pattern's whole tokens. Those at either end or next to a wildcard may be partial and are skipped."""
    return F.regexp_extract_all(
        _ascii_lower(pattern), F.lit("(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"), 0
    )


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile (verdict, host, path) rows into rules that match a path prefix on the host and its subdomains.

    The rule name is the host followed by the path, e.g. ``example.com/en/``. A null path is treated as empty.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return sites.select(
        F.lit(True).alias("is_site"),
        F.concat(host, path).alias("name"),
        "verdict",
        F.concat(
            F.lit(_HOST_OR_SUBDOMAIN),
            _escape_regex(host),
            F.lit("(?![^/?])"),
            _escape_regex(path),
        ).alias("regex"),
        _extract_literal_tokens(F.concat(F.lit("."), host, F.lit("/"), path)).alias(
            "literals"
        ),
    )


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile (verdict, pattern) rows into case-insensitive rules that match anywhere in the host, path and query.

    ``*`` matches any text, and ``^`` matches the start, the end or a non-alphanumeric character. A
    leading ``||`` anchors the pattern to the start of the host or of one of its labels.
    """

    def to_regex(segment: Column) -> Column:
        return (
            F.when(segment == "*", ".*")
            .when(segment == "^", _TOKEN_BOUNDARY)
            .otherwise(_escape_regex(segment))
        )

    pattern = F.col("pattern")
    segments = F.regexp_extract_all(
        F.regexp_replace(pattern, r"\A\|\|", ""), F.lit(r"[*^]|[^*^]+"), 0
    )
    anchor = F.when(pattern.startswith("||"), _HOST_OR_SUBDOMAIN).otherwise("")
    return patterns.select(
        F.lit(False).alias("is_site"),
        pattern.alias("name"),
        "verdict",
        F.concat(
            F.lit("(?is)"), anchor, F.array_join(F.transform(segments, to_regex), "")
        ).alias("regex"),
        _extract_literal_tokens(pattern).alias("literals"),
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3)
    )
    return pages.select(
        "page_id",
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )


def _normalized_url() -> Column:
    return F.concat("host", "path", "query")


def _url_tokens() -> Column:
    return F.array_union(
        F.split(_ascii_lower(_normalized_url()), "[^a-z0-9]+"),
        F.array(F.lit(_CATCH_ALL_KEY)),
    )


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Index each compiled rule by one ``token``: its literal found in the fewest ``urls``, or the longest on a tie."""
    literals = F.when(F.size("literals") > 0, F.col("literals")).otherwise(
        F.array(F.lit(_CATCH_ALL_KEY))
    )
    rule_tokens = (
        rules.dropna().withColumn("token", F.explode(literals)).drop("literals")
    )
    token_counts = (
        _parse_urls(pages)
        .select(F.explode(_url_tokens()).alias("token"))
        .groupBy("token")
        .count()
    )
    # If the rules can be broadcast, Spark pushes this semi-join below the aggregation, so other tokens aren't shuffled.
    token_counts = token_counts.join(rule_tokens.select("token"), "token", "left_semi")
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("urls"), -F.length("token"), "token"
    )
    rule_columns = ("is_site", "name", "verdict", "regex")
    indexed_rules = (
        join_lookup(rule_tokens, token_counts, ["token"])
        .groupBy(*rule_columns)
        .agg(F.min(sort_key).alias("rarest"))
    )
    return indexed_rules.select(*rule_columns, "rarest.token", "rarest.urls")


def join_candidate_rules(
    pages: DataFrame, rules: DataFrame, urls_per_key: int = _URLS_PER_KEY
) -> DataFrame:
    """Return one row per page and rule indexed by one of its tokens, plus a null-``token`` sentinel row per page.

    Tokens without rules are filtered out before the join to the index. Frequent tokens are salted: their
    pages are split into buckets of about ``urls_per_key``, and their rules are replicated to each bucket.
    This avoids join skew when the index is too large to broadcast, even if all pages share one host.
    """
    scratch = Scratch(pages.sparkSession)
    token_hash = F.xxhash64("token")
    rule_index = scratch.keep(
        index_rules(rules, pages).filter("urls > 0").withColumn("key", token_hash)
    )
    bucket_counts = rule_index.groupBy("key").agg(
        F.ceil(F.max("urls") / urls_per_key).alias("parts")
    )
    bucket_counts = broadcast_if_few(scratch.keep(bucket_counts))
    rule_index = rule_index.join(bucket_counts, "key").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )

    page_tokens = _parse_urls(pages).withColumn(
        "token", F.explode(F.array_append(_url_tokens(), F.lit(None).cast("string")))
    )
    page_hash = F.xxhash64("page_id", _normalized_url())
    is_sentinel = F.col("token").isNull()
    page_tokens = page_tokens.withColumn(
        "key", F.when(is_sentinel, page_hash).otherwise(token_hash)
    ).join(bucket_counts, "key", "left")
    filtered_tokens = page_tokens.filter(is_sentinel | F.col("parts").isNotNull())
    salted_tokens = filtered_tokens.withColumn(
        "part", F.coalesce(F.pmod(page_hash, "parts"), page_hash)
    )
    return salted_tokens.drop("key", "parts").join(
        rule_index.drop("key", "parts", "urls"), ["token", "part"], "left"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    urls_per_key: int = _URLS_PER_KEY,
) -> DataFrame:
    """Classify ``pages`` (page_id, url) with ``rules`` from ``compile_site_rules``, ``compile_pattern_rules`` or both.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    continues up to ``?`` or ``#``. Site rules take precedence over patterns, and the longest rule of each
    type wins. Ties go to ``block``, then to the name that sorts last. Spark broadcasts the rules only if they
    are small; otherwise ``urls_per_key`` limits the URLs per task for a frequent token, without affecting results.

    Returns one row per input row: page_id, host, path, the best matching site ``rule`` and ``pattern``
    (each null if there is no match), and the ``verdict``, which is ``default`` if neither matches.

    A null URL, or one without ``://``, has an empty host and path. Long URLs are matched and returned
    without truncation. Duplicate rows and null ids are classified normally. Rules containing nulls and
    extra columns are ignored. Empty input produces empty output.
    """
    # The null-token sentinel row keeps each page in the output even if no rule matches.
    candidates = join_candidate_rules(pages, rules, urls_per_key)
    matches = candidates.filter(
        F.col("token").isNull()
        | (F.regexp_instr(_normalized_url(), F.col("regex")) > 0)
    )

    def best_match(condition: Column) -> Column:
        return F.max(
            F.when(
                condition,
                F.struct(
                    F.length("name"), F.col("verdict") == "block", "name", "verdict"
                ),
            )
        )

    classified_df = matches.groupBy("page_id", "host", "path", "query").agg(
        best_match(F.col("is_site")).alias("site"),
        best_match(~F.col("is_site")).alias("pattern"),
        F.count_if(F.col("token").isNull()).alias("copies"),
    )
    return (
        classified_df.filter("copies = 1")
        .union(repeat_rows(classified_df.filter("copies > 1"), "copies"))
        .select(
            "page_id",
            "host",
            "path",
            F.col("site.name").alias("rule"),
            F.coalesce("site.verdict", "pattern.verdict", F.lit(default)).alias(
                "verdict"
            ),
            F.col("pattern.name").alias("pattern"),
        )
    )
