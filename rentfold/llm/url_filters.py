"""URL allowlists and blocklists of any size, matched on hashes of host suffixes and path prefixes.

A rule such as `example.net/en/` matches a URL if and only if it equals one of the URL's expressions:
a host suffix followed by a path prefix. Matching is therefore an equi-join. The first join uses a
short prefix of each expression's SHA-256, which keeps even a large list small enough to broadcast.
Only the resulting candidates are then joined to the rules on the full digest.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count,
    explode,
    inline,
    left,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_url_decode,
    unhex,
    when,
)

from rentfold.llm.text import ascii_lower, null_to_empty, select_with_pushdown_barrier
from rentfold.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
# Size of a join hash table entry for a hash prefix and for a rule (excluding its text).
PREFIX_ENTRY_BYTES, RULE_ENTRY_BYTES = 16, 128


@dataclass(frozen=True)
class MatchConfig:
    """Default verdict for unmatched URLs, hash prefix length and broadcast threshold.

    The last two affect only the query plan, never the result.
    """

    default: str = ALLOW
    prefix_bytes: int = 4
    broadcast_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if self.default not in (ALLOW, BLOCK) or not 1 <= self.prefix_bytes <= 7:
            raise ValueError(
                f"expected a default of {ALLOW} or {BLOCK} and prefixes of 1 to 7 bytes: {self}"
            )


@dataclass(frozen=True)
class _RuleStats:
    """A rule list's size, host label counts and path lengths. Expressions of other shapes cannot match."""

    rules: int
    text_bytes: int
    host_labels: list[int]
    folder_lengths: list[int]
    other_lengths: list[int]


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples."""
    rows = array(
        *(struct(*(lit(value).cast("string") for value in rule)) for rule in rules)
    )
    return spark.range(0, 1, 1, 1).select(
        inline(rows.cast("array<struct<verdict:string,host:string,path:string>>"))
    )


def extract_host(url: Column) -> Column:
    """Extract the text after the first `://` up to `/`, `?`, `#` or the end, lowercasing ASCII letters."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?`, `#` or the end."""
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 2)


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `canonical_rule` for each page's `url`.

    `rules` has the columns `verdict`, `host` and `path`. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest match takes precedence, with ties broken
    by the longer host, then block over allow. `rule` is the best match for the raw URL. If there is
    none, the verdict falls back to `canonical_rule`: the best match after normalizing away user info,
    port, extra dots, percent-encoding and dot segments, so these cannot be used to bypass a list.

    A URL that is null or lacks `://` has an empty host and path and gets the default verdict. URLs of
    any length are evaluated in full. Duplicate rows are preserved, and empty input produces no rows. A
    rule with a null path covers the whole host. Rules without a host or a known verdict never match,
    and duplicate rules count once. Other columns are not read.
    """
    page = col("page")
    return _apply_url_rules(pages.select(_page_join_key()), rules, config).select(
        page["page_id"].alias("page_id"),
        extract_host(page["url"]).alias("host"),
        extract_path(page["url"]).alias("path"),
        "rule",
        "verdict",
        "canonical_rule",
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `pages` that `evaluate_urls` allows, preserving all columns."""
    evaluated_df = _apply_url_rules(
        pages.select(_page_join_key(), struct("*").alias("row")), rules, config
    )
    return evaluated_df.filter(col("verdict") == ALLOW).select("row.*")


def _page_join_key() -> Column:
    """Build a null-safe join key. Structs compare equal even when corresponding fields are both null."""
    return struct("page_id", "url").alias("page")


def _apply_url_rules(
    pages: DataFrame, rules: DataFrame, config: MatchConfig
) -> DataFrame:
    rules = _prepare_rules(rules)
    stats = _collect_rule_stats(rules)
    hashed_rules = _hash_expressions(rules, config, "ranked")
    probes = _hash_expressions(
        _build_url_expressions(pages.select("page"), stats),
        config,
        "page",
        "as_written",
        "canonical",
    )

    prefixes = hashed_rules.select("prefix").distinct()
    candidates = _broadcast_or_salted_join(
        probes,
        prefixes,
        "prefix",
        "left_semi",
        stats.rules * PREFIX_ENTRY_BYTES,
        config,
    )
    rule_bytes = stats.rules * RULE_ENTRY_BYTES + stats.text_bytes
    rules_by_digest = hashed_rules.groupBy("digest").agg(
        F.max("ranked").alias("ranked")
    )
    matches = _broadcast_or_salted_join(
        candidates, rules_by_digest, "digest", "inner", rule_bytes, config
    )

    best_matches = matches.groupBy("page").agg(
        *(
            F.max(when(col(variant), col("ranked"))).alias(variant)
            for variant in ("as_written", "canonical")
        )
    )
    return pages.join(best_matches, "page", "left").select(
        *pages.columns,
        col("as_written.rule").alias("rule"),
        coalesce("as_written.verdict", "canonical.verdict", lit(config.default)).alias(
            "verdict"
        ),
        col("canonical.rule").alias("canonical_rule"),
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and add `expression` and `ranked`, the sort key for rule precedence."""
    host = ascii_lower(col("host"))
    path = null_to_empty("path")
    verdict = col("verdict")
    is_well_formed = (
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )
    expression = concat(host, path)
    precedence = struct(
        F.length(expression).alias("length"),
        F.length(host).alias("host_length"),
        verdict,
        expression.alias("rule"),
    )
    return rules.filter(is_well_formed & verdict.isin(ALLOW, BLOCK)).select(
        host.alias("host"),
        path.alias("path"),
        expression.alias("expression"),
        precedence.alias("ranked"),
    )


def _collect_rule_stats(rules: DataFrame) -> _RuleStats:
    """Collect rule statistics to the driver. Each list's size is bounded by the length of the longest rule."""
    is_directory = col("path").endswith("/")
    length = F.length("path")
    stats_df = rules.agg(
        count("*"),
        coalesce(F.sum(octet_length("expression")), lit(0)),
        collect_set(size(split("host", r"\."))),
        collect_set(when(is_directory, length)),
        collect_set(when(~is_directory, length)),
    )
    return _RuleStats(*stats_df.first())


def _build_url_expressions(pages: DataFrame, stats: _RuleStats) -> DataFrame:
    """Explode each page into URL expressions, flagged as coming from the `as_written` URL, the `canonical` one or both."""

    def to_int_array(values: list[int]) -> Column:
        return lit(sorted(values)).cast("array<int>")

    def tag_variant(parts: Column, is_raw: bool, is_canonical: Column) -> Column:
        return parts.withField("as_written", lit(is_raw)).withField(
            "canonical", is_canonical
        )

    url = col("page.url")
    host = col("host")
    path = col("path")
    max_length = max([0, *stats.folder_lengths, *stats.other_lengths])
    parsed_df = select_with_pushdown_barrier(
        pages, "page", extract_host(url).alias("host"), extract_path(url).alias("path")
    ).select(
        "page",
        struct(host, path).alias("written"),
        struct(
            _canonical_host(host).alias("host"),
            _canonical_path(path, max_length).alias("path"),
        ).alias("plain"),
    )
    raw, canonical = col("written"), col("plain")
    variants = array(
        tag_variant(raw, True, raw == canonical),
        tag_variant(canonical, False, lit(True)),
    )
    distinct_variants = F.slice(variants, 1, when(raw == canonical, 1).otherwise(2))

    host_suffixes = transform(
        to_int_array(stats.host_labels),
        lambda n_labels: call_function("substring_index", host, lit("."), -n_labels),
    )
    prefix_lengths = concat(
        F.filter(
            to_int_array(stats.folder_lengths),
            lambda length: substring(path, length, 1) == "/",
        ),
        F.filter(
            to_int_array(stats.other_lengths), lambda length: length <= F.length(path)
        ),
    )
    return (
        parsed_df.select("page", inline(distinct_variants))
        .withColumn(
            "start",
            explode(transform(prefix_lengths, lambda length: left(path, length))),
        )
        .withColumn("suffix", explode(array_distinct(host_suffixes)))
        .select(
            "page",
            "as_written",
            "canonical",
            concat("suffix", "start").alias("expression"),
        )
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes. Text containing a malformed escape is returned unchanged."""
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)


def _canonical_host(host: Column) -> Column:
    hostname = regexp_replace(substring_index(host, "@", -1), r":\d*+\z", "")
    return btrim(
        regexp_replace(ascii_lower(_percent_decode(hostname)), r"\.\.++", "."),
        lit(". \t\r\n"),
    )


def _canonical_path(path: Column, max_length: int) -> Column:
    """Canonicalize a path. Only the first `max_length` characters of the result are guaranteed correct.

    Segments beyond that limit are counted rather than stored, which keeps long paths cheap.
    """

    def build_state(prefix: Column, overflow_depth: Column) -> Column:
        return struct(prefix.alias("kept"), overflow_depth.alias("beyond"))

    def merge_segment(acc: Column, segment: Column) -> Column:
        prefix = acc["kept"]
        overflow_depth = acc["beyond"]
        is_parent_ref = segment.isin("..", "../")
        return (
            when(segment.isin("", "/", ".", "./"), acc)
            .when(
                is_parent_ref & (overflow_depth > 0),
                build_state(prefix, overflow_depth - 1),
            )
            .when(
                is_parent_ref,
                build_state(
                    regexp_replace(prefix, r"(?<=/)[^/]++/?\z", ""), overflow_depth
                ),
            )
            .when(
                F.length(prefix) > max_length, build_state(prefix, overflow_depth + 1)
            )
            .otherwise(
                build_state(
                    concat(prefix, left(segment, lit(max_length + 1))), overflow_depth
                )
            )
        )

    resolved = aggregate(
        split(_percent_decode(path), "(?<=/)"),
        build_state(lit("/"), lit(0)),
        merge_segment,
    )["kept"]
    return when(path.rlike(r"\A\z|%|/[/.]"), resolved).otherwise(path)


def _hash_expressions(
    expressions: DataFrame, config: MatchConfig, *keep_cols: str
) -> DataFrame:
    hashed_df = select_with_pushdown_barrier(
        expressions, *keep_cols, sha2("expression", 256).alias("digest")
    )
    prefix = conv(substring("digest", 1, 2 * config.prefix_bytes), 16, 10).cast("long")
    return hashed_df.select(
        *keep_cols, prefix.alias("prefix"), unhex("digest").alias("digest")
    )


def _broadcast_or_salted_join(
    probes: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    lookup_bytes: int,
    config: MatchConfig,
) -> DataFrame:
    """Use a broadcast join if `lookup_bytes` is within the threshold. Otherwise salt hot keys such as `com/`."""
    if lookup_bytes <= config.broadcast_bytes:
        return probes.join(broadcast(lookup_df), key, how)
    return salted_join(probes, lookup_df, [key], how)
