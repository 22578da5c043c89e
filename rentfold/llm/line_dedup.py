"""Line deduplication using a suffix array over each document's sequence of line ids.

Suffixes are fully sorted by prefix doubling: the rank of the first h lines, paired with the rank at
offset h, gives the rank of the first 2h lines. The same ranks are used to compute the longest common
prefix (LCP) of adjacent suffixes. Adjacent suffixes that share d lines form an LCP interval, which
contains every occurrence of one run of d lines. All but the earliest occurrence are duplicates, and
adjacent or overlapping duplicates are merged into a single run.

A line that occurs only once cannot be part of a duplicate run. It terminates a suffix just like the end
of a document, so only repeated lines are sorted. Ranks are assigned to distinct keys, which reduces a
very frequent line to one row per task. Results are staged or sorted before being joined back to the
suffixes, because adaptive query execution (AQE) splits a skewed key only if both sides are shuffled for the join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    array_prepend,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from rentfold.llm.running import with_prefix_sum
from rentfold.llm.text import (
    document_key,
    indices,
    null_to_empty,
    with_text,
    word_count,
)
from rentfold.sources.scratch import staged, stage_and_clean_up, staged_with

# `monotonically_increasing_id` stores the partition id above this many low-order bits.
ROW_BITS = 33
# Minimum words for a repeated line to count as a standalone run. Blank lines, braces and short headings recur by chance.
MIN_STANDALONE_WORDS = 3
# Two suffixes are equal if and only if these columns match.
SUFFIX_CONTENT_KEY = ["length", "last_rank"]
# Number of positions at which two long suffixes are compared per iteration. Must be a power of two.
NUM_PROBES = 16


def find_duplicate_runs(
    docs: DataFrame, min_lines: int = 8, min_chars: int = 50
) -> DataFrame:
    """Return the maximal runs of duplicate lines as `doc`, zero-based `first_line`, `n_lines` and `source`.

    A line is a duplicate if it belongs to a run that also starts earlier, either in a document with a
    smaller id or in the same document. A line of three or more words counts as a run on its own, regardless
    of length. Blank lines and lines of one or two words must be part of a run of at least `min_lines` lines
    or `min_chars` characters, including line breaks. Lines are matched exactly. `source` is the position
    of an earlier occurrence of the start of the run.
    """
    suffixes = stage_and_clean_up(
        lambda: rank_suffixes(_find_duplicate_lines(docs, min_lines, min_chars))
    )
    origins = staged(
        _find_lcp_interval_origins(
            build_suffix_array(suffixes, "alone", "shortest"), min_lines
        )
    )
    earlier_origins = F.filter(
        "origins", lambda origin: origin["source"] < struct("doc", "line")
    )
    duplicates = (
        suffixes.select("doc", "line", *SUFFIX_CONTENT_KEY)
        .join(origins, SUFFIX_CONTENT_KEY)
        .select("doc", "line", array_max(earlier_origins).alias("longest"))
    )
    duplicates = duplicates.filter(col("longest").isNotNull()).select(
        "doc", "line", "longest.*"
    )

    end = col("line") + col("depth")
    doc_window = Window.partitionBy("doc").orderBy("line")
    prev_end = F.max(end).over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
    with_starts = duplicates.withColumn(
        "opens", when(col("line") > coalesce(prev_end, lit(-1)), col("line"))
    )
    runs = with_starts.withColumn(
        "first_line", F.max("opens").over(doc_window)
    ).groupBy("doc", "first_line")
    return runs.agg(
        (F.max(end) - F.min("line")).alias("n_lines"),
        min_by("source", "line").alias("source"),
    )


def delete_repeated_lines(
    docs: DataFrame, min_lines: int = 8, min_chars: int = 50
) -> DataFrame:
    """Remove the runs found by `find_duplicate_runs` and report per-document counts.

    Returns one row per input row, with `doc_id`, the cleaned `text`, the original `n_lines`, `n_deleted`
    and `n_runs`. A null text stays null and counts as one empty line. Rows with the same id and text are
    treated as one document, other rows that share an id are ordered by text hash, and rows with a null id
    are left unchanged. Texts are never truncated, empty input returns no rows, and other columns are not read.
    """
    return _remove_duplicate_runs(
        docs, col("doc_id"), min_lines, min_chars
    ).withColumnRenamed("row", "doc_id")


def deduplicate_lines(
    docs: DataFrame, min_lines: int = 8, min_chars: int = 50
) -> DataFrame:
    """Return `docs` with duplicate lines removed, dropping documents that become blank as a result."""
    cleaned = _remove_duplicate_runs(
        docs, struct("*").withField("text", lit("")), min_lines, min_chars
    )
    retained = cleaned.filter((col("n_deleted") == 0) | col("text").rlike(r"\S"))
    return retained.select(
        with_text(col("row"), col("text"), docs.columns).alias("row")
    ).select("row.*")


def rank_suffixes(lines: DataFrame) -> DataFrame:
    """Add each suffix's `length` and the `ranks` of its first 1, 2, 4, ... lines, which sort in suffix order.

    A suffix extends from its `line` to the end of its segment (`stretch`) in `doc`. The input `rank` is the
    positive line id. Ranks are appended until `last_rank` covers the whole suffix. A segment drops out of
    prefix doubling once all its suffixes are covered, so later iterations process only the few long segments.
    """
    full_window = _segment_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    length = (F.max("line").over(full_window) - col("line") + 1).cast("int")
    lines = lines.withColumns(
        {"size": count("*").over(full_window), "length": length, "ranks": array("rank")}
    )
    ranked_dfs, prefix_length = [], 1
    while True:
        pairs = lines.withColumn(
            "next", lead("rank", prefix_length, 0).over(_segment_window())
        )
        is_pending = col("size") > prefix_length
        pairs, num_pending = staged_with(pairs, count_if(is_pending))
        ranked_dfs.append(pairs.filter(~is_pending).drop("rank", "next", "size"))
        if not num_pending:
            return reduce(DataFrame.unionByName, ranked_dfs).withColumn(
                "last_rank", element_at("ranks", -1)
            )
        pairs = pairs.filter(is_pending)
        pair_ids = _add_ordered_ids(
            pairs.select("rank", "next").distinct(), "rank", "next"
        )
        ranks = when(col("next") > 0, array_append("ranks", col("number"))).otherwise(
            col("ranks")
        )
        lines = pairs.join(pair_ids, ["rank", "next"]).withColumns(
            {"rank": col("number"), "ranks": ranks}
        )
        lines = lines.drop("next", "number")
        prefix_length = 2 * prefix_length


def build_suffix_array(suffixes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build the suffix array and its LCP values from the output of `rank_suffixes`.

    Returns one row per distinct suffix, with its `earliest` position and a `number` and `part` that increase
    in sort order. `common` and `common_after` are its LCP lengths with the previous and next suffix.
    Equal suffixes must have the same values in `passthrough_cols`.
    """
    distinct = suffixes.groupBy(*SUFFIX_CONTENT_KEY, "ranks", *passthrough_cols).agg(
        F.min(struct("doc", "line")).alias("earliest")
    )
    sorted_df = staged(
        _add_ordered_ids(distinct, "ranks").withColumn(
            "part", shiftright("number", ROW_BITS)
        )
    )
    lcp_df = _compute_lcp(_pair_adjacent_suffixes(sorted_df), suffixes)
    return (
        sorted_df.join(lcp_df.select("b.number", "common"), "number", "left")
        .join(
            lcp_df.select("a.number", col("common").alias("common_after")),
            "number",
            "left",
        )
        .fillna(0, ["common", "common_after"])
    )


def _line_metadata(line: Column, min_chars: int) -> Column:
    num_chars = F.length(line) + 1
    is_standalone = (num_chars >= min_chars) | (
        word_count(line) >= MIN_STANDALONE_WORDS
    )
    return struct(
        unhex(md5(line)).alias("digest"),
        num_chars.alias("chars"),
        is_standalone.alias("alone"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0), lambda acc, x: acc + x)


def _segment_window() -> Window:
    return Window.partitionBy("doc", "stretch").orderBy("line")


def _add_ordered_ids(distinct_df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add a positive `number` that increases with `sort_cols`, using a range-partitioned sort. Stable on task retry."""
    sorted_df = distinct_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return sorted_df.withColumn("number", monotonically_increasing_id() + 1)


def _find_duplicate_lines(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return each repeated line with its id (`rank`) and its segment of consecutive repeated lines (`stretch`).

    `shortest` is the minimum number of lines, starting from this one, needed to meet a run length threshold.
    `alone` indicates whether the line counts as a standalone run.
    """
    split_docs = docs.filter(col("doc_id").isNotNull()).select(
        document_key().alias("doc"), split(null_to_empty(), "\n").alias("lines")
    )
    metadata = transform("lines", lambda line: _line_metadata(line, min_chars))
    lines = staged(
        split_docs.select("doc", posexplode(metadata).alias("line", "it")).select(
            "doc", "line", "it.*"
        )
    )
    line_ids = _add_ordered_ids(
        lines.groupBy("digest").count().filter("count > 1").select("digest"), "digest"
    )
    repeated = (
        lines.join(line_ids, "digest")
        .select("doc", "line", "chars", "alone", col("number").alias("rank"))
        .repartition("doc")
        .distinct()
    )

    lookahead_window = _segment_window().rowsBetween(0, min_lines - 1)
    sizes = col("sizes")
    short_prefixes = F.filter(
        indices(size(sizes)), lambda i: _array_sum(F.slice(sizes, 1, i + 1)) < min_chars
    )
    min_run_length = least(size(short_prefixes) + 1, lit(min_lines))
    return (
        repeated.withColumn(
            "stretch",
            col("line") - row_number().over(Window.partitionBy("doc").orderBy("line")),
        )
        .withColumn("sizes", collect_list("chars").over(lookahead_window))
        .select(
            "doc", "stretch", "line", "rank", "alone", min_run_length.alias("shortest")
        )
    )


def _pair_adjacent_suffixes(sorted_df: DataFrame) -> DataFrame:
    """Pair each suffix `b` with its predecessor `a`, keeping only pairs that start with the same line."""
    rows = sorted_df.select(
        "part", "number", struct("number", "earliest.*", "length", "ranks").alias("b")
    )
    # Copy each partition's last row to the start of the next one. There is one `part` value per partition.
    last_rows = rows.groupBy("part").agg(
        F.max("number").alias("number"), max_by("b", "number").alias("b")
    )
    boundary_rows = last_rows.withColumn(
        "part", lead("part").over(Window.orderBy("part"))
    ).filter(col("part").isNotNull())
    prev_suffix = lag("b").over(Window.partitionBy("part").orderBy("number"))
    return (
        rows.unionByName(boundary_rows)
        .select(prev_suffix.alias("a"), "b")
        .filter("a.ranks[0] = b.ranks[0]")
    )


def _lcp_lower_bound(ranks_a: str, ranks_b: str) -> Column:
    """Return the LCP length rounded down to a power of two, based on the last matching rank, or 0 if none match."""
    matches = zip_with(ranks_a, ranks_b, lambda a, b: coalesce(a == b, lit(False)))
    matching_levels = array_position(array_append(matches, False), False) - 1
    return floor(F.pow(lit(2), matching_levels - 1))


def _min_suffix_length() -> Column:
    return least("a.length", "b.length")


def _compute_lcp(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compute the LCP length in lines (`common`) for each pair of suffixes `a` and `b`.

    The ranks give a power-of-two lower bound, so the first mismatch lies within a following `span` of the
    same length. A single probe resolves the usual case, where one suffix is a prefix of its neighbor. The
    few remaining pairs use many probes per iteration, because each iteration scans all suffixes.
    """
    suffix_cols = [col(side).dropFields("ranks").alias(side) for side in "ab"]
    pairs = pairs.select(
        *suffix_cols, _lcp_lower_bound("a.ranks", "b.ranks").alias("span")
    ).withColumn("common", col("span"))
    is_pending = (col("span") > 1) & (col("common") < _min_suffix_length())
    resolved_dfs, num_probes = [], 1
    while True:
        pairs, num_pending = staged_with(
            pairs.withColumn("open", is_pending), count_if("open")
        )
        resolved_dfs.append(pairs.filter("NOT open"))
        if not num_pending:
            return reduce(DataFrame.unionByName, resolved_dfs)
        pairs = _narrow_lcp_range(pairs.filter("open"), suffixes, num_probes)
        num_probes = NUM_PROBES


def _narrow_lcp_range(
    pairs: DataFrame, suffixes: DataFrame, num_probes: int
) -> DataFrame:
    """Narrow each pair's search `span` to less than one of `num_probes` equal strides and advance `common` to it.

    The ranks at the start of each stride show whether the suffixes match across it, which locates the first
    stride with a mismatch. A stride that would overrun the shorter suffix is shifted back to end with it.
    """
    stride = ceil(col("span") / num_probes)
    last_offset = least(col("common") + col("span"), _min_suffix_length()) - 1
    starts = sequence("common", last_offset, stride)
    probes = pairs.select(
        "a", "b", stride.alias("stride"), explode(starts).alias("start")
    )
    probes = probes.withColumn(
        "skipped", least("start", _min_suffix_length() - col("stride"))
    )
    for side in "ab":
        join_keys = {
            "doc": col(f"{side}.doc"),
            "line": col(f"{side}.line") + col("skipped"),
        }
        rank_lookup = suffixes.select(
            "doc", "line", col("ranks").alias(f"ranks_{side}")
        )
        # Force a sort-merge join: Spark's size estimate ignores the exploded rows, so it might broadcast them.
        probes = probes.withColumns(join_keys).join(
            rank_lookup.hint("merge"), ["doc", "line"]
        )

    probes = probes.withColumn("span", _lcp_lower_bound("ranks_a", "ranks_b"))
    mismatch = struct(
        greatest("start", col("skipped") + col("span")).alias("common"), "span"
    )
    first_mismatches = probes.groupBy("a", "b").agg(
        F.min(when(col("span") < col("stride"), mismatch)).alias("first")
    )
    span = coalesce("first.span", lit(0))
    lcp_length = coalesce("first.common", _min_suffix_length())
    return first_mismatches.select(
        "a", "b", span.alias("span"), lcp_length.alias("common")
    )


def _find_lcp_interval_origins(suffix_array: DataFrame, min_lines: int) -> DataFrame:
    """Return each distinct suffix's `origins`: the earliest member of each enclosing LCP interval that counts as a run.

    The deepest interval contains the occurrences of the suffix itself. Wider intervals are evaluated at every
    depth up to `min_lines`, then at doubling depths. The intervals of subsequent lines cover the rest of a
    run, and this avoids producing n * n rows for a line repeated n times in a row.
    """

    def is_run(depth: Column) -> Column:
        return (depth >= col("shortest")) | ((depth == 1) & col("alone"))

    max_lcp = greatest("common", "common_after")
    depths = lit(
        [
            *range(1, min_lines),
            *(min_lines << shift for shift in range(32 - min_lines.bit_length())),
        ]
    )
    depth = explode(
        F.filter(depths, lambda depth: (depth <= max_lcp) & is_run(depth))
    ).alias("depth")
    members = suffix_array.filter(max_lcp > 0).select(
        *SUFFIX_CONTENT_KEY, "number", "part", "earliest", "common", depth
    )
    start_flag = (col("common") < col("depth")).cast("long")
    with_counts = with_prefix_sum(
        staged(members), "depth", col("part"), ["number"], start_flag, "opened"
    )
    members = staged(
        with_counts.select(
            *SUFFIX_CONTENT_KEY,
            "depth",
            "earliest",
            (col("opened") + start_flag).alias("interval"),
        )
    )
    sources = staged(
        members.groupBy("depth", "interval").agg(F.min("earliest").alias("source"))
    )
    interval_origins = members.join(sources, ["depth", "interval"]).select(
        *SUFFIX_CONTENT_KEY, "depth", "source"
    )

    max_depth = when(is_run(col("length")), col("length")).when(col("alone"), 1)
    exact_origins = suffix_array.select(
        *SUFFIX_CONTENT_KEY, max_depth.alias("depth"), col("earliest").alias("source")
    ).filter("depth > 0")
    return (
        interval_origins.unionByName(exact_origins)
        .groupBy(*SUFFIX_CONTENT_KEY)
        .agg(collect_list(struct("depth", "source")).alias("origins"))
    )


def _remove_duplicate_runs(
    docs: DataFrame, row: Column, min_lines: int, min_chars: int
) -> DataFrame:
    span = struct(
        "first_line", "n_lines", (col("first_line") + col("n_lines")).alias("end")
    )
    sorted_runs = sort_array(collect_list(span)).alias("runs")
    deletions = stage_and_clean_up(
        lambda: find_duplicate_runs(docs, min_lines, min_chars)
        .groupBy("doc")
        .agg(sorted_runs)
    )
    lines, runs = col("lines"), col("runs")
    starts = array_prepend("runs.end", 0)
    ends = array_append("runs.first_line", size(lines))
    retained_lines = flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
    )
    return (
        docs.select(document_key().alias("doc"), row.alias("row"), "text")
        .join(deletions, "doc", "left")
        .withColumn("lines", split(null_to_empty(), "\n"))
        .select(
            "row",
            when(runs.isNull() | col("text").isNull(), col("text"))
            .otherwise(array_join(retained_lines, "\n"))
            .alias("text"),
            size(lines).cast("long").alias("n_lines"),
            coalesce(_array_sum(col("runs.n_lines")), lit(0))
            .cast("long")
            .alias("n_deleted"),
            coalesce(array_size(runs), lit(0)).cast("long").alias("n_runs"),
        )
    )
