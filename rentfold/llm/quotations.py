"""Chat formatting for email and forum threads, where a reply identifies its parent by quoting it.

Lines are parsed into quote levels. Quoted passages are normalised, hashed and joined to their
source message to resolve each message's parent. The reply tree is then split into linear
conversations, with the quotes stripped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    get,
    inline,
    length,
    lit,
    lower,
    map_from_entries,
    min_by,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from rentfold.llm.running import with_previous_position, with_prefix_sum
from rentfold.llm.text import indices, null_to_empty
from rentfold.sources.scratch import staged, stage_and_clean_up, staged_with

QUOTE_PREFIX_PATTERN = r"^[ \t]*+>[> \t]*+"
ATTRIBUTION_PATTERN = r"(?iu)(wrote|writes|said|schrieb.*|a écrit|escribió)\s*:\s*$"
TURNS_PER_PARTITION = 1024
TURN_KEY = ["conv_id", "turn", "role"]
MESSAGE_KEY = ["conv_id", "position"]


def link_replies(messages: DataFrame) -> DataFrame:
    """Strip the quotes from each message (`conv_id`, `turn`, `role`, `text`) and link it to its parent.

    `position` is the 0-based index within a conversation, ordered by turn (nulls last), then role
    and text. `parent` is the position of the earlier message quoted at the shallowest level, with
    ties broken by most characters quoted and then by recency. Matching ignores case, punctuation and
    line wrapping. If several messages wrote a passage, it is attributed to the latest one that replied
    to the text quoted one level deeper, or else to the latest overall. A message with no matching quote
    falls back to the previous message, with `linked` false. `quote_depth` is its maximum quote level.

    An attribution line such as "Ann wrote:" is stripped with the quote that follows it. Null text is
    treated as empty, and text is never truncated. Duplicate rows and rows with a null `conv_id` are
    dropped, and empty input returns no rows. Other columns are ignored.
    """
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    valid_messages = messages.filter(col("conv_id").isNotNull()).select(
        *TURN_KEY, null_to_empty().alias("text")
    )
    # Quotes make up most of an email, so reduce them to hashes before any shuffle.
    deduplicated = staged(
        _parse_messages(valid_messages).dropDuplicates([*TURN_KEY, "digest"])
    )
    order_by = [turn, "role", "text", "digest"]
    parsed = staged(
        with_prefix_sum(
            deduplicated,
            "conv_id",
            floor(turn / TURNS_PER_PARTITION),
            order_by,
            lit(1),
            "position",
        )
    )

    parent_scores = (
        _match_quote_sources(parsed)
        .groupBy(*MESSAGE_KEY, "level", "original")
        .agg(F.sum("weight").alias("weight"))
    )
    parents = parent_scores.groupBy(*MESSAGE_KEY).agg(
        F.max(struct(-col("level"), "weight", "original"))["original"].alias("quoted")
    )

    previous = when(col("position") > 0, col("position") - 1)
    is_linked = col("quoted").isNotNull().alias("linked")
    return parsed.join(parents, MESSAGE_KEY, "left").select(
        *MESSAGE_KEY,
        "turn",
        "role",
        "text",
        "quote_depth",
        coalesce("quoted", previous).alias("parent"),
        is_linked,
    )


def build_reply_threads(messages: DataFrame, part_messages: int = 256) -> DataFrame:
    """Group the output of `link_replies` into linear threads, where each message replies to the previous one.

    The first reply to a message continues its thread. Each later reply starts a new `thread`,
    identified by that reply's position, with `branches_from` set to its parent's position. Every
    message belongs to exactly one thread, and threads are split into rows of up to `part_messages`
    messages, numbered by `part`. Each row holds its `messages` (`turn`, `role`, `text`), their count,
    the number linked by a quote (`n_linked`), and the formatted chat `text`, in which a null role
    becomes "unknown" and chat markers inside messages are escaped.
    """
    linked = stage_and_clean_up(lambda: link_replies(messages))
    part = floor(col("depth") / part_messages).alias("part")
    message = struct("depth", struct("turn", "role", "text").alias("message"))
    threads = (
        linked.join(_assign_threads(linked), MESSAGE_KEY)
        .groupBy("conv_id", "thread", part)
        .agg(
            min_by("parent", "depth").alias("branches_from"),
            count("*").alias("n_messages"),
            count_if("linked").alias("n_linked"),
            sort_array(collect_list(message))["message"].alias("messages"),
        )
    )
    return threads.withColumn(
        "text", array_join(transform("messages", _format_chat_turn), "")
    )


def _format_chat_turn(message: Column) -> Column:
    turn = concat(coalesce(message["role"], lit("unknown")), lit("\n"), message["text"])
    escaped = regexp_replace(turn, r"<\|(im_start|im_end)\|>", r"<\\|$1\\|>")
    return concat(lit("<|im_start|>"), escaped, lit("<|im_end|>\n"))


def _match_quote_sources(parsed: DataFrame) -> DataFrame:
    """Match each quoted passage to its latest earlier source (`original`), with its length as `weight`.

    Each passage is also matched together with its `context`, the text it replied to, at double weight.
    A message without quotes uses the previous message as its context.
    """
    previous_hashes = parsed.select(
        "conv_id", (col("position") + 1).alias("position"), col("own").alias("before")
    )
    is_unquoted = col("level") == 0
    context = coalesce("context", when(is_unquoted, col("before")))
    passage_key = struct(
        xxhash64("conv_id", "hash").alias("key"), col("chars").alias("weight")
    )
    context_key = struct(
        xxhash64("conv_id", "hash", context).alias("key"),
        (2 * col("chars")).alias("weight"),
    )
    keyed = (
        parsed.select(*MESSAGE_KEY, "passages")
        .join(previous_hashes, MESSAGE_KEY, "left")
        .select(*MESSAGE_KEY, "before", inline("passages"))
        .select(
            *MESSAGE_KEY,
            "level",
            inline(
                array_compact(
                    array(passage_key, when(context.isNotNull(), context_key))
                )
            ),
        )
    )
    matches = with_previous_position(
        keyed, "key", "position", is_unquoted, TURNS_PER_PARTITION, "original"
    )
    return matches.filter(~is_unquoted & col("original").isNotNull())


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Extract the unquoted `text`, its hash (`own`) and each level's `passages` (lines and multi-line paragraphs)."""
    raw = col("raw")
    lines = col("lines")
    starts = col("starts")

    def quote_level(line: Column) -> Column:
        return regexp_count(regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), lit(">"))

    def parse_line(line: Column, i: Column) -> Column:
        next_line = coalesce(
            nullif(trim(get(raw, i + 1)), lit("")), get(raw, i + 2), lit("")
        )
        is_attribution = (
            line.endswith(":")
            & line.rlike(ATTRIBUTION_PATTERN)
            & (quote_level(next_line) > quote_level(line))
        )
        normalised = trim(regexp_replace(lower(line), r"[^a-z\p{L}\p{M}\p{N}]+", " "))
        normalised = when(is_attribution, "").otherwise(normalised)
        return struct(
            quote_level(line).alias("level"),
            is_attribution.alias("attribution"),
            normalised.alias("plain"),
        )

    def is_paragraph_start(i: Column) -> Column:
        line, previous = lines[i], lines[i - 1]
        return (
            (i == 0)
            | (line["level"] != previous["level"])
            | (line["plain"] == "")
            | (previous["plain"] == "")
        )

    def slice_paragraph(start: Column, i: Column) -> Column:
        return F.slice(
            lines, start + 1, coalesce(get(starts, i + 1), size(lines)) - start
        )

    def hash_level(level: Column) -> Column:
        level_lines = F.filter(
            lines, lambda line: (line["level"] == level) & (line["plain"] != "")
        )
        return struct(level, xxhash64(array_join(level_lines["plain"], " ")))

    def build_passage(group: Column) -> Column:
        text = array_join(group["plain"], " ")
        level = group[0]["level"]
        context = col("levels")[level + 1].alias("context")
        return struct(
            level.alias("level"),
            xxhash64(text).alias("hash"),
            length(text).alias("chars"),
            context,
        )

    paragraphs = F.filter(
        transform(starts, slice_paragraph), lambda group: size(group) > 1
    )
    line_groups = concat(transform(lines, lambda line: array(line)), paragraphs)
    unquoted_lines = F.filter(
        raw, lambda _, i: (lines[i]["level"] == 0) & ~lines[i]["attribution"]
    )
    return (
        messages.withColumn("raw", split("text", r"\r?\n"))
        .withColumn("lines", transform(raw, parse_line))
        .withColumn("starts", F.filter(indices(size(lines)), is_paragraph_start))
        .withColumn(
            "levels",
            map_from_entries(transform(array_distinct("lines.level"), hash_level)),
        )
        .select(
            *TURN_KEY,
            xxhash64("text").alias("digest"),
            btrim(array_join(unquoted_lines, "\n"), lit("\n")).alias("text"),
            col("levels")[0].alias("own"),
            array_max("lines.level").alias("quote_depth"),
            F.filter(
                transform(line_groups, build_passage),
                lambda passage: passage["chars"] > 0,
            ).alias("passages"),
        )
    )


def _assign_threads(linked: DataFrame) -> DataFrame:
    """Assign each message a `thread` and `depth` by pointer jumping, doubling the jump distance each iteration."""
    first_replies = (
        linked.filter(col("parent").isNotNull())
        .groupBy("conv_id", "parent")
        .agg(F.min("position").alias("position"))
    )
    initial_links = linked.select(*MESSAGE_KEY).join(first_replies, MESSAGE_KEY, "left")
    continues_thread = col("parent").isNotNull()
    links = initial_links.select(
        *MESSAGE_KEY,
        coalesce("parent", "position").alias("thread"),
        continues_thread.cast("long").alias("depth"),
        continues_thread.alias("open"),
    )
    links, num_unresolved = staged_with(links, count_if("open"))
    while num_unresolved:
        ancestors = links.toDF("conv_id", "thread", "top", "rise", "still_open")
        updated = links.filter("open").join(ancestors, ["conv_id", "thread"])
        updated = updated.select(
            *MESSAGE_KEY, "top", col("depth") + col("rise"), "still_open"
        )
        links, num_unresolved = staged_with(
            links.filter("NOT open").union(updated), count_if("open")
        )
    return links.drop("open")
