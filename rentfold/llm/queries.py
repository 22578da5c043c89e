"""Queries that run each operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    format_string,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from rentfold.llm import (
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    periodic_runs,
    quality,
    search,
    substring_dedup,
    token_counts,
    url_filters,
    whitening,
)
from rentfold.llm.text import null_to_empty
from rentfold.llm.tokenizer_files import tokenizer_path
from rentfold.sources.scratch import staged
from rentfold.sources.tables import table_path

SOURCE_WEIGHTS = mixing.cyclic_weights(5, 2, 1)
MIX_VOLUME = 1.5
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.tiktoken"
END_ID = 2
SEQUENCE_TOKENS = 4096
# Each URL rule is (action, host, path).
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
WHITENED_COMPONENTS = 4


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances to the nearest language profile, and pass/fail result."""
    return quality.evaluate_quality(read(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shards in a mix sized at 150% of the corpus."""
    documents, schedule = mixing.plan_mix(
        read(spark, data_dir), SOURCE_WEIGHTS, MIX_VOLUME
    )
    sampled = schedule.groupBy("doc_id").agg(
        F.sum("taken").alias("taken"), sort_array(collect_list("shard")).alias("shards")
    )
    return documents.join(sampled, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "source",
        array_join(coalesce("shards", array()).cast("array<string>"), ",").alias(
            "shards"
        ),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for every fiftieth vector, quantized to steps of 1/256."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", search.quantise(col("embedding"), 256).alias("vector")
    )
    return search.search_top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first, and return removal counts and a digest per document."""
    return substring_dedup.deduplicate_substrings(
        read(spark, data_dir), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenized documents into 4,096-token sequences and return each piece's position and checksum."""
    pieces = packing.tokenize_into_pieces(
        read(spark, data_dir),
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_ID,
        SEQUENCE_TOKENS,
    )
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that appear earlier in the corpus."""
    return line_dedup.delete_repeated_lines(read(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (80% similarity on two-word shingles) and whether it is kept."""
    return near_dedup.find_near_duplicates(
        read(spark, data_dir), near_dedup.SimilarityConfig(shingle_words=2, percent=80)
    )


def section_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's title and paragraphs. The counts sum to the full text's token count."""
    sections = token_counts.split_title_and_paragraphs(null_to_empty())
    return token_counts.count_tokens_by_section(
        read(spark, data_dir),
        sections,
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return (
        licenses.scan_licenses(read(spark, data_dir))
        .withColumn("n_matches", size("matches"))
        .drop("matches")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    return url_filters.evaluate_urls(
        read(spark, data_dir, "pages"), url_filters.create_rule_table(spark, URL_RULES)
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project embeddings, quantized to steps of 1/256, onto the top four whitened components of the distinct vectors."""
    embedding = col("embedding")
    quantized = transform(embedding, lambda entry: floor(256 * entry.cast("double")))
    valid_embeddings = read(spark, data_dir, "embeddings").filter(
        whitening.is_valid_vector(embedding)
    )
    vectors = valid_embeddings.select("vec_id", quantized.alias("vector"))
    distinct_vectors = staged(vectors.select("vector").distinct())
    model = whitening.fit_whitening(distinct_vectors).leading(WHITENED_COMPONENTS)

    whitened = whitening.whiten(vectors, model).withColumn(
        "deviation", _scaled_squared_distance(distinct_vectors, model.count)
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "index").alias(
            "explained"
        ),
        lit(whitening.identity_error(distinct_vectors, model)).alias("identity_error"),
    )


def _scaled_squared_distance(training_vectors: DataFrame, count: int) -> Column:
    """Return an integer `vector`'s exact squared distance to the mean, times `count` squared; null on long overflow."""
    entries = training_vectors.select(posexplode("vector").alias("dimension", "entry"))
    sums = sorted(
        entries.groupBy("dimension")
        .agg(F.sum(col("entry").cast("decimal(28, 0)")))
        .collect()
    )
    mean_sql = ", ".join(
        "struct({}L, {}L)".format(*divmod(int(total), count)) for _, total in sums
    )
    mean = expr(f"array({mean_sql})").cast("array<struct<whole: long, rest: long>>")

    def compute_scaled_deviation(entry: Column, mean_entry: Column) -> Column:
        difference = try_subtract(coalesce(entry, lit(0)), mean_entry["whole"])
        return try_subtract(try_multiply(difference, lit(count)), mean_entry["rest"])

    deviations = zip_with("vector", mean, compute_scaled_deviation)
    return aggregate(
        deviations, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, strongest run, and digests of its runs and collapsed text."""
    doc_runs = periodic_runs.find_periodic_runs(docs).withColumn(
        "strongest", periodic_runs.strongest(col("runs"))
    )
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return doc_runs.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's periodic runs of four or more repeats."""
    return summarize_runs(read(spark, data_dir))
