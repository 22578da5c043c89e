"""Mix sources by target weight into shards that are each an unbiased sample of the mix.

Each source is read in a seeded order for as many epochs as it takes to reach its target, and the
resulting stream is split into blocks. A binary tree over the shards then divides the exact per-source
block quotas: each node samples its left half from the multivariate hypergeometric distribution, which
is equivalent to a global shuffle of the blocks. Each shard gets a contiguous range of every source's
permuted blocks, so no block is sampled twice and rows only need to be shuffled within a shard.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from rentfold.llm.batches import concat_ranges
from rentfold.llm.running import with_prefix_sum_by_hash
from rentfold.llm.text import ASCII_WHITESPACE, null_to_empty, with_text, word_count
from rentfold.sources.scratch import staged

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# Planning collects one row per source to the driver, so inputs with more sources are rejected.
MAX_SOURCES = 200_000
# NumPy's hypergeometric sampler requires a population smaller than this.
NUMPY_HYPERGEOMETRIC_LIMIT = 10**9


def cyclic_weights(*weights: float) -> Weights:
    """Return a function that assigns `weights` round-robin to the sources, in code point order with null last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: float
) -> list[float]:
    """Allocate `total` by weight, capping each source at `max_repeats` times its size and redistributing the excess."""
    targets = [0.0] * len(sizes)
    source_order = sorted(
        (i for i, weight in enumerate(weights) if weight > 0),
        key=lambda i: sizes[i] / weights[i],
    )
    remaining_weight = sum(weights[i] for i in source_order)
    for i in source_order:
        targets[i] = float(
            min(max_repeats * sizes[i], total * weights[i] / remaining_weight)
        )
        total = total - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_repeats: int = 2,
    cut_last: bool = True,
    block_words: int = 4096,
    shard_blocks: int = 256,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return the document sizes and the sampling schedule for a mix of `docs` (`doc_id`, `text`, `source`).

    The first DataFrame has `doc_id`, `source`, `size` in words, and the source's `source_size` and
    `target`. The mix is `volume` times the size of the corpus, subject to `max_repeats`. The second
    has one row each time a document is sampled: `doc_id`, `epoch`, the number of words `taken`, the
    `shard`, and the zero-based `position` within it. Each source's last sample is truncated to meet the
    target word count exactly. If `cut_last` is false, it is kept whole, or dropped if more than half of
    it exceeds the target.

    Null is treated as a regular source, and sources without a weight contribute nothing. A null or empty
    text has size 0 and is never sampled. Rows with a null id are ignored, and rows that share an id are
    deduplicated by highest word count, then greatest source. A very long text is still a single sample,
    empty input produces an empty mix, and other columns are not read. The result depends only on `seed`
    and the input rows.
    """
    spark = docs.sparkSession
    doc_sizes = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", "source", word_count(null_to_empty()).alias("size")
    )
    doc_sizes = staged(
        doc_sizes.groupBy("doc_id")
        .agg(F.max(struct("size", "source")).alias("it"))
        .select("doc_id", "it.*")
    )
    source_sizes = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")

    names = sorted(source_sizes, key=lambda name: (name is None, name))
    source_weights = weights(names) if callable(weights) else weights
    total_words = volume * sum(source_sizes.values())
    targets = compute_source_targets(
        [source_sizes[name] for name in names],
        [source_weights.get(name, 0) for name in names],
        total_words,
        max_repeats,
    )
    sources = spark.createDataFrame(
        [
            (name, i, source_sizes[name], target, round(target))
            for i, (name, target) in enumerate(zip(names, targets))
        ],
        "name string, stream long, source_size long, target double, quota long",
    )
    source_docs = doc_sizes.join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    )

    quotas = np.array(
        [math.ceil(round(target) / block_words) for target in targets], np.int64
    )
    block = floor(col("start") / block_words).alias("block")
    samples = _build_source_streams(source_docs, cut_last, seed).select(
        "doc_id", "epoch", "taken", "stream", block
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "shard", "doc_id", "epoch"), "doc_id", "epoch"
    )
    schedule = samples.join(
        _assign_blocks_to_shards(docs, quotas, shard_blocks, seed), ["stream", "block"]
    ).select(
        "doc_id",
        "epoch",
        "taken",
        "shard",
        (row_number().over(shuffle_window) - 1).alias("position"),
    )
    return (
        source_docs.select("doc_id", "source", "size", "source_size", "target"),
        schedule,
    )


def mix(
    docs: DataFrame, weights: Weights, cut_last: bool = True, **plan_options
) -> DataFrame:
    """Return a row of `docs` for each sample scheduled by `plan_mix`. Each partition holds whole shards in order.

    A truncated sample ends right after its last word. If rows share an id, the one chosen by the plan is used.
    """
    _, schedule = plan_mix(docs, weights, cut_last=cut_last, **plan_options)
    rows = docs.select("doc_id", struct("*").alias("row"))
    text = col("row.text")
    size = word_count(col("row.text"))
    dedup_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc(size), desc("row.source"), text)
    )
    samples = (
        rows.withColumn("place", dedup_rank)
        .filter("place = 1")
        .join(schedule, "doc_id")
    )
    tokens = regexp_extract_all(
        text,
        lit(f"[{ASCII_WHITESPACE}]*+[^{ASCII_WHITESPACE}]++|[{ASCII_WHITESPACE}]++"),
        0,
    )
    truncated_row = with_text(
        col("row"),
        array_join(F.slice(tokens, 1, col("taken").cast("int")), ""),
        docs.columns,
    )
    row = (
        when(col("taken") < size, truncated_row).otherwise(col("row"))
        if cut_last
        else col("row")
    )
    partitioned = samples.select("shard", "position", row.alias("row")).repartition(
        "shard"
    )
    return partitioned.sortWithinPartitions("shard", "position").select("row.*")


def allocate_shard_blocks(
    quotas: np.ndarray, shard: int, num_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of blocks per source allocated to earlier shards and to this shard.

    Each tree node has its own deterministic seed, so every shard can traverse the tree independently.
    """
    total_blocks = int(quotas.sum())
    low = 0
    high = num_shards
    offsets = np.zeros_like(quotas)
    while high - low > 1:
        mid = (low + high) // 2
        left_size = total_blocks * mid // num_shards - total_blocks * low // num_shards
        left_quotas = _sample_hypergeometric(
            np.random.default_rng([seed, low, high]), quotas, left_size
        )
        if shard < mid:
            high, quotas = mid, left_quotas
        else:
            low = mid
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
    return offsets, quotas


def _sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample from a population of any size.

    Beyond NumPy's limit, Bernoulli sampling gives a uniform sample of roughly the right size. The small
    surplus is then drawn from the sample, or the shortfall from the unsampled items, which keeps it uniform.
    """
    if population.sum() < NUMPY_HYPERGEOMETRIC_LIMIT:
        return rng.multivariate_hypergeometric(population, sample_size)
    sample = rng.binomial(population, sample_size / population.sum())
    excess = int(sample.sum()) - sample_size
    if excess < 0:
        return sample + _sample_hypergeometric(rng, population - sample, -excess)
    return sample - _sample_hypergeometric(rng, sample, excess) if excess else sample


def _build_source_streams(
    source_docs: DataFrame, cut_last: bool, seed: int
) -> DataFrame:
    """Return each sample with its word offset (`start`) in its source's stream. Each epoch is shuffled separately."""
    size, quota = col("size"), col("quota")
    epochs = sequence(lit(0), ceil(quota / col("source_size")).cast("int") - 1)
    doc_epochs = source_docs.filter((size > 0) & (quota > 0)).withColumn(
        "epoch", explode(epochs)
    )
    doc_epochs = doc_epochs.withColumn("pass", shiftleft("stream", 32) + col("epoch"))
    with_offsets = with_prefix_sum_by_hash(
        doc_epochs,
        "pass",
        xxhash64(lit(seed), "epoch", "doc_id"),
        ["doc_id"],
        size,
        "before",
    )
    with_offsets = with_offsets.withColumn(
        "start", col("epoch") * col("source_size") + col("before")
    )
    remaining_quota = quota - col("start")
    if cut_last:
        return with_offsets.filter(remaining_quota > 0).withColumn(
            "taken", least(size, remaining_quota)
        )
    return with_offsets.filter(2 * remaining_quota >= size).withColumn("taken", size)


def _assign_blocks_to_shards(
    docs: DataFrame, quotas: np.ndarray, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a `shard` to each (`stream`, `block`) pair. Block indices are permuted by a seeded affine map."""
    num_shards = math.ceil(quotas.sum() / shard_blocks)
    rng = np.random.default_rng(seed)
    shifts, multipliers = rng.integers(0, np.maximum(quotas, 1), (2, len(quotas)))
    while (not_coprime := (np.gcd(multipliers, quotas) != 1) & (quotas > 0)).any():
        multipliers += not_coprime

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                offsets, counts = allocate_shard_blocks(quotas, shard, num_shards, seed)
                stream = np.repeat(np.arange(len(quotas)), counts)
                bigint_indices = concat_ranges(offsets, counts).astype(object)
                block = (
                    (multipliers[stream] * bigint_indices + shifts[stream])
                    % quotas[stream]
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "stream": stream,
                        "block": block,
                        "shard": np.full(len(block), shard),
                    }
                )

    return docs.sparkSession.range(num_shards).mapInArrow(
        assign_blocks, "stream long, block long, shard long"
    )
