"""Mix sources according to target weights, using fixed-size blocks of words.

Each source's documents are shuffled with a seed and concatenated, once per allowed epoch, into a
circular sequence of words (a ring) that is split into blocks. The corpus word count determines the
number of blocks in the mix. Blocks are apportioned to sources shard by shard using the Sainte-Lague
method, so every shard matches the target mix to within one block. Each source fills its quotas by
reading its ring from a seeded block offset, so its documents' sample counts differ by at most one.
"""

import hashlib
import heapq
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamline.llm.texts import WORD
from loamline.operators.tables import get_shared_dir

# Caps the plan size (one quota per source and shard), since it is built on the driver and broadcast.
MAX_QUOTAS = 1_000_000
MIX_PLAN_SCHEMA = """
    planned_source string, source_size bigint, target double,
    runs array<struct<shard: int, begin: bigint, end: bigint>>
"""

Weights = Mapping[str | None, float] | Sequence[float]


def compute_capped_targets(
    sizes: list[int], weights: list[float], max_epochs: int
) -> list[Fraction]:
    """Allocate words by weight, redistributing any excess over a source's ``max_epochs`` cap."""
    targets = [Fraction(0)] * len(sizes)
    remaining_words = Fraction(sum(sizes))
    remaining_weight = sum(map(Fraction, weights))
    active_sources = [source for source, weight in enumerate(weights) if weight > 0]
    # Process sources in the order they reach their cap, so a single pass is enough.
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / Fraction(weights[source])
    ):
        weight = Fraction(weights[source])
        targets[source] = min(
            remaining_words * weight / remaining_weight, max_epochs * sizes[source]
        )
        remaining_words -= targets[source]
        remaining_weight -= weight
    return targets


def apportion_sainte_lague(weights: list[Fraction], n_units: int) -> list[int]:
    """Allocate each unit to the entry with the highest quotient ``weight / (2 * allocated + 1)``.

    Ties go to the lowest index. All but the last few units follow directly from the proportional
    shares and are allocated in bulk, so the running time does not grow with ``n_units``.
    """
    total_weight = sum(weights)
    if total_weight == 0:
        return [0] * len(weights)
    bulk_units = max(n_units - len(weights), 0)
    allocations = [
        int(weight * bulk_units / total_weight + Fraction(1, 2)) for weight in weights
    ]
    quotients = [
        (-Fraction(weight, 2 * n + 1), i)
        for i, (weight, n) in enumerate(zip(weights, allocations))
    ]
    heapq.heapify(quotients)
    for _ in range(n_units - sum(allocations)):
        i = quotients[0][1]
        allocations[i] += 1
        heapq.heapreplace(quotients, (-Fraction(weights[i], 2 * allocations[i] + 1), i))
    return allocations


def plan_mix(
    source_sizes: dict[str | None, int],
    weights: Weights,
    max_epochs: int,
    block_words: int,
    shards: int,
    seed: int,
) -> list[tuple]:
    """Return each source's size, target word count, and the word ranges assigned to each shard."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    sizes = [source_sizes[source] for source in sources]
    if not isinstance(weights, Mapping):
        weights = dict(zip(sources, cycle(weights)))
    targets = compute_capped_targets(
        sizes, [weights.get(source, 0) for source in sources], max_epochs
    )

    # Allocations never shrink as the total grows, so a shard's quota is the increase over the last.
    n_blocks = -(-sum(targets) // block_words)
    cumulative_blocks = [
        apportion_sainte_lague(targets, n_blocks * shard // shards)
        for shard in range(shards + 1)
    ]

    plan = []
    for i, (source, size, target) in enumerate(zip(sources, sizes, targets)):
        ring_size = max_epochs * size
        source_hash = int.from_bytes(
            hashlib.sha256(repr((seed, source)).encode()).digest(), "big"
        )
        start = source_hash % max(size // block_words, 1) * block_words
        runs = []
        for shard in range(shards):
            begin, end = (
                start + min(cumulative_blocks[s][i] * block_words, ring_size)
                for s in (shard, shard + 1)
            )
            # A range that passes the end of the ring wraps around to the start.
            spans = [
                (begin, min(end, ring_size)),
                (max(begin - ring_size, 0), end - ring_size),
            ]
            runs += [(shard, *span) for span in spans if span[0] < span[1]]
        plan.append((source, size, float(target), runs))
    return plan


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    max_epochs: int = 3,
    block_words: int = 64,
    shards: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document to match the source weights.

    ``weights`` maps sources to weights, defaulting to 0; a plain list is cycled over the sources
    in code point order, null last. Returns every ``doc_id`` with its full input ``row``, its
    ``size`` in words, its ``source_size``, its source's ``target``, the number of words ``taken``
    including repeats, and the sampled ranges as ``draws`` (``shard``, ``first_word``, ``n_words``).

    Each source ends up within about one block of its target, and no word is sampled more than
    ``max_epochs`` times. Null is treated as a source of its own. Null or empty texts have size 0
    and are never sampled. Duplicate rows count as separate documents. The result is deterministic
    for the same rows and seed. Raises ``ValueError`` if sources times shards exceeds ``MAX_QUOTAS``.
    """
    spark = documents.sparkSession
    get_shared_dir(spark)

    # Split each source into slices by the high bits of the sort key, so that a large source does
    # not end up in a single task. The number of slices does not affect the result.
    slice_bits = int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 2
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized_docs = documents.select(
        "doc_id",
        F.struct("*").alias("row"),
        F.struct(
            F.col("source").cast("string").alias("source"),
            F.shiftright(sort_key, 64 - slice_bits).alias("number"),
        ).alias("slice"),
        sort_key.alias("order"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        .cast("bigint")
        .alias("size"),
    )
    source_window = Window.partitionBy("slice.source").orderBy("slice.number")
    slices = (
        sized_docs.groupBy("slice")
        .agg(F.sum("size").alias("slice_size"))
        .withColumn(
            "slice_start", F.sum("slice_size").over(source_window) - F.col("slice_size")
        )
        .checkpoint()
    )

    max_sources = MAX_QUOTAS // shards
    totals = (
        slices.groupBy("slice.source").agg(F.sum("slice_size")).take(max_sources + 1)
    )
    if len(totals) > max_sources:
        raise ValueError(
            f"a mix of {shards} shards can have at most {max_sources} sources"
        )
    plan = spark.createDataFrame(
        plan_mix(
            dict(map(tuple, totals)), weights, max_epochs, block_words, shards, seed
        ),
        MIX_PLAN_SCHEMA,
    )

    size = F.col("size")
    slice_window = (
        Window.partitionBy("slice")
        .orderBy("order", "doc_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def get_epoch_draws(epoch: Column) -> Column:
        begin = epoch * F.col("source_size") + F.col("position")
        return F.transform(
            F.filter(
                "runs", lambda run: (run["begin"] < begin + size) & (run["end"] > begin)
            ),
            lambda run: F.struct(
                run["shard"].alias("shard"),
                F.greatest(run["begin"] - begin, F.lit(0)).alias("first_word"),
                (
                    F.least(run["end"], begin + size) - F.greatest(run["begin"], begin)
                ).alias("n_words"),
            ),
        )

    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    draws = F.filter(
        F.flatten(F.transform(epochs, get_epoch_draws)),
        lambda draw: draw["n_words"] > 0,
    )
    words_taken = F.aggregate(
        "draws.n_words", F.lit(0).cast("bigint"), lambda total, n: total + n
    )
    return (
        sized_docs.join(slices, "slice")
        .withColumn(
            "position", F.col("slice_start") + F.sum(size).over(slice_window) - size
        )
        .join(
            F.broadcast(plan), F.col("slice.source").eqNullSafe(F.col("planned_source"))
        )
        .withColumn("draws", draws)
        .select(
            "doc_id",
            "row",
            "size",
            "source_size",
            "target",
            words_taken.alias("taken"),
            "draws",
        )
    )


def resample_documents(
    documents: DataFrame, weights: Weights, seed: int = 0
) -> DataFrame:
    """Resample whole documents, repeating each row as many times as ``mix_sources`` samples it.

    At most two documents per source are partially sampled, and these are rounded to whole copies.
    Each copy is assigned the ``shard`` of its middle word, replacing any column with that name.
    """
    n_copies = F.round(F.try_divide("taken", "size")).cast("int")

    def get_copy_shard(copy_idx: Column) -> Column:
        def consume_draw(acc: Column, draw: Column) -> Column:
            shard = F.when(acc["left"] >= 0, draw["shard"]).otherwise(acc["shard"])
            return F.struct(
                (acc["left"] - draw["n_words"]).alias("left"), shard.alias("shard")
            )

        midpoint = F.floor((copy_idx + 0.5) * F.col("taken") / n_copies)
        initial = F.struct(
            midpoint.alias("left"), F.col("draws")[0]["shard"].alias("shard")
        )
        return F.aggregate("draws", initial, consume_draw)["shard"]

    shards = F.transform(
        F.array_repeat(F.lit(True), n_copies), lambda _, i: get_copy_shard(i)
    )
    return (
        mix_sources(documents, weights, seed=seed)
        .select("row", F.explode(shards).alias("shard"))
        .select(F.col("row").withField("shard", F.col("shard")).alias("row"))
        .select("row.*")
    )


def source_mix(
    spark: SparkSession, data_dir: str, weights: Weights = (1, 2, 3)
) -> DataFrame:
    """Return the number of words sampled from each document and the shards they are assigned to."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    shards = F.array_join(
        F.sort_array(F.array_distinct("draws.shard")).cast("array<string>"), ","
    )
    return mix_sources(documents, weights).select(
        "doc_id", "size", "source_size", "target", "taken", shards.alias("shards")
    )
