"""Map rare spelling variants to much more frequent words at edit distance 1.

Enumerating every edit of a word takes two variants per position for each letter of the alphabet,
so letters are first hashed to a reduced alphabet (Boytsov, 2011). Words one edit apart are at most
one edit apart after reduction, and a reduced word has a small edit neighbourhood. Neighbourhoods
are joined with the reduced vocabulary, and candidate pairs are verified on their original spelling.

Many words may reduce to the same sequence, forming an oversized bucket. Oversized buckets are never
joined with each other: their words are reduced again with twice as many symbols until none remain.
"""

import string
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.llm.frames import eager_shuffle_cleanup
from loamline.llm.hashing import SequenceHasher
from loamline.llm.texts import texts_to_buffer, split_text_batches
from loamline.operators.tables import get_shared_dir

LETTER = r"[A-Za-zÀ-ÿ]"
MIN_LETTERS = 7
MIN_COUNT = 2
MIN_RATIO = 10

NUM_SYMBOLS = 8
CROWD_WORDS = 64

# Size of the neighbour bitmap filter: bits per reduced word, capped at 32 MB in total.
FILTER_BITS_PER_WORD = 64
MAX_FILTER_BITS = 1 << 28
SLICE_BYTES = 1 << 17

SIMILAR_WORDS_SCHEMA = (
    "word string, n_near bigint, best struct<negated_n: bigint, other: string>"
)


def extract_word_occurrences(
    documents: DataFrame, min_letters: int = MIN_LETTERS
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each run of at least ``min_letters`` letters.

    ASCII letters are lowercased. Null or empty texts yield no rows, and input rows are not
    deduplicated.
    """
    tokens = F.regexp_extract_all("text", F.lit(f"{LETTER}{{{min_letters},}}"), 0)
    word = F.col("word")
    lowercased = F.when(
        F.octet_length(word) == F.length(word), F.lower(word)
    ).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))
    return documents.select("doc_id", F.explode(tokens).alias("word")).withColumn(
        "word", lowercased
    )


def build_reduced_alphabet(vocabulary: DataFrame, symbols: int) -> dict[int, int]:
    """Greedily assign letters, most frequent first, to the least-loaded symbol (1-based)."""
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter"))
    # Safe to collect: there is at most one row per code point.
    letter_counts = letters.groupBy("letter").count().collect()
    loads = np.zeros(symbols, np.int64)
    symbol_map = {}
    for letter, count in sorted(letter_counts, key=lambda row: (-row[1], row[0])):
        symbol_map[ord(letter)] = int(loads.argmin()) + 1
        loads[loads.argmin()] += count
    return symbol_map


def reduce_words(words: pa.Array, symbol_map: dict[int, int]) -> SequenceHasher:
    """Encode words as symbol sequences, with a trailing 0 sentinel for insertions at the end."""
    lookup = np.zeros(max(symbol_map) + 1, np.uint32)
    lookup[list(symbol_map)] = list(symbol_map.values())
    code_points = np.frombuffer(
        str(texts_to_buffer(words)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    return SequenceHasher(
        np.insert(lookup[code_points], np.cumsum(lengths), 0), lengths + 1
    )


def generate_edit_neighbours(
    reduced: SequenceHasher, symbols: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash arrays pairing each reduced word with every distinct sequence within one edit."""
    source_hashes = np.repeat(reduced.hashes, reduced.lengths)
    is_letter = reduced.values != 0
    yield reduced.hashes, reduced.hashes
    deletable = is_letter & reduced.opens_run()
    yield source_hashes[deletable], reduced.deleted()[deletable]
    for symbol in range(1, symbols + 1):
        # Inserting before or after an identical symbol gives the same sequence, so emit only one.
        differs = reduced.values != symbol
        yield source_hashes[differs], reduced.inserted(symbol)[differs]
        yield source_hashes[differs & is_letter], reduced.replaced(symbol)[
            differs & is_letter
        ]


def build_bitmap_filter(buckets: DataFrame) -> np.ndarray:
    """Build a bitmap with one bit per hash range, set if the range contains a ``reduced`` hash."""
    num_bits = min(
        FILTER_BITS_PER_WORD << buckets.count().bit_length(), MAX_FILTER_BITS
    )
    bit_index = F.shiftrightunsigned("reduced", 65 - num_bits.bit_length())
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    nonzero_blocks = (
        buckets.groupBy(F.shiftright(bit_index, 6).cast("int"))
        .agg(F.bit_or(bit_mask))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return bitmap.view(np.uint8)


def find_candidate_neighbours(
    buckets: DataFrame, symbol_map: dict[int, int]
) -> DataFrame:
    """Pair each ``reduced`` word with every ``neighbour`` that may be in the reduced vocabulary.

    Most neighbours are not in the vocabulary, so a bounded-size bitmap filter drops them before the
    shuffle. False positives are eliminated by the subsequent join.
    """
    bitmap = buckets.sparkSession.sparkContext.broadcast(build_bitmap_filter(buckets))
    symbols = max(symbol_map.values())

    def generate_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shift = 65 - (8 * len(bitmap.value)).bit_length()
        for batch in split_text_batches(batches, SLICE_BYTES):
            for source, neighbour in generate_edit_neighbours(
                reduce_words(batch["text"], symbol_map), symbols
            ):
                bit_index = (neighbour >> shift).view(np.int64)
                hits = np.flatnonzero(
                    bitmap.value[bit_index >> 3] >> (bit_index & 7) & 1
                )
                columns = [
                    hashes[hits].view(np.int64) for hashes in (source, neighbour)
                ]
                yield pa.record_batch(columns, ["reduced", "neighbour"])

    return buckets.select(F.col("example").alias("text")).mapInArrow(
        generate_candidates, "reduced bigint, neighbour bigint"
    )


def find_similar_words(
    vocabulary: DataFrame, symbols: int
) -> tuple[DataFrame, DataFrame]:
    """Find words at edit distance 1, skipping pairs where both are in oversized buckets.

    Returns ``n_near`` and ``best`` for each word with a match, and the words in oversized buckets.
    """
    symbol_map = build_reduced_alphabet(vocabulary, symbols)

    @F.arrow_udf("bigint")
    def hash_reduced_words(words: pa.Array) -> pa.Array:
        return pa.array(reduce_words(words, symbol_map).hashes.view(np.int64))

    words = vocabulary.withColumn("reduced", hash_reduced_words("word")).checkpoint()
    buckets = (
        words.groupBy("reduced")
        .agg(
            F.min("word").alias("example"),
            (F.count("*") > CROWD_WORDS).alias("in_crowd"),
        )
        .checkpoint()
    )
    # Checkpointing makes this a plain input to both joins, so Spark can split skewed partitions.
    words = words.join(buckets.drop("example"), "reduced").checkpoint()
    other_words = words.toDF("neighbour", "other", "other_n", "other_in_crowd")
    # Extra join key: only words outside oversized buckets can match words inside them.
    join_flags = F.when(F.col("in_crowd"), F.array(F.lit(False))).otherwise(
        F.lit([False, True])
    )
    is_one_edit = (F.col("word") != F.col("other")) & (
        F.levenshtein("word", "other", 1) == 1
    )
    matches = (
        find_candidate_neighbours(buckets, symbol_map)
        .join(other_words, "neighbour")
        .drop("neighbour")
        .join(
            words.withColumn("other_in_crowd", F.explode(join_flags)),
            ["reduced", "other_in_crowd"],
        )
        .filter(is_one_edit)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.min(F.struct((-F.col("other_n")).alias("negated_n"), "other")).alias(
                "best"
            ),
        )
    )
    return matches.checkpoint(), words.filter(F.col("in_crowd")).select("word", "n")


def group_spellings(
    occurrences: DataFrame,
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
    min_ratio: float = MIN_RATIO,
    symbols: int = NUM_SYMBOLS,
) -> DataFrame:
    """Map each word that meets the length and count thresholds to its canonical spelling.

    ``occurrences`` has one row per occurrence of a ``word``; null and empty words are ignored.
    Returns ``word``, its count ``n`` and ``n_near``, the number of words that differ from it by one
    inserted, deleted or replaced code point. ``form`` and ``form_n`` are the most frequent of those
    and its count, with ties broken by code point order. Both are null unless that word is at least
    ``min_ratio`` times as frequent. ``root`` is the last word in the chain of forms. There are no
    false negatives for any number of ``symbols``. An input with no words gives an empty result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form"
        )
    spark = occurrences.sparkSession
    get_shared_dir(spark)
    with eager_shuffle_cleanup(spark):
        vocabulary = (
            occurrences.select(F.make_valid_utf8("word").alias("word"))
            .groupBy("word")
            .agg(F.count_if(F.length("word") >= max(min_letters, 1)).alias("n"))
            .filter(F.col("n") >= max(min_count, 1))
            .checkpoint()
        )
        match_dfs, pending = [
            spark.createDataFrame([], SIMILAR_WORDS_SCHEMA).limit(0)
        ], vocabulary
        while not pending.isEmpty():
            matches, pending = find_similar_words(
                pending, symbols << len(match_dfs) - 1
            )
            match_dfs.append(matches)

        similar_words = (
            reduce(DataFrame.unionByName, match_dfs)
            .groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
        )
        has_form = -F.col("best.negated_n") >= min_ratio * F.col("n")
        words = (
            vocabulary.join(similar_words, "word", "left")
            .select(
                "word",
                F.when(has_form, F.col("best.other")).alias("form"),
                "n",
                F.coalesce("n_near", F.lit(0)).alias("n_near"),
                F.when(has_form, -F.col("best.negated_n")).alias("form_n"),
            )
            .checkpoint()
        )

    # Each hop multiplies the count by at least min_ratio, which bounds the chain length up front.
    min_freq, max_freq = words.agg(F.min("n"), F.max("n")).first()
    roots = words.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    hops = 1
    while min_freq and min_freq * min_ratio ** (hops + 1) <= max_freq:
        next_roots = roots.toDF("root", "further")
        roots = roots.join(next_roots, "root", "left").select(
            "word", F.coalesce("further", "root")
        )
        roots = roots.toDF("word", "root").checkpoint()
        hops = 2 * hops
    return words.join(roots, "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus vocabulary, with each rare variant mapped to its canonical spelling."""
    return group_spellings(
        extract_word_occurrences(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
