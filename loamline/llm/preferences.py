"""Format preference pairs for training as a shared prompt and two completions with loss masks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.operators.tables import new_output_dir

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_ROLE = "unknown"


def collect_conversations(turns: DataFrame) -> DataFrame:
    """Collect rows of ``conv_id``, ``turn``, ``role`` and ``text`` into an array of ``turns``.

    Rows are deduplicated and sorted by turn number, nulls last, with ties broken by role and text.
    Rows with a null ``conv_id`` are dropped. Each conversation becomes one training example, so it
    must fit in a single row.
    """
    sortable_turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text"
    )
    return (
        turns.filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_set(sortable_turn)).alias("turns"))
        .withColumn(
            "turns",
            F.transform(
                "turns",
                lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")),
            ),
        )
    )


def format_preferences(
    pairs: DataFrame,
    pair_id_col: str = "pair_id",
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Split each pair of conversations into a shared prompt and two completions.

    ``chosen`` and ``rejected`` are arrays of ``role`` and ``text``. Their longest common prefix of
    whole turns is rendered once, as ``prompt``; the remaining turns become ``chosen`` and
    ``rejected``. Concatenating the prompt and a completion gives the full conversation in ChatML.

    ``chosen_mask`` and ``rejected_mask`` list the completion spans that contribute to the loss, as
    end-exclusive code point offsets. They cover the text and end marker of each turn whose role is
    in ``trained_roles``; headers and other turns are masked out. ``status`` is ``ok``,
    ``identical``, ``no_prompt`` if the first turns differ, or ``no_answer`` if either mask is empty.

    Returns one row per input row, without a shuffle; other columns are dropped. Null conversations
    and texts are treated as empty. A null role becomes ``unknown`` and is not trained on. ChatML
    markers inside a role or text are escaped with a space, so content cannot inject a turn.
    """

    def escape_markers(content: Column) -> Column:
        return F.regexp_replace(content, r"<\|(?=im_(start|end)\|>)", "< |")

    def render_conversation(col_name: str) -> Column:
        def render_turn(turn: Column) -> Column:
            role = F.coalesce(turn["role"], F.lit(UNKNOWN_ROLE))
            text = F.coalesce(turn["text"], F.lit(""))
            return F.struct(
                F.concat(F.lit(TURN_START), escape_markers(role), F.lit("\n")).alias(
                    "header"
                ),
                F.concat(escape_markers(text), F.lit(TURN_END)).alias("body"),
                role.isin(*trained_roles).alias("trained"),
            )

        return F.coalesce(F.transform(col_name, render_turn), F.array()).alias(col_name)

    def concat_turns(turns: Column) -> Column:
        return F.array_join(
            F.transform(turns, lambda t: F.concat(t["header"], t["body"], F.lit("\n"))),
            "",
        )

    def build_loss_mask(turns: Column) -> Column:
        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(turn["header"])
            end = start + F.length(turn["body"])
            span = F.struct(start.alias("start"), end.alias("end"))
            spans = acc["spans"]
            spans = F.when(turn["trained"], F.array_append(spans, span)).otherwise(
                spans
            )
            return F.struct((end + 1).alias("length"), spans.alias("spans"))

        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        initial = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
        return F.aggregate(turns, initial, accumulate_spans)["spans"]

    turn_matches = F.zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    # Append a false sentinel so the prefix also terminates when the conversations are identical.
    padded_matches = F.array_append(turn_matches, False)
    prefix_len = F.col("prompt_turns")
    status = (
        F.when(F.col("chosen") == F.col("rejected"), "identical")
        .when(prefix_len == 0, "no_prompt")
        .when(
            (F.size("chosen_mask") == 0) | (F.size("rejected_mask") == 0), "no_answer"
        )
        .otherwise("ok")
    )
    return (
        pairs.select(
            F.col(pair_id_col).alias("pair_id"),
            render_conversation("chosen"),
            render_conversation("rejected"),
        )
        .withColumn(
            "prompt_turns", (F.array_position(padded_matches, False) - 1).cast("int")
        )
        .select(
            "pair_id",
            "prompt_turns",
            concat_turns(F.slice("chosen", 1, prefix_len)).alias("prompt"),
            F.slice("chosen", prefix_len + 1, F.size("chosen") - prefix_len).alias(
                "chosen"
            ),
            F.slice("rejected", prefix_len + 1, F.size("rejected") - prefix_len).alias(
                "rejected"
            ),
        )
        .select(
            "pair_id",
            "prompt_turns",
            "prompt",
            concat_turns(F.col("chosen")).alias("chosen"),
            concat_turns(F.col("rejected")).alias("rejected"),
            build_loss_mask(F.col("chosen")).alias("chosen_mask"),
            build_loss_mask(F.col("rejected")).alias("rejected_mask"),
        )
        .withColumn("status", status)
    )


def preference_examples(
    spark: SparkSession, pairs_path: str, output_dir: str | None = None
) -> DataFrame:
    """Write formatted preference pairs to a new directory and return the valid training examples.

    The output is partitioned by ``status``. Training reads ``status=ok``, and the other partitions
    are kept for inspection.
    """
    output_dir = output_dir or new_output_dir(spark, "preference_examples")
    examples = format_preferences(spark.read.parquet(pairs_path))
    examples.write.partitionBy("status").parquet(output_dir)
    return (
        spark.read.schema(examples.schema)
        .parquet(output_dir)
        .filter(F.col("status") == "ok")
    )
