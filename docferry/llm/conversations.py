"""Detect and repair structural defects in conversations.

The input has one row per turn: `conv_id`, `turn`, `role` and `text`. Spark sorts the turns, detects
defects and applies the edits. The `alignment` module chooses the edits and receives only a
one-character code per turn.

A long conversation is split into parts that are numbered, validated and aligned in separate tasks.
About a dozen candidate costs per part are then sent to one task, which selects compatible
alignments.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_repeat,
    arrow_udf,
    bool_or,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    flatten,
    greatest,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    upper,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from docferry.functions.columns import digest
from docferry.llm.alignment import (
    END,
    MUST_GO,
    START,
    compute_alignments,
    find_min_cost_path,
)
from docferry.llm.arrays import limit_arrow_batch_size
from docferry.llm.rows import text_or_empty
from docferry.plans.filters import bloom_prefilter
from docferry.plans.joins import salted_join
from docferry.plans.once import with_column_no_inline
from docferry.plans.scratch import materialize
from docferry.plans.windows import lag, lead, row_number, sliced_window

MAX_TURNS_PER_PART = 1_024
DEFECT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

_SORT_COLUMNS = ("turn", "role", "text")
_WHITESPACE = " \t\n\v\f\r"
_ALIGNMENTS_SCHEMA = (
    "array<struct<cost: bigint, audit: string, target: string, entry: int, exit: int>>"
)


def repair_conversations(
    turns: DataFrame, part_turns: int = MAX_TURNS_PER_PART
) -> DataFrame:
    """Repair conversations at minimum cost, returning a row per `part` of up to `part_turns` turns.

    Each row has `conv_id`, `part`, `is_whole`, the `COUNT_COLUMNS`, the edit script (`audit`) and
    the `repaired` roles and texts. A turn's defect is the first that applies: `blank`, `duplicate`
    (same role and text as an earlier turn) or `truncated` (does not end in `.`, `!` or `?`). `gaps`
    counts missing turn numbers and `illegal` counts invalid role transitions. Blank and duplicate
    turns are deleted. Deleting a turn costs 3, changing a role or inserting an empty turn costs 2,
    and keeping a truncated turn costs 1. Ties are broken by the lexicographically smallest edit
    script.

    Turns are sorted by turn number (ascending, nulls first), then by role and text. Null roles and
    texts are treated as empty, rows with a null id form one conversation, and other columns are
    ignored. Empty input produces no rows. Texts are never truncated, and `part_turns` does not
    affect which edits are chosen.
    """
    if part_turns < 1:
        raise ValueError(f"A part must have turns, not {part_turns}")
    df = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("bigint"),
        text_or_empty(col("role")).alias("role"),
        text_or_empty(col("text")).alias("text"),
    )
    turn_counts = df.groupBy("conversation").count()
    long_keys = materialize(
        turn_counts.where(col("count") > part_turns).select("conversation")
    )
    if long_keys.isEmpty():
        return _repair_single_part(df)
    short_df = salted_join(df, long_keys, ["conversation"], "left_anti", _SORT_COLUMNS)
    prefiltered_df = bloom_prefilter(df, long_keys, ["conversation"])
    long_df = salted_join(
        prefiltered_df, long_keys, ["conversation"], "left_semi", _SORT_COLUMNS
    )
    return _repair_single_part(short_df).union(_repair_multipart(long_df, part_turns))


def get_repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode repaired parts into `role` and `text` rows; `part` and `place` give their order."""
    turns = parts.select(
        "conv_id", "part", posexplode("repaired").alias("place", "turn")
    )
    return turns.select("conv_id", "part", "place", "turn.*")


def build_repair_report(parts: DataFrame) -> DataFrame:
    """Return the `COUNT_COLUMNS`, full `audit` and `repaired_sha256` for each conversation.

    `repaired_sha256` is the digest of the conversation's `role:text` lines. SHA-256 cannot be
    parallelized, so the parts of a long conversation are streamed in order through a single task.
    """
    lines = transform(
        "repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])
    )
    transcript = array_join(lines, "\n")
    single_part_report = parts.where("is_whole").select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        sha2(transcript, 256).alias("repaired_sha256"),
    )
    schema = single_part_report.schema.toNullable()

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            summary = {"conv_id": conv_id, **_summarize_parts(conv_parts)}
            yield pa.RecordBatch.from_pylist([summary], to_arrow_schema(schema))

    limit_arrow_batch_size()
    multipart_report = (
        parts.where(~col("is_whole"))
        .select(
            "conv_id",
            "part",
            *COUNT_COLUMNS,
            "audit",
            transcript.cast("binary").alias("transcript"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(merge_parts, schema)
    )
    return single_part_report.union(multipart_report)


def _repair_single_part(df: DataFrame) -> DataFrame:
    """Repair single-part conversations. Both windows and the aggregation share one shuffle."""
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "turn"
    )
    turn_window = Window.partitionBy("conversation").orderBy(*_SORT_COLUMNS, "is_copy")
    numbered_df = (
        df.repartition("conversation")
        .withColumn("is_copy", F.row_number().over(duplicate_window) > 1)
        .select(
            "*",
            F.row_number().over(turn_window).alias("place"),
            F.lag(struct("turn", "role")).over(turn_window).alias("previous"),
            lit(0).cast("bigint").alias("part"),
            lit(True).alias("is_last"),
        )
    )
    return _apply_edits(_align_parts(numbered_df), lit(0), is_whole=True)


def _repair_multipart(df: DataFrame, part_turns: int) -> DataFrame:
    # Add a unique tiebreaker so that any number of identical rows can be split across slices.
    indexed_df = materialize(df.withColumn("number", monotonically_increasing_id()))
    numbered_df = sliced_window(
        indexed_df,
        ["conversation"],
        [*_SORT_COLUMNS, "number"],
        place=row_number(),
        previous=lag(struct("turn", "role")),
        next=lead("number"),
    )
    dedup_key = struct("conversation", "role", digest("text"))
    numbered_df = materialize(numbered_df.withColumn("said", dedup_key))
    first_occurrences = numbered_df.groupBy("said").agg(F.min("place").alias("first"))
    flagged_df = salted_join(
        numbered_df, first_occurrences, ["said"], "inner", ["place"]
    ).withColumns(
        {
            "is_copy": col("place") > col("first"),
            "part": call_function("div", col("place") - 1, lit(part_turns)),
            "is_last": isnull("next"),
        }
    )
    parts = materialize(_align_parts(flagged_df))

    costs = transform("options", lambda option: option.dropFields("audit", "target"))
    part_costs = parts.select("conversation", "part", costs.alias("options"))
    schema = part_costs.select("conversation", "part", lit(0).alias("choice")).schema
    choices = part_costs.groupBy("conversation").applyInArrow(
        _choose_alignments, schema.toNullable()
    )
    return _apply_edits(
        parts.join(choices, ["conversation", "part"]), col("choice"), is_whole=False
    )


def _align_parts(numbered_df: DataFrame) -> DataFrame:
    """Collect each part's `turns`, count defects and compute candidate alignments (`options`)."""
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    defect_type = (
        when(last_char == "", "blank")
        .when(col("is_copy"), "duplicate")
        .when(~last_char.isin(".", "!", "?"), "truncated")
    )
    defect = col("fault")
    initial = left("role", lit(1))
    previous = col("previous")
    role_code = when(initial.isin("s", "u", "a"), initial).otherwise("x")
    turn_code = when(defect.isNull(), role_code).when(
        defect == "truncated", upper(role_code)
    )
    turn = struct("place", turn_code.otherwise(MUST_GO).alias("code"), "role", "text")
    role_transition = concat(left(previous["role"], lit(1)), initial)
    parts = (
        numbered_df.withColumn("fault", defect_type)
        .groupBy("conversation", "part")
        .agg(
            F.sum(greatest(col("turn") - previous["turn"] - 1, lit(0))).alias("gaps"),
            *(count_if(defect == name).alias(name) for name in DEFECT_TYPES),
            count_if(~role_transition.isin("su", "ua", "au")).alias("illegal"),
            sort_array(collect_list(turn)).alias("turns"),
            bool_or("is_last").alias("is_last"),
        )
    )
    options = _compute_alignment_options(
        array_join("turns.code", ""), col("part") == 0, col("is_last")
    )
    return with_column_no_inline(parts, "options", options)


def _compute_alignment_options(
    codes: Column, is_first: Column, is_last: Column
) -> Column:
    """Run `compute_alignments` once per distinct pattern in a batch, since most patterns repeat."""
    result_type = DataType.fromDDL(_ALIGNMENTS_SCHEMA)

    def align(codes: pa.Array, is_first: pa.Array, is_last: pa.Array) -> pa.Array:
        patterns = list(
            zip(codes.to_pylist(), is_first.to_pylist(), is_last.to_pylist())
        )
        pattern_ids = {
            pattern: index for index, pattern in enumerate(dict.fromkeys(patterns))
        }
        alignments = [
            [option._asdict() for option in compute_alignments(*pattern)]
            for pattern in pattern_ids
        ]
        indices = pa.array(map(pattern_ids.get, patterns), pa.int32())
        return pa.array(alignments, to_arrow_type(result_type)).take(indices)

    return arrow_udf(align, result_type)(codes, is_first, is_last)


def _choose_alignments(parts: pa.Table) -> pa.Table:
    parts = parts.sort_by("part")
    options = [
        [SimpleNamespace(**option) for option in part]
        for part in parts["options"].to_pylist()
    ]
    choices = pa.array(find_min_cost_path(options, START, END), pa.int32())
    return parts.drop_columns("options").append_column("choice", choices)


def _apply_edits(parts: DataFrame, choice: Column, is_whole: bool) -> DataFrame:
    alignment = col("options")[choice]

    def apply_turn_edits(turn: Column, edits: Column) -> Column:
        """Return a null placeholder per preceding insertion, then the turn unless it is deleted."""
        placeholders = array_repeat(when(lit(False), turn), length(edits) - 1)
        return when(edits.endswith("D"), placeholders).otherwise(
            array_append(placeholders, turn)
        )

    def assign_role(initial: Column, turn: Column) -> Column:
        role_matches = left(turn["role"], lit(1)) == initial
        role = (
            when(role_matches, turn["role"])
            .when(initial == "u", "user")
            .otherwise("assistant")
        )
        return struct(role.alias("role"), text_or_empty(turn["text"]).alias("text"))

    edits_per_turn = regexp_extract_all(alignment["audit"], lit("I*[DKR]"), 0)
    edited_turns = flatten(zip_with("turns", edits_per_turn, apply_turn_edits))
    target_initials = regexp_extract_all(alignment["target"], lit("."), 0)
    return parts.withColumn("cost", alignment["cost"]).select(
        "conversation.conv_id",
        "part",
        lit(is_whole).alias("is_whole"),
        *COUNT_COLUMNS,
        alignment["audit"].alias("audit"),
        zip_with(target_initials, edited_turns, assign_role).alias("repaired"),
    )


def _summarize_parts(parts: Iterator[dict]) -> dict:
    counts, audits, hasher, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for part in parts:
        counts = {name: total + part[name] for name, total in counts.items()}
        audits.append(part["audit"])
        if part["transcript"]:
            hasher.update(separator + part["transcript"])
            separator = b"\n"
    return {**counts, "audit": "".join(audits), "repaired_sha256": hasher.hexdigest()}
