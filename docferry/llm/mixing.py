"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded random order and split into blocks. Output
blocks are the seats in the apportionment: each goes to the source with the highest quotient
`target / (2 * seats + 1)`. Shards are filled sequentially in that order, so each has an integer
quota per source and approximately the same proportions as the overall mix. Each source fills its
quota starting from a seeded random block and wraps around when it is exhausted.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from docferry.llm.rows import (
    DOC,
    LOCATOR,
    ensure_materialized,
    field,
    pack_with_locator,
    text_or_empty,
    unpack_rows,
)
from docferry.plans.joins import salted_join
from docferry.plans.literals import create_literal_df
from docferry.plans.scratch import materialize
from docferry.plans.windows import sliced_window, sum_preceding

Weights = DataFrame | Mapping[str | None, float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]++"


@dataclass(frozen=True)
class MixConfig:
    share: float = 1.0
    """Output size as a multiple of the corpus size."""

    max_repeats: int = 3
    """Maximum times a word is sampled. A capped source's shortfall goes to the other sources."""

    n_shards: int = 16
    block_words: int = 2048
    min_blocks_per_shard: int = 4096
    """The block size is reduced below `block_words` as needed to give each shard this many."""

    seed: int = 0


def mix_sources(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Annotate each row with the word spans sampled from it for the mix.

    `weights` is a mapping or a DataFrame of `source` and `weight`. Null is a valid source, and
    sources without a positive weight are not sampled. The added columns are measured in words:

    - `size`, `source_size` and the source's `target`;
    - `spans`: the `shard`, `first_word` and `n_words` of each sampled span;
    - `taken`: the total span length, whose sum per source is within about one block of the target.

    A text with no words has size 0 and is never sampled. Ties are broken by source sort order.
    The result is deterministic for given rows and seed, regardless of row order or partitioning.
    """
    mixed = _compute_mix(docs, weights, config)
    return unpack_rows(mixed, "size", "source_size", "target", "taken", "spans")


def sample_mixed_documents(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mix as whole rows, each repeated as many times as it is sampled.

    Only the documents at either end of a source's block range are partially sampled. Their copy
    counts are rounded to the nearest integer, so no text is truncated.
    """
    copies = floor(try_divide("taken", "size") + 0.5).cast("int")
    repeats = explode(array_repeat(lit(0), copies))
    return unpack_rows(_compute_mix(docs, weights, config).select(DOC, repeats))


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `ceiling` and `target`, given its `source_size` and `weight`.

    Uses water-filling: sources saturate in order of `ceiling / weight`. Each candidate number of
    saturated sources gives a level (words per unit of weight). Incorrect candidates underestimate
    the level, so the maximum is the correct one.
    """
    weight = col("weight")
    ceiling = col("ceiling")
    all_rows = Window.partitionBy()
    by_saturation = Window.orderBy(try_divide(ceiling, weight), "source")
    preceding = by_saturation.rowsBetween(Window.unboundedPreceding, -1)
    allocated = coalesce(F.sum(ceiling).over(preceding), lit(0))
    weight_left = F.sum(weight).over(all_rows) - coalesce(
        F.sum(weight).over(preceding), lit(0)
    )
    budget = F.sum("source_size").over(all_rows) * float(config.share)
    return (
        sources.withColumn(
            "ceiling",
            when(weight > 0, col("source_size") * config.max_repeats).otherwise(0),
        )
        .withColumn("level", try_divide(budget - allocated, weight_left))
        .withColumn("level", coalesce(F.max("level").over(all_rows), lit(0.0)))
        .withColumn("target", least(ceiling.cast("double"), col("level") * weight))
        .drop("level")
    )


def compute_shard_quotas(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the `block` size and cumulative block count (`seats`) per source and `shard`.

    The cutoff quotient is known in advance to within one seat per source, so only the few seats
    near the cutoff are ranked, regardless of the total number of blocks.
    """
    all_rows = Window.partitionBy()
    by_shard = Window.partitionBy("shard")
    total = col("total")
    n_sources = col("parties")
    n_seats = col("house")
    block_size = floor(total / (config.n_shards * config.min_blocks_per_shard))
    seat_cap = ceil(col("ceiling") / col("block"))
    share = coalesce(try_divide("target", total), lit(0.0))
    n_blocks = floor(total / col("block") + 0.5)
    lower = col("sure")
    upper = least(seat_cap, ceil(share * (n_seats + n_sources)))
    candidates = (
        targets.withColumn("total", F.sum("target").over(all_rows))
        .withColumn("parties", count("*").over(all_rows))
        .withColumn(
            "block", greatest(least(block_size, lit(config.block_words)), lit(1))
        )
        .withColumn("shard", explode(sequence(lit(0), lit(config.n_shards - 1))))
        .withColumn("house", floor(n_blocks * (col("shard") + 1) / config.n_shards))
        .withColumn("sure", ceil(share * (n_seats - n_sources) - 0.5))
        .withColumn("sure", greatest(least(lower, seat_cap), lit(0)))
        .withColumn("vacant", n_seats - F.sum(lower).over(by_shard))
        .withColumn(
            "seat", explode_outer(when(upper > lower, sequence(lower, upper - 1)))
        )
    )
    quotient = col("target") / (2 * col("seat") + 1)
    rank = row_number().over(by_shard.orderBy(quotient.desc_nulls_last(), "source"))
    return (
        candidates.withColumn("won", col("seat").isNotNull() & (rank <= col("vacant")))
        .groupBy(*targets.columns, "block", "shard")
        .agg((F.max(lower) + count_if("won")).alias("seats"))
    )


def _compute_mix(docs: DataFrame, weights: Weights, config: MixConfig) -> DataFrame:
    rows = pack_with_locator(ensure_materialized(docs))
    text = text_or_empty(field("text"))
    sizes = materialize(
        rows.select(
            LOCATOR,
            _null_safe_key(field("source")),
            regexp_count(text, lit(_WORD_PATTERN)).cast("bigint").alias("size"),
            xxhash64(lit(config.seed), field("doc_id"), text).alias("lot"),
        )
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(_build_weight_table(docs, weights), "source", "left").fillna(
        {"weight": 0.0}
    )
    ends = struct("shard", least(col("seats") * col("block"), "ceiling").alias("end"))
    quotas = materialize(
        compute_shard_quotas(compute_source_targets(sources, config), config)
        .groupBy("source", "source_size", "target", "block")
        .agg(sort_array(collect_list(ends))["end"].alias("ends"))
    )

    offsets = sliced_window(
        sizes, ["source"], ["lot", LOCATOR], offset=sum_preceding("size")
    )
    with_quotas = salted_join(
        offsets, quotas, ["source"], "inner", [LOCATOR], sample_from=sizes
    )
    n_sampled = aggregate(
        "spans", lit(0).cast("bigint"), lambda n, span: n + span["n_words"]
    )
    allocations = with_quotas.withColumn("spans", _compute_shard_spans(config)).select(
        LOCATOR, "size", "source_size", "target", n_sampled.alias("taken"), "spans"
    )
    return rows.join(allocations, LOCATOR)


def _compute_shard_spans(config: MixConfig) -> Column:
    """Intersect the document with each shard's block range, for every pass over its source."""
    size, source_size, block, ends = map(col, ("size", "source_size", "block", "ends"))
    first_block = pmod(xxhash64(lit(config.seed), "source"), ceil(source_size / block))
    base_offset = pmod(col("offset") - first_block * block, source_size)
    # Pass -1 covers the tail of the document that straddles the start of the first block.
    starts = transform(
        sequence(lit(-1), lit(config.max_repeats - 1)),
        lambda n: base_offset + n * source_size,
    )
    starts = F.filter(
        starts, lambda start: (start + size > 0) & (start < element_at(ends, -1))
    )

    def split_by_shard(start: Column) -> Column:
        def overlap(end: Column, shard: Column) -> Column:
            span_start = greatest(start, coalesce(get(ends, shard - 1), lit(0)))
            return struct(
                shard.alias("shard"),
                (span_start - start).alias("first_word"),
                (least(start + size, end) - span_start).alias("n_words"),
            )

        return F.filter(transform(ends, overlap), lambda span: span["n_words"] > 0)

    return when(size > 0, flatten(transform(starts, split_by_shard))).otherwise(array())


def _build_weight_table(docs: DataFrame, weights: Weights) -> DataFrame:
    if not isinstance(weights, DataFrame):
        weights = create_literal_df(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
    weight = greatest(F.max(col("weight").cast("double")), lit(0.0))
    return weights.groupBy(_null_safe_key(col("source"))).agg(weight.alias("weight"))


def _null_safe_key(source: Column) -> Column:
    """Wrap the source in a struct so that null sources match in joins."""
    return struct(source.cast("string").alias("name")).alias("source")
