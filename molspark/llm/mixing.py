"""Mix data sources to target weights using capped water-filling.

A word budget is allocated in proportion to the source weights. Each source is capped at
``max_epochs``, and the excess is redistributed by weight until no source exceeds its cap. Every
document is then repeated once per full epoch of its source, and a seeded sample covers the
remaining fractional epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    least,
    lit,
    nanvl,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from molspark.functions.batches import prevent_filter_pushdown
from molspark.llm.frames import Annotator, document_key, text_or_empty
from molspark.llm.text import WORD_PATTERN, word_count
from molspark.operators.ordering import number_rows
from molspark.runtime import materialize

# Each source's documents are hashed into this many buckets, which are sampled whole. Planning needs
# only one sum per bucket regardless of source size, and misses the target by less than one bucket.
N_SAMPLING_BUCKETS = 4096
# Resample up to _REDRAWS times while the relative shortfall from the target exceeds _TOLERANCE.
_TOLERANCE, _REDRAWS = 0.001, 32
_SAMPLE_TYPE = "struct<room:bigint,first_lot:int,n_leading:int,later:array<int>>"


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, repeating ``cycle`` over sorted sources (nulls last)."""
    sources = materialize(docs.select("source").distinct())
    ranked = number_rows(sources, [asc_nulls_last("source")], "rank")
    weight = lit([float(value) for value in cycle])[
        (col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` in words, its ``source_size`` and ``target``, and its ``copies``.

    ``weights`` has ``source`` and ``weight`` columns. The budget is ``budget_share`` times the
    total word count. Null is treated as a regular source. Sources without a positive weight get no
    budget, multiple weights for one source are summed, and budget that exceeds all caps is left
    unallocated. Duplicate rows are each counted and assigned copies. Texts with no words have size
    0 and no copies.
    """
    annotator, result_columns = _build_mix_plan(
        docs, weights, budget_share, max_epochs, seed
    )
    return annotator.finish(**result_columns)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its ``copies`` from ``plan_mix``, adding a one-based ``epoch``."""
    annotator, result_columns = _build_mix_plan(
        docs, weights, budget_share, max_epochs, seed
    )
    epochs = when(
        result_columns["copies"] > 0, sequence(lit(1), result_columns["copies"])
    )
    return annotator.finish(epoch=annotator.compute(explode(epochs)))


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: float,
    seed: int,
) -> tuple[Annotator, dict[str, Column]]:
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    # Null join keys never match, so map the null source to a sentinel that cannot collide.
    source_key = coalesce(concat(lit("+"), col("source").cast("string")), lit(""))
    bucket = pmod(xxhash64(lit(seed), *document_key()), lit(N_SAMPLING_BUCKETS)).cast(
        "int"
    )
    size = word_count("text")

    buckets = docs.groupBy(source_key.alias("key"), bucket.alias("lot")).agg(
        F.sum(size).alias("words")
    )
    source_stats = buckets.groupBy("key").agg(
        F.sum("words").alias("size"),
        sort_array(collect_list(struct("lot", "words"))).alias("lots"),
    )
    positive_weights = weights.where(nanvl(col("weight").cast("double"), lit(0.0)) > 0)
    source_weights = positive_weights.groupBy(source_key.alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        source_stats.join(source_weights, "key", "left").fillna({"weight": 0.0})
    )

    words_per_weight = _solve_words_per_weight(sources, budget_share, max_epochs)
    annotator = Annotator(docs)
    plans = _build_sampling_plans(
        sources, least(col("size") * max_epochs, col("weight") * words_per_weight)
    )
    source_size, target, epochs, start_bucket, n_leading, extra_buckets = (
        annotator.look_up([source_key], plans)
    )
    bucket_offset = annotator.compute(pmod(bucket - start_bucket, N_SAMPLING_BUCKETS))
    is_sampled = (bucket_offset < n_leading) | array_contains(
        extra_buckets, bucket_offset
    )
    copies = when(
        text_or_empty().rlike(WORD_PATTERN), epochs + is_sampled.cast("int")
    ).otherwise(0)
    return annotator, {
        "size": size,
        "source_size": source_size,
        "target": target,
        "copies": copies,
    }


def _solve_words_per_weight(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> float:
    """Compute the words allocated per unit of weight to sources below their cap."""
    cap = col("size") * float(max_epochs)
    weight = col("weight")
    words_per_weight, n_clamped = 0.0, None
    while True:
        is_clamped = (weight > 0) & (cap <= weight * words_per_weight)
        totals = sources.agg(
            F.sum("size").alias("words"),
            count_if(is_clamped).alias("n_clamped"),
            F.sum(when(is_clamped, cap).otherwise(0.0)).alias("spent"),
            F.sum(when(~is_clamped, weight)).alias("open_weight"),
        ).first()
        if totals.n_clamped == n_clamped or not totals.open_weight:
            return words_per_weight
        n_clamped = totals.n_clamped
        words_per_weight = max(
            words_per_weight,
            (budget_share * totals.words - totals.spent) / totals.open_weight,
        )


def _build_sampling_plans(sources: DataFrame, target: Column) -> DataFrame:
    """Compute each source's full epochs and the bucket sample that covers the rest of its target.

    A large bucket that is reached too late to fit can leave a shortfall the other buckets cannot
    cover. Sampling is then retried starting from each of the largest buckets, and the sample
    closest to the target is kept.
    """
    epochs = zeroifnull(floor(try_divide("target", "size"))).cast("int")
    plans = sources.withColumn("target", target.cast("double")).withColumn(
        "epochs", epochs
    )
    remaining_words = floor("target") - col("epochs") * col("size")

    def resample_if_needed(best: Column, start_bucket: Column) -> Column:
        within_tolerance = best["room"] <= _TOLERANCE * col("target")
        return when(within_tolerance, best).otherwise(
            least(best, _sample_buckets(remaining_words, start_bucket))
        )

    buckets_by_size = sort_array(arrays_zip("lots.words", "lots.lot"), asc=False)["lot"]
    sample = aggregate(
        F.slice(buckets_by_size, 1, _REDRAWS),
        _sample_buckets(remaining_words, lit(0)),
        resample_if_needed,
    )
    plans = plans.withColumn("sample", prevent_filter_pushdown(sample))
    return plans.select("key", "size", "target", "epochs", "sample.*").drop("room")


def _sample_buckets(word_budget: Column, start_bucket: Column) -> Column:
    """Greedily select buckets that fit ``word_budget`` in one circular scan from ``start_bucket``.

    The selection is encoded as offsets from ``start_bucket``: every offset below ``n_leading``,
    plus those listed in ``later``.
    """

    def reindex_bucket(bucket: Column) -> Column:
        return bucket.withField(
            "lot", pmod(bucket["lot"] - start_bucket, N_SAMPLING_BUCKETS)
        )

    def add_if_fits(sample: Column, bucket: Column) -> Column:
        is_contiguous = sample["n_leading"] == N_SAMPLING_BUCKETS
        extra_buckets = when(is_contiguous | (bucket["words"] == 0), sample["later"])
        extra_buckets = extra_buckets.otherwise(
            array_append(sample["later"], bucket["lot"])
        )
        if_selected = sample.withField(
            "room", sample["room"] - bucket["words"]
        ).withField("later", extra_buckets)
        if_skipped = sample.withField(
            "n_leading", least(sample["n_leading"], bucket["lot"])
        )
        return when(bucket["words"] <= sample["room"], if_selected).otherwise(
            if_skipped
        )

    initial_sample = struct(
        word_budget, start_bucket, lit(N_SAMPLING_BUCKETS), array()
    ).cast(_SAMPLE_TYPE)
    return aggregate(
        sort_array(transform("lots", reindex_bucket)), initial_sample, add_if_fits
    )
