"""Activity models: Laplacian-corrected naive Bayes on fingerprint bits (Xia et al., 2004).

The method needs only counts, so all campaigns train in the same few aggregations, and it is robust
for early campaigns with few actives. Models are stored as a table with one row per campaign.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    sort_array,
    struct,
    var_pop,
    when,
)

from molspark.functions.fingerprints import FINGERPRINT_BITS, set_positions
from molspark.kernels import bits
from molspark.operators.joins import lookup_join
from molspark.operators.scan import Query, scan
from molspark.operators.search import filter_usable_compounds
from molspark.runtime import stage

# Sentinel bit added to every compound, so its count is the campaign's compound count.
_ALL_COMPOUNDS_BIT = -1
# Lower bound on the slope; preserves the ranking when a campaign's labels show no signal.
_MIN_SLOPE = 0.001
_MODELS_PER_BATCH = 64


def train_activity_models(labelled: DataFrame) -> DataFrame:
    """Fit a log-odds ``intercept`` and ``weights`` for ``bits`` per campaign with both classes.

    Summed bit weights rank well but are very overconfident because bits are correlated. They are
    calibrated using the separation between the two classes' leave-one-out scores.
    """
    bit = explode(array_append(set_positions("fingerprints"), _ALL_COMPOUNDS_BIT))
    features = labelled.select("campaign_id", "db_index", "active", bit.alias("bit"))
    n = col("n")
    actives = col("actives")
    prior = col("prior")
    campaign_hit_rate = F.max(when(col("bit") == _ALL_COMPOUNDS_BIT, actives / n))
    counts = stage(
        features.groupBy("campaign_id", "bit")
        .agg(count("*").alias("n"), count_if("active").alias("actives"))
        .withColumn("prior", campaign_hit_rate.over(Window.partitionBy("campaign_id")))
        .where((prior > 0) & (prior < 1))
    )

    loo_weight = log((actives - col("active").cast("int") + 1) / ((n - 1) * prior + 1))
    scores = (
        lookup_join(features, counts, ["campaign_id", "bit"])
        .groupBy("campaign_id", "db_index", "active")
        .agg(
            F.sum(
                when(col("bit") != _ALL_COMPOUNDS_BIT, loo_weight).otherwise(0)
            ).alias("score")
        )
    )
    weight = col("slope") * log((actives + 1) / (n * prior + 1))
    entry = when(
        col("bit") != _ALL_COMPOUNDS_BIT, struct("bit", weight.alias("weight"))
    )
    return (
        counts.frame.join(_calibrate(scores), "campaign_id")
        .groupBy("campaign_id", "intercept")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select("campaign_id", "intercept", "entries.bit", "entries.weight")
        .toDF("campaign_id", "intercept", "bits", "weights")
    )


def predict_activity(compounds: DataFrame, models: DataFrame) -> DataFrame:
    """Predict the activity ``probability`` of each usable compound under each campaign's model."""

    def predict_block(block: pa.RecordBatch, model_block: list[Query]):
        matrix = bits.as_matrix(block["fingerprints"])
        for start in range(0, len(model_block), _MODELS_PER_BATCH):
            model_batch = model_block[start : start + _MODELS_PER_BATCH]
            weights = np.zeros((FINGERPRINT_BITS, len(model_batch)))
            for model_idx, model in enumerate(model_batch):
                weights[model["bits"], model_idx] = model["weights"]
            for model, score in zip(
                model_batch, bits.reduce_over_bits(matrix, weights).T
            ):
                yield {
                    "campaign_id": model["campaign_id"],
                    "db_index": block["db_index"],
                    "probability": np.exp(
                        -np.logaddexp(0, -(score + model["intercept"]))
                    ),
                }

    vectors = filter_usable_compounds(compounds).select("db_index", "fingerprints")
    return scan(
        vectors,
        models,
        predict_block,
        "campaign_id bigint, db_index bigint, probability double",
    )


def _calibrate(scores: DataFrame) -> DataFrame:
    """Fit a linear map from score to log odds, assuming Gaussian classes with equal variance."""
    active, score = col("active"), col("score")
    active_score = when(active, score)
    inactive_score = when(~active, score)
    prior = avg(active.cast("int"))
    variance = prior * var_pop(active_score) + (1 - prior) * var_pop(inactive_score)
    # Add 1 to the variance to avoid overconfidence in campaigns with very few compounds.
    slope = greatest(
        (avg(active_score) - avg(inactive_score)) / (variance + 1), lit(_MIN_SLOPE)
    )
    midpoint = (avg(active_score) + avg(inactive_score)) / 2
    intercept = log(prior / (1 - prior)) - slope * midpoint
    return scores.groupBy("campaign_id").agg(
        slope.alias("slope"), intercept.alias("intercept")
    )
