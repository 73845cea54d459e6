"""Match stored compounds to vendor listings by exact id and SMILES."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from molspark.operators.joins import salted_join

_LISTING_KEY = ["id", "smiles"]


def filter_by_properties(
    compounds: DataFrame,
    library: DataFrame,
    max_weight: float = 500,
    max_logp: float = 5,
) -> DataFrame:
    """Keep compounds with any listing whose molecular weight and logP are valid and in range."""
    weight_in_range = (col("mw") > 0) & (col("mw") <= max_weight)
    logp_in_range = (col("logp") > float("-inf")) & (col("logp") <= max_logp)
    matching_keys = (
        library.where(weight_in_range & logp_in_range)
        .select(_LISTING_KEY)
        .dropna()
        .distinct()
    )
    return salted_join(compounds, matching_keys, _LISTING_KEY, "left_semi").select(
        compounds.columns
    )


def series_members(compounds: DataFrame, library: DataFrame) -> DataFrame:
    """Return one row per compound for each ``series`` it is listed in."""
    return salted_join(
        compounds,
        library.select(*_LISTING_KEY, "series").dropna().distinct(),
        _LISTING_KEY,
    )
