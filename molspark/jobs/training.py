"""Jobs that train and save a model, evaluate it on held-out data and score the library."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from molspark.functions.structures import atom_features
from molspark.models.activity import predict_activity, train_activity_models
from molspark.models.fitting import role
from molspark.models.lipophilicity import MAX_LOGP, train_logp_model
from molspark.operators.assays import label_compounds, roc_auc
from molspark.runtime import materialize, ensure_parallelism
from molspark.sources.tables import write_table

_AUC_DECIMALS = 5


def model_activity(
    compounds: DataFrame, assay_results: DataFrame, output_dir: str
) -> DataFrame:
    """Write the ``models`` and ``test_auc`` tables; return each compound's role and probability."""
    has_label = col("active").isNotNull()
    labelled_df = materialize(label_compounds(compounds, assay_results))
    train_df = ensure_parallelism(
        labelled_df.where(role(has_label, "db_index") == "train")
    )
    models = write_table(train_activity_models(train_df), f"{output_dir}/models")

    labels = labelled_df.drop("fingerprints")
    join_keys = ["campaign_id", "db_index"]
    predictions = predict_activity(compounds, models).join(labels, join_keys, "left")
    predictions = materialize(
        predictions.withColumn("role", role(has_label, "db_index"))
    )
    test_df = predictions.where(col("role") == "test")
    metrics = roc_auc(
        test_df.withColumn("score", F.round("probability", _AUC_DECIMALS))
    )
    write_table(metrics, f"{output_dir}/test_auc")
    return predictions.select(*join_keys, "role", "probability")


def model_logp(library: DataFrame, output_dir: str) -> DataFrame:
    """Write ``model.npz`` and the ``test_error`` table; return each valid record's prediction."""
    has_label = col("logp").between(-MAX_LOGP, MAX_LOGP)
    derived_cols = {
        "role": role(has_label, "line_no"),
        "features": atom_features("smiles"),
    }
    examples = materialize(
        library.withColumns(derived_cols).select("line_no", "logp", *derived_cols)
    )
    examples = examples.where(col("features").isNotNull())
    model = train_logp_model(examples.where(col("role") == "train"))
    model.save(library.sparkSession, f"{output_dir}/model.npz")

    predictions = examples.withColumn("predicted_logp", model.predict("features"))
    abs_error = F.abs(col("predicted_logp") - col("logp"))
    metrics = predictions.where(col("role") == "test").agg(
        count("*").alias("n_test"),
        percentile_approx(abs_error, 0.5).alias("median_absolute_error"),
    )
    write_table(metrics, f"{output_dir}/test_error")
    return predictions.select("line_no", "role", "predicted_logp")
