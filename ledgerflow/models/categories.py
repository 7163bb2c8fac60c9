"""Spending category classifier trained on staff-labelled transactions."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import text
from ledgerflow.operators.frames import most_frequent
from ledgerflow.operators.ledger import deposited, turnover
from ledgerflow.scratch import materialize, materialize_with_count, scratch_scope
from ledgerflow.sinks import Table

_INPUT_COLUMNS = (
    "account_number",
    "transaction_details",
    "withdrawal_amount",
    "deposit_amount",
)

# IDs are random hex strings, so these suffixes hold out 3/16 of the labelled rows for testing.
_TEST_ID_SUFFIXES = ("0", "1", "2")


def learn_categories(
    ledger: DataFrame, labels: DataFrame, model_path: str, model_log: Table
) -> DataFrame:
    """Train on the labels, save the model, append its test accuracy to `model_log`, and categorize every row.

    Each row's `split` is `train`, `test` or `unlabelled`. Predictions are null if there are no training rows.
    """
    resolved_df = materialize(resolve_labels(labels))
    with scratch_scope():
        labelled_df = ledger.select("transaction_id", *_INPUT_COLUMNS).join(
            resolved_df, "transaction_id"
        )
        labelled_df, train_count = materialize_with_count(
            labelled_df, F.col("split") == "train"
        )
        model = train(labelled_df) if train_count else None
        if model:
            model.save(model_path)
            model_log.append(
                held_out_accuracy(labelled_df, model).select(
                    F.lit(model_path).alias("model_path"), "*"
                )
            )
    predictions_df = predict(ledger, model).select("transaction_id", "predicted")
    joined_df = predictions_df.join(resolved_df, "transaction_id", "left").fillna(
        {"split": "unlabelled"}
    )
    return joined_df.select("transaction_id", "split", "label", "predicted")


def assign_categories(ledger: DataFrame, model_path: str) -> DataFrame:
    """Load a saved model and add its `predicted` category to new ledger rows."""
    return predict(ledger, PipelineModel.load(model_path))


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Use each transaction's most frequent category as its `label` and assign it to the train or test `split`."""
    counts_df = (
        labels.dropna(subset=["category"]).groupBy("transaction_id", "category").count()
    )
    resolved_df = counts_df.groupBy("transaction_id").agg(
        most_frequent("category", F.col("count")).alias("label")
    )
    split = F.when(
        F.substring("transaction_id", -1, 1).isin(*_TEST_ID_SUFFIXES), "test"
    ).otherwise("train")
    return resolved_df.select("transaction_id", split.alias("split"), "label")


def train(
    labelled_df: DataFrame, num_features: int = 1 << 15, smoothing: float = 0.01
) -> PipelineModel:
    """Fit naive Bayes on the train split in a single aggregation. Requires at least one training row."""
    train_df = _with_tokens(labelled_df.filter(F.col("split") == "train"))
    label_indexer = StringIndexer(
        inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
    ).fit(train_df)
    stages = [
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        NaiveBayes(
            labelCol="class",
            smoothing=smoothing,
            probabilityCol="",
            rawPredictionCol="",
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def predict(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the `predicted` category to ledger rows; null if there is no model."""
    if model is None:
        return df.withColumn("predicted", F.lit(None).cast("string"))
    return model.transform(_with_tokens(df)).select(*df.columns, "predicted")


def held_out_accuracy(labelled_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Return one row with the `test_rows` count and test `accuracy`, which is null if the test split is empty."""
    predictions_df = predict(labelled_df.filter(F.col("split") == "test"), model)
    is_correct = (F.col("predicted") == F.col("label")).cast("double")
    return predictions_df.agg(
        F.count("*").alias("test_rows"), F.avg(is_correct).alias("accuracy")
    )


def _with_tokens(df: DataFrame) -> DataFrame:
    """Add feature tokens built from each transaction's narration, payee, channel, amount bucket and account."""
    words = F.col("words")
    amount_bucket = F.floor(F.log1p(turnover().cast("double")) * 1.5).cast("string")
    transaction_type = F.concat_ws(
        " ", F.get(words, 0), F.when(deposited() > 0, "in").otherwise("out")
    )

    def build_token(name: str, *parts: Column) -> Column:
        return F.concat_ws(" ", F.lit(f"{name}:"), *parts)

    feature_tokens = F.array(
        build_token("kind", transaction_type),
        build_token("size", transaction_type, amount_bucket),
        build_token("payee", F.slice(words, 1, 2)),
        build_token("payee", F.slice(words, 1, 3)),
        build_token("trade", transaction_type, F.get(words, 2)),
        build_token("habit", transaction_type, F.col("account_number")),
    )
    narration = F.coalesce(text.narration(F.col("transaction_details")), F.lit(""))
    tokens = F.concat(feature_tokens, F.array_distinct(words))
    return df.withColumn("words", F.split(narration, " ")).withColumn("tokens", tokens)
