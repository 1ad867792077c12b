"""Models over the CLV table: a segment classifier and a CLV regression, with their evaluation.

Both are ``pyspark.ml`` pipelines, so training reads the data where it lies:
the forest grows its trees from distributed split statistics, and least
squares builds the small normal-equation matrix with one aggregation and
solves it on the driver.  Evaluation is plain aggregation over predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.split import SPLIT_SEED, TEST_PERCENT, is_test_row

SEGMENT_FEATURES = ["order_count", "avg_order_value", "active_years", "purchase_frequency_per_year"]
CLV_FEATURES = ["total_revenue", *SEGMENT_FEATURES]


def train_test_split(df: DataFrame, key: str = "customer_id", seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Adds ``is_test`` from a hash of the key: repeatable and independent of partitioning."""
    return df.withColumn("is_test", is_test_row(key, seed, test_percent))


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.dropna(subset=cols)


def label_codes(df: DataFrame, col: str = "clv_segment", output: str = "label_code") -> DataFrame:
    """Numbers the distinct labels present in alphabetical (code point) order from 0."""
    indexer = StringIndexer(inputCol=col, outputCol="_code", stringOrderType="alphabetAsc").fit(df)
    return indexer.transform(df).withColumn(output, F.col("_code").cast("int")).drop("_code")


def fit_segment_classifier(
    train: DataFrame,
    features: list[str] = SEGMENT_FEATURES,
    label: str = "clv_segment",
    num_trees: int = 100,
    max_depth: int = 10,
    max_bins: int = 64,
    seed: int = SPLIT_SEED,
) -> PipelineModel:
    """Random forest predicting the segment label; the fitted pipeline outputs ``predicted_segment``.

    Trees are depth-bounded and use binned splits (``max_bins`` candidate
    thresholds per feature), which is what lets them train on partitioned data.
    """
    indexer = StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc").fit(train)
    forest = RandomForestClassifier(
        labelCol="_label",
        featuresCol="_features",
        predictionCol="_prediction",
        probabilityCol="_probability",
        rawPredictionCol="_raw",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    stages = [
        indexer,
        VectorAssembler(inputCols=features, outputCol="_features"),
        forest,
        IndexToString(inputCol="_prediction", outputCol="predicted_segment", labels=indexer.labels),
    ]
    return Pipeline(stages=stages).fit(train)


def predict_segment(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``predicted_segment``; rows keep their other columns."""
    out = model.transform(df)
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def varying_features(train: DataFrame, features: list[str]) -> list[str]:
    """Features whose minimum differs from their maximum on ``train`` (one aggregation)."""
    row = train.agg(*[(F.min(c) != F.max(c)).alias(c) for c in features]).first()
    return [c for c in features if row is not None and row[c]]


def fit_clv_regression(train: DataFrame, features: list[str] = CLV_FEATURES, label: str = "clv") -> PipelineModel:
    """Ordinary least squares with an intercept and no penalty, on the features that vary.

    A feature constant on the training rows is left out of the fit, which is
    the same as giving it a coefficient of 0.
    """
    used = varying_features(train, features) or features[:1]
    lr = LinearRegression(
        featuresCol="_features",
        labelCol=label,
        predictionCol="predicted_clv",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        solver="normal",
    )
    return Pipeline(stages=[VectorAssembler(inputCols=used, outputCol="_features"), lr]).fit(train)


def predict_clv(model: PipelineModel, df: DataFrame) -> DataFrame:
    out = model.transform(df)
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def confusion_matrix(df: DataFrame, actual: str = "clv_segment", predicted: str = "predicted_segment") -> DataFrame:
    """Counts of actual against predicted label over every pair of labels seen, zero cells included.

    The label grid holds at most (distinct labels)^2 rows and is built from the
    distinct labels, then joined to the pair counts.
    """
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    labels = counts.select(F.col("actual").alias("l")).union(counts.select(F.col("predicted").alias("l"))).distinct()
    # At most one row per class on each side, so the label grid is tiny and broadcast.
    grid = labels.select(F.col("l").alias("actual")).crossJoin(F.broadcast(labels.select(F.col("l").alias("predicted"))))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("row_count", F.lit(0)).alias("row_count")
    )


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-label precision, recall, F1 and support, then accuracy, macro and weighted averages.

    An undefined ratio is 0.  Works on the small confusion table only.
    """
    per_label = (
        confusion.groupBy("actual")
        .agg(F.sum("row_count").alias("support"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("row_count"))).alias("tp"))
        .join(
            confusion.groupBy("predicted").agg(F.sum("row_count").alias("predicted_count")),
            F.col("actual") == F.col("predicted"),
        )
        .select(
            F.col("actual").alias("label"),
            F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted_count")), F.lit(0.0)).alias("precision"),
            F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0)).alias("recall"),
            "support",
            "tp",
        )
    )
    per_label = per_label.withColumn(
        "f1",
        F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)),
    )
    totals = per_label.agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"),
    )
    extra = totals.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("accuracy").alias("label"),
                    F.lit(None).cast("double").alias("precision"),
                    F.lit(None).cast("double").alias("recall"),
                    F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("n")), F.lit(0.0)).alias("f1"),
                    F.col("n").alias("support"),
                ),
                _report_row("macro avg", "mp", "mr", "mf"),
                _report_row("weighted avg", "wp", "wr", "wf"),
            )
        )
    )
    return per_label.select("label", "precision", "recall", "f1", "support").unionByName(extra)


def _report_row(label: str, precision: str, recall: str, f1: str):
    return F.struct(
        F.lit(label).alias("label"),
        F.col(precision).alias("precision"),
        F.col(recall).alias("recall"),
        F.col(f1).alias("f1"),
        F.col("n").alias("support"),
    )


def regression_metrics(df: DataFrame, label: str = "clv", prediction: str = "predicted_clv") -> DataFrame:
    """Row count, mean squared error and R squared (1 for a perfect fit of a constant target, else 0)."""
    agg = df.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.pow(F.col(label) - F.col(prediction), 2)).alias("mse"),
        F.var_pop(label).alias("_var"),
    )
    r2 = F.when(F.col("_var") == 0, F.when(F.col("mse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        1 - F.try_divide(F.col("mse"), F.col("_var"))
    )
    return agg.select("test_rows", "mse", r2.alias("r2"))
