"""Training, evaluation and scoring jobs for the segment classifier and the CLV regression.

A training job saves its model in a store that belongs to exactly the rows it was
fitted on.  Scoring and evaluation jobs load the latest model of their rows from
there and train only when there is none, so changed exports never meet an old model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import clusters, forecast, models, segments
from shoplens.operators.clv import person_partials
from shoplens.operators.rfm import person_orders
from shoplens.plans.clv_reports import all_orders_clv_table
from shoplens.plans.inputs import Exports
from shoplens.sources.catalog import current_load, finish_load
from shoplens.sources.checkpoints import materialize
from shoplens.sources.locations import new_run_name, run_folder, shared_root


def model_store(spark: SparkSession, kind: str, rows: DataFrame) -> str:
    """The folder of all models of one kind that were fitted on these rows."""
    digest = F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)"))
    count, total = rows.agg(F.count(F.lit(1)), digest).first()
    return f"{shared_root(spark)}/shoplens/models/{kind}/rows-{count}-{total}"


def segment_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segments.clv_segments(all_orders_clv_table(spark, data_dir))
    return models.label_codes(seg).select("customer_id", "clv_segment", "label_code")


def clv_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    clv = all_orders_clv_table(spark, data_dir, keep=False)
    return models.train_test_split(clv.select("customer_id"))


def _segment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    clv = all_orders_clv_table(spark, data_dir)
    rows = models.complete_rows(segments.with_segment(clv).drop("clv"), models.SEGMENT_FEATURES)
    return materialize(models.train_test_split(rows))


def _fit_segments(spark: SparkSession, rows: DataFrame, store: str) -> str:
    """Fits the forest on train rows; saves it with its predictions and quality on test rows."""
    model = models.fit_segment_classifier(rows.where(~F.col("is_test")))
    folder = f"{store}/{new_run_name()}"
    model.write().save(f"{folder}/model")
    tested = models.predict_segment(model, rows.where("is_test"))
    tested.select("customer_id", "clv_segment", "predicted_segment").write.parquet(f"{folder}/tested")
    confusion = materialize(models.confusion_matrix(spark.read.parquet(f"{folder}/tested")))
    confusion.write.parquet(f"{folder}/confusion_matrix")
    models.classification_report(confusion).write.parquet(f"{folder}/classification_report")
    finish_load(spark, store, folder)
    return folder


def _fitted_segments(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """All rows and the folder of the forest fitted on them, which is trained only when missing."""
    rows = _segment_rows(spark, data_dir)
    store = model_store(spark, "segment_classifier", rows)
    return rows, current_load(spark, store) or _fit_segments(spark, rows, store)


def segment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains and saves the forest; actual and predicted segment of every held-out customer."""
    rows = _segment_rows(spark, data_dir)
    folder = _fit_segments(spark, rows, model_store(spark, "segment_classifier", rows))
    return spark.read.parquet(f"{folder}/tested")


def segment_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    _, folder = _fitted_segments(spark, data_dir)
    return models.confusion_matrix(spark.read.parquet(f"{folder}/tested"))


def segment_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.classification_report(segment_confusion_matrix(spark, data_dir))


def segment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the saved forest and predicts a segment for every customer with complete features."""
    rows, folder = _fitted_segments(spark, data_dir)
    model = PipelineModel.load(f"{folder}/model")
    return models.predict_segment(model, rows).select("customer_id", "clv_segment", "predicted_segment")


def _regression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    clv = all_orders_clv_table(spark, data_dir)
    rows = models.complete_rows(clv, [*models.CLV_FEATURES, "clv"])
    return materialize(models.train_test_split(rows))


def _fit_regression(spark: SparkSession, rows: DataFrame, store: str) -> str:
    """Fits the regression on train rows; saves it with its predictions and quality on test rows."""
    model = models.fit_clv_regression(rows.where(~F.col("is_test")))
    folder = f"{store}/{new_run_name()}"
    model.write().save(f"{folder}/model")
    tested = models.predict_clv(model, rows.where("is_test"))
    tested.select("customer_id", "clv", "predicted_clv").write.parquet(f"{folder}/tested")
    models.regression_metrics(spark.read.parquet(f"{folder}/tested")).write.parquet(f"{folder}/metrics")
    finish_load(spark, store, folder)
    return folder


def train_clv_regression(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """All rows and the folder of a regression newly fitted on them."""
    rows = _regression_rows(spark, data_dir)
    return rows, _fit_regression(spark, rows, model_store(spark, "clv_regression", rows))


def _fitted_regression(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """All rows and the folder of the regression fitted on them, which is trained only when missing."""
    rows = _regression_rows(spark, data_dir)
    store = model_store(spark, "clv_regression", rows)
    return rows, current_load(spark, store) or _fit_regression(spark, rows, store)


def clv_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains and saves the regression; CLV and predicted CLV of every held-out customer."""
    _, folder = train_clv_regression(spark, data_dir)
    return spark.read.parquet(f"{folder}/tested")


def clv_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    _, folder = _fitted_regression(spark, data_dir)
    return models.regression_metrics(spark.read.parquet(f"{folder}/tested"))


def clv_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the saved regression and predicts CLV for every customer; predictions are stored."""
    rows, folder = _fitted_regression(spark, data_dir)
    model = PipelineModel.load(f"{folder}/model")
    scored = models.predict_clv(model, rows).select("customer_id", "clv", "predicted_clv")
    out = run_folder(spark, "clv_model_scoring")
    scored.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four groups of people by spending, order count and recency, for marketing; the model is saved."""
    ex = Exports(spark, data_dir)
    people = clusters.person_features(person_partials(ex.orders, ex.items, ex.customers))
    model = clusters.fit_clusters(people)
    if model is None:
        return people.select("customer_unique_id", "recency_days", F.lit(None).cast("int").alias("cluster"))
    model.write().save(f"{run_folder(spark, 'customer_clusters')}/model")
    return clusters.assign_clusters(people, model).select("customer_unique_id", "recency_days", "cluster")


def future_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each person was forecast to spend in the last 180 days of the export, and what they spent.

    The model is fitted on the orders before those days, saved and loaded back to predict.
    """
    ex = Exports(spark, data_dir)
    bought = materialize(person_orders(ex.orders, ex.items, ex.customers))
    latest = bought.agg(F.max("purchase_ts")).first()[0]
    columns = ["customer_unique_id", "actual_revenue", "predicted_revenue"]
    if latest is None:
        return spark.createDataFrame([], "customer_unique_id string, actual_revenue double, predicted_revenue double")
    cutoff = latest - forecast.HORIZON
    model = forecast.fit_forecast(bought, cutoff)
    if model is not None:
        folder = f"{run_folder(spark, 'future_revenue_forecast')}/model"
        model.write().save(folder)
        model = PipelineModel.load(folder)
    history = forecast.with_later_revenue(forecast.purchase_history(bought, cutoff), bought, cutoff, latest, "actual_revenue")
    return forecast.forecast(model, history).select(*columns)
