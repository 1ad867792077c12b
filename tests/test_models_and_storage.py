import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shoplens.operators import models
from shoplens.plans import model_jobs, storage_jobs
from shoplens.sources import catalog


def test_confusion_and_report_on_a_small_case(spark):
    actual = ["0", "0", "0", "1", "1", "2"]
    pred = ["0", "0", "1", "1", "1", "0"]
    df = spark.createDataFrame(list(zip(actual, pred)), "clv_segment string, predicted_segment string")
    cm = {(r.actual, r.predicted): r.row_count for r in models.confusion_matrix(df).collect()}
    assert [[cm[(a, p)] for p in "012"] for a in "012"] == [[2, 1, 0], [0, 2, 0], [1, 0, 0]]
    rep = {r.label: r for r in models.classification_report(models.confusion_matrix(df)).collect()}
    assert rep["0"].precision == pytest.approx(2 / 3) and rep["1"].recall == 1.0 and rep["2"].f1 == 0.0
    assert rep["accuracy"].f1 == pytest.approx(2 / 3) and rep["accuracy"].support == 6
    assert rep["macro avg"].f1 == pytest.approx(22 / 45)
    assert rep["weighted avg"].f1 == pytest.approx(0.6)


def test_regression_metrics_small_case(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0), (4.0, 4.0)], "clv double, predicted_clv double")
    row = models.regression_metrics(df).first()
    assert (row.test_rows, row.mse, row.r2) == (4, 0.25, pytest.approx(0.8))
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "clv double, predicted_clv double")
    assert models.regression_metrics(const).first().r2 == 1.0


def test_label_codes_are_alphabetical(spark):
    df = spark.createDataFrame([("a", "Medium CLV"), ("b", "High CLV"), ("c", "Low CLV")], "customer_id string, clv_segment string")
    codes = {r.clv_segment: r.label_code for r in models.label_codes(df).collect()}
    assert codes == {"High CLV": 0, "Low CLV": 1, "Medium CLV": 2}


def test_regression_matches_exact_least_squares_and_reloads(spark, sf001):
    rows, folder = model_jobs.train_clv_regression(spark, sf001)
    model = PipelineModel.load(f"{folder}/model")
    pdf = rows.toPandas()
    train, test = pdf[~pdf.is_test], pdf[pdf.is_test]
    feats = [c for c in models.CLV_FEATURES if train[c].min() != train[c].max()]
    X = np.column_stack([np.ones(len(train))] + [train[c] for c in feats])
    beta = np.linalg.lstsq(X, train.clv.values, rcond=None)[0]
    Xt = np.column_stack([np.ones(len(test))] + [test[c] for c in feats])
    exact = np.mean((test.clv.values - Xt @ beta) ** 2)
    ours = models.regression_metrics(models.predict_clv(model, rows.where("is_test"))).first().mse
    assert ours == pytest.approx(exact, rel=0.01)
    tested = spark.read.parquet(f"{folder}/tested").select("customer_id", F.col("predicted_clv").alias("p2"))
    both = models.predict_clv(model, rows).join(tested, "customer_id")
    assert both.count() == len(test)
    assert both.where(F.abs(F.col("predicted_clv") - F.col("p2")) > 1e-6 * F.abs(F.col("p2")) + 1e-9).count() == 0


def test_scoring_and_reports_load_the_trained_models(spark, sf001, monkeypatch):
    tested = model_jobs.segment_classifier(spark, sf001)
    model_jobs.clv_regression(spark, sf001)

    def no_training(rows):
        raise AssertionError("trained again")

    monkeypatch.setattr(models, "fit_segment_classifier", no_training)
    monkeypatch.setattr(models, "fit_clv_regression", no_training)
    scored = model_jobs.segment_scoring(spark, sf001)
    assert tested.join(scored, tested.columns, "left_anti").count() == 0
    counts = model_jobs.segment_confusion_matrix(spark, sf001).agg(F.sum("row_count")).first()[0]
    assert counts == tested.count()
    report = {r.label: r.support for r in model_jobs.segment_classification_report(spark, sf001).collect()}
    assert report["accuracy"] == tested.count()
    assert model_jobs.clv_regression_metrics(spark, sf001).first().test_rows > 0
    assert model_jobs.clv_model_scoring(spark, sf001).count() > 0


def test_segment_classifier_accuracy_on_held_out_rows(spark, data_root):
    tested = model_jobs.segment_classifier(spark, f"{data_root}/sf0.01")
    acc = tested.agg(F.avg((F.col("clv_segment") == F.col("predicted_segment")).cast("double"))).first()[0]
    assert acc >= 0.85


def test_load_tables_once_loads_all_or_nothing(spark, sf001):
    first = {r.table_name: r for r in storage_jobs.load_tables_once(spark, sf001).collect()}
    second = {r.table_name: r for r in storage_jobs.load_tables_once(spark, sf001).collect()}
    assert set(first) == {"orders", "order_items", "customers"}
    assert len({r.loaded for r in first.values()}) == 1
    for name, r in second.items():
        assert r.loaded is False
        assert r.rows_before == r.rows_after == first[name].rows_after
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet").count()
    assert second["orders"].rows_after == orders


def test_a_load_that_stops_midway_is_done_again_whole(spark, sf001, tmp_path, monkeypatch):
    # A folder of part files for each table, as large exports arrive.
    for name in ("shop_orders", "order_items", "customers"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    written, cast = [], catalog.replace_tables

    def stop_after_the_first(spark, store, tables, schemas):
        first = next(iter(tables))
        tables[first].write.parquet(f"{store}/unfinished/{first}")
        written.append(first)
        raise RuntimeError("stopped")

    monkeypatch.setattr(catalog, "replace_tables", stop_after_the_first)
    with pytest.raises(RuntimeError):
        storage_jobs.load_tables_once(spark, str(tmp_path))
    monkeypatch.setattr(catalog, "replace_tables", cast)
    rows = storage_jobs.load_tables_once(spark, str(tmp_path)).collect()
    assert written and all(r.loaded and r.rows_before == 0 < r.rows_after for r in rows)
    assert storage_jobs.clv_delivered(spark, str(tmp_path)).count() > 0
    lines = storage_jobs.replace_stored_tables(spark, str(tmp_path))
    assert lines.count() == spark.read.parquet(f"{sf001}/order_items.parquet").count()
    database = storage_jobs.stored_database(spark, str(tmp_path))
    assert spark.table(f"{database}.order_items").count() == lines.count()


def test_catalog_tables_of_two_loads_are_never_mixed(spark, tmp_path, monkeypatch):
    """Reads the catalog's tables after every step of a second load that stops once on its way."""
    sizes = dict.fromkeys(storage_jobs.STORED_TABLES, 1)

    def export(n):
        for source, schema in storage_jobs.STORED_TABLES.values():
            spark.createDataFrame([(None,) * len(schema)] * n, schema).write.mode("overwrite").parquet(f"{tmp_path}/{source}.parquet")

    def read():
        database = storage_jobs.stored_database(spark, str(tmp_path))
        return {t: spark.table(f"{database}.{t}").count() for t in sizes}

    assert read() == dict.fromkeys(sizes, 0)
    export(1)
    storage_jobs.load_tables_once(spark, str(tmp_path))
    assert read() == sizes
    seen, cast, finish = [], catalog.new_run_name, catalog.finish_load

    def stop(*args):
        raise KeyboardInterrupt

    export(2)
    monkeypatch.setattr(catalog, "new_run_name", lambda: seen.append(read()) or cast())
    monkeypatch.setattr(catalog, "finish_load", stop)
    with pytest.raises(KeyboardInterrupt):
        storage_jobs.replace_stored_tables(spark, str(tmp_path))
    assert read() == sizes and seen == [sizes]
    monkeypatch.setattr(catalog, "finish_load", lambda *args: seen.append(read()) or finish(*args))
    storage_jobs.replace_stored_tables(spark, str(tmp_path))
    assert read() == dict.fromkeys(sizes, 2) and seen == [sizes] * 3
