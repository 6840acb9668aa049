"""What the model reports keep: saved models and remembered studies."""

from types import SimpleNamespace

from pyspark.ml.classification import GBTClassificationModel

from refillwise.models import boosting
from refillwise.plans import modeling


def test_default_model_is_saved(spark, tmp_path):
    rows = spark.createDataFrame([(x, int(x > 3)) for x in range(8)], "x int, active_flag int")
    model = boosting.classifier(maxIter=1).fit(boosting.assemble(rows, ["x"]))
    study = SimpleNamespace(spark=spark, out_dir=str(tmp_path), splits_path=f"{tmp_path}/splits",
                            fit=lambda: SimpleNamespace(model=model))
    fitted = modeling.default_fit(study)
    assert modeling.default_fit(study) is fitted
    saved = GBTClassificationModel.load(f"{tmp_path}/default_model")
    assert saved.toDebugString == model.toDebugString.replace(model.uid, saved.uid)


def test_changed_tables_are_studied_anew(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(modeling.RefillFrames, "load", lambda *_: None)
    monkeypatch.setattr(modeling, "ActivityStudy", lambda *_: object())
    for name in ("order_lines", "articles", "molecules"):
        spark.range(3).write.parquet(f"{tmp_path}/{name}.parquet")
    first = modeling.study(spark, str(tmp_path))
    assert modeling.study(spark, str(tmp_path)) is first
    spark.range(1).write.mode("append").parquet(f"{tmp_path}/order_lines.parquet")
    assert modeling.study(spark, str(tmp_path)) is not first


def counted(rows, seen):
    """The rows, added to ``seen`` whenever they are worked out."""
    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch
    return rows.mapInPandas(count, rows.schema)


def test_margins_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)
    margins = spark.range(20).selectExpr("id % 2 AS round", "id % 3 % 2 AS active_flag", "id - 9.5D AS margin")
    rows = modeling.round_metrics(counted(margins, seen), "active_flag", ["round"]).collect()
    assert len(rows) == 2 and seen.value == 20


def test_both_split_metrics_come_from_one_scoring(spark):
    seen = spark.sparkContext.accumulator(0)
    table = spark.range(20).selectExpr("IF(id < 10, 'validation', 'test') AS split",
                                       "id % 2 AS active_flag", "id % 2 - 0.5D AS margin")
    fitted = SimpleNamespace(margins_frame=lambda rows, keys: counted(rows.select(*keys, "margin"), seen))
    rows = modeling.split_metrics(SimpleNamespace(table=table, label="active_flag"), fitted).collect()
    assert {tuple(r) for r in rows} == {(s, m, 1.0) for s in ("validation", "test") for m in ("accuracy", "roc_auc")}
    assert seen.value == 20


def test_a_fit_reads_few_partitions(spark):
    rows = spark.range(0, 1000, 1, 100)
    few = boosting.for_fitting(rows)
    assert few.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert few.count() == 1000
