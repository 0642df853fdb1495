"""Model training helpers on MLlib: splits, features, clustering, metrics and persistence.

Training data stays distributed; only fitted parameters and scalar metrics
come back to the Spark driver, and those are small by construction (one row
per model, class or cluster). Splits are keyed on a seeded hash of row keys,
so the same rows land in the same side whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import (BinaryClassificationEvaluator, ClusteringEvaluator,
                                   MulticlassClassificationEvaluator)
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessera.operators.core import global_rank

SEED = 42


def hash_fraction(cols: Sequence[str], seed: int = SEED) -> F.Column:
    """A uniform value in [0, 1) from a seeded hash of ``cols``."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols], F.lit(seed)), F.lit(1 << 40)).cast("double") / float(1 << 40)


def split_train_test(df: DataFrame, keys: Sequence[str], test: float = 0.2, seed: int = SEED,
                     stratify: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Repeatable train/test split keyed on a seeded hash of ``keys``.

    Every row is placed by its own hash, so a plain split needs no shuffle.
    With ``stratify`` the rows are ranked by class and hash, and the first ones of
    each class are tested: ``test`` times its size, rounded.
    """
    h = df.withColumn("_h", hash_fraction(keys, seed))
    if stratify is None:
        return h.where(F.col("_h") >= test).drop("_h"), h.where(F.col("_h") < test).drop("_h")
    ranked = global_rank(h, [F.col(stratify), F.col("_h"), *[F.col(k) for k in keys]], "_rank")
    spans = ranked.groupBy(F.col(stratify).alias("_class")).agg(F.min("_rank").alias("_first"), F.count("_rank").alias("_n"))
    placed = ranked.join(spans, F.col(stratify).eqNullSafe(F.col("_class")))
    tested = F.col("_rank") - F.col("_first") < F.round(F.col("_n") * test)
    return tuple(placed.where(side).select(*df.columns) for side in (~tested, tested))


def right_size(df: DataFrame, rows_per_partition: int = 200_000) -> DataFrame:
    """Repartition training data by its size and keep it in memory for the many passes of a tree ensemble.

    Tree learners run a few jobs per tree level, and each job costs one task
    per partition; small data in many partitions pays that cost many times
    over, large data gets one partition per ``rows_per_partition`` rows.
    """
    return df.repartition(max(1, -(-df.count() // rows_per_partition))).persist()


def assemble(cols: Sequence[str], out: str = "features", skip_invalid: bool = True) -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="skip" if skip_invalid else "error")


def assemble_scale(df: DataFrame, cols: Sequence[str], center: bool = False, out: str = "features") -> DataFrame:
    """Feature vector scaled by the sample standard deviation (optionally centred)."""
    raw = assemble(cols, "_raw").transform(df)
    scaler = StandardScaler(inputCol="_raw", outputCol=out, withStd=True, withMean=center).fit(raw)
    return scaler.transform(raw).drop("_raw")


def require_rows(df: DataFrame, what: str) -> None:
    if df.limit(1).count() == 0:
        raise ValueError(f"no rows to train {what}")


def kmeans_fit(df: DataFrame, k: int, features: str = "features", max_iter: int = 20, seed: int = SEED,
               pred: str = "cluster"):
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol=features, predictionCol=pred).fit(df)
    return model, model.transform(df)


def silhouette(clustered: DataFrame, features: str = "features", pred: str = "cluster") -> float | None:
    if clustered.select(pred).distinct().limit(2).count() < 2:
        return None
    return ClusteringEvaluator(featuresCol=features, predictionCol=pred, metricName="silhouette").evaluate(clustered)


def kmeans_sweep(df: DataFrame, ks: Sequence[int], features: str = "features", seed: int = SEED,
                 parallelism: int = 4) -> DataFrame:
    """Training cost and silhouette for each k (one row per k); the fits are submitted side by side."""
    from concurrent.futures import ThreadPoolExecutor

    def one(k: int) -> tuple:
        model, clustered = kmeans_fit(df, k, features, seed=seed)
        return int(k), float(model.summary.trainingCost), silhouette(clustered, features)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = sorted(pool.map(one, list(ks)))
    schema = "k int, training_cost double, silhouette double"
    return df.sparkSession.createDataFrame(rows, schema)


def cluster_profile(clustered: DataFrame, cols: Sequence[str], pred: str = "cluster") -> DataFrame:
    return clustered.groupBy(pred).agg(F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(f"mean_{c}") for c in cols])


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """RMSE, MAE and R squared in one aggregate."""
    err = F.col(prediction) - F.col(label)
    stats = pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(label).alias("_var"),
    )
    return stats.select("rows", "rmse", "mae",
                        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * F.col("rows"))).alias("r2"))


def classification_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> dict:
    """Accuracy and weighted precision, recall and F1."""
    out = {}
    for metric in ("accuracy", "weightedPrecision", "weightedRecall", "f1"):
        ev = MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction, metricName=metric)
        out[metric] = float(ev.evaluate(pred))
    return out


def binary_auc(pred: DataFrame, label: str = "label", raw: str = "rawPrediction") -> float:
    """Exact area under the ROC curve (no score binning)."""
    return float(BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=raw, metricName="areaUnderROC",
                                               numBins=0).evaluate(pred))


def confusion_matrix(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return pred.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("count"))


def feature_importance(model, names: Sequence[str], k: int = 20, spark: SparkSession | None = None) -> DataFrame:
    """Named importances of a tree model, largest first."""
    imp = model.featureImportances.toArray().tolist()
    rows = sorted(zip(names, [float(x) for x in imp]), key=lambda r: (-r[1], r[0]))[:k]
    spark = spark or SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "feature string, importance double")


def metrics_frame(spark: SparkSession, rows: list[tuple[str, str, float | None]]) -> DataFrame:
    """``(model, metric, value)`` rows as a DataFrame."""
    schema = StructType([StructField("model", StringType()), StructField("metric", StringType()),
                         StructField("value", DoubleType())])
    return spark.createDataFrame([(m, k, None if v is None else float(v)) for m, k, v in rows], schema)


def index_labels(col: str, out: str = "label", order: str = "frequencyDesc") -> StringIndexer:
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType=order, handleInvalid="skip")


def save_model(model, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def fit_pipeline(stages: list, train: DataFrame) -> PipelineModel:
    return Pipeline(stages=stages).fit(train)


def per_class_report(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, from one confusion aggregate."""
    conf = confusion_matrix(pred, label, prediction)
    support = conf.groupBy(F.col("label").alias("class")).agg(F.sum("count").alias("support"))
    predicted = conf.groupBy(F.col("prediction").alias("class")).agg(F.sum("count").alias("predicted"))
    hits = conf.where(F.col("label") == F.col("prediction")).select(F.col("label").alias("class"),
                                                                    F.col("count").alias("hits"))
    table = support.join(predicted, "class", "full").join(hits, "class", "left").fillna(0, ["support", "predicted", "hits"])
    precision = F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col("support")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    return table.select("class", precision.alias("precision"), recall.alias("recall"), f1.alias("f1"), "support")
