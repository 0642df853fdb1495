"""Model jobs: user segments, recommenders, city and country-rate models, short-text classifiers.

Each job reads its tables, trains on MLlib and returns a small result table
(profiles, metrics, recommendations). Fitted pipelines are saved under the
shared checkpoint folder when the job says so. Inputs that several fits reuse
are persisted for the duration of the job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (IDF, CountVectorizer, ElementwiseProduct, HashingTF, IndexToString, NGram, Normalizer,
                                RegexTokenizer, StandardScaler, StopWordsRemover, Tokenizer)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import TRAINING_STOP_WORDS, clean_short_text, remove_stop_words
from tessera.operators import commerce as C
from tessera.operators import learning as ML
from tessera.operators import regional as G
from tessera.operators import shorttext as S
from tessera.operators.core import materialize
from tessera.operators.matching import best_matches
from tessera.session import scratch_path
from tessera.sources.tables import read_table

USER_FEATURES = ["total_events", "unique_products_viewed", "purchases", "cart_additions", "avg_price_interest"]


# ------------------------------------------------------------------ clickstream

def _scaled_users(spark, base) -> DataFrame:
    users = C.user_metrics(C.clean_events(read_table(spark, base, "click_events")))
    return ML.assemble_scale(users, USER_FEATURES).persist()


def user_kmeans_segments(spark, base, k: int = 4):
    """k-means (k = 4) on standardized user activity; one profile row per cluster."""
    scaled = _scaled_users(spark, base)
    model, clustered = ML.kmeans_fit(scaled, k)
    sil = ML.silhouette(clustered)
    profile = ML.cluster_profile(clustered, USER_FEATURES + ["conversion_rate"])
    return profile.withColumn("training_cost", F.lit(float(model.summary.trainingCost))) \
        .withColumn("silhouette", F.lit(sil).cast("double"))


def user_kmeans_sweep(spark, base):
    """Elbow analysis: training cost and silhouette of user k-means for k = 2..10."""
    return ML.kmeans_sweep(_scaled_users(spark, base), range(2, 11))


def _als(implicit: bool, nonnegative: bool = True) -> ALS:
    return ALS(rank=10, maxIter=10, regParam=0.1, userCol="user_id", itemCol="product_id", ratingCol="rating",
               coldStartStrategy="drop", nonnegative=nonnegative, implicitPrefs=implicit, seed=ML.SEED)


def item_attributes(clean: DataFrame) -> DataFrame:
    """One row per product: its most common brand and category code, ``Unknown`` when absent."""
    counts = clean.groupBy("product_id", "brand", "category_code").agg(F.count(F.lit(1)).alias("_n"))
    order = F.struct(F.col("_n"), (F.col("brand").isNotNull()).alias("_b"))
    best = counts.groupBy("product_id").agg(F.max_by(F.struct("brand", "category_code"), order).alias("_a"))
    return best.select("product_id", F.coalesce("_a.brand", F.lit("Unknown")).alias("brand"),
                       F.coalesce("_a.category_code", F.lit("Unknown")).alias("category_code"))


def recommend(model, items: DataFrame, k: int = 10, users: DataFrame | None = None) -> DataFrame:
    """Top ``k`` products for every user (or for the users in ``users``), flattened with their attributes."""
    if users is None:
        flat = best_matches(model.userFactors, model.itemFactors, k).select(
            F.col("id").alias("user_id"), "rank", F.col("match").alias("product_id"), F.col("score").alias("predicted_rating"))
    else:
        flat = model.recommendForUserSubset(users, k).select(
            "user_id", F.posexplode("recommendations").alias("pos", "r")).select(
            "user_id", (F.col("pos") + 1).alias("rank"), F.col("r.product_id").alias("product_id"),
            F.col("r.rating").alias("predicted_rating"))
    return flat.join(items, "product_id", "left").select("user_id", "rank", "product_id", "predicted_rating",
                                                          "brand", "category_code")


def product_recommendations(spark, base, k: int = 10):
    """Rank-10 explicit ALS on purchase-price ratings; top 10 products per user with brand and category."""
    clean = C.clean_events(read_table(spark, base, "click_events"))
    ratings = C.price_ratings(clean).persist()
    model = _als(False).fit(ratings)
    return recommend(model, item_attributes(clean), k)


def recommend_items(model, k: int = 10) -> DataFrame:
    """Top ``k`` users for every product."""
    return best_matches(model.itemFactors, model.userFactors, k).select(
        F.col("id").alias("product_id"), "rank", F.col("match").alias("user_id"), F.col("score").alias("predicted_rating"))


def top_spender_recommendations(spark, base, spenders: int = 5, k: int = 5):
    """Recommendations for the biggest spenders only, with brand and category (``Unknown`` when absent)."""
    clean = C.clean_events(read_table(spark, base, "click_events"))
    model = _als(False).fit(C.price_ratings(clean).persist())
    chosen = C.top_spenders(clean, spenders).select("user_id")
    return recommend(model, item_attributes(clean), k, users=chosen)


def recommender_holdout_rmse(spark, base):
    """Hold-out RMSE of the explicit (price) and implicit (event weight) recommenders, 80/20, cold rows dropped."""
    clean = C.clean_events(read_table(spark, base, "click_events"))
    rows = []
    for name, ratings, implicit in (("explicit_price", C.price_ratings(clean), False),
                                    ("implicit_events", C.event_ratings(clean), True)):
        train, test = ML.split_train_test(ratings, ["user_id", "product_id"], 0.2)
        train = train.persist()
        model = _als(implicit).fit(train)
        scored = model.transform(test)
        m = ML.regression_metrics(scored, "rating", "prediction").first()
        rows += [(name, "train_rows", float(train.count())), (name, "test_rows_scored", float(m["rows"])),
                 (name, "rmse", m["rmse"])]
    return ML.metrics_frame(spark, rows)


# ------------------------------------------------------------------ cities

def _located_cities(spark, base) -> DataFrame:
    v = G.valid_cities(read_table(spark, base, "world_cities"))
    return v.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def city_cluster_top_cities(spark, base, k: int = 6, n: int = 3):
    """Unscaled k-means (k = 6, 20 iterations) on coordinates; the three largest cities per cluster with its size.

    ``row_number() <= n`` per cluster is planned as a group limit, so each
    task keeps only its top rows per cluster before the shuffle.
    """
    cities = ML.assemble(["latitude", "longitude"]).transform(_located_cities(spark, base))
    _, clustered = ML.kmeans_fit(cities, k, max_iter=20)
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    w = Window.partitionBy("cluster").orderBy(F.col("population").desc(), "country", "city", "latitude", "longitude")
    top = clustered.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return top.join(F.broadcast(sizes), "cluster").select(
        "cluster", "cluster_size", "rank", *G.CITY_COLUMNS)


def city_population_regression(spark, base):
    """Least squares of log10(population) on coordinates, 80/20; coefficients, RMSE, MAE, R squared."""
    data = ML.assemble(["latitude", "longitude"]).transform(_located_cities(spark, base)) \
        .withColumn("label", F.log10(F.col("population").cast("double")))
    train, test = ML.split_train_test(data, G.CITY_COLUMNS, 0.2)
    model = LinearRegression(maxIter=100, featuresCol="features", labelCol="label").fit(train)
    m = ML.regression_metrics(model.transform(test)).first()
    rows = [("linear", "coef_latitude", model.coefficients[0]), ("linear", "coef_longitude", model.coefficients[1]),
            ("linear", "intercept", model.intercept), ("linear", "rmse", m["rmse"]), ("linear", "mae", m["mae"]),
            ("linear", "r2", m["r2"]), ("linear", "test_rows", float(m["rows"]))]
    return ML.metrics_frame(spark, rows)


def _classifier_report(spark, name: str, pred: DataFrame) -> DataFrame:
    metrics = ML.classification_metrics(pred)
    rows = [(name, k, v) for k, v in metrics.items()]
    conf = ML.confusion_matrix(pred).select(
        F.lit(name).alias("model"),
        F.concat(F.lit("confusion_"), F.col("label").cast("int").cast("string"), F.lit("_"),
                 F.col("prediction").cast("int").cast("string")).alias("metric"),
        F.col("count").cast("double").alias("value"))
    return ML.metrics_frame(spark, rows).unionByName(conf)


def large_city_classifier(spark, base):
    """Random forest (50 trees, depth 5): population of at least 100,000 from coordinates."""
    data = ML.assemble(["latitude", "longitude"]).transform(_located_cities(spark, base)) \
        .withColumn("label", (F.col("population") >= 100_000).cast("double"))
    train, test = ML.split_train_test(data, G.CITY_COLUMNS, 0.2)
    model = RandomForestClassifier(numTrees=50, maxDepth=5, seed=ML.SEED).fit(train)
    pred = model.transform(test)
    auc = ML.metrics_frame(spark, [("random_forest", "roc_auc", ML.binary_auc(pred))])
    return _classifier_report(spark, "random_forest", pred).unionByName(auc)


def city_classifier_cv(spark, base):
    """3-fold cross-validation of assemble, scale, forest over trees {10, 30} x depth {3, 5}, by accuracy."""
    data = _located_cities(spark, base).withColumn("label", (F.col("population") >= 100_000).cast("double"))
    rf = RandomForestClassifier(seed=ML.SEED, featuresCol="scaled")
    stages = [ML.assemble(["latitude", "longitude"], "raw"), StandardScaler(inputCol="raw", outputCol="scaled"), rf]
    grid = ParamGridBuilder().addGrid(rf.numTrees, [10, 30]).addGrid(rf.maxDepth, [3, 5]).build()
    from pyspark.ml import Pipeline
    cv = CrossValidator(estimator=Pipeline(stages=stages), estimatorParamMaps=grid, numFolds=3, seed=ML.SEED,
                        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"), parallelism=4)
    model = cv.fit(data.persist())
    best = max(range(len(grid)), key=lambda i: model.avgMetrics[i])
    rows = [(f"trees={p[rf.numTrees]},depth={p[rf.maxDepth]}", "cv_accuracy", float(model.avgMetrics[i]))
            for i, p in enumerate(grid)]
    rows.append((f"trees={grid[best][rf.numTrees]},depth={grid[best][rf.maxDepth]}", "best", 1.0))
    return ML.metrics_frame(spark, rows)


# ------------------------------------------------------------------ country rates

def _enriched(spark, base):
    return G.enrich_rates(read_table(spark, base, "country_rates"))


def country_rate_clusters(spark, base, k: int = 4):
    """k-means (k = 4) of countries on centred, scaled 2021 rates and gap; sizes and feature means."""
    cols = ["rate_2021", "male_2021", "female_2021", "gender_gap_2021"]
    scaled = ML.assemble_scale(_enriched(spark, base), cols, center=True)
    _, clustered = ML.kmeans_fit(scaled, k)
    return ML.cluster_profile(clustered, cols)


def risk_band_forest(spark, base):
    """Random forest (50 trees, depth 5) predicting the risk level; accuracy and named importances."""
    cols = ["rate_2019", "rate_2020", "male_2021", "female_2021", "gender_gap_2021"]
    data = ML.assemble(cols).transform(_enriched(spark, base))
    indexer = ML.index_labels("risk_level").fit(data)
    data = indexer.transform(data)
    train, test = ML.split_train_test(data, ["country"], 0.2)
    model = RandomForestClassifier(numTrees=50, maxDepth=5, seed=ML.SEED).fit(train)
    pred = model.transform(test)
    acc = ML.classification_metrics(pred)["accuracy"] if test.limit(1).count() else None
    imp = ML.feature_importance(model, cols).select(F.lit("random_forest").alias("model"),
                                                    F.concat(F.lit("importance_"), "feature").alias("metric"),
                                                    F.col("importance").alias("value"))
    return ML.metrics_frame(spark, [("random_forest", "accuracy", acc)]).unionByName(imp)


def rate_linear_regression(spark, base):
    """Least squares and ridge (0.01) of the 2021 rate on male, female and gap; hold-out metrics."""
    cols = ["male_2021", "female_2021", "gender_gap_2021"]
    data = ML.assemble(cols).transform(_enriched(spark, base)).withColumn("label", F.col("rate_2021"))
    train, test = ML.split_train_test(data, ["country"], 0.2)
    rows = []
    for name, reg in (("least_squares", 0.0), ("ridge", 0.01)):
        model = LinearRegression(maxIter=100, regParam=reg, elasticNetParam=0.0).fit(train)
        m = ML.regression_metrics(model.transform(test)).first()
        rows += [(name, f"coef_{c}", model.coefficients[i]) for i, c in enumerate(cols)]
        rows += [(name, "intercept", model.intercept), (name, "rmse", m["rmse"]), (name, "mae", m["mae"]),
                 (name, "r2", m["r2"])]
    return ML.metrics_frame(spark, rows)


# ------------------------------------------------------------------ short texts

def _labelled_clean(spark, base) -> DataFrame:
    tweets = read_table(spark, base, "tweets").where(F.col("sentiment").isNotNull())
    return S.preprocess(tweets)


def hashed_tfidf_stages(dims: int = 10_000) -> list:
    return [Tokenizer(inputCol="text_clean", outputCol="words"),
            StopWordsRemover(inputCol="words", outputCol="filtered"),
            HashingTF(inputCol="filtered", outputCol="raw_features", numFeatures=dims),
            IDF(inputCol="raw_features", outputCol="features")]


def tweet_hashed_tfidf(spark, base):
    """Tokens, English stop words removed, hashed into 10,000 features and IDF-weighted."""
    data = _labelled_clean(spark, base)
    model = ML.fit_pipeline(hashed_tfidf_stages(), data)
    return model.transform(data).select("id", "sentiment", "features")


def tweet_ngram_tfidf(spark, base, vocab: int = 10_000):
    """Unigram and bigram TF-IDF over the most frequent terms; idf = ln((1+n)/(1+df)) + 1; L2 rows."""
    tweets = read_table(spark, base, "tweets")
    text = remove_stop_words(clean_short_text(F.col("text")), TRAINING_STOP_WORDS)
    data = tweets.withColumn("text_clean", text)
    tok = RegexTokenizer(inputCol="text_clean", outputCol="uni", pattern=r"(?U)\b\w\w+\b", gaps=False)
    data = NGram(n=2, inputCol="uni", outputCol="bi").transform(tok.transform(data))
    data = data.withColumn("terms", F.concat("uni", "bi"))
    cv = CountVectorizer(inputCol="terms", outputCol="tf", vocabSize=vocab).fit(data)
    counted = cv.transform(data)
    idf = IDF(inputCol="tf", outputCol="_w").fit(counted)
    weights = Vectors.dense([w + 1.0 for w in idf.idf.toArray()])
    scaled = ElementwiseProduct(scalingVec=weights, inputCol="tf", outputCol="weighted").transform(counted)
    return Normalizer(inputCol="weighted", outputCol="features", p=2.0).transform(scaled).select("id", "features")


def tweet_classifier_training(spark, base, out: str | None = None):
    """Naive Bayes (smoothing 0.5) against logistic regression (100 iterations) on hashed TF-IDF, 80/20.

    Reports accuracy, weighted F1 and the confusion counts; saves both fitted
    pipelines (with a label decoder) and reloads the best one to check it.
    """
    out = out or scratch_path(spark, "tweet-models")
    data = _labelled_clean(spark, base).persist()
    train, test = ML.split_train_test(data, ["id"], 0.2)
    rows = []
    best = None
    for name, clf in (("naive_bayes", NaiveBayes(smoothing=0.5)), ("logistic_regression", LogisticRegression(maxIter=100))):
        indexer = ML.index_labels("sentiment")
        stages = hashed_tfidf_stages() + [indexer, clf]
        model = ML.fit_pipeline(stages, train)
        labels = model.stages[-2].labels
        decoder = IndexToString(inputCol="prediction", outputCol="predicted_sentiment", labels=labels)
        pred = decoder.transform(model.transform(test))
        metrics = ML.classification_metrics(pred)
        rows += [(name, k, v) for k, v in metrics.items()]
        path = ML.save_model(model, f"{out}/{name}")
        if best is None or metrics["accuracy"] > best[1]:
            best = (name, metrics["accuracy"], path)
        conf = ML.confusion_matrix(pred.withColumn("true_label", F.col("label")), "true_label", "prediction").collect()
        rows += [(name, f"confusion_{int(r['label'])}_{int(r['prediction'])}", float(r["count"])) for r in conf]
    reloaded = ML.load_model(best[2])
    again = ML.classification_metrics(reloaded.transform(test))["accuracy"]
    rows.append((best[0], "reloaded_accuracy", again))
    return ML.metrics_frame(spark, rows)


def predict_text(texts: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted label of every text and its probability per class, by label.

    ``model`` reads ``text_clean`` and ends with the decoder of its labels.
    """
    scored = model.transform(S.preprocess(texts, keep_empty=True)).withColumn("_p", vector_to_array("probability"))
    classes = sorted((label, i) for i, label in enumerate(model.stages[-1].getLabels()))
    return scored.select(*texts.columns, "predicted", F.array(*[
        F.struct(F.lit(label).alias("label"), F.get("_p", F.lit(i)).alias("probability")) for label, i in classes
    ]).alias("probabilities"))


def label_short_texts(spark, base, out: str | None = None):
    """Train on the labelled short texts, save the model, and label every text with the reloaded one."""
    data = _labelled_clean(spark, base)
    indexer = ML.index_labels("sentiment").fit(data)
    fitted = ML.fit_pipeline(hashed_tfidf_stages() + [LogisticRegression(maxIter=100)], indexer.transform(data))
    decoder = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    path = ML.save_model(PipelineModel(stages=[*fitted.stages, decoder]), out or scratch_path(spark, "label-model"))
    return predict_text(read_table(spark, base, "tweets"), ML.load_model(path)).drop("text")


def tweet_train_test_split(spark, base, test: float = 0.2, seed: int = ML.SEED, out: str | None = None):
    """Cleaned labelled texts, written as a training and a test set that keep every label's share."""
    out = out or scratch_path(spark, "tweet-split")
    data = _labelled_clean(spark, base).select("id", "text_clean", "sentiment")
    for part, rows in zip(("train", "test"), ML.split_train_test(data, ["id", "text_clean"], test, seed, "sentiment")):
        rows.write.mode("overwrite").parquet(f"{out}/part={part}")
    return spark.read.parquet(out)


def product_audiences(spark, base, k: int = 10):
    """The k users most likely to be interested in each product, learned from all interactions."""
    ratings = C.event_ratings(C.clean_events(read_table(spark, base, "click_events")))
    return recommend_items(_als(True).fit(ratings), k).select(
        "product_id", "rank", "user_id", F.col("predicted_rating").cast("double").alias("score"))


def factor_blocks(ratings: int, most: int = 40_000_000) -> int:
    """Blocks of users and of products for a recommender that is fitted beside others.

    In every iteration a user's factors go to each block with a product of that user, and the
    other way round, so fewer blocks mean fewer copies. Fits side by side keep the cores busy.
    """
    return max(2, -(-ratings // most))


def recommender_tuning(spark, base, ranks=(5, 10, 20), regularizations=(0.01, 0.1, 1.0), out: str | None = None):
    """Hold-out errors of the recommender for every rank and regularization, on one split; the best model is saved."""
    ratings = C.event_ratings(C.clean_events(read_table(spark, base, "click_events")))
    train, test = ML.split_train_test(materialize(ratings, "ratings"), ["user_id", "product_id"])
    blocks = factor_blocks(train.count())

    def fit(setting: tuple[int, float]) -> tuple:
        rank, reg = setting
        model = _als(False).setRank(rank).setRegParam(reg).setNumBlocks(blocks).fit(train)
        m = ML.regression_metrics(model.transform(test), label="rating").first()
        return (m["rmse"], rank, reg), m, model

    with ThreadPoolExecutor(max_workers=5) as pool:
        tried = list(pool.map(fit, [(rank, reg) for rank in ranks for reg in regularizations]))
    best = min(tried, key=lambda t: t[0])
    ML.save_model(best[2], out or scratch_path(spark, "recommender"))
    return spark.createDataFrame(
        [(rank, reg, m["rmse"], m["mae"], m["r2"], m["rows"], model is best[2]) for (_, rank, reg), m, model in tried],
        "rank int, reg double, rmse double, mae double, r2 double, test_ratings bigint, is_best boolean")


CHURN_FEATURES = [*C.EVENT_TYPES, "spent", "products", "active_days", "days_since_last", "days_since_first"]


def churn_forecast(spark, base, cutoff: str = "2025-11-01 00:00:00+00:00", test: float = 0.2):
    """Probability that a user seen before ``cutoff`` does not come back, learned from the users not held out.

    Probabilities are rounded to six digits, so that reruns agree. If all training
    users share one outcome, that outcome is certain for everyone.
    """
    users = materialize(C.churn_examples(C.clean_events(read_table(spark, base, "click_events")), cutoff).withColumn(
        "in_training", ML.hash_fraction(["user_id"]) >= test), "churn-examples")
    label = F.col("churned").cast("double")
    train = users.where("in_training")
    lowest, highest = train.agg(F.min(label), F.max(label)).first()
    if lowest == highest:
        scored = users.withColumn("churn_probability", F.lit(lowest or 0.0))
    else:
        model = ML.fit_pipeline([ML.assemble(CHURN_FEATURES), LogisticRegression(regParam=1e-4, maxIter=100)],
                                train.withColumn("label", label))
        scored = model.transform(users).withColumn("churn_probability", F.round(vector_to_array("probability")[1], 6))
    return scored.select("user_id", "churned", "in_training", "churn_probability")


def churn_forecast_quality(spark, base):
    """How good the churn forecast is on the users held out, beside those it learned from.

    ``auc`` is NULL where all users share one outcome; ``brier`` is the mean squared error.
    """
    scored = materialize(churn_forecast(spark, base), "churn-forecast")
    label, p = F.col("churned").cast("double"), F.col("churn_probability")
    auc = {}
    for side in (True, False):
        part = scored.where(F.col("in_training") == side).select(label.alias("label"), p.alias("score"))
        both = part.agg(F.count_distinct("label")).first()[0] == 2
        auc[side] = ML.binary_auc(part, raw="score") if both else None
    aucs = F.when(F.col("in_training"), F.lit(auc[True])).otherwise(F.lit(auc[False])).cast("double")
    return scored.groupBy("in_training").agg(
        F.count(F.lit(1)).alias("users"), F.avg(label).alias("churned_share"), F.avg(p).alias("mean_probability"),
        F.avg((p - label) * (p - label)).alias("brier")).withColumn("auc", aucs)
