"""Machine-learning workflows on MLlib: splits, text features and models.

Everything is distributed MLlib: estimators aggregate gradients or counts
across partitions, and scored rows stay DataFrames. Randomness is tied to row
keys (a hash of seed and key) so that splits do not depend on partitioning
or on recomputation after a lost executor.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import IDF, HashingTF, Tokenizer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_SCALE = float(2**63)


def uniform_by_key(key: Column | str, seed: int) -> Column:
    """A value in [0, 1) fixed by the seed and the row key."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(seed), k)
    return F.abs(h.cast("double")) / F.lit(_HASH_SCALE)


def keyed_split(df: DataFrame, key: str, train_share: float, seed: int) -> Column:
    """``'train'`` with probability ``train_share``, else ``'test'``, per key."""
    return F.when(uniform_by_key(key, seed) < F.lit(train_share), "train").otherwise("test")


def split_frames(df: DataFrame, key: str, train_share: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Repeatable train and test parts by a hash of seed and key."""
    split = keyed_split(df, key, train_share, seed)
    tagged = df.withColumn("_split", split)
    return (
        tagged.filter(F.col("_split") == "train").drop("_split"),
        tagged.filter(F.col("_split") == "test").drop("_split"),
    )


def text_features(text: str, num_features: int, with_idf: bool) -> list:
    """Tokenize (lower case, white space), hash into term counts, optionally weight by IDF."""
    stages = [
        Tokenizer(inputCol=text, outputCol="_words"),
        HashingTF(inputCol="_words", outputCol="_tf" if with_idf else "features", numFeatures=num_features),
    ]
    if with_idf:
        stages.append(IDF(inputCol="_tf", outputCol="features"))
    return stages


def naive_bayes_text_classifier(text: str, label: str, num_features: int = 500_000, smoothing: float = 1.0):
    """Pipeline: tokenize, hashed counts, IDF, multinomial naive Bayes."""
    return Pipeline(
        stages=text_features(text, num_features, with_idf=True)
        + [NaiveBayes(featuresCol="features", labelCol=label, smoothing=smoothing, modelType="multinomial")]
    )


def logistic_text_classifier(text: str, label: str, num_features: int = 1000, max_iter: int = 10, reg: float = 0.01):
    """Pipeline: tokenize, hashed counts, logistic regression."""
    return Pipeline(
        stages=text_features(text, num_features, with_idf=False)
        + [LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg)]
    )


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> Column:
    """Share of rows where the prediction equals the label."""
    return F.avg((F.col(label) == F.col(prediction)).cast("double"))


def probability_of_one(col: str) -> Column:
    """Probability of class 1 from a probability vector column."""
    return vector_to_array(F.col(col))[1]


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def pearson_matrix(df: DataFrame, features: str) -> list[list[float | None]]:
    """Pearson correlation matrix of a vector column.

    An entry is None where either dimension is constant, which all are with
    fewer than two vectors.
    """
    found = df.select(Summarizer.metrics("count", "min", "max").summary(df[features]).alias("s")).select("s.*").head()
    varies = found["max"].toArray() != found["min"].toArray()
    if found["count"] < 2:
        return [[None] * len(varies) for _ in varies]
    matrix = Correlation.corr(df, features, "pearson").head()[0].toArray()
    return [[float(v) if a and b else None for v, b in zip(row, varies)] for row, a in zip(matrix, varies)]


def silhouette(df: DataFrame, features: str, cluster: str) -> float:
    """Mean silhouette on squared Euclidean distance (exact, from cluster aggregates)."""
    evaluator = ClusteringEvaluator(
        featuresCol=features, predictionCol=cluster, metricName="silhouette", distanceMeasure="squaredEuclidean"
    )
    return float(evaluator.evaluate(df))


def kmeans(k: int, seed: int, features: str = "features", max_iter: int = 100) -> KMeans:
    """K-means run to convergence (centres moving less than 1e-9, bounded iterations)."""
    return KMeans(k=k, seed=seed, featuresCol=features, predictionCol="cluster", maxIter=max_iter, tol=1e-9)


def word2vec(tokens: str, size: int, min_count: int, seed: int, partitions: int) -> Word2Vec:
    """Word vectors trained over ``partitions`` partitions of the corpus."""
    return Word2Vec(
        vectorSize=size, minCount=min_count, seed=seed, inputCol=tokens, outputCol="vector",
        numPartitions=max(1, partitions),
    )


def number_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct values of text columns, each with a place of its own from 0: ``(name, value, place)``.

    Nulls have no place.
    """
    pairs = F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c))])
    values = rows.select(F.explode(pairs).alias("name", "value")).where("value IS NOT NULL").distinct()
    return values.rdd.zipWithIndex().map(lambda row: (*row[0], row[1])).toDF("name string, value string, place long")


def indicator_features(rows: DataFrame, columns: list[str], places: DataFrame) -> DataFrame:
    """Adds ``features``, a sparse vector with a 1 at the place of each column's value.

    Null and values without a place in ``number_values`` set none. The values stay in
    tables: neither a model nor the schema holds their names, however many there are.
    """
    width = max(1, places.count())
    for c in columns:
        own = places.where(F.col("name") == c).select(F.col("value").alias(c), F.col("place").alias(f"{c}_place"))
        rows = rows.join(own, c, "left")
    found = [f"{c}_place" for c in columns]
    vector = F.udf(lambda at: Vectors.sparse(width, at, [1.0] * len(at)), VectorUDT())
    return rows.withColumn("features", vector(F.array_sort(F.array_compact(F.array(*found))))).drop(*found)
