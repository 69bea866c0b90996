"""How likely a title's words are to beat its channel's averages.

A sparse logistic model over title words. Its penalty is the size that the gradient
of a word without any influence may reach by chance, so that such words get no
weight and a rare success is not read into them.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlens.config import MIN_WORD_LENGTH, TOKEN_SPLIT_REGEX
from vidlens.operators.text import normalize_word
from vidlens.session import cut_lineage

WORD_SLOTS = 1 << 18
FOLDS = 5


def word_list(title: Column) -> Column:
    """A title's words in byte order, repeats included."""
    words = F.transform(F.split(title, TOKEN_SPLIT_REGEX), lambda token: normalize_word(token))
    return F.array_sort(F.filter(words, lambda w: F.length(w) >= MIN_WORD_LENGTH))


def with_features(titles: DataFrame) -> DataFrame:
    """Titles with their word list in ``words`` and, in ``features``, its words by hashed slot."""
    hashing = HashingTF(numFeatures=WORD_SLOTS, binary=True, inputCol="words", outputCol="features")
    return hashing.transform(titles.withColumn("words", word_list(F.col("title"))))


def fit(titles: DataFrame) -> LogisticRegressionModel | None:
    """Learn ``succeeded`` from ``features``; None without any title."""
    seen = titles.agg(F.avg(F.col("succeeded").cast("double")).alias("share"),
                      F.count_distinct("words").alias("lists")).first()
    if not seen["lists"]:
        return None
    spread = math.sqrt(seen["share"] * (1 - seen["share"]))
    chance = spread * math.sqrt(2 * math.log(WORD_SLOTS) / seen["lists"])
    learner = LogisticRegression(featuresCol="features", labelCol="label", regParam=chance, elasticNetParam=1.0)
    return learner.fit(titles.select("features", F.col("succeeded").cast("double").alias("label")))


def score(titles: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Titles with ``score``, the predicted chance of success (one half without a model)."""
    if model is None:
        return titles.withColumn("score", F.lit(0.5))
    found = model.transform(titles).withColumn("score", vector_to_array("probability")[1])
    return found.drop("rawPrediction", "probability", "prediction")


def cross_scores(titles: DataFrame, model_path: str) -> DataFrame:
    """line_id, channel, succeeded, score, each score from a model that never saw the title's word list.

    ``titles`` has line_id, channel, title and succeeded. Also keeps a model learned
    from all titles at ``model_path``, for :func:`score_new_titles`.
    """
    dealt = cut_lineage(with_features(titles).withColumn("fold", F.pmod(F.xxhash64("words"), F.lit(FOLDS))))
    kept = fit(dealt)
    if kept is not None:
        kept.write().overwrite().save(model_path)
    parts = [score(dealt.where(F.col("fold") == fold), fit(dealt.where(F.col("fold") != fold)))
             .select("line_id", "channel", "succeeded", "score") for fold in range(FOLDS)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def score_new_titles(titles: DataFrame, model_path: str) -> DataFrame:
    """Titles (any columns, ``title`` among them) with the kept model's ``score``."""
    return score(with_features(titles), LogisticRegressionModel.load(model_path)).drop("words", "features")
