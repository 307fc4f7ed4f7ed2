"""Predicting a question's tag bin from its title with Spark ML.

Questions whose tag is exactly one of the bins (see ``bin_by_tag``) are the
training set; the title is tokenised, hashed into a fixed-size term vector
and weighted by inverse document frequency, and a multinomial naive Bayes
model learns the bins. Everything runs in Spark's JVM-side ML pipeline,
so training is a couple of distributed passes and scoring is a narrow
map over the questions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from sparkforum.operators.filters import bin_by_tag

NUM_FEATURES = 1 << 16


def labelled_questions(posts: DataFrame) -> DataFrame:
    """Questions with a title whose tag names exactly one bin, with it."""
    q = posts.where(F.col("parent_id").isNull() & F.col("title").isNotNull())
    return bin_by_tag(q.select("post_id", "title", "tags"), "tags", out="bin")


def unlabelled_questions(posts: DataFrame) -> DataFrame:
    """Questions with a title whose tag text does not name one bin."""
    q = posts.where(F.col("parent_id").isNull() & F.col("title").isNotNull()).select("post_id", "title", "tags")
    return q.join(labelled_questions(posts).select("post_id"), "post_id", "left_anti")


def train_tag_model(labelled: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit tokeniser, term hashing, IDF, label index and naive Bayes."""
    stages = [
        StringIndexer(inputCol="bin", outputCol="label"),
        RegexTokenizer(inputCol="title", outputCol="words", pattern=r"[^a-z0-9]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(labelled)
    labels = model.stages[0].labels
    return PipelineModel(stages=model.stages + [
        IndexToString(inputCol="prediction", outputCol="predicted_bin", labels=labels)])


def predict_bins(model: PipelineModel, questions: DataFrame) -> DataFrame:
    """post_id, title, predicted_bin and the model's probability for it."""
    scored = model.transform(questions)
    confidence = F.array_max(vector_to_array(F.col("probability")))
    return scored.select("post_id", "title", "predicted_bin", confidence.alias("confidence"))
