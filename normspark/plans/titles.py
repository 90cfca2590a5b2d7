"""Learn the standardised title of a posting from its scraped title, and fill missing ones.

Scraped titles come in several languages with seniority words, codes and padding; the
standardised title has about ten values. A multinomial naive Bayes model over hashed word
and word-pair counts (TF-IDF weighted) learns the mapping from postings that carry both. It
trains in one distributed aggregation pass and predicts row by row inside Spark, so it scales
with the postings. Postings without a standardised title get the prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tokens are runs of letters or digits in any script.
TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def _has_text(c):
    return F.coalesce(F.length(F.trim(c)), F.lit(0)) > 0


def title_pipeline(num_features: int = 1 << 18, smoothing: float = 0.5) -> Pipeline:
    return Pipeline(
        stages=[
            SQLTransformer(statement="SELECT *, lower(job_title) AS _title_text FROM __THIS__"),
            RegexTokenizer(inputCol="_title_text", outputCol="_words", pattern=TOKEN_SPLIT, minTokenLength=1),
            NGram(n=2, inputCol="_words", outputCol="_pairs"),
            SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__"),
            HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features),
            IDF(inputCol="_tf", outputCol="_features"),
            StringIndexer(inputCol="job_title_short", outputCol="_label"),
            NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=smoothing, modelType="multinomial",
                       predictionCol="_prediction", probabilityCol="_probability", rawPredictionCol="_raw"),
        ]
    )


def labelled(rows: DataFrame) -> DataFrame:
    """Postings usable for training: both titles present."""
    return rows.where(_has_text(F.col("job_title")) & _has_text(F.col("job_title_short")))


def train(rows: DataFrame) -> PipelineModel:
    return title_pipeline().fit(labelled(rows).select("job_title", "job_title_short"))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``predicted_title_short`` and its ``confidence`` for rows with a scraped title."""
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    # The indexer reads the standardised title, which these rows need not have.
    scorer = PipelineModel([s for s in model.stages if s is not indexer])
    labels = indexer.labels
    scored = scorer.transform(rows.where(_has_text(F.col("job_title"))))
    named = IndexToString(inputCol="_prediction", outputCol="predicted_title_short", labels=labels).transform(scored)
    return named.withColumn("confidence", F.array_max(vector_to_array("_probability")))


def standardize_titles(rows: DataFrame) -> DataFrame:
    """Every posting with its standardised title, filled by the model where it was missing.

    ``title_source`` is ``delivered`` for titles that came with the posting, ``predicted`` for
    filled ones and ``none`` when the scraped title is empty too.
    """
    model = train(rows)
    missing = rows.where(~_has_text(F.col("job_title_short")))
    predicted = predict(model, missing)
    filled = predicted.select("job_id", "predicted_title_short", "confidence")
    joined = rows.select("job_id", "job_title", "job_title_short").join(filled, "job_id", "left")
    delivered = _has_text(F.col("job_title_short"))
    return joined.select(
        "job_id",
        "job_title",
        F.when(delivered, F.col("job_title_short")).otherwise(F.col("predicted_title_short")).alias("job_title_short"),
        F.when(delivered, F.lit("delivered")).when(F.col("predicted_title_short").isNotNull(), F.lit("predicted"))
        .otherwise(F.lit("none")).alias("title_source"),
        F.when(delivered, F.lit(None).cast("double")).otherwise(F.col("confidence")).alias("confidence"),
    )
