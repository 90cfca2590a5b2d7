"""The title model predicts held-out standardised titles far better than the majority class."""

from pyspark.sql import functions as F

from normspark import jobs
from normspark.plans import model as M
from normspark.plans import titles as T


def test_held_out_accuracy(spark, sf001):
    rows = T.labelled(M.postings(jobs.raw_rows(spark, sf001))).cache()
    bucket = F.conv(F.substring("job_id", 1, 2), 16, 10).cast("int") % 5
    train, test = rows.where(bucket != 0), rows.where(bucket == 0)
    model = T.train(train)
    scored = T.predict(model, test)
    accuracy = scored.select(F.avg((F.col("predicted_title_short") == F.col("job_title_short")).cast("double"))).first()[0]
    majority = test.groupBy("job_title_short").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > 0.6 and accuracy > majority + 0.2, (accuracy, majority)


def test_fills_only_missing_titles(spark, sf001):
    out = jobs.title_standardizer(spark, sf001)
    rows = M.postings(jobs.raw_rows(spark, sf001))
    assert out.count() == rows.count()
    delivered = out.where(F.col("title_source") == "delivered").join(
        rows.select("job_id", F.col("job_title_short").alias("given")), "job_id")
    assert delivered.where(F.col("given") != F.col("job_title_short")).count() == 0
    assert out.where((F.col("title_source") == "predicted") & F.col("job_title_short").isNull()).count() == 0
    has_text = lambda c: F.length(F.trim(F.coalesce(c, F.lit("")))) > 0
    fillable = rows.where(has_text(F.col("job_title")) & ~has_text(F.col("job_title_short"))).count()
    assert out.where(F.col("title_source") == "predicted").count() == fillable > 0
