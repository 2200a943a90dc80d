import math
import random
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tillroll.llm import quality, toxicity
from tillroll.llm.ngrams import present_ngrams


def marked_documents(spark):
    """Made-up texts: every fourth one holds an insult invented for the test."""
    rows = [(i, prose(i, 60) + (" grobnik wuzzle" if i % 4 == 0 else "") + " " + prose(-i, 20), int(i % 4 == 0)) for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_texts_are_told_apart(spark):
    documents = marked_documents(spark)
    sample = toxicity.training_sample(documents.drop("toxic"), documents.where("doc_id < 400").select("doc_id", "toxic"), 80, 200)
    assert sample.groupBy("toxic").count().collect().__len__() == 2 and sample.count() == 280
    scored = toxicity.add_scores(documents.where("doc_id >= 400"), toxicity.train(sample))
    assert scored.where("(toxicity >= 0.3) <> (toxic = 1)").count() == 0


def test_drawing_fewer_of_a_class_does_not_raise_the_scores(spark):
    documents = marked_documents(spark)
    sample = toxicity.training_sample(documents.drop("toxic"), documents.select("doc_id", "toxic"), 150, 90)
    raised = toxicity.train(sample.select("text", "toxic")).intercept - toxicity.train(sample).intercept
    assert raised == pytest.approx(math.log(450 / 90))


def test_training_gathers_only_ngrams_that_take_part(spark, monkeypatch):
    """Made-up texts of random letters, so nearly all n-grams are in too few texts to tell anything."""
    draw = random.Random(1)
    texts = ["".join(draw.choices(string.ascii_lowercase, k=2000)) + " grobnik" * (i % 2) for i in range(60)]
    frame, gathered = type(spark.range(0)), []
    to_arrow = frame.toArrow
    monkeypatch.setattr(frame, "toArrow", lambda self: gathered.append(to_arrow(self)) or gathered[-1])
    model = toxicity.train(spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts)], "text string, toxic int"))
    assert model.score("grobnik") > 0.5 > model.score("other words")
    ngrams = sum(len(present_ngrams(t, model.lengths, model.bits)) for t in texts)
    assert 0 < sum(t.nbytes for t in gathered) < ngrams * 4 / 10


def test_odd_texts_get_a_score(spark, odd_documents):
    documents = marked_documents(spark)
    labels = documents.select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (1, None), (0, 1)], "doc_id long, toxic int"))
    model = toxicity.train(toxicity.training_sample(documents.drop("toxic"), labels, 50, 100))
    scored = toxicity.add_scores(odd_documents.withColumn("toxicity", F.lit("old")), model)
    assert scored.where("toxicity between 0 and 1").count() == odd_documents.count()
    one_class = toxicity.train(documents.where("toxic = 0"))
    assert one_class.score("anything") < 0.01 and toxicity.train(documents.where("false")).score(None) == 0.5


def test_grades_follow_the_ratings(spark):
    """Made-up ratings: repeated words are worst, shouting is in between."""
    rows = []
    for i in range(450):
        text, grade = prose(i, 80), i % 3
        rows.append((i, [" ".join([text.split()[0]] * 60), text.upper().replace(" ", "!! "), text][grade], grade))
    rated = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.train(rated.where("doc_id < 300"), top_grade=2)
    assert (model.thresholds[1:] > model.thresholds[:-1]).all()
    graded = quality.add_grades(rated.where("doc_id >= 300"), model)
    assert graded.where("round(expected_grade) <> grade").count() <= 5
    assert graded.where("top_probability > 0.5 and grade < 2").count() <= 3


def test_odd_texts_get_a_grade(spark, odd_documents):
    rated = odd_documents.withColumn("grade", F.when(F.col("source") == "s0", 0).when(F.col("source") == "s1", 5))
    model = quality.train(rated, top_grade=2)
    assert quality.add_grades(odd_documents, model).where("expected_grade between 0 and 2").count() == odd_documents.count()
    assert quality.train(rated.where("false"), top_grade=2).tails("text").shape == (2,)
