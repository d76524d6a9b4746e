"""Document quality learnt without labels: overlapping heuristics vote, and a linear scorer learns their verdict."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.quality_rules import SPACE, STOP_WORDS, SYMBOLS
from tidemark.llm.tables import let, read, saved

#: Each labeller says good up to the first value of its ratio, bad from the second on, and nothing between.
LABELLERS = {
    "symbols": (0.02, 0.15),
    "capitals": (0.15, 0.4),
    "repeated_words": (0.6, 0.8),
    "repeated_lines": (0.1, 0.3),
    "rare_stop_words": (0.93, 0.99),
    "long_words": (0.2, 0.5),
}
#: Ratios of shorter texts say nothing.
FEWEST_WORDS = 20


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+", -1), "")


def votes(text: Column) -> Column:
    """An array with each labeller's vote on a text: 1 good, 0 bad, 2 none."""
    stop = list(dict.fromkeys(STOP_WORDS.split()))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x != "")
    ratios = let(
        _words(text),
        lambda w: F.struct(
            F.size(w).alias("n"),
            F.try_divide(F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", "")), F.size(w)).alias("symbols"),
            F.try_divide(F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", "")), F.length(text)).alias("capitals"),
            (1 - F.try_divide(F.size(F.array_distinct(w)), F.size(w))).alias("repeated_words"),
            let(lines, lambda x: 1 - F.try_divide(F.size(F.array_distinct(x)), F.size(x))).alias("repeated_lines"),
            (1 - F.try_divide(F.size(F.filter(w, lambda x: x.isin(stop))), F.size(w))).alias("rare_stop_words"),
            F.try_divide(F.size(F.filter(w, lambda x: F.length(x) > 12)), F.size(w)).alias("long_words"),
        ),
    )
    return let(ratios, lambda r: F.array(*[
        F.when(r.n < FEWEST_WORDS, 2).when(r[name] <= good, 1).when(r[name] >= bad, 0).otherwise(2) for name, (good, bad) in LABELLERS.items()
    ]))


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, passes: int = 100) -> np.ndarray:
    """The probability that a document is good, for each row of ``patterns`` (votes seen ``counts`` times).

    Expectation-maximisation over how each labeller votes on good and on bad documents, from
    the majority's verdict on.
    """
    one_hot = np.eye(3)[patterns][:, :, :2]  # no vote is no evidence
    good = (0.5 + (patterns == 1).sum(1)) / (1 + (patterns < 2).sum(1))
    for _ in range(passes):
        log_odds = np.zeros((len(patterns), 2))
        for side, share in enumerate((1 - good, good)):
            weight = share * counts
            rates = np.einsum("p,plv->lv", weight, one_hot) + 0.5
            rates /= rates.sum(1, keepdims=True)
            log_odds[:, side] = np.log(weight.sum() + 1) + np.einsum("plv,lv->p", one_hot, np.log(rates))
        good = 1 / (1 + np.exp(np.clip(log_odds[:, 0] - log_odds[:, 1], -500, 500)))
    return good


def features(text: Column) -> Column:
    """Each word, and its shape: a run of small letters is one control character, a run of capitals another."""
    shapes = F.regexp_replace(F.regexp_replace(text, r"\p{Ll}+", "\x01"), r"\p{Lu}+", "\x02")
    return F.concat(_words(text), _words(shapes))


def train(docs: DataFrame, text_col: str = "text", sample: int = 20_000, size: int = 1 << 16) -> PipelineModel | None:
    """A hashed logistic scorer of the labellers' joint verdict; None if there is no text to learn from.

    The labellers are weighed over all documents; their vote patterns, at most three to the
    power of their number, are all that the driver sees.  The scorer is fitted to about
    ``sample`` documents chosen by the text's hash, each as good and as bad as its votes say.
    """
    text = docs.select(F.col(text_col).alias("text")).filter("text <> ''")
    seen = text.select(votes(F.col("text")).alias("votes")).groupBy("votes").count().collect()
    if not seen:
        return None
    counts = np.array([r["count"] for r in seen])
    good = fit_labellers(np.array([r.votes for r in seen]), counts)
    verdicts = docs.sparkSession.createDataFrame([(r.votes, float(p)) for r, p in zip(seen, good)], "votes array<int>, good double")
    chosen = text.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(min(1, sample / counts.sum()) * (1 << 20)) + 1)
    labelled = chosen.select(votes(F.col("text")).alias("votes"), features(F.col("text")).alias("features")).join(F.broadcast(verdicts), "votes")
    sides = F.array(F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight")))
    rows = saved(labelled.select("features", F.inline(sides)).filter("weight > 0.001"))
    scorer = LogisticRegression(featuresCol="shares", weightCol="weight", regParam=1e-4, maxIter=25)
    stages = [HashingTF(numFeatures=size, inputCol="features", outputCol="hashed"), Normalizer(p=2.0, inputCol="hashed", outputCol="shares"), scorer]
    return Pipeline(stages=stages).fit(rows)


def score(docs: DataFrame, model: PipelineModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality``, from 0 to 1; 0 where there are no words.  A column of that name is replaced."""
    if model is None:
        return docs.withColumn("quality", F.lit(0.0))
    row = F.struct(*[F.col(c) for c in docs.columns if c != "quality"])
    scored = model.transform(docs.select(row.alias("row"), features(F.col(text_col)).alias("features")))
    quality = F.when(F.size("features") > 0, vector_to_array("probability")[1]).otherwise(0.0)
    return scored.select("row.*", quality.alias("quality"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it is more likely good than bad."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return score(docs, train(docs)).select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))
