"""Document quality: text evidence combined with what is known of the host and path."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored, table

EDGE = 1e-6  # probabilities are kept this far from 0 and 1


def text_features(text: Column) -> dict[str, Column]:
    """Shares of kinds of characters and words in the whole text; all are 0 for an empty one."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    length = F.length(text)
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    per = lambda part, whole: F.when(whole > 0, part / whole).otherwise(0.0)
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    return {
        "letters": per(left(r"\P{L}+"), length),
        "capitals": per(left(r"\P{Lu}+"), length),
        "marks": per(left(r"[\p{L}\p{N}\s.,]+"), length),
        # Logarithms keep the share of different words comparable between short and long texts.
        "variety": per(F.log1p(F.size(F.array_distinct(words))), F.log1p(F.size(words))),
        "word_length": F.least(per(length, F.size(words)), F.lit(30)) / 30,
        "size": F.log1p(F.size(words)) / 10,
    }


def logit(p: Column) -> Column:
    p = F.greatest(F.lit(EDGE), F.least(F.lit(1 - EDGE), p))
    return F.log(p / (1 - p))


def sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


@dataclass
class TextModel:
    """Log-odds of good quality as a weighted sum of text features, and the share of good texts it was fitted on."""

    weights: dict[str, float]
    intercept: float
    prior: float

    def log_odds(self, text: Column) -> Column:
        features = text_features(text)
        return sum((F.lit(w) * features[name] for name, w in self.weights.items()), F.lit(self.intercept))


def fit_text_model(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_rows: int) -> TextModel:
    """Logistic regression on at most ``label_rows`` labelled documents, chosen by hash of the id.

    Without labels of both kinds the texts give no evidence, and the share of
    good labels (1 without any) is all that counts.
    """
    chosen = labels.where("doc_id is not null and quality is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), (F.col("quality") > 0).cast("double").alias("label")
    ).orderBy(F.xxhash64("doc_id"), "label").limit(label_rows)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    features = text_features(F.col("text"))
    known = stored(texts.join(F.broadcast(chosen), "doc_id").select("label", *(c.alias(k) for k, c in features.items())),
                   "labelled-features")  # broadcast: label_rows rows at most
    n, good = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < good < n:
        prior = good / n if n else 1.0
        return TextModel({}, float(prior * 2 - 1) * 10, min(1 - EDGE, max(EDGE, prior)))
    ready = VectorAssembler(inputCols=list(features), outputCol="features").transform(known)
    fit = LogisticRegression(regParam=1e-4, maxIter=100).fit(ready)
    return TextModel(dict(zip(features, map(float, fit.coefficients))), float(fit.intercept), good / n)


def _strength(groups: DataFrame, mean: str) -> float:
    """Pseudo-documents of a Beta prior around ``mean``, from how much groups differ beyond chance.

    Method of moments over groups of two documents or more.  Groups that differ
    no more than chance allows give a strong prior.
    """
    weight = F.col("n")
    chance = F.col(mean) * (1 - F.col(mean)) / F.col("n")
    spread = F.pow(F.col("good") / F.col("n") - F.col(mean), 2)
    total = groups.where("n > 1").agg(
        F.sum(weight * (spread - chance)) / F.sum(weight), F.sum(weight * F.col(mean) * (1 - F.col(mean))) / F.sum(weight)
    ).first()
    between, within = total if total[0] is not None else (0.0, 0.25)
    return min(1e4, max(1.0, within / between - 1)) if between > 0 else 1e4


def path_quality(scores: DataFrame) -> DataFrame:
    """(host, path, host_quality, path_quality) from (host, path, p), by hierarchical empirical Bayes.

    The expected number of good documents is summed by path, then by host.
    Each host's share is shrunk toward the global one and each path's toward
    its host's, the more so the fewer documents it has.
    """
    paths = stored(scores.groupBy("host", "path").agg(F.sum("p").alias("good"), F.count(F.lit(1)).alias("n")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0] or 0.0
    hosts = stored(hosts.withColumn("mean", F.lit(float(total))), "hosts")
    k = _strength(hosts, "mean")
    shrunk = hosts.select("host", ((F.col("good") + k * F.col("mean")) / (F.col("n") + k)).alias("host_quality"))
    within = stored(paths.join(shrunk, "host"), "paths")
    k = _strength(within, "host_quality")
    return within.select("host", "path", "host_quality",
                         ((F.col("good") + k * F.col("host_quality")) / (F.col("n") + k)).alias("path_quality"))


def with_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    host_col: str = "source", path_col: str = "lang", label_rows: int = 20_000, least: float = 0.5,
) -> DataFrame:
    """All rows and columns of ``docs``, with the columns of their quality in a struct ``_quality``.

    The struct holds ``text_quality`` (from the text alone), ``host_quality``,
    ``path_quality``, ``quality`` and ``kept`` (``quality`` is ``least`` or
    more).  ``quality`` adds the log-odds of the text to those of its path, and
    takes off those of the model's prior.

    ``labels`` has doc_id and quality (1 good, 0 poor).  Null and empty texts
    have the features 0; null hosts and paths are values of their own.
    Repeated rows are scored alike.
    """
    model = fit_text_model(docs, labels, id_col, text_col, label_rows)
    named = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("\0"))
    # Never null, and said to be so: else the planner scores every text a second time to look for nulls.
    odds = F.coalesce(model.log_odds(F.col(text_col)), F.lit(0.0))
    paths = stored(path_quality(docs.select(named(host_col).alias("host"), named(path_col).alias("path"),
                                            sigmoid(odds).alias("p"))), "path-quality")
    rows = docs.select(F.struct("*").alias("doc"), named(host_col).alias("host"), named(path_col).alias("path"),
                       odds.alias("odds"))
    quality = sigmoid(F.col("odds") - logit(F.lit(model.prior)) + logit(F.col("path_quality")))
    return rows.join(paths, ["host", "path"]).withColumn("quality", quality).select(
        "doc.*", F.struct(sigmoid(F.col("odds")).alias("text_quality"), "host_quality", "path_quality", "quality",
                          (F.col("quality") >= least).alias("kept")).alias("_quality")
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document, with its source as host and its language there as path."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "source", "lang")
    return with_quality(docs, table(spark, source_dir, "labels")).select("doc_id", "source", "lang", "_quality.*")
