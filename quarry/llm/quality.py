"""Document quality: text evidence combined with what sites and their sections publish."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import broadcast_if_small, checkpoint, labelled_sample, text_batches

SYMBOLS = b"!\"#$%&*+/<=>?@[\\]^_`{|}~"
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))


def features(text: str | None) -> list[float]:
    """Length, symbols, capitals, digits, repeats, distinct words and word length of a text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n, m = max(1, len(data)), max(1, len(words))

    def share(chars: bytes) -> float:
        return 1 - len(data.translate(None, chars)) / n if data else 0.0

    return [np.log1p(len(words)), min(share(SYMBOLS), 0.3), min(share(CAPITALS), 0.3), min(share(DIGITS), 0.3),
            sum(map(eq, words, islice(words, 1, None))) / m, len(set(words)) / m,
            len(set(words)) / m * np.log1p(len(words)), min(n / m, 20.0)]


@dataclass(frozen=True)
class Evidence:
    """A logistic model; its output is the log likelihood ratio of good against bad."""

    centre: np.ndarray
    weights: np.ndarray
    intercept: float
    good_share: float

    def column(self, text: Column) -> Column:
        """Evidence of each text: over 0 if the text speaks for a good document."""
        centre, weights, intercept = self.centre, self.weights, self.intercept

        @F.arrow_udf("double")
        def evidence(texts: pa.Array) -> pa.Array:
            rows = np.array([features(t.as_py()) for t in texts]).reshape(-1, len(centre))
            return pa.array(np.clip((rows - centre) @ weights + intercept, -30, 30))

        return evidence(text.cast("string"))


def fit_evidence(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = 20_000,
                 id_col: str = "doc_id", text_col: str = "text") -> Evidence:
    """Fit the text model on at most ``max_rows`` labelled documents.

    Only their eight numbers each reach the driver. Without rows of both labels there
    is no evidence for any text.
    """
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    sample = labelled_sample(docs, labels, label_col, max_rows, id_col, text_col)
    rows = sample.select(measured("text").alias("x"), F.col("label").alias("y")).collect()
    x = np.array([r.x for r in rows]).reshape(-1, len(features("")))
    y = np.array([r.y for r in rows], float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    if not 0 < y.sum() < len(y):
        return Evidence(np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0.0, float(share))
    centre, scale = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    w = np.zeros(z.shape[1])
    ridge = np.diag([1.0] * (len(w) - 1) + [1e-6])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p) + 1e-9)[:, None]).T @ z + ridge, z.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return Evidence(centre, w[:-1] / scale, float(w[-1] - np.log(share / (1 - share))), float(share))


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def _shrunk(groups: DataFrame, parent: Column) -> DataFrame:
    """``groups`` (n, good, ...) with ``rate``: their share of good documents, drawn to ``parent``.

    The weight of the parent's rate, in documents, comes from how much the groups'
    shares spread beyond chance (method of moments).
    """
    share = F.col("good") / F.col("n")
    total = groups.agg(F.sum("n").alias("n"), F.sum(F.col("n") * (share - parent) ** 2).alias("spread"),
                       F.sum(parent * (1 - parent)).alias("chance"),
                       F.sum(F.col("n") * parent * (1 - parent)).alias("variance")).first()
    n = total["n"] or 1
    beyond = max(((total["spread"] or 0) - (total["chance"] or 0)) / n, 1e-6)
    strength = min(max((total["variance"] or 0) / n / beyond - 1, 1.0), 1e5)
    return groups.withColumn("rate", (F.col("good") + strength * parent) / (F.col("n") + strength))


def section_rates(docs: DataFrame, evidence: Evidence, site: Column, section: Column,
                  text_col: str = "text") -> DataFrame:
    """(site, section, rate): the expected share of good documents in each section of a site.

    Counts come from the evidence of all documents. Sections with few documents are
    drawn to their site's rate, and such sites to the rate of the whole corpus. Nulls
    form a site or section of their own.
    """
    prior = float(np.log(evidence.good_share / (1 - evidence.good_share)))
    counts = checkpoint(
        docs.select(site.alias("site"), section.alias("section"), evidence.column(F.col(text_col)).alias("evidence"))
        .groupBy("site", "section")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(_chance(F.col("evidence") + prior)).alias("good")))
    total = counts.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = F.lit(min(max(total if total is not None else 0.5, 1e-4), 1 - 1e-4))
    sites = _shrunk(counts.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")), overall)
    sites = sites.select(F.col("site").alias("of"), F.col("rate").alias("site_rate"))
    within = counts.join(sites, F.col("site").eqNullSafe(F.col("of")))
    return _shrunk(within, F.col("site_rate")).select(
        "site", "section", F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), "rate")).alias("rate"))


def score(docs: DataFrame, labels: DataFrame, site: Column, section: Column,
          text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``_quality`` (evidence, section_rate, quality) for every row.

    ``quality`` is the posterior chance that a document is good: the evidence of its
    text added to the log odds of its section. An empty or null text is judged as a
    text without words.
    """
    evidence = fit_evidence(text_batches(docs), labels, text_col=text_col)
    rates = broadcast_if_small(checkpoint(section_rates(docs, evidence, site, section, text_col)).toDF(
        "_site", "_section", "_rate"))
    joined = (docs.withColumn("_evidence", evidence.column(F.col(text_col)))
              .join(rates, site.eqNullSafe(F.col("_site")) & section.eqNullSafe(F.col("_section")), "left"))
    found = F.struct(F.col("_evidence").alias("evidence"), F.col("_rate").alias("section_rate"),
                     _chance(F.col("_evidence") + _log_odds(F.col("_rate"))).alias("quality"))
    return joined.select(*[docs[c] for c in docs.columns], found.alias("_quality"))


def good_documents(docs: DataFrame, labels: DataFrame, site: Column, section: Column,
                   least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose quality is at least ``least``, with the same columns."""
    scored = score(docs, labels, site, section, text_col)
    return scored.filter(F.col("_quality.quality") >= least).drop("_quality")
