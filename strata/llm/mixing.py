"""Mixing documents so that domains reach target shares of all tokens.

A classifier fitted on a labelled table gives each document a posterior over the
domains, so a document may belong to several in part. Projected gradient descent
then finds a rate for each document, at which it should be taken, so that the
expected tokens of each domain match the targets.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.linear_text import Settings, collect_examples, fit, score
from strata.llm.staging import staged
from strata.llm.wordbytes import text_slices, word_bounds

TRAINING_DOCUMENTS = 8192

# Rounds within which the search for rates has to gain a tenth.
PATIENCE = 5

# Share of all tokens for documents of low (0) and high (1) quality.
QUALITY_TARGETS = {0: 0.03, 1: 0.97}


def domain_posteriors(docs: DataFrame, labels: DataFrame, domains: list[int],
                      limit: int = TRAINING_DOCUMENTS, settings: Settings = Settings()) -> DataFrame:
    """Each row as ``document`` with its number of words (``tokens``) and its ``posterior``.

    One model per domain tells it from the rest; their scores are scaled to sum to 1.
    """
    examples = collect_examples(docs, labels, limit, settings.bits)
    models = [fit([(own, int(label == domain)) for own, label in examples], settings) for domain in domains]

    @F.arrow_udf("struct<tokens: bigint, posterior: array<double>>")
    def judge(texts: pa.Array) -> pa.Array:
        scores = np.array([score(texts, model, settings.bits) for model in models]) + 1e-9
        posterior = pa.FixedSizeListArray.from_arrays((scores / scores.sum(0)).T.ravel(), len(domains))
        tokens = [np.diff(word_bounds(data, offsets)[2]) for _, data, offsets in text_slices(texts)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([*tokens, []]).astype(np.int64)), posterior.cast(pa.list_(pa.float64()))],
            ["tokens", "posterior"])

    judged = docs.select(F.struct("*").alias("document"), judge("text").alias("judged"))
    return judged.select("document", "judged.tokens", "judged.posterior")


def _rate(steps: list[np.ndarray], most: float | None) -> Column:
    """A document's rate after the given gradient steps: it starts at 1 and stays in bounds."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*(F.array(*(F.lit(float(v)) for v in step)) for step in steps))

    def advance(rate: Column, step: Column) -> Column:
        slope = F.aggregate(F.zip_with("posterior", step, lambda p, e: p * e), F.lit(0.0), lambda a, b: a + b)
        moved = F.greatest(F.lit(0.0), rate - slope)
        return moved if most is None else F.least(F.lit(float(most)), moved)

    return F.aggregate(moves, F.lit(1.0), advance)


def _shares_missed(have: np.ndarray, shares: np.ndarray) -> float:
    """The largest gap between a domain's share of all tokens and its target."""
    return float(np.abs(have / have.sum() - shares).max()) if have.sum() else float("inf")


def fit_rates(members: DataFrame, shares: np.ndarray, most: float | None = None,
              rounds: int = 40, tolerance: float = 0.002) -> Column:
    """The rate at which to take a document, as a function of its ``posterior``.

    Minimises the squared difference between expected and wanted tokens per domain,
    each relative to the domain's own tokens, over rates from 0 to ``most``. So weighted,
    a step of full length never overshoots and small domains move as fast as large ones.
    A round is one distributed sum over ``tokens`` and ``posterior`` of ``members``. A rate
    depends only on the posterior and the steps so far, so no state is kept between rounds.

    Without a highest rate the total stays as it is. With one, the total is fitted too:
    it shrinks to what the scarcest domain allows. Where no rates reach the targets, since
    every document belongs to all domains in part, the search stops once it no longer
    gains and a warning names the shares it reached.
    """
    def expected(steps: list[np.ndarray]) -> np.ndarray:
        taken = _rate(steps, most) * F.col("tokens")
        sums = members.agg(*(F.sum(taken * F.col("posterior")[k]) for k in range(len(shares)))).first()
        return np.array([value or 0.0 for value in sums])

    first = have = expected([])
    if not first.sum():
        return F.lit(1.0)
    # Domains without any tokens cannot limit the total.
    there = (shares > 0) & (first > 0)
    highest = (most or 0) * (first[there] / shares[there]).min(initial=np.inf)
    weight = np.divide(first.sum(), first, out=np.zeros(len(first)), where=first > 0)
    steps: list[np.ndarray] = []
    missed: list[float] = []
    while True:
        total = first.sum()
        if most is not None and there.any():
            total = min(total, highest, (weight * shares * have).sum() / (weight * shares ** 2).sum())
        error = (have - shares * total) / first.sum()
        missed.append(_shares_missed(have, shares) if most is not None else float(np.abs(error).max()))
        stuck = len(missed) > PATIENCE and missed[-1] > 0.9 * missed[-1 - PATIENCE]
        if missed[-1] <= tolerance or stuck or len(steps) == rounds:
            break
        steps.append(error * weight)
        have = expected(steps)
    if missed[-1] > tolerance:
        reached = ", ".join(f"{share:.4f}" for share in have / max(have.sum(), 1e-300))
        warnings.warn(f"no rates found for the target shares {shares.tolist()}; reached {reached}", stacklevel=2)
    return _rate(steps, most)


def take_at_rates(mixed: DataFrame) -> DataFrame:
    """The documents, each as often as its ``rate`` says; the hash of ``doc_id`` settles fractions."""
    chance = F.pmod(F.xxhash64(F.lit("mix"), "document.doc_id"), F.lit(1 << 30)) / (1 << 30)
    copies = (F.floor("rate") + (chance < F.col("rate") % 1).cast("int")).cast("int")
    return mixed.select("document", F.explode(F.array_repeat(F.lit(0), copies))).select("document.*")


def mix_documents(docs: DataFrame, labels: DataFrame, targets: Mapping[int, float], most: float | None = None) -> DataFrame:
    """Rates that bring the domains of ``docs`` to their target shares of tokens.

    ``labels`` has ``doc_id`` and ``label`` (a domain). Returns each row of ``docs`` as
    the struct ``document``, with ``tokens`` (words), ``posterior`` (per domain, in the
    order of ``targets``) and ``rate``. With ``most=1`` no document is repeated. Null and
    empty texts have no tokens and a rate like other documents of their posterior;
    repeated rows get equal rates; an empty table gives no rows.
    """
    judged = domain_posteriors(docs, labels, list(targets))
    shares = np.array(list(targets.values()), float) / sum(targets.values())
    rate = fit_rates(staged(judged.select("tokens", "posterior")), shares, most)
    return judged.withColumn("rate", rate)


def quality_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))


def document_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate of every stored document for a corpus with 97 % high-quality tokens."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    mixed = mix_documents(docs, quality_labels(spark, source_dir), QUALITY_TARGETS)
    return mixed.select("document.doc_id", "tokens", F.col("posterior")[1].alias("high_quality"), "rate")
