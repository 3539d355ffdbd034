"""Resample a corpus to target domain proportions using soft domain assignments.

A classifier trained on a labelled table gives each document a posterior over the domains. Sampled at
rate r, a document of n tokens contributes r * n * posterior tokens to them in expectation. Projected gradient
descent then fits one non-negative sampling rate per document so that these totals match the targets in the
least-squares sense.

Documents are never grouped by domain, so a dominant domain does not cause skew. Each descent step is one
pass over a few values per document and returns one total per domain.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    greatest,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tideweir.llm.batches import (
    to_list_array,
    pack_rows,
    unpack,
    sanitize_text,
    with_arrow_columns,
)
from tideweir.llm.learning import minimise, softmax, stratified_texts
from tideweir.llm.staging import staging
from tideweir.llm.words import hashed_bags, split_words
from tideweir.operators.keyed import lookup
from tideweir.session import truncate_lineage

log = logging.getLogger(__name__)

UNKNOWN_DOMAIN = "unknown"
MAX_DOMAINS = 1_000

_RIDGE = 0.05
_DAMPING = 1e-6


@dataclass(frozen=True)
class DomainModel:
    """Softmax regression on hashed bag-of-words features. The last row of ``weights`` holds the intercepts."""

    domains: Sequence[str]
    weights: np.ndarray

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the domain posterior and word count of each full text."""
        features, word_counts = _bag_of_words_features(texts, len(self.weights) - 1)
        return (
            softmax(features @ self.weights[:-1] + self.weights[-1]).astype(np.float32),
            word_counts,
        )


def train_domains(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "domain",
    *,
    id_column: str = "doc_id",
    text: str = "text",
    max_labelled: int = 10_000,
    buckets: int = 1_024,
) -> DomainModel:
    """Train a domain classifier on at most ``max_labelled`` documents that have a label in ``labels``.

    Sampling is stratified so that rare domains are learned too: each gets at least one document, even if that
    exceeds ``max_labelled``. The intercepts are then corrected to match the true domain frequencies.

    Null labels and labels without a matching document are ignored, and near-duplicate texts count once.
    With no labels, the only domain is `UNKNOWN_DOMAIN`. More than `MAX_DOMAINS` domains raise an error, since
    fitting a mixture needs memory quadratic in the number of domains.
    """
    labelled_df, sampling_fractions = stratified_texts(
        docs, labels, col(label), id_column, text, max_labelled, MAX_DOMAINS
    )

    def extract_features(texts: pa.Array) -> list:
        return [pack_rows(_bag_of_words_features(texts, buckets)[0].astype(np.float16))]

    features_df = with_arrow_columns(
        labelled_df, [col("text")], "bag binary", extract_features
    )
    sample = features_df.select("digest", "label", "bag").toArrow()
    if not len(sample):
        return DomainModel([UNKNOWN_DOMAIN], np.zeros((buckets + 1, 1)))
    sample = sample.sort_by([("digest", "ascending"), ("label", "ascending")])
    domains, class_ids = np.unique(sample["label"].to_numpy(), return_inverse=True)
    word_features = unpack(sample["bag"], np.float16).reshape(-1, buckets)
    features = np.hstack(
        [word_features, np.ones((len(word_features), 1))], dtype=np.float32
    )
    targets = np.eye(len(domains))[class_ids]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        probs = softmax(
            (features @ params.reshape(buckets + 1, -1).astype(np.float32)).astype(
                float
            )
        )
        loss = (
            -np.log(np.maximum((probs * targets).sum(axis=1), 1e-300)).sum()
            + _RIDGE * (params @ params) / 2
        )
        return (
            loss,
            ((probs - targets).astype(np.float32).T @ features).T.ravel()
            + _RIDGE * params,
        )

    weights = minimise(
        objective, np.zeros((buckets + 1) * len(domains)), tolerance=1e-5
    ).reshape(buckets + 1, -1)
    weights[-1] -= np.log([sampling_fractions[domain] for domain in domains])
    return DomainModel(domains.tolist(), weights)


def _bag_of_words_features(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    return hashed_bags(words, num_buckets), words.counts


@dataclass(frozen=True)
class DescentHistory:
    """The gradient descent steps taken so far, each with one value per domain.

    A document's sampling rate is recomputed from its posterior by replaying the steps, so rates are never
    stored and a retried task produces the same values.
    """

    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = np.full(len(posteriors), min(self.start, self.max_rate), float)
        for step in self.steps:
            rates = np.clip(rates - posteriors @ step, 0, self.max_rate)
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the available, target and expected token counts per domain."""

    model: DomainModel
    descent: DescentHistory
    available: Mapping[str, float]
    targets: Mapping[str, float]
    expected: Mapping[str, float]

    def shortfalls(self, tolerance: float = 0.01) -> dict[str, float]:
        """Return the token deficit of each domain where it exceeds ``tolerance`` times the target."""
        deficits = {
            domain: target - self.expected[domain]
            for domain, target in self.targets.items()
        }
        return {
            domain: deficit
            for domain, deficit in deficits.items()
            if deficit > tolerance * self.targets[domain]
        }

    def rate(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text: str = "text",
        seed: int = 0,
    ) -> DataFrame:
        """Add ``n_words``, the per-domain ``posterior``, the most likely ``domain``, ``rate`` and ``copies``.

        ``copies`` is the rate stochastically rounded using a hash of the id, the text and ``seed``, so its
        expected value is the rate. A null text is treated as empty, and ties go to the first domain.
        Identical rows get identical results, and existing columns with the output names are overwritten.
        """

        def compute_rates(texts: pa.Array, random_draws: pa.Array) -> list:
            posteriors, word_counts = self.model.judge(texts)
            rates = self.descent.rates(posteriors)
            posterior_lists = to_list_array(
                posteriors.ravel(), np.full(len(texts), len(self.model.domains))
            )
            predicted_domains = pa.array(self.model.domains).take(
                posteriors.argmax(axis=1)
            )
            return [
                word_counts,
                posterior_lists,
                predicted_domains,
                rates,
                _sample_copy_counts(rates, random_draws),
            ]

        output_schema = "n_words long, posterior array<float>, domain string, rate double, copies int"
        return with_arrow_columns(
            docs,
            _text_and_random_draw(id_column, text, seed),
            output_schema,
            compute_rates,
        )

    def draw(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text: str = "text",
        seed: int = 0,
    ) -> DataFrame:
        """Return the resampled corpus: each row of ``docs``, unchanged, repeated ``copies`` times (see `rate`)."""

        def compute_copies(texts: pa.Array, random_draws: pa.Array) -> list:
            return [
                _sample_copy_counts(
                    self.descent.rates(self.model.judge(texts)[0]), random_draws
                )
            ]

        copies_column = f"copies_{uuid.uuid4().hex}"
        copies_df = with_arrow_columns(
            docs,
            _text_and_random_draw(id_column, text, seed),
            f"{copies_column} int",
            compute_copies,
        )
        return copies_df.withColumn(
            copies_column, explode(array_repeat(lit(0), col(copies_column)))
        ).drop(copies_column)


def with_group_totals(rates_df: DataFrame, group: str) -> DataFrame:
    """Add word totals per ``group`` (e.g. source), before and after resampling, to the output of `Mixture.rate`."""
    resampled_words = col("copies") * col("n_words")
    aggregates = {
        f"{group}_words": F.sum("n_words"),
        f"{group}_words_mixed": F.sum(resampled_words),
    }
    rates_df = truncate_lineage(rates_df.drop(*aggregates))
    return lookup(
        rates_df,
        rates_df.groupBy(group).agg(
            *[total.alias(name) for name, total in aggregates.items()]
        ),
        group,
    )


def _text_and_random_draw(id_column: str, text: str, seed: int) -> list[Column]:
    random_draw = (
        shiftrightunsigned(xxhash64(lit(seed), col(id_column), col(text)), 11) / 2.0**53
    )
    return [sanitize_text(text), random_draw]


def _sample_copy_counts(rates: np.ndarray, random_draws: pa.Array) -> np.ndarray:
    return (np.floor(rates) + (random_draws.to_numpy() < rates % 1)).astype(np.int32)


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float] | None = None,
    *,
    smoothing: float = 0.7,
    budget: float = 1.0,
    max_rate: float = 4.0,
    text: str = "text",
    tokens: str | None = None,
    max_steps: int = 50,
    tolerance: float = 1e-4,
) -> Mixture:
    """Fit sampling rates in [0, ``max_rate``] that yield ``budget`` times the corpus's tokens, split by ``weights``.

    Domains missing from ``weights`` get a target of 0, and domains unknown to the model are logged and skipped.
    By default, each domain's weight is its corpus proportion raised to the power ``smoothing``. Token counts
    are word counts, or the values of the ``tokens`` column with null treated as 0. Duplicate rows are each counted.

    If a domain cannot reach its target even at ``max_rate``, the deficit is logged and reported by the mixture's
    ``shortfalls``. It is redistributed to the other domains by weight, so a scarce domain never shrinks the mixture.

    The descent stops once no total changes by more than ``tolerance`` times the token budget in one step. If the
    corpus is empty or has no tokens, every rate is ``budget``, capped at ``max_rate``.
    """
    if (
        budget < 0
        or max_rate <= 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "the budget and the weights must not be negative, and max_rate must be positive"
        )

    def predict_posteriors(texts: pa.Array) -> list:
        posteriors, word_counts = model.judge(texts)
        return [pack_rows(posteriors), word_counts]

    input_df = docs.select(
        sanitize_text(text).alias("text"),
        (col(tokens) if tokens else lit(None)).alias("given"),
    )
    predictions_df = with_arrow_columns(
        input_df, [col("text")], "posterior binary, words long", predict_posteriors
    )
    token_count = greatest(col("given" if tokens else "words").cast("long"), lit(0))
    num_domains = len(model.domains)

    with staging(docs.sparkSession, "mixing") as stage:
        corpus = stage(predictions_df.select("posterior", token_count.alias("tokens")))
        gram = _sum_over_corpus(
            corpus,
            num_domains * num_domains,
            lambda posteriors, counts: (posteriors.T * counts) @ posteriors,
        )
        gram = gram.reshape(num_domains, num_domains)
        available = gram.sum(axis=1)
        proportions = _normalise_weights(model.domains, weights, available**smoothing)
        descent, targets = (
            DescentHistory(budget, max_rate),
            budget * available.sum() * proportions,
        )
        capped_targets = _cap_and_redistribute(targets, max_rate * available)
        expected = min(budget, max_rate) * available
        # With the residuals preconditioned by the inverse Gram matrix, a unit step never overshoots,
        # and is exact unless a rate is clipped to a bound.
        preconditioner = np.linalg.inv(gram + _DAMPING * np.diag(available + 1))
        for _ in range(max_steps):
            if np.abs(expected - capped_targets).max() <= tolerance * targets.sum():
                break
            descent = replace(
                descent,
                steps=(*descent.steps, preconditioner @ (expected - capped_targets)),
            )
            previous, expected = expected, _expected_tokens(
                corpus, descent, num_domains
            )
            if np.abs(expected - previous).max() <= tolerance * targets.sum():
                break
    totals_by_domain = [
        dict(zip(model.domains, totals.tolist()))
        for totals in (available, targets, expected)
    ]
    mixture = Mixture(model, descent, *totals_by_domain)
    for domain, deficit in mixture.shortfalls().items():
        log.warning(
            "%s falls %.0f tokens short of its target of %.0f",
            domain,
            deficit,
            mixture.targets[domain],
        )
    return mixture


def _normalise_weights(
    domains: Sequence[str], weights: Mapping[str, float] | None, default: np.ndarray
) -> np.ndarray:
    if unknown_domains := sorted(set(weights or ()) - set(domains)):
        log.warning(
            "no labelled document belongs to %s; the other domains share the budget",
            ", ".join(unknown_domains),
        )
    raw_weights = (
        default
        if weights is None
        else np.array([weights.get(domain, 0) for domain in domains], float)
    )
    return raw_weights / raw_weights.sum() if raw_weights.any() else raw_weights


def _cap_and_redistribute(targets: np.ndarray, caps: np.ndarray) -> np.ndarray:
    """Clip the targets to ``caps`` and redistribute the excess proportionally among the uncapped domains."""
    adjusted, is_active = targets, targets > 0
    while (adjusted > caps)[is_active].any():
        is_active &= adjusted < caps
        adjusted = np.minimum(adjusted, caps)
        if is_active.any():
            adjusted[is_active] = (
                (targets.sum() - adjusted[~is_active].sum())
                * targets[is_active]
                / targets[is_active].sum()
            )
    return adjusted


def _expected_tokens(
    corpus: DataFrame, descent: DescentHistory, num_domains: int
) -> np.ndarray:
    return _sum_over_corpus(
        corpus,
        num_domains,
        lambda posteriors, counts: (descent.rates(posteriors) * counts) @ posteriors,
    )


def _sum_over_corpus(
    corpus: DataFrame,
    size: int,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``batch_fn(posteriors, token_counts)`` over all batches into a flat vector of length ``size``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            posteriors = unpack(batch["posterior"], np.float32).reshape(len(batch), -1)
            total += batch_fn(
                posteriors, batch["tokens"].to_numpy().astype(float)
            ).ravel()
        yield pa.record_batch({"place": np.arange(size), "value": total})

    sums = dict(
        corpus.mapInArrow(sum_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
        .collect()
    )
    return np.array([sums.get(i, 0.0) for i in range(size)])
