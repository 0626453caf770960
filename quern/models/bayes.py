"""A binary multinomial naive Bayes text classifier, trained with aggregations and scored with a join."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, log, struct, when

from quern.functions.numeric import activate
from quern.operators.lookup import Lookup
from quern.operators.tfidf import Vocabulary, count_terms, term_frequencies
from quern.runtime import cached, create_local_df, materialize
from quern.sources.outputs import JobOutputs

DOCUMENTS_PER_TASK = 100_000


def term_log_odds(
    weights_df: DataFrame,
    label: str,
    term: str = "term",
    by: Sequence[str] = (),
    smoothing: float = 1.0,
) -> DataFrame:
    """Compute each term's ``total`` training weight and its ``coefficient`` in the log odds of ``label``.

    A term's class-conditional probability is proportional to its total weight in that class plus ``smoothing``.
    """
    is_positive = col(label).cast("boolean")
    class_sums = (
        (F.sum(when(in_class, col("weight")).otherwise(0)) + smoothing).alias(name)
        for name, in_class in (("yes", is_positive), ("no", ~is_positive))
    )
    term_stats_df = weights_df.groupBy(*by, term).agg(
        F.sum("weight").alias("total"), *class_sums
    )
    term_stats_df = materialize(
        term_stats_df.withColumn("_group", struct(lit(0).alias("_"), *by))
    )
    group_offsets = Lookup.of(
        term_stats_df.groupBy("_group").agg(
            log(F.sum("yes") / F.sum("no")).alias("_offset")
        )
    )
    coefficient = log(col("yes") / col("no")) - col("_offset")
    return group_offsets.join(term_stats_df, ["_group"]).select(
        *by, term, "total", coefficient.alias("coefficient")
    )


def with_posterior(
    documents: DataFrame,
    weights_df: DataFrame,
    keys: list[str],
    prior_log_odds: float = 0.0,
) -> DataFrame:
    """Add ``probability`` from each document's ``weight`` and ``coefficient`` rows, using the prior if it has none."""
    evidence_df = weights_df.groupBy(*keys).agg(
        F.sum(col("weight") * col("coefficient")).alias("_evidence")
    )
    probability = activate(coalesce("_evidence", lit(0.0)) + prior_log_odds, "sigmoid")
    return (
        documents.join(evidence_df, keys, "left")
        .withColumn("probability", probability)
        .drop("_evidence")
    )


@dataclass(frozen=True)
class BayesClassifier:
    """A naive Bayes model stored as a TF-IDF vocabulary with a ``coefficient`` and training ``mean_weight`` per term."""

    vocabulary: Vocabulary
    prior_log_odds: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        key: str,
        label: str,
        max_terms: int | None = 5000,
        smoothing: float = 1.0,
    ) -> BayesClassifier:
        """Fit on ``tokens`` and a boolean ``label``, using the class frequencies as priors."""
        return cls.fit_several(documents, key, label, [(max_terms, smoothing)])[0]

    @classmethod
    def fit_several(
        cls,
        documents: DataFrame,
        key: str,
        label: str,
        param_grid: Sequence[tuple[int | None, float]],
    ) -> list[BayesClassifier]:
        """Fit one classifier per ``(max_terms, smoothing)`` pair, counting and shuffling the terms only once."""
        num_docs, num_positive = documents.agg(
            F.count("*"), count_if(col(label).cast("boolean"))
        ).first()
        if not num_docs:
            raise ValueError("There are no documents to learn from.")
        log_pos, log_neg = (
            math.log(count) if count else -math.inf
            for count in (num_positive, num_docs - num_positive)
        )

        def fit_one(
            counts_df: DataFrame, vocabulary: Vocabulary, smoothing: float
        ) -> BayesClassifier:
            log_odds_df = term_log_odds(
                vocabulary.weigh(counts_df, key), label, smoothing=smoothing
            )
            log_odds_df = log_odds_df.withColumn(
                "mean_weight", col("total") / num_docs
            ).drop("total")
            return cls(
                Vocabulary(Lookup.of(vocabulary.terms.join(log_odds_df, ["term"]))),
                log_pos - log_neg,
            )

        counts_df = count_terms(documents, [key, label])
        if len(param_grid) == 1:
            return [
                fit_one(
                    counts_df, Vocabulary.fit(counts_df, num_docs, max_terms), smoothing
                )
                for max_terms, smoothing in param_grid
            ]
        partitioned_df = counts_df.repartition(
            math.ceil(num_docs / DOCUMENTS_PER_TASK), key
        ).sortWithinPartitions(key)
        with cached(partitioned_df) as cached_df:
            freq_df = materialize(term_frequencies(cached_df))
            return [
                fit_one(
                    cached_df, Vocabulary.of(freq_df, num_docs, max_terms), smoothing
                )
                for max_terms, smoothing in param_grid
            ]

    def score(self, documents: DataFrame, key: str) -> DataFrame:
        """Add ``probability``, the posterior of the positive class."""
        return with_posterior(
            documents, self._weigh(documents, key), [key], self.prior_log_odds
        )

    def explain(self, documents: DataFrame, key: str) -> DataFrame:
        """Return ``(key, term, weight, coefficient, contribution)`` for each document's in-vocabulary terms.

        The log odds are linear, so a term's Shapley value relative to the training set has a closed form.
        """
        contribution = expr("coefficient * (weight - mean_weight) AS contribution")
        return self._weigh(documents, key).select(
            key, "term", "weight", "coefficient", contribution
        )

    def _weigh(self, documents: DataFrame, key: str) -> DataFrame:
        return self.vocabulary.weigh(count_terms(documents, [key]), key)

    def save(self, outputs: JobOutputs) -> None:
        """Save the model as the ``terms`` and ``prior`` tables."""
        prior_df = create_local_df(
            outputs.spark, [(self.prior_log_odds,)], "log_odds DOUBLE"
        )
        outputs.tables(terms=self.vocabulary.terms.table, prior=prior_df)

    @classmethod
    def load(cls, outputs: JobOutputs) -> BayesClassifier:
        """Load a model written by ``save``."""
        return cls(
            Vocabulary(Lookup.of(outputs.read("terms"))),
            outputs.read("prior").first().log_odds,
        )
