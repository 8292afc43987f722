"""Weak supervision for text quality: heuristic labellers and an unsupervised model of their reliability."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplake.llm.documents import WORD_PATTERN, text_or_empty

GOOD, ABSTAIN, JUNK = 1, 0, -1
# The model is fitted on one count per vote pattern, and there are at most 3 ** MAX_LABELLERS patterns.
MAX_LABELLERS = 12

# Ratios over fewer words than this are too noisy, so the labellers abstain.
_MIN_WORDS = 8
# Prior: a labeller rarely flags good text as junk, and detects only some kinds of junk. The prior is weighted as a
# fixed fraction of the documents, so replicating the corpus does not change the model.
_PRIOR_JUNK_RATES = np.array([[0.01], [0.5]])
_PRIOR_SHARE = 0.02


def default_labellers() -> dict[str, Column]:
    """Return overlapping labellers over the ``text`` and ``words`` columns. None uses language-specific vocabulary."""
    word_count = F.size("words")

    def vote(metric: Column, good_below: float, junk_above: float) -> Column:
        label = F.when(word_count < _MIN_WORDS, ABSTAIN).when(metric < good_below, GOOD)
        return label.when(metric > junk_above, JUNK).otherwise(ABSTAIN)

    def matches_per_word(pattern: str) -> Column:
        return F.try_divide(F.regexp_count("text", F.lit(pattern)), word_count)

    adjacent_repeats = F.size(
        F.filter("words", lambda word, i: word == F.get("words", i + 1))
    )
    # Vocabulary grows sublinearly with text length (Heaps' law), so a plain type-token ratio would flag long documents.
    repetitiveness = F.try_divide(
        F.pow(word_count, 0.8), F.size(F.array_distinct("words"))
    )
    trigram_hashes = F.transform(
        "words",
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
    )
    return {
        "symbols": vote(matches_per_word(r"[#$%&*+<=>@\\^_`{|}~]+"), 0.05, 0.2),
        "punctuation_runs": vote(matches_per_word(r"\p{Punct}{2,}"), 0.1, 0.3),
        "words_without_letters": vote(
            matches_per_word(r"\s[^\s\p{L}]++(?!\S)"), 0.1, 0.25
        ),
        "shouting": vote(matches_per_word(r"\p{Lu}{2,}"), 0.1, 0.5),
        "stutter": vote(F.try_divide(adjacent_repeats, word_count), 0.1, 0.3),
        "monotony": vote(repetitiveness, 0.8, 1.1),
        "repeated_phrases": vote(
            1 - F.try_divide(F.size(F.array_distinct(trigram_hashes)), word_count),
            0.3,
            0.6,
        ),
    }


def apply_labellers(docs_df: DataFrame, labellers: Mapping[str, Column]) -> DataFrame:
    """Return the text hash (``content``) and ``votes`` for each row with words. Null votes count as abstentions."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"Give 1 to {MAX_LABELLERS} labellers.")
    texts_df = docs_df.select(text_or_empty().alias("text")).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    tokenized_df = texts_df.withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )
    vote_cols = (
        F.coalesce(F.signum(vote).cast("int"), F.lit(ABSTAIN))
        for vote in labellers.values()
    )
    return tokenized_df.select(
        F.xxhash64("text").alias("content"), F.array(*vote_cols).alias("votes")
    )


@dataclass(frozen=True)
class LabelModel:
    """Model of conditionally independent labellers, each with per-class error rates (Dawid and Skene, 1979).

    ``junk_rates`` holds the fraction of each labeller's votes that are junk, for each true class (good, then junk).
    ``accuracies`` holds the fraction of each labeller's votes that are correct.
    """

    good_share: float
    junk_rates: np.ndarray
    accuracies: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each vote pattern. Abstentions are ignored."""
        log_likelihood = (patterns == JUNK) @ np.log(self.junk_rates.T) + (
            patterns == GOOD
        ) @ np.log1p(-self.junk_rates.T)
        log_joint = log_likelihood + np.log([self.good_share, 1 - self.good_share])
        return np.exp(log_joint[:, 0] - np.logaddexp(log_joint[:, 0], log_joint[:, 1]))


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, max_iterations: int = 500
) -> LabelModel:
    """Fit the label model by expectation-maximization on the distinct vote patterns and their counts.

    The posteriors are initialized so that each junk vote divides the probability that a text is good by four.
    """
    p_good = 0.25 ** (patterns == JUNK).sum(axis=1)
    pattern_weights = counts / max(counts.sum(), 1)
    for _ in range(max_iterations):
        class_weights = np.stack([p_good, 1 - p_good]) * pattern_weights
        junk_votes = (
            class_weights @ (patterns == JUNK) + _PRIOR_SHARE * _PRIOR_JUNK_RATES
        )
        total_votes = class_weights @ (patterns != ABSTAIN) + _PRIOR_SHARE
        junk_rates = junk_votes / total_votes
        # Prevent label switching: a labeller may be uninformative, but its junk vote must never favour the good class.
        junk_rates[1] = junk_rates.max(axis=0)
        correct_votes = class_weights[0] @ (patterns == GOOD) + class_weights[1] @ (
            patterns == JUNK
        )
        good_share = float(np.clip(1 - class_weights[1].sum(), 0.001, 0.999))
        model = LabelModel(
            good_share,
            junk_rates,
            correct_votes / np.maximum(pattern_weights @ (patterns != ABSTAIN), 1e-12),
        )
        prev_p_good = p_good
        p_good = model.posterior(patterns)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
            break
    return model
