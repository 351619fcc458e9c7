"""Language identification: predict the language whose character model has the lowest cross-entropy, or reject the text.

Rejection is calibrated on labelled texts held out from a preliminary model, which give the mean and standard
deviation of each language's cross-entropy. By Cantelli's inequality, at most 1 / (1 + z^2) of a language's texts lie
z or more standard deviations above the mean, whatever their distribution. A text is rejected if that bound is below
`false_rejection_rate`.
"""

import math
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import (
    column,
    prepare_workers,
    sanitize_text,
    with_struct_fields,
)
from ledgerloom.llm.kneser_ney import (
    Alphabet,
    CharacterModel,
    alphabet,
    count_ngrams,
    cross_entropies,
    fit_models,
    sum_counts,
)
from ledgerloom.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAMS = 2_000_000
FALSE_REJECTION_RATE = 0.01
HOLDOUT_MODULUS = 10
MIN_CALIBRATION_TEXTS = 3
# Long texts vary more by topic than by sampling noise, so cap the effective number of independent symbols.
MAX_EFFECTIVE_LENGTH = 200
# Minimum per-symbol standard deviation in bits. Real languages vary at least this much, though a small sample may not.
MIN_SPREAD = 1.0

_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, n_symbols long, rejected boolean"


class Calibration(NamedTuple):
    """A language's mean cross-entropy (`usual`) and its standard deviation times sqrt(effective length) (`spread`)."""

    usual: float = math.inf
    spread: float = MIN_SPREAD


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trained per-language models. A language with too few holdout texts to calibrate never rejects a text."""

    models: dict[str, CharacterModel]
    calibrations: dict[str, Calibration] = field(default_factory=dict)
    symbols: Alphabet = field(default_factory=alphabet)

    def predict(
        self, texts: pa.Array, false_rejection_rate: float = FALSE_REJECTION_RATE
    ) -> pa.StructArray:
        batch = self.symbols.windows(texts)
        n_symbols = np.diff(batch.offsets)
        is_undetermined = (n_symbols == 0) | (not self.models)
        langs = list(self.models) or [UNDETERMINED]
        entropies = (
            cross_entropies(list(self.models.values()), batch)
            if self.models
            else np.zeros((1, len(texts)))
        )
        best_index = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        effective_length = _effective_length(n_symbols)

        mean, stddev = np.array(
            [self.calibrations.get(lang, Calibration()) for lang in langs]
        )[best_index].T
        outlier_score = (
            (np.maximum(min_entropy - mean, 0) / stddev) ** 2
            * effective_length
            * false_rejection_rate
            / (1 - false_rejection_rate)
        )
        posterior = 1 / np.exp2((min_entropy - entropies) * effective_length).sum(
            axis=0
        )
        return pa.record_batch(
            {
                "lang_pred": pa.array([*langs, UNDETERMINED]).take(
                    np.where(is_undetermined, len(langs), best_index)
                ),
                "score": np.where(
                    is_undetermined, 0.0, posterior / (1 + outlier_score)
                ),
                "cross_entropy": pa.array(min_entropy, mask=is_undetermined),
                "n_symbols": n_symbols,
                "rejected": (n_symbols == 0) | (outlier_score > 1),
            }
        ).to_struct_array()


def train_identifier(
    docs: DataFrame,
    max_ngrams: int = MAX_NGRAMS,
    text: str = "text",
    lang: str = "lang",
) -> LanguageIdentifier:
    """Train on the full text of every labelled row. Rows with a null language or no letters are ignored.

    Duplicate rows count each time. The holdout split is by text hash, so duplicates land in the same split, and the
    final models are fitted on the holdout texts too. `max_ngrams` bounds what is collected and later broadcast.
    """
    prepare_workers(docs.sparkSession)
    examples = docs.select(
        column(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    ).dropna()
    is_holdout = F.xxhash64("text") % HOLDOUT_MODULUS == 0
    holdout = examples.filter(is_holdout)
    train_counts = materialize(
        count_ngrams(examples.filter(~is_holdout)), "n-gram-counts"
    ).rows
    calibrations = _calibrate(
        LanguageIdentifier(fit_models(train_counts, max_ngrams)), holdout
    )
    all_counts = sum_counts(train_counts.unionByName(count_ngrams(holdout)))
    return LanguageIdentifier(fit_models(all_counts, max_ngrams), calibrations)


def identify_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
    text: str = "text",
) -> DataFrame:
    """Add `lang_pred`, `score`, `cross_entropy`, `n_symbols` and `rejected`, replacing any columns with these names.

    Predictions use only the text, without truncation. `lang_pred` is the best language even if the text is rejected;
    ties are broken by name. `score`, from 0 to 1, is its posterior probability among the known languages, penalized
    for outliers and halved at the rejection threshold. A text that is null or has no letters is labelled `und` with
    score 0 and rejected. If the identifier has no models, all other texts are also `und`, but not rejected. All rows
    are preserved, including duplicates, and empty input gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    broadcast_identifier = docs.sparkSession.sparkContext.broadcast(identifier)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_identifier.value.predict(texts, false_rejection_rate)

    return with_struct_fields(docs, predict.asNondeterministic()(sanitize_text(text)))


def _calibrate(
    identifier: LanguageIdentifier, holdout: DataFrame
) -> dict[str, Calibration]:
    weight = _effective_length(F.col("n_symbols"))
    entropy = F.col("cross_entropy")
    stats = (
        identify_language(holdout, identifier)
        .filter("lang = lang_pred AND n_symbols > 0")
        .groupBy("lang")
        .agg(
            F.count("*"),
            F.sum(weight),
            F.sum(weight * entropy),
            F.sum(weight * entropy * entropy),
        )
    )
    return {
        lang: Calibration(
            weighted_sum / total_weight,
            math.sqrt(
                max(
                    MIN_SPREAD**2,
                    (sum_squares - weighted_sum**2 / total_weight) / (n_texts - 1),
                )
            ),
        )
        for lang, n_texts, total_weight, weighted_sum, sum_squares in stats.collect()
        if n_texts >= MIN_CALIBRATION_TEXTS and lang in identifier.models
    }


def _effective_length(n_symbols):
    """Return a length that is close to `n_symbols` for short texts and approaches MAX_EFFECTIVE_LENGTH for long ones."""
    return n_symbols * MAX_EFFECTIVE_LENGTH / (n_symbols + MAX_EFFECTIVE_LENGTH)
