"""Hierarchical language identification: predict the family, then the language within it.

Both steps use one-vs-one voting among linear support vector machines (SVMs) on the hashed byte
n-grams of a text's words. A family's classifiers are trained only on its own languages, so their
weights focus on the features that distinguish closely related languages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tasks import (
    sizes_to_offsets,
    map_groups,
    expand_run_indices,
    make_text_udf,
)
from footfall.llm.words import strings_to_bytes, split_terms
from footfall.operators.grouping import top_n_per_group

UNDETERMINED = "und"

# ISO 639-1 codes of related languages. Each unlisted language forms its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

MAX_LANGUAGES = 300

_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 4
_PASSAGE_WORDS = 6
_SVM_COST = 0.5
_EPOCHS = 6
# Converts an SVM margin to log odds, so that a margin of 1 corresponds to about 95% confidence.
_SCORE_SCALE = 3.0

LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages grouped by family, and an SVM weight vector for each class pair."""

    families: tuple[LanguageGroup, ...]
    machines: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]

    def predictor(self, spark: SparkSession):
        """Return a UDF that maps each full text to a struct of `lang_pred` and `score`.

        The score, from 0 to 1, is the product of the lowest pairwise confidences of the predicted
        family and language. Null texts and texts without letters get `und` with score 0, as do all
        texts if the model has no languages. Ties are broken alphabetically.
        """
        broadcast_model = spark.sparkContext.broadcast(self)
        return_type = "struct<lang_pred:string,score:double>"
        return make_text_udf(
            spark, lambda texts: broadcast_model.value._predict(texts), return_type
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        words = split_terms(texts)
        features, feature_counts = _extract_ngram_features(words.vocabulary)
        text_indices, (word_indices, _) = words.owners, expand_run_indices(
            feature_counts
        )
        scale = (
            np.maximum(
                np.bincount(text_indices, feature_counts[words.codes], len(texts)), 1
            )
            ** -0.5
        )

        def predict_one_vs_one(
            classes: Sequence[LanguageGroup],
        ) -> tuple[np.ndarray, np.ndarray]:
            votes = np.zeros((len(classes), len(texts)))
            min_margins = np.full(votes.shape, np.inf)
            for a, b in combinations(range(len(classes)), 2):
                weights = self.machines[classes[a], classes[b]]
                word_scores = np.bincount(
                    word_indices, weights[features], len(feature_counts)
                )
                margin = (
                    np.bincount(text_indices, word_scores[words.codes], len(texts))
                    * scale
                )
                for class_index, class_margin in ((a, margin), (b, -margin)):
                    votes[class_index] += class_margin > 0
                    min_margins[class_index] = np.minimum(
                        min_margins[class_index], class_margin
                    )
            confidence = (1 + np.tanh(_SCORE_SCALE * min_margins / 2)) / 2
            predictions = (votes + confidence / 2).argmax(axis=0)
            return predictions, confidence[predictions, np.arange(len(texts))]

        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            has_letter = pc.match_substring_regex(texts.fill_null(""), r"\pL")
            family_indices, family_scores = predict_one_vs_one(self.families)
            family_indices[~has_letter.to_numpy(zero_copy_only=False)] = -1
            for family_index, family in enumerate(self.families):
                if (in_family := family_indices == family_index).any():
                    language_indices, language_scores = predict_one_vs_one(
                        [(language,) for language in family]
                    )
                    languages[in_family] = np.array(family, object)[
                        language_indices[in_family]
                    ]
                    scores[in_family] = (family_scores * language_scores)[in_family]
        columns = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_language_model(
    labelled_docs: DataFrame,
    rows_per_language: int = 1000,
    passages_per_class: int = 15_000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a model on `text` and `lang`, skipping rows with no label or no letters.

    At most `rows_per_language` distinct texts per language are sampled by hash. Each SVM is fitted
    in its own task, on at most `passages_per_class` short passages per class. Passages are sampled
    from anywhere in those texts, so that the model also performs well on short inputs.
    """
    spark = labelled_docs.sparkSession
    valid_docs = (
        labelled_docs.select("lang", "text")
        .where(F.col("text").rlike(r"\p{L}"))
        .dropna()
    )
    counts = (
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = {language for language, _ in counts}
    groups = [languages.intersection(family) for family in families.values()]
    groups += [{language} for language in languages.difference(*groups)]
    groups = tuple(sorted(tuple(sorted(group)) for group in groups if group))
    class_pairs = list(combinations(groups, 2))
    class_pairs += [((a,), (b,)) for group in groups for a, b in combinations(group, 2)]
    if not class_pairs:
        return LanguageModel(groups, {})

    def lookup_by_language(values: Mapping[str, Column]) -> Column:
        entries = (
            part
            for language, value in values.items()
            for part in (F.lit(language), value)
        )
        return F.create_map(*entries)[F.col("lang")]

    sample_key = F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / (1 << 52)
    sample_fractions = {
        language: F.lit(1.5 * rows_per_language / count) for language, count in counts
    }
    sample = valid_docs.where(
        sample_key < lookup_by_language(sample_fractions)
    ).distinct()
    sample = top_n_per_group(sample, ["lang"], [sample_key], rows_per_language)
    # `duel` is the class pair index n. `seat` is 2n for its first class and 2n + 1 for its second.
    classes = [group for pair in class_pairs for group in pair]
    class_indices = {
        language: F.lit([n for n, group in enumerate(classes) if language in group])
        for language in languages
    }
    training_rows = sample.withColumn(
        "seat", F.explode(lookup_by_language(class_indices))
    )
    training_rows = training_rows.withColumn("duel", F.floor(F.col("seat") / 2))

    def fit_classifiers(batch, offsets):
        for start, stop in zip(offsets, offsets[1:]):
            pair_rows = batch.slice(start, stop - start)
            weights = _fit_linear_svm(
                pair_rows["text"],
                pair_rows["seat"].to_numpy() % 2 == 0,
                passages_per_class,
            )
            yield [pair_rows["duel"][:1], [weights.tobytes()]]

    fitted_weights = map_groups(
        training_rows,
        ["duel"],
        fit_classifiers,
        "duel int, weights binary",
        order=["lang", "place"],
    )
    classifiers = dict.fromkeys(class_pairs, np.zeros(1 << _FEATURE_BITS, np.float32))
    classifiers |= {
        class_pairs[n]: np.frombuffer(weights, np.float32)
        for n, weights in fitted_weights.collect()
    }
    return LanguageModel(groups, classifiers)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in a trained language with a score of at least `min_score`.

    If `wanted` is given, only those languages are accepted. All input columns are preserved.
    """
    prediction = model.predictor(docs.sparkSession)("text")
    trained_languages = [language for family in model.families for language in family]
    accepted_languages = [
        language
        for language in trained_languages
        if wanted is None or language in wanted
    ]
    return docs.where(
        prediction["lang_pred"].isin(accepted_languages)
        & (prediction["score"] >= min_score)
    )


def _extract_ngram_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed byte n-gram features, flattened in word order, and the count per word."""
    word_bytes, offsets = strings_to_bytes(
        pc.binary_join_element_wise(" ", vocabulary, " ", "")
    )
    word_indices, positions = expand_run_indices(np.diff(offsets))
    remaining_bytes = np.diff(offsets)[word_indices] - positions
    features = np.empty((len(word_bytes), _MAX_NGRAM_LENGTH), np.uint32)
    ngrams = np.zeros(len(word_bytes), np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        ngrams = (ngrams << 8) | np.where(
            shift < remaining_bytes, np.roll(word_bytes, -shift), 0
        )
        features[:, shift] = (ngrams * 0x9E3779B1) >> (32 - _FEATURE_BITS)
    return features.ravel(), np.diff(offsets) * _MAX_NGRAM_LENGTH


def _fit_linear_svm(
    texts: pa.Array, labels: np.ndarray, passages_per_class: int
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    rng = np.random.default_rng(0)
    words = split_terms(texts)
    text_indices, passage_positions = expand_run_indices(
        -(-words.sizes // _PASSAGE_WORDS)
    )
    indices_by_class = (
        np.flatnonzero(labels[text_indices] == label) for label in (True, False)
    )
    sample_indices = np.concatenate(
        [rng.permutation(indices)[:passages_per_class] for indices in indices_by_class]
    )
    text_indices = text_indices[sample_indices]
    starts = (
        words.bounds[text_indices] + passage_positions[sample_indices] * _PASSAGE_WORDS
    )
    lengths = np.minimum(words.bounds[text_indices + 1] - starts, _PASSAGE_WORDS)
    passage_indices, word_positions = expand_run_indices(lengths)
    features, feature_counts = _extract_ngram_features(
        words.vocabulary.take(words.codes[starts[passage_indices] + word_positions])
    )
    offsets = sizes_to_offsets(feature_counts)[sizes_to_offsets(lengths)]

    examples = []
    for start, stop, is_positive in zip(offsets, offsets[1:], labels[text_indices]):
        feature_ids, counts = np.unique(features[start:stop], return_counts=True)
        values = (counts * (1 if is_positive else -1) / np.sqrt(stop - start)).astype(
            np.float32
        )
        examples.append((feature_ids, values, values @ values + 1 / (2 * _SVM_COST)))

    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    dual_coefs = [0.0] * len(examples)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(examples)):
            feature_ids, values, curvature = examples[i]
            gradient = (
                weights[feature_ids] @ values - 1 + dual_coefs[i] / (2 * _SVM_COST)
            )
            if step := max(-gradient / curvature, -dual_coefs[i]):
                dual_coefs[i] += step
                weights[feature_ids] += step * values
    return weights
