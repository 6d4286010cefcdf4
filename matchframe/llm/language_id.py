"""Two-stage language identification: predict the family, then the language within that family.

Both stages use one-vs-one classification, with a linear support vector machine (SVM) for each pair of
classes. The SVM for two closely related languages is trained on those two alone, so its weights focus
on what distinguishes them. Features are the hashed byte n-grams of a text's words.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.arrays import to_bytes_and_offsets, split_batches
from matchframe.llm.corpus import (
    limit_arrow_batch_size,
    sample_per_label,
    select_texts,
    deduplicate_by_doc_id,
)
from matchframe.llm.svm import fit_linear_svm
from matchframe.operators.columns import require_columns
from matchframe.sources.tables import scratch_tables, create_small_dataframe

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Dravidian": "kn ml ta te",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "Indo-Aryan": "bn gu hi mr ne or pa si ur",
    "Iranian": "fa ku ps tg",
    "Malayo-Polynesian": "id jv mg ms su tl",
    "Romance": "ca es fr gl it oc pt ro",
    "Semitic": "am ar he mt",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tk tr tt uz",
    "Uralic": "et fi hu",
}

_FEATURE_BITS = 14
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Caps the model size at 128 MiB.
_MAX_CLASSIFIERS = 2048
# Maps a margin of 1, the training target, to a confidence of 98 percent.
_CONFIDENCE_SLOPE = 4.0
_MAX_BATCH_BYTES = 1 << 17
_MAX_BATCH_ROWS = 32
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Class labels (`entrants`) and one row of weights per class pair; a positive margin favours the first class."""

    entrants: Sequence[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top-voted class index and its lowest pairwise confidence, which also breaks ties."""
        num_classes = len(self.entrants)
        first_idx, second_idx = np.triu_indices(num_classes, 1)
        margins = np.full((len(features), num_classes, num_classes), np.inf)
        margins[:, first_idx, second_idx] = np.einsum(
            "tf,pf->tp", features, self.weights
        )
        margins[:, second_idx, first_idx] = -margins[:, first_idx, second_idx]
        confidence = (1 + np.tanh(_CONFIDENCE_SLOPE / 2 * margins.min(axis=2))) / 2
        predictions = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return predictions, confidence[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier and one language classifier per family, in the order of the family labels."""

    families: OneVsOneClassifier
    languages: Sequence[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Predict the language of each non-null text, scored by the product of both stages' confidences."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, _LETTER_PATTERN)
        ).to_numpy()
        if self.languages and len(valid_indices):
            features = extract_ngram_features(texts.take(valid_indices))
            families, family_confidence = self.families.decide(features)
            for family in np.unique(families):
                classifier = self.languages[family]
                mask = families == family
                predictions, confidence = classifier.decide(features[mask])
                labels[valid_indices[mask]] = np.array(classifier.entrants, object)[
                    predictions
                ]
                scores[valid_indices[mask]] = family_confidence[mask] * confidence
        return labels, scores


def fit_language_model(
    labelled_docs: DataFrame,
    examples_per_class: int = 1000,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, ignoring documents with no language or no letters.

    Each binary classifier is fitted in its own task, on at most `examples_per_class` full texts per
    class, sampled by id hash. With no training examples, the model has no languages.
    """
    require_columns(labelled_docs, ["lang"], "documents")
    spark = labelled_docs.sparkSession
    valid_docs = (
        deduplicate_by_doc_id(labelled_docs)
        .selectExpr("doc_id", "string(lang) AS lang", "string(text) AS text")
        .filter(f"lang != '{UNDETERMINED}' AND text RLIKE r'{_LETTER_PATTERN}'")
    )
    with scratch_tables(spark) as store:
        examples = store(
            sample_per_label(valid_docs, "lang", ["doc_id"], examples_per_class, store)
        )
        languages = examples.select("lang").distinct().take(_MAX_CLASSIFIERS + 2)
        langs_by_family = _group_by_family([row.lang for row in languages], families)
        class_groups = [
            list(langs_by_family.values()),
            *([[lang] for lang in langs] for langs in langs_by_family.values()),
        ]
        pair_counts = [
            len(classes) * (len(classes) - 1) // 2 for classes in class_groups
        ]
        if sum(pair_counts) > _MAX_CLASSIFIERS:
            raise ValueError(
                f"these languages need more than {_MAX_CLASSIFIERS} machines; group them into families"
            )
        class_pairs = [
            pair for classes in class_groups for pair in combinations(classes, 2)
        ]
        family_weights, *language_weights = np.split(
            _fit_pairwise_classifiers(examples, class_pairs, examples_per_class),
            np.cumsum(pair_counts)[:-1],
        )
    return LanguageModel(
        OneVsOneClassifier(list(langs_by_family), family_weights),
        list(map(OneVsOneClassifier, langs_by_family.values(), language_weights)),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` from 0 to 1 for each document, based only on its full text.

    The result is `UNDETERMINED` with score 0 if the text is null or has no letters, or if the model has
    no languages. Exact ties resolve to the first label. Rows with a null id are dropped, and the rest
    are deduplicated by id. Other columns are ignored, and empty input yields empty output.
    """
    prediction = _make_predict_udf(model)("text").alias("found")
    return (
        limit_arrow_batch_size(select_texts(docs))
        .select("doc_id", prediction)
        .select("doc_id", "found.*")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.35,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents predicted to be in one of `languages` with at least `min_score`, preserving all columns.

    `languages` defaults to every language in the model. If the model has none either, only texts with
    no letters are filtered out. The filter requires no shuffle.
    """
    target_languages = languages or [
        language for classifier in model.languages for language in classifier.entrants
    ]
    if not target_languages:
        return deduplicate_by_doc_id(docs).filter(F.col("text").rlike(_LETTER_PATTERN))
    prediction = _make_predict_udf(model)(F.expr("coalesce(string(text), '')"))
    is_match = prediction["lang_pred"].isin(*target_languages) & (
        prediction["score"] >= min_score
    )
    return limit_arrow_batch_size(deduplicate_by_doc_id(docs)).filter(is_match)


def extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return one unit-norm row per text: the square roots of its hashed n-grams' relative frequencies."""
    left_pad, right_pad, separator = (
        pa.scalar(" " * size, texts.type) for size in (_MAX_NGRAM_LENGTH - 1, 1, 0)
    )
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(
            left_pad, pc.utf8_lower(texts), right_pad, separator
        )
    )
    in_word = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    letters = np.where(in_word, data, ord(" ")).astype(np.uint32)
    windows = letters.copy()
    for lag in range(1, _MAX_NGRAM_LENGTH):
        windows[lag:] |= letters[:-lag] << (8 * lag)
    # An n-gram ends inside a word or just after it, so the left padding stops it from spanning two texts.
    is_ngram_end = in_word | np.roll(in_word, 1)
    windows = windows[is_ngram_end]
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(offsets)
    )[is_ngram_end]
    counts = np.zeros(len(texts) << _FEATURE_BITS, np.int32)
    for size in range(1, _MAX_NGRAM_LENGTH + 1):
        buckets = (windows & np.uint32(256**size - 1)) * _HASH_MULTIPLIER >> (
            32 - _FEATURE_BITS
        )
        np.add.at(counts, (row_offsets + buckets).astype(np.int64), np.int32(1))
    frequencies = counts.reshape(len(texts), -1).astype(np.float32)
    frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
    return np.sqrt(frequencies, out=frequencies)


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, str]
) -> dict[str, list[str]]:
    """Group `languages` by family. A tag such as `pt-BR` is assigned by its primary subtag."""
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    langs_by_family = defaultdict(list)
    for language in sorted(languages):
        code = re.split("[-_]", language.lower())[0]
        langs_by_family[family_by_code.get(code, code)].append(language)
    return langs_by_family


def _fit_pairwise_classifiers(
    examples: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    examples_per_class: int,
) -> np.ndarray:
    """Fit one row of weights per class pair. A class is a list of languages that split its sample quota evenly."""
    assignments = [
        (language, pair_id, sign, max(1, examples_per_class // len(class_languages)))
        for pair_id, pair in enumerate(class_pairs)
        for sign, class_languages in zip((1, -1), pair)
        for language in class_languages
    ]
    schema = {"lang": "string", "duel": "bigint", "sign": "bigint", "quota": "bigint"}
    assigned_examples = examples.join(
        F.broadcast(create_small_dataframe(examples.sparkSession, assignments, schema)),
        "lang",
    )
    # Use far more partitions than class pairs so that two pairs rarely hash to the same task.
    repartitioned = assigned_examples.filter("draw <= quota").repartition(
        8 * len(class_pairs) + 1, "duel"
    )
    fitted = (
        repartitioned.groupBy("duel")
        .applyInArrow(_fit_binary_classifier, "duel long, weights array<float>")
        .toArrow()
    )
    return (
        pc.list_flatten(fitted.sort_by("duel")["weights"])
        .to_numpy()
        .reshape(len(class_pairs), 1 << _FEATURE_BITS)
    )


def _fit_binary_classifier(seated: pa.Table) -> pa.Table:
    seated = seated.sort_by("doc_id")
    sparse_rows = [
        (np.flatnonzero(row).astype(np.int32), row[row > 0])
        for batch in split_batches(
            seated.to_batches(), ["text"], _MAX_BATCH_BYTES, _MAX_BATCH_ROWS
        )
        for row in extract_ngram_features(batch["text"])
    ]
    weights = fit_linear_svm(sparse_rows, seated["sign"].to_numpy(), 1 << _FEATURE_BITS)
    return pa.table(
        {"duel": seated["duel"][:1], "weights": [weights.astype(np.float32)]}
    )


def _make_predict_udf(model: LanguageModel):
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": texts})],
            ["text"],
            _MAX_BATCH_BYTES,
            _MAX_BATCH_ROWS,
        )
        labels, scores = map(
            np.concatenate, zip(*(model.predict(batch["text"]) for batch in batches))
        )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    return F.arrow_udf(predict, "lang_pred string, score double")
