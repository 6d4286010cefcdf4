"""Language identification tests on synthetic languages. Those in the same family share all but two syllables."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from matchframe.llm.language_id import (
    extract_ngram_features,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from matchframe.llm.svm import fit_linear_svm
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    table,
)

SYLLABLES = {
    "es": "la que de os ta ra mi co ción ñe",
    "pt-BR": "la que de os ta ra mi co ção nh",
    "da": "og det en sk vi er hv til øj æg",
    "nb": "og det en sk vi er hv til øy kj",
    "sv": "og det en sk vi er hv til ör äg",
    "zz": "да не ко ст ов ро ли ть жи ще",
}


def generate_text(language, seed, num_words=60):
    rng = random.Random(f"{language}/{seed}")
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_labelled_documents(spark, rows):
    return table(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, lang string, text string",
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(lang, seed))
        for lang in SYLLABLES
        for seed in range(400 if lang == "es" else 60)
    ]
    return fit_language_model(
        make_labelled_documents(
            spark, [*rows, (None, "no label"), ("xx", "123"), ("yy", None)]
        ),
        100,
    )


def test_language_classifiers_are_grouped_by_family(model):
    assert model.families.entrants == ["Germanic", "Romance", "zz"]
    assert [classifier.entrants for classifier in model.languages] == [
        ["da", "nb", "sv"],
        ["es", "pt-BR"],
        ["zz"],
    ]
    assert [
        len(classifier.weights) for classifier in (model.families, *model.languages)
    ] == [3, 3, 1, 0]


def test_classifies_held_out_documents_from_text_only(spark, model):
    labels = [language for language in SYLLABLES for _ in range(50)]
    docs = make_labelled_documents(
        spark,
        [
            ("es", generate_text(language, -n).upper())
            for n, language in enumerate(labels, start=1)
        ],
    )
    rows = collect_sorted_tuples(identify_languages(docs, model))
    assert np.mean([row[1] == language for row, language in zip(rows, labels)]) >= 0.98
    assert all(0.35 < row[2] <= 1 for row in rows)


def test_prediction_uses_full_text(spark, model):
    docs = make_documents(
        spark, [generate_text("da", 0, 3000) + " " + generate_text("es", 0, 40_000)]
    )
    assert identify_languages(docs, model).first().lang_pred == "es"


def test_features_do_not_depend_on_neighbouring_texts():
    texts = ["ab", "", "Cd é!", "7", "ab"]
    assert np.array_equal(
        extract_ngram_features(pa.array(texts)),
        np.vstack([extract_ngram_features(pa.array([text])) for text in texts]),
    )


def test_svm_converges_to_known_optimum():
    rows = [
        (np.array([0]), np.array([1.0])),
        (np.array([1]), np.array([1.0])),
        (np.array([0]), np.array([9.0])),
    ]
    rows.append((np.array([1]), np.array([9.0])))
    assert fit_linear_svm(rows, np.array([1, -1, 1, -1]), width=2) == pytest.approx(
        [2 / 3, -2 / 3], abs=0.02
    )


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    rows = collect_by_id(identify_languages(docs, model))
    assert rows.keys() == EDGE_CASE_TEXTS.keys()
    assert {doc_id for doc_id, row in rows.items() if row[1:] == ("und", 0.0)} == {
        1,
        2,
        3,
    }
    filtered_df = filter_by_language(docs, model, min_score=0)
    assert filtered_df.columns == docs.columns and collect_by_id(
        filtered_df
    ).keys() == EDGE_CASE_TEXTS.keys() - {1, 2, 3}
    assert identify_languages(docs.limit(0), model).count() == 0


def test_filter_keeps_only_requested_languages(spark, model):
    docs = make_documents(
        spark, [generate_text("es", -1), generate_text("sv", -1), "1 + 1"]
    )
    assert list(collect_by_id(filter_by_language(docs, model, languages=["sv"]))) == [1]


@pytest.mark.parametrize(
    "rows, answer", [([], ("und", 0.0)), ([("fr", "seul")], ("fr", 1.0))]
)
def test_handles_empty_or_single_language_training_data(spark, rows, answer):
    model = fit_language_model(make_labelled_documents(spark, rows))
    assert collect_sorted_tuples(
        identify_languages(make_documents(spark, ["word"]), model)
    ) == [(0, *answer)]
    assert list(
        collect_by_id(
            filter_by_language(make_documents(spark, ["word", "12", None]), model)
        )
    ) == [0]


def reference_features(text):
    padded = b"   " + re.sub(rb"[^a-z\x80-\xff]", b" ", text.lower().encode()) + b" "
    end_offsets = [
        end for end in range(4, len(padded) + 1) if padded[end - 2 : end] != b"  "
    ]
    ngrams = [
        int.from_bytes(padded[end - size : end])
        for end in end_offsets
        for size in range(1, 5)
    ]
    bucket_counts = Counter(ngram * 0x9E3779B1 % 2**32 >> 18 for ngram in ngrams)
    return {
        bucket: math.sqrt(count / len(ngrams))
        for bucket, count in bucket_counts.items()
    }


def reference_prediction(classifier, features):
    margins = [[math.inf] for _ in classifier.entrants]
    for (positive_class, negative_class), weights in zip(
        combinations(range(len(margins)), 2), classifier.weights
    ):
        margins[positive_class].append(
            margin := sum(
                float(weights[bucket]) * value for bucket, value in features.items()
            )
        )
        margins[negative_class].append(-margin)
    predicted_class = max(
        range(len(margins)),
        key=lambda n: (sum(margin > 0 for margin in margins[n]), min(margins[n])),
    )
    return predicted_class, 1 / (1 + math.exp(-4 * min(margins[predicted_class])))


def test_mixed_language_predictions_match_one_vs_one_reference(spark, model):
    texts = [
        f"{generate_text(lang_a, 1, 9).title()}, 42 {generate_text(lang_b, 2, 7)}!"
        for lang_a in SYLLABLES
        for lang_b in SYLLABLES
    ]
    for (_, language, score), text in zip(
        collect_sorted_tuples(identify_languages(make_documents(spark, texts), model)),
        texts,
    ):
        family_index, family_confidence = reference_prediction(
            model.families, reference_features(text)
        )
        language_index, language_confidence = reference_prediction(
            model.languages[family_index], reference_features(text)
        )
        assert language == model.languages[family_index].entrants[language_index]
        assert score == pytest.approx(family_confidence * language_confidence, abs=1e-4)


def test_coordinate_descent_matches_gradient_descent_optimum():
    rng = np.random.default_rng(0)
    labels = np.repeat([1, -1], [60, 20])
    points = (rng.normal(size=(80, 5)) + labels[:, None] / 2) / 4
    costs = 40 / np.where(labels > 0, 60, 20)
    expected_weights = np.zeros(5)
    for _ in range(5000):
        expected_weights -= 0.01 * (
            expected_weights
            - 2
            * (costs * labels * np.maximum(1 - labels * (points @ expected_weights), 0))
            @ points
        )
    assert fit_linear_svm(
        [(np.arange(5), point) for point in points], labels, 5
    ) == pytest.approx(expected_weights, abs=0.05)
