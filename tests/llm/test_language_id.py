import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm.language_id import (
    document_languages,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from hazeline.llm.segmentations import Lattice, PieceTrie
from tests.comparing import assert_same_rows
from tests.llm.texts import documents

PIECES = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"cab", b"aa", b"abcab"]
# Synthetic labels and sentences.
LABELLED_ROWS = [
    (0, "the weather is nice and the house is warm", "en"),
    (1, "das Wetter ist schön und das Haus ist warm", "de"),
    (2, "погода хорошая и дом тёплый", "ru"),
    (3, "ignored without a label", None),
    (4, None, "en"),
]


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    ]
    return [
        [prefix_id, *rest]
        for prefix_id in prefix_ids
        for rest in enumerate_segmentations(word[len(PIECES[prefix_id]) :])
    ]


def test_lattice_matches_brute_force_segmentation():
    words = [b"abcabc", b"a", b"aaaaaaa", b"cabcab", b"cba"]
    weights = np.array([1, 2, 3, 4, 5])
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    likelihoods = [
        sum(
            math.prod(probs[segmentation])
            for segmentation in enumerate_segmentations(word)
        )
        for word in words
    ]
    expected = Counter()
    for word, weight, likelihood in zip(words, weights, likelihoods):
        for segmentation in enumerate_segmentations(word):
            for piece_id in segmentation:
                expected[piece_id] += (
                    weight * math.prod(probs[segmentation]) / likelihood
                )

    lattice = Lattice(PieceTrie(PIECES), pa.array(words))
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert dict(
        enumerate(lattice.expected_counts(np.log(probs), weights))
    ) == pytest.approx(dict(expected))


def test_classifies_held_out_documents_accurately(spark, data_dir, sample):
    predictions = sorted(document_languages(spark, data_dir).collect())
    assert [row.held_out for row in predictions] == [
        zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2 for doc in sample
    ]
    assert (
        np.mean(
            [
                row.lang_pred == doc["lang"]
                for row, doc in zip(predictions, sample)
                if row.held_out
            ]
        )
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, LABELLED_ROWS))


def test_classifies_and_filters_edge_case_texts(spark, model):
    language_by_text = {
        None: "und",
        "": "und",
        "12 … ½ ́ 😀": "und",
        "«SCHÖN»!!": "de",
        "дом" * 100_000: "ru",
        "the house " * 1000 + "das Haus ist schön " * 5000: "de",
    }
    docs_df = documents(spark, [*language_by_text, (None, "the"), (None, "the")])
    expected = [*enumerate(language_by_text.values()), (None, "en"), (None, "en")]
    assert_same_rows(identify_languages(docs_df, model).drop("score"), expected)
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "score"),
        [(doc_id, "mine") for doc_id, lang in expected if lang != "und"],
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_model = train_language_model(
        documents(spark, [(0, "same", "b"), (1, "same", "a")]), steps=1
    )
    assert_same_rows(
        identify_languages(documents(spark, ["same"]), tied_model), [(0, "a", 0.5)]
    )
    assert filter_by_language_score(
        documents(spark, ["same"]), tied_model, min_score=0.6
    ).isEmpty()


def test_language_is_undetermined_without_training_data(spark):
    untrained_model = train_language_model(documents(spark, []))
    assert_same_rows(
        identify_languages(documents(spark, ["text"]), untrained_model),
        [(0, "und", 0.0)],
    )
    assert identify_languages(documents(spark, []), untrained_model).collect() == []
    assert_same_rows(
        filter_by_language_score(
            documents(spark, ["text", "123", None]), untrained_model
        ).select("doc_id"),
        [(0,)],
    )
