import math
import pickle
import random
from collections import Counter, defaultdict
from statistics import fmean
from unittest.mock import patch

import pytest
import regex
from pyspark import cloudpickle

from tallywatch.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tallywatch.llm.tasks import sliced_udf
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_from_texts,
    with_clashing_columns,
)

TRAINING_SAMPLES = [
    ("de", "Die Kinder spielen im Garten, und der Hund schläft unter dem großen Baum."),
    ("de", "Wir wünschen eine schöne Wanderung durch die Landschaft."),
    (
        "en",
        "The children are playing in the garden, and the dog is sleeping under the tree.",
    ),
    ("en", "We wish you a pleasant walk through the countryside."),
    (
        "fr",
        "Les enfants jouent dans le jardin, et le chien dort sous le vieux château.",
    ),
    ("fr", None),
    (None, "Ciao ciao ciao"),
]


@pytest.fixture(scope="module")
def labelled(spark):
    return with_clashing_columns(
        documents(spark, [(None, text, lang) for lang, text in TRAINING_SAMPLES])
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def extract_words(text: str | None) -> list[str]:
    tokens = regex.findall(r"[\p{L}\p{M}]+", (text or "").replace("İ", "i").lower())
    return [token for token in tokens if regex.search(r"\p{L}", token)]


def extract_features(word: str, level: int) -> list[str]:
    return (
        [f" {word} "[n : n + level] for n in range(len(word) + 3 - level)]
        if level
        else [word]
    )


def predict_by_brute_force(text: str | None) -> tuple[str, float]:
    languages = ["de", "en", "fr"]
    counts = defaultdict(Counter)
    for lang, training_text in TRAINING_SAMPLES:
        for word in extract_words(training_text):
            for level in range(6):
                counts[lang, level].update(
                    f for f in extract_features(word, level) if f != " "
                )

    def score_word(word: str, lang: str) -> float:
        for level in (0, 5, 4, 3, 2, 1):
            freqs = counts[lang, level]
            features = extract_features(word, level)
            if known_features := [
                f for f in features if any(counts[code, level][f] for code in languages)
            ]:
                return fmean(
                    math.log(freqs[f] / freqs.total() or 1e-6) for f in known_features
                )
        return 0

    if not (words := extract_words(text)):
        return "und", 0
    scores = [
        sum(score_word(word, lang) for word in words) / len(words) ** 0.5
        for lang in languages
    ]
    return languages[scores.index(max(scores))], 1 / sum(
        math.exp(x - max(scores)) for x in scores
    )


def test_scores_match_brute_force_backoff(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "the Hund",
        "Wanderschaft",
        "sleepwalking",
        "châteaux",
        "q",
        "ciao",
        "e",
    ]
    for row in identify_language(
        make_documents_from_texts(spark, texts), model
    ).collect():
        lang, score = predict_by_brute_force(row.text)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, abs=1e-4))


def test_recognizes_word_seen_once_in_large_corpus(spark):
    # Synthetic data: "zebra" is English, but its n-grams have a much higher relative frequency in French.
    rows = [(1, "common " * 200_000 + "zebra", "en"), (2, "zebras algebra", "fr")]
    large_model = train_language_model(documents(spark, rows))
    assert_rows(
        identify_language(
            make_documents_from_texts(spark, ["zebra"]), large_model
        ).select("lang_pred"),
        [("en",)],
    )


def test_split_model_scores_match_in_memory_model(spark, labelled, model):
    split_model = train_language_model(labelled, min_share=0.05, max_cells=100)
    assert split_model.stored is not None
    texts = [
        *EDGE_CASE_TEXTS,
        "the Hund Hund",
        "the Hund Hund",
        "Wanderschaft",
        "châteaux",
        "q",
        "the",
    ]
    docs = with_clashing_columns(make_documents_from_texts(spark, texts))
    rows = identify_language(docs, split_model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        lang, score = predict_by_brute_force(row.text)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, abs=1e-4))
    assert_rows(
        filter_by_language_score(docs, split_model),
        filter_by_language_score(docs, model),
    )


def test_backs_off_for_unseen_words_and_scores_full_text(spark, model):
    cases = {
        "Gartenlandschaften": "de",
        "pleasantly walking": "en",
        "the dog " * 50_000 + "le chien dort " * 100_000: "fr",
        "ß" * 200_000: "de",
    }
    predictions = identify_language(
        with_clashing_columns(make_documents_from_texts(spark, cases)), model
    )
    assert_rows(predictions.select("doc_id", "lang_pred"), enumerate(cases.values()))


def test_filter_drops_texts_without_letters_or_in_unknown_script(spark, model):
    valid_rows = [(None, "the garden"), (None, "the garden")]
    docs = with_clashing_columns(
        documents(spark, [*valid_rows, (1, None), (2, "1 + 1"), (3, "日本語")])
    )
    result = filter_by_language_score(docs, model)
    assert result.columns == docs.columns
    assert_rows(result.select("doc_id", "text"), valid_rows)
    assert filter_by_language_score(docs.limit(0), model).collect() == []


def test_filter_drops_low_confidence_predictions(spark):
    ambiguous_model = train_language_model(
        documents(spark, [(1, "la la la y", "es"), (2, "la et", "fr")])
    )
    assert_rows(
        filter_by_language_score(
            make_documents_from_texts(spark, ["la", "la y"]), ambiguous_model
        ).select("text"),
        [("la y",)],
    )


def test_empty_model_predicts_undetermined_language(spark):
    predictions = identify_language(
        make_documents_from_texts(spark, ["word"]),
        train_language_model(make_documents_from_texts(spark, [])),
    )
    assert_rows(predictions.select("lang_pred", "score"), [("und", 0.0)])


def test_model_size_scales_linearly_with_language_count(spark):
    # 200 synthetic languages with disjoint 12-letter alphabets.
    rng = random.Random(1)
    alphabets = {
        f"l{n}": [chr(0x4E00 + 12 * n + k) for k in range(12)] for n in range(200)
    }

    def generate_rows(num_words: int) -> list[tuple]:
        return [
            (
                None,
                " ".join("".join(rng.choices(letters, k=6)) for _ in range(num_words)),
                lang,
            )
            for lang, letters in alphabets.items()
        ]

    multilingual_model = train_language_model(
        documents(spark, generate_rows(50)), max_cells=1_000 * len(alphabets)
    )
    predictions = identify_language(
        documents(spark, generate_rows(5)), multilingual_model
    )
    assert_rows(predictions.select("lang", "lang_pred"), zip(alphabets, alphabets))


def test_model_is_compact_and_not_serialized_in_udf_closure(spark):
    # Synthetic vocabulary of random words.
    rng = random.Random(1)
    text = " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(10_000)
    )
    large_model = train_language_model(documents(spark, [(1, text, "en")]))
    assert len(pickle.dumps(large_model)) <= 17 * sum(
        len(level.gains) for level in large_model.levels
    )

    with patch("tallywatch.llm.language.sliced_udf", wraps=sliced_udf) as udf_spy:
        predictions = identify_language(
            make_documents_from_texts(spark, ["abc"]), large_model
        )
    assert len(cloudpickle.dumps(udf_spy.call_args.args[0])) < 10_000
    assert_rows(predictions.select("lang_pred"), [("en",)])


def test_batch_size_is_capped_at_one_megabyte_with_few_languages(spark, model):
    with patch("tallywatch.llm.language.sliced_udf", wraps=sliced_udf) as udf_spy:
        identify_language(make_documents_from_texts(spark, ["abc"]), model)
    _, _, max_bytes = udf_spy.call_args.args
    assert max_bytes <= 1 << 20


def test_rejects_oversized_model(labelled):
    with pytest.raises(ValueError, match="min_share"):
        train_language_model(labelled, max_cells=100)
