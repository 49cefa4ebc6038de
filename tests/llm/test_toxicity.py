"""Test training and scoring of the toxicity classifier. The toxic words are synthetic."""

import math
import random
import re

import pytest

from edgeloom.llm import toxicity
from edgeloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.samples import collect_as_dict, rows, table

TOXIC_WORDS = ["grobnik", "zarfhead", "bl\xe4rg"]
NEAR_MISS_WORDS = ["grobe", "zarfing"]
VOCABULARY = random_words(random.Random(10), 400) + NEAR_MISS_WORDS * 4


def text(rng: random.Random, n_clean_words: int, n_toxic_words: int = 0) -> str:
    words = rng.choices(VOCABULARY, k=n_clean_words) + rng.choices(
        TOXIC_WORDS, k=n_toxic_words
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    sizes = [int(rng.lognormvariate(4.5, 1)) for _ in range(500)]
    toxic_word_counts = [
        (n % 5 == 0) * (2 + size // 60) for n, size in enumerate(sizes)
    ]
    doc_rows = [
        (n, text(rng, size, toxic_word_counts[n])) for n, size in enumerate(sizes)
    ]
    doc_rows += [(501, None), (None, "no id"), doc_rows[0]]
    label_rows = [(n, int(n % 5 == 0)) for n in range(510)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    labels_df = table(spark, label_rows, "doc_id long, toxic int")
    return train_toxicity(documents(spark, doc_rows), labels_df, sample_rows=200)


def test_classifies_unseen_texts_regardless_of_toxic_word_position(spark, model):
    rng = random.Random(12)
    toxic_texts = [text(rng, 150, 4) for _ in range(30)]
    toxic_texts += [f"{text(rng, 20_000)} {text(rng, 200, 12)}", "“GROBNIK”, Bl\xc4rg!"]
    clean_texts = [text(rng, 150) for _ in range(30)]
    clean_texts += [text(rng, 20_000), " ".join(NEAR_MISS_WORDS * 40), *EDGE_CASE_TEXTS]
    docs_df = documents(spark, list(enumerate(toxic_texts + clean_texts)))
    scores = collect_as_dict(score_toxicity(docs_df, model).select("doc_id", "score"))
    assert all(0 <= score <= 1 for score in scores.values())
    assert {doc_id for doc_id, score in scores.items() if score >= 0.3} == set(
        range(len(toxic_texts))
    )
    assert rows(drop_toxic(docs_df, model, 0.3)) == rows(docs_df)[len(toxic_texts) :]


def test_score_depends_only_on_text(spark, model):
    duplicate_text = text(random.Random(13), 50, 1)
    docs_df = documents(
        spark,
        [
            (1, duplicate_text),
            (2, "grobnik " * 99),
            (None, duplicate_text),
            (1, duplicate_text),
        ],
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len({row.score for row in scored_rows if row.text == duplicate_text}) == 1
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


def test_scores_match_sequential_window_compression(spark, model):
    dictionaries = model.dictionaries.ordinary, model.dictionaries.toxic
    compress_clean, compress_toxic = (
        toxicity._create_compressor(data).compress for data in dictionaries
    )

    def compute_expected_scores(doc_text: str | None) -> tuple:
        words = re.findall(r"[^\W_]+", (doc_text or "").lower())
        hits = []
        for start in range(0, len(words), 24):
            delimited_words = (
                f"{chr(n)}<<<{word}>"
                for n, word in enumerate(words[start : start + 24])
            )
            window = ("".join(delimited_words) + "-" * 24).encode()
            hits.append(
                len(compress_clean(window)) - len(compress_toxic(window))
                >= model.threshold
            )
        peak_hits = max(
            (sum(hits[start : start + 8]) for start in range(len(hits))), default=0
        )
        log_features = [
            round(4 * math.log2(1 + n)) / 4
            for n in (sum(hits), peak_hits, max(len(hits), 1))
        ]
        logit = sum(
            weight * value for weight, value in zip(model.weights, [1, *log_features])
        )
        return pytest.approx(1 / (1 + math.exp(-logit))), len(hits), sum(hits)

    rng = random.Random(20)
    texts = [
        text(rng, rng.randrange(900), rng.randrange(12)).title() for _ in range(60)
    ]
    doc_rows = list(enumerate([*texts, None, "", "Grobnik, grobe!"]))
    scored_df = score_toxicity(documents(spark, doc_rows), model)
    actual = collect_as_dict(
        scored_df.select("doc_id", "score", "windows", "toxic_windows")
    )
    assert actual == {
        doc_id: compute_expected_scores(doc_text) for doc_id, doc_text in doc_rows
    }


def test_model_without_labelled_examples_predicts_non_toxic(spark):
    docs_df = documents(spark, [(1, "grobnik")])
    untrained_model = train_toxicity(
        docs_df, table(spark, [(1, None)], "doc_id long, toxic int")
    )
    assert score_toxicity(docs_df, untrained_model).first()["score"] < 0.1
