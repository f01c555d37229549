"""Tests for the quality and toxicity classifiers. The insults are made-up nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm import quality_attention, text_cnn
from kerbline.llm.quality_attention import (
    KEEP_THRESHOLD,
    score_quality,
    train_quality_model,
)
from kerbline.llm.queries import toxicity_scores
from kerbline.llm.toxicity import (
    calibrate_thresholds,
    cross_fitted_scores,
    flag_toxic,
    score_toxicity,
    train_toxicity_model,
)
from kerbline.llm.training import LabelledTexts, SampleLimits, sample_labelled_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    column,
    make_documents_df,
    junk,
    labels,
    generate_text,
)

INSULTS = ["Zorblax", "zorblaxen,", "grivvel", "GRIVVELS!"]


def make_text_with_phrases(seed, phrases):
    words = generate_text(seed).split()
    rng = random.Random(seed)
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(phrases))
    return " ".join(words)


def sample(texts, targets):
    return LabelledTexts(pa.array(texts), np.array(targets))


def numerical_gradient(loss_fn, params, indices, epsilon):
    """Estimate the loss gradient for `params` at `indices` using central differences."""
    derivatives = []
    for index in indices:
        original, losses = params[index], []
        for sign in (1, -1):
            params[index] = original + sign * epsilon
            losses.append(loss_fn())
        params[index] = original
        derivatives.append((losses[0] - losses[1]) / (2 * epsilon))
    return derivatives


def cross_entropy(scores, targets):
    return -np.log(np.where(targets == 1, scores, 1 - scores)).mean()


def largest_gradient_indices(gradient):
    return [
        np.unravel_index(i, gradient.shape)
        for i in np.argsort(-abs(gradient), None)[:3]
    ]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [
        generate_text(seed) if seed % 3 else make_text_with_phrases(seed, INSULTS)
        for seed in range(150)
    ]
    labels_df = labels(spark, [int(seed % 3 == 0) for seed in range(150)])
    return train_toxicity_model(make_documents_df(spark, texts), labels_df)


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [generate_text(seed) if seed % 4 else junk(seed) for seed in range(120)]
    labels_df = labels(spark, [int(seed % 4 > 0) for seed in range(120)])
    return train_quality_model(make_documents_df(spark, texts), labels_df)


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    texts = [
        None,
        " ",
        "twin",
        "twin",
        "unlabelled",
        *[generate_text(seed, 10) for seed in range(60)],
    ]
    docs_df = make_documents_df(spark, texts)
    labels_df = labels(spark, [1, 1, 1, 1, None, *[0, 1] * 30])
    assert sorted(
        sample_labelled_texts(docs_df, labels_df, SampleLimits()).texts.to_pylist()
    ) == sorted(["twin", *texts[5:]])
    assert (
        len(sample_labelled_texts(docs_df, labels_df, SampleLimits(rows=10)).texts)
        <= 10
    )
    sample_a, sample_b = (
        sample_labelled_texts(
            docs_df.repartition(n), labels_df, SampleLimits(bytes=800)
        )
        for n in (1, 5)
    )
    assert sample_a.texts == sample_b.texts and set(sample_a.labels) == {0, 1}
    assert 600 < sum(map(len, sample_a.texts.to_pylist())) <= 800


def test_toxicity_model_generalises_to_unseen_texts_and_inflections(
    spark, toxicity_model
):
    clean_texts = [generate_text(seed) for seed in range(500, 540)]
    toxic_texts = [
        make_text_with_phrases(seed, [*INSULTS, "zorblaxish"])
        for seed in range(600, 640)
    ]
    scores = column(
        score_toxicity(
            make_documents_df(spark, clean_texts + toxic_texts), toxicity_model
        ),
        "score",
    )
    assert [score >= 0.5 for score in scores] == [False] * 40 + [True] * 40


def test_detects_toxicity_at_end_of_long_text(spark, toxicity_model):
    long_text = " ".join(generate_text(seed) for seed in range(1, 150, 3)) * 20
    docs_df = make_documents_df(
        spark, [long_text, f"{long_text} {make_text_with_phrases(1, INSULTS)}"]
    )
    clean_score, toxic_score = column(score_toxicity(docs_df, toxicity_model), "score")
    assert clean_score < 0.5 <= toxic_score


def test_wide_cnn_filters_learn_word_order():
    texts = [
        make_text_with_phrases(seed, ["blue fish" if seed % 2 else "fish blue"])
        for seed in range(2200)
    ]
    targets = np.arange(2200) % 2
    model = text_cnn.fit(sample(texts[:2000], targets[:2000]))
    assert (
        (model.score(pa.array(texts[2000:])) >= 0.5) == targets[2000:]
    ).mean() > 0.95


def test_cnn_gradients_match_numerical_gradients():
    texts = [
        make_text_with_phrases(0, INSULTS),
        generate_text(1, 150),
        generate_text(2, 1),
    ]
    targets = np.array([1, 0, 1])
    fitted = text_cnn.fit(sample(texts, targets), steps=3)
    weights = {name: params.astype(float) for name, params in fitted.weights.items()}
    model = text_cnn.TextCnn(fitted.embeddings.astype(float), weights)
    hashed = text_cnn.hash_texts(pa.array(texts))
    gradients, word_gradients = model.gradients(hashed, targets)
    gradients["embeddings"] = np.zeros_like(model.embeddings)
    np.add.at(gradients["embeddings"], hashed.buckets, word_gradients[:, None])

    def compute_loss():
        return cross_entropy(model.forward(hashed)["score"], targets)

    for name, params in (weights | {"embeddings": model.embeddings}).items():
        indices = largest_gradient_indices(gradients[name])
        expected = numerical_gradient(compute_loss, params, indices, 1e-7)
        assert [gradients[name][index] for index in indices] == pytest.approx(
            expected, rel=1e-3
        )


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {
        "shy": (0.05, 0.25),
        "loud": (0.75, 0.95),
        "rare": (0.05, 0.25),
        None: (0.05, 0.25),
    }
    rows = [
        (lang, score, label)
        for lang, scores in scores_by_lang.items()
        for label, score in enumerate(scores)
        for _ in range(2 if lang == "rare" else 12)
    ]
    schema = "doc_id bigint, lang string, score double, label int"
    scored_df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    thresholds = calibrate_thresholds(
        scored_df, labels(spark, [row[2] for row in rows])
    )
    results = flag_toxic(scored_df, thresholds).collect()
    expected = {"shy": 0.24, "loud": 0.76, "rare": 0.5, None: 0.5}
    assert {row.lang: row.threshold for row in results} == expected
    assert all(
        row.flagged == row.label for row in results if row.lang in ("shy", "loud")
    )
    assert_adds_columns(
        lambda df: flag_toxic(df, thresholds), scored_df, ["threshold", "flagged"]
    )


def test_cross_fitting_prevents_label_leakage(spark):
    # The labels are arbitrary, so a model can only predict them for texts it was trained on.
    texts = [generate_text(seed, 30) for seed in range(200)] * 2
    targets = np.arange(400) % 2
    docs_df = make_documents_df(spark, texts)
    labels_df = labels(spark, targets)
    limits = SampleLimits(rows=200)
    in_sample = np.isin(
        texts, sample_labelled_texts(docs_df, labels_df, limits).texts.to_pylist()
    )
    scored_df = cross_fitted_scores(docs_df, labels_df, limits)
    scores, out_of_fold_scores = (
        np.array(column(scored_df, name)) for name in ("score", "unseen_score")
    )
    assert not in_sample.all() and ((scores != out_of_fold_scores) == in_sample).all()
    assert ((scores >= 0.5) == targets)[in_sample].mean() > 0.9
    assert ((out_of_fold_scores >= 0.5) == targets)[in_sample].mean() < 0.7


def test_calibration_uses_all_toxic_labels_of_rare_language(spark, tmp_path):
    # The insults are toxic only in the rare language, so they score under the default threshold.
    insult_texts = [make_text_with_phrases(seed, INSULTS) for seed in range(100)]
    rows = [
        *[(text, "rare", 1) for text in insult_texts[:20]],
        *[(generate_text(seed, lang="cc"), "rare", 0) for seed in range(20)],
        *[(text, "common", 0) for text in insult_texts],
        *[(generate_text(seed, lang="bb"), "common", 1) for seed in range(100)],
    ]
    texts, langs, targets = zip(*rows)
    make_documents_df(spark, texts, lang=langs).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels(spark, targets).toDF("doc_id", "toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert column(toxicity_scores(spark, str(tmp_path)), "threshold")[0] < 0.5


def test_quality_model_generalises_to_unseen_texts(spark, quality_model):
    texts = [
        *[generate_text(seed, seed) for seed in range(200, 230)],
        *map(junk, range(300, 330)),
    ]
    scores = column(
        score_quality(make_documents_df(spark, texts), quality_model), "score"
    )
    assert [score >= KEEP_THRESHOLD for score in scores] == [True] * 30 + [False] * 30


def test_attention_locates_low_quality_passage_from_document_labels():
    def make_text(seed):
        passages = [generate_text((seed, index), 64) for index in range(8)]
        if seed % 2 == 0:
            passages[seed // 2 % 8] = junk(3 * seed, 64)
        return " ".join(passages)

    model = quality_attention.fit(
        sample([make_text(seed) for seed in range(160)], np.arange(160) % 2)
    )
    result = model.score(pa.array([make_text(seed) for seed in range(160, 192)]))
    assert (result["score"] >= KEEP_THRESHOLD).tolist() == [False, True] * 16
    attention = np.array(result["attention"].to_pylist())
    assert attention.sum(axis=1) == pytest.approx(1, abs=1e-5)
    assert attention[::2].argmax(axis=1).tolist() == [*range(8), *range(8)]


def test_attention_gradients_match_numerical_gradients():
    texts = [generate_text(0, 200) + junk(0), generate_text(1, 150), "one"]
    targets = np.array([0, 1, 1])
    model = quality_attention.fit(sample(texts, targets), steps=10)
    bags = quality_attention.extract_passage_features(pa.array(texts))

    def compute_loss():
        return cross_entropy(model.forward(bags)["score"], targets)

    for name, gradient in model.gradients(bags, targets).items():
        indices = largest_gradient_indices(gradient)
        expected = numerical_gradient(compute_loss, model.weights[name], indices, 1e-5)
        assert [gradient[index] for index in indices] == pytest.approx(
            expected, rel=1e-3
        )


@pytest.mark.parametrize(
    ("train", "score", "answers", "expected"),
    [
        (train_quality_model, score_quality, [], 1.0),
        (train_quality_model, score_quality, [0, 0], 0.0),
        (train_toxicity_model, score_toxicity, [], 0.0),
        (train_toxicity_model, score_toxicity, [1, 1], 1.0),
    ],
)
def test_scores_are_constant_when_trained_without_both_classes(
    spark, train, score, answers, expected
):
    docs_df = make_documents_df(spark, ["some words", "other words", None])
    scored_df = score(docs_df, train(docs_df, labels(spark, answers)))
    assert column(scored_df, "score") == [expected, expected, 0.0]


def test_handles_edge_case_rows_and_columns(spark, quality_model, toxicity_model):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    for transform, added_columns in [
        (lambda df: score_quality(df, quality_model), ["score", "attention"]),
        (lambda df: score_toxicity(df, toxicity_model), ["score"]),
    ]:
        scores = column(transform(docs_df), "score")
        assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
        assert_adds_columns(transform, docs_df, added_columns)
