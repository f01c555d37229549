import pytest

from kerbline.llm.language_mixture import identify_languages, train_language_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_adds_columns,
    column,
    make_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    langs = [lang for lang in SYLLABLES for _ in range(20)]
    texts = [generate_text(seed, lang=lang) for seed, lang in enumerate(langs)]
    invalid_examples = {
        None: "no language",
        "und": "undetermined",
        "digits": "1 2 3",
        "nothing": None,
    }
    docs_df = make_documents_df(
        spark, [*texts, *invalid_examples.values()], lang=[*langs, *invalid_examples]
    )
    return train_language_model(docs_df)


def collect_language_predictions(spark, model, texts):
    return (
        identify_languages(make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )


def test_training_skips_examples_without_language_or_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_predicts_single_language_for_unseen_monolingual_texts(spark, model):
    langs = list(SYLLABLES) * 10
    texts = [
        generate_text(1000 + seed, 2 + 9 * seed, lang).upper()
        for seed, lang in enumerate(langs)
    ]
    rows = collect_language_predictions(spark, model, texts)
    assert [(row.lang_pred, row.languages) for row in rows] == [
        (lang, [lang]) for lang in langs
    ]
    assert all(0.9 < row.score <= 1 for row in rows)


def test_estimates_language_proportions_in_multilingual_texts(spark, model):
    mixtures = [
        {"aa": 70, "bb": 30},
        {"aa": 100, "bb": 300, "cc": 600},
        {"bb": 50_000, "cc": 500},
    ]
    texts = [
        " ".join(generate_text(7, n, lang) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    for mixture, row in zip(
        mixtures, collect_language_predictions(spark, model, texts)
    ):
        expected = {lang: n / sum(mixture.values()) for lang, n in mixture.items()}
        assert dict(zip(row.languages, row.proportions)) == pytest.approx(
            expected, abs=0.02
        )
        assert row.lang_pred == max(expected, key=expected.get)


def test_penalty_prevents_single_foreign_word_from_adding_language(spark, model):
    (row,) = collect_language_predictions(
        spark, model, [f"{generate_text(1, 60, 'aa')} {generate_text(1, 1, 'cc')}"]
    )
    assert row.languages == ["aa"]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = collect_language_predictions(
        spark, model, [None, "", " \n", "12 + 3 = 15 😀 \x00", "1x"]
    )
    assert [(row.lang_pred, row.score, row.languages) for row in rows[:4]] == [
        ("und", 0, [])
    ] * 4
    assert rows[4].lang_pred in model.languages


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    docs_df = make_documents_df(spark, ["same words"] * 2, lang=["zz", "yy"])
    assert (
        column(identify_languages(docs_df, train_language_model(docs_df)), "lang_pred")
        == ["yy"] * 2
    )
    untrained_model = train_language_model(docs_df.limit(0))
    assert (
        column(identify_languages(docs_df, untrained_model), "lang_pred") == ["und"] * 2
    )


def test_handles_edge_case_rows_and_columns(spark, model):
    assert all(
        0 <= row.score <= 1
        for row in collect_language_predictions(spark, model, EDGE_CASE_TEXTS)
    )
    assert_adds_columns(
        lambda df: identify_languages(df, model),
        make_documents_df(spark, EDGE_CASE_TEXTS),
        ["lang_pred", "score", "languages", "proportions"],
    )
