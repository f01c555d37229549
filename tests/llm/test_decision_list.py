import re
from collections import Counter

import numpy as np
import pandas as pd

from kerbline.llm.decision_list import (
    DecisionList,
    apply_rules,
    fit_sequential_covering,
    learn_rules,
)
from kerbline.llm.text_statistics import COUNTS, RATIOS, with_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    column,
    make_documents_df,
    junk,
    labels,
    generate_text,
    words_of,
)


def reference_text_stats(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[junk(seed) for seed in range(3)],
        "a a a a a",
        "a a a a a a",
        "a b c d e X a b c d E a b c d e",
        "same\nsame \nsame\r\n \n \n\nsame\n \n ",
        generate_text(1, 200_000) + "\n" + generate_text(1, 50),
    ]
    stats_df = (
        with_statistics(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .select(*list(COUNTS)[:5])
    )
    assert [tuple(row) for row in stats_df.collect()] == [
        reference_text_stats(text) for text in texts
    ]


def test_sequential_covering_recovers_conjunctions_despite_label_noise(spark):
    rng = np.random.default_rng(0)
    features_pdf = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = ~(
        ((features_pdf.a > 0.7) & (features_pdf.b <= 0.4)) | (features_pdf.c > 0.9)
    )
    noisy_pdf = features_pdf.assign(
        keep=true_labels ^ (rng.random(len(features_pdf)) < 0.03)
    )

    rules = fit_sequential_covering(noisy_pdf[:4000], list("abcd"), max_rules=20)

    rule_features = {
        frozenset(c.feature for c in rule.conditions) for rule in rules.rules[:2]
    }
    assert rule_features == {frozenset("ab"), frozenset("c")}
    assert sum(len(rule.conditions) for rule in rules.rules) <= 6
    held_out_df = spark.createDataFrame(features_pdf.assign(truth=true_labels)[4000:])
    assert held_out_df.where(f"truth != ({rules.sql()})").count() <= 20


def test_learned_rules_generalise_to_unseen_documents(spark):
    quality_labels = [seed % 4 > 0 for seed in range(240)]
    texts = [
        generate_text(seed) if is_good else junk(seed)
        for seed, is_good in enumerate(quality_labels)
    ]
    stats_df = with_statistics(make_documents_df(spark, texts))
    rules = learn_rules(
        stats_df, labels(spark, [None, *map(int, quality_labels[1:160])])
    )
    predictions = apply_rules(stats_df, rules).orderBy("doc_id").collect()
    assert [row.kept for row in predictions] == quality_labels
    assert all(
        (row.rule is None) == (row.kept or row.base_failed) for row in predictions
    )


def test_only_base_rules_apply_without_labels(spark):
    def make_repetitive_text(num_filler_words):
        return "a b c d e a b c d e " + " ".join(map(str, range(num_filler_words)))

    texts = [
        None,
        "",
        " ".join("abcdefghi"),
        " ".join("abcdefghij"),
        make_repetitive_text(39),
        make_repetitive_text(40),
    ]
    stats_df = with_statistics(make_documents_df(spark, texts))
    rules = learn_rules(stats_df, labels(spark, []))
    assert column(apply_rules(stats_df, rules), "kept") == [False] * 3 + [
        True,
        False,
        True,
    ]


def test_conflicting_labels_produce_no_rules():
    conflicting_pdf = pd.DataFrame({"a": [1.0] * 6, "keep": [True, False] * 3})
    assert fit_sequential_covering(conflicting_pdf, ["a"], max_rules=5) == DecisionList(
        (), True
    )


def test_handles_edge_case_rows_and_columns(spark):
    assert_adds_columns(
        lambda df: apply_rules(with_statistics(df), DecisionList()),
        make_documents_df(spark, EDGE_CASE_TEXTS),
        [*COUNTS, *RATIOS, "base_failed", "kept", "rule"],
    )
