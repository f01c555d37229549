import itertools
import random
import re

import pytest
from pyspark.sql.functions import lit

from kerbline.llm import metric_join
from kerbline.llm.jaccard_join import JaccardJoin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    generate_text,
    words_of,
)


def shingles(text, size=5):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, threshold_percent):
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in itertools.combinations(range(len(sets)), 2)
        if not sets[a].isdisjoint(sets[b])
        and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    }


def reference_components(num_nodes, edges):
    component_ids = list(range(num_nodes))
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def make_near_duplicate_texts():
    """Build near-duplicate clusters with a shared passage, a long chain and threshold cases."""
    rng = random.Random(0)
    shared_passage = generate_text("common", 60)
    texts = []
    for cluster in range(6):
        base_words = (
            f"{shared_passage} {generate_text(cluster, 10 + 12 * cluster)}".split()
        )
        for _ in range(35):
            words = base_words.copy()
            for _ in range(rng.randrange(5)):
                index = rng.randrange(len(words))
                words[index : index + 1] = rng.choice(
                    [[], ["ka"], ["ka", words[index]]]
                )
            texts.append(" ".join(words))
    texts += [
        make_numbered_words("chain", 5 * step, 5 * step + 54) for step in range(25)
    ]
    texts += [
        make_numbered_words("on", 0, 44),
        make_numbered_words("on", 0, 54),
        make_numbered_words("off", 0, 43),
    ]
    texts += [
        make_numbered_words("off", 0, 54),
        "One  TWO",
        "one\ntwo",
        "one two three",
        "É",
        "é",
    ]
    texts += [
        generate_text("long", 30_000),
        generate_text("long", 30_000) + " more",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(leaf_sets=6), JaccardJoin(50, 2, 16)]
)
def test_groups_match_brute_force(spark, join):
    texts = make_near_duplicate_texts()
    sets = [shingles(text, join.shingle_words) for text in texts]
    component_ids = reference_components(
        len(texts), brute_force_similar_pairs(sets, join.percent)
    )
    groups = sorted(map(tuple, join.groups(make_documents_df(spark, texts)).collect()))
    assert groups == [
        (doc_id, len(sets[doc_id]), component_ids[doc_id])
        for doc_id in range(len(texts))
    ]


def test_recursive_partitioning_finds_all_similar_pairs(spark):
    texts = make_near_duplicate_texts()
    sets = [shingles(text) for text in texts]
    class_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    expected = {
        (a, b): similarity
        for (a, b), similarity in brute_force_similar_pairs(sets, 80).items()
        if (class_ids[a], class_ids[b]) == (a, b)
    }
    membership_df, edges_df = JaccardJoin(leaf_sets=6).pairs(
        make_documents_df(spark, texts)
    )
    assert column(membership_df, "class_id") == class_ids
    assert sorted(edges_df.collect()) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def make_single_region_inputs(spark, sets):
    rows = [
        (node, len(elements), sorted(elements)) for node, elements in enumerate(sets)
    ]
    sets_df = spark.createDataFrame(
        rows, "node bigint, size bigint, elements array<bigint>"
    ).cache()
    return (
        sets_df.selectExpr("0L AS region", "node", "-double(node) AS centrality"),
        sets_df,
    )


def test_window_partitions_find_pairs_across_cell_boundaries(spark):
    sets = [set(range(start, start + 100)) for start in range(0, 300, 2)]
    edges_df = metric_join.all_links(
        *make_single_region_inputs(spark, sets), percent=80, leaf_sets=20
    )
    assert sorted((row.a, row.b) for row in edges_df.collect()) == list(
        brute_force_similar_pairs(sets, 80)
    )


def test_dense_cluster_is_connected_without_pairwise_comparison(spark):
    sets = [set(range(50)), *({*range(48), 100 + i} for i in range(2000))]
    ((to_compare_df, star_edges_df),) = metric_join._iter_partition_levels(
        *make_single_region_inputs(spark, sets), 80, 16, absorb=True
    )
    assert to_compare_df.isEmpty() and star_edges_df.count() == 2000


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    a, b, c, d = (generate_text(seed) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (9, a + " x"),
        (None, a),
        (None, b),
        (None, b),
        (5, c),
        (7, None),
    ]
    rows += [(7, None), (8, d), (3, d.upper())]
    doc_ids, texts = zip(*rows)
    conflicting_columns = {
        name: lit("mine") for name in ("row", "size", "node", "count", "stays", "first")
    }
    docs_df = make_documents_df(spark, texts, doc_id=doc_ids).withColumns(
        conflicting_columns
    )
    deduplicated_df = JaccardJoin().keep_one_per_group(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(5, a), (None, b), (5, c), (7, None), (7, None), (3, d.upper())]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_produces_no_groups(spark):
    assert JaccardJoin().groups(make_documents_df(spark, [])).collect() == []
