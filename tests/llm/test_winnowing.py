import functools
import operator
import random

import pytest
import xxhash
from pyspark.sql.functions import col

from kerbline.llm.winnowing import (
    Winnowing,
    format_fingerprints,
    jaccard_similarity,
    find_shared_fingerprints,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    column,
    make_documents_df,
    get_executed_plan,
    generate_text,
)


def reference_fingerprints(text, k, window):
    """Compute fingerprints by brute force, hashing each k-gram and scanning each window in full."""

    def hash_kgram(kgram):
        shifted = [word_hash << (k - 1 - i) for i, word_hash in enumerate(kgram)]
        value = functools.reduce(
            operator.xor, [(bits | bits >> 64) % 2**64 for bits in shifted]
        )
        return value - 2**64 * (value >= 2**63)

    word_hashes = [
        xxhash.xxh64_intdigest(word.lower().encode(), 42) for word in text.split()
    ]
    hashes = [
        hash_kgram(word_hashes[i : i + k])
        for i in range(max(len(word_hashes) - k + 1, 1))
    ]
    starts = range(max(len(hashes) - window + 1, 1))
    windows = [range(start, min(start + window, len(hashes))) for start in starts]
    min_positions = {
        min(positions, key=lambda pos: (hashes[pos], -pos)) for positions in windows
    }
    return [{"hash": hashes[pos], "position": pos} for pos in sorted(min_positions)]


@pytest.mark.parametrize(("k", "window"), [(4, 8), (1, 1), (5, 3), (2, 7)])
def test_fingerprints_match_reference_implementation(spark, k, window):
    text_with_ties = " ".join(random.Random(0).choices("aB", k=300))
    texts = [
        *[generate_text(n, n) for n in range(1, 60)],
        "a " * 40,
        text_with_ties,
        generate_text(0, 30_000),
    ]
    fingerprints = column(
        with_fingerprints(make_documents_df(spark, texts), Winnowing(k, window)),
        "marks",
    )
    assert fingerprints == [reference_fingerprints(text, k, window) for text in texts]


def test_detects_shared_passage_of_guaranteed_length_at_correct_offset(spark):
    winnowing, texts = Winnowing(), []
    for pair in range(40):
        shared_words = [f"shared{pair}x{i}" for i in range(winnowing.guarantee)]
        for side, offset in enumerate((pair, 7)):
            unique_words = [f"own{pair}x{side}x{i}" for i in range(60)]
            texts.append(
                " ".join(unique_words[:offset] + shared_words + unique_words[offset:])
            )
    matches = find_shared_fingerprints(
        with_fingerprints(make_documents_df(spark, texts), winnowing)
    ).collect()
    actual = {
        (m.first_doc_id, m.doc_id, m.first_position - m.position) for m in matches
    }
    assert actual == {(2 * pair, 2 * pair + 1, pair - 7) for pair in range(40)}


def test_jaccard_similarity_reflects_text_overlap(spark):
    a, b, c = (generate_text(seed, 2000) for seed in range(3))
    cjk_text = "".join(chr(0x4E00 + i) for i in range(500))
    pairs = [(a, a.upper()), (f"{a} {b}", f"{a} {c}"), (a, b), (cjk_text, cjk_text[1:])]
    pairs_df = spark.createDataFrame(
        [*pairs, (None, " "), (a, "")], "one string, other string"
    )
    similarities = pairs_df.select(
        jaccard_similarity(Winnowing().marks("one"), Winnowing().marks("other"))
    ).collect()
    assert [row[0] for row in similarities] == pytest.approx(
        [1, 1 / 3, 0, 1, 1, 0], abs=0.03
    )


def test_formats_fingerprints_with_positions(spark):
    fingerprinted_df = with_fingerprints(make_documents_df(spark, [None, "one two"]))
    (fingerprint,) = reference_fingerprints("one two", 4, 8)
    formatted = column(
        fingerprinted_df.withColumn("written", format_fingerprints(col("marks"))),
        "written",
    )
    assert formatted == ["", f"{fingerprint['hash'] % 2**64:X}@0"]


def test_fingerprinting_uses_no_python_udf_or_shuffle(spark):
    plan = get_executed_plan(
        with_fingerprints(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_handles_edge_case_rows_and_columns(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    assert [
        bool(fingerprints)
        for fingerprints in column(with_fingerprints(docs_df), "marks")
    ] == [0] * 3 + [1] * 5
    assert_adds_columns(with_fingerprints, docs_df, ["marks"])
