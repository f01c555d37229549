"""Tests for secret scanning. All credentials are fake, produced by a seeded random generator."""

import random
import string

import pytest
from pyspark.sql.functions import col

from kerbline.llm.secret_examples import generate_synthetic_findings
from kerbline.llm.secret_scan import (
    REDACTED,
    find_candidates,
    scan_secrets,
    train_forest,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    column,
    make_documents_df,
    get_executed_plan,
    generate_text,
)

HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits
RNG = random.Random(0)


def random_string(alphabet, length):
    return "".join(RNG.choices(alphabet, k=length))


@pytest.fixture(scope="module")
def forest(spark):
    return train_forest(generate_synthetic_findings(spark))


def test_locates_and_redacts_secrets(spark, forest):
    pem_boundary = "-----{} RSA PRIVATE KEY-----"
    cases = [
        case
        for _ in range(10)
        for case in [
            ("", "AKIA" + random_string(string.ascii_uppercase, 16), " "),
            ("", "ghp_" + random_string(MIXED, 36), ". "),
            ("password=", random_string(HEX, 18), " "),
            ('token = "', random_string(HEX, 40), '" '),
            ("service_secret_access_key: ", random_string(MIXED + "+/", 40), "\n"),
            ("postgres://app:", random_string(MIXED, 14), "@db.invalid "),
            (
                "",
                f"{pem_boundary.format('BEGIN')}\n{random_string(MIXED, 900)}\n{pem_boundary.format('END')}",
                "\n",
            ),
        ]
    ]
    prefixes = [
        f"😀 {generate_text(seed, 9, 'cc')} {left_context}"
        for seed, (left_context, _, _) in enumerate(cases)
    ]
    texts = [
        prefix + secret + suffix + "end"
        for prefix, (_, secret, suffix) in zip(prefixes, cases)
    ]
    rows = (
        scan_secrets(make_documents_df(spark, texts), forest)
        .orderBy("doc_id")
        .collect()
    )
    for row, prefix, (_, secret, suffix) in zip(rows, prefixes, cases):
        assert [(finding.start, finding.length) for finding in row.secrets] == [
            (len(prefix), len(secret))
        ]
        assert row.redacted == prefix + REDACTED + suffix + "end"


def test_alignment_whitespace_does_not_affect_detection(spark, forest):
    # Synthetic INI, YAML, Terraform, PHP and Go lines; `~` stands for alignment whitespace.
    settings = [
        ("[db]\npassword~=~{}\n", random_string(MIXED, 12)),
        ("db:\n  password:~{}\n", random_string(MIXED, 12)),
        ('  api_token~= "{}"\n', random_string(HEX, 40)),
        ("'secret'~=>~'{}',", random_string(MIXED, 24)),
        ('token~:=~"{}"', random_string(HEX, 32)),
        ("service_secret_access_key=~{}", random_string(MIXED, 40)),
    ]
    paddings = [" ", "   ", "\t \t\t", " " * 100_000]
    cases = [
        (template.replace("~", padding), secret)
        for template, secret in settings
        for padding in paddings
    ]
    docs_df = make_documents_df(
        spark, [template.format(secret) for template, secret in cases]
    )
    rows = scan_secrets(docs_df, forest).orderBy("doc_id").collect()
    for i, (row, (template, secret)) in enumerate(zip(rows, cases)):
        baseline = rows[i - i % len(paddings)].secrets[-1]
        assert row.secrets == [(template.index("{}"), len(secret), baseline.score)]
        assert row.redacted == template.format(REDACTED)


def test_redacts_long_and_truncated_private_keys(spark, forest):
    # Fake keys, most of them deliberately truncated.
    def make_key(num_lines, header="-----BEGIN RSA PRIVATE KEY-----"):
        return "\n".join(
            [header, *(random_string(MIXED + "+/", 64) for _ in range(num_lines))]
        )

    footer = "\n-----END RSA PRIVATE KEY-----"
    encrypted_header = f"{make_key(0)}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{random_string(HEX, 32)}\n"
    cases = [
        ("{}\nand so on", [make_key(400) + footer]),
        ("{}", [make_key(5000) + footer]),
        ("{}", [make_key(5000)]),
        ("{} and so on", [make_key(1)]),
        ("{}\nThat's all of it.", [make_key(9) + "\nQx7"]),
        ("{}\r\n\r\nThanks", [make_key(9, encrypted_header).replace("\n", "\r\n")]),
        (
            "{}",
            [
                make_key(400, "-----BEGIN PGP PRIVATE KEY BLOCK-----\nVersion: 1 a\n")
                + "\n=Qx7a"
            ],
        ),
        ('"private_key":    "{}", "next": 1', [make_key(9).replace("\n", "\\n")]),
        ("> {}\n> and so on", [make_key(9).replace("\n", "\n> ")]),
        ("{}\nand then this one:\n{}", [make_key(3), make_key(9) + footer]),
        (f"{make_key(0)} begins a key. " * 10_000, []),
    ]
    docs_df = make_documents_df(
        spark, [template.format(*keys) for template, keys in cases]
    )
    for redacted, (template, _) in zip(
        column(scan_secrets(docs_df, forest), "redacted"), cases
    ):
        assert redacted == template.replace("{}", REDACTED)


def test_forest_rejects_false_positive_candidates(spark, forest):
    texts = [
        f"fixed in commit {random_string(HEX, 40)} yesterday",
        f"sha256: {random_string(HEX, 64)}",
        f"order {random_string(string.digits, 16)} shipped",
        "-".join(random_string(HEX, length) for length in (8, 4, 4, 4, 12)),
        "call getDefaultConnectionFactory first",
        "see src/main/resources/config2 too",
        "api_key = your_api_key_here",
        "password=xxxxxxxxxxxx",
        "password: ${DATABASE_PASSWORD}",
        "token = session.get(name)",
    ]
    rows = (
        scan_secrets(make_documents_df(spark, texts), forest)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_candidates, row.redacted) for row in rows] == [
        (1, text) for text in texts
    ]


def test_forest_learns_from_path_and_context_features(spark):
    contexts = [
        (path, word) for path in ("tests/a.py", "app/a.py") for word in ("md5", "use")
    ] * 40
    texts = [f"{word} {random_string(HEX, 32)}" for _, word in contexts]
    docs_df = make_documents_df(spark, texts, source=[path for path, _ in contexts])
    is_secret = (col("path") == "app/a.py") & (col("before") == "use ")
    labelled_df = find_candidates(docs_df.where("doc_id < 120")).withColumn(
        "label", is_secret
    )
    findings_per_doc = column(
        scan_secrets(docs_df, train_forest(labelled_df)), "secrets"
    )[120:]
    assert [bool(findings) for findings in findings_per_doc] == [
        context == ("app/a.py", "use") for context in contexts[120:]
    ]


def test_reports_correct_offsets_for_thousands_of_secrets_in_one_text(spark, forest):
    secrets = ["ghp_" + random_string(MIXED, 36) for _ in range(3000)]
    text = "".join(f"é{'.' * (i % 7)} {secret} " for i, secret in enumerate(secrets))
    (row,) = scan_secrets(make_documents_df(spark, [text]), forest).collect()
    assert [
        text[finding.start : finding.start + finding.length] for finding in row.secrets
    ] == secrets
    assert row.redacted.count(REDACTED) == 3000 and "ghp_" not in row.redacted


def test_untrained_forest_treats_every_candidate_as_secret(spark):
    untrained_forest = train_forest(generate_synthetic_findings(spark, per_template=0))
    scanned_df = scan_secrets(
        make_documents_df(spark, [f"commit {random_string(HEX, 40)}"]), untrained_forest
    )
    assert column(scanned_df, "redacted") == [f"commit {REDACTED}"]


def test_scan_plan_has_no_python_udf_or_shuffle(spark, forest):
    docs_df = spark.range(3).selectExpr("string(id) AS text", "'' AS source")
    plan = get_executed_plan(scan_secrets(docs_df, forest))
    assert "Python" not in plan and "Exchange" not in plan


def test_handles_edge_case_rows_and_columns(spark, forest):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    assert column(scan_secrets(docs_df, forest), "redacted") == EDGE_CASE_TEXTS
    added_columns = ["n_candidates", "secrets", "redacted"]
    assert_adds_columns(lambda df: scan_secrets(df, forest), docs_df, added_columns)
