"""Detect and redact credentials in text using only built-in Spark functions.

A broad regex extracts candidates, most of which are checksums, identifiers and placeholders. A
random forest trained on labelled findings identifies the real secrets. Its trees are compiled into
one SQL expression, so a scan is a single pass with no shuffle.

A finding holds a candidate's `value`, the text `before` and `after` it, and its document's `path`.
Runs of spaces and tabs in `before` are collapsed to one space, so alignment padding doesn't push a
variable name out of the context window.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline_outer,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kerbline.llm.columns import evaluate_once, null_to_empty, temp_column_name
from kerbline.storage.scratch import cached

REDACTED = "[SECRET]"
CONTEXT_CHARS = 40

# Key prefixes used by well-known providers.
PROVIDER_PREFIX = r"(?:AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|npm_|eyJ)"
# Keywords that indicate a password, another credential, a benign value, or an example.
PASSWORD_WORD = r"(?i:pass(?:word|wd|phrase)?|pwd|secret)"
CREDENTIAL_WORD = rf"(?:{PASSWORD_WORD}|(?i:token|key|auth|credentials?|bearer))"
BENIGN_WORD = r"(?<!\p{Alpha})(?i:commit|revision|sha\d*|md5|hash|checksum|digest|integrity|uuid|id|public)"
EXAMPLE_WORD = r"(?i:example|sample|dummy|fake|placeholder)"
# Common words in identifiers and placeholders.
DICTIONARY = """
    access account admin api app application auth base build cache change class client code config
    connection content context create data database default delete demo dummy empty env error event
    example factory fake false field file format get handler here index input insert item key list
    local manager message model name new node none null number object optional output password path
    private public read redacted replace request required response result sample secret server
    service session set settings source string system test the this token true type update user
    value version with write your
""".split()

_TOKEN_CHAR = r"[\w+/-]"
_ASSIGN_OPERATOR = r"(?::=|=>|=|:)"
_KEY_TO_OPERATOR = rf"""["']?[ \t]*+{_ASSIGN_OPERATOR}"""
_OPERATOR_TO_VALUE = r"""[ \t]*+["']?"""
_ASSIGNMENT = _KEY_TO_OPERATOR + _OPERATOR_TO_VALUE
# The text between a credential keyword and its value. Its length is unbounded, so it can't be a
# lookbehind. The previous candidate, such as a long name, may have already consumed the operator.
_CREDENTIAL_PREFIX = (
    rf"(?:(?<=\w)(?={_KEY_TO_OPERATOR})(?<={CREDENTIAL_WORD}){_KEY_TO_OPERATOR}"
    rf"|(?<=[=:>])(?<={CREDENTIAL_WORD}{_ASSIGN_OPERATOR})(?:(?<==)>)?){_OPERATOR_TO_VALUE}"
)
_PLAIN_WORD = (
    rf"(?!{PROVIDER_PREFIX})(?:\p{{Alpha}}\p{{Lower}}++|\p{{Upper}}++)(?!{_TOKEN_CHAR})"
)
_KEY_HEADER = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY"
# Stop searching for an END line at the next BEGIN to avoid quadratic time on repeated headers.
_KEY_BODY_AND_FOOTER = r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]{0,40}-----"
# A line of a truncated key, which may be quoted, commented out or escaped in a string. A short
# run matches only if it fills the very next line, to avoid redacting prose after the key.
_ARMOUR_LINE = (
    r"""(?:[\s"'>#*,]|\\++[rn]?|[+/]++(?=[\s"']))*+"""
    r"(?:(?:Proc-Type|DEK-Info): *+[\w,-]++|(?:Version|Comment|Hash|Charset):[^\r\n\\]*+"
    r"|(?:[\p{Alnum}+/=]|\\/){16,}+)"
    r"""|[ \t]*+(?:\r?\n|(?:\\++r)?\\++n)[ \t>#*]*+[\p{Alnum}+/=]++"""
    r"""(?=[ \t]*+(?:[\r\n"\\<\[`…]|'(?!\w)|\.\.\.|\z))"""
)
_ENCLOSED_PATTERNS = {
    "private key": rf"{_KEY_HEADER}(?:{_KEY_BODY_AND_FOOTER}|(?: BLOCK)?-----(?:{_ARMOUR_LINE})++)",
    "password in a URL": r"(?<=:)(?<=://[^\s:/@]{1,40}:)[^\s:/@]++(?=@)",
}
_ASSIGNED_PATTERNS = _ENCLOSED_PATTERNS | {
    "assigned value": r"""(?![=>])[^\s"',;&]{6,}+"""
}
_STANDALONE_PATTERNS = _ENCLOSED_PATTERNS | {
    "web token": rf"(?<!{_TOKEN_CHAR})eyJ[\w-]{{8,}}+\.[\w-]{{8,}}+\.[\w-]*+",
    "long run": rf"(?=\S{{16}})(?<!{_TOKEN_CHAR})(?!{_PLAIN_WORD}){_TOKEN_CHAR}{{16,}}+(?:==?(?![\w\"'=]))?",
}
# Each match is a candidate, preceded by its prefix (group 1) if assigned to a credential keyword.
# Cheap lookarounds reject most positions before any of the alternatives is tried.
CANDIDATE_PATTERN = (
    rf"({_CREDENTIAL_PREFIX})(?=\S{{6}})(?:{'|'.join(_ASSIGNED_PATTERNS.values())})"
    rf"|(?<!\w)(?=\S{{6}})(?:{'|'.join(_STANDALONE_PATTERNS.values())})"
)
FINDINGS_SCHEMA = (
    "array<struct<start:int,value:string,before:string,after:string,path:string>>"
)


@dataclass(frozen=True)
class SecretForest:
    """A random forest compiled to SQL.

    `votes` computes the fraction of trees that classify the feature array `x` as a secret.
    """

    votes: str
    dictionary: Sequence[str]


def find_candidates(docs: DataFrame, path: Column | str = "source") -> DataFrame:
    """Return one finding per candidate, with `doc_id` and `start`. Add a `label` for training."""
    candidates = _extract_candidates(null_to_empty(), null_to_empty(path))
    return docs.select("doc_id", inline_outer(candidates)).where(
        col("value").isNotNull()
    )


def train_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    num_trees: int = 25,
    max_rows: int = 100_000,
    seed: int = 0,
) -> SecretForest:
    """Train on up to `max_rows` findings, sampled by hash. `label` is 1 (secret) or 0 (benign).

    Findings without a value or a valid label are ignored. If none remain, the model classifies
    every candidate as a secret.
    """
    fields = [
        null_to_empty(name).alias(name) for name in ("value", "before", "after", "path")
    ]
    sample = (
        findings.select(struct(*fields).alias("finding"), col("label").cast("double"))
        .where((col("finding.value") != "") & col("label").isin(0, 1))
        .orderBy(xxhash64("finding", "label"))
        .limit(max_rows)
    )
    features = array_to_vector(_build_features(col("finding"), dictionary)).alias(
        "features"
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=10, featureSubsetStrategy="0.5", seed=seed
    )
    with cached(sample.select(features, "label")) as examples:
        if not examples.count():
            return SecretForest("1D", dictionary)
        model = classifier.fit(examples)
    tree_exprs = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    ]
    return SecretForest(f"({' + '.join(tree_exprs)}) / {num_trees}", dictionary)


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: Column | str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each full text and add `n_candidates`, `secrets` and `redacted` columns.

    Each secret has a `start` (zero-based, in code points), `length` and `score`; its value is
    omitted. Null text has no candidates and stays null, and a null path is treated as empty. Rows
    are scanned independently: duplicates get the same result, and empty input gives empty output.
    Existing columns with the output names are overwritten, and all others pass through.
    """
    findings_col = temp_column_name()
    features_col = temp_column_name()
    scores_col = temp_column_name()

    def build_span(finding: Column, score: Column) -> Column:
        length = F.length(finding.value).alias("length")
        return struct(finding.start.alias("start"), length, score.alias("score"))

    def append_value_or_mask(gap: Column, i: Column) -> Column:
        mask = when(get(scores_col, i) >= threshold, REDACTED)
        return concat_ws("", gap, mask.otherwise(get(findings_col, i).value))

    features = transform(
        findings_col, lambda finding: _build_features(finding, forest.dictionary)
    )
    secrets = F.filter(
        zip_with(findings_col, scores_col, build_span),
        lambda span: span.score >= threshold,
    )
    gaps = _split_around_candidates(col("text"), _extract_prefixes(col("text")))
    rewritten = array_join(transform(gaps, append_value_or_mask), "")
    redacted = when(array_max(scores_col) >= threshold, rewritten).otherwise(
        col("text")
    )
    return (
        docs.withColumn(
            findings_col, _extract_candidates(null_to_empty(), null_to_empty(path))
        )
        .withColumn(features_col, features)
        .withColumn(scores_col, expr(f"transform({features_col}, x -> {forest.votes})"))
        .withColumns(
            {
                "n_candidates": size(findings_col),
                "secrets": secrets,
                "redacted": redacted,
            }
        )
        .drop(findings_col, features_col, scores_col)
    )


def _extract_candidates(text: Column, path: Column) -> Column:
    """Return an array with one finding for each candidate in `text`."""

    def build_findings(values: Column, gaps: Column) -> Column:
        def build_finding(end: Column, i: Column) -> Column:
            before = regexp_replace(gaps[i], r"[ \t]{2,}+|\t", " ")
            # The keyword may be part of the previous candidate, such as a long variable name.
            left_context = concat_ws("", get(values, i - 1), before)
            return struct(
                end - F.length(values[i]),
                values[i],
                substring(left_context, -CONTEXT_CHARS, CONTEXT_CHARS),
                substring(gaps[i + 1], 1, CONTEXT_CHARS),
                path,
            )

        lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(evaluate_once(lengths, _prefix_sums), build_finding).cast(
            FINDINGS_SCHEMA
        )

    def parse_matches(matches: Column, prefixes: Column) -> Column:
        values = zip_with(
            matches, prefixes, lambda match, prefix: substr(match, F.length(prefix) + 1)
        )
        return evaluate_once(
            values,
            lambda candidates: evaluate_once(
                _split_around_candidates(text, prefixes),
                lambda gaps: build_findings(candidates, gaps),
            ),
        )

    return evaluate_once(
        regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0),
        lambda matches: when(
            size(matches) > 0,
            evaluate_once(
                _extract_prefixes(text),
                lambda prefixes: parse_matches(matches, prefixes),
            ),
        ).otherwise(array()),
    )


def _extract_prefixes(text: Column) -> Column:
    return regexp_extract_all(text, lit(CANDIDATE_PATTERN), 1)


def _split_around_candidates(text: Column, prefixes: Column) -> Column:
    """Return the text around the candidates, restoring the `prefixes` consumed by the split."""
    return zip_with(
        split(text, CANDIDATE_PATTERN),
        prefixes,
        lambda gap, prefix: concat_ws("", gap, prefix),
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums in O(log n) passes; appending one at a time would be quadratic."""

    def add_shifted(acc: Column, shift: Column) -> Column:
        return transform(acc, lambda x, i: coalesce(x + get(acc, i - shift), x))

    shifts = F.filter(
        lit([2**bit for bit in range(31)]), lambda shift: shift < size(values)
    )
    return aggregate(shifts, values, add_shifted)


def _build_features(finding: Column, dictionary: Sequence[str]) -> Column:
    value = finding.value
    before = finding.before
    after = finding.after
    path = finding.path
    length = F.length(value)
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )

    def coverage(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    num_runs = regexp_count(value, lit(r"\p{Lower}+|\p{Upper}+|\d+|\P{Alnum}+"))
    features = {
        "length": length,
        "changes of character class": (num_runs - 1) / length,
        "characters equal to the next": coverage(r"(.)(?=\1)"),
        "different characters": size(array_distinct(split(value, ""))),
        "digits": coverage(r"\d+"),
        "capitals": coverage(r"\p{Upper}+"),
        "hexadecimal digits": coverage(r"\p{XDigit}+"),
        "separators": coverage(r"[-_/.]+"),
        "dictionary coverage": coverage(f"(?i){dictionary_pattern}"),
        "issuer's prefix": value.rlike(f"^(?:{PROVIDER_PREFIX}|-----BEGIN)"),
        "expression or template": value.rlike(r"^[$<%]|[(\[{]"),
        "calls itself an example": value.rlike(EXAMPLE_WORD),
        "path of tests or manuals": path.rlike(
            r"(?i)test|spec|fixture|example|docs?/|\.md$|lock"
        ),
        "path of settings": path.rlike(
            r"(?i)\.env|conf|settings|secret|credential|deploy"
        ),
        "assigned to a password": before.rlike(
            rf"{PASSWORD_WORD}{_ASSIGNMENT}\z|://[^\s:/]+:\z"
        ),
        "assigned to a credential": before.rlike(rf"{CREDENTIAL_WORD}{_ASSIGNMENT}\z"),
        "after a credential word": before.rlike(
            rf"{CREDENTIAL_WORD}(?: is)?\W{{1,5}}\z"
        ),
        "after a harmless word": before.rlike(rf"{BENIGN_WORD}\S{{0,5}}\W{{1,5}}\z"),
        "near an example word": concat_ws(" ", before, after).rlike(
            rf"{EXAMPLE_WORD}(?!\.\w)"
        ),
    }
    return array(*[feature.cast("double") for feature in features.values()])


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next `toDebugString` subtree (condition, if branch, else branch) to SQL."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return line.removeprefix("Predict: ") + "D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return f"if(x[{feature}] <= {threshold}D, {left}, {right})"
