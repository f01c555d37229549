"""Synthetic labelled findings to bootstrap the secret scanner until real labels are available.

Every value is fake, generated from a template and a hash of its row number.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    create_map,
    explode,
    initcap,
    inline,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbline.llm.columns import evaluate_once
from kerbline.llm.secret_scan import DICTIONARY

# Character sets for `{alphabet:min:max}` template fields. `{word}` fields use the dictionary.
ALPHABETS = {
    "digits": string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "lower": string.ascii_lowercase,
    "UPPER": string.ascii_uppercase,
    "BASE32": string.ascii_uppercase + "234567",
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "marks": "!#$%*@?.",
    "x": "x",
    "X": "X",
}

# Context that precedes a value.
PROSE_PREFIXES = (
    "",
    "as we saw in ",
    "and then ",
    "siehe auch ",
    "voir ",
    'it read "',
    "see\n",
    "= ",
)
PASSWORD_PREFIXES = (
    "password=",
    "PASSWORD=",
    'db_pass = "',
    '"secret": "',
    "pwd: ",
    "mysql://admin:",
)
KEY_PREFIXES = (
    'token = "',
    "TOKEN=",
    "api_key: ",
    '"accessKey": "',
    "auth=",
    "Authorization: Bearer ",
)
BENIGN_PREFIXES = (
    "commit ",
    "sha256: ",
    'checksum = "',
    "request id ",
    '"integrity": "',
    "public_key=",
)
EXAMPLE_PREFIXES = ("for example password=", "a dummy token: ", 'sample_key = "')
AMBIGUOUS_PREFIXES = ("the key: ", "one token: ", "sort_key=", "auth: ")
SUFFIXES = ("", '"', " and so on", "\n", '", "next": 1', " is all it said.")

GENERIC_PATHS = ("", "web", "forum/thread", "src/client.py")
PRODUCTION_PATHS = (
    *GENERIC_PATHS,
    ".env",
    "config/production.yml",
    "deploy/settings.py",
)
TEST_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/demo.js",
    "package-lock.json",
)

PROVIDER_TOKEN_TEMPLATES = (
    "AKIA{BASE32:16:16}",
    "ASIA{UPPER:16:16}",
    "ghp_{mixed:36:36}",
    "ghp_{hex:36:36}",
    "AIza{mixed:35:35}",
    "sk_live_{mixed:24:40}",
    "sk-{mixed:32:48}",
    "xoxb-{digits:11:13}-{mixed:24:24}",
    "eyJ{mixed:17:40}.eyJ{mixed:30:80}.{mixed:43:43}",
    "-----BEGIN PRIVATE KEY-----\n{base64:64:64}\n{base64:20:64}\n-----END PRIVATE KEY-----",
)
RANDOM_TOKEN_TEMPLATES = (
    "{hex:16:24}",
    "{hex:32:64}",
    "{HEX:16:40}",
    "{mixed:16:48}",
    "{base64:24:64}",
)
PASSWORD_TEMPLATES = (
    "{Word}{digits:2:4}{marks:1:1}",
    "{lower:6:10}{digits:1:4}",
    "{mixed:8:14}{marks:0:2}",
)
IDENTIFIER_TEMPLATES = (
    "{word}{Word}{Word}{Word}",
    "{word}_{word}_{word}_v{digits:1:1}",
    "{lower:3:8}/{word}/{lower:4:9}{digits:0:2}",
    "{lower:4:9}-{lower:3:9}-{lower:4:9}-{digits:0:4}",
    "{lower:5:12}{Word}{lower:4:12}",
)
NUMERIC_ID_TEMPLATES = (
    "{digits:16:24}",
    "{hex:8:8}-{hex:4:4}-{hex:4:4}-{hex:4:4}-{hex:12:12}",
)
PLACEHOLDER_TEMPLATES = (
    "your_{word}_here",
    "<{word}-{word}>",
    "${word}_{word}",
    "{word}.{word}({word})",
    "{word}{word}",
    "{x:8:32}",
    "AKIA{X:16:16}",
    "ghp_{x:36:36}",
    "AKIA{BASE32:9:9}EXAMPLE",
)


class ExampleSpec(NamedTuple):
    label: int
    templates: Sequence[str]
    befores: Sequence[str]
    paths: Sequence[str] = PRODUCTION_PATHS + TEST_PATHS


EXAMPLE_SPECS = (
    ExampleSpec(
        1,
        PROVIDER_TOKEN_TEMPLATES,
        PROSE_PREFIXES + PROSE_PREFIXES + KEY_PREFIXES + BENIGN_PREFIXES,
    ),
    ExampleSpec(
        1,
        RANDOM_TOKEN_TEMPLATES
        + tuple(f"{template}{{marks:1:3}}" for template in RANDOM_TOKEN_TEMPLATES),
        PASSWORD_PREFIXES + KEY_PREFIXES,
    ),
    ExampleSpec(1, PASSWORD_TEMPLATES, PASSWORD_PREFIXES, PRODUCTION_PATHS),
    ExampleSpec(0, PASSWORD_TEMPLATES[:2], PASSWORD_PREFIXES, TEST_PATHS),
    ExampleSpec(0, PASSWORD_TEMPLATES[:2], EXAMPLE_PREFIXES),
    ExampleSpec(
        0,
        RANDOM_TOKEN_TEMPLATES + NUMERIC_ID_TEMPLATES + IDENTIFIER_TEMPLATES,
        PROSE_PREFIXES + BENIGN_PREFIXES,
    ),
    ExampleSpec(
        0,
        IDENTIFIER_TEMPLATES + ("{lower:6:14}", "{lower:6:12}{marks:1:1}"),
        AMBIGUOUS_PREFIXES,
    ),
    ExampleSpec(
        0,
        PLACEHOLDER_TEMPLATES,
        PASSWORD_PREFIXES + KEY_PREFIXES + EXAMPLE_PREFIXES + PROSE_PREFIXES[:3],
    ),
)


def generate_synthetic_findings(
    spark: SparkSession, per_template: int = 120
) -> DataFrame:
    """Generate deterministic rows of `value`, `before`, `after`, `path` and `label`."""
    spec_structs = [
        struct(
            lit(spec.label).alias("label"),
            *[
                lit(list(getattr(spec, name))).alias(name)
                for name in ExampleSpec._fields[1:]
            ],
        )
        for spec in EXAMPLE_SPECS
    ]
    return (
        spark.range(per_template, numPartitions=1)
        .select("id", inline(array(*spec_structs)))
        .withColumn("template", explode("templates"))
        .withColumn("seed", xxhash64("id", "template", "befores"))
        .select(
            array_join(transform(split("template", "[{}]"), _filled), "").alias(
                "value"
            ),
            _choose_by_hash(col("befores"), lit("before")).alias("before"),
            _choose_by_hash(lit(list(SUFFIXES)), lit("after")).alias("after"),
            _choose_by_hash(col("paths"), lit("path")).alias("path"),
            "label",
        )
    )


def _filled(part: Column, number: Column) -> Column:
    """Render one part of a template split on braces. Even parts are literals and odd are fields."""
    field = split(part, ":")
    min_length = field[1].cast("int")
    max_length = field[2].cast("int")
    alphabets = create_map(*[lit(x) for entry in ALPHABETS.items() for x in entry])
    characters = evaluate_once(
        split(alphabets[field[0]], ""),
        lambda alphabet: transform(
            sequence(lit(1), max_length),
            lambda position: _choose_by_hash(alphabet, number, position),
        ),
    )
    sampled_chars = F.slice(
        characters, 1, _choose_by_hash(sequence(min_length, max_length), number)
    )
    word = _choose_by_hash(lit(DICTIONARY), number)
    return (
        when(number % 2 == 0, part)
        .when(part == "word", word)
        .when(part == "Word", initcap(word))
        .otherwise(array_join(sampled_chars, ""))
    )


def _choose_by_hash(choices: Column, *salt: Column) -> Column:
    return choices[pmod(xxhash64("seed", *salt), size(choices))]
