"""Per-host page template inference.

Tokens from the same part of a template occur equally often on each of the host's pages, so tokens
with the same occurrence vector form an equivalence class. A class belongs to the template if it is
frequent, contains markup, always occurs in the same order, and nests within the other classes
without crossing them. The gaps between template tokens are the template's slots (Arasu and
Garcia-Molina, "Extracting structured data from web pages", 2003).

Every step is an aggregation over pages, so a host's pages are never collected into a single task.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    lower,
    mode,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from kerbline.llm.chunks import with_text_columns
from kerbline.llm.columns import temp_column_name
from kerbline.llm.page_tokens import Page
from kerbline.operators.joins import join_lookup, join_skewed
from kerbline.storage.scratch import checkpoint_to_parquet, staged

# Fraction of a class's pages that must agree for it to be valid. Tolerates a few malformed pages.
MIN_AGREEMENT = 0.9
# Templates are split into parts of about this many tokens to bound row size for large hosts.
TOKENS_PER_PART = 1000

_PART_KEYS = ["host", "parts", "part"]
_OUTLINE_SCHEMA = (
    "roles array<bigint>, counts array<struct<role:bigint,n:int>>, "
    "texts array<struct<role:bigint,slot:bigint,chars:int,link_chars:int>>"
)
_OCCURRENCE_SCHEMA = pa.schema(
    {"host": pa.string(), "tokens": pa.list_(pa.int64()), "after": pa.int64()}
)


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host name, or null if the URL has none."""
    host = regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return nullif(lower(host), lit(""))


def infer_templates(pages: DataFrame, min_pages: int = 4) -> DataFrame:
    """Infer the template of each `host`, if it has one, from its pages' `url` and `html`.

    Each entry in `classes` has its ordered `tokens`, its page count `pages`, and `after`: the
    preceding token of the enclosing class, or null for a top-level class. Each entry in `slots` has
    the mean `chars` and `link_chars` of its content per page.

    A class must appear on at least `min_pages` pages regardless of the host's size, so a template
    covers all of a host's layouts. A template spans `parts` rows (one, unless it is large). Pages
    without a host or HTML are ignored, and duplicate rows count as separate pages.
    """
    parsed = with_text_columns(
        _select_host_html(pages), _OUTLINE_SCHEMA, _extract_outlines
    ).drop("text")
    with staged(parsed.withColumn("page", monotonically_increasing_id())) as outlines:
        candidates = checkpoint_to_parquet(
            _find_equivalence_classes(outlines, min_pages)
        )
        classes = _assign_parts(
            checkpoint_to_parquet(_filter_valid_classes(outlines, candidates))
        )
        by_part = classes.groupBy(_PART_KEYS).agg(
            _collect_sorted_structs("tokens", "pages", "after").alias("classes")
        )
        return checkpoint_to_parquet(
            by_part.join(
                _aggregate_slot_stats(outlines, classes), _PART_KEYS, "left"
            ).drop("part")
        )


def with_template_tokens(
    pages: DataFrame, templates: DataFrame, output_col: str
) -> DataFrame:
    """Add the array `output_col`, containing at least the template tokens present on each page.

    Each token has `role` and `pages`; slots also have `chars` and `link_chars`. Single-part
    templates are joined to their pages in full. For larger ones, each page looks up its own tokens.
    """
    classes = templates.select("host", "parts", inline("classes"))
    tokens = checkpoint_to_parquet(
        classes.select("host", "parts", explode("tokens").alias("role"), "pages").join(
            templates.select("host", inline("slots")), ["host", "role"], "left"
        )
    )
    single_part = tokens.where(col("parts") == 1)
    multi_part = tokens.where(col("parts") > 1)
    token_set = collect_set(struct("role", "pages", "chars", "link_chars")).alias(
        "tokens"
    )
    sources = join_lookup(
        _select_host_html(pages),
        multi_part.select("host").distinct(),
        ["host"],
        "left_semi",
    )
    roles = with_text_columns(
        sources.withColumn("digest", sha2("text", 256)),
        "roles array<bigint>",
        _extract_distinct_roles,
    ).select("host", "digest", explode("roles").alias("role"))
    matched = join_lookup(roles, multi_part, ["host", "role"], "inner")

    host, digest, host_tokens, page_tokens = (temp_column_name() for _ in range(4))
    by_host = single_part.groupBy("host").agg(token_set).toDF(host, host_tokens)
    by_page = checkpoint_to_parquet(
        matched.groupBy("host", "digest").agg(token_set)
    ).toDF(host, digest, page_tokens)
    keyed = pages.withColumns({host: extract_host("url"), digest: sha2("html", 256)})
    return (
        join_lookup(
            join_lookup(keyed, by_page, [host, digest], "left"), by_host, [host], "left"
        )
        .withColumn(output_col, coalesce(page_tokens, host_tokens, array()))
        .drop(host, digest, host_tokens, page_tokens)
    )


def _select_host_html(pages: DataFrame) -> DataFrame:
    return pages.select(
        extract_host("url").alias("host"), col("html").alias("text")
    ).dropna()


def _find_equivalence_classes(outlines: DataFrame, min_pages: int) -> DataFrame:
    """Return the `roles` and `pages` of frequent classes, grouping by occurrence vector hash.

    All tokens of a class appear on the same pages, so one markup `role` is enough to locate it.
    """
    return (
        outlines.select("host", "page", inline("counts"))
        .groupBy("host", "role")
        .agg(bit_xor(xxhash64("page", "n")).alias("vector"), count("*").alias("pages"))
        .where(col("pages") >= min_pages)
        .groupBy("host", "vector", "pages")
        .agg(sort_array(collect_list("role")).alias("roles"))
        .withColumn("role", get(_filter_markup_roles("roles"), 0))
        .where(col("role").isNotNull())
        .select("host", "role", "pages", size("roles").alias("size"), "roles")
    )


def _filter_valid_classes(outlines: DataFrame, candidates: DataFrame) -> DataFrame:
    role = explode(array_distinct(_filter_markup_roles("roles"))).alias("role")
    by_page = (
        join_lookup(
            outlines.select("host", "page", role), candidates, ["host", "role"], "inner"
        )
        .groupBy("page")
        .agg(
            _collect_sorted_structs("pages", "size", "roles")["roles"].alias("classes")
        )
    )
    occurrences = (
        outlines.select("host", "page", "roles")
        .join(by_page.hint("merge"), "page")
        .mapInArrow(
            _find_class_occurrences, "host string, tokens array<bigint>, after bigint"
        )
        .groupBy("host", "tokens")
        .agg(
            count("*").alias("agreeing"),
            mode("after", deterministic=True).alias("after"),
        )
        .withColumn("roles", sort_array("tokens"))
    )
    has_agreement = col("agreeing") >= MIN_AGREEMENT * col("pages")
    return occurrences.join(candidates, ["host", "roles"]).where(has_agreement)


def _assign_parts(classes: DataFrame) -> DataFrame:
    """Add the number of `parts` in the host's template and the `part` each class is assigned to."""
    part_counts = classes.groupBy("host").agg(
        ceil(F.sum("size") / TOKENS_PER_PART).alias("parts")
    )
    part = pmod(xxhash64("role"), col("parts"))
    return join_skewed(classes, part_counts, ["host"], "inner").withColumn("part", part)


def _aggregate_slot_stats(outlines: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute the mean amount of non-template text in each template element, grouped by part."""
    tokens = classes.select(*_PART_KEYS, explode("tokens").alias("role"), "pages")
    texts = outlines.select("host", inline("texts"))
    return (
        join_lookup(texts, tokens, ["host", "role"], "left_anti")
        .groupBy("host", col("slot").alias("role"))
        .agg(*[F.sum(name).alias(name) for name in ("chars", "link_chars")])
        .join(tokens, ["host", "role"])
        .withColumns(
            {name: col(name) / col("pages") for name in ("chars", "link_chars")}
        )
        .groupBy(_PART_KEYS)
        .agg(_collect_sorted_structs("role", "chars", "link_chars").alias("slots"))
    )


def _collect_sorted_structs(*columns: str) -> Column:
    return sort_array(collect_list(struct(*columns)))


def _filter_markup_roles(roles_col: str) -> Column:
    return F.filter(roles_col, lambda role: role % 2 == 0)


def _extract_distinct_roles(sources: pa.Array) -> dict[str, list]:
    return {"roles": [list(set(Page(source).roles)) for source in sources.to_pylist()]}


def _extract_outlines(sources: pa.Array) -> dict[str, list]:
    pages = [Page(source) for source in sources.to_pylist()]
    return {
        "roles": [page.roles for page in pages],
        "counts": [list(Counter(page.roles).items()) for page in pages],
        "texts": [
            [(b.role, b.slot, len(b.text), b.link_chars) for b in p.blocks]
            for p in pages
        ],
    }


def _find_class_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        occurrences = [
            {"host": host.as_py(), "tokens": tokens, "after": predecessor}
            for host, roles, classes in zip(
                batch["host"], batch["roles"], batch["classes"]
            )
            for tokens, predecessor in find_nested_classes(
                roles.values.to_numpy().tolist(), classes.as_py()
            )
        ]
        yield pa.RecordBatch.from_pylist(occurrences, _OCCURRENCE_SCHEMA)


def find_nested_classes(
    roles: list[int], classes: list[list[int]]
) -> list[tuple[list[int], int | None]]:
    """Return the token order and preceding token of each ordered, properly nested class on a page.

    `classes` must be sorted by ascending priority. If the markup of two classes crosses, the
    lower-priority one is dropped. Text tokens are exempt from this check, since a static notice may
    be one of a variable number of paragraphs.
    """
    role_to_class = {
        role: class_id for class_id, members in enumerate(classes) for role in members
    }
    occurrences: dict[int, list[int]] = {}
    for role in filter(role_to_class.__contains__, roles):
        occurrences.setdefault(role_to_class[role], []).append(role)
    orders = {
        class_id: tokens[: len(classes[class_id])]
        for class_id, tokens in occurrences.items()
    }
    last_markup = {
        class_id: role
        for class_id, order in orders.items()
        if len(set(order)) == len(order)
        and occurrences[class_id] == order * occurrences[class_id].count(order[0])
        for role in order
        if role % 2 == 0
    }
    markup = [
        (role_to_class[role], role)
        for role in roles
        if role % 2 == 0 and role in role_to_class
    ]
    while len(predecessors := _resolve_nesting(markup, last_markup)) < len(last_markup):
        last_markup = {class_id: last_markup[class_id] for class_id in predecessors}
    return [(orders[class_id], token) for class_id, token in predecessors.items()]


def _resolve_nesting(
    markup: list[tuple[int, int]], last_markup: dict[int, int]
) -> dict[int, int | None]:
    """Map each class to the token of its enclosing class that precedes its first occurrence.

    Classes that cross a higher-priority class are omitted.
    """
    predecessors: dict[int, int | None] = {}
    crossing: set[int] = set()
    open_classes: dict[int, int] = (
        {}
    )  # Latest token of each open class, outermost first.
    for class_id, role in markup:
        while (
            class_id in open_classes
            and (innermost := next(reversed(open_classes))) != class_id
        ):
            crossing.add(lower_priority := min(class_id, innermost))
            del open_classes[lower_priority]
        if class_id in last_markup and class_id not in crossing:
            predecessors.setdefault(
                class_id, next(reversed(open_classes.values()), None)
            )
            open_classes[class_id] = role
            if role == last_markup[class_id]:
                del open_classes[class_id]
    return {
        class_id: token
        for class_id, token in predecessors.items()
        if class_id not in crossing
    }
