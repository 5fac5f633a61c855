"""Extract the main text of each web page using the template for its layout.

Pages are never collected by host. A token's occurrence vector is represented as a sum of hashes
of ``(page, count)``, which Spark aggregates map-side. A host's pages are grouped into layouts by
the container that holds their page-specific text. Each layout's template is built from its
elements and their co-occurring texts, however small the layout's share of the host is.
"""

from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    lower,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from tarn.llm.batches import (
    BATCH_BYTES,
    OutputLayout,
    map_column,
    map_texts,
    named,
    split_table_by_size,
    text_or_empty,
)
from tarn.llm.markup import parse
from tarn.llm.templates import MIN_PAGES, Template, infer_template
from tarn.operators.joins import lookup_join
from tarn.plans.sizing import spread
from tarn.plans.workspace import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_TOKENS_SCHEMA = (
    "tokens array<struct<token: long, parent: long, tag: string, named: boolean, "
    "furniture: boolean, container: long, place: int, chars: long, link_chars: long, times: int>>"
)
_LAYOUT_KEYS = ["host", "layout"]
# Role hashes are non-negative, so this sentinel cannot collide with one.
_HOST_WIDE_LAYOUT = -1


def infer_templates(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return ``host``, ``layout``, ``weight`` and ``template`` (JSON) for hosts with enough pages.

    A ``layout`` is the role hash of a container. Each page is assigned to its matching layout with
    the highest ``weight``. Layout -1 is the host-wide fallback for all other pages.
    """
    return _build_templates(
        materialize(_tokenize_pages(_select_html_sources(pages, url_col, html_col)))
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) and ``text``, the space-joined article blocks.

    By default, ``templates`` is inferred from ``pages``. If a page has a null URL or its host has
    no template, only its own markup is used. Null or empty HTML yields empty text. Ties between
    candidate article containers go to the first. Text is extracted for every row, but a host's
    duplicate pages count once toward its template. Empty input returns no rows. Pages are never
    truncated, so a task needs memory for tens of times the size of a page.
    """
    html_sources = _select_html_sources(pages, url_col, html_col)
    if templates is None:
        page_tokens = materialize(_tokenize_pages(html_sources))
        templates = materialize(_build_templates(page_tokens))
    else:
        page_tokens = _tokenize_pages(
            _filter_to_layout_hosts(
                html_sources, templates.where(col("layout") != _HOST_WIDE_LAYOUT)
            )
        )
    layouts = templates.where(col("layout") != _HOST_WIDE_LAYOUT).select(
        *_LAYOUT_KEYS, "weight"
    )
    output_layout = OutputLayout(pages, keep, "text string")

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        load_template = cache(
            lambda template_json: (
                Template.from_json(template_json) if template_json else Template()
            )
        )
        for batch in batches:
            for chunk in split_table_by_size(pa.table(batch), "html", BATCH_BYTES):
                pairs = zip(chunk["template"].to_pylist(), chunk["html"].to_pylist())
                texts = [
                    load_template(template_json).main_text(parse(source))
                    for template_json, source in pairs
                ]
                yield from output_layout.table(chunk, [texts]).to_batches()
            load_template.cache_clear()

    sources = spread(pages).select(
        *output_layout.carried(),
        _extract_host(url_col).alias("host"),
        _page(html_col).alias("page"),
        text_or_empty(html_col).alias("html"),
    )
    with_layouts = _with_layout(sources, page_tokens, layouts).drop("page")
    with_templates = lookup_join(
        with_layouts, templates.select(*_LAYOUT_KEYS, "template"), _LAYOUT_KEYS, "left"
    )
    return output_layout.restore(
        with_templates.mapInArrow(extract_partition, output_layout.schema)
    )


def _build_templates(page_tokens: DataFrame) -> DataFrame:
    host_stats = _aggregate_token_stats(
        page_tokens.withColumn("layout", lit(_HOST_WIDE_LAYOUT).cast("long"))
    )
    layouts = _detect_layouts(page_tokens, host_stats)
    tokens = _filter_frequent_tokens(host_stats)
    if not layouts.isEmpty():
        layout_stats = _aggregate_token_stats(
            _with_layout(
                _filter_to_layout_hosts(page_tokens, layouts), page_tokens, layouts
            )
        )
        is_host_wide = col("layout") == _HOST_WIDE_LAYOUT
        shared_tokens = _drop_layout_specific_tokens(tokens, layout_stats)
        tokens = shared_tokens.unionByName(
            _filter_frequent_tokens(layout_stats.where(~is_host_wide))
        )
    token_list = collect_list(struct(*tokens.drop(*_LAYOUT_KEYS).columns))
    tokens_by_layout = (
        tokens.groupBy(_LAYOUT_KEYS)
        .agg(token_list.alias("tokens"))
        .join(layouts, _LAYOUT_KEYS, "left")
    )
    keep = [*_LAYOUT_KEYS, "weight"]
    return map_column(
        tokens_by_layout, col("tokens"), _infer_template_batch, "template string", keep
    )


def _aggregate_token_stats(page_tokens: DataFrame) -> DataFrame:
    return materialize(
        page_tokens.select(*_LAYOUT_KEYS, "page", inline("tokens"))
        .groupBy(*_LAYOUT_KEYS, "token", "parent", "tag", "named")
        .agg(
            count("*").alias("pages"),
            F.sum(xxhash64("page", "times").cast("decimal(20)")).alias("vector"),
            F.max("times").alias("most"),
            bool_and("furniture").alias("furniture"),
            F.min("container").alias("container"),
            F.sum("place").alias("places"),
            F.max("chars").alias("distinct_chars"),
            F.sum(col("chars") * col("times")).alias("chars"),
            F.sum(col("link_chars") * col("times")).alias("link_chars"),
        )
    )


def _filter_frequent_tokens(token_stats: DataFrame) -> DataFrame:
    """Return frequent roles with their text sizes, and the texts in their equivalence classes.

    A class must include an element, so passages that pages merely share need not be collected.
    """
    size_cols = ["distinct_chars", "chars", "link_chars"]
    is_text = col("tag").isNull()
    text_sizes = (
        token_stats.where(is_text)
        .groupBy(*_LAYOUT_KEYS, col("parent").alias("token"))
        .agg(*[F.sum(name).alias(name) for name in size_cols])
    )
    frequent_tokens = token_stats.where(col("pages") >= MIN_PAGES).drop(
        "container", *size_cols
    )
    class_keys = [*_LAYOUT_KEYS, "pages", "vector"]
    classes = frequent_tokens.where(~is_text).select(class_keys).distinct()
    return frequent_tokens.join(classes, class_keys, "semi").join(
        text_sizes, [*_LAYOUT_KEYS, "token"], "left"
    )


def _detect_layouts(page_tokens: DataFrame, token_stats: DataFrame) -> DataFrame:
    """Return ``host``, ``layout`` and ``weight`` for hosts with more than one layout.

    A container can identify a layout if it occurs at most once per page and its text varies. Its
    weight is its mean number of characters of distinct text per page, excluding links.
    """
    token_stats = token_stats.where(~col("furniture"))
    content_chars = col("distinct_chars") * (1 - col("link_chars") / col("chars"))
    text_stats = (
        token_stats.where(col("tag").isNull())
        .groupBy("host", col("container").alias("layout"))
        .agg(
            F.sum(content_chars.cast("long")).alias("own"),
            F.sum("distinct_chars").alias("distinct_chars"),
            F.sum("chars").alias("chars"),
        )
    )
    is_candidate = (
        col("tag").isNotNull() & (col("most") == 1) & (col("pages") >= MIN_PAGES)
    )
    elements = token_stats.where(is_candidate).select(
        "host", col("token").alias("layout"), "pages"
    )
    # A host whose pages all have the same elements has a single layout.
    page_counts = elements.groupBy("host").agg(
        F.min("pages").alias("few"), F.max("pages").alias("all")
    )
    candidate_hosts = materialize(
        page_counts.where(col("few") < col("all")).select("host")
    )
    if candidate_hosts.isEmpty():
        return elements.select(*_LAYOUT_KEYS, lit(0.0).alias("weight")).limit(0)
    containers = materialize(
        elements.join(candidate_hosts, "host", "semi")
        .join(text_stats, _LAYOUT_KEYS)
        .where(col("distinct_chars") > col("chars") / col("pages"))
        .select(*_LAYOUT_KEYS, (col("own") / col("pages")).alias("weight"))
    )
    layout_counts = (
        _heaviest(_filter_to_layout_hosts(page_tokens, candidate_hosts), containers)
        .groupBy(*_LAYOUT_KEYS, "weight")
        .count()
    )
    return materialize(
        layout_counts.withColumn("kinds", count("*").over(Window.partitionBy("host")))
        .where(
            (col("kinds") > 1) & col("layout").isNotNull() & (col("count") >= MIN_PAGES)
        )
        .select(*_LAYOUT_KEYS, "weight")
    )


def _heaviest(page_tokens: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return each distinct page's matching ``layout`` with the highest ``weight``, or null."""
    elements = F.filter("tokens", lambda token: token["tag"].isNotNull())
    roles = page_tokens.select(
        "host", "page", explode(elements["token"]).alias("layout")
    )
    best_layout = F.max(when(col("weight").isNotNull(), struct("weight", "layout")))
    return (
        lookup_join(roles, layouts, _LAYOUT_KEYS, "left")
        .groupBy("host", "page")
        .agg(best_layout.alias("best"))
        .select("host", "page", "best.*")
    )


def _with_layout(
    df: DataFrame, page_tokens: DataFrame, layouts: DataFrame
) -> DataFrame:
    default_layout = lit(_HOST_WIDE_LAYOUT).cast("long")
    if layouts.isEmpty():
        return df.withColumn("layout", default_layout)
    page_layouts = materialize(
        _heaviest(_filter_to_layout_hosts(page_tokens, layouts), layouts).drop("weight")
    )
    joined = lookup_join(df, page_layouts, ["host", "page"], "left")
    return joined.withColumn("layout", coalesce("layout", default_layout))


def _drop_layout_specific_tokens(
    host_tokens: DataFrame, layout_stats: DataFrame
) -> DataFrame:
    """Drop host-wide tokens that occur in only one layout, since its own template covers them."""
    layout_bounds = layout_stats.groupBy("host", "token").agg(
        F.min("layout").alias("first"), F.max("layout").alias("last")
    )
    layout_specific = layout_bounds.where(
        (col("first") == col("last")) & (col("first") != _HOST_WIDE_LAYOUT)
    )
    return host_tokens.join(layout_specific, ["host", "token"], "anti")


def _filter_to_layout_hosts(df: DataFrame, layouts: DataFrame) -> DataFrame:
    return lookup_join(df, layouts.select("host").distinct(), ["host"], "semi")


def _select_html_sources(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    return pages.select(
        _extract_host(url_col).alias("host"),
        _page(html_col).alias("page"),
        named(html_col).alias("html"),
    ).where((col("host") != "") & (col("html") != ""))


def _tokenize_pages(sources: DataFrame) -> DataFrame:
    """Tokenize pages, deduplicating afterwards because ``tokens`` is far smaller than the HTML."""
    page_keys = ["host", "page"]
    return map_texts(
        sources, "html", _tokenize_batch, _TOKENS_SCHEMA, page_keys
    ).dropDuplicates(page_keys)


def _page(html_col: str) -> Column:
    return xxhash64(named(html_col))


def _extract_host(url_col: str) -> Column:
    return lower(regexp_extract(text_or_empty(url_col), _HOST_PATTERN, 1))


def _tokenize_batch(sources: pa.Array) -> list[list]:
    return [list(map(_tokenize_html, sources.to_pylist()))]


def _tokenize_html(source: str) -> list[tuple]:
    """Return the distinct tokens of a page with their occurrence counts."""
    page, tokens = parse(source), {}
    for element in page.elements:
        parent_role = element.parent and element.parent.role
        token = [
            element.role,
            parent_role,
            element.tag,
            element.is_named,
            element.is_furniture,
        ]
        tokens.setdefault(element.role, [*token, None, 0, 0, 0, 0])[-1] += 1
    for position, block in enumerate(page.blocks):
        element = block.element
        char_counts = (len(block.text), block.link_chars)
        token = [block.token(), element.role, None, False, element.is_furniture]
        tokens.setdefault(
            token[0], [*token, element.container.role, position, *char_counts, 0]
        )[-1] += 1
    return list(map(tuple, tokens.values()))


def _infer_template_batch(layouts: pa.Array) -> list[list[str]]:
    return [[infer_template(tokens).to_json() for tokens in layouts.to_pylist()]]
