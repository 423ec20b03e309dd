"""Extract the main text of web pages by removing site templates (boilerplate)."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framemill.llm.batches import map_texts
from framemill.llm.page_outline import covered, outline
from framemill.operators.skew import join_lookup
from framemill.storage.scratch import materialize, scratch_scope

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)

_OUTLINE_SCHEMA = (
    "blocks array<string>, "
    "subtrees array<struct<hash long, first int, end int, in_article boolean>>, "
    "layout long"
)
_SUBTREE_TYPE = pa.struct(
    {
        "hash": pa.int64(),
        "first": pa.int32(),
        "end": pa.int32(),
        "in_article": pa.bool_(),
    }
)
_OUTLINE_TYPE = pa.struct(
    {
        "blocks": pa.list_(pa.string()),
        "subtrees": pa.list_(_SUBTREE_TYPE),
        "layout": pa.int64(),
    }
)


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count (`pages`) and fraction (`share`) of a host's pages a template must appear on."""

    pages: int
    share: float

    def __post_init__(self) -> None:
        if self.pages < 2 or not 0 < self.share <= 1:
            raise ValueError("need pages >= 2 and 0 < share <= 1")

    def is_reached(self, total_col: str = "host_pages") -> Column:
        return F.col("pages") >= F.greatest(
            F.lit(self.pages), self.share * F.col(total_col)
        )


def extract_main_text(
    pages: DataFrame,
    around_article: TemplateThreshold = TemplateThreshold(pages=3, share=0.05),
    in_article: TemplateThreshold = TemplateThreshold(pages=5, share=0.8),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Extract each page's main text as `page_id`, `url`, `text`, `n_chars`, `n_template_blocks`.

    Every element subtree is hashed by its tags, classes and text, and counted per host. Frequent
    subtrees are removed as templates. The threshold is much higher inside the article, because
    articles quote each other. That threshold is also applied per layout within a host, to detect
    section-specific templates. The article is identified from the markup, falling back to the
    element with the most prose.

    Content that the markup separates from the article is also removed, since ads and comments vary
    between pages and a host may have only one page. The remaining blocks are joined with a single
    space, with character references decoded and whitespace collapsed. `n_template_blocks` counts
    the removed template blocks, excluding those already dropped based on markup.

    Pages with identical text are counted once, so duplicates are not mistaken for templates. Null
    HTML yields empty text. A page whose URL is null or has no host matches no templates. Null IDs
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    host = F.nullif(F.lower(F.regexp_extract(url_col, _HOST_PATTERN, 1)), F.lit(""))
    parsed = map_texts(html_col, _parse_outlines, _OUTLINE_SCHEMA)
    outlines = pages.select(id_col, url_col, host, parsed).toDF(
        "page_id", "url", "host", "outline"
    )
    content_hash = F.xxhash64("outline.blocks").alias("content")
    outlines = outlines.select("page_id", "url", "host", "outline.*", content_hash)
    outlines = outlines.withColumn("layout", F.xxhash64("host", "layout"))
    # Parsing dominates the cost, so run it once and materialize the compressed result.
    outlines = materialize(outlines, "page-outlines", compression="zstd")

    with scratch_scope() as persist:
        host_templates = persist(
            _find_host_templates(outlines, around_article, in_article), "site-templates"
        )
        layout_templates = persist(
            _find_layout_templates(outlines, in_article), "layout-templates"
        )
    remove_templates_udf = F.arrow_udf(
        _remove_templates, "text string, n_template_blocks long"
    )
    result = remove_templates_udf(
        "blocks", "subtrees", "around_article", "in_article", "in_layout"
    )
    joined = join_lookup(outlines, host_templates, "host", "left")
    joined = join_lookup(joined, layout_templates, "layout", "left")
    joined = joined.select("page_id", "url", result.alias("result"))
    n_chars = F.length("result.text").cast("long").alias("n_chars")
    return joined.select(
        "page_id", "url", "result.text", n_chars, "result.n_template_blocks"
    )


def _find_host_templates(
    outlines: DataFrame,
    around_article: TemplateThreshold,
    in_article: TemplateThreshold,
) -> DataFrame:
    """Return the template hashes for each `host`, with one list per threshold.

    A template must appear on a minimum fraction of the host's pages, so list size is bounded by
    the average number of subtrees per page divided by that fraction, regardless of page count.
    """
    pages_with_host = outlines.filter("host IS NOT NULL")
    host_counts = pages_with_host.groupBy("host").agg(
        F.count_distinct("content").alias("host_pages")
    )
    exploded = pages_with_host.select(
        "host", "content", F.explode("subtrees.hash").alias("hash")
    )
    counts = exploded.groupBy("host", "hash").agg(
        F.count_distinct("content").alias("pages")
    )
    candidates = counts.filter(
        F.col("pages") >= min(around_article.pages, in_article.pages)
    )
    return (
        join_lookup(
            materialize(candidates, "subtrees"),
            materialize(host_counts, "hosts"),
            "host",
        )
        .filter(around_article.is_reached() | in_article.is_reached())
        .groupBy("host")
        .agg(
            F.collect_list(F.when(around_article.is_reached(), F.col("hash"))),
            F.collect_list(F.when(in_article.is_reached(), F.col("hash"))),
        )
        .toDF("host", "around_article", "in_article")
    )


def _find_layout_templates(
    outlines: DataFrame, in_article: TemplateThreshold
) -> DataFrame:
    """Return the in-article template hashes for each host-specific `layout`."""
    pages_with_host = outlines.filter("host IS NOT NULL")
    layout_counts = pages_with_host.groupBy("layout").agg(
        F.count_distinct("content").alias("layout_pages")
    )
    article_hashes = F.filter("subtrees", lambda tree: tree.in_article)["hash"]
    exploded = pages_with_host.select(
        "layout", "content", F.explode(article_hashes).alias("hash")
    )
    counts = exploded.groupBy("layout", "hash").agg(
        F.count_distinct("content").alias("pages")
    )
    candidates = materialize(
        counts.filter(F.col("pages") >= in_article.pages), "subtrees"
    )
    return (
        join_lookup(candidates, materialize(layout_counts, "layouts"), "layout")
        .filter(in_article.is_reached("layout_pages"))
        .groupBy("layout")
        .agg(F.collect_list("hash").alias("in_layout"))
    )


def _parse_outlines(pages: pa.Array) -> pa.Array:
    return pa.array([outline(html) for html in pages.to_pylist()], _OUTLINE_TYPE)


def _remove_templates(
    blocks: pa.Array,
    subtrees: pa.Array,
    around_article: pa.Array,
    in_article: pa.Array,
    in_layout: pa.Array,
) -> pa.Array:
    texts, removed_counts = [], []
    for page in zip(blocks, subtrees, around_article, in_article, in_layout):
        page_blocks, page_subtrees, outer_hashes, article_hashes, layout_hashes = (
            value.as_py() or [] for value in page
        )
        templates = {False: set(outer_hashes), True: {*article_hashes, *layout_hashes}}
        matches = [
            tree
            for tree in page_subtrees
            if tree["hash"] in templates[tree["in_article"]]
        ]
        template_mask = covered(
            [(tree["first"], tree["end"]) for tree in matches], len(page_blocks)
        )
        texts.append(
            " ".join(
                text
                for text, is_template in zip(page_blocks, template_mask)
                if text and not is_template
            )
        )
        removed_counts.append(
            sum(
                is_template
                for text, is_template in zip(page_blocks, template_mask)
                if text
            )
        )
    columns = [pa.array(texts, pa.string()), pa.array(removed_counts, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["text", "n_template_blocks"])
