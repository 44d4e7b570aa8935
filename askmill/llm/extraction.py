"""Extract the main text of web pages using per-host consensus.

Scoring a page in isolation is unreliable: a long sidebar can outscore a short article. Since pages
on a host share templates, each page scores its containers and votes for the generalised tag-class
path of the best one. A consensus path is one that scored best on a majority of the host's pages
that contain it. A second pass then extracts all pages using the consensus paths.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.llm.batches import prepare_workers, sanitize_text
from askmill.llm.markup import Block, Page
from askmill.llm.urls import extract_host
from askmill.operators.joins import lookup
from askmill.sources.scratch import materialize

_PATH_VOTES_TYPE = pa.list_(pa.struct({"path": pa.int64(), "is_best": pa.bool_()}))
_ARTICLE_TYPE = pa.struct({"text": pa.string(), "container": pa.string()})


def extract_main_text(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Extract the main text of each page.

    Returns ``page_id``, ``url``, ``text``, ``n_chars``, ``container`` and ``by_consensus``.

    The text is the article extracted from the full ``html``, one block per line, with character
    references decoded and whitespace collapsed. A consensus path needs at least ``min_votes``, and
    each page uses the most reliable of its host's consensus paths that it contains. A page with no
    such path, or no host in its ``url``, falls back to its own best container (the first on ties).

    Null, empty and boilerplate-only pages produce empty text. Duplicate rows are kept and vote
    separately, null ids and URLs are preserved, and other columns are ignored.
    """
    prepare_workers(pages.sparkSession)
    # Ids and URLs may be null or duplicated, so key each page by the inputs that determine its path.
    page_key = F.unhex(F.sha2(F.concat_ws("/", "host", "html"), 256))
    pages = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        sanitize_text("html").alias("html"),
    ).withColumns({"key": page_key, "copy": F.xxhash64("page_id", "url")})
    has_host = F.col("host") != ""
    vote_udf = F.arrow_udf(
        _compute_path_votes, "array<struct<path: bigint, is_best: boolean>>"
    )
    page_votes = pages.where(has_host).select(
        "key", "copy", "host", vote_udf("html").alias("ballot")
    )
    path_votes = materialize(page_votes).select(
        "key", "copy", "host", F.inline("ballot")
    )
    consensus_paths = materialize(select_consensus_paths(path_votes, min_votes))
    unconfirmed_pages = materialize(
        _find_unconfirmed_pages(path_votes, consensus_paths)
    )
    joined = lookup(pages, unconfirmed_pages, "key", "left", spread_by="copy")
    extract_udf = F.arrow_udf(_extract_articles, "text string, container string")
    return joined.withColumn("article", extract_udf("html", "path")).select(
        "page_id",
        "url",
        "article.text",
        F.length("article.text").cast("bigint").alias("n_chars"),
        "article.container",
        F.coalesce("has_winner", has_host, F.lit(False)).alias("by_consensus"),
    )


def select_consensus_paths(path_votes: DataFrame, min_votes: int) -> DataFrame:
    """Return each ``host`` and consensus ``path`` with its ``votes`` and vote ``share``."""
    return (
        path_votes.where(F.col("is_best").isNotNull())
        .groupBy("host", "path")
        .agg(F.count_if("is_best").alias("votes"), F.count("*").alias("pages"))
        .select(
            "host", "path", "votes", (F.col("votes") / F.col("pages")).alias("share")
        )
        .where((F.col("votes") >= min_votes) & (F.col("share") > 0.5))
    )


def _find_unconfirmed_pages(
    path_votes: DataFrame, consensus_paths: DataFrame
) -> DataFrame:
    """Find the pages whose own best path is not confirmed by consensus.

    Returns each page's ``key`` and, if it ``has_winner``, its most reliable consensus ``path``.
    Most pages voted for that path and are omitted, which often avoids shuffling any HTML.
    """
    joined = lookup(
        path_votes,
        consensus_paths,
        ["host", "path"],
        "left",
        spread_by=["key", "copy"],
        exploded=True,
    )
    sort_key = F.when(
        F.col("votes").isNotNull(), F.struct("share", "votes", "path", "is_best")
    )
    return (
        joined.groupBy("key")
        .agg(F.max(sort_key).alias("winner"))
        .where(~F.col("winner.is_best").eqNullSafe(True))
        .select("key", "winner.path", F.col("winner").isNotNull().alias("has_winner"))
    )


def _compute_path_votes(htmls: pa.Array) -> pa.Array:
    """Return each page's paths with an ``is_best`` flag, which is null if the page has no text."""
    votes = []
    for html in htmls:
        page = Page(html.as_py())
        best = page.best()
        page_paths = {container.path for container in page.containers}
        votes.append(
            [(path, path == best.path if best else None) for path in page_paths]
        )
    return pa.array(votes, _PATH_VOTES_TYPE)


def _extract_articles(htmls: pa.Array, paths: pa.Array) -> pa.Array:
    articles = []
    for html, path in zip(htmls, paths):
        page = Page(html.as_py())
        container = (
            _find_container_by_path(page, path.as_py())
            if path.is_valid
            else page.best()
        )
        articles.append(
            (page.text(container), container.steps) if container else ("", None)
        )
    return pa.array(articles, _ARTICLE_TYPE)


def _find_container_by_path(page: Page, path: int) -> Block:
    """Return the highest-scoring container at ``path``, which must exist in the page."""
    return max((c for c in page.containers if c.path == path), key=lambda c: c.score)
