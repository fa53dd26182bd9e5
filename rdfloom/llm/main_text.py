"""Main text of web pages by the paths that a host's pages agree on.

Pages of one host mostly share a layout.  Each page scores its containers by the running
text that they hold; the shares are summed per host and generalised path of tags and
classes.  The path with the most votes then says where each page's article is.  Titles, leads
and further parts often stand beside that container, so it is widened to the containers around
it as long as these add running text that differs from page to page.
"""

from __future__ import annotations

from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rdfloom.context import staged
from rdfloom.llm.html_blocks import Page, read_page
from rdfloom.llm.staging import small_side

#: Share of a container's text that also counts for the container around it.
PASSED_ON = 0.5
#: Factor for elements that are meant to hold the main text.
MEANT = {"article": 2.0, "main": 1.5}
#: A text on so many pages of a host, and on over half of those with the layout, belongs to the layout.
LAYOUT_PAGES = 5

_AROUND = "array<struct<level:int,block:long,running:long,chars:long>>"


def running(text: str, linked: int) -> int:
    """Characters of running text in a block; link text counts against it."""
    return max(0, len(text) - 2 * linked)


def container_scores(page: Page) -> list[float]:
    """Running text held by each container; link text counts against it."""
    scores = [0.0] * len(page.paths)
    for container, text, linked in page.blocks:
        value = running(text, linked)
        while value >= 1 and container >= 0:
            tag = page.paths[container].rpartition("/")[2].partition(".")[0]
            scores[container] += value * MEANT.get(tag, 1.0)
            value, container = value * PASSED_ON, page.parents[container]
    return scores


def votes(pages: pa.Array) -> pa.Array:
    """For each page, its containers' paths with their shares of the page's score."""
    out = []
    for html in pages.to_pylist():
        page = read_page(html or "")
        scores = container_scores(page)
        total, shares = sum(scores), {}
        for path, score in zip(page.paths, scores, strict=True):
            if score:
                shares[path] = shares.get(path, 0.0) + score / total
        out.append([{"path": p, "share": s} for p, s in shares.items()])
    return pa.array(out, pa.list_(pa.struct([("path", pa.string()), ("share", pa.float64())])))


def levels(page: Page, roots: list[int]) -> list[int]:
    """For each container, how far one must go up from ``roots`` to find one that holds it; 0 is inside them."""
    above: dict[int, int] = {}
    for root in roots:
        level = 0
        while root >= 0 and root not in above:
            above[root] = level
            root, level = page.parents[root], level + 1
    out: list[int] = []
    for number, parent in enumerate(page.parents):
        out.append(above[number] if number in above else out[parent])
    return out


def at_path(page: Page, path: str | None) -> list[int]:
    return [i for i, p in enumerate(page.paths) if p == path]


def around(pages: pa.Array, paths: pa.Array) -> pa.Array:
    """The blocks of each page that stand outside the containers at its path, with their levels."""
    out = []
    for html, path in zip(pages.to_pylist(), paths.to_pylist(), strict=True):
        page = read_page(html or "")
        roots = at_path(page, path)
        found = levels(page, roots) if roots else [0] * len(page.paths)
        out.append([{"level": found[c], "block": crc32(text.encode("utf-8", "replace")), "running": running(text, linked), "chars": len(text)}
                    for c, text, linked in page.blocks if found[c]])
    return pa.array(out, pa.list_(pa.struct([("level", pa.int32()), ("block", pa.int64()), ("running", pa.int64()), ("chars", pa.int64())])))


def article(page: Page, path: str | None, up: int = 0) -> str:
    """Blocks inside the containers ``up`` levels above ``path``.

    A page without text at ``path`` gives its own best container, widened by what this page shows.
    """
    roots = at_path(page, path)
    found = levels(page, roots) if roots else []
    if page.blocks and not any(found[c] == 0 for c, _, _ in page.blocks if roots):
        scores = container_scores(page)
        found, up = levels(page, [max(range(len(scores)), key=lambda i: (scores[i], i))]), 0
        beside: dict[int, int] = {}
        for container, text, linked in page.blocks:
            beside[found[container]] = beside.get(found[container], 0) + 2 * running(text, linked) - len(text)
        for level in sorted(beside.keys() - {0}):
            if beside[level] < 0:
                break
            up = level
    return "\n".join(text for container, text, _ in page.blocks if found[container] <= up)


def host(url: Column) -> Column:
    """Lower-case host of a URL without port; null if it has none."""
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(found != "", found)


def extract(pages: DataFrame, *, html: str = "html", url: str = "url", text: str = "text") -> DataFrame:
    """``pages`` with the main text of each row as ``text``, which replaces a column of that name.

    Blocks stand in page order, parted by line feeds; white space inside a block is one space.
    Null and empty pages give an empty text.  Pages without a host use their own best container.
    Ties between paths go to the one that sorts last.
    """
    ballots = (pages.select(host(F.col(url)).alias("_of"), F.col(html).alias("_html")).where("_of is not null")
               .select("_of", F.explode(F.arrow_udf(votes, "array<struct<path:string,share:double>>")("_html")).alias("v")))
    winners = (ballots.groupBy("_of", "v.path").agg(F.round(F.sum("v.share"), 6).alias("_votes"), F.count(F.lit(1)).alias("_pages"))
               .groupBy("_of").agg(F.max(F.struct("_votes", "path", "_pages")).alias("_w"))
               .select("_of", F.col("_w.path").alias("_path"), F.col("_w._pages").alias("_pages")))
    winners = staged(winners, "host-paths")
    located = pages.select(host(F.col(url)).alias("_of"), F.col(html).alias("_html")).join(small_side(winners), "_of")
    beside = (located.select("_of", "_pages", F.explode(F.arrow_udf(around, _AROUND)("_html", "_path")).alias("b"))
              .groupBy("_of", "b.level", "b.block")
              .agg(F.count(F.lit(1)).alias("_n"), F.max("_pages").alias("_pages"), F.sum("b.running").alias("_running"),
                   F.sum("b.chars").alias("_chars")))
    layout = (F.col("_n") >= LAYOUT_PAGES) & (2 * F.col("_n") > F.col("_pages"))
    text_levels = (beside.groupBy("_of", "level")
                   .agg((2 * F.sum(F.when(layout, 0).otherwise(F.col("_running"))) >= F.sum("_chars")).alias("_text")))
    widths = (text_levels.groupBy("_of").agg(F.collect_list(F.when(F.col("_text"), F.col("level"))).alias("_levels"),
                                             F.min(F.when(~F.col("_text"), F.col("level"))).alias("_end"))
              .select("_of", F.array_max(F.filter("_levels", lambda x: F.col("_end").isNull() | (x < F.col("_end")))).alias("_up")))
    winners = small_side(staged(winners.join(widths, "_of", "left").select("_of", "_path", F.coalesce("_up", F.lit(0)).alias("_up")),
                                "host-articles"))

    def texts(documents: pa.Array, paths: pa.Array, ups: pa.Array) -> pa.Array:
        rows = zip(documents.to_pylist(), paths.to_pylist(), ups.to_pylist(), strict=True)
        return pa.array([article(read_page(h or ""), p, up or 0) for h, p, up in rows], pa.string())

    joined = pages.withColumn("_host", host(F.col(url))).join(winners, F.col("_host") == F.col("_of"), "left")
    return (joined.withColumn(text, F.arrow_udf(texts, "string")(F.col(html), F.col("_path"), F.col("_up")))
            .drop("_host", "_of", "_path", "_up"))
