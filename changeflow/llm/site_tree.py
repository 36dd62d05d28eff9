"""Extract the main text of web pages with the style tree of their site.

The pages of a host are laid over each other: elements with the same path form one
branch of the site's tree. A branch matters if its presentation or its content differs
from page to page. Both are measured by entropy, over the pages that have the branch: how
evenly the sequences of its child blocks are spread (presentation), and how rare each of
its texts is (content). Branches of low importance, such as link lists that no tag or
class names, are removed from every page.

Pages are parsed once. The tree is built from hashes of texts, so only pages on which
something is removed are read again by key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.page_blocks import digest, page_blocks
from changeflow.llm.texts import map_texts
from changeflow.llm.url_reputation import host_of
from changeflow.session import stored

#: Weight that content keeps for each further presentation of a branch.
DECAY = 0.9

#: Branches of lower importance are removed.
LEAST_IMPORTANCE = 0.3

#: A branch that fewer pages of the site have says nothing, and stays.
LEAST_PAGES = 5

#: Keys over which the pages of one branch are spread in joins.
SALTS = 16


def read_page(page: str) -> tuple[list[str], list[int], list[int]]:
    """Texts, branches and presentations of a page's blocks.

    The presentation of a branch is the sequence of its blocks' tags.
    """
    blocks = page_blocks(page)
    tags: dict[int, list[str]] = {}
    for _, branch, tag in blocks:
        tags.setdefault(branch, []).append(tag)
    styles = {branch: digest(*names) for branch, names in tags.items()}
    return [b[0] for b in blocks], [b[1] for b in blocks], [styles[b[1]] for b in blocks]


def _read_pages(pages: Sequence[str]) -> Iterable[list[tuple]]:
    return ([read_page(page)] for page in pages)


def branch_importance(blocks: DataFrame) -> DataFrame:
    """``(site, branch, pages, importance)`` for every branch of the sites' trees.

    ``blocks`` has one row per page: ``site`` and the arrays ``texts``, ``branches``
    and ``styles`` of :func:`read_page`. Importance is 1 where every page differs and 0
    where all are equal. A branch of one page has importance 1.
    """
    whole = F.lit(0).cast("bigint")
    features = F.array_distinct(F.concat(
        F.transform("branches", lambda b: F.struct(b.alias("branch"), F.lit("page").alias("kind"), whole.alias("value"))),
        F.zip_with("branches", "styles", lambda b, s: F.struct(b.alias("branch"), F.lit("style").alias("kind"), s.alias("value"))),
        F.zip_with("branches", "texts", lambda b, t: F.struct(b.alias("branch"), F.lit("text").alias("kind"), F.xxhash64(t).alias("value"))),
    ))
    counts = blocks.select("site", F.inline(features)).groupBy("site", "branch", "kind", "value").agg(F.count("*").alias("n"))

    def total(kind: str, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, value)), F.lit(0.0))

    n = F.col("n")
    spread = n * F.log(n)
    sums = counts.groupBy("site", "branch").agg(
        total("page", n).alias("pages"), total("style", F.lit(1)).alias("kinds"), total("style", spread).alias("styled"),
        total("text", n).alias("texts"), total("text", spread).alias("repeated"),
    )
    most = F.log("pages")
    presentation = 1 - F.col("styled") / (F.col("pages") * most)
    content = 1 - F.col("repeated") / (F.col("texts") * most)
    weight = F.pow(F.lit(DECAY), F.col("kinds"))
    importance = F.when(F.col("pages") > 1, (1 - weight) * presentation + weight * content).otherwise(1.0)
    return sums.select("site", "branch", F.col("pages").cast("bigint").alias("pages"), importance.alias("importance"))


def extract_text(
    pages: DataFrame,
    least_importance: float = LEAST_IMPORTANCE,
    least_pages: int = LEAST_PAGES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """One row per page: its id and url, ``text``, ``n_chars`` and ``n_removed`` (blocks the site's tree removed).

    Blocks are joined by two line breaks. Left out are blocks that the page itself marks
    as boilerplate (see :func:`~changeflow.llm.page_blocks.page_blocks`), and branches of
    low importance. A page on which no block would remain keeps those of its branches.
    Null and empty pages have an empty text. Repeated rows are pages of their own. Pages
    without a host share one tree.
    """
    parsed = map_texts(
        pages, lambda: _read_pages, {"texts": "array<string>", "branches": "array<bigint>", "styles": "array<bigint>"},
        {"id": id_col, "url": url_col}, html_col,
    )
    rows = stored(
        parsed.select("*", host_of(F.col("url")).alias("site"), F.monotonically_increasing_id().alias("row")), "page-blocks"
    )
    low = branch_importance(rows).where((F.col("pages") >= least_pages) & (F.col("importance") < least_importance))
    low = stored(low.select("site", "branch"), "low-branches")
    if low.isEmpty():
        judged = rows.withColumn("low", F.array().cast("array<bigint>"))
    else:
        salted = low.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        places = rows.select("row", "site", (F.col("row") % SALTS).cast("int").alias("salt"), F.explode(F.array_distinct("branches")).alias("branch"))
        hits = places.join(salted, ["site", "branch", "salt"]).groupBy("row").agg(F.collect_list("branch").alias("low"))
        judged = rows.join(hits, "row", "left").withColumn("low", F.coalesce("low", F.array().cast("array<bigint>")))
    kept = F.filter("texts", lambda _, i: ~F.array_contains("low", F.get("branches", i)))
    kept = F.when(F.size("low") == 0, F.col("texts")).when(F.size(kept) == 0, F.col("texts")).otherwise(kept)
    return judged.withColumn("kept", kept).withColumn("text", F.array_join("kept", "\n\n")).select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("bigint").alias("n_chars"),
        (F.size("texts") - F.size("kept")).cast("bigint").alias("n_removed"),
    )
