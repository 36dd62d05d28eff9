"""Main text of web pages, on small sites built here."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from changeflow.llm import page_blocks, site_tree


def texts(page):
    return [text for text, _, _ in page_blocks.page_blocks(page)]


@pytest.mark.parametrize(
    "page, want",
    [
        ("", []),
        ("no  markup\n at all", ["no markup at all"]),
        ("<p>a<br>b<p>c<b> d</b>e</p>f", ["a b", "c de", "f"]),
        ("<p>1 < 2 &amp; 3 &gt; 2 &copy &nbsp;x&#33;</p>", ["1 < 2 & 3 > 2 © x!"]),
        ("<script>var t='</p><p>no'</script><style>p{}</style><title>no</title><p>yes", ["yes"]),
        ("<nav><ul><li><a>Home</a></ul></nav><header>Site</header><article><header><h1>T</h1></header>x</article>", ["T", "x"]),
        ("<div class='site-footer'>no</div><div class='has-sidebar'>yes</div><span class='ad'>no</span>", ["yes"]),
        ("<div id=comments><article>no</article></div><form>no<article>yes</article>no</form>", ["yes"]),
        ("<!-- <p>no</p> --><ul><li>a<li>b</ul><!-- open <p>no", ["a", "b"]),
        ("<p>kept</p><a href=\"open", ["kept"]),
        ("</div></div><td>x</table>y", ["x", "y"]),
    ],
)
def test_blocks_of_a_page(page, want):
    assert texts(page) == want


def test_long_broken_pages_take_linear_time():
    for part in ("<div>", "<a '", "<!--", "</p>", "<b><p>", "<script>", "&amp"):
        texts(part * 100_000)


def site(rng, n):
    """Pages without any telling tag: a link list and a line that repeat, and texts of their own."""
    words = [f"w{i}" for i in range(500)]
    lines = ["Buy our book", "Visit our shop"]
    rows = []
    for i in range(n):
        own = "".join(f"<p>{' '.join(rng.choices(words, k=8))}</p>" for _ in range(rng.randrange(1, 6)))
        rows.append((
            i, f"http://a.example/{i}",
            f"<body><div><ul><li>News<li>Sport</ul></div><div>{own}</div><div>{rng.choice(lines)}</div></body>",
        ))
    return rows


def expected_importance(pages):
    """The tree's measures in plain Python, from all pages of one site."""
    seen = {}
    for page in pages:
        found, branches, styles = site_tree.read_page(page)
        for branch in set(branches):
            kinds = seen.setdefault(branch, (Counter(), Counter()))
            kinds[0][next(s for b, s in zip(branches, styles) if b == branch)] += 1
            kinds[1].update({t for t, b in zip(found, branches) if b == branch})
    result = {}
    for branch, (styles, content) in seen.items():
        pages_with = sum(styles.values())
        if pages_with == 1:
            result[branch] = 1.0
            continue

        def rarity(counts):
            return 1 - sum(n * math.log(n, pages_with) for n in counts.values()) / sum(counts.values())

        weight = site_tree.DECAY ** len(styles)
        result[branch] = (1 - weight) * rarity(styles) + weight * rarity(content)
    return result


def test_importance_equals_the_measures_over_all_pages(spark):
    rows = site(random.Random(3), 40)
    parsed = [("a", *site_tree.read_page(page)) for _, _, page in rows]
    table = spark.createDataFrame(parsed, "site string, texts array<string>, branches array<bigint>, styles array<bigint>")
    got = {r["branch"]: r["importance"] for r in site_tree.branch_importance(table).collect()}
    assert got == pytest.approx(expected_importance([page for _, _, page in rows]))


def test_repeated_branches_are_removed_and_texts_stay(spark):
    rows = site(random.Random(5), 60)
    got = site_tree.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert len(got) == 60
    by_id = {r["page_id"]: r for r in got}
    for i, _, page in rows:
        own = texts(page)[2:-1]
        assert by_id[i]["text"] == "\n\n".join(own)
        assert by_id[i]["n_removed"] == 3
        assert by_id[i]["n_chars"] == len(by_id[i]["text"])


def test_odd_pages(spark):
    copies = [(i, "http://b.example/", "<div>The same text on all pages</div>") for i in range(9)]
    rows = [(1, None, None), (None, "x", ""), (3, "http://c.example", "<nav>only a menu</nav>"), *copies, copies[0]]
    table = spark.createDataFrame([(*r, "extra", 1) for r in rows], "page_id bigint, url string, html string, text string, low int")
    got = site_tree.extract_text(table).collect()
    assert len(got) == len(rows)
    assert Counter(r["text"] for r in got) == {"": 3, "The same text on all pages": 10}
    assert site_tree.extract_text(table.limit(0)).count() == 0
