"""Split a web page into blocks of text, each with its place in the page's tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from hashlib import blake2b

#: Comments, elements whose content is no text, tags, and declarations. Whatever is not closed ends with the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|template|noscript|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements that begin a new line; all others, also unknown ones, stay in one line with the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p "
    "pre search section select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold blocks of their own and are judged as one branch; other elements belong to the branch around them.
BRANCHES = frozenset("article body center dl div main ol section table ul".split())
#: Elements that end an open element of the same row, without an end tag.
ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
    "option": ("option",),
}

#: Elements that hold menus, page headers and footers, asides or forms.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav search select".split())
#: Elements that may be wrapped in the one form of a page, and count nevertheless.
MAIN_TAGS = frozenset(("article", "main"))
#: Words that classes, ids and roles begin or end with where they name the same.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo "
    "related share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
#: First words of a class that only says what else the page has.
STATEMENTS = frozenset("has no with without".split())


def names_boilerplate(names: str) -> bool:
    """Whether a class, id or role says that an element is not part of the text."""
    for name in names.lower().split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        if words and words[0] not in STATEMENTS and (words[0] in BOILERPLATE_WORDS or words[-1] in BOILERPLATE_WORDS):
            return True
    return False


def digest(*parts: object) -> int:
    """A signed 64-bit hash that is equal on all machines."""
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


class Element:
    """An open element: its branch of the tree, whether its text is dropped, and whether only for a form around it."""

    def __init__(self, tag: str, branch: int, dropped: bool, in_form: bool = False):
        self.tag, self.branch, self.dropped, self.in_form = tag, branch, dropped, in_form
        self.children: Counter[str] = Counter()


def page_blocks(page: str) -> list[tuple[str, int, str]]:
    """``(text, branch, tag)`` of every block of text, in page order.

    White space inside a block becomes one space. A branch is a hash of the tags,
    classes and positions that lead to it, so pages of one template share their
    branches. Text that the page itself marks as menu, header, footer, aside, form,
    advert or comment is left out. A header inside an article belongs to the article, and an
    article inside a form counts.
    """
    found: list[tuple[str, int, str]] = []
    text: list[str] = []
    top = Element("", 0, False)
    path, open_tags = [top], Counter()

    def end_block() -> None:
        block = " ".join("".join(text).split())
        text.clear()
        if block:
            found.append((block, path[-1].branch, path[-1].tag))

    def close(tag: str) -> None:
        while open_tags[tag]:
            last = path.pop()
            open_tags[last.tag] -= 1
            if last.tag == tag:
                return

    at = 0
    for match in MARKUP.finditer(page):
        if not path[-1].dropped:
            text.append(html.unescape(page[at:match.start()]))
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        if not tag or tag in VOID and tag != "hr":
            continue
        names = "" if match["end"] else " ".join(a or b or c for _, a, b, c in NAMES.findall(match["rest"]))
        if tag not in BLOCKS:
            marked = names and names_boilerplate(names)
            if match["end"] and open_tags[tag]:
                close(tag)
            elif not match["end"] and (marked or open_tags[tag]):
                path.append(Element(tag, path[-1].branch, path[-1].dropped or bool(marked)))
                open_tags[tag] += 1
            continue
        end_block()
        if match["end"]:
            close(tag)
            continue
        if open_tags["p"] and path[-1].tag == "p":
            close("p")
        if path[-1].tag in ENDS.get(tag, ()):
            close(path[-1].tag)
        if tag == "hr":
            continue
        parent = path[-1]
        in_article = tag == "header" and any(open_tags[t] for t in MAIN_TAGS)
        named = tag not in ("html", "body") and names_boilerplate(names)
        boilerplate = named or tag in BOILERPLATE_TAGS and not in_article
        around = parent.dropped and not (parent.in_form and tag in MAIN_TAGS)
        in_form = parent.in_form and not boilerplate if around else tag == "form" and not named
        branch = parent.branch
        if tag in BRANCHES:
            step = re.sub(r"\d+", "", f"{tag} {names}")
            parent.children[step] += 1
            branch = digest(parent.branch, step, parent.children[step])
        path.append(Element(tag, branch, around or boilerplate, in_form))
        open_tags[tag] += 1
    if not path[-1].dropped:
        text.append(html.unescape(page[at:]))
    end_block()
    return found
