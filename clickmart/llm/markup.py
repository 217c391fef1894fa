"""A lenient reader of HTML into nested blocks of text."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from functools import lru_cache

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|textarea|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|(?P<tag></?[a-z](?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+>)"
    r"|<[!?][^>]*+>"
    r"|(?P<text>[^<]++|<)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
# Elements that hold the article, whatever their class says of other parts of the page.
FRAME = frozenset("html body main article".split())
# Elements that never hold an article's text.
FURNITURE = frozenset("head nav footer aside form button select input dialog menu object canvas".split())
# Words in class, id and role that name such parts.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments consent"
    " contentinfo cookie cookies copyright disclaimer disqus footer login masthead menu modal nav navbar"
    " navigation newsletter notice notices overlay pager pagination popup promo promotion related replies reply"
    " respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# A start tag of the first kind ends open elements of the second, up to their container.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}


@dataclass
class Block:
    """An element that starts a block, or a run of text (tag '#')."""

    tag: str
    key: str
    furniture: bool = False
    text: str = ""
    linked: int = 0
    inside: list[Block] = field(default_factory=list)


@lru_cache(maxsize=50_000)
def _start(tag: str) -> tuple[str, str, bool]:
    """(tag name, name with its class words, whether it is page furniture) of a start tag."""
    name = re.match(r"<([^\s/>]+)", tag)[1].lower()
    words: list[str] = []
    for groups in NAMES.findall(tag) if "=" in tag else ():
        words += [w.lower() for w in NAME_PART.findall("".join(groups))]
    known = set(words)
    furniture = name in FURNITURE or (name not in FRAME and bool(known & FURNITURE_WORDS))
    if name == "header" or ("header" in known and name not in FRAME):
        furniture |= not known & ARTICLE_WORDS
    return name, ".".join([name, *dict.fromkeys(words)][:6]), furniture


def read(page: str) -> Block:
    """The page as nested blocks. Scripts, styles and comments are left out, character
    references decoded, and white space inside a run of text is one space."""
    root = Block("", "")
    open_blocks, run, linked, links = [root], [], 0, 0

    def end_run() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            open_blocks[-1].inside.append(Block("#", "#", text=text, linked=min(linked, len(text))))
        run.clear()
        linked = 0

    for m in TOKEN.finditer(page):
        if m.lastgroup == "text":
            run.append(m[0])
            linked += links and len(m[0])
            continue
        if m.lastgroup != "tag":
            continue
        tag = m[0]
        if tag[1] == "/":
            name = tag[2:-1].strip().lower()
            at = next((i for i in range(len(open_blocks) - 1, 0, -1) if open_blocks[i].tag == name), 0)
            if at:
                end_run()
                del open_blocks[at:]
            elif name == "a":
                links = 0
            continue
        # Long tags rarely recur and would only fill the cache.
        name, key, furniture = (_start if len(tag) < 400 else _start.__wrapped__)(tag)
        if name in INLINE and not (furniture and name not in VOID):
            links = 1 if name == "a" else links
            if name in ("br", "img"):
                run.append(" ")
            continue
        end_run()
        links = 0
        ends, until = ENDS.get(name, ({"p"}, {"td", "th", "li", "button", "object"}))
        for i in range(len(open_blocks) - 1, 0, -1):
            if open_blocks[i].tag in until:
                break
            if open_blocks[i].tag in ends:
                del open_blocks[i:]
                break
        if name == "header" and any(b.tag in ("article", "main") for b in open_blocks):
            furniture = False
        block = Block(name, key, furniture)
        open_blocks[-1].inside.append(block)
        if name not in VOID and not tag.endswith("/>"):
            open_blocks.append(block)
    end_run()
    return root
