"""The main text of web pages, found with wrappers inferred per host.

Pages of one host come from few templates. Their token streams are aligned one
after the other into a wrapper, a regular expression without unions: parts that
some pages lack become optional, parts that recur become repeated (alone or as
a group with their neighbours), and texts that differ become slots. The wrapper
tells which region holds the changing text and which parts are the template's.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.markup import Block, read
from clickmart.sources.lake import stored

ENOUGH_PAGES = 20
MOSTLY_LINKS = 0.6
HOLDS = 0.7
SALTS = 64


class Part:
    """One part of a wrapper: an element or text, with what was seen of it.

    count: times it occurred; held: parents that have it (fewer than there are:
    it is optional); many: it repeats; looped: it repeats in a group with its
    neighbours; fixed: hash of its text while all are equal, None for a slot.
    """

    __slots__ = ("count", "held", "many", "looped", "fixed", "chars", "linked", "furniture", "parts")

    def __init__(self, state: list | None = None) -> None:
        (self.count, self.held, self.many, self.looped, self.fixed, self.chars, self.linked, self.furniture, parts) = (
            state or [0, 0, False, False, 0, 0, 0, False, {}]
        )
        self.parts: dict[str, Part] = {k: Part(v) for k, v in parts.items()}

    def state(self) -> list:
        parts = {k: p.state() for k, p in self.parts.items()}
        return [self.count, self.held, self.many, self.looped, self.fixed, self.chars, self.linked, self.furniture, parts]

    def align(self, block: Block) -> None:
        """Takes one more occurrence into the part."""
        if block.text:
            mark = xxhash.xxh64_intdigest(block.text) >> 1
            self.fixed = mark if not self.count else (self.fixed if self.fixed == mark else None)
        self.count += 1
        self.chars += len(block.text)
        self.linked += block.linked
        self.furniture |= block.furniture
        if block.furniture:
            return
        seen: dict[str, int] = {}
        for i, inner in enumerate(block.inside):
            part = self.parts.setdefault(inner.key, Part())
            if inner.key not in seen:
                part.held += 1
            elif seen[inner.key] == i - 1:
                part.many = True
            else:  # it came back after others: they repeat as a group
                for other in block.inside[seen[inner.key] : i + 1]:
                    self.parts[other.key].looped = True
            seen[inner.key] = i
            part.align(inner)

    def merge(self, other: Part) -> None:
        """Takes all that another wrapper of the same part has seen."""
        if other.count:
            self.fixed = other.fixed if not self.count else (self.fixed if self.fixed == other.fixed else None)
        self.count += other.count
        self.held += other.held
        self.many |= other.many
        self.looped |= other.looped
        self.chars += other.chars
        self.linked += other.linked
        self.furniture |= other.furniture
        for key, part in other.parts.items():
            self.parts.setdefault(key, Part()).merge(part)

    def pattern(self) -> str:
        """The wrapper as a regular expression over tags, '#' standing for a text slot."""
        out, loop = [], []
        for key, part in [*self.parts.items(), ("", None)]:
            if loop and not (part and part.looped):
                out.append(f"({' '.join(loop)})+")
                loop = []
            if part:
                text = key if key != "#" or part.fixed is None else "text"
                inner = part.pattern()
                text += f"[{inner}]" if inner else ""
                text = text + "+" * part.many
                if part.held < self.count or part.looped:
                    text = f"({text})?"
                (loop if part.looped else out).append(text)
        return " ".join(out)

    def total(self) -> tuple[int, int]:
        """Characters of text and of linked text, furniture left out."""
        if self.furniture:
            return 0, 0
        inner = [p.total() for p in self.parts.values()]
        return self.chars + sum(c for c, _ in inner), self.linked + sum(n for _, n in inner)


def _main(part: Part, path: tuple[str, ...] = ()) -> tuple[str, ...]:
    """The path of the region that holds the article."""
    marked: list[tuple[int, tuple[str, ...]]] = []

    def search(part: Part, path: tuple[str, ...]) -> None:
        for key, inner in part.parts.items():
            if not inner.furniture:
                if key.split(".")[0] in ("article", "main") or key.endswith(".main"):
                    marked.append((inner.total()[0], (*path, key)))
                search(inner, (*path, key))

    search(part, path)
    most = max((n for n, _ in marked), default=0)
    if most:
        return max((p for n, p in marked if n >= HOLDS * most), key=len)
    while True:
        texts = {k: p.total() for k, p in part.parts.items() if k != "#"}
        whole = part.total()[0]
        key = max(texts, key=lambda k: texts[k][0] - texts[k][1], default=None)
        if key is None or texts[key][0] < HOLDS * whole or part.parts[key].many or "#" in part.parts[key].parts:
            return path
        part, path = part.parts[key], (*path, key)


def decide(wrapper: Part) -> dict:
    """What a wrapper says about its pages: the main region and the parts in it to leave out."""
    path = _main(wrapper)
    region = wrapper
    for key in path:
        region = region.parts[key]
    fixed, links = [], []

    def search(part: Part, at: tuple[str, ...]) -> int:
        same = 0
        for key, inner in part.parts.items():
            if inner.furniture:
                continue
            chars, linked = inner.total()
            if key == "#" and inner.fixed is not None and inner.count >= ENOUGH_PAGES:
                fixed.append([*at, key])
                same += chars
            elif key != "#" and linked > MOSTLY_LINKS * chars and inner.count >= ENOUGH_PAGES:
                links.append([*at, key])
            else:
                same += search(inner, (*at, key))
        return same

    same = search(region, ())
    # Where nearly all text is equal, the pages are copies and not a template.
    return {"main": path, "drop": links + (fixed if 2 * same < region.total()[0] else [])}


def _texts(block: Block, drop: frozenset, at: tuple[str, ...] = ()) -> Iterator[str]:
    for inner in block.inside:
        path = (*at, inner.key)
        if inner.furniture or path in drop:
            continue
        if inner.text:
            yield inner.text
        yield from _texts(inner, drop, path)


def _regions(block: Block, path: list[str]) -> Iterator[Block]:
    if not path:
        yield block
        return
    for inner in block.inside:
        if inner.key == path[0] and not inner.furniture:
            yield from _regions(inner, path[1:])


def main_text(page: str | None, decision: dict | None = None) -> str:
    """The page's article, one line per block of text.

    Without a decision, or if the page lacks the region that it names, the page
    alone decides."""
    if not page:
        return ""
    root = read(page)
    if decision:
        drop = frozenset(map(tuple, decision["drop"]))
        text = "\n".join(t for r in _regions(root, decision["main"]) for t in _texts(r, drop))
        if text:
            return text
    own = Part()
    own.align(root)
    return "\n".join(t for r in _regions(root, list(decide(own)["main"])) for t in _texts(r, frozenset()))


def host_decisions(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(host, decision) from a wrapper over all pages of each host.

    Every task aligns the pages that it reads into one wrapper per host; these
    are then merged in two steps, so a host with very many pages is a few small
    rows to each task."""

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Part] = {}
        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if text := page.as_py():
                    wrappers.setdefault(host, Part()).align(read(text))
        salt = TaskContext.get().partitionId() % SALTS
        yield _rows(wrappers, salt)

    def _rows(wrappers: dict[str, Part], salt: int) -> pa.RecordBatch:
        states = [json.dumps(w.state()) for w in wrappers.values()]
        return pa.RecordBatch.from_arrays(
            [pa.array(list(wrappers), pa.string()), pa.array([salt] * len(states), pa.int32()), pa.array(states, pa.string())],
            names=["host", "salt", "wrapper"],
        )

    def merged(batches: Iterator[pa.RecordBatch]) -> dict[str, Part]:
        wrappers: dict[str, Part] = {}
        for batch in batches:
            for host, state in zip(batch.column("host").to_pylist(), batch.column("wrapper").to_pylist(), strict=True):
                wrappers.setdefault(host, Part()).merge(Part(json.loads(state)))
        return wrappers

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _rows(merged(batches), 0)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers = merged(batches)
        decisions = [json.dumps(decide(w)) for w in wrappers.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(wrappers), pa.string()), pa.array(decisions, pa.string())], names=["host", "decision"]
        )

    kind = "host string, salt int, wrapper string"
    parts = pages.select(host_of(url).alias("host"), html).mapInArrow(infer, kind)
    some = parts.repartition("host", "salt").mapInArrow(merge, kind)
    return some.repartition("host").mapInArrow(finish, "host string, decision string")


def host_of(url: str):
    """The host part of a URL column in lower case, '' if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, url, text) of every row: the article without menus, headers, footers,
    sidebars, notices, adverts, forms, reader comments and markup.

    Blocks are joined in page order by a line break. A null or empty page gives
    an empty text. Pages without a host share one wrapper. Other columns are
    not read.
    """
    decisions = stored(host_decisions(pages, url, html), "pages")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, dict | None] = {None: None}
        for batch in batches:
            texts = []
            for page, decision in zip(batch.column(2), batch.column(3).to_pylist(), strict=True):
                if decision not in known:
                    if len(known) > 10_000:
                        known = {None: None}
                    known[decision] = json.loads(decision)
                texts.append(main_text(page.as_py(), known[decision]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=[key, url, "text"]
            )

    kind = pages.schema[key].dataType.simpleString()
    rows = pages.select(key, url, html, host_of(url).alias("host")).join(decisions, "host", "left")
    return rows.select(key, url, html, "decision").mapInArrow(run, f"`{key}` {kind}, `{url}` string, text string")
