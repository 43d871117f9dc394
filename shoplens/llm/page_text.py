"""Main text of web pages through wrappers inferred for each host.

A page becomes a sequence of text blocks, each named by the elements around it.  Blocks
that repeat side by side fold into a repeated group.  Aligning the sequences of a host's
pages one after the other gives its wrapper, a regular expression without alternatives:
where two pages differ, the surplus blocks become optional, and where their texts
differ, a constant becomes a text slot.  A page that marks its article by an element
keeps the blocks inside; on other pages the wrapper's constants are page furniture, where copies of a page count once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.url_rules import host_and_path

TOKENS = re.compile(
    r"""(?isx) <!--.*?(?:-->|\Z)
    | <(script|style|noscript|template|svg|title|textarea|select|button)\b (?:"[^"]*"|'[^']*'|[^'"<>])* > .*? (?:</\1\s*>|\Z)
    | <(/?)([a-z][a-z0-9-]*) ((?:"[^"]*"|'[^']*'|[^'"<>])*) >
    | <[!?][^<>]*>
    | ([^<]+|<)"""
)
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
BREAKS = {"br", "img", "input", "wbr"}
CLOSED_BY_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "head"}
FURNITURE_NAMES = re.compile(
    r"(?i)(?:^|\s)(?:nav\w*|menu|footer|sidebar|ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|notice|consent|popup|"
    r"modal|newsletter|subscribe|sign-?up|login|comments?|respond|reply|share|social|related|breadcrumbs?|pagination|"
    r"navigation|contentinfo|complementary|search)(?=$|[\s_-])"
)
NAMES = re.compile(r"""(?is)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
ARTICLE = ("article", "main")
BY_TAG, BY_NAME = 2, 1  # what makes an element furniture
LONGEST_GROUP = 6
LONGEST_NAME = 40
DEEPEST = 100  # elements nested deeper lie side by side
CONSTANT_PAGES = 3
COPIED_SHARE = 0.8

# one item of a wrapper: block names, optional, repeated, smallest and largest text hash,
# digests of up to CONSTANT_PAGES different pages
Item = list


def short_name(names: str) -> str:
    """``names``, or their beginning and a digest where they are long."""
    return names if len(names) <= LONGEST_NAME else f"{names[: LONGEST_NAME - 8]}{xxhash.xxh32_hexdigest(names)}"


def text_blocks(html: str) -> list[tuple[str, str]]:
    """Blocks of a page as (name, text); the name starts with ``-`` in page furniture.

    A class name makes an element furniture, but never an article or main element.
    Articles inside such an element, like comments, are furniture only if the page
    has another article.
    """
    blocks: list[tuple[str, str, bool, bool]] = []
    open_tags: list[tuple[str, str, int]] = []
    found_article = False
    parts: list[str] = []

    def flush() -> None:
        nonlocal found_article
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            article = max((i for i, t in enumerate(open_tags) if t[0] in ARTICLE), default=0)
            around = any(t[2] == BY_NAME for t in open_tags[:article])
            furniture = any(t[2] == BY_TAG or t[2] and i >= article for i, t in enumerate(open_tags))
            if not around and not furniture and open_tags and open_tags[article][0] in ARTICLE:
                found_article = True
            blocks.append(("/".join(t[1] for t in open_tags), text, furniture, around))

    for token in TOKENS.finditer(html):
        if token[5]:
            parts.append(token[5])
            continue
        tag = (token[3] or "").lower()
        if tag in BREAKS:
            parts.append(" ")
        if not tag or tag in INLINE:
            continue
        flush()
        if token[2]:
            at = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if at is not None:
                del open_tags[at:]
        elif tag not in ("html", "body", "hr"):
            while open_tags and open_tags[-1][0] in CLOSED_BY_BLOCKS or open_tags and open_tags[-1][0] == tag == "li":
                open_tags.pop()
            if tag == "body" or any(t[0] == "head" for t in open_tags) and tag != "head":
                open_tags = [t for t in open_tags if t[0] != "head"]
            names = " ".join(n.strip("\"'") for n in NAMES.findall(token[4] or ""))
            inside = any(t[0] in ARTICLE for t in open_tags)
            furniture = BY_TAG if tag in FURNITURE and not (tag == "header" and inside) else 0
            if not furniture and tag not in ARTICLE and FURNITURE_NAMES.search(names):
                furniture = BY_NAME
            del open_tags[DEEPEST:]
            open_tags.append((tag, tag + "." * bool(names) + short_name(names), furniture))
        elif tag == "body":
            open_tags = [t for t in open_tags if t[0] != "head"]
    flush()
    return [("-" * (furniture or around and found_article) + name, text) for name, text, furniture, around in blocks]


def page_digest(blocks: list[tuple[str, str]]) -> int:
    """Digest of the longest blocks that make up most of a page's text.

    Copies of a page share it although a counter or a date differs.
    """
    texts = sorted((text for name, text in blocks if not name.startswith("-")), key=lambda t: (-len(t), t))
    rest, most = COPIED_SHARE * sum(map(len, texts)), []
    for text in texts:
        if rest <= 0:
            break
        most.append(text)
        rest -= len(text)
    return xxhash.xxh32_intdigest("\n".join(most))


def either_page(a: list[int], b: list[int]) -> list[int]:
    return a if len(a) == CONSTANT_PAGES or a == b else sorted({*a, *b})[:CONSTANT_PAGES]


def folded(blocks: list[tuple[str, str]]) -> tuple[list[Item], list[int]]:
    """Items of one page, and the item of each block; groups side by side fold into one."""
    names, items, owner, at = [b[0] for b in blocks], [], [], 0
    page = [page_digest(blocks)]
    while at < len(names):
        size, times = 1, 1
        for length in range(1, LONGEST_GROUP + 1):
            group, n = names[at : at + length], 1
            while names[at + n * length : at + (n + 1) * length] == group:
                n += 1
            if n > 1:
                size, times = length, n
                break
        text = "\n".join(b[1] for b in blocks[at : at + size * times])
        digest = xxhash.xxh32_intdigest(text)
        owner += [len(items)] * (size * times)
        items.append([names[at : at + size], False, times > 1, digest, digest, page])
        at += size * times
    return items, owner


def align(wrapper: list[Item], page: list[Item]) -> tuple[list[Item], list[int | None]]:
    """The wrapper generalised to fit ``page`` too, and the old item that each item of ``page`` met.

    At a mismatch the nearer way back into step is taken; what it skips, in the
    wrapper or in the page, becomes optional.
    """
    merged: list[Item] = []
    met: list[int | None] = [None] * len(page)
    i = j = 0

    def ahead(items: list[Item], start: int, names: list[str]) -> int:
        return next((n - start for n in range(start, len(items)) if items[n][0] == names), len(items))

    while i < len(wrapper) and j < len(page):
        old, new = wrapper[i], page[j]
        if old[0] == new[0]:
            met[j] = i
            merged.append(
                [
                    old[0], old[1] or new[1], old[2] or new[2], min(old[3], new[3]), max(old[4], new[4]),
                    either_page(old[5], new[5]),
                ]
            )
            i, j = i + 1, j + 1
        elif ahead(page, j, old[0]) < ahead(wrapper, i, new[0]):
            merged.append([new[0], True, *new[2:]])
            j += 1
        else:
            merged.append([old[0], True, *old[2:]])
            i += 1
    merged += [[item[0], True, *item[2:]] for item in wrapper[i:] + page[j:]]
    return merged, met


def in_article(items: list[Item]) -> list[bool]:
    """Which items stand inside an article or main element and are no furniture."""
    return [
        not item[0][0].startswith("-") and any(part.split(".")[0] in ARTICLE for part in item[0][0].split("/"))
        for item in items
    ]


def text_slots(wrapper: list[Item]) -> list[bool]:
    """Which items of a wrapper hold the article of pages that don't mark it by an element."""
    fine = [not item[0][0].startswith("-") for item in wrapper]
    slots = [f and not (item[3] == item[4] and len(item[5]) == CONSTANT_PAGES) for f, item in zip(fine, wrapper)]
    return slots if any(s and not a for s, a in zip(slots, in_article(wrapper))) else fine


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from every page of ``pages`` (host, html).

    Each task aligns the pages it reads and hands on one partial wrapper a host,
    so a host with many pages costs one row a task.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list[Item]] = {}
            for host, html in zip(*batch.columns):
                items, _ = folded(text_blocks(html.as_py()))
                known = found.get(host := host.as_py())
                found[host] = items if known is None else align(known, items)[0]
            yield rows(found)

    def rows(found: dict[str, list[Item]]) -> pa.RecordBatch:
        texts = [json.dumps(w) for w in found.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(texts, pa.string())], ["host", "wrapper"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, []
        for batch in batches:
            done = {}
            for host, text in zip(*(c.to_pylist() for c in batch.columns)):
                if host != last and last is not None:
                    done[last] = known
                known = align(known, json.loads(text))[0] if host == last else json.loads(text)
                last = host
            yield rows(done)
        if last is not None:
            yield rows({last: known})

    schema = "host string, wrapper string"
    parts = pages.select("host", "html").mapInArrow(partial, schema)
    return parts.repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(whole, schema)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    ``text`` has the article's blocks in page order, parted by an empty line, with
    character references decoded and white space runs as one space.  It is empty for
    null and empty pages and pages without text.  Pages without a host share one
    wrapper.
    """
    host, _ = host_and_path(F.col("url"))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    wrappers = infer_wrappers(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[list[Item], list[bool]]] = {}
        for batch in batches:
            texts = []
            for html, wrapper in zip(batch.column(2), batch.column(3)):
                if (text := wrapper.as_py()) not in known:
                    known = {} if len(known) > 1000 else known
                    items = json.loads(text)
                    known[text] = items, text_slots(items)
                items, slots = known[text]
                blocks = text_blocks(html.as_py())
                own, owner = folded(blocks)
                wanted = in_article(own)
                if not any(wanted):
                    _, met = align(items, own)
                    wanted = [not i[0][0].startswith("-") if m is None else slots[m] for i, m in zip(own, met)]
                texts.append("\n\n".join(b[1] for b, o in zip(blocks, owner) if wanted[o]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    joined = pages.join(wrappers.hint("shuffle_hash"), "host").select("page_id", "url", "html", "wrapper")
    return joined.mapInArrow(run, "page_id long, url string, text string")
