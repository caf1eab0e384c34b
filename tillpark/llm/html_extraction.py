"""Main text of web pages: flat text blocks, classified by a decision tree.

A page becomes a list of blocks, the texts between block-level tags. Each block is described by its word count
and link density, those of the blocks before and after it, and whether it stands inside an article or inside
a part that serves the site rather than the reader (by tag, class, id or role). Page wrappers are often named
after what stands beside the text ("no-sidebar"), so names do not count on an element that holds the page's main
element or its first article; later articles may be comments or teasers and leave the names around them alone.
Inside an article a name counts only as a whole: "share-buttons" does, "share-prices" does not. A decision tree
grown on a small labelled table keeps or drops each block.

Broken markup is read as browsers do: a tag lasts to its end whatever it holds, and a script that is never closed
takes the rest of the page. The time a page takes grows in proportion to its length.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpark.llm.decision_tree import Node, grow, predict
from tillpark.llm.frames import read_table
from tillpark.llm.words import text_groups

#: Elements whose content is never text for a reader.
UNREAD = "script style noscript template svg iframe object select textarea button title annotation annotation-xml"
#: Those of them that hold no markup and so last to the end of the page if they are never closed.
RAW = "script style iframe textarea title"
#: Elements that part one text block from the next.
PARTING = (
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul"
)
MAIN = "article main"
#: Elements and names (in class, id or role) of parts that surround the main text.
AROUND = "nav aside footer form menu dialog"
AROUND_NAMES = (
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary contentinfo consent "
    "cookie cookies disqus footer form masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "promotion recommended related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget"
)
#: What such names are often joined with; "related-posts" is around an article's text, "related-work" a part of it.
PLAIN_NAMES = (
    "area article articles bar block body box button buttons container content form group heading icons inline inner item items "
    "label link links list module panel post posts section slot stories story text title unit wrap wrapper"
)

#: Labelled blocks: keep, words, link density, words and density before, words and density after, in an article, around it.
LABELLED = [
    # Parts around the text, short and long, with and without links.
    (0, 1, 1.0, 1, 1.0, 1, 1.0, 0, 1), (0, 3, 1.0, 0, 0.0, 2, 1.0, 0, 1), (0, 9, 0.0, 80, 0.0, 0, 0.0, 0, 1),
    (0, 45, 0.0, 60, 0.0, 12, 0.2, 0, 1), (0, 120, 0.0, 90, 0.0, 90, 0.0, 0, 1), (0, 25, 0.1, 70, 0.0, 30, 0.0, 1, 1),
    (0, 60, 0.0, 70, 0.0, 55, 0.0, 1, 1), (0, 4, 0.0, 12, 0.0, 40, 0.0, 1, 1), (0, 12, 0.5, 1, 1.0, 8, 0.0, 0, 1),
    (0, 2, 0.0, 1, 1.0, 1, 0.0, 1, 1), (0, 200, 0.0, 10, 0.0, 0, 0.0, 0, 1), (0, 7, 0.0, 6, 1.0, 11, 0.0, 0, 1),
    # Inside an article everything counts: headings, one-word paragraphs, lists, links.
    (1, 6, 0.0, 8, 0.0, 70, 0.0, 1, 0), (1, 1, 0.0, 60, 0.0, 1, 0.0, 1, 0), (1, 80, 0.05, 6, 0.0, 90, 0.0, 1, 0),
    (1, 2, 1.0, 40, 0.0, 3, 1.0, 1, 0), (1, 15, 0.4, 2, 0.0, 2, 0.0, 1, 0), (1, 300, 0.0, 1, 0.0, 9, 0.0, 1, 0),
    (1, 3, 0.0, 0, 0.0, 0, 0.0, 1, 0), (1, 1, 1.0, 1, 1.0, 1, 1.0, 1, 0), (1, 9, 0.9, 5, 1.0, 4, 1.0, 1, 0),
    # Pages without an article element: prose and its short neighbours stay, link lists and lone scraps go.
    (1, 60, 0.0, 70, 0.0, 80, 0.0, 0, 0), (1, 35, 0.1, 5, 0.0, 40, 0.0, 0, 0), (1, 150, 0.02, 3, 1.0, 4, 0.0, 0, 0),
    (1, 18, 0.0, 60, 0.0, 70, 0.0, 0, 0), (1, 6, 0.0, 50, 0.0, 66, 0.0, 0, 0), (1, 5, 0.0, 2, 1.0, 75, 0.0, 0, 0),
    (1, 25, 0.2, 30, 0.0, 6, 0.0, 0, 0), (1, 4, 0.0, 45, 0.0, 38, 0.1, 0, 0), (1, 90, 0.3, 80, 0.0, 2, 1.0, 0, 0),
    (0, 2, 1.0, 2, 1.0, 2, 1.0, 0, 0), (0, 5, 1.0, 40, 0.0, 6, 1.0, 0, 0), (0, 30, 0.9, 4, 1.0, 3, 1.0, 0, 0),
    (0, 3, 0.0, 2, 1.0, 2, 1.0, 0, 0), (0, 4, 0.0, 3, 0.0, 3, 0.0, 0, 0), (0, 12, 0.7, 60, 0.0, 50, 0.0, 0, 0),
    (0, 2, 0.0, 0, 0.0, 1, 1.0, 0, 0), (0, 6, 0.0, 5, 1.0, 0, 0.0, 0, 0), (0, 50, 0.8, 6, 0.0, 70, 0.0, 0, 0),
]

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|))*+)(?:>|\Z)|[^<]+|<""",
    re.DOTALL,
)
_UNREAD_END = re.compile(rf"</({UNREAD.replace(' ', '|')})(?=[\s/>])[^>]*(?:>|\Z)", re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PARTING, _MAIN, _AROUND, _UNREAD, _RAW = (frozenset(x.split()) for x in (PARTING, MAIN, AROUND, UNREAD, RAW))
_AROUND_NAMES = frozenset(AROUND_NAMES.split())
_IN_ARTICLE = _AROUND_NAMES | set(PLAIN_NAMES.split())
_WHOLE = _MAIN | {"html", "body"}
_VOID = frozenset({"hr"})


def _around(tag: str, inside: bool) -> bool:
    return (tag in _AROUND and tag != "form") or (tag == "header" and not inside)


def _named(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element surrounds the main text unless it turns out to hold it; whole pages can stand in a form."""
    if tag == "form":
        return True
    found = _NAMES.findall(attributes) if attributes and tag not in _WHOLE else ()
    for name in " ".join("".join(names) for names in found).lower().split():
        words = set(re.findall(r"[a-z]+", name))
        if words & _AROUND_NAMES and (not inside or words <= _IN_ARTICLE):
            return True
    return False


def _counts(mark: list | None) -> bool:
    """Whether the name of an open element, or of one around it, counts; each element remembers the answer."""
    path = []
    while mark and mark[2] is None:
        path.append(mark)
        mark = mark[1]
    answer = bool(mark and mark[2])
    for mark in reversed(path):
        answer = mark[2] = mark[0] or answer
    return answer


def _tokens(page: str) -> Iterator[re.Match]:
    """Tags, comments and the texts between them, without elements that are not read."""
    ends = defaultdict(list)
    for end in _UNREAD_END.finditer(page):
        ends[end[1].lower()].append(end.end())
    at = 0
    while at < len(page):
        token = _TOKEN.match(page, at)
        at = token.end()
        tag = (token[2] or "").lower()
        if tag not in _UNREAD:
            yield token
        elif not token[1] and not (tag == "svg" and token[3].endswith("/")):
            later = bisect_left(ends[tag], at + 1)
            if later < len(ends[tag]):
                at = ends[tag][later]
            elif tag in _RAW:
                return


def text_blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """(text, words, words inside links, in an article, around it) of every block that has text, in page order."""
    blocks, parts, linked, in_link = [], [], [], False
    opened: list[tuple[str, bool, bool, list | None]] = []
    main = around = False
    places = defaultdict(list)
    # Open elements with a telling name, innermost first: [whether the name counts, the next one, the answer for both].
    mark, met = None, set()

    def enter(tag: str) -> None:
        places[tag].append(len(opened))
        opened.append((tag, main, around, mark))

    def leave(at: int) -> None:
        nonlocal main, around, mark
        _, main, around, mark = opened[at]
        while len(opened) > at:
            places[opened.pop()[0]].pop()

    def close() -> None:
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((text, text.count(" ") + 1, len("".join(linked).split()), main, around, mark))
        parts.clear()
        linked.clear()

    for token in _tokens(page):
        piece = token[0]
        if piece[0] != "<" or piece == "<":
            said = html.unescape(piece)
            parts.append(said)
            if in_link:
                linked.append(said)
            continue
        tag = (token[2] or "").lower()
        if tag == "a":
            in_link = not token[1]
            linked.append(" ")
        elif tag == "br":
            parts.append(" ")
        elif tag in _PARTING:
            close()
            if token[1]:
                if places[tag]:
                    leave(places[tag][-1])
                continue
            # A paragraph ends where the next block begins, closed or not; only its own names concern it.
            if opened and opened[-1][0] == "p":
                leave(len(opened) - 1)
            if tag in _VOID:
                continue
            enter(tag)
            around = around or _around(tag, main)
            mark = [True, mark, None] if _named(tag, token[3], main) else mark
            if tag in _MAIN and tag not in met and not around:
                met.add(tag)
                outer = mark
                while outer:
                    outer[0], outer = False, outer[1]
            main = main or tag in _MAIN
    close()
    return [(*block, main, around or _counts(mark)) for *block, main, around, mark in blocks]


def features(blocks: list[tuple[str, int, int, bool, bool]]) -> np.ndarray:
    """The columns of LABELLED after the label, one row a block."""
    words = np.array([b[1] for b in blocks], float)
    density = np.minimum(1.0, np.array([b[2] for b in blocks], float) / np.maximum(words, 1))
    before = lambda x: np.concatenate([[0.0], x[:-1]])
    after = lambda x: np.concatenate([x[1:], [0.0]])
    flags = np.array([b[3:] for b in blocks], float)
    return np.column_stack([words, density, before(words), before(density), after(words), after(density), flags])


@lru_cache(maxsize=1)
def block_tree() -> Node:
    table = np.array(LABELLED, float)
    return grow(table[:, 1:], table[:, 0])


def main_text(page: str | None) -> str:
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    keep = predict(block_tree(), features(blocks)) >= 0.5
    return "\n".join(block[0] for block, good in zip(blocks, keep) if good)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_groups(whole, "html"):
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("page_id").cast(pa.int64()), batch.column("url").cast(pa.string()), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page; blocks stand on lines of their own.

    Reads page_id, url and html. A null or empty page, or one without main text, gives an empty text; repeated
    rows each give a row. Pages are handled one by one, whole.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extracted, "page_id long, url string, text string")


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page, with its length in characters."""
    return extract_pages(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
