"""Main text of web pages by a tree-structured graphical model."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from math import exp, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucher.llm.columns import Compute, with_text_columns
from voucher.session import ship_to_workers

# Elements whose content is no text of the page; elements that part text into blocks; elements that never hold any.
SILENT = "script|style|noscript|template|textarea|iframe|svg|title|select|object|canvas"
BLOCKS = frozenset(
    "html head body article section main header footer nav aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody "
    "tfoot tr td th form fieldset legend button blockquote pre figure figcaption address details summary dialog hr".split()
)
EMPTY = frozenset(["hr"])
# An open p ends where one of these starts; each of the others ends its open like.
ENDS_P = BLOCKS - frozenset("li dt dd td th tr tbody thead tfoot caption legend summary button html head body".split())
ENDS_LIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
CONTAINERS = frozenset("ul ol dl table article section main div body td th nav aside header footer form blockquote figure".split())
# Elements and class or id words that name a page's parts; the model starts from them.
MAIN_WORDS = frozenset("article main content entry post story prose articlebody".split())
OTHER_TAGS = frozenset("nav footer aside form button dialog head header".split())
OTHER_WORDS = frozenset(
    "nav navigation menu navbar breadcrumb breadcrumbs header masthead footer sidebar ad ads advert adverts advertisement sponsor "
    "sponsored promo banner cookie cookies consent notice notices alert popup modal overlay subscribe newsletter signup login share "
    "sharing social related recommended more comment comments reply replies discussion disqus respond widget toolbar pagination".split()
)
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SILENT})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.S | re.I
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Node:
    """A block element, or with ``text`` the run of text between two block borders."""

    parent: int
    tag: str
    words: tuple[str, ...] = ()
    text: str | None = None
    linked: int = 0

    def signs(self) -> list[str]:
        if self.text is None:
            return [f"tag {self.tag}", *(f"word {w}" for w in self.words)]
        share = self.linked / max(1, len(self.text))
        return [f"text {min(6, (self.text.count(' ') + 1).bit_length())} {0 if share < 0.1 else 1 if share < 0.7 else 2}"]


def parse(html: str) -> list[Node]:
    """The page's block elements and texts, parents before children."""
    nodes = [Node(-1, "page")]
    stack, parts, linked, link = [0], [], 0, False

    def close_text() -> None:
        nonlocal linked
        if parts and (text := " ".join("".join(parts).split())):
            nodes.append(Node(stack[-1], "text", text=text, linked=linked))
        parts.clear()
        linked = 0

    def end(tags: frozenset | set, within: frozenset) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            tag = nodes[stack[depth]].tag
            if tag in tags:
                del stack[depth:]
                return
            if tag in within:
                return

    def add_text(raw: str) -> None:
        nonlocal linked
        if raw:
            parts.append(text := unescape(raw) if "&" in raw else raw)
            linked += len(text) * link

    at = 0
    for m in TOKEN.finditer(html):
        add_text(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            link = not m[2]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close_text()
            if m[2]:
                end({tag}, frozenset())
                continue
            if tag in ENDS_P:
                end({"p"}, CONTAINERS)
            if tag in ENDS_LIKE:
                end(ENDS_LIKE[tag], CONTAINERS - ENDS_LIKE[tag])
            words = tuple(w for x in NAMES.findall(m[4]) for w in re.split(r"[^a-z]+", "".join(x).lower()) if w) if m[4] else ()
            nodes.append(Node(stack[-1], tag, words))
            if tag not in EMPTY:
                stack.append(len(nodes) - 1)
    add_text(html[at:])
    close_text()
    return nodes


def names_other(node: Node) -> bool:
    return node.text is None and (node.tag in OTHER_TAGS or not OTHER_WORDS.isdisjoint(node.words))


def mark(nodes: list[Node]) -> list[int] | None:
    """The labels of a page that marks its main part with article or main, else None."""
    if not any(n.tag in ("article", "main") for n in nodes):
        return None
    labels: list[int] = []
    for n in nodes:
        inside = labels[n.parent] if n.parent >= 0 else 0
        labels.append(int((inside or n.tag in ("article", "main")) and not (names_other(n) and n.tag != "header" or n.tag == "header" and not inside)))
    return labels


@dataclass
class Model:
    """Log-odds of content for each sign of a node, and log-probabilities of a child's label given its parent's.

    Elements have a table of their own, since content opens within elements
    that hold other parts too; a text seldom differs from its element.
    """

    signs: dict[str, float] = field(default_factory=dict)
    elements: tuple[tuple[float, float], tuple[float, float]] = ((-0.05, -3.0), (-4.6, -0.01))
    texts: tuple[tuple[float, float], tuple[float, float]] = ((-0.001, -6.9), (-6.9, -0.001))

    def odds(self, node: Node) -> float:
        named = 0.0
        if node.text is None:
            named = 12.0 * (node.tag in ("article", "main") or not MAIN_WORDS.isdisjoint(node.words)) - 16.0 * names_other(node)
        return named + sum(self.signs.get(s, 0.0) for s in node.signs())

    def tables(self, nodes: list[Node]) -> list[tuple[tuple[float, float], tuple[float, float]]]:
        """Each node's table: content does not open within a part that is named as something else."""
        named: list[bool] = []
        for n in nodes:
            named.append(names_other(n) or n.parent >= 0 and named[n.parent])
        return [self.elements if n.text is None and not named[n.parent] else self.texts for n in nodes]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of content, by messages up to the root and down again."""
        tables = self.tables(nodes)
        up = [[0.0, self.odds(n)] for n in nodes]
        sent = [(0.0, 0.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            (g00, g01), (g10, g11) = tables[i]
            zero, one = up[i]
            sent[i] = to = (_add(g00 + zero, g01 + one), _add(g10 + zero, g11 + one))
            above = up[nodes[i].parent]
            above[0] += to[0]
            above[1] += to[1]
        whole = up  # a node's belief: its own messages, then what comes down to it
        result = [_share(whole[0])]
        for i in range(1, len(nodes)):
            (g00, g01), (g10, g11) = tables[i]
            above, to = whole[nodes[i].parent], sent[i]
            zero, one = above[0] - to[0], above[1] - to[1]
            whole[i][0] += _add(zero + g00, one + g10)
            whole[i][1] += _add(zero + g01, one + g11)
            result.append(_share(whole[i]))
        return result

    def text(self, html: str) -> str:
        """Texts whose probability of content is at least one half, in page order, joined by a space."""
        nodes = parse(html)
        return " ".join(n.text for n, p in zip(nodes, self.marginals(nodes), strict=True) if n.text is not None and p >= 0.5)


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    high, low = (a, b) if a > b else (b, a)
    return high + log(1 + exp(low - high)) if high - low < 40 else high


def _share(belief: list[float]) -> float:
    return 1 / (1 + exp(min(700.0, max(-700.0, belief[0] - belief[1]))))


def learn_model(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample: int = 2000) -> Model:
    """Count signs and parent-child labels over about ``sample`` pages that mark their main part.

    Pages are chosen by a hash of their id.  Parts that the markup names as
    menus, notices, adverts or comments are labelled as such even inside the
    main part.  Without such pages, the named parts alone decide.
    """
    total = pages.count()
    chosen = pages.where(F.pmod(F.xxhash64(id_col), F.lit(max(1, total // sample))) == 0).select(html_col)

    def start() -> Compute:
        def compute(pages: list[bytes]) -> dict[str, object]:
            seen: Counter = Counter()
            for page in pages:
                nodes = parse(page.decode(errors="replace"))
                labels = mark(nodes)
                for i, n in enumerate(nodes if labels else []):
                    seen.update((s, labels[i]) for s in n.signs())
                    if i:
                        seen[f"given {n.text is None} {labels[n.parent]}", labels[i]] += 1
            rows = [{"sign": s, "label": label, "n": n} for (s, label), n in seen.items()]
            return {"__seen": [rows, *([] for _ in pages[1:])]}

        return compute

    counted = with_text_columns(chosen, html_col, start, "__seen array<struct<sign:string,label:int,n:long>>", keep_text=False)
    counted = counted.select(F.inline("__seen")).groupBy("sign", "label").agg(F.sum("n").alias("n")).where("n >= 5 or sign like 'given%'")
    seen = {(r["sign"], r["label"]): r["n"] for r in counted.collect()}  # signs of a bounded sample of pages
    totals = [1 + sum(n for (s, label), n in seen.items() if label == y and not s.startswith("given")) for y in (0, 1)]
    signs = {s: log((seen.get((s, 1), 0) + 1) / totals[1]) - log((seen.get((s, 0), 0) + 1) / totals[0]) for s, _ in seen if not s.startswith("given")}

    def given(element: bool, above: int) -> tuple[float, float]:
        zero, one = (seen.get((f"given {element} {above}", y), 0) + (5 if y == above else 0.05) for y in (0, 1))
        return log(zero / (zero + one)), log(one / (zero + one))

    return Model(signs, *((given(element, 0), given(element, 1)) for element in (True, False)))


def extract_text(pages: DataFrame, model: Model, html_col: str = "html", keep_html: bool = True) -> DataFrame:
    """``pages`` with the column text: the main text of each page, empty if there is none.

    Character references are decoded and white space within a block becomes
    one space.  Null and empty pages have no text; broken markup is read as
    far as it goes.  A column named text is replaced.  Each page is read where
    it lies.
    """

    def start() -> Compute:
        return lambda pages: {"text": [model.text(p.decode(errors="replace")) for p in pages]}

    return with_text_columns(pages, html_col, start, "text string", keep_html)


ship_to_workers(__name__)
