"""Main text of web pages by a recurrent block labeller.

A page is read as the sequence of its text blocks.  Each block is described by
hashed vectors of the names on its path from the root (tags, classes and ids)
and of its words.  A bidirectional LSTM runs over the sequence, so that every
block is labelled, as main text or not, with the whole page in view.

No labelled pages are needed.  The model is trained on layouts composed from
the blocks of sampled pages: their text is set into main parts, menus,
headers, footers, sidebars, notices, adverts, forms and comments, under names
that are usual for these.
"""

from __future__ import annotations

import html as entities
import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.columns import bounded_sample

#: Comments, declarations and tags.  A quote matters only behind an equals sign,
#: and what is never closed reaches to the end, so no text is read twice.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/[^a-zA-Z])[^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)"
    r"((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)",
    re.S,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_PART = re.compile(r"[a-zA-Z]+")
#: Parts of a class that say what its element has or lacks, not what it is.
_MODIFIERS = {"no", "not", "has", "with", "without", "is", "enabled", "disabled"}
#: Elements whose content is not text of the page.  Without an end tag, the
#: first ones reach to the end of the page, and the others are passed over.
RAW = {"script", "style", "title", "textarea", "iframe"}
UNREAD = RAW | {"template", "noscript", "svg", "object"}
_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.I) for tag in UNREAD}
#: Elements that may be open at once; deeper ones are read as their neighbours.
DEPTH = 512
#: Elements inside a line of text; all others separate blocks.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the same kind that a new one ends.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
#: Elements that may stand inside a paragraph's parent but not in a paragraph.
_ENDS_P = set(
    "p div article section nav aside header footer main h1 h2 h3 h4 h5 h6 ul ol dl table form pre blockquote"
    " fieldset figure hr address".split()
)

PATH_ROWS, WORD_ROWS = 4096, 256
PATH_DIM, WORD_DIM, EXTRA = 16, 4, 3
HIDDEN = 16


@dataclass
class Block:
    """A run of text without a block boundary, and the names above it."""

    path: tuple[str, ...]
    text: str
    linked: float = 0.0


def own_names(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag, and the parts of the names that describe its element.  Names of
    the whole page, and what an element merely has, do not."""
    names = [f"<{tag}>"]
    if attributes and tag not in ("html", "body"):
        for name in " ".join(map("".join, _NAMED.findall(attributes))).split():
            parts = [p.lower() for p in _NAME_PART.findall(name)]
            if not _MODIFIERS.intersection(parts):
                names += parts
    return tuple(names)


def page_blocks(html: str) -> list[Block]:
    """Text blocks of a page in order, with character references decoded and
    white space turned into single spaces.  Broken markup is read as far as it
    makes sense; a stray end tag is passed over."""
    blocks: list[Block] = []
    open_tags: list[str] = []
    names: list[tuple[str, ...]] = []
    pieces: list[str] = []
    linked, in_link, at = 0, 0, 0
    path: tuple[str, ...] | None = None
    endless: set[str] = set()

    def flush() -> None:
        nonlocal linked, path
        if pieces:
            raw = "".join(pieces)
            text = " ".join((entities.unescape(raw) if "&" in raw else raw).split())
            if text:
                if path is None:
                    path = tuple(n for own in names for n in own)
                blocks.append(Block(path, text, min(1.0, linked / max(1, len(raw)))))
        pieces.clear()
        linked = 0

    def close(count: int) -> None:
        nonlocal path
        path = None
        del open_tags[count:], names[count:]

    found = _MARKUP.search(html)
    while found:
        if found.start() > at:
            pieces.append(html[at : found.start()])
            linked += (found.start() - at) * bool(in_link)
        at = found.end()
        ends, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if tag in UNREAD:
            if not ends and tag not in endless and (tag in RAW or not attributes.endswith("/")):
                last = _ENDS[tag].search(html, at)
                if last or tag in RAW:
                    at = last.end() if last else len(html)
                else:
                    endless.add(tag)
        elif tag == "a":
            in_link = 0 if ends else 1
        elif tag and tag not in INLINE:
            flush()
            if ends:
                if tag in open_tags:
                    close(len(open_tags) - 1 - open_tags[::-1].index(tag))
            else:
                if open_tags and open_tags[-1] in (_SIBLINGS.get(tag) or ()):
                    close(len(open_tags) - 1)
                if tag in _ENDS_P and "p" in open_tags:
                    close(len(open_tags) - 1 - open_tags[::-1].index("p"))
                if tag not in VOID and len(open_tags) < DEPTH:
                    path = None
                    open_tags.append(tag)
                    names.append(own_names(tag, attributes))
        found = _MARKUP.search(html, at)
    if at < len(html):
        pieces.append(html[at:])
    flush()
    return blocks


@dataclass
class BlockModel:
    """Embeddings, and for each direction the weights of an LSTM cell."""

    weights: dict[str, np.ndarray]
    known: dict[tuple[str, ...], np.ndarray] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "known": {}}

    def inputs(self, blocks: list[Block]) -> np.ndarray:
        """One vector per block."""
        out = np.empty((len(blocks), PATH_DIM + WORD_DIM + EXTRA), np.float32)
        words = np.zeros((len(blocks), WORD_ROWS), np.float32)
        if len(self.known) > 100_000:
            self.known.clear()
        for i, block in enumerate(blocks):
            vector = self.known.get(block.path)
            if vector is None:
                vector = self.known[block.path] = self.weights["path"][path_rows(block.path)].sum(axis=0)
            out[i, :PATH_DIM] = vector
            words[i] = word_shares(block.text)
            out[i, PATH_DIM + WORD_DIM :] = extras(block)
        out[:, PATH_DIM : PATH_DIM + WORD_DIM] = words @ self.weights["word"]
        return out

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, whether each block is main text."""
        order = sorted(range(len(pages)), key=lambda i: -len(pages[i]))
        flat = self.inputs([b for i in order for b in pages[i]])
        sizes = np.array([len(pages[i]) for i in order], np.int64)
        begins = np.cumsum(sizes) - sizes
        states = np.zeros((len(flat), 2 * HIDDEN), np.float32)
        for name, half in (("ahead", slice(None, HIDDEN)), ("back", slice(HIDDEN, None))):
            h = np.zeros((len(order), HIDDEN), np.float32)
            c = np.zeros_like(h)
            for step in range(int(sizes[0]) if len(sizes) else 0):
                # Pages that have ended drop out; the longest come first.
                n = int(np.searchsorted(-sizes, -step, "left"))
                here = begins[:n] + step if name == "ahead" else begins[:n] + sizes[:n] - 1 - step
                h[:n], c[:n], _ = _cell(self.weights, name, flat[here], h[:n], c[:n])
                states[here, half] = h[:n]
        logits = states @ self.weights["out"] + flat @ self.weights["skip"] + self.weights["bias"]
        labels: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        for place, i in enumerate(order):
            labels[i] = logits[begins[place] : begins[place] + sizes[place]] > 0
        return labels


def path_rows(path: tuple[str, ...]) -> list[int]:
    return [zlib.crc32(name.encode()) % PATH_ROWS for name in set(path)]


def word_shares(text: str) -> np.ndarray:
    """Shares of hashed words in a text."""
    rows = [zlib.crc32(w) % WORD_ROWS for w in text.lower().encode("utf-8", "replace").split()]
    return np.bincount(rows, minlength=WORD_ROWS) / len(rows)


def extras(block: Block) -> tuple[float, float, float]:
    return min(1.5, len(block.text) / 400), block.linked, float(block.text[-1:] in (".", "!", "?"))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _cell(w: dict, name: str, x: np.ndarray, h: np.ndarray, c: np.ndarray) -> tuple:
    """One step of an LSTM: the new output and cell, and what its gradient needs."""
    gates = x @ w[f"{name}_x"] + h @ w[f"{name}_h"] + w[f"{name}_b"]
    i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
    g = np.tanh(gates[:, 3 * HIDDEN :])
    new = f * c + i * g
    squashed = np.tanh(new)
    return o * squashed, new, (x, h, c, i, f, o, g, squashed)


#: Names above main text.
MAIN = [
    ("<article>",), ("<main>",), ("<main>", "<article>"), ("<div>", "content"), ("<div>", "article", "body"),
    ("<div>", "post", "content"), ("<div>", "entry", "content"), ("<section>", "story"), ("<div>", "main"),
    ("<article>", "post"), ("<div>", "text"), ("<td>", "content"), ("<article>", "<section>"),
    ("<article>", "<header>"), ("<article>", "<div>"), ("<div>", "page", "<article>"), ("<article>", "<blockquote>"),
]
#: Names above other text: menus, headers, footers, sidebars, notices, adverts, forms and comments.
OTHER = [
    ("<nav>",), ("<nav>", "menu"), ("<div>", "menu"), ("<ul>", "nav"), ("<div>", "breadcrumb"), ("<div>", "navbar"),
    ("<header>",), ("<div>", "header"), ("<header>", "site", "header"), ("<div>", "banner"), ("<div>", "masthead"),
    ("<footer>",), ("<div>", "footer"), ("<footer>", "site", "footer"), ("<div>", "copyright"),
    ("<aside>",), ("<div>", "sidebar"), ("<aside>", "sidebar"), ("<div>", "related"), ("<div>", "widget"),
    ("<div>", "cookie", "notice"), ("<div>", "notice"), ("<div>", "cookie", "banner"), ("<div>", "consent"),
    ("<div>", "alert"), ("<div>", "popup"), ("<div>", "modal"), ("<div>", "gdpr"), ("<dialog>",),
    ("<div>", "ad"), ("<div>", "ads"), ("<div>", "advert"), ("<div>", "advertisement"), ("<div>", "promo"),
    ("<div>", "sponsored"), ("<div>", "banner", "ad"), ("<aside>", "ad"),
    ("<form>",), ("<form>", "search"), ("<form>", "newsletter"), ("<div>", "subscribe"), ("<form>", "login"),
    ("<form>", "<label>"), ("<form>", "<button>"), ("<form>", "<select>", "<option>"), ("<button>",), ("<div>", "signup"),
    ("<div>", "comments"), ("<section>", "comments"), ("<div>", "comment"), ("<ol>", "comment", "list"),
    ("<section>", "comments", "<article>", "comment"), ("<div>", "comments", "<div>", "comment", "body"),
    ("<div>", "replies"), ("<div>", "discussion"), ("<div>", "share"), ("<div>", "social"), ("<div>", "tags"),
]
_LEAVES = [(), ("<p>",), ("<p>",), ("<p>",), ("<h1>",), ("<h2>",), ("<ul>", "<li>"), ("<div>",), ("<pre>",),
           ("<table>", "<tr>", "<td>"), ("<ul>", "<li>"), ("<ol>", "<li>")]


def compose_layout(texts: list[str], rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """A page made of given texts: main text between, and sometimes around,
    other parts.  Any text may stand anywhere, so that places and names decide."""
    root = ("<html>", "<body>", *[(), ("<div>", "wrapper"), ("<div>", "container"), ("<div>",)][rng.integers(4)])
    blocks: list[Block] = []
    labels: list[int] = []

    def text() -> str:
        return texts[rng.integers(len(texts))]

    def others(count: int, above: tuple[str, ...]) -> None:
        for _ in range(count):
            names = OTHER[rng.integers(len(OTHER))]
            leaf = _LEAVES[rng.integers(len(_LEAVES))]
            links = float(rng.random() < 0.4)
            for _ in range(rng.integers(1, 7)):
                words = text().split()
                size = rng.integers(1, 5) if links or rng.random() < 0.3 else len(words)
                blocks.append(Block((*above, *names, *leaf), " ".join(words[:size]), links))
                labels.append(0)

    others(rng.integers(0, 5), root)
    main = (*root, *MAIN[rng.integers(len(MAIN))])
    for place in range(rng.integers(1, 14)):
        leaf = ("<h1>",) if place == 0 and rng.random() < 0.7 else _LEAVES[rng.integers(len(_LEAVES))]
        blocks.append(Block((*main, *leaf), text(), 0.0))
        labels.append(1)
        if rng.random() < 0.08:
            others(1, main)
    others(rng.integers(0, 5), root)
    return blocks, np.array(labels, np.float32)


def fit_blocks(texts: list[str], layouts: int = 2400, batch: int = 32, epochs: int = 3) -> BlockModel:
    """Train on ``layouts`` pages composed of ``texts``, by Adam on the log loss."""
    rng = np.random.default_rng(3)
    texts = [t for t in texts if t.strip()] or ["text"]
    size = PATH_DIM + WORD_DIM + EXTRA
    w = {
        "path": rng.normal(0, 0.1, (PATH_ROWS, PATH_DIM)), "word": rng.normal(0, 0.1, (WORD_ROWS, WORD_DIM)),
        "out": rng.normal(0, 0.3, 2 * HIDDEN), "skip": np.zeros(size), "bias": np.zeros(1),
    }
    for name in ("ahead", "back"):
        w[f"{name}_x"] = rng.normal(0, 0.3, (size, 4 * HIDDEN))
        w[f"{name}_h"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
        w[f"{name}_b"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
    w = {k: v.astype(np.float32) for k, v in w.items()}
    model = BlockModel(w)
    pages = [compose_layout(texts, rng) for _ in range(layouts)]
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(pages))
        for start in range(0, len(order), batch):
            step += 1
            grads = _gradients(model, [pages[i] for i in order[start : start + batch]])
            rate = 0.01 * min(1.0, 2 * (1 - step * batch / (epochs * len(pages) + batch)))
            for k, g in grads.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g**2
                w[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
    model.known.clear()
    return model


def _gradients(model: BlockModel, pages: list[tuple[list[Block], np.ndarray]]) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss over the blocks of some pages."""
    w = model.weights
    grads = {k: np.zeros_like(v) for k, v in w.items()}
    longest = max(len(b) for b, _ in pages)
    model.known.clear()
    x = np.zeros((longest, len(pages), PATH_DIM + WORD_DIM + EXTRA), np.float32)
    y, real = np.zeros(x.shape[:2], np.float32), np.zeros(x.shape[:2], np.float32)
    for p, (blocks, labels) in enumerate(pages):
        x[: len(blocks), p], y[: len(blocks), p], real[: len(blocks), p] = model.inputs(blocks), labels, 1
    states = np.zeros((longest, len(pages), 2 * HIDDEN), np.float32)
    kept = {}
    for name, half in (("ahead", slice(None, HIDDEN)), ("back", slice(HIDDEN, None))):
        h = c = np.zeros((len(pages), HIDDEN), np.float32)
        for t in range(longest) if name == "ahead" else range(longest - 1, -1, -1):
            h, c, kept[name, t] = _cell(w, name, x[t], h, c)
            h, c = h * real[t][:, None], c * real[t][:, None]
            states[t, :, half] = h
    error = (_sigmoid(states @ w["out"] + x @ w["skip"] + w["bias"]) - y) * real / real.sum()
    grads["out"], grads["skip"] = np.einsum("tp,tph->h", error, states), np.einsum("tp,tpd->d", error, x)
    grads["bias"][:] = error.sum()
    to_x = error[:, :, None] * w["skip"]
    for name, half in (("ahead", slice(None, HIDDEN)), ("back", slice(HIDDEN, None))):
        to_h = to_c = np.zeros((len(pages), HIDDEN), np.float32)
        for t in range(longest - 1, -1, -1) if name == "ahead" else range(longest):
            own, h, c, i, f, o, g, squashed = kept[name, t]
            up = (to_h + error[t][:, None] * w["out"][half]) * real[t][:, None]
            cell = to_c * real[t][:, None] + up * o * (1 - squashed**2)
            gates = np.concatenate(
                [cell * g * i * (1 - i), cell * c * f * (1 - f), up * squashed * o * (1 - o), cell * i * (1 - g**2)], 1
            )
            grads[f"{name}_x"] += own.T @ gates
            grads[f"{name}_h"] += h.T @ gates
            grads[f"{name}_b"] += gates.sum(axis=0)
            to_x[t] += gates @ w[f"{name}_x"].T
            to_h, to_c = gates @ w[f"{name}_h"].T, cell * f
    for p, (blocks, _) in enumerate(pages):
        for t, block in enumerate(blocks):
            grads["path"][path_rows(block.path)] += to_x[t, p, :PATH_DIM]
            grads["word"] += np.outer(word_shares(block.text), to_x[t, p, PATH_DIM : PATH_DIM + WORD_DIM])
    return grads


def fit_block_model(
    pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample: int = 300, longest: int = 30_000
) -> BlockModel:
    """Train on layouts made of the text of about ``sample`` pages, chosen by a
    hash of the id, of at most ``longest`` characters each."""
    known = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    rows = bounded_sample(known.where(F.length("html") <= longest), "id", sample).select("id", "html").collect()
    rows.sort(key=lambda r: (str(r["id"]), r["html"]))
    return fit_blocks([b.text for r in rows for b in page_blocks(r["html"])])


def main_text(html: Column, model: BlockModel) -> Column:
    """Main text of a column of pages: its blocks in page order, joined by a
    space.  Null and empty pages, and pages without main text, give ''."""

    @F.arrow_udf("string")
    def extract(values: pa.Array) -> pa.Array:
        out = []
        for start in range(0, len(values), 256):
            pages = [page_blocks(v or "") for v in values[start : start + 256].to_pylist()]
            for blocks, labels in zip(pages, model.label(pages)):
                out.append(" ".join(b.text for b, keep in zip(blocks, labels) if keep))
        return pa.array(out, pa.string())

    return extract(html).alias("text")
