"""Extract the main text of web pages with wrappers inferred for each host.

The pages of a host are aligned one after the other into a wrapper, a
union-free regular expression over their elements and text: elements that some
pages lack become optional, neighbours of the same kind become one repeated
group, text that is the same on every page is part of the template, and text that
differs is a slot, which records how much it holds. The part of the wrapper with
most of the text in slots, menus, forms and the like aside, is where the
host keeps its articles. The text found there, without the template's, is the page's.
"""

from __future__ import annotations

import hashlib
import html as references
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import text_slices
from ledgerlens.operators.skew import join_splitting_hot_keys
from ledgerlens.session import ensure_checkpoint_dir

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>"""
    r"|</?[a-zA-Z][^>]*(?:>|\Z)|([^<]+|<)", re.S | re.I)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Names that say what is around a part, not what it is, such as "has-sidebar".
AROUND = re.compile(r"(?:has|with|without|no|hide|show)[-_]")

# Elements that stay inside a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp "
             "small span strike strong sub sup time tt u var wbr nobr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold text and no parts of the page.
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote table tr td th figcaption figure".split())
# An element that ends when another of its kind, or for a paragraph any block, starts.
ENDS_ITSELF = set("li dt dd tr td th option".split())
BOILERPLATE = set("nav footer aside form button select menu dialog".split())
# Words in class, id or role that mark parts that aren't the article.
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies discussion disqus footer form gdpr masthead menu modal nav navbar navigation "
    "newsletter notice notices notification pagination pager popup promo promotion related replies respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe subscription tags toolbar widget".split())
ARTICLES = {"article", "main"}
# A part with this share of the text around it holds the article.
MAIN_SHARE = 0.5
HELD_HOSTS = 2_000
# Text that is the same on this many pages, and on all that have its place, belongs to the template.
TEMPLATE_PAGES = 4
# Elements nested deeper than this are taken as blocks of the one around them.
DEEPEST = 150


class Element:
    """An element of a page, or of a wrapper, where it stands for all elements it was aligned with.

    ``text`` is a digest of its own text, or None where pages differ, and ``pages`` how many have it.
    """

    __slots__ = ("key", "kind", "parts", "size", "optional", "repeated", "skipped", "text", "pages")

    def __init__(self, key: str, skipped: bool = False):
        self.key, self.kind, self.skipped = key, key.split(".")[0], skipped
        self.parts: list[Element | str] = []
        self.size, self.optional, self.repeated = 0, False, False
        self.text, self.pages = None, 1

    @property
    def elements(self) -> list[Element]:
        return [x for x in self.parts if not isinstance(x, str)]

    @property
    def is_template(self) -> bool:
        return bool(self.text) and self.pages >= TEMPLATE_PAGES

    def total(self) -> int:
        """Characters of text in slots inside, without boilerplate."""
        if self.skipped:
            return 0
        return (0 if self.is_template else self.size) + sum([x.total() for x in self.elements])

    def to_list(self) -> list:
        return [self.key, int(self.skipped), self.size, int(self.optional), int(self.repeated), self.text, self.pages,
                [x.to_list() for x in self.elements]]

    @classmethod
    def from_list(cls, saved: list) -> Element:
        made = cls(saved[0], bool(saved[1]))
        made.size, made.optional, made.repeated, made.text, made.pages = saved[2], bool(saved[3]), bool(saved[4]), *saved[5:7]
        made.parts = [cls.from_list(x) for x in saved[7]]
        return made


def digest(text: str) -> str:
    return hashlib.blake2b(" ".join(text.split()).encode("utf-8", "replace"), digest_size=8).hexdigest() if text.strip() else ""


def own_text(element: Element) -> str:
    return digest("".join([x for x in element.parts if isinstance(x, str)]))


def new_element(name: str, attributes: str, around: list[Element]) -> Element:
    """An element keyed by its kind and first class; numbers, which differ from page to page, are left out."""
    names = [(kind.lower(), (a or b or c).lower().split()) for kind, a, b, c in NAMES.findall(attributes)]
    classes = [x for kind, values in names if kind == "class" for x in values]
    words = {word for _, values in names for x in values if not AROUND.match(x) for word in re.split(r"[^a-z0-9]+", x)}
    in_article = name in ARTICLES or any(x.kind in ARTICLES for x in around)
    if name in ARTICLES:
        # What holds an article is no boilerplate, whatever it is called.
        for element in around:
            element.skipped = element.skipped and element.kind in BOILERPLATE
    skipped = name in BOILERPLATE or name == "header" and not in_article \
        or name not in ARTICLES and not BOILERPLATE_NAMES.isdisjoint(words)
    return Element(".".join([name, *[re.sub(r"[0-9]+", "", x) for x in classes[:1]]]), skipped)


def parse(page: str | None) -> Element:
    """The page's blocks and their text; inline markup, scripts and styles are gone."""
    root = Element("page")
    # The kind of each open element, and the element that takes what is inside.
    kinds, open_elements = ["page"], [root]
    for token in TOKEN.finditer(page or ""):
        _, closes, name, rest, text = token.groups()
        top = open_elements[-1]
        if text is not None:
            top.parts.append(text)
            top.size += len(text.strip())
            continue
        name = (name or "").lower()
        if not name or name in INLINE:
            continue
        if name in VOID:
            top.parts.append(" ")
        elif closes:
            depth = next((i for i in range(len(kinds) - 1, 0, -1) if kinds[i] == name), None)
            if depth:
                if depth >= DEEPEST:
                    top.parts.append(Element("break"))
                del kinds[depth:], open_elements[depth:]
        elif name not in ("html", "head", "body"):
            if kinds[-1] == "p" or kinds[-1] == name and name in ENDS_ITSELF:
                kinds.pop()
                open_elements.pop()
            deep = len(kinds) >= DEEPEST
            made = Element("break") if deep else new_element(name, rest, open_elements)
            open_elements[-1].parts.append(made)
            kinds.append(name)
            open_elements.append(open_elements[-1] if deep else made)
    return root


def as_wrapper(element: Element) -> Element:
    """The wrapper that matches this element alone."""
    made = Element(element.key, element.skipped)
    made.size, made.text = element.size, own_text(element)
    made.parts = fold_repeats([as_wrapper(x) for x in element.elements if x.key != "break"], same_page=True)
    return made


def fold_repeats(parts: list[Element], same_page: bool = False) -> list[Element]:
    """Make each run of neighbours of the same kind one repeated group."""
    folded: list[Element] = []
    for part in parts:
        if folded and folded[-1].key == part.key:
            # On one page, the texts of a group are one text, which other pages may have too.
            text = digest(f"{folded[-1].text} {part.text}") if same_page and (folded[-1].text or part.text) else None
            pages = max(folded[-1].pages, part.pages)
            folded[-1] = align(folded[-1], part, same_page)
            folded[-1].repeated, folded[-1].text, folded[-1].pages = True, text, pages
        else:
            folded.append(part)
    return folded


def align(a: Element, b: Element, same_page: bool = False) -> Element:
    """The wrapper that matches what ``a`` and what ``b`` match; both have the same key."""
    made = Element(a.key, a.skipped and b.skipped)
    made.size, made.pages = a.size + b.size, a.pages + b.pages
    made.text = a.text if a.text == b.text else None
    made.optional, made.repeated = a.optional or b.optional, a.repeated or b.repeated
    left, right = a.elements, b.elements
    matches = SequenceMatcher(None, [x.key for x in left], [x.key for x in right], autojunk=False)
    for kind, i, i_end, j, j_end in matches.get_opcodes():
        if kind == "equal":
            made.parts += [align(x, y, same_page) for x, y in zip(left[i:i_end], right[j:j_end])]
        else:
            for missing in left[i:i_end] + right[j:j_end]:
                missing.optional = True
                made.parts.append(missing)
    made.parts = fold_repeats(made.parts, same_page)
    return made


def main_path(wrapper: Element) -> list[str]:
    """Keys of the elements that lead to the part with the article."""
    path, here = [], wrapper
    while here.kind not in ARTICLES:
        inside = [x for x in here.elements if x.kind not in TEXT_BLOCKS and not x.skipped]
        named = [x for x in inside if x.kind in ARTICLES and x.total()]
        best = max(named or inside, key=Element.total, default=None)
        if best is None or not named and (best.repeated or best.total() < MAIN_SHARE * here.total()) \
                or not best.total():
            break
        path.append(best.key)
        here = best
    return path


def template_texts(wrapper: Element) -> list[str]:
    """Digests of the texts that belong to the template."""
    own = [wrapper.text] if wrapper.is_template and not wrapper.repeated else []
    return own + [x for part in wrapper.elements for x in template_texts(part)]


def blocks(element: Element, template: set[str]) -> Iterator[str]:
    """The text of an element block by block, without boilerplate and the template's text."""
    line: list[str] = []
    is_own = not template or own_text(element) not in template
    for part in [*element.parts, None]:
        if isinstance(part, str):
            line.append(part)
            continue
        text = " ".join(references.unescape("".join(line)).split())
        if text and is_own:
            yield text
        line = []
        if part is not None and not part.skipped:
            yield from blocks(part, template)


def _at(element: Element, path: list[str]) -> Iterator[Element]:
    if not path:
        yield element
    for part in element.elements if path else []:
        if part.key == path[0]:
            yield from _at(part, path[1:])


def main_text(page: str | None, place: dict | None) -> str:
    """The text at the host's ``place`` for articles, or where the page itself has most text if there is none."""
    root = parse(page)
    found: list[str] = []
    if place is not None:
        template = set(place["template"])
        found = [text for part in _at(root, place["path"]) for text in blocks(part, template)]
    if not found:
        found = [text for part in _at(root, main_path(as_wrapper(root))) for text in blocks(part, set())]
    return "\n\n".join(found)


def _merge_wrappers(rows: DataFrame, *keys: str) -> DataFrame:
    """Align all wrappers with equal keys into one, holding one at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, wrapper = None, None
        for batch in batches:
            for row in batch.to_pylist():
                own, more = tuple(row[k] for k in keys), Element.from_list(json.loads(row["wrapper"]))
                if own == last:
                    wrapper = align(wrapper, more)
                    continue
                if last is not None:
                    yield told(last, wrapper)
                last, wrapper = own, more
        if last is not None:
            yield told(last, wrapper)

    def told(own: tuple, wrapper: Element) -> pa.RecordBatch:
        return pa.record_batch([pa.array([own[0]], pa.string()), pa.array([json.dumps(wrapper.to_list())]),
                                pa.array([json.dumps({"path": main_path(wrapper), "template": template_texts(wrapper)})])],
                               ["host", "wrapper", "path"])

    return rows.repartition(*keys).sortWithinPartitions(*keys, "wrapper") \
        .mapInArrow(run, "host string, wrapper string, path string")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Columns ``host``, ``wrapper`` and ``path``: each host's wrapper, and where in it the article is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Element] = {}
        for part in text_slices(batches, "html"):
            for host, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                own = as_wrapper(parse(page))
                held[host] = align(held[host], own) if host in held else own
            if len(held) > HELD_HOSTS:
                yield told(held)
                held = {}
        yield told(held)

    def told(held: dict[str, Element]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(held, pa.string()), pa.array(
            [json.dumps(x.to_list()) for x in held.values()], pa.string())], ["host", "wrapper"])

    found = pages.select("host", "html").mapInArrow(run, "host string, wrapper string")
    # A host on very many pages is merged in parts first.
    salted = found.withColumn("salt", F.pmod(F.xxhash64("wrapper"), F.lit(32)))
    return _merge_wrappers(_merge_wrappers(salted, "host", "salt"), "host")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Columns ``page_id``, ``url``, ``text`` and ``n_chars``: the article of every page.

    Blocks are joined by an empty line, and white space inside a block is one
    space. Null and empty pages, and pages with nothing but boilerplate, have
    an empty text. Pages whose ``url`` has no host, or is null, share one
    wrapper. Repeated rows stay repeated; other columns are ignored.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    paths = infer_wrappers(hosted).select("host", "path").checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            texts = [main_text(page, json.loads(path)) for page, path in
                     zip(part.column("html").to_pylist(), part.column("path").to_pylist())]
            yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                   pa.array([len(x) for x in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return join_splitting_hot_keys(hosted, paths, "host").select("page_id", "url", "html", "path") \
        .mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
