"""Main text of web pages, with the container that the pages of a host agree on.

1. Every page names its containers by a path of tags and classes in which digits are
   generalised, and finds the innermost one that holds nearly all of its plain text, or
   of the text in <article> and <main> if this is most of it.
   As headings, leads and short blocks may lie around it, the whole article is taken to
   be the outermost <article> or <main> around it, or else the outermost container in
   the body; it is the body if this has text of its own.
2. Spark counts these by host and path.  Each page has one vote, so long pages do not
   outvote short ones.
3. Every page is read again with its host's winning path.  A page that lacks this path
   uses its own best one.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments inside the container are left out.  They are known by their tags and by words
in their class and id names.  In an <article> or <main>, its own <header> belongs to it,
and words that also name parts of articles ("related-work", "search-tips") only count
if they are the whole name.  A null or empty page has an empty text;
pages without a host vote together.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulagraph.llm.work import Tables

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)"""
                    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S | re.I)
NAMES = re.compile(r"""\b(class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center"}
LEFT_OUT = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
#: Parts of class and id names that mark other things than the article.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "comment", "comments", "reply", "replies",
         "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "header", "footer", "notice", "cookie", "cookies", "consent",
         "popup", "modal", "share", "sharing", "social", "related", "newsletter", "subscribe", "login", "search"}
#: Those that mark other things in an article too, as any part of a name.
SURE_MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "comment", "comments", "sidebar", "navbar", "breadcrumb",
              "breadcrumbs", "footer", "cookie", "cookies", "consent", "popup", "newsletter", "subscribe"}
ARTICLES = {"article", "main"}
NEARLY_ALL = 0.9
#: Elements that a start tag closes if they are still open.
CLOSES = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


def surrounds(tag: str, names: str, article: bool) -> bool:
    """Whether an element with these class and id names is something else than article text; `article` says if it lies in one."""
    if tag in LEFT_OUT:
        return not (article and tag == "header")
    if not names or tag in ("html", "body", "main", "article"):
        return False
    parts = set(re.split(r"[^a-z]+", names))
    if not article:
        return not MARKS.isdisjoint(parts)
    return not (SURE_MARKS.isdisjoint(parts) and (MARKS - {"header"}).isdisjoint(names.split()))


class Page:
    """The kept pieces of text of a page, and its containers with the range of pieces that each holds."""

    def __init__(self, source: str):
        self.pieces: list[str] = []
        self.spans: list[list] = [["", 0, None, 0, 0]]  # path, first piece, piece after the last, container around it, plain text directly in it
        self.open: list[tuple[str, int, bool, bool, bool]] = []  # tag, container, left out, in a link, in an article
        at = 0
        for found in MARKUP.finditer(source):
            if found.start() > at:
                self.text(source[at : found.start()])
            at = found.end()
            if tag := found["tag"]:
                self.tag(tag.lower(), bool(found["end"]), found["rest"])
            elif found["raw"]:
                self.pieces.append(" ")
        if at < len(source):
            self.text(source[at:])
        self.close(0)
        self.spans[0][2] = len(self.pieces)

    def text(self, text: str) -> None:
        _, container, out, link, _ = self.open[-1] if self.open else ("", 0, False, False, False)
        if not out:
            self.pieces.append(html.unescape(text) if "&" in text else text)
            if not link:
                self.spans[container][4] += len(text.strip())

    def tag(self, tag: str, ends: bool, rest: str) -> None:
        if tag not in INLINE:
            self.pieces.append(" ")
        if tag in VOID:
            return
        if ends:
            same = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
            if same is not None:
                self.close(same)
            return
        if tag not in INLINE:
            closed = CLOSES.get(tag, ()) or {"p"}
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in closed:
                    self.close(i)
                    break
                if self.open[i][0] in CONTAINERS or self.open[i][0] in ("ul", "ol", "table", "dl"):
                    break
        _, container, out, link, article = self.open[-1] if self.open else ("", 0, False, False, False)
        names = {k.lower(): a or b or c for k, a, b, c in NAMES.findall(rest)} if rest else {}
        out |= surrounds(tag, " ".join(names.values()).lower(), article)
        if tag in CONTAINERS and not out:
            above = self.spans[container][0] + ">" if container else ""
            kinds = ".".join(["", *sorted(re.sub(r"\d+|>", "#", names.get("class", "")).split())])
            self.spans.append([above + tag + kinds, len(self.pieces), None, container, 0])
            container = len(self.spans) - 1
        self.open.append((tag, container, out, link or tag == "a", article or tag in ARTICLES))

    def close(self, depth: int) -> None:
        for tag, container, out, *_ in self.open[depth:]:
            if tag in CONTAINERS and not out:
                self.spans[container][2] = len(self.pieces)
        del self.open[depth:]

    def best(self) -> str | None:
        """Path of the container with the whole article; None without plain text."""
        named = [False]
        for path, _, _, above, _ in self.spans[1:]:
            named.append(named[above] or path.rsplit(">", 1)[-1].split(".")[0] in ARTICLES)
        held = [span[4] for span in self.spans]
        articles = [size if own else 0 for size, own in zip(held, named)]
        if 2 * sum(articles) > sum(held):  # what lies around the articles is then not part of them
            held = articles
        for i in range(len(held) - 1, 0, -1):
            held[self.spans[i][3]] += held[i]
        if not held[0]:
            return None
        by_path: dict[str, int] = defaultdict(int)
        for span, size in zip(self.spans, held):
            by_path[span[0]] += size
        return self.whole(max((path for path, size in by_path.items() if size >= NEARLY_ALL * held[0]), key=len))

    def whole(self, path: str) -> str:
        """Path of the container around this one that holds all of the article."""
        steps = path.split(">")
        tags = [step.split(".")[0] for step in steps]
        for i, tag in enumerate(tags):
            if tag in ARTICLES:
                return ">".join(steps[: i + 1])
        outer = next((i for i, tag in enumerate(tags) if tag not in ("html", "body")), len(steps) - 1)
        around = ["", *(">".join(steps[: i + 1]) for i in range(outer + 1))]
        worded = {span[0] for span in self.spans if span[4]}
        return next((own for own in around if own in worded), around[-1])

    def read(self, path: str | None) -> str:
        """Text of all containers with this path, or with the page's best one."""
        if path is None or path not in {span[0] for span in self.spans}:
            path = self.best() or ""
        else:
            path = self.whole(path)
        texts, done = [], 0
        for own, first, last, *_ in self.spans:
            if own == path and first >= done:
                texts += self.pieces[first:last] + [" "]
                done = last
        return " ".join("".join(texts).split())


def vote(pages: DataFrame) -> DataFrame:
    """`host` and `path` of the container with the whole article, for every page with plain text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = pa.array([Page(source or "").best() for source in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["host"], paths], ["host", "path"])

    return pages.mapInArrow(run, "host string, path string").where("path is not null")


def extract_text(df: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """Add `text`, the main text of each page."""
    kept = df.drop("text")
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    votes = vote(df.select(host.alias("host"), F.col(source).alias("html"))).groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages"))
    winners = votes.groupBy("host").agg(F.max_by("path", F.struct("pages", "path")).alias("_path"))
    winners = Tables(df.sparkSession, "pages").keep("winners", winners).withColumnRenamed("host", "_host")
    joined = kept.withColumn("_page_host", host).join(winners, F.col("_page_host") == F.col("_host"), "left").drop("_host", "_page_host")
    schema = T.StructType([*kept.schema, T.StructField("text", T.StringType())])
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(s or "").read(path) for s, path in zip(batch[source].to_pylist(), batch["_path"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*[batch[name] for name in names], pa.array(texts, pa.string())], schema.names)

    return joined.mapInArrow(run, schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text and its length for every crawled page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
