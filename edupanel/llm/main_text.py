"""Main text of web pages: repetition tells the site's furniture, and markup helps to decide.

A page is cut into blocks of text, and markup says whether a block lies in an article, in
marked furniture (menus, forms, adverts and the like) or in neither. Sites also put furniture in
plain elements, inside articles too, which only repetition gives away: in the sorted suffixes of
all pages of a host, those that begin with the same run stand together, and a run that stands on
more than a set share of the pages is furniture. Marked furniture is not compared: a site may list
its headlines in a menu, and the articles still keep them.

The pages of a large host are dealt out in parts. A run on more than that share of all pages is
on more than that share of at least one part's, so the parts name candidates, which are then
counted over all parts. The result does not depend on the parts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.llm.common import read_table, staged
from edupanel.llm.passages import rolling_hash

#: Runs are compared from this many bytes on.
LONG_RUN = 24
#: A run is furniture if it stands on more than this share of its host's pages, and on FEW_PAGES if there are so many.
SHARE = 0.5
FEW_PAGES = 3
#: Bytes of markup whose pages are compared in one task, about.
PART_BYTES = 4 << 20

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold others and are closed by a tag of their own.
CONTAINERS = frozenset("article aside blockquote body button details dialog div fieldset figure footer form head header iframe main menu nav ol section select table ul".split())
ARTICLE = frozenset(("article", "main"))
FURNITURE = frozenset("aside button dialog footer form head header iframe menu nav select".split())
#: Words in a class, id or role that mark furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer login menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related reply search share sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())

#: Layout classes such as has-sidebar, which stand on the text's own container.
LAYOUT = re.compile(r"\b(?:has|no|with|without)[-_]\w+")


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE and not (tag == "header" and in_article):
        return True
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), LAYOUT.sub("", value.strip("\"'").lower())
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value)):
            return True
        if name in ("class", "id", "role") and not FURNITURE_WORDS.isdisjoint(re.split(r"[^a-z]+", value)):
            return tag not in ("body", *ARTICLE)
    return False


def page_blocks(page: str) -> list[tuple[str, str]]:
    """The text blocks of a page in order as ``(zone, text)``; zones are article, furniture and open."""
    blocks, parts, stack, at = [], [], [], 0
    zone, marked = "open", False

    def close() -> None:
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            blocks.append(("furniture" if marked else zone, text))
        parts.clear()

    for found in MARKUP.finditer(page):
        parts.append(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        close()
        marked = tag not in CONTAINERS and not found[2] and _is_furniture(tag, found[4], zone == "article")
        if tag not in CONTAINERS:
            continue
        if not found[2]:
            if zone != "furniture":
                inside = zone == "article"
                new = "furniture" if _is_furniture(tag, found[4], inside) else "article" if tag in ARTICLE else zone
            else:
                new = zone
            stack.append((tag, zone))
            zone = new
        elif any(tag == name for name, _ in stack):
            while stack:
                name, zone = stack.pop()
                if name == tag:
                    break
    parts.append(page[at:])
    close()
    return blocks


def wanted_text(page: str) -> tuple[bool, str]:
    """Whether a page has an article, and the blocks of that, or else all unmarked ones, one a line."""
    blocks = page_blocks(page)
    article = any(zone == "article" for zone, _ in blocks)
    return article, "\n".join(text for zone, text in blocks if zone == ("article" if article else "open"))


def _runs(text: str) -> np.ndarray:
    """A hash of the ``LONG_RUN`` bytes at each start of a text."""
    data = np.frombuffer(text.encode(), np.uint8)
    return rolling_hash(data, LONG_RUN) if len(data) >= LONG_RUN else np.zeros(0, np.uint64)


def needed(pages: int) -> int:
    """On how many of a host's pages a run must stand to be furniture."""
    return max(2, min(pages, FEW_PAGES), int(SHARE * pages) + 1)


def repeated_runs(texts: set[str], least: int) -> np.ndarray:
    """Sorted hashes of the runs that at least ``least`` of the texts hold.

    Suffixes are sorted by their first ``LONG_RUN`` bytes. A longer run needs no deeper order: it
    is the union of the runs of this length inside it, which stand on as many pages. Suffixes
    whose bucket of a small table is met by too few texts are left out of the sort.
    """
    bits = min(22, max(10, (4 * sum(map(len, texts))).bit_length()))
    bucket = np.uint64((1 << bits) - 1)
    met = np.zeros(1 << bits, np.int32)
    for text in texts:
        # A bucket named more than once in this index still grows by one only.
        met[_runs(text) & bucket] += 1
    held = [np.zeros(0, np.uint64)]
    if met.max() >= least:
        for text in texts:
            runs = _runs(text)
            held.append(np.unique(runs[met[runs & bucket] >= least]))
    order = np.sort(np.concatenate(held))
    return np.unique(order[: len(order) - least + 1][order[least - 1 :] == order[: len(order) - least + 1]]) if len(order) >= least else order[:0]


def without_furniture(article: bool, text: str, furniture: np.ndarray) -> str:
    """A page's text, given the sorted runs that are its host's furniture.

    Blocks of an article stay whole unless furniture fills more than half of one. Other blocks
    lose the words that lie in furniture.
    """
    runs = _runs(text) if len(furniture) else furniture
    starts = np.flatnonzero(furniture[np.minimum(np.searchsorted(furniture, runs), len(furniture) - 1)] == runs) if len(runs) else runs
    if not len(starts):
        return text
    data = np.frombuffer(text.encode(), np.uint8)
    change = np.zeros(len(data) + 1, np.int64)
    change[starts] += 1
    change[starts + LONG_RUN] -= 1
    covered = np.cumsum(change)[:-1] > 0
    kept, at = [], 0
    for block in text.split("\n"):
        size = len(block.encode())
        part, cover = data[at : at + size], covered[at : at + size]
        at += size + 1
        if not cover.any():
            kept.append(block)
        elif article:
            if 2 * cover.sum() <= size:
                kept.append(block)
        else:
            # Only whole words go: a run may begin or end inside one.
            space = part == 32
            words = np.flatnonzero(np.concatenate([[True], space[1:] != space[:-1]]))
            gone = np.repeat(np.logical_and.reduceat(cover, words), np.diff(words, append=size))
            kept.append(" ".join(part[~gone | space].tobytes().decode().split()))
    return "\n".join(line for line in kept if line)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        article, texts = zip(*[wanted_text(page or "") for page in batch["html"].to_pylist()]) if len(batch) else ((), ())
        yield pa.RecordBatch.from_arrays([*[batch[c] for c in ("page_id", "url", "host")], pa.array(article, pa.bool_()), pa.array(texts, pa.string())],
                                         ["page_id", "url", "host", "article", "text"])


def _candidates(pages: pa.Table) -> pa.Table:
    """Runs that may be furniture, judged by one part of a host's pages; part 0 is a whole host."""
    texts = set(pages["text"].to_pylist())
    runs = repeated_runs(texts, int(SHARE * len(texts)) + 1 if pages["part"][0].as_py() else needed(len(texts)))
    return pa.table({"host": pa.repeat(pages["host"][0], len(runs)), "run": pa.array(runs.view(np.int64))})


def _sorted_runs(table: pa.Table) -> np.ndarray:
    return np.sort(table["run"].to_numpy().view(np.uint64))


def _count(pages: pa.Table, candidates: pa.Table) -> pa.Table:
    """On how many of a part's pages each candidate stands, and how many pages there are."""
    runs = _sorted_runs(candidates) if len(pages) else np.zeros(0, np.uint64)
    n, texts = np.zeros(len(runs), np.int64), set(pages["text"].to_pylist()) if len(runs) else ()
    for text in texts:
        found = _runs(text)
        at = np.minimum(np.searchsorted(runs, found), len(runs) - 1)
        n[np.unique(at[runs[at] == found])] += 1
    host = pa.repeat(pages["host"][0], len(runs)) if len(runs) else pa.array([], pa.string())
    return pa.table({"host": host, "run": pa.array(runs.view(np.int64)), "n": pa.array(n), "pages": pa.array(np.full(len(runs), len(texts)))})


def _texts(pages: pa.Table, furniture: pa.Table) -> pa.Table:
    # Two pages can't tell an article's copy from furniture.
    runs = {False: _sorted_runs(furniture), True: _sorted_runs(furniture.filter(pc.greater_equal(furniture["n"], FEW_PAGES)))}
    found = [without_furniture(article, text, runs[article]) for article, text in zip(pages["article"].to_pylist(), pages["text"].to_pylist())]
    return pages.select(["page_id", "url"]).append_column("text", pa.array(found, pa.string()))


def main_text(pages: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """``page_id, url, text, n_chars`` of each row of ``pages`` (``page_id, url, html``).

    Blocks are joined by a line break; ``without_furniture`` tells which stay. Null and empty
    pages have an empty text; pages without a URL count as one host; pages of equal text count once.
    """
    kinds = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url {pages.schema['url'].dataType.simpleString()}"
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), "html")
    parts = F.ceil(F.sum(F.octet_length("html")) / part_bytes).cast("int")
    large = staged(pages.groupBy("host").agg(parts.alias("parts")).where("parts > 1"), "large_hosts")
    # Pages of equal text are in one part, so that they count once.
    part = F.coalesce(F.pmod(F.xxhash64("text"), "parts").cast("int") + 1, F.lit(0))
    texts = pages.mapInArrow(_parse, f"{kinds}, host string, article boolean, text string").join(large, "host", "left")
    # All three steps below group these rows alike, so Spark shuffles the texts once.
    dealt = texts.select("page_id", "url", "host", "article", "text", part.alias("part")).groupBy("host", "part")

    def with_pages(runs: DataFrame):
        every = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(1), "parts"))
        return dealt.cogroup(runs.join(large, "host", "left").withColumn("part", F.explode(every)).drop("parts").groupBy("host", "part"))

    candidates = dealt.applyInArrow(_candidates, "host string, run long").distinct()
    counts = with_pages(candidates).applyInArrow(_count, "host string, run long, n long, pages long")
    least = F.greatest(F.lit(2), F.least("pages", F.lit(FEW_PAGES)), F.floor(SHARE * F.col("pages")) + 1)
    furniture = counts.groupBy("host", "run").agg(F.sum("n").alias("n"), F.sum("pages").alias("pages")).where(F.col("n") >= least).drop("pages")
    return with_pages(furniture).applyInArrow(_texts, f"{kinds}, text string").withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    return main_text(read_table(spark, base, "pages"))
