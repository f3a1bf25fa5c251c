"""Extracts the main text of web pages by rules about their blocks.

A first pass settles the clear blocks by their place in the page, their share of link text, their
length and their share of stop words. In a page whose language has other stop words, length and
links decide. Short blocks that tell too little take, in a second pass, the label of the nearest
settled block.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.tables import read_table

# Function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he his i in is it its not of on or she that the their they this to
was we were which with you
als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im ist mit nach nicht sich
sie sind und von war wie wird zu zum zur
au aux ce cette dans de du elle en est et il je la le les leur mais ne nous ou par pas pour que qui sa se ses son sont
sur un une vous
al como con del el ella esta este la las lo los más no para pero por que se sin sobre su sus una uno y
""".split())
LONG_BLOCK = 140
MOST_LINKS = 0.4
FEWEST_STOP_WORDS, MANY_STOP_WORDS = 0.05, 0.15
# A page with a smaller share of stop words is in none of these languages.
KNOWN_LANGUAGE = 0.1

# Elements that begin and end a block of text.
_BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol option p pre section select summary table
tbody td tfoot th thead tr ul caption legend""".split())
# Elements whose content is not text of the page.
_SILENT = frozenset("head title script style noscript template textarea iframe svg math object audio video canvas select button".split())
# Those of them whose content is raw text, so that without an end tag they reach to the end of the page.
_RAW = frozenset("title script style textarea iframe".split())
_ASIDE = frozenset("nav footer aside form menu dialog".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Names in class, id and role attributes for what surrounds an article.
_SURROUNDINGS = frozenset("""ad ads adbox advert advertisement advertising adsense alert banner breadcrumb breadcrumbs byline-share
captcha consent contentinfo cookie cookies copyright disclaimer footer gdpr legal login masthead menu modal nav navbar navigation
newsletter notice notification overlay pager pagination paywall popup promo promoted promotion search share sharing sidebar signup
skip social sponsor sponsored subscribe subscription toolbar topbar widget""".split())
# The same for what readers or other articles say; an article inside is not the main one.
_OTHER_VOICES = frozenset("""comment comments commentlist discussion disqus replies reply respond responses reviews related recommended
recommendation recommendations teaser teasers trending related-articles related-posts related-stories""".split())
# What may follow the noun in a compound name (nav-left), and what makes a name speak of something else (has-sidebar).
_SUFFIXES = frozenset("""area bar block bottom box button buttons column container content group inner left links list main outer
panel right row section slot top unit wrap wrapper zone""".split())
_STATES = frozenset("has is no not with without".split())

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<!--|<[!?/][^>]*>""")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[^\W\d_]+")
_SILENT_TAG = re.compile(rf"<(/?)({'|'.join(sorted(_SILENT - _RAW))})(?=[\s/>])[^>]*>", re.I)
# Characters of scripts that say in one what others say in about three.
_DENSE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\U00020000-\U0003ffff]")


@dataclass
class Block:
    """A run of text between two block elements."""

    region: int | None
    # 0 in the open, 1 where a name or a header says that it's surroundings, 2 where that is sure.
    outside: int
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    words: int = 0
    stop_words: int = 0

    def verdict(self) -> bool | None:
        """True for main text, False for surroundings, None if the block tells too little."""
        return False if self.outside else self.judged_by_text()

    def judged_by_text(self) -> bool | None:
        """The verdict without regard to the block's place."""
        length = len(self.text)
        if self.linked > MOST_LINKS * length and not self.heading:
            # A paragraph of an article may consist of a link; a list of links outside it may not stay.
            return None if self.region is not None else False
        words = _WORD.findall(self.text.lower())
        self.words, self.stop_words = len(words), sum(w in STOP_WORDS for w in words)
        share = self.stop_words / max(self.words, 1)
        if length >= LONG_BLOCK:
            return True if share >= FEWEST_STOP_WORDS or self.region is not None else None
        return True if share >= MANY_STOP_WORDS and length >= LONG_BLOCK // 2 else None


def _settle_other_languages(blocks: list[Block], verdicts: list[bool | None]) -> None:
    """Take long undecided blocks for main text if the page as a whole has hardly any known stop words."""
    if sum(b.stop_words for b in blocks) >= KNOWN_LANGUAGE * sum(b.words for b in blocks):
        return
    for i, block in enumerate(blocks):
        length = len(block.text) + 2 * len(_DENSE.findall(block.text))
        if verdicts[i] is None and length >= LONG_BLOCK and block.linked <= MOST_LINKS * len(block.text):
            verdicts[i] = True


def _silent_ends(page: str) -> dict[int, int]:
    """Where each element without text of the page ends, by where it begins; those never closed are left out."""
    ends: dict[int, int] = {}
    begun: dict[str, list[int]] = {}
    for tag in _SILENT_TAG.finditer(page):
        begins = begun.setdefault(tag[2].lower(), [])
        if not tag[1]:
            if not tag[0].endswith("/>"):
                begins.append(tag.start())
        elif begins:
            ends[begins.pop()] = tag.end()
    return ends


def _named(attributes: str) -> set[str]:
    """The names in an element's attributes: each as a whole, and the noun that a compound one ends in."""
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower().split()
    found = set(names)
    for name in names:
        words = re.findall("[a-z]+", name)
        while len(words) > 1 and words[-1] in _SUFFIXES:
            words.pop()
        if words and words[0] not in _STATES:
            found.add(words[-1])
    return found


def find_blocks(page: str, heed_names: bool = True) -> list[Block]:
    """The page's blocks that hold text, in order, each with the article it stands in.

    Without ``heed_names``, names in attributes don't make an element surroundings.
    """
    blocks: list[Block] = []
    # Each open element: its name, the article around (a number), and whether it is surroundings (2: whatever it holds).
    stack: list[tuple[str, int | None, int]] = [("", None, 0)]
    block, link, articles, at = Block(None, 0, False), False, 0, 0
    ends = _silent_ends(page)

    def say(text: str) -> None:
        if text:
            text = html.unescape(text)
            block.parts.append(text)
            block.linked += len(text.strip()) * link

    def next_block(heading: bool = False) -> Block:
        if block.parts:
            block.text = " ".join("".join(block.parts).split())
            if block.text:
                blocks.append(block)
        _, region, outside = stack[-1]
        return Block(region, outside, heading)

    while found := _TAG.search(page, at):
        say(page[at:found.start()])
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        if found[0] == "<!--":
            # As in browsers, a comment may be empty (<!-->), and an open one reaches to the end.
            end = page.find("-->", found.start() + 2)
            at = end + 3 if end >= 0 else len(page)
        elif not name:
            continue
        elif found[1] or found[4]:
            if name == "a":
                link = False
            elif name in _BLOCKS:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                if depth:
                    del stack[depth:]
                block = next_block()
        else:
            attributes = found[3] or found[6] or ""
            if name in _SILENT and not attributes.endswith("/"):
                if name in _RAW:
                    end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(page, at)
                    at = end.end() if end else len(page)
                else:
                    # Without an end tag, what follows is taken for text of the page.
                    at = max(ends.get(found.start(), at), at)
                if name in _BLOCKS:
                    block = next_block()
            elif name == "a":
                link = True
            elif name == "br":
                say(" ")
            elif name in _BLOCKS:
                _, region, outside = stack[-1]
                if name == "p" and stack[-1][0] == "p":
                    stack.pop()
                    _, region, outside = stack[-1]
                names = _named(attributes) if name not in ("html", "body") else set()
                if name in ("article", "main") and outside < 2 and not names & _OTHER_VOICES:
                    if region is None:
                        region, articles = articles, articles + 1
                    outside = 0
                elif name in _ASIDE or names & _OTHER_VOICES or _HIDDEN.search(attributes):
                    outside = 2
                elif (heed_names and names & _SURROUNDINGS) or (name == "header" and region is None):
                    outside = max(outside, 1)
                if name not in _VOID:
                    stack.append((name, region, outside))
                block = next_block(heading=name[0] == "h" and name[1:].isdigit())
    say(page[at:])
    next_block()
    return blocks


def main_text(page: str | None) -> str:
    """The main text of a page, one line for each block; empty for a page without any."""
    blocks = find_blocks(page or "")
    length = lambda places: sum(len(b.text) for b in blocks if b.outside in places and b.judged_by_text())
    if length((1,)) > length((0,)):
        # Names that would take most of the page's text away are misunderstood.
        blocks = find_blocks(page or "", heed_names=False)
    verdicts = [b.verdict() for b in blocks]
    _settle_other_languages(blocks, verdicts)
    # Where the page marks its article, text outside is not part of it.
    marked = any(b.region is not None and not b.outside for b in blocks)
    if marked:
        verdicts = [v if b.region is not None else False for b, v in zip(blocks, verdicts, strict=True)]
    kept = []
    for region in dict.fromkeys(b.region for b in blocks):
        own = [i for i, b in enumerate(blocks) if b.region == region]
        # What stands in a menu or footer says nothing about the text beside it.
        settled = [i for i in own if verdicts[i] is not None and not blocks[i].outside]
        for i in own:
            verdict = verdicts[i]
            if verdict is None:
                near = bisect(settled, i)
                sides = settled[max(near - 1, 0):near + 1]
                # At equal distance, a heading belongs to what follows and other text to what stands before.
                nearest = min(sides, key=lambda j: (abs(j - i), (j < i) == blocks[i].heading), default=None)
                # Without any settled block around, nothing speaks against the text.
                verdict = nearest is None or verdicts[nearest]
            if verdict:
                kept.append(i)
    return "\n".join(blocks[i].text for i in sorted(kept))


def with_main_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """``pages`` with the main text of the column html in the column ``name``, which is replaced if it exists.

    A null or empty page gives an empty text. Pages are read whole, and repeated ones alike.
    """
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in column.to_pylist()], pa.string())

    return pages.withColumn(name, F.arrow_udf(extract, "string").asNondeterministic()(F.col("html").cast("string")))


def main_text_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = with_main_text(read_table(spark, tables, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
