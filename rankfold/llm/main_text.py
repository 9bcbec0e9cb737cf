"""Main text of web pages: the article without menus, notices, adverts and other surroundings.

A page is cut into blocks of text. What the markup itself sets apart, such as
navigation or a footer, goes first. The other blocks are judged in two passes: by
length, share of text in links and share of stop words; then blocks that these
leave open take the verdict of the nearest decided blocks around them. Where most
of the long text has few known stop words, its language has no list here, and length
and links alone decide.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm.texts import map_batches, read_corpus

#: Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Those of them that hold other blocks and have to be closed.
CONTAINERS = frozenset("article aside details dialog div fieldset figure footer form header main menu nav section table ul ol dl".split())
#: Containers that never hold the article.
ASIDE_TAGS = frozenset("aside dialog fieldset footer menu nav".split())
#: Those that never hold an article either; one that begins inside shows that they were not closed.
UNCLOSED_TAGS = frozenset("dialog fieldset header menu nav".split())
#: Elements whose text is never shown as part of a text.
SILENT_TAGS = frozenset("button canvas head iframe noscript object select svg template textarea title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Names in class, id or role that mark a container as surroundings: such words, alone or with words for a place or a part.
#: Names with other words, such as ``has-sidebar`` or ``menu-closed``, describe the layout.
_ASIDE = (
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter"
    r"|notice|popup|promo[a-z]*|related|share|sharing|sidebar|social|sponsor[a-z]*|subscribe|widget)"
)
_PLACE = (
    r"(?:area|articles?|bar|block|bottom|box|buttons?|consent|container|content|form|global|header|icons?|inner|items?|links?|list|main|media"
    r"|page|posts?|primary|secondary|section|signup|site|slot|stories|top|unit|wrap|wrapper|\d+)"
)
ASIDE_NAMES = re.compile(rf"(?<!\S)(?:{_PLACE}[_-]+)*{_ASIDE}(?:[_-]+(?:{_ASIDE}|{_PLACE}))*(?!\S)", re.IGNORECASE)
#: Frequent function words, by line: English, German, French, Spanish, Italian, Portuguese, Dutch, Swedish, Danish and Norwegian,
#: Polish, Czech, Romanian, Hungarian, Finnish, Turkish, Indonesian, Vietnamese, Russian, Ukrainian, Bulgarian, Greek, Arabic, Persian,
#: Hebrew, Hindi.
STOP_WORDS = frozenset(
    "the of and to a in is it that for was on with as be by at this are from or an have not you which but "
    "der die das und ist nicht mit von den im zu ein eine auf für sich des dem als auch wie bei oder "
    "le la les et est un une du des que qui dans pour pas sur au avec ce il elle par plus sont "
    "el los las y es en que por con no una para del se lo su al como más o pero sus "
    "di che è e il della per non sono le nel alla dei si anche ha gli delle "
    "os as um uma não do da dos das na são mais ao pela foi ou "
    "het een van niet zijn dat voor met op te aan ook werd naar maar "
    "och att det som är på av för inte till har ett den med jag "
    "og på til ikke af som er det å for har jeg av "
    "i w z na się nie do jest to że jak ale po od przez który są "
    "a se na je že v s do to ve jako pro jsou ale by byl "
    "și în cu nu pe din care este să mai sunt la ca "
    "az és hogy nem egy is ez meg volt csak de "
    "ja on ei että se oli ovat mutta kun myös "
    "ve bir bu için ile da de çok olarak daha gibi olan "
    "yang dan di dengan untuk dari ini itu pada tidak dalam adalah "
    "và của là có không được trong cho các một những với người "
    "и в не на что с по как это из к а но от для за он я у же его был так "
    "і в не на що з та до як це від для за у є але він його "
    "и на да се за от не с в че са е по като но "
    "και το η να του της ο την με για από που τα είναι δεν στο "
    "في من على أن إلى عن التي الذي هذا هذه ما لا مع كان و "
    "و در به از که این را با است برای آن یک "
    "של את על לא הוא זה עם גם היא או כי אני יש "
    "के का में है की और से को पर यह हैं ने भी एक".split()
)
#: Characters from which a block can be judged by its stop words.
LONG = 70
#: A form is part of the text if it has this many characters in long blocks, for each of its fields and in all.
FORM_FIELD_TEXT, FORM_TEXT = 150, 400
MAX_LINKS, MIN_STOP_WORDS = 0.4, 0.1
GOOD, BAD, OPEN, UNKNOWN = "good", "bad", "open", "unknown"


class BlockParser(HTMLParser):
    """Collects ``blocks``: text, characters in links, and whether an article or main element holds the block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, bool]] = []
        self.parts: list[str] = []
        self.linked = self.breaks = self.links = 0
        self.open: list[tuple[str, bool]] = []  # containers, and whether they are surroundings by their tag
        self.named: list[tuple[int, int]] = []  # those that are by their names: place in open, blocks before
        self.forms: list[list[int]] = []  # place in open, blocks before, fields
        self.has_article = False  # later articles may be comments or teasers, which their container's name tells
        self.silent: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and not any(aside for _, aside in self.open):
            self.blocks.append((text, self.linked, any(tag in ("article", "main") for tag, _ in self.open)))
        self.parts, self.linked, self.breaks = [], 0, 0

    def close_containers(self, depth: int) -> None:
        """Close all containers from place ``depth`` on, and drop the blocks of those that their names mark."""
        del self.open[depth:]
        while self.named and self.named[-1][0] >= depth:
            del self.blocks[self.named.pop()[1] :]
        while self.forms and self.forms[-1][0] >= depth:
            _, before, fields = self.forms.pop()
            text = sum(len(text) for text, linked, _ in self.blocks[before:] if len(text) >= LONG and linked <= MAX_LINKS * len(text))
            if text < max(FORM_TEXT, FORM_FIELD_TEXT * fields):
                del self.blocks[before:]

    def finish(self) -> None:
        self.close()
        self.end_block()
        self.close_containers(0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.breaks += 1
            self.parts.append("\n")
            if self.breaks == 2:
                self.end_block()
        elif tag == "input" or tag in SILENT_TAGS:
            if self.forms and tag in ("input", "select", "textarea") and ("type", "hidden") not in attrs:
                self.forms[-1][2] += 1
            if tag != "input":
                self.silent.append(tag)
        elif tag == "a":
            self.links += 1
        elif tag in BLOCK_TAGS:
            self.end_block()
            if tag == "body":
                self.silent.clear()
            elif "select" in self.silent and tag not in ("hr", "option"):
                del self.silent[self.silent.index("select") :]
            if tag in CONTAINERS:
                inside = any(name in ("article", "main") for name, _ in self.open)
                if tag in ("article", "main"):
                    if tag == "main" or not self.has_article:
                        self.named.clear()  # what holds the article is no surroundings, whatever its name
                        self.forms.clear()
                        self.open = [(name, aside and name not in UNCLOSED_TAGS) for name, aside in self.open]
                    self.has_article |= tag == "article" and not any(aside for _, aside in self.open)
                elif any(ASIDE_NAMES.search(value or "") for key, value in attrs if key in ("class", "id", "role")):
                    self.named.append((len(self.open), len(self.blocks)))
                if tag == "form":
                    self.forms.append([len(self.open), len(self.blocks), 0])
                self.open.append((tag, tag in ASIDE_TAGS or tag == "header" and not inside))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in SILENT_TAGS:
            if tag in self.silent:
                del self.silent[self.silent.index(tag) :]
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCK_TAGS:
            self.end_block()
            names = [name for name, _ in self.open]
            if tag in names:
                self.close_containers(len(names) - 1 - names[::-1].index(tag))

    def handle_data(self, data: str) -> None:
        if self.silent or self.cdata_elem:
            return
        self.parts.append(data)
        if not data.isspace():
            self.breaks = 0
            if self.links:
                self.linked += len(data.strip())


def judge_block(text: str, linked: int) -> str:
    """First pass: verdict on a block by itself."""
    if linked > MAX_LINKS * len(text):
        return BAD
    if len(text) < LONG:
        return OPEN
    words = text.lower().split()
    return GOOD if sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= MIN_STOP_WORDS * len(words) else UNKNOWN


def judge_blocks(blocks: list[tuple[str, int, bool]]) -> list[str]:
    """First pass over a page: long blocks with few stop words are good where they outweigh those with many."""
    verdicts = [judge_block(text, linked) for text, linked, _ in blocks]
    size = {GOOD: 0, UNKNOWN: 0, OPEN: 0, BAD: 0}
    for verdict, (text, _, _) in zip(verdicts, blocks):
        size[verdict] += len(text)
    unlisted = GOOD if size[UNKNOWN] > size[GOOD] else OPEN
    return [unlisted if v == UNKNOWN else v for v in verdicts]


def extract_text(html: str | None) -> str:
    """Main text of a page, one line per block; empty where there is none."""
    parser = BlockParser()
    html = html or ""
    # A tag that the page breaks off within is no text, and the parser would look for its end again and again.
    whole = html.rfind(">") + 1
    broken = re.search("<[a-zA-Z/!?]", html[whole:])
    parser.feed(html[: whole + broken.start()] if broken else html)
    parser.finish()
    verdicts = judge_blocks(parser.blocks)
    decided = [i for i, v in enumerate(verdicts) if v != OPEN]
    kept, after = [], 0
    for i, (text, _, in_article) in enumerate(parser.blocks):
        verdict = verdicts[i]
        if verdict == OPEN:
            while after < len(decided) and decided[after] < i:
                after += 1
            around = [decided[j] for j in (after - 1, after) if 0 <= j < len(decided)]
            near = min((abs(j - i) for j in around), default=0)
            labels = {verdicts[j] for j in around if abs(j - i) == near}
            verdict = GOOD if GOOD in labels or in_article and BAD not in labels else BAD
        if verdict == GOOD:
            kept.append(text)
    return "\n".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` per row of ``pages`` (``page_id, url, html``). Null and empty pages have an empty text."""

    def convert(batch: pa.RecordBatch):
        texts = pa.array([extract_text(html) for html in batch.column("html").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    return map_batches(pages.select("page_id", "url", "html"), convert, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_pages(read_corpus(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
