"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Each DOM node gets a density score: characters per tag, penalized by link density. The node with the
highest sum of child densities is the top candidate for the main content. The minimum density on its
path to the body is the threshold for including other nodes: similar sibling sections must reach it,
and link lists inside the content are dropped if they fall below it.

Inline elements are merged into the surrounding text run. Nodes identified as boilerplate by tag,
role, class or id count toward densities but are excluded from the output. User comments are also
excluded. They are as dense as article text, so unlabeled ones are detected by their repeated structure.
"""

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.batches import make_text_udf
from starload.llm.expressions import with_struct_fields

# HTML tags, grouped by parsing behavior.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
IMPLICIT_TAGS = frozenset("html head body".split())
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "option": {"option"}, "a": {"a"}}

# Tags and role, class or id keywords that identify boilerplate and content.
BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form menu dialog search button select template svg object audio video canvas".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog dialog form menubar search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
CONTENT_TAGS = frozenset("article main".split())
COMMENT_TAGS = frozenset("article div li section".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Names with these prefixes describe an element's contents or topic, not its role: `has-comments`, `category-social`.
MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Minimum fraction of link characters for a block to count as a link list.
_LINK_DENSITY_THRESHOLD = 0.6
# Fraction of the page's highest density sum that a candidate near the headline needs to be preferred.
_CANDIDATE_SCORE_RATIO = 0.25
# Text runs in an article header: headline, byline and lead.
_HEADLINE_RUNS = 3
# Maximum length of a label such as an author and date. Longer text runs count as prose.
_LABEL_CHARS = 60

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add `text` (the main text of the full `html`) and `n_chars` (its length in code points) to every row.

    Character references are decoded, and whitespace within and between blocks is collapsed to one space.
    Null, empty and boilerplate-only pages yield an empty string. Malformed HTML is parsed best-effort,
    with no nesting limit. Ties in density sum go to the outer or earlier node. Existing columns with
    the same names are overwritten. Does not trigger a shuffle.
    """

    def extract_batch(pages: list[str]) -> tuple[list[str], list[int]]:
        texts = [parse_main_text(page) for page in pages]
        return texts, [len(text) for text in texts]

    return with_struct_fields(
        pages_df,
        make_text_udf(extract_batch, "text string, n_chars long")(F.col("html")),
    )


def parse_main_text(page: str) -> str:
    nodes = _DomTree(page).nodes
    _compute_node_stats(nodes)
    _mark_comments(nodes)
    _compute_densities(nodes)
    path = list(_find_top_candidate(nodes).path())
    threshold = min(node.density for node in path)
    article = _find_article_container(path)
    section_by_parent = {node.parent: node for node in article.path()}
    for node in nodes:
        is_dense = node.density >= threshold
        if node.parent and node.parent.content:
            should_include = (
                is_dense
                or node.link_tags < 2
                or node.link_chars < _LINK_DENSITY_THRESHOLD * node.chars
            )
        else:
            section = section_by_parent.get(node.parent, node)
            should_include = (
                node is article
                or is_dense
                and section is not node
                and node.continues(section)
            )
        node.content = should_include and not node.furniture
    return " ".join(node.text for node in nodes if node.content and node.text)


class _Node:
    """A block element, or a text run between block tags."""

    text = ""
    chars = link_chars = tags = link_tags = runs = 0
    density = density_sum = 0.0
    content = holds_main = holds_headline = holds_prose = False
    first_run = last_run = None

    def __init__(
        self,
        parent: "_Node | None",
        tag: str = "",
        css_class: str = "",
        is_boilerplate: bool = False,
    ):
        self.parent = parent
        self.tag = tag
        self.style = css_class
        self.furniture = is_boilerplate
        self.best: _Node | None = None
        self.headline: _Node | None = self if tag == "h1" else None

    def path(self) -> Iterator["_Node"]:
        node = self
        while node:
            yield node
            node = node.parent

    def is_link(self) -> bool:
        return self.link_chars == self.chars

    def is_signed(self) -> bool:
        """Check for a comment-style byline: a short leading label, with either a link or date in it or a trailing link."""
        label = self.first_run
        if (
            self.runs < 2
            or label.chars > _LABEL_CHARS
            or label.parent.tag in HEADING_TAGS
        ):
            return False
        return (
            label.link_chars > 0
            or any(map(str.isdigit, label.text))
            or self.last_run.is_link()
        )

    def continues(self, section: "_Node") -> bool:
        """Check whether this node continues a sibling section. Generic classless elements also need a comparable density sum."""
        if (
            (self.tag, self.style) != (section.tag, section.style)
            or section.headline
            or section.tag in CONTENT_TAGS
        ):
            return False
        has_semantic_hint = self.style or self.tag == "section"
        return (
            bool(has_semantic_hint)
            or self.runs > 1
            and 2 * self.best.density_sum >= section.best.density_sum
        )


def _find_top_candidate(nodes: list[_Node]) -> _Node:
    """Return the node with the highest density sum.

    Searches near the headline first, since unlabeled comments can outscore the article.
    """
    body = nodes[0]
    min_score = _CANDIDATE_SCORE_RATIO * body.best.density_sum
    headline_path = body.headline.path() if body.headline else ()
    return next(
        (
            node
            for node in headline_path
            if node.runs > 2 and node.best.density_sum >= min_score
        ),
        body,
    ).best


def _find_article_container(path: list[_Node]) -> _Node:
    """Return the top candidate's enclosing article, else an ancestor adding little but the headline, else the candidate."""
    candidate = path[0]
    articles = [node for node in path if node.tag == "article"]
    headline_containers = [
        node
        for node in path[:-1]
        if node.headline and node.runs <= candidate.runs + _HEADLINE_RUNS
    ]
    # A headline and lead can outscore a short article body in the next element.
    is_header = candidate.headline and candidate.runs <= _HEADLINE_RUNS
    outer_containers = [
        node
        for node in headline_containers[1:2]
        if is_header and node.last_run is not candidate.last_run
    ]
    return next(
        iter(
            articles
            or [node for node in outer_containers if node.last_run.holds_prose]
            or headline_containers
        ),
        candidate,
    )


class _DomTree:
    """Parses a page into `nodes` in document order, inferring omitted end tags. The first node is the body."""

    def __init__(self, page: str):
        self.nodes = [_Node(None)]
        self._open = [("body", self.nodes[0])]
        self._depth = Counter()
        self._run = []
        self._link_chars = 0
        self._links = 0
        pos = 0
        while match := _MARKUP.search(page, pos):
            if match.start() > pos:
                self._text(page[pos : match.start()])
            pos = match.end()
            is_closing, tag, raw_attrs = match.groups()
            if not tag or (tag := tag.lower()) in IMPLICIT_TAGS:
                continue
            if is_closing:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS:
                end_match = _RAW_TEXT_END[tag].search(page, pos)
                pos = end_match.end() if end_match else len(page)
            else:
                self._start(tag, raw_attrs)
        self._text(page[pos:])
        self._end_run()

    def _text(self, raw: str) -> None:
        text = html.unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
        self._run.append(text)
        if self._depth.get("a"):
            self._link_chars += len(text.strip())

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in VOID_TAGS or tag == "svg" and raw_attrs.endswith("/"):
            self._run.append("" if tag in INLINE_TAGS else " ")
            return
        if tag not in INLINE_TAGS and tag not in ("button", "select", "svg"):
            self._end("p")
        while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1][0], ()):
            self._end(self._open[-1][0])
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        node = self._open[-1][1]
        is_boilerplate = self._is_furniture(tag, attrs)
        if is_boilerplate or tag not in INLINE_TAGS:
            self._end_run()
            node = _Node(node, tag, attrs.get("class", ""), is_boilerplate)
            node.holds_main, node.holds_headline = tag == "main", tag == "h1"
            self.nodes.append(node)
        self._links += tag == "a"
        self._open.append((tag, node))
        self._depth[tag] += 1

    def _end(self, tag: str) -> None:
        if not self._depth.get(tag):
            return
        if tag in INLINE_TAGS and self._open[-1][0] not in INLINE_TAGS:
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][1] is not self._open[-2][1]:
                self._end_run()
            closed_tag, _ = self._open.pop()
            self._depth[closed_tag] -= 1

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            text_node = _Node(self._open[-1][1])
            text_node.text, text_node.chars, text_node.link_chars = (
                text,
                len(text),
                min(self._link_chars, len(text)),
            )
            text_node.tags, text_node.link_tags, text_node.runs = (
                self._links,
                self._links,
                1,
            )
            self.nodes.append(text_node)
        self._run, self._link_chars, self._links = [], 0, 0

    def _is_furniture(self, tag: str, attrs: dict[str, str]) -> bool:
        markers = {tag} & BOILERPLATE_TAGS
        if attrs:
            if "hidden" in attrs or _INVISIBLE.search(attrs.get("style", "")):
                return True
            if (
                attrs.get("aria-hidden") == "true"
                or attrs.get("role") in BOILERPLATE_ROLES
            ):
                return True
            if tag not in INLINE_TAGS:
                markers |= _match_boilerplate_words(
                    " ".join(attrs.get(name, "") for name in ("role", "class", "id"))
                )
        if markers == {"header"}:
            return not any(self._depth[content_tag] for content_tag in CONTENT_TAGS)
        return bool(markers)


@lru_cache(1024)
def _match_boilerplate_words(names: str) -> frozenset[str]:
    """Return the boilerplate keywords in `names`, in any naming style: `side-bar`, `commentList`, `AD_SLOT`."""
    candidates = []
    for name in names.split():
        words = [word.lower() for word in _WORD.findall(name)]
        if words and words[0] not in MODIFIER_WORDS:
            candidates += [*words, *map("".join, pairwise(words))]
    return BOILERPLATE_WORDS.intersection(candidates)


def _compute_node_stats(nodes: list[_Node]) -> None:
    """Aggregate character and tag counts bottom-up, then propagate non-boilerplate text runs, prose and headlines."""
    body = nodes[0]
    for node in nodes[:0:-1]:
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + (not node.text)
        parent.link_tags += node.link_tags
        parent.holds_main |= node.holds_main
        parent.holds_headline |= node.holds_headline
    for node in nodes[:0:-1]:
        # A page-level wrapper can look like boilerplate: it may be a form, or be named after a sidebar it contains.
        if (
            node.holds_main
            or node.holds_headline
            and node.runs > _HEADLINE_RUNS
            and _has_majority_of_text(node, body)
        ):
            node.furniture = False
        if node.furniture or not node.runs:
            continue
        parent = node.parent
        if node.text:
            node.first_run = node.last_run = node
            node.holds_prose = (
                node.chars - node.link_chars > _LABEL_CHARS
                and parent.tag not in HEADING_TAGS
            )
        parent.runs += node.runs
        parent.holds_prose |= node.holds_prose
        parent.first_run, parent.last_run = (
            node.first_run,
            parent.last_run or node.last_run,
        )
        # Treat a link-only headline as the site name if another headline follows.
        if node.headline and not (node.headline.is_link() and parent.headline):
            parent.headline = node.headline


def _mark_comments(nodes: list[_Node]) -> None:
    """Mark comment-like siblings after the article as boilerplate. A single element must end with a link to be marked.

    The article is the headline's enclosing `<article>`, or else the smallest element containing the headline and prose.
    """
    headline_path = list(nodes[0].headline.path()) if nodes[0].headline else []
    articles = [node for node in headline_path if node.tag == "article"] or [
        node for node in headline_path if node.holds_prose
    ]
    if not articles:
        return
    comment_groups = defaultdict(list)
    for node in nodes[nodes.index(articles[0].last_run) :]:
        if (
            node.tag in COMMENT_TAGS
            and not (node.holds_main or node.parent.headline)
            and node.is_signed()
        ):
            comment_groups[
                node.parent,
                node.tag,
                node.first_run.parent.tag,
                node.last_run.is_link(),
            ].append(node)
    for comments in comment_groups.values():
        if (
            len(comments) > 1
            or comments[0].last_run.is_link()
            and comments[0].runs <= _HEADLINE_RUNS
        ):
            for comment in comments:
                comment.furniture = True


def _compute_densities(nodes: list[_Node]) -> None:
    """Set each node's `density`, `density_sum` and `best` (the node with the highest density sum in its subtree)."""
    page_link_density = nodes[0].link_chars / (nodes[0].chars or 1)
    for node in reversed(nodes):
        node.density = _composite_density(node, page_link_density)
        if node.best is None or node.density_sum >= node.best.density_sum:
            node.best = node
        if (parent := node.parent) and not node.furniture:
            parent.density_sum += node.density
            if parent.best is None or node.best.density_sum >= parent.best.density_sum:
                parent.best = node.best


def _has_majority_of_text(node: _Node, body: _Node) -> bool:
    return 2 * (node.chars - node.link_chars) > body.chars - body.link_chars


def _composite_density(node: _Node, page_link_density: float) -> float:
    """Return characters per tag, scaled by a log factor that is large for plain text and 0 for link-only nodes."""
    chars, tags = node.chars, node.tags or 1
    if node.is_link():
        return 0.0
    link_penalty = (
        chars / (chars - node.link_chars) * node.link_chars + page_link_density * chars
    )
    text_to_link_ratio = chars / (node.link_chars or 1) * tags / (node.link_tags or 1)
    # Adding 1 keeps both logarithms positive for pages without links and for single-character nodes.
    return (
        chars
        / tags
        * math.log(text_to_link_ratio + 1, math.log(link_penalty + 1 + math.e))
    )
