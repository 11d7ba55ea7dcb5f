"""Lenient HTML parsing and container scoring for main-text extraction."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

# Tag names, ARIA roles and class keywords, grouped by how extraction treats them.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADINGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
        "header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dl figcaption li p pre section table".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies footer masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "a": ("a",),
}

MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+
        (?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
NUMERIC_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Modifier classes, such as "has-sidebar", describe the page rather than identify a part of it.
MODIFIER_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# Element roles. FURNITURE is boilerplate; SUSPECT looks like it but may wrap the whole article.
CONTENT, SUSPECT, HEADER, FURNITURE = range(4)

# Scores decay as they propagate to parents, favouring the innermost container around the text.
PARENT_SHARE = 0.7
TITLE_BONUS = 1.5
TAG_BONUS = {"article": 1.6, "main": 1.2}

# Short text with no sentence-ending punctuation, such as "Menu" or "Page 2 of 3".
LABEL_PATTERN = re.compile(r"[^.!?…。！？؟।]{0,40}")


class PageOutline:
    """A parsed page, stored as parallel element lists (parents before children) and text runs.

    Element 0 is the document root. A generalised path identifies an element by the tags and classes
    leading to it. It omits positions and digits, so it is stable across pages sharing a template.
    """

    def __init__(self, html: str) -> None:
        self._tags = ["body"]
        self._steps = [""]
        self._parents = [0]
        self._roles = [CONTENT]
        self._runs: list[tuple[int, int, str]] = []
        self._read(html)
        self._clear_wrappers()

    def best_path(self) -> str | None:
        """Return the path of the top-scoring container, or None if the page has no content."""
        scores = self._scores()
        if not scores:
            return None
        element = max(scores, key=lambda element: (scores[element], -element))
        segments = []
        while element:
            segments.append(self._steps[element])
            element = self._parents[element]
        return "".join(reversed(segments))

    def text_at(self, path: str) -> str:
        """Return the text of the containers matching ``path``, excluding boilerplate.

        Containers without a class may be unrelated despite sharing a path, so only the top-scoring
        one and those containing prose are included.
        """
        match_lengths = [0]
        for element, parent in self._with_parents():
            segment = self._steps[element]
            offset = match_lengths[parent]
            match_lengths.append(
                offset + len(segment)
                if offset >= 0 and path.startswith(segment, offset)
                else -1
            )
        selected = {
            element
            for element, tag in enumerate(self._tags)
            if match_lengths[element] == len(path) and tag in CONTAINER_TAGS
        }
        if len(selected) > 1 and "." not in self._steps[min(selected)]:
            scores = self._scores()
            best = max(sorted(selected), key=lambda element: scores.get(element, 0))
            selected = {best} | self._with_prose(selected)
        in_selection = [0 in selected]
        for element, parent in self._with_parents():
            in_selection.append(in_selection[parent] or element in selected)

        content_mask = self._shown()
        blocks = defaultdict(list)
        for element, block_id, text in self._runs:
            if in_selection[element] and content_mask[element]:
                blocks[block_id].append(text)
        block_texts = (
            " ".join("".join(map(_decode_entities, runs)).split())
            for runs in blocks.values()
        )
        return "\n\n".join(filter(None, block_texts))

    def _with_parents(self) -> Iterator[tuple[int, int]]:
        return enumerate(self._parents[1:], 1)

    def _with_prose(self, containers: set[int]) -> set[int]:
        """Return the containers with content text other than links or a standalone label."""
        owners, in_prose_tag = [None], [False]
        for element, parent in self._with_parents():
            tag = self._tags[element]
            is_owner = element in containers
            owners.append(
                element if is_owner else None if tag == "a" else owners[parent]
            )
            in_prose_tag.append(
                tag in PROSE_TAGS or in_prose_tag[parent] and not is_owner
            )

        content_mask = self._shown()
        prose_containers = set()
        untagged_runs = defaultdict(list)
        for element, _, text in self._runs:
            if owners[element] is not None and content_mask[element]:
                if not in_prose_tag[element]:
                    untagged_runs[owners[element]].append(_decode_entities(text))
                elif any(map(str.isalnum, _decode_entities(text))):
                    prose_containers.add(owners[element])
        for container, runs in untagged_runs.items():
            text = " ".join("".join(runs).split())
            if any(map(str.isalnum, text)) and not LABEL_PATTERN.fullmatch(text):
                prose_containers.add(container)
        return prose_containers

    def _read(self, html: str) -> None:
        tags = self._tags
        stack = [0]
        open_tags = Counter()
        block_id = 0
        offset = 0

        def close_tag(tag: str) -> None:
            while True:
                closed = tags[stack.pop()]
                open_tags[closed] -= 1
                if closed == tag:
                    return

        for markup in MARKUP_PATTERN.finditer(html):
            if markup.start() > offset:
                self._runs.append((stack[-1], block_id, html[offset : markup.start()]))
            offset = markup.end()
            _, is_end, tag, attributes = markup.groups("")
            tag = tag.lower()
            block_id += tag in BLOCK_TAGS
            if tag == "br":
                self._runs.append((stack[-1], block_id, " "))
            if tag in ("", "html", "head", "body") or tag in VOID_TAGS:
                continue
            if is_end:
                if open_tags[tag] and (
                    tag in BLOCK_TAGS or tags[stack[-1]] not in BLOCK_TAGS
                ):
                    close_tag(tag)
                continue

            if tag in BLOCK_TAGS and open_tags["p"]:
                close_tag("p")
            while tags[stack[-1]] in IMPLIED_END_TAGS.get(tag, ()):
                close_tag(tags[stack[-1]])
            if tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/"):
                segment, role = _classify_element(tag, attributes)
                self._parents.append(stack[-1])
                self._steps.append(segment)
                self._roles.append(role)
                stack.append(len(tags))
                tags.append(tag)
                open_tags[tag] += 1
        self._runs.append((stack[-1], block_id, html[offset:]))

    def _clear_wrappers(self) -> None:
        """Mark SUSPECT elements as content if they hold most of the text and an ``h1`` or ``main``."""
        char_counts = [0] * len(self._tags)
        for element, _, text in self._runs:
            char_counts[element] += len(text.strip())
        total_chars = sum(char_counts)
        has_h1_or_main = [tag in ("h1", "main") for tag in self._tags]
        for element in range(len(char_counts) - 1, 0, -1):
            parent = self._parents[element]
            char_counts[parent] += char_counts[element]
            has_h1_or_main[parent] |= has_h1_or_main[element]
            if (
                self._roles[element] == SUSPECT
                and has_h1_or_main[element]
                and 2 * char_counts[element] > total_chars
            ):
                self._roles[element] = CONTENT

    def _shown(self) -> list[bool]:
        """Return a mask of elements outside boilerplate. Article headers keep only their headings."""
        roles, in_article = [CONTENT], [False]
        for element, parent in self._with_parents():
            tag, role = self._tags[element], self._roles[element]
            in_article.append(in_article[parent] or tag in TAG_BONUS)
            if role == SUSPECT or role == HEADER and not in_article[parent]:
                role = FURNITURE
            role = max(role, roles[parent])
            roles.append(CONTENT if role == HEADER and tag in HEADINGS else role)
        return [role == CONTENT for role in roles]

    def _scores(self) -> dict[int, float]:
        """Score containers by content text length, down-weighting link text."""
        content_mask, in_link = self._shown(), [False]
        for element, parent in self._with_parents():
            in_link.append(in_link[parent] or self._tags[element] == "a")
        decayed_scores = [0.0] * len(content_mask)
        for element, _, text in self._runs:
            if content_mask[element]:
                decayed_scores[element] += len(text.strip()) * (
                    0.1 if in_link[element] else 1
                )

        scores, subtree_scores = {}, decayed_scores.copy()
        has_title = [
            is_content and tag == "h1"
            for is_content, tag in zip(content_mask, self._tags)
        ]
        for element in range(len(content_mask) - 1, -1, -1):
            tag, parent = self._tags[element], self._parents[element]
            is_container = tag in CONTAINER_TAGS
            if is_container and subtree_scores[element]:
                score = (
                    subtree_scores[element] * TAG_BONUS[tag]
                    if tag in TAG_BONUS
                    else decayed_scores[element]
                )
                scores[element] = score * (
                    TITLE_BONUS if element and has_title[element] else 1
                )
            decayed_scores[parent] += decayed_scores[element] * (
                PARENT_SHARE if is_container else 1
            )
            subtree_scores[parent] += subtree_scores[element]
            has_title[parent] |= has_title[element]
        return scores


def _decode_entities(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight digits, which is already out of range, because
    ``unescape`` fails on thousands of digits.
    """
    return unescape(NUMERIC_REFERENCE_PATTERN.sub(r"&#\1", text))


def _classify_element(tag: str, raw_attributes: str) -> tuple[str, int]:
    """Return an element's generalised path segment (empty for non-containers) and its role."""
    attributes = {
        name: "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
    }
    classes, keywords = [], set()
    if attributes:
        classes = sorted(set(re.sub(r"\d+", "", attributes.get("class", "")).split()))
        # Ignore heading ids, which are often slugs of the heading text, such as "social-history".
        element_id = (
            "" if tag in HEADINGS or tag == "span" else attributes.get("id", "")
        )
        parts = (
            part
            for part in [*classes, element_id]
            if not part.startswith(MODIFIER_CLASS_PREFIXES)
        )
        keywords = set(re.findall("[a-z]+", " ".join(parts)))

    if (
        tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    ):
        role = FURNITURE
    elif tag == "form" or keywords & BOILERPLATE_KEYWORDS:
        role = SUSPECT
    else:
        role = HEADER if tag == "header" or "header" in keywords else CONTENT
    return ("/" + ".".join([tag, *classes]) if tag in CONTAINER_TAGS else ""), role
