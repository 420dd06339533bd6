"""Features of each leaf block, derived from its ancestors, its text and its position relative to the content root.

The content root is the element that directly contains the most body text. No feature is a hard rule; the CRF learns
their weights. Each block's features are encoded as an integer bitmask.

In feature names, ``core`` is the content root, ``story`` is the enclosing article container, ``furniture`` is
boilerplate, and ``afterword`` is a post-article section such as comments.
"""

import re
from bisect import bisect
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

from arborline.llm.html_blocks import (
    AD_CLASS_NAMES,
    BLOCK_TAGS,
    HEADING_TAGS,
    Block,
    Element,
)

# Keywords commonly used in class, id and role attributes, by page section.
SECTION_KEYWORDS = {
    "content": "article body content entry main post story text prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar links",
    "header": "header masthead topbar hdr logo brand",
    "footer": "footer foot ftr contentinfo copyright legal colophon",
    "sidebar": "sidebar side aside rail widget complementary related recommended popular trending teaser",
    "notice": "cookie cookies consent gdpr notice alert banner modal popup dialog disclaimer paywall",
    "advert": AD_CLASS_NAMES,
    "form": "newsletter subscribe signup login search",
    "comments": "comment comments cmt reply replies respond responses discussion disqus thread",
    "byline": "byline author meta share sharing social tags",
}
# Words that only describe position or shape. When a keyword is combined with any other word, as in 'legal-history',
# a section or anchor name may describe a topic rather than boilerplate.
LAYOUT_WORDS = """area articles bar block bottom box button buttons col column container desktop div global gpt icons
    inline inner item items left list mobile outer page panel posts primary reader right row secondary section site slot
    sticky stories top unit user wrap wrapper"""
# Patterns that indicate boilerplate in short blocks, in English, German, French and Spanish.
BOILERPLATE_PATTERNS = {
    "legal": "©|copyright|rights reserved|privacy|terms of|impressum|droits réservés|derechos reservados",
    "cookies": "cookie|javascript",
    "appeal": "subscribe|newsletter|sign up|sign in|log in|follow us|share this|share on|read more|abonn|suscr",
    "advert": "advert|sponsor|anzeige|werbung|publicité|publicidad",
    "reply": r"reply|says:|said:|wrote:|posted|\w+ ago\b",
}
# Headings that mark the rest of their container as post-article content.
POST_ARTICLE_RE = re.compile(
    r"\W*(\d+ |readers?'? |leave a |add a |most |see |read )?(comments?|responses|repl(y|ies)|discussion|kommentare"
    r"|commentaires|comentarios|related( \w+)?|popular( \w+)?|also|more stories)[\W\d]*"
)
BOILERPLATE_TAGS = (
    "nav",
    "menu",
    "header",
    "footer",
    "aside",
    "form",
    "dialog",
    "button",
    "select",
    "label",
    "svg",
)
# Tags that format body text rather than define the page layout.
TEXT_TAGS = HEADING_TAGS | {
    "p",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "blockquote",
    "pre",
    "figure",
    "figcaption",
}
LENGTH_THRESHOLDS = (8, 20, 40, 80, 160, 320)
LINK_DENSITY_THRESHOLDS = (0.01, 0.3, 0.6, 0.9)

_ELEMENT_FEATURES = [
    *(f"<{tag}>" for tag in sorted(BLOCK_TAGS)),
    *SECTION_KEYWORDS,
    "hidden",
    "topical",
]
FEATURES = [
    # Ancestors shared with the content root ("shared") are much less informative than the other ancestors ("apart").
    *(f"apart:{feature}" for feature in _ELEMENT_FEATURES),
    *(f"shared:{feature}" for feature in _ELEMENT_FEATURES),
    *(f"length:{bucket}" for bucket in range(len(LENGTH_THRESHOLDS) + 1)),
    *(f"links:{bucket}" for bucket in range(len(LINK_DENSITY_THRESHOLDS) + 1)),
    *(f"wording:{category}" for category in BOILERPLATE_PATTERNS),
    *"sentence afterword furniture before_core in_core after_core core_text core_path in_story headline lead".split(),
    # The same positions, restricted to blocks with no boilerplate ancestor and outside post-article sections.
    *"clear_core clear_story clear_article".split(),
    # Likely boundaries of a run of main text.
    *"beyond_story beyond_article beside_story first_block last_block only_block link_list".split(),
]
FEATURE_BITS = {name: 1 << index for index, name in enumerate(FEATURES)}
FEATURE_BYTES = (len(FEATURES) + 7) // 8

_SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
_KEYWORD_BITS = {
    word: FEATURE_BITS[f"apart:{section}"]
    for section, words in SECTION_KEYWORDS.items()
    for word in words.split()
}
_STRUCTURAL_WORDS = {*_KEYWORD_BITS, *LAYOUT_WORDS.split()}
_CONTENT_MASK = (
    FEATURE_BITS["apart:content"]
    | FEATURE_BITS["apart:<article>"]
    | FEATURE_BITS["apart:<main>"]
)
_BOILERPLATE_FEATURES = {
    *SECTION_KEYWORDS,
    "hidden",
    *(f"<{tag}>" for tag in BOILERPLATE_TAGS),
} - {"content"}
_BOILERPLATE_MASK = sum(
    FEATURE_BITS[f"apart:{feature}"] for feature in _BOILERPLATE_FEATURES
)
_NAME_ATTR_RE = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Modifier classes such as 'has-sidebar' and 'tag-social' describe an element's contents or topic, not its role.
_MODIFIER_CLASS_RE = re.compile(r"(?<![\w-])(?:has|no|with|is|tag|category)-[\w-]+")
_HIDDEN_RE = re.compile(
    r"""(?<![\w-])hidden\b(?<!:hidden)(?<!: hidden)|display\s*:\s*none|aria-hidden=["']?true"""
)
_BOILERPLATE_RE = re.compile(
    "|".join(
        f"(?P<{category}>{pattern})"
        for category, pattern in BOILERPLATE_PATTERNS.items()
    )
)


@dataclass
class _AncestorContext:
    marks: int
    path: int
    n_furniture: int
    # The nearest container of body text: either the element itself or one of its ancestors.
    holder: Element


def _element_features(tag: str, attributes: str) -> tuple[int, str]:
    """Return an element's feature bitmask and its class, id and role names with numeric suffixes removed."""
    bits = FEATURE_BITS.get(f"apart:<{tag}>", 0)
    names = []
    if not attributes:
        return bits, ""
    for attribute, value in _NAME_ATTR_RE.findall(attributes):
        may_be_topic = (
            tag == "section" or attribute.lower() == "id" and tag in BLOCK_TAGS
        )
        for name in _MODIFIER_CLASS_RE.sub("", value).split():
            words = [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
            keyword_bits = sum({_KEYWORD_BITS.get(word, 0) for word in words})
            is_topical = (
                may_be_topic
                and keyword_bits & _BOILERPLATE_MASK
                and not _STRUCTURAL_WORDS.issuperset(words)
            )
            bits |= FEATURE_BITS["apart:topical"] if is_topical else keyword_bits
            names += [] if is_topical else [name]
    bits |= FEATURE_BITS["apart:hidden"] if _HIDDEN_RE.search(attributes) else 0
    # Boilerplate features override content features: the 'body' of a comment, for example, is not content.
    return bits & ~_CONTENT_MASK if bits & _BOILERPLATE_MASK else bits, re.sub(
        r"[-_ ]\d+", "", " ".join(names)
    )


def _build_ancestor_contexts(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, _AncestorContext]:
    cumulative_chars = [0, *accumulate(len(block.text) for block in blocks)]
    cumulative_h1 = [0, *accumulate(block.element.tag == "h1" for block in blocks)]
    contexts = {elements[0]: _AncestorContext(0, 0, 0, elements[0])}
    path_ids = {}
    for element in elements[1:]:
        parent_context = contexts[element.parent]
        start = element.start
        end = element.end
        bits, names = _element_features(element.tag, element.attributes)
        # An element that contains an h1 and most of the text is a page wrapper, regardless of its name.
        if (
            cumulative_h1[end] > cumulative_h1[start]
            and cumulative_chars[end] - cumulative_chars[start]
            > 0.7 * cumulative_chars[-1]
        ):
            bits &= ~_BOILERPLATE_MASK
        path_id = path_ids.setdefault(
            (parent_context.path, element.tag, names), len(path_ids) + 1
        )
        is_container = element.tag not in TEXT_TAGS and (
            end - start > 1 or element.tag in ("article", "main")
        )
        container = (
            element
            if is_container or bits & _BOILERPLATE_MASK
            else parent_context.holder
        )
        contexts[element] = _AncestorContext(
            bits,
            path_id,
            parent_context.n_furniture + bool(bits & _BOILERPLATE_MASK),
            container,
        )
    return contexts


def _text_features(block: Block) -> int:
    bits = FEATURE_BITS["length:0"] << bisect(
        LENGTH_THRESHOLDS, len(block.text)
    ) | FEATURE_BITS["links:0"] << bisect(LINK_DENSITY_THRESHOLDS, block.link_share)
    if len(block.text) < LENGTH_THRESHOLDS[-2] and (
        match := _BOILERPLATE_RE.search(block.text.lower())
    ):
        bits |= FEATURE_BITS[f"wording:{match.lastgroup}"]
    return bits | (FEATURE_BITS["sentence"] if block.text[-1] in ".!?…。" else 0)


def _flag_post_article_blocks(
    blocks: list[Block], contexts: dict[Element, _AncestorContext]
) -> list[bool]:
    flags, end = [], 0
    for index, block in enumerate(blocks):
        if (
            block.element.tag in _SUBHEADING_TAGS
            and len(block.text) < 40
            and POST_ARTICLE_RE.fullmatch(block.text.lower())
        ):
            end = max(end, contexts[block.element].holder.end)
        flags.append(index < end)
    return flags


def _find_content_root(
    blocks: list[Block],
    contexts: dict[Element, _AncestorContext],
    post_article_flags: list[bool],
) -> tuple[Element, int]:
    """Return the content root and the id of the DOM path that accounts for most of its text.

    Text is down-weighted in boilerplate and post-article sections, and up-weighted when it closely follows an ``h1``.
    """
    container_scores = defaultdict(float)
    path_scores = defaultdict(float)
    headline_boost = 0.0
    for block, is_post_article in zip(blocks, post_article_flags, strict=True):
        context = contexts[block.element]
        n_penalties = min(20, context.n_furniture + is_post_article)
        weight = (
            len(block.text)
            * (1.01 - block.link_share)
            * 0.001**n_penalties
            * (1 + headline_boost)
        )
        container_scores[context.holder] += weight * (
            4 if contexts[context.holder].marks & _CONTENT_MASK else 1
        )
        path_scores[context.holder, context.path] += weight
        headline_boost = (
            12.0
            if block.element.tag == "h1"
            else headline_boost * (1 if n_penalties or block.link_share > 0.5 else 0.6)
        )
    h1_containers = {
        contexts[block.element].holder for block in blocks if block.element.tag == "h1"
    }
    content_root = max(
        container_scores,
        key=lambda container: container_scores[container]
        * (1 + (container in h1_containers)),
    )
    return max(
        (path_key for path_key in path_scores if path_key[0] is content_root),
        key=path_scores.get,
    )


def extract_block_features(elements: list[Element], blocks: list[Block]) -> list[int]:
    """Return the feature bitmask of each block in a parsed page."""
    if not blocks:
        return []
    contexts = _build_ancestor_contexts(elements, blocks)
    post_article_flags = _flag_post_article_blocks(blocks, contexts)
    content_root, content_path = _find_content_root(
        blocks, contexts, post_article_flags
    )
    body_start = next(
        i
        for i in range(content_root.start, content_root.end)
        if contexts[blocks[i].element].path == content_path
    )
    headline_index = next(
        (i for i in range(body_start, -1, -1) if blocks[i].element.tag == "h1"), -1
    )

    # The story spans the nearest element at or above the content root that is an <article> or contains the headline.
    unshared_bits = {elements[0]: 0}
    shared_bits = 0
    story_range = range(0)
    element = content_root
    while element.parent:
        unshared_bits[element], shared_bits = 0, shared_bits | contexts[
            element
        ].marks << len(_ELEMENT_FEATURES)
        if not story_range and (
            element.tag == "article" or element.start <= headline_index
        ):
            # An h1 immediately before an article belongs to that article, unless the h1 is inside boilerplate.
            follows_headline = (
                headline_index == element.start - 1 >= 0
                and not contexts[blocks[headline_index].element].n_furniture
            )
            story_range = range(element.start - follows_headline, element.end)
        element = element.parent
    for element in elements[1:]:
        unshared_bits.setdefault(
            element, unshared_bits[element.parent] | contexts[element].marks
        )
    nearby_range = story_range or range(
        (content_root.parent or content_root).start,
        (content_root.parent or content_root).end,
    )
    content_range = story_range or range(content_root.start, content_root.end)
    is_article = bool(shared_bits & FEATURE_BITS["shared:<article>"])
    has_content_keyword = bool(
        contexts[content_root].marks & FEATURE_BITS["apart:content"]
    )

    features = []
    is_link = [
        *(block.link_share > LINK_DENSITY_THRESHOLDS[-2] for block in blocks),
        False,
    ]
    for index, block in enumerate(blocks):
        context = contexts[block.element]
        is_clean = not context.n_furniture and not post_article_flags[index]
        # Blocks with a matching DOM path continue the content if nearby, or anywhere if the root has a content keyword.
        has_matching_path = (
            context.path == content_path
            or contexts[context.holder].path == contexts[content_root].path
        )
        continues_content = has_matching_path and (
            has_content_keyword or index in nearby_range
        )
        is_outside_content = index not in content_range and not continues_content
        features.append(
            _text_features(block)
            | shared_bits
            | unshared_bits[block.element]
            | FEATURE_BITS[
                (
                    "before_core"
                    if index < content_root.start
                    else "in_core" if index < content_root.end else "after_core"
                )
            ]
            | FEATURE_BITS["afterword"] * post_article_flags[index]
            | FEATURE_BITS["furniture"]
            * bool(unshared_bits[block.element] & _BOILERPLATE_MASK)
            | FEATURE_BITS["core_text"] * continues_content
            | FEATURE_BITS["core_path"]
            * (continues_content and context.path == content_path)
            | FEATURE_BITS["in_story"] * (index in story_range)
            | FEATURE_BITS["headline"]
            * (index == headline_index and (index in story_range or is_clean))
            | FEATURE_BITS["lead"]
            * (index in story_range and -1 < headline_index < index < body_start)
            | FEATURE_BITS["clear_core"]
            * (is_clean and content_root.start <= index < content_root.end)
            | FEATURE_BITS["clear_story"] * (is_clean and index in story_range)
            | FEATURE_BITS["clear_article"]
            * (is_clean and index in story_range and is_article)
            | FEATURE_BITS["beyond_story"] * (is_outside_content and bool(story_range))
            | FEATURE_BITS["beyond_article"] * (is_outside_content and is_article)
            | FEATURE_BITS["beside_story"]
            * (
                is_outside_content
                and index in (content_range.start - 1, content_range.stop)
            )
            | FEATURE_BITS["link_list"]
            * (is_link[index] and (is_link[index - 1] or is_link[index + 1]))
            | FEATURE_BITS["first_block"] * (index == 0)
            | FEATURE_BITS["last_block"] * (index == len(blocks) - 1)
            | FEATURE_BITS["only_block"] * (is_clean and len(blocks) == 1)
        )
    return features
