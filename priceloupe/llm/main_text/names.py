"""Infer an element's purpose from its class names, id, role and labels."""

import re
from collections.abc import Mapping

# Common keywords in class names, ids, roles and labels, grouped by the region they indicate.
NAME_HINTS = {
    "comments": "comment comments reply replies discussion respond responses",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice alert dialog popup modal disclaimer paywall",
    "form": "newsletter subscribe subscription signup login search",
    "teasers": "related recommended share sharing social tags popular trending",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pager pagination toc toolbar",
    "sidebar": "sidebar side aside complementary rail",
    "footer": "footer foot contentinfo copyright legal",
    "widget": "widget",
    "content": "article content entry main post story body text",
    "header": "header masthead banner topbar",
}
PERIPHERAL_HINTS = frozenset(NAME_HINTS) - {"content", "widget"}

_HINT_WORDS = {hint: frozenset(words.split()) for hint, words in NAME_HINTS.items()}
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Names like "no-sidebar", "tag-social" and "comments-open" describe a state or topic, not a region.
_QUALIFIED_NAME_PATTERN = re.compile(
    r"(?:category|has|no|non|tag|with|without) .+|.+ (?:closed|disabled|enabled|free|open)"
)
# Names like "adbox" and "mainmenu" combine a keyword with a generic layout prefix or suffix.
_COMPOUND_NAME_PATTERN = re.compile(
    r"(?:bottom|left|main|page|right|site|sub|top|user)?(.+?)"
    r"(?:area|banner|bar|block|box|container|links|list|section|slot|unit|wrap|wrapper)?"
)
# A longer id or label usually repeats a heading.
_MAX_LABEL_WORDS = 3


def element_names(tag: str, attributes: Mapping[str, str]) -> str:
    """Return an element's names separated by spaces, including the tag for custom elements."""
    names = [
        attributes[key] for key in ("class", "role", "itemprop") if key in attributes
    ]
    labels = (attributes[key] for key in ("id", "aria-label") if key in attributes)
    names += [
        label
        for label in labels
        if len(_WORD_PATTERN.findall(label)) <= _MAX_LABEL_WORDS
    ]
    return " ".join([*names, tag] if "-" in tag else names)


def hint_of(names: str) -> str:
    """Return the first ``NAME_HINTS`` key whose keywords match ``names``, or an empty string."""
    words: set[str] = set()
    for name in names.split():
        parts = [word.lower() for word in _WORD_PATTERN.findall(name)]
        if not _QUALIFIED_NAME_PATTERN.fullmatch(" ".join(parts)):
            words.update(
                parts, (_COMPOUND_NAME_PATTERN.fullmatch(part)[1] for part in parts)
            )
    return next(
        (hint for hint, keywords in _HINT_WORDS.items() if words & keywords), ""
    )
