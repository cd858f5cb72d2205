"""Synthetic test pages that render the same article in common site layouts."""

import random

from tests.llm.corpora import generate_text

ARTICLE_LINES = [
    "Tides & tables",
    *(generate_text(random.Random(seed), 45) for seed in range(4)),
    "The end.",
]

_HEADLINE = "<h1>Tides &amp; tables</h1>"
_PARAGRAPHS = [f"<p>{text}</p>" for text in ARTICLE_LINES[1:]]
_START, _REST, _BODY = (
    "".join(part) for part in (_PARAGRAPHS[:2], _PARAGRAPHS[2:], _PARAGRAPHS)
)
_NAV_LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Sport</a></ul>"
_BOILERPLATE_TEXT = generate_text(random.Random(9), 40)
_HEADER = f"<header><a href=/>The Daily</a><nav>{_NAV_LINKS}</nav></header>"
_FOOTER = f"<footer><p>{_BOILERPLATE_TEXT}</p>{_NAV_LINKS}</footer>"
_CARD = f"<article class=card><h3><a href=/n>Another story</a></h3><p>{_BOILERPLATE_TEXT}</p></article>"
_COMMENT = (
    "<li class='comment even'><article class=comment-body><footer>Kim says</footer>"
    f"<div class=comment-content><p>{_BOILERPLATE_TEXT}</p></div></article>"
)
_COLUMNS = "".join(
    f"<div class=css-1><div class=css-2>{paragraph}</div></div>"
    for paragraph in _PARAGRAPHS
)

_CONTENT_LAYOUTS = {
    "blog whose classes list its tags": (
        "<main><article class='post-7 post hentry category-legal tag-social'>"
        f"<header class=entry-header>{_HEADLINE}</header><div class=entry-content>{_BODY}</div>"
        f"</article><div id=comments><ol>{_COMMENT * 9}</ol></div></main>"
    ),
    "classes that say what is absent": (
        f"<div class='content no-sidebar'><div class='post no-ads'>{_HEADLINE}{_BODY}</div></div>"
    ),
    "classes that say what is beside it": (
        f"<div class='page has-comments'><div class=story>{_HEADLINE}{_BODY}</div>"
        f"<div class=comments><p>{_BOILERPLATE_TEXT}</p></div></div>"
    ),
    "wrapper named after both columns": (
        f"<div class=content-sidebar-wrap><main><article>{_HEADLINE}{_BODY}</article></main>"
        f"<aside><p>{_BOILERPLATE_TEXT}</p></aside></div>"
    ),
    "page builder": (
        f"<div class=builder-widget-wrap><div class='widget widget-title'>{_HEADLINE}</div>"
        f"<div class='widget widget-post-content'>{_BODY}</div></div>"
    ),
    "headline in a header of its own": (
        f"<div class=story><div class=story-header>{_HEADLINE}</div>"
        f"<div class=story-body>{_BODY}</div></div>"
    ),
    "headline above the columns": (
        f"<main>{_HEADLINE}<div class=row><div class=col-8>{_BODY}</div>"
        f"<div class='col-4 sidebar'><p>{_BOILERPLATE_TEXT}</p></div></div></main>"
    ),
    "every paragraph wrapped": f"<main>{_HEADLINE}<section>{_COLUMNS}</section></main>",
    "every paragraph wrapped, in plain elements": f"<div>{_HEADLINE}{_COLUMNS}</div>",
    "body cut by an advert": (
        f"<div id=story>{_HEADLINE}<div class=lead>{_START}</div><div class=ad>{_BOILERPLATE_TEXT}</div>"
        f"<div class=more>{_REST}</div></div>"
    ),
    "teasers that are articles too": (
        f"<main><article>{_HEADLINE}{_BODY}</article><section>{_CARD * 8}</section></main>"
    ),
    "custom elements": (
        f"<cookie-notice>{_BOILERPLATE_TEXT}</cookie-notice><app-article>{_HEADLINE}{_START}"
        f"<ad-slot>{_BOILERPLATE_TEXT}</ad-slot>{_REST}</app-article>"
        f"<comment-thread><p>{_BOILERPLATE_TEXT}</p></comment-thread>"
    ),
    "inline elements as boxes": (
        f"<article>{_HEADLINE}{_START}<span class=advert>{_BOILERPLATE_TEXT}</span>{_REST}"
        "<a class=share href=/s>Share this story</a></article>"
    ),
    "regions named by their labels": (
        f"<article>{_HEADLINE}{_START}<div aria-label=Advertisement><p>{_BOILERPLATE_TEXT}</p></div>{_REST}"
        f"<section aria-label='Reader comments'><p>{_BOILERPLATE_TEXT}</p></section></article>"
    ),
    "names written as one word": (
        f"<div id=maincontent>{_HEADLINE}{_START}<div class=adbox>{_BOILERPLATE_TEXT}</div>{_REST}"
        f"<ol class=commentlist><li><p>{_BOILERPLATE_TEXT}</ol></div><div id=cookiebar>{_BOILERPLATE_TEXT}</div>"
    ),
    "dialog and form inside": (
        f"<article>{_HEADLINE}{_START}<div role=dialog><p>{_BOILERPLATE_TEXT}</p></div>{_REST}"
        f"<form><p>{_BOILERPLATE_TEXT}</p><button>Send</button></form></article>"
    ),
    "manual whose ids repeat its headings": (
        f"<div role=main><section id=tides>{_HEADLINE}{_START}"
        f"<section id=how-to-search-the-tables>{_REST}</section></section></div>"
    ),
}
PAGES = {
    name: f"<body>{_HEADER}{content}{_FOOTER}</body>"
    for name, content in _CONTENT_LAYOUTS.items()
}
