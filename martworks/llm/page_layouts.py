"""Labelled pages from which the main-text model learns what common page layouts look like.

Elements marked ``data-main="1"`` hold the article and ``data-main="0"``
something else; what lies inside takes the label of the nearest mark.
"""

from __future__ import annotations

import re
from itertools import cycle, product

_WORDS = "a sentence of the story goes on for a while and says what happened ".split() * 6
#: Texts of articles and of what surrounds them are equally long, in words: length alone tells neither.
_LENGTHS = (4, 9, 30, 2, 14, 60, 6, 22)
_MAIN = ("article", "main", 'div class="content"', 'div class="post entry"', 'section class="story text"', 'div id="article-body"', "div")
_PARTS = (
    "<h1>Title of the story</h1><p>{t}</p><p>{t}{t}</p><h2>{t}</h2><p>{t}<a href='/x'>a source</a> {t}</p><p>{t}</p>",
    "<header><h1>Title</h1></header><p>{t}</p><p>{t}</p><ul><li>{t}</li><li>{t}</li></ul><blockquote><p>{t}</p></blockquote><p>{t}{t}{t}</p>",
    "<h1>Title</h1><p>{t}</p><figure><figcaption>{t}</figcaption></figure><table><tr><td>{t}</td><td>{t}</td></tr></table><pre>{t}</pre><p>{t}</p>",
    "{t}<p>{t}</p><div>{t}{t}</div>",
    "<h1>Only a title</h1>",
)
_LINKS = "<ul>" + "<li><a href='/a'>Name</a></li>" * 5 + "</ul>"
#: What stands around, and at times within, an article.
_AROUND = (
    f"<nav>{_LINKS}</nav>", f"<header class='site-header'><div class='logo'>Name</div><div class='menu'>{_LINKS}</div></header>",
    f"<div class='sidebar widget'><h3>More</h3>{_LINKS}</div>", f"<aside><h3>Related</h3>{_LINKS}<p>{{t}}</p></aside>",
    "<div class='ad'>{t}</div>", "<div class='advert sponsored banner'><p>{t}</p></div>", "<div class='promo ads'>{t}</div>",
    "<div class='cookie notice consent'><p>{t}</p><button>OK</button></div>", "<div role='alert' class='notice popup'>{t}</div>",
    "<form><label>Mail</label><button>Send</button></form>", "<form class='newsletter subscribe'><p>{t}</p></form>",
    "<section class='comments' id='comments'><h3>Comments</h3><div class='comment reply'><p>{t}</p></div><div class='comment'><p>{t} {t}</p></div></section>",
    "<section id='comments'><p>{t}</p></section>", "<div class='comments'><p>{t}</p><div>{t}</div></div>", "<ol class='comment-list'><li><p>{t}</p></li></ol>", "<div class='share social'><a href='/s'>Share</a></div>",
    "<div class='breadcrumb pagination'><a href='/'>Home</a> <a href='/2'>Next</a></div>",
    "<footer>All rights reserved. {t}</footer>", f"<footer class='site-footer'><p>Imprint</p>{_LINKS}</footer>", "<div class='footer copyright'>{t}</div>",
)


def labelled_pages() -> list[str]:
    """Every kind of article in every kind of frame and straight in the page, with changing surroundings."""
    pages = []
    for i, (main, parts) in enumerate(product(_MAIN, _PARTS)):
        around = [re.sub(r"^<(\w+)", r"<\1 data-main='0'", _AROUND[(i * 5 + k) % len(_AROUND)]) for k in range(8)]
        name = main.split()[0]
        body = f"<{main} data-main='1'>{parts}{around[0]}{around[7]}</{name}>"
        framed = f"{around[1]}{around[2]}<div class='page wrapper'>{body}{around[3]}</div>{around[4]}{around[5]}{around[6]}"
        bare = f"{around[1] * (i % 2)}{parts}{around[4] * (i % 3 > 0)}"
        lengths = cycle(_LENGTHS[i % len(_LENGTHS) :] + _LENGTHS[: i % len(_LENGTHS)])
        for page in (f"<body>{framed}</body>", f"<body data-main='1'>{bare}</body>"):
            pages.append(re.sub("{t}", lambda _: " ".join(_WORDS[: next(lengths)]), page))
    return pages
