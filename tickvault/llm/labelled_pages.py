"""Small labelled web pages from which the content model learns.

All pages are invented.  An element marked ``keep`` is main text with all it
holds, except what is marked ``drop`` inside.  {s} stands for a few words, {p} for
a paragraph.
"""

_SHORT = "Seven quiet rivers"
_PARAGRAPH = (
    "The old ferry leaves the harbour at dawn, and most of the people on board know each other well. "
    "They talk about the weather, the price of fish and the new bridge, which nobody has seen yet."
)

_PAGES = [
    """<body><header class="site-header"><a href="/">{s}</a><nav class="main-nav"><ul><li><a href="/a">{s}</a></li>
    <li><a href="/b">{s}</a></li></ul></nav></header><main keep><h1>{s}</h1><p>{p}</p><p>{p}</p><h2>{s}</h2><p>{p}</p>
    </main><aside class="sidebar"><h3>{s}</h3><p>{p}</p><ul><li><a href="/c">{s}</a></li></ul></aside>
    <footer><p>{s}</p><p>{p}</p></footer></body>""",
    """<body><nav><ul><li><a href="/a">{s}</a></li><li><a href="/b">{s}</a></li><li><a href="/c">{s}</a></li></ul></nav>
    <div class="ad">{p}</div><article keep><h1>{s}</h1><p>{p}</p><p>{s}</p><p>{p}</p><p>{s}</p></article>
    <footer>{s}</footer></body>""",
    """<body><div id="top-menu" class="menu navbar"><a href="/a">{s}</a> <a href="/b">{s}</a></div>
    <div class="cookie-notice banner"><p>{p}</p><button>{s}</button></div><div id="wrapper" class="container">
    <div id="content" class="post entry" keep><h1>{s}</h1><p>{p}</p><blockquote><p>{p}</p></blockquote>
    <ul><li>{s}</li><li>{p}</li></ul><div class="advert promo" drop><p>{p}</p></div><p>{p}</p></div>
    <div id="comments" class="comments"><h3>{s}</h3><div class="comment"><p>{p}</p></div><div class="comment"><p>{p}</p></div>
    </div></div><div id="footer" class="footer">{s}</div></body>""",
    """<body><div class="header"><h2>{s}</h2></div><div class="page"><div class="article-body text" keep><h1>{s}</h1>
    <p>{p}</p><table><tr><th>{s}</th><td>{s}</td></tr><tr><th>{s}</th><td>{s}</td></tr></table><pre>{p}</pre><p>{s}</p>
    <section><h2>{s}</h2><p>{p}</p></section></div><div class="related links"><a href="/a">{s}</a><a href="/b">{s}</a>
    </div><form class="newsletter subscribe"><label>{s}</label><p>{p}</p><input></form></div>
    <div class="copyright legal"><p>{p}</p></div></body>""",
    """<body><div class="breadcrumb"><a href="/a">{s}</a></div><section class="story" keep><header><h1>{s}</h1><p>{s}</p>
    </header><div><p>{p}</p><p>{p}</p></div><figure><figcaption>{s}</figcaption></figure><div class="share social" drop>
    <a href="/x">{s}</a></div><p>{p}</p><aside class="related" drop><p>{p}</p></aside></section>
    <section id="reader-comments" class="discussion responses"><ol><li><p>{p}</p></li><li><p>{p}</p></li></ol><form><p>{s}</p>
    <textarea></textarea></form></section><div class="sponsored ads"><p>{p}</p></div></body>""",
    """<body><div role="alert" class="notice consent gdpr"><p>{p}</p></div><div role="navigation"><ul><li><a href="/a">{s}</a>
    </li></ul></div><div role="main" keep><h1>{s}</h1><div><p>{p}</p><div><p>{p}</p></div></div><dl><dt>{s}</dt><dd>{p}</dd>
    </dl></div><div role="complementary" class="widget"><p>{p}</p></div><div role="contentinfo"><p>{s}</p></div></body>""",
    """<body><article keep><h1>{s}</h1><p>{s}</p><p>{p}</p><nav class="toc" drop><ul><li><a href="#a">{s}</a></li></ul></nav>
    <p>{p}</p><div class="comments" drop><h3>{s}</h3><p>{p}</p><p>{p}</p></div><footer drop><p>{s}</p></footer></article>
    <div class="popup modal"><p>{p}</p></div><div class="ad banner"><p>{p}</p></div></body>""",
    """<body><header><h1>{s}</h1><p>{s}</p></header><article keep><h2>{s}</h2><p>{p}</p></article><footer><p>{s}</p></footer>
    </body>""",
    """<body><header class="masthead"><div class="logo"><h1>{s}</h1></div></header><div class="post" keep><p>{p}</p><p>{s}</p>
    </div><div class="sidebar"><h2>{s}</h2><p>{p}</p></div></body>""",
    """<body><header id="banner"><h1>{s}</h1></header><main keep><h1>{s}</h1><p>{p}</p></main></body>""",
    """<body><p keep>{p}</p><p keep>{p}</p><p keep>{s}</p></body>""",
    """<body><article keep><h1>{s}</h1><p>{s}</p><div class="ad" drop>{s}</div><p>{s}</p><aside drop><p>{s}</p></aside><p>{p}</p>
    <div class="comment" drop>{s}</div><div class="comment" drop>{s}</div></article></body>""",
    """<body><article keep><div class="share" drop>{s}</div><h1>{s}</h1><form drop><p>{s}</p></form><p>{p}</p><div class="ad" drop>{p}
    </div><p>{s}</p><section class="comments" drop><p>{s}</p><p>{p}</p></section><footer drop>{s}</footer></article></body>""",
    """<article keep><p>{s}</p><div class="notice" drop>{s}</div><p>{s}</p><nav drop><a href="/a">{s}</a></nav><div class="ad" drop>{s}
    </div><aside class="sidebar" drop><p>{s}</p></aside><div class="comments" drop><p>{s}</p></div></article>""",
    """<p keep>{s}</p><p keep>{s}</p>""",
    """<p keep>{s}</p>""",
    """<article keep><h1>{s}</h1><p>{s}</p><p>{p}</p></article>""",
    """<article keep><h1>{s}</h1><p>{s}</p><div class="ad" drop>{s}</div><p>{s}</p><aside drop><p>{s}</p></aside></article>""",
    """<nav><a href="/a">{s}</a></nav><article keep><p>{s}</p><p>{s}</p></article><footer>{s}</footer>""",
    """<body><h1 keep>{s}</h1><div keep><p>{p}</p><p>{p}</p></div><div><a href="/a">{s}</a><a href="/b">{s}</a></div></body>""",
]

LABELLED_PAGES = [page.replace("{s}", _SHORT).replace("{p}", _PARAGRAPH) for page in _PAGES]
