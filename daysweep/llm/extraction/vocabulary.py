"""HTML tag sets and attribute keywords used to classify page content."""

# Elements whose content is not markup or is never rendered as text.
NON_CONTENT_TAGS = (
    "iframe",
    "noscript",
    "script",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
)

# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Prose blocks, which can appear in any order and any number of times.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)

TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())

# Layout elements that surround an article, and form controls.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog fieldset footer form header label menu nav select".split()
)

BLOCK_TAGS = (
    PROSE_TAGS
    | TABLE_TAGS
    | BOILERPLATE_TAGS
    | frozenset("address article center details div hgroup main section".split())
)

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "td": {"td", "th"},
    "tfoot": {"td", "th", "tr", "thead", "tbody"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset("""
    ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer discussion disqus foot footer gdpr header login masthead
    menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond responses search share sharing side sidebar signup
    social sponsor sponsored subscribe teaser toolbar topbar widget
    """.split())
