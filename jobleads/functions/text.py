"""Text cleaning and normalised keys as Spark Column expressions.

All functions take and return ``Column`` objects made of Spark's built-in functions.
"""

from __future__ import annotations

from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobleads import rules

# Markup removed when a text holds both angle brackets: comments, script and
# style elements, declarations, processing instructions and tags.
_MARKUP = (
    # All begin alike, so that other text is passed over quickly.
    r"(?is)<(?:!--.*?-->"
    r"|script\b.*?</script\s*>"
    r"|style\b.*?</style\s*>"
    r"|![^>]*>"
    r"|\?[^>]*>"
    # Possessive repeats: a tag that is never closed costs one pass and no stack.
    r"|/?[a-z][^>\"']*+(?:\"[^\"]*+\"[^>\"']*+|'[^']*+'[^>\"']*+)*+>)"
)
_CDATA = r"(?s)<!\[CDATA\[(.*?)\]\]>"
# Python's notion of whitespace: Unicode White_Space plus the four separators.
_WHITESPACE = r"(?U)[\s\x1c-\x1f]+"
# All of it but the plain space, and some other characters: a class that is quickly tested.
_MAYBE_WHITESPACE = r"[\t-\r\x1c-\x1f\x85\xa0\u1680-\u3000]"


# Entities that HTML also accepts without their semicolon, and numeric ones.
_UNCLOSED = r"&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|" + "|".join(n for n in html5 if not n.endswith(";")) + r")(?![0-9A-Za-z;])"
# Numbers 128 to 159 name Windows-1252 characters, not the control characters they would be.
_CONTROLS = "".join(map(chr, range(0x80, 0xA0)))
_WINDOWS = "".join(bytes([b]).decode("cp1252", "ignore") or chr(b) for b in range(0x80, 0xA0))
# What the names that HTML 5 added or changed stand for.  An ampersand is written as an entity, so that what follows it isn't decoded twice.
_HTML4 = {f"{name};": chr(code) for name, code in name2codepoint.items()}
_ADDED = {f"&{n}": "&amp;" if value == "&" else value for n, value in html5.items() if n.endswith(";") and _HTML4.get(n) != value}


def collapse_whitespace(c: Column) -> Column:
    """Turn every whitespace run into one space and trim the ends."""
    return F.trim(F.regexp_replace(c, _WHITESPACE, " "))


def decode_entities(c: Column) -> Column:
    """Decode HTML entities: all names of HTML 5, and numbers, with or without
    the closing semicolon where HTML allows that.

    The codec shipped with Spark does most of it; it returns text without
    entities as it is and never fails on a non-null string."""
    closed = F.regexp_replace(c, _UNCLOSED, "&$1;")
    table = lambda values: F.split(F.lit("\0".join(values)), "\0")
    added = F.map_from_arrays(table(_ADDED), table(_ADDED.values()))
    named = F.aggregate(
        F.array_distinct(F.regexp_extract_all(closed, F.lit("&[A-Za-z][A-Za-z0-9]*;"), F.lit(0))),
        closed,
        lambda text, name: F.replace(text, name, F.coalesce(added[name], name)),
    )
    decoded = F.call_function(
        "try_reflect", F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), named
    )
    return F.when(F.contains(c, F.lit("&")), F.translate(decoded, _CONTROLS, _WINDOWS)).otherwise(c)


def strip_markup(c: Column) -> Column:
    """Replace markup by spaces, keeping CDATA text."""
    unwrapped = F.regexp_replace(c, _CDATA, " $1 ")
    return F.regexp_replace(unwrapped, _MARKUP, " ")


def clean_text(c: Column) -> Column:
    """Null gives ''; markup and entities are handled only when the text holds
    both '<' and '>'; whitespace runs become one space; ends are trimmed."""
    has_markup = F.contains(c, F.lit("<")) & F.contains(c, F.lit(">"))
    marked = collapse_whitespace(decode_entities(strip_markup(c)))
    return (
        F.when(c.isNull(), F.lit(""))
        .when(has_markup, marked)
        .when(F.contains(c, F.lit("  ")) | c.rlike(_MAYBE_WHITESPACE), collapse_whitespace(c))
        .otherwise(F.trim(c))
    )


def match_text(c: Column, budget: int | None = None) -> Column:
    """Lower-cased cleaned text; an optional budget cuts the raw text first."""
    if budget is None:
        return F.lower(clean_text(c))
    return F.lower(clean_text(F.substring(c, 1, budget)))


def match_prefix(raw: Column, matched_full: Column, budget: int) -> Column:
    """``match_text(raw, budget)`` reusing ``match_text(raw)`` when the raw text
    fits in the budget (the common case)."""
    return F.when(F.length(raw) <= budget, matched_full).otherwise(match_text(raw, budget))


def _word_alternation(words) -> str:
    return "(?U)\\b(?:" + "|".join(words) + ")\\b"


def company_key(company: Column) -> Column:
    """Lower-cased cleaned company with legal-form words removed and runs
    outside a-z0-9 turned into one space."""
    s = F.regexp_replace(match_text(company), _word_alternation(rules.COMPANY_KEY_STOPWORDS), "")
    return F.trim(F.regexp_replace(s, "[^a-z0-9]+", " "))


def title_key(title: Column) -> Column:
    """Lower-cased cleaned title with level and remote words removed."""
    s = F.regexp_replace(match_text(title), _word_alternation(rules.TITLE_KEY_STOPWORDS), "")
    return F.trim(F.regexp_replace(s, "[^a-z0-9]+", " "))


# Schemes whose last path segment may carry ';params'.
_PARAM_SCHEMES = (
    "", "ftp", "hdl", "prospero", "http", "imap", "https", "shttp", "rtsp", "rtsps",
    "rtspu", "sip", "sips", "mms", "sftp", "tel",
)


def url_key(url: Column) -> Column:
    """``scheme://authority/path`` lower-cased, without query, fragment,
    last-segment params or trailing slashes."""
    u = F.coalesce(url, F.lit(""))
    scheme_re = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
    scheme = F.regexp_extract(u, scheme_re, 1)
    rest = F.when(scheme == "", u).otherwise(F.substring(u, F.length(scheme) + 2, 1 << 30))
    has_netloc = F.startswith(rest, F.lit("//"))
    netloc = F.when(has_netloc, F.regexp_extract(rest, r"^//([^/?#]*)", 1)).otherwise(F.lit(""))
    after = F.when(has_netloc, F.regexp_replace(rest, r"^//[^/?#]*", "")).otherwise(rest)
    path = F.regexp_extract(after, r"^([^?#]*)", 1)
    path = F.when(F.lower(scheme).isin(*_PARAM_SCHEMES), F.regexp_replace(path, r";[^/]*$", "")).otherwise(path)
    joined = F.concat(F.lower(scheme), F.lit("://"), netloc, path)
    return F.lower(F.regexp_replace(joined, r"/+$", ""))


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL: the authority without user info and port.
    A value without '//' is read from its first segment."""
    u = F.coalesce(url, F.lit(""))
    no_scheme = F.regexp_replace(u, r"^(?:[A-Za-z0-9+.\-]+:)?//", "")
    authority = F.regexp_extract(no_scheme, r"^([^/?#]*)", 1)
    host = F.regexp_replace(authority, r"^.*@", "")
    host = F.regexp_replace(host, r":[0-9]*$", "")
    host = F.regexp_replace(host, r"\.+$", "")
    return F.lower(F.trim(host))
