"""Column expressions for extracting and parsing URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    translate,
)

from threadmill.functions.text import WHITE_SPACE

FORUM_URL = "https://www.forum.example"

# Matches a lowercase scheme and everything up to the next whitespace, including trailing punctuation.
_LINK_PATTERN = f"https?://[^{WHITE_SPACE}]+"
_HOST_PATTERN = r"\Ahttps?://(?i:www\.)?+([^/?#:]*)"


def extract_first_link(text: Column | str) -> Column:
    """Return the first link in the text, or null if there is none."""
    return regexp_substr(text, lit(_LINK_PATTERN))


def extract_links(text: Column | str) -> Column:
    """Return all links in the text, in order of appearance."""
    return regexp_extract_all(text, lit(_LINK_PATTERN), 0)


def source_link(body: Column | str, posted_link: Column | str) -> Column:
    """Return the first link in the post body, falling back to the posted link."""
    return coalesce(extract_first_link(body), posted_link)


def absolute_link(permalink: Column | str, forum_url: str = FORUM_URL) -> Column:
    return concat(lit(forum_url), permalink)


def extract_host(link: Column | str) -> Column:
    """Return the HTTP(S) host in ASCII lowercase, without port or leading ``www.``, or null if absent."""
    host = nullif(regexp_extract(link, _HOST_PATTERN, 1), lit(""))
    return translate(host, ascii_uppercase, ascii_lowercase)


def is_external_link(link: Column, forum_url: str = FORUM_URL) -> Column:
    """Check whether the link is an HTTP(S) URL outside the forum."""
    is_http_url = link.startswith("http://") | link.startswith("https://")
    return is_http_url & ~link.startswith(f"{forum_url}/")
