"""URL parsing helpers. Malformed URLs yield empty components instead of raising errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a valid URL. The possessive quantifier prevents a stack overflow on very long hostnames.
URL_PATTERN = (
    r"(?i)\A(?:http|ftp)s?://"
    r"(?:(?:[a-z0-9](?:[a-z0-9-]{0,61}[a-z0-9])?\.(?=[a-z0-9-]))++[a-z0-9-]{2,}\.?"
    r"|localhost"
    r"|\d{1,3}(?:\.\d{1,3}){3})"
    r"(?::\d+)?"
    r"(?:/?|[/?]\S+)\z"
)


def is_valid_url(url: Column) -> Column:
    return url.isNotNull() & url.rlike(URL_PATTERN)


def origin(url: Column) -> Column:
    """Return the scheme, host and port without normalizing them."""
    return F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*", 0)


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1))


def path_segments(url: Column) -> Column:
    """Split the URL path on slashes. An empty path yields a single empty segment."""
    return F.split(
        F.btrim(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit("/")), "/"
    )


def resolve_href(href: Column, page_url: Column) -> Column:
    """Prepend the page's origin to an href that starts with a slash."""
    return F.when(href.startswith("/"), F.concat(origin(page_url), href)).otherwise(
        href
    )
