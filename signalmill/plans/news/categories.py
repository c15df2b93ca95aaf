"""Derive article categories from URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.urls import host, path_segments

OTHER = "other"

# Sites whose paths begin with the category, and sites whose paths begin with /sections/<category>.
FIRST_SEGMENT_SITES = ("velquill.example", "korvane.example")
SECTION_SITES = ("nalwave.example",)

# Path segments that map to a category on any site, in order of precedence.
CATEGORY_SEGMENTS = {
    "technology": "technology",
    "tech": "technology",
    "science": "science",
    "business": "business",
    "sports": "sports",
    "politics": "politics",
    "world": "world",
    "health": "health",
    "entertainment": "entertainment",
}

# Each site's primary category, used as a fallback.
SITE_CATEGORIES = {"korvane.example": "business", "nalwave.example": "world"}


def parse_url_category(url: Column) -> Column:
    """Parse the category from the URL path of a known site, defaulting to 'other'."""
    first, second = (F.get(path_segments(url), index) for index in (0, 1))
    return F.coalesce(
        *(
            F.when(host(url).contains(site), F.lower(first))
            for site in FIRST_SEGMENT_SITES
        ),
        *(
            F.when(host(url).contains(site) & (first == "sections"), F.lower(second))
            for site in SECTION_SITES
        ),
        F.lit(OTHER),
    )


def infer_category(url: Column) -> Column:
    """Infer the category from known path segments, then from the site. Return null if neither matches."""
    patterns = {
        f"/{segment}/": category for segment, category in CATEGORY_SEGMENTS.items()
    } | SITE_CATEGORIES
    return F.coalesce(
        *(
            F.when(F.lower(url).contains(pattern), category)
            for pattern, category in patterns.items()
        )
    )


def address_categories(articles: DataFrame) -> DataFrame:
    """Return the parsed and inferred URL categories for each article."""
    url = F.col("url")
    return articles.select(
        "article_id",
        parse_url_category(url).alias("url_category"),
        infer_category(url).alias("inferred_category"),
    )
