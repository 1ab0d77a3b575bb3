"""Expressions for building title page URLs and extracting poster URLs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_substr,
)

# Placeholder the web application expects when a poster URL is missing.
UNKNOWN_POSTER = "Unknown"


@dataclass(frozen=True)
class MovieSite:
    """External site that hosts a title page for every movie.

    Attributes:
        page_prefix: URL prefix of a title page, followed by the movie's ``imdbid`` and a slash.
        poster_pattern: Java regular expression whose full match is a poster URL.
    """

    page_prefix: str = "https://titles.example/title/tt"
    poster_pattern: str = r"https://img\.media\.example/images/M[a-zA-Z0-9:/'@._,-]+"

    def page_url(self) -> Column:
        """Build the title page URL from ``imdbid``."""
        return concat(lit(self.page_prefix), "imdbid", lit("/"))

    def first_poster(self) -> Column:
        """Extract the first poster URL from ``html``; null if there is no match."""
        return regexp_substr("html", lit(self.poster_pattern))

    def all_posters(self) -> Column:
        """Extract all poster URLs from ``html`` in document order; null if ``html`` is null."""
        return regexp_extract_all("html", lit(self.poster_pattern), 0)


DEFAULT_SITE = MovieSite()


def poster_or_unknown(poster_url: Column) -> Column:
    """Return the poster URL, or the placeholder if it is null."""
    return coalesce(poster_url, lit(UNKNOWN_POSTER))
