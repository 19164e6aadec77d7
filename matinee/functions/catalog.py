"""Column expressions for parsing movie titles and genres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    left,
    length,
    lit,
    regexp_extract,
    right,
    split,
    when,
)

# Genre vocabulary for the click models. The order determines each genre's index.
STANDARD_GENRES = (
    "Film-Noir",
    "Action",
    "Adventure",
    "Horror",
    "Romance",
    "War",
    "Comedy",
    "Western",
    "Documentary",
    "Sci-Fi",
    "Drama",
    "Thriller",
    "Crime",
    "Fantasy",
    "Animation",
    "IMAX",
    "Mystery",
    "Children",
    "Musical",
)
GENRE_SEPARATOR = "|"
# Fallback for titles without a release year.
DEFAULT_RELEASE_YEAR = 1990

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_YEAR_SUFFIX_LENGTH = len("(1990)")


def split_genres(genres: Column | str = "genres") -> Column:
    """Split a pipe-delimited genre string, preserving case, whitespace, duplicates and empty values."""
    return split(genres, "\\" + GENRE_SEPARATOR)


def standard_genre_index(genre: Column) -> Column:
    """Return the genre's index in ``STANDARD_GENRES``, or -1 if it is null or has no exact match."""
    position = array_position(
        split_genres(lit(GENRE_SEPARATOR.join(STANDARD_GENRES))), genre
    )
    return (coalesce(position, lit(0)) - 1).cast("int")


def release_year(title: Column | str = "title") -> Column:
    """Extract the year from a title such as ``Heat (1995)``, falling back to ``DEFAULT_RELEASE_YEAR``."""
    return coalesce(_parse_year_suffix(_trim(title)), lit(DEFAULT_RELEASE_YEAR))


def clean_title(title: Column | str = "title") -> Column:
    """Trim the title and remove its year suffix, if present."""
    trimmed = _trim(title)
    base_title = left(trimmed, length(trimmed) - _YEAR_SUFFIX_LENGTH)
    return when(_parse_year_suffix(trimmed).isNull(), trimmed).otherwise(
        _trim(base_title)
    )


def _trim(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def _parse_year_suffix(trimmed_title: Column) -> Column:
    suffix = right(trimmed_title, lit(_YEAR_SUFFIX_LENGTH))
    return regexp_extract(suffix, r"(?s)\A.([0-9]{4}).\z", 1).try_cast("int")
