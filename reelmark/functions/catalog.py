"""Expressions over the text columns of the movie catalog."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmark.kernels.spelling import fold_spelling

# Genre list format: the delimiter regex and the placeholder for movies with no genres.
GENRE_SEPARATOR = r"\|"
NO_GENRES = "(no genres listed)"

# Four digits in parentheses at the end of a title, ignoring trailing spaces.
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\) *\z"


def split_genres(column: str = "genres") -> Column:
    """Split a genre list, dropping the placeholder but keeping duplicate and empty entries."""
    return F.array_remove(F.split(column, GENRE_SEPARATOR), NO_GENRES)


def genre_set(column: str = "genres") -> Column:
    """Return the distinct entries from `split_genres`."""
    return F.array_distinct(split_genres(column))


def normalize_name(column: str) -> Column:
    """Trim, lowercase and NFC-normalize a name."""
    return F.arrow_udf(fold_spelling, "string")(column)


def extract_release_year(column: str = "title") -> Column:
    """The year that ends a title such as ``Velmor, The (1987)``; null if it ends otherwise."""
    return F.regexp_extract(column, RELEASE_YEAR_PATTERN, 1).try_cast("int")


def decade(year: Column) -> Column:
    """Round a year down to the start of its decade."""
    return (F.floor(year / 10) * 10).cast("int")
