"""Column expressions for parsing loosely typed review and business fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

CATEGORY_SEPARATOR = ", "


def split_categories(categories: Column | str = "categories") -> Column:
    """Split a category string into untrimmed names, keeping empty and duplicate entries."""
    return F.split(categories, CATEGORY_SEPARATOR)


def finite_stars(stars_col: str = "stars") -> Column:
    """Return the star rating with NaN and infinite values replaced by null, so it is safe to average."""
    return F.when(F.abs(stars_col) < float("inf"), F.col(stars_col))


def contains_year(year: int, date_col: str = "date") -> Column:
    """Check whether the date string contains ``year``, regardless of format. Null dates evaluate to false."""
    return F.coalesce(F.col(date_col).cast("string").contains(str(year)), F.lit(False))


def is_in_year(df: DataFrame, year: int, date_col: str = "date") -> Column:
    """Build a year predicate: a half-open range for date and timestamp columns, otherwise ``contains_year``.

    The range compares the column directly, so predicate pushdown can skip row groups from other years.
    """
    date_type = df.schema[date_col].dataType
    if not isinstance(date_type, DateType | TimestampType | TimestampNTZType):
        return contains_year(year, date_col)
    start, end = (
        F.expr(f"make_date({bound_year}, 1, 1)").cast(date_type)
        for bound_year in (year, year + 1)
    )
    return F.isnotnull(date_col) & (F.col(date_col) >= start) & (F.col(date_col) < end)


def extract_year_string(date_col: Column | str = "date") -> Column:
    """Extract the first four consecutive digits from the date string, or null if there is no match."""
    return F.regexp_substr(date_col, F.lit("[0-9]{4}"))


def extract_year(date_col: Column | str = "date") -> Column:
    return extract_year_string(date_col).cast("int")


def parse_date_prefix(date_col: Column | str = "date") -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, returning null if it is missing or invalid."""
    return F.regexp_substr(date_col, F.lit("^[0-9]{4}-[0-9]{2}-[0-9]{2}")).try_cast(
        "date"
    )


def parse_date(date_col: str = "date") -> Column:
    """Parse the entire string as a date in year 1 or later, without time zone conversion.

    Supported formats are ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ssZ`` and ``MM/dd/yyyy``.
    Other formats and invalid dates or times return null.
    """
    text = F.col(date_col)
    year_re = "(?!0000)[0-9]{4}"
    time_re = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    is_iso_format = text.rlike(
        rf"\A{year_re}-[0-9]{{2}}-[0-9]{{2}}( {time_re}|T{time_re}Z)?\z"
    )
    is_us_format = text.rlike(rf"\A[0-9]{{2}}/[0-9]{{2}}/{year_re}\z")
    us_as_iso = F.concat_ws(
        "-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2)
    )
    return (
        F.when(is_iso_format, text.substr(1, 10))
        .when(is_us_format, us_as_iso)
        .try_cast("date")
    )


def extract_year_month(date_col: Column | str = "date") -> Column:
    """Extract ``yyyy-MM`` from a string that starts with a valid date, without time zone conversion."""
    return F.when(parse_date_prefix(date_col).isNotNull(), F.substring(date_col, 1, 7))
