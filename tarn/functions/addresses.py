"""Lenient, delimiter-based URL parsing.

Spark's ``parse_url`` rejects URLs that browsers and crawlers accept, such as those with an
underscore in the host or a pipe in the query string. Components are not trimmed or decoded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    instr,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from tarn.functions.columns import holds
from tarn.functions.text import ascii_lower

_URL_PATTERN = (
    r"\A(?=[^\x00-\x20\x7f]*+\z)([A-Za-z][A-Za-z0-9+.-]*+)://([^/?#]*+)([^?#]*+)"
)
_PORT_PATTERN = r":([0-9]{1,5})\z"


def with_url_parts(df: DataFrame, url_col: str, *query_params: str) -> DataFrame:
    """Replace ``url_col`` with a ``valid`` flag, the URL components and the given query parameters.

    Missing components are null and empty ones are empty strings. All components are null unless
    the URL has a scheme and a host and contains no spaces or control characters.
    """
    scheme, authority, path = (
        regexp_extract(url_col, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host_port = substring_index(authority, "@", -1)
    host = regexp_replace(host_port, _PORT_PATTERN, "")
    query = _substring_after(substring_index(url_col, "#", 1), "?")
    prefixed_query = concat(lit("&"), query)
    parts = {
        "scheme": ascii_lower(scheme),
        "host": ascii_lower(host),
        "port": regexp_extract(host_port, _PORT_PATTERN, 1).try_cast("int"),
        "path": path,
        "query": query,
        "fragment": _substring_after(col(url_col), "#"),
        **{
            name: substring_index(_substring_after(prefixed_query, f"&{name}="), "&", 1)
            for name in query_params
        },
    }
    return (
        df.withColumn("valid", holds(host != ""))
        .withColumns({name: when(col("valid"), part) for name, part in parts.items()})
        .drop(url_col)
    )


def _substring_after(text: Column, delimiter: str) -> Column:
    """Return the substring after the first ``delimiter``, or null if it is not found."""
    position = instr(text, delimiter)
    return when(position > 0, substr(text, position + len(delimiter)))
