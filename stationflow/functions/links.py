"""Extract ids from the URLs that entities use to reference each other."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, right, substring_index

from stationflow.functions.columns import as_column


def id_from_url(url: Column | str, width: int | None = None) -> Column:
    """Return the text after the URL's last slash, or its last ``width`` characters.

    Use ``width`` for fixed-length county and office ids. Station ids vary in length, so a fixed
    width truncates long ids and includes the preceding slash for short ones.
    """
    url = as_column(url)
    return substring_index(url, "/", -1) if width is None else right(url, lit(width))
