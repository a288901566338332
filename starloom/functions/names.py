"""String expressions for people's names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.dates import ColumnOrName, _col


def full_name(first: ColumnOrName = "first_name", last: ColumnOrName = "last_name") -> Column:
    """First and last name joined by one space.

    A null part is skipped together with its space and two nulls give ''.
    Names are not trimmed, case-folded or normalized: ('A', null) gives 'A',
    ('', 'B') gives ' B'.
    """
    return F.concat_ws(" ", _col(first), _col(last))
