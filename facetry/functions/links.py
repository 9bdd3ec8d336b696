"""Rendering cells as links, following a column's render type.

* ``link``: the cell is the link text; the URL is the template with ``{}``
  replaced by the cell, without escaping.
* ``array-link``: the cell is split on a literal delimiter and each
  non-empty piece becomes a link.
* ``labelled-link``: the cell holds ``label|url``, split at the first ``|``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def link_url(cell: Column, template: str) -> Column:
    """Template with ``{}`` replaced by the cell; null cell gives null.

    ``replace`` substitutes literally, so ``$`` or ``\\`` in a cell pass
    through unchanged (unlike a regex replacement).
    """
    return F.when(cell.isNotNull(), F.replace(F.lit(template), F.lit("{}"), cell))


def link(cell: Column, template: str) -> Column:
    """Struct ``(text, url)`` of a ``link`` cell."""
    return F.struct(cell.alias("text"), link_url(cell, template).alias("url"))


def split_literal(cell: Column, delimiter: str) -> Column:
    """Pieces of a cell split on a literal delimiter, empty pieces dropped."""
    pieces = F.split(cell, re.escape(delimiter))
    return F.filter(pieces, lambda p: p != F.lit(""))


def array_links(cell: Column, delimiter: str, template: str) -> Column:
    """Array of ``(text, url)`` structs, one per non-empty piece."""
    return F.transform(
        split_literal(cell, delimiter),
        lambda p: F.struct(p.alias("text"), F.replace(F.lit(template), F.lit("{}"), p).alias("url")),
    )


def labelled_link_parts(cell: Column) -> Column:
    """Struct ``(text, url)`` of a ``label|url`` cell.

    Split at the first ``|``: the text is what precedes it, the URL all that
    follows, later ``|`` included.  No ``|`` gives the whole cell as text and
    a null URL.
    """
    has_bar = F.instr(cell, "|") > 0
    pos = F.instr(cell, "|")
    text = F.when(has_bar, F.substring(cell, F.lit(1), pos - 1)).otherwise(cell)
    url = F.when(has_bar, F.substring(cell, pos + 1, F.lit(1 << 30)))
    return F.struct(text.alias("text"), url.alias("url"))
