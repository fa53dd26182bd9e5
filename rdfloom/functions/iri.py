"""IRI building: template filling, percent-encoding and base resolution."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"

# A term that starts with a scheme (RFC 3986) or is a blank node is absolute.
ABSOLUTE_TERM = r"^([A-Za-z][A-Za-z0-9+.\-]*:|_:)"

_SLOT = re.compile(r"\{([^{}]+)\}")


def percent_encode(c: Column) -> Column:
    """Percent-encode every UTF-8 byte outside ``A-Z a-z 0-9 - . _ ~`` (hex upper case).

    ``url_encode`` is HTML form encoding; three fixes turn it into the
    unreserved-set encoding templates need: a space becomes ``%20`` instead of
    ``+`` (a literal plus is already ``%2B``), ``*`` is encoded, and ``~`` is not.
    """
    e = F.url_encode(c)
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    return F.replace(e, F.lit("%7E"), F.lit("~"))


def template_fields(template: str) -> list[str]:
    """Field names of a ``{field}`` template, in order."""
    return _SLOT.findall(template)


def fill_template(template: str, field: Callable[[str], Column]) -> Column:
    """Fill each ``{name}`` slot with the percent-encoded text of ``field(name)``.

    ``field`` returns NULL for a missing value; any missing slot makes the whole
    term NULL, because ``concat`` propagates NULL.
    """
    parts: list[Column] = []
    pos = 0
    for m in _SLOT.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(percent_encode(field(m.group(1))))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    if not parts:
        return F.lit("")
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def resolve_base(c: Column, base: str | None) -> Column:
    """Put ``base`` in front of a relative term; absolute IRIs, blank nodes and NULL stay."""
    if not base:
        return c
    return F.when(c.rlike(ABSOLUTE_TERM), c).otherwise(F.concat(F.lit(base), c))


def resolve_template(template: str, base: str | None, field: Callable[[str], Column]) -> Column:
    """Fill a template and resolve it against ``base``.

    When the template's fixed prefix already decides whether the result is
    absolute, the check is made once here instead of per row.
    """
    filled = fill_template(template, field)
    head = _SLOT.split(template)[0]
    if re.match(ABSOLUTE_TERM, head):
        return filled
    if head and not re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*$", head) and head != "_":
        # A fixed prefix that can never become "scheme:" or "_:": always relative.
        return F.concat(F.lit(base), filled) if base else filled
    return resolve_base(filled, base)
