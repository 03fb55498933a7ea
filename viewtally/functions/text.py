"""Text expressions: HTML entity decoding and display cuts of titles."""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named entities of HTML 5, from the standard library.
_NAMED = {name[:-1]: text for name, text in html5.items() if name.endswith(";")}


def _sql_string(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


# The map as one SQL literal: a single expression instead of hundreds of literals.
_NAMED_SQL = "map(" + ", ".join(f"{_sql_string(k)}, {_sql_string(v)}" for k, v in sorted(_NAMED.items())) + ")"


def _named_map() -> Column:
    return F.expr(_NAMED_SQL)


def _codepoint_char(n: Column) -> Column:
    """The character of a Unicode code point, or NULL when it is not a scalar value."""
    ok = (n > 0) & (n <= 0x10FFFF) & ~((n >= 0xD800) & (n <= 0xDFFF))
    return F.when(ok, F.decode(F.unhex(F.lpad(F.hex(n), 8, "0")), "UTF-32"))


def _decode_piece(p: Column) -> Column:
    """Decode the entity at the start of a piece that followed an '&'."""
    dec = F.regexp_extract(p, r"^#(0*[0-9]{1,7});", 1)
    hexd = F.regexp_extract(p, r"^#[xX](0*[0-9A-Fa-f]{1,6});", 1)
    name = F.regexp_extract(p, r"^([A-Za-z][A-Za-z0-9]*);", 1)
    dec_ch = _codepoint_char(dec.cast("long"))
    hex_ch = _codepoint_char(F.conv(hexd, 16, 10).cast("long"))
    named_ch = F.element_at(_named_map(), name)
    amp = F.concat(F.lit("&"), p)
    return (
        F.when((dec != "") & dec_ch.isNotNull(), F.concat(dec_ch, p.substr(F.length(dec) + 3, F.lit(1 << 30))))
        .when((hexd != "") & hex_ch.isNotNull(), F.concat(hex_ch, p.substr(F.length(hexd) + 4, F.lit(1 << 30))))
        .when((name != "") & named_ch.isNotNull(), F.concat(named_ch, p.substr(F.length(name) + 2, F.lit(1 << 30))))
        .otherwise(amp)
    )


def decode_entities(s: Column) -> Column:
    """Decode named and numeric HTML entities in one pass; other text is unchanged."""
    parts = F.split(s, "&")
    rest = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), _decode_piece)
    return F.when(F.instr(s, "&") == 0, s).otherwise(
        F.concat(parts.getItem(0), F.array_join(rest, "")))


def short_title(title: Column, limit: int = 52, keep: int = 49) -> Column:
    """Titles longer than ``limit`` characters become ``keep`` characters and an ellipsis."""
    return F.when(F.length(title) > limit, F.concat(F.substring(title, 1, keep), F.lit("…"))).otherwise(title)
