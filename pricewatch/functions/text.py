"""Column expressions over text: exclusion patterns, JSON encoding, URL encoding, byte lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Constructs whose meaning changes when patterns are joined: groups referred to by number or name.
_GROUPS = r"\\[1-9k]|\(\?<[A-Za-z]"


def exclusion_patterns(keywords: Column | str) -> Column:
    """Regular expressions of which one finds a match exactly when any keyword does.

    Each keyword is an unanchored, case-sensitive Java regular expression. Plain ones are joined
    with ``|``, so that a title is scanned once for all of them; one that names or refers to groups
    stays a pattern of its own. Null keywords are ignored; without keywords nothing is excluded.
    """
    kw = F.col(keywords) if isinstance(keywords, str) else keywords
    present = F.filter(kw, lambda k: k.isNotNull())
    alone = F.filter(present, lambda k: k.rlike(_GROUPS))
    plain = F.transform(F.filter(present, lambda k: ~k.rlike(_GROUPS)), lambda k: F.concat(F.lit("(?:"), k, F.lit(")")))
    return F.when(F.size(plain) > 0, F.concat(F.array(F.array_join(plain, "|")), alone)).otherwise(alone)


def matches_any(text: Column, patterns: Column) -> Column:
    """True when ``text`` contains a match of one of ``patterns``; false for a null text or list."""
    return F.coalesce(F.exists(patterns, lambda p: F.rlike(text, p)), F.lit(False))


def one_json(text: Column | str) -> Column:
    """The VARIANT ``[value]`` of a text that is one JSON value; null when it is invalid or has more behind it.

    The parser stops after the first value, so the text is parsed as a list that must hold one. The
    list is filtered as one item, so that it is parsed once for both its size and itself, and it is
    returned as it is, because taking a value out of it copies that value.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(text) if isinstance(text, str) else text, F.lit("]")))
    return F.get(F.filter(F.array(listed), lambda found: F.size(F.try_variant_get(found, "$", "array<boolean>")) == 1), F.lit(0))


def whole_json(text: Column | str) -> Column:
    """The VARIANT of a text that is one JSON value; null when it is invalid or has more behind it."""
    return F.try_variant_get(one_json(text), "$[0]", "variant")


def accept_repeated_keys(df: DataFrame) -> DataFrame:
    """Let the session's JSON parser keep the last value of a repeated key instead of failing."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def attributes_to_map(attributes: Column | str) -> Column:
    """Fold ``[{id, value_name}]`` into ``map<id, value_name>``.

    When an id repeats, its last occurrence wins (it is the correction); null values are kept
    and entries without an id are skipped. Null input gives null.
    """
    attrs = F.col(attributes) if isinstance(attributes, str) else attributes
    last = F.filter(
        attrs,
        lambda a, i: a["id"].isNotNull() & ~F.exists(
            F.slice(attrs, i + 2, F.greatest(F.size(attrs), F.lit(1))),
            lambda b: b["id"].eqNullSafe(a["id"])),
    )
    return F.map_from_entries(F.transform(last, lambda a: F.struct(a["id"], a["value_name"])))


def json_text(c: Column | str) -> Column:
    """Compact JSON text of a list or map (UTF-8, null values kept); null stays null."""
    return F.to_json(F.col(c) if isinstance(c, str) else c)


def percent_encode(text: Column | str) -> Column:
    """Percent-encode the UTF-8 bytes of ``text``.

    Letters, digits and ``- . _ ~`` stay; every other byte becomes ``%`` and two upper-case hex
    digits, so a space is ``%20``. Built on ``url_encode`` (which writes a space as ``+``, keeps
    ``*`` and encodes ``~``) with those three differences undone; a literal ``+`` or ``%`` in the
    input is already encoded by then, so the replacements cannot touch it.
    """
    t = F.col(text) if isinstance(text, str) else text
    encoded = F.url_encode(t)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def utf8_bytes(c: Column | str) -> Column:
    """Length in UTF-8 bytes, as a warehouse counts varchar sizes."""
    return F.octet_length(F.col(c) if isinstance(c, str) else c)
