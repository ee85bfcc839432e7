"""Finds and masks personal data with Spark's own functions.

Regular expressions propose spans, checksums (Luhn for cards, mod 97 for bank accounts)
confirm them, and words nearby raise or lower their score.

The patterns use possessive quantifiers, and start only where a run of characters starts
or the last match ended, so a very long run is read once.  What they match is the same.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a span in which words count as near it.
NEARBY = 40


class Kind(NamedTuple):
    pattern: str
    score: float  # of a confirmed span with no telling word nearby
    words: str  # they raise the score when they stand before the span
    always: bool  # whether the span stays whatever its score


KINDS = {
    "email": Kind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8, "mail|contact|write to|courriel|correo", True,
    ),
    "ip": Kind(
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "address|host|server|login|\\bip\\b", True
    ),
    # Fewer than 13 digits in all never pass, so they need not match.
    "card": Kind(r"[0-9](?:[\x20-]?+[0-9]){12,}+", 0.8, "card|visa|credit|debit|payment|karte|carte|tarjeta", True),
    "phone": Kind(r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|call|mobile|\\btel|fax|telefon", True),
    "iban": Kind(
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        0.9, "iban|account|bank|konto|compte|cuenta", False,
    ),
    "ssn": Kind(
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        0.3, "\\bssn\\b|social security|taxpayer", False,
    ),
}

#: The score from which a span of a kind without ``always`` counts.
LEAST_SCORE = 0.5
_RAISE = 0.2
#: Words that speak against personal data, such as a version number that looks like an address.
_AGAINST = "version|release|example|isbn|order no|invoice"

#: Items whose values are added up in one go.
_GROUP = 256
#: Code points of a text that are cut from at once.
_BLOCK = 1024
_SPANS = "array<struct<kind:string,start:int,stop:int,score:double>>"


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an account number without spaces (A-Z, 0-9) has the remainder 1, letters
    counting from 10 and the first four characters last."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def _confirmed(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        small = F.forall(F.split(found, "[.]"), lambda p: F.coalesce(p.try_cast("decimal(38,0)") <= 255, F.lit(False)))
        return small
    if kind == "card":
        return F.length(digits).between(13, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return passes_mod97(F.replace(found, F.lit(" "), F.lit("")))
    return F.lit(True)


def _running(items: str, value, combine) -> Column:
    """For each item of an array column, the values up to it combined, from 0 on.

    Spark copies what an aggregate has gathered at every step, so long arrays are walked in
    groups; otherwise the time would grow with the square of their length.
    """
    last = lambda a: F.get(a, F.size(a) - 1)
    groups = F.transform(
        F.sequence(F.lit(0), F.floor(F.size(items) / _GROUP).cast("int")),
        lambda g: F.aggregate(
            F.slice(items, g * _GROUP + 1, F.lit(_GROUP)),
            F.array().cast("array<int>"),
            lambda a, x: F.array_append(a, combine(F.coalesce(last(a), F.lit(0)), value(x))),
        ),
    )
    before = F.aggregate(groups, F.array(F.lit(0)), lambda a, g: F.array_append(a, combine(last(a), last(g))))
    return F.flatten(
        F.zip_with(groups, F.slice(before, F.lit(1), F.size(groups)), lambda g, b: F.transform(g, lambda x: combine(x, b)))
    )


def _pairs_of(kind: str, text: Column) -> Column:
    """All matches of a kind's pattern, each with the text between it and the one before."""
    found = F.col(f"_found_{kind}")
    between = F.slice(F.split(text, KINDS[kind].pattern, -1), F.lit(1), F.size(found))
    return F.when(
        F.size(found) > 0, F.zip_with(between, found, lambda b, f: F.struct(b.alias("before"), f.alias("found")))
    )


def _spans_of(kind: str) -> Column:
    """The confirmed spans of a kind."""
    rule, pairs = KINDS[kind], f"_pairs_{kind}"

    def span(p: Column, stop: Column) -> Column:
        near = F.lower(F.right(p["before"], F.lit(NEARBY)))
        raised = F.lit(rule.score) + F.when(near.rlike(rule.words), _RAISE).otherwise(0.0)
        score = F.least(F.lit(1.0), raised - F.when(near.rlike(_AGAINST), _RAISE).otherwise(0.0))
        start = stop - F.length(p["found"])
        found = F.struct(F.lit(kind).alias("kind"), start.alias("start"), stop.alias("stop"), score.alias("score"))
        good = _confirmed(kind, p["found"])
        return F.when(good if rule.always else good & (score >= LEAST_SCORE), found)

    stops = _running(pairs, lambda p: F.length(p["before"]) + F.length(p["found"]), lambda a, b: a + b)
    spans = F.array_compact(F.zip_with(pairs, stops, span))
    return F.when(F.col(pairs).isNotNull(), spans).otherwise(F.array()).cast(_SPANS)


def add_personal_data(docs: DataFrame, text_col: str = "text", into: str = "personal_data") -> DataFrame:
    """``docs`` with an array of spans ``kind, start, stop, score`` of the text (code points
    from 0, the end exclusive), by kind as in ``KINDS`` and then by start.

    Null reads as empty.  Spans of one kind never overlap; those of different kinds may.
    A column that has the name ``into`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The matches come first: most texts have none, and are then not split.
    found = {f"_found_{k}": F.regexp_extract_all(text, F.lit(r.pattern), F.lit(0)) for k, r in KINDS.items()}
    pairs = {f"_pairs_{k}": _pairs_of(k, text) for k in KINDS}
    spans = F.concat(*map(_spans_of, KINDS))
    return docs.withColumns(found).withColumns(pairs).withColumn(into, spans).drop(*found, *pairs)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data in the text replaced by its kind, as in
    ``<EMAIL>``.  Of overlapping spans the whole stretch is replaced, by the first one's
    kind.  A null text stays null."""
    found = add_personal_data(docs, text_col, "_spans")
    fields = ("start", "stop", "kind")
    ordered = F.array_sort(F.transform("_spans", lambda s: F.struct(*(s[f].alias(f) for f in fields))))
    blocks = F.when(F.size("_spans") > 0, F.regexp_extract_all(text_col, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0)))
    reached = F.when(F.size("_spans") > 0, _running("_spans", lambda s: s["stop"], F.greatest))

    def cut(start: Column, stop: Column) -> Column:
        # From the blocks it lies in, since a cut from the text counts from its beginning.
        first, last = (F.floor(x / _BLOCK).cast("int") for x in (start, stop))
        held = F.when(first == last, F.get("_blocks", first)).otherwise(
            F.array_join(F.slice("_blocks", first + 1, last - first + 1), "")
        )
        return F.when(start < stop, F.substring(held, start - first * _BLOCK + 1, stop - start)).otherwise("")

    def piece(s: Column, at: Column) -> Column:
        return F.when(s["start"] >= at, F.concat(cut(at, s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">")))

    before = F.concat(F.array(F.lit(0)), F.slice("_reached", F.lit(1), F.size("_reached") - 1))
    rest = cut(F.array_max("_reached"), F.length(text_col))
    masked = F.concat(F.array_join(F.zip_with("_spans", before, piece), ""), rest)
    return (
        found.withColumn("_spans", ordered)
        .withColumns({"_blocks": blocks, "_reached": reached})
        .withColumn(text_col, F.when(F.size("_spans") > 0, masked).otherwise(F.col(text_col)))
        .drop("_spans", "_blocks", "_reached")
    )
