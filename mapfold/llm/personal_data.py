"""Personal data in texts: found by pattern, confirmed by checksum, rated by the words before it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfold.llm.expressions import let, totals_before

#: Characters before a find in which context words count.
CONTEXT_CHARS = 40

#: What a context word adds to a find's score, and what a word for other numbers takes from it.
CONTEXT_WEIGHT = 0.2

OTHER_NUMBERS = r"(?i)\b(order|invoice|version|isbn|sku|serial|ticket|part|bestellung|rechnung|commande|pedido)\b"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_card(found: Column) -> Column:
    return let(_digits(found), lambda d: F.length(d).between(12, 19) & F.call_function("luhn_check", d))


def _is_iban(found: Column) -> Column:
    """The rest modulo 97 is 1 once the first four characters stand last and letters count from A = 10."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    step = lambda rest, c: F.when(c >= 65, rest * 100 + c - 55).otherwise(rest * 10 + c - 48) % 97
    return F.aggregate(F.transform(F.split(moved, "(?!^|$)"), F.ascii), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. Its pattern never looks twice at the same run of characters, however long."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context: str


_PART = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

EMAIL = Kind(
    "email",
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    lambda found: F.lit(True),
    0.8,
    r"(?i)\b(e-?mail|mail|contact|write|kontakt|contacto|correo|courriel)\b",
)
IP = Kind(
    "ip",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    lambda found: found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
    0.5,
    r"(?i)\b(ip|host|server|address|login|from|adresse|direcci[oó]n)\b",
)
CARD = Kind(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    _is_card,
    0.7,
    r"(?i)\b(card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b",
)
PHONE = Kind(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    lambda found: F.length(_digits(found)).between(9, 15),
    0.7,
    r"(?i)\b(phone|tel|call|mobile|cell|fax|telefon|t[eé]l[eé]phone|tel[eé]fono|m[oó]vil)\b",
)
IBAN = Kind(
    "iban",
    r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    _is_iban,
    0.7,
    r"(?i)\b(iban|account|bank|transfer|konto|compte|cuenta)\b",
)

#: In the order in which finds that start together are listed.
KINDS = (EMAIL, IP, CARD, PHONE, IBAN)


def _gaps_and_finds(text: Column, kind: Kind, then: Callable[[Column, Column], Column], nothing: Column) -> Column:
    """``then`` of the texts between the kind's matches and of the matches, which are one fewer."""
    return let(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        lambda finds: F.when(F.size(finds) > 0, let(F.split(text, kind.pattern, -1), lambda gaps: then(gaps, finds))).otherwise(nothing),
    )


SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string,score:double>>"


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    def span(start: Column, gap: Column, found: Column) -> Column:
        before = F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS)
        near = lambda words: before.rlike(words).cast("double") * CONTEXT_WEIGHT
        return F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            (start + F.length(found)).alias("end"),
            F.lit(kind.name).alias("kind"),
            (kind.score + near(kind.context) - near(OTHER_NUMBERS)).alias("score"),
            kind.is_valid(found).alias("valid"),
        )

    def place(gaps: Column, finds: Column) -> Column:
        lengths = F.zip_with(F.slice(gaps, 1, F.size(finds)), finds, lambda g, f: (F.length(g) + F.length(f)).cast("long"))
        spans = let(
            totals_before(lengths),
            lambda starts: F.transform(finds, lambda f, i: span(starts[i] + F.length(gaps[i]), gaps[i], f)),
        )
        keep = lambda s: F.struct(s.start.alias("start"), s["rank"].alias("rank"), s.end.alias("end"), s.kind.alias("kind"), s.score.alias("score"))
        return F.transform(F.filter(spans, lambda s: s.valid), keep).cast(SPANS)

    return _gaps_and_finds(text, kind, place, F.array().cast(SPANS))


def personal_spans(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """Confirmed finds in a text, by start and then kind: ``start, rank, end, kind, score``.

    Places count code points from 0; the end is exclusive. Finds of one kind never
    overlap, those of different kinds may. The score is from 0 to 1. NULL is read
    as an empty text.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans(text, i, kind) for i, kind in enumerate(kinds)]))


def find_personal_data(
    docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, min_score: float = 0.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Personal data of every text: ``id_col, spans`` (see ``personal_spans``), one row for each input row.

    Finds below ``min_score`` are left out. Other columns are not read.
    """
    found = docs.select(F.col(id_col), personal_spans(F.col(text_col), kinds).alias("spans"))
    return found.withColumn("spans", F.filter("spans", lambda s: s.score >= min_score)) if min_score > 0 else found


def redact(text: Column, kinds: tuple[Kind, ...] = (EMAIL, IBAN, CARD, PHONE, IP)) -> Column:
    """The text with each confirmed find replaced by its kind, such as ``<EMAIL>``; NULL stays NULL.

    One kind is replaced after the other, so of finds that overlap at least one is replaced.
    """
    for kind in kinds:
        mark = f"<{kind.name.upper()}>"
        text = let(
            text,
            lambda t: _gaps_and_finds(
                t,
                kind,
                lambda gaps, finds: F.array_join(
                    F.zip_with(gaps, finds, lambda g, f: F.concat(g, F.when(f.isNull(), "").when(kind.is_valid(f), mark).otherwise(f))), ""
                ),
                t,
            ),
        )
    return text
