"""Personal data: find it, and the words that give it away.

Direct identifiers (mail and IP addresses, payment cards, phone numbers) are found by
their form.  A text can still disclose a masked identifier through words that keep its
company, such as a nickname that only ever stands beside one mail address.  Those words
are found by information theory over the whole corpus: with p(x) the share of different texts
that hold x, a term t reveals the fraction

    PMI(e; t) / IC(e) = log(p(e, t) / (p(e) p(t))) / -log p(e)

of what entity e tells.  Terms that reveal at least ``disclosure`` of it, and stand with
it in at least ``support`` texts, are spans of kind ``term``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratekit.llm.texts import as_bytes, bounded_blocks, count_terms, free_name, per_text, saved

KINDS = ("email", "ip", "card", "phone")
DISCLOSURE = 0.9
SUPPORT = 3
BROADCAST_TEXTS = 1_000_000  # of eight bytes each

_LOCAL = "A-Za-z0-9._%+-"
_DOMAIN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
#: A mail address starts where its run of local characters does, or right behind the last address.
_EMAIL = re.compile(f"(?<![{_LOCAL}])[{_LOCAL}]++{_DOMAIN}")
_EMAIL_NEXT = re.compile(f"[{_LOCAL}]++{_DOMAIN}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W_]+")
_NO_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    if "@" not in text:
        return
    while match := (end and _EMAIL_NEXT.match(text, end)) or _EMAIL.search(text, end):
        end = match.end()
        yield match.span()


def identifiers(text: str) -> list[tuple[int, int, str]]:
    """Direct identifiers as (start, end, kind) in characters, by start and then kind."""
    found = [(a, b, 0) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(int(part) <= 255 if len(part) < 5 else not part.strip("0") or int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _NO_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append((*m.span(), 2))
    if "+" in text:
        found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda s: (s[0], s[2]))]


def _terms(text: str) -> set[bytes]:
    return {w.encode() for w in _WORD.findall(text.lower()) if len(w) > 2 and not w.isdigit()}


def _entities(text: str) -> set[bytes]:
    """A digest of 16 bytes for each different identifier."""
    return {hashlib.sha256(f"{kind}:{text[start:end]}".encode()).digest()[:16] for start, end, kind in identifiers(text)}


def _entities_and_terms(content: bytes) -> set[bytes]:
    text = content.decode()
    return {b"e" + e for e in _entities(text)} | {b"t" + t for t in _terms(text)}


def _different(documents: DataFrame, text: str) -> DataFrame:
    """Each different text once; only texts that occur again are shuffled, if they are few."""
    keyed = documents.select(F.col(text).alias("text"), F.xxhash64(text).alias("key"))
    again = saved(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    if again.count() <= BROADCAST_TEXTS:
        again = F.broadcast(again)
    once = keyed.join(again, "key", "left_anti").select("text")
    return once.union(saved(keyed.join(again, "key", "left_semi").select("text").distinct()))


def revealing_terms(
    documents: DataFrame, text: str = "text", disclosure: float = DISCLOSURE, support: int = SUPPORT, block_bytes: int = 16_000_000
) -> DataFrame:
    """Terms that disclose an identifier: (term, disclosed), over all documents.

    Identifiers, terms and both together are counted alike, by the different texts that hold them
    anywhere, so copies of a document prove nothing more.  Identifiers in at least ``support``
    texts are broadcast in blocks of ``block_bytes``.
    """
    context = documents.sparkSession.sparkContext
    texts = _different(documents, text)
    counts = saved(count_terms(texts, "text", _entities_and_terms).where(F.col("n") >= support))
    name = F.expr("substring(term, 2)")
    entities = counts.where("substring(term, 1, 1) = X'65'").select(name.alias("entity"), F.col("n").alias("n_entity"))
    terms = counts.where("substring(term, 1, 1) = X'74'").select(name.alias("term"), "n")
    pairs = None
    for rows in bounded_blocks(entities.select("entity"), block_bytes):
        known = context.broadcast(frozenset(bytes(r.entity) for r in rows))

        def company(content: bytes, known=known) -> Iterable[bytes]:
            body = content.decode()
            found = _entities(body) & known.value
            return (e + t for t in _terms(body) for e in found) if found else ()

        block = saved(count_terms(texts, "text", company).where(F.col("n") >= support))
        pairs = block if pairs is None else pairs.union(block)
    pairs = pairs.selectExpr("substring(term, 1, 16) AS entity", "substring(term, 17) AS term", "n AS together").join(entities, "entity")
    size = texts.count()
    of_entity = F.log(F.lit(float(max(size, 2))) / F.col("n_entity"))
    told = F.when(of_entity > 0, 1 + F.log(F.col("together") / F.col("n")) / of_entity).otherwise(0.0)
    scored = pairs.join(terms, "term").select("term", told.alias("disclosed"))
    return scored.where(F.col("disclosed") >= disclosure).groupBy("term").agg(F.max("disclosed").alias("disclosed"))


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def _searched(documents: DataFrame, text: str, result: str, block_bytes: int, masked: bool, limits: dict) -> DataFrame:
    """``documents`` with their spans of personal data in ``result``, or with ``text`` already masked in it."""
    spark = documents.sparkSession
    found = F.lit(None).cast("array<struct<start:bigint,end:bigint,kind:string>>")
    blocks = bounded_blocks(saved(revealing_terms(documents, text, **limits).select("term")), block_bytes)
    known = [spark.sparkContext.broadcast(frozenset(bytes(r.term).decode() for r in rows)) for rows in blocks]
    for k, terms in enumerate(known):
        mask = masked and k == len(known) - 1  # in the last search, so that texts travel to Python no more often

        def setup(terms=terms, mask=mask):
            def find(content: bytes, before: list | None) -> list | str:
                body = content.decode()
                spans = [(s["start"], s["end"], s["kind"]) for s in before] if before is not None else identifiers(body)
                if terms.value and not terms.value.isdisjoint(_WORD.findall(body.lower())):
                    covered = sorted(s[:2] for s in spans)
                    at = 0
                    for m in _WORD.finditer(body):
                        while at < len(covered) and covered[at][1] <= m.start():
                            at += 1
                        if m[0].lower() in terms.value and (at == len(covered) or covered[at][0] >= m.end()):
                            spans.append((*m.span(), "term"))
                    order = {kind: k for k, kind in enumerate((*KINDS, "term"))}
                    spans.sort(key=lambda s: (s[0], order[s[2]]))
                return _masked(body, spans) if mask else [dict(zip(("start", "end", "kind"), s, strict=True)) for s in spans]

            return find

        found = per_text(setup, pa.string() if mask else SPANS)(F.col(text), found)
    return documents.withColumn(result, found)


def find_personal_data(
    documents: DataFrame, text: str = "text", result: str = "personal", block_bytes: int = 16_000_000, **limits: float
) -> DataFrame:
    """``documents`` with an array column ``result`` of (start, end, kind) spans in characters.

    Kinds are email, ip, card, phone and term; terms never overlap another span.  Every row
    is kept; NULL and empty texts have no spans.  A column already called ``result`` is replaced.
    Revealing terms are broadcast in blocks of ``block_bytes``.
    """
    return _searched(documents, text, result, block_bytes, False, limits)


def _masked(text: str, spans: list[tuple[int, int, str]]) -> str:
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def sanitise(documents: DataFrame, text: str = "text", block_bytes: int = 16_000_000, **limits: float) -> DataFrame:
    """``documents`` with every span of personal data in ``text`` replaced by its kind, as in [EMAIL].

    Rows, their order of columns and texts without personal data stay as they are.
    """
    clean = free_name(documents, "clean")
    found = _searched(documents, text, clean, block_bytes, True, limits)
    return found.withColumn(text, F.when(F.col(text).isNotNull(), F.col(clean))).select(*documents.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document: identifiers by kind, a digest of them, and all spans."""
    found = find_personal_data(documents.select("doc_id", "text"))

    def of(kind: str) -> Column:
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long")

    direct = F.filter("personal", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id",
        *(of(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_listed(direct), 256).alias("base_sha256"),
        _listed(F.col("personal")).alias("spans"),
    )
