"""Replacement of personal data by surrogates that look alike.

E-mail addresses, phone numbers, payment cards, IPv4 addresses, access tokens and names after a
title are found by pattern. Each is replaced by a surrogate of the same format: letters stay
letters of their script and case, vowels stay vowels, digits stay digits, punctuation stays.
A name keeps its title and last letter, which carry its gender. Each part of a name has its own
surrogate, whose first letter is that of the initial. Every mention of a part in the same document
is replaced, also without a title.

The surrogate comes from a keyed permutation of all values of that format. The same person or
number therefore gets the same surrogate in every document, however it is punctuated or
capitalised, and two different ones never share one. Every run checks this over all entities.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from secrets import token_hex

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table, written

ROUNDS = 6
# Environment variable with the secret behind all surrogates.
KEY_VARIABLE = "SURROGATE_KEY"

# Letters that may stand for each other: vowels and consonants of three scripts, and digits.
ALPHABETS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "0123456789")
HEX = "0123456789abcdef"
PLACE = {c: (a, i) for a in ALPHABETS for i, c in enumerate(a)}

TITLES = "Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Mademoiselle|Señor|Señora|Señorita|Господин|Госпожа|Κύριος|Κυρία"
UPPER = r"[^\W\d_a-zà-ÿа-яα-ω]"
INITIALS = rf"(?:{UPPER}(?:\. ?| )(?={UPPER}))*"
JOINED = rf"(?:['’-]{UPPER}[^\W\d_]+)*"
PARTICLES = "(?:(?:de|del|della|der|den|di|da|du|la|le|van|von|zu|bin|al) )*"
# Also ordinary words, so a capital letter must follow.
DEGREES = rf"(?:Dr|Prof|Professor|Doctor)(?=\.? (?:(?:Dr|Prof)\.? )*{PARTICLES}{UPPER})"
# The country codes of one and two digits; all others have three. 0 leads numbers dialled inside an unnamed country.
COUNTRY = re.compile(r"[017]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
PHONES = (
    r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    # North America, then numbers with a leading 0 or 00. Dates have fewer digits.
    r"(?<![\w+.,/-])(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?!\w|[.,/-]\d)",
    r"(?<![\w+.,/-])(?:\(0\d{1,5}\) ?|0\d{1,4}[ ./-])\d{1,8}(?:(?: \d{2,4}){1,4}|(?:-\d{2,4}){1,4}|(?:\.\d{2,4}){1,4})?(?!\w|[.,/:-]\d)",
)
PATTERNS = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]+(?=@[\w-]+(?:\.[\w-]+)+)"),
    "token": re.compile(r"""(?i)(?<=['"])[0-9a-z_-]{20,}(?=['"])"""),
    "phone": re.compile("|".join(PHONES)),
    "card": re.compile(r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"),
    "ip": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"),
    "name": re.compile(rf"\b(?:(?:{TITLES}|{DEGREES})\.? )+({INITIALS}{UPPER}[^\W\d_]*{JOINED}(?: {PARTICLES}{INITIALS}{UPPER}(?=['’]?[^\W\d_])[^\W\d_]*{JOINED}){{0,3}})"),
}


def permuted(values: list[int], sizes: list[int], key: bytes, kind: str) -> list[int]:
    """A keyed permutation of all value lists with the given ``sizes`` (each value below its size).

    A Feistel network: in turn, one half of the places is shifted by a hash of the other half.
    """
    values = list(values)
    for turn in range(ROUNDS):
        seen = ",".join(str(v) for i, v in enumerate(values) if i % 2 != turn % 2)
        for i in range(turn % 2, len(values), 2):
            shift = blake2b(f"{kind}|{turn}|{i}|{sizes}|{seen}".encode(), key=key, digest_size=8)
            values[i] = (values[i] + int.from_bytes(shift.digest(), "little")) % sizes[i]
    return values


def _letters(text: str, key: bytes, kind: str, keep: frozenset[int] = frozenset()) -> str:
    alphabets = {c: (HEX, i) for i, c in enumerate(HEX)} if kind == "token" and set(text.lower()) <= set(HEX) else PLACE
    places = [i for i, c in enumerate(text) if i not in keep and c.lower() in alphabets]
    found = [alphabets[text[i].lower()] for i in places]
    new = permuted([v for _, v in found], [len(a) for a, _ in found], key, kind)
    out = list(text)
    for i, (alphabet, _), v in zip(places, found, new):
        out[i] = alphabet[v].upper() if text[i].isupper() else alphabet[v]
    return "".join(out)


def luhn_digit(digits: str) -> int:
    """The check digit that completes a card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


@lru_cache(maxsize=None)
def _initials(key: bytes) -> dict[str, str]:
    """The surrogate of each initial, which is always another letter."""
    rings = [sorted(a, key=lambda c: blake2b(f"initial|{c}".encode(), key=key).digest()) for a in ALPHABETS]
    return {c: ring[i - 1] for ring in rings for i, c in enumerate(ring)}


def _name_part(part: str, key: bytes) -> str:
    first = part[0].lower()
    new = _initials(key).get(first, part[0])
    rest = _letters(part, key, f"name {first}", frozenset((0, len(part) - 1)))[1:]
    return (new.upper() if part[0].isupper() else new) + rest


def _phone(text: str, key: bytes) -> str:
    """Another number of the same country, with the separators of ``text``.

    A leading 0 stays one, and so does the exchange 555, which is reserved for fiction. Other
    numbers are permuted until they have neither, so that the two sorts never meet.
    """
    number = canonical("phone", text)
    code = COUNTRY.match(number)[0]
    old = number[len(code):]
    sort = lambda n: (n[:1] == "0", code == "1" and n[3:6] == "555")
    keep = frozenset(range(3, 6)) if sort(old)[1] else frozenset()
    new = _letters(old, key, "phone", keep)
    while sort(new) != sort(old):
        new = _letters(new, key, "phone", keep)
    out = list(text)
    for i, c in zip([i for i, c in enumerate(text) if c.isdigit()][-len(new):], new):
        out[i] = c
    return "".join(out)


def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement of an entity, in its own format."""
    if kind == "ip":
        return ".".join(map(str, permuted([int(x) for x in text.split(".")], [256] * 4, key, kind)))
    digits = [i for i, c in enumerate(text) if c.isdigit()]
    if kind == "card":  # issuer's first digit stays and the check digit is computed anew
        new = _letters(text, key, kind, frozenset((digits[0], digits[-1])))
        return new[: digits[-1]] + str(luhn_digit("".join(new[i] for i in digits[:-1]))) + new[digits[-1] + 1:]
    if kind == "phone":
        return _phone(text, key)
    if kind == "name":
        return re.sub(r"\w+", lambda m: _name_part(m[0], key), text)
    return _letters(text, key, kind)


def canonical(kind: str, text: str) -> str:
    """What two spellings of one entity have in common."""
    if kind == "phone":  # country code and number; a 0 in brackets is dialled only inside the country
        digits = "".join(str(int(c)) for c in re.sub(r"\D", "", text.replace("(0)", "")))
        if text[0] == "+" or digits[0] == "0":
            return digits.removeprefix("00")
        return digits if len(digits) == 11 else "1" + digits
    if kind == "name":
        return " ".join(re.findall(r"\w+", text.lower()))
    if kind == "ip":  # 10.0.0.01 is 10.0.0.1
        return ".".join(str(int(part)) for part in text.split("."))
    return re.sub(r"\D", "", text) if kind == "card" else text.lower()


def _mentions(text: str, names: list[str]) -> Iterator[re.Match[str]]:
    """Where parts of the ``names`` stand in a text, with the initials before them."""
    parts = {p for name in names for p in re.findall(r"\w+", name) if len(p) > 1 and p[0].isupper()}
    if not parts:
        return iter(())
    known = "|".join(sorted({spelt for p in parts for spelt in (p, p.upper(), p.capitalize())}))
    return re.finditer(rf"\b{INITIALS}(?:{known})\b(?:[ '’-]{INITIALS}(?:{known})\b)*", text)


def entities_in(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the entities of a text, from left to right and without overlaps."""
    found = []
    for kind, pattern in PATTERNS.items():
        if kind == "email" and "@" not in text:
            continue
        for m in pattern.finditer(text):
            if kind == "card":
                digits = canonical(kind, m[0])
                if luhn_digit(digits[:-1]) != int(digits[-1]):
                    continue
            if kind == "phone" and m[0][0] != "+" and sum(c.isdigit() for c in m[0]) < 9:
                continue
            found.append((*m.span(m.re.groups), kind))
    names = [text[start:end] for start, end, kind in found if kind == "name"]
    found += [(*m.span(), "name") for m in _mentions(text, names)]
    found.sort(key=lambda x: (x[0], -x[1]))
    kept: list[tuple[int, int, str]] = []
    for span in found:
        if not kept or span[0] >= kept[-1][1]:
            kept.append(span)
    return kept


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """(doc_id, text, entities): every text with its personal data replaced.

    ``entities`` lists kind, surrogate and a keyed digest of the original. Texts without
    personal data come back unchanged, null as null. Raises an error if two originals ever
    share a surrogate.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()
    entity = pa.struct([("kind", pa.string()), ("surrogate", pa.string()), ("original", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, entities = [], []
            for text in batch.column(1).to_pylist():
                parts, own, at = [], [], 0
                for start, end, kind in entities_in(text or ""):
                    new = surrogate(kind, text[start:end], secret)
                    digest = blake2b(canonical(kind, text[start:end]).encode(), key=secret, digest_size=16).hexdigest()
                    own.append({"kind": kind, "surrogate": canonical(kind, new), "original": digest})
                    parts += [text[at:start], new]
                    at = end
                texts.append("".join(parts) + text[at:] if own else text)
                entities.append(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(entities, pa.list_(entity))], ["doc_id", "text", "entities"])

    schema = "doc_id long, text string, entities array<struct<kind:string,surrogate:string,original:string>>"
    replaced = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema), "surrogates")
    shared = (
        replaced.select(F.explode("entities").alias("e")).groupBy("e.kind", "e.surrogate")
        .agg(F.min("e.original").alias("a"), F.max("e.original").alias("b")).where("a <> b")
    )
    if not shared.isEmpty():
        raise ValueError("different entities share a surrogate")
    return replaced


def documents_without_private_data(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with surrogates in place of personal data, and the number of replacements.

    The key comes from ``$SURROGATE_KEY``. Without it a new one is drawn for this run, so that
    its surrogates can neither be traced back nor compared with those of other runs.
    """
    found = with_surrogates(read_table(spark, tables, "documents"), os.environ.get(KEY_VARIABLE) or token_hex(32))
    return found.select("doc_id", F.size("entities").cast("long").alias("n_entities"), "text")
