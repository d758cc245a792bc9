"""Secrets in source code, configuration and prose.

A text is read as assignments: a name, an operator, and literals. Constants are followed, so a literal that
reaches a password through another name counts as well. A literal is as suspicious as the name that it ends
up under is sensitive, and as it looks random or chosen. Access keys and long hexadecimal strings are
secrets under any name.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldobs.sources.tables import read_table

#: A plain assignment to a name that ends in one of these words is always a secret, if the value is long enough.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
SHORTEST_VALUE = 8
#: Secrets under any name, 16 and 32 characters or longer.
ACCESS_KEY, HEX_DIGITS = re.compile(r"AKIA[A-Z0-9]{12,}"), re.compile(r"[0-9a-f]{32,}")
#: Kinds in the order in which spans with the same start are listed. ``literal`` is what only the reading
#: of assignments finds.
KINDS = ("assign", "access", "hex", "literal")
#: How sensitive a name is that has this word in it, from 0 to 1.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.7, "secret": 1.0,
             "token": 0.9, "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "private": 0.5, "auth": 0.5,
             "authorization": 0.6, "access": 0.4, "api": 0.4, "key": 0.4, "signing": 0.5, "bearer": 0.7}
#: Literals that score less are left out.
LIMIT = 0.5
#: A literal joined from more parts is judged by the first ones.
MOST_PARTS = 64
#: Bits of a literal from which on it counts in full, and what stands where a secret is to be filled in.
FULL_BITS = 36
_PLACEHOLDER = re.compile(r"(?i)\W*(?:your|my|some|example|sample|dummy|change|insert|replace|todo|none|null)\b.*"
                          r"|<.*>|\*+|x+|\.+")

_OPERATOR = re.compile(r"[:=]")
_KEYWORD = re.compile(r"(?:password|passwd|secret|token|api_?key)\Z", re.IGNORECASE | re.ASCII)
_VALUE = re.compile(r"""[ \t]*(?:[A-Za-z]{0,2}"([^"\\\n]*(?:\\.[^"\\\n]*)*)"
                    |[A-Za-z]{0,2}'([^'\\\n]*(?:\\.[^'\\\n]*)*)'
                    |`([^`\n]*)`
                    |([^\s"'`,;:=(){}<>\[\]]+=*))""", re.VERBOSE)
_REFERENCE = re.compile(r"\$?\{?([A-Za-z_][\w.]*)\}?\Z")
_PLUS = re.compile(r"[ \t]*\+[ \t]*(?=[\"'`\w$])")
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


#: Where the parts of a literal begin and end.
Literal = tuple[tuple[int, int], ...]


def name_before(text: str, at: int) -> tuple[int, int]:
    """Where the name before the operator at ``at`` begins and ends; both are equal if there is none."""
    end = at
    while end and text[end - 1] in " \t":
        end -= 1
    if end and text[end - 1] == "]":  # settings["name"] = ...
        end -= 1
    if end and text[end - 1] in "\"'`":
        end -= 1
    start = end
    while start and (text[start - 1].isalnum() or text[start - 1] in "_-.$"):
        start -= 1
    return start, end


def literal_after(text: str, at: int, constants: dict[str, Literal]) -> Literal:
    """The literal from ``at`` on, with known constants put in, and parts joined by ``+``."""
    parts: dict[tuple[int, int], None] = {}
    while len(parts) < MOST_PARTS and (found := _VALUE.match(text, at)):
        kind = found.lastindex
        said, at = found[kind], found.end()
        name = _REFERENCE.match(said) if kind == 4 or said.startswith("$") else None
        known = constants.get(name[1]) if name else None
        parts |= dict.fromkeys(known if known else [found.span(kind)])
        plus = _PLUS.match(text, at)
        if not plus:
            break
        at = plus.end()
    return tuple(parts)[:MOST_PARTS]


def sensitivity(name: str) -> float:
    harmless = 1.0
    for word in set(_WORDS.findall(name)):
        harmless *= 1 - SENSITIVE.get(word.lower(), 0.0)
    return 1 - harmless


def strength(value: str) -> float:
    """How much a literal looks like a secret: 0 for short ones and placeholders, 1 for random ones."""
    if len(value) < SHORTEST_VALUE or _PLACEHOLDER.fullmatch(value):
        return 0.0
    bits = sum(n * math.log2(len(value) / n) for n in Counter(value).values())
    return min(1.0, bits / FULL_BITS)


def find_secrets(text: str) -> list[tuple[int, int, str, str, float]]:
    """``(start, end, kind, name, score)`` of each secret, in order; positions count code points."""
    found = [(*m.span(), "access", "", 1.0) for m in ACCESS_KEY.finditer(text)]
    found += [(*m.span(), "hex", "", 1.0) for m in HEX_DIGITS.finditer(text)]
    constants: dict[str, Literal] = {}
    literals: dict[tuple[int, int], tuple[float, str]] = {}
    taken, name, literal = 0, "", ()
    for operator in _OPERATOR.finditer(text):
        start, end = name_before(text, operator.start())
        if start == end:
            continue
        said = text[start:end]
        if literal != ((start, end),):  # else this is the type in ``name: type = literal``
            name = said
        word = _KEYWORD.search(said, max(0, len(said) - 8))
        if word and start + word.start() >= taken:
            plain = ASSIGNED.match(text, start + word.start())
            if plain:
                taken = plain.end()
                if len(plain[2]) >= SHORTEST_VALUE:
                    found.append((*plain.span(), "assign", said, 1.0))
        after = operator.end() + (text[operator.end():operator.end() + 1] in ("=", ">"))
        literal = literal_after(text, after, constants)
        if literal:
            constants[name.lstrip("$")] = literal
            score = sensitivity(name)
            score = score and score * strength("".join(text[a:b] for a, b in literal))
            for place in literal if score >= LIMIT else ():
                if score > literals.get(place, (0.0,))[0]:
                    literals[place] = score, name
    found.sort()
    others, at, covered = [], 0, 0
    for (start, end), (score, name) in sorted(literals.items()):
        while at < len(found) and found[at][0] <= start:
            covered = max(covered, found[at][1])
            at += 1
        if end > covered:
            others.append((start, end, "literal", name, score))
    return sorted(found + others, key=lambda s: (s[0], KINDS.index(s[2])))


def secrets(text: Column | str) -> Column:
    """The secrets of a text column as an array of ``kind``, ``start``, ``end`` (code points, exclusive),
    ``name`` (empty without one) and ``score`` (0 to 1). Null and empty texts have none."""
    @F.arrow_udf("array<struct<kind string, start int, end int, name string, score double>>")
    def scan(texts: pa.Array) -> pa.Array:
        def rows() -> Iterator[list[dict]]:
            for said in texts:
                yield [{"kind": kind, "start": start, "end": end, "name": name, "score": score}
                       for start, end, kind, name, score in find_secrets(said.as_py() or "")]
        return pa.array(rows(), pa.list_(pa.struct([
            ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("name", pa.string()),
            ("score", pa.float64())])))

    return scan(text)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` of every document. Rows that share an id are all kept."""
    return docs.select("doc_id", secrets("text").alias("secrets"))


def document_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the number of its secrets by kind and where all of them are."""
    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("secrets", lambda s: s["kind"] != "literal")
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"),
        count("literal"))
