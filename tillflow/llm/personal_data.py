"""Find and mask personal data in text.

Patterns propose spans, checksums confirm them (Luhn for card numbers, mod-97
for bank accounts), and words nearby raise the score of the weaker kinds, which
count only from ``MIN_SCORE`` on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.batches import append_columns, quoted

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
#: Kinds that a pattern and its check settle without regard to their context.
SETTLED = KINDS[:4]

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
_SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.6, "iban": 0.6, "ssn": 0.3}
_CONTEXT_SCORE = 0.3
_CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|debit)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|mobile|call|fax)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|transfer)\b", re.I),
    "ssn": re.compile(r"\b(?:ssn|social security|taxpayer)\b", re.I),
}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_HAS_DIGIT = re.compile(r"[0-9]")
# A digit run is only tried from its start and never given back, so that very
# long runs of digits take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = [(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an account number without spaces has the remainder 1."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _is_local(text[start - 1]):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        else:
            done = max(done, at + 1)
        at = text.find("@", max(done, at + 1))


def _is_local(character: str) -> bool:
    return character.isascii() and (character.isalnum() or character in "._%+-")


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose pattern and checksum hold, leftmost first within a kind."""
    for start, end in _emails(text):
        yield "email", start, end
    if not _HAS_DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        if passes_mod_97(m[0].replace(" ", "")):
            yield "iban", *m.span()
    for m in _SSN.finditer(text):
        yield "ssn", *m.span()


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of each span, by start and then by kind.

    Positions count characters; the end is exclusive.  Spans of different kinds
    may overlap.
    """
    found = []
    for kind, start, end in _proposed(text):
        near = text[max(0, start - CONTEXT_CHARACTERS) : start] + "\n" + text[end : end + CONTEXT_CHARACTERS]
        score = _SCORES[kind] + _CONTEXT_SCORE * bool(_CONTEXT[kind].search(near))
        if kind in SETTLED or score >= MIN_SCORE:
            found.append((kind, start, end, min(score, 1.0)))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_personal_data(docs: DataFrame, *, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``personal_data``: an array of (kind, start, end, score) per document.

    Null and empty texts have none.  See :func:`find_spans` for the order.
    """

    def find(texts) -> list:
        spans = (find_spans(x.as_py().decode("utf-8", "replace")) for x in texts)
        return [[[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in x] for x in spans]]

    return append_columns(docs, text, "personal_data array<struct<kind:string,start:int,end:int,score:double>>", find, keep)


def masked(text: str) -> str:
    """The text with each span, or run of overlapping ones, replaced by its first kind."""
    out, done = [], 0
    for kind, start, end, _ in find_spans(text):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def mask_personal_data(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """The documents with personal data replaced by its kind, such as ``<email>``.

    Rows, columns and their order stay; null stays null.
    """
    columns = docs.columns
    hidden = next(f"masked{'_' * n}" for n in range(len(columns) + 1) if f"masked{'_' * n}" not in columns)

    def mask(texts) -> list:
        return [[masked(x.as_py().decode("utf-8", "replace")) for x in texts]]

    done = append_columns(docs.withColumn(hidden, quoted(text)), hidden, f"{hidden} string", mask)
    new = F.when(quoted(text).isNotNull(), F.col(hidden)).alias(text)
    return done.select(*(new if c == text else quoted(c) for c in columns))


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: spans of each settled kind, their digest, and all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = find_personal_data(docs, keep=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    settled = F.filter("personal_data", lambda s: s["kind"].isin(*SETTLED))
    return found.select(
        "doc_id",
        *map(count, SETTLED),
        F.sha2(listed(settled), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
    )
