"""Find personal data in whole texts, also where it is disguised.

Plain e-mail addresses, IP addresses, payment cards and phone numbers are found in the
text as it stands. Disguised ones (look-alike letters, digits of other scripts, spelled-out
digits, "name at host dot com") are found in one copy in which all disguises are undone. The
copy remembers what it replaced, so every span refers to the original text.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from featurelab.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from their at signs, so long runs without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _passes_luhn(digits: str) -> bool:
    numbers = [ord(c) - 48 for c in reversed(digits)]
    return (sum(numbers[::2]) + sum(_DOUBLED[n] for n in numbers[1::2])) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Personal data written plainly, ordered by start and then by kind."""
    found: list[Span] = [("email", s, e) for s, e in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (x.lstrip("0") or "0" for x in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo", strict=True))
#: Spelled-out digits.
SPELLED_DIGITS = {w: str(d) for d, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}


class _PlainCharacters(dict):
    """The ASCII character that a character looks like or stands for, digits of all scripts included; else itself."""

    def __missing__(self, code: int) -> int | str:
        char = chr(code)
        digit = unicodedata.decimal(char, None)
        plain = str(digit) if digit is not None else LOOK_ALIKES.get(char) or unicodedata.normalize("NFKC", char)
        self[code] = plain if len(plain) == 1 and plain.isascii() else code
        return self[code]


_PLAIN = _PlainCharacters()
_HIDDEN = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]+")
_WORD = rf"(?:{'|'.join(SPELLED_DIGITS)})\b"
_SPELLED = re.compile(rf"\b(?:(?P<digit>{_WORD})(?:[\s,-]++(?={_WORD}))?|plus[\s-]++(?={_WORD}|[1-9][0-9]{{0,2}}[\s-]))|\+\s++(?={_WORD})", re.I | re.A)
_OPEN, _CLOSE = r"\s*+[(\[{<]\s*+", r"\s*+[)\]}>]\s*+"
_DOT = re.compile(rf"(?<=[A-Za-z0-9_%+-])(?:{_OPEN}(?:dot|\.){_CLOSE}|\s++dot\s++)(?=[A-Za-z0-9_%+-])", re.I | re.A)
_HOST = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
#: A bare "at" is one only before a host that no further address begins with.
_AT = re.compile(rf"(?<=[A-Za-z0-9._%+-])(?:{_OPEN}(?:at|@){_CLOSE}|(?:\s++at\s++|\s++@\s*+|@\s++)(?={_HOST}(?!(?:\s++at\s++|{_OPEN}at{_CLOSE}|\s*+@\s*+){_HOST})))(?=[A-Za-z0-9])", re.I | re.A)
_BRACKETED = re.compile(r"[(\[{<]\s*+(?:at|@|dot|\.)\s*+[)\]}>]", re.A)


def _is_marked(lowered: str) -> bool:
    """Whether a text may hold a spoken dot, or a sign in brackets. A bare "at" counts only beside one."""
    return "dot" in lowered or _BRACKETED.search(lowered) is not None


class _Rewritten:
    """A text in which pieces were replaced, one step after another; its spans lead back to the source."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.steps: list[tuple[list[int], list[tuple[int, int, int]]]] = []

    def replace(self, pattern: re.Pattern, by: Callable[[re.Match], str]) -> None:
        parts, starts, pieces, done, length = [], [], [], 0, 0
        for m in pattern.finditer(self.text):
            new = by(m)
            length += m.start() - done
            parts += [self.text[done : m.start()], new]
            starts.append(length)
            length += len(new)
            done = m.end()
            pieces.append((length, m.start(), done))
        if pieces:
            self.text = "".join([*parts, self.text[done:]])
            self.steps.append((starts, pieces))

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Where the characters from start up to end were before all replacements."""
        last = end - 1
        for starts, pieces in reversed(self.steps):
            i, j = bisect_right(starts, start) - 1, bisect_right(starts, last) - 1
            if i >= 0:
                to, old_start, old_end = pieces[i]
                start = old_start if start < to else old_end + start - to
            if j >= 0:
                to, _, old_end = pieces[j]
                last = old_end - 1 if last < to else old_end + last - to
        return start, last + 1


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Personal data that shows only once disguises are undone, and that reaches beyond the plain finds.

    Look-alike characters, spelled-out digits, spoken dots and spoken at signs are undone one
    after another in the same copy, so they may be mixed. All steps take time in proportion to
    the text.
    """
    copy = _Rewritten(text if text.isascii() else text.translate(_PLAIN))
    if not text.isascii():
        copy.replace(_HIDDEN, lambda m: "")
    lowered = copy.text.lower()
    if any(word in lowered for word in (*SPELLED_DIGITS, "plus")):
        copy.replace(_SPELLED, lambda m: SPELLED_DIGITS[m["digit"].lower()] if m["digit"] else "+")
    if _is_marked(lowered):
        copy.replace(_DOT, lambda m: ".")
        copy.replace(_AT, lambda m: "@")
    if copy.text == text:
        return []
    starts = [s for _, s, _ in plain]
    reach = list(accumulate((e for _, _, e in plain), max))
    new: list[Span] = []
    for kind, s, e in plain_spans(copy.text):
        start, end = copy.source(s, e)
        inside = bisect_right(starts, start)
        if text[start:end] == copy.text[s:e] or (inside and reach[inside - 1] >= end) or (new and start < new[-1][2]):
            continue
        source = _HIDDEN.sub("", text[start:end].translate(_PLAIN))
        # "look at site.com" alone is prose.
        if kind != "email" or source == copy.text[s:e] or _is_marked(source.lower()):
            new.append((kind, start, end))
    return new


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The plain finds, and these together with the disguised ones in the same order."""
    plain = plain_spans(text)
    more = disguised_spans(text, plain)
    return plain, sorted(plain + more, key=lambda s: (s[1], KINDS.index(s[0]))) if more else plain


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


_DIGEST = T.StructType([*(T.StructField(f"n_{k}", T.LongType()) for k in KINDS), T.StructField("base_sha256", T.StringType()),
                        T.StructField("spans", T.StringType()), T.StructField("n_disguised", T.LongType()), T.StructField("n_found", T.LongType())])


@F.arrow_udf(_DIGEST)
def personal_data_digest(texts: pa.Array) -> pa.Array:
    """Counts and digest of the plain finds of each text, and all finds with the disguised ones."""
    rows = []
    for text in texts:
        plain, spans = all_spans(text.as_py() or "")
        kinds = [s[0] for s in plain]
        rows.append({f"n_{k}": kinds.count(k) for k in KINDS} | {
            "base_sha256": hashlib.sha256(_joined(plain).encode()).hexdigest(), "spans": _joined(spans),
            "n_disguised": len(spans) - len(plain), "n_found": len(spans)})
    return pa.array(rows, to_arrow_type(_DIGEST))


@F.arrow_udf(T.StringType())
def _masked(texts: pa.Array) -> pa.Array:
    masked = []
    for text in texts:
        text = text.as_py()
        if text:
            parts, at = [], 0
            for kind, start, end in sorted(all_spans(text)[1], key=lambda s: (s[1], -s[2])):
                if start >= at:
                    parts += [text[at:start], f"[{kind}]"]
                at = max(at, end)
            text = "".join([*parts, text[at:]])
        masked.append(text)
    return pa.array(masked, pa.string())


def mask_personal_data(text: Column) -> Column:
    """The text with each find replaced by its kind in brackets. Null stays null."""
    return _masked(text)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in each text, one row per input row; repeated and null keys are kept.

    n_email, n_ip, n_card, n_phone and base_sha256 describe the plain finds; spans lists all
    finds as kind:start:end in code points, and n_found counts them; n_disguised counts those
    that were disguised. A disguised find may hold a plain one, which then covers only a part.
    A null text counts as an empty one.
    """
    return docs.select(F.col(key), personal_data_digest(F.col(text)).alias("found")).select(key, "found.*")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
