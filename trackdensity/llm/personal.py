"""Find personal data in texts by anchor expansion.

An Aho-Corasick automaton finds what such data cannot do without: at-signs, ``://``, a plus before a digit,
digits side by side or beside a full stop, and words that announce a number.  From each anchor a
small parser reads outwards to where the address or number ends, and checks it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackdensity.llm.tables import read_table

KINDS = ["email", "ip", "card", "phone", "account", "id_number", "login"]
DIGITS = "0123456789"
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
SPELT_DOMAIN = re.compile(r" ?([A-Za-z0-9-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]+)+)")
CHAIN = re.compile(r"[0-9]+(?:\.[0-9]+)+")
NUMBER = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ANNOUNCED_PHONE = re.compile(r"(?:[.:]| no\.?:?)? ?(\(?[0-9](?:[ ()/-]{0,2}[0-9])+)")
ACCOUNT = re.compile(r"[ :]{0,2}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
ID_NUMBER = re.compile(r"(?:[ :#]| number:? ){0,2}([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9])")
LOGIN = re.compile(r"([^\s/?#@:]+:[^\s/?#@]+)@")

Span = tuple[int, int]


def digits_in(text: str) -> str:
    return "".join(NUMBER.findall(text))


def luhn(digits: str) -> bool:
    """Whether the last digit fits the others, as in card numbers."""
    doubled = "".join(str(2 * int(d)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(map(int, doubled))) % 10 == 0


def valid_account(text: str) -> bool:
    """Whether the check digits of an international account number are right."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def start_of_local(text: str, at: int, free: int) -> int:
    """Where the part of an address that ends before ``at`` starts, ``free`` at the earliest."""
    while at > free and text[at - 1] in LOCAL:
        at -= 1
    return at


# A parser gets the text, where its anchor starts and ends, and up to where its kind has been read.  It returns
# the spans found and up to where it has read now; anchors before that are skipped.

def email(text: str, begin: int, end: int, free: int) -> tuple[list[Span], int]:
    start, domain = start_of_local(text, begin, free), DOMAIN.match(text, end)
    return ([(start, domain.end())], domain.end()) if domain and start < begin else ([], free)


def ip(text: str, begin: int, end: int, free: int) -> tuple[list[Span], int]:
    start = begin
    while start > free and text[start - 1] in DIGITS:
        start -= 1
    chain = CHAIN.match(text, start)
    parts = [m.span() for m in NUMBER.finditer(text, start, chain.end())]
    fours = [parts[k:k + 4] for k in range(0, len(parts) - 3, 4)]
    small = lambda part: len(digits := text[part[0]:part[1]].lstrip("0")) <= 3 and int(digits or 0) <= 255
    return [(four[0][0], four[3][1]) for four in fours if all(map(small, four))], chain.end()


def card(text: str, begin: int, end: int, free: int) -> tuple[list[Span], int]:
    stop = CARD.match(text, begin).end()
    fits = stop - begin < 40 and 14 <= len(digits := digits_in(text[begin:stop])) <= 19 and luhn(digits)
    return [(begin, stop)] if fits else [], stop


def phone(text: str, begin: int, end: int, free: int) -> tuple[list[Span], int]:
    found = PHONE.match(text, begin)
    return ([found.span()] if 10 <= len(digits_in(found[0])) <= 15 else [], found.end()) if found else ([], free)


def after_cue(pattern: re.Pattern, fits: Callable[[str], bool]) -> Callable[[str, int, int, int], tuple[list[Span], int]]:
    """A parser of what follows a cue that is a word of its own."""
    def parse(text: str, begin: int, end: int, free: int) -> tuple[list[Span], int]:
        found = None if begin and text[begin].isalpha() and text[begin - 1].isalnum() else pattern.match(text, end)
        return ([found.span(1)], found.end(1)) if found and fits(found[1]) else ([], free)
    return parse


def spelt_email(text: str, begin: int, end: int, free: int) -> tuple[list[Span], int]:
    stop = begin - (text[begin - 1:begin] == " ")
    start, domain = start_of_local(text, stop, free), SPELT_DOMAIN.match(text, end)
    return ([(start, domain.end(1))], domain.end(1)) if domain and start < stop else ([], free)


def written(*words: str) -> list[str]:
    """Words in lower case, with a capital and in capitals."""
    return [form for w in words for form in (w, w.capitalize(), w.upper())]


# name: (kind, whether its form alone tells it, anchors, parser)
PARSERS = {
    "email": ("email", True, ["@"], email),
    "ip": ("ip", True, [f"{a}.{b}" for a in DIGITS for b in DIGITS], ip),
    "card": ("card", True, [a + gap + b for a in DIGITS for gap in ("", " ", "-") for b in DIGITS], card),
    "phone": ("phone", True, ["+" + d for d in DIGITS], phone),
    "announced phone": ("phone", False, written("tel", "telephone", "phone", "mobile", "fax"),
                        after_cue(ANNOUNCED_PHONE, lambda t: 7 <= len(digits_in(t)) <= 15)),
    "spelt email": ("email", False, ["(at)", "[at]"], spelt_email),
    "account": ("account", False, written("iban"), after_cue(ACCOUNT, valid_account)),
    "id number": ("id_number", False, written("ssn", "social security"), after_cue(ID_NUMBER, lambda t: True)),
    "login": ("login", False, ["://"], after_cue(LOGIN, lambda t: True)),
}


class Finder:
    """Finds the spans of all kinds in a text in one pass of the automaton."""

    def __init__(self) -> None:
        self.anchors = ahocorasick.Automaton()
        for name, (_, _, anchors, _) in PARSERS.items():
            for anchor in anchors:
                self.anchors.add_word(anchor, (name, len(anchor)))
        self.anchors.make_automaton()

    def __call__(self, text: str) -> list[tuple[int, int, str, bool]]:
        """``(start, end, kind, announced)`` in characters, by start and then in the order of ``KINDS``.

        Spans of one parser never overlap.  What only a cue announces is left out where
        something that its form tells covers it.
        """
        free, found = dict.fromkeys(PARSERS, 0), []
        for last, (name, length) in self.anchors.iter(text):
            begin = last + 1 - length
            if begin >= free[name]:
                kind, by_form, _, parse = PARSERS[name]
                spans, free[name] = parse(text, begin, last + 1, free[name])
                found += [(start, end, kind, not by_form) for start, end in spans]
        if any(f[3] for f in found):
            sure = [f for f in found if not f[3]]
            found = sure + [f for f in found if f[3] and not any(start <= f[0] and f[1] <= end for start, end, _, _ in sure)]
        return sorted(set(found), key=lambda f: (f[0], KINDS.index(f[2]), f[1]))


def masked(text: str, spans: list[tuple[int, int, str, bool]]) -> str:
    """The text with every span, or what is left of it after the one before, replaced by its kind in angle brackets."""
    out, at = [], 0
    for start, end, kind, _ in spans:
        if end > at:
            out += [text[at:max(at, start)], f"<{kind}>"]
            at = end
    return "".join([*out, text[at:]])


def personal_data(docs: DataFrame, mask: bool = False) -> DataFrame:
    """Find addresses, numbers and logins in every text.

    Returns ``doc_id`` and ``spans``, an array of ``begin, end`` (characters, end exclusive), ``kind`` and
    ``announced``: whether only words or signs before it tell it, as in ``Tel. 555 0100``.  With ``mask`` also
    ``masked``, the text without them.  A null text has no spans and stays null.  Repeated rows get equal results and stay repeated.
    """
    fields = "doc_id long, spans array<struct<begin: long, end: long, kind: string, announced: boolean>>" + ", masked string" * mask
    spans_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("announced", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = Finder()
        for batch in batches:
            spans, texts = [], []
            for text in (t.as_py() for t in batch.column(1)):
                spans.append(find(text or ""))
                if mask:
                    texts.append(None if text is None else masked(text, spans[-1]))
            columns = [batch.column(0), pa.array(spans, spans_type)] + [pa.array(texts, pa.string())] * mask
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "spans"] + ["masked"] * mask)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, fields)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table: counts and a digest of what its form tells, and all spans as text."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
    found = personal_data(read_table(spark, data_dir, "documents")).withColumn("formed", F.filter("spans", lambda s: ~s["announced"]))
    count = lambda kind: F.size(F.filter("formed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(joined(F.col("formed")), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
