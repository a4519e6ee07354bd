"""Finding personal data by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs,
digits, address schemes and words that announce an identifier. A local parser then
expands each anchor to the whole item and validates it. A match that fails
its validation is dropped without another try on the same characters.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.tables import whole_text

# Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "address", "account")
LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A web address that names a user, such as ftp://user:password@host.
USER_ADDRESS = re.compile(r"://[^\s/?#@]+@[A-Za-z0-9.-]+")
SCHEME = frozenset(string.ascii_letters + string.digits + "+.-")
# An account number after its cue: an optional filler, then capitals and digits in groups.
ACCOUNT = re.compile(r"(?: (?:no|number|id))?[.:=#\x20]{1,3}([A-Z]{0,4}[0-9](?:[\x20-]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")
ACCOUNT_CUES = ("iban", "account", "passport", "ssn", "tax id", "customer")
SPANS = "array<struct<kind:string,start:long,end:long>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
BATCH_ROWS = 1000


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    anchors = {"@": "email", "+": "phone", "://": "address"} | dict.fromkeys(string.digits, "number")
    anchors |= {form: "account" for cue in ACCOUNT_CUES for form in (cue, cue.upper(), cue.capitalize())}
    for anchor, kind in anchors.items():
        found.add_word(anchor, kind)
    found.make_automaton()
    return found


ANCHORS = _anchors()


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in characters) of each item, by kind as in ``KINDS`` and then by start.

    Items of one kind never overlap; items of different kinds may.
    """
    spans: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)
    last_digit = -2

    def add(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            spans[kind].append((kind, start, end))

    for at, anchor in ANCHORS.iter(text):
        if anchor == "number":
            inside, last_digit = at == last_digit + 1, at
            if inside:
                continue
            if at >= done["ip"] and (m := IP.match(text, at)):
                add("ip", at, m.end(), all(_at_most_255(part) for part in m[0].split(".")))
            if at >= done["card"] and (m := CARD.match(text, at)):
                digits = re.sub(r"[^0-9]", "", m[0])
                add("card", at, m.end(), 16 <= len(digits) <= 19 and _luhn(digits))
        elif anchor == "email":
            start = _run_start(text, at, LOCAL_PART, done["email"])
            if start < at and (m := EMAIL_DOMAIN.match(text, at)):
                add("email", start, m.end(), True)
        elif anchor == "phone":
            if at >= done["phone"] and (m := PHONE.match(text, at)):
                add("phone", at, m.end(), 8 <= sum(c in string.digits for c in m[0]) <= 15)
        elif anchor == "address":
            start = _run_start(text, at - 2, SCHEME, done["address"])
            if start < at - 2 and (m := USER_ADDRESS.match(text, at - 2)):
                add("address", start, m.end(), True)
        elif m := ACCOUNT.match(text, at + 1):
            value = re.sub(r"[\x20-]", "", m[1])
            if m.start(1) >= done["account"]:
                add("account", m.start(1), m.end(1), not re.match("[A-Z]{2}[0-9]{2}[A-Z0-9]{11}", value) or _iban(value))
    return [span for kind in KINDS for span in spans[kind]]


def _run_start(text: str, end: int, allowed: frozenset[str], least: int) -> int:
    while end > least and text[end - 1] in allowed:
        end -= 1
    return end


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) <= 255


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _iban(value: str) -> bool:
    """Whether the check digits of an international bank account number fit."""
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, an array of (kind, start, end).

    A NULL text counts as empty and has no spans. Rows with a NULL id and
    repeated rows are returned like any others.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    return rows.mapInArrow(_find, f"doc_id {rows.schema[0].dataType.simpleString()}, spans {SPANS}")


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for k in range(0, whole.num_rows, BATCH_ROWS):
            batch = whole.slice(k, BATCH_ROWS)
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t.as_py())] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, SPANS_ARROW)], ["doc_id", "spans"])
