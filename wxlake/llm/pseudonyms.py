"""Format-preserving pseudonyms for personal numbers and dates.

Each value found is checked for validity, read as a number within its format, and
permuted there by a keyed Feistel network. A card number becomes another valid card
number, a date another date. Under one key the same value always gets the same
pseudonym, so it still links documents, and with the key it can be turned back.
"""

from __future__ import annotations

import datetime
import hashlib
import ipaddress
import re
import secrets
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from wxlake.llm.common import documents, extended

ROUNDS = 8


def permuted(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of 0 to size - 1; ``back`` reverses it.

    The Feistel network permutes a power of four that is at least ``size``, and is
    applied again until the result lies in range.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def mixed(n: int, right: int) -> int:
        digest = hashlib.blake2b(n.to_bytes(1, "big") + right.to_bytes(half // 8 + 1, "big"), key=key, digest_size=32).digest()
        return int.from_bytes(digest, "big") & mask

    while True:
        left, right = value >> half, value & mask
        for n in reversed(range(ROUNDS)) if back else range(ROUNDS):
            left, right = (right ^ mixed(n, left), left) if back else (right, left ^ mixed(n, right))
        value = left << half | right
        if value < size:
            return value


def _characters(text: str, key: bytes, back: bool) -> str:
    """Permute the digits and ASCII letters of ``text`` together; all else, and each one's kind, stays."""
    kinds = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    places = [next((k for k in kinds if c in k), "") for c in text]
    value, size = 0, 1
    for c, kind in zip(text, places):
        if kind:
            value, size = value * len(kind) + kind.index(c), size * len(kind)
    value = permuted(value, size, key, back)
    out = []
    for c, kind in zip(reversed(text), reversed(places)):
        if kind:
            value, at = divmod(value, len(kind))
            c = kind[at]
        out.append(c)
    return "".join(reversed(out))


def _check_digit(digits: str) -> str:
    """The last digit of a card number, by the Luhn rule."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _is_card(text: str) -> bool:
    digits = re.sub(r"\D", "", text)
    return _check_digit(digits[:-1]) == digits[-1]


def _card(text: str, key: bytes, back: bool) -> str | None:
    if not _is_card(text):
        return None
    digits = re.sub(r"\D", "", text)
    new = _characters(digits[:-1], key, back)
    new = iter(new + _check_digit(new))
    return re.sub(r"\d", lambda _: next(new), text)


_CARD = re.compile(r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)")
#: Characters of the longest card number, with a space after each digit.
CARD_WIDTH = 37


def _card_places(text: str) -> list[tuple[int, int]]:
    """Where card numbers may stand in a row of digit groups, the likeliest first.

    A number next to a card may look like part of it, so places overlap. Those with
    at least four digits in each group but the last come before others, then those
    of 16 digits, then the longest.
    """
    groups = [m.span() for m in re.finditer(r"\d+", text)]
    places = {m.span(): (True, False, -sum(map(str.isdigit, m[0]))) for m in _CARD.finditer(text)}
    for i, (start, _) in enumerate(groups):
        digits = 0
        for a, b in groups[i: i + 5]:
            digits += b - a
            if 13 <= digits <= 19:
                places[start, b] = (False, digits != 16, -digits)
            if b - a < 4 or digits > 19:
                break
    return sorted(places, key=lambda p: (places[p], p))


def _cards(text: str, key: bytes, back: bool) -> tuple[str, int]:
    """A row of digit groups with its card numbers replaced, and how many they are.

    A place counts if no earlier one that overlaps it holds a valid number. The
    pseudonym must leave that so, and is permuted again until it does; then the same
    places are found on the way back.
    """
    places, now, starts = _card_places(text), list(text), defaultdict(list)
    for rank, (a, b) in enumerate(places):
        starts[a].append((rank, b))

    def valid(place: tuple[int, int]) -> bool:
        return _is_card("".join(now[slice(*place)]))

    replaced = 0
    for rank, (a, b) in reversed([*enumerate(places)]) if back else enumerate(places):
        if not valid((a, b)):
            continue
        before = [(s, e) for s in range(a - CARD_WIDTH, b) for r, e in starts.get(s, ()) if r < rank and e > a]
        if any(map(valid, before)):
            continue
        now[a:b] = _card("".join(now[a:b]), key, back)
        while any(map(valid, before)):
            now[a:b] = _card("".join(now[a:b]), key, back)
        replaced += 1
    return "".join(now), replaced


def _address(text: str, key: bytes, back: bool) -> str | None:
    try:
        return str(ipaddress.IPv4Address(permuted(int(ipaddress.IPv4Address(text)), 1 << 32, key, back)))
    except ValueError:
        return None


FIRST_DAY, DAYS = datetime.date(1900, 1, 1), 73049


def _date(text: str, key: bytes, back: bool) -> str | None:
    """Any day of 1900 to 2099 becomes another one in the same notation.

    Months and days written with one digit get such ones again, so that the way back
    knows how they were written.
    """
    fields, mark = re.findall(r"\d+", text), re.search(r"\D", text)[0]
    order = (0, 1, 2) if len(fields[0]) == 4 else (2, 1, 0) if mark == "." else (2, 0, 1)
    try:
        day = (datetime.date(*(int(fields[i]) for i in order)) - FIRST_DAY).days
    except ValueError:
        return None
    if not 0 <= day < DAYS:
        return None
    while True:
        day = permuted(day, DAYS, key, back)
        new = FIRST_DAY + datetime.timedelta(day)
        parts = dict(zip(order, (new.year, new.month, new.day)))
        written = [str(parts[i]).zfill(len(f)) for i, f in enumerate(fields)]
        if [*map(len, written)] == [*map(len, fields)]:
            return mark.join(written)


_SOCIAL_SECURITY = r"\b(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}\b"


def _social_security(text: str, key: bytes, back: bool) -> str:
    """Numbers that are never given out are passed over."""
    while True:
        text = _characters(text, key, back)
        if re.fullmatch(_SOCIAL_SECURITY, text):
            return text


def _iban_check(text: str) -> str:
    """The two digits behind the country of an account number: the whole leaves 1 when divided by 97."""
    plain = text.replace(" ", "")
    return f"{98 - int(''.join(str(int(c, 36)) for c in plain[4:] + plain[:2] + '00')) % 97:02}"


def _iban(text: str, key: bytes, back: bool) -> str | None:
    """The country stays and the check digits follow. A word behind the number may look like part of it."""
    valid = lambda t: len(t.replace(" ", "")) >= 15 and t[2:4] == _iban_check(t)
    ends = [m.end() for m in re.finditer(r"\w+", text)][::-1]
    for i, end in enumerate(ends):
        now, longer = text[:end], [text[end:e] for e in ends[:i]]
        if valid(now):
            while True:
                now = now[:4] + _characters(now[4:], key, back)
                now = now[:2] + _iban_check(now) + now[4:]
                if not any(valid(now + rest) for rest in longer):
                    return now + text[end:]
    return None


def _phone(text: str, key: bytes, back: bool) -> str:
    """The country code stays."""
    code = re.match(r"\+\d+", text)[0]
    return code + _characters(text[len(code):], key, back)


def _mailbox(text: str, key: bytes, back: bool) -> str:
    name, _, host = text.partition("@")
    return f"{_characters(name, key, back)}@{host}"


@dataclass(frozen=True)
class Kind:
    pattern: str
    #: The pseudonym of a value, or None if the value isn't valid.
    replace: Callable[[str, bytes, bool], str | None]
    #: The kind whose values these are in another notation, and whose pseudonyms they share.
    like: str = ""


KINDS = {
    "email": Kind(r"[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _mailbox),
    "phone": Kind(r"\+\d{1,3}[ -](?:\(\d{2,4}\)|\d{2,4})(?:[ -]?\d{2,4}){2,3}(?!\d)", _phone),
    "local_phone": Kind(r"(?<![\d-])(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4}(?!-?\d)", _characters),
    "date": Kind(r"\b(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})\b", _date),
    "ip": Kind(r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)", _address),
    "social_security": Kind(_SOCIAL_SECURITY, _social_security),
    "dotted_card": Kind(r"(?<![\d.])\d{4}(?:\.\d{4}){3}(?!\.?\d)", _card, like="card"),
    "iban": Kind(r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _iban),
}
# A card is looked for in the whole row of digit groups around it, up to the next value of another kind.
_OTHER = "|".join(KINDS[name].pattern for name in ("local_phone", "date", "ip", "social_security"))
KINDS["card"] = Kind(rf"(?<!\d)\d(?:\d|[ -](?!{_OTHER})\d){{12,}}(?!\d)", _card)
#: The text is searched once for each of these. Later ones may change a value again, so the way back takes them in reverse.
PASSES = [
    re.compile("|".join(f"(?P<{name}>{KINDS[name].pattern})" for name in names))
    for names in (["email"], ["iban"], [name for name in KINDS if name not in ("email", "iban")])
]


def pseudonymised(text: str, key: bytes, back: bool = False) -> tuple[str, list[str]]:
    """``text`` with its personal values replaced, and the kinds of those values by pass, then place."""
    found = []

    def replace(m: re.Match) -> str:
        name = m.lastgroup
        secret = hashlib.blake2b((KINDS[name].like or name).encode(), key=key).digest()
        if name == "card":
            new, times = _cards(m[0], secret, back)
            found.extend([name] * times)
            return new
        new = KINDS[name].replace(m[0], secret, back)
        if new is None:
            return m[0]
        found.append(name)
        return new

    for values in reversed(PASSES) if back else PASSES:
        if values is not PASSES[0] or "@" in text:
            text = values.sub(replace, text)
    return text, found


def without_personal_data(docs: DataFrame, key: str, column: str = "text", back: bool = False) -> DataFrame:
    """``docs`` with pseudonyms in ``column`` and the kinds replaced in ``replaced``, in place of such a column.

    ``key`` is a secret of at most 64 bytes; ``back`` turns pseudonyms into the
    values they stand for. Values that fail their check, such as card numbers with a
    wrong last digit, stay. Null texts stay null, with nothing replaced. Equal
    values get equal pseudonyms in all rows.
    """
    given, secret = docs.drop("replaced"), key.encode()

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, []) if t is None else pseudonymised(t, secret, back) for t in batch[column].to_pylist()]
            at = batch.schema.get_field_index(column)
            columns = [*batch.columns, pa.array([f for _, f in done], pa.list_(pa.string()))]
            columns[at] = pa.array([t for t, _ in done], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "replaced"])

    return given.mapInArrow(replaced, extended(given.schema, "replaced array<string>"))


def pseudonymised_documents(spark, data_dir: str) -> DataFrame:
    """Every document's text with pseudonyms.

    The key comes from the setting ``spark.wxlake.pseudonym.key``. Without one, a
    random key is drawn for this call and kept nowhere: values still link documents
    of the result, but nobody can turn them back.
    """
    key = spark.conf.get("spark.wxlake.pseudonym.key", None) or secrets.token_hex(32)
    return without_personal_data(documents(spark, data_dir).select("doc_id", "text"), key)
