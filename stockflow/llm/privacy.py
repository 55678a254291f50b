"""Personal data replaced by surrogates of the same kind.

Mail addresses, phone numbers, card numbers, network addresses, secrets and
names after a form of address are found by pattern.  Each is replaced by a
surrogate that a secret key determines:

* the same entity gets the same surrogate in every text, however it is written
  (upper or lower case, blanks and brackets in numbers);
* two entities never share one: each character moves by a keyed step that
  depends on the characters before it, which can be undone and so is one to one.
  No character stays what it was;
* the surrogate keeps length, layout, case and script, a card number its valid or
  invalid check digit, a given name an ending of its gender, and mail hosts end in
  a reserved domain.

Texts without personal data stay as they are, null and empty ones included.  Rows that repeat an id are
worked on one by one.
"""

from __future__ import annotations

import functools
import hashlib
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.words import batch_parts

#: Characters that may stand for each other: vowels and consonants of three scripts, and digits.  See _alphabet for others.
ALPHABETS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "àâäáãåèéêëìíîïòóôöõøùúûüæœ", "çñß", "0123456789",
             "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
HEX = ["0123456789abcdef"]
#: Forms of address, and the endings of surrogate given names.
FEMALE = ["Mrs", "Ms", "Miss", "Madame", "Mme", "Frau", "Señora", "Sra", "Госпожа", "Κυρία"]
MALE = ["Mr", "Monsieur", "Herr", "Señor", "Господин", "Κύριος"]
ENDINGS = {"female": {"latin": "a", "cyrillic": "а", "greek": "α"}, "male": {"latin": "o", "cyrillic": "о", "greek": "ο"}}
RESERVED_HOSTS = ("example.com", "example.net", "example.org", "example")

#: How phone numbers are written without a country code.  Groups of these sizes are no dates, amounts or ISBNs.
NATIONAL = [r"(?:1[ .-])?[2-9]\d{2}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}", r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})",
            r"0\d{2}[ -]\d{4}[ -]\d{4}", r"0\d{3}[ -]\d{3}[ -]\d{4}", r"0\d{4} \d{3} \d{3}", r"0\d{2,3}[ /]\d{3} \d\d \d\d",
            r"0\d{2,4}[ /-]\d{6,8}"]
#: Words after which any seven digits or more are a phone number.
PHONE_WORDS = "telephone|telefon|tel[eé]fono|tel|phone|mobile|m[oó]vil|cell|celular|fax|whatsapp"

#: Letters, accents written apart, and marks inside a name as in O'Neil, but not the one before a possessive s.
_NAME = r"[^\W\d_a-zà-ÿа-яα-ω](?:[^\W\d_]|[\u0300-\u036F]|['’-](?!s\b)(?=[^\W\d_]))+"
PATTERN = re.compile(
    r"(?P<email>(?<![\w.%+-])[\w.%+-]+@(?:[\w-]+\.)+[A-Za-z]{2,}(?![\w-]))"
    r"|(?P<address>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
    r"|(?P<card>(?<![\d.+-])(?:\d{4}[ -]?){3}\d{4}(?![\d-])|(?<![\d.+-])3[47]\d{2}[ -]?\d{6}[ -]?\d{5}(?![\d-]))"
    r"|(?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,5}){1,4}(?!\d)"
    r"|(?<![\w(])\((?:\d{3}\) ?\d{3}[ .-]\d{4}|\d{2}\) ?\d{4,5}[ .-]\d{4}|0\d{1,4}\) ?\d{2,4}(?:[ .-]?\d{2,4}){1,3})(?!\d)"
    rf"|(?<![\w.,:/+-])(?<!\d )(?:{'|'.join(NATIONAL)})(?!\w|[.,:/-]\d| \d))"
    rf"|(?i:\b(?:{PHONE_WORDS})\b(?: ?(?:number|no|nr)\b)?)[.:# ]{{1,3}}(?P<named_phone>(?=(?:[ .-]?\d){{7}})\d{{2,15}}(?:[ .-]\d{{2,5}}){{0,4}}(?!\w))"
    r"|(?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b[\"']?\s*[=:]\s*[\"']?)(?P<secret>[\w+/-]{12,})"
    r"|(?P<hash>(?<!\w)(?=[0-9a-fA-F]*\d)(?=\d*[a-fA-F])[0-9a-fA-F]{32,64}(?!\w))"
    rf"|\b(?:(?P<female>{'|'.join(FEMALE)})|(?P<male>{'|'.join(MALE)}))\b\.? (?P<name>{_NAME}(?: {_NAME})?)")
#: What every match has: without it a text needs no closer look.
HINT = re.compile(rf"@|\d[ ./-]\d|\d{{4}}|[0-9a-fA-F]{{32}}|\+\d|\(\d|(?i:token|secret|passw|key)|\b(?:{'|'.join(FEMALE + MALE)})\b")


@functools.lru_cache(maxsize=1 << 16)
def _alphabet(char: str, alphabets: tuple[str, ...]) -> str | None:
    """The characters that may replace a lower-case one; none for marks and blanks.

    Letters that no list has, of any script, are replaced by others of their script within their block of 256 characters.
    """
    found = next((a for a in alphabets if char in a), None)
    if found or not char.isalpha() or alphabets == tuple(HEX):
        return found
    script, start = unicodedata.name(char, "").split(" ")[0], ord(char) & ~0xFF
    block = "".join(c for c in map(chr, range(start, start + 256))
                    if c.isalpha() and c.upper().lower() == c and len(c.upper()) == 1 and unicodedata.name(c, "").split(" ")[0] == script
                    and not any(c in a for a in alphabets))
    return block if char in block and len(block) > 1 else None


def move(text: str, key: bytes, kind: str, alphabets: list[str]) -> str:
    """Every character of an alphabet moved on in it by a keyed step; others stay."""
    places = [(char, low := char.lower(), _alphabet(low, tuple(alphabets))) for char in text]
    state = hashlib.blake2b(f"{kind} {sum(a is not None for _, _, a in places)}".encode(), key=key, digest_size=8)
    out = []
    for char, low, alphabet in places:
        if alphabet is None:
            out.append(char)
            continue
        step = 1 + int.from_bytes(state.digest(), "big") % (len(alphabet) - 1)
        new = alphabet[(alphabet.index(low) + step) % len(alphabet)]
        out.append(new.upper() if char != low and len(new.upper()) == 1 else new)
        state.update(low.encode())
    return "".join(out)


def check_sum(digits: str) -> int:
    """Luhn sum of a card number, modulo ten; zero for a valid one."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def _card(text: str, key: bytes) -> str:
    moved = move(text[:-1], key, "card", ALPHABETS)
    own, new = (re.sub(r"\D", "", x) for x in (text, moved + "0"))
    # The last digit is one to one too: it keeps the sum that the number had.
    return moved + str((check_sum(own) - check_sum(new)) % 10)


def _email(text: str, key: bytes) -> str:
    name, _, host = text.rpartition("@")
    rest = next((r for r in RESERVED_HOSTS if host.lower() == r or host.lower().endswith("." + r)), "")
    own = host[:len(host) - len(rest)].rstrip(".")
    end = host[len(host) - len(rest):] if rest else "EXAMPLE" if host.isupper() else "example"
    name, _, own = move(f"{name}@{own}", key, "email", ALPHABETS).rpartition("@")
    return f"{name}@{own}{'.' if own else ''}{end}"


def _address(text: str, key: bytes) -> str:
    out, state = [], hashlib.blake2b(b"address", key=key, digest_size=8)
    for number in text.split("."):
        out.append(str((int(number) + 1 + int.from_bytes(state.digest(), "big") % 255) % 256))
        state.update(f"{int(number)}.".encode())
    return ".".join(out)


def _script(text: str) -> str:
    return next((s for s, letters in {"cyrillic": "[а-яё]", "greek": "[α-ω]", "latin": "[a-z]"}.items()
                 if re.search(letters, text.lower())), "other")


@functools.lru_cache(maxsize=1 << 16)
def surrogate(kind: str, text: str, key: bytes) -> str:
    """What stands for an entity; ``kind`` is a group of PATTERN, ``female`` or ``male`` for given names."""
    if kind in ("card", "email", "address"):
        return {"card": _card, "email": _email, "address": _address}[kind](text, key)
    if kind in ("phone", "named_phone"):
        country = re.match(r"\+\d+(?=\D)", text)
        at = country.end() if country else 0
        return text[:at] + move(text[at:], key, f"phone {text[:at]}", ALPHABETS)
    if kind in ENDINGS:
        end = ENDINGS[kind].get(_script(text), "")
        return move(text, key, "given name", ALPHABETS) + (end.upper() if text.isupper() else end)
    is_hex = kind in ("secret", "hash") and re.fullmatch(r"[0-9a-fA-F]+", text)
    new = move(text, key, "name" if kind == "name" else "secret", HEX if is_hex else ALPHABETS)
    return new.upper() if is_hex and text.isupper() else new


def replace_entities(text: str, key: bytes) -> tuple[str, int]:
    """A text with surrogates, and how many entities were replaced."""
    if not HINT.search(text):
        return text, 0
    count, names, given = 0, {}, {}

    def swap(match: re.Match) -> str:
        nonlocal count
        count += 1
        whole, kind = match[0], match.lastgroup
        if kind != "name":
            start = match.start(kind) - match.start()
            new = surrogate(kind, match[kind], key)
            # Two entities of one text must stay apart, whatever their kinds.
            while given.setdefault(new.lower(), match[kind].lower()) != match[kind].lower() and re.sub(
                    r"\W", "", given[new.lower()]) != re.sub(r"\W", "", match[kind].lower()):
                new = surrogate(kind, new, key)
            return whole[:start] + new + whole[start + len(match[kind]):]
        parts = match["name"].split(" ")
        if len(parts) == 2:
            names[parts[0]] = surrogate("female" if match["female"] else "male", parts[0], key)
        names[parts[-1]] = surrogate("name", parts[-1], key)
        return whole[:match.start("name") - match.start()] + " ".join(names[p] for p in parts)

    changed = PATTERN.sub(swap, text)
    if names:
        # The same people without a form of address; surrogates never contain a blank, so they are not met again.
        alone = re.compile(rf"(?<![\w@.])(?:{'|'.join(map(re.escape, sorted(names.keys() - set(names.values()), key=len, reverse=True))) or '(?!)'})(?!\w)")
        changed = alone.sub(lambda m: names[m[0]], changed)
    return changed, count


def replace_private(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with surrogates in ``text_col``, and ``n_entities``: how many were replaced.

    A column of ``docs`` that is already called ``n_entities`` is replaced.
    """
    docs = docs.drop("n_entities")
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in batch_parts(whole, place)):
            found = [(t, 0) if not t else replace_entities(t, key) for t in batch.column(place).to_pylist()]
            columns = list(batch.columns)
            columns[place] = pa.array([t for t, _ in found], pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in found], pa.int64())],
                                             names=[*batch.schema.names, "n_entities"])

    schema = docs.select("*", F.lit(0).cast("long").alias("n_entities")).schema
    return docs.mapInArrow(run, schema)
