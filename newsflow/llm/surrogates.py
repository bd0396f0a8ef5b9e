"""Replace personal data in texts by surrogates of the same kind and format.

The same value always gets the same surrogate, in every text, and different
values get different ones. Digits and letters of a value are shuffled by a keyed
permutation of all values with its format, which keeps them distinct by itself.
Given names, family names and mail domains are drawn by a keyed hash and can collide. All distinct
values and their surrogates are therefore compared once: of values with the same
surrogate the first keeps it, and the others draw again until all differ.

A name is found by its title. Its given and family name have a surrogate each, and
every other mention of them in the same text gets it too, with or without a title.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.tables import written

#: Gender by title; an empty one fits both.
_TITLES = {"Dr": "", "Dr.": "", "Prof": "", "Prof.": "", "Professor": "", "Doctor": "", "доктор": "",
           "Sir": "m", "Sr.": "m", "Miss": "f", "Mme": "f", "Sra.": "f", "Mr": "m", "Mr.": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "г-н": "m",
           "Mrs": "f", "Mrs.": "f", "Ms": "f", "Ms.": "f", "Frau": "f", "Madame": "f", "Señora": "f", "г-жа": "f"}
_NAMES = {("latin", "f"): "Alma Clara Edith Flora Greta Helen Irma Julia Laura Marta Nora Olga Paula Rosa Sonia Vera",
          ("latin", "m"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leon Martin Oscar Paul Robert Simon Victor",
          ("cyrillic", "f"): "Алла Вера Галина Дарья Елена Зоя Ирина Лидия Мария Нина Ольга Софья",
          ("cyrillic", "m"): "Антон Борис Вадим Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел"}
_SYLLABLES = {"latin": "ba den fel gar hol kin lor mas nor pel ran sten tor val wen zim",
              "cyrillic": "бар вол гор дан зем кар лом мор нар пет рог сав тал фед чер шум"}
_ENDINGS = {("latin", "f"): "er", ("latin", "m"): "er", ("cyrillic", "f"): "ова", ("cyrillic", "m"): "ов"}

# Letters, also after a hyphen or apostrophe, without a possessive ending.
_LETTERS = r"[^\W\d_]+(?:(?:-|['’](?!s(?!\w)))[^\W\d_]+)*"
_LOWER = "".join(c for c in map(chr, range(0x530)) if c.islower())
_CAPITAL = rf"[^\W\d_{_LOWER}]"
_WORD = _CAPITAL + _LETTERS
_INITIALS = rf"(?:{_CAPITAL}\. ?)*"
_MORE = r"(?:[ ./-]?[ (]?\d\)?)"
_TITLE = "|".join(map(re.escape, sorted(_TITLES, key=len, reverse=True)))
_SECRET = r"password|passwd|passphrase|secret|token|api[ _-]?key|access[_-]?key"

#: Kinds of personal data; where two start at the same place, the earlier kind counts.
#: A group named ``value`` is the part to replace.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4})(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: \d[A-Z0-9]{0,2})?)(?!\w)",
    # United States; Russia; Spain; United Kingdom.
    "identity": r"(?<![\w-])(?:\d{3}-\d\d-\d{4}|\d{3}-\d{3}-\d{3} \d\d|(?:\d{8}|[XYZ]-?\d{7})-?[A-HJ-NP-TV-Z]"
                r"|[A-CEGHJ-PR-TW-Z]{2} ?\d\d ?\d\d ?\d\d ?[A-D])(?![\w-])",
    # With a country code, at first those with a fixed length; then national forms of North America, Russia, France and others with a leading zero.
    "phone": rf"\+[17]{_MORE}{{10}}(?!\d)|\+33{_MORE}{{9}}(?!\d)|\+\d{_MORE}{{7,14}}(?!\d)"
             r"|(?<![\w.+-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-]|\.\d)"
             r"|(?<![\w.+-])8[ -]?\(?\d{3}\)?[ -]?\d{3}-\d\d-\d\d(?![\w-])|(?<![\w.+-])0\d(?:[ .-]?\d\d){4}(?![\w-]|[ .]\d)"
             r"|(?<![\w.+-])\(?0\d{1,4}\)?[ /-]\d{3,4}[ -]?\d{3,5}(?![\w-]|[ .]\d)",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "key": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
    "secret": rf"(?i:{_SECRET})[\"']?\s*(?:=>|:=|[:=])\s*[\"']?(?P<value>[^\s\"']{{6,}})",
    "name": rf"(?<!\w)(?P<title>{_TITLE}) {_INITIALS}(?P<first>{_WORD})(?: {_INITIALS}(?P<second>{_WORD}))?",
}
_FIND = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
_DIGITS = re.compile(r"\d[ ().+/-]{0,3}\d")
#: What a text must hold for a kind to be looked for.
_HINTS = {"email": re.compile("@"), "key": re.compile("AKIA"), "secret": re.compile(_SECRET, re.IGNORECASE),
          "name": re.compile(f"(?:{_TITLE}) ")}


class Surrogates:
    """Surrogates under one secret key."""

    def __init__(self, key: bytes):
        self.key = key

    def _number(self, *parts) -> int:
        text = "\x00".join(map(str, parts)).encode("utf-8", "surrogatepass")
        return int.from_bytes(hmac.digest(self.key, text, hashlib.sha256), "big")

    def _permuted(self, value: int, size: int, *tweak) -> int:
        """A keyed permutation of range(size): Feistel rounds, repeated until the result lies inside."""
        half = max(1, -(-(size - 1).bit_length() // 2))
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for turn in range(6):
                left, right = right, left ^ (self._number(*tweak, size, turn, right) & mask)
            value = left << half | right
            if value < size:
                return value

    def _shuffled(self, kind: str, text: str, keep: set[int] = frozenset()) -> str:
        """Permute digits and ASCII letters at once, each place staying in its alphabet."""
        digits, lower, upper = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        if re.fullmatch("[0-9a-f]*", text) and re.search("[a-f]", text):
            digits = lower = "0123456789abcdef"
        alphabets = [None if k in keep else next((a for a in (digits, lower, upper) if c in a), None)
                     for k, c in enumerate(text)]
        value, size = 0, 1
        for c, alphabet in zip(text, alphabets):
            if alphabet:
                value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
        form = "".join(c if a is None else a[0] for c, a in zip(text, alphabets))
        value = self._permuted(value, size, kind, form) if size > 1 else value
        out = []
        for c, alphabet in zip(reversed(text), reversed(alphabets)):
            if alphabet:
                value, place = divmod(value, len(alphabet))
                c = alphabet[place]
            out.append(c)
        return "".join(reversed(out))

    def of(self, kind: str, value: str, attempt: int = 0) -> str:
        """The surrogate of a value; further attempts draw others."""
        return getattr(self, f"_{kind}", self._plain)(kind if not attempt else f"{kind} {attempt}", value)

    def _plain(self, kind: str, value: str) -> str:
        return self._shuffled(kind, value)

    def _email(self, kind: str, value: str) -> str:
        local, domain = value.rsplit("@", 1)
        number, word = self._number(kind, "domain", domain.lower()), ""
        for _ in range(9):
            number, place = divmod(number, 26)
            word += chr(97 + place)
        return f"{self._shuffled(kind, local)}@{word}.example"

    def _address(self, kind: str, value: str) -> str:
        parts = [int(p) for p in value.split(".")]
        inner = [k for k, p in enumerate(parts) if 0 < p < 255]
        number = 0
        for k in inner:
            number = number * 254 + parts[k] - 1
        number = self._permuted(number, 254 ** len(inner), kind, [p for p in parts if not 0 < p < 255]) if inner else 0
        for k in reversed(inner):
            number, part = divmod(number, 254)
            parts[k] = part + 1
        return ".".join(map(str, parts))

    def _phone(self, kind: str, value: str) -> str:
        country = re.match(r"\+\d+(?=\D)", value)
        return self._shuffled(kind, value, set(range(country.end() if country else 0)))

    def _card(self, kind: str, value: str) -> str:
        """The first digit stays, and a valid check digit stays valid."""
        places = [k for k, c in enumerate(value) if c.isdigit()]
        out = list(self._shuffled(kind, value, {places[0], places[-1]}))
        off = int(value[places[-1]]) - _check_digit([value[k] for k in places[:-1]])
        out[places[-1]] = str((_check_digit([out[k] for k in places[:-1]]) + off) % 10)
        return "".join(out)

    def _key(self, kind: str, value: str) -> str:
        return value[:4] + self._shuffled(kind, value[4:])

    def _iban(self, kind: str, value: str) -> str:
        """The country stays, and valid check digits stay valid."""
        rest = self._shuffled(kind, value[4:])
        off = int(value[2:4]) - _iban_digits(value[:2], value[4:])
        return f"{value[:2]}{(_iban_digits(value[:2], rest) + off - 2) % 97 + 2:02d}{rest}"

    def _given(self, kind: str, value: str) -> str:
        """Same gender and script; further attempts add a second name."""
        gender, name = value.split(" ", 1)
        script = _script(name)
        firsts, syllables = _NAMES[script, gender].split(), _SYLLABLES[script].split()
        if name in firsts:
            firsts.remove(name)
        number, first = divmod(self._number(kind, value), len(firsts))
        return firsts[first] if kind == "given" else f"{firsts[first]}-{_joined(number, syllables, kind)}"

    def _family(self, kind: str, value: str) -> str:
        gender, name = value.split(" ", 1)
        script = _script(name)
        return _joined(self._number(kind, value), _SYLLABLES[script].split(), kind) + _ENDINGS[script, gender]


def _script(name: str) -> str:
    return "cyrillic" if re.search("[а-яА-Я]", name) else "latin"


def _joined(number: int, syllables: list[str], kind: str) -> str:
    """A name whose length grows with the attempts, so that any number of values finds names of its own."""
    word, attempt = "", int(kind.partition(" ")[2] or 0)
    for _ in range(3 + attempt):
        number, place = divmod(number, len(syllables))
        word += syllables[place]
    return word.capitalize()


def _iban_digits(country: str, rest: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in f"{rest}{country}00" if c != " ")) % 97


def _check_digit(digits: list[str]) -> int:
    total = sum(sum(divmod(2 * int(d), 10)) if k % 2 == 0 else int(d) for k, d in enumerate(reversed(digits)))
    return -total % 10


class Found(NamedTuple):
    """A place in a text, and the kind and value that decide its surrogate."""

    start: int
    end: int
    kind: str
    value: str


def _names(text: str) -> Iterator[Found]:
    """Given and family names after a title, and all other mentions of them."""
    kinds: dict[str, str] = {}
    genders: dict[str, str] = {}
    for match in _FIND["name"].finditer(text):
        first, second = match["first"], match["second"]
        for word, kind in ((first, "given"), (second, "family")) if second else ((first, "family"),):
            kinds.setdefault(word, kind)
            genders[word] = genders.get(word) or _TITLES[match["title"]]
    if not kinds:
        return
    values = {}
    for word, kind in kinds.items():
        # Latin family names are the same for both genders.
        same = kind == "family" and _script(word) == "latin"
        values[word] = f"{'m' if same else genders[word] or 'm'} {word}"
    for match in re.finditer(_LETTERS, text):
        if match[0] in kinds:
            yield Found(*match.span(), kinds[match[0]], values[match[0]])


def find(text: str | None) -> list[Found]:
    """Personal data in a text, in its order; numbers over 255 make no network address."""
    if not text:
        return []
    found = []
    for rank, (kind, pattern) in enumerate(_FIND.items()):
        if not _HINTS.get(kind, _DIGITS).search(text):
            continue
        if kind == "name":
            found += [(f.start, rank, f) for f in _names(text)]
            continue
        for match in pattern.finditer(text):
            group = "value" if kind == "secret" else 0
            if kind != "address" or all(int(p) < 256 for p in match[0].split(".")):
                found.append((match.start(group), rank, Found(*match.span(group), kind, match[group])))
    out: list[Found] = []
    for _, _, place in sorted(found):
        if not out or place.start >= out[-1].end:
            out.append(place)
    return out


def clashing(docs: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, attempt) of the values whose first surrogate another value has too."""
    own = Surrogates(key)

    def values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {(m.kind, m.value) for text in batch["text"] for m in find(text)}
            yield pd.DataFrame([(k, v, own.of(k, v)) for k, v in found], columns=["kind", "value", "surrogate"])

    def again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(surrogate=[own.of(k, v, a) for k, v, a in batch[["kind", "value", "attempt"]].itertuples(index=False)])

    drawn = written(docs.select("text").mapInPandas(values, "kind string, value string, surrogate string")
                    .distinct().withColumn("attempt", F.lit(0)), "surrogates")
    settled = drawn
    while True:
        # The earliest attempt keeps a surrogate, then the smallest value.
        keepers = settled.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("keeper"), F.count(F.lit(1)).alias("n"))
        losers = (settled.join(keepers.where("n > 1"), ["kind", "surrogate"])
                  .where("value != keeper.value").select("kind", "value", (F.col("attempt") + 1).alias("attempt")).checkpoint())
        if losers.isEmpty():
            return settled.where("attempt > 0").select("kind", "value", "attempt")
        redrawn = losers.withColumn("surrogate", F.lit("")).mapInPandas(again, "kind string, value string, attempt int, surrogate string")
        settled = (settled.join(losers.select("kind", "value"), ["kind", "value"], "left_anti")
                   .unionByName(redrawn).checkpoint())


def replace_private(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """The rows with personal data in ``text`` replaced; all else stays as it is.

    Null and empty texts stay. Rows may repeat and have any other columns."""
    own = Surrogates(key)
    clashes = clashing(docs.select(F.col(text).alias("text")), key)
    place = docs.columns.index(text)

    def replaced(value: str | None, attempts: dict) -> str | None:
        parts, at = [], 0
        for m in find(value):
            parts += [value[at : m.start], own.of(m.kind, m.value, attempts.get((m.kind, m.value), 0))]
            at = m.end
        return "".join(parts) + value[at:] if parts else value

    if clashes.isEmpty():
        @F.pandas_udf("string")
        def rewrite(texts: pd.Series) -> pd.Series:
            return texts.map(lambda t: replaced(t, {}))

        return docs.withColumn(docs.columns[place], rewrite(F.col(text)))

    @F.pandas_udf("array<struct<kind:string,value:string>>")
    def held(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "value": v} for k, v in sorted({(m.kind, m.value) for m in find(t)})])

    @F.pandas_udf("string")
    def rewrite_with(texts: pd.Series, special: pd.Series) -> pd.Series:
        return pd.Series([replaced(t, {} if s is None else {(e["kind"], e["value"]): e["attempt"] for e in s})
                          for t, s in zip(texts, special)], dtype=object)

    # Texts with values that drew again learn which; rows get a number, as ids may repeat.
    rows = written(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "surrogate_rows")
    special = (rows.select("number", F.explode(held(F.col(f"row.{text}"))).alias("e")).select("number", "e.*")
               .join(clashes, ["kind", "value"]).groupBy("number")
               .agg(F.collect_list(F.struct("kind", "value", "attempt")).alias("special")))
    new = rewrite_with(F.col(f"row.`{text}`"), F.col("special"))
    return rows.join(special, "number", "left").select(
        *[new.alias(c) if k == place else F.col(f"row.`{c}`") for k, c in enumerate(docs.columns)])
