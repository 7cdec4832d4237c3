"""Replace personal data by keyed surrogates of the same kind and format.

Detected are e-mail addresses, phone numbers, IP addresses, card and account
numbers, access keys, and names: behind a form of address, or a usual given name with a
capitalized word behind it.  Other mentions of a detected name in the same text are
replaced too, unless the word stands alone and is an ordinary word as well
("Will you come?").  Other names are not found.

A value gets the same surrogate wherever it occurs, so references stay intact, and two
values never share one.  Digits stay digits, letters keep case and script,
separators stay, and card numbers keep their check sum: the key permutes all values of one
format, and no value stays where it is.  So numbers cannot collide, even if a corpus holds every value of
a short format.  Names keep gender and script; all distinct names of the corpus
draw together, and a surrogate that is taken is drawn again, longer in the end.  Given names
and surnames are values of their own, so a family keeps one surname in all texts.

Defined results: null and empty texts stay as they are; texts without personal
data come back unchanged, byte for byte; a column ``n_replaced`` is replaced.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T

from blotter.llm.tables import saved

# Forms of address: f for women, m for men, n for either.
TITLES = {"Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Mme": "f", "Señora": "f", "Sra": "f",
          "Госпожа": "f", "Г-жа": "f", "Mr": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "Sr": "m",
          "Господин": "m", "Г-н": "m", "Dr": "n", "Prof": "n"}
# Given names to draw from, by script and gender.
GIVEN = {("latin", "f"): "Anna Clara Elena Julia Laura Maria Nora Sofia Vera Alice".split(),
         ("latin", "m"): "Adam David Felix Hugo Leon Martin Oscar Paul Simon Victor".split(),
         ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
         ("cyrillic", "m"): "Антон Борис Виктор Иван Лев Олег Павел Роман".split()}
# Usual given names that mark a name without a form of address.
USUAL = """Andrew Anthony Barbara Brian Charles Christopher Daniel Deborah Dennis Donald Dorothy Edward Elizabeth Emily
Eric Frances Gary George Gregory Helen Henry James Jane Jason Jeffrey Jennifer Jessica John Jonathan Joseph Joshua
Karen Kathleen Kenneth Kevin Kimberly Larry Linda Lisa Margaret Mary Matthew Melissa Michael Michelle Nancy Nicholas
Patricia Peter Raymond Rebecca Richard Robert Ronald Ryan Samuel Sandra Sarah Scott Sharon Stephen Steven Susan Thomas
Timothy William Hans Jürgen Klaus Wolfgang Ursula Monika Petra Jean Pierre Jacques François Isabelle Carlos José Juan
Carmen Miguel Иван Мария""".split()
# Ordinary words that are names too.
ORDINARY = set("""art baker bell bill black brown bush carpenter cook cross dawn day drew drop faith field fisher
forest glass grace grant gray green hall hart hill hope house hunter joy king klein lane lang long
mark may miller moon north page park penny pool price reed rich rock rose rush sage short singer
stone storm sue summer taylor violet walker ward white will wolf wood young""".split())
VOWELS = {"latin": "aeiou", "cyrillic": "аеиоу"}
CONSONANTS = {"latin": "bdfgklmnprstvz", "cyrillic": "бвгдзклмнпрст"}
_CAP = r"[A-ZÀ-ÖØ-ÞА-Я][a-zß-öø-ÿа-яё]+(?:-[A-ZÀ-ÖØ-ÞА-Я][a-zß-öø-ÿа-яё]+)?"
# Only capitals are compared with the lists of names.
_CAPITAL = "(?=[" + "".join(sorted({n[0] for n in [*TITLES, *USUAL]})) + "])"
_TITLE = rf"(?:{'|'.join(TITLES)})"
_NAME = rf"(?!{_TITLE}(?!\w)){_CAP}"
MENTION = re.compile(rf"(?<!\w){_CAP}(?: {_CAP})*(?!\w)")
PATTERN = re.compile("|".join([
    r"(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})",
    r"(?P<key>(?<![A-Za-z0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[0-9A-Z]{16}|(?:sk|pk|ghp|xox[bp])[_-][A-Za-z0-9_-]{16,})(?![A-Za-z0-9]))",
    r"(?P<account>(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9]))",
    r"(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))",
    r"(?P<ip6>(?=[0-9A-Fa-f]{1,4}:)(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:]))",
    r"(?P<phone>(?<![\w+])\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{2,4}){2,5}(?!\d)"
    r"|(?<![\w+(])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d))",
    r"(?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]))",
    r"(?P<social>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))",
    rf"(?P<name>{_CAPITAL}(?<!\w){_TITLE}\.? (?:{_TITLE}\.? )*{_NAME}(?: {_NAME})?"
    rf"|{_CAPITAL}(?<!\w)(?:{'|'.join(USUAL)}) {_NAME}(?!\w))"]))
# Texts without a digit, an at sign or a form of address need no closer look.
SCREEN = f"[0-9@]|::|{_CAPITAL}(?:{'|'.join([*TITLES, *USUAL])})"


class Draw:
    """A reproducible stream of choices for one value, from a secret key."""

    def __init__(self, key: str, *parts: object):
        self.key, self.parts, self.turn, self.pool = key.encode(), "\x1f".join(map(str, parts)), 0, 0

    def below(self, n: int) -> int:
        if self.pool < 1 << 32:
            block = hmac.new(self.key, f"{self.parts}\x1f{self.turn}".encode(), hashlib.sha256).digest()
            self.pool, self.turn = int.from_bytes(block, "big") | 1 << 256, self.turn + 1
        self.pool, choice = divmod(self.pool, n)
        return choice


def _keyed(value: int, size: int, key: str, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``, or its inverse.

    A Feistel network permutes the next power of four; results beyond ``size`` go through it again.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, half // 8 + 1
    turns = range(8)[::-1] if back else range(8)
    while True:
        left, right = value >> half, value & mask
        if back:
            left, right = right, left
        for turn in turns:
            mixed = hashlib.shake_256(f"{key}\x1f{turn}\x1f{right}".encode()).digest(width)
            left, right = right, left ^ int.from_bytes(mixed, "big") & mask
        if back:
            left, right = right, left
        value = left << half | right
        if value < size:
            return value


def other_number(value: int, size: int, key: str) -> int:
    """Another number below ``size``: one step along a keyed cycle through all of them."""
    return _keyed((_keyed(value, size, key) + 1) % size, size, key, back=True)


def _same_classes(text: str, key: str, fixed: str = "") -> str:
    """Digits for digits and letters for letters; hexadecimal text stays hexadecimal."""
    hexadecimal = re.fullmatch(r"[0-9a-f:]+|[0-9A-F:]+", text) and (len(text) >= 32 or ":" in text)
    letters = "abcdef" if hexadecimal else "abcdefghijklmnopqrstuvwxyz"
    classes = {"0": "0123456789", "a": letters, "A": letters.upper()}
    kinds = ["0" if c in classes["0"] else "a" if c in classes["a"] else "A" if c in classes["A"] else c for c in text]
    value, size = 0, 1
    for c, kind in zip(text, kinds):
        if kind in classes:
            value, size = value * len(classes[kind]) + classes[kind].index(c), size * len(classes[kind])
    value, out = other_number(value, size, "\x1f".join([key, fixed, letters, *kinds])), []
    for kind in reversed(kinds):
        if kind in classes:
            value, place = divmod(value, len(classes[kind]))
            kind = classes[kind][place]
        out.append(kind)
    return "".join(reversed(out))


def _check_sum(digits: list[int]) -> int:
    return sum(d if i % 2 == 0 else (2 * d - 1) % 9 + 1 if d else 0 for i, d in enumerate(reversed(digits))) % 10


def _card(text: str, key: str) -> str:
    """Keeps the first digit and the check sum; the digits between are others."""
    old = [int(c) for c in text if c.isdigit()]
    total, middle = _check_sum(old), "".join(map(str, old[1:-1]))
    new = [old[0], *map(int, _same_classes(middle, key, f"card {old[0]} {total} {re.sub('[0-9]', '0', text)}")), 0]
    new[-1] = (total - _check_sum(new)) % 10
    digits = iter(new)
    return "".join(str(next(digits)) if c.isdigit() else c for c in text)


def _address(text: str, key: str) -> str:
    """Another IP address; first numbers without ordinary hosts (0, from 224) stay."""
    first, *rest = map(int, text.split("."))
    value, usual = int.from_bytes(bytes(rest), "big"), 1 <= first < 224
    size = 223 << 24 if usual else 1 << 24
    new = other_number((first - 1 << 24 if usual else 0) + value, size, f"{key}\x1fip{'' if usual else first}")
    return ".".join(map(str, [(new >> 24) + 1 if usual else first, *(new & 0xFFFFFF).to_bytes(3, "big")]))


def _surname(word: str, key: str, attempt: int) -> str:
    script = "cyrillic" if re.search("[А-я]", word) else "latin"
    draw = Draw(key, "surname", word, attempt)
    pairs = [CONSONANTS[script][draw.below(len(CONSONANTS[script]))] + VOWELS[script][draw.below(5)]
             for _ in range(4 + attempt // 4)]
    return "".join(pairs).capitalize()


def _given(word: str, gender: str, key: str, attempt: int) -> str:
    """A usual given name at first; once those are taken, one made of syllables."""
    script = "cyrillic" if re.search("[А-я]", word) else "latin"
    if gender == "n":
        known = {n: g for (s, g), pool in GIVEN.items() if s == script for n in pool}
        gender = known.get(word) or "fm"[Draw(key, "gender", word).below(2)]
    draw = Draw(key, "given", word, gender, attempt)
    if attempt < 2:
        return GIVEN[script, gender][draw.below(len(GIVEN[script, gender]))]
    pairs = [CONSONANTS[script][draw.below(len(CONSONANTS[script]))] + VOWELS[script][draw.below(5)]
             for _ in range(3 + attempt // 4)]
    ending = {("latin", "f"): "na", ("latin", "m"): "n", ("cyrillic", "f"): "на", ("cyrillic", "m"): "н"}
    return "".join(pairs).capitalize() + ending[script, gender]


def name_parts(name: str) -> tuple[list[str], list[tuple[str, str]]]:
    """The forms of address of a name, and (kind, word) for each word behind them."""
    words = name.split(" ")
    n = next(i for i, w in enumerate(words) if w.rstrip(".") not in TITLES)      # 0 without a form of address
    gender = next((g for w in words[:n] if (g := TITLES[w.rstrip(".")]) != "n"), "n")
    return words[:n], [*((f"given {gender}", w) for w in words[n:-1]), ("surname", words[-1])]


def surrogate(kind: str, value: str, key: str, attempt: int = 0) -> str:
    """The surrogate of a value; only names have more than one, for later attempts."""
    if kind == "surname":
        return _surname(value, key, attempt)
    if kind.startswith("given "):
        return _given(value, kind[-1], key, attempt)
    if kind == "ip":
        return _address(value, key)
    if kind == "card":
        return _card(value, key)
    if kind == "phone" and value[0] == "+":
        code = re.match(r"\+\d{1,3}(?=\D)|\+\d", value)[0]
        return code + _same_classes(value[len(code):], key, code)
    if kind == "email":
        local, domain = value.rsplit("@", 1)
        host, _, top = domain.rpartition(".")
        return f"{_same_classes(local, key, 'local')}@{_same_classes(host, key, 'host')}.{top}"
    return _same_classes(value, key)


def find(text: str) -> list[tuple[str, str]]:
    return list(dict.fromkeys(part for m in PATTERN.finditer(text) for part in (
        name_parts(m[0])[1] if m.lastgroup == "name" else [(m.lastgroup, m[0])])))


def substitute(text: str, new: dict[tuple[str, str], str]) -> tuple[str, int]:
    """``text`` with the surrogates of its (kind, value) pairs, and how many places changed."""
    def value(m: re.Match) -> str:
        if m.lastgroup != "name":
            return new[m.lastgroup, m[0]]
        titles, parts = name_parts(m[0])
        return " ".join([*titles, *(new[p] for p in parts)])

    names = {v: s for (k, v), s in sorted(new.items()) if k == "surname" or k.startswith("given ")}
    if not names:
        return PATTERN.subn(value, text)
    ordinary = {n for n in names if n.lower() in ORDINARY or re.search(rf"(?<!\w){re.escape(n.lower())}(?!\w)", text)}
    out, at, count = [], 0, 0

    def mention(m: re.Match) -> str:
        nonlocal count
        words = m[0].split(" ")
        if not any(w in names and w not in ordinary for w in re.split("[ -]", m[0])) and sum(w in names for w in words) < 2:
            return m[0]
        others = [names.get(w) or "-".join(names.get(part, part) for part in w.split("-")) for w in words]
        count += sum(w != other for w, other in zip(words, others))
        return " ".join(others)

    for m in PATTERN.finditer(text):
        out += [MENTION.sub(mention, text[at:m.start()]), value(m)]
        at, count = m.end(), count + 1
    out.append(MENTION.sub(mention, text[at:]))
    return "".join(out), count


def assign(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct (kind, value), without collisions.

    Only names draw against each other; for them there are always longer ones left.
    """
    is_name = (F.col("kind") == "surname") | F.col("kind").startswith("given ")
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            b["surrogate"] = [surrogate(k, v, key, a) for k, v, a in zip(b["kind"], b["value"], b["attempt"])]
            yield b

    schema = "kind string, value string, attempt int, surrogate string"
    numbers = (values.where(~is_name).withColumn("attempt", F.lit(0)).mapInPandas(draw, schema)
               .select("kind", "value", "surrogate"))
    values = values.where(is_name)
    taken = values.select(F.col("value").alias("surrogate"), F.lit(-1).alias("attempt"),
                          F.lit("").alias("kind"), F.lit("").alias("value"))
    settled, waiting, attempt = None, values, 0
    while True:
        drawn = waiting.withColumn("attempt", F.lit(attempt)).mapInPandas(draw, schema)
        everything = drawn.unionByName(taken)
        if settled is not None:
            everything = everything.unionByName(settled)
        first = Window.partitionBy("surrogate").orderBy("attempt", "kind", "value")
        ranked = saved(everything.withColumn("place", F.row_number().over(first)), "surrogates")
        settled = ranked.where("place = 1 AND attempt >= 0").drop("place")
        waiting = ranked.where("place > 1 AND attempt >= 0").select("kind", "value")
        if waiting.isEmpty():
            return settled.select("kind", "value", "surrogate").unionByName(numbers)
        attempt += 1


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every detected value replaced, and ``n_replaced`` added.

    Only texts that may hold personal data leave the scan; their surrogates
    are matched by a hash of the text, so no document key is needed.
    """
    docs = docs.drop("n_replaced")
    suspect = F.coalesce(F.col(text).rlike(SCREEN), F.lit(False))
    held = docs.where(suspect).withColumn("_hash", F.xxhash64(text))

    def detect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(h, k, v) for h, t in zip(b["_hash"], b["_text"]) for k, v in find(t)]
            yield pd.DataFrame(rows, columns=["_hash", "kind", "value"])

    found = saved(held.select("_hash", F.col(text).alias("_text"))
                  .mapInPandas(detect, "_hash bigint, kind string, value string").distinct(), "personal_data")
    drawn = assign(found.select("kind", "value").distinct(), key)
    by_text = found.join(drawn, ["kind", "value"]).groupBy("_hash").agg(
        F.collect_list(F.struct("kind", "value", "surrogate")).alias("_pairs"))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_replaced", T.IntegerType())])

    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts, counts = [], []
            for t, pairs in zip(b[text], b["_pairs"]):
                t, n = substitute(t, {(p["kind"], p["value"]): p["surrogate"] for p in pairs})
                texts.append(t)
                counts.append(n)
            b[text], b["n_replaced"] = texts, counts
            yield b.drop(columns=["_hash", "_pairs"])

    joined = held.join(by_text, "_hash", "left")
    changed = (joined.where("_pairs IS NOT NULL").select(*docs.columns, "_hash", "_pairs")
               .mapInPandas(replace, schema))
    same = joined.where("_pairs IS NULL").select(*docs.columns).unionByName(docs.where(~suspect))
    return changed.unionByName(same.withColumn("n_replaced", F.lit(0)))
