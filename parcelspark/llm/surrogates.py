"""Personal data replaced by surrogates that look alike.

Each detected entity gets a replacement that depends only on a secret key, the kind
of entity and its value, so an entity reads the same wherever it comes up. The
replacement is made by a keyed permutation of the characters' values (a Feistel
network on the string), so two entities of one form never get the same one, and
digits stay digits, vowels vowels, capitals capitals and Cyrillic Cyrillic. First names are
exchanged within lists of one gender. ``find_collisions`` checks a whole corpus for
surrogates that two entities share or that are themselves found in the texts.
"""

from __future__ import annotations

import hashlib
import re
import secrets
import warnings
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.tables import free_name, written
from parcelspark.sources.tables import read_table

ROUNDS = 8

# Common first names, by the gender they are mostly given to.
MALE = (
    "James John Robert Michael William David Richard Joseph Thomas Charles Daniel Paul Mark George Peter Hans Klaus Jürgen Stefan Pierre Jean Michel Luc José Carlos Juan Miguel Pedro "
    "Matthew Anthony Steven Andrew Kenneth Kevin Brian Edward Ronald Timothy Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Scott Benjamin Samuel Gregory Patrick Alexander Jack Henry Simon Martin "
    "Wolfgang Dieter Günter Werner Uwe Jens Matthias Andreas François Jacques Philippe Nicolas Antoine Luis Javier Antonio Francisco Manuel Diego Pablo Marco Giovanni Luca Giuseppe "
    "Ivan Vladimir Sergei Dmitri Alexei Nikolai Boris Igor Oleg Yuri Andrei Mikhail Mohammed Ahmed Ali Omar Hassan Raj Amit Wei Hiroshi Kenji Giorgos Dimitris Nikos"
).split()
FEMALE = (
    "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Nancy Lisa Anna Emma Laura Ursula Monika Petra Sabine Marie Claire Sophie Camille María Carmen Lucía Elena Isabel "
    "Margaret Sandra Ashley Kimberly Emily Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Helen Rachel Julia Catherine Alice Jane Olivia Charlotte "
    "Heike Birgit Brigitte Renate Ingrid Katharina Nathalie Isabelle Céline Valérie Ana Marta Pilar Teresa Rosa Giulia Chiara Francesca "
    "Olga Natalia Tatiana Irina Svetlana Ekaterina Ludmila Galina Fatima Aisha Priya Mei Yuki Eleni Katerina"
).split()
NAMES = [
    MALE,
    FEMALE,
    "Александр Сергей Дмитрий Алексей Андрей Иван Михаил Николай Владимир Павел Пётр Юрий Олег Игорь Борис Виктор Евгений Антон Максим Илья".split(),
    "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Людмила Галина Юлия Дарья Анастасия Нина Вера Оксана Марина Алла София".split(),
    "Γιώργος Γεώργιος Δημήτρης Νίκος Νικόλαος Κώστας Κωνσταντίνος Γιάννης Ιωάννης Παναγιώτης Βασίλης Χρήστος Αντώνης Μιχάλης Σπύρος".split(),
    "Ελένη Μαρία Κατερίνα Αικατερίνη Βασιλική Σοφία Αγγελική Γεωργία Δήμητρα Κωνσταντίνα Παναγιώτα Ειρήνη Άννα Ιωάννα Χριστίνα".split(),
]
FIRST_NAMES = "|".join(name for names in NAMES for name in names)
# Surnames that are no common words, and endings that hardly any other capitalised word has.
SURNAMES = (
    "Smith Johnson Williams Jones Davis Miller Wilson Anderson Taylor Thompson Martinez Robinson Garcia Rodriguez Lewis Hernandez Lopez Gonzalez Nelson Mitchell Perez Roberts Phillips Campbell Evans Edwards Collins "
    "Müller Schmidt Schneider Fischer Meyer Weber Wagner Becker Schulz Hoffmann Dubois Durand Moreau Lefebvre Bernard Fernández García Martínez Rodríguez López Sánchez Pérez Gómez Rossi Ferrari Esposito Nguyen Kowalski Singh Patel"
).split()
ENDINGS = "ova|eva|enko|ovich|evich|ović|ević|escu|opoulos|opoulou|idis|akis|ов|ев|ёв|ова|ева|ёва|ский|цкий|ская|цкая|енко|ович|евич|овна|евна|όπουλος|οπούλου|ίδης|ίδου|άκης|άκη"
TITLES = r"Mrs?|Ms|Miss|Dr|Prof|Herrn?|Frau|Mme|Mlle|Monsieur|Madame|Señora?|Sra?|Don|Doña|Господин|Госпожа|Доктор|Профессор|Κύριος|Κυρία|Κος|Κα|Δρ"
UPPER = "".join(c for c in map(chr, [*range(0x41, 0x250), *range(0x370, 0x530)]) if c.isupper())
NAME = rf"(?:[OD]['’])?[{UPPER}][^\W\d_]+(?:-[^\W\d_]+)*"
# Words that start a sentence and are no first name.
STARTS = "The|An|And|But|In|On|At|By|For|From|To|With|When|If|As|Then|Der|Die|Das|Und|Le|La|Les|El|Los"
PERSON = (
    rf"\b(?=[{UPPER}])(?:(?:{TITLES})\.? {NAME}(?: {NAME})?|(?:{FIRST_NAMES})(?: [{UPPER}]\.)? {NAME}"
    rf"|(?!(?:{STARTS})\b){NAME} (?:{'|'.join(SURNAMES)}|[{UPPER}][^\W\d_]*(?:{ENDINGS})))\b"
)

# Dates, spans of years, decimals and numbers with points between thousands are no phone numbers.
YEAR = r"(?:1\d|20)\d\d"
PLAIN_NUMBER = "|".join([
    rf"{YEAR}[ ./-](?:\d\d?[ ./-]\d\d?|{YEAR})(?!\d)",
    rf"\d\d?[ ./-]\d\d?[ ./-](?:{YEAR}|\d\d)(?![ ./-]?\d)",
    r"\d+\.\d+(?![.-]?\d)",
    r"\d{1,3}(?:\.\d{3})+(?![.-]?\d)",
])

PATTERNS = {
    "secret": r"\b(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,}|sk-[0-9A-Za-z_-]{20,})\b",
    "email": r"[\w%+-][\w.%+-]*@(?:[\w-]+\.)+[^\W\d_]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?\b",
    "card": r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-]*\d)",
    "id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]*\d)",
    "phone": rf"(?<![\w.])(?!{PLAIN_NUMBER})(?=(?:[^\w\n]{{0,3}}\d){{7}})" r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?)?\d{2,4}(?:[ .-]\d{2,8}){1,4}(?![ .-]?[\w-]*\d)",
    "person": PERSON,
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
# Every entity has a digit or an @, or is a person's name. Most texts have neither.
SIGN = re.compile(r"[\d@]")
PERSON_SIGN = re.compile(PERSON)
NAME_WORD = re.compile(rf"\b{NAME}\b")
TITLE = re.compile(rf"(?:{TITLES})\.?")

# Characters that may stand for each other.
ALPHABETS = [
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "àáâäèéêëìíîïòóôöùúûü",
    "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "АЕИОУЫЭЮЯ",
    "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
    "ΑΕΗΙΟΥΩ",
    "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
]
RADIX = {c: (i, alphabet.index(c)) for i, alphabet in enumerate(ALPHABETS) for c in alphabet}


def _shift(key: bytes, tweak: str, size: int) -> int:
    return int.from_bytes(hashlib.blake2b(tweak.encode(), key=key, digest_size=24).digest(), "big") % size


def permute_values(values: list[int], sizes: list[int], key: bytes, tweak: str) -> list[int]:
    """Keyed permutation of all value lists under ``sizes``: each half in turn is moved on by a hash of the other."""
    out, half = list(values), (len(values) + 1) // 2
    for i in range(ROUNDS):
        moved, other = (range(half), range(half, len(out))) if i % 2 else (range(half, len(out)), range(half))
        seed = f"{tweak}|{i}|{[out[j] for j in other]}|{sizes}"
        for j in moved:
            # Each place depends on the ones before it too, which keeps the step reversible.
            out[j] = (out[j] + _shift(key, f"{seed}|{j}", sizes[j])) % sizes[j]
    return out


def permute_text(text: str, key: bytes, tweak: str) -> str:
    """``text`` with each letter and digit exchanged for one of its kind; other characters stay."""
    at = [i for i, c in enumerate(text) if c in RADIX]
    groups = [RADIX[text[i]][0] for i in at]
    values = permute_values([RADIX[text[i]][1] for i in at], [len(ALPHABETS[g]) for g in groups], key, f"{tweak}|{groups}")
    out = list(text)
    for i, g, v in zip(at, groups, values):
        out[i] = ALPHABETS[g][v]
    return "".join(out)


def _ip(text: str, key: bytes) -> str:
    return ".".join(map(str, permute_values([int(x) for x in text.split(".")], [256] * 4, key, "ip")))


def _phone(text: str, key: bytes) -> str:
    country = re.match(r"\+\d{1,3}(?=\D)", text)
    cut = country.end() if country else 0
    return text[:cut] + permute_text(text[cut:], key, "phone")


def _email(text: str, key: bytes) -> str:
    name, _, domain = text.rpartition("@")
    if re.search(r"(^|\.)example\.\w+$", domain):
        return f"{permute_text(name, key, 'email')}@{domain}"
    host, _, top = domain.rpartition(".")
    return f"{permute_text(name, key, 'email')}@{permute_text(host.lower(), key, 'domain')}.example.{top}"


def _person(text: str, key: bytes) -> str:
    out = []
    for word in text.split(" "):
        names = next((names for names in NAMES if word in names), None)
        if names:
            word = names[(names.index(word) + 1 + _shift(key, names[0], len(names) - 1)) % len(names)]
        elif not TITLE.fullmatch(word):
            word = permute_text(word, key, "surname")
        out.append(word)
    return " ".join(out)


MAKERS: dict[str, Callable[[str, bytes], str]] = {"ip": _ip, "phone": _phone, "email": _email, "person": _person}


@lru_cache(maxsize=100_000)
def surrogate(kind: str, value: str, key: bytes) -> str:
    """Replacement of one entity; equal values of one kind have equal ones."""
    make = MAKERS.get(kind) or (lambda text, key: permute_text(text, key, kind))
    return make(value, key)


def split_text(text: str) -> list[tuple[str | None, str]]:
    """``text`` in parts, each with the kind of entity that it is, or None.

    Each name of a person found in the text is one wherever else it stands alone.
    """
    if not (SIGN.search(text) or PERSON_SIGN.search(text)):
        return [(None, text)]
    found = [(m.lastgroup, m.start(), m.end()) for m in ENTITY.finditer(text)]
    known = {w for kind, start, end in found if kind == "person" for w in text[start:end].split(" ") if not TITLE.fullmatch(w)}
    if known:
        taken = {at for kind, start, end in found for at in range(start, end)}
        found += [("person", m.start(), m.end()) for m in NAME_WORD.finditer(text) if m[0] in known and m.start() not in taken]
        found.sort(key=lambda x: x[1])
    parts, at = [], 0
    for kind, start, end in found:
        parts += [(None, text[at:start]), (kind, text[start:end])]
        at = end
    return [*parts, (None, text[at:])]


def find_entities(text: str) -> list[tuple[str, str]]:
    return [(kind, value) for kind, value in split_text(text) if kind]


def replace_entities(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col``, and ``n_entities``, how many were put in.

    ``key`` (up to 64 bytes) decides the surrogates; keep it secret. A null text
    stays null. Rows are worked on one by one, repeated rows alike.
    """

    @F.arrow_udf("struct<text: string, n: int>")
    def replace(texts: pa.Array) -> pa.Array:
        out, counts = [], []
        for text in texts:
            new, n = text.as_py(), 0
            if new:
                parts = split_text(new)
                new, n = "".join(surrogate(kind, value, key) if kind else value for kind, value in parts), len(parts) // 2
            out.append(new)
            counts.append(n)
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(counts, pa.int32())], ["text", "n"])

    made = free_name(docs, "replaced")
    replaced = docs.withColumn(made, replace(F.col(text_col).cast("string")))
    return replaced.withColumns({text_col: F.col(made)["text"], free_name(docs, "n_entities"): F.col(made)["n"]}).drop(made)


def find_collisions(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``(kind, surrogate, values)`` for surrogates that stand for several values found in
    ``docs``, or that are a value found there themselves. Choose another key if any matter."""

    @F.arrow_udf("array<struct<kind: string, value: string, surrogate: string>>")
    def entities(texts: pa.Array) -> pa.Array:
        found = [[(k, v, surrogate(k, v, key)) for k, v in dict.fromkeys(find_entities(t.as_py() or ""))] for t in texts]
        kind = pa.struct([("kind", pa.string()), ("value", pa.string()), ("surrogate", pa.string())])
        return pa.array([[dict(zip(("kind", "value", "surrogate"), e)) for e in doc] for doc in found], pa.list_(kind))

    found = docs.select(F.inline(entities(F.col(text_col).cast("string")))).distinct()
    stands = found.select("kind", "surrogate", F.lit(1).alias("values")).unionAll(found.select("kind", "value", F.lit(1)))
    return stands.groupBy("kind", "surrogate").agg(F.sum("values").alias("values")).filter("values > 1")


def documents_with_surrogates(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data replaced. Surrogates that collide are written
    to the table ``surrogate-collisions`` in the work folder, and a warning gives their number.

    Give a secret ``key`` to get the same surrogates in several runs. Without one a new key
    is drawn and forgotten, and nobody can turn the surrogates back.
    """
    key = key or secrets.token_bytes(32)
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    collisions = written(find_collisions(docs, key), "surrogate-collisions").count()
    if collisions:
        warnings.warn(f"{collisions} surrogates stand for several values or are found in the texts; see surrogate-collisions", stacklevel=2)
    return replace_entities(docs, key)
