"""Surrogates for personal data: every entity gets one invented stand-in of its own kind.

Stand-ins are drawn with a secret key from the entity's normal form, so all its
spellings, in every document, get the same one, written in the format each
occurrence had. Names keep their title, script and gender; given names and
surnames have stand-ins of their own, so "Mr John Smith", "Mr Smith" and "Smith"
stay one person. Stand-ins are checked
against each other and against all real entities of the corpus; one that
collides is drawn again, so different entities stay different.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator
from ipaddress import IPv6Address
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.llm.frames import read_text_table, stored, without

#: Titles that announce a name, by gender; ``u`` leaves it open.
_TITLES = {"m": "Mr Herr Monsieur Señor Sr господин".split(),
           "f": "Mrs Ms Miss Frau Madame Mme Señora Sra госпожа".split(),
           "u": "Dr Doctor Prof Professor доктор профессор".split()}
_GENDER = {t: g for g, titles in _TITLES.items() for t in titles}
_NAME = r"(?:[OD]['’])?[^\W\d_a-zß-ÿа-яё][^\W\d_]+(?:-[^\W\d_]+)*"
#: A name by itself; letters before it would make it the end of another word.
_BARE = re.compile(rf"(?<!\w){_NAME}")
_ENTITY = re.compile(
    # Entities start where no word goes on; testing that first spares most places all else.
    r"(?:(?<!\w)|(?=[+(]))(?=[\w+(:.-])(?:"
    r"(?P<secret>(?<=[\"'])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?=[\"']))"
    r"|(?P<email>(?<![\w.+-])[\w.+-]+@\w[\w-]*(?:\.\w[\w-]*)*\.[^\W\d_]{2,})"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    r"|(?P<ipv6>(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!\w|:[\w:]))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<phone>\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}(?!\w)|\(\d{3}\) ?\d{3}-\d{4}(?!\w)|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-]))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]))"
    rf"|(?<!\w)(?:{'|'.join(_GENDER)})\.? (?:(?P<given>{_NAME}) )?(?:[^\W\d_a-zа-я]\.? )*(?P<surname>{_NAME}))")
#: Texts without any of these hold no entity.
_HINT = rf"[0-9@]|(?=[{''.join(sorted({t[0] for t in _GENDER}))}])(?:{'|'.join(_GENDER)})|[\"'][0-9a-fA-F]{{32}}"
#: International calling codes of one and two digits; all others have three.
_CALLING_CODE = re.compile(r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
#: Surnames of women that add a letter to the form of men.
_FEMININE = re.compile("(?<=[оеё]в|[иы]н)а$")

_GIVEN = {("latin", "m"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karim Louis".split(),
          ("latin", "f"): "Anna Berta Clara Diana Emma Flora Greta Helena Irina Julia Karla Lucia".split(),
          ("latin", "u"): "Alex Charlie Kim Robin Sascha Toni".split(),
          ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Захар Иван".split(),
          ("cyrillic", "f"): "Анна Вера Галина Дарья Елена Жанна Зоя Ирина".split(),
          ("cyrillic", "u"): "Валя Женя Саша Шура".split()}
_SYLLABLES = {"latin": "ba be ca da do fe ga ha ka la le lo ma mi na no pa ra re ro sa ta te va".split(),
              "cyrillic": "ба ве га да до ка ла ле ло ма ми на но па ра ре ро са та те".split()}
_ENDING = {"latin": "n", "cyrillic": "нов"}


class Entity(NamedTuple):
    """A place in a text; ``value`` is the same for all spellings of one entity, ``gender`` only known for names."""

    start: int
    end: int
    kind: str
    value: str
    gender: str | None = None


def _name_value(name: str) -> str:
    script = "cyrillic" if re.search("[Ѐ-ӿ]", name) else "latin"
    return f"{script} {_FEMININE.sub('', name.casefold())}"


def _normal_form(kind: str, found: str) -> str | None:
    """The value of an occurrence; None where it only looks like an entity."""
    if kind == "phone":
        # Numbers without a calling code are found in the North American format only.
        return ("+" if found[0] == "+" else "+1") + re.sub(r"\D", "", found)
    if kind in ("card", "ssn"):
        return re.sub(r"\D", "", found)
    if kind == "iban":
        value = found.replace(" ", "")
        return value if len(value) >= 15 else None
    if kind == "ipv6":
        try:
            return IPv6Address(found).exploded if re.search(r"\d", found) else None
        except ValueError:
            return None
    return found.lower()


def _iban_end(found: str) -> int:
    """Where the account number ends: capitals after it can look like a part of it."""
    ends = [i for i in range(len(found), 14, -1) if found[i - 1] != " " and _remainder(found[:i].replace(" ", "")) == 1]
    return next((i for i in ends if i == len(found) or found[i] == " "), len(found))


def find_entities(text: str) -> list[Entity]:
    """Every entity of a text, in order.

    A title announces a name. From then on all capitalised mentions of its parts,
    anywhere in the text, belong to the same person.
    """
    found: list[Entity] = []
    people: dict[str, tuple[str, str]] = {}
    for m in _ENTITY.finditer(text):
        kind = m.lastgroup
        if kind == "surname":
            gender = _GENDER[re.match(r"\w+", m[0])[0]]
            for part in ("given", "surname"):
                if m[part]:
                    value = _name_value(m[part])
                    found.append(Entity(*m.span(part), part, value, gender))
                    if people.setdefault(value, (part, gender))[1] == "u":
                        people[value] = people[value][0], gender
            continue
        start, end = m.span(kind)
        if kind == "iban":
            end = start + _iban_end(m[kind])
        if value := _normal_form(kind, text[start:end]):
            found.append(Entity(start, end, kind, value))
    if not people:
        return found
    # Bare mentions, between the entities found so far.
    bare, last = [], 0
    for entity in [*found, Entity(len(text), len(text), "", "")]:
        for m in _BARE.finditer(text, last, entity.start):
            if (value := _name_value(m[0])) in people:
                bare.append(Entity(*m.span(), people[value][0], value, people[value][1]))
        last = entity.end
    return sorted(found + bare)


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _remainder(iban: str) -> int:
    """The account number's remainder by 97, which is 1 in valid ones."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0, gender: str | None = None) -> str:
    """The stand-in's value: same kind and length, digits for digits and letters for letters.

    Where so many draws collide that a format must be nearly used up, it grows.
    """
    def draws() -> Iterator[int]:
        block = 0
        while True:
            yield from hmac.digest(key, f"{kind}\0{value}\0{attempt}\0{block}".encode(), hashlib.sha256)
            block += 1

    draw = draws()
    if kind in ("given", "surname"):
        script = value.split(" ", 1)[0]

        def syllables(n: int) -> str:
            return "".join(_SYLLABLES[script][next(draw) % len(_SYLLABLES[script])] for _ in range(n))

        if kind == "surname":
            return f"{script} {syllables(4 + attempt // 4)}{_ENDING[script]}"
        given = _GIVEN[script, gender or "u"]
        # Lists of names are short, so a second, invented name soon tells people apart.
        return f"{script} {given[next(draw) % len(given)].casefold()}" + (f"-{syllables(1 + attempt)}" if attempt else "")
    if kind == "ip":
        return ".".join(str(1 + next(draw) % 254) for _ in range(4))
    if kind == "ipv6":
        # The prefix that is set aside for examples.
        return "2001:0db8:" + ":".join(f"{next(draw):02x}{next(draw):02x}" for _ in range(6))
    if kind == "secret":
        return "".join(f"{next(draw) % 16:x}" for _ in value)
    if kind in ("phone", "card", "ssn"):
        value += "0" * (attempt // 4)
    elif kind == "email" and attempt > 3:
        value = "x" * (attempt // 4) + value
    # Calling code, country and top-level domain are format, not identity.
    first, last = {"phone": lambda: (_CALLING_CODE.match(value).end(), None), "email": lambda: (0, value.rindex(".")),
                   "iban": lambda: (4, None)}.get(kind, lambda: (0, None))()
    drawn = "".join(str(next(draw) % 10) if c.isdigit() else chr(97 + next(draw) % 26) if c.isalpha() else c
                    for c in value[first:last])
    out = value[:first] + drawn + (value[last:] if last is not None else "")
    if kind == "iban":
        out = out.upper()
        return f"{out[:2]}{98 - _remainder(out[:2] + '00' + out[4:]):02}{out[4:]}"
    if kind == "card" and _luhn(value):
        out = next(out[:-1] + d for d in "0123456789" if _luhn(out[:-1] + d))
    return out


def respell(entity: Entity, found: str, value: str) -> str:
    """Writes a stand-in in the format of the occurrence it replaces."""
    kind = entity.kind
    if kind in ("phone", "card", "ssn", "iban"):
        if kind == "phone":
            value = value[1:] if found[0] == "+" else value[2:]
        signs = iter(value)
        return "".join(next(signs) if c.isalnum() else c for c in found) + "".join(signs)
    if kind in ("given", "surname"):
        script, value = value.split(" ", 1)
        if kind == "surname" and script == "cyrillic" and (entity.gender == "f" or _FEMININE.search(found.casefold())):
            value += "а"
        return value.upper() if found.isupper() else value.title()
    if kind == "ipv6" and len(found) < len(value):
        value = IPv6Address(value).compressed
    return value.upper() if found.isupper() else value


def assign(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind, value, surrogate`` for distinct ``kind, value`` with ``gender``: no two alike, and none a real entity."""
    @F.pandas_udf("string")
    def draw(kinds: pd.Series, values: pd.Series, attempts: pd.Series, genders: pd.Series) -> pd.Series:
        return pd.Series([surrogate(kind, value, key, attempt, gender)
                          for kind, value, attempt, gender in zip(kinds, values, attempts, genders)], dtype=object)

    names = ["kind", "value", "gender"]
    drawn = entities.select(*names, F.lit(0).alias("attempt"))
    while True:
        drawn = stored(drawn.select(*names, "attempt", draw("kind", "value", "attempt", "gender").alias("surrogate")))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("first"))
        real = entities.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        judged = (drawn.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
                  .withColumn("again", (F.col("value") != F.col("first")) | F.col("real").isNotNull()))
        if judged.where("again").isEmpty():
            return drawn.select("kind", "value", "surrogate")
        drawn = judged.select(*names, (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def replace_entities(docs: DataFrame, key: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced`` occurrences counted.

    E-mail and IP addresses, phone, card, bank account and social security
    numbers, quoted hexadecimal secrets and names are found. Names are those that
    follow a title somewhere in the text, as a surname or as a given name and a
    surname; given name and surname each count as one occurrence. NULL and empty texts stay as they are.
    Only texts that may hold an entity move. Rows with equal ids, or none, share
    their stand-ins like all others.
    """
    base = without(docs, ["n_replaced", "stand_ins"])
    hinted = F.coalesce(F.col(text).rlike(_HINT), F.lit(False))
    some, kind = base.where(hinted), base.schema[doc_id].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *e) for i, t in enumerate(batch.column(1).to_pylist()) for e in {x[2:] for x in find_entities(t)}]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())),
                 *(pa.array([r[i] for r in rows], pa.string()) for i in (1, 2, 3))], ["id", "kind", "value", "gender"])

    found = stored(some.select(doc_id, text).mapInArrow(find, f"id {kind}, kind string, value string, gender string"))
    # A given name with a title that leaves the gender open takes it from the name's other bearers.
    known = assign(found.groupBy("kind", "value").agg(F.min("gender").alias("gender")), key)
    by_doc = (found.select("id", "kind", "value").distinct().join(known, ["kind", "value"]).groupBy("id")
              .agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("stand_ins")))
    joined = some.join(by_doc, F.col(doc_id).eqNullSafe(F.col("id")), "left").select(*base.columns, "stand_ins")
    names = [*base.columns, "n_replaced"]
    at = names.index(text)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for old, own in zip(batch.column(at).to_pylist(), batch.column(len(names) - 1).to_pylist()):
                new = {(x["kind"], x["value"]): x["surrogate"] for x in own or ()}
                parts, last, n = [], 0, 0
                for entity in find_entities(old) if new else ():
                    found = old[entity.start:entity.end]
                    parts += [old[last:entity.start], respell(entity, found, new[entity.kind, entity.value])]
                    last, n = entity.end, n + 1
                texts.append("".join(parts) + old[last:])
                counts.append(n)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], names)

    changed = joined.mapInArrow(rewrite, T.StructType([*base.schema.fields, T.StructField("n_replaced", T.LongType())]))
    return changed.union(base.where(~hinted).withColumn("n_replaced", F.lit(0).cast("bigint")))


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced: ``doc_id, n_replaced, text``.

    The key is the setting ``newsloom.surrogate.key`` of the session; without
    one, a fixed key makes results repeatable but not secret.
    """
    key = spark.conf.get("newsloom.surrogate.key", "not secret").encode()
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_entities(docs, key).select("doc_id", "n_replaced", "text")
