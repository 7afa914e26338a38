"""Surrogates for personal data and secrets.

Each detected entity gets a replacement of its own kind, derived from a key and
from what its mentions have in common, so the same person, number or address has
the same surrogate in every document, in the format of each mention.
Surrogates are checked against each other and against the entities found:
different entities stay different, and no surrogate is somebody's real data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored

#: Patterns of each kind of entity; the first that matches at a place wins.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\w.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?!\.?\w)",
    "card": r"(?<![\w.])\d(?:[ -]?\d){12,18}(?![\w])",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\w)",
    "cloud_key": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
    "password": r"(?i:password|passwd|pwd)[=:] ?[^\s\"',;]+",
    "token": r"(?<!\w)(?:[0-9a-f]{64}|[0-9a-f]{40}|[0-9a-f]{32})(?!\w)",
    "woman": r"(?<!\w)(?:Mrs\.?|Ms\.?|Frau|Madame|Señora|Госпожа) \p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+)?",
    "man": r"(?<!\w)(?:Mr\.?|Herr|Monsieur|Señor|Господин) \p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+)?",
}
#: What leads an entity and stays: the name of a setting, a form of address.
LEADS = {"password": r"^[^=:]+[=:] ?", "woman": r"^\S+ ", "man": r"^\S+ "}
#: What follows a name and stays: a possessive with what is possessed, marks.
TAIL = r"(?:'s(?: .*)?|['-]+)$"
#: A phone number's country code, if it has one.
COUNTRY = r"^(\+\d{1,3}?)[ .-]?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}$"
#: Given names by gender, and syllables of family names, by script.
GIVEN = {
    ("woman", "latin"): "Anna Maria Laura Julia Sofia Elena Clara Nora Alice Emma Lucia Ida Eva Irene Marta Rosa".split(),
    ("man", "latin"): "Paul Martin Lucas David Simon Felix Hugo Oscar Peter Thomas Victor Leo Max Daniel Bruno Emil".split(),
    ("woman", "cyrillic"): "Анна Мария Елена Ольга Нина Вера Ирина Дарья Софья Юлия Алиса Полина Лидия Тамара Зоя Раиса".split(),
    ("man", "cyrillic"): "Иван Пётр Павел Олег Антон Борис Виктор Глеб Денис Егор Илья Кирилл Лев Марк Роман Юрий".split(),
}
SYLLABLES = {
    "latin": "bar den fel gor han jor kal len mar nor pel ros sel tor ven wal".split(),
    "cyrillic": "бар ден фел гор хан жор кал лен мар нор пел рос сел тор вен вал".split(),
}
ANY = "|".join(PATTERNS.values())


def _byte(digest: Column, index: Column | int) -> Column:
    """A number from 0 to 255: the ``index``-th byte of a hexadecimal digest
    of 64 bytes, starting over after the last."""
    at = (F.lit(index) if isinstance(index, int) else index) % 64
    return F.conv(F.substr(digest, at * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _like(text: Column, digest: Column, kept: int = 0, hexadecimal: bool = False) -> Column:
    """``text`` with every letter and digit replaced by another of its kind,
    but for the first ``kept`` characters."""

    def other(char: Column, i: Column) -> Column:
        byte = _byte(digest, i)
        small = F.lit("abcdef" if hexadecimal else "abcdefghijklmnopqrstuvwxyz")
        letter = F.substr(small, byte % F.length(small) + 1, F.lit(1))
        return (F.when(i < kept, char).when(char.rlike("[0-9]"), (byte % 10).cast("string"))
                .when(char.rlike("[A-Z]"), F.upper(letter)).when(char.rlike(r"\p{L}"), letter).otherwise(char))

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _luhn_sum(number: Column) -> Column:
    """Luhn sum of the digits in ``number``, the last being the check digit."""
    digits = F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), "")
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0)))


def _card(card: Column, digest: Column) -> Column:
    """Another number of the same first digit and spacing, which passes the
    Luhn check if the original does."""
    other = _like(card, digest, kept=1)
    body = F.substr(other, F.lit(1), F.length(other) - 1)
    check = (10 - _luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return F.when(_luhn_sum(card) % 10 == 0, F.concat(body, check.cast("string"))).otherwise(other)


def surrogate(kind: Column, entity: Column, digest: Column, attempt: int) -> Column:
    """A replacement of the same kind for ``entity``, chosen by ``digest``.
    Later attempts draw from a larger range, so that one is always found.  Of a
    given and a family name only the given name is replaced."""
    longer = F.lit("a" * (attempt // 3))
    name = F.concat(F.element_at(F.split(entity, "@"), 1), longer)
    email = F.concat(_like(name, digest), F.lit("@"), _like(F.lit("aaaaaa"), F.reverse(digest)), F.lit(".example"))
    first = F.lit("10") if attempt < 3 else (_byte(digest, 0) % 223 + 1).cast("string")
    ip = F.concat_ws(".", first, *(_byte(digest, i).cast("string") for i in (1, 2, 3)))
    country = F.length(F.regexp_extract(entity, r"^\+\d{1,3}(?=[ .-])", 0))
    phone = F.concat(F.substr(entity, F.lit(1), country), _like(F.substr(entity, country + 1), digest))
    script = F.when(entity.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    person = F.lit(None).cast("string")
    for (gender, letters), given in GIVEN.items():
        family = F.initcap(F.concat(*(F.element_at(F.array(*map(F.lit, SYLLABLES[letters])), _byte(digest, i) % 16 + 1)
                                      for i in range(1, 4 + attempt))))
        first_names = F.concat_ws("-", *(F.element_at(F.array(*map(F.lit, given)), _byte(digest, 32 + i) % 16 + 1) for i in range(1 + attempt)))
        full = F.concat_ws(" ", first_names, F.element_at(F.split(entity, " "), -1))
        person = F.when((kind == gender) & (script == letters),
                        F.when(entity.contains(" "), full).otherwise(family)).otherwise(person)
    return (F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "phone", phone)
            .when(kind == "card", _card(entity, digest)).when(kind == "cloud_key", _like(entity, digest, kept=4))
            .when(kind == "token", _like(F.concat(entity, longer), digest, hexadecimal=True))
            .when(kind == "password", _like(F.concat(entity, longer), digest)).otherwise(person))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind, entity, surrogate`` for the distinct entities given.  Where two
    entities would share a surrogate, or one would be a real entity, another
    is drawn for all but the first."""
    waiting, settled = entities, None
    attempt = 0
    while True:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(attempt)), "kind", "entity"), 512)
        drawn = stored(waiting.select("kind", "entity", surrogate(F.col("kind"), F.col("entity"), digest, attempt).alias("surrogate")),
                       "drawn-surrogates")
        taken = entities.select(F.col("entity").alias("surrogate"))
        if settled is not None:
            taken = taken.union(settled.select("surrogate"))
        free = drawn.groupBy("surrogate").agg(F.min(F.struct("kind", "entity")).alias("first")).join(taken, "surrogate", "left_anti")
        chosen = stored(free.select("first.kind", "first.entity", "surrogate"), "surrogates")
        settled = chosen if settled is None else settled.union(chosen)
        waiting = drawn.join(chosen, ["kind", "entity"], "left_anti").select("kind", "entity")
        if waiting.isEmpty():
            return settled
        attempt += 1


def _identified(mentions: DataFrame) -> DataFrame:
    """``mentions`` (``whole``) taken apart: ``kind``, ``lead``, ``entity`` and
    ``tail``, with ``identity``, which is the same for all ways to write an
    entity, and ``person``, given and family name where both are there."""
    kind = F.coalesce(*(F.when(F.col("whole").rlike(f"^(?:{pattern})$"), name) for name, pattern in PATTERNS.items()), F.lit("token"))
    lead = F.coalesce(*(F.when(F.col("kind") == name, F.regexp_extract("whole", pattern, 0)) for name, pattern in LEADS.items()), F.lit(""))
    rest = F.substr("whole", F.length("lead") + 1)
    named = F.col("kind").isin("woman", "man")
    tail = F.when(named, F.regexp_extract(rest, TAIL, 0)).otherwise("")
    entity = F.substr(rest, F.lit(1), F.length(rest) - F.length("tail"))
    country = F.when(F.col("kind") == "phone", F.regexp_extract("entity", COUNTRY, 1)).otherwise("")
    digits = F.regexp_replace(F.substr("entity", F.length("country") + 1), "[^0-9]", "")
    # Numbers without a country code are written as those of country 1.
    phone = F.when(F.col("country").isin("", "+1"), digits).otherwise(F.concat_ws(" ", "country", digits))
    names = F.initcap("entity")
    identity = (F.when(F.col("kind") == "email", F.lower("entity")).when(F.col("kind") == "phone", phone).when(F.col("kind") == "card", digits)
                .when(named, F.element_at(F.split(names, " "), -1)).otherwise(F.col("entity")))
    return (mentions.withColumn("kind", kind).withColumn("lead", lead).withColumn("tail", tail).withColumn("entity", entity)
            .withColumn("country", country).withColumns({"identity": identity, "person": F.when(named & names.contains(" "), names)}))


def _written_like(kind: Column, entity: Column, country: Column, surrogate: Column) -> Column:
    """``surrogate`` of an identity in the format of the mention ``entity``."""
    body = F.substr(entity, F.length(country) + 1)
    digits = F.regexp_replace(surrogate, r"^\+\d+ ", "")

    def digit(char: Column, i: Column) -> Column:
        rank = F.length(F.regexp_replace(F.substr(body, F.lit(1), i + 1), "[^0-9]", ""))
        return F.when(char.rlike("[0-9]"), F.substr(digits, rank, F.lit(1))).otherwise(char)

    def letter(char: Column, i: Column) -> Column:
        capital = (i + 1 < F.instr(surrogate, "@")) & F.substr(entity, i + 1, F.lit(1)).rlike(r"\p{Lu}")
        return F.when(capital, F.upper(char)).otherwise(char)

    number = F.concat(country, F.array_join(F.transform(F.split(body, ""), digit), ""))
    email = F.array_join(F.transform(F.split(surrogate, ""), letter), "")
    return F.when(kind.isin("phone", "card"), number).when(kind == "email", email).otherwise(surrogate)


def replace_private(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data and secrets in column ``text`` by surrogates.

    Emails, IP addresses, card and phone numbers, access keys, passwords,
    hexadecimal tokens and names after a form of address are found.  ``key``
    decides the surrogates; keep it secret, and keep it the same for texts
    that belong together.  Letter case of emails, format of numbers and
    possessives of names make no difference, and a form of address with the
    family name alone means the same family as with a given name.  ``docs`` needs ``doc_id`` and ``text``; its other
    columns stay as they are.  Texts without entities, null and empty ones too,
    do not change; rows with a null ``doc_id`` are treated like others; an
    empty table gives an empty result.

    Returns ``docs`` with ``replaced`` added, the number of entities replaced.
    """
    text = F.col("text").cast("string")
    searched = stored(docs.select(F.struct("*").alias("doc"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias("found")), "searched-texts")
    places = searched.select("doc.doc_id", F.explode(F.array_distinct("found")).alias("whole")).distinct()
    mentions = stored(_identified(places.select("whole").distinct()), "mentions")
    people = mentions.filter("person IS NOT NULL").select("kind", F.col("person").alias("entity"))
    chosen = assign_surrogates(stored(mentions.select("kind", F.col("identity").alias("entity")).union(people).distinct(), "distinct-entities"), key)
    identities = chosen.select("kind", F.col("entity").alias("identity"), "surrogate")
    persons = chosen.select("kind", F.col("entity").alias("person"), F.element_at(F.split("surrogate", " "), 1).alias("given"))
    instead = F.concat("lead", F.concat_ws(" ", "given", _written_like(F.col("kind"), F.col("entity"), F.col("country"), F.col("surrogate"))), "tail")
    renamed = mentions.join(identities, ["kind", "identity"]).join(persons, ["kind", "person"], "left").select("whole", instead.alias("instead"))
    named = places.join(stored(renamed, "renamed"), "whole")
    of_doc = named.groupBy(F.col("doc_id").alias("_id")).agg(F.map_from_entries(F.collect_list(F.struct("whole", "instead"))).alias("_instead"))

    # The texts between the entities, each followed by the next surrogate.
    text = F.col("doc.text").cast("string")
    pieces = F.arrays_zip(F.split(text, ANY).alias("between"), F.col("found").alias("match"))
    whole = F.array_join(F.transform(pieces, lambda p: F.concat(p["between"], F.coalesce(F.col("_instead")[p["match"]], F.lit("")))), "")
    changed = F.col("_instead").isNotNull()

    def result(rows: DataFrame, text: Column, replaced: Column) -> DataFrame:
        columns = [text.alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "replaced"]
        return rows.select(*columns, replaced.alias("replaced"))

    # Texts without entities, most of them as a rule, need no join and so no shuffle.
    without = F.coalesce(F.size("found") == 0, F.lit(False))
    joined = searched.filter(~without).join(of_doc, F.col("doc.doc_id").eqNullSafe(F.col("_id")), "left")
    return result(searched.filter(without), text, F.lit(0)).union(
        result(joined, F.when(changed, whole).otherwise(text), F.when(changed, F.size("found")).otherwise(0)))
