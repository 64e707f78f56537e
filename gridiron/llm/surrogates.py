"""Replacing personal data and secrets by surrogates of the same kind.

Entities are found by patterns. Every distinct entity gets one surrogate,
made from a keyed hash of the entity, wherever it occurs, so that texts still
say who is who. A surrogate keeps its entity's format: digits stay digits,
letters keep their case and script, marks stay in place, given names keep
their gender. No two entities share a surrogate and no surrogate is an entity
of the texts: those that clash are hashed anew until none does. Where a format
has too few values for all its entities, such as addresses of one letter,
surrogates become longer with each further attempt, so that there is an end.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.llm.expressions import let
from gridiron.llm.files import stored

#: Given names by gender and script. A surrogate comes from the same list.
GIVEN_NAMES = {
    "female": (
        "Anna Maria Emily Sophie Laura Julia Sarah Hannah Olivia Elena Mary Patricia Jennifer Linda Elizabeth "
        "Barbara Susan Jessica Karen Lisa Nancy Betty Sandra Margaret Ashley Kimberly Donna Michelle Carol Amanda "
        "Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Emma Pamela Nicole "
        "Samantha Katherine Christine Helen Rachel Carolyn Janet Catherine Heather Diane Ruth Julie Joan Alice "
        "Jane Fatima Aisha Priya Ananya Mei Yuki Sakura Ingrid Astrid Claudia Monika Petra Sabine Ursula Isabel "
        "Carmen Lucia Sofia Camila Valentina Chiara Giulia Francesca Camille Chloe Amelie Zofia Agnieszka "
        "Katarzyna Grace Rose Hope Joy Faith").split(),
    "male": (
        "Thomas Michael David Daniel Lucas Martin Robert Stefan Pablo Henri James John William Richard Joseph "
        "Charles Christopher Matthew Anthony Donald Steven Andrew Paul Joshua Kenneth Kevin Brian George Timothy "
        "Ronald Jason Edward Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon "
        "Benjamin Samuel Gregory Alexander Patrick Jack Dennis Peter Adam Henry Nathan Douglas Zachary Kyle "
        "Walter Ethan Jeremy Harold Carl Keith Roger Arthur Albert Simon Oliver Mohammed Muhammad Ahmed Ali Omar "
        "Hassan Ibrahim Raj Arjun Rahul Wei Hiroshi Kenji Lars Sven Erik Hans Klaus Jürgen Wolfgang Matthias "
        "Carlos Juan José Luis Miguel Diego Javier Marco Giovanni Luca Alessandro Pierre Jean François Piotr "
        "Tomasz Mark Frank Bill Will Grant").split(),
    "female_cyrillic": (
        "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Анастасия Юлия Дарья Людмила Галина "
        "Валентина Марина Ксения Виктория Полина Александра").split(),
    "male_cyrillic": (
        "Иван Сергей Дмитрий Андрей Алексей Михаил Павел Николай Александр Владимир Евгений Максим Игорь Олег "
        "Юрий Виктор Антон Роман Константин Борис").split(),
}
#: Given names that are also words: names only with a surname.
_ALSO_WORDS = "Grace Rose Hope Joy Faith Mark Frank Bill Will Grant".split()

#: What counts as an entity, by kind. The first kind that matches wins.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)"
             r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "access_key": r"(?<!\w)(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)",
    # The first two conditions are quick and rule out most places.
    "secret": r"(?<=[=:\s\"'])(?<=[=:]\s{0,3}[\"']?)"
              r"(?<=(?i:password|passwd|secret|token|api[_-]?key)[A-Za-z0-9_-]{0,24}"
              r"[\"']?\s{0,3}[=:]\s{0,3}[\"']?)[A-Za-z0-9_+/-]{8,}",
    "name": r"(?<!\p{L})(?=\p{Lu})(?!(?:" + "|".join(_ALSO_WORDS) + r")(?!\p{L}| \p{Lu}\p{Ll}))(?:"
            + "|".join(n for names in GIVEN_NAMES.values() for n in names) + r")(?!\p{L})(?: \p{Lu}\p{Ll}+)?",
}
#: Attempts before surrogates become longer than what they replace.
_SAME_LENGTH = 4
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def _kind(entity: Column) -> Column:
    """The kind of a whole entity; secrets are known by what stood before
    them, so they are what no other pattern fits."""
    out = F.lit("secret")
    for kind, pattern in reversed(PATTERNS.items()):
        if kind != "secret":
            out = F.when(F.regexp_like(entity, F.lit(f"^(?:{pattern})$")), kind).otherwise(out)
    return out


def _same_format(text: Column, seed: Column, hexadecimal: Column) -> Column:
    """``text`` with every digit and letter replaced by a hashed one of its
    kind, case and script; hexadecimal text stays hexadecimal."""
    def alphabet(letters: str, pick: Column, upto: Column | int) -> Column:
        return F.substring(F.lit(letters), (pick % upto + 1).cast("int"), F.lit(1))

    def character(c: Column, i: Column) -> Column:
        pick = F.pmod(F.xxhash64(seed, i), F.lit(1 << 30))
        return (F.when(c.between("0", "9"), alphabet("0123456789", pick, 10))
                .when(c.between("a", "z"), alphabet("abcdefghijklmnopqrstuvwxyz", pick,
                                                    F.when(hexadecimal, 6).otherwise(26)))
                .when(c.between("A", "Z"), alphabet("ABCDEFGHIJKLMNOPQRSTUVWXYZ", pick,
                                                    F.when(hexadecimal, 6).otherwise(26)))
                .when(c.between("а", "я"), alphabet("абвгдежзиклмнопрстуфхцчшэюя", pick, 27))
                .when(c.between("А", "Я"), alphabet("АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", pick, 27))
                .when(F.regexp_like(c, F.lit(r"\p{Lu}")), alphabet("ÀÁÂÄÇÈÉÊËÍÎÏÑÓÔÖÚÛÜ", pick, 19))
                .when(F.regexp_like(c, F.lit(r"\p{L}")), alphabet("àáâäçèéêëíîïñóôöúûü", pick, 19))
                .otherwise(c))
    return F.array_join(F.transform(F.split(text, ""), character), "")


def _given_names(key: str) -> Column:
    """Every given name with its surrogate: each list, put in a keyed order,
    is moved on by one, so names stay distinct and none stays itself."""
    pairs = []
    for names in GIVEN_NAMES.values():
        order = sorted(names, key=lambda n: hashlib.sha256(f"{key}/{n}".encode()).digest())
        pairs += [F.lit(x) for pair in zip(order, order[1:] + order[:1]) for x in pair]
    return F.create_map(*pairs)


def _surrogate(entity: Column, kind: Column, attempt: Column, key: str) -> Column:
    seed = F.sha2(F.concat_ws("/", F.lit(key), kind, attempt.cast("string"), entity), 256)
    pick = F.pmod(F.xxhash64(seed), F.lit(1 << 40))
    whole = F.lit(False)
    longer = F.greatest(attempt - (_SAME_LENGTH - 1), F.lit(0))

    def extended(text: Column, character: str) -> Column:
        return F.concat(text, F.repeat(F.lit(character), longer))
    local, given = F.substring_index(entity, "@", 1), F.substring_index(entity, " ", 1)
    octet = [F.pmod(F.shiftright(pick, 8 * i), F.lit(256)).cast("string") for i in range(3)]
    prefix = F.regexp_extract(entity, r"^(\+\d{1,3}(?=\D)|AKIA|ASIA|)", 1)
    rest = F.substring(entity, F.length(prefix) + 1, F.length(entity))
    family = F.substring(entity, F.length(given) + 1, F.length(entity))
    return (F.when(kind == "email", F.concat(_same_format(extended(local, "x"), seed, whole), F.lit("@mail"),
                                             (pick % 100).cast("string"), F.lit(".example")))
            .when(kind == "ip", F.concat_ws(".", F.lit("10"), *octet, F.when(
                longer > 0, _same_format(extended(F.lit(""), "0"), seed, whole))))
            .when(kind == "name", F.concat(_given_names(key)[given], _same_format(
                extended(family, "x"), seed, whole)))
            .otherwise(F.concat(prefix, _same_format(
                extended(rest, "0"), seed, F.regexp_like(entity, F.lit("^([0-9a-f]+|[0-9A-F]+)$"))))))


def entity_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity``, ``kind`` and ``surrogate`` of distinct entities. Names that
    are a given name alone share the few names there are, one to one; all
    other surrogates are checked for clashes."""
    current = stored(entities.select("entity", _kind(F.col("entity")).alias("kind"),
                                     F.lit(0).alias("attempt")), "entities")
    while True:
        made = stored(current.withColumn("surrogate", _surrogate(
            F.col("entity"), F.col("kind"), F.col("attempt"), key)), "surrogates")
        alone = (F.col("kind") == "name") & ~F.col("entity").contains(" ")
        owners = (made.where(~alone).select(F.col("surrogate").alias("value"), "entity", F.lit(1).alias("rank"))
                  .unionByName(made.where(~alone).select(F.col("entity").alias("value"), "entity",
                                                         F.lit(0).alias("rank"))))
        # A value belongs to the entity that it is, else to the least of those
        # that got it.
        clashes = owners.groupBy("value").agg(F.min(F.struct("rank", "entity")).alias("owner"),
                                              F.count(F.lit(1)).alias("n")).where("n > 1")
        losers = (made.where(~alone).join(clashes, F.col("surrogate") == F.col("value"))
                  .where((F.col("owner.rank") == 0) | (F.col("owner.entity") != F.col("entity")))
                  .select("entity", F.lit(True).alias("again")))
        losers = stored(losers, "clashes")
        if not losers.limit(1).count():
            return made.drop("attempt")
        current = stored(made.join(losers, "entity", "left").select(
            "entity", "kind", (F.col("attempt") + F.coalesce(F.col("again").cast("int"), F.lit(0)))
            .alias("attempt")), "entities")


def with_surrogates(docs: DataFrame, key: str, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``docs`` with the entities of ``text_column`` replaced, and
    ``entities_replaced``, their number. The same ``key`` gives the same
    surrogates.

    A null text stays null, with 0. Null ids and repeated rows are documents
    like others. A column named entities_replaced is replaced.
    """
    own = [c for c in docs.columns if c != "entities_replaced"]
    document = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    found = stored(docs.select(document.alias("_doc"), F.posexplode(
        F.regexp_extract_all(text_column, F.lit(ENTITY), F.lit(0))).alias("at", "entity")), "found")
    surrogate = entity_surrogates(found.select("entity").distinct(), key)
    replaced = (found.join(surrogate, "entity").groupBy("_doc")
                .agg(F.sort_array(F.collect_set(F.struct("at", "surrogate", "entity"))).alias("_new")))
    # Surnames of persons named in full are replaced where they stand alone.
    persons = F.filter("_new", lambda x: F.regexp_like(x["entity"], F.lit(r"^\p{L}+ \p{Lu}\p{Ll}+$")))
    surname = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.array_distinct(F.transform(
        persons, lambda x: F.substring_index(x["entity"], " ", -1))), "|"), F.lit(r")(?!\p{L})"))

    def renamed(part: Column) -> Column:
        return F.aggregate("_persons", part, lambda done, x: F.regexp_replace(
            done, F.concat(F.lit(r"(?<!\p{L})"), F.substring_index(x["entity"], " ", -1), F.lit(r"(?!\p{L})")),
            F.substring_index(x["surrogate"], " ", -1)))

    clean = let(F.split("_text", ENTITY, -1), lambda parts: F.struct(
        F.array_join(F.zip_with(parts, F.col("_new"), lambda part, new: F.concat(
            renamed(part), F.coalesce(new["surrogate"], F.lit("")))), "").alias("text"),
        F.when(F.size("_persons") == 0, 0).otherwise(F.aggregate(parts, F.lit(0), lambda n, part: n + F.regexp_count(
            part, F.col("_surname")))).alias("alone")))
    joined = docs.select(F.struct(*own).alias("_row"), F.col(text_column).alias("_text"), document.alias("_doc")).join(
        replaced, "_doc", "left")
    joined = joined.withColumn("_persons", persons).withColumn("_surname", surname)
    joined = joined.withColumn("_clean", F.when(F.col("_new").isNotNull(), clean))
    return joined.select(*[F.coalesce("_clean.text", "_text").alias(c) if c == text_column else F.col("_row")[c].alias(c)
                           for c in own],
                         F.coalesce(F.size("_new") + F.col("_clean.alone"), F.lit(0)).alias("entities_replaced"))
