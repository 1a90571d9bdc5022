"""Replace personal data and secrets in texts by surrogates of the same kind.

Each detected entity is enciphered with a secret key in a way that keeps its
format: digits become digits, vowels vowels and consonants consonants of the
same case and script, and punctuation stays. Titles and the last letter of a
name stay too, and with them the gender that they tell. A name is recognised
behind a title or a label, and then its words are replaced wherever else they
stand in the same document, so that all mentions still agree. The cipher is a
permutation of the strings of one format, so equal entities have equal
surrogates in all documents and different ones never meet; ``collisions``
checks that on a corpus. Everything is a SQL expression on one row.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_TITLE = r"(?:Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Señora?|Monsieur|Madame|Mme|г-н|г-жа)\.? "
_LABEL = r"""(?i:name|surname|author|vorname|nachname|autor(?:in|a)?|verfasser(?:in)?|nom|prénom|auteure?|nombre|apellidos?|имя|автор)["']? ?: {0,3}["']?"""
_INITIALS = r"(?:\p{Lu}\. ?){0,3}"
_NAME = r"\p{Lu}[\p{L}'’-]+"
#: A word that may be part of a name, and words that only begin a sentence or a heading beside one.
_NAME_WORD = r"(?<![\p{L}\p{N}_])\p{Lu}\p{L}+(?![\p{L}\p{N}_])"
_NO_NAMES = (
    "The An And But Or If In On At To Of For From With By As Is It He She We You They This That Not No "
    "Der Die Das Ein Eine Und Oder Aber Im Am Mit Von Zu Für Auf Ist Es Er Sie Wir Ich Nicht "
    "Le La Les Un Une Des Du De Et Ou Mais En Dans Avec Pour Par Sur Il Elle Nous Vous Je Ce "
    "El Los Las Una Unos Del Con Por Para Sin Ella Yo No Se Su Que"
).split()
#: Forms of phone numbers. Those of a fixed length come first, so that a number behind them isn't taken for a part.
_PHONES = [
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{4}",  # North America and others
    r"\+33[ .-]?(?:\(0\) ?)?[1-9](?:[ .-]?\d\d){4}",  # France
    r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8})",
    r"(?:\+34[ .-]?)?[6-9](?:\d\d[ -]\d{3}[ -]\d{3}|\d\d(?:[ -]\d\d){3}|\d[ -]\d{3}[ -]\d\d[ -]\d\d)",  # Spain
    r"(?:0[1-9]\d{1,3}|\(0[1-9]\d{1,3}\))(?: ?[/-] ?| )(?:\d{5,8}(?:-\d{1,4})?|\d{3}(?: \d\d){1,3}|\d\d(?: \d\d){2,3})",  # Germany
    r"\+[1-9](?:[ ./()-]{0,2}\d){7,14}",  # any country
]
#: What counts as an entity, in the order in which the kinds are tried.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "secret": r"""(?i:password|passwd|token|secret|api[_-]?key)(?:[_-]\w{1,20})?["']?\s{0,3}[=:]\s{0,3}["']?[^\s"']{8,}""",
    "access_key": r"\bA[KS]IA[A-Z0-9]{16}\b",
    "address": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "social_security": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": rf"(?<![\d+])(?:{'|'.join(_PHONES)})(?!\d)",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "name": rf"\b(?:{_LABEL}(?:{_TITLE})?|{_TITLE}){_INITIALS}{_NAME}(?: {_INITIALS}{_NAME}){{0,2}}",
}
#: What stays at the beginning and the end of an entity of a kind.
KEPT = {
    "email": ("^", r"\.[A-Za-z]+$"),
    "secret": (r"""^[\w-]+["']?\s*[=:]\s*["']?""", "$"),
    "access_key": ("^A[KS]IA", "$"),
    "phone": (r"^(?:\+\d{1,3}[ .-]?|\(?\d)", "$"),
    "card": (r"^\d", "$"),
    "account": ("^[A-Z]{2}", "$"),
    "name": (rf"^(?:{_LABEL})?(?:{_TITLE})?", "$"),
}
#: Characters that stand for one another.
ALPHABETS = [
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "àáâäæãåèéêëìíîïòóôöõøœùúûü",
    "ÀÁÂÄÆÃÅÈÉÊËÌÍÎÏÒÓÔÖÕØŒÙÚÛÜ",
    "ąăāęěėēıįīőōůűūýÿ",
    "ĄĂĀĘĚĖĒİĮĪŐŌŮŰŪÝŸ",
    "çćčďđğłñńňřśšşșťțžźżß",
    "ÇĆČĎĐĞŁÑŃŇŘŚŠŞȘŤȚŽŹŻ",
    "αεηιουωάέήίόύώ",
    "ΑΕΗΙΟΥΩΆΈΉΊΌΎΏ",
    "βγδζθκλμνξπρστφχψ",
    "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
    "іїє",
    "ІЇЄ",
    "ъь",
    "ЪЬ",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "АЕЁИОУЫЭЮЯ",
    "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
]
HEX = "0123456789abcdef"
ROUNDS = 4
_ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _shifted(text: Column, seed: Column, alphabets: list[str]) -> Column:
    """Each character moved within its alphabet by an amount that follows from the seed and its place."""

    def move(char: Column, place: Column) -> Column:
        moved = char
        for letters in alphabets:
            at = F.instr(F.lit(letters), char)
            step = F.pmod(at - 1 + F.pmod(F.xxhash64(seed, place), F.lit(len(letters))), F.lit(len(letters))) + 1
            moved = F.when(at > 0, F.substr(F.lit(letters), step.cast("int"), F.lit(1))).otherwise(moved)
        return F.when(char == "", char).otherwise(moved)

    return F.array_join(F.transform(F.split(text, ""), move), "")


def enciphered(text: Column, key: str, alphabets: list[str] = ALPHABETS) -> Column:
    """A keyed permutation of the texts of one format.

    The two halves change each other in turn: each character of one half moves
    by an amount that depends on the key and on the other half.
    """
    half = (F.length(text) / 2).cast("int")
    halves = F.struct(F.substr(text, F.lit(1), half).alias("a"), F.substr(text, half + 1).alias("b"))

    def swap(state: Column, turn: Column) -> Column:
        seed = F.sha2(F.concat_ws(":", F.lit(key), turn.cast("string"), state["b"]), 256)
        return F.struct(state["b"].alias("a"), _let(seed, lambda s: _shifted(state["a"], s, alphabets)).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, swap, lambda state: F.concat(state["a"], state["b"]))


def _address(text: Column, key: str) -> Column:
    """The same permutation for the two halves of an IPv4 address, as numbers."""
    octets = F.split(text, r"\.")
    high, low = (octets[i].cast("bigint") * 256 + octets[i + 1].cast("bigint") for i in (0, 2))

    def swap(state: Column, turn: Column) -> Column:
        step = F.pmod(F.xxhash64(F.sha2(F.concat_ws(":", F.lit(key), turn.cast("string"), state["b"].cast("string")), 256)), F.lit(65536))
        return F.struct(state["b"].alias("a"), F.pmod(state["a"] + step, F.lit(65536)).cast("bigint").alias("b"))

    def written(state: Column) -> Column:
        return F.concat_ws(".", *[part.cast("int").cast("string") for half in "ab" for part in (F.floor(state[half] / 256), F.pmod(state[half], F.lit(256)))])

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(high.alias("a"), low.alias("b")), swap, written)


def kind_of(entity: Column) -> Column:
    """The first kind whose pattern the whole entity fits."""
    return F.coalesce(*[F.when(entity.rlike(f"^(?:{pattern})$"), F.lit(kind)) for kind, pattern in PATTERNS.items()])


def _replaced(text: Column, pattern: str, use) -> Column:
    """The text with ``use(match)`` in place of each match."""

    def joined(gap: Column, match: Column) -> Column:
        return F.concat(gap, F.when(match.isNull(), F.lit("")).otherwise(use(match)))

    return F.array_join(F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), joined), "")


def _name_word(word: Column, key: str) -> Column:
    return F.concat(enciphered(F.regexp_replace(word, ".$", ""), key), F.regexp_extract(word, ".$", 0))


def name_words(entities: Column) -> Column:
    """The different words of the names among the entities, without titles and labels."""
    names = F.filter(entities, lambda entity: entity.rlike(f"^(?:{PATTERNS['name']})$"))
    words = F.transform(names, lambda name: F.regexp_extract_all(F.regexp_replace(name, KEPT["name"][0], ""), F.lit(_NAME_WORD), F.lit(0)))
    return F.array_except(F.flatten(words), F.array(*map(F.lit, _NO_NAMES)))


def surrogate(entity: Column, key: str) -> Column:
    """The replacement of an entity."""

    def of_kind(kind: str) -> Column:
        if kind == "address":
            return _address(entity, key)
        first, last = KEPT.get(kind, ("^", "$"))
        begin, end = F.regexp_extract(entity, first, 0), F.regexp_extract(entity, last, 0)
        middle = F.substr(entity, F.length(begin) + 1, F.length(entity) - F.length(begin) - F.length(end))
        if kind == "name":  # word by word, so that a surname alone is replaced as in the full name
            return F.concat(begin, _replaced(middle, r"\p{L}+", lambda word: _name_word(word, key)))
        if kind == "secret":
            middle = F.when(middle.rlike("^[0-9a-f]{16,}$"), enciphered(middle, key, [HEX])).otherwise(enciphered(middle, key))
        else:
            middle = enciphered(middle, key)
        return F.concat(begin, middle, end)

    def chosen(kind: Column) -> Column:
        result = entity
        for one in PATTERNS:
            result = F.when(kind == one, of_kind(one)).otherwise(result)
        return result

    return _let(kind_of(entity), chosen)


def replace_entities(documents: DataFrame, key: str) -> DataFrame:
    """The documents with surrogates in their ``text``, and the number of entities in ``n_entities``.

    Further mentions of a name, without title or label, are replaced but not
    counted. A null text stays null and has none.
    """
    found = documents.withColumn("n_entities", F.regexp_extract_all("text", F.lit(_ANY), F.lit(0)))

    def patched(names: Column) -> Column:
        def mentions(gap: Column) -> Column:
            changed = _replaced(gap, _NAME_WORD, lambda word: F.when(F.array_contains(names, word), _name_word(word, key)).otherwise(word))
            return F.when(F.size(names) > 0, changed).otherwise(gap)

        def joined(gap: Column, entity: Column) -> Column:
            return F.concat(mentions(gap), F.when(entity.isNull(), F.lit("")).otherwise(surrogate(entity, key)))

        return F.array_join(F.zip_with(F.split("text", _ANY), "n_entities", joined), "")

    patched_text = _let(name_words(F.col("n_entities")), patched)
    return found.withColumn("text", F.when(F.size("n_entities") > 0, patched_text).otherwise(F.col("text"))).withColumn(
        "n_entities", F.when(F.col("n_entities").isNull(), 0).otherwise(F.size("n_entities")).cast("long")
    )


def collisions(documents: DataFrame, key: str) -> DataFrame:
    """Surrogates that stand for more than one entity: ``surrogate``, ``n_entities``. There should be none."""
    entities = documents.select(F.explode(F.regexp_extract_all("text", F.lit(_ANY), F.lit(0))).alias("entity")).distinct()
    return entities.groupBy(surrogate(F.col("entity"), key).alias("surrogate")).agg(F.count("*").alias("n_entities")).where("n_entities > 1")


def surrogate_key(spark: SparkSession) -> str:
    """The secret in ``spark.blotter.surrogateKey``, which ties runs together; without it a new one for this run."""
    return spark.conf.get("spark.blotter.surrogateKey", None) or secrets.token_hex(32)


def pseudonymize_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data and secrets."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return replace_entities(documents, surrogate_key(spark))
