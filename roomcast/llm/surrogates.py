"""Replace personal data by surrogates of the same kind and format, with DataFrame functions only.

A surrogate is a keyed permutation of the characters' places in their own alphabet:
digits stay digits, vowels stay vowels, scripts, case, length and punctuation stay.
Because each step can be undone with the key, different entities get different
surrogates and the same entity always gets the same one, in every document and
without a lookup table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.common import let, read_input, staged

#: Letters that may replace each other, lower case: Latin, accented Latin, Cyrillic and Greek, vowels apart.
ALPHABETS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω",
             "βγδζθκλμνξπρστφχψ"]
DIGITS = "0123456789"
HEX = "0123456789abcdef"
ROUNDS = 4

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
SECRET = (r"\bAKIA[0-9A-Z]{16}\b"
          r"|\b(?i:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[^\s\"']{6,}+")
CARD = r"(?<![\p{L}\p{N}])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ADDRESS = rf"(?<![\p{{L}}\p{{N}}.]){OCTET}(?:\.{OCTET}){{3}}(?![\p{{L}}\p{{N}}]|\.\d)"
PHONE = (r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
         r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\p{L}\p{N}])")
SOCIAL = r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}]|-\d)"      # US social security numbers
TITLE = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Doctor|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Sra?|Господин|Госпожа|Κύριος|Κυρία)\.?"
PERSON = rf"(?<!\p{{L}}){TITLE} \p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++)?"
KINDS = {"email": EMAIL, "secret": SECRET, "card": CARD, "address": ADDRESS, "phone": PHONE, "social": SOCIAL, "person": PERSON}
ENTITY = "|".join(f"(?:{p})" for p in KINDS.values())


def _noise(key: str, other: Column) -> Column:
    """64 hexadecimal digits that depend on the key and on the half that stays."""
    return F.sha2(F.concat(F.lit(f"{key}:"), F.lower(other)), 256)


def _moved(part: Column, noise: Column, alphabets: list[str]) -> Column:
    """Each character moved within its alphabet by a distance taken from the noise."""
    def one(c: Column, by: Column) -> Column:
        out = c
        for letters in alphabets:
            at = F.instr(F.lit(letters), F.lower(c))
            new = F.substring(F.lit(letters), F.pmod(at - 1 + by, F.lit(len(letters))) + 1, F.lit(1))
            out = F.when(at > 0, F.when(c == F.lower(c), new).otherwise(F.upper(new))).otherwise(out)
        return F.when(c == "", "").otherwise(out)

    def distance(noise: Column, i: Column) -> Column:
        return F.conv(F.substring(noise, F.pmod(i, F.lit(15)) * 4 + 1, F.lit(4)), 16, 10).cast("int")
    return let(noise, lambda n: F.array_join(F.transform(F.split(part, ""), lambda c, i: let(
        distance(n, i), lambda by: one(c, by))), ""))


def permuted(text: Column, key: str, alphabets: list[str] | None = None) -> Column:
    """A reversible, keyed rewriting of a string that keeps its format.

    The halves take turns: one is moved by noise drawn from the other.  Upper and lower case spellings
    get the same surrogate up to case.  Characters outside the alphabets stay.
    """
    alphabets = alphabets or [DIGITS, *ALPHABETS]
    half = F.floor(F.length(text) / 2).cast("int")
    halves = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    turn = lambda h, r: F.struct(    # the halves swap places, an even number of times
        h["b"].alias("a"), _moved(h["a"], _noise(key, F.concat_ws(":", r, h["b"])), alphabets).alias("b"))
    return let(F.aggregate(F.sequence(F.lit(1), F.lit(2 * ROUNDS)), halves, turn), lambda h: F.concat(h["a"], h["b"]))


def _check_sum(digits: Column) -> Column:
    """Luhn sum of a digit string whose check digit is still to follow, modulo 10."""
    doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(c == "", 0).when(
        i % 2 == 0, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.pmod(F.aggregate(each, F.lit(0), lambda a, b: a + b), F.lit(10))


def _card(number: Column, key: str) -> Column:
    """Card numbers keep their first digit and stay valid if they were."""
    body, last = F.substring(number, F.lit(2), F.length(number) - 2), F.right(number, F.lit(1)).cast("int")
    first = F.left(number, F.lit(1))
    new = F.concat(first, permuted(body, key + ":card", [DIGITS]))
    digits = lambda x: F.regexp_replace(x, r"\D", "")
    old = digits(F.substring(number, F.lit(1), F.length(number) - 1))
    return F.concat(new, F.pmod(last + _check_sum(old) - _check_sum(digits(new)), F.lit(10)).cast("string"))


def _address(value: Column, key: str) -> Column:
    """IPv4 addresses: pairs of octets take turns, so every result is a valid address."""
    o = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    pairs = F.struct((o[0] * 256 + o[1]).alias("a"), (o[2] * 256 + o[3]).alias("b"))

    turn = lambda p, r: F.struct(p["b"].alias("a"), F.pmod(p["a"] + F.conv(F.substring(
        _noise(key + ":ip", F.concat_ws(":", r, p["b"])), 1, 6), 16, 10).cast("int"), F.lit(65536)).alias("b"))
    done = F.aggregate(F.sequence(F.lit(1), F.lit(2 * ROUNDS)), pairs, turn)
    return let(done, lambda p: F.concat_ws(".", *[x.cast("string") for x in (
        F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256)]))


def _email(value: Column, key: str) -> Column:
    """Local part and host change; example hosts keep their ending and others get the reserved ``.test``, so the two never meet."""
    local, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    ending = F.regexp_extract(host, r"(?i)((?:^|\.)example(?:\.(?:com|org|net))?)$", 1)
    rest = F.substring(host, F.lit(1), F.length(host) - F.length(ending))
    new = permuted(local, key + ":email")
    # A local part of one or two characters may map to itself; a sign that no detected address holds then sets it apart.
    new = F.when(F.lower(new) == F.lower(local), F.concat(new, F.lit("~"))).otherwise(new)
    return F.concat(new, F.lit("@"), permuted(rest, key + ":host"), F.when(ending == "", ".test").otherwise(ending))


def _secret(value: Column, key: str) -> Column:
    """Only the secret itself changes, not its label; hexadecimal strings stay hexadecimal."""
    label = F.regexp_extract(value, r"^(AKIA|[^=:]+[=:]\s*[\"']?)", 1)
    body = F.substring(value, F.length(label) + 1, F.length(value))
    return F.concat(label, F.when(body.rlike(r"^[0-9a-f]+$"), permuted(body, key + ":hex", [HEX])).otherwise(
        permuted(body, key + ":secret", [DIGITS, "".join(chr(c) for c in range(97, 123))])))


def _name(name: Column, key: str) -> Column:
    return F.concat(permuted(F.substring(name, F.lit(1), F.length(name) - 1), key + ":name"), F.right(name, F.lit(1)))


def _person(value: Column, key: str) -> Column:
    """The title stays, and so does the last letter of each name, which often shows gender."""
    words = F.split(value, " ")
    return F.concat_ws(" ", words[0], F.transform(F.slice(words, 2, 9), lambda n: _name(n, key)))


def _named(entities: Column) -> Column:
    """A pattern for the names among the entities, also in capitals, where they stand without a title; null if there are none."""
    people = F.filter(entities, lambda e: e.rlike(f"^(?:{PERSON})$"))
    names = F.array_distinct(F.flatten(F.transform(people, lambda e: F.slice(F.split(e, " "), 2, 9))))
    return let(names, lambda n: F.when(F.size(n) > 0, F.concat(
        F.lit(r"(?<!\p{L})(?:"), F.array_join(F.concat(n, F.transform(n, F.upper)), "|"), F.lit(r")(?!\p{L})"))))


def surrogate(entity: Column, key: str) -> Column:
    """The surrogate of one detected entity."""
    makers = {"email": _email, "secret": _secret, "card": _card, "address": _address, "person": _person,
              "social": lambda v, k: permuted(v, k + ":social", [DIGITS]),
              "phone": lambda v, k: F.concat(F.regexp_extract(v, r"^(\+\d{1,3}(?=\D))?", 0), permuted(
                  F.regexp_replace(v, r"^\+\d{1,3}(?=\D)", ""), k + ":phone", [DIGITS]))}
    return reduce(lambda rest, kind: F.when(entity.rlike(f"^(?:{KINDS[kind]})$"), makers[kind](entity, key)).otherwise(rest),
                  reversed(KINDS), F.when(entity.rlike(r"^\p{L}+$"), _name(entity, key)).otherwise(entity))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", out: str = "replaced") -> DataFrame:
    """All rows and columns, with surrogates in ``text_col``, and ``out``: an array of ``entity``, ``surrogate``.

    Replaces e-mail and IPv4 addresses, phone, card and US social security numbers, credentials and names that follow a title,
    and these names wherever else they stand in the same text.
    Texts without such data, empty and null texts stay as they are; a column named ``out`` is replaced.
    The stored result is checked: two entities with one surrogate are an error.
    """
    columns = [c for c in docs.columns if c != out]
    found = docs.select(*columns, F.regexp_extract_all(F.col(text_col), F.lit(ENTITY), F.lit(0)).alias(out))
    pattern = "_pattern"
    while pattern in columns or pattern == out:
        pattern += "_"
    found = found.withColumn(pattern, F.concat(F.lit(ENTITY + "|"), _named(F.col(out))))
    found = found.withColumn(out, F.when(F.col(pattern).isNull(), F.col(out)).otherwise(
        F.regexp_extract_all(F.col(text_col), F.col(pattern), F.lit(0))))
    found = found.withColumn(out, F.transform(out, lambda e: F.struct(e.alias("entity"), surrogate(e, key).alias("surrogate"))))
    pieces = F.zip_with(F.split(F.col(text_col), F.coalesce(pattern, F.lit(ENTITY))), F.col(out), lambda gap, e: F.concat(gap, F.coalesce(e["surrogate"], F.lit(""))))
    text = F.when(F.size(out) > 0, F.array_join(pieces, "")).otherwise(F.col(text_col))
    result = staged(found.select(*[text.alias(c) if c == text_col else F.col(c) for c in columns], out), "surrogates")
    clash = surrogate_collisions(result, out).first()
    if clash:
        raise ValueError(f"{clash['n']} entities share one surrogate; use another key")
    return result


def surrogate_collisions(replaced: DataFrame, out: str = "replaced") -> DataFrame:
    """Surrogates that stand for more than one entity (spellings that differ only in case count as one)."""
    pairs = replaced.select(F.explode(out).alias("e")).select(
        F.lower("e.entity").alias("entity"), F.lower("e.surrogate").alias("surrogate")).distinct()
    return pairs.groupBy("surrogate").agg(F.count("*").alias("n")).where("n > 1")


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with surrogates in place of personal data, and how many entities were replaced."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key).select("doc_id", "text", F.size("replaced").alias("n_replaced"))
