"""Personal data replaced by surrogates that keep its type, format and identity.

E-mail addresses, phone, card and social-security numbers, IP addresses and names give
way to invented ones of the same shape.  A surrogate depends only on a secret key and on
the entity, so an entity reads the same wherever it occurs, in any notation, a phone number
with or without its country code.  A name is known by a title or a common first name
before it, and then replaced wherever the same text mentions it.  Names keep their script,
first names their gender.  Surrogates are checked over the whole corpus:
if two entities would share one, or one equals a real entity, another is drawn.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.shared import read_table, saved

TITLES = "Mr Mrs Ms Miss Mister Dr Herr Frau Monsieur Madame Mme Señor Señora господин госпожа".split()
#: First names by gender and script.
FIRST_NAMES = (
    "James John Robert Michael David William Thomas Daniel Peter Hans Jürgen Pierre François Carlos José".split(),
    "Mary Anna Linda Elena Maria Sarah Laura Julia Emma Sophie Claire Carmen Lucía Ingrid Monika".split(),
    "Иван Сергей Алексей Дмитрий Николай Михаил Андрей".split(),
    "Анна Мария Елена Ольга Наталья Татьяна Ирина".split(),
)
_KNOWN = "|".join(name for names in FIRST_NAMES for name in names)
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)++"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
PHONE = r"\+(?=(?:[ ().-]*\d){7})\d[\d ().-]{7,17}\d(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<![\p{L}\d.-])\d(?:[ -]?\d){12,18}(?![\p{L}\d-])"
NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:\p{Lu}\p{Ll}+)?(?:-\p{Lu}\p{Ll}+(?!\p{L}))*+"
#: A title covers all capitalised words after it, known first names the next one.  Possessive
#: repeats keep the pattern from recursing, however many words follow.
_WORD = rf"{NAME}(?!\p{{L}})"
NAMED = rf"\b(?:(?:{'|'.join(TITLES)})\.?(?: {_WORD})++|(?:{_KNOWN})(?: (?:{_KNOWN})(?= {_WORD}))*+ {_WORD})"
NUMBERED = "|".join((EMAIL, ADDRESS, SOCIAL, PHONE, CARD))
#: A quick sign that a text may hold an entity: an at sign, seven digits close together, a title or a known name.
SIGN = rf"@|\d(?:[ ().-]{{0,2}}\d){{3}}|\b(?:{'|'.join(TITLES)}|{_KNOWN})\b"

#: Characters that may replace one another; the same case and script, vowels for vowels.
SHAPES = ("0123456789", "aeiou", "bcdfghklmnprstvz", "аеиоу", "бвгдзклмнпрст", "αειου", "βγδκλμνπρστ")
_EXTRA = {
    "aeiou": "yàáâäåèéêëìíîïòóôöøùúûü", "bcdfghklmnprstvz": "jqwxçñß", "аеиоу": "ыэюяё", "бвгдзклмнпрст": "жйфхцчшщъь",
    "αειου": "ηωάέήίόύώϊϋΐΰ", "βγδκλμνπρστ": "ζθξςφχψ",
}
#: Letters for what no shape holds, by the first class that fits.
SCRIPTS = {
    r"\p{IsHan}": "安白成大方国海华江林明山天文心新星一中", r"\p{IsHiragana}": "あかさたなはまやらきしちにみりくすつ", r"\p{IsKatakana}": "アカサタナハマヤラキシチニミリクスツ",
    r"\p{IsHangul}": "가나다라마바사아자하고노도로모보소오", r"\p{IsArabic}": "بتجدرزسعفقكلمنهوي", r"\p{IsHebrew}": "אבגדהוזחטילמנסעפקרשת",
    r"\p{IsDevanagari}": "कगचजतदनपबमयरलवसह", r"\p{IsThai}": "กขคงจชดตทนบปพมยรลวสห", r"\p{IsCyrillic}": "бвгдзклмнпрст", r"\p{IsGreek}": "βγδκλμνπρστ",
    r"\p{L}": "abcdefghiklmnoprstuvz", r"\p{N}": "0123456789",
}


#: Digits of a phone number, from its end, that tell it from others; a country code stands before them.
NATIONAL = 10


def _entity_pattern(text: Column) -> Column:
    """What to replace in a text: numbers, addresses, and every mention of the names that it introduces."""
    words = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(NAMED), F.lit(0)), lambda named: F.split(named, " ")))
    names = F.array_distinct(F.filter(words, lambda word: ~word.rlike(rf"^(?:{'|'.join(TITLES)})\.?$")))
    # In descending order a longer name comes before its own beginning.
    mention = F.concat(F.lit(r"|(?<![\p{L}\p{N}])(?:"), F.array_join(F.sort_array(names, asc=False), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return F.concat(F.lit(NUMBERED), F.when(F.size(names) > 0, mention).otherwise(""))


def _kind(entity: Column) -> Column:
    names = F.lower(F.lit(f"|{_KNOWN}|"))
    return (
        F.when(F.contains(entity, F.lit("@")), "email")
        .when(entity.rlike(f"^(?:{ADDRESS})$"), "address")
        .when(entity.rlike(r"^\p{L}"), F.when(F.contains(names, F.concat(F.lit("|"), F.lower(entity), F.lit("|"))), "first").otherwise("surname"))
        .when(entity.rlike(f"^(?:{SOCIAL})$"), "social")
        .when(entity.rlike(f"^(?:{CARD})$"), "card")
        .otherwise("phone")
    )


def _first_names(key: str) -> Column:
    """Each first name's successor in a secret order of its group: no two names share one."""
    pairs = []
    for names in FIRST_NAMES:
        order = sorted(names, key=lambda name: hashlib.sha256(f"{key}|{name}".encode()).digest())
        pairs += [F.lit(x.lower()) for pair in zip(order, order[1:] + order[:1], strict=True) for x in pair]
    return F.create_map(*pairs)


def _surrogate(key: str) -> Column:
    """The surrogate of ``identity`` of a ``kind`` at an ``attempt``, character by character."""
    # Further attempts make names and e-mail addresses longer, so that they end for any letters.
    more = F.when(F.col("kind") == "email", F.col("attempt")).when(F.col("kind") == "surname", F.floor(F.col("attempt") / 4)).otherwise(0)
    own = F.when(F.col("kind") == "surname", F.right("identity", F.lit(1))).otherwise(F.left("identity", F.lit(1)))
    more = F.repeat(F.when(own.rlike(r"\p{L}"), own).otherwise("a"), more.cast("int"))
    identity = F.when(F.col("kind") == "email", F.concat(more, "identity")).otherwise(F.concat("identity", more))
    digest = F.sha2(F.concat_ws("|", F.lit(key), "kind", "identity", F.col("attempt").cast("string")), 512)

    def replaced(char: Column, at: Column) -> Column:
        draw = F.conv(F.substr(digest, at % 31 * 4 + 1, F.lit(4)), 16, 10).cast("int")
        tests = [(F.contains(F.lit(shape + _EXTRA.get(shape, "")), char), shape) for shape in SHAPES]
        tests += [(char.rlike(script), letters) for script, letters in SCRIPTS.items()]
        result = char
        for fits, letters in reversed(tests):
            result = F.when(fits, F.substr(F.lit(letters), draw % len(letters) + 1, F.lit(1))).otherwise(result)
        return result

    octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (F.conv(F.substr(digest, i * 4 + 1, F.lit(4)), 16, 10).cast("int") % 254 + 1).cast("string"))
    drawn = F.array_join(F.transform(F.split(identity, "(?<=.)(?=.)"), replaced), "")
    # The first digit tells a card's network and a phone's region.
    number = F.concat(F.left(identity, F.lit(1)), F.substr(drawn, F.lit(2)))
    return (
        F.when(F.col("kind") == "address", F.array_join(octets, "."))
        .when(F.col("kind") == "first", F.try_element_at(_first_names(key), F.col("identity")))
        .when(F.col("kind").isin("card", "phone"), number)
        .otherwise(drawn)
    )


def distinct_surrogates(identities: DataFrame, key: str) -> DataFrame:
    """Adds ``surrogate`` to distinct rows of ``kind`` and ``identity``: no two alike, none a real identity."""
    made = saved(identities.select("kind", "identity").withColumn("attempt", F.lit(0)).withColumn("surrogate", _surrogate(key)))
    while True:
        keeper = made.groupBy("kind", "surrogate").agg(F.min("identity").alias("keeper"))
        real = made.filter("kind <> 'first'").select("kind", F.col("identity").alias("surrogate"), F.lit(True).alias("real"))
        checked = made.join(keeper, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        checked = saved(checked.withColumn("clash", (F.col("identity") != F.col("keeper")) | F.coalesce("real", F.lit(False))))
        if checked.filter("clash").isEmpty():
            return made.select("kind", "identity", "surrogate")
        again = checked.select("kind", "identity", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))
        made = saved(again.withColumn("surrogate", _surrogate(key)))


def _in_format(entity: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the entity's notation: its separators, or its capitals."""
    digits = F.transform(
        F.split(entity, "(?<=.)(?=.)"),
        lambda c, i: F.when(c.rlike(r"\d"), F.substr(surrogate, F.length(F.regexp_replace(F.substr(entity, F.lit(1), i + 1), r"\D", "")), F.lit(1))).otherwise(c),
    )
    return (
        F.when(kind.isin("phone", "card", "social"), F.array_join(digits, ""))
        .when(kind.isin("first", "surname"), F.initcap(surrogate))
        .otherwise(surrogate)
    )


def replace_personal_data(docs: DataFrame, key: str = "spendlens") -> DataFrame:
    """``docs`` with surrogates in ``text``; all rows, columns and other texts stay as they are.

    Needs a ``text`` column only.  Null and empty texts have no entities.  Keep ``key``
    secret where the surrogates are published.
    """
    text = F.col("text")
    suspect = F.coalesce(text.rlike(SIGN), F.lit(False))
    matches = F.regexp_extract_all("text", F.col("pattern"), F.lit(0))
    # Copies of a text are rewritten once.
    texts = docs.filter(suspect).select("text").distinct().withColumn("pattern", _entity_pattern(text)).withColumn("entities", matches).filter(F.size("entities") > 0)
    texts = saved(texts.withColumn("text_key", F.sha2("text", 256)))
    entities = texts.select(F.explode("entities").alias("entity")).distinct().withColumn("kind", _kind(F.col("entity")))
    digits = F.regexp_replace("entity", r"\D", "")
    national = F.right(digits, F.lit(NATIONAL))
    identity = F.when(F.col("kind") == "phone", national).when(F.col("kind").isin("card", "social"), digits).otherwise(F.lower("entity"))
    entities = saved(entities.withColumn("identity", identity))
    known = distinct_surrogates(entities.select("kind", "identity").distinct(), key)
    country = F.when(F.col("kind") == "phone", F.left(digits, F.length(digits) - F.length("identity"))).otherwise("")
    surrogate = _in_format(F.col("entity"), F.col("kind"), F.concat(country, "surrogate"))
    known = entities.join(known, ["kind", "identity"]).select("entity", surrogate.alias("surrogate"))
    places = texts.select("text_key", F.posexplode("entities").alias("at", "entity")).join(known, "entity")
    # One text's surrogates, in order.
    places = places.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("at", "surrogate"))).alias("places"))
    between = F.split("text", F.col("pattern"), -1)
    rewritten = F.array_join(F.zip_with(between, F.col("places.surrogate"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    rewritten = texts.join(places, "text_key").select("text_key", rewritten.alias("rewritten"))

    # Only texts that may hold entities are joined; the rest never leave their task.
    doubtful = docs.filter(suspect).select(F.struct("*").alias("doc"), F.sha2("text", 256).alias("text_key")).join(rewritten, "text_key", "left")
    changed = [F.coalesce("rewritten", "doc.text").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]
    return docs.filter(~suspect).unionByName(doubtful.select(*changed))


def documents_without_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` with surrogates for personal data."""
    docs = replace_personal_data(read_table(spark, root, "documents"))
    return docs.withColumn("n_chars", F.length("text").cast("long"))
