"""Personal data replaced by keyed surrogates of the same type and format.

Emails, phone, card and account numbers, IP addresses, secrets and names after a
form of address are detected by pattern. Each entity gets one surrogate in the
whole corpus: drawn from a keyed hash, in the entity's own layout, letter case
and script, with a valid check digit for cards that had one and the person's gender for given
names. An entity written in several ways, such as a phone number with and without
brackets or a surname with and without a given name, keeps one identity.

Surrogates are checked against each other and against the real entities. Where
two entities would share one, or one would equal a real entity, the losers draw
again until all are distinct.

Everything runs as column expressions. Only documents in which something was
found are joined with surrogates; the others are scanned and passed on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.grouping import unused_name
from tessera.operators.core import materialize
from tessera.sources.tables import read_table

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
MALE = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Г-н", "господин")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Г-жа", "госпожа")
NEUTRAL = ("Dr", "Prof", "Professor", "Доктор", "Профессор")
TITLE = "(?:" + "|".join(sorted(MALE + FEMALE + NEUTRAL, key=len, reverse=True)) + r")\.?"

# What stands before a secret: a keyword, maybe the quote that closes it, and a colon or equals sign.
KEYWORD = r"""(?i:password|passwd|token|secret|api_key|apikey)["']?\s?[=:]\s?"""

# Length of an account number with its country code -> countries that write it so.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FO|GL|NL", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS", 23: "AE|GI|IL|IQ|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU",
    31: "MT|SC", 32: "LC", 33: "RU",
}
ACCOUNTS = "|".join(rf"(?:{countries})\d{{2}}(?: ?[A-Z\d]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items())

# Entity type -> pattern, tried in this order.
PATTERNS = {
    "email": r"[\p{L}\d._%+-]+@[\p{L}\d-]+(?:\.[\p{L}\d-]+)*\.\p{L}{2,}",
    # A quoted value is taken whole, any other up to white space and without the punctuation that ends a clause.
    "secret": rf"""(?<=[=:"']|[=:]\s)(?:(?<={KEYWORD}")(?:[^"\\\n]|\\.)++(?=")|(?<={KEYWORD}')(?:[^'\\\n]|\\.)++(?=')"""
              rf"""|(?<={KEYWORD}["']?)[^\s"']\S{{6,}}[^\s"',.;)\]}}>])"""
              r"|(?<!\w)AKIA[A-Z\d]{16}(?!\w)|(?<!\w)(?=[a-f]*\d)[\da-f]{32,}(?!\w)",
    "account": rf"(?<!\w)(?=[A-Z]{{2}}\d{{2}})(?:{ACCOUNTS}|[A-Z]{{2}}\d{{2}}(?: ?\d{{4}}){{3,7}}(?: ?\d{{1,3}})?)(?!\w)",
    "card": r"(?<![\w.])(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|3[47]\d{2}(?:\d{11}|[ -]\d{6}[ -]\d{5}))(?!\w)",
    "ip": rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?![\w]|\.\d)",
    # Eight groups, or fewer around one gap of zeros.
    "ip6": r"(?<![\w:.])(?=[\da-fA-F:]*\d)(?:(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}"
           r"|(?:[\da-fA-F]{1,4}:){1,6}(?::[\da-fA-F]{1,4}){1,6})(?![\w:])",
    # Ten digits in a row that begin with 1 are times in seconds, not phone numbers.
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
             r"|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\w)|(?<![\w+./-])[02-9]\d{9}(?!\w|[.-]\d)",
    "tax": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "name": rf"(?<!\p{{L}}){TITLE} \p{{Lu}}[\p{{L}}'-]+(?:(?<!'s) (?!{TITLE} )\p{{Lu}}[\p{{L}}'-]+)?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values()).replace(r"([ -]?)", r"(?<gap>[ -]?)").replace(r"\1", r"\k<gap>")
POSSESSIVE = "'[sS]?$"
HINT = rf"[\d@=:]|AKIA|{TITLE} "  # stands in every text with an entity

STEMS = {"latin": ("Ma", "Lo", "Be", "Ka", "Ri", "So", "Te", "Vi", "Da", "Ne", "Jo", "Fa", "Ge", "Hu", "Pa", "Wi"),
         "cyrillic": ("Ма", "Ло", "Бе", "Ка", "Ри", "Со", "Те", "Ви", "Да", "Не", "Жо", "Фа", "Ге", "Ху", "Па", "Зи")}
ENDINGS = {("latin", "male"): ("ron", "rek", "las", "ndo"), ("latin", "female"): ("rina", "lia", "nette", "sa"),
           ("latin", "neutral"): ("ris", "lin", "dey", "mie"), ("cyrillic", "neutral"): ("ша", "ня", "ля", "ся"),
           ("latin", "surname"): ("rman", "lsen", "tton", "velli"), ("cyrillic", "male"): ("рон", "рек", "лас", "нт"),
           ("cyrillic", "female"): ("рина", "лия", "нна", "са"), ("cyrillic", "surname"): ("рман", "лсен", "ттон", "вич")}


def luhn_total(digits: Column) -> Column:
    """Checksum of a card number; a multiple of ten if it is valid."""
    values = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v)


def _kind(found: Column) -> Column:
    kinds = F.lit("secret")  # its pattern looks at what stands before the match, so it is what remains
    for kind, pattern in reversed([item for item in PATTERNS.items() if item[0] != "secret"]):
        kinds = F.when(found.rlike(f"^(?:{pattern})$"), kind).otherwise(kinds)
    return kinds


def _parts(found: Column, kind: Column) -> Column:
    """What an entity is made of: kind, identity and text of each part. A name's title has no kind and stays.

    A name is the same person's in capitals and with a possessive ending.
    """
    words = F.split(found, " ")
    gender = F.lit("female")
    for kind_of_title, titles in (("male", MALE), ("neutral", NEUTRAL)):
        gender = F.when(words[0].rlike("^(?:" + "|".join(titles) + r")\.?$"), kind_of_title).otherwise(gender)
    named = F.transform(words, lambda w, i: F.struct(
        F.when(i > 0, F.when(i == F.size(words) - 1, "surname").otherwise(gender)).alias("kind"),
        F.initcap(F.regexp_replace(w, POSSESSIVE, "")).alias("identity"), w.alias("word")))
    digits = F.regexp_replace(found, r"\D", "")
    identity = (F.when(kind.isin("email", "ip6"), F.lower(found)).when(kind == "phone", F.right(digits, F.lit(10)))
                .when(kind.isin("card", "tax"), digits).when(kind == "account", F.replace(found, F.lit(" "), F.lit("")))
                .otherwise(found))
    return F.when(kind == "name", named).otherwise(F.array(
        F.struct(kind.alias("kind"), identity.alias("identity"), found.alias("word"))))


def _drawn(kind: Column, identity: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an identity: the same for the same key and attempt."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, identity, attempt), 512)

    def number(i: Column | int) -> Column:
        place = (F.lit(i) if isinstance(i, int) else i) % 32
        return F.conv(F.substring(digest, (place * 4 + 1).cast("int"), F.lit(4)), 16, 10).cast("int")

    def pick(choices: tuple, i: int) -> Column:
        return F.element_at(F.array(*map(F.lit, choices)), number(i) % len(choices) + 1)

    def redrawn(text: Column, letters: int) -> Column:
        def one(c: Column, i: Column) -> Column:
            lower = F.when(c.rlike(r"\p{IsCyrillic}"), F.substring(F.lit("абвгдежзиклмнопрст"), number(i) % 18 + 1, F.lit(1)))
            lower = lower.otherwise(F.char(97 + number(i) % letters))
            return (F.when(c.rlike(r"\d"), (number(i) % 10).cast("string")).when(c.rlike(r"\p{Lu}"), F.upper(lower))
                    .when(c.rlike(r"\p{L}"), lower).otherwise(c))
        return F.array_join(F.transform(F.split(text, ""), one), "")

    more = F.when(attempt > 0, attempt.cast("string")).otherwise("")  # widens types whose layout may be short
    email = F.concat(redrawn(F.substring_index(identity, "@", 1), 26), more, F.lit("@mail"), (number(31) % 10).cast("string"),
                     F.lit(".example."), pick(("com", "org", "net"), 30))
    issuer = F.when(F.length(identity) == 15, 2).otherwise(1)
    card = F.concat(F.left(identity, issuer), redrawn(F.substring(identity, issuer + 1, F.length(identity) - issuer - 1), 26))
    check = F.when(luhn_total(identity) % 10 == 0, (10 - luhn_total(F.concat(card, F.lit("0"))) % 10) % 10).otherwise(
        number(15) % 10)
    account = F.concat(F.left(identity, F.lit(2)), redrawn(F.substring(identity, 3, 40), 26))
    address = F.concat_ws(".", *[(number(i) % 254 + 1).cast("string") for i in range(4)])
    plain = F.regexp_replace(identity, r"\\.", "x")  # an escaped character is drawn anew as a letter
    plain = F.when(plain.rlike(r"[\p{L}\d]"), plain).otherwise(F.regexp_replace(plain, ".", "x"))
    secret = F.concat(F.when(identity.rlike(r"^[\da-f]+$"), redrawn(identity, 6)).when(
        identity.startswith("AKIA"), F.concat(F.lit("AKIA"), redrawn(F.substring(identity, 5, 99), 26))
    ).otherwise(redrawn(plain, 26)), more)

    def name(script: str) -> Column:
        stem = F.concat(pick(STEMS[script], 0), F.lower(pick(STEMS[script], 1)),
                        F.array_join(F.transform(F.array_repeat(F.lit(0), attempt), lambda _, i: F.lower(
                            F.element_at(F.array(*map(F.lit, STEMS[script])), number(i + 3) % 16 + 1))), ""))
        ending = F.lit(None).cast("string")
        for role in ("male", "female", "neutral", "surname"):
            ending = F.when(kind == role, pick(ENDINGS[script, role], 2)).otherwise(ending)
        return F.concat(stem, ending)

    return (F.when(kind == "email", email).when(kind == "card", F.concat(card, check.cast("string")))
            .when(kind == "account", account).when(kind == "ip", address).when(kind == "ip6", redrawn(identity, 6)).when(kind == "secret", secret)
            .when(kind.isin("male", "female", "neutral", "surname"),
                  F.when(identity.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin")))
            .otherwise(redrawn(identity, 26)))


def distinct_surrogates(identities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each row (kind, identity), all distinct within a kind and none a real identity.

    Of entities that draw the same surrogate the smallest keeps it. The others,
    and any whose surrogate exists in the corpus, draw again.
    """
    state = materialize(identities.withColumn("attempt", F.lit(0)), "identities")
    while True:
        drawn = state.withColumn("surrogate", _drawn(F.col("kind"), F.col("identity"), F.col("attempt"), key))
        keepers = drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("keeper"))
        real = state.select("kind", F.col("identity").alias("surrogate"), F.lit(True).alias("real"))
        judged = materialize(drawn.join(keepers, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left").withColumn(
            "again", (F.col("identity") != F.col("keeper")) | F.col("real").isNotNull()), "surrogates")
        if judged.where("again").isEmpty():
            return judged.select("kind", "identity", "surrogate")
        state = judged.select("kind", "identity", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def _in_layout(found: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate written as the entity was: digits into its separators, letters in its case."""
    spread = F.array_join(F.transform(F.split(found, ""), lambda c, i: F.when(c.rlike(r"\d"), _digit(found, i, surrogate))
                                      .otherwise(c)), "")
    spaced = F.array_join(F.transform(F.split(found, ""), lambda c, i: F.when(c == " ", c).otherwise(F.substring(
        surrogate, F.length(F.replace(F.substring(found, F.lit(1), i + 1), F.lit(" "), F.lit(""))), F.lit(1)))), "")
    shout = (found == F.upper(found)) & (found != F.lower(found))
    return (F.when(kind.isin("card", "phone", "tax"), spread).when(kind == "account", spaced)
            .when(kind.isin("email", "ip6") & shout, F.upper(surrogate)).otherwise(surrogate))


def _as_written(word: Column, kind: Column, surrogate: Column) -> Column:
    """A part's surrogate; names in capitals and with a possessive ending where the text has them."""
    shout = (F.length(word) > 1) & (word == F.upper(word))
    named = F.concat(F.when(shout, F.upper(surrogate)).otherwise(surrogate), F.regexp_extract(word, POSSESSIVE, 0))
    return F.when(kind.isNull(), word).when(kind.isin("male", "female", "neutral", "surname"), named).otherwise(surrogate)


def _digit(found: Column, i: Column, surrogate: Column) -> Column:
    """The digit for place i, counted from the right; leading digits that the surrogate lacks, a country code, stay."""
    later = F.length(F.regexp_replace(F.substring(found, i + 2, F.length(found)), r"\D", ""))
    at = F.length(surrogate) - later
    return F.when(at > 0, F.substring(surrogate, at, F.lit(1))).otherwise(F.substring(found, i + 1, F.lit(1)))


def replace_personal_data(docs: DataFrame, key: str = "surrogates", text: str = "text") -> DataFrame:
    """``docs`` with every detected entity in ``text`` replaced; all other columns and texts stay as they are.

    The key decides the surrogates; keep it secret where they must not be
    recomputed. Rows without a ``doc_id`` and rows that share one are treated like
    all others, since surrogates are joined back by a hash of id and text. A NULL text stays NULL.
    """
    hinted = F.coalesce(F.col(text).rlike(HINT), F.lit(False))
    found = F.when(hinted, F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0)))
    owner = F.xxhash64("doc_id", text)
    seen = docs.where(hinted).select(owner.alias("owner"), F.explode(F.array_distinct(found)).alias("found")).distinct()
    typed = materialize(seen.withColumn("kind", _kind(F.col("found"))).where("kind is not null"), "entities")
    parts = typed.select("*", F.posexplode(_parts(F.col("found"), F.col("kind"))).alias("place", "part")).select(
        "owner", "found", F.col("kind").alias("type"), "place", "part.kind", "part.identity", "part.word")
    known = distinct_surrogates(parts.where("kind is not null").select("kind", "identity").distinct(), key)
    replaced = parts.join(known, ["kind", "identity"], "left").groupBy("owner", "found", "type").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("place", _as_written(F.col("word"), F.col("kind"), F.col("surrogate")).alias("word")))),
        lambda p: p["word"]), " ").alias("surrogate"))
    table, there = unused_name(docs, "surrogates_by_entity"), unused_name(docs, "row_with_entities")
    tables = materialize(replaced.groupBy(F.col("owner").alias(there)).agg(F.map_from_entries(F.collect_list(F.struct(
        "found", _in_layout(F.col("found"), F.col("type"), F.col("surrogate"))))).alias(table)), "surrogate-tables")
    pieces = F.split(F.col(text), ANY, -1)
    words = F.transform(F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0)),
                        lambda f: F.coalesce(F.try_element_at(F.col(table), f), f))
    rewritten = F.array_join(F.flatten(F.zip_with(pieces, words, lambda p, w: F.array(p, F.coalesce(w, F.lit(""))))), "")
    touched = docs.where(hinted).join(tables, owner == F.col(there), "left").withColumn(
        text, F.when(F.col(table).isNotNull(), rewritten).otherwise(F.col(text)))
    return touched.select(*docs.columns).unionByName(docs.where(~hinted))


def documents_with_surrogates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_personal_data(read_table(spark, base, "documents"))
