"""Replacement of personal data by keyed surrogates.

Mentions of people, e-mail addresses, phone, card and bank account numbers, network
addresses and secrets are found by pattern.  People are known by a form of address or by
words that introduce a full name.  What a mention stands for is reduced to identities (a
phone number's digits, a person's given and family name), and each identity gets one
surrogate for the whole corpus: drawn from a keyed hash, of the same type, gender,
script and format.  Two identities never share a surrogate and no surrogate equals an
identity that occurs; where a draw clashes, it is repeated.  A name found this way
is also replaced where it stands alone in the same document.

Everything is built from SQL functions.  Only short strings are shuffled for the
surrogates; the texts are shuffled once, to meet their replacements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.text import text_key
from ratingscope.session import materialize

#: Forms of address, with the gender they tell; "n" tells none.
TITLES = {
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sir", "Господин"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Madam", "Señora", "Госпожа"],
    "n": ["Dr", "Doctor", "Prof", "Professor", "Доктор", "Профессор"],
}

#: Given names by script and gender, and syllables of invented family names by script.
GIVEN = {
    "latin m": "Adam Bruno David Emil Felix Hugo Jonas Karl Leo Martin Oscar Paul Simon Tomas Victor".split(),
    "latin f": "Ada Bella Clara Diana Emma Flora Helena Irma Julia Laura Maria Nora Olivia Rosa Vera".split(),
    "latin n": "Alex Andrea Chris Dominique Jamie Kim Lou Nicola Noa Robin Sam Sascha Toni".split(),
    "cyrillic m": "Антон Борис Виктор Григорий Денис Иван Максим Николай Павел Сергей".split(),
    "cyrillic f": "Алина Вера Дарья Елена Ирина Ксения Марина Нина Ольга Светлана".split(),
    "cyrillic n": "Валя Женя Паша Саша Слава Шура".split(),
    "greek m": "Αλέξανδρος Γιώργος Δημήτρης Κώστας Νίκος Πέτρος Στέφανος".split(),
    "greek f": "Άννα Ελένη Ζωή Ιωάννα Κατερίνα Μαρία Σοφία".split(),
    "greek n": "Αλεξ Κρις Νικ Σαμ".split(),
}
SYLLABLES = {
    "latin": "ba del fen gor hal kin lam mer nor pol ras sel tam ver wen zor".split(),
    "cyrillic": "ба вер гор дем зин кар лов мир нев пол рад сем тал фед хар чен".split(),
    "greek": "βα γερ δελ ζαν θεο καλ λαμ μιρ νερ παλ ραν σελ ταμ φιλ χαρ ψιλ".split(),
}

_TITLE = "|".join(t for titles in TITLES.values() for t in titles)

#: Words that introduce the full name of a person without a title, in any letter case.
INTRODUCTIONS = ["my name is", "signed by", "yours sincerely,", "yours faithfully,"]

_NAME = r"\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)*+"
_INTRODUCED = rf"(?i:{'|'.join(INTRODUCTIONS)})\s{{1,2}}"
_BEFORE_NAME = rf"^(?:(?:{_TITLE})\.? |{_INTRODUCED})"

#: What a secret is named by, in any letter case.
_SECRET = "(?i:password|passwd|secret|token|api_key)"

#: One pattern for each kind of mention, tried in this order.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": rf"\b{_SECRET}\s{{0,2}}[=:]\s{{0,2}}[\"']?[^\s\"']{{6,}}",
    "access key": r"\bAKIA[0-9A-Z]{16}\b",
    "bank account": r"(?<![\p{L}\d])[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){1,6}(?: ?\d{1,3})?(?![\p{L}\d])",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "card": r"(?<![\d+-])\d(?:[ -]?\d){12,18}(?!-?\d)",
    "phone": r"(?<![\d.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{3,4}(?!-?\d)",
    "national id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "person": rf"(?<!\p{{L}})(?:(?:{_TITLE})\.? {_NAME}(?: {_NAME})?|{_INTRODUCED}{_NAME} {_NAME})",
}
ANY_MENTION = "|".join(PATTERNS.values())

#: Every mention has a digit, an at sign, the name of a secret, an introduction or one of these words.
KEYWORDS = _TITLE.split("|")

_PIECES = "array<struct<kind:string,identity:string>>"


def has_mention(text: Column) -> Column:
    """Whether a text holds a mention; most texts are settled by a quick look."""
    hint = text.rlike("[0-9@]")
    for word in KEYWORDS:
        hint = hint | F.contains(text, F.lit(word))
    hint = hint | text.rlike(f"{_SECRET}|{_INTRODUCED}")
    return F.coalesce(F.when(hint, text.rlike(ANY_MENTION)), F.lit(False))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _kind(mention: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(mention.rlike(rf"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _identities(kind: Column, mention: Column) -> Column:
    """What a mention refers to: its parts that get surrogates, with their kinds."""

    def piece(name: Column, identity: Column) -> Column:
        return F.struct(name.alias("kind"), identity.alias("identity"))

    name = F.regexp_replace(mention, _BEFORE_NAME, "")
    names = F.split(name, " ")
    script = F.when(name.rlike(r"\p{IsCyrillic}"), "cyrillic").when(name.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    gender = F.lit("n")
    for told in "mf":
        gender = F.when(mention.rlike(rf"^(?:{'|'.join(TITLES[told])})\.? "), told).otherwise(gender)
    family = piece(F.concat(F.lit("family "), script), F.element_at(names, -1))
    given = piece(F.concat_ws(" ", F.lit("given"), script, gender), names[0])
    value = (
        F.when(kind == "email", F.lower(mention))
        .when(kind == "phone", F.right(_digits(mention), F.lit(10)))
        .when(kind.isin("card", "national id"), _digits(mention))
        .when(kind == "bank account", F.replace(mention, F.lit(" "), F.lit("")))
        .when(kind == "secret", F.regexp_extract(mention, r"[=:]\s{0,2}[\"']?(.*)$", 1))
        .otherwise(mention)
    )
    return (
        F.when((kind == "person") & (F.size(names) == 2), F.array(given, family))
        .when(kind == "person", F.array(family))
        .otherwise(F.array(piece(kind, value)))
    ).cast(_PIECES)


def _draw(kind: Column, identity: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an identity at the given attempt."""
    seed = F.concat_ws("|", F.lit(key), kind, F.lower(identity), attempt.cast("string"))
    digest = F.concat(F.sha2(seed, 512), F.sha2(F.concat(seed, F.lit("|")), 512))

    def random(i: Column | int) -> Column:
        at = (F.lit(i) if isinstance(i, int) else i) % 64
        return F.conv(F.substr(digest, at * 4 + 1, F.lit(4)), 16, 10).cast("int")

    def pick(choices: list[str], i: Column | int) -> Column:
        return F.get(F.array(*[F.lit(c) for c in choices]), random(i) % len(choices))

    def disguised(text: Column) -> Column:
        """Letters become letters and digits digits; the rest stays."""
        letters = F.when(text.rlike("^[0-9a-f]+$"), 6).otherwise(26)
        return F.array_join(
            F.transform(
                F.split(text, ""),
                lambda c, i: F.when((c >= "0") & (c <= "9") & (i == 0), (random(i) % 8 + 2).cast("string"))
                .when((c >= "0") & (c <= "9"), (random(i) % 10).cast("string"))
                .when((c >= "A") & (c <= "Z"), F.char(random(i) % 26 + 65))
                .when(c.rlike(r"\p{L}"), F.char(random(i) % letters + 97))
                .otherwise(c),
            ),
            "",
        )

    local, domain = F.split_part(identity, F.lit("@"), F.lit(1)), F.split_part(identity, F.lit("@"), F.lit(2))
    drawn = (
        F.when(kind == "email", F.concat(disguised(local), F.lit("@"), disguised(F.split_part(domain, F.lit("."), F.lit(1))), F.lit(".example.com")))
        .when(kind == "ip", F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (random(i) % 254 + 1).cast("string")), "."))
        .when(kind == "access key", F.concat(F.lit("AKIA"), disguised(F.substr(identity, F.lit(5)))))
        .when(kind == "bank account", _with_account_check(F.left(identity, F.lit(2)), disguised(F.substr(identity, F.lit(5)))))
        .when(kind == "card", _with_check_digit(F.concat(F.left(identity, F.lit(1)), F.substr(disguised(identity), F.lit(2)))))
    )
    # Later attempts make names longer, so that there are always enough of them.
    more = F.sequence(F.lit(1), F.least(attempt, F.lit(40)))
    for script, syllables in SYLLABLES.items():
        longer = F.when(attempt > 0, F.array_join(F.transform(more, lambda i: pick(syllables, i)), "")).otherwise("")
        family = F.concat(*[pick(syllables, 41 + k) for k in range(3)], longer)
        drawn = drawn.when(kind == f"family {script}", F.initcap(family))
        for gender in TITLES:
            name = pick(GIVEN[f"{script} {gender}"], 44)
            drawn = drawn.when(kind == f"given {script} {gender}", F.concat(name, longer))
    return drawn.otherwise(disguised(identity))


def _with_check_digit(digits: Column) -> Column:
    """The number with its last digit set so that its Luhn sum is a multiple of ten."""
    body = F.slice(F.reverse(F.split(digits, "")), F.lit(2), F.length(digits))
    total = F.aggregate(
        F.transform(body, lambda c, i: c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1)),
        F.lit(0),
        lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x),
    )
    return F.concat(F.left(digits, F.length(digits) - 1), ((10 - total % 10) % 10).cast("string"))


def _with_account_check(country: Column, account: Column) -> Column:
    """The account number after its country and the two digits that make it 1 modulo 97."""
    rest = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""),
        F.lit(0),
        lambda acc, c: F.when(c >= "A", acc * 100 + F.ascii(c) - 55).otherwise(acc * 10 + F.ascii(c) - 48) % 97,
    )
    return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), account)


def surrogates(identities: DataFrame, key: str) -> DataFrame:
    """``kind, identity, surrogate``: a different surrogate for every identity of a kind.

    Of identities that draw the same, the least one keeps it and the others draw again, as
    does one that draws an existing identity.
    """
    attempt, drawn = F.col("attempt"), _draw(F.col("kind"), F.col("identity"), F.col("attempt"), key)
    table = materialize(identities.distinct().withColumn("attempt", F.lit(0)).withColumn("surrogate", drawn))
    while True:
        shared = (
            table.groupBy("kind", "surrogate").agg(F.min("identity").alias("owner"), F.max("identity").alias("other"))
            .filter("owner != other")
        )
        late = table.join(shared, ["kind", "surrogate"]).filter("identity != owner").select("kind", "identity")
        real = table.select("kind", F.col("identity").alias("surrogate"))
        taken = table.join(real, ["kind", "surrogate"]).select("kind", "identity")
        again = materialize(late.union(taken).distinct().withColumn("again", F.lit(1)))
        if again.isEmpty():
            return table.drop("attempt")
        table = materialize(
            table.join(again, ["kind", "identity"], "left")
            .withColumn("attempt", attempt + F.coalesce("again", F.lit(0)))
            .withColumn("surrogate", F.when(F.col("again") == 1, drawn).otherwise(F.col("surrogate")))
            .drop("again")
        )


def _rewritten(kind: Column, mention: Column, drawn: Column) -> Column:
    """The mention in its own format with its surrogates (an array, in order) put in."""
    numbers = F.concat(F.left(_digits(mention), F.length(_digits(mention)) - F.length(drawn[0])), drawn[0])
    refilled = F.array_join(
        F.transform(
            F.split(mention, ""),
            lambda c, i: F.when(
                (c >= "0") & (c <= "9"),
                F.substr(numbers, F.length(_digits(F.substr(mention, F.lit(1), i + 1))), F.lit(1)),
            ).otherwise(c),
        ),
        "",
    )
    spaced = F.array_join(
        F.transform(
            F.split(mention, ""),
            lambda c, i: F.when(c == " ", c).otherwise(
                F.substr(drawn[0], F.length(F.replace(F.substr(mention, F.lit(1), i + 1), F.lit(" "), F.lit(""))), F.lit(1))
            ),
        ),
        "",
    )
    secret = F.concat(F.regexp_extract(mention, r"^(.*?[=:]\s{0,2}[\"']?)", 1), drawn[0])
    return (
        F.when(kind == "person", F.concat(F.regexp_extract(mention, _BEFORE_NAME, 0), F.array_join(drawn, " ")))
        .when(kind == "bank account", spaced)
        .when(kind.isin("phone", "card", "national id"), refilled)
        .when(kind == "secret", secret)
        .otherwise(drawn[0])
    )


def replace_personal_data(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document, with the personal data in its text replaced by surrogates.

    The same corpus and key give the same surrogates.  Texts without a mention, empty and
    null texts stay as they are, and so do all other columns.  Rows may repeat and may
    lack an id.
    """
    place = [F.col(doc_id).alias("_id"), text_key(F.col(text)).alias("_key")]
    mentions = materialize(
        docs.filter(has_mention(F.col(text)))
        .select(*place, F.explode(F.array_distinct(F.regexp_extract_all(F.col(text), F.lit(ANY_MENTION), F.lit(0)))).alias("mention"))
        .distinct()
    )
    kinds = mentions.select("mention").distinct().withColumn("form", _kind(F.col("mention")))
    pieces = materialize(
        kinds.select("mention", "form", F.posexplode(_identities(F.col("form"), F.col("mention"))).alias("at", "piece"))
        .select("mention", "form", "at", "piece.kind", "piece.identity")
    )
    table = surrogates(pieces.select("kind", "identity"), key)
    drawn = materialize(pieces.join(table, ["kind", "identity"]))
    replaced = (
        drawn.groupBy("mention", "form")
        .agg(F.sort_array(F.collect_list(F.struct("at", "surrogate")))["surrogate"].alias("drawn"))
        .select("mention", _rewritten(F.col("form"), F.col("mention"), F.col("drawn")).alias("replacement"))
    )
    by_doc = (
        mentions.join(replaced, "mention")
        .groupBy("_id", "_key")
        .agg(F.map_from_entries(F.collect_list(F.struct("mention", "replacement"))).alias("_by_mention"))
        .withColumnsRenamed({"_id": "_doc", "_key": "_doc_key"})
    )
    # One surrogate a name and document: the family's, if it is also a given name.
    names = (
        mentions.join(drawn.filter("form = 'person'").select("mention", "kind", "identity", "surrogate"), "mention")
        .groupBy("_id", "_key", "identity").agg(F.min(F.struct("kind", "surrogate"))["surrogate"].alias("surrogate"))
        .groupBy("_id", "_key").agg(F.map_from_entries(F.collect_list(F.struct("identity", "surrogate"))).alias("_names"))
        .withColumnsRenamed({"_id": "_named", "_key": "_named_key"})
    )
    by_doc = by_doc.join(names, F.col("_doc").eqNullSafe(F.col("_named")) & (F.col("_doc_key") == F.col("_named_key")), "left")
    found = F.regexp_extract_all(F.col(text), F.lit(ANY_MENTION), F.lit(0))

    def renamed(part: Column) -> Column:
        runs = F.regexp_extract_all(part, F.lit(r"\p{L}+(?:-\p{L}+)*|\P{L}+"), F.lit(0))

        def looked_up(run: Column) -> Column:
            """A double name as a whole, or else each of its parts."""
            parts = F.transform(F.split(run, "-"), lambda p: F.coalesce(F.col("_names")[p], p))
            return F.coalesce(F.col("_names")[run], F.array_join(parts, "-"))

        return F.array_join(F.transform(runs, looked_up), "")

    between = F.split(F.col(text), ANY_MENTION, -1)
    between = F.when(F.col("_names").isNotNull(), F.transform(between, renamed)).otherwise(between)
    rebuilt = F.array_join(
        F.zip_with(between, F.transform("_found", lambda m: F.col("_by_mention")[m]), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""
    )
    return (
        docs.withColumns({"_id": F.col(doc_id), "_key": text_key(F.col(text))})
        .join(by_doc, F.col("_id").eqNullSafe(F.col("_doc")) & (F.col("_key") == F.col("_doc_key")), "left")
        .withColumn("_found", F.when(F.col("_by_mention").isNotNull(), found))
        .withColumn(text, F.when(F.col("_found").isNotNull(), rebuilt).otherwise(F.col(text)))
        .select(docs.columns)
    )
