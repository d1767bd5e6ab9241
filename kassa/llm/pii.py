"""Finds personal data and secrets by their form, and others by the contexts that these appear in.

Four kinds have a form of their own: e-mail addresses, IP addresses, payment cards and phone numbers;
long hexadecimal keys are a fifth. They are the seeds. The label of a seed, as in `phone: ` or
`token = "`, is a pattern, and so are the words before and after it, as in `my number is`. Patterns and
the values that they stand beside form a graph, which is scored in rounds: a pattern is trusted if most
of its values are known to be of one kind, and the other values of a trusted pattern become known. That
finds numbers and keys of other forms. Words say less than a label, so what they lead to must also look
like its kind.

Texts are scanned once. The rounds work on the values alone, and all steps are DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.text import let, whole

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
#: Where a match may start: not inside a run of the same characters, unless another match ends there.
#: That keeps the search linear in long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A name, a mark and perhaps a quote.
LABEL = r"(?<![A-Za-z0-9_])[A-Za-z_][A-Za-z0-9_]*+\x20?[:=#]\x20?[\"']?"
#: A number in groups, such as (614) 555-8001: 16 to 19 digits as on cards, else ten if it can end there, else 7 to 15.
NUMBER = (
    r"(?:[0-9]{16,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}(?:[\x20-][0-9]{1,3})?"
    r"|(?:\((?=[0-9]++\)))?[0-9](?:[\x20().-]{0,2}[0-9]){9}(?![\x20().-]{0,2}[0-9]{4})"
    r"|\+?(?:\((?=[0-9]++\)))?[0-9](?:[\x20().-]{0,2}[0-9]){6,14})"
    r"(?![A-Za-z0-9@_+/]|[.()-]++[A-Za-z0-9]|:[0-9])"
)
#: Six characters or more without spaces, one of them a digit or @.
TOKEN = r"(?=[A-Za-z_.+/()-]*+[0-9@])[A-Za-z0-9@_.+/()-]{6,}+"
LABELLED = f"{LABEL}(?:{NUMBER}|{TOKEN})"
#: The same in running text, where brackets and a full stop do not belong to it, nor does a name that labels a value.
BARE = (
    rf"{EMAIL}|(?<![A-Za-z0-9@_.+/-])(?:{NUMBER}"
    r"|(?=[A-Za-z_.+/-]*+[0-9@])(?>[A-Za-z0-9@_.+/-]{6,}(?<!\.))"
    rf"(?!\x20?[:=#]\x20?[\"']?(?:{NUMBER}|{TOKEN})))"
)
VALUE = f"{LABELLED}|{BARE}"
#: Up to two words of the same sentence and line, after a value or, with both reversed, before it.
WORDS_AFTER = r"^[\x20\t]++([^\s]++(?<![.!?])[\x20\t]++[^\s]++)"
WORDS_BEFORE = r"^[\x20\t\"'(\[<]*+([^\s]++(?:[\x20\t]++(?![.!?])[^\s]++)?)"
DATE = r"^(?:19|20)[0-9]{2}[\x20./-]?[01][0-9][\x20./-]?[0-3][0-9]$|^[0-3]?[0-9][\x20./-]?[01]?[0-9][\x20./-]?(?:19|20)[0-9]{2}$"
KEY = r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]{32,}$|^(?=.*[0-9])(?=.*[A-F])[0-9A-F]{32,}$"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
#: A pattern is trusted from this many known values on, and this share of all its values.
TRUSTED_VALUES = 3
TRUSTED_SHARE = 0.6


#: Matches that are placed together.
BLOCK = 256


def matches(text: Column, pattern: str) -> Column:
    """All matches as structs of start, end (code points, end exclusive) and value.

    The text between the matches has the lengths that are missing for their places.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"))

    def placed(gaps: Column, values: Column) -> Column:
        def add(done: Column, i: Column) -> Column:
            return let(done["at"] + F.length(gaps[i]), lambda at: F.struct(
                (at + F.length(values[i])).alias("at"),
                F.array_append(done["found"], F.struct(
                    at.alias("start"), (at + F.length(values[i])).alias("end"), values[i].alias("value"))).alias("found")))

        def block(first: Column) -> Column:
            return F.aggregate(F.sequence(first, F.least(first + BLOCK, F.size(values)) - 1), start, add)

        def shifted(blocks: Column) -> Column:
            none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
            starts = F.aggregate(blocks, none, lambda done, b: F.struct(
                (done["at"] + b["at"]).alias("at"), F.array_append(done["starts"], done["at"]).alias("starts")))["starts"]
            return F.flatten(F.zip_with(blocks, starts, lambda b, by: F.transform(b["found"], lambda m: F.struct(
                (m["start"] + by).alias("start"), (m["end"] + by).alias("end"), m["value"].alias("value")))))

        # Appending copies an array, so places are first counted within blocks, then from the blocks' starts.
        return let(F.transform(F.sequence(F.lit(0), F.size(values) - 1, F.lit(BLOCK)), block), shifted)

    def some(values: Column) -> Column:
        return F.when(F.size(values) == 0, start["found"]).otherwise(
            let(F.split(text, pattern, -1), lambda gaps: placed(gaps, values)))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), some)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def seed_spans(text: Column) -> Column:
    """The spans of the four kinds, as structs of kind (its place in `KINDS`), start and end."""

    def kind(name: str, hint: Column, pattern: str, valid) -> Column:
        hits = F.filter(matches(text, pattern), lambda m: valid(m["value"]))
        spans = F.transform(hits, lambda m: F.struct(F.lit(KINDS.index(name)).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        # Most texts lack what a kind needs, and are not searched for it.
        return F.when(hint, spans).otherwise(F.array().cast("array<struct<kind:int,start:int,end:int>>"))

    return F.concat(
        kind("email", F.contains(text, F.lit("@")), EMAIL, lambda v: F.lit(True)),
        kind("ip", text.rlike(r"[0-9]\.[0-9]"), IP, lambda v: v.rlike(IP_PARTS)),
        kind("card", text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"), CARD,
             lambda v: F.length(_digits(v)).between(16, 19) & F.call_function("luhn_check", _digits(v))),
        kind("phone", F.contains(text, F.lit("+")), PHONE, lambda v: F.length(_digits(v)).between(8, 15)),
    )


def values_in_context(text: Column, seeds: Column) -> Column:
    """The values as structs of patterns, value, start, end, kind (null unless known by form) and seed.

    Patterns of words begin with < (before the value) or > (after it), which no label does.
    """

    def one(m: Column, before: Column, after: Column) -> Column:
        label = F.regexp_extract(m["value"], f"^{LABEL}(?=.)", 0)
        value = F.substring(m["value"], F.length(label) + 1, F.length(m["value"]))
        at = m["start"] + F.length(label)
        seed = F.filter(seeds, lambda s: (s["start"] < m["end"]) & (s["end"] > at))
        left = F.reverse(F.regexp_extract(F.reverse(before), WORDS_BEFORE, 1))
        right = F.regexp_extract(after, WORDS_AFTER, 1)
        patterns = F.array(
            F.when(label != "", label).when(left != "", F.concat(F.lit("<"), left)),
            F.when(right != "", F.concat(F.lit(">"), right)))
        return F.struct(
            F.transform(F.array_compact(patterns), F.lower).alias("patterns"),
            value.alias("value"), at.alias("start"), m["end"].alias("end"),
            F.coalesce(F.get(seed, F.lit(0))["kind"], F.when(value.rlike(KEY), len(KINDS))).alias("kind"),
            (F.size(seed) > 0).alias("seed"))

    found = let(F.split(text, VALUE, -1), lambda gaps: F.transform(
        matches(text, VALUE), lambda m, i: one(m, gaps[i], gaps[i + 1])))
    return F.when(text.rlike("[0-9@]"), found).otherwise(F.array())


def looks_like(value: Column, kind: Column) -> Column:
    """Whether a value can be of a kind, by a wider form than that of the seeds."""
    n_digits = F.length(_digits(value))
    number = value.rlike(r"^[+(]?[0-9][\x20().0-9-]*$")
    forms = {
        "email": F.contains(value, F.lit("@")),
        "card": number & n_digits.between(12, 19) & F.call_function("luhn_check", _digits(value)),
        "phone": number & n_digits.between(7, 15) & ~value.rlike(DATE) & ~value.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"),
    }
    secret = value.rlike(r"^(?=.*[0-9])(?=.*[A-Za-z])[^@]{16,}$") & (kind == len(KINDS))
    return reduce(lambda a, b: a | b, [(kind == KINDS.index(k)) & form for k, form in forms.items()], secret)


def known_values(in_context: DataFrame) -> DataFrame:
    """(value, kind) of the seeds in `in_context` (pattern, value, kind) and of all values that trusted
    patterns lead to. Rounds end when they find nothing new."""
    pairs = in_context.groupBy("pattern", "value").agg(F.min("kind").alias("kind")).checkpoint()
    known = pairs.where("kind is not null").groupBy("value").agg(F.min("kind").alias("kind")).checkpoint()
    while True:
        by_kind = [F.count(F.when(F.col("known.kind") == k, 1)) for k in range(len(KINDS) + 1)]
        votes = F.array(*[F.struct(n.alias("votes"), F.lit(k).alias("kind")) for k, n in enumerate(by_kind)])
        trusted = (
            pairs.alias("pairs").join(known.alias("known"), "value", "left")
            .groupBy("pattern").agg(F.array_max(votes).alias("best"), F.count(F.lit(1)).alias("values"))
            .where((F.col("best.votes") >= TRUSTED_VALUES) & (F.col("best.votes") >= TRUSTED_SHARE * F.col("values")))
            .select("pattern", "best.kind")
        )
        fits = ~F.col("pattern").rlike("^[<>]") | looks_like(F.col("value"), F.col("kind"))
        led_to = pairs.drop("kind").join(trusted, "pattern").where(fits).join(known, "value", "left_anti")
        new = led_to.groupBy("value").agg(F.min("kind").alias("kind")).checkpoint()
        if new.isEmpty():
            return known
        known = known.union(new).checkpoint()


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, seeds, found) of each row of `docs`: arrays of structs of kind (a name), start and end, both
    ordered by kind and place. seeds has the four kinds with a form of their own, found those and the
    secrets and identifiers that their contexts give away. start and end count code points; end is exclusive.

    Null texts are empty. Repeated rows each have their spans. An empty table gives an empty result.
    """
    text = whole(F.col(text_col))
    scanned = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", "text", seed_spans(F.col("text")).alias("seeds"))
    rows = scanned.select(
        "id", F.monotonically_increasing_id().alias("row"), "seeds",
        values_in_context(F.col("text"), F.col("seeds")).alias("values")).checkpoint()
    values = rows.select("row", F.explode("values").alias("v")).select("row", "v.*")
    known = known_values(values.select(F.explode_outer("patterns").alias("pattern"), "value", "kind"))
    more = (
        values.where("not seed").drop("kind", "patterns").join(known, "value")
        .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    )
    names = F.array(*[F.lit(k) for k in (*KINDS, SECRET)])

    def named(spans: Column) -> Column:
        return F.transform(F.sort_array(spans), lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    both = F.when(F.col("more").isNull(), F.col("seeds")).otherwise(F.concat("seeds", "more"))
    return rows.join(more, "row", "left").select(
        F.col("id").alias(id_col), named(F.col("seeds")).alias("seeds"), named(both).alias("found"))
