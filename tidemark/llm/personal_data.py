"""Find personal data: by fixed patterns, and by the words around what they
find.

Fixed patterns give e-mail addresses, IP addresses, card and phone numbers.
These are seeds, and so are keys and passwords that can be nothing else.
Everything else that looks like an identifier is compared with them through its
contexts: the words around it, and its shape.  Contexts and identifiers form a
graph on which confidence spreads from the seeds, step by step; what stands in
contexts that nearly always hold one kind of personal data is reported as that
kind too.  What has the form of a card number or an address but fails its test
speaks against its contexts.

Only built-in functions run on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import documents, saved

#: Found by fixed patterns.
KINDS = ("email", "ip", "card", "phone")
#: Found by contexts: these, and keys, tokens and passwords.
ALL_KINDS = (*KINDS, "secret")
SECRET = ALL_KINDS.index("secret")
#: In place of a kind: looks like one, but fails its test.
NO_KIND = -1

#: Each finds what its plain form finds, leftmost first and without overlap:
#:   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#:   ip    [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#:   card  [0-9]([ -]?[0-9])+
#: but never tries a run of characters again from its second one, and never
#: steps back, so long runs cost no more than short ones.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Anything with an @ inside, groups of digits close together that are no part
#: of a longer word, and long words of letters and digits.
LIKE_IDENTIFIER = (
    r"(?<![^\s@])[^\s@]++@[^\s@]++|(?<![\p{L}0-9])[0-9](?:[ ().-]{0,2}[0-9])++(?!\p{L})"
    r"|(?<![\p{L}0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+"
)
LEAST_DIGITS = 7

#: Published forms of access keys: Amazon, GitHub, Google, Slack, Stripe.
KEY_FORMS = (
    r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|AIza[A-Za-z0-9_-]{35}"
    r"|xox[abprs]-[A-Za-z0-9-]{10,}|[rs]k_live_[A-Za-z0-9]{24,})$"
)
#: Names whose value is a secret, with what lies between name and value.
SECRET_NAMES = r"(?i)(?:password|passwd|secret|token|api_?key)[^\p{L}0-9]*[=:][^\p{L}0-9]*$"
#: A random word changes between letters and digits at least so often.
LEAST_CHANGES = 6

#: A context counts if this share of it is one kind, and so many seeds say so.
CONFIDENCE = 0.9
LEAST_SEEDS = 5
ROUNDS = 3


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, makes the sum of all
    digits a multiple of ten."""

    def value(digit: Column, i: Column) -> Column:
        n = digit.cast("int") * (1 + i % 2)
        return F.when(n > 9, n - 9).otherwise(n)

    values = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), value)
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_valid(kind: str, text: Column) -> Column:
    length = F.length(_digits(text))
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return text.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(length.between(14, 19), _passes_luhn(_digits(text))).otherwise(False)
    if kind == "phone":
        return length.between(10, 15)
    return F.lit(True)


SPANS = "array<struct<start:int,end:int,text:string,before:string,after:string>>"
#: The last two words of a text and the first one, with the signs around them.
LAST_WORDS = r"(?:(?<![\p{L}0-9_])[\p{L}0-9_]++[^\p{L}0-9_]++)?(?<![\p{L}0-9_])[\p{L}0-9_]++[^\p{L}0-9_]*+$"
FIRST_WORD = r"^[^\p{L}0-9_]*+[\p{L}0-9_]*+"


def _spans(text: Column, found: Column, pattern: str) -> Column:
    """Where the matches ``found`` of ``pattern`` lie, in characters, with the
    words next to each.

    The text is split at the same matches, so lengths add up to positions.
    """
    gaps = F.split(text, pattern, -1)
    pairs = F.transform(
        found,
        lambda m, i: F.struct(
            m.alias("m"), F.length(F.get(gaps, i)).alias("gap"),
            F.regexp_extract(F.get(gaps, i), LAST_WORDS, 0).alias("before"),
            F.regexp_extract(F.get(gaps, i + 1), FIRST_WORD, 0).alias("after"),
        ),
    )

    def add(state: Column, pair: Column) -> Column:
        start = state.at + pair.gap
        end = start + F.length(pair.m)
        span = F.struct(start.alias("start"), end.alias("end"), pair.m.alias("text"), pair.before.alias("before"), pair.after.alias("after"))
        return F.struct(end.alias("at"), F.concat(state.spans, F.array(span)).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, none, add, lambda s: s.spans)).otherwise(F.array().cast(SPANS))


def _valid_spans(kind: str) -> Column:
    """Spans of a kind that pass its test, with the kind's place in KINDS."""
    place = F.lit(KINDS.index(kind)).alias("kind")
    fields = ("end", "text", "before", "after")
    return F.transform(
        F.filter(f"_{kind}", lambda s: _is_valid(kind, s.text)),
        lambda s: F.struct(s.start.alias("start"), place, *(s[name].alias(name) for name in fields)),
    )


def find_spans(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the text, with ``base``, the spans (start, kind, end)
    that the fixed patterns find, and ``others``, those of other identifiers
    with the text around them.  ``kind`` is a place in KINDS."""
    patterns = PATTERNS | {"others": LIKE_IDENTIFIER}
    text = F.coalesce(F.col(text_column), F.lit(""))
    none = F.array().cast("array<string>")
    rest = [c for c in docs.columns if c != text_column]
    matched = docs.select(
        *rest,
        text.alias("_text"),
        *(
            F.when(text.contains("@"), F.regexp_extract_all(text, F.lit(p), F.lit(0))).otherwise(none).alias(f"_{kind}")
            if kind == "email"
            else F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"_{kind}")
            for kind, p in patterns.items()
        ),
    )
    placed = matched.select(*rest, *(_spans(F.col("_text"), F.col(f"_{kind}"), p).alias(f"_{kind}") for kind, p in patterns.items()))
    base = F.concat(*map(_valid_spans, KINDS))
    found = placed.select(*rest, F.array_sort(base).alias("base"), "_others")
    apart = F.filter(
        "_others",
        lambda s: (s.text.rlike("[@A-Za-z]") | (F.length(_digits(s.text)) >= LEAST_DIGITS))
        & ~F.exists("base", lambda b: (b.start < s.end) & (s.start < b.end)),
    )
    return found.select(*rest, "base", apart.alias("others"))


def _known_kind(text: Column, before: Column) -> Column:
    """Of an identifier that no fixed pattern finds: SECRET if it can be nothing
    else, NO_KIND if it has the form of a kind but fails its test, else NULL."""
    changes = F.regexp_count(text, F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"))
    digits = F.length(_digits(text))
    fails = text.rlike(f"^(?:{PATTERNS['ip']})$") | (text.rlike(f"^(?:{PATTERNS['card']})$") & digits.between(14, 19))
    return F.when(text.rlike(KEY_FORMS) | (before.rlike(SECRET_NAMES) & (changes >= LEAST_CHANGES)), SECRET).when(fails, NO_KIND)


def _shape(text: Column) -> Column:
    """``text`` with # for words of letters and digits, a for other words and 9
    for numbers."""
    mixed = r"\p{L}+[0-9][\p{L}0-9]*|[0-9]+\p{L}[\p{L}0-9]*"
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(text, mixed, "#"), r"\p{L}+", "a"), "[0-9]+", "9")


def _contexts(span: str) -> Column:
    """The word before a span with its shape, its shape with the word after, and
    the two words before, whatever the shape.  Numbers count as 9."""

    def plain(words: Column) -> Column:
        return F.regexp_replace(F.regexp_replace(F.lower(words), "[0-9]+", "9"), r"\s+", " ")

    shape, before, after = _shape(F.col(f"{span}.text")), plain(F.col(f"{span}.before")), plain(F.col(f"{span}.after"))
    last = F.regexp_extract(before, r"[\p{L}0-9_]*+[^\p{L}0-9_]*+$", 0)
    return F.array_distinct(F.array(F.concat(last, F.lit("<"), shape), F.concat(shape, F.lit(">"), after), F.concat(before, F.lit("<"))))


def trusted_contexts(occurrences: DataFrame) -> DataFrame:
    """(context, kind, confidence) of contexts that hold one kind of personal
    data nearly always.

    ``occurrences`` has text, kind (NULL if unknown, NO_KIND if none) and
    contexts.  A context is as sure of a kind as its identifiers are on average;
    an identifier of unknown kind is as sure as its surest context.
    """
    kinds = range(len(ALL_KINDS))
    edges = saved(
        occurrences.select("text", "kind", F.explode("contexts").alias("context")).groupBy("text", "kind", "context").agg(F.count("*").alias("n"))
    )
    seeded = [F.when(F.col("kind").isNull(), F.lit(0.0)).otherwise((F.col("kind") == k).cast("double")) for k in kinds]
    scored = edges.select("*", *(s.alias(f"s{k}") for k, s in enumerate(seeded)))
    for i in range(ROUNDS):
        contexts = scored.groupBy("context").agg(
            *(F.avg(f"s{k}").alias(f"c{k}") for k in kinds), F.count_if(F.col("kind") >= 0).alias("seeds")
        )
        if i + 1 < ROUNDS:
            unknown = (
                edges.where("kind is null").join(contexts, "context").groupBy("text")
                .agg(*(F.max(f"c{k}").alias(f"t{k}") for k in kinds))
            )
            scored = saved(
                edges.join(unknown, "text", "left").select(
                    *edges.columns,
                    *(F.when(F.col("kind").isNull(), F.col(f"t{k}")).otherwise(seeded[k]).alias(f"s{k}") for k in kinds),
                )
            )
    best = F.array_max(F.array(*(F.struct(F.col(f"c{k}").alias("confidence"), F.lit(k).alias("kind")) for k in kinds)))
    return contexts.where(F.col("seeds") >= LEAST_SEEDS).select("context", best.alias("best")).select("context", "best.*").where(
        F.col("confidence") >= CONFIDENCE
    )


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the text, with ``base`` and ``spans``: arrays of (start,
    kind, end), in order; ``spans`` also holds secrets and what contexts give
    away.  ``kind`` is a place in ALL_KINDS.

    A NULL text counts as empty.  Rows are independent of each other's ids, so
    repeated ids and rows do no harm.  Columns of ``docs`` named base or spans
    are replaced.
    """
    rest = [c for c in docs.columns if c not in (text_column, "base", "spans")]
    texts = docs.select(F.struct(F.lit(0).alias("_"), *rest).alias("_rest"), text_column)
    found = saved(find_spans(texts, text_column).withColumn("_row", F.monotonically_increasing_id()))
    seeds = found.select("_row", F.explode("base").alias("s")).select("_row", "s", F.col("s.kind").alias("kind"))
    others = found.select("_row", F.explode("others").alias("s")).select("_row", "s", _known_kind(F.col("s.text"), F.col("s.before")).alias("kind"))
    columns = ["_row", F.col("s.start").alias("start"), F.col("s.end").alias("end"), F.col("s.text").alias("text"), "kind", _contexts("s").alias("contexts")]
    others = others.select(*columns)
    trusted = trusted_contexts(seeds.select(*columns).unionByName(others))
    by_context = others.where("kind is null").select("_row", "start", "end", F.explode("contexts").alias("context")).join(trusted, "context")
    more = (
        by_context.groupBy("_row", "start", "end").agg(F.max(F.struct("confidence", "kind"))["kind"].alias("kind"))
        .unionByName(others.where(F.col("kind") == SECRET).select("_row", "start", "end", "kind"))
        .groupBy("_row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    )
    plain = F.transform("base", lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end")))
    return found.select("_rest", "_row", plain.alias("base")).join(more, "_row", "left").select(
        *(F.col("_rest")[c].alias(c) for c in rest), "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more"))).alias("spans")
    )


def _listed(spans: str) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, ALL_KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of what the fixed patterns find,
    its digest, all spans, the number of secrets, and whether there is anything."""
    found = find_personal_data(documents(spark, data_dir).select("doc_id", "text"))

    def count(i: int) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == i)).cast("long")

    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"),
        F.size(F.filter("spans", lambda s: s.kind == SECRET)).cast("long").alias("n_secret"), (F.size("spans") > 0).alias("has_personal_data"),
    )
