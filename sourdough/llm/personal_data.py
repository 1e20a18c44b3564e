"""Finding personal data: fixed patterns first, then identifiers that stand in the same contexts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stands for a single space or hyphen between two digits while card numbers are searched; no text character has it.
JOINT = "﷐"
LOCAL = "A-Za-z0-9._%+-"
#: Kinds of data in output order, with their patterns. A match starts where its run of characters starts or where the
#: match before it ended, so that long runs are read once.
PATTERNS = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": rf"[0-9{JOINT}]{{2,}}",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "labelled": r"(?:(?<![A-Za-z_])|\G)[A-Za-z_]++[\x20]?[=:][\x20]?[\x22']?[^\s\x22'=:]{6,}",
}
LABEL = r"^[A-Za-z_]+[\x20]?[=:][\x20]?[\x22']?"
ORDER = {"email": 1, "ip": 2, "card": 3, "phone": 4, "labelled": 5}


def luhn(digits: Column) -> Column:
    """Whether the digits' Luhn sum, each second digit from the right doubled, is a multiple of ten."""
    terms = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, F.try_to_number(d, F.lit("9")).cast("int")).otherwise(
            F.try_to_number(d, F.lit("9")).cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)
        ),
    )
    return F.aggregate(terms, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def valid() -> Column:
    """Whether a match of its kind passes the kind's own check."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    count = F.length(digits)
    small = F.forall(F.split("match", r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
        F.split("match", r"\."), lambda part: F.lpad(F.right(part, F.lit(3)), 3, "0") <= "255"
    )
    return (
        F.when(F.col("kind") == "ip", small)
        .when(F.col("kind") == "card", count.between(16, 19) & luhn(digits))
        .when(F.col("kind") == "phone", count.between(8, 15))
        .otherwise(True)
    )


def matches(documents: DataFrame) -> DataFrame:
    """Each row's matches of every kind with the length of the text before each, in one pass over the texts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    digits = F.regexp_replace(F.translate(text, JOINT, "?"), r"(?<=[0-9])[\x20-](?=[0-9])", JOINT)
    sources = {
        "email": (text, text.contains("@")), "ip": (text, text.rlike(r"[0-9]\.[0-9]")), "card": (digits, text.rlike(r"[0-9][\x20-]?[0-9]")),
        "phone": (text, text.rlike(r"\+[0-9]")), "labelled": (text, text.rlike("[=:]")),
    }
    found = []
    for kind, (source, likely) in sources.items():
        gaps = F.transform(F.split(source, PATTERNS[kind]), F.length)
        pairs = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(source, F.lit(PATTERNS[kind]), F.lit(0)).alias("match"))
        found.append(F.when(likely, F.filter(pairs, lambda p: p["match"].isNotNull())).alias(kind))
    return documents.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), *found)


def placed(found: DataFrame) -> DataFrame:
    """``row``, ``kind``, ``match``, ``start`` and ``end`` (in code points, end exclusive) of every match."""
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("found")) for kind in PATTERNS])
    rows = found.select("row", F.inline(kinds)).select("row", "kind", F.posexplode("found").alias("i", "pair")).select("row", "kind", "i", "pair.*")
    so_far = F.sum(F.col("gap") + F.length("match")).over(Window.partitionBy("row", "kind").orderBy("i"))
    return rows.withColumn("end", so_far.cast("long")).select(
        "row", "kind", F.translate("match", JOINT, " ").alias("match"), (F.col("end") - F.length("match")).alias("start"), "end"
    )


def trusted_labels(labelled: DataFrame, known: DataFrame, least_score: float, least_values: int) -> DataFrame:
    """Labels whose values are mostly identifiers.

    ``labelled`` has the graph of labels and the values after them, ``known`` the seed values. A label's score is the share
    of its distinct values that are known; trusted labels make all their values known, until no further label is trusted.
    """
    edges = labelled.select("label", "value").distinct().checkpoint()
    count = 0
    while True:
        scored = (
            edges.join(known.withColumn("known", F.lit(1)), "value", "left").groupBy("label")
            .agg(F.count("*").alias("values"), F.count("known").alias("hits"))
        )
        trusted = scored.where((F.col("hits") >= least_values) & (F.col("hits") >= least_score * F.col("values"))).select("label").checkpoint()
        before, count = count, trusted.count()
        if count == before:
            return trusted
        known = known.union(edges.join(trusted, "label").select("value")).distinct().checkpoint()


def find_personal_data(documents: DataFrame, least_score: float = 0.6, least_values: int = 3) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers, and other identifiers in ``documents(doc_id, text)``.

    Addresses and numbers follow fixed patterns and checks. They and long mixed strings of letters and digits are the
    seeds of a search by context: a label before an equals sign or colon is trusted when most of the values after it are
    known identifiers, and then reveals the others. This repeats until no new label is trusted.

    Returns per row ``doc_id`` and ``spans``: kind, start and end in code points, by kind and place. Spans found by
    context have the kind ``secret`` and never replace one of the others. A null text has no spans. Repeated rows are
    returned each; other columns are ignored.
    """
    found = matches(documents).checkpoint()
    spans = placed(found).withColumn("valid", valid()).checkpoint()
    fixed = spans.where("valid and kind <> 'labelled'")
    labelled = spans.where("kind = 'labelled'").select(
        "row", "end", F.lower(F.regexp_extract("match", r"^[A-Za-z_]+", 0)).alias("label"), F.regexp_replace("match", LABEL, "").alias("value")
    )
    value = F.col("value")
    mixed = labelled.where((F.length(value) >= 16) & value.rlike("[0-9]") & value.rlike("[A-Za-z]") & value.rlike("^[A-Za-z0-9+/_-]+$"))
    known = fixed.select(F.col("match").alias("value")).union(mixed.select("value")).distinct()
    trusted = trusted_labels(labelled, known, least_score, least_values)
    secrets = labelled.join(trusted, "label").select("row", F.lit("secret").alias("kind"), (F.col("end") - F.length("value")).alias("start"), "end")
    taken = fixed.select("row", F.col("start").alias("from"), F.col("end").alias("to"))
    new = secrets.join(taken, (secrets.row == taken.row) & (F.col("start") < F.col("to")) & (F.col("from") < F.col("end")), "left_anti")
    place = F.create_map(*[F.lit(x) for pair in ({**ORDER, "secret": 5}).items() for x in pair])[F.col("kind")]
    together = fixed.select("row", "kind", "start", "end").union(new).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct(place.alias("place"), "start", "end", "kind"))).alias("spans")
    )
    kind = "array<struct<kind: string, start: long, end: long>>"
    listed = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("row", "doc_id").join(together, "row", "left").select("doc_id", F.coalesce(listed, F.array().cast(kind)).alias("spans"))
