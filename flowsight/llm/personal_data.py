"""Finds personal data: strict formats, and looser candidates that boosted trees judge by format and context.

Strict formats (mail and IP addresses, payment cards, international phone numbers) are always reported. They also are
the examples from which the trees learn: a candidate that overlaps a strict find of its kind is a positive one. What
only the strict rule asks for, such as the plus sign or the check digit, is kept from the trees, so they judge how a
candidate looks and what stands before it.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
_LOCAL, _NAME = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: Where a search for mail addresses may begin: not within a word, unless the last find ended there.
_FRESH = rf"(?:\G|(?<!{_LOCAL}))"
#: Strict formats. Every quantifier that cannot give back characters says so, which keeps long texts cheap.
STRICT = {
    "email": rf"{_FRESH}{_LOCAL}++@{_NAME}++(?:\.{_NAME}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT = r"(?:@|\x20?[\[({]\x20?(?:at|@)\x20?[\])}]\x20?)"
_DOT = r"(?:\.|\x20?[\[({]\x20?(?:dot|\.)\x20?[\])}]\x20?)"
#: Looser formats, which find candidates: spelled-out or bracketed signs, and chains of seven digits or more.
LOOSE = {
    "email": rf"{_FRESH}{_LOCAL}++{_AT}{_NAME}++(?:{_DOT}{_NAME}++)++",
    "ip": rf"(?<![0-9])[0-9]{{1,3}}+(?:{_DOT}[0-9]{{1,3}}+){{3}}+(?![0-9])",
    "digits": r"\(?[0-9](?:[\x20()./-]{0,3}+[0-9]){6,}+",
}
#: Words before a candidate that tell what it is, in the languages of the documents.
CONTEXT = {
    "mail": "mail|contact|write|schreib|kontakt|correo|courriel|escrib",
    "call": r"phone|call|tel\b|tel\.|fon|fax|mobil|ruf|llam|appel",
    "pay": "card|visa|credit|karte|konto|tarjeta|carte|iban|pay|zahl",
    "net": r"\bip\b|host|server|addr|adress|direcci",
}
_BEFORE = 30


def _places(text: Column, finder: str, pattern: str) -> Column:
    """All matches in order, each with the length of the text since the one before, and the end of that text."""
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, match: F.struct(
        F.lit(finder).alias("finder"), F.length(gap).cast("bigint").alias("gap"), match.alias("match"), F.right(gap, F.lit(_BEFORE)).alias("before")))
    return F.when(text.rlike(pattern), F.filter(pairs, lambda x: x["match"].isNotNull())).otherwise(F.array())


def _is_strict() -> Column:
    """Whether the match of a strict format holds what its pattern can't say."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    n = F.length(digits)
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (F.when(F.col("finder") == "strict ip", F.col("match").rlike(rf"^{byte}(?:\.{byte}){{3}}$"))
            .when(F.col("finder") == "strict card", n.between(14, 19) & F.call_function("luhn_check", digits))
            .when(F.col("finder") == "strict phone", n.between(10, 15)).otherwise(True))


def _overlaps(keys: list[str]) -> Column:
    """Whether a row's span shares a character with a strict span of the same ``keys``."""
    place = Window.partitionBy(*keys)
    last_end = F.max(F.when(F.col("strict"), F.col("end"))).over(place.orderBy("start"))
    next_start = F.min(F.when(F.col("strict"), F.col("start"))).over(place.orderBy(F.desc("start")))
    return F.coalesce(last_end > F.col("start"), F.lit(False)) | F.coalesce(next_start < F.col("end"), F.lit(False))


def propose(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents with a ``row`` number each, and all strict spans and candidates found in their whole texts.

    A chain of digits is proposed as a card, as a phone number, and as one without its country code.
    """
    text = F.coalesce("text", F.lit(""))
    finders = {f"strict {kind}": p for kind, p in STRICT.items()} | {f"loose {kind}": p for kind, p in LOOSE.items()}
    places = F.concat(*[_places(text, name, pattern) for name, pattern in finders.items()])
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", places.alias("places")), "personal-data-places")

    found = rows.select("row", F.posexplode("places").alias("at", "place")).select("row", "at", "place.*")
    end = F.sum(F.col("gap") + F.length("match")).over(Window.partitionBy("row", "finder").orderBy("at"))
    found = found.withColumn("end", end)
    found = found.withColumn("strict", F.startswith("finder", F.lit("strict"))).where(~F.col("strict") | _is_strict())
    n, local = F.length(F.regexp_replace("match", "[^0-9]", "")), F.regexp_extract("match", r"^[0-9]{1,3}[^0-9(]+(.{7,})$", 1)
    span = lambda kind, match=F.col("match"): F.struct(kind.alias("kind"), match.alias("match"))
    chain = F.array_compact(F.array(F.when(n.between(12, 19), span(F.lit("card"))), F.when(n <= 15, span(F.lit("phone"))),
                                    F.when((n <= 15) & (local != ""), span(F.lit("phone"), local))))
    spans = F.when(F.col("finder") == "loose digits", chain).otherwise(F.array(span(F.element_at(F.split("finder", " "), 2))))
    found = found.withColumn("span", F.explode(spans)).select("row", "end", "strict", "before", "span.*")
    found = found.withColumn("start", F.col("end") - F.length("match"))
    found = found.withColumns({"label": _overlaps(["row", "kind"]).cast("int"), "taken": _overlaps(["row"])})
    return rows.select("row", "doc_id"), stored(found.select(
        "row", "kind", "start", "end", "strict", "label", "taken", "match", "before"), "personal-data-candidates")


def _features() -> dict[str, Column]:
    """Format and context of a candidate, without what only strict formats have; spelled-out signs count as signs."""
    match, before = F.regexp_replace(F.regexp_replace("match", _AT, "@"), _DOT, "."), F.lower("before")
    groups = F.regexp_extract_all("match", F.lit("[0-9]+"), F.lit(0))
    lengths = F.transform(groups, lambda g: F.length(g))
    count = lambda column, pattern: F.size(F.regexp_extract_all(column, F.lit(pattern), F.lit(0)))
    return {
        **{f"is_{kind}": F.col("kind") == kind for kind in KINDS},
        "letters": count(match, "[A-Za-z]"), "digits": count(match, "[0-9]"), "groups": F.size(groups),
        "longest_group": F.coalesce(F.array_max(lengths), F.lit(0)), "shortest_group": F.coalesce(F.array_min(lengths), F.lit(0)),
        "last_group": F.coalesce(F.try_element_at(lengths, F.lit(-1)), F.lit(0)),
        "parentheses": match.contains("("), "dashes": count(match, "-"), "spaces": count(match, " "), "slashes": count(match, "/"),
        "dots": count(match, r"\."), "within_word": before.rlike("[a-z0-9_]$"), "after_sign": before.rlike(r"[=#$€£:/.,-]\x20?$"),
        **{f"after_{name}": before.rlike(words) for name, words in CONTEXT.items()},
    }


def _vectors(candidates: DataFrame) -> DataFrame:
    features = _features()
    rows = candidates.withColumns({f"f_{name}": value.cast("double") for name, value in features.items()})
    names = [f"f_{name}" for name in features]
    return VectorAssembler(inputCols=names, outputCol="features").transform(rows).drop(*names)


def train_judge(candidates: DataFrame, examples: int) -> Model | None:
    """Boosted trees from at most about ``examples`` candidates; None where all of them are alike."""
    totals = candidates.groupBy("label").count().collect()
    if len(totals) < 2:
        return None
    share = min(1.0, examples / sum(r["count"] for r in totals))
    chosen = F.pmod(F.xxhash64("match", "before", "row"), F.lit(1_000_000)) < round(share * 1_000_000)
    sample = stored(_vectors(candidates.where(chosen)).select("features", "label"), "personal-data-examples")
    if sample.select("label").distinct().count() < 2:
        return None
    return GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, minInstancesPerNode=5, seed=7).fit(sample)


def thresholds(scored: DataFrame, precision: float, least: int = 20) -> dict[str, float]:
    """For each kind the lowest score, in hundredths, from which at least ``precision`` of the candidates are right.

    Kinds without ``least`` such candidates have no threshold.
    """
    steps = scored.groupBy("kind", F.floor(F.col("score") * 100).alias("step")).agg(
        F.sum("label").alias("right"), F.count("*").alias("all")).collect()
    found = {}
    for kind in KINDS:
        right = total = 0
        for step in sorted((s for s in steps if s["kind"] == kind), key=lambda s: -s["step"]):
            right, total = right + step["right"], total + step["all"]
            if total >= least and right >= precision * total:
                found[kind] = step["step"] / 100
    return found


def _added(candidates: DataFrame, examples: int, precision: float) -> DataFrame:
    """Candidates apart from all strict spans that the trees accept; of those that overlap, the surest one."""
    none = candidates.where("false").select("row", "kind", "start", "end", F.lit(0.0).alias("score"))
    aside = F.pmod(F.crc32(F.col("match").cast("binary")), F.lit(5)) == 0
    judge = train_judge(candidates.where(~aside), examples)
    if judge is None:
        return none
    score = vector_to_array("probability")[1]
    scored = stored(judge.transform(_vectors(candidates)).select(
        "row", "kind", "start", "end", "label", "taken", aside.alias("aside"), score.alias("score")), "personal-data-scores")
    limits = thresholds(scored.where("aside"), precision)
    accepted = F.lit(False)
    for kind, limit in limits.items():
        accepted = accepted | ((F.col("kind") == kind) & (F.col("score") >= limit))
    rows = scored.where(accepted & ~F.col("taken"))
    order = Window.partitionBy("row").orderBy("start", F.desc("end"), "kind")
    apart = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)) <= F.col("start"), F.lit(True))
    rows = rows.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(order))
    surest = F.row_number().over(Window.partitionBy("row", "group").orderBy(F.desc("score"), "start", "kind"))
    return rows.withColumn("place", surest).where("place = 1").select("row", "kind", "start", "end", "score")


def find_personal_data(docs: DataFrame, examples: int = 20_000, precision: float = 0.95) -> DataFrame:
    """Every document's personal data: mail addresses, IP addresses, payment cards and phone numbers.

    ``docs`` has ``doc_id`` and ``text``. The trees learn from about ``examples`` candidates at most; a fifth of all
    candidates is kept from them and sets the score from which ``precision`` of a kind's candidates are right.

    Returns a row for each input row, also for null and empty texts: ``doc_id`` and ``spans``, ordered by start and
    kind, with ``start`` and ``end`` (exclusive) in characters from 0, ``kind``, whether the format was ``strict``, and
    the ``score`` of the others. Strict spans of different kinds can overlap.
    """
    rows, found = propose(docs)
    strict = found.where("strict").select("row", "kind", "start", "end", "strict", F.lit(1.0).alias("score"))
    added = _added(found.where("not strict"), examples, precision).withColumn("strict", F.lit(False))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = strict.unionByName(added).groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "start", rank.alias("rank"), "end", "kind", "strict", "score"))).alias("spans"))
    span = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                   s["strict"].alias("strict"), s["score"].alias("score")))
    return rows.join(spans, "row", "left").select("doc_id", F.coalesce(span, F.array()).alias("spans"))


def redacted(text: str = "text", spans: str = "spans") -> Column:
    """The text with every span replaced by its kind, like ``[email]``; what overlaps an earlier span goes with it."""
    whole = F.coalesce(F.col(text), F.lit(""))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))
    piece = lambda a, b: F.substring(whole, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))
    joined = F.aggregate(spans, start, lambda done, s: F.struct(
        F.concat(done["done"], piece(done["at"], s["start"]), F.when(s["start"] >= done["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("")
                 ).alias("done"), F.greatest(done["at"], s["end"]).alias("at")),
        lambda done: F.concat(done["done"], piece(done["at"], F.length(whole).cast("bigint"))))
    return F.when(F.col(text).isNotNull(), joined)
