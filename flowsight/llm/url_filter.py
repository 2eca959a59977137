"""URL filtering by rules, and by character language models where no rule applies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.llm.storage import join_groups, lower_ascii, stored

#: Longest context, in characters.
ORDER = 4
#: Weight of the shorter context's estimate, in observed characters.
SMOOTHING = 2.0
_START = "\u0001"
#: Marks a context in the model, which stands for all characters that never followed it.
_UNSEEN = "\u0002"
_ALPHABET = 256


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (lower-cased) and path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict. A rule is a host with all its subdomains, and a path start."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def _sequences(sites: DataFrame) -> DataFrame:
    """A row for every character of every site, with the ``ORDER`` characters before it."""
    padded = F.concat(F.lit(_START * ORDER), F.col("site"))
    return sites.select("*", F.explode(F.when(F.length("site") > 0, F.sequence(F.lit(1), F.length("site")))).alias("at")
                        ).withColumn("sequence", padded.substr(F.col("at"), F.lit(ORDER + 1))).drop("at")


def _suffixes(sequence: Column) -> list[Column]:
    """A sequence with all its shorter contexts: its last 1 to ``ORDER`` + 1 characters."""
    return [F.right(sequence, F.lit(k + 1)) for k in range(ORDER + 1)]


def train_model(examples: DataFrame) -> DataFrame:
    """Log-likelihood differences of character sequences between accepted and rejected sites.

    ``examples`` has ``site`` and ``accepted``. Each class gets a Markov model in which a context's counts are
    smoothed with the estimate of the next shorter one. ``adds`` is what the longer context adds to the difference:
    for a context, marked at its end, if an unseen character follows; for a sequence, beyond what its context adds.
    """
    counts = _sequences(examples).groupBy("sequence").agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    counts = counts.withColumn("part", F.explode(F.array(*_suffixes(F.col("sequence"))))).groupBy("part").agg(
        F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    counts = stored(counts.withColumn("size", F.length("part")), "url-counts")
    model, shorter = None, None
    for size in range(1, ORDER + 2):
        level = counts.where(F.col("size") == size).withColumn("context", F.left("part", F.lit(size - 1)))
        seen = level.groupBy("context").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no")).withColumn(
            "unseen", F.log((F.col("all_no") + SMOOTHING) / (F.col("all_yes") + SMOOTHING)))
        level = level.join(seen, "context")
        if shorter is None:
            level = level.withColumns({"p_yes": F.lit(1 / _ALPHABET), "p_no": F.lit(1 / _ALPHABET)})
        else:
            level = level.withColumn("tail", F.right("part", F.lit(size - 1))).join(
                shorter.select(F.col("part").alias("tail"), "p_yes", "p_no"), "tail")
        smooth = lambda c: (F.col(c) + SMOOTHING * F.col(f"p_{c}")) / (F.col(f"all_{c}") + SMOOTHING)
        adds = F.log(smooth("yes") / smooth("no")) - F.log(F.col("p_yes") / F.col("p_no")) - F.col("unseen")
        shorter = stored(level.select("part", smooth("yes").alias("p_yes"), smooth("no").alias("p_no"), adds.alias("adds")), "url-model")
        rows = shorter.select("part", "adds").unionByName(
            seen.select(F.concat("context", F.lit(_UNSEEN)).alias("part"), F.col("unseen").alias("adds")))
        model = rows if model is None else model.unionByName(rows)
    return model


def score_sites(sites: DataFrame, model: DataFrame) -> DataFrame:
    """Log-likelihood difference per character of every ``site``; sites are distinct.

    Each distinct sequence is looked up in the model once, however many sites share it.
    """
    places = _sequences(sites)
    sequences = stored(places.groupBy("sequence").agg(F.count("*").alias("n")), "url-sequences")
    contexts = [F.concat(F.left(part, F.length(part) - 1), F.lit(_UNSEEN)) for part in _suffixes(F.col("sequence"))]
    parts = sequences.withColumn("part", F.explode(F.array(*_suffixes(F.col("sequence")), *contexts)))
    values = parts.join(model, "part", "left").groupBy("sequence").agg(
        F.first("n").alias("n"), F.sum(F.coalesce("adds", F.lit(0.0))).alias("difference"))
    found = join_groups(places, stored(values, "url-values"), ["sequence"], "n")
    return found.groupBy("site").agg(F.sum("difference").alias("sum")).select(
        "site", (F.col("sum") / F.length("site")).alias("score"))


def judge_urls(pages: DataFrame, rules: dict[str, str], accepted_kept: float = 0.95) -> DataFrame:
    """Allow or block every page by its URL.

    ``rules`` map a host and path start, like ``example.net/en/``, to ``allow`` or ``block``; the longest rule
    that fits decides. URLs decided by rules also are the examples from which two character models learn how
    accepted and rejected URLs look; they judge all other URLs by the difference of their log-likelihoods per
    character. A fifth of the examples is kept from training and sets the threshold: halfway between the score
    that ``accepted_kept`` of the accepted ones exceed and the one that as many rejected ones stay below, or 0
    when either kind is missing. URLs without a host have a score of 0.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "decided": verdict, "site": F.concat("host", "path")})

    sites = stored(rows.groupBy("site").agg(F.max("decided").alias("decided")), "url-sites")
    ruled = sites.where(F.col("decided").isNotNull()).withColumn("accepted", F.col("decided") == "allow")
    aside = F.pmod(F.crc32("site"), F.lit(5)) == 0
    scores = stored(score_sites(sites.select("site"), train_model(ruled.where(~aside).select("site", "accepted"))),
                    "url-scores")
    low, high = ruled.where(aside).join(scores, "site").agg(
        F.percentile_approx(F.when(F.col("accepted"), F.col("score")), 1 - accepted_kept),
        F.percentile_approx(F.when(~F.col("accepted"), F.col("score")), accepted_kept)).first()
    threshold = 0.0 if low is None or high is None else (low + high) / 2

    score = F.coalesce("score", F.lit(0.0))
    judged = F.when(score >= threshold, "allow").otherwise("block")
    return rows.join(scores, "site", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("decided", judged).alias("verdict"), score.alias("score"))
