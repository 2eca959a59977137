"""Toxicity by a weighted finite-state grammar over clauses.

Five transducers read the words of a clause in turn, each what the one before it gives. The target's marks insults
and threats that are aimed at somebody; the insult's and the threat's weigh them, and a threat without a target
weighs nothing; a negation shortly before, and reported speech ("said") earlier in the clause, lower the weight.
They are composed into one machine, which gives every clause one weight, and a document is scored by its clauses,
not by single words. Insults of any language are learned from labelled documents, whole words and word beginnings
alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm import words as W
from flowsight.llm.storage import arrow_column, shared

INSULTS = """idiot moron stupid loser scum trash worthless pathetic disgusting clown fool imbecile dumb
dummkopf trottel abschaum wertlos widerlich erbärmlich imbécile crétin ordure minable dégoûtant débile
estúpido imbécil basura escoria asqueroso patético inútil""".split()
THREATS = """kill hurt destroy beat burn hang shoot töten umbringen vernichten verbrennen tuer détruire
frapper brûler matar destruir golpear quemar""".split()
TARGETS = """you your yours u they them he she him her du dich dein ihr euch sie tu toi ton vous votre ils
tú te usted vosotros ellos ella""".split()
NEGATIONS = """not no never isn aren wasn don cannot nicht kein keine nie ne pas jamais nunca jamás""".split()
REPORTS = """said says wrote claimed called quoted reported sagte schrieb behauptete nannte dit écrit
prétendu appelé dijo escribió afirmó llamó""".split()

#: What an aimed insult and an aimed threat weigh, and how negation and reported speech change that.
INSULTED, THREATENED, NEGATED, REPORTED = 1.5, 2.5, 0.3, 0.5
#: Words over which a target or a negation reaches.
REACH = 4
#: What the transducers read and write: kinds of words.
OTHER, TARGET, NEGATION, REPORT, INSULT, THREAT, AIMED_INSULT, AIMED_THREAT = range(8)
TOXIC = (INSULT, THREAT, AIMED_INSULT, AIMED_THREAT)
#: Bytes of the word beginnings that are learned beside whole words.
STEMS = (5, 7)
#: End a clause.
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[ord(c) for c in ".,;:!?\n"]] = True
_BUILT_IN = 2.0


def _stem_hashes(words: W.Words, size: int) -> np.ndarray:
    """Hashes of the first ``size`` bytes of all longer words; 0 for the others."""
    out = np.zeros(len(words.hashes), np.uint64)
    long = np.flatnonzero(words.ends - words.starts > size)
    total = np.full(len(long), size, np.uint64)
    for i in range(size):
        letters = words.data[words.starts[long] + i].astype(np.uint64)
        letters = np.where((letters >= 65) & (letters < 91), letters + np.uint64(32), letters)
        total = (total + letters) * np.uint64(0x9E3779B97F4A7C15)
    out[long] = W.mix(total)
    return out


@dataclass(frozen=True)
class Transducer:
    """Arcs by state and kind of word: the next state, the kind that is written, and the arc's weight.

    State 0 is where a clause begins. Weights along the machines of a composition are multiplied.
    """

    next: np.ndarray
    writes: np.ndarray
    weights: np.ndarray

    @classmethod
    def with_states(cls, count: int) -> Transducer:
        """States that lead to themselves and write what they read, with weight 1."""
        return cls(np.repeat(np.arange(count)[:, None], 8, axis=1), np.tile(np.arange(8), (count, 1)), np.ones((count, 8)))

    def then(self, other: Transducer) -> Transducer:
        """The machine that hands every word this one writes to ``other``."""
        mine, its = np.divmod(np.arange(len(self.next) * len(other.next)), len(other.next))
        between = self.writes[mine]
        its = its[:, None]
        return Transducer(self.next[mine] * len(other.next) + other.next[its, between], other.writes[its, between],
                          self.weights[mine] * other.weights[its, between])

    def run(self, kinds: np.ndarray, clauses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read all clauses, which are numbered from 0 in order, side by side; gives what is written and the weights."""
        lengths = np.bincount(clauses)
        order = np.argsort(-lengths, kind="stable")
        starts, left = (np.cumsum(lengths) - lengths)[order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
        state, written, weights = np.zeros(len(order), np.int64), kinds.copy(), np.ones(len(kinds))
        for step, active in enumerate(left.tolist()):
            at, now = starts[:active] + step, state[:active]
            read = kinds[at]
            written[at], weights[at] = self.writes[now, read], self.weights[now, read]
            state[:active] = self.next[now, read]
        return written, weights


def _after(kind: int) -> Transducer:
    """Its state tells for how many more words a word of ``kind`` reaches."""
    machine = Transducer.with_states(REACH + 1)
    machine.next[:] = np.maximum(np.arange(REACH + 1) - 1, 0)[:, None]
    machine.next[:, kind] = REACH
    return machine


def _target() -> Transducer:
    machine = _after(TARGET)
    machine.writes[1:, INSULT], machine.writes[1:, THREAT] = AIMED_INSULT, AIMED_THREAT
    return machine


def _insult() -> Transducer:
    machine = Transducer.with_states(1)
    machine.weights[:, AIMED_INSULT] = INSULTED
    return machine


def _threat() -> Transducer:
    machine = Transducer.with_states(1)
    machine.weights[:, THREAT], machine.weights[:, AIMED_THREAT] = 0, THREATENED
    return machine


def _negation() -> Transducer:
    machine = _after(NEGATION)
    machine.weights[1:, TOXIC] = NEGATED
    return machine


def _reported() -> Transducer:
    machine = Transducer.with_states(2)
    machine.next[0, REPORT] = 1
    machine.weights[1, TOXIC] = REPORTED
    return machine


#: A target may also follow: its transducer first reads clauses from their end.
BACKWARD, FORWARD = _target(), _target().then(_insult()).then(_threat()).then(_negation()).then(_reported())


@dataclass
class Grammar:
    """The transducers' lexicon; ``score`` turns a column of texts into a score per document."""

    insults: dict[int, float]
    line: tuple[float, float, float] = (-2.0, 1.0, 1.0)

    def __post_init__(self):
        weights = {int(h): _BUILT_IN for h in W.word_hashes(INSULTS + THREATS, W.ALPHANUMERIC)} | self.insults
        self.strong = W.Lookup(np.array(list(weights), dtype=np.uint64))
        self.weights = np.array([weights[int(k)] for k in self.strong.keys])
        self.kinds = [(kind, W.Lookup(W.word_hashes(x, W.ALPHANUMERIC))) for kind, x in (
            (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS))]

    def _strengths(self, text: W.Words) -> np.ndarray:
        out = np.zeros(len(text.hashes))
        for hashes in (text.hashes, *(_stem_hashes(text, size) for size in STEMS)):
            at, key = self.strong.find(hashes)
            out[at] = np.maximum(out[at], self.weights[key])
        return out

    def _clause_weights(self, text: W.Words) -> tuple[np.ndarray, np.ndarray]:
        """Clauses that hold an insult or a threat: the document of each, and its weight."""
        strength = self._strengths(text)
        if not strength.any():
            return np.empty(0, np.int64), np.empty(0)
        kinds = np.where(strength > 0, INSULT, OTHER)
        for kind, words in self.kinds:
            kinds[words.find(text.hashes)[0]] = kind
        # Clauses are numbered by the marks before each word; documents part them as well.
        ends = np.cumsum(_ENDS[text.data])
        owner = np.repeat(np.arange(len(text.firsts) - 1), np.diff(text.firsts))
        mark = ends[text.starts] + owner
        clause = np.cumsum(np.concatenate([[False], mark[1:] != mark[:-1]]))
        toxic = np.zeros(clause[-1] + 1, dtype=bool)
        toxic[clause[(kinds == INSULT) | (kinds == THREAT)]] = True
        # No state changes any more after as many other words as a word can reach, so longer runs are cut to these.
        at = np.arange(len(kinds))
        known = np.maximum.accumulate(np.where((kinds != OTHER) | np.concatenate([[True], clause[1:] != clause[:-1]]), at, 0))
        kept = np.flatnonzero(toxic[clause] & (at - known <= REACH))
        if not len(kept):
            return np.empty(0, np.int64), np.empty(0)
        _, first, group = np.unique(clause[kept], return_index=True, return_inverse=True)
        aimed, _ = BACKWARD.run(kinds[kept][::-1], group[-1] - group[::-1])
        _, weight = FORWARD.run(aimed[::-1], group)
        return owner[kept][first], np.bincount(group, weight * strength[kept])

    def features(self, column: pa.Array) -> np.ndarray:
        """Weight of all clauses and of the strongest one, on a log scale, per document."""
        out = []
        for part in W.slices(column):
            owner, weight = self._clause_weights(W.split_words(part, W.ALPHANUMERIC))
            best = np.zeros(len(part))
            np.maximum.at(best, owner, weight)
            out.append(np.log1p(np.stack([np.bincount(owner, weight, len(part)), best], axis=1)))
        return np.concatenate(out) if out else np.empty((0, 2))

    def score(self, column: pa.Array) -> pa.Array:
        base, *slopes = self.line
        return pa.array(1 / (1 + np.exp(-(base + self.features(column) @ np.array(slopes)))))


def _terms(batches):
    """Distinct words and word beginnings of every labelled document, with its label."""
    for batch in batches:
        toxic = np.asarray(batch.column("toxic"))
        at = 0
        for part in W.slices(batch.column("text")):
            text = W.split_words(part, W.ALPHANUMERIC)
            owner = np.repeat(np.arange(len(part)), np.diff(text.firsts))
            for hashes in (text.hashes, *(_stem_hashes(text, size) for size in STEMS)):
                kept = hashes != 0
                pairs = np.unique(np.stack([hashes[kept], owner[kept].astype(np.uint64)], axis=1), axis=0)
                label = toxic[at:at + len(part)][pairs[:, 1].astype(np.int64)]
                terms, group = np.unique(pairs[:, 0], return_inverse=True)
                seen, bad = np.bincount(group), np.bincount(group, label)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms.view(np.int64)), pa.array(seen.astype(np.int64)),
                     pa.array(bad.astype(np.int64))], ["term", "docs", "toxic_docs"])
            at += len(part)


def _logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    """Logistic regression by Newton steps, without negative slopes: a heavier clause never lowers a score.

    The ridge keeps it finite where the classes part cleanly.
    """
    line = np.zeros(features.shape[1] + 1)
    used = np.arange(len(line))
    while True:
        x = np.concatenate([np.ones((len(features), 1)), features], axis=1)[:, used]
        own = np.zeros(len(used))
        penalty = ridge * len(x) * np.diag([1e-3, *[1e-2] * (len(used) - 1)])
        for _ in range(40):
            p = 1 / (1 + np.exp(-np.clip(x @ own, -30, 30)))
            slope = x.T @ (labels - p) - penalty @ own
            curve = (x * (p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(len(own))
            own = own + np.clip(np.linalg.solve(curve, slope), -3, 3)
        if (own[1:] >= 0).all():
            line[used] = own
            return tuple(line.tolist())
        used = np.delete(used, 1 + np.argmin(own[1:]))


def held_out(doc_id) -> F.Column:
    """A fixed fifth of all documents, never used for learning."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def learn_grammar(docs: DataFrame, labels: DataFrame, examples: int = 50_000) -> Grammar:
    """Learn insults and the scale of the score from labelled documents that are not held out.

    At most ``examples`` labelled documents are used, picked by the hash of their id. A word, or word
    beginning, becomes an insult when toxic documents hold it far oftener than their share of all would
    explain; its weight is the smoothed log ratio. A quarter of the examples sets the scale. Without examples
    of both kinds the built-in word lists and scale apply.
    """
    doc_id = F.col("doc_id")
    chosen = (labels.select("doc_id", F.col("toxic").cast("int")).where(doc_id.isNotNull() & ~held_out(doc_id))
              .where(F.col("toxic").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(examples))
    fit = F.pmod(F.xxhash64(F.lit("scale"), "doc_id"), F.lit(4)) == 0
    # The examples are few, as their number is a parameter, so every executor can hold them.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("fit", fit)
    counts = labelled.where(~F.col("fit")).select("text", "toxic").mapInArrow(
        _terms, "term bigint, docs bigint, toxic_docs bigint")
    totals = labelled.where(~F.col("fit")).agg(F.count("*"), F.sum("toxic")).first()
    seen, bad = totals[0], totals[1] or 0
    if not 0 < bad < seen:
        return Grammar({})
    share, prior = bad / seen, 5.0
    ratio = F.log((F.col("toxic_docs") + prior * share)
                  / (F.col("docs") - F.col("toxic_docs") + prior * (1 - share)) * ((1 - share) / share))
    learned = (counts.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("toxic_docs").alias("toxic_docs"))
               .where(F.col("toxic_docs") >= 4).withColumn("weight", ratio).where(F.col("weight") >= 2)
               .select("term", "weight").toPandas())
    keys = learned["term"].to_numpy(np.int64).view(np.uint64)
    grammar = Grammar(dict(zip(keys.tolist(), learned["weight"].tolist())))

    features = arrow_column(lambda text: pa.FixedSizeListArray.from_arrays(
        pa.array(grammar.features(text).ravel()), 2).cast(pa.list_(pa.float64())), "array<double>")
    scale = labelled.where("fit").select(features.alias("features"), "toxic").toPandas()
    if scale["toxic"].nunique() == 2:
        grammar.line = _logistic(np.stack(scale["features"].to_numpy()), scale["toxic"].to_numpy(float))
    return grammar


def toxicity(docs: DataFrame, grammar: Grammar, text: str = "text"):
    """A column with each document's toxicity from 0 to 1; null and empty texts score as texts without insults."""
    held = shared(docs, grammar)
    return arrow_column(lambda column: held().score(column), "double", text)


def score_toxicity(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5)."""
    score = toxicity(docs, learn_grammar(docs, labels, **options))
    scored = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that score below 0.5, unchanged."""
    return docs.where(toxicity(docs, learn_grammar(docs, labels, **options)) < 0.5)
