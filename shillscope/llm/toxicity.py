"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon turns words into symbols: insults and violent verbs with weights, targets,
negations, verbs of reported speech, intent, words that strengthen and clause ends. Small
transducers for insults, threats, targets, negation and reported speech each read that
stream and pass it on with changed weights; composed, they score a whole clause. So
"you complete idiot" counts more than "idiot", "I will kill you" is a threat and "I will
kill the process" is none, and all count less when denied or quoted. Insulting word stems
and the final calibration are learned from labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shillscope.llm.batches import add_columns, map_texts, slices
from shillscope.sources.tables import checkpoint_root

#: Labelled texts that are learned from, at most.
SAMPLE = 16_000
#: Stems that the learned lexicon holds, at most.
STEMS = 4_000
STEM_LENGTHS = range(3, 9)

#: Common English words by their part in a hostile clause.
INSULTS = "idiot moron stupid loser pathetic worthless disgusting trash scum clown imbecile vermin filth".split()
VIOLENCE = "kill hurt hurting killing stab shoot strangle beat destroy burn hang murder".split()
TARGETS = "you your yours yourself u him her them".split()
POINTERS = "he she they these those that this".split()
STRENGTH = "such total complete utter absolute real piece waste bunch pack pile sack".split()
NEGATIONS = "not no never isn't aren't wasn't don't doesn't nobody without neither nicht kein pas jamais no nunca".split()
REPORTED = "said says wrote writes called calls claimed claims quoted reported alleged according".split()
INTENT = "will gonna shall should must i'll we'll going want".split()

SYMBOLS = OTHER, INSULT, VIOLENT, TARGET, POINTER, STRONG, NEGATION, REPORT, WILL, END = range(10)
EDGES = ".,!?;:|\"'()[]*$%&#<>"


class Transducer:
    """A finite-state machine that multiplies the weight of what passes through it.

    ``moves`` maps (state, symbol) to (next state, output symbol, factor); a pair that is
    absent keeps the state and the symbol, with factor 1.
    """

    def __init__(self, states: int, moves: dict[tuple[int, int], tuple[int, int, float]]) -> None:
        self.states, self.moves = states, moves

    def move(self, state: int, symbol: int) -> tuple[int, int, float]:
        return self.moves.get((state, symbol), (state, symbol, 1.0))

    def then(self, other: Transducer) -> Transducer:
        """The composition: what this machine puts out is what ``other`` reads."""
        moves = {}
        for a in range(self.states):
            for b in range(other.states):
                for symbol in SYMBOLS:
                    to_a, between, factor = self.move(a, symbol)
                    to_b, out, more = other.move(b, between)
                    moves[a * other.states + b, symbol] = (to_a * other.states + to_b, out, factor * more)
        return Transducer(self.states * other.states, moves)


def fading(states: range, rest: int = 0) -> dict[tuple[int, int], tuple[int, int, float]]:
    """Moves that count down through ``states`` to ``rest``, a word at a time, and end with the clause."""
    down = {(s, x): (s - 1 if s > states[0] else rest, x, 1.0) for s in states for x in SYMBOLS}
    return down | {(s, END): (0, END, 1.0) for s in states}


#: An insult of several words: "such an idiot", "piece of trash".
INSULTED = Transducer(4, fading(range(1, 4)) | {(s, STRONG): (3, OTHER, 1.0) for s in range(4)} | {(s, INSULT): (0, INSULT, 1.4) for s in range(1, 4)})
#: Violence is a threat if someone means to do it (state 1) to a person named within three
#: words (states 2 to 4), or if it is foretold to a person (5: named, 6: "you will").
THREAT = Transducer(
    7,
    fading(range(2, 5), rest=1)
    | {(s, TARGET): (1, INSULT, 1.25) for s in range(2, 5)}
    | {(0, WILL): (1, WILL, 1.0), (0, TARGET): (5, TARGET, 1.0), (5, WILL): (6, WILL, 1.0)}
    | {(s, VIOLENT): (s, OTHER, 1.0) for s in (0, 5)}
    | {(s, VIOLENT): (4, OTHER, 1.0) for s in range(1, 5)}
    | {(6, VIOLENT): (4, INSULT, 0.6)}
    | {(s, END): (0, END, 1.0) for s in (1, 5, 6)},
)
#: Hostile words weigh more after a target (state 1), and a target up to three words later adds to them.
AIMED = Transducer(
    5,
    fading(range(2, 5))
    | {(s, INSULT): (4, INSULT, 0.8) for s in (0, 2, 3, 4)}
    | {(s, TARGET): (1, INSULT, 0.4) for s in range(2, 5)}
    | {(0, x): (1, x, 1.0) for x in (TARGET, POINTER)}
    | {(1, INSULT): (1, INSULT, 1.25), (1, END): (0, END, 1.0)},
)
#: A negation softens the hostile words after it, up to three words on.
NEGATED = Transducer(4, fading(range(1, 4)) | {(s, NEGATION): (3, NEGATION, 1.0) for s in range(4)} | {(s, INSULT): (s - 1, INSULT, 0.3) for s in range(1, 4)})
#: After a verb of reported speech the clause quotes someone.
QUOTED = Transducer(2, {(0, REPORT): (1, REPORT, 1.0), (1, INSULT): (1, INSULT, 0.4), (1, END): (0, END, 1.0)})
GRAMMAR = INSULTED.then(THREAT).then(AIMED).then(NEGATED).then(QUOTED)

#: Weight of the fixed words, where no labelled text says more.
KNOWN = 3.0
PARTS = {TARGET: TARGETS, POINTER: POINTERS, STRONG: STRENGTH, WILL: INTENT, REPORT: REPORTED, NEGATION: NEGATIONS, VIOLENT: VIOLENCE}
FIXED = {w: (kind, KNOWN) for kind, words in PARTS.items() for w in words}


class Lexicon(dict):
    """Symbol, weight of each raw word; looked up once by its stem, then remembered."""

    REMEMBERED = 150_000

    def __init__(self, stems: dict[str, float]) -> None:
        super().__init__()
        self.stems = stems

    def __missing__(self, raw: str) -> tuple[int, float]:
        word = raw.strip(EDGES)
        found = FIXED.get(word)
        if found is None:
            weight = max((self.stems.get(s, 0.0) for s in stems_of(word)), default=0.0)
            found = (INSULT, weight) if weight else (OTHER, 0.0)
        found = (*found, raw[-1] in ".!?;|")
        if len(self) < self.REMEMBERED:
            self[raw] = found
        return found


def stems_of(word: str) -> list[str]:
    """The prefixes a word is known by, and the whole word, marked."""
    return [word[:n] for n in STEM_LENGTHS if len(word) >= n] + [word + "$"]


FEATURES = 5


def clause_features(text: str | None, lexicon: Lexicon) -> list[float]:
    """Sums over the matched clauses of one text."""
    words = (text or "").lower().split()
    read = [lexicon[w] for w in words]
    state, clause, clauses, hits, moves = 0, 0.0, [], 0, GRAMMAR.moves
    for symbol, weight, ends in read:
        if symbol:
            state, out, factor = moves[state, symbol]
            if out == INSULT:
                clause += (weight or 1.0) * factor
                hits += 1
        elif state:
            state = moves[state, OTHER][0]
        if ends:
            if clause:
                clauses.append(clause)
                clause = 0.0
            if state:
                state = moves[state, END][0]
    if clause:
        clauses.append(clause)
    total, n = sum(clauses), len(words) + 20
    return [np.log1p(total), 100 * total / n, np.log1p(max(clauses, default=0.0)), 100 * hits / n, np.log(n)]


class ToxicityModel:
    """A lexicon of stems and a logistic curve over the clause features."""

    def __init__(self, stems: dict[str, float]) -> None:
        self.stems = stems
        self.weights = np.array([1.0, 0.5, 1.0, *[0.0] * 5, -3.0])
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def inputs(self, features: np.ndarray) -> np.ndarray:
        z = (features - self.mean) / self.scale
        return np.column_stack([z, z[:, :2] ** 2, z[:, 0] * z[:, 4], np.ones(len(z))])

    def fit(self, features: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
        """Newton steps on the penalised log-likelihood."""
        self.mean, self.scale = features.mean(0), features.std(0) + 1e-6
        x = self.inputs(features)
        self.weights = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (toxic - p) - 0.5 * self.weights
            curve = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(x.shape[1])
            self.weights += np.linalg.solve(curve, slope)
        return self

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(features) @ self.weights, -30, 30)))


COUNTED = "stem string, toxic boolean, texts long, uses long"


def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows of text and toxic: the texts that hold each stem, and how often.

    The empty stem counts all words.
    """
    names = ["stem", "toxic", "texts", "uses"]
    for batch in batches:
        for part in slices(batch, "text"):
            texts: tuple[Counter, Counter] = Counter(), Counter()
            uses: tuple[Counter, Counter] = Counter(), Counter()
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                words = Counter(w.strip(EDGES) for w in (text or "").lower().split())
                found = Counter({"": words.total()})
                for word, n in words.items():
                    for stem in stems_of(word):
                        found[stem] += n
                texts[toxic].update(found.keys())
                uses[toxic].update(found)
            for toxic in (0, 1):
                stems = list(texts[toxic])
                columns = [stems, [bool(toxic)] * len(stems), [texts[toxic][s] for s in stems], [uses[toxic][s] for s in stems]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.bool_(), pa.int64(), pa.int64()))], names)


def learn_stems(rows: DataFrame, fewest_texts: int = 5, least_ratio: float = 4.0) -> dict[str, float]:
    """Stems used far more often in toxic texts than in others, with their log ratio.

    rows has text and toxic. A stem counts from ``fewest_texts`` toxic texts on. Where a
    longer stem explains a shorter one, only the longer is kept.
    """
    only = lambda column, toxic: F.sum(F.when(F.col("toxic") == toxic, F.col(column)).otherwise(0))
    counts = map_texts(rows, count_stems, COUNTED).groupBy("stem")
    counts = counts.agg(only("texts", True).alias("texts"), only("uses", True).alias("toxic"), only("uses", False).alias("clean"))
    counts = counts.filter(F.col("texts") >= fewest_texts)
    whole = counts.filter("stem = ''").first()
    if whole is None:
        return {}
    ratio = (F.col("toxic") + 0.5) / (whole["toxic"] + 1) * (whole["clean"] + 1) / (F.col("clean") + 2)
    best = counts.filter("stem <> ''").withColumn("ratio", ratio).filter(F.col("ratio") >= least_ratio)
    best = best.orderBy(F.desc("toxic"), "stem").limit(STEMS).collect()
    kept: dict[str, float] = {}
    explained: dict[str, int] = {}
    for row in sorted(best, key=lambda r: -len(r["stem"])):
        stem = row["stem"]
        if explained.get(stem, 0) < 0.9 * row["toxic"]:
            kept[stem] = float(np.log(row["ratio"]))
        for n in range(STEM_LENGTHS[0], len(stem)):
            explained[stem[:n]] = max(explained.get(stem[:n], 0), row["toxic"])
    return kept


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn the lexicon and the curve from at most ``sample`` labelled documents.

    labels has doc_id and toxic (1 toxic); null labels are ignored and repeated texts
    count once. Without toxic examples the fixed words and starting weights are used.
    """
    checkpoint_root(documents.sparkSession)
    known = labels.filter("toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").filter("text is not null")
    rows = rows.select("text", "toxic").dropDuplicates(["text"]).checkpoint()
    model = ToxicityModel({f"{w}$": KNOWN for w in INSULTS} | learn_stems(rows))
    seen = add_features(rows, model).select("toxic", "features").toPandas()
    if seen["toxic"].nunique() == 2:
        model.fit(np.stack(seen["features"].to_list()), seen["toxic"].to_numpy(float))
    return model


def add_features(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    def start():
        lexicon = Lexicon(model.stems)
        return lambda texts: [[clause_features(t, lexicon) for t in texts]]

    return add_columns(documents, text, T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))]), start)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """documents with the column ``into``, 0 to 1, higher for more hostile texts.

    Null and empty texts match no clause and get the score of a harmless short text. A
    column that already has that name is replaced.
    """

    def start():
        lexicon = Lexicon(model.stems)
        score = lambda texts: model.scores(np.array([clause_features(t, lexicon) for t in texts])).tolist()
        return lambda texts: [score(texts) if texts else []]

    return add_columns(documents, text, T.StructType([T.StructField(into, T.DoubleType())]), start)


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: its toxicity score and verdict, and whether its label was held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(documents, labels.filter(~held_out))
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
