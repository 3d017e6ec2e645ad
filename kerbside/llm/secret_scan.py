"""Secret scan: fixed credential patterns plus formats inferred from their hits.

The fixed patterns find assignments such as ``token = "..."``, access keys and
long hexadecimal strings.  What they find serves as labelled examples: for each
kind a prefix tree of the examples is reduced to a probabilistic automaton by
merging states whose futures are statistically compatible.  Every other
candidate string in the corpus is then scored by the likelihood of its format
and reported where it fits a credential's automaton, and fits it better than
an automaton of ordinary strings.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.tables import read_table
from kerbside.session import materialize, ship_package

KINDS = ("assign", "access", "hex")
INFERRED = "format"
#: A cheap test for the words that may open an assignment.
OPENERS = ("passw", "secret", "token", "api")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: Characters of the shortest credential that an assignment shows, and so of the shortest that a format can be learned from.
SHORTEST = 6
#: Whole runs of the characters that credentials consist of.
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % SHORTEST)
#: What may stand between a credential and its surroundings within a run.
PARTS = (re.compile(r"[^=]+"), re.compile(r"[^=/]+"))
OUTER = "+/_.=-"
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")

#: Examples per kind, chosen by hash, from which an automaton is learned.
EXAMPLES = 400
#: Fewer examples than this teach no format.
LEAST_EXAMPLES = 20
#: Significance of the test that keeps two states apart.
ALPHA = 0.05
#: Probability given to a symbol or an end that a state has never seen.
UNSEEN = 1e-6

SPANS = "array<struct<start:int,stop:int,kind:string,value:string>>"


def parts_of(text: str, start: int, stop: int) -> list[tuple[int, int]]:
    """A run and its parts between ``=`` and ``/``, each also without outer punctuation, the longest first."""
    wholes = {(start, stop), *((m.start(), m.end()) for p in PARTS for m in p.finditer(text, start, stop))}
    found = set(wholes)
    for a, b in wholes:
        left = b - len(text[a:b].lstrip(OUTER))
        right = a + len(text[a:b].rstrip(OUTER))
        found |= {(left, b), (a, right), (left, right)}
    return sorted((s for s in found if s[1] - s[0] >= SHORTEST), key=lambda s: (s[0] - s[1], s[0]))


def find_spans(text: str | None) -> tuple[list, list]:
    """Spans ``(start, stop, kind, value)`` of the fixed patterns, and all other candidates."""
    text = text or ""
    runs = [(m.start(), m.end()) for m in RUN.finditer(text)]
    found = []
    lower = text.lower()
    if any(word in lower for word in OPENERS):
        found += [(m.start(), m.end(), "assign", m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST]
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        found += [(m.start(), m.end(), kind, m[0]) for a, b in runs for m in pattern.finditer(text, a, b)]
    found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    rest, at, reach = [], 0, 0
    for a, b in runs:
        free = []  # stretches of the run that no hit covers
        while at < len(found) and found[at][0] < b:
            free.append((max(a, reach), found[at][0]))
            reach = max(reach, found[at][1])
            at += 1
        free.append((max(a, reach), b))
        for c, d in free:
            if d - c >= SHORTEST and MIXED.match(text[c:d]):
                rest += [(e, f, INFERRED, text[e:f]) for e, f in parts_of(text, c, d) if MIXED.match(text[e:f])]
    return found, rest


def shape(value: str) -> str:
    """``value`` with letters and digits replaced by their class."""
    return value.translate(_CLASSES)


_CLASSES = {ord(c): k for k, cs in {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF",
                                    "G": "GHIJKLMNOPQRSTUVWXYZ"}.items() for c in cs}


@dataclass
class Automaton:
    """A probabilistic automaton: for each state its log probabilities and successors."""

    steps: list[dict[str, tuple[float, int]]]
    ends: list[float]
    shortest: int
    longest: int
    threshold: float = -math.inf

    def score(self, value: str) -> float:
        """Log likelihood per symbol of the format of ``value``."""
        state, total = 0, 0.0
        for symbol in shape(value):
            if symbol not in self.steps[state]:
                return math.log(UNSEEN)
            p, state = self.steps[state][symbol]
            total += p
        return (total + self.ends[state]) / (len(value) + 1)

    def accepts(self, value: str) -> bool:
        return self.shortest <= len(value) <= self.longest and self.score(value) >= self.threshold


def learn(examples: Iterable[str], alpha: float = ALPHA) -> Automaton:
    """Merge the compatible states of the examples' prefix tree, in breadth-first order.

    Two states are compatible if the shares of strings that end there, and
    that go on with each symbol, differ by less than the Hoeffding bound, in
    them and in all their successors.
    """
    values = sorted(examples)
    nodes: list[dict[str, int]] = [{}]
    seen, ended = [0], [0]
    flows: list[defaultdict[str, int]] = [defaultdict(int)]
    for value in values:
        at = 0
        seen[0] += 1
        for symbol in shape(value):
            if symbol not in nodes[at]:
                nodes[at][symbol] = len(nodes)
                nodes.append({})
                seen.append(0)
                ended.append(0)
                flows.append(defaultdict(int))
            flows[at][symbol] += 1
            at = nodes[at][symbol]
            seen[at] += 1
        ended[at] += 1
    bound = math.sqrt(0.5 * math.log(2 / alpha))

    def compatible(a: int, b: int) -> bool:
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            if a == b:
                continue
            apart = bound * (seen[a] ** -0.5 + seen[b] ** -0.5)
            if abs(ended[a] / seen[a] - ended[b] / seen[b]) >= apart:
                return False
            for symbol in nodes[a].keys() | nodes[b].keys():
                if abs(flows[a][symbol] / seen[a] - flows[b][symbol] / seen[b]) >= apart:
                    return False
                if symbol in nodes[a] and symbol in nodes[b]:
                    stack.append((nodes[a][symbol], nodes[b][symbol]))
        return True

    def fold(a: int, b: int) -> None:
        """Add the tree below ``b``, which nothing else points to, to state ``a``."""
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            seen[a] += seen[b]
            ended[a] += ended[b]
            for symbol, n in flows[b].items():
                flows[a][symbol] += n
            for symbol, below in nodes[b].items():
                if symbol in nodes[a]:
                    stack.append((nodes[a][symbol], below))
                else:
                    nodes[a][symbol] = below

    kept, at = [0], 0
    while at < len(kept):
        state = kept[at]
        for symbol in sorted(nodes[state]):
            below = nodes[state][symbol]
            if below in kept:
                continue
            same = next((k for k in kept if compatible(k, below)), None)
            if same is None:
                kept.append(below)
            else:
                nodes[state][symbol] = same
                fold(same, below)
        # folding may have added successors to states that were already done
        at = next((i for i, k in enumerate(kept) if any(n not in kept for n in nodes[k].values())), len(kept))
    number = {k: i for i, k in enumerate(kept)}
    log = lambda n, of: math.log(max(n / max(of, 1), UNSEEN))
    steps = [{s: (log(flows[k][s], seen[k]), number[n]) for s, n in nodes[k].items()} for k in kept]
    lengths = [len(v) for v in values] or [0]
    model = Automaton(steps, [log(ended[k], seen[k]) for k in kept], min(lengths), max(lengths))
    scores = sorted(model.score(v) for v in values)
    model.threshold = scores[len(scores) // 50] if scores else math.inf
    return model


def learn_formats(found: DataFrame, examples: int = EXAMPLES) -> tuple[dict[str, Automaton], Automaton]:
    """An automaton for each kind with enough distinct examples, and one of ordinary strings."""
    values = (found.select(F.explode(F.concat("base", "rest")).alias("s")).select("s.kind", "s.value").distinct())
    taken = {kind: [r.value for r in values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(examples).collect()]
             for kind in (*KINDS, INFERRED)}
    ordinary = learn(taken.pop(INFERRED))
    return {k: learn(v) for k, v in taken.items() if len(v) >= LEAST_EXAMPLES}, ordinary


def _spans_of(text: Column) -> Column:
    @F.pandas_udf(f"base {SPANS}, rest {SPANS}")
    def spans(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([find_spans(t) for t in texts], columns=["base", "rest"])

    return spans(text)


def scan_secrets(docs: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """Find credentials in every text.

    Returns one row per document: ``doc_id``, ``base`` (spans of the fixed
    patterns) and ``inferred`` (further strings whose format fits).  A span is
    ``start``, ``stop`` (exclusive, in code points), ``kind`` and ``value``.
    Null and empty texts have no spans; repeated rows and null ids stay; an
    empty table gives no rows.  The automata learn from at most ``examples``
    distinct strings of each kind; all strings are scored.
    """
    ship_package(docs.sparkSession)
    found = materialize(docs.select("doc_id", _spans_of(F.col("text")).alias("s")).select("doc_id", "s.base", "s.rest"), "secrets")
    formats, ordinary = learn_formats(found, examples)

    @F.pandas_udf("array<boolean>")
    def fits(values: pd.Series, starts: pd.Series) -> pd.Series:
        def fit(v: str) -> bool:
            known = ordinary.score(v)
            return any(m.accepts(v) and m.score(v) > known for m in formats.values())

        def chosen(vs, at) -> list[bool]:
            """Of overlapping strings only the first, which is the longest, that fits."""
            marks, reach = [], set()
            for v, start in zip(vs, at):
                place = range(start, start + len(v))
                marks.append(reach.isdisjoint(place) and fit(v))
                if marks[-1]:
                    reach.update(place)
            return marks

        return pd.Series([chosen(vs, at) for vs, at in zip(values, starts)])

    kept = F.filter(F.arrays_zip("rest", "fit"), lambda x: x["fit"])
    return (found.withColumn("fit", fits(F.col("rest.value"), F.col("rest.start")))
            .select("doc_id", "base", F.transform(kept, lambda x: x["rest"]).alias("inferred")))


def span_list(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:stop`` of each span, by start and then by the order of ``kinds``, comma-joined."""
    order = F.array(*map(F.lit, kinds))
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(keyed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and places of the credentials in every document."""
    found = scan_secrets(read_table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(span_list(F.col("base"), KINDS), 256).alias("base_sha256"),
        span_list(F.concat("base", "inferred"), (*KINDS, INFERRED)).alias("spans"),
        F.size("inferred").cast("long").alias("n_inferred"))
