"""Secrets in text: fixed rules, and a small character network for what the rules miss.

The rules know assignments to telling names, access keys and long hexadecimal
strings. Any other string of eight characters or more is a candidate if it has a
digit or mixed case, or if something is assigned it. A convolutional network
reads each candidate with its surroundings. It learns from labelled
findings, once in their own surroundings and once in those of others, so that it
knows a secret by its own looks too. Its threshold is the highest that still finds the
wanted share of held-out secrets, on scores calibrated there. All findings take part:
many are learnt from by many tasks at once, whose networks are averaged after each turn.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.frames import documents, stored, with_computed
from farelane.llm.training import Adam, sigmoid

NAMES = ("password", "passwd", "secret", "token", "api")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: An equals sign ends a name, or pads the end of a value.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.-]{8,}(?:={1,2}(?![A-Za-z0-9+/_.=-]))?")
TELLING = re.compile(r"[0-9]|[a-z][^A-Z]*[A-Z]|[A-Z][^a-z]*[a-z]")
ASSIGNED = re.compile(r"""[:=]\x20*["']?$""")
LETTERS = re.compile(r"[A-Za-z0-9]{2}")
KINDS = ("assign", "access", "hex", "model")
#: Characters before a candidate that the network sees, and characters in all; longer candidates are read in steps.
CONTEXT = 16
WIDTH = 64
#: Labelled findings that one task learns from in a turn. More are dealt out over up to TURNS turns, then over more tasks.
MAX_FINDINGS = 4000
TURNS = 12
#: The rarer kind of findings is repeated until it is at least one in so many.
MOST_RARE = 8
RECALL = 0.98
SPAN = "struct<kind:int,start:int,end:int>"


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all findings of the rules, by start, then kind; kinds by their place in KINDS."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans = [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(1, *m.span()) for m in ACCESS.finditer(text)]
    spans += [(2, *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def windows(text: str, start: int, end: int) -> list[str]:
    """What the network reads of a candidate: stretches of WIDTH characters that begin CONTEXT before it or its parts."""
    step = WIDTH - CONTEXT
    return [text[max(0, at - CONTEXT):at].rjust(CONTEXT, "\0") + text[at:at + step] for at in range(start, end, step)]


def candidates(text: str) -> list[tuple[int, int]]:
    """(start, end) of all strings that may be secrets."""
    return [m.span() for m in CANDIDATE.finditer(text)
            if TELLING.search(m[0]) or ASSIGNED.search(text[max(0, m.start() - CONTEXT):m.start()])]


def open_candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, bool | None]]:
    """(start, end, secret) of candidates that no finding covers: not secret, or unknown (None) if they reach beyond one."""
    covered: list[list[int]] = []
    for _, start, end in spans:
        if covered and start <= covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], end)
        else:
            covered.append([start, end])
    starts, out = [start for start, _ in covered], []
    for start, end in candidates(text):
        at = bisect_right(starts, start) - 1
        if at >= 0 and end <= covered[at][1]:
            continue
        meets = (at >= 0 and covered[at][1] > start) or (at + 1 < len(starts) and starts[at + 1] < end)
        out.append((start, end, None if meets else False))
    return out


def _findings(batches):
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            found, open_ones = [], []
            for text in batch.column("text").to_pylist():
                spans = rule_spans(text or "")
                found.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
                rows = [{"start": a, "end": b, "secret": True, "windows": windows(text, a if k else b - len(text[a:b].split("=")[-1]), b)}
                        for k, a, b in spans]
                rows += [{"start": start, "end": end, "secret": secret, "windows": windows(text, start, end)}
                         for start, end, secret in open_candidates(text or "", spans)]
                open_ones.append(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(pa.struct([(n, pa.int32()) for n in ("kind", "start", "end")]))),
                 pa.array(open_ones, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("secret", pa.bool_()),
                                                         ("windows", pa.list_(pa.string()))])))], ["doc_id", "spans", "candidates"])


def characters(texts: list[str]) -> np.ndarray:
    """Windows as rows of character numbers; all beyond ASCII are one character."""
    out = np.zeros((len(texts), WIDTH), np.int64)
    for row, text in zip(out, texts, strict=True):
        row[:len(text)] = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 127)
    return out


class CharacterNetwork:
    """Embedding, one convolution over five characters, the largest response of each filter, and a weighted sum."""

    SIZE, FILTERS, REACH = 8, 16, 5

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {"embedding": rng.normal(0, 0.5, (128, self.SIZE)), "bias": np.zeros(self.FILTERS),
                        "filters": rng.normal(0, 0.2, (self.REACH * self.SIZE, self.FILTERS)),
                        "sum": rng.normal(0, 0.2, self.FILTERS), "offset": np.zeros(1)}
        self.scale, self.shift, self.threshold = 1.0, 0.0, 2.0

    def _forward(self, x: np.ndarray):
        # A filter's response to each character, by its place in reach, is looked up and added.
        by_place = (self.weights["embedding"] @ self._filters().transpose(0, 2, 1)).astype(np.float32)
        last = x.shape[1] - self.REACH + 1
        responses = by_place[0].take(x[:, :last], axis=0)
        for place in range(1, self.REACH):
            responses += by_place[place].take(x[:, place:place + last], axis=0)
        at = responses.argmax(axis=1)
        most = np.maximum(np.take_along_axis(responses, at[:, None], 1)[:, 0] + self.weights["bias"], 0)
        return at, most, most @ self.weights["sum"] + self.weights["offset"][0]

    def _filters(self) -> np.ndarray:
        """Filters by place in reach, then filter."""
        return self.weights["filters"].reshape(self.REACH, self.SIZE, self.FILTERS).transpose(0, 2, 1)

    def train(self, x: np.ndarray, secret: np.ndarray, epochs: int = 12, size: int = 128) -> None:
        adam, rng = Adam(self.weights, 0.01), np.random.default_rng(1)
        for _ in range(epochs):
            for rows in np.array_split(order := rng.permutation(len(x)), -(-len(order) // size)):
                at, most, raw = self._forward(x[rows])
                error = (sigmoid(raw) - secret[rows]) / len(rows)
                back = error[:, None] * self.weights["sum"] * (most > 0)
                # Only the place of a filter's largest response passes an error on.
                near = x[rows[:, None, None], at[..., None] + np.arange(self.REACH)]
                chosen = self.weights["embedding"][near].reshape(len(rows), self.FILTERS, -1)
                embedding = np.zeros_like(self.weights["embedding"])
                for place, filters in enumerate(self._filters()):
                    cells = near[..., place] * self.FILTERS + np.arange(self.FILTERS)
                    embedding += np.bincount(cells.ravel(), back.ravel(), 128 * self.FILTERS).reshape(128, -1) @ filters
                adam.update({"embedding": embedding, "filters": np.einsum("nf,nfi->if", back, chosen), "bias": back.sum(axis=0),
                             "sum": most.T @ error, "offset": error.sum(keepdims=True)})

    def calibrate(self, raw: np.ndarray, secret: np.ndarray, rows: np.ndarray, recall: float) -> None:
        """Fit scores to probabilities, and set the highest threshold with this share of secrets found.

        ``raw`` has the sums of held-out findings, each standing for a number of ``rows``.
        """
        line = {"scale": np.ones(1), "shift": np.zeros(1)}
        adam = Adam(line, 0.05)
        for _ in range(200):
            error = (sigmoid(raw * line["scale"] + line["shift"]) - secret) * rows / rows.sum()
            adam.update({"scale": (error * raw).sum(keepdims=True), "shift": error.sum(keepdims=True)})
        self.scale, self.shift = max(float(line["scale"][0]), 1e-3), float(line["shift"][0])
        order = np.argsort(raw[secret > 0])
        up_to = np.cumsum(rows[secret > 0][order])
        lowest = raw[secret > 0][order][np.searchsorted(up_to, int((up_to[-1] - 1) * (1 - recall)), side="right")]
        self.threshold = max(0.5, float(sigmoid(lowest * self.scale + self.shift)))

    def sums(self, x: np.ndarray) -> np.ndarray:
        """The weighted sums that scores are made of."""
        return np.concatenate([self._forward(x[at:at + 2000])[-1] for at in range(0, len(x), 2000)]) if len(x) else np.zeros(0)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.sums(x) * self.scale + self.shift)


def learn(findings: list[tuple[str, bool]], recall: float = RECALL, reviewed: bool = True) -> CharacterNetwork:
    """A network trained on (window, is secret); without both kinds of findings it reports nothing.

    If the findings are not ``reviewed``, some that are not marked are secrets
    too. Those that look like one in other surroundings are then left out,
    and a second network learns from the rest.
    """
    network = CharacterNetwork()
    secret = np.array([s for _, s in findings], float)
    # Every fourth of each kind, in a random order, so that both parts have rare secrets too.
    held_out, rng = np.zeros(len(findings), bool), np.random.default_rng(2)
    for kind in (0, 1):
        held_out[rng.permutation(np.flatnonzero(secret == kind))[::4]] = True
    if any(len(set(secret[part])) < 2 for part in (held_out, ~held_out)):
        return network
    x = characters([w for w, _ in findings])
    moved = x.copy()
    moved[:, :CONTEXT] = x[np.random.default_rng(3).permutation(len(x)), :CONTEXT]
    network.train(np.concatenate([x[~held_out], moved[~held_out]]), np.tile(secret[~held_out], 2))
    if not reviewed and (doubtful := (network.scores(moved) >= 0.5) & (secret == 0)).any():
        return learn([f for f, out in zip(findings, doubtful, strict=True) if not out], recall)
    # The threshold must also find secrets in surroundings that the rules don't know.
    raw = network.sums(np.concatenate([x[held_out], moved[held_out]]))
    network.calibrate(raw, np.tile(secret[held_out], 2), np.ones(len(raw)), recall)
    return network


def _with_moved(batches):
    """Adds ``moved``: each window with the surroundings of another one of its batch."""
    for batch in batches:
        texts = batch.column("window").to_pylist()
        others = np.random.default_rng(3).permutation(len(texts))
        moved = pa.array([texts[other][:CONTEXT] + text[CONTEXT:] for other, text in zip(others, texts, strict=True)], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, moved], [*batch.schema.names, "moved"])


def _trained(batches, network: CharacterNetwork, epochs: int):
    """The network's weights, numbered, after training on all findings of a task."""
    if findings := [b for b in batches if b.num_rows]:
        rows = pa.Table.from_batches(findings)
        texts = rows.column("window").to_pylist()
        moved = [around + text[CONTEXT:] for around, text in zip(rows.column("around").to_pylist(), texts, strict=True)]
        x = characters(texts + moved)
        network.train(x, np.tile(rows.column("secret").to_numpy().astype(float), 2), epochs)
        values = np.concatenate([w.ravel() for w in network.weights.values()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["place", "value"])


def _with_sums(batches, network: CharacterNetwork):
    for batch in batches:
        sums = [pa.array(network.sums(characters(batch.column(c).to_pylist()))) for c in ("window", "moved")]
        yield pa.RecordBatch.from_arrays([*batch.columns, *sums], [*batch.schema.names, "window_sum", "moved_sum"])


def _dealt_out(findings: DataFrame, tasks: int) -> DataFrame:
    """A turn's findings by task, in a fixed order. Of ``moved`` only what is ``around`` the text is sent: the window has the text."""
    text = F.greatest(F.length("window") - CONTEXT, F.lit(0))
    sent = findings.select("window", F.left("moved", F.length("moved") - text).alias("around"), "secret", "copy")
    return sent.repartition(tasks, "window", "copy").sortWithinPartitions("window", "copy", "secret").drop("copy")


def _averages(trained: DataFrame) -> DataFrame:
    """The mean of all tasks' values for each place, summed as decimals, so that their order doesn't matter."""
    # A task has one value for each place, so there is nothing to sum before they are sent.
    return trained.repartition("place").groupBy("place").agg(F.avg(F.col("value").cast("decimal(20,10)")).cast("double").alias("value"))


def _in_order(findings: DataFrame, tasks: int) -> DataFrame:
    """(window, secret, place) by task, in the order of ``place``, which is worked out where the windows arrive."""
    sent = findings.select("window", "secret").repartition(tasks, "window")
    return sent.withColumn("place", F.xxhash64("window")).sortWithinPartitions("place", "window", "secret")


def _train_in_turns(findings: DataFrame, n: dict[bool, int], share: int) -> CharacterNetwork:
    """A network trained on all ``findings``, ``n`` of each kind, by tasks that get about ``share`` of them in a turn."""
    network = CharacterNetwork()
    rare = min(n, key=n.get)
    times = max(1, n[not rare] // ((MOST_RARE - 1) * n[rare]))
    total = n[not rare] + times * n[rare]
    turns = min(TURNS, -(-total // share))
    tasks = -(-total // (share * turns))
    copies = findings.withColumn("copy", F.explode(F.sequence(F.lit(1), F.when(F.col("secret") == rare, times).otherwise(1))))
    dealt = copies.withColumn("turn", F.pmod(F.xxhash64("copy", "window"), F.lit(turns)))
    for turn in range(turns):
        # In a fixed order, and averaged as decimals, so that the same findings always give the same network.
        trained = _dealt_out(dealt.where(F.col("turn") == turn), tasks).mapInArrow(
            partial(_trained, network=network, epochs=-(-TURNS // turns)), "place int, value double")
        mean = _averages(trained).collect()
        values, at = np.array([r.value for r in sorted(mean)]), 0
        for name, weights in network.weights.items() if len(values) else ():
            network.weights[name] = values[at:at + weights.size].reshape(weights.shape)
            at += weights.size
    return network


def learn_from_table(findings: DataFrame, share: int = MAX_FINDINGS, recall: float = RECALL, reviewed: bool = True) -> CharacterNetwork:
    """As ``learn``, from all rows of a table (window, secret) of any size; up to ``share`` of them are learnt in one place."""
    findings = stored(findings.withColumn("place", F.xxhash64("window")), "labelled")
    kinds = findings.groupBy("secret").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("place", 0.25).alias("quarter")).collect()
    if sum(k.n for k in kinds) <= share:
        rows = findings.orderBy(F.desc("secret"), "place", "window").collect()
        return learn([(r.window, r.secret) for r in rows], recall, reviewed)
    if len(kinds) < 2 or min(k.n for k in kinds) < 2:
        return CharacterNetwork()
    quarter = {k.secret: k.quarter for k in kinds}
    held_out = F.col("place") <= F.when(F.col("secret"), quarter[True]).otherwise(quarter[False])
    in_order = _in_order(findings, -(-sum(k.n for k in kinds) // (10 * share)))
    findings = stored(in_order.select("window", "secret", held_out.alias("held_out")).mapInArrow(
        _with_moved, "window string, secret boolean, held_out boolean, moved string"), "moved")
    scored = "window string, secret boolean, held_out boolean, moved string, window_sum double, moved_sum double"

    def train() -> CharacterNetwork:
        n = {r.secret: r["count"] for r in findings.where("not held_out").groupBy("secret").count().collect()}
        return _train_in_turns(findings.where("not held_out"), n, share) if len(n) == 2 else CharacterNetwork()

    network = train()
    if not reviewed:
        # Others that look like a secret in other surroundings may be one.
        findings = stored(findings.mapInArrow(partial(_with_sums, network=network), scored).where("secret or moved_sum < 0")
                          .drop("window_sum", "moved_sum"), "certain")
        network = train()
    # Sums are counted in steps of a hundredth, rounded down: however many findings there are, their counts are few.
    held = findings.where("held_out").mapInArrow(partial(_with_sums, network=network), scored)
    steps = (held.select("secret", F.explode(F.array("window_sum", "moved_sum")).alias("sum"))
             .groupBy("secret", F.floor(F.greatest(F.lit(-50), F.least(F.lit(50), "sum")) * 100).alias("step")).count().orderBy("secret", "step").collect())
    if len({s.secret for s in steps}) == 2:
        network.calibrate(np.array([s.step / 100 for s in steps]), np.array([s.secret for s in steps], float),
                          np.array([s["count"] for s in steps], float), recall)
    return network


def _with_model(batches, network: CharacterNetwork):
    for batch in batches:
        rows = batch.to_pylist()
        added = [set() for _ in rows]
        texts = [(i, c["start"], c["end"], w) for i, r in enumerate(rows) for c in r["candidates"] if not c["secret"] for w in c["windows"]]
        for at in range(0, len(texts), 2000):
            some = texts[at:at + 2000]
            for (i, start, end, _), score in zip(some, network.scores(characters([t[3] for t in some])), strict=True):
                if score >= network.threshold:
                    added[i].add((start, end))
        spans = [sorted(r["spans"] + [{"kind": KINDS.index("model"), "start": start, "end": end} for start, end in new],
                        key=lambda s: (s["start"], s["kind"])) for r, new in zip(rows, added, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, batch.schema.field("spans").type)], ["doc_id", "spans"])


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, max_findings: int = MAX_FINDINGS) -> DataFrame:
    """(doc_id, spans) with all findings of each text as (kind, start, end) in code points, by start, then kind.

    ``labelled`` (window, secret) holds reviewed findings to learn from; by
    default the findings of the rules are the secrets, and other candidates are
    not unless they look like them. All of them are learnt from, ``max_findings`` by a task at a time.
    A null or empty text has no spans. Repeated rows are searched each for itself.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _findings, f"doc_id long, spans array<{SPAN}>, candidates array<struct<start:int,end:int,secret:boolean,windows:array<string>>>"),
        "findings")
    reviewed = labelled is not None
    if not reviewed:
        labelled = rows.select(F.explode("candidates").alias("c")).select(F.col("c.windows")[0].alias("window"), "c.secret")
    distinct = labelled.where("window is not null and secret is not null").select("window", "secret").distinct()
    network = learn_from_table(distinct, max_findings, reviewed=reviewed)
    return rows.mapInArrow(partial(_with_model, network=network), f"doc_id long, spans array<{SPAN}>")


def _masked(batch, mask: str):
    out = []
    for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
        pieces, at = [], 0
        for span in spans:
            start, end = span["start"], span["end"]
            # A key does not end within a run of letters and digits.
            while start > at and LETTERS.match(text, start - 1, start + 1):
                start -= 1
            while at < end < len(text) and LETTERS.match(text, end - 1, end + 1):
                end += 1
            if start >= at:
                pieces += [text[at:start], mask]
            at = max(at, end)
        out.append("".join([*pieces, text[at:]]))
    return [out]


def mask_secrets(texts: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``texts`` (with text and spans) with ``masked``: the text with each finding, or run of overlapping ones, replaced.

    What is left of the run of letters and digits that a finding begins or ends in is masked with it.
    """
    return with_computed(texts, "masked string", partial(_masked, mask=mask), drop=("text", "spans"))


def joined_spans(spans: Column) -> Column:
    """Spans as text, kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts and checksum of the rules' findings, and all spans."""
    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    by_rule = F.filter("spans", lambda s: s["kind"] < KINDS.index("model"))
    return find_secrets(documents(spark, folder)).select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(joined_spans(by_rule), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))
