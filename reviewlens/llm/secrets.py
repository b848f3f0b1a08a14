"""Find credentials in texts: fixed patterns, and a small network for the rest.

The patterns know how credentials are usually written.  A convolutional
network over characters judges every other long token from its characters and
its surroundings; it is trained on what the patterns find and what they leave.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.batches import add_columns
from reviewlens.llm.words import text_slices
from reviewlens.session import shared_dir

KINDS = ("assign", "access", "hex", "learned")
#: A value given to a name like ``password``; the value is the last group.
ASSIGN = re.compile(r"""(?=[pstaPSTA])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Tokens that the network judges, unless they are plain words or numbers; shorter ones need a digit.
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
LONG = 16
_PLAIN = re.compile("[A-Za-z]?[a-z]+|[A-Z]+|[0-9]+")

#: Tokens that are learned from at once.  More are dealt out to tasks, whose networks are averaged after each round.
SHARE = 6000
ROUNDS = 3
#: All ordinary tokens together weigh at most this many times what all findings do.
ORDINARY = 3
#: Of the findings kept aside, the threshold must still catch this share.
RECALL = 0.95
#: Of ordinary tokens kept aside, the network may mark this share; otherwise it judges none of their length.
FALSE_FINDINGS = 0.005

CONTEXT, PIECE = 16, 64
_MIXED = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
_LENGTH = CONTEXT + PIECE + CONTEXT

SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of what the patterns find, in order of start, then kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _candidates(text: str) -> Iterator[re.Match]:
    for m in TOKEN.finditer(text):
        if not _PLAIN.fullmatch(m[0]) and (m.end() - m.start() >= LONG or re.search("[0-9]", m[0])):
            yield m


def _covered(spans: list[tuple[int, int, int]], start: int, end: int) -> bool:
    return any(a <= start and end <= b for a, _, b in spans)


def _pieces(text: str, start: int, end: int) -> list[str]:
    """The token in windows of fixed length with the text around it; a long one takes several."""
    out = []
    for at in range(start, end, PIECE):
        to = min(end, at + PIECE)
        before, after = text[max(0, at - CONTEXT) : at], text[to : to + CONTEXT]
        out.append(before.rjust(CONTEXT, "\0") + text[at:to].ljust(PIECE, "\0") + after.ljust(CONTEXT, "\0"))
    return out


def _codes(windows: list[str]) -> np.ndarray:
    """Character codes: ASCII as it is, everything else one code."""
    raw = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32).reshape(-1, _LENGTH)
    return np.where(raw < 128, raw, 127).astype(np.int16)


@dataclass
class SecretModel:
    """One convolution over embedded characters, the largest and mean response, a logistic unit."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    #: Least scores of findings: of tokens under ``LONG`` characters, and of all others.  2 lets nothing through.
    thresholds: tuple[float, float] = (2.0, 2.0)

    WIDTH = 5

    @classmethod
    def start(cls, seed: int, size: int = 8, filters: int = 24) -> SecretModel:
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(0, 0.5, (128, size)),
            rng.normal(0, (1 / (cls.WIDTH * size)) ** 0.5, (cls.WIDTH * size, filters)),
            np.zeros(filters),
            np.zeros(2 * filters + 1),
        )

    def _forward(self, codes: np.ndarray) -> tuple:
        letters = self.embedding[codes]
        windows = np.lib.stride_tricks.sliding_window_view(letters, self.WIDTH, axis=1)
        windows = windows.transpose(0, 1, 3, 2).reshape(len(codes), -1, self.WIDTH * letters.shape[2])
        hidden = np.maximum(windows @ self.filters + self.bias, 0)
        top = hidden.argmax(1)
        pooled = np.concatenate([np.take_along_axis(hidden, top[:, None], 1)[:, 0], hidden.mean(1), np.ones((len(codes), 1))], 1)
        return pooled @ self.out, pooled, hidden, top, windows

    def score(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated chance that each window shows a credential."""
        logits = [self._forward(codes[i : i + 512])[0] for i in range(0, len(codes), 512)]
        return self._chance(np.concatenate(logits)) if logits else np.zeros(0)

    def _chance(self, raw: np.ndarray) -> np.ndarray:
        a, b = self.scale
        return 1 / (1 + np.exp(-np.clip(a * raw + b, -30, 30)))

    def _learn(self, codes: np.ndarray, y: np.ndarray, weight: np.ndarray, moments: list, step: int) -> None:
        logit, pooled, hidden, top, windows = self._forward(codes)
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) * weight / len(y)
        n = hidden.shape[2]
        back = np.repeat((error[:, None] * self.out[n : 2 * n] / hidden.shape[1])[:, None], hidden.shape[1], 1)
        rows, columns = np.arange(len(y))[:, None], np.arange(n)
        back[rows, top, columns] += error[:, None] * self.out[:n]
        back *= hidden > 0
        letters = (back @ self.filters.T).reshape(len(y), hidden.shape[1], self.WIDTH, -1)
        embedding = np.zeros_like(self.embedding)
        for k in range(self.WIDTH):
            np.add.at(embedding, codes[:, k : k + hidden.shape[1]], letters[:, :, k])
        slopes = [embedding, np.einsum("npi,npf->if", windows, back, optimize=True), back.sum((0, 1)), pooled.T @ error]
        for value, slope, moment in zip((self.embedding, self.filters, self.bias, self.out), slopes, moments):
            moment[0] = 0.9 * moment[0] + 0.1 * slope
            moment[1] = 0.99 * moment[1] + 0.01 * slope**2
            value -= 0.01 * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)

    def values(self) -> np.ndarray:
        """All numbers that learning changes, in one row."""
        return np.concatenate([v.ravel() for v in (self.embedding, self.filters, self.bias, self.out)])

    def with_values(self, values: np.ndarray) -> SecretModel:
        """A network of the same form with other numbers."""
        old = (self.embedding, self.filters, self.bias, self.out)
        parts = np.split(np.array(values, np.float64), np.cumsum([v.size for v in old])[:-1])
        return SecretModel(*(part.reshape(v.shape) for part, v in zip(parts, old)))

    def trained(self, codes: np.ndarray, y: np.ndarray, rng: np.random.Generator, steps: int, ordinary: float = 1.0) -> SecretModel:
        """This network after one more round over the given windows; ordinary ones weigh ``ordinary``."""
        model = self.with_values(self.values())
        learn, target, weight = _varied(codes, y, rng, ordinary)
        moments, step = [[0.0, 0.0] for _ in range(4)], 0
        parts = max(1, len(target) // 128)
        for _ in range(max(2, -(-steps // parts))):
            for part in np.array_split(rng.permutation(len(target)), parts):
                step += 1
                model._learn(learn[part], target[part], weight[part], moments, step)
        return model

    def tally(self, codes: np.ndarray, y: np.ndarray, rng: np.random.Generator, ordinary: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """How much weight has which output: rows of (long token, finding, output in thousandths), and their weights."""
        test, target, weight = _varied(codes, y, rng, ordinary)
        raw = np.concatenate([self._forward(test[i : i + 512])[0] for i in range(0, len(test), 512)])
        long = (test[:, CONTEXT : CONTEXT + PIECE] > 0).sum(1) >= LONG
        cells, cell = np.unique(np.column_stack([long, target > 0, np.floor(raw * 1000)]).astype(np.int64), axis=0, return_inverse=True)
        return cells, np.bincount(cell.ravel(), weight)

    def settle(self, cells: np.ndarray, weight: np.ndarray, recall: float = RECALL, false_findings: float = FALSE_FINDINGS) -> None:
        """Calibrate and set the thresholds on a tally of tokens kept aside.

        Each threshold is the highest that still catches the wanted share of
        findings.  Where it would mark too many ordinary tokens as well, the
        network stays silent.
        """
        long, finding, raw = cells[:, 0], cells[:, 1] > 0, cells[:, 2] / 1000
        self.scale = _calibrate(raw, finding.astype(np.float64), weight)
        scores = self._chance(raw)
        for i in range(2):
            found, rest = np.flatnonzero((long == i) & finding), (long == i) & ~finding
            if len(found):
                found = found[np.argsort(scores[found])]
                below = np.cumsum(weight[found])
                least = float(scores[found[np.searchsorted(below, np.floor((1 - recall) * below[-1]), side="right")]]) - 1e-9
                if rest.any() and weight[rest & (scores >= least)].sum() <= false_findings * weight[rest].sum():
                    self.thresholds = (*self.thresholds[:i], least, *self.thresholds[i + 1 :])

    @classmethod
    def fit(cls, windows: list[str], y: np.ndarray, recall: float = RECALL, false_findings: float = FALSE_FINDINGS, steps: int = 600, seed: int = 7) -> SecretModel:
        """Train on three quarters of windows at hand; calibrate and set the thresholds on the rest."""
        model = cls.start(seed)
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(y))
        codes, y = _codes([windows[i] for i in order]), y[order].astype(np.float64)
        aside = np.arange(len(y)) % 4 == 0
        if not (0 < y[aside].sum() < aside.sum() and 0 < y[~aside].sum() < (~aside).sum()):
            return model  # nothing to tell apart
        model = model.trained(codes[~aside], y[~aside], rng, steps)
        model.settle(*model.tally(codes[aside], y[aside], rng), recall, false_findings)
        return model


def _varied(codes: np.ndarray, y: np.ndarray, rng: np.random.Generator, ordinary: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add findings with a redrawn value and ordinary tokens, each amid the text of either kind.

    Values take other alphabets and lengths, so the network learns what a
    random value looks like, not the one shape and name that patterns know.
    Ordinary tokens are words, names of files and numbers made of the words
    around, in all letter cases.  Given ordinary tokens weigh ``ordinary``, all
    others 1.
    """
    found, rest = codes[y > 0], codes[y == 0]
    weight = np.where(y > 0, 1.0, ordinary)
    if not len(found) or not len(rest):
        return codes, y, weight
    place = np.arange(_LENGTH) - CONTEXT
    more, labels = [], []
    words = re.findall("[A-Za-z]{2,}", "".join(map(chr, rest[:2000].ravel()))) or ["word"]
    for alphabet in ("0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", _MIXED, _MIXED + "_-"):
        for around in (found, rest[rng.integers(0, len(rest), len(found))]):
            low, high = np.where(rng.random((2, len(found))) < 0.4, [[8], [LONG]], [[LONG], [PIECE + 1]])
            length = rng.integers(np.minimum(low, high - 1), high)[:, None]
            value = rng.choice(np.frombuffer(alphabet.encode(), np.uint8), found.shape)
            plain = np.zeros(found.shape, np.uint8)
            for row in plain:
                token = _ordinary_token(words, rng)
                row[CONTEXT : CONTEXT + len(token)] = np.frombuffer(token.encode(), np.uint8)
            for middle, label in ((np.where(place < length, value, 0), 1.0), (plain, 0.0)):
                more.append(np.where((place >= 0) & (place < PIECE), middle, around).astype(codes.dtype))
                labels.append(np.full(len(found), label))
    return np.concatenate([codes, *more]), np.concatenate([y, *labels]), np.concatenate([weight, *(np.ones(len(l)) for l in labels)])


def _ordinary_token(words: list[str], rng: np.random.Generator) -> str:
    """Some words, a number, or both, written together as names and long words are."""
    if rng.random() < 0.15:
        return "".join(rng.choice(list("0123456789"), rng.integers(8, 20)))
    case = (str.lower, str.upper, str.title)[rng.integers(3)]
    parts = [case(words[i]) for i in rng.integers(0, len(words), rng.integers(1, 7))]
    if rng.random() < 0.5:
        parts.insert(rng.integers(1, len(parts) + 1), str(rng.integers(0, 10 ** rng.integers(1, 9))))
    return ("", "", "-", "_", "/")[rng.integers(5)].join(parts)[:PIECE]


def _calibrate(raw: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw outputs into chances, fitted by Newton steps.

    Targets stay a little inside 0 and 1, as Platt proposed, so that perfectly
    separated outputs have a finite answer.
    """
    size = float(np.abs(raw).max()) or 1.0
    x, w = np.column_stack([raw / size, np.ones(len(raw))]), np.zeros(2)
    found, rest = (weight * y).sum(), (weight * (1 - y)).sum()
    target = np.where(y > 0, (found + 1) / (found + 2), 1 / (rest + 2))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-3, x.T @ (weight * (p - target)) + 1e-3 * w)
        w = w - slope * min(1.0, 4 / max(float(np.abs(slope).max()), 1e-9))
    return float(w[0]) / size, float(w[1])


def fit_secret_model(docs: DataFrame, text_col: str = "text", share: int = SHARE, steps: int = 600, seed: int = 7) -> SecretModel:
    """Train the network on the tokens of all texts, labelled by whether a pattern finds them.

    Every different token counts: a quarter sets the thresholds and the others
    are learned from.  More than ``share`` tokens are dealt into shares of about
    that size; each round, a task per share trains the network further and the
    results are averaged.  Without findings the network stays silent.
    """
    shared_dir(docs.sparkSession)

    def run(batches):
        for batch in batches:
            rows = ([], [])
            for _, texts in text_slices(batch.column(0)):
                for text in texts.to_pylist():
                    spans = known_secrets(text)
                    for m in _candidates(text):
                        # Of a long token, the window that shows the finding.
                        at = next((max(a, m.start()) - m.start() for a, _, b in spans if a < m.end() and m.start() < b), None)
                        rows[0].append(int(at is not None))
                        rows[1].append(_pieces(text, *m.span())[(at or 0) // PIECE])
            yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int32()), pa.array(rows[1], pa.string())], names=["label", "window"])

    tokens = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "label int, window string").distinct()
    # Written once, because every round reads the tokens again.
    tokens = tokens.select("label", F.xxhash64("window").alias("pick"), "window").withColumn("aside", F.pmod("pick", F.lit(4)) == 0).checkpoint()
    n = {(r.label, r.aside): r["count"] for r in tokens.groupBy("label", "aside").count().collect()}
    if sum(n.values()) <= share:
        rows = sorted(tokens.select("label", "pick", "window").collect())
        return SecretModel.fit([r.window for r in rows], np.array([r.label for r in rows]), steps=steps, seed=seed)
    model = SecretModel.start(seed)
    if len(n) < 4:
        return model  # nothing to tell apart
    ordinary = min(1.0, ORDINARY * (n[1, True] + n[1, False]) / (n[0, True] + n[0, False]))

    def dealt(aside: bool) -> DataFrame:
        shares = -(-(n[0, aside] + n[1, aside]) // share)
        return tokens.where(F.col("aside") == aside).repartition(shares, "pick").sortWithinPartitions("pick", "window", "label").select("label", "window")

    def on_each_share(work):
        def run(batches):
            got = [b for b in batches if b.num_rows]
            if got:
                rows = pa.Table.from_batches(got)
                y = rows["label"].to_numpy().astype(np.float64)
                yield work(_codes(rows["window"].to_pylist()), y)

        return run

    for number in range(ROUNDS):

        def learn(codes, y, model=model, number=number):
            values = model.trained(codes, y, np.random.default_rng([seed, number, len(y)]), steps // ROUNDS, ordinary).values()
            return pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values * len(y)), pa.array(np.full(len(values), len(y)))], names=["at", "value", "n"])

        # Decimals add up to the same sum in any order.
        sums = dealt(False).mapInArrow(on_each_share(learn), "at long, value double, n long").groupBy("at").agg(F.sum(F.col("value").cast("decimal(28,12)")).cast("double") / F.sum("n"))
        model = model.with_values(np.array([value for _, value in sorted(sums.collect())]))

    def tally(codes, y):
        cells, weight = model.tally(codes, y, np.random.default_rng([seed, len(y)]), ordinary)
        return pa.RecordBatch.from_arrays([*map(pa.array, cells.T.copy()), pa.array(weight)], names=["long", "finding", "output", "weight"])

    cells = dealt(True).mapInArrow(on_each_share(tally), "long long, finding long, output long, weight double")
    cells = sorted(cells.groupBy("long", "finding", "output").agg(F.sum(F.col("weight").cast("decimal(28,12)")).cast("double")).collect())
    model.settle(np.array([c[:3] for c in cells]), np.array([c[3] for c in cells]))
    return model


def find_secrets(docs: DataFrame, model: SecretModel, text_col: str = "text") -> DataFrame:
    """Add ``secrets``: kind, start and end of every credential, in order of start, then kind.

    Positions count code points and ``end`` is exclusive.  Whatever the
    patterns find is kept; the network adds tokens of kind ``learned`` that no
    pattern covers whole.  A null or empty text has no secrets.  An existing
    ``secrets`` column is replaced.
    """

    def prepare():
        def work(batch: pa.RecordBatch) -> list:
            found: list[list[tuple[int, int, int]]] = []
            for _, texts in text_slices(batch.column(text_col)):
                owners, windows = [], []
                for text in texts.to_pylist():
                    spans = known_secrets(text)
                    for m in _candidates(text) if min(model.thresholds) <= 1 else ():
                        if not _covered(spans, *m.span()):
                            pieces = _pieces(text, *m.span())
                            owners += [(len(found), *m.span())] * len(pieces)
                            windows += pieces
                    found.append(spans)
                if windows:
                    scores = model.score(_codes(windows))
                    for row, start, end in sorted({o for o, s in zip(owners, scores) if s >= model.thresholds[o[2] - o[1] >= LONG]}):
                        found[row] = sorted([*found[row], (start, 3, end)])
            return [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in found], _ARROW_SPANS)]

        return work

    return add_columns(docs, text_col, T.StructType([T.StructField("secrets", SPANS)]), prepare)


_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace every stretch of ``secrets`` in the text by ``mark``; other texts stay as they are."""

    def prepare():
        def work(batch: pa.RecordBatch) -> list:
            texts = batch.column(text_col).to_pylist()
            for i, spans in enumerate(batch.column("secrets").to_pylist()):
                parts, at = [], 0
                for span in spans or ():
                    if span["start"] >= at:
                        parts += [texts[i][at : span["start"]], mark]
                    at = max(at, span["end"])
                if parts:
                    texts[i] = "".join([*parts, texts[i][at:]])
            return [pa.array(texts, pa.string())]

        return work

    return add_columns(docs, text_col, T.StructType([T.StructField(text_col, T.StringType())]), prepare)
