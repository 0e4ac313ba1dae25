"""Secret scan: rules find the plain cases, a small network finds the rest.

Rules report three kinds of secrets (``assign``, ``access`` and ``hex``); what
they find always stands.  Every other token that could be a secret, by length
and mix of characters, is a *candidate*.  A character-level convolutional
network in numpy reads it together with the text around it and may add it as
``model``.  It reads long candidates piece by piece, and the piece most like a
secret decides.

The network is trained for each scan.  Secrets are a bounded sample of the
corpus's rule findings, and random keys put into its passages.  In a share of
the findings the naming word before the value is blanked, so that the network
learns what secrets look like and not only what they are called.  Harmless
tokens are names, addresses and numbers made of the words of the same passages.
Candidates that no rule marks are never examples: some of them are secrets.  Scores are calibrated on held-out findings, and the threshold
is even odds, or less where the wanted recall needs it there.  The share of
harmless tokens that pass it is reported as the network's ``false_alarms``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# Long enough to be a key, with a digit and a letter in it.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")


WORD = re.compile(r"(?<=\s)[^\W\d_]{2,15}(?=[\s.,;:!?])")
# Read along with the corpus's own passages, so that there is always one.
PASSAGE = "You can read more about this on the page of the project, or write to the people who keep the list of open questions."
SYLLABLE = tuple(s.split("|") for s in (
    "|b|br|c|ch|d|f|g|gr|h|j|k|l|m|n|p|pr|pl|qu|r|s|sh|st|t|th|tr|v|w|y|z", "a|e|i|o|u|ea|ee|io|ou|ai|y", "|||n|r|s|t|l|m|d|ck|ct|nd|ng|nt|st|x"))
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = (DIGITS + "abcdef", DIGITS + UPPER, DIGITS + LOWER, DIGITS + LOWER + UPPER, DIGITS + LOWER + UPPER + "+/", DIGITS + LOWER + UPPER + "_-")


@dataclass(frozen=True)
class ScanSettings:
    """``sample`` bounds the rule findings and the passages that training sees; ``made`` is the number of
    random keys, and of harmless tokens, that are put into the passages."""

    sample: int = 4_000
    made: int = 6_000
    before: int = 24
    inside: int = 40
    step: int = 8
    after: int = 8
    filters: int = 24
    width: int = 5
    epochs: int = 12
    recall: float = 0.95
    seed: int = 11


def rule_findings(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every rule finding, in order; kinds count as in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def other_candidates(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Spans of candidates that overlap no rule finding."""
    spans = [m.span() for m in CANDIDATE.finditer(text)]
    return [(a, b) for a, b in spans if not any(a < end and start < b for start, _, end in found)]


def window(text: str, start: int, end: int, settings: ScanSettings, blank: bool = False) -> np.ndarray:
    """Character codes of a token and its surroundings, in fixed places; 0 where there is no text."""
    s = settings
    codes = np.zeros(s.before + s.inside + s.after, np.uint8)
    read = lambda part: [c if c < 127 else 127 for c in map(ord, part)]
    before = read(text[max(0, start - s.before) : start])
    if before and not blank:
        codes[s.before - len(before) : s.before] = before
    inside = read(text[start : min(end, start + s.inside)])
    codes[s.before : s.before + len(inside)] = inside
    after = read(text[end : end + s.after])
    codes[s.before + s.inside : s.before + s.inside + len(after)] = after
    return codes


def windows(text: str, start: int, end: int, settings: ScanSettings) -> Iterator[np.ndarray]:
    """Windows over the whole of a token, however long it is; the last one ends with it."""
    last = max(start, end - settings.inside)
    return (window(text, a, min(end, a + settings.inside), settings) for a in chain(range(start, last, settings.step), [last]))


class CharacterNetwork:
    """Embedding, one convolution, maximum over places, logistic output."""

    def __init__(self, settings: ScanSettings, embedding: int = 12):
        s, rng = settings, np.random.default_rng(settings.seed)
        self.settings, self.threshold, self.scale, self.false_alarms = s, np.inf, (1.0, 0.0), 0.0
        self.weights = [
            rng.normal(0, 0.3, (128, embedding)),
            rng.normal(0, (s.width * embedding) ** -0.5, (s.width * embedding, s.filters)),
            np.zeros(s.filters),
            rng.normal(0, 0.2, s.filters),
            np.zeros(1),
        ]

    def _forward(self, codes: np.ndarray):
        table, kernel, bias, out, shift = self.weights
        places = codes.shape[1] - self.settings.width + 1
        rows = codes[:, np.arange(places)[:, None] + np.arange(self.settings.width)]
        patches = table[rows].reshape(len(codes), places, -1)
        response = patches @ kernel + bias
        top = response.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(response, top[:, None], 1)[:, 0], 0)
        return rows, patches, top, pooled, pooled @ out + shift[0]

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([self._forward(codes[i : i + 512])[-1] for i in range(0, len(codes), 512)] or [np.zeros(0)])

    def fit(self, codes: np.ndarray, secret: np.ndarray) -> None:
        """Train on three quarters of the findings; calibrate and set the threshold on the rest."""
        s, rng = self.settings, np.random.default_rng(self.settings.seed)
        order = rng.permutation(len(codes))
        held, used = order[: len(order) // 4], order[len(order) // 4 :]
        state = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        step = 0
        for _ in range(s.epochs):
            for batch in np.array_split(rng.permutation(used), max(1, len(used) // 64)):
                step += 1
                for w, g, (m, v) in zip(self.weights, self._gradients(codes[batch], secret[batch]), state):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self._calibrate(self.logits(codes[held]), secret[held])

    def _gradients(self, codes: np.ndarray, secret: np.ndarray) -> list[np.ndarray]:
        table, kernel, _, out, _ = self.weights
        rows, patches, top, pooled, logit = self._forward(codes)
        error = (1 / (1 + np.exp(-logit)) - secret) / len(codes)
        through = error[:, None] * out * (pooled > 0)
        each = np.arange(len(codes))[:, None]
        chosen = patches[each, top]  # the patch that each filter responded to
        to_kernel = np.einsum("nfk,nf->kf", chosen, through)
        to_table = np.zeros_like(table)
        np.add.at(to_table, rows[each, top], (through[..., None] * kernel.T).reshape(*top.shape, self.settings.width, -1))
        return [to_table, to_kernel, through.sum(axis=0), pooled.T @ error, np.array([error.sum()])]

    def _calibrate(self, logit: np.ndarray, secret: np.ndarray) -> None:
        """Platt scaling by gradient steps, then the threshold on the probability."""
        a, b = 1.0, 0.0
        for _ in range(500):
            error = 1 / (1 + np.exp(-(a * logit + b))) - secret
            a, b = a - 0.05 * np.mean(error * logit), b - 0.05 * np.mean(error)
        self.scale = (a, b)
        p = self.probabilities(logit)
        if secret.any():
            self.threshold = min(0.5, float(np.quantile(p[secret], 1 - self.settings.recall, method="lower")))
        if not secret.all():
            self.false_alarms = float(np.mean(p[~secret] >= self.threshold))

    def probabilities(self, logit: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale[0] * logit + self.scale[1])))

    def is_secret(self, codes: np.ndarray) -> np.ndarray:
        return self.probabilities(self.logits(codes)) >= self.threshold

    def secrets(self, spans: Iterable[tuple[str, int, int]], block: int = 4_096) -> list[int]:
        """Which of ``spans`` (text, start, end), counted from 0, hold a window like a secret; ``block`` windows are read at once."""
        pieces = ((k, w) for k, span in enumerate(spans) for w in windows(*span, self.settings))
        found = set()
        while part := list(islice(pieces, block)):
            found.update(np.array([k for k, _ in part])[self.is_secret(np.stack([w for _, w in part]))].tolist())
        return sorted(found)


def random_key(rng: np.random.Generator) -> str:
    """16 to 64 random characters of an alphabet that keys use."""
    return "".join(rng.choice(list(ALPHABETS[rng.integers(len(ALPHABETS))]), rng.integers(16, 65)))


def spoken_word(rng: np.random.Generator) -> str:
    """One to three syllables, so that small texts teach more than their own words."""
    return "".join(str(rng.choice(part)) for _ in range(rng.integers(1, 4)) for part in SYLLABLE)


def _number(rng: np.random.Generator, longest: int = 13) -> str:
    return "".join(rng.choice(list(DIGITS), rng.integers(1, longest)))


def harmless_token(words: list[str], rng: np.random.Generator) -> str:
    """An identifier that gives nothing away, as long as a key.

    These are times, random ids in their usual notation, product numbers, and names of files, pages and classes made of ``words`` and
    others like them, with numbers anywhere between them."""
    shape = rng.integers(8)
    if shape == 0:  # numbers, such as a date and time
        return "-".join(_number(rng, 5) for _ in range(rng.integers(4, 8))) + "T" + _number(rng)
    if shape == 1:  # a random id in groups of 8, 4, 4, 4 and 12
        found = "-".join("".join(rng.choice(list(ALPHABETS[0]), n)) for n in (8, 4, 4, 4, 12))
        return found.upper() if rng.random() < 0.2 else found
    if shape == 2:  # a product number: short groups of capitals or digits
        group = lambda: _number(rng, 9) if rng.random() < 0.6 else "".join(rng.choice(list(UPPER), rng.integers(1, 5)))
        return "-_/"[rng.integers(3)].join(["".join(group() for _ in range(rng.integers(1, 3))) for _ in range(rng.integers(3, 7))])
    chosen = [words[rng.integers(len(words))] if rng.random() < 0.5 else spoken_word(rng) for _ in range(rng.integers(2, 9))]
    for _ in range(rng.integers(1, 4)):
        chosen.insert(rng.integers(len(chosen) + 1), _number(rng))
    if rng.random() < 0.3:
        chosen = [w.upper() if rng.random() < 0.5 else w.capitalize() for w in chosen]
    if shape == 3:
        return "".join(w.capitalize() for w in chosen)
    joined = "-_//"[shape - 4].join(chosen)
    return "//" + joined if shape == 7 else joined


def made_examples(passages: list[str], settings: ScanSettings) -> tuple[np.ndarray, np.ndarray]:
    """Windows of random keys and of harmless tokens within ``passages``, and which are keys."""
    rng = np.random.default_rng(settings.seed)
    known = [(p, words) for p in [PASSAGE, *passages] if (words := WORD.findall(p))]
    codes = []
    for i in range(2 * settings.made):
        passage, words = known[i // 2 % len(known)]
        token = harmless_token(words, rng) if i % 2 else random_key(rng)
        at = passage.index(" ", len(passage) // 3) + 1 if " " in passage[len(passage) // 3 :] else 0
        if i % 8 == 0:  # a key at the end of an address
            token = harmless_token(words, rng) + "/="[i // 8 % 2] + token
        pieces = list(windows(passage[:at] + token + " " + passage[at:], at, at + len(token), settings))
        codes.append(pieces[rng.integers(len(pieces)) if i % 2 else -1])
    return np.stack(codes), np.arange(2 * settings.made) % 2 == 0


def train(texts: DataFrame, settings: ScanSettings = ScanSettings()) -> CharacterNetwork:
    """A network for the findings of ``texts`` (one string column).

    The sample is the findings and passages with the smallest hashes, so it does not depend on how rows lie in partitions."""

    def findings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.iloc[:, 0]:
                for start, kind, end in rule_findings(text):
                    value = ASSIGN.match(text, start).start(2) if kind == 0 else start
                    blank = (value + end) % 2 == 0
                    rows.append(window(text, value, end, settings, blank).tobytes())
            yield pd.DataFrame({"found": rows})

    def first(table: DataFrame) -> list:
        return [r[0] for r in table.distinct().orderBy(F.xxhash64("found"), "found").limit(settings.sample).collect()]

    secrets = first(texts.mapInPandas(findings, "found binary"))
    text = f"`{texts.columns[0]}`"
    passages = first(texts.select(F.expr(f"substring({text}, length({text}) div 2, 120)").alias("found")))
    codes, secret = made_examples([p for p in passages if not rule_findings(p) and not CANDIDATE.search(p)], settings)
    network = CharacterNetwork(settings)
    network.fit(
        np.concatenate([codes, *(np.frombuffer(c, np.uint8)[None] for c in secrets)]),
        np.concatenate([secret, np.ones(len(secrets), bool)]),
    )
    return network


def scan(
    docs: DataFrame, network: CharacterNetwork | None, text_column: str = "text", findings_column: str = "findings"
) -> DataFrame:
    """``docs`` with ``findings``: an array of (kind, start, end) in order of start, then kind.

    Places count characters; the end is exclusive.  Null and empty texts have no
    findings.  Without a network only the rules apply.  A column named
    ``findings_column`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        for batch in batches:
            found = [rule_findings(text) for text in batch]
            if model:
                more = [(i, a, b) for i, text in enumerate(batch) for a, b in other_candidates(text, found[i])]
                for k in model.secrets((batch.iloc[i], a, b) for i, a, b in more):
                    i, a, b = more[k]
                    found[i].append((a, 3, b))
            yield pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans)] for spans in found])

    return docs.withColumn(findings_column, find(F.coalesce(F.col(f"`{text_column}`"), F.lit(""))))


def redact(docs: DataFrame, text_column: str = "text", findings_column: str = "findings", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every finding in the text replaced by ``mask``; overlapping findings become one."""
    pieces = (
        # (text so far, where the last finding ended), one finding after the other
        f"aggregate(`{findings_column}`, named_struct('done', '', 'at', 0), (s, f) -> named_struct("
        f"'done', if(f.start < s.at, s.done, concat(s.done, substring(`{text_column}`, s.at + 1, f.start - s.at), '{mask}')), "
        f"'at', greatest(s.at, f.end)), s -> concat(s.done, substring(`{text_column}`, s.at + 1)))"
    )
    return docs.withColumn(text_column, F.expr(f"if(size(`{findings_column}`) > 0, {pieces}, `{text_column}`)"))
