"""Secret scans: fixed patterns, and a character network over what they miss.

Three patterns find the well-known forms. Other candidates are all long tokens
in the text between those findings. A small convolutional network reads each candidate with the characters
around it. It is trained in numpy on labelled findings: the patterns' own
findings and the ordinary long tokens of a bounded sample of texts, and
made-up secrets and look-alikes put into those texts. Its scores are
calibrated on findings kept aside, where the threshold is the highest that still
finds the wanted share of the secrets that no pattern finds.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from navette.llm.common import first_by_hash

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "learned")

BEFORE, INSIDE, AFTER = 24, 40, 8
WIDTH = BEFORE + INSIDE + AFTER
STEP = INSIDE // 2
WINDOWS_AT_ONCE = 1024
KERNEL, FILTERS = 5, 24
Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of the fixed patterns, leftmost and non-overlapping per kind."""
    spans: list[Span] = []
    lower = text.lower()
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Long tokens in what the known spans, ordered by start, leave of a text."""
    found, at = [], 0
    for start, end in [*((start, end) for start, end, _ in known), (len(text), len(text))]:
        if start > at:
            found += [m.span() for m in CANDIDATE.finditer(text, at, start)]
        at = max(at, end)
    return found


def encode(text: str, start: int, end: int) -> np.ndarray:
    """Character codes of overlapping windows over a whole candidate, each with the characters around it.

    ASCII characters keep their code, all others share one, and 0 is padding.
    """
    parts = []
    for at in range(start, max(start + 1, end - STEP), STEP):
        stop = min(end, at + INSIDE)
        parts += (
            text[max(0, at - BEFORE):at].rjust(BEFORE, "\0"),
            text[at:stop].ljust(INSIDE, "\0"),
            text[stop:stop + AFTER].ljust(AFTER, "\0"),
        )
    codes = np.frombuffer("".join(parts).encode("utf-32-le"), dtype="<u4")
    return np.minimum(codes, 127).astype(np.int16).reshape(-1, WIDTH)


@dataclass
class CharacterNetwork:
    """One convolution, its largest response before, in and after a window, and a logistic unit.

    A candidate is as suspicious as its most suspicious window.
    """

    kernel: np.ndarray  # (KERNEL, 128, FILTERS)
    bias: np.ndarray
    output: np.ndarray  # three areas x FILTERS, and a constant
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 1.0

    AREAS = ((0, BEFORE), (BEFORE, BEFORE + INSIDE), (BEFORE + INSIDE, WIDTH))

    def responses(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response per area and filter, and where it is."""
        padded = np.pad(codes, ((0, 0), (KERNEL // 2, KERNEL // 2)))
        total = sum(self.kernel[k][padded[:, k:k + WIDTH]] for k in range(KERNEL)) + self.bias
        where = np.stack([total[:, a:b].argmax(axis=1) + a for a, b in self.AREAS], axis=1)
        return np.take_along_axis(total, where, axis=1), where

    def logits(self, codes: np.ndarray) -> np.ndarray:
        found = []
        for i in range(0, len(codes), WINDOWS_AT_ONCE):
            part = codes[i:i + WINDOWS_AT_ONCE]
            pooled = np.maximum(self.responses(part)[0], 0).reshape(len(part), -1)
            found.append(pooled @ self.output[:-1] + self.output[-1])
        return np.concatenate(found)

    def worst(self, findings: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Of each encoded candidate, the window with the highest logit, and that logit."""
        codes, sizes = np.concatenate(findings), np.array([len(f) for f in findings])
        logits = self.logits(codes)
        best = np.lexsort((logits, np.repeat(np.arange(len(sizes)), sizes)))[np.cumsum(sizes) - 1]
        return codes[best], logits[best]

    def probability(self, findings: list[np.ndarray]) -> np.ndarray:
        """Calibrated probability that each encoded candidate is a secret."""
        slope, shift = self.scale
        return 1 / (1 + np.exp(-np.clip(slope * self.worst(findings)[1] + shift, -30, 30)))


def train(
    findings: list[np.ndarray], labels: np.ndarray, missed: np.ndarray, recall: float = 0.95, epochs: int = 12
) -> CharacterNetwork:
    """Train on four fifths of the findings; calibrate and set the threshold on the rest.

    ``missed`` says which findings the patterns miss: only there does the network
    decide, so the threshold comes from the secrets among them.
    """
    rng = np.random.default_rng(11)
    net = CharacterNetwork(
        rng.normal(0, 0.15, (KERNEL, 128, FILTERS)), np.zeros(FILTERS), np.append(rng.normal(0, 0.2, 3 * FILTERS), 0)
    )
    order = rng.permutation(len(findings))
    aside, rest = order[: len(order) // 5], order[len(order) // 5:]
    params = [net.kernel, net.bias, net.output]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        rng.shuffle(rest)
        for i in range(0, len(rest), 64):
            x, y = net.worst([findings[n] for n in rest[i:i + 64]])[0], labels[rest[i:i + 64]]
            top, where = net.responses(x)
            pooled = np.maximum(top, 0).reshape(len(x), -1)
            error = (1 / (1 + np.exp(-np.clip(pooled @ net.output[:-1] + net.output[-1], -30, 30))) - y) / len(x)
            back = (error[:, None] * net.output[:-1]).reshape(top.shape) * (top > 0)
            kernel = np.zeros_like(net.kernel)
            padded = np.pad(x, ((0, 0), (KERNEL // 2, KERNEL // 2)))
            filters = np.broadcast_to(np.arange(FILTERS), where.shape)
            for k in range(KERNEL):
                seen = np.take_along_axis(padded, (where + k).reshape(len(x), -1), axis=1).reshape(where.shape)
                np.add.at(kernel[k], (seen, filters), back)
            grads = [kernel, back.sum(axis=(0, 1)), np.append(pooled.T @ error, error.sum())]
            step += 1
            for p, g, m, s in zip(params, grads, means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    if not len(aside):
        return net
    logits, truth = net.worst([findings[n] for n in aside])[1], labels[aside]
    slope, shift = 1.0, 0.0
    for _ in range(400):
        miss = 1 / (1 + np.exp(-np.clip(slope * logits + shift, -30, 30))) - truth
        slope -= 0.05 * float(np.mean(miss * logits) + 1e-3 * (slope - 1))
        shift -= 0.05 * float(np.mean(miss))
    net.scale = (slope, shift)
    wanted = aside[(truth == 1) & missed[aside]]
    if len(wanted):
        secrets = np.sort(net.probability([findings[n] for n in wanted]))
        net.threshold = float(secrets[int((1 - recall) * len(secrets))])
    return net


LETTERS = "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = (LETTERS + LETTERS.upper() + "0123456789", LETTERS + LETTERS.upper(), "0123456789abcdef", LETTERS.upper() + "234567",
             LETTERS + LETTERS.upper() + "0123456789+/", LETTERS + LETTERS.upper() + "0123456789_-")
LEADS = ("key ", "key=", "pwd=", "Bearer ", "credential: ", "auth=", "private ", "-p ", "", "", "", "")


def made_up(rng: np.random.Generator, words: list[str], secret: bool) -> tuple[str, str]:
    """A lead and a token: an invented secret, or an invented harmless look-alike."""
    pick = lambda options: options[int(rng.integers(len(options)))]
    number = lambda digits: "".join(str(d) for d in rng.integers(0, 10, digits))
    if secret:
        alphabet = pick(ALPHABETS)
        body = "".join(pick(alphabet) for _ in range(int(rng.integers(16, 49))))
        path = f"com/{pick(words)}/{pick(words)}/{number(18)}/"
        item = "".join(pick("0123456789abcdef") for _ in range(24)) + "/"
        return pick(LEADS), pick(("", "", "sk_", "ghp_", "key-", path, item)) + body
    a, b, c = pick(words), pick(words), pick(words)
    return pick(("", "", "see ", "id ", "/")), pick((
        f"{a}-{b}-{c}-{number(2)}", f"{a}/{b}/{c}{number(1)}", f"{a}_{b}_{number(4)}_{c}", number(18),
        f"20{number(2)}-{number(2)}-{number(2)}/{a}{b}", f"{a}{b}{c}{number(2)}", "=" * 20 + number(1),
        f"{a}-{b}-{c}-{pick(words)}", f"{a}/{b}/{c}/{pick(words)}", f"{a}_{b}_{c}", f"{a}{b}{c}", pick("=-_") * 20,
        f"{a.title()}{b.title()}{c.title()}",
        f"{a.title()}{b.title()}{c.title()}{number(1)}", f"{number(4)}-{number(4)}-{number(4)}-{number(4)}",
        f"com/{a}/{b}/{number(18)}/{c}-{pick(words)}-{pick(words)}/{pick(words)}",
    ))


def labelled_findings(texts: list[str], invented: int = 3000) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Encoded findings from sampled texts, their labels (1: secret), and whether the patterns miss them."""
    rng = np.random.default_rng(5)
    codes, labels, missed = [], [], []
    for text in texts:
        spans = pattern_spans(text)
        codes += [encode(text, start, end) for start, end, _ in spans]
        others = candidates(text, spans)
        codes += [encode(text, start, end) for start, end in others]
        labels += [1] * len(spans) + [0] * len(others)
        missed += [False] * len(spans) + [True] * len(others)
    words = [w for t in texts[:300] for w in re.findall(r"[A-Za-z]{3,12}", t)[:50]] or ["word"]
    for i in range(invented):
        lead, token = made_up(rng, words, i % 2 == 0)
        text = texts[int(rng.integers(len(texts)))] if texts else ""
        at = text.find(" ", int(rng.integers(len(text) + 1))) + 1
        text = text[max(0, at - 40):at] + lead + token + " " + text[at:at + 20]
        start = min(at, 40) + len(lead)
        # What a scan would score of the token's end, so nothing that the patterns find themselves.
        for a, b in candidates(text, pattern_spans(text)):
            if a < start + len(token) <= b:
                codes.append(encode(text, a, b))
                labels.append(1 - i % 2)
                missed.append(True)
    return codes, np.array(labels, dtype=float), np.array(missed, dtype=bool)


def learn(docs: DataFrame, sample: int = 3000) -> CharacterNetwork:
    """Train on findings in at most ``sample`` whole texts."""
    picked = first_by_hash(docs.select("doc_id"), "doc_id", sample).withColumnRenamed("doc_id", "_id")
    rows = docs.join(picked.hint("broadcast"), docs.doc_id == picked._id).select("text")
    return train(*labelled_findings(sorted(r.text for r in rows.limit(sample).collect() if r.text)))


def find_secrets(text: str, net: CharacterNetwork) -> list[Span]:
    """All spans of a text, ordered by start and kind."""
    spans = pattern_spans(text)
    others = candidates(text, spans)
    if others:
        likely = net.probability([encode(text, *span) for span in others]) >= net.threshold
        spans += [(*span, "learned") for span, hit in zip(others, likely) if hit]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(docs: DataFrame, net: CharacterNetwork) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) per row; a null text counts as empty.

    ``spans`` lists every span as kind:start:end in code points; the hash is
    that of the list of the fixed patterns' spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(t.as_py() or "", net) for t in batch.column("text")]
            base = [[s for s in spans if s[2] != "learned"] for spans in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    *(pa.array([sum(s[2] == kind for s in x) for x in base], pa.int64()) for kind in KINDS[:3]),
                    pa.array([hashlib.sha256(listed(x).encode()).hexdigest() for x in base], pa.string()),
                    pa.array([listed(x) for x in found], pa.string()),
                ],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {id_type}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    )


def redact(docs: DataFrame, net: CharacterNetwork, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; null texts stay null.

    ``n_chars``, if there, becomes the new length of the changed texts.
    """

    def clean(text: str | None) -> str | None:
        parts, at = [], 0
        for start, end, _ in find_secrets(text, net) if text else ():
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = batch.column("text").to_pylist()
            after = [clean(t) for t in before]
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["text"] = pa.array(after, batch.schema.field("text").type)
            if "n_chars" in columns:
                sizes = [n if a is b else len(a) for a, b, n in zip(after, before, columns["n_chars"].to_pylist())]
                columns["n_chars"] = pa.array(sizes, batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(run, docs.schema)
