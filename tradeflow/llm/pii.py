"""Personal data in texts: e-mail and IP addresses, payment card and phone numbers.

Fixed patterns with checks (digit counts, Luhn sum) find the regular forms. A
semi-Markov conditional random field adds forms that the patterns miss, such as a phone
number without its plus sign or a card number with a typing error. It scores whole
candidate spans by their shape, and dynamic programming over spans of bounded length
chooses boundaries and kinds together. It trains on the spans the patterns find in a
bounded sample, each also in the distorted forms in which people write them.

Only places around digits and ``@`` can hold such data, so the rest of a text is
passed over quickly.

Defined cases: a null text counts as empty and holds nothing; very long texts are
searched whole. Positions are code points, the end is exclusive.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import table, whole_text

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]
SIGNAL = re.compile(r"[0-9@]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.DOTALL)
#: The longest candidate span, in tokens (runs of digits, letters or blanks, or single signs).
LONGEST = 16
#: At most so many places with digits or ``@`` train the model.
TRAINING_PLACES = 2_000


def luhn(digits: str) -> bool:
    """Whether the check sum of a card number holds."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each ``@`` so that long runs of letters cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def regular_spans(text: str) -> list[Span]:
    """What the patterns find and their checks confirm, by start, then by kind."""
    if not SIGNAL.search(text):
        return []
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    found = [(a, b, "email") for a, b in emails(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in m[0].split("."))]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if 12 <= len(d := digits(m)) <= 19 and luhn(d)]
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring words that hold a digit or ``@``."""
    start = end = -1
    at = SIGNAL.search(text)
    while at:
        a, b = at.span()
        while a > max(end, 0) and not text[a - 1].isspace():
            a -= 1
        while b < len(text) and not text[b].isspace():
            b += 1
        if start >= 0 and a <= end + 1 and "\n" not in text[end:a]:
            end = b
        else:
            if start >= 0:
                yield start, end
            start, end = a, b
        at = SIGNAL.search(text, b)
    if start >= 0:
        yield start, end


def regions_with_spans(text: str, spans: list[Span]) -> Iterator[tuple[int, int, list[Span]]]:
    """Each region with the spans that reach into it; both come in order, so one walk over them is enough."""
    first = 0
    for a, b in regions(text):
        while first < len(spans) and spans[first][1] <= a:
            first += 1
        last = first
        while last < len(spans) and spans[last][0] < b:
            last += 1
        yield a, b, [s for s in spans[first:last] if a < s[1]]


def shape(text: str) -> str:
    """A span with every digit as 9 and every run of letters as a."""
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", text))


def span_features(form: str, cut: bool) -> list[str]:
    """Features of a whole span, from its shape and whether it cuts through a word or number."""
    groups = re.findall(r"9+", form)
    digits = sum(map(len, groups))
    return ["any", f"cut={cut}", f"digits={min(digits, 20)}", f"groups={'-'.join(str(len(g)) for g in groups[:6])}",
            f"signs={''.join(sorted(set(re.sub(r'[9a]', '', form))))[:6]}", f"first={form[0]}", f"last={form[-1]}",
            f"letters={'a' in form}", f"at={form.count('@')}", f"dots={min(form.count('.'), 4)}", f"dots={min(form.count('.'), 4)},digits={digits > 0},letters={'a' in form}"]


class SpanField:
    """A semi-Markov conditional random field over spans of at most ``LONGEST`` tokens; other tokens score 0."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(KINDS)))
        self.known: dict[tuple[str, bool], np.ndarray] = {}

    def candidates(self, text: str) -> tuple[list[int], list[tuple[int, int, str, bool]]]:
        """Token bounds, and each span that may hold data, as token numbers, shape and cut."""
        bounds = [0, *(m.end() for m in TOKEN.finditer(text))]
        word = lambda i: 0 <= i < len(text) and text[i].isalnum()
        spans = []
        for i in range(len(bounds) - 1):
            if text[bounds[i]].isspace():
                continue
            for j in range(i + 1, min(i + LONGEST, len(bounds) - 1) + 1):
                if text[bounds[j] - 1].isspace():
                    continue
                a, b = bounds[i], bounds[j]
                part = text[a:b]
                if SIGNAL.search(part):
                    cut = word(a - 1) and word(a) or word(b) and word(b - 1)
                    spans.append((i, j, shape(part), bool(cut)))
        return bounds, spans

    def scores(self, form: str, cut: bool) -> np.ndarray:
        if (form, cut) not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[form, cut] = sum((self.weights[f] for f in span_features(form, cut) if f in self.weights), np.zeros(len(KINDS)))
        return self.known[form, cut]

    def learn(self, text: str, truth: set[Span], rate: float, decay: float = 1e-3) -> None:
        """One gradient step on the log likelihood of the true spans, by the forward and backward sums."""
        bounds, spans = self.candidates(text)
        n = len(bounds) - 1
        scored = [(i, j, f, c, self.scores(f, c)) for i, j, f, c in spans]
        ending, starting = defaultdict(list), defaultdict(list)
        for s in scored:
            ending[s[1]].append(s)
            starting[s[0]].append(s)
        total = lambda values: (m := max(values)) + math.log(sum(math.exp(v - m) for v in values))
        ahead, back = [0.0] * (n + 1), [0.0] * (n + 1)
        for j in range(1, n + 1):
            ahead[j] = total([ahead[j - 1], *(ahead[s[0]] + v for s in ending[j] for v in s[4])])
        for i in range(n - 1, -1, -1):
            back[i] = total([back[i + 1], *(back[s[1]] + v for s in starting[i] for v in s[4])])
        for i, j, form, cut, value in scored:
            step = -np.exp(np.minimum(ahead[i] + value + back[j] - ahead[n], 0))
            for k, kind in enumerate(KINDS):
                step[k] += (bounds[i], bounds[j], kind) in truth
            if np.abs(step).max() > 1e-3:
                for f in span_features(form, cut):
                    self.weights[f] = self.weights[f] * (1 - rate * decay) + rate * step
        self.known.clear()

    def decode(self, text: str, taken: list[tuple[int, int]], margin: float = 1.0) -> list[Span]:
        """The best set of spans beside those taken. A span must beat its plain reading by ``margin``."""
        bounds, spans = self.candidates(text)
        best: list[tuple[float, int, str | None]] = [(0.0, 0, None)] * len(bounds)
        ending = defaultdict(list)
        for i, j, form, cut in spans:
            value = self.scores(form, cut)
            k = int(value.argmax())
            if value[k] > margin and not any(a < bounds[j] and bounds[i] < b for a, b in taken):
                ending[j].append((i, float(value[k]) - margin, KINDS[k]))
        for j in range(1, len(bounds)):
            best[j] = max([(best[j - 1][0], j - 1, None), *((best[i][0] + v, i, kind) for i, v, kind in ending[j])], key=lambda x: x[0])
        found, j = [], len(bounds) - 1
        while j > 0:
            _, i, kind = best[j]
            if kind:
                found.append((bounds[i], bounds[j], kind))
            j = i
        return found


def distorted(text: str, kind: str, rng: np.random.Generator) -> str:
    """A span as people may also write it: without plus or brackets, with other separators, with a digit wrong."""
    choice = rng.integers(4)
    if kind == "phone":
        return [text, text.lstrip("+"), re.sub(r"[()]", "", text).replace(" ", "-"), re.sub(r"[()-]", "", text).lstrip("+")][choice]
    if kind == "card":
        digits = re.sub(r"[^0-9]", "", text)
        wrong = digits[:-1] + str((int(digits[-1]) + 1) % 10)
        return [text, wrong, " ".join(wrong[i:i + 4] for i in range(0, len(wrong), 4)), "-".join(wrong[i:i + 4] for i in range(0, len(wrong), 4))][choice]
    return text


def train(docs: DataFrame, text: str = "text", limit: int = TRAINING_PLACES, passes: int = 4) -> SpanField:
    """Fit the field on at most ``limit`` different places with a signal, those with the smallest hashes of all documents."""
    sample = (docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
              .select("text"))

    def lessons(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for t in frame.text:
                for a, b, spans in regions_with_spans(t, regular_spans(t)):
                    if b - a <= 120:
                        inside = [s for s in spans if a <= s[0] and s[1] <= b]
                        rows.append((t[a:b], ",".join(f"{x - a}:{y - a}:{k}" for x, y, k in inside)))
            yield pd.DataFrame(rows, columns=["part", "spans"])

    found = (sample.mapInPandas(lessons, "part string, spans string").distinct()
             .orderBy(F.xxhash64("part", "spans"), "part", "spans").limit(limit).toPandas())
    field, rng = SpanField(), np.random.default_rng(11)
    numbers = re.compile(r"[0-9][0-9 -]{10,22}[0-9]")
    for turn in range(passes):
        for part, spans in zip(found.part, found.spans, strict=True):
            marked = [(int(a), int(b), k) for a, b, k in (s.split(":") for s in spans.split(",") if s)]
            if not marked and numbers.search(part):
                continue  # an unconfirmed long number may well be a mistyped card: it teaches nothing
            out, truth, at = "", set(), 0
            for a, b, kind in marked:
                if a < at:
                    continue
                out += part[at:a]
                new = distorted(part[a:b], kind, rng)
                truth.add((len(out), len(out) + len(new), kind))
                out, at = out + new, b
            field.learn(out + part[at:], truth, 0.3 / (1 + turn))
    return field


def find_pii(docs: DataFrame, field: SpanField, text: str = "text") -> DataFrame:
    """``docs`` with ``regular`` (spans of the patterns) and ``added`` (the field's), as arrays of start, end and kind."""
    weights = docs.sparkSession.sparkContext.broadcast(dict(field.weights))

    @F.pandas_udf("regular array<struct<start:int,end:int,kind:string>>, added array<struct<start:int,end:int,kind:string>>")
    def spans(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = SpanField()
        known.weights.update(weights.value)
        for part in parts:
            rows = []
            for t in part:
                regular = regular_spans(t)
                added = []
                for a, b, inside in regions_with_spans(t, regular):
                    taken = [(x - a, y - a) for x, y, _ in inside]
                    added += [(x + a, y + a, k) for x, y, k in known.decode(t[a:b], taken)]
                rows.append(([dict(zip(("start", "end", "kind"), s, strict=True)) for s in regular],
                             [dict(zip(("start", "end", "kind"), s, strict=True)) for s in added]))
            yield pd.DataFrame(rows, columns=["regular", "added"])

    return (docs.select(F.struct("*").alias("_row"), spans(whole_text(text)).alias("_spans"))
            .select(*[F.col(f"_row.`{c}`") for c in docs.columns if c not in ("regular", "added")], "_spans.regular", "_spans.added"))


def run_find_pii(spark: SparkSession, root: str) -> DataFrame:
    """Every document's personal data: counts per kind and all spans as text."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = find_pii(docs, train(docs)).drop("text")
    nth = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    joined = lambda spans: F.array_join(F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("a"), nth[s.kind].alias("k"), s.end.alias("b"), s.kind.alias("kind")))),
        lambda s: F.concat_ws(":", s.kind, s.a, s.b)), ",")
    return found.select(
        "doc_id", *[F.expr(f"cast(size(filter(regular, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}") for k in KINDS],
        F.sha2(joined(F.col("regular")), 256).alias("base_sha256"), joined(F.concat("regular", "added")).alias("spans"))
