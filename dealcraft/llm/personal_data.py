"""Find personal data: fixed patterns, and a semi-Markov conditional random field for looser forms.

The patterns give e-mail and IP addresses, card and phone numbers.  People also write
``name at host dot org`` or leave out the plus of a phone number.  A semi-Markov model
scores whole candidate spans of up to six words by what they look like as a unit (digit
groups, check digit, ending) and a dynamic programme picks the best set of spans and
kinds at once.  It is trained on spots of the corpus itself, where the patterns supply
the labels, together with loosely rewritten copies of the found spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
MAX_WORDS = 6
CONTEXT_WORDS = 2
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Runs are possessive and begin at their first digit, which matches the same text in linear time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]|[(\[]at[)\]]| at \S+ dot ")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)]) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns: kind, start and end in code points, by kind and start."""
    found: list[Span] = []
    last = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append(("email", start, match.end()))
            last = match.end()
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match.group().split(".")]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = _digits(match.group())
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match.group())) <= 15:
            found.append(("phone", *match.span()))
    return found


def spots(text: str) -> Iterator[list[tuple[int, int]]]:
    """Stretches of words around digits, at signs and spelled-out addresses, as word bounds."""
    if not _TRIGGER.search(text):
        return
    words = [m.span() for m in re.finditer(r"\S+", text)]
    starts = [start for start, _ in words]
    hits = np.unique(np.searchsorted(starts, [m.start() + (m.group()[0] == " ") for m in _TRIGGER.finditer(text)], side="right") - 1)
    for group in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * CONTEXT_WORDS) + 1):
        yield words[max(group[0] - CONTEXT_WORDS, 0):group[-1] + CONTEXT_WORDS + 2]


def _shape(text: str, n_words: int) -> list[int]:
    """Numbers of the features that hold for a whole span."""
    digits = _digits(text)
    letters = sum(c.isalpha() for c in text)
    parts = re.split(r"[.]", text)
    n = len(digits)
    holds = (
        True, "@" in text, bool(re.search(r"\bat\b", text)), bool(re.search(r"\bdot\b", text)),
        bool(re.search(r"(?:\.|dot )[a-z]{2,6}$", text)), text.startswith("+"), "(" in text, text.startswith("00"),
        n == 0, 0 < n < 7, 7 <= n < 10, 10 <= n < 13, 13 <= n < 16, n >= 16, letters == 0, letters > n,
        len(parts) == 4 and all(p.isdigit() and len(p) < 4 for p in parts), n >= 13 and passes_luhn(digits),
        n_words == 1, n_words == 2, n_words == 3, n_words > 3, bool(re.search(r"[ -]", text)),
        bool(re.search(r"[^\w\s@.+()\[\]-]", text)), bool(re.fullmatch(r"[\w.+-]+ ?(?:@|[(\[]?\bat\b[)\]]?) ?[\w-]+(?: ?(?:\.|\bdot\b) ?[\w-]+)+", text)),
        bool(re.fullmatch(r"\+?[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){2,5}", text)),
    )
    return [k for k, value in enumerate(holds) if value]


N_FEATURES = len(_shape("x", 1)) + 64  # room above the highest feature number


def segments(text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, int, int, list[int]]]:
    """Candidate spans: first word, word after the last, start, end and features.

    Outer punctuation does not belong to a span; a span needs a digit or an at sign or word.
    The model judges no span of over 120 characters; the patterns find those of any length.
    """
    out = []
    for i in range(len(words)):
        for j in range(i + 1, min(i + MAX_WORDS, len(words)) + 1):
            start, end = words[i][0], words[j - 1][1]
            if end - start > 120:
                break
            while start < end and not (text[start].isalnum() or text[start] in "+("):
                start += 1
            while end > start and not (text[end - 1].isalnum()):
                end -= 1
            body = text[start:end]
            if start >= words[i][1] or end <= words[j - 1][0] or not re.search(r"[0-9@]|\bat\b", body) or "\n" in body:
                continue
            out.append((i, j, start, end, _shape(body, j - i)))
    return out


def _scores(candidates: list, weights: np.ndarray) -> np.ndarray:
    return np.array([weights[:, features].sum(axis=1) for *_, features in candidates]).reshape(-1, len(KINDS))


def decode(text: str, words: list[tuple[int, int]], weights: np.ndarray) -> list[Span]:
    """The best set of spans among ``words``: boundaries and kinds chosen together."""
    candidates = segments(text, words)
    if not candidates:
        return []
    scores = _scores(candidates, weights)
    kinds, best = scores.argmax(axis=1), scores.max(axis=1)
    ending: dict[int, list[int]] = {}
    for k, (_, j, *_rest) in enumerate(candidates):
        ending.setdefault(j, []).append(k)
    value, choice = [0.0] * (len(words) + 1), [-1] * (len(words) + 1)
    for j in range(1, len(words) + 1):
        value[j] = value[j - 1]
        for k in ending.get(j, ()):
            if value[candidates[k][0]] + best[k] > value[j]:
                value[j], choice[j] = value[candidates[k][0]] + best[k], k
    found, j = [], len(words)
    while j > 0:
        k = choice[j]
        if k < 0:
            j -= 1
            continue
        found.append((KINDS[kinds[k]], candidates[k][2], candidates[k][3]))
        j = candidates[k][0]
    return found[::-1]


def train(examples: list[tuple[str, list[Span]]], epochs: int = 12, rate: float = 0.3, decay: float = 1e-3) -> np.ndarray:
    """Weights by kind and feature that make the labelled spans likely (conditional likelihood)."""
    prepared = []
    for text, gold in examples:
        words = [m.span() for m in re.finditer(r"\S+", text)]
        candidates = segments(text, words)
        if candidates:
            target = np.zeros((len(candidates), len(KINDS)))
            for k, (_, _, start, end, _) in enumerate(candidates):
                for kind, a, b in gold:
                    if (start, end) == (a, b):
                        target[k, KINDS.index(kind)] = 1
            hot = np.zeros((len(candidates), N_FEATURES))
            for k, (*_, features) in enumerate(candidates):
                hot[k, features] = 1
            prepared.append((len(words), [(c[0], c[1]) for c in candidates], hot, target))
    weights = np.zeros((len(KINDS), N_FEATURES))
    weights[:, 0] = -2.0  # most candidates are no entity
    squares = np.full_like(weights, 1e-6)
    for _ in range(epochs):
        for n, bounds, hot, target in prepared:
            scores = hot @ weights.T
            top = np.logaddexp.reduce(scores, axis=1)
            before, after = np.zeros(n + 1), np.zeros(n + 1)  # log sums over all segmentations
            before[1:] = after[:-1] = -np.inf
            for j in range(1, n + 1):
                terms = [before[j - 1]] + [before[a] + top[k] for k, (a, b) in enumerate(bounds) if b == j]
                before[j] = np.logaddexp.reduce(terms)
            for i in range(n - 1, -1, -1):
                terms = [after[i + 1]] + [top[k] + after[b] for k, (a, b) in enumerate(bounds) if a == i]
                after[i] = np.logaddexp.reduce(terms)
            a, b = np.array(bounds).T
            expected = np.exp(before[a, None] + scores + after[b, None] - before[n])
            slope = (target - expected).T @ hot - decay * weights
            squares += slope ** 2
            weights += rate * slope / np.sqrt(squares)
    return weights


def _loose_forms(kind: str, value: str) -> list[str]:
    """Other ways in which people write a found value."""
    if kind == "email":
        name, host = value.split("@", 1)
        letters = "".join(c for c in name if c.isalpha()) or "name"
        plain = "".join(c for c in host if not c.isdigit())
        short = plain.split(".", 1)[1] if plain.count(".") > 1 else plain
        return [f"{name} at {host.replace('.', ' dot ')}", f"{name} (at) {host}", f"{name}[at]{host}",
                f"{letters} at {plain.replace('.', ' dot ')}", f"{letters} at {short.replace('.', ' dot ')}"]
    if kind == "phone":
        return [value[1:], "00" + value[1:], re.sub(r"[ ()-]+", ".", value[1:]).strip(".")]
    return []


def labelled_spots(texts: list[str]) -> list[tuple[str, list[Span]]]:
    """Training examples: each spot with its pattern spans, then with these in looser forms."""
    examples = []
    for text in texts:
        gold = pattern_spans(text)
        examples.append((text, gold))
        for kind, start, end in gold:
            for form in _loose_forms(kind, text[start:end]):
                longer = len(form) - (end - start)
                examples.append((text[:start] + form + text[end:], sorted(
                    [(kind, start, start + len(form))] + [(k, a, b) for k, a, b in gold if b <= start]
                    + [(k, a + longer, b + longer) for k, a, b in gold if a >= end], key=lambda s: s[1])))
    return examples


def fit_model(documents: DataFrame, max_spots: int = 400) -> np.ndarray:
    """Train on at most ``max_spots`` different spots of the documents, chosen by a hash.

    Of a longer spot, the first 400 characters are an example; this bounds training only, not the search.
    """
    def cut(batches):
        for batch in batches:
            found = {text[words[0][0]:words[-1][1]][:400] for text in batch.column("text").to_pylist() if text
                     for words in spots(text)}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["spot"])

    rows = (documents.select("text").mapInArrow(cut, "spot string").distinct()
            .orderBy(F.xxhash64("spot"), "spot").limit(max_spots).collect())
    return train(labelled_spots([row[0] for row in rows]))


def find_personal_data(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``base`` and ``added`` of each row: spans of the patterns and of the model.

    A span has ``kind``, ``start`` and ``end`` in code points of the text, end exclusive.
    The model adds only spans clear of the patterns' ones.  A null text has none; repeated
    rows each get a row; further columns are ignored.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches):
        for batch in batches:
            base, added = [], []
            for text in batch.column("text").to_pylist():
                fixed = pattern_spans(text) if text else []
                taken = sorted((a, b) for _, a, b in fixed)
                ends = np.maximum.accumulate([b for _, b in taken]) if taken else []
                more = []
                for words in spots(text or ""):
                    for kind, a, b in decode(text, words, weights):
                        before = int(np.searchsorted([s for s, _ in taken], b))  # spans that start before b
                        if not before or ends[before - 1] <= a:
                            more.append((kind, a, b))
                base.append([dict(zip(("kind", "start", "end"), s)) for s in fixed])
                added.append([dict(zip(("kind", "start", "end"), s)) for s in more])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, span), pa.array(added, span)],
                                             ["doc_id", "base", "added"])

    kind = "array<struct<kind: string, start: bigint, end: bigint>>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, base {kind}, added {kind}")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a checksum of the pattern spans, and all spans of every stored document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_personal_data(documents, fit_model(documents))

    def joined(spans):
        place = F.array(*map(F.lit, KINDS))
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
            F.array_position(place, s["kind"]).alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        joined(F.concat("base", "added")).alias("spans"))
