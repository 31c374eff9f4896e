"""Find license notices in documents by patience alignment with known wordings.

Word triples of the notices show where a text may hold one.  There the text and a notice
are aligned: words that occur once in both are anchors, the longest sequence of anchors in
rising order is kept, and the gaps between them are aligned in the same way.  The share
of the notice's words that are matched decides, and whether the words that tell the license
from others, its name and version, stand there unbroken.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcraft.llm import spans
from dealcraft.llm.license_texts import NOTICES

SEED_WORDS = 3


def patience_matches(text: Sequence, notice: Sequence) -> list[tuple[int, int]]:
    """Matched positions of ``text`` and ``notice``, rising in both."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(notice))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == notice[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        left, right = Counter(text[a:b]), Counter(notice[c:d])
        place = {text[i]: i for i in range(a, b)}
        anchors = [(place[notice[j]], j) for j in range(c, d) if right[notice[j]] == 1 and left[notice[j]] == 1]
        tails: list[int] = []
        links: list[tuple[int, int, int]] = []  # text position, notice position, link before
        ends: list[int] = []
        for i, j in anchors:
            k = bisect_left(tails, i)
            links.append((i, j, ends[k - 1] if k else -1))
            tails[k:k + 1], ends[k:k + 1] = [i], [len(links) - 1]
        chain, at = [], ends[-1] if ends else -1
        while at >= 0:
            i, j, at = links[at]
            chain.append((i, j))
        if not chain:
            continue
        found += chain
        for i, j in chain:  # from the last anchor to the first
            gaps.append((i + 1, b, j + 1, d))
            b, d = i, j
        gaps.append((a, b, c, d))
    return sorted(found)


def _hashes(texts: pa.Array) -> list[np.ndarray]:
    out = []
    for block in spans.blocks(texts):
        tokens = spans.tokens(block, spans.ALNUM_BYTES)
        hashes = spans.span_hashes(block.data, tokens.start, tokens.end, spans.FOLDED_CODES)
        out += [hashes[tokens.at[k]:tokens.at[k + 1]] for k in range(block.size)]
    return out


def scan_licenses(documents: DataFrame, notices: Sequence[tuple[str, str, str]] = NOTICES,
                  min_coverage: float = 0.8) -> DataFrame:
    """One row for each license notice found: ``doc_id``, ``license``, ``coverage``, ``start``, ``end``.

    ``notices`` are a license's name, a wording of three words or more, and the part of it that
    must be there word for word; case and punctuation are ignored.  ``start`` and ``end`` are code points of the text, end
    exclusive.  Of notices that match the same place the one with the most matched words
    counts, then the best covered, then the first listed.  Null texts hold none; repeated
    rows repeat their results; further columns are ignored.
    """
    wordings = [h.tolist() for h in _hashes(pa.array([text for _, text, _ in notices], pa.string()))]
    telling = []  # places of the words that must be matched side by side
    for words, part in zip(wordings, _hashes(pa.array([part for *_, part in notices], pa.string()))):
        n = len(part)
        telling.append(next(range(j, j + n) for j in range(len(words) - n + 1) if words[j:j + n] == part.tolist()))
    triples: dict[int, list[tuple[int, int]]] = {}  # notice and place of each triple that is once in it
    for k, words in enumerate(wordings):
        grams, _ = spans.ngrams(np.array(words, dtype=spans.U64), np.array([0, len(words)]), SEED_WORDS)
        once = ~spans.repeated(grams)
        for j in np.flatnonzero(once).tolist():
            triples.setdefault(int(grams[j]), []).append((k, j))
    known = np.array(sorted(triples), dtype=spans.U64)

    def best(hashes: list[int], hits: list[tuple[int, int]]) -> list[tuple[int, int, float, int]]:
        """First and last word, coverage and number of the notices in one text."""
        found = []
        starts: dict[int, list[int]] = {}  # where a notice would begin, by each triple seen
        for p, gram in hits:
            for k, j in triples[gram]:
                starts.setdefault(k, []).append(p - j)
        for k, begins in starts.items():
            notice, copies = wordings[k], [[min(begins), min(begins)]]
            for begin in sorted(begins):
                if begin > copies[-1][0] + len(notice) // 2:
                    copies.append([begin, begin])
                copies[-1][1] = begin
            for low, high in copies:
                first = max(low - len(notice) // 4, 0)
                matches = patience_matches(hashes[first:high + len(notice) + len(notice) // 4], notice)
                place = {j: i for i, j in matches}
                shifts = {place[j] - j if j in place else None for j in telling[k]}
                if len(shifts) == 1 and None not in shifts and len(matches) >= min_coverage * len(notice):
                    found.append((first + matches[0][0], first + matches[-1][0], len(matches) / len(notice), k))
        found.sort(key=lambda f: (-round(f[2] * len(wordings[f[3]])), -f[2], f[3]))
        kept: list[tuple[int, int, float, int]] = []
        for f in found:
            if all(f[1] < g[0] or f[0] > g[1] for g in kept):
                kept.append(f)
        return sorted(kept)

    def scan(rows, block):
        tokens = spans.tokens(block, spans.ALNUM_BYTES)
        hashes = spans.span_hashes(block.data, tokens.start, tokens.end, spans.FOLDED_CODES)
        grams, first = spans.ngrams(hashes, tokens.at, SEED_WORDS)
        place = np.minimum(np.searchsorted(known, grams), max(len(known) - 1, 0))
        hit = np.flatnonzero(known[place] == grams) if len(known) else np.zeros(0, dtype=np.int64)
        doc = tokens.doc[first[hit]]
        out: list[tuple[int, str, float, int, int]] = []
        for k in np.unique(doc).tolist():
            low, high = tokens.at[k], tokens.at[k + 1]
            mine = hit[doc == k]
            hits = list(zip((first[mine] - low).tolist(), grams[mine].tolist()))
            text = block.data[block.offsets[k]:block.offsets[k + 1]]
            chars = np.cumsum((text & 0xC0) != 0x80)
            for a, b, coverage, notice in best(hashes[low:high].tolist(), hits):
                start, end = tokens.start[low + a] - block.offsets[k], tokens.end[low + b] - block.offsets[k]
                out.append((k, notices[notice][0], coverage, int(chars[start]) - 1, int(chars[end - 1])))
        columns = list(zip(*out)) if out else [()] * 5
        types = (pa.string(), pa.float64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id").take(pa.array(columns[0], pa.int64()))]
            + [pa.array(c, t) for c, t in zip(columns[1:], types)], ["doc_id", "license", "coverage", "start", "end"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(spans.over_texts(scan), "doc_id long, license string, coverage double, start long, end long"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all stored documents."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
