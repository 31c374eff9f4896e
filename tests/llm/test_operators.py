"""The corpus operators against plain Python on small rows that the tests build."""

import io
import itertools
import math
import random
import re
import struct
import zipfile
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealcraft.llm import (archive_zip, components, decontamination, language_model, license_scan, likelihood_filter,
                           line_dedup, near_duplicates, personal_data, quality_classifier, source_mixing, spans,
                           statistics, web_archives)

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_words int, copies int"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def table(spark, texts, source="s"):
    """Documents with further columns whose names clash with results."""
    rows = [(i, t, "en", source, None, "x", -1, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


#: Null, empty, blank, tied, repeated and very long texts.
ODD = [None, "", " \n\t", "a", "a", "\n\n", prose(1, 60), prose(1, 60), "x" * 200_000, "é ñ ü " * 30, "1" * 5000 + "@" * 50]


def odd_table(spark):
    rows = [(i, t, None, None if i % 3 else "s", None, None, None, None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows + [rows[6], (None, "no number " * 9, None, None, None, None, None, None)], SCHEMA)


def trusted(spark, ids=()):
    return spark.createDataFrame([(i, 1) for i in ids], "doc_id long, quality int")


OPERATORS = {
    "likelihood": lambda s, d: likelihood_filter.filter_by_likelihood(d, trusted(s, [6])),
    "personal": lambda s, d: personal_data.find_personal_data(d, personal_data.fit_model(d)),
    "model": lambda s, d: language_model.score_documents(d),
    "mix": lambda s, d: source_mixing.mix_sources(d),
    "lines": lambda s, d: line_dedup.drop_repeated_lines(d),
    "near": lambda s, d: near_duplicates.near_duplicate_groups(d),
    "quality": lambda s, d: quality_classifier.classify(d, quality_classifier.fit_classifier(d, trusted(s, [6, 8]))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result_on_odd_and_empty_tables(spark, name):
    odd = odd_table(spark)
    result = OPERATORS[name](spark, odd).collect()
    assert sorted(str(r["doc_id"]) for r in result) == sorted(str(r[0]) for r in odd.select("doc_id").collect())
    assert OPERATORS[name](spark, odd.limit(0)).collect() == []


def test_searches_find_nothing_in_odd_and_empty_tables(spark):
    odd = odd_table(spark)
    items = spark.createDataFrame([(1, None), (2, ""), (3, "one two"), (4, prose(9, 30))], "item_id long, text string")
    for docs in (odd, odd.limit(0)):
        assert decontamination.contaminated(docs, items).collect() == []
        assert decontamination.contaminated(docs, items.limit(0)).collect() == []
        assert license_scan.scan_licenses(docs).collect() == []


def test_rule_counts_follow_plain_loops():
    phrase = "one two three four five six seven eight nine"
    texts = ["", "a b\na b\n \n\na b \n#x &&", f"{phrase} x {phrase}", "w " * 20, "é€ | <b>\n\n", *(prose(i % 3, 50) for i in range(5))]
    block = next(spans.blocks(pa.array(texts)))
    words = spans.tokens(block)
    counts = statistics.rule_counts(block, words, spans.span_hashes(block.data, words.start, words.end))
    for i, text in enumerate(texts):
        own = re.findall(WORD, text)
        filled = [line for line in text.split("\n") if re.search(WORD, line)]
        passages = Counter(tuple(own[k:k + 8]) for k in range(len(own) - 7))
        covered = {k + j for k in range(len(own) - 7) if passages[tuple(own[k:k + 8])] > 1 for j in range(8)}
        assert [int(counts[c][i]) for c in likelihood_filter.RULE_COLUMNS] == [
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)), len(covered)]


def test_likelihood_filter_rejects_what_trusted_documents_lack(spark):
    common = "the and of to in is it on as at by we he or an".split()
    junk = [f"{w}###" for w in common]
    rng = random.Random(4)
    texts = [" ".join(rng.choices(junk if i % 5 == 0 else common, k=80)) for i in range(300)]
    found = likelihood_filter.filter_by_likelihood(table(spark, texts), trusted(spark, [i for i in range(150) if i % 5]))
    assert {r.doc_id for r in found.collect() if not r.kept} == {i for i in range(300) if i % 5 == 0}


def test_quality_classifier_on_held_out_rows(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet").select("doc_id", "quality")
    scored = quality_classifier.classified_documents(spark, sf_small).where("held_out").join(labels, "doc_id").collect()
    right = sum(r.predicted == r.quality for r in scored)
    assert len(scored) > 50 and right / len(scored) > 0.9 and all(0 <= r.score <= 1 for r in scored)


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 4))
    labels = ((rows[:, 0] > 0.5) != (rows[:, 2] > 0.3)).astype(float)
    model = quality_classifier.fit_trees(rows[:2000], labels[:2000])
    assert ((model.probability(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_patterns_match_the_plain_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices("a1.@- +", weights=[3, 3, 3, 2, 1, 1, 1], k=40))
        found = personal_data.pattern_spans(text)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        assert [s[1:] for s in found if s[0] == "ip"] == [
            m.span() for m in address.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]


def test_model_adds_loosely_written_addresses_and_numbers(spark):
    # Made-up addresses and numbers.
    rng = random.Random(3)
    phones = [f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}" for _ in range(60)]
    texts = [f"{prose(i, 8)} {('user%d@mail%d.example.com' % (i, i), phones[i])[i % 2]} {prose(i + 99, 6)}" for i in range(60)]
    texts += [f"{prose(i, 9)} {rng.randint(1, 99999)} {prose(i + 7, 5)}" for i in range(60)]
    loose = "please write to joe at host dot org today"
    docs = table(spark, [*texts, loose, "Card 4111 1111 1111 1111 and +49 30 1234567, no others"])
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.fit_model(docs)).collect()}
    assert [loose[s.start:s.end] for s in found[120].added if s.kind == "email"] == ["joe at host dot org"]
    assert [(s.kind, s.start, s.end) for s in found[121].base] == [("card", 5, 24), ("phone", 29, 43)]
    assert not any(found[i].added for i in range(120))


@pytest.mark.parametrize("vocabulary, common", [(1 << 20, 1 << 16), (9, 20), (1, 1)])
def test_backoff_scores_follow_plain_counts(spark, monkeypatch, vocabulary, common):
    monkeypatch.setattr(language_model, "VOCABULARY_SHARE", vocabulary)
    monkeypatch.setattr(language_model, "COMMON_SHARE", common)
    monkeypatch.setattr(language_model, "BUCKET_WORDS", 100)
    texts = [" ".join(random.Random(i).choices("a b c d e f".split(), k=30)) for i in range(20)] + ["A b", "zz", ""]
    texts += ["a rare pair b", "rare pair", "b rare c", "pair", "a once only b", "a a rare rare rare"]
    words = [t.lower().split() for t in texts]
    single = Counter(w for ws in words for w in ws)
    pairs = Counter(p for ws in words for p in zip(ws, ws[1:]))
    total = sum(single.values())
    for row in language_model.score_documents(table(spark, texts)).collect():
        ws = words[row.doc_id]
        own = Counter(zip(ws, ws[1:]))
        if not ws:
            assert row.score is None
            continue
        expected = math.log(single[ws[0]] / total) + sum(
            math.log((pairs[p] - own[p]) / single[p[0]]) if pairs[p] > own[p] else math.log(0.4 * single[p[1]] / total)
            for p in zip(ws, ws[1:]))
        assert row.score == pytest.approx(expected / len(ws))


def test_archives_round_trip(spark, tmp_path):
    shared = "<p>" + "ß" * 60
    pages = [(5, "http://a", shared), (2, None, shared), (-3, "http://b c", "short"), (4, "http://d", "short"), (7, "x", None),
             (8, "y", shared)]
    archives = web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    found = {r.page_id: r for r in web_archives.read_archives(archives).collect()}
    assert {p: (r.record_type, r.refers_to) for p, r in found.items()} == {
        5: ("revisit", 2), 8: ("revisit", 2), 2: ("response", None), -3: ("response", None), 4: ("response", None), 7: ("response", None)}
    assert bytes(found[2].payload).decode() == shared and found[5].payload is None
    assert found[5].payload_bytes == len(shared.encode()) and found[5].payload_digest == found[2].payload_digest
    empty = web_archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "b"))
    assert web_archives.read_archives(empty).collect() == []


def test_zip_directories_with_and_without_wide_records():
    with io.BytesIO() as plain:
        with zipfile.ZipFile(plain, "w") as archive:
            archive.comment = b"PK\x05\x06 in a comment"
            with archive.open("wide.bin", "w", force_zip64=True) as member:
                member.write(b"content")
            archive.writestr("packed.txt", "z" * 99, zipfile.ZIP_DEFLATED)
        data = plain.getvalue()
        first, second = archive_zip.members(plain, len(data))
        start = archive_zip.stored_start(plain, first)
        assert data[start:start + first.size] == b"content" and second.size == 99
        with pytest.raises(ValueError):
            archive_zip.stored_start(plain, second)
    # A ZIP64 archive that is small only so that a test can hold it: all wide fields are used.
    name, wide = b"m", 0xFFFFFFFF
    local = struct.pack("<4sHHHHHIIIHH", b"PK\x03\x04", 45, 0, 0, 0, 0, 0, 3, 3, 1, 0) + name + b"abc"
    extra = struct.pack("<HHQQQ", 1, 24, 3, 3, 0)
    entry = struct.pack("<4sHHHHHHIIIHHHHHII", b"PK\x01\x02", 45, 45, 0, 0, 0, 0, 0, wide, wide, 1, len(extra), 0, 0, 0, 0, wide) + name + extra
    end64 = struct.pack("<4sQHHIIQQQQ", b"PK\x06\x06", 44, 45, 45, 0, 0, 1, 1, len(entry), len(local))
    place = struct.pack("<4sIQI", b"PK\x06\x07", 0, len(local) + len(entry), 1)
    data = local + entry + end64 + place + struct.pack("<4sHHHHIIH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, wide, wide, 0)
    member, = archive_zip.members(io.BytesIO(data), len(data))
    assert member == ("m", 0, 3, 3, 0) and data[archive_zip.stored_start(io.BytesIO(data), member):][:3] == b"abc"


def test_targets_share_what_capped_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 2)], "source string, size long")
    targets = {r.source: r.target for r in source_mixing.source_targets(sizes).collect()}
    # Weights 5, 2, 1, 5: a and the null source stop at three times their size; b and c share the rest 2 to 1.
    assert targets == pytest.approx({"a": 30, None: 6, "b": (1512 - 36) * 2 / 3, "c": (1512 - 36) / 3})


def test_balanced_samples_meet_their_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "BLOCK_ROWS", 50)  # several levels of blocks
    docs = table(spark, [prose(i, 5 + i % 40) for i in range(900)]).withColumn("source", (F.col("doc_id") % 3).cast("string"))
    taken, size = defaultdict(int), {}
    rows = source_mixing.mix_sources(docs).collect()
    assert len(rows) == 900
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[r.doc_id % 3] += r.copies * r.size
        size[r.doc_id % 3] = r.target
    assert all(abs(taken[s] - size[s]) <= 45 for s in size)
    assert sorted(rows) == sorted(source_mixing.mix_sources(docs).collect())


def test_line_dedup_equals_sql(spark, sf_small):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{sf_small}/documents.parquet'")
    expected = con.execute(line_dedup.LINE_DEDUP_SQL).fetchall()
    found = line_dedup.line_deduplicated_documents(spark, sf_small).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_lines_stay_in_the_first_document_only(spark):
    texts = ["Shared line one\nown\nshared LINE one ", "\tshared line ONE\nshort\nx", "Ünique LÍne here", "ünique LÍne here\nshort"]
    kept = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert kept == {0: (texts[0], 3, 0), 1: ("short\nx", 3, 1), 2: (texts[2], 1, 0), 3: (texts[3], 2, 0)}


def test_documents_that_share_too_few_sketches_are_not_compared(spark):
    shared = spark.createDataFrame([(b, 2, d) for docs, buckets in (((1, 2), (10, 11)), ((3, 4), (20, 21, 22)))
                                    for d in docs for b in buckets], "bucket long, n long, doc long")
    centre, groups, texts = (spark.createDataFrame([], s) for s in
                             ("bucket long, centre long", "node long, component long", "doc_id long, text string"))
    pairs = near_duplicates._still_apart(shared, centre, groups, texts, 0.8)
    assert {tuple(sorted(p)) for p in pairs.collect()} == {(3, 4)}


def test_near_duplicates_of_a_common_original_form_one_group(spark):
    original = prose(1, 400).split()
    texts = [" ".join(original)]
    for i in range(40):  # each copy is near the original, most pairs of copies are not near each other
        copy, rng = list(original), random.Random(i)
        for place in rng.sample(range(400), 7):
            copy[place] = f"new{i}"
        texts.append(" ".join(copy))
    half = " ".join(original[200:] + original[:200])  # the same shingles in another order
    texts += [half, " ".join(original[:150]) + " " + prose(77, 250), *(prose(i, 120) for i in range(500, 530)), texts[0]]
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(table(spark, texts)).collect()}
    assert {d for d, g in groups.items() if g == 0} == {*range(41), len(texts) - 1}
    assert all(groups[d] == d for d in range(41, len(texts) - 1))


def test_near_copies_within_a_page_template_are_found(spark):
    template, texts = prose(1, 330).split(), []
    for i in range(240):  # pages are 0.75 similar to each other; the last 80 are 40 pairs of 0.83
        own = [f"own{i}x{k}" for k in range(55)]
        if i >= 160 and i % 2:
            own[:20] = [f"own{i - 1}x{k}" for k in range(20)]
        texts.append(" ".join(template + own))
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(table(spark, texts)).collect()}
    assert groups == {i: i - 1 if i >= 160 and i % 2 else i for i in range(240)}


def test_groups_around_a_template_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    template = [f"t{i}" for i in range(240)]

    def edited(words, n):
        words = list(words)
        for at in rng.sample(range(len(words)), n):
            words[at] = rng.choice(["", f"new{rng.randrange(10 ** 6)}", f"slot{rng.randrange(5)}"])
        return [w for w in words if w]

    texts = [template] + [edited(template, n) for n in range(1, 16) for _ in range(10)]
    texts += [edited(texts[-k], 2) for k in range(1, 9)]  # copies of pages that are far from the template
    texts += [template[:n] for n in (150, 170, 185, 200)] + [template[n:] for n in (60, 75)]
    texts += [edited(template[120:] + template[:120], n) for n in (0, 1, 2)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}

    shingles = [near_duplicates._shingle_lists(pa.array([" ".join(t)]))[0] for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if group[a] != group[b] and near_duplicates.aligned_similarity(shingles[a], shingles[b], 0.8) >= 0.8:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert len(set(group)) > 40
    assert found == dict(enumerate(group))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 300: 200}


def test_tiles_cover_reordered_passages(spark):
    item = prose(5, 40).split()
    docs = table(spark, [
        f"{prose(1, 50)} {' '.join(item[20:])}. {prose(2, 30)} {' '.join(item[:20]).upper()} end",
        f"{prose(3, 50)} {' '.join(item[:12])} {prose(4, 30)}", prose(6, 90)])
    items = spark.createDataFrame([("q", " ".join(item))], "item_id string, text string")
    row, = decontamination.contaminated(docs, items).collect()
    assert tuple(row) == (0, "q", 1.0, 2)
    assert sorted(decontamination.tile([(0, 0), (1, 1), (1, 5), (2, 6), (3, 7)], 3)) == [(1, 5, 5)]


def test_benchmark_items_of_one_number_are_compared_apart(spark):
    one, other = prose(7, 24).split(), prose(8, 24).split()
    docs = table(spark, [f"{prose(1, 40)} {' '.join(one[:10])} {prose(2, 40)} {' '.join(other[14:])} {prose(3, 9)}", " ".join(other)])
    items = spark.createDataFrame([("q", " ".join(one)), ("q", " ".join(other))], "item_id string, text string")
    assert [tuple(r) for r in decontamination.contaminated(docs, items).collect()] == [(1, "q", 1.0, 1)]


def test_later_addresses_stay_labelled_when_an_earlier_one_is_rewritten():
    text = "mail joe@host.org or ann@site.com"  # addresses made up for the test
    for example, gold in personal_data.labelled_spots([text]):
        assert len(gold) == 2 and "ann" in example[gold[1][1]:gold[1][2]] and "joe" in example[gold[0][1]:gold[0][2]]


def test_license_notices_are_located(spark):
    long_form = next(text for name, text, _ in license_scan.NOTICES if name == "MIT" and len(text) > 500)
    changed = long_form.replace("free of charge", "at no charge").replace("sublicense, ", "")
    texts = [f"é {prose(1, 30)}\nReleased under the MIT License.\n{prose(2, 9)}", changed, prose(3, 50),
             "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0."]
    found = sorted(map(tuple, license_scan.scan_licenses(table(spark, texts)).collect()))
    assert [(d, name) for d, name, *_ in found] == [(0, "MIT"), (1, "MIT"), (3, "CC-BY-NC-4.0"), (3, "CC-BY-NC-4.0")]
    _, _, coverage, start, end = found[0]
    assert coverage == 1 and texts[0][start:end] == "Released under the MIT License"
    assert 0.9 < found[1][2] < 1


def test_other_names_and_versions_are_other_licenses(spark):
    texts = ["Released under the Foo License.", "Licensed under CC BY 9.0.", "Licensed under the Apache License, Version 1.0.",
             "This work is licensed under the GNU Other General Public License, version 3.",
             "This work is licensed under the GNU General Public License, version 3."]
    assert [(r.doc_id, r.license) for r in license_scan.scan_licenses(table(spark, texts)).collect()] == [(4, "GPL-3.0")]


def test_every_notice_is_found_as_its_own_license(spark):
    names = [name for name, *_ in license_scan.NOTICES]
    texts = [f"{prose(i, 20)}\n{text}\n{prose(i + 99, 20)}" for i, (_, text, _) in enumerate(license_scan.NOTICES)]
    found = license_scan.scan_licenses(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(names))
    assert {"BSD-2-Clause", "BSD-3-Clause", "LGPL-3.0", "AGPL-3.0", "CC0-1.0", "Unlicense"} <= set(names)


def test_patience_anchors_on_unique_words():
    text, notice = "x a b the c d the e y".split(), "a b the q c d the e".split()
    matches = license_scan.patience_matches(text, notice)
    assert all(text[i] == notice[j] for i, j in matches) and len(matches) == 7
