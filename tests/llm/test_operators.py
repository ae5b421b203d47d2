"""Corpus operators on small tables built here, against plain Python.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vitalis.llm import decontamination, jaccard_join, language_id, packing, personal_data, quality_outliers, sharding, suffix_dedup, url_rules, window_dedup

SCHEMA = "doc_id long, text string, lang string, source string, row string, length int"


def words(seed: int, n: int, letters: str = "abcdefgh") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Null and empty texts, copies, near copies, a shared passage, a very long text, clashing names."""
    shared, base = words(1, 60), words(2, 120)
    near = [*base[:100], "zz", *base[101:]]
    texts = [None, "", " \n\t", "one", " ".join(base), " ".join(base), " ".join(near)]
    texts += [" ".join(words(10 + i, 70) + shared + words(30 + i, 70)) for i in range(3)]
    texts += [" ".join(words(50, 30_000)), "x" * 900, "été ñandú " * 60]
    rows = [(i, t, None if i % 3 else "en", "s", "r", 1) for i, t in enumerate(texts)]
    rows += [rows[7], (None, "no id here", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def repeated(items: list, width: int, sequences: list) -> list[bool]:
    counts = Counter(tuple(s[i : i + width]) for s in sequences for i in range(len(s) - width + 1))
    gone = [False] * len(items)
    for i in range(len(items) - width + 1):
        if counts[tuple(items[i : i + width])] > 1:
            gone[i : i + width] = [True] * width
    return gone


def test_repeated_word_windows(docs, empty):
    texts = [(r.doc_id, (r.text or "").split()) for r in docs.collect()]
    want = Counter()
    for key, w in texts:
        gone = repeated(w, 35, [x for _, x in texts])
        want[key, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)] += 1
    assert Counter(map(tuple, window_dedup.remove_repeated_windows(docs).collect())) == want
    assert window_dedup.remove_repeated_windows(empty).count() == 0


def test_repeated_byte_strings(docs, empty):
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    want = Counter()
    for key, b in texts:
        gone = repeated(b, 200, [x for _, x in texts])
        runs = sum(g and not p for g, p in zip(gone, [False, *gone]))
        want[key, len(b), sum(gone), runs, bytes(x for x, g in zip(b, gone) if not g)] += 1
    got = suffix_dedup.remove_repeated_strings(docs).collect()
    assert Counter((*r[:4], bytes(r.kept)) for r in got) == want
    assert suffix_dedup.remove_repeated_strings(empty).count() == 0


def test_near_duplicates_share_a_class(docs, empty):
    got = {r.doc_id: r for r in jaccard_join.near_duplicate_classes(docs).collect()}
    assert got[4].class_id == got[5].class_id == got[6].class_id
    assert got[6].n_links == 1 and got[5].copies == 2
    assert len({got[i].class_id for i in (0, 1, 2, 3, 7, 8, 9, 10)}) == 8
    kept = jaccard_join.keep_one_of_each(docs)
    ids = Counter(r.doc_id for r in kept.collect())
    assert kept.columns == docs.columns and ids[7] == 1 and ids[4] + ids[5] + ids[6] == 1 and ids[0] == ids[1] == 1
    assert jaccard_join.keep_one_of_each(empty).count() == 0


def test_large_groups_of_near_copies_keep_all_links(spark):
    """Texts that drift apart edit by edit, and edited copies whose original is missing."""
    rng, texts = random.Random(3), [words(200, 150)]
    for i in range(60):
        texts.append([*texts[-1]])
        texts[-1][rng.randrange(150)] = f"drift{i}"
    base = words(201, 150)
    for i in range(60):
        edited = rng.sample(range(150), 2 + i % 3)
        texts.append([f"edit{i}.{k}" if k in edited else w for k, w in enumerate(base)])
    grams = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    classes = list(range(len(texts)))
    for i, x in enumerate(grams):
        for j, y in enumerate(grams[:i]):
            if len(x & y) >= 0.8 * len(x | y) and classes[i] != classes[j]:
                old, new = classes[i], classes[j]
                classes = [new if c == old else c for c in classes]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in jaccard_join.near_duplicate_classes(docs).collect()}
    assert len({(got[i], c) for i, c in enumerate(classes)}) == len(set(classes)) == len(set(got.values()))


def test_every_link_of_a_large_group_counts(spark):
    """Edited copies of one text, some far enough apart not to be linked, and pairs of others."""
    rng, base = random.Random(4), words(210, 150)
    texts = [[f"new{i}.{k}" if k in edited else w for k, w in enumerate(base)] for i in range(90) for edited in [rng.sample(range(150), 1 + i % 4)]]
    for i in range(20):
        other = words(220 + i, 120)
        texts += [other, [*other[:-1], "end"]]
    grams = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    want = {i: sum(len(x & y) / len(x | y) >= 0.8 for y in grams) - 1 for i, x in enumerate(grams)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert min(want.values()) == 0 and max(want.values()) > 40
    for block_bytes in (jaccard_join.BLOCK_BYTES, 1 << 15):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(jaccard_join, "BLOCK_BYTES", block_bytes)
            assert {r.doc_id: r.n_links for r in jaccard_join.near_duplicate_classes(docs).collect()} == want


def test_quality_rules_reject_odd_forms_only(spark, docs, empty):
    usual = [(i, " ".join(words(i, 80 + i)), "en", "web", "", 0) for i in range(60)]
    odd = [(100, " | ".join(words(100, 90)), "en", "web", "", 0), (101, "a b c " * 40, "en", "web", "", 0)]
    kept = quality_outliers.keep_usual_texts(spark.createDataFrame(usual + odd, SCHEMA))
    assert {r.doc_id for r in kept.collect()} == set(range(60)) and kept.columns == docs.columns
    assert quality_outliers.keep_usual_texts(docs).where("text IS NULL OR text = ''").count() == 0
    assert quality_outliers.keep_usual_texts(empty).count() == 0


def test_packing_keeps_every_token(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    pieces = packing.token_pieces(docs, os.environ["TOKENIZER_DIR"], 2, 1024)
    found = defaultdict(list)
    for r in pieces.where("doc_id <> 7").orderBy("doc_id", "piece").collect():
        assert r.length == 1024 or r.piece == 0
        found[r.doc_id] += memoryview(bytes(r.ids)).cast("I").tolist()
    for r in docs.where("doc_id <> 7").collect():
        assert found[r.doc_id] == [*reference.encode(r.text or "", add_special_tokens=False).ids, 2]
    placed = defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        placed[r.sequence_id].append((r.offset, r.length))
    for parts in placed.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024
    assert packing.pack_documents(empty).count() == 0


def test_packing_reads_markers_and_very_long_runs(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["one text<|endoftext|>another text", "\n" * 1_500_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lengths = Counter()
    for r in packing.pack_documents(docs).collect():
        lengths[r.doc_id] += r.length
    assert lengths[0] == 6
    assert lengths == {i: len(reference.encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}


def test_slot_plan_places_each_rank_once():
    counts = {1000: 3, 500: 7, 24: 5, 1: 40}
    taken = Counter()
    for length, first, n, _, _ in packing.plan_slots(counts, 1024):
        taken.update((length, r) for r in range(first, first + n))
    assert taken == Counter((k, r) for k, n in counts.items() for r in range(n))


def test_shards_are_even_and_stay_when_one_leaves(docs):
    names = [f"s{i}" for i in range(7)]
    before, after = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != "s6") < 0.25 * 1009
    placed = sharding.assign_shards(docs, ["doc_id"], names)
    assert placed.count() == docs.count() and placed.where("shard IS NULL").count() == 0
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


def test_columns_may_have_any_name(spark):
    names = ["length", "bucket", "row_no", "rank", "piece", "slots", "Offset"]
    pieces = spark.createDataFrame([(600, 1, 2, 3, 4, 5, 6), (424, 1, 2, 3, 4, 5, 6)], [*names])
    packed = packing.pack(pieces, 1024)
    assert packed.columns == [*names[:-1], "sequence_id", "offset"]
    assert sorted(map(tuple, packed.collect())) == [(424, 1, 2, 3, 4, 5, 0, 600), (600, 1, 2, 3, 4, 5, 0, 0)]
    rows = spark.createDataFrame([("a", "b", 1), ("a", "c", 2)], "SHARD string, Slot string, key int")
    placed = sharding.assign_shards(rows, ["SHARD"], ["x", "y", "z"], 1009).collect()
    assert len(placed) == 2 and len({r["shard"] for r in placed}) == 1 and {r["key"] for r in placed} == {1, 2}


def test_mined_url_rules(spark):
    """Casino pages are blocked on nearly every host, so they are on one that no stated rule knows."""
    urls = [f"http://site{i}.net/fr/casino" for i in range(60)] + [f"http://site{i}.org/fr/news" for i in range(20)]
    urls += [f"http://site{i}.net/de/news" for i in range(20)] + ["http://one.org/de/casino"] + ["http://site0.org/fr/casino/"] * 50
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r for r in url_rules.judge_urls(pages, [("net", "/fr/", "block")]).collect()}
    assert got["http://one.org/de/casino"].verdict == "block" and got["http://one.org/de/casino"].mined == ["path=casino"]
    assert {r.verdict for u, r in got.items() if "news" in u} == {"allow"}


def test_url_rules(spark):
    urls = ["http://A.example.com/en/1", "https://www.example.com/en/2", "http://b.net/fr/?q=1", "http://c.org", "no scheme", None]
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, host string")
    got = {r.url: r for r in url_rules.judge_urls(pages, url_rules.SITE_RULES).collect()}
    assert [got[u].rule for u in urls] == ["example.com/en/", "www.example.com/en/", "net/fr/", None, None, None]
    assert [got[u].verdict for u in urls[:3]] == ["block", "allow", "block"] and got[None].verdict == "allow"
    assert (got[urls[0]].host, got[urls[0]].path, got["no scheme"].host) == ("a.example.com", "/en/1", "")
    assert url_rules.judge_urls(pages.limit(0), url_rules.SITE_RULES).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, empty):
    rows = [(i, " ".join(words(i, 40, "abcdefg" if i % 2 else "efghijk")), "aa" if i % 2 else "bb", "", "", 0) for i in range(80)]
    learned = language_id.learn_prototypes(spark.createDataFrame(rows[:40], SCHEMA))
    test = spark.createDataFrame([*rows[40:], (99, None, None, "", "", 0), (98, "12 !", "aa", "", "", 0)], SCHEMA)
    for r in language_id.identify(test, learned).collect():
        assert r.lang_pred == ("und" if r.row.doc_id >= 98 else r.row.lang) and 0 <= r.score <= 1
    assert language_id.learn_prototypes(empty) == {} and language_id.identify(test, {}).where("lang_pred <> 'und'").count() == 0


def test_benchmark_matches_and_places(spark, empty):
    item, short = words(5, 20), ["only", "these", "words"]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "")], "item_id long, text string")
    texts = [" ".join(["x", "y", *item[3:18], "z"]), "So ONLY, these words!", "only these", None, ""]
    docs = spark.createDataFrame([(i, t, "", "", "", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.row.doc_id: r for r in decontamination.find_matches(docs, bench).collect()}
    assert [got[i].n_hit for i in range(5)] == [15, 3, 0, 0, 0]
    assert tuple(got[0].matches[0]) == ("1", 15, 2, 3) and got[1].matches[0].item_id == "2"
    kept = decontamination.remove_contaminated(docs, bench)
    assert {r.doc_id for r in kept.collect()} == {2, 3, 4} and kept.columns == docs.columns
    assert decontamination.find_matches(empty, bench).count() == 0
    assert decontamination.find_matches(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_only_benchmark_windows_that_a_text_opens_are_looked_up(monkeypatch):
    items = [words(i, 20) for i in range(100, 140)]
    asked = []
    bound = decontamination.SuffixArray.bound
    monkeypatch.setattr(decontamination.SuffixArray, "bound", lambda self, query, *rest: asked.append(len(query)) or bound(self, query, *rest))
    test = decontamination.Benchmark(list(range(40)), [" ".join(x) for x in items], 13)
    text = decontamination.words_of(np.frombuffer(" ".join(["x", *items[7], "y"]).encode(), np.uint8))
    matches, hit = [[]], np.zeros(len(text) + 1, bool)
    decontamination._search_shard(test, [text], hit, matches)
    assert [(m["item_id"], m["longest"]) for m in matches[0]] == [(7, 20)] and hit.sum() == 20
    assert asked == [8, 8]  # one item's windows of 13 words, not those of all forty


def test_lines_to_rewrite_miss_no_disguise():
    """Random texts of the words that matter: every match lies in a line that is looked at."""
    rng = random.Random(3)
    parts = ["one", "FÜNF", "zéro", "un", "gone", " ", " ", "-", "\n", "at", "ÄT", "dot", "[", ")", "@", ".", "plus ", "7", "é", "a1", "\u200b", "\r"]
    texts = ["", *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(20_000))]
    for text, lines in zip(texts, personal_data.lines_to_rewrite(texts), strict=True):
        found = [m.span() for line in lines for m in personal_data._REWRITE.finditer(text, *line)]
        assert found == [m.span() for m in personal_data._REWRITE.finditer(text)], text


def test_plain_spans_follow_their_patterns():
    """Random texts made of the characters that matter, against the patterns as they are written."""
    def luhn(digits: str) -> bool:
        return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(digits))) % 10 == 0

    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(re.sub(r"[^0-9]", "", s)) <= 19 and luhn(re.sub(r"[^0-9]", "", s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(re.sub(r"[^0-9]", "", s)) <= 15),
    ]
    rng = random.Random(8)
    for alphabet, length in (("a1.@+- ", 40), ("0123456789 -", 60), ("12.+(", 30)):
        for _ in range(4000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, length)))
            want = [(k, *m.span()) for k, (p, ok) in enumerate(patterns) for m in re.finditer(p, text) if ok(m.group())]
            assert personal_data.plain_spans(text) == want, text


def test_disguised_personal_data(spark):
    cases = {
        "write to jo.doe at example dot org now": "jo.doe at example dot org",
        "mail jо@exаmple.org": "jо@exаmple.org",  # Cyrillic o and a
        "call ＋４９ １７０ ５５５ １２３４ soon": "＋４９ １７０ ５５５ １２３４",
        "plus four nine one seven zero five five five one": "plus four nine one seven zero five five five one",
        "call plus 49 170 555 1234": "plus 49 170 555 1234",
        "+49 one 7 zero 5 five 5 one 2 three": "+49 one 7 zero 5 five 5 one 2 three",
        "ruf plus vier neun eins sieben null fünf fünf fünf an": "plus vier neun eins sieben null fünf fünf fünf",
        "+34 seis uno dos tres cuatro cinco seis": "+34 seis uno dos tres cuatro cinco seis",
        "écris à jo arobase exemple point org": "jo arobase exemple point org",
        "we looked at example.org twice": None,
        "ſix fıve ſeven FİVE, éone Kone": None,  # letters that only case-blind patterns take for plain ones
    }
    for text, found in cases.items():
        assert [text[a:z] for _, a, z in personal_data.all_spans(text)[1]] == ([found] if found else [])
    docs = spark.createDataFrame([(1, "a@b.org, 10.0.0.300 and 10.0.0.3", "", "", "", 0), (2, None, "", "", "", 0)], SCHEMA)
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r.doc_id: r.text for r in masked.collect()} == {1: "<email>, 10.0.0.300 and <ip>", 2: None}


def test_language_of_a_long_text_with_many_letters(spark):
    """Slices of letter runs add up to what all runs give at once."""
    text = "".join(chr(0x4E00 + c) for c in random.Random(2).choices(range(8000), k=60_000))
    runs, counts = language_id._runs(text)
    assert len(runs) > 3 * language_id.SLICE
    whole = counts.astype("f4") @ language_id._run_vectors(runs)
    got = language_id.text_vectors([text, "", "short"])
    assert abs(got[0] - whole / (whole @ whole) ** 0.5).max() < 1e-4 and not got[1].any()


def test_verdicts_do_not_jump_with_the_size_of_a_source(spark):
    """A source of 199 texts and one of 201, otherwise alike, judge the same texts alike."""
    def distances(n: int) -> list[float]:
        rows = [(i, " ".join(words(i, 60 + i % 40)), "en", "big", "", 0) for i in range(400)]
        rows += [(1000 + i, " ".join(words(i, 60 + i % 40, "abcdefghijkl")), "en", "small", "", 0) for i in range(n)]
        described = quality_outliers.describe(spark.createDataFrame(rows, SCHEMA)).checkpoint()
        return [r.distance for r in quality_outliers.judge(described).where("doc_id BETWEEN 1000 AND 1050").orderBy("doc_id").collect()]

    assert max(abs(a - b) for a, b in zip(distances(199), distances(201))) < 0.2
