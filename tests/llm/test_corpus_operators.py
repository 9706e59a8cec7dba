"""Corpus operators on small made-up rows, against brute force and round trips."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm.boosting import fit_boosted_trees
from tallyframe.llm.fingerprints import add_fingerprints, build_lexicon, likeness
from tallyframe.llm.language import fit_languages, identify_languages
from tallyframe.llm.line_dedup import remove_repeated_lines
from tallyframe.llm.mixing import mix_documents, mixing_amounts
from tallyframe.llm.packing import pack
from tallyframe.llm.quality_rules import QualityRules, quality_verdicts
from tallyframe.llm.sharding import assign_shards, shard_starts, smallest_capacity
from tallyframe.llm.similarity_join import keep_one_of_each_class, overlapping_pairs, similarity_classes
from tallyframe.llm.url_filter import Rule, judge_urls
from tallyframe.llm.words import portions

# An extra column with a name that operators use for their own.
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _docs(spark, texts, sources=None, langs=None):
    rows = [
        (i, t, langs[i] if langs else None, sources[i] if sources else None, len(t or ""), "other")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and empty texts, a null id, repeated rows, ties, and a long text."""
    long = " ".join(f"w{i % 977}" for i in range(60_000))
    rows = [(1, None), (2, ""), (2, ""), (None, "one two three four five six"), (3, " \n\t\n \n"), (4, "short"), (4, "short"), (5, long)]
    return spark.createDataFrame([(i, t, None, None, None, None) for i, t in rows], DOCS)


def _prose(seed, n, words=400):
    rng = random.Random(seed)
    return " ".join(f"t{rng.randrange(words)}" for _ in range(n))


def test_words_match_a_regular_expression():
    texts = ["Ab  c\td\n", None, "", "é x y\x0bz", "  lead", "tail  "]
    for _, found in portions(pa.array(texts)):
        starts, ends = found.word_spans
        got = [found.data[a:b].tobytes().decode() for a, b in zip(starts, ends, strict=True)]
        assert got == [w for t in texts for w in WORD.findall(t or "")]
        assert np.diff(found.word_offsets).tolist() == [len(WORD.findall(t or "")) for t in texts]


def test_longest_url_rule_wins_and_parts_are_exact(spark):
    rules = [Rule("allow", "org"), Rule("block", "a.org", "/x/")]
    urls = ["http://B.a.ORG/x/1?q", "http://a.org/y", "http://nota.org/x/", "no scheme", None, "http://a.org", "ftp://h.net/p#f"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got[0] == ("b.a.org", "/x/1", "a.org/x/", "block")
    assert got[1] == ("a.org", "/y", "org/", "allow")
    assert got[2] == ("nota.org", "/x/", "org/", "allow")
    assert got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5][:3] == ("a.org", "", None)
    assert got[6][:3] == ("h.net", "/p", None)


def test_url_trees_learn_from_ruled_urls(spark):
    urls = [f"http://h{i}.good.org/page" for i in range(300)] + [f"http://h{i}.bad.org/{i * 7919}/{i}?a=1&b=2" for i in range(300)]
    urls += [f"http://n{i}.net/page" for i in range(40)] + [f"http://n{i}.net/{i * 7919}/{i}?a=1&b=2" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = [Rule("allow", "good.org"), Rule("block", "bad.org")]
    got = {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()}
    right = sum(got[i] == ("allow" if i < 640 else "block") for i in range(600, 680))
    assert right >= 76


def _classes_by_brute_force(texts):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words)} if 0 < len(words) < 5 else {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        shared = len(sets[i] & sets[j])
        if shared and 100 * shared >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((root[i], root[j]))
            root = [a if r == b else r for r in root]
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))]


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(3), ["", None, "a b", "A  b", "a b c"]
    for base in range(6):  # chains of edits, so that links reach the threshold from both sides
        words = _prose(base, 60 + 40 * base).split()
        for _ in range(12):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
            if rng.random() < 0.5:
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in similarity_classes(_docs(spark, texts)).collect())
    assert got == _classes_by_brute_force(texts)


def test_texts_without_an_id_link_others(spark):
    words = _prose(9, 100, 5_000).split()
    texts = [" ".join([*words[:100 - n], *(f"new{i}" for i in range(n))]) for n in (0, 8, 16)]
    docs = spark.createDataFrame([(1, texts[0]), (None, texts[1]), (3, texts[2])], "doc_id bigint, text string")
    assert {r.component_id for r in similarity_classes(docs).collect()} == {1}


def test_tree_finds_all_points_that_may_overlap():
    rng = np.random.default_rng(5)
    base = rng.poisson(3, (20, 16))
    points = np.concatenate([np.maximum(base + rng.integers(-1, 2, base.shape), 0) for _ in range(15)]) + 1
    sizes = points.sum(axis=1)
    want = {
        (i, j) for i, j in itertools.combinations(range(len(points)), 2)
        if 175 * np.minimum(points[i], points[j]).sum() >= 75 * (sizes[i] + sizes[j])
    }
    a, b = overlapping_pairs(points)
    assert {(min(p), max(p)) for p in zip(a.tolist(), b.tolist(), strict=True)} == want


def test_equal_texts_have_equal_fingerprints_and_edits_stay_near(spark):
    texts = [_prose(i, 300, 5_000) for i in range(60)]
    edited = [" ".join([*t.split()[:-6], "x1 x2 x3 x4 x5 x6"]) for t in texts]
    rows = spark.createDataFrame(list(zip(texts, edited, texts[1:] + texts[:1], strict=True)), "text string, edited string, other string")
    lexicon = build_lexicon(_docs(spark, [*texts, *texts, None, ""]))
    made = add_fingerprints(rows, lexicon, {"text": "a", "edited": "b", "other": "c"})
    got = made.select(likeness("a", "a").alias("x"), likeness("a", "b").alias("y"), likeness("a", "c").alias("z")).toPandas().to_numpy()
    assert (got[:, 0] == 1).all() and got[:, 1].mean() > 0.6 and got[:, 2].max() < 0.2


def test_repeated_lines_go_and_first_ones_stay(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny", "b\nc", "\n\n\n\n", "q\n\n\n\nr", None, "a\nb\nc\nd"]
    got = {r.doc_id: (r.text, r.n_chars) for r in remove_repeated_lines(_docs(spark, texts)).collect()}
    assert got == {0: ("a\nb\nc\nd", 7), 1: ("x\ny", 3), 2: ("b\nc", 3), 3: ("\n\n\n\n", 4), 4: ("q\n\n\n\nr", 6), 5: (None, 0), 6: ("", 0)}


def test_repeated_passages_go_wherever_they_stand_in_a_line(spark):
    def sentences(seed, n):
        return " ".join(_prose(seed * 100 + i, 12, 5_000) + "." for i in range(n))

    passage = sentences(1, 6)
    inside = [f"{sentences(2, 2)} {passage} {sentences(3, 2)}", f"{sentences(4, 2)} Then {passage} {sentences(5, 2)}\nend"]
    short = _prose(6, 60, 5_000)
    initials = ["one J. R. R. T. wrote this", "two J. R. R. T. wrote that"]
    texts = [*inside, short, short, *initials, f"{sentences(7, 1)}\n{passage}"]
    got = {r.doc_id: r.text for r in remove_repeated_lines(_docs(spark, texts)).collect()}
    last = passage.split(". ")[-1]
    assert got[0] == texts[0] and last in got[0]
    assert last not in got[1] and got[1].startswith(sentences(4, 2)) and got[1].endswith(sentences(5, 2) + "\nend")
    assert (got[2], got[3]) == (short, "")
    assert [got[4], got[5]] == initials
    assert got[6] == sentences(7, 1)


def test_languages_of_held_out_texts(spark):
    # Made-up languages: words over two alphabets.
    rng = random.Random(1)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    texts = [make("abcdefg") if i % 2 else make("fghijkl") for i in range(200)]
    langs = ["xa" if i % 2 else "xb" for i in range(200)]
    docs = _docs(spark, [*texts, None, "12 34"], langs=[*langs, "xa", "xb"])
    model = fit_languages(docs.where("doc_id % 5 != 0"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, model).collect()}
    assert all(got[i][0] == langs[i] for i in range(0, 200, 5))
    assert got[200] == got[201] == ("und", 0.0)


def test_shard_cuts_are_minimax():
    rng = random.Random(2)
    for _ in range(500):
        sizes, shards = [rng.choice([0, 1, 2, 3, 9, 50]) for _ in range(rng.randint(1, 8))], rng.randint(1, 5)
        n = len(sizes)
        largest = lambda cuts: max(sum(sizes[a:b]) for a, b in zip(cuts, (*cuts[1:], n), strict=True))
        best = min(largest((0, *c)) for k in range(min(shards, n)) for c in itertools.combinations(range(1, n), k))
        starts = shard_starts(sizes, shards)
        assert len(starts) <= shards and largest(starts) == smallest_capacity(sizes, shards) == best


def test_trees_keep_to_monotonic_constraints():
    rng = np.random.default_rng(1)
    x = rng.random((2_000, 2))
    y = (np.sin(8 * x[:, 0]) + x[:, 1] + rng.normal(0, 0.3, 2_000) > 0.8).astype(float)
    trees = fit_boosted_trees(x, y, monotone=(1, 0))
    for other in (0.1, 0.5, 0.9):
        line = np.column_stack([np.linspace(0, 1, 200), np.full(200, other)])
        assert (np.diff(trees.probability(line)) >= -1e-12).all()
    free = fit_boosted_trees(x, y, monotone=(0, 0))
    assert ((free.probability(x) > 0.5) == y).mean() > 0.85


def test_text_counts_match_brute_force(spark):
    texts = ["a b c d e f a b c d e x", "é #$\nline one\nline one\n \n \nline one", None, "", "a b c d e a b c d e a b c d e", _prose(1, 500, 4)]
    for row in quality_verdicts(_docs(spark, texts), QualityRules(None)).collect():
        text = texts[row.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_mix_meets_targets_to_the_word(spark):
    sources = [random.Random(i).choice(["a", "b", "c", None]) for i in range(200)]
    docs = _docs(spark, [_prose(i, 5 + i) for i in range(200)], sources)
    amounts = mixing_amounts(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    for _, group in amounts.groupby("source", dropna=False):
        assert abs(group["taken"].sum() - group["target"].iloc[0]) <= 1
        assert (group["taken"] <= 3 * group["size"]).all()
    assert abs(amounts.drop_duplicates("source")["target"].sum() - amounts["size"].sum()) < 1e-3
    mixed = mix_documents(docs).toPandas()
    words = mixed.groupby("doc_id")["text"].agg(lambda t: sum(len(WORD.findall(x)) for x in t))
    taken = amounts.set_index("doc_id")["taken"]
    assert words.to_dict() == taken[taken > 0].to_dict()


def test_windows_keep_to_capacity_and_hold_every_piece():
    rng = random.Random(4)
    sizes = [rng.randint(1, 512) for _ in range(400)]
    windows = pack(sizes, 2048)
    assert sorted(i for w in windows for i in w) == list(range(400))
    assert max(sum(sizes[i] for i in w) for w in windows) <= 2048
    assert len(windows) <= 1.03 * sum(sizes) / 2048 + 1
    assert pack([], 10) == []


def test_odd_and_empty_tables(spark, odd_docs):
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        assert similarity_classes(docs).count() == n
        assert assign_shards(docs, 3).count() == n
        assert mixing_amounts(docs).count() == n
        assert quality_verdicts(docs, QualityRules(None)).count() == n
        assert identify_languages(docs, fit_languages(docs)).count() == n
        assert remove_repeated_lines(docs).columns == mix_documents(docs).columns == docs.columns
        assert remove_repeated_lines(docs).count() == n
        kept = keep_one_of_each_class(docs)
        assert kept.columns == docs.columns and kept.count() <= n
        assert mix_documents(docs).count() >= 0
