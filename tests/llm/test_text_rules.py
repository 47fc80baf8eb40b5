"""Text operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fleetline.llm.decontamination import mark_contamination
from fleetline.llm.line_spread import remove_boilerplate
from fleetline.llm.near_duplicates import Forest, keep_one_of_each, link_near_duplicates
from fleetline.llm.quality_rules import COUNTS, judge_quality, text_counts

ODD_TEXTS = [None, "", " \n\t ", "one", "É é\x1cx a b", "a b c a b c a b c", "x\nx\n\nx \nx", "# $5 <b> | %\n&&", "\n" * 50]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up_texts(n: int, seed: int) -> list[str]:
    """Random texts of few words, of which some copy or vary earlier ones."""
    rng, texts = random.Random(seed), []
    for i in range(n):
        if i > 5 and rng.random() < 0.4:
            copied = rng.choice(texts).split(" ")
            for _ in range(rng.randrange(3)):
                copied[rng.randrange(len(copied))] = rng.choice("red Green blue 7 été".split())
            texts.append(" ".join(copied))
        else:
            texts.append(" ".join(rng.choice("the Cat sat on a mat, dog. ran far été 7 x".split()) for _ in range(rng.randrange(1, 90))))
    return texts


def expected_counts(text: str | None) -> tuple[int, ...]:
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(found, found[1:], found[2:], strict=False))
    repeated = {i + k for i in range(len(found) - 2) if runs[tuple(found[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_match_brute_force(spark):
    texts = ODD_TEXTS + made_up_texts(60, 1) + ["a b c " * 30_000]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for row in table.select("id", text_counts("text").alias("c")).collect():
        assert tuple(row.c[name] for name in COUNTS) == expected_counts(texts[row.id])


def test_limits_follow_the_source(spark):
    """One source uses many symbols throughout; the same text stands out in another."""
    rng = random.Random(2)

    def text(share: float) -> str:
        return " ".join(f"w{rng.randrange(10**6)}" + "#" * (rng.random() < share) for _ in range(100))

    rows = [(i, text(0.5 if i % 2 else 0.0), "en", "code" if i % 2 else "news") for i in range(400)]
    rows += [(1000, text(0.5), "en", "news"), (1001, text(0.5), "en", "code"), (1002, None, None, None)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string, source string").withColumn("quality", F.lit(1))
    kept = {r.id: r.quality.kept for r in judge_quality(docs).collect()}
    assert not kept[1000] and kept[1001] and not kept[1002]
    assert all(kept[i] for i in range(400))
    assert judge_quality(docs.limit(0)).count() == 0


def test_similar_texts_match_brute_force(spark):
    texts = ODD_TEXTS + made_up_texts(150, 4)
    grams = []
    for text in texts:
        found = words(text)
        grams.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    links, group = [0] * len(texts), list(range(len(texts)))
    for i, a in enumerate(grams):
        for j, b in enumerate(grams[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r.id: (r.class_id, r.n_links) for r in link_near_duplicates(docs, "id").collect()}
    assert found == {i: (group[i], links[i]) for i in range(len(texts))}
    assert link_near_duplicates(docs.limit(0), "id").count() == 0


def test_prefixes_shorten_until_the_recall_is_met():
    forest = Forest()
    tight, loose = np.array([0.97]), np.array([0.8])
    assert forest.prefix(tight, np.array([5000]), forest.depth) == forest.depth
    assert forest.prefix(loose, np.array([5000]), forest.depth) == forest.prefix(loose[:0], loose[:0], forest.depth) == 6
    assert 6 < forest.prefix(np.append(tight, loose), np.array([5000, 500]), forest.depth) <= forest.depth
    assert forest.prefix(loose, np.array([5000]), 6) == 6


def test_links_found_among_documents(spark, data_root):
    """Recall and precision of links on whole documents, against all pairs with a common run of words."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    holders, sizes = {}, {}
    for row in docs.collect():
        found = words(row.text)
        grams = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
        sizes[row.doc_id] = len(grams)
        for gram in grams:
            holders.setdefault(gram, []).append(row.doc_id)
    common = Counter((a, b) for ids in holders.values() if len(ids) > 1 for a in ids for b in ids if a != b)
    expected = Counter(a for (a, b), n in common.items() if n >= 0.8 * (sizes[a] + sizes[b] - n))
    found = {r.doc_id: r.n_links for r in link_near_duplicates(docs, "doc_id").collect()}
    assert all(found[i] <= expected[i] for i in found)
    assert sum(found.values()) >= 0.99 * sum(expected.values()) > 0


def test_repeated_and_missing_identities_stay_documents_of_their_own(spark):
    one, other = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "ab")
    rows = [(1, one), (1, other), (2, f"{other} end"), (None, f"{one} end"), (3, f"{one} stop"), (None, "alone"), (5, one)]
    found = link_near_duplicates(spark.createDataFrame(rows, "id long, text string"), "id").collect()
    assert sorted((r.id or 0, r.class_id or 0, r.n_links) for r in found) == sorted(
        [(1, 1, 3), (1, 1, 1), (2, 1, 1), (0, 1, 3), (3, 1, 3), (0, 0, 0), (5, 1, 3)]
    )
    docs = spark.createDataFrame([*rows, rows[0], (3, "unlike all others"), rows[5]], "id long, text string")
    kept = sorted((r.id or 0, r.text) for r in keep_one_of_each(docs, "id").collect())
    assert kept == [(0, "alone"), (1, one), (1, other), (3, "unlike all others")]


def test_one_near_copy_stays_where_identities_repeat_or_are_missing(spark):
    one, other = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "ab")
    rows = [(1, one), (1, f"{one} end"), (1, f"{one} stop"), (None, other), (None, f"{other} end"), (None, other)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "id long, text string"), "id").collect()
    assert sorted((r.id or 0, r.text[0]) for r in kept) == [(0, "b"), (1, "a")]


def test_large_group_of_near_copies_keeps_every_link(spark):
    base = " ".join(f"w{i}" for i in range(40))
    docs = spark.range(2300).select("id", F.concat(F.lit(f"{base} end"), (F.col("id") % 1150).cast("string")).alias("text"))
    found = link_near_duplicates(docs, "id").groupBy("class_id", "n_links").count().collect()
    assert [tuple(row) for row in found] == [(0, 2299, 2300)]


def test_benchmark_passages_match_brute_force(spark):
    rng = random.Random(5)
    items = [(str(i), " ".join(f"q{rng.randrange(40)}" for _ in range(n))) for i, n in enumerate([13, 14, 30, 5, 2, 1, 12])]
    items += [("none", None), ("empty", "..."), (None, items[2][1]), items[0]]
    texts = list(ODD_TEXTS)
    for _ in range(80):
        parts = [" ".join(f"Q{rng.randrange(40)}" for _ in range(rng.randrange(60)))]
        for _ in range(rng.randrange(3)):
            found = (rng.choice(items)[1] or "").split(" ")
            begin = rng.randrange(len(found))
            parts.append(" ".join(found[begin : begin + rng.randrange(40)]))
        texts.append("; ".join(parts))
    texts += texts[-3:]

    def expected(text: str | None) -> tuple[int, int, list[str]]:
        found, hit, seen = words(text), set(), set()
        for name, item in items:
            wanted = words(item)
            size = min(13, len(wanted))
            runs = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
            for i in range(len(found) - size + 1):
                if tuple(found[i : i + size]) in runs:
                    hit.update(range(i, i + size))
                    seen |= {name} - {None}
        return len(found), len(hit), sorted(seen)

    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("key", F.lit(0))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for row in mark_contamination(docs, benchmark).collect():
        n_words, n_hit, seen = expected(texts[row.id])
        assert (row.overlap.n_words, row.overlap.n_hit, row.overlap["items"]) == (n_words, n_hit, seen)
        assert row.overlap.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)
    assert mark_contamination(docs, benchmark.limit(0)).where("overlap.n_hit > 0").count() == 0
    assert mark_contamination(docs.limit(0), benchmark).count() == 0


def test_lines_on_many_sites_go(spark):
    rows = [(f"own {i}\nshared by all\n\nshared by {i % 3}", f"site{i % 12}") for i in range(60)]
    rows += [("shared by all", "site1"), (None, "site2"), ("", "site3"), ("shared by all\nlast", None)]
    docs = spark.createDataFrame(rows, "text string, source string").withColumn("line", F.lit("x"))
    sites = {}
    for text, site in rows:
        for line in (text or "").split("\n"):
            sites.setdefault(line, set()).update({site} - {None})
    found = remove_boilerplate(docs, min_sites=5).collect()
    expected = [
        None if text is None else "\n".join(x for x in text.split("\n") if not x.strip() or len(sites[x]) < 5) for text, _ in rows
    ]
    assert sorted(map(str, (r.text for r in found))) == sorted(map(str, expected))
    assert sum(r.removed_lines for r in found) == 62
    assert remove_boilerplate(docs.limit(0)).count() == 0


def test_passages_on_two_sites_stay_once(spark):
    shared, own, short = (" ".join(f"{letter}{i}" for i in range(n)) for letter, n in [("p", 51), ("q", 51), ("r", 50)])
    rows = [(i, f"start {i}\n{shared}\n{short}\n{shared}", f"site{i % 2}") for i in range(6)]
    rows += [(i, f"{own}\nend", "site0") for i in (6, 7)] + [(i, f"copied {shared}", f"site{i % 3}") for i in range(8, 14)]
    docs = spark.createDataFrame(rows, "id long, text string, source string")
    found = {r.id: r for r in remove_boilerplate(docs, identity=("id",)).collect()}
    assert sorted(found[i].removed_lines for i in range(6)) == [1, 2, 2, 2, 2, 2]
    assert all(found[i].text.split("\n")[0] == f"start {i}" and short in found[i].text for i in range(6))
    assert [found[i].text for i in (6, 7)] == [f"{own}\nend"] * 2
    assert sorted(found[i].text for i in range(8, 14)) == [""] * 5 + [f"copied {shared}"]


def test_long_text_of_common_lines_keeps_its_own(spark):
    """A text of 30,000 lines, most of them common, with its own lines at both ends and between."""
    rows = [("\n".join(f"own {site}" if i % 1000 in (0, 999) else f"common {i % 7000}" for i in range(30_000)), site) for site in range(4)]
    found = remove_boilerplate(spark.createDataFrame(rows, "text string, source int"), min_sites=3).collect()
    assert sorted((r.source, r.text, r.removed_lines) for r in found) == [
        (site, "\n".join([f"own {site}"] * 60), 29_940) for site in range(4)
    ]
