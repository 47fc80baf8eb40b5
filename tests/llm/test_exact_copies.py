"""Exact copies against a dictionary of texts; all rows are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from fleetline.llm.exact_copies import IDENTIFIERS, chunks, drop_copies, find_copies


def made_up_rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)

    def text(sentences: int) -> str:
        words = "form animal été 日本。 stop keep Up! on\n zéro? map".split(" ")
        return "".join(" ".join(rng.choice(words) for _ in range(rng.randrange(3, 20))) + ". " for _ in range(sentences))

    texts = [None, "", " ", "a", "A", "x" * 20_000, "x" * 19_999 + "y", *(text(rng.randrange(1, 60)) for _ in range(40))]
    texts += [texts[-1][:-1], texts[-2] + "\n", text(3000)]
    rows = list(enumerate(texts + rng.choices(texts, k=80)))
    return rows + [(None, "a"), (None, None), (3, "a"), (3, "a"), (None, "alone"), (None, "two"), (None, "two")]


def test_chunks_join_to_the_text_and_survive_an_insertion(spark):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, "id long, text string").where("text IS NOT NULL")
    assert table.where(F.array_join(chunks(F.col("text")), "") != F.col("text")).count() == 0
    long = max((t for _, t in rows if t and t[0] != "x"), key=len)
    a, b = (set(r.c) for r in spark.createDataFrame([(long,), ("An inserted start. " + long,)], "text string").select(chunks(F.col("text")).alias("c")).collect())
    assert len(a) > 50 and len(a & b) > 0.9 * len(a)


def check(found, rows):
    groups = defaultdict(list)
    for identity, text in rows:
        groups[text or ""].append(identity)
    got = defaultdict(list)
    for row in found:
        got[row.text_sha256].append(row)
    assert len(found) == len(rows) and len(got) == len(groups)
    for text, members in groups.items():
        own = got[hashlib.sha256(text.encode()).hexdigest()]
        keep = max((m for m in members if m is not None), default=None)
        assert sorted(map(str, members)) == sorted(str(r.doc_id) for r in own)
        assert {(r.keep_id, r.group_size) for r in own} == {(keep, len(members))}
        assert [r.doc_id for r in own if r.kept] == [keep]


def test_groups_match_equal_texts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"row": F.lit(1), "recipe": F.lit("x"), "kept": F.lit(0)})
    check(find_copies(docs.repartition(5), "doc_id").collect(), rows)
    assert find_copies(docs.limit(0), "doc_id").count() == 0
    kept = drop_copies(docs, "doc_id")
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({text or "" for _, text in rows})


def test_chunks_that_share_a_name_get_longer_ones(spark):
    """Naming chunks by their length alone would take different texts for copies."""
    rows = [(1, "ab"), (2, "ba"), (3, "ab")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check(find_copies(docs, "doc_id", identifiers=(F.length, IDENTIFIERS[0])).collect(), rows)
