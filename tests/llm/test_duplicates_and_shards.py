"""Exact, line and near duplicates and shards against brute force, on rows made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, jobs, line_dedup, sharding, simhash
from quarry.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, code string, n_chars bigint"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", len(t or "")) for i, t in rows], SCHEMA)


def test_exact_duplicates_over_two_batches(spark, workdir):
    index = exact_dedup.DigestIndex(spark, f"{workdir}/index", 4)
    first = _docs(spark, [(5, "a b"), (2, "ab"), (3, "a  b"), (7, None), (8, " \n"), (3, "a  b")])
    rows = exact_dedup.drop_seen_texts(first, index).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in rows) == [
        (2, 3, 4, False), (3, 3, 4, False), (3, 3, 4, True), (5, 3, 4, False),
        (7, 8, 2, False), (8, 8, 2, True)]
    later = exact_dedup.drop_seen_texts(_docs(spark, [(9, "ab"), (10, "new")]), index).collect()
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in later} == {(9, 3, False), (10, 10, True)}
    assert index.rows().count() == 3
    assert exact_dedup.drop_seen_texts(_docs(spark, []).limit(0), index).count() == 0


def test_texts_of_earlier_batches_go_even_without_ids(spark, workdir):
    index = exact_dedup.DigestIndex(spark, f"{workdir}/named", 2)
    kept = lambda batch, rows: sorted(r["kept"] for r in exact_dedup.drop_seen_texts(
        _docs(spark, rows), index, batch).collect())
    assert kept("monday", [(None, "same"), (4, "other")]) == [True, True]
    assert kept("tuesday", [(None, "same"), (4, "other"), (None, "new")]) == [False, False, True]
    assert kept("monday", [(None, "same"), (4, "other")]) == [True, True]
    small = index.compacted(f"{workdir}/compacted")
    assert sorted(map(str, small.rows().collect())) == sorted(map(str, index.rows().collect()))


def test_similar_documents_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c d", "x", 1), (2, "a b c d", "y", 2), (3, "other words here", "z", 3)],
                                 "doc_id long, text string, kept_text_code string, row int")
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["kept_text_code"] for r in kept.collect()) == ["x", "z"]


def _words(line):
    return set(line.replace("\t", " ").split(" ")) - {""}


def test_short_lines_stay_once(spark):
    rows = [(3, "Read more\nthird"), (1, "Read more\n\nfirst of all"), (2, " Read\tmore \n\nRead less"),
            (4, "Read more"), (5, "more Read\nfirst of all\nsecond"), (6, "\n")]
    kept = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(_docs(spark, rows)).collect()}
    assert kept == {1: "Read more\n\nfirst of all", 2: "\nRead less", 3: "third", 5: "second", 6: "\n"}


@pytest.mark.parametrize("size, goes", [(8, False), (9, True), (12, True), (20, True), (40, True)])
def test_a_line_with_one_changed_word_goes(spark, size, goes):
    words = [f"w{i}" for i in range(size)]
    changed = words[:size // 2] + ["other"] + words[size // 2 + 1:]
    # ``places`` and ``gone`` are names that the removal uses itself; here they are just extra.
    docs = spark.createDataFrame([(1, " ".join(words), "p", 1), (2, " ".join(changed), "q", 2)],
                                 "doc_id bigint, text string, places string, gone int")
    kept = line_dedup.remove_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["places"] for r in kept.collect()} == ({1: "p"} if goes else {1: "p", 2: "q"})


def test_line_removal_equals_comparing_all_lines(spark):
    rng = np.random.default_rng(4)
    base = [[f"w{i}" for i in rng.integers(0, 90, rng.integers(2, 60))] for _ in range(12)]
    rows = []
    for doc in range(40):
        lines = []
        for _ in range(rng.integers(0, 4)):
            words = list(base[rng.integers(len(base))])
            for _ in range(rng.integers(0, 6)):
                words[rng.integers(len(words))] = str(rng.integers(9))
            lines.append(" ".join(words))
        rows.append((doc, "\n".join(lines)))
    rows += [(40, None), (41, "")]
    places = [(d, p, line, _words(line)) for d, t in rows for p, line in enumerate((t or "").split("\n"))]
    expected = {}
    for k, (doc, place, line, words) in enumerate(places):
        if not any(words and other and 5 * len(words & other) >= 4 * len(words | other)
                   for *_, other in places[:k]):
            expected.setdefault(doc, []).append(line)
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(_docs(spark, rows)).collect()}
    texts = dict(rows)
    for doc, text in rows:
        left = "\n".join(expected.get(doc, []))
        if left.strip() or not (text or "").strip():
            assert (got[doc] or "") == left, doc
        else:
            assert doc not in got
    assert got[40] is None and texts[40] is None


def test_lines_that_only_share_frequent_words_are_not_paired(spark, workdir):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(f"w{k}" for k in rng.choice(2000, 150, replace=False))) for i in range(600)]
    rows.append((600, rows[7][1].replace(" ", " other ", 1)))
    distinct = line_dedup._distinct_lines(line_dedup._lines(_docs(spark, rows)))
    meetings = line_dedup._meetings(distinct)
    first = line_dedup._pairs_with_earliest(meetings)
    others = line_dedup._other_pairs(meetings, distinct.select("code").limit(0))
    assert 1 <= first.union(others).distinct().count() <= 10


def test_short_lines_that_differ_in_one_word_are_not_paired(spark):
    rows = [(i, f"see item number {i + 100} in our new list") for i in range(60)]  # 7 of 9 words shared
    rows.append((60, rows[7][1] + " today"))
    distinct = line_dedup._distinct_lines(line_dedup._lines(_docs(spark, rows)))
    meetings = line_dedup._meetings(distinct)
    pairs = line_dedup._pairs_with_earliest(meetings).union(
        line_dedup._other_pairs(meetings, distinct.select("code").limit(0))).distinct()
    assert 1 <= pairs.count() <= 100  # of 1,830


def test_long_lines_are_only_paired_if_they_are_similar_as_a_whole(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(60):  # any two differ in 28 of 180 words, similar ones in 20 at most
        words = [f"w{k}" for k in range(90)]
        for k in rng.choice(90, 7, replace=False):
            words[k] = f"x{i}-{k}"
        rows.append((i, " ".join(words)))
    rows.append((60, rows[7][1] + " today"))
    distinct = line_dedup._distinct_lines(line_dedup._lines(_docs(spark, rows)))
    meetings = line_dedup._meetings(distinct)
    pairs = line_dedup._pairs_with_earliest(meetings).union(
        line_dedup._other_pairs(meetings, distinct.select("code").limit(0))).distinct()
    assert 1 <= pairs.count() <= 900  # of 1,830


def test_components_of_chains_stars_and_pairs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = spark.createDataFrame(chain + [(1, k) for k in range(2, 50)] + [(70, 71), (9, 9)],
                                  "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {k: 1 for k in range(1, 50)} | {k: 100 for k in range(100, 161)} | {70: 70, 71: 70}
    assert connected_components(links.limit(0)).count() == 0


@pytest.mark.parametrize("group", [1024, 8])
def test_close_fingerprints_form_the_right_groups(spark, monkeypatch, group):
    monkeypatch.setattr(simhash, "GROUP", group)
    rng = np.random.default_rng(6)
    codes = rng.integers(0, 1 << 63, 30, dtype=np.uint64).tolist()
    for code in codes[:10] * 8:
        for bit in rng.integers(0, 64, rng.integers(0, 5)).tolist():
            code ^= 1 << bit
        codes.append(code)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    rows = spark.createDataFrame(list(enumerate(signed)), "doc_id bigint, fingerprint bigint")
    group_of = list(range(len(codes)))
    for _ in codes:
        for i, a in enumerate(codes):
            group_of[i] = min(group_of[j] for j, b in enumerate(codes) if (a ^ b).bit_count() <= 3)
    got = {r["doc_id"]: r["component_id"] for r in simhash.group_similar(rows).collect()}
    assert got == dict(enumerate(group_of))


def test_one_similar_document_stays(spark):
    text = " ".join(f"w{i}" for i in range(400))
    docs = _docs(spark, [(4, text), (3, text), (3, text), (9, "other words here"), (6, None), (5, "")])
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 5, 9]


def test_unrelated_documents_stay_without_ids_and_with_reused_ids(spark):
    texts = [" ".join(f"{c}{i}" for i in range(300)) for c in "abcdef"]
    docs = _docs(spark, [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]),
                         (7, texts[3]), (None, texts[4]), (8, texts[4]), (7, texts[5]), (2, texts[5])])
    kept = sorted((texts.index(r["text"]), r["doc_id"]) for r in simhash.keep_one_per_group(docs).collect())
    assert kept == [(0, None), (1, None), (2, 7), (3, 7), (4, 8), (5, 2)]


def test_shards_fit_their_limit_even_for_identical_rows(spark, workdir):
    rows = [(1, "x" * 100)] * 300 + [(i, "y" * i) for i in range(300)] + [(None, None), (7, "z" * 5000)]
    docs = _docs(spark, rows)
    placed = sharding.write_shards(docs, f"{workdir}/shards", 3000).collect()
    assert len(placed) == len(rows)
    shards = {}
    for r in placed:
        shards.setdefault(r["shard"], []).append(r["bytes"])
    assert all(sum(s) <= 3000 or len(s) == 1 for s in shards.values())
    assert all((r["shard_bytes"], r["shard_rows"], r["depth"])
               == (sum(shards[r["shard"]]), len(shards[r["shard"]]), len(r["shard"])) for r in placed)
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    # Only shards that were too large have been split.
    for name in names:
        before = [size for other in names if other.startswith(name[:-1]) for size in shards[other]]
        assert not name or sum(before) > 3000 and len(before) > 1
    back = spark.read.parquet(f"{workdir}/shards")
    assert back.select(F.countDistinct("shard_bits")).first()[0] == len(shards)
    assert sorted(map(str, back.select(docs.columns).collect())) == sorted(map(str, docs.collect()))


def test_rows_with_nulls_in_other_columns_stay_apart(spark, workdir):
    rows = [(1, "t", "web", None, "a"), (1, "t", None, "web", "a"), (1, "t", None, "web", "a")]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, row_key string, shard_bits string")
    assert sharding.write_shards(docs, f"{workdir}/nulls", 1).count() == 3
    back = spark.read.parquet(f"{workdir}/nulls").select(docs.columns)
    assert sorted(map(str, back.collect())) == sorted(map(str, docs.collect()))


def test_an_empty_table_has_no_shards(spark, workdir):
    docs = _docs(spark, []).limit(0)
    assert sharding.write_shards(docs, f"{workdir}/none", 10).collect() == []


def test_sharding_job_writes_all_documents(spark, workdir, monkeypatch):
    rows = [(1, "same text")] * 50 + [(2, "other"), (None, None)]
    _docs(spark, rows).write.parquet(f"{workdir}/documents.parquet")
    monkeypatch.setattr(jobs, "scratch_path", lambda spark, name: f"{workdir}/{name}")
    assert jobs.document_shards(spark, workdir).count() == len(rows)
    back = spark.read.parquet(f"{workdir}/shards").select("doc_id", "text").collect()
    assert sorted(map(str, back)) == sorted(map(str, spark.createDataFrame(
        rows, "doc_id bigint, text string").collect()))


def test_near_copies_in_a_large_group_go_and_links_outside_it_stay(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words)]
    for i in range(45):  # one other word each, at different places
        texts.append(" ".join(words[:i + 8] + [f"x{i}"] + words[i + 9:]))
    texts.append(" ".join(f"v{i}" for i in range(30)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    sets = [set(t.split()) for t in texts]
    expected = {i for i, s in enumerate(sets)
                if not any(5 * len(s & e) >= 4 * len(s | e) for e in sets[:i])}
    got = {r["doc_id"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == expected
