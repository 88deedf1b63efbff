"""Word pipeline, text sinks, log parsing and book comparisons on rows built here."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.errors import AnalysisException

from quarry.operators import set_overlap
from quarry.plans import books, logs
from tests.conftest import write_tables

BOOK_SCHEMA = "book_id long, line_number long, value string"
LOG_SCHEMA = "log_file string, line_number long, received_at timestamp_ntz, value string"


def _books(spark, workdir, lines):
    rows = [(b, i + 1, text) for b, texts in lines.items() for i, text in enumerate(texts)]
    return write_tables(spark, workdir, book_lines=(rows, BOOK_SCHEMA))


def test_cleaning_order_on_an_edge_case_book(spark, workdir):
    data = _books(spark, workdir, {1: ["  The cat and the Cat.  ", "", "don’t stop—now  42 3.50 4th",
                                       "a\tb It is “the” end"]})
    counts = {r["word"]: r["n"] for r in books.word_frequencies(spark, data).collect()}
    assert counts == {"cat": 2, "the": 1, "it": 1, "dont": 1, "stopnow": 1, "4th": 1, "a\tb": 1, "end": 1}
    total = books.total_words(spark, data).first()
    assert (total["total"], total["distinct_words"]) == (9, 8)


def test_token_positions_count_empty_pieces(spark, workdir):
    data = _books(spark, workdir, {7: ["x  of y"]})
    toks = [(r["position"], r["word"]) for r in books.book_tokens(spark, data).orderBy("position").collect()]
    assert toks == [(1, "x"), (4, "y")]
    pairs = {(r["first"], r["second"]): r["n"] for r in books.word_bigram_counts(spark, data).collect()}
    assert pairs == {("x", "y"): 1}


def test_top_words_and_sample(spark, workdir):
    data = _books(spark, workdir, {1: ["b b a a c", "d e f g"]})
    top = [(r["rank"], r["word"], r["n"]) for r in books.top_words(spark, data, k=3).collect()]
    assert top == [(1, "b", 2), (2, "c", 1), (3, "d", 1)]
    sample = books.word_sample(spark, data, k=3, seed=1).collect()
    vocab = {r["word"]: r["n"] for r in books.word_frequencies(spark, data).collect()}
    assert len(sample) == 3 and all(vocab[r["word"]] == r["n"] for r in sample)
    assert books.word_sample(spark, data, k=99).count() == len(vocab)


def test_compact_text_writes_one_ordered_part_and_refuses_existing_target(spark, workdir):
    data = _books(spark, workdir, {2: ["z", "\u00a0", "y"], 1: ["x", "\t", " "]})
    target = f"{workdir}/out"
    back = [r["value"] for r in books.compact_text(spark, data, target).collect()]
    parts = [f for f in os.listdir(target) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(target, parts[0]), encoding="utf-8") as fh:
        assert fh.read().split("\n")[:4] == ["x", "z", "\u00a0", "y"]
    assert sorted(back) == sorted(["x", "z", "\u00a0", "y"])
    with pytest.raises(AnalysisException):
        books.compact_text(spark, data, target)


def test_similar_books_match_brute_force_jaccard(spark, workdir):
    vocab = {1: "alpha beta gamma delta", 2: "alpha beta gamma epsilon", 3: "zeta eta theta",
             4: "alpha beta gamma delta epsilon", 5: "zeta eta theta iota kappa lambda"}
    data = _books(spark, workdir, {b: [text] for b, text in vocab.items()})
    got = {(r["book_a"], r["book_b"]): (round(r["jaccard"], 9), r["common"])
           for r in books.similar_book_pairs(spark, data, threshold=0.5).collect()}
    expected = {}
    for a, b in itertools.combinations(sorted(vocab), 2):
        sa, sb = set(vocab[a].split()), set(vocab[b].split())
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.5:
            expected[(a, b)] = (round(j, 9), len(sa & sb))
    assert got == expected


def test_distinctive_words_score_and_duplicates(spark, workdir):
    line = "a line that is long enough to count"
    data = _books(spark, workdir, {1: ["apple apple pear", line], 2: ["pear plum", "  " + line]})
    top = {(r["book_id"], r["rank"]): (r["word"], r["score"]) for r in books.distinctive_words(spark, data).collect()}
    assert top[(1, 1)][0] == "apple" and top[(2, 1)][0] == "plum"
    dup = books.duplicate_text_lines(spark, data).collect()
    assert [(r["line_text"], r["occurrences"], r["books"], r["first_book"], r["first_line"]) for r in dup] == \
        [(line, 2, 2, 1, 2)]


def _ts(minute, second=0):
    return dt.datetime(2024, 3, 1, 0, minute, second)


def _entry(level, minute, text, logger="Svc"):
    return f"[{level}] 2024-03-01 00:{minute:02d}:00.000 [main] {logger} - {text}"


def test_log_entries_attach_traces_and_quarantine_orphans(spark, workdir):
    # Made-up log lines for the test.
    rows = [("h1", 1, _ts(0), "\tat orphan.Trace"),
            ("h1", 2, _ts(1), _entry("ERROR", 1, "boom id=42")),
            ("h1", 3, _ts(1), "java.lang.IllegalStateException: boom"),
            ("h1", 4, _ts(1), ""),
            ("h1", 5, _ts(1), "\tat a.b.C(C.java:1)"),
            ("h1", 6, _ts(2), _entry("INFO ", 2, "ok")),
            ("h1", 6, _ts(50), _entry("INFO ", 2, "ok")),
            ("h1", 7, _ts(30), _entry("ERROR", 9, "late [DEBUG] too"))]
    data = write_tables(spark, workdir, app_log_lines=(rows, LOG_SCHEMA))
    entries = {r["line_number"]: r for r in logs.parsed_log_entries(spark, data, f"{workdir}/p").collect()}
    assert sorted(entries) == [2, 6, 7]
    assert entries[2]["extra_lines"] == 2
    assert entries[2]["detail"] == "java.lang.IllegalStateException: boom\n\tat a.b.C(C.java:1)"
    assert entries[6]["level"] == "INFO" and entries[6]["detail"] is None
    quarantine = spark.read.parquet(f"{workdir}/p/quarantine").collect()
    assert [r["line_number"] for r in quarantine] == [1]
    union = logs.log_level_union(spark, data).collect()
    assert sorted(r["source"] for r in union) == ["DEBUG", "ERROR", "ERROR"]
    late = [r["line_number"] for r in logs.late_log_lines(spark, data).collect()]
    assert late == [7]
    counts = {r["level"]: r["n"] for r in logs.log_level_counts(spark, data).collect()}
    assert counts == {"ERROR": 2, "INFO": 1}


def test_log_union_text_refuses_existing_target(spark, workdir):
    rows = [("h1", 1, _ts(1), _entry("DEBUG", 1, "x")), ("h1", 2, _ts(2), _entry("ERROR", 2, "y"))]
    data = write_tables(spark, workdir, app_log_lines=(rows, LOG_SCHEMA))
    target = f"{workdir}/text"
    assert sorted(r["value"] for r in logs.log_union_to_text(spark, data, target).collect()) == \
        sorted(r[3] for r in rows)
    with pytest.raises(AnalysisException):
        logs.log_union_to_text(spark, data, target)


def test_alert_callback_is_called_for_every_error_line(spark, workdir):
    rows = [("h1", i, _ts(i), _entry("ERROR" if i % 2 else "INFO ", i, "m")) for i in range(1, 11)]
    rows.append(rows[0])
    data = write_tables(spark, workdir, app_log_lines=(rows, LOG_SCHEMA))
    calls = spark.sparkContext.accumulator(0)

    def callback(row):
        calls.add(1)

    out = logs.error_alert_delivery(spark, data, callback).first()
    assert (out["selected"], out["distinct_lines"]) == (6, 5)
    assert calls.value >= 6


def test_error_bursts_split_on_gaps_over_five_minutes(spark, workdir):
    minutes = [0, 4, 9, 15, 16]
    rows = [("h1", i + 1, _ts(m), _entry("ERROR", m, "e")) for i, m in enumerate(minutes)]
    data = write_tables(spark, workdir, app_log_lines=(rows, LOG_SCHEMA))
    bursts = sorted((r["first_line"], r["errors"]) for r in logs.error_bursts(spark, data).collect())
    assert bursts == [(1, 3), (4, 2)]


def test_messages_differing_only_in_values_share_a_template(spark, workdir):
    # Made-up log messages for the test.
    texts = ["Payment declined for order 45150: code 631", "Payment declined for order 7: code 12",
             "User abc logged in from 10.0.0.1", "User abc logged in from 192.168.1.20"]
    rows = [("h1", i + 1, _ts(i), _entry("WARN ", i, t)) for i, t in enumerate(texts)]
    data = write_tables(spark, workdir, app_log_lines=(rows, LOG_SCHEMA))
    got = {(r["level"], r["template"]): r["entries"] for r in logs.log_message_templates(spark, data).collect()}
    assert got == {("WARN", "Payment declined for order <NUM>: code <NUM>"): 2,
                   ("WARN", "User abc logged in from <IP>"): 2}


def test_entry_times_ignore_the_session_time_zone(spark, workdir):
    rows = [("h1", 1, dt.datetime(2024, 3, 10, 2, 31), "[ERROR] 2024-03-10 02:30:00.123 [t] L - in a DST gap")]
    data = write_tables(spark, workdir, app_log_lines=(rows, LOG_SCHEMA))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        entry = logs.parsed_log_entries(spark, data, f"{workdir}/p").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert entry["event_time"] == dt.datetime(2024, 3, 10, 2, 30, 0, 123000)


def test_similar_books_at_exactly_the_threshold(spark, workdir):
    names = [f"{a}{b}" for a in "bcdfghjklm" for b in "npqrstvwxz"]
    lines = [(1, 1, " ".join(names)), (2, 1, " ".join(names[:55]))]
    write_tables(spark, workdir, book_lines=(lines, "book_id bigint, line_number bigint, value string"))
    pairs = books.similar_book_pairs(spark, workdir, 0.55).collect()
    assert [(r["book_a"], r["book_b"], r["common"]) for r in pairs] == [(1, 2, 55)]


def test_similar_sets_in_several_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(set_overlap, "BLOCK_SETS", 4)
    rng = random.Random(3)
    base = rng.sample(range(1, 100_000), 40)
    sets = {i: set(rng.sample(base, 30)) | {rng.randrange(1, 100_000)} for i in range(-5, 14)}
    members = spark.createDataFrame([(i, m) for i, s in sets.items() for m in s], "set_id long, member long")
    sizes = spark.createDataFrame([(i, len(s)) for i, s in sets.items()], "set_id long, size long")
    got = {(r["set_a"], r["set_b"]): (r["jaccard"], r["common"])
           for r in set_overlap.similar_set_pairs(members, sizes, 0.6).collect()}
    expected = {(a, b): (len(sets[a] & sets[b]) / len(sets[a] | sets[b]), len(sets[a] & sets[b]))
                for a, b in itertools.combinations(sorted(sets), 2)}
    assert got == {pair: v for pair, v in expected.items() if v[0] >= 0.6} and got


def test_written_lines_keep_carriage_returns(spark, workdir):
    lines = [(1, 1, "a\rb"), (1, 2, "c\r")]
    write_tables(spark, workdir, book_lines=(lines, "book_id bigint, line_number bigint, value string"))
    assert [r["value"] for r in books.compact_text(spark, workdir).collect()] == ["a\rb", "c\r"]
