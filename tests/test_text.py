"""Tokenizer, pair counts and neighbour rankings on small lines built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexitrend.functions import tokens as tok
from lexitrend.operators import pairs

SENTENCE = "Theseus seemed to me to resemble Romulus in many particulars."


def _lines(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")


def _tokens(spark, lines, mode="punct"):
    return _lines(spark, lines).select(tok.tokens(F.col("line"), mode).alias("tokens"))


def _counts(df):
    return {(r[0], r[1]): r[2] for r in df.collect()}


def test_tokenize_punct_and_alpha(spark):
    lines = [
        "Don't stop—the well-known CAFÉ, 1st!",
        "“Quoted” snake_case",
        "a b\tc\u001cd",
        "... !!",
        "",
        None,
    ]
    df = _lines(spark, lines).select(
        "line_id", tok.tokens(F.col("line"), "punct").alias("p"), tok.tokens(F.col("line"), "alpha").alias("a")
    )
    got = {r.line_id: (r.p, r.a) for r in df.collect()}
    assert got[0] == (["dont", "stop—the", "wellknown", "café", "1st"], ["dont", "stopthe", "wellknown", "caf", "st"])
    assert got[1] == (["“quoted”", "snakecase"], ["quoted", "snakecase"])
    assert got[2] == (["a", "b", "c", "d"], ["a", "b", "c", "d"])
    assert got[3] == ([], [])
    assert got[4] == ([], [])
    assert got[5] == ([], [])


def test_tokenizer_matches_python_split_on_every_whitespace(spark):
    line = "x".join(chr(cp) for cp in tok.WHITESPACE_CODE_POINTS) + "end"
    got = _lines(spark, [line]).select(tok.tokens(F.col("line")).alias("t")).first().t
    assert got == line.lower().split()


def test_readme_sentence(spark):
    t = _tokens(spark, [SENTENCE])
    co = _counts(pairs.cooccurrence_counts(t))
    assert len(co) == 73 and sum(co.values()) == 81
    assert co[("theseus", "to")] == 2 and co[("theseus", "me")] == 1
    assert co[("to", "theseus")] == 1 and co[("to", "to")] == 1
    assert ("theseus", "theseus") not in co
    bi = _counts(pairs.bigram_counts(t))
    assert len(bi) == 9 and sum(bi.values()) == 9 and bi[("theseus", "seemed")] == 1
    d2 = _counts(pairs.skipgram_counts(t, 2))
    assert len(d2) == 17 and sum(d2.values()) == 17
    assert {b: n for (a, b), n in d2.items() if a == "to"} == {"me": 1, "resemble": 1, "romulus": 1, "to": 1}
    d3 = _counts(pairs.skipgram_counts(t, 3))
    assert len(d3) == 22 and sum(d3.values()) == 24
    assert {b: n for (a, b), n in d3.items() if a == "to"} == {"resemble": 2, "in": 1, "me": 1, "romulus": 1, "to": 1}


FIVE_LINES = ["a b a c", "b c", "", "solo", "a a a"]


def test_counts_do_not_depend_on_partitioning(spark, tiny):
    lines = spark.read.parquet(f"{tiny}/text_lines.parquet")
    a = pairs.cooccurrence_counts(lines.select(tok.tokens(F.col("line")).alias("tokens")))
    b = pairs.cooccurrence_counts(lines.repartition(7).select(tok.tokens(F.col("line")).alias("tokens")))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_long_line_is_paired_in_many_tasks(spark, monkeypatch):
    words = [f"w{i % 61}" for i in range(200)]
    lines = spark.createDataFrame([(1, words), (2, ["w1", "w2"]), (3, [])], "line_id long, tokens array<string>")
    whole = pairs.cooccurrence_counts(lines.select("tokens"))
    want = sorted(whole.collect())
    monkeypatch.setattr(pairs, "BLOCK_WORDS", 7)
    assert sorted(pairs.cooccurrence_counts(lines).collect()) == want
    tasks = pairs._block_pairs(lines, "tokens").select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_collocations_stand_out_from_chance(spark):
    by_chance = ["the sea", "the land", "a sea", "a land"] * 20
    t = _tokens(spark, ["new york"] * 20 + ["new sea", ""] + by_chance)
    found = {(r.word, r.next_word): r.g2 for r in pairs.collocations(pairs.bigram_counts(t)).collect()}
    assert set(found) == {("new", "york")} and found[("new", "york")] > pairs.MIN_RATIO
    assert pairs.collocations(pairs.bigram_counts(t.where("false"))).count() == 0


def test_word_report_reads_plain_text_books(spark, scratch):
    from pathlib import Path

    from lexitrend.plans import text_queries

    Path(scratch, "books").mkdir()
    Path(scratch, "books", "one.txt").write_text("a b a c\r\nb c\n\nsolo", encoding="utf-8")
    Path(scratch, "books", "two.txt").write_text("a a a\n", encoding="utf-8")
    report = text_queries.word_report(spark, f"{scratch}/books", f"{scratch}/report")
    got = {relation: {} for relation in ("same_line", "next", "near")}
    for r in report.collect():
        got[r.relation].setdefault(r.word, []).append((r.neighbor, r.n))
    assert got["next"] == {"a": [("a", 2), ("b", 1), ("c", 1)], "b": [("a", 1), ("c", 1)]}
    assert got["near"] == {"a": [("a", 4), ("b", 1), ("c", 1)], "b": [("c", 2), ("a", 1)]}
    assert got["same_line"]["b"] == [("a", 2), ("c", 2)]
    text = [r.value for r in spark.read.text(f"{scratch}/report/next").collect()]
    assert text == ['a\t[{"neighbor":"a","n":2},{"neighbor":"b","n":1},{"neighbor":"c","n":1}]', 'b\t[{"neighbor":"a","n":1},{"neighbor":"c","n":1}]']
