"""Word-association jobs over a corpus of lines.

Each public function takes ``(spark, tables_dir)``, reads the corpus tables
there (``text_lines`` or ``documents``) and returns the job's result; jobs
whose output is a written file also replace it at a fixed path (see
:mod:`lexitrend.sources.publish`). The ``*_SQL`` constants state the same
results in DuckDB SQL over views named like the tables; the tests compare the
jobs with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrend import session
from lexitrend.functions import tokens as tok
from lexitrend.operators import approx, neighbors, pairs
from lexitrend.sources import corpus, publish, sinks
from lexitrend.sources.tables import read_table

# Default ranking sizes and distances of the text jobs.
TOP_COOCCURRING_K = 3
TOP_NEXT_K = 10
TOP_WITHIN_DISTANCE_K = 10
WITHIN_DISTANCE = 2
KEYWORDS_K = 10


def _text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def _document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.document_lines(read_table(spark, tables_dir, "documents"))


def _tokens(lines: DataFrame, mode: str = "punct") -> DataFrame:
    """Each line's tokens, with the columns that name the line."""
    return lines.select(*[c for c in lines.columns if c != "line"], tok.tokens(F.col("line"), mode).alias("tokens"))


def _nearby(lines: DataFrame, distance: int, other: str, mode: str = "punct") -> DataFrame:
    """Counts of nearby pairs, in more tasks the longer the lines are in all."""
    tasks = corpus.tasks_for(lines)
    spread = corpus.spread(lines, *[c for c in lines.columns if c != "line"], tasks=tasks)
    return pairs.skipgram_counts(_tokens(spread, mode), distance, other, tasks=tasks)


def _write_ranked(spark: SparkSession, tables_dir: str, name: str, ranked: DataFrame) -> DataFrame:
    """Store ranked rows, publish them as one text record per word, return the stored rows."""
    stored = sinks.write_table(ranked, session.run_dir(spark, name))
    publish.replace(spark, publish.path_of(spark, name, tables_dir), lambda new: sinks.write_ranked_lists(stored, new))
    return stored


def _write_lists(
    spark: SparkSession, tables_dir: str, name: str, lists: DataFrame, fmt: str, compression: str | None = None
) -> DataFrame:
    """Store neighbour lists, publish them as one record per word, return the stored lists."""
    stored = sinks.write_table(lists, session.run_dir(spark, name))
    path = publish.path_of(spark, name, tables_dir)
    publish.replace(spark, path, lambda new: sinks.write_neighbor_lists(stored, new, fmt, compression))
    return stored


# ---------------------------------------------------------------- tokens


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus line with its ordered tokens, ASCII punctuation deleted."""
    lines = read_table(spark, tables_dir, "text_lines")
    return lines.select("book_id", "line_no", tok.tokens(F.col("line"), "punct").alias("tokens"))


def tokenize_lines_alpha(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus line with tokens reduced to the letters a-z."""
    lines = read_table(spark, tables_dir, "text_lines")
    return lines.select("book_id", "line_no", tok.tokens(F.col("line"), "alpha").alias("tokens"))


# ---------------------------------------------------------------- pair counts


def cooccurrence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-line co-occurrence counts for every ordered word pair."""
    return pairs.cooccurrence_counts(_tokens(_text_lines(spark, tables_dir)))


def cooccurrence_counts_alpha(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-line co-occurrence counts with words reduced to a-z."""
    return pairs.cooccurrence_counts(_tokens(_text_lines(spark, tables_dir), "alpha"))


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of adjacent ordered word pairs."""
    return _nearby(_text_lines(spark, tables_dir), 1, "next_word")


def bigram_counts_alpha(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of adjacent ordered word pairs with words reduced to a-z."""
    return _nearby(_text_lines(spark, tables_dir), 1, "next_word", "alpha")


def skipgram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of ordered pairs whose second word is one or two positions later."""
    return _nearby(_text_lines(spark, tables_dir), 2, "follower")


def skipgram_counts_distance3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of ordered pairs whose second word is one to three positions later."""
    return _nearby(_text_lines(spark, tables_dir), 3, "follower")


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of words that stand next to each other far more often than chance, with their log-likelihood ratio."""
    bigrams = _nearby(_text_lines(spark, tables_dir), 1, "next_word")
    return pairs.collocations(sinks.write_table(bigrams, session.run_dir(spark, "bigrams")))


def book_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each book apart from the other books."""
    tokens = _tokens(_text_lines(spark, tables_dir))
    return neighbors.keywords(tokens.select("book_id", F.explode("tokens").alias("word")), "book_id", KEYWORDS_K)


# ---------------------------------------------------------------- rankings


def _top_cooccurring(lines: DataFrame, k: int, mode: str = "punct") -> DataFrame:
    return neighbors.top_neighbors(pairs.cooccurrence_counts(_tokens(lines, mode), best=k), k, "neighbor")


def _top_following(lines: DataFrame, k: int, distance: int, mode: str = "punct") -> DataFrame:
    return neighbors.top_neighbors(_nearby(lines, distance, "neighbor", mode), k, "neighbor")


def top_cooccurring_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's three most frequent same-line neighbours, also written per word."""
    ranked = _top_cooccurring(_text_lines(spark, tables_dir), TOP_COOCCURRING_K)
    return _write_ranked(spark, tables_dir, "top_cooccurring_words", ranked)


def top_cooccurring_words_k10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's ten most frequent same-line neighbours."""
    return _top_cooccurring(_text_lines(spark, tables_dir), 10)


def top_next_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's ten most frequent next words, also written per word."""
    ranked = _top_following(_text_lines(spark, tables_dir), TOP_NEXT_K, 1)
    return _write_ranked(spark, tables_dir, "top_next_words", ranked)


def top_next_words_alpha(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's ten most frequent next words, words reduced to a-z."""
    return _top_following(_text_lines(spark, tables_dir), TOP_NEXT_K, 1, "alpha")


def top_words_within_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's ten most frequent followers within two positions, also written."""
    ranked = _top_following(_text_lines(spark, tables_dir), TOP_WITHIN_DISTANCE_K, WITHIN_DISTANCE)
    return _write_ranked(spark, tables_dir, "top_words_within_distance", ranked)


def top_words_within_distance3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's ten most frequent followers within three positions."""
    return _top_following(_text_lines(spark, tables_dir), TOP_WITHIN_DISTANCE_K, 3)


# ---------------------------------------------------------------- lists


def word_cooccurrence_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word with its full ordered list of same-line neighbours, written per word as compressed text."""
    lists = neighbors.joined_lists(pairs.cooccurrence_lists(_tokens(_text_lines(spark, tables_dir))))
    return _write_lists(spark, tables_dir, "word_cooccurrence_lists", lists, "text", "gzip")


def write_neighbor_lists_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's ten most frequent next words, published as a JSON record per word."""
    ranked = _top_following(_text_lines(spark, tables_dir), TOP_NEXT_K, 1)
    return _write_lists(spark, tables_dir, "write_neighbor_lists_json", neighbors.neighbor_lists(ranked), "json")


def word_report(spark: SparkSession, text_dir: str, output: str | None = None) -> DataFrame:
    """Each word's top same-line, next and nearby words in a folder of plain text books, by ``relation``.

    The files are read once. Each relation is also published as one text record
    per word, in word order, in a folder of its own in ``output``; the default is
    the job's fixed path.
    """
    tokens = _tokens(corpus.read_corpus(spark, text_dir)).where(F.size("tokens") > 0)
    numbered = tokens.select(F.monotonically_increasing_id().alias("line_id"), "tokens")
    lines = sinks.write_table(numbered, session.run_dir(spark, "book-tokens"))
    near = pairs.skipgram_distances(lines, WITHIN_DISTANCE)
    counts = {
        "same_line": (pairs.cooccurrence_counts(lines, best=TOP_COOCCURRING_K), TOP_COOCCURRING_K),
        "next": (near.where("adjacent > 0").select("word", "neighbor", F.col("adjacent").alias("n")), TOP_NEXT_K),
        "near": (near.select("word", "neighbor", "n"), TOP_WITHIN_DISTANCE_K),
    }
    ranked = [neighbors.top_neighbors(n, k, "neighbor").withColumn("relation", F.lit(r)) for r, (n, k) in counts.items()]
    columns = ["relation", "word", "rank", "neighbor", "n"]
    stored = sinks.write_table(reduce(DataFrame.unionByName, ranked).select(*columns), session.run_dir(spark, "word_report"))

    def write(new: str) -> None:
        for relation in counts:
            sinks.write_ranked_lists(stored.where(F.col("relation") == relation), f"{new}/{relation}")

    publish.replace(spark, output or publish.path_of(spark, "word_report", text_dir), write)
    return stored


# ---------------------------------------------------------------- documents


def document_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents split into numbered lines: the corpus the text jobs read."""
    return corpus.document_lines(read_table(spark, tables_dir, "documents"))


def document_top_next_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document word's ten most frequent next words."""
    return _top_following(_document_lines(spark, tables_dir), TOP_NEXT_K, 1)


def document_top_cooccurring_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document word's three most frequent same-line neighbours, every line counted."""
    return _top_cooccurring(_document_lines(spark, tables_dir), TOP_COOCCURRING_K)


def document_top_words_within_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document word's ten most frequent followers within two positions."""
    return _top_following(_document_lines(spark, tables_dir), TOP_WITHIN_DISTANCE_K, WITHIN_DISTANCE)


# ---------------------------------------------------------------- DuckDB statements

DOCUMENT_CORPUS_LINES_SQL = """
SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, regexp_replace(line, '\\r$', '') AS line FROM (
  SELECT doc_id, unnest(parts) AS line, unnest(generate_series(1, len(parts))) AS line_no
  FROM (SELECT doc_id, string_split(regexp_replace(text, '\\r?\\n$', ''), chr(10)) AS parts
        FROM documents WHERE text IS NOT NULL) AS d0
) AS d
"""



def _quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_PUNCT = _quoted(tok.PUNCT_PATTERN)
_NOT_ALPHA = _quoted(tok.NOT_ALPHA_PATTERN)
_SPLIT = _quoted(tok.SPLIT_PATTERN)


def _tokens_sql(col: str, mode: str) -> str:
    if mode == "punct":
        norm = f"lower(regexp_replace({col}, {_PUNCT}, '', 'g'))"
    else:
        norm = f"regexp_replace(lower({col}), {_NOT_ALPHA}, '', 'g')"
    return f"list_filter(regexp_split_to_array(coalesce({norm}, ''), {_SPLIT}), lambda x: x <> '')"


def _line_tokens_sql(mode: str = "punct", source: str = "text_lines") -> str:
    rows = f"({DOCUMENT_CORPUS_LINES_SQL}) AS dl" if source == "documents" else source
    return f"SELECT row_number() OVER () AS lid, {_tokens_sql('line', mode)} AS tok FROM {rows}"


def _skipgram_sql(distance: int, other: str, mode: str = "punct", source: str = "text_lines") -> str:
    return f"""
    WITH t AS ({_line_tokens_sql(mode, source)}),
    p AS (SELECT tok, unnest(generate_series(1, len(tok))) AS i FROM t),
    d AS (SELECT tok, i, unnest(generate_series(1, {distance})) AS dd FROM p)
    SELECT tok[i] AS word, tok[i + dd] AS {other}, CAST(count(*) AS BIGINT) AS n
    FROM d WHERE i + dd <= len(tok) GROUP BY 1, 2
    """


def _cooccurrence_sql(mode: str = "punct", source: str = "text_lines") -> str:
    return f"""
    WITH t AS ({_line_tokens_sql(mode, source)}),
    tf AS (SELECT lid, w, count(*) AS tf FROM (SELECT lid, unnest(tok) AS w FROM t) AS u GROUP BY lid, w)
    SELECT a.w AS word, b.w AS neighbor,
           CAST(sum(b.tf - CASE WHEN a.w = b.w THEN 1 ELSE 0 END) AS BIGINT) AS n
    FROM tf AS a JOIN tf AS b ON a.lid = b.lid
    GROUP BY 1, 2 HAVING sum(b.tf - CASE WHEN a.w = b.w THEN 1 ELSE 0 END) > 0
    """


def _ranked_sql(pairs_sql: str, other: str, k: int) -> str:
    return f"""
    SELECT word, CAST(rank AS INTEGER) AS rank, neighbor, n FROM (
      SELECT word, {other} AS neighbor, n,
             row_number() OVER (PARTITION BY word ORDER BY n DESC, {other}) AS rank
      FROM ({pairs_sql}) AS c
    ) AS r WHERE rank <= {k}
    """


TOKENIZE_LINES_SQL = f"SELECT book_id, line_no, {_tokens_sql('line', 'punct')} AS tokens FROM text_lines"
TOKENIZE_LINES_ALPHA_SQL = f"SELECT book_id, line_no, {_tokens_sql('line', 'alpha')} AS tokens FROM text_lines"
COOCCURRENCE_COUNTS_SQL = _cooccurrence_sql()
COOCCURRENCE_COUNTS_ALPHA_SQL = _cooccurrence_sql("alpha")
BIGRAM_COUNTS_SQL = _skipgram_sql(1, "next_word")
BIGRAM_COUNTS_ALPHA_SQL = _skipgram_sql(1, "next_word", "alpha")
SKIPGRAM_COUNTS_SQL = _skipgram_sql(2, "follower")
SKIPGRAM_COUNTS_DISTANCE3_SQL = _skipgram_sql(3, "follower")
TOP_COOCCURRING_WORDS_SQL = _ranked_sql(_cooccurrence_sql(), "neighbor", 3)
TOP_COOCCURRING_WORDS_K10_SQL = _ranked_sql(_cooccurrence_sql(), "neighbor", 10)
TOP_NEXT_WORDS_SQL = _ranked_sql(_skipgram_sql(1, "follower"), "follower", 10)
TOP_NEXT_WORDS_ALPHA_SQL = _ranked_sql(_skipgram_sql(1, "follower", "alpha"), "follower", 10)
TOP_WORDS_WITHIN_DISTANCE_SQL = _ranked_sql(_skipgram_sql(2, "follower"), "follower", 10)
TOP_WORDS_WITHIN_DISTANCE3_SQL = _ranked_sql(_skipgram_sql(3, "follower"), "follower", 10)
DOCUMENT_TOP_NEXT_WORDS_SQL = _ranked_sql(_skipgram_sql(1, "follower", source="documents"), "follower", 10)
DOCUMENT_TOP_COOCCURRING_WORDS_SQL = _ranked_sql(_cooccurrence_sql(source="documents"), "neighbor", 3)
DOCUMENT_TOP_WORDS_WITHIN_DISTANCE_SQL = _ranked_sql(_skipgram_sql(2, "follower", source="documents"), "follower", 10)


BOOK_KEYWORDS_SQL = f"""
WITH w AS (SELECT book_id, unnest({_tokens_sql('line', 'punct')}) AS word FROM text_lines),
n AS (SELECT book_id, word, count(*) AS n FROM w GROUP BY ALL),
s AS (SELECT book_id, word, n,
        round(n * ln((SELECT count(DISTINCT book_id) FROM n)::DOUBLE / count(*) OVER (PARTITION BY word)), 6) AS score FROM n),
r AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY score DESC, word) AS rank FROM s WHERE score > 0)
SELECT book_id, CAST(rank AS INTEGER) AS rank, word, n, score FROM r WHERE rank <= 10
"""
WORD_COLLOCATIONS_SQL = f"""
WITH p AS ({BIGRAM_COUNTS_SQL}),
m AS (SELECT word, next_word, n, sum(n) OVER (PARTITION BY word)::DOUBLE AS r, sum(n) OVER (PARTITION BY next_word)::DOUBLE AS c,
        sum(n) OVER ()::DOUBLE AS t FROM p),
e AS (SELECT word, next_word, n, n * t > r * c AS more, unnest([
        {{'o': n::DOUBLE, 'e': r * c / t}}, {{'o': r - n, 'e': r * (t - c) / t}},
        {{'o': c - n, 'e': (t - r) * c / t}}, {{'o': t - r - c + n, 'e': (t - r) * (t - c) / t}}]) AS x FROM m)
SELECT word, next_word, n, 2 * sum(CASE WHEN x.o > 0 THEN x.o * ln(x.o / x.e) ELSE 0 END) AS g2
FROM e WHERE more GROUP BY ALL HAVING g2 > 10.83
"""


def _lists_sql(pairs_sql: str, other: str) -> str:
    return f"""
    SELECT word, list(struct_pack(neighbor := {other}, n := n) ORDER BY n DESC, {other}) AS neighbors
    FROM ({pairs_sql}) AS c GROUP BY word
    """


WORD_COOCCURRENCE_LISTS_SQL = _lists_sql(_cooccurrence_sql(), "neighbor")
WRITE_NEIGHBOR_LISTS_JSON_SQL = _lists_sql(TOP_NEXT_WORDS_SQL, "neighbor")


def approx_top_cooccurring_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's three top same-line neighbours, counts over by at most 0.001 of the word's pair mass."""
    lines = read_table(spark, tables_dir, "text_lines")
    toks = lines.select("book_id", "line_no", tok.tokens(F.col("line")).alias("tokens"))
    return approx.approx_top_cooccurring(toks, ["book_id", "line_no"], TOP_COOCCURRING_K)
