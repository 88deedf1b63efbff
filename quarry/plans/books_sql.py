"""DuckDB SQL stating the results of the book text jobs."""

from quarry.plans.order_lines_sql import JAVA_WHITESPACE_CLASS

TOKENS_CTE = rf"""
trimmed AS (
  SELECT book_id, line_number, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM book_lines
),
pieces AS (
  SELECT book_id, line_number, unnest(string_split(t, ' ')) AS piece,
         generate_subscripts(string_split(t, ' '), 1) AS position
  FROM trimmed WHERE NOT regexp_full_match(t, '{JAVA_WHITESPACE_CLASS}*')
),
stripped AS (
  SELECT book_id, line_number, position, regexp_replace(piece, '[[:punct:]—”“’‘]+', '', 'g') AS tok
  FROM pieces
),
toks AS (
  SELECT book_id, line_number, CAST(position AS INTEGER) AS position, lower(tok) AS word
  FROM stripped
  WHERE NOT regexp_full_match(tok, '{JAVA_WHITESPACE_CLASS}*')
    AND tok NOT IN ('a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into',
                    'is', 'it', 'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then',
                    'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with')
    AND NOT regexp_full_match(tok, '\p{{Nd}}+')
)
"""

WORD_FREQUENCIES_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, COUNT(*) AS n FROM toks GROUP BY word
"""

TOP_WORDS_SQL = f"""
WITH {TOKENS_CTE}
SELECT CAST(row_number() OVER (ORDER BY COUNT(*) DESC, word) AS INTEGER) AS rank, word, COUNT(*) AS n
FROM toks GROUP BY word ORDER BY n DESC, word LIMIT 30
"""

TOTAL_WORDS_SQL = f"""
WITH {TOKENS_CTE}
SELECT COUNT(*) AS total, COUNT(DISTINCT word) AS distinct_words FROM toks
"""

BOOK_TOKENS_SQL = f"""
WITH {TOKENS_CTE}
SELECT book_id, line_number, position, word FROM toks
"""

WORD_FREQUENCIES_BY_BOOK_SQL = f"""
WITH {TOKENS_CTE}
SELECT book_id, word, COUNT(*) AS n FROM toks GROUP BY 1, 2
"""

DISTINCTIVE_WORDS_SQL = f"""
WITH {TOKENS_CTE},
c AS (SELECT book_id, word, COUNT(*) AS n FROM toks GROUP BY 1, 2),
tot AS (SELECT book_id, SUM(n) AS total FROM c GROUP BY 1),
df AS (SELECT word, COUNT(*) AS df FROM c GROUP BY 1),
nb AS (SELECT COUNT(*) AS n_books FROM tot),
s AS (SELECT c.book_id, c.word, (c.n / tot.total) * ln(nb.n_books / df.df) AS score
      FROM c JOIN tot USING (book_id) JOIN df USING (word), nb),
r AS (SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY score DESC, word) AS INTEGER) AS rank,
             word, score FROM s)
SELECT * FROM r WHERE rank <= 10
"""

WORD_BIGRAM_COUNTS_SQL = f"""
WITH {TOKENS_CTE},
ordered AS (SELECT word AS first,
                   lead(word) OVER (PARTITION BY book_id, line_number ORDER BY position) AS second
            FROM toks)
SELECT first, second, COUNT(*) AS n FROM ordered WHERE second IS NOT NULL GROUP BY 1, 2
"""

BOOK_WORD_INDEX_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, book_id, COUNT(*) AS occurrences, list_sort(list(DISTINCT line_number)) AS lines
FROM toks GROUP BY word, book_id
"""

NON_BLANK_LINES_SQL = f"""
SELECT book_id, line_number, value FROM book_lines
WHERE NOT regexp_full_match(value, '{JAVA_WHITESPACE_CLASS}*')
"""

TRIMMED_BOOK_LINES_SQL = f"""
SELECT book_id, line_number, trimmed AS value FROM (
    SELECT *, regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS trimmed FROM book_lines)
WHERE NOT regexp_full_match(trimmed, '{JAVA_WHITESPACE_CLASS}*')
"""

# A value that holds line feeds comes back as several lines; carriage returns stay.
BOOK_TEXT_SQL = """
SELECT unnest(string_split(value, chr(10))) AS value FROM book_lines
"""

COMPACT_TEXT_SQL = f"""
SELECT value FROM book_lines WHERE NOT regexp_full_match(value, '{JAVA_WHITESPACE_CLASS}*')
"""

DUPLICATE_TEXT_LINES_SQL = r"""
WITH t AS (SELECT book_id, line_number,
                  regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line_text FROM book_lines)
SELECT line_text, COUNT(*) AS occurrences, COUNT(DISTINCT book_id) AS books,
       arg_min(book_id, (book_id, line_number)) AS first_book,
       arg_min(line_number, (book_id, line_number)) AS first_line
FROM t WHERE length(line_text) >= 20 GROUP BY line_text HAVING COUNT(*) >= 2
"""

SIMILAR_BOOK_PAIRS_SQL = f"""
WITH {TOKENS_CTE},
w AS (SELECT DISTINCT book_id, word FROM toks),
sz AS (SELECT book_id, COUNT(*) AS size FROM w GROUP BY 1),
common AS (SELECT a.book_id AS book_a, b.book_id AS book_b, COUNT(*) AS common
           FROM w a JOIN w b ON a.word = b.word AND a.book_id < b.book_id GROUP BY 1, 2)
SELECT book_a, book_b, common / (sa.size + sb.size - common) AS jaccard, common
FROM common JOIN sz sa ON sa.book_id = book_a JOIN sz sb ON sb.book_id = book_b
WHERE common / (sa.size + sb.size - common) >= 0.5
"""

LINE_LENGTH_PROFILE_SQL = f"""
WITH l AS (SELECT book_id, value, NOT regexp_full_match(value, '{JAVA_WHITESPACE_CLASS}*') AS nb,
                  length(value) AS len FROM book_lines)
SELECT book_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE NOT nb) AS blank_lines,
       CAST(MAX(len) FILTER (WHERE nb) AS INTEGER) AS max_length, AVG(len) FILTER (WHERE nb) AS avg_length,
       COUNT(*) FILTER (WHERE nb AND len > 1000) AS long_lines
FROM l GROUP BY book_id
"""
