"""Reference SQL for the exactly specified batch reports.

Each constant restates one job of ``reports`` / ``exports`` as plain SQL
over the review tables registered as views under their own names (written
for DuckDB).  The test suite runs both and compares the results; the SQL is
a second, independent statement of what each job returns.
"""

from __future__ import annotations

# The labelled corpus: latest version of each review id, valid labels only.
_CORPUS = """
corpus AS (
    SELECT review_id, movie_id, sentiment AS label, review AS text
    FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn
        FROM reviews
    )
    WHERE rn = 1 AND sentiment IN (0, 1)
)"""

# Markup removal then a single decoding pass over the entities the tables
# hold; '&amp;' goes last so that no text is decoded twice.
_STRIPPED = r"""
    replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
        regexp_replace({x},
            '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-z/!][^>]*>', '', 'g'),
        '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''),
        '&hellip;', '…'), '&eacute;', 'é'), '&LT;', '<'), '&QUOT;', '"'), '&AMP;', '&'), '&amp;', '&')"""


def _stripped(x: str) -> str:
    return _STRIPPED.replace("{x}", x)


def _letters(x: str) -> str:
    return f"regexp_replace({_stripped(x)}, '[^a-zA-Z]', ' ', 'g')"


def _words(x: str) -> str:
    return f"regexp_extract_all(lower({_letters(x)}), '[a-z]+')"


def _clean_words(x: str, stop: str = "stop.l") -> str:
    return f"list_filter({_words(x)}, lambda w: NOT list_contains({stop}, w))"


def _stop(list_name: str) -> str:
    return f"stop AS (SELECT list(lower(word)) AS l FROM stop_words WHERE list_name = '{list_name}')"


def _split_bucket(key: str) -> str:
    return f"(('0x' || substr(md5('42:' || {key}), 1, 8))::BIGINT % 100)"


CORPUS_VIEW = f"""WITH {_CORPUS}
SELECT review_id AS doc_id, label, text FROM corpus"""

INGEST_REVIEWS = """
SELECT review_id, movie_id, sentiment, review, posted_at, loaded_at, source_file
FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn
    FROM reviews
)
WHERE rn = 1 AND sentiment IN (0, 1)"""

REVIEW_QUARANTINE = """
SELECT DISTINCT review_id, loaded_at, source_file, sentiment,
       CASE WHEN sentiment IS NULL THEN 'missing_label' ELSE 'invalid_label' END AS reason
FROM reviews
WHERE sentiment IS NULL OR sentiment NOT IN (0, 1)"""

MERGE_REVIEW_UPDATES = f"""WITH curated AS ({INGEST_REVIEWS}),
changes AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY update_id) AS copy FROM review_updates
    ) WHERE copy = 1
),
valid AS (
    SELECT update_id, review_id, lower(trim(op)) AS op, sentiment, review, changed_at
    FROM changes
    WHERE lower(trim(op)) = 'delete' OR (lower(trim(op)) = 'upsert' AND sentiment IN (0, 1))
),
winner AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, update_id DESC) AS rn
        FROM valid
    ) WHERE rn = 1
)
SELECT coalesce(c.review_id, w.review_id) AS review_id,
       c.movie_id,
       CASE WHEN w.op = 'upsert' THEN w.sentiment ELSE c.sentiment END AS sentiment,
       CASE WHEN w.op = 'upsert' THEN w.review ELSE c.review END AS review,
       w.changed_at AS updated_at
FROM curated c FULL OUTER JOIN winner w ON c.review_id = w.review_id
WHERE w.op IS NULL OR w.op = 'upsert'"""

CONFLICTING_REVIEW_IDS = """
WITH versions AS (SELECT DISTINCT review_id, loaded_at, sentiment FROM reviews)
SELECT review_id,
       count(*) AS versions,
       (count(DISTINCT sentiment) + max(CASE WHEN sentiment IS NULL THEN 1 ELSE 0 END)) > 1
           AS label_changed,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM versions
GROUP BY review_id
HAVING count(*) >= 2"""

LOAD_QUALITY_REPORT = """
SELECT source_file,
       count(*) AS rows,
       count(DISTINCT review_id) AS distinct_ids,
       count(*) - count(DISTINCT (review_id, loaded_at)) AS repeated_rows,
       count(*) FILTER (WHERE sentiment IS NULL) AS missing_labels,
       count(*) FILTER (WHERE sentiment IS NOT NULL AND sentiment NOT IN (0, 1)) AS invalid_labels,
       count(*) FILTER (WHERE review IS NULL) AS null_texts,
       count(*) FILTER (WHERE review IS NOT NULL
                        AND regexp_replace(review, '[ \t\n\r]', '', 'g') = '') AS blank_texts,
       count(*) FILTER (WHERE loaded_at > posted_at + INTERVAL 48 HOURS) AS late_rows,
       count(*) FILTER (WHERE movie_id IS NULL) AS null_movies
FROM reviews
GROUP BY source_file"""

STRIP_HTML = f"""WITH {_CORPUS}
SELECT review_id, {_stripped('text')} AS text FROM corpus"""

LETTERS_ONLY = f"""WITH {_CORPUS}
SELECT review_id, {_letters('text')} AS text FROM corpus"""

SPLIT_WORDS = f"""WITH {_CORPUS}
SELECT review_id, coalesce({_words('text')}, []::VARCHAR[]) AS tokens FROM corpus"""


def _tokens(x: str) -> str:
    ws = r"[ \t\n\x0B\f\r]"
    # Unicode default lower-casing maps dotted capital I to 'i' + combining dot.
    low = f"lower(replace({x}, 'İ', 'i̇'))"
    trimmed = f"regexp_replace({low}, '{ws}+$', '')"
    return (f"CASE WHEN {x} IS NULL THEN []::VARCHAR[] WHEN {low} = '' THEN [''] "
            f"WHEN {trimmed} = '' THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array({trimmed}, '{ws}') END")


TOKENIZE = f"""WITH {_CORPUS}
SELECT review_id, {_tokens('text')} AS tokens FROM corpus"""

REMOVE_STOPWORDS = f"""WITH {_CORPUS}, {_stop('standard')}
SELECT review_id, list_filter({_tokens('text')}, lambda w: NOT list_contains(stop.l, lower(w))) AS tokens
FROM corpus, stop"""

CLEAN_TEXT = f"""WITH {_CORPUS}, {_stop('extended')}
SELECT review_id, coalesce(array_to_string({_clean_words('text')}, ' '), '') AS text
FROM corpus, stop"""

TOP_VOCABULARY = f"""WITH {_CORPUS}, {_stop('extended')},
tokens AS (SELECT unnest({_clean_words('text')}) AS term FROM corpus, stop),
counts AS (SELECT term, count(*) AS term_count FROM tokens WHERE length(term) >= 2 GROUP BY term),
top AS (SELECT * FROM counts ORDER BY term_count DESC, term ASC LIMIT 1000)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, term_count FROM top"""

BAG_OF_WORDS_EXPORT = f"""WITH {_CORPUS}, {_stop('extended')},
tokens AS (SELECT review_id, unnest({_clean_words('text')}) AS term FROM corpus, stop),
counts AS (SELECT term, count(*) AS term_count FROM tokens WHERE length(term) >= 2 GROUP BY term),
top AS (SELECT * FROM counts ORDER BY term_count DESC, term ASC LIMIT 1000),
vocab AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index FROM top)
SELECT t.review_id, v.term_index, v.term, count(*)::INTEGER AS count
FROM tokens t JOIN vocab v ON t.term = v.term
GROUP BY t.review_id, v.term_index, v.term"""

_WORD_STATS = f"""{_CORPUS}, {_stop('standard')},
words AS (SELECT DISTINCT review_id, label, unnest({_clean_words('text')}) AS word FROM corpus, stop),
wlp AS (
    SELECT word, count(*) AS documents, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)::BIGINT AS positive,
           sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) / count(*) AS p_positive
    FROM words GROUP BY word
)"""

WORD_LABEL_PROBABILITY = f"""WITH {_WORD_STATS}
SELECT word, documents, positive, p_positive, 1 - p_positive AS p_negative FROM wlp"""

POLAR_WORDS = f"""WITH {_WORD_STATS},
eligible AS (SELECT * FROM wlp WHERE documents >= 3),
pos AS (
    SELECT 'positive' AS side,
           row_number() OVER (ORDER BY p_positive DESC, documents DESC, word ASC)::INTEGER AS rank,
           word, documents, p_positive
    FROM eligible
),
neg AS (
    SELECT 'negative' AS side,
           row_number() OVER (ORDER BY p_positive ASC, documents DESC, word ASC)::INTEGER AS rank,
           word, documents, p_positive
    FROM eligible
)
SELECT * FROM pos WHERE rank <= 20
UNION ALL
SELECT * FROM neg WHERE rank <= 20"""

TOP_BIGRAMS = f"""WITH {_CORPUS}, {_stop('standard')},
toks AS (SELECT review_id, {_clean_words('text')} AS t FROM corpus, stop),
pairs AS (
    SELECT t[i] || ' ' || t[i + 1] AS bigram
    FROM toks, range(1, len(t)) AS r(i)
    WHERE len(t) >= 2
),
counts AS (SELECT bigram, count(*) AS occurrences FROM pairs GROUP BY bigram)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY occurrences DESC, bigram ASC)::INTEGER AS rank, bigram, occurrences
    FROM counts
) WHERE rank <= 100"""

INDEX_LABELS = f"""WITH {_CORPUS},
counts AS (SELECT label, count(*) AS n FROM corpus GROUP BY label),
idx AS (
    SELECT label, (row_number() OVER (ORDER BY n DESC, CAST(label AS VARCHAR) ASC) - 1)::DOUBLE AS label_index
    FROM counts
)
SELECT c.review_id, c.label AS sentiment, i.label_index FROM corpus c JOIN idx i USING (label)"""

HOLDOUT_SPLIT = f"""WITH {_CORPUS}
SELECT review_id, {_split_bucket('review_id')}::INTEGER AS bucket, {_split_bucket('review_id')} < 80 AS is_train
FROM corpus"""

CV_FOLDS = f"""WITH {_CORPUS}
SELECT review_id, (('0x' || substr(md5('42:fold:' || review_id), 1, 8))::BIGINT % 5)::INTEGER AS fold
FROM corpus WHERE {_split_bucket('review_id')} < 80"""

LABEL_BALANCE = f"""WITH {_CORPUS},
split AS (
    SELECT CASE WHEN {_split_bucket('review_id')} < 80 THEN 'train' ELSE 'test' END AS split, label
    FROM corpus
),
counts AS (SELECT split, label, count(*) AS reviews FROM split GROUP BY split, label)
SELECT split, label, reviews, reviews / sum(reviews) OVER (PARTITION BY split) AS share FROM counts"""

MOVIE_SENTIMENT_SUMMARY = f"""WITH {_CORPUS},
per_movie AS (
    SELECT movie_id, count(*) AS reviews, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)::BIGINT AS positive,
           avg(coalesce(length(text), 0)) AS avg_chars
    FROM corpus WHERE movie_id IS NOT NULL GROUP BY movie_id
)
SELECT p.movie_id, m.title, p.reviews, p.positive, p.positive / p.reviews AS positive_share, p.avg_chars
FROM per_movie p LEFT JOIN movies m USING (movie_id)"""

_WORD_COUNTS = f"""{_CORPUS},
lengths AS (
    SELECT label, len(coalesce({_words('text')}, []::VARCHAR[])) AS n_words,
           coalesce(length(text), 0) AS n_chars
    FROM corpus
)"""

REVIEW_LENGTH_PROFILE = f"""WITH {_WORD_COUNTS}
SELECT label, count(*) AS reviews, sum(n_words)::BIGINT AS total_words, avg(n_words) AS avg_words,
       max(n_words)::INTEGER AS max_words, avg(n_chars) AS avg_chars,
       count(*) FILTER (WHERE n_words = 0) AS empty_reviews
FROM lengths GROUP BY label"""

_LEXICON = f"""{_CORPUS},
scored AS (
    SELECT review_id, label::DOUBLE AS label, w FROM (SELECT *, {_words('text')} AS w FROM corpus)
),
counted AS (
    SELECT review_id, label,
           len(list_filter(coalesce(w, []), lambda x: x IN
               ('great', 'best', 'excellent', 'wonderful', 'love', 'loved', 'brilliant', 'perfect'))) AS p,
           len(list_filter(coalesce(w, []), lambda x: x IN
               ('bad', 'worst', 'waste', 'boring', 'awful', 'terrible', 'poor', 'stupid'))) AS n
    FROM scored
),
predictions AS (
    SELECT review_id, label, (p + 1.0) / (p + n + 2.0) AS score,
           CASE WHEN (p + 1.0) / (p + n + 2.0) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
    FROM counted
)"""

LEXICON_PREDICTIONS = f"""WITH {_LEXICON}
SELECT review_id, label, score, prediction FROM predictions"""

MISCLASSIFIED_REVIEWS = f"""WITH {_LEXICON}
SELECT review_id, label, score, prediction FROM predictions WHERE label <> prediction"""

ACCURACY = f"""WITH {_LEXICON}
SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM predictions"""

ERROR_RATE = f"""WITH {_LEXICON}
SELECT avg(CASE WHEN label <> prediction THEN 1.0 ELSE 0.0 END) AS error_rate FROM predictions"""

CONFUSION_MATRIX = f"""WITH {_LEXICON}
SELECT label, prediction, count(*) AS reviews FROM predictions GROUP BY label, prediction"""

WEIGHTED_F1 = f"""WITH {_LEXICON},
per_class AS (
    SELECT c.label,
           count(*) FILTER (WHERE p.label = c.label) AS n_label,
           count(*) FILTER (WHERE p.prediction = c.label) AS n_pred,
           count(*) FILTER (WHERE p.label = c.label AND p.prediction = c.label) AS tp
    FROM (SELECT DISTINCT label FROM predictions) c, predictions p
    GROUP BY c.label
)
SELECT sum(2.0 * tp / (n_label + n_pred) * n_label) / sum(n_label) AS weighted_f1 FROM per_class"""

ROC_AUC = f"""WITH {_LEXICON},
pos AS (SELECT score FROM predictions WHERE label = 1.0),
neg AS (SELECT score FROM predictions WHERE label <> 1.0),
pairs AS (
    SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins,
           count(*) AS total
    FROM pos p, neg n
)
SELECT CASE WHEN total = 0 THEN NULL ELSE wins / total END AS auc FROM pairs"""

PR_AUC = f"""WITH {_LEXICON},
by_score AS (
    SELECT score, sum(label) AS hits, count(*) AS n FROM predictions GROUP BY score
),
points AS (
    SELECT score, sum(hits) OVER w / sum(hits) OVER () AS recall, sum(hits) OVER w / sum(n) OVER w AS precision
    FROM by_score WINDOW w AS (ORDER BY score DESC)
),
steps AS (
    SELECT recall - lag(recall, 1, 0) OVER w AS width, precision + lag(precision, 1, precision) OVER w AS heights
    FROM points WINDOW w AS (ORDER BY score DESC)
)
SELECT sum(width * heights / 2) AS auc FROM steps WHERE NOT isnan(width)"""

DUPLICATE_TEXTS = f"""WITH {_CORPUS}, {_stop('extended')},
cleaned AS (
    SELECT label, array_to_string({_clean_words('text')}, ' ') AS t FROM corpus, stop
),
per_text AS (
    SELECT sha256(t) AS text_sha256, max(len(string_split(t, ' ')))::INTEGER AS words,
           count(*) AS reviews, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)::BIGINT AS positive
    FROM cleaned WHERE t IS NOT NULL AND t <> '' GROUP BY sha256(t)
)
SELECT text_sha256, words, reviews, positive, positive > 0 AND positive < reviews AS label_conflict
FROM per_text WHERE reviews >= 2"""

SEARCH_INDEX_EXPORT = f"""WITH {_stop('standard')},
merged AS ({MERGE_REVIEW_UPDATES}),
named AS (
    SELECT movie_id, title, list_filter(list_transform(genres, lambda g: lower(trim(g))), lambda g: g <> '') AS g FROM movies
)
SELECT review_id, merged.movie_id, sentiment, title,
       coalesce(list_sort(list_distinct(g)), []) AS genres,
       coalesce(list_sort(list_distinct({_clean_words('review')})), []) AS words
FROM merged CROSS JOIN stop LEFT JOIN named ON merged.movie_id = named.movie_id"""

RECEPTION_TURNS = f"""WITH curated AS ({INGEST_REVIEWS}),
days AS (
    SELECT movie_id, posted_at::DATE AS day, count(*) AS n, sum(sentiment) AS s
    FROM curated WHERE movie_id IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL
),
cuts AS (
    SELECT a.movie_id, a.day AS turn_day,
           sum(b.n) FILTER (b.day < a.day) AS n1, sum(b.s) FILTER (b.day < a.day) AS s1,
           sum(b.n) FILTER (b.day >= a.day) AS n2, sum(b.s) FILTER (b.day >= a.day) AS s2
    FROM days a JOIN days b USING (movie_id) GROUP BY ALL
),
weighed AS (
    SELECT *, (s1 * n2 - s2 * n1)::DOUBLE ^ 2 / (n1 * n2)::DOUBLE AS weight, n1 + n2 AS n, s1 + s2 AS s
    FROM cuts WHERE n1 > 0 AND s1 + s2 > 0 AND s1 + s2 < n1 + n2
)
SELECT movie_id, title, turn_day, n1::BIGINT AS reviews_before, s1::BIGINT AS positive_before,
       n2::BIGINT AS reviews_after, s2::BIGINT AS positive_after, weight * n / (s * (n - s)) AS strength
FROM weighed LEFT JOIN movies USING (movie_id)
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY weight DESC, turn_day) = 1"""

# Job name -> reference SQL.
BY_JOB = {
    "corpus_view": CORPUS_VIEW,
    "ingest_reviews": INGEST_REVIEWS,
    "review_quarantine": REVIEW_QUARANTINE,
    "merge_review_updates": MERGE_REVIEW_UPDATES,
    "conflicting_review_ids": CONFLICTING_REVIEW_IDS,
    "load_quality_report": LOAD_QUALITY_REPORT,
    "strip_html": STRIP_HTML,
    "letters_only": LETTERS_ONLY,
    "split_words": SPLIT_WORDS,
    "tokenize": TOKENIZE,
    "remove_stopwords": REMOVE_STOPWORDS,
    "clean_text": CLEAN_TEXT,
    "top_vocabulary": TOP_VOCABULARY,
    "bag_of_words_export": BAG_OF_WORDS_EXPORT,
    "word_label_probability": WORD_LABEL_PROBABILITY,
    "polar_words": POLAR_WORDS,
    "top_bigrams": TOP_BIGRAMS,
    "index_labels": INDEX_LABELS,
    "holdout_split": HOLDOUT_SPLIT,
    "cv_folds": CV_FOLDS,
    "label_balance": LABEL_BALANCE,
    "movie_sentiment_summary": MOVIE_SENTIMENT_SUMMARY,
    "review_length_profile": REVIEW_LENGTH_PROFILE,
    "duplicate_texts": DUPLICATE_TEXTS,
    "lexicon_predictions": LEXICON_PREDICTIONS,
    "misclassified_reviews": MISCLASSIFIED_REVIEWS,
    "accuracy": ACCURACY,
    "error_rate": ERROR_RATE,
    "confusion_matrix": CONFUSION_MATRIX,
    "weighted_f1": WEIGHTED_F1,
    "roc_auc": ROC_AUC,
    "pr_auc": PR_AUC,
    "search_index_export": SEARCH_INDEX_EXPORT,
    "reception_turns": RECEPTION_TURNS,
}
