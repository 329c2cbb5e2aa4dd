-- Each document's trigram stupid-backoff score under the counts of all the other documents.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(lower(coalesce(text, '')), '[^ \t-\r]+') AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ngrams AS (
    SELECT *, lag(word) OVER in_order AS back_1, lag(word, 2) OVER in_order AS back_2
    FROM words WINDOW in_order AS (PARTITION BY row_no ORDER BY place)
), elsewhere AS (
    SELECT row_no, place,
           count(*) OVER () - count(*) OVER (PARTITION BY row_no) AS all_words,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, row_no) AS unigram,
           count(back_1) OVER (PARTITION BY back_1, word)
               - count(back_1) OVER (PARTITION BY back_1, word, row_no) AS bigram,
           count(back_2) OVER (PARTITION BY back_2, back_1, word)
               - count(back_2) OVER (PARTITION BY back_2, back_1, word, row_no) AS trigram
    FROM ngrams
), scored AS (
    SELECT row_no,
           least(place, 3) - sign(unigram) - sign(bigram) - sign(trigram) AS steps,
           CASE WHEN trigram > 0 THEN trigram / lag(bigram) OVER in_order
                WHEN bigram > 0 THEN bigram / lag(unigram) OVER in_order
                WHEN unigram > 0 THEN unigram / all_words
                ELSE 1 / (all_words + 1) END AS ratio
    FROM elsewhere WINDOW in_order AS (PARTITION BY row_no ORDER BY place)
)
SELECT doc_id,
       count(ratio) AS n_words,
       coalesce(sum(steps), 0)::BIGINT AS n_backoffs,
       coalesce(sum(ln(ratio) + steps * ln(0.4)), 0) AS log_score,
       exp(-log_score / nullif(n_words, 0)) AS perplexity
FROM texts LEFT JOIN scored USING (row_no)
GROUP BY row_no, doc_id
