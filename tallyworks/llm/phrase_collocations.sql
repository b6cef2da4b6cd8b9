-- Each language's strongest phrases, from a plain count of every run of one to four words.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]'
           )) AS piece
    FROM documents
), starts AS (
    SELECT lang, unnest(list_transform(range(1, len(words) + 1), lambda i: words[i:i + 3])) AS ahead
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), frequent AS MATERIALIZED (
    SELECT lang, ahead[1:size] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(ahead) + 1)) AS size FROM starts)
    GROUP BY ALL HAVING count(*) >= 30
), weakest AS (
    SELECT c.lang, c.words, c.f AS a, head.f AS l, tail.f AS r,
           CAST(2000000::HUGEINT * c.f // (head.f + tail.f) AS BIGINT) AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM frequent) c
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[1:cut]
    JOIN frequent tail ON tail.lang = c.lang AND tail.words = c.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
), inside AS (
    SELECT lang, f, len(words) AS size, unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS part
    FROM frequent
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
       array_to_string(words, ' ') AS phrase, a, l, r, n, score
FROM weakest w JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
WHERE NOT EXISTS (
    SELECT 1 FROM inside i WHERE i.lang = w.lang AND i.part = w.words AND i.size > len(w.words) AND 100 * i.f >= 80 * w.a
)
QUALIFY rank <= 2000
