"""DuckDB SQL reference implementations of the exact corpus queries, used by the tests to validate results."""

_CONNECTED_COMPONENTS_CTE = """
    reach AS (
        SELECT id, id AS reached FROM ids
        UNION SELECT id, other FROM reach JOIN links ON reached = one),
    components AS (SELECT id, min(reached) AS component_id FROM reach GROUP BY id)"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
    WITH RECURSIVE words AS (
        SELECT doc_id AS id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS w
        FROM documents),
    shingles AS (
        SELECT DISTINCT id, unnest(list_transform(
            range(1, greatest(len(w) - 4, 1) + 1), lambda place: array_to_string(w[place:place + 4], ' '))) AS shingle
        FROM words WHERE len(w) > 0),
    ids AS (SELECT id, count(shingle) AS size FROM words LEFT JOIN shingles USING (id) GROUP BY id),
    shared AS (
        SELECT a.id AS one, b.id AS other, count(*) AS common FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL),
    links AS (
        SELECT one, other FROM shared JOIN ids a ON a.id = one JOIN ids b ON b.id = other
        WHERE 100 * common >= 85 * (a.size + b.size - common)),
    {_CONNECTED_COMPONENTS_CTE}
    SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept
    FROM ids JOIN components USING (id)
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
    WITH RECURSIVE ids AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
    usable AS MATERIALIZED (
        FROM ids
        WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v) AND len(list_filter(v, lambda x: x <> 0)) > 0),
    links AS (
        SELECT a.id AS one, b.id AS other FROM usable a JOIN usable b USING (label)
        WHERE a.id <> b.id AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) END >= 0.93),
    {_CONNECTED_COMPONENTS_CTE}
    SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links, component_id, id = component_id AS kept
    FROM components
"""

FILTER_INTERACTIONS = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t,
            regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w
        FROM documents),
    verdicts AS (
        SELECT doc_id, part, concat(
            if(len(w) < 50, 'A', ''),
            if(100 * len(list_distinct(w)) < 65 * len(w), 'B', ''),
            if(100 * len(regexp_extract_all(t, '[A-Z]')) > 5 * length(t), 'C', ''),
            if(regexp_matches(t, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY t), 'E', '')) AS failed
        FROM texts),
    letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
    orders AS (
        SELECT '' AS filter_order
        UNION ALL SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)),
    steps AS (SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM orders WHERE length(filter_order) = 5),
    outcomes AS (
        SELECT *, contains(failed, filter_order[step]) AS fails,
            translate(failed, left(filter_order, step - 1), '') = failed AS arrives
        FROM verdicts LEFT JOIN labels USING (doc_id), steps),
    counts AS (
        SELECT part, filter_order, step,
            count(*) FILTER (arrives AND NOT fails) AS kept,
            count(*) FILTER (arrives AND fails) AS removed,
            count(*) FILTER (fails AND NOT arrives) AS redundant,
            count(*) FILTER (failed = filter_order[step]) AS unique_fails,
            count(*) FILTER (arrives AND fails AND quality = 1) AS good_lost,
            count(*) FILTER (arrives AND fails AND toxic = 1) AS toxic_lost
        FROM outcomes GROUP BY ALL)
    SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counts
"""

REPEATED_PHRASE_DEDUP = r"""
    WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents),
    words AS (SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place FROM texts),
    windows AS (
        SELECT doc_id, unnest(range(len(w) - 19)) AS start,
            unnest(list_transform(range(len(w) - 19), lambda start: array_to_string(w[start + 1:start + 20], ' ')))
                AS phrase
        FROM texts),
    repeats AS (FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, start) > 1),
    covered AS (SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place, true AS removed FROM repeats)
    SELECT doc_id, count(word) AS n_words, count(removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (removed IS NULL), '')) AS kept_sha256
    FROM texts LEFT JOIN words USING (doc_id) LEFT JOIN covered USING (doc_id, place)
    GROUP BY doc_id
"""
