"""DuckDB reference implementations of the corpus queries expressible in SQL, used as an independent check."""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
frequent AS (
    SELECT line_key, max(doc_id) AS last_id FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5),
judged AS (
    SELECT doc_id, line, place, coalesce(doc_id < last_id, false) AS dropped
    FROM keyed LEFT JOIN frequent USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

SOURCE_DIVERGENCE = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
occurrences AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS everywhere FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, everywhere, coalesce(n, 0) AS n FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM occurrences GROUP BY ALL) USING (lang, source, term)),
weights AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER own AS p,
           1 + 1000000000::HUGEINT * (everywhere + 5) // sum(everywhere + 5) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)),
distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS distance
    FROM weights a JOIN weights b USING (lang, term) GROUP BY ALL),
pairs AS (SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang) WHERE a.source != item),
findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(distance, 0)::BIGINT AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL SELECT lang, source, 'term', term, (p - q)::BIGINT FROM weights WHERE n > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 50"""


def trie_report_sql(turns: str, conversations: str) -> str:
    """Build the trie report SQL. Assumes unique turn numbers and one ``conversations`` row per ``conv_id``."""
    return f"""
        WITH paths AS (
            SELECT conv_id, length(coalesce(text, '')) AS n_chars, row_number() OVER so_far AS depth,
                   string_agg(md5(coalesce(role, '')) || md5(coalesce(text, '')), '') OVER so_far AS path
            FROM {turns} WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST)
            UNION ALL SELECT conv_id, 0, 0, '' FROM {conversations}),
        nodes AS (
            SELECT path, depth, min(conv_id) AS first_id, count(*) AS n_convs, (count(*) - 1) * max(n_chars) AS saved,
                   string_agg(conv_id::TEXT, ',' ORDER BY conv_id) FILTER (is_whole) AS ends
            FROM (SELECT *, depth = max(depth) OVER (PARTITION BY conv_id) AS is_whole FROM paths) GROUP BY ALL),
        lineage AS (SELECT *, left(path, 64 * unnest(range(depth + 1))) AS ancestor FROM nodes),
        children AS (
            SELECT ancestor AS path, count(*) FILTER (length(path) = length(ancestor) + 64) AS n_children
            FROM lineage GROUP BY ancestor),
        subtrees AS (
            SELECT ancestor AS path, count(*) FILTER (n_children = 0) AS n_leaves, sum(saved)::BIGINT AS saved_tokens
            FROM lineage JOIN children USING (path) GROUP BY ancestor)
        SELECT node.first_id AS conv_id, node.depth, parent.first_id AS parent_conv_id, node.n_convs, n_children,
               n_leaves, saved_tokens, sha256(coalesce(node.ends, '')) AS ends_sha256
        FROM nodes node JOIN children USING (path) JOIN subtrees USING (path)
        LEFT JOIN nodes parent ON parent.path = left(node.path, -64) AND parent.depth = node.depth - 1"""
