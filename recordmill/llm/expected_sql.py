"""DuckDB reference queries that independently validate the parts of the corpus queries expressible in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS_SQL = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')
"""

# Bitwise CRC-32 of `doc_id` as a string; 3988292384 is the reversed CRC-32 polynomial (0xEDB88320).
_ID_CHECKSUM_SQL = """
    xor(4294967295, list_reduce(
        [(ascii((doc_id::VARCHAR)[n // 8 + 1])::BIGINT >> n % 8) & 1 FOR n IN range(8 * len(doc_id::VARCHAR))],
        lambda crc, next_bit: xor(crc >> 1, xor(crc & 1, next_bit) * 3988292384),
        4294967295))
"""

# Water-filling allocation: sort sources by cap / weight, compute the level with the first k sources capped,
# and take the maximum over k.
SOURCE_TARGETS = f"""
    WITH sized AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
            [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM sized GROUP BY source),
    levels AS (
        SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER so_far - source_size))::DOUBLE
            / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
        FROM sources WINDOW so_far AS (ORDER BY source_size / weight ROWS UNBOUNDED PRECEDING))
    SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

WORD_PAIR_COMPONENTS = f"""
    WITH RECURSIVE words AS (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents),
    starts AS (SELECT *, unnest(range(1, greatest(len(words), 2))) AS start FROM words WHERE len(words) > 0),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, concat_ws(' ', words[start], words[start + 1]) AS shingle FROM starts),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 80 * (a.size + b.size - shared)),
    reached(doc_id, member) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON member = one)
    SELECT doc_id, size AS n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

UNIGRAM_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, {_ID_CHECKSUM_SQL} % 7 = 2 AS held_out, unnest(list_append({_LOWER_WORDS_SQL}, '')) AS token
        FROM documents),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
        (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
        sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
    FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""
