"""DuckDB reference queries over the extracts, used in tests to verify the Spark documentation jobs.

Jobs that strip inline markup are omitted because DuckDB's regular expressions do not support lookaround.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _strip_backticks(expr: str) -> str:
    return _trim(f"replace({expr}, '`', '')")


DOC_LINES_CTE = rf"""
split AS (SELECT *, regexp_split_to_array(body, '\r\n|[\n-\r\x{{85}}\x{{2028}}\x{{2029}}]') AS parts FROM doc_files),
lines AS (
    SELECT *, {_trim("written")} AS text
    FROM (
        SELECT doc_id, project_id, doc_kind, unnest(parts) AS written, generate_subscripts(parts, 1)::INT AS line_no
        FROM split
    )
)"""

TABLE_ROWS_CTE = f"""
piped AS (
    SELECT *, line_no - row_number() OVER (PARTITION BY doc_id ORDER BY line_no) AS run,
           list_transform(string_split(trim(text, '|'), '|'), lambda cell: {_strip_backticks("cell")}) AS cells
    FROM lines WHERE starts_with(text, '|') AND doc_kind <> 'diagram'
),
table_rows AS (
    SELECT *, first(line_no) OVER one_table AS header_line,
           list_transform(first(cells) OVER one_table, lambda cell: lower(cell)) AS header
    FROM piped WHERE NOT contains(text, '---') WINDOW one_table AS (PARTITION BY doc_id, run ORDER BY line_no)
)"""

_ELEMENTS_CTE = f"""{DOC_LINES_CTE}, {TABLE_ROWS_CTE},
elements AS (
    SELECT project_id, doc_kind, doc_id, line_no, if(doc_kind = 'diagram', 'diagram', 'text') AS kind, NULL::INT AS size
    FROM lines WHERE text <> '' AND NOT starts_with(text, if(doc_kind = 'diagram', '%%', '|'))
    UNION ALL
    SELECT project_id, doc_kind, doc_id, header_line, 'table', count(*)::INT FROM table_rows GROUP BY ALL
)"""

DIAGRAM_EDGES_CTE = rf"""
declarations AS (
    SELECT doc_id, project_id, line_no, regexp_extract(text, '^\w+') AS alias, text[length(alias) + 2:-2] AS label
    FROM lines WHERE doc_kind = 'diagram' AND regexp_full_match(text, '\w+\[.*\]')
),
nodes AS (SELECT doc_id, alias, first({_trim("label")} ORDER BY line_no) AS name FROM declarations GROUP BY ALL),
drawn AS (
    SELECT DISTINCT l.doc_id, l.project_id, s.name AS source_table, t.name AS target_table
    FROM lines l
    JOIN nodes s ON s.doc_id = l.doc_id AND s.alias = regexp_extract(l.text, '^\w+')
    JOIN nodes t ON t.doc_id = l.doc_id AND t.alias = regexp_extract(l.text, '\w+$')
    WHERE regexp_full_match(l.text, '\w+{_WHITESPACE_PATTERN}*-->{_WHITESPACE_PATTERN}*\w+')
)"""

DIAGRAM_CONTENT_LINES = f"""
WITH {DOC_LINES_CTE}
SELECT doc_id, line_no, written AS content
FROM lines WHERE doc_kind = 'diagram' AND text <> '' AND NOT starts_with(text, '%%')
"""

DOC_BLOCK_COUNTS = f"""
WITH {_ELEMENTS_CTE}
SELECT doc_id, d.project_id, count(kind) - count(size) AS paragraph_count, count(size) AS table_count,
       coalesce(sum(size), 0)::BIGINT AS table_row_count
FROM doc_files d LEFT JOIN elements USING (doc_id) GROUP BY doc_id, d.project_id
"""

DOCS_CONSOLIDATE = f"""
WITH {_ELEMENTS_CTE},
chapters AS (SELECT *, list_position(['dictionary', 'matrix', 'diagram'], doc_kind) AS chapter FROM elements)
SELECT project_id, row_number() OVER (PARTITION BY project_id ORDER BY chapter, doc_id, line_no)::INT AS position,
       doc_id, line_no, kind, size AS table_rows
FROM chapters WHERE chapter IS NOT NULL
"""

DICTIONARY_COLUMNS = f"""
WITH {DOC_LINES_CTE}, {TABLE_ROWS_CTE},
headings AS (
    SELECT doc_id, line_no, {_strip_backticks("ltrim(text, '#')")} AS table_name
    FROM lines WHERE regexp_matches(text, '^#{{1,6}}{_WHITESPACE_PATTERN}')
)
SELECT r.doc_id, r.line_no, table_name, nullif(cells[1], '') AS column_name, nullif(cells[2], '') AS data_type,
       CASE lower(cells[3]) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_nullable,
       nullif(cells[4], '') AS key_role
FROM table_rows r ASOF LEFT JOIN headings h ON h.doc_id = r.doc_id AND r.line_no > h.line_no
WHERE doc_kind = 'dictionary' AND r.line_no > header_line AND header[:4] = ['column', 'type', 'nullable', 'key']
"""

LINEAGE_EDGES = f"""
WITH {DOC_LINES_CTE}, {DIAGRAM_EDGES_CTE}
SELECT source_table, target_table, count(DISTINCT doc_id) AS file_count, count(DISTINCT project_id) AS project_count
FROM drawn GROUP BY ALL
"""

LINEAGE_MATRIX_DRIFT = f"""
WITH {DOC_LINES_CTE}, {TABLE_ROWS_CTE}, {DIAGRAM_EDGES_CTE},
in_diagram AS (SELECT project_id, source_table, target_table FROM drawn),
in_matrix AS (
    SELECT project_id, cells[1], cells[2] FROM table_rows
    WHERE doc_kind = 'matrix' AND line_no > header_line AND header[:2] = ['source', 'target']
      AND cells[1] <> '' AND cells[2] <> ''
)
SELECT *, 'diagram' AS found_in FROM (FROM in_diagram EXCEPT FROM in_matrix)
UNION ALL SELECT *, 'matrix' FROM (FROM in_matrix EXCEPT FROM in_diagram)
"""

LINEAGE_UNDOCUMENTED_TABLES = f"""
WITH edges AS ({LINEAGE_EDGES}), described AS ({DICTIONARY_COLUMNS}),
ends AS (SELECT unnest([source_table, target_table]) AS table_name, unnest([true, false]) AS is_source FROM edges)
SELECT table_name, count(*) FILTER (is_source) AS feeds, count(*) FILTER (NOT is_source) AS fed_by
FROM ends ANTI JOIN described USING (table_name) GROUP BY table_name
"""

DOCS_EXPORT_WORD = f"""
SELECT project_id, count(*) - count(table_rows) AS paragraph_count, count(table_rows) AS table_count,
       coalesce(sum(table_rows), 0)::BIGINT AS table_row_count
FROM ({DOCS_CONSOLIDATE}) GROUP BY project_id
"""
