-- Two-level vendor files split per ticker group: date text and the group's field
-- cells, as text.
WITH heads AS (
    SELECT file_id, pos, header_group[pos] AS grp,
           CASE WHEN n = 'date' THEN 'price_date' ELSE n END AS name
    FROM (SELECT *, generate_subscripts(header, 1) AS pos FROM vendor_files WHERE header_group IS NOT NULL) h,
         LATERAL (SELECT replace(lower(regexp_replace(header[pos], '^\s+|\s+$', '', 'g')), ' ', '_') AS n)
),
groups AS (SELECT DISTINCT file_id, grp AS group_symbol FROM heads WHERE grp <> ''),
date_pos AS (SELECT file_id, min(pos) AS p_date FROM heads WHERE grp = '' GROUP BY file_id),
layout AS (
    SELECT g.file_id, g.group_symbol, d.p_date,
           min(h.pos) FILTER (WHERE h.name = 'open') AS p_open,
           min(h.pos) FILTER (WHERE h.name = 'high') AS p_high,
           min(h.pos) FILTER (WHERE h.name = 'low') AS p_low,
           min(h.pos) FILTER (WHERE h.name = 'close') AS p_close,
           min(h.pos) FILTER (WHERE h.name = 'adj_close') AS p_adj_close,
           min(h.pos) FILTER (WHERE h.name = 'volume') AS p_volume
    FROM groups g
    LEFT JOIN date_pos d ON g.file_id = d.file_id
    LEFT JOIN heads h ON h.file_id = g.file_id AND h.grp = g.group_symbol
    GROUP BY g.file_id, g.group_symbol, d.p_date
)
SELECT r.file_id, l.group_symbol, r.row_no, r.cells[l.p_date] AS date_text,
       r.cells[l.p_open] AS open, r.cells[l.p_high] AS high, r.cells[l.p_low] AS low,
       r.cells[l.p_close] AS close, r.cells[l.p_adj_close] AS adj_close, r.cells[l.p_volume] AS volume
FROM vendor_rows r JOIN layout l ON r.file_id = l.file_id
