WITH m AS (
  SELECT entry_id, coalesce(year, '') y, coalesce(pdf_path, '') p, coalesce(pages, '') pg, coalesce(table_name, '') t,
         coalesce(pillar, '') pl, coalesce(category, '') c, coalesce(notes, '') n
  FROM report_manifest
), g AS (
  SELECT *, min(entry_id) OVER (PARTITION BY y, p, pg, t, pl, c, n) AS first_entry_id,
         count(*) OVER (PARTITION BY y, p, pg, t, pl, c, n) AS copies
  FROM m
)
SELECT entry_id, first_entry_id, copies FROM g WHERE entry_id > first_entry_id
