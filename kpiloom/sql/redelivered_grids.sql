WITH c AS (
  SELECT grid_id, count(*) AS copies, count(DISTINCT (pdf_path, page, engine, table_seq, grid, extracted_at, received_at)) AS versions,
         min(pdf_path) AS pdf_path, min(page) AS page, min(engine) AS engine, min(table_seq) AS table_seq
  FROM table_grids GROUP BY grid_id
)
SELECT grid_id, copies, pdf_path, page, engine, table_seq, versions = 1 AS identical FROM c WHERE copies >= 2
