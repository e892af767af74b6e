WITH f AS (
  SELECT engine,
         regexp_replace(split_part(message, chr(10), 1), '^\s+|\s+$', '', 'g') AS reason,
         pdf_path, pages, failed_at
  FROM extract_failures
)
SELECT engine, reason, count(*) AS n_failures, count(DISTINCT pdf_path) AS n_documents,
       count(DISTINCT (pdf_path, pages)) AS n_blocks, min(failed_at) AS first_at, max(failed_at) AS last_at
FROM f GROUP BY engine, reason
